"""Removal of lines that several documents share.

Hashes of all lines are range-partitioned and sorted by hash, document and
position, so that one pass over each partition sees the first document holding a
line before any other. The pass returns only which lines to drop; they travel as
one compressed bitmap per document, never as text. Because the range also covers
document and position, a line found in a large part of all documents spreads over
many partitions: each of them is told which document its first line belongs to.

A null text is one empty line. Rows repeated under one id count as one document,
each keeping its own bitmap; a null id is a document of its own. Short lines
always stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneform.llm.batches import WHITE, slices
from laneform.tables import read

KEYS = ["high", "low", "doc", "row", "line"]
LINES = "doc long, row long, line int, high long, low long"


def _line_keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            at, line, keys = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for k, x in enumerate((text or "").split("\n")):
                    x = x.strip(WHITE)
                    if len(x) >= min_chars:
                        at.append(i)
                        line.append(k)
                        keys.append(xxhash.xxh3_128_digest(x.encode("utf-8", "surrogatepass").lower()))
            halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            take = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(take), batch.column("row").take(take), pa.array(line, pa.int32()),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                ["doc", "row", "line", "high", "low"])
    return run


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per partition: its first and last line, and the first document seen with the last one."""
    first = last = owner = None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = _columns(batch, "high", "low", "doc")
        first = first or (int(high[0]), int(low[0]))
        end = (int(high[-1]), int(low[-1]))
        run = int(np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[-1])
        if end != last or run:
            owner = int(doc[run])
        last = end
    if first:
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": list(map(str, first)),
                                           "last": list(map(str, last)), "owner": owner}])


def _later_lines(owners: dict[int, int]):
    """Stream a sorted partition; return the lines whose document is not the first with that line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, owner = None, owners.get(TaskContext.get().partitionId())
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, doc = _columns(batch, "high", "low", "doc")
            new = np.r_[False, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
            start = (int(high[0]), int(low[0]))
            new[0] = start != last if last else owner is None
            where = np.maximum.accumulate(np.where(new, np.arange(len(doc)), -1))
            owned = np.where(where >= 0, doc[where], owner if owner is not None else 0)
            last, owner = (int(high[-1]), int(low[-1])), int(owned[-1])
            yield batch.filter(pa.array(doc != owned)).select(["doc", "row", "line"])
    return run


def _owners(edges: list) -> dict[int, int]:
    """Which document owns the first line of each partition that begins amid one line's rows."""
    owners, before = {}, None
    for e in sorted(edges, key=lambda e: e.part):
        owner = e.owner
        if before and before[0] == e.first:
            owners[e.part] = before[1]
            if e.first == e.last:
                owner = before[1]
        before = (e.last, owner)
    return owners


@F.pandas_udf(T.BinaryType())
def _bitmap(lines):
    """Compressed bits by line, set where the line stays; lines beyond the last bit stay."""
    def pack(at):
        keep = np.ones(int(max(at)) // 8 * 8 + 8, bool)
        keep[np.asarray(at)] = False
        return zlib.compress(np.packbits(keep).tobytes(), 1)
    return lines.map(pack)


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.xxhash64(text).alias("row"), F.col(text).alias("text"))


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """One row (doc, row, keep) for each document that loses lines; ``row`` is the hash of its text."""
    found = _keyed(docs, doc_id, text).mapInArrow(_line_keys(min_chars), LINES)
    ordered = found.repartitionByRange(*KEYS).sortWithinPartitions(*KEYS).checkpoint()
    edges = ordered.mapInArrow(_edges, "part long, first array<string>, last array<string>, owner long").collect()
    drops = ordered.mapInArrow(_later_lines(_owners(edges)), "doc long, row long, line int")
    return drops.groupBy("doc", "row").agg(_bitmap(F.collect_list("line")).alias("keep"))


def _kept(text: str | None, keep: bytes | None) -> tuple[int, list[str]]:
    lines = (text or "").split("\n")
    if keep is None:
        return len(lines), lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return len(lines), [x for i, x in enumerate(lines) if i >= len(bits) or bits[i]]


@F.pandas_udf(T.StructType().add("n_lines", "long").add("n_dropped", "long").add("text", "string"))
def _apply(text, keep):
    done = [_kept(t, k) for t, k in zip(text, keep, strict=True)]
    return pd.DataFrame({"n_lines": [n for n, _ in done], "n_dropped": [n - len(x) for n, x in done],
                         "text": ["\n".join(x) for _, x in done]})


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10,
                      into: str = "lines") -> DataFrame:
    """``docs`` with a struct ``into`` (n_lines, n_dropped, text): the text without shared lines.

    A line of ``min_chars`` characters or more, compared without outer white space
    and without regard to the case of A-Z, stays only in the document with the
    smallest id among those that hold it.
    """
    maps = keep_bitmaps(docs, doc_id, text, min_chars)
    same = (F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))) == F.col("__doc")) \
        & (F.xxhash64(text) == F.col("__row"))
    maps = maps.select(F.col("doc").alias("__doc"), F.col("row").alias("__row"), F.col("keep").alias("__keep"))
    return docs.join(maps.hint("shuffle_hash"), same, "left") \
        .withColumn(into, _apply(F.col(text), F.col("__keep"))).drop("__doc", "__row", "__keep")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as shared with an earlier document, and a digest of the rest."""
    docs = drop_shared_lines(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))
