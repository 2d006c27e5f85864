"""How filters of documents interact: what each one removes, given those before it.

A posting list holds the sorted ids of the documents of one part (a source, say) that
fail one filter. Lists are kept by id range, so a large part spreads over many rows.
Whatever an order of filters removes follows from differences of these lists: each is
narrowed by searching the longer list for the ids of the shorter one. Sizes are then
added up over the ranges; documents are never judged twice.

Defined results: a null text is an empty one, a null part the empty string. Rows with the
same id and part are one document that fails whatever one of them fails. Rows without an id
share one, smaller than all others. Labels of unknown documents play no part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneform.llm.batches import slices
from laneform.tables import Scratch, read

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = re.compile(rb"[#$%&*|]")
#: The filters of :func:`judge` in order, and the one that :func:`add_copies` fills in.
TEXT_FILTERS = ["A", "B", "C", "D", "E"]
COPIES = 4
MARKS = "doc_id long, part string, fails int"


def failing(text: str) -> int:
    """One bit for each condition that holds.

    0: under 50 words; 1: under 65 % of the words differ; 2: over 5 % capitals; 3: a symbol of #$%&*|.
    """
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * capitals > 5 * len(text)) << 2 | (SYMBOLS.search(raw) is not None) << 3)


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(doc_id, part, fails, digest) of every row, ``digest`` standing for the whole text."""
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-1 << 63)).alias("doc_id"),
                       F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            digests = [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(map(failing, texts), pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "part", "fails", "digest"])

    return rows.mapInArrow(run, MARKS + ", digest binary")


def add_copies(judged: DataFrame, bit: int, share: int = 1000) -> DataFrame:
    """``judged`` with a further mark for each document whose text a smaller id has too.

    Texts with more than one in ``share`` of all rows are at most ``share`` texts; these are
    broadcast, so that no task of the join gets all their copies.
    """
    groups = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    frequent = F.col("n") * share > judged.count()
    hot, rest = F.broadcast(groups.where(frequent)), groups.where(~frequent)
    copies = judged.join(hot, "digest").unionByName(judged.join(hot, "digest", "left_anti").join(rest, "digest"))
    return judged.select("doc_id", "part", "fails").unionByName(
        copies.where("doc_id > first").select("doc_id", "part", F.lit(1 << bit).alias("fails")))


def shared(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are among the sorted ``others``; the shorter list is looked up in the longer one."""
    found = np.zeros(len(ids), bool)
    if len(ids) and len(others):
        short, long = (ids, others) if len(ids) <= len(others) else (others, ids)
        at = np.searchsorted(long, short)
        hit = long[np.minimum(at, len(long) - 1)] == short
        found[np.flatnonzero(hit) if short is ids else at[hit]] = True
    return found


def posting_lists(marks: DataFrame, labels: DataFrame, n: int, per_range: int = 250_000) -> DataFrame:
    """(part, docs, lists) for each part and range of about ``per_range`` ids.

    ``marks`` has (doc_id, part, fails), one bit for each of ``n`` filters. The first ``n`` lists
    hold the ids that fail each of them, the last two those labelled good and toxic.
    """
    good, toxic = (F.coalesce(F.col(c) == 1, F.lit(False)).cast("int") for c in ("quality", "toxic"))
    named = labels.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("part"),
                                                       (good + 2 * toxic).alias("fails"))
    entries = marks.unionByName(named).groupBy("doc_id", "part").agg(F.bit_or("fails").alias("fails"))
    ranges = max(int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions")), marks.count() // per_range + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        rows = pa.Table.from_batches(found).sort_by("doc_id").combine_chunks()
        ids, fails = (rows.column(c).to_numpy() for c in ("doc_id", "fails"))
        parts = rows.column("part").combine_chunks().dictionary_encode()
        codes = parts.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        labelled = [ids[(codes < 0) & (fails >> k & 1 > 0)] for k in range(2)]
        order = np.argsort(codes, kind="stable")
        ends = np.searchsorted(codes[order], np.arange(-1, len(parts.dictionary)), "right")
        for name, start, stop in zip(parts.dictionary.to_pylist(), ends[:-1], ends[1:], strict=True):
            own, bits = ids[order[start:stop]], fails[order[start:stop]]
            lists = [own[bits >> k & 1 > 0] for k in range(n)] + [own[shared(own, x)] for x in labelled]
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(own)]), pa.array([lists], pa.list_(pa.list_(pa.int64())))],
                                             ["part", "docs", "lists"])

    return entries.repartitionByRange(ranges, "doc_id").mapInArrow(run, "part string, docs long, lists array<array<long>>")


def sizes(postings: DataFrame, n: int) -> DataFrame:
    """(part, filter, before, docs, removed, good_lost, toxic_lost) for each filter and set ``before`` of others."""
    names = ["filter", "before", "docs", "removed", "good_lost", "toxic_lost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, docs, lists in zip(batch.column("part").to_pylist(), batch.column("docs").to_pylist(), batch.column("lists"), strict=True):
                *fails, good, toxic = (x.values.to_numpy() for x in lists)
                out = []
                for f in range(n):
                    left = {0: fails[f]}
                    for before in range(1 << n):
                        if before >> f & 1:
                            continue
                        if before:
                            last = before.bit_length() - 1
                            ids = left[before ^ 1 << last]
                            left[before] = ids[~shared(ids, fails[last])]
                        ids = left[before]
                        out.append((f, before, docs, len(ids), int(shared(ids, good).sum()), int(shared(ids, toxic).sum())))
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(out)), *(pa.array(c, pa.int64()) for c in zip(*out, strict=True))], ["part", *names])

    found = postings.mapInArrow(run, "part string, " + ", ".join(f"{c} long" for c in names))
    return found.groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in names[2:]])


def audit(marks: DataFrame, labels: DataFrame, names: list[str]) -> DataFrame:
    """What every step of every order of the filters ``names`` does to each part.

    One row for each part, order and step. ``removed``: documents that go here; ``redundant``: those that
    fail the filter but went before; ``unique_fails``: those that fail no other filter; ``shapley``: what
    the filter removes, summed over all orders. ``names`` are single letters, six at most.
    """
    n = len(names)
    steps = [("".join(names[f] for f in order), k + 1, order[k], sum(1 << f for f in order[:k]))
             for order in permutations(range(n)) for k in range(n)]
    orders = marks.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, before long")
    weight = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), F.bit_count("before") + 1)
    cells = sizes(posting_lists(marks, labels, n), n).groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("fails"),
        F.sum(F.when(F.bit_count("before") == n - 1, F.col("removed"))).alias("unique_fails"),
        F.sum(weight * F.col("removed")).cast("long").alias("shapley"), F.max("docs").alias("docs"),
        F.map_from_entries(F.collect_list(F.struct("before", F.struct("removed", "good_lost", "toxic_lost")))).alias("cells"))
    rows = cells.join(F.broadcast(orders), "filter").withColumn("cell", F.col("cells")[F.col("before")])
    so_far = F.sum("cell.removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return rows.select("part", "filter_order", "step", (F.col("docs") - so_far).alias("kept"), "cell.removed",
                       (F.col("fails") - F.col("cell.removed")).alias("redundant"), "unique_fails",
                       "cell.good_lost", "cell.toxic_lost", "shapley")


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five filters over all documents, in all 120 orders, for each source."""
    judged = Scratch(spark, "filters").stage(judge(read(spark, sf_dir, "documents")), "judged")
    return audit(add_copies(judged, COPIES), read(spark, sf_dir, "labels"), TEXT_FILTERS)
