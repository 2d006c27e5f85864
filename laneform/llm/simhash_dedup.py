"""Near-duplicate documents by 64-bit SimHash fingerprints.

Distinct fingerprints that differ in few bits agree on at least one of a few
blocks of bits, so each goes once to the group of every block. Within a group the
fingerprints are sorted by Gray rank, which brings similar ones together, and a
tree is laid over them: a node keeps the bits all its fingerprints share, less
those its parent already holds. A search adds up differences from the root down
and drops a node, with all below it, once they exceed the limit. Nodes whose
members are already linked with the searched fingerprint are skipped too, so a
large group of near copies costs no more than a chain through it.

A null text, like one without words, has fingerprint zero. Rows of equal texts
share one fingerprint and one component. Null ids take part and count as larger
than any other id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform.llm.batches import slices
from laneform.tables import read

FAN = 8


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of all ``words``-word shingles of a text."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(parts) - words + 1)
    ends = ends[-n:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, n, 1 << 15):  # long texts go by parts
        spans = zip(starts[k:min(n, k + (1 << 15))].tolist(), ends[k:k + (1 << 15)].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """(doc_id, print) for every row; ``print`` is the fingerprint as a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.array([fingerprint(x, words) for x in batch.column("text").to_pylist()], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view("<i8"))], ["doc_id", "print"])
    return docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text").mapInArrow(run, "doc_id long, print long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def tree_levels(prints: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels from the leaves up: shared bits, mask of the bits shared, first child, group. Groups are the roots."""
    levels = [(prints, np.full(len(prints), ~np.uint64(0)), np.arange(len(prints) + 1), group)]
    while True:
        bits, mask, _, own = levels[-1]
        start = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        if len(start) == len(own) and len(levels) > 1:
            return levels
        within = np.arange(len(own)) - np.repeat(start, np.diff(np.r_[start, len(own)]))
        cut = np.flatnonzero(within % FAN == 0)
        ones, zeros = np.bitwise_and.reduceat(bits & mask, cut), np.bitwise_and.reduceat(~bits & mask, cut)
        levels.append((ones, ones | zeros, np.r_[cut, len(own)], own[cut]))


def _search(levels: list, ask: np.ndarray, label: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked leaf, later leaf) within ``limit`` bits that are not linked yet."""
    spans, low, high = [], label, label
    for _, _, child, _ in levels[1:]:  # the labels below each node
        low, high = np.minimum.reduceat(low, child[:-1]), np.maximum.reduceat(high, child[:-1])
        spans.append((low, high))
    prints, group = levels[0][0], levels[0][3]
    node = np.searchsorted(levels[-1][3], group[ask])
    above = np.zeros(len(ask), np.uint64)
    far = np.zeros(len(ask), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        bits, mask, child, _ = levels[depth]
        far = far + np.bitwise_count((prints[ask] ^ bits[node]) & mask[node] & ~above)
        low, high = spans[depth - 1] if depth else (label, label)
        near = (far <= limit) & ~((low[node] == high[node]) & (low[node] == label[ask]))
        ask, node, far = ask[near], node[near], far[near]
        if depth:
            above = mask[node]
            n = child[node + 1] - child[node]
            first = np.repeat(child[node] - np.r_[0, np.cumsum(n)[:-1]], n)
            ask, above, far = np.repeat(ask, n), np.repeat(above, n), np.repeat(far, n)
            node = first + np.arange(len(first))
    return ask, node


def links(prints: np.ndarray, group: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that connect all fingerprints of a group which chains of links within ``limit`` bits join."""
    order = np.lexsort((gray_rank(prints), group))
    prints, group = prints[order], group[order]
    levels = tree_levels(prints, group)
    label, found = np.arange(len(prints)), []

    def join(a: np.ndarray, b: np.ndarray) -> None:
        nonlocal label
        x, y = label[a], label[b]
        code, at = np.unique(np.minimum(x, y) * len(label) + np.maximum(x, y), return_index=True)
        top: dict[int, int] = {}

        def root(v: int) -> int:
            while v in top:
                if top[v] in top:
                    top[v] = top[top[v]]
                v = top[v]
            return v

        for c, i in zip(code.tolist(), at.tolist(), strict=True):
            u, v = root(c // len(label)), root(c % len(label))
            if u != v:
                top[max(u, v)] = min(u, v)
                found.append((order[a[i]], order[b[i]]))
        if top:
            to = np.arange(len(label))
            for v in top:
                to[v] = root(v)
            label = to[label]

    near = np.flatnonzero((group[1:] == group[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= limit))
    join(near, near + 1)
    start, size = 0, 256
    while start < len(prints):
        a, b = _search(levels, np.arange(start, min(start + size, len(prints))), label, limit)
        join(a, b)
        start += size
        size = min(size * 2, 1 << 14) if len(a) < 1 << 16 else 256
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def similar_prints(prints: DataFrame, limit: int = 4, most: int = 100_000) -> DataFrame:
    """Links (a, b) between the owners of distinct fingerprints (print, owner) that connect all within ``limit`` bits.

    A group of more than ``most`` fingerprints is cut into slices, and every two
    slices meet in a group of their own, so no task holds more than two slices.
    """
    blocks, width = limit + 1, -(-64 // (limit + 1))
    keyed = prints.withColumn("block", F.explode(F.array(*(
        F.shiftrightunsigned("print", i * width).bitwiseAND(F.lit((1 << width) - 1)) * blocks + i
        for i in range(blocks)))))
    # At most blocks * 2**width groups exist, whatever the number of documents.
    sizes = keyed.groupBy("block").count().where(F.col("count") > most).select(
        "block", F.ceil(F.col("count") / most).cast("int").alias("n"))
    mine = F.pmod(F.xxhash64("print"), F.col("n")).cast("int")
    slices_ = F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda k: F.least(k, mine) * F.col("n") + F.greatest(k, mine)))
    dealt = keyed.join(F.broadcast(sizes), "block", "left").select(
        "print", "owner", "block", F.explode(slices_).alias("part"))
    dealt = dealt.repartition("block", "part").sortWithinPartitions("block", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table) -> pa.RecordBatch:
            block, part, code, owner = (table[c].to_numpy() for c in ("block", "part", "print", "owner"))
            group = np.cumsum(np.r_[True, (block[1:] != block[:-1]) | (part[1:] != part[:-1])])
            a, b = links(code.view(np.uint64), group, limit)
            return pa.RecordBatch.from_arrays([pa.array(owner[a]), pa.array(owner[b])], ["a", "b"])

        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if rows > 500_000:  # what is held ends with the last whole group
                table = pa.Table.from_batches([*held, batch])
                block, part = table["block"].to_numpy(), table["part"].to_numpy()
                ends = np.flatnonzero((block[1:] != block[:-1]) | (part[1:] != part[:-1])) + 1
                if len(ends):
                    yield linked(table.slice(0, int(ends[-1])))
                    held, rows = table.slice(int(ends[-1])).to_batches(), len(block) - int(ends[-1])
                    continue
            held.append(batch)
            rows += batch.num_rows
        if rows:
            yield linked(pa.Table.from_batches(held))

    return dealt.mapInArrow(run, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that ``edges`` (a, b) touch; the root is the smallest node it can reach.

    Alternates between pointing larger neighbours and smaller neighbours of each
    node at the smallest of them, until nothing changes. Every round goes through
    a checkpoint, so a lost executor costs one round at most.
    """
    def settle(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            both = both.union(pairs.select("b", "a"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = both.join(least, "u")
        if larger:
            moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
        return moved.where("a != b").distinct()

    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, seen = now.checkpoint(), None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        now, seen = settle(settle(now, True), False).checkpoint(), mark


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4,
                    limit: int = 4) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``."""
    last = (1 << 63) - 1
    prints = fingerprints(docs, doc_id, text, words).checkpoint()
    owners = prints.groupBy("print").agg(F.coalesce(F.min("doc_id"), F.lit(last)).alias("owner"))
    roots = components(similar_prints(owners, limit))
    known = owners.join(roots, owners.owner == roots.node, "left").select(
        "print", F.nullif(F.coalesce("root", "owner"), F.lit(last)).alias("component_id"))
    return prints.join(known, "print").select("doc_id", "print", "component_id")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, limit: int = 4) -> DataFrame:
    """The rows of ``docs`` that come first in their group of near duplicates; of repeated rows one stays.

    Rows without id stay: nothing tells which of them comes first.
    """
    found = near_duplicates(docs.where(F.col(doc_id).isNotNull()), doc_id, text, words, limit)
    first = found.where("doc_id = component_id").groupBy("doc_id").count().checkpoint()
    kept = docs.join(first.select(F.col("doc_id").alias("__first")).hint("shuffle_hash"),
                     F.col(doc_id) == F.col("__first"), "left_semi")
    if not first.where("count > 1").isEmpty():
        kept = kept.dropDuplicates([doc_id])
    return kept.union(docs.where(F.col(doc_id).isNull()))


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document it is linked with."""
    found = near_duplicates(read(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
