"""A hierarchical Pitman-Yor language model that rates whole corpora.

Every word is a dish served in the restaurant of the word before it. All these
restaurants share one parent, the restaurant of words without context; its own
parent is the uniform distribution over the vocabulary and one unknown word. How
many tables serve a dish decides how much of its count reaches the parent. Gibbs
sweeps draw these numbers in turn from their distribution given everything else;
scores average the predictive probabilities over the sweeps after a burn-in.

Words are spread over buckets by hash. Each chunk of documents sends a bucket only
its distinct (word, context) pairs with their counts and gets their probabilities
back, so a word that makes up a third of the corpus weighs no more than others. The
bucket keeps each pair once, whatever the number of chunks that have it.
The customers and tables of each restaurant are summed over the buckets in Spark,
by parts of the contexts' hashes, and sent back to the buckets that serve it. Only
four sums of the parent pass through the driver.

A null text is an empty one, which is its end alone; a null id counts as training
text; repeated rows each count and are rated alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform.llm.batches import slices
from laneform.tables import Scratch, free_shuffles, read

BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
END = np.uint64(0x5851F42D4C957F00)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SMALL = 32  # dishes up to this many customers are drawn exactly


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and ends of all texts, and how many each text has."""
    raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    space = SPACE[data]
    start, stop = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    room = 1 << (len(data)).bit_length()
    total = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(int(BASE), room)[:len(data)])]
    words = _mix((total[stop] - total[start]) * _powers(int(BACK), room)[start])
    last = np.searchsorted(start, np.cumsum([len(x) + 1 for x in raw]))
    return np.insert(words, last, END), np.diff(np.r_[0, last]) + 1


def _cuts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges begins among sorted hashes, and the end."""
    return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers compressed byte by byte: the high bytes of small ones take no room."""
    data = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    """What :func:`_pack` was given."""
    data = pa.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, len(data) // np.dtype(kind).itemsize).T).view(kind).ravel()


def chunks(docs: DataFrame, buckets: int, size: int = 2_000_000) -> DataFrame:
    """One row for each chunk of documents and bucket of words.

    words and runs: distinct words and how many contexts each has; contexts: the distinct
    contexts; places, taught and seen: place of the context among these, count in training
    texts and count by pair; docs: the document of every occurrence, by pair. All are packed,
    because the pairs take most of the room that a job needs. A bucket below 0 holds the ids and lengths of a chunk.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        number = task << 32
        ids, held, words, counts = [], [], [], []

        def flush() -> pa.RecordBatch:
            count = np.concatenate(counts)
            doc = np.repeat(np.arange(len(count), dtype=np.uint32), count)
            code, names = pd.factorize(np.concatenate(words), sort=True)
            words.clear()
            key = code << 32 | np.r_[np.searchsorted(names, END), code[:-1]]
            order = np.argsort(key, kind="stable")
            key, doc = key[order], doc[order]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            taught = np.add.reduceat(~np.array(held)[doc], first, dtype=np.uint32)
            seen = np.diff(np.r_[first, len(key)]).astype(np.uint32)
            dish, context = names[key[first] >> 32], names[key[first] & 0xFFFFFFFF]
            cut = _cuts(dish, buckets)
            rows = [{"chunk": number, "bucket": -1 - task, "docs": np.array([-1 if i is None else i for i in ids], "<i8").tobytes(),
                     "seen": count.astype("<u4").tobytes(), "taught": np.array(held, np.uint8).tobytes(),
                     "runs": np.array([i is None for i in ids], np.uint8).tobytes()}]
            for b, (i, j) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)):
                if i < j:
                    own = dish[i:j]
                    new = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                    place, known = pd.factorize(context[i:j], sort=True)
                    rows.append({"chunk": number, "bucket": b, "words": _pack(own[new]),
                                 "runs": _pack(np.diff(np.r_[new, len(own)]).astype("<u4")),
                                 "contexts": _pack(known), "places": _pack(place.astype("<u4")),
                                 "taught": _pack(taught[i:j]), "seen": _pack(seen[i:j]),
                                 "docs": _pack(doc[first[i]:(first[j] if j < len(first) else len(doc))])})
            for x in (ids, held, counts):
                x.clear()
            return pa.RecordBatch.from_pylist(rows, pa.schema(
                [("chunk", pa.int64()), ("bucket", pa.int32()), *((c, pa.binary()) for c in (
                    "words", "runs", "contexts", "places", "taught", "seen", "docs"))]))

        for batch in slices(batches, "text"):
            word, count = tokens(batch.column("text").to_pylist())
            words.append(word)
            counts.append(count)
            keys = batch.column("doc_id").to_pylist()
            ids += keys
            held += [k is not None and zlib.crc32(str(k).encode()) % 7 == 2 for k in keys]
            if sum(map(len, words)) >= size:
                yield flush()
                number += 1
        if ids:
            yield flush()

    return docs.mapInArrow(run, "chunk long, bucket int, words binary, runs binary, contexts binary, places binary, taught binary, "
                                "seen binary, docs binary")


class Seating:
    """Draws how many tables serve dishes with given numbers of customers."""

    def __init__(self, discount: float):
        self.discount = discount
        self.weights = np.exp(np.linspace(-30, 12, 169))
        self.shares = np.ones((SMALL + 1, len(self.weights), SMALL))
        ways = np.zeros((len(self.weights), SMALL + 1))
        ways[:, 1] = 1
        tables = np.arange(SMALL + 1)
        for n in range(1, SMALL + 1):
            self.shares[n] = np.cumsum(ways[:, 1:], 1) / ways[:, 1:].sum(1)[:, None]
            more = np.maximum(0, n - discount * tables) * ways
            more[:, 1:] += self.weights[:, None] * ways[:, :-1]
            ways = more / more.max(1)[:, None]

    def draw(self, rng: np.random.Generator, customers: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Tables for each dish; ``weight`` is that of a new table, where a seat at an old one weighs its customers less the discount.

        Above SMALL customers join in groups of a sixteenth of those seated.
        """
        level = np.clip(np.rint((np.log(weight) + 30) * 4), 0, len(self.weights) - 1).astype(np.int64)
        few = np.minimum(customers, SMALL)
        tables = np.where(customers > 1, 1 + (self.shares[few, level] < rng.random(len(few))[:, None]).sum(1), customers)
        big, seated = np.flatnonzero(customers > SMALL), SMALL
        while len(big):
            group = np.minimum(seated // 16, customers[big] - seated)
            chance = weight[big] / (weight[big] + seated - self.discount * tables[big])
            tables[big] += rng.binomial(group, chance)
            seated += seated // 16
            big = big[customers[big] > seated]
        return tables


class Model:
    """Strengths and discounts of the context restaurants and of their parent."""

    def __init__(self, strength: float = 5.0, discount: float = 0.6, top_strength: float = 100.0, top_discount: float = 0.7):
        self.strength, self.discount = strength, discount
        self.top_strength, self.top_discount = top_strength, top_discount

    def draw(self, dishes: Dishes, tables: np.ndarray, top: np.ndarray, total: np.ndarray, parent: np.ndarray,
             sweep: int) -> tuple[np.ndarray, np.ndarray]:
        """New tables of the dishes with several customers and of the parent's; ``total`` has the tables of those dishes' restaurants."""
        rng = np.random.default_rng([int(dishes.names[0]), sweep])
        chance = self.parent(dishes.above(tables), top, parent)[dishes.word[dishes.several]]
        tables = Seating(self.discount).draw(rng, dishes.count[dishes.several], (self.strength + self.discount * total) * chance)
        above = dishes.above(tables)
        return tables, Seating(self.top_discount).draw(rng, above, np.full(len(above), self.new(parent)))

    def new(self, parent: np.ndarray) -> float:
        """The weight of a new table for one word in the parent; ``parent`` holds its customers, tables and vocabulary."""
        return (self.top_strength + self.top_discount * parent[1]) / (parent[2] + 1)

    def parent(self, above: np.ndarray, top: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """The probability of each word without context."""
        return (above - self.top_discount * top + self.new(parent)) / (self.top_strength + parent[0])

    def predict(self, dishes: Dishes, tables: np.ndarray, top: np.ndarray, customers: np.ndarray, total: np.ndarray,
                parent: np.ndarray) -> np.ndarray:
        """The probability of each pair's word after its context, from the customers and tables by context."""
        own = np.minimum(dishes.count, 1)
        own[dishes.several] = tables
        back = (self.strength + self.discount * total[dishes.context]) * self.parent(dishes.above(tables), top, parent)[dishes.word]
        return (dishes.count - self.discount * own + back) / (self.strength + customers[dishes.context])


def _gathered(table: pa.Table) -> pa.Table:
    """The rows of :func:`chunks` for one bucket, with its distinct pairs in a row of their own (chunk -1).

    That row has words, contexts and the places of contexts as gaps to the one before. In the other rows ``places`` says which pairs a chunk has.
    """
    rows = table.to_pylist()
    if rows[0]["bucket"] < 0:
        return table
    own = [np.repeat(_unpack(r["words"], "<u8"), _unpack(r["runs"], "<u4")) for r in rows]
    ends = np.cumsum([len(x) for x in own])
    word, names = pd.factorize(np.concatenate(own), sort=True)
    context, contexts = pd.factorize(np.concatenate([_unpack(r["contexts"], "<u8")[_unpack(r["places"], "<u4")] for r in rows]), sort=True)
    pair, at = np.unique(word << 32 | context, return_inverse=True)
    count = np.bincount(at, np.concatenate([_unpack(r["taught"], "<u4") for r in rows]))
    found = [{"chunk": -1, "bucket": rows[0]["bucket"], "words": _pack(np.diff(names, prepend=np.uint64(0))),
              "runs": _pack(np.bincount(pair >> 32).astype("<u4")), "contexts": _pack(np.diff(contexts, prepend=np.uint64(0))),
              "places": _pack(np.diff(pair & 0xFFFFFFFF, prepend=0).astype("<i4")), "taught": _pack(count.astype("<i8"))}]
    found += [{"chunk": r["chunk"], "bucket": r["bucket"], "places": _pack(np.diff(x, prepend=0).astype("<u4")), "seen": r["seen"], "docs": r["docs"]}
              for r, x in zip(rows, np.split(at, ends[:-1]), strict=True)]
    return pa.Table.from_pylist(found, table.schema)


class Dishes:
    """The distinct pairs of a bucket: places of word and context among the sorted ``names`` and ``contexts``, and training counts."""

    def __init__(self, row: dict):
        self.names, self.contexts = (np.cumsum(_unpack(row[c], "<u8")) for c in ("words", "contexts"))
        self.word = np.repeat(np.arange(len(self.names)), _unpack(row["runs"], "<u4"))
        self.context = np.cumsum(_unpack(row["places"], "<i4"), dtype=np.int64)
        self.count = _unpack(row["taught"], "<i8")
        self.several = np.flatnonzero(self.count > 1)
        self.shared = np.unique(self.context[self.several])  # contexts whose tables can change here

    def above(self, tables: np.ndarray) -> np.ndarray:
        """Customers that each word sends to the parent, given the tables of dishes with several customers."""
        one = np.bincount(self.word, self.count == 1, len(self.names))
        return (one + np.bincount(self.word[self.several], tables, len(self.names))).astype(np.int64)


STATE = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("sweep", pa.int32()), ("contexts", pa.binary()), ("values", pa.binary()),
                   ("tables", pa.binary()), ("top", pa.binary()), ("sums", pa.list_(pa.int64()))])
STATE_SQL = "bucket int, part int, sweep int, contexts binary, values binary, tables binary, top binary, sums array<long>"


def _state(bucket: int, sweep: int, dishes: Dishes, tables: np.ndarray, top: np.ndarray, kinds: np.ndarray, contexts: np.ndarray,
           values: np.ndarray, parts: int) -> pa.Table:
    """A bucket's state (part -1, with ``kinds``, the dishes of each shared restaurant) and, by part, ``values`` to be summed by context."""
    rows = [{"bucket": bucket, "part": -1, "sweep": sweep, "values": _pack(kinds.astype("<i8")), "tables": _pack(tables.astype("<u4")),
             "top": _pack(top.astype("<u4")),
             "sums": [int(dishes.above(tables).sum()), int(top.sum()), int((top > 0).sum()), int(dishes.count.sum())]}]
    cut = _cuts(contexts, parts).tolist()
    rows += [{"bucket": bucket, "part": p, "sweep": sweep, "contexts": _pack(contexts[i:j]), "values": _pack(values[:, i:j].astype("<i8").ravel())}
             for p, (i, j) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if i < j]
    return pa.Table.from_pylist(rows, STATE)


def _totals(found: list[DataFrame], sweeps: list[int]) -> DataFrame:
    """The sums over all buckets of what ``sweeps`` found, sent to each bucket for its contexts in the first of them."""
    begin = dict(zip(sweeps, np.cumsum([0, *(2 if k == 0 else 1 for k in sweeps[:-1])]).tolist(), strict=True))
    height = sum(2 if k == 0 else 1 for k in sweeps)

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.select(["bucket", "part", "sweep", "contexts", "values"]).to_pylist()
        at, names = pd.factorize(np.concatenate([_unpack(r["contexts"], "<u8") for r in rows]))
        total, start, asked = np.zeros((height, len(names)), np.int64), 0, []
        for r in rows:
            values = _unpack(r["values"], "<i8").reshape(2 if r["sweep"] == 0 else 1, -1)
            own = at[start:start + values.shape[1]]
            start += len(own)
            total[begin[r["sweep"]]:begin[r["sweep"]] + len(values), own] += values
            if r["sweep"] == sweeps[0]:
                asked.append((r, own))
        return pa.Table.from_pylist([{"bucket": r["bucket"], "part": r["part"], "sweep": r["sweep"], "values": _pack(total[:, own].ravel())}
                                     for r, own in asked], STATE)

    return reduce(DataFrame.unionAll, found).where("part >= 0").groupBy("part").applyInArrow(add_up, STATE_SQL)


def _received(rows: list[dict], height: int) -> np.ndarray:
    """What :func:`_totals` sent to a bucket, by context."""
    parts = sorted((r for r in rows if r["part"] >= 0), key=lambda r: r["part"])
    return np.concatenate([np.zeros((height, 0), np.int64), *(_unpack(r["values"], "<i8").reshape(height, -1) for r in parts)], 1)


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", model: Model | None = None, sweeps: int = 4,
          burn_in: int = 3, bucket_bytes: int = 12 << 20) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity) for every row.

    Documents whose id has a CRC-32 with remainder 2 by 7 are held out from
    learning. ``score`` averages ``sweeps`` states after ``burn_in`` others. ``base_score`` is that of single words with one added to every count.
    """
    model = model or Model()
    rows = docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, -(-size // bucket_bytes))
    scratch = Scratch(docs.sparkSession, "language_model")
    cut = chunks(rows, buckets)
    cut = scratch.stage(cut.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_gathered, cut.schema), "pairs")
    free_shuffles(docs.sparkSession)
    known = cut.where("bucket >= 0").select("chunk", "bucket", "words", "runs", "contexts", "places", "taught").repartition(buckets, "bucket")
    stats = known.where("chunk < 0")

    def seat(rows: pa.Table) -> pa.Table:
        """The first state has one table for each dish."""
        dishes = Dishes(rows.to_pylist()[0])
        tables = np.ones(len(dishes.several), np.int64)
        values = np.stack([np.bincount(dishes.context, x, len(dishes.contexts)) for x in (dishes.count, dishes.count > 0)])
        return _state(rows["bucket"][0].as_py(), 0, dishes, tables, np.minimum(dishes.above(tables), 1), np.zeros(0), dishes.contexts, values, buckets)

    def sweep(number: int, parent: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(rows: pa.Table, back: pa.Table) -> pa.Table:
            dishes, got = Dishes(rows.to_pylist()[0]), back.to_pylist()
            old = next(r for r in got if r["part"] < 0)
            if number == 1:
                kinds = total = _received(got, 2)[1][dishes.shared]
            else:
                kinds = _unpack(old["values"], "<i8")
                total = kinds + _received(got, 1)[0]
            place = np.searchsorted(dishes.shared, dishes.context[dishes.several])
            tables, top = model.draw(dishes, _unpack(old["tables"], "<u4"), _unpack(old["top"], "<u4"), total[place], parent, number)
            more = np.bincount(place, tables - 1, len(dishes.shared))[None]
            return _state(old["bucket"], number, dishes, tables, top, kinds, dishes.contexts[dishes.shared], more, buckets)
        return run

    def sums(found: DataFrame) -> np.ndarray:
        return np.array([x or 0 for x in found.where("part < 0").select(*(F.sum(F.col("sums")[k]) for k in range(4))).first()], float)

    states = [scratch.stage(stats.groupBy("bucket").applyInArrow(seat, STATE_SQL), "sweep0")]
    parents = [sums(states[0])]
    for k in range(1, burn_in + sweeps + 1):
        back = _totals(states[-1:], [k - 1]).unionAll(states[-1].where("part < 0"))
        states.append(scratch.stage(stats.groupBy("bucket").cogroup(back.groupBy("bucket")).applyInArrow(
            sweep(k, parents[-1]), STATE_SQL), f"sweep{k}"))
        parents.append(sums(states[-1]))
        if 1 < k <= burn_in + 1:
            scratch.remove(f"sweep{k - 1}")
        free_shuffles(docs.sparkSession)
    kept = list(range(burn_in + 1, burn_in + sweeps + 1))

    def answer(table: pa.Table, back: pa.Table) -> pa.Table:
        rows, got = sorted(table.to_pylist(), key=lambda r: r["chunk"]), back.to_pylist()
        dishes = Dishes(rows[0])
        customers, kinds, *more = _received(got, 2 + sweeps)
        state = {r["sweep"]: r for r in got if r["part"] < 0}
        chance = sum(model.predict(dishes, _unpack(state[k]["tables"], "<u4"), _unpack(state[k]["top"], "<u4"), customers,
                                   kinds + x, parents[k]) for k, x in zip(kept, more, strict=True)) / sweeps
        uses = np.bincount(dishes.word, dishes.count)[dishes.word].astype("<i8")
        log, out = np.log10(chance).astype("<f4"), []
        for r in rows[1:]:
            own = np.cumsum(_unpack(r["places"], "<u4"))
            out.append({"chunk": r["chunk"], "bucket": r["bucket"], "log": _pack(log[own]), "known": _pack(uses[own])})
        return pa.Table.from_pylist(out, pa.schema([("chunk", pa.int64()), ("bucket", pa.int32()), ("log", pa.binary()), ("known", pa.binary())]))

    n, vocabulary = int(parents[0][3]), int(parents[0][2])

    def add_up(asked: pa.Table, answers: pa.Table) -> pa.Table:
        asked = {r["bucket"]: r for r in asked.to_pylist()}
        own = asked.pop(min(asked))
        ids, lengths = np.frombuffer(own["docs"], "<i8"), np.frombuffer(own["seen"], "<u4").astype(np.int64)
        totals = np.zeros((3, len(ids)))
        for r in answers.to_pylist():
            ask = asked[r["bucket"]]
            seen, doc, known = _unpack(ask["seen"], "<u4"), _unpack(ask["docs"], "<u4"), _unpack(r["known"], "<i8")
            for k, value in enumerate((_unpack(r["log"], "<f4"), np.log10((known + 1.0) / (n + vocabulary + 1)), known > 0)):
                totals[k] += np.bincount(doc, np.repeat(value, seen), len(ids))
        return pa.table({
            "doc_id": pa.array(ids, mask=np.frombuffer(own["runs"], np.uint8).astype(bool)),
            "held_out": np.frombuffer(own["taught"], np.uint8).astype(bool), "n_tokens": lengths,
            "n_known": totals[2].astype(np.int64), "train_tokens": np.full(len(ids), n), "base_score": totals[1],
            "score": totals[0], "perplexity": 10 ** (-totals[0] / lengths)})

    back = _totals([states[0], *(states[k] for k in kept)], [0, *kept])
    back = scratch.stage(reduce(DataFrame.unionAll, (states[k].where("part < 0") for k in kept), back), "totals")
    for k in (0, *kept):
        scratch.remove(f"sweep{k}")
    free_shuffles(docs.sparkSession)
    answers = scratch.stage(known.groupBy("bucket").cogroup(back.groupBy("bucket")).applyInArrow(
        answer, "chunk long, bucket int, log binary, known binary"), "answers")
    scratch.remove("totals")
    free_shuffles(docs.sparkSession)
    asked = cut.where("chunk >= 0").select("chunk", "bucket", "seen", "docs", F.when(F.col("bucket") < 0, F.col("taught")).alias("taught"),
                       F.when(F.col("bucket") < 0, F.col("runs")).alias("runs"))
    return asked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                "score double, perplexity double")


def language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document under the model and under smoothed single words."""
    return score(read(spark, sf_dir, "documents"))
