"""Token sequences written in training order as files with records of one fixed size.

Documents are tokenized and cut into sequences. A keyed Feistel network permutes
the sequence numbers; where it leaves their range it is applied again until it
returns, so every sequence gets a slot of its own in one global order that nobody
has to store. The order is range-partitioned into shards. A record's place follows
from its slot alone, so a reader resumes at any slot by seeking.

The input is read twice, first to count the sequences of each partition; a
partition that changes in between stops the job. A null text is an empty one; an
empty text still has one, empty, sequence, and repeated rows are written each for
itself. A null id is written as the smallest number and read back as null.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform.llm.batches import slices
from laneform.tables import Scratch, read

#: How this vocabulary parts text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WHITE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: A space that may share a token with the white space before it, and words that begin or end in white space or are empty.
JOINED = rf"{_WHITE} (?:{_WHITE}|\z)"
EDGED = rf"\A(?:{_WHITE}|\z)|{_WHITE}\z"
HEAD = np.dtype([("slot", "<i8"), ("doc_id", "<i8"), ("part", "<i4"), ("n_tokens", "<i4")])
NO_ID = -(1 << 63)
RUN = 32 << 20  # bytes of text whose distinct words are looked up together
_WORDS: dict[str, "WordTokens"] = {}


class WordTokens:
    """Tokenizes many texts at once, each distinct word a single time."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("shards", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._width = np.zeros(max(table.values()) + 1, np.int64)
        self._width[list(table.values())] = list(map(len, table))

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text).astype("<u2")

    def parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of the distinct parts of all texts, how many each part has, the part at each place, and where each text begins.

        A text parts before its spaces, as tokens never reach over these, unless white space stands on
        both sides of one; such a text is a single part.
        """
        whole = pc.match_substring_regex(texts, JOINED)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        start = split.offsets.to_numpy()[:-1]
        firsts = [t if w else t.partition(" ")[0] for t, w in zip(texts.to_pylist(), whole.to_pylist(), strict=True)]
        later = np.ones(len(split.values), bool)
        later[start] = False
        words = split.values.filter(pa.array(later)).dictionary_encode()
        part = np.zeros(len(later), np.int32)
        part[later] = words.indices.to_numpy()
        part[start] = len(words.dictionary) + np.arange(len(firsts))
        # Words that neither begin nor end in white space cannot affect each other, so they are encoded in one go.
        edged = pc.match_substring_regex(words.dictionary, EDGED)
        plain = words.dictionary.filter(pc.invert(edged))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(plain)], plain), " ")[0].as_py()
        tokens = self.encode(" " + joined if len(plain) else "")
        ends = np.searchsorted(np.cumsum(self._width[tokens]), np.cumsum(pc.binary_length(plain).to_numpy().astype(np.int64) + 1)) + 1
        others = [self.encode(" " + w) for w in words.dictionary.filter(edged).to_pylist()]
        others += map(self.encode, firsts)
        order = np.argsort(edged.to_numpy(zero_copy_only=False), kind="stable")
        place = np.r_[np.argsort(order), len(order) + np.arange(len(firsts))].astype(np.int32)
        return (np.concatenate([tokens, *others]), np.r_[np.diff(np.r_[0, ends]), np.fromiter(map(len, others), np.int64, len(others))],
                place[part], start)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many tokens each text has."""
        _, size, part, start = self.parts(texts)
        return np.add.reduceat(size[part], start)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in a row, and how many each text has."""
        found, size, part, start = self.parts(texts)
        number = size[part]
        at = np.repeat(((np.cumsum(size) - size)[part] - np.cumsum(number) + number).astype(np.int32), number)
        at += np.arange(len(at), dtype=np.int32)
        return found[at], np.add.reduceat(number, start)


def _words(ranks: bytes) -> WordTokens:
    """The worker's word store, which later tasks use again."""
    key = str(hash(ranks))
    if key not in _WORDS:
        _WORDS[key] = WordTokens(ranks)
    return _WORDS[key]


def slots(numbers: np.ndarray, total: int, key: int, rounds: int = 4) -> np.ndarray:
    """A permutation of 0..total-1 that ``key`` selects, applied to ``numbers``."""
    half = max(1, (max(1, total - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for r in range(rounds):
            x = (right + np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x ^ (x >> np.uint64(32))) & low)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def write_shards(docs: DataFrame, ranks_path: str, path: str, doc_id: str = "doc_id", text: str = "text",
                 length: int = 512, per_shard: int = 8192, key: int = 1) -> int:
    """Write all sequences of up to ``length`` tokens below ``path``; return how many there are.

    Shard ``k`` is the one file in ``shard=k`` and holds slots from ``k * per_shard``
    on. A record is the header HEAD, ``length`` 16-bit tokens, zeros behind the last,
    and a line feed.
    """
    spark = docs.sparkSession
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def sequences(number: np.ndarray) -> np.ndarray:
        return np.maximum(1, -(-number // length))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(ranks.value)
        n = sum(int(sequences(words.counts(batch.column("text"))).sum()) for batch in slices(batches, "text", RUN))
        yield pa.RecordBatch.from_pylist([{"task": TaskContext.get().partitionId(), "n": n}])

    sizes = dict(rows.mapInArrow(count, "task long, n long").collect())  # one number for each partition
    order = sorted(sizes)
    starts = dict(zip(order, np.cumsum([0, *(sizes[k] for k in order)]).tolist(), strict=False))
    total = sum(sizes.values())

    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, words = TaskContext.get().partitionId(), _words(ranks.value)
        at = starts[task]
        for batch in slices(batches, "text", RUN):
            tokens, number = words.tokens(batch.column("text"))
            n = sequences(number)
            rows = np.zeros(int(n.sum()), np.dtype([("head", HEAD), ("tokens", "<u2", length)]))
            head = rows["head"]
            head["slot"] = slots(np.arange(at, at + len(rows)), total, key)
            head["doc_id"] = np.repeat(batch.column("doc_id").to_numpy(), n)
            head["part"] = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
            head["n_tokens"] = np.minimum(length, np.repeat(number, n) - head["part"] * length)
            rows["tokens"][np.arange(length) < head["n_tokens"][:, None]] = tokens
            at += len(rows)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.itemsize
            records = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(head["slot"].copy()), records], ["slot", "record"])
        if at != starts[task] + sizes[task]:
            raise RuntimeError(f"partition {task} changed between counting and writing; store the input first")

    laid = rows.mapInArrow(laid_out, "slot long, record binary").withColumn("shard", F.floor(F.col("slot") / per_shard))
    # Slots are dense, so the ranges follow from their number; sampling them would tokenize everything once more.
    shards = max(1, -(-total // per_shard))
    tasks = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    laid.repartitionById(tasks, F.floor(F.col("shard") * tasks / shards).cast("int")).sortWithinPartitions("shard", "slot").select(
        "shard", F.col("record").cast("string").alias("value")).write.partitionBy("shard").text(path)
    return total


def read_shards(spark: SparkSession, path: str, length: int = 512, from_shard: int = 0) -> DataFrame:
    """(slot, shard, doc_id, part, n_tokens, tokens) of the shards from ``from_shard`` on."""
    record = np.dtype([("head", HEAD), ("tokens", "<u2", length), ("end", "u1")])
    files = spark.read.format("binaryFile").load(path).where(F.col("shard") >= from_shard).select("shard", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                rows = np.frombuffer(content.as_buffer(), record)
                head = rows["head"]
                used = np.arange(length) < head["n_tokens"][:, None]
                ends = np.r_[0, np.cumsum(head["n_tokens"])].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(head["slot"].copy()), pa.array(np.full(len(rows), shard, np.int64)),
                     pa.array(head["doc_id"].copy(), mask=head["doc_id"] == NO_ID), pa.array(head["part"].copy()),
                     pa.array(head["n_tokens"].copy()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(rows["tokens"][used].astype(np.int32)))],
                    ["slot", "shard", "doc_id", "part", "n_tokens", "tokens"])

    return files.mapInArrow(run, "slot long, shard long, doc_id long, part int, n_tokens int, tokens array<int>")


def default_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents in training order and read back what every record holds."""
    path = Scratch(spark, "shards").path("tokens")
    write_shards(read(spark, sf_dir, "documents"), default_ranks(), path)
    return read_shards(spark, path)
