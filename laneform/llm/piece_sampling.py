"""Sampled segmentations of texts into the pieces of a SentencePiece model.

All ways to cut a word into pieces form a lattice. A forward pass sums up the
weights of all ways to reach each character; pieces are then drawn backwards from
the end in proportion to those sums. The draws depend only on the row's key, the
word's place and the seed, so a row is cut alike wherever and whenever it is
encoded. Distinct words are laid out once for each few megabytes of text and all
their occurrences drawn together.

No piece spans a space, and words are taken by 32 characters. What the vocabulary
lacks becomes byte pieces, so decoding returns every text exactly. A null text is
an empty one, a null key counts as 0, and repeated rows are cut alike.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform.llm.batches import slices
from laneform.tables import read

UNIT = re.compile(r" ?[^ \n]{1,32}| |\n")
MARK = 0x2581  # how pieces write a space
LOST = 0x110000  # a character that no piece holds
STEP = np.uint64(0x9E3779B97F4A7C15)
SLOTS = 22


def _mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Pieces:
    """A model's vocabulary, laid out for looking up many strings at once."""

    def __init__(self, model: bytes, sharpness: float = 1.0):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.byte = np.zeros(256, np.int32)
        self.text = [b""] * len(ids)
        plain = []
        for i in ids:
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.text[i] = bytes([int(piece[3:5], 16)])
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)) and "▁" not in piece[1:]:
                self.text[i] = piece.replace("▁", " ").encode()
                plain.append((i, piece))
        self.longest = max(len(p) for _, p in plain)
        keys = np.zeros(len(plain), np.uint64)
        for k, (_, p) in enumerate(plain):
            for c in p:
                keys[k:k + 1] = keys[k:k + 1] * STEP + np.uint64(ord(c) + 1)  # no character adds 0, so U+0000 counts
        # Vocabularies list their pieces from the most to the least frequent.
        self.weight = np.zeros(len(ids) + 1)
        self.weight[[i for i, _ in plain]] = (np.arange(len(plain)) + 10.0) ** -sharpness / 10
        self.keys = np.r_[keys, np.uint64(0)]
        self.ids = np.array([*(i for i, _ in plain), len(ids)], np.int32)
        self.tables, left = [], np.arange(len(plain))
        while len(left):
            slot = self._slot(_mix(keys[left]), len(self.tables))
            table = np.full(1 << SLOTS, len(plain), np.int32)
            table[slot] = left
            self.tables.append(table)
            left = left[table[slot] != left]

    @staticmethod
    def _slot(mixed: np.ndarray, table: int) -> np.ndarray:
        """Each further table takes other bits, for the few keys that met in the one before."""
        return (mixed << np.uint64(11 * table % 42) >> np.uint64(64 - SLOTS)).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The id of each hashed string, or the size of the vocabulary."""
        out, mixed = np.full(keys.shape, len(self.text), np.int32), _mix(keys)
        for k, table in enumerate(self.tables):
            at = table[self._slot(mixed, k)]
            hit = self.keys[at] == keys
            out[hit] = self.ids[at[hit]]
        return out

    def lattice(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lengths, piece ids by (unit, end, length) and cumulated shares of the ways to reach each end."""
        codes = np.array(units).view(np.uint32).reshape(len(units), -1)
        size = np.fromiter(map(len, units), np.int64, len(units))
        codes = np.where(codes == MARK, LOST, np.where(codes == 32, MARK, codes)).astype(np.uint64) + np.uint64(1)
        n, width = codes.shape
        most = min(width, self.longest)
        piece = np.full((n, width + 1, most), -1, np.int32)
        share = np.zeros((n, width + 1, most))
        key = np.zeros((n, width), np.uint64)
        for size_ in range(1, most + 1):
            key = key[:, :width - size_ + 1] * STEP + codes[:, size_ - 1:]
            piece[:, size_:, size_ - 1] = self.find(key)
            share[:, size_:, size_ - 1] = self.weight[piece[:, size_:, size_ - 1]]
        lone = share[:, 1:, 0] == 0
        share[:, 1:, 0][lone] = 1e-7
        piece[:, 1:, 0][lone] = -1
        ways = np.zeros((n, width + 1))
        ways[:, 0] = 1
        for end in range(1, width + 1):
            reach = min(end, most)
            share[:, end, :reach] *= ways[:, end - reach:end][:, ::-1]
            ways[:, end] = share[:, end].sum(1)
        share /= np.maximum(ways, 1e-300)[:, :, None]
        share = np.cumsum(share, 2, np.float32)
        share[share == share[:, :, -1:]] = 1  # rounded sums can stay below 1, where a draw would find no piece
        return size, piece, share

    def sample(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """The piece ids drawn for each text."""
        found = [UNIT.findall(" " + t) for t in texts]
        count = np.fromiter(map(len, found), np.int64, len(found))
        known: dict[str, int] = {}  # pandas would take strings that differ after U+0000 for equal
        code = np.fromiter((known.setdefault(u, len(known)) for f in found for u in f), np.int64, int(count.sum()))
        units = list(known)
        row = np.repeat(np.arange(len(texts)), count)
        place = np.arange(len(code)) - np.repeat(np.cumsum(count) - count, count)
        seed = _mix(seeds[row] + place.astype(np.uint64) * STEP)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        rank = np.argsort(lengths, kind="stable")
        turn = np.argsort(np.argsort(rank)[code], kind="stable")  # occurrences by length of unit
        drawn, number = [], np.zeros(len(code), np.int64)
        begin = 0
        by_rank = np.searchsorted(np.argsort(rank)[code][turn], np.arange(len(units) + 1))
        while begin < len(rank):
            wide = int(lengths[rank[begin]])
            stop = min(int(np.searchsorted(lengths[rank], wide + wide // 4, "right")), begin + 200_000 // (wide + 1) + 1)
            some = rank[begin:stop]
            size, piece, share = self.lattice([units[i] for i in some])
            at = turn[by_rank[begin]:by_rank[stop]]
            unit = np.repeat(np.arange(stop - begin), np.diff(by_rank[begin:stop + 1]))
            end, step = size[unit], 0
            while len(at):
                u = (_mix(seed[at] + end.astype(np.uint64)) >> np.uint64(11)) * 2.0 ** -53
                pick = np.minimum((share[unit, end] <= u[:, None]).sum(1), np.minimum(end, share.shape[2]) - 1)
                drawn.append((at, step, piece[unit, end, pick], end - pick - 1))
                number[at] += 1
                end = end - pick - 1
                more = end > 0
                at, unit, end, step = at[more], unit[more], end[more], step + 1
            begin = stop
        last = np.cumsum(number)
        ids, where = np.zeros(int(last[-1]) if len(last) else 0, np.int32), np.zeros(int(last[-1]) if len(last) else 0, np.int8)
        for at, step, got, offset in drawn:
            ids[last[at] - 1 - step], where[last[at] - 1 - step] = got, offset
        bounds = np.r_[0, last][np.r_[0, np.cumsum(count)]]
        lost = np.flatnonzero(ids < 0)
        if len(lost):  # these characters are spelt out in bytes
            owner = np.searchsorted(last, lost, "right")
            spelt = [units[code[o]][w].encode("utf-8", "surrogatepass") for o, w in zip(owner.tolist(), where[lost].tolist(), strict=True)]
            width = np.ones(len(ids), np.int64)
            width[lost] = np.fromiter(map(len, spelt), np.int64, len(spelt))
            full = np.repeat(ids, width)
            full[full < 0] = self.byte[np.frombuffer(b"".join(spelt), np.uint8)]
            ids, bounds = full, np.r_[0, np.cumsum(width)][bounds]
        return np.split(ids, bounds[1:-1])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def encode(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text", seed: int = 0,
           sharpness: float = 1.0) -> DataFrame:
    """(doc_id, n_pieces, pieces, lossless) for every row; ``lossless`` tells that decoding gave the text back.

    The model is read once, here, and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value, sharpness)
        for batch in slices(batches, "text", 6 << 20):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            keys = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            ids = pieces.sample(texts, _mix(keys + np.uint64(seed) * STEP))
            ends = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))),
                 pa.array([pieces.decode(x) == t for x, t in zip(ids, texts, strict=True)])],
                ["doc_id", "n_pieces", "pieces", "lossless"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.when(F.col(doc_id).isNull(), F.lit(0)).otherwise(F.xxhash64(doc_id)).alias("key")).mapInArrow(
        run, f"doc_id {kind}, n_pieces long, pieces array<int>, lossless boolean")


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_sampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return encode(read(spark, sf_dir, "documents"), default_model())
