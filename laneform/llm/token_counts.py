"""Token counts without tokenizing: most words are known to be one token each.

Every string of the vocabulary is encoded once, alone, before the job starts. One
that comes out as a single token is a whole token: merging stays inside a pre-token,
so wherever that string is a pre-token, it counts one. Texts are parted in front of
each space with a word behind it, which always is a pre-token border, and then into
pre-tokens. Whole tokens are counted by look-up; only the rest is merged, each string
once as long as it is remembered.

A null text is an empty one and has no tokens. Repeated rows and null ids are counted
like others, each row for itself. A very long text is taken a million characters at a
time, up to the next such border.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laneform.llm.batches import slices
from laneform.tables import read

#: Pre-tokens of ASCII text. Other text goes to the library, as letters are added to Unicode every year.
PRE_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
WORD_STARTS = re.compile(r" (?=\S)")
_COUNTERS: dict[int, "TokenCounter"] = {}


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The strings of the vocabulary that are one token when encoded alone."""
    words = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    words = sorted({w for w in words if w and "�" not in w})
    return [w for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False), strict=True) if len(e.ids) == 1]


class TokenCounter(dict):
    """Number of tokens of every string met, the whole tokens from the start."""

    def __init__(self, spec: str, whole: list[str], most: int = 1_000_000, step: int = 1 << 20):
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = sorted((a["content"] for a in json.loads(spec)["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._whole, self._most, self._step = dict.fromkeys(whole, 1), most, step
        self.update(self._whole)

    def _merged(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        parts = PRE_TOKENS.findall(word) if word.isascii() else [word]
        n = sum(self._whole.get(p) or self._merged(p) for p in parts)
        if len(word) <= 64:
            if len(self) >= self._most:
                self.clear()
                self.update(self._whole)
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text. Special strings in it are one token each."""
        parts = self._special.split(text)
        n = len(parts) - 1
        for part in parts:
            start = 0
            while start < len(part):
                border = WORD_STARTS.search(part, start + self._step)
                stop = border.start() if border else len(part)
                first, *words = WORD_STARTS.split(part[start:stop])
                n += (self[first] if first else 0) + sum(self[" " + w] for w in words)
                start = stop
        return n


def check_kind(spec: str) -> None:
    """Raise unless the tokenizer merges bytes inside pre-tokens and takes special strings as they stand."""
    d = json.loads(spec)
    pre = d["pre_tokenizer"] or {}
    plain = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space", True)
    if not plain or d["normalizer"] or any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in d["added_tokens"]):
        raise ValueError("token counts need a byte-level tokenizer without normalizer, prefix space or stripping")


def count_tokens(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row; other columns play no part.

    ``tokenizer_path`` names a tokenizer file of the ``tokenizers`` library; ``over_limit``
    marks texts with more than ``limit`` tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    check_kind(spec)
    shared = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(Tokenizer.from_str(spec))))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value[0])
        if key not in _COUNTERS:
            _COUNTERS[key] = TokenCounter(*shared.value)
        counter = _COUNTERS[key]
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array([counter.count(t or "") for t in texts.to_pylist()], pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer() -> str:
    """The English byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return count_tokens(read(spark, sf_dir, "documents"), default_tokenizer())
