"""Search for credentials in texts.

Fixed patterns find assignments to secret names, access keys and long hexadecimal
runs. On top of them every value in a credential context is rated by how many
guesses an attacker needs: the cheapest way to cut it into words, dates, repeats,
keyboard walks and spans to be tried by brute force. Values that cost enough are
reported as spans of their own, of kind ``guess``.

Words are ranked by how many of the texts have them, so the ordinary words of any
language that the texts are written in are cheap. What stands in a credential
context is not counted: a credential does not make itself a word.

A null text holds no secrets. Repeated rows are scanned alike; texts of any length
are scanned whole.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform.llm.batches import slices
from laneform.tables import Scratch, read

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A name that introduces a credential, then what follows it up to white space or a quote.
CONTEXT = re.compile(r"""(?:password|passwd|passphrase|pwd|secret|token|credentials?|bearer|(?:api|access|private)[ _-]?key)"""
                     r"""["']?\x20*(?:[:=]|\x20is\x20|(?<=bearer)\x20)\x20*["']?([^\s"'<>,;]{6,})""", re.I | re.A)
KINDS = ("assign", "access", "hex", "guess")
#: Words that people put into passwords, most frequent first.
COMMON = """password admin welcome login letmein monkey dragon master secret shadow sunshine princess football
baseball superman batman trustno test guest user root changeme default hello freedom whatever summer winter spring
autumn love money computer internet server example sample dummy token your my the none null true false key""".split()
RANK = {w: i + 1 for i, w in enumerate(COMMON)}
WORD = re.compile(r"[^\W\d_]{3,}")
LONGEST = 32  # letters of a word
ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEXT = {a + b for row in ROWS for a, b in zip(row, row[1:])} | {b + a for row in ROWS for a, b in zip(row, row[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
BRUTE = 1.0  # powers of ten for each character that fits no pattern


def word_ranks(docs: DataFrame, text: str = "text", most: int = 100_000, least: int = 3) -> dict[str, int]:
    """Ranks, from 1, of the ``most`` words that the most texts have, and at least ``least``; passwords' words keep a better rank.

    The lists of all partitions are merged in a task, so only these words, a few megabytes at most, reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(count.keys(), pa.string()), pa.array(count.values(), pa.int64())], ["word", "n"])
            count.clear()
            return out

        for batch in slices(batches, "text"):
            for x in batch.column("text").to_pylist():
                count.update({w for w in WORD.findall(CONTEXT.sub(" ", x or "").lower()) if len(w) <= LONGEST})
            if len(count) > 500_000:
                yield flush()
        yield flush()

    counts = docs.selectExpr(f"`{text}` text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = Scratch(docs.sparkSession, "word_ranks").stage(
        counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(most), "top").collect()
    ranks = {row.word: i + 1 for i, row in enumerate(sorted(top, key=lambda row: (-row.n, row.word)))}
    return ranks | {w: min(i, ranks.get(w, i)) for w, i in RANK.items()}


def guess_cost(value: str, ranks: dict[str, int] = RANK) -> float:
    """The log10 of the guesses that the cheapest segmentation of ``value`` needs.

    Repeats and keyboard walks extend from the state before them, so the time is
    proportional to the length of the value.
    """
    low, n = value.lower(), len(value)
    best = [0.0] * (n + 1)
    ends: dict[int, list[tuple[int, float]]] = {}
    for m in DATE.finditer(value):
        ends.setdefault(m.end(), []).append((m.start(), 4.3))
    repeat = walk = 0  # where the run of equal or of neighbouring characters that ends here began
    for i in range(1, n + 1):
        cost = best[i - 1] + BRUTE
        for k in range(max(0, i - LONGEST), i - 1):
            rank = ranks.get(low[k:i])
            if rank:
                cost = min(cost, best[k] + math.log10(rank) + (0.0 if low[k:i] == value[k:i] else 0.3) + 0.3)
        for k, price in ends.get(i, ()):
            cost = min(cost, best[k] + price)
        if i > 1 and value[i - 1] != value[i - 2]:
            repeat = i - 1
        if i > 1 and low[i - 2:i] not in NEXT:
            walk = i - 1
        if i - repeat >= 3:
            cost = min(cost, best[repeat] + BRUTE + math.log10(i - repeat))
        if i - walk >= 3:
            cost = min(cost, best[walk] + 1.7 + math.log10(i - walk))
        best[i] = cost
    return best[n]


def spans_of(text: str | None, min_cost: float = 8.0, ranks: dict[str, int] = RANK) -> list[tuple[int, int, int]]:
    """(start, index into KINDS, end) of every secret, by start and then kind, in characters."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if guess_cost(m[1], ranks) >= min_cost]
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_cost: float = 8.0) -> DataFrame:
    """Per row: counts by kind, a digest of the spans the patterns found, and all spans as ``kind:start:end``."""
    schema = pa.schema([("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                        ("base_sha256", pa.string()), ("spans", pa.string()), ("n_guess", pa.int64())])
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for x in batch.column("text").to_pylist():
                spans = spans_of(x, min_cost, ranks.value)
                count = [sum(k == kind for _, k, _ in spans) for kind in range(4)]
                base = _joined([s for s in spans if s[1] < 3])
                rows.append((*count[:3], hashlib.sha256(base.encode()).hexdigest(), _joined(spans), count[3]))
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, schema.types, strict=True))],
                ["doc_id", *schema.names])

    return docs.selectExpr(f"`{doc_id}` doc_id", f"`{text}` text").mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
             "base_sha256 string, spans string, n_guess long")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document."""
    return scan(read(spark, sf_dir, "documents"))
