"""Archives, training shards, piece sampling and the language model: exact round trips and held-out accuracy."""

import gzip
import hashlib
import os
import zlib
from collections import Counter, defaultdict
from datetime import datetime
from math import isclose, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laneform.llm import language_model, piece_sampling, training_shards, warc_archive


def test_archives_return_every_payload(spark, tmp_path):
    big = "é\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n" * 40
    rows = [(3, "http://a", big), (1, "u v", "short"), (2, None, "short"), (5, "b", big), (5, "b", big), (4, "c", None), (None, "d", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc_archive.write_archives(warc_archive.records(pages, chunk_chars=100), str(tmp_path / "a"))
    got = warc_archive.read_archives(spark, str(tmp_path / "a")).collect()
    last = (1 << 63) - 1
    want = Counter()
    for i, _, t in rows:
        raw, again = (t or "").encode(), t == big and i != 3
        want[last if i is None else i, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", 3 if again else None] += 1
    assert Counter(tuple(r)[:5] for r in got) == want
    assert all(r.payload_digest == r.declared_digest for r in got)


def test_archive_records_have_the_fields_that_the_format_demands(spark, tmp_path):
    rows = [(1, "http://a", "x" * 250), (2, "http://b", "x" * 250), (3, "http://c", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc_archive.write_archives(warc_archive.records(pages, chunk_chars=100), str(tmp_path / "a"))
    found = {}
    for file in (tmp_path / "a").glob("part*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(x.split(": ", 1) for x in lines)
            size = int(fields["Content-Length"])
            assert version == "WARC/1.1" and data[size:size + 4] == b"\r\n\r\n"
            assert datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
            found[fields["WARC-Record-ID"]], data = fields, data[size + 4:]
    assert [found[f"<urn:page:{i}>"]["WARC-Type"] for i in (1, 2, 3)] == ["response", "revisit", "response"]
    assert found["<urn:page:2>"]["WARC-Profile"] == warc_archive.SAME_PAYLOAD
    parts = [found[f"<urn:page:{i}>"] for i in ("1", "1:2", "1:3")]
    assert [x["WARC-Segment-Number"] for x in parts] == ["1", "2", "3"] and len(found) == 5
    assert [x.get("WARC-Segment-Total-Length") for x in parts] == [None, None, "250"]
    assert [x.get("WARC-Segment-Origin-ID") for x in parts] == [None, "<urn:page:1>", "<urn:page:1>"]
    assert "WARC-Segment-Number" not in found["<urn:page:3>"]


def test_slots_are_a_permutation():
    for total in (1, 2, 3, 1000, 4097):
        assert sorted(training_shards.slots(np.arange(total), total, 7)) == list(range(total))
    assert list(training_shards.slots(np.arange(1000), 1000, 7)) != list(training_shards.slots(np.arange(1000), 1000, 8))


def test_shards_hold_every_document_in_order(spark, docs, texts, empty, tmp_path):
    path = str(tmp_path / "s")
    total = training_shards.write_shards(docs, training_shards.default_ranks(), path, length=16, per_shard=64)
    rows = training_shards.read_shards(spark, path, length=16).collect()
    assert sorted(r.slot for r in rows) == list(range(total)) and all(r.slot // 64 == r.shard for r in rows)
    with open(training_shards.default_ranks(), "rb") as f:
        words = training_shards.WordTokens(f.read())
    encode = lambda text: words.encode(text).tolist()
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.part):
        got[r.doc_id] += r.tokens
    for i, t in texts:
        assert Counter(got[i]) == Counter((encode(t or "")) * (2 if i == 9 else 1))
        assert i == 9 or got[i] == encode(t or "")
    shard = tmp_path / "s" / "shard=1"
    (file,) = [f for f in os.listdir(shard) if f.startswith("part")]
    with open(shard / file, "rb") as f:  # the record of slot 70 by its place alone
        f.seek(6 * (training_shards.HEAD.itemsize + 33))
        assert np.frombuffer(f.read(24), training_shards.HEAD)["slot"][0] == 70
    assert training_shards.write_shards(empty, training_shards.default_ranks(), str(tmp_path / "e")) == 0


def test_texts_parted_at_spaces_have_the_tokens_of_whole_ones():
    with open(training_shards.default_ranks(), "rb") as f:
        words = training_shards.WordTokens(f.read())
    rng = np.random.default_rng(3)
    for letters in (" \n\t\ra1.", "  \n\u00a0\u3000b's\u00e9", " \x1c\x85 a\r\n"):
        texts = ["".join(rng.choice(list(letters), rng.integers(12))) for _ in range(3000)]
        tokens, number = words.tokens(pa.array(texts))
        assert [x.tolist() for x in np.split(tokens, np.cumsum(number)[:-1])] == [words.encode(t).tolist() for t in texts]
        assert list(words.counts(pa.array(texts))) == list(number)


def test_sampled_pieces_are_lossless_and_repeatable(docs, texts, empty):
    model = piece_sampling.default_model()
    first = {(r.doc_id, r.n_pieces): r for r in piece_sampling.encode(docs, model, sharpness=0.3).collect()}
    again = piece_sampling.encode(docs.repartition(1), model, sharpness=0.3).collect()
    assert len(again) == len(texts) and all(r.lossless for r in again)
    assert all(first[r.doc_id, r.n_pieces].pieces == r.pieces for r in again)
    other = piece_sampling.encode(docs.where("doc_id = 7"), model, seed=1, sharpness=0.3).first()
    assert other.pieces != next(r.pieces for r in again if r.doc_id == 7)
    assert piece_sampling.encode(empty, model).count() == 0


def test_null_characters_before_letters_are_kept():
    with open(piece_sampling.default_model(), "rb") as f:
        pieces = piece_sampling.Pieces(f.read())
    texts = ["\x00a", "x \x00the \x00\x00and", "a\x00b\x00"]
    assert [pieces.decode(x) for x in pieces.sample(texts, np.arange(3, dtype=np.uint64))] == texts


def test_pieces_are_drawn_by_weight():
    with open(piece_sampling.default_model(), "rb") as f:
        pieces = piece_sampling.Pieces(f.read(), sharpness=0.2)
    _, piece, share = pieces.lattice([" the"])
    drawn = Counter(len(x) for x in pieces.sample(["the"] * 20000, np.arange(20000, dtype=np.uint64)))
    whole = 1 - share[0, 4, 2]  # the chance of one piece for all four characters
    assert piece[0, 4, 3] < len(pieces.text) and isclose(drawn[1] / 20000, whole, abs_tol=0.02)


def test_every_draw_finds_a_piece(texts):
    """Draws are below 1, but those close to 1 are too rare to meet in a small text."""
    with open(piece_sampling.default_model(), "rb") as f:
        pieces = piece_sampling.Pieces(f.read())
    words = sorted({" " + w for _, t in texts for w in (t or "").split() if len(w) < 20})
    size, piece, share = pieces.lattice(words)
    for end in range(1, int(size.max()) + 1):
        own = np.flatnonzero(size >= end)
        pick = (share[own, end] <= np.array([1 - 2.0 ** -53])).sum(1)
        assert (pick < min(end, share.shape[2])).all() and (piece[own, end, pick] < len(pieces.text)).all()


def test_language_model_beats_single_words(spark, docs, texts, empty):
    rng = np.random.default_rng(3)
    state, rows = 0, []
    for i in range(400):  # each word allows only a few next ones
        words = []
        for _ in range(60):
            state = (state * 7 + int(rng.integers(0, 3))) % 97
            words.append(f"w{state}")
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = language_model.score(table).collect()
    counts = Counter(w for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2 for w in [*t.split(), "\n"])
    n = sum(counts.values())
    for r in got:
        base = sum(log10((counts[w] + 1) / (n + len(counts) + 1)) for w in [*rows[r.doc_id][1].split(), "\n"])
        assert isclose(r.base_score, base, rel_tol=1e-9) and r.n_tokens == 61 and r.train_tokens == n
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    odd = language_model.score(docs).collect()
    assert len(odd) == len(texts) and all(np.isfinite(r.score) and r.score < 0 for r in odd)
    assert language_model.score(empty).count() == 0


def test_each_previous_word_is_a_context_of_its_own(spark):
    rng = np.random.default_rng(4)
    after, rows = rng.permutation(3000), []
    for i in range(600):  # each of 3,000 words has one next word
        words = [int(rng.integers(0, 3000))]
        while len(words) < 60:
            words.append(int(after[words[-1]]))
        rows.append((i, " ".join(f"w{w}" for w in words)))
    held = [r for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.held_out]
    assert sum(r.score for r in held) > -0.5 * sum(r.n_tokens for r in held)


def test_word_pairs_take_few_bytes(spark):
    """The pairs of a corpus are kept in a few bytes each, and come back unchanged."""
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"w{int(w)}" for w in rng.integers(0, 500, 400))) for i in range(200)]
    found = language_model.chunks(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 2).where("bucket >= 0").collect()
    pairs = sum(int(language_model._unpack(r.runs, "<u4").sum()) for r in found)
    assert pairs == len({p for _, t in rows for p in zip(["\n", *t.split()], [*t.split(), "\n"], strict=True)})
    assert sum(len(x) for r in found for x in (r.words, r.runs, r.contexts, r.places, r.taught)) < 4 * pairs
    numbers = np.array([0, 1, 2**40, 7], "<u8")
    assert (language_model._unpack(language_model._pack(numbers), "<u8") == numbers).all()


def test_word_pairs_are_kept_once_for_all_chunks(spark):
    """A pair that many chunks of documents have is stored once, and each chunk finds its own pairs again."""
    texts = ["a b c a b", "b c d", "a b c a b"]
    found = language_model.chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), 1, size=1)
    rows = found.union(found.selectExpr("chunk + 1000", *found.columns[1:])).where("bucket = 0").toArrow()
    before = [np.repeat(language_model._unpack(r["words"], "<u8"), language_model._unpack(r["runs"], "<u4")) for r in rows.to_pylist()]
    pairs, *chunks = language_model._gathered(rows).to_pylist()
    dishes = language_model.Dishes(pairs)
    assert len(dishes.count) == len({p for t in texts for p in zip(["\n", *t.split()], [*t.split(), "\n"], strict=True)})
    for words, r in zip(before, chunks, strict=True):
        assert (dishes.names[dishes.word[np.cumsum(language_model._unpack(r["places"], "<u4"))]] == words).all()


def test_table_counts_follow_their_distribution():
    seating, rng = language_model.Seating(0.5), np.random.default_rng(1)
    # Two customers share a table with weight 1 - 0.5 against the weight of a new one.
    drawn = seating.draw(rng, np.full(20000, 2), np.full(20000, 1.0))
    assert isclose((drawn == 2).mean(), 1 / 1.5, abs_tol=0.02)
    many = seating.draw(rng, np.full(200, 10**7), np.full(200, 5.0))
    assert (many >= 1).all() and (many < 10**5).all()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns(spark, docs, empty, tmp_path, name, stage):
    spark.createDataFrame([(1, "no such words anywhere in here")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    wide = docs.withColumn("quality", F.lit("mine"))
    out = stage(spark, wide, str(tmp_path))
    assert out.columns == wide.columns and {r.quality for r in out.collect()} == {"mine"}
    assert stage(spark, empty, str(tmp_path)).count() == 0
