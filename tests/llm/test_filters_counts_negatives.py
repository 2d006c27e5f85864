"""Filter audit, token counts and hard negatives against brute force on small made-up rows."""

import random
import re
from itertools import permutations
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laneform.llm import filter_audit, hard_negatives, token_counts


def brute_audit(rows, labels):
    """All steps of all orders, one document at a time. ``rows``: (id, text, part)."""
    texts = [(-(1 << 63) if i is None else i, t or "", p or "") for i, t, p in rows]
    docs = {}
    for i, t, p in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), "D": re.search(r"[#$%&*|]", t),
                 "E": any(j < i and u == t for j, u, _ in texts)}
        docs.setdefault((i, p), set()).update(k for k, v in tests.items() if v)
    good, toxic = ({i for i, *x in labels if x[k] == 1} for k in range(2))
    out, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p in docs}:
            left = {i: f for (i, p), f in docs.items() if p == part}
            fails = list(left.values())
            for step, f in enumerate(order, 1):
                gone = {i for i, x in left.items() if f in x}
                left = {i: x for i, x in left.items() if i not in gone}
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                out[part, order, step] = [len(left), len(gone), sum(f in x for x in fails) - len(gone), sum(x == {f} for x in fails),
                                          len(gone & good), len(gone & toxic)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_equals_brute_force(spark):
    rnd = random.Random(5)
    words = ["a", "bc", "DE", "#f", "gh\x0bi", "日本", "\xa0", "x|y"] + [f"w{k}" for k in range(90)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([0, 3, 49, 50, 60, 200]))) for _ in range(40)] + ["", None, "word " * 3000]
    rows = [(i, rnd.choice(texts), rnd.choice(["s", "s", "t", None, ""])) for i in range(-60, 240)]
    rows += [(None, texts[0], "s"), (None, texts[1], "s"), (7, texts[2], "u"), (7, texts[3], "u"), rows[9], (1 << 62, texts[4], "t")]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 300, 2)] + [(4, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, fails int").repartition(3)
    marks = filter_audit.add_copies(filter_audit.judge(docs), filter_audit.COPIES, share=9)
    found = filter_audit.audit(marks, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), filter_audit.TEXT_FILTERS)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert got == brute_audit(rows, labels)


def test_filter_audit_of_nothing(spark, empty):
    marks = filter_audit.add_copies(filter_audit.judge(empty), filter_audit.COPIES)
    assert filter_audit.audit(marks, spark.createDataFrame([], "doc_id long, quality int, toxic int"), list("ABCDE")).count() == 0


def test_posting_lists_by_range_add_up(spark):
    marks = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("p").alias("part"), (F.col("id") % 4).cast("int").alias("fails"))
    lists = filter_audit.posting_lists(marks, spark.createDataFrame([], "doc_id long, quality int, toxic int"), 2, per_range=100).collect()
    assert len(lists) > 20 and sum(r.docs for r in lists) == 5000
    assert sorted(i for r in lists for i in r.lists[1]) == [i for i in range(5000) if i & 2]


def test_token_counts_equal_the_library(spark, docs, texts, empty):
    path = token_counts.default_tokenizer()
    library = Tokenizer.from_file(path)
    got = token_counts.count_tokens(docs.withColumn("n_tokens", F.lit("x")), path, limit=100).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts]
    assert sorted(map(tuple, got), key=str) == sorted(((*w, w[2] > 100) for w in want), key=str)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_token_counts_of_odd_strings():
    """Spaces of all kinds, contractions, letters new in Unicode and special strings, with borders at every few characters."""
    with open(token_counts.default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    library = Tokenizer.from_str(spec)
    counter = token_counts.TokenCounter(spec, token_counts.whole_tokens(library), most=51_000, step=5)
    rnd = random.Random(3)
    pieces = [*" \n\t\r\x0b\x1c\x85\xa0　'stl.,;a1Z日🙂\x00́՘", "<|endoftext|>", "  ", "'s", " the", " thelanguage"]
    for _ in range(5000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(0, 14)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_token_counts_refuse_other_tokenizers(spark, docs):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(docs, token_counts.default_tokenizer().replace("byte_bpe_50k", "word_bpe_49k"))


def brute_negatives(rows, every, positives, negatives):
    """Scores of all pairs, sorted. ``rows``: (id, components, label)."""
    rows = sorted({(i, label, tuple(floor(256 * x) for x in v)) for i, v, label in rows
                   if None not in (i, v, label) and all(x is not None and isfinite(x) for x in v)})
    anchors = {}
    for i, label, v in rows:
        if i % every == 0:
            anchors.setdefault(i, (label, v))
    out = []
    for i, (label, v) in anchors.items():
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, k) for j, k, w in rows if j != i)
        for p, j, _ in [x for x in scored if x[2] == label][:positives]:
            hits = [x for x in scored if x[2] != label and -30 * p <= -100 * x[0] <= -90 * p]
            out += [(i, j, r, h, -p, -n) for r, (n, h, _) in enumerate(hits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample", [40, 4096])
def test_hard_negatives_equal_brute_force(spark, sample):
    rnd = random.Random(8)
    centres = [[rnd.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    rows = []
    for i in range(900):
        c = rnd.randrange(7)
        rows.append((i, [x + rnd.gauss(0, 0.3) for x in centres[c]], c if i % 5 else rnd.randrange(7)))
    rows += [(i, rows[3][1], 2) for i in range(900, 1200)]  # one very common vector
    rows += [rows[20], (40, rows[41][1], 3), (1201, None, 1), (1202, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (1203, [float("nan")] * 6, 1),
             (1204, rows[5][1], None), (None, rows[5][1], 1), (1220, [0.0] * 6, 1), (1240, [0.5], 2), (1241, [float("inf")], 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, id string").repartition(3)
    found = hard_negatives.mine(table, F.col("id") % 20 == 0, positives=3, negatives=4, sample=sample, batch=25)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, 20, 3, 4)


def test_hard_negatives_of_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(none, F.col("id") % 2 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], none.schema)
    assert hard_negatives.mine(alone, F.col("id") % 2 == 0).count() == 0


def test_tree_leaves_subtrees_out():
    """Clusters far apart: an anchor reaches few leaves, and all rows in its window are in them."""
    rnd = np.random.default_rng(4)
    rows = np.round(np.repeat(rnd.normal(0, 900, (20, 8)), 100, 0) + rnd.normal(0, 9, (2000, 8)))
    tree = hard_negatives.Tree(rows[::4])
    leaves = tree.place(rows, widen=True)
    length = (rows * rows).sum(1)
    scores = rows[:50] @ rows.T
    low, high = np.sort(scores, 1)[:, [-40, -1]].T
    reach = tree.reach(rows[:50], low, high, length.min(), length.max())
    assert all(a in reach[leaves[x]] for a, x in zip(*np.nonzero(scores >= low[:, None])))
    assert sum(map(len, reach.values())) < 0.8 * 50 * tree.leaves
