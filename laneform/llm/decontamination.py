"""Benchmark passages inside training documents, found with a positional inverted index.

The index holds a posting (term, document, position) for every training word that
occurs in the benchmark. Each passage is looked up by its rarest words first:
their postings, moved by the words' offsets, must agree on where the passage would
start. Only starts on which the two rarest words agree are compared word by word
with the index. With ``slack`` words may be displaced by that many places, which
finds passages with a word put in; one that lacks a word is found by the runs left whole.

All steps are joins and aggregates over columns. Null texts have no words. Rows of
documents are told apart even if their ids repeat or are null; repeated benchmark
items count each for itself, by id. Benchmark rows without id take part in hits,
not in lists of ids.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneform.tables import Scratch, broadcast_if_small, read

#: Everything in ASCII but digits and small letters parts words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; there may be empty ones at either end."""
    low = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(low, BETWEEN)


def posted(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(key, pos, word), positions counted from 0 over the words that are not empty."""
    words = rows.select(key, words_of(F.col(text)).alias("words"))
    # Only the first piece can be empty besides the last, so positions shift by one at most.
    return words.select(key, (F.get("words", F.lit(0)) == "").cast("int").alias("shift"),
                        F.posexplode("words").alias("at", "word")).where("word != ''").select(
        key, (F.col("at") - F.col("shift")).alias("pos"), "word")


def item_terms(items: DataFrame) -> DataFrame:
    """(item, item_words, pos, word) for every benchmark word."""
    terms = posted(items, "item", "text")
    return terms.withColumn("item_words", F.count("*").over(Window.partitionBy("item")))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc, pos) of all words of ``docs`` (doc, text) that are among ``terms`` (word, term)."""
    return posted(docs, "doc", "text").join(broadcast_if_small(terms, 200_000), "word").select("term", "doc", "pos")


def anchors(terms: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """For every window of an item the places of its two rarest words: (item, item_words, t1, o1, t2, o2).

    Windows that share both places give one row.
    """
    often = terms.select("term").distinct().join(index.groupBy("term").count(), "term", "left")
    rated = terms.join(often, "term").select("item", "item_words", "pos", F.struct(
        F.coalesce("count", F.lit(0)).alias("n"), F.col("pos").alias("o"), F.col("term").alias("t")).alias("rate"))
    span = Window.partitionBy("item").orderBy("pos").rowsBetween(0, window - 1)
    best = rated.withColumn("all", F.sort_array(F.collect_list("rate").over(span))).where(
        F.col("pos") <= F.greatest(F.lit(0), F.col("item_words") - window))
    second = F.coalesce(F.get("all", F.lit(1)), F.get("all", F.lit(0)))
    return best.where(F.col("all")[0]["n"] > 0).select(
        "item", "item_words", F.col("all")[0]["t"].alias("t1"), F.col("all")[0]["o"].alias("o1"),
        second["t"].alias("t2"), second["o"].alias("o2")).distinct()


def passages(index: DataFrame, terms: DataFrame, two: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """(doc, item, first, last): runs of document words that match ``window`` item words or more in a row.

    ``two`` holds the ``anchors``. An item with fewer words must match whole. With ``slack`` 0 matches are exact
    phrases; otherwise each word may lie up to ``slack`` places off.
    """
    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack))) if slack else F.lit(0)
    one = index.join(broadcast_if_small(two, 200_000), index.term == two.t1).select(
        "doc", "item", "item_words", "o1", "o2", "t2", (F.col("pos") - F.col("o1")).alias("start"))
    one = one.withColumn("shift", shifts).withColumn("at", F.col("start") + F.col("o2") + F.col("shift"))
    rare = broadcast_if_small(two.select(F.col("t2").alias("term")).distinct(), 200_000)
    seconds = index.join(rare, "term", "left_semi").select(
        F.col("term").alias("t2"), "doc", F.col("pos").alias("at"))
    starts = one.join(seconds, ["doc", "t2", "at"]).groupBy("doc", "item", "item_words", "start").agg(
        F.collect_set("o1").alias("at"))
    reach = F.array_distinct(F.flatten(F.transform("at", lambda o: F.sequence(
        F.greatest(F.lit(0), o - (window - 1)), F.least(F.col("item_words").cast("int") - 1, o + (window - 1))))))
    wanted = starts.select("doc", "item", "item_words", "start", F.explode(reach).alias("o"))
    wanted = wanted.join(broadcast_if_small(terms.select("item", F.col("pos").alias("o"), "term"), 200_000), ["item", "o"])
    wanted = wanted.withColumn("shift", shifts).withColumn("pos", F.col("start") + F.col("o") + F.col("shift"))
    met = wanted.join(index, ["doc", "pos", "term"]).groupBy("doc", "item", "item_words", "start", "o").agg(
        F.min("pos").alias("pos"))
    run = Window.partitionBy("doc", "item", "start").orderBy("o")
    runs = met.withColumn("run", F.col("o") - F.row_number().over(run)).groupBy("doc", "item", "item_words", "start", "run")
    return runs.agg(F.count("*").alias("n"), F.min("pos").alias("first"), F.max("pos").alias("last")).where(
        F.col("n") >= F.least(F.lit(window), F.col("item_words"))).select("doc", "item", "first", "last")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 1) -> DataFrame:
    """(doc, n_hit, items, near_items) for documents that hold passages of the benchmark.

    ``docs`` has (doc, text) with a key of its own for every row, ``items`` (item_id, text).
    n_hit counts the words inside exact passages, ``items`` lists the ids of their
    items and ``near_items`` those met exactly or with displaced words.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    rows = scratch.stage(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "items")
    terms = item_terms(rows).withColumn("term", F.xxhash64("word"))
    terms = scratch.stage(terms, "terms")
    index = scratch.stage(build_index(docs, terms.select("word", "term").distinct()), "index")
    two = scratch.stage(anchors(terms, index, window), "anchors")
    exact = passages(index, terms, two, window).select("*", F.lit(True).alias("exact"))
    near = passages(index, terms, two, window, slack).select("*", F.lit(False).alias("exact"))
    found = scratch.stage(exact.union(near), "found")
    scratch.remove("index")
    ids = found.join(broadcast_if_small(rows.select("item", "item_id")), "item").groupBy("doc").agg(
        F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("items"),
        F.collect_set("item_id").alias("near_items"))
    hits = found.where("exact").select("doc", F.explode(F.sequence("first", "last")).alias("pos")).groupBy("doc").agg(
        F.countDistinct("pos").alias("n_hit"))
    return ids.join(hits, "doc", "left").select("doc", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "items", "near_items")


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", window: int = 10, slack: int = 1,
                  into: str = "leak") -> DataFrame:
    """``docs`` with a struct ``into`` (n_words, n_hit, items, near_items) for every row."""
    keyed = docs.withColumn("__doc", F.monotonically_increasing_id())
    found = contamination(keyed.select(F.col("__doc").alias("doc"), F.col(text).alias("text")), items, window, slack)
    none = F.array().cast("array<bigint>")
    found = found.select(F.col("doc").alias("__doc"), F.struct("n_hit", "items", "near_items").alias("__found"))
    return keyed.join(found.hint("shuffle_hash"), "__doc", "left").withColumn(into, F.struct(
        F.size(F.array_remove(words_of(F.col(text)), "")).cast("long").alias("n_words"),
        F.coalesce("__found.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("__found.items", none).alias("items"),
        F.coalesce("__found.near_items", none).alias("near_items"))).drop("__doc", "__found")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the words it shares with benchmark passages and the items they come from."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("doc"))
    found = contamination(docs.select("doc", "text"), read(spark, sf_dir, "benchmark"))
    counts = docs.select("doc", "doc_id", F.size(F.array_remove(words_of(F.col("text")), "")).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<bigint>"))
    return counts.join(found, "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items.cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.size(F.coalesce("near_items", F.array().cast("array<bigint>"))).cast("long").alias("n_near_items"))
