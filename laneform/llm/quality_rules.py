"""Line-first quality rules, written with built-in column functions only.

Every line is judged on its own; failing lines are removed, and a document that
loses too much of its text that way is rejected, as is one that fails the counts
taken over its whole text. A null text counts as an empty one, which has no words
and is rejected. Repeated rows are judged alike, each for itself, and further
columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform.tables import read

SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
#: Phrases of page furniture rather than prose.
BOILERPLATE = ("all rights reserved", "cookie policy", "accept cookies", "accept all cookies", "we use cookies",
               "privacy policy", "terms of use", "terms of service", "terms and conditions", "enable javascript",
               "lorem ipsum", "click here", "read more", "sign in", "log in", "subscribe", "back to top",
               "skip to main content")
BARS = "|»›•·"
NOISE = r"[#*$%&<>]+|[!?]{2,}"
MARKS = ".,;:!?…。、，！？؟।"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def pieces_of(text: Column) -> Column:
    """What lies between any two white-space characters of a text; its words are the pieces not empty."""
    return F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    Windows are compared by a 64-bit hash. Sorting brings equal ones together; up
    to a million words the index rides in the low bits of the hash, because plain
    numbers sort much faster than pairs.
    """
    low = (1 << 20) - 1

    def windows(keys: Column) -> Column:
        return F.transform(F.slice(keys, 1, F.greatest(F.size(keys) - 2, F.lit(0))),
                           lambda k, i: F.xxhash64(k, F.get(keys, i + 1), F.get(keys, i + 2)))

    def packed(hashes: Column) -> Column:
        def shared(s: Column) -> Column:
            index = lambda k: F.get(s, k).bitwiseAND(F.lit(low)).cast("int")
            same = lambda p, k: ((p.bitwiseXOR(F.get(s, k)) <= low) & (p.bitwiseXOR(F.get(s, k)) >= 0)
                                 & (F.get(hashes, p.bitwiseAND(F.lit(low)).cast("int")) == F.get(hashes, index(k))))
            twin = F.filter(s, lambda p, k: same(p, k + 1) | same(p, k - 1))
            return F.transform(twin, lambda p: p.bitwiseAND(F.lit(low)).cast("int"))

        return let(F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))),
                   shared)

    def paired(hashes: Column) -> Column:
        return let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), lambda s:
                   F.transform(F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"])),
                               lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    at = let(let(F.transform(words, lambda w: F.xxhash64(w)), windows),
             lambda h: F.when(F.size(h) <= low, packed(h)).otherwise(paired(h)))
    return covered(F.sort_array(at))


def has_phrase(text: Column) -> Column:
    """A phrase anywhere, also inside a word: a quick look before :func:`is_boilerplate`."""
    return let(F.lower(text), lambda low: F.greatest(*(low.contains(p) for p in BOILERPLATE)))


def is_boilerplate(line: Column, words: Column) -> Column:
    """Whole phrases of page furniture that make up a third of the line's words or more.

    "Sign in | Help" fails; "Her design in silk won the prize." has no such phrase, and in a sentence that
    mentions one it is a small part.
    """
    found = F.regexp_extract_all(F.lower(line), F.lit(r"(?<![\p{L}\p{N}])(" + "|".join(BOILERPLATE) + r")(?![\p{L}\p{N}])"), 1)
    return let(found, lambda f: (F.size(f) > 0) & (3 * F.regexp_count(F.array_join(f, " "), F.lit("[^ ]+")) >= words))


def line_fails(line: Column) -> Column:
    """True for lines of navigation, boilerplate or without the punctuation of prose.

    navigation: a separator for every four words or more, three at least;
    boilerplate: phrases of page furniture, in a line of up to 200 characters, as a third of its words;
    punctuation: symbols or doubled marks at a third of the words, three at
    least, or over 200 characters without any mark of a sentence.
    """
    counts = F.struct(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
                      F.regexp_count(line, F.lit(f"[{BARS}]")).alias("bars"),
                      F.regexp_count(line, F.lit(NOISE)).alias("noise"), F.length(line).alias("chars"))
    return let(counts, lambda n: ((n["bars"] >= 3) & (n["bars"] * 4 >= n["words"]))
               | ((n["noise"] >= 3) & (n["noise"] * 3 >= n["words"]))
               | ((n["chars"] > 200) & ~line.rlike(f"[{MARKS}]"))
               | ((n["chars"] <= 200) & has_phrase(line) & is_boilerplate(line, n["words"])))


def may_fail(text: Column, lines: Column) -> Column:
    """False only where no line of the text can fail, so that most texts skip the rules by line."""
    return text.rlike(f"[{BARS}#*$%&<>]|[!?][!?]") | F.exists(lines, lambda x: F.when(
        F.length(x) <= 200, has_phrase(x)).otherwise(~x.contains(".") & ~x.contains(",")))


def judge(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeat_pct: int = 50,
          max_lost_pct: int = 50, into: str = "quality") -> DataFrame:
    """Add the counts, the cleaned text and the verdict to every row of ``docs``.

    Adds the struct ``into``: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, clean_text (the lines that passed), n_bad_lines,
    lost_chars and kept. A document is kept unless ``base_failed`` or more than
    ``max_lost_pct`` percent of its characters lie in removed lines.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def with_lines(lines: Column) -> Column:
        full = F.filter(lines, lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
        good = F.when(may_fail(whole, lines), F.filter(lines, lambda x: ~line_fails(x))).otherwise(lines)
        return F.struct(
            let(full, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
            let(good, lambda g: F.struct(F.array_join(g, "\n").alias("text"),
                                         (F.size(lines) - F.size(g)).alias("n_bad"))).alias("good"))

    def with_words(pieces: Column) -> Column:
        return let(F.array_remove(pieces, ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(whole) - F.size(pieces) + 1).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words")))

    def verdict(w: Column, x: Column) -> Column:
        failed = (w["n_words"] < min_words) | (100 * w["n_repeat_words"] > max_repeat_pct * w["n_words"])
        lost = F.length(whole) - F.length(x["good"]["text"]) - x["good"]["n_bad"]
        return F.struct(
            w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            x["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"), x["good"]["text"].alias("clean_text"),
            x["good"]["n_bad"].cast("long").alias("n_bad_lines"),
            F.greatest(lost, F.lit(0)).cast("long").alias("lost_chars"),
            (~failed & (100 * lost <= max_lost_pct * F.length(whole))).alias("kept"))

    # As the output of a generator the struct is computed once, whatever reads or filters it.
    found = let(let(
        pieces_of(F.col(text)), with_words), lambda w: let(with_lines(F.split(whole, "\n")), lambda x: verdict(w, x)))
    return docs.select(*(c for c in docs.columns if c != into), F.explode(F.array(found)).alias(into))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and the verdict of the line rules for every document."""
    judged = judge(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_bad_lines", "lost_chars")))
