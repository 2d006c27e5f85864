"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes what the one before it kept. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform.llm import decontamination, line_dedup, piece_sampling, quality_rules, simhash_dedup
from laneform.tables import Scratch, read


def _with_text(docs: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` with the text that a stage left, and its length where the table has one."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return found.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    judged = quality_rules.judge(docs, into="__found").where("__found.kept")
    return _with_text(docs, judged, "__found.clean_text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that a document with a smaller id also has."""
    return _with_text(docs, line_dedup.drop_shared_lines(docs, into="__found"), "__found.text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"), into="__found")
    return found.where("__found.n_hit = 0").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return piece_sampling.encode(docs, piece_sampling.default_model())


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; every stage reads what the last one wrote."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.stage(stage(spark, docs, sf_dir), f"stage{k}")
        if k:
            scratch.remove(f"stage{k - 1}")
    return docs
