"""Document quality from the text and from what is known of its site.

A logistic model rates the text alone. Its ratings, with labels where there are
any, are summed by host and by path within the host. Each host's mean is drawn
towards the mean of all documents and each path's towards its host's, the more so
the fewer documents it has; how strongly is estimated from the spread between the
groups. The final score adds the evidence of the path, without the document's own
share, to that of the text.

A null text is an empty one; null hosts and paths form groups of their own; ids
with several labels take their mean. Without labels every text rates one half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform.llm.batches import slices
from laneform.tables import Scratch, read

FEATURES = ["size", "symbols", "distinct", "commonest", "capitals", "digits", "word_length", "stops", "bars"]
SYMBOLS = re.compile(r"[#*$%&<>~^]|[!?]{2,}")


def text_features(text: str | None) -> list[float]:
    """Shares and lengths that tell prose from lists, noise and repetition."""
    text = text or ""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    upper = sum(map(str.isupper, words))
    return [min(len(words), 500) ** 0.5 / 10, min(1.0, len(SYMBOLS.findall(text)) / n), len(counts) / n,
            max(counts.values(), default=0) / n, upper / n, sum(text.count(d) for d in "0123456789") / chars,
            min(chars / n, 30) / 10, min(1.0, (text.count(".") + text.count(",")) * 5 / n), min(1.0, text.count("|") / n)]


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the features of the text as further columns."""
    rest = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows = [text_features(x) for x in batch.column(text).to_pylist()]
            values = [pa.array([r[i] for r in rows], pa.float64()) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *values], [*rest, *FEATURES])

    schema = docs.select(*rest).schema
    for name in FEATURES:
        schema = schema.add(name, "double")
    return docs.mapInArrow(run, schema)


def text_evidence(rows: DataFrame, max_labelled: int = 200_000) -> DataFrame:
    """Add ``evidence``, the probability that a text is good, fitted on up to ``max_labelled`` rows with a label."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(rows)
    known = rows.where(F.col("label").isNotNull())
    n = known.count()
    if not n:
        return rows.withColumn("evidence", F.lit(0.5)).drop("features", *FEATURES)
    if n > max_labelled:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * max_labelled / n))
    model = LogisticRegression(labelCol="target", regParam=1e-3, maxIter=50).fit(
        known.select("features", (F.col("label") >= 0.5).cast("double").alias("target")))
    odds = vector_to_array("probability")
    good = F.get(odds, F.lit(1)) if model.numClasses > 1 else F.lit(0.0)
    return model.transform(rows).withColumn("evidence", F.greatest(F.lit(0.001), F.least(F.lit(0.999), good))).drop(
        "features", "rawPrediction", "probability", "prediction", *FEATURES)


def _shrunk(groups: DataFrame, prior: Column, name: str) -> DataFrame:
    """Add the strength of the prior in documents, from how far group means lie apart beyond chance."""
    mean = F.col("good") / F.col("n")
    spread = groups.agg(
        F.sum(F.col("n") * (mean - prior) ** 2).alias("between"), F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.sum(F.col("n") * prior * (1 - prior)).alias("chance")).first()
    if not spread.n:
        return groups.withColumn(name, F.lit(1.0))
    chance = spread.chance / spread.n
    beyond = max(spread.between / spread.n - chance * spread.groups / spread.n, chance / 1e4, 1e-9)
    return groups.withColumn(name, F.lit(max(1.0, chance / beyond)))


def rate(docs: DataFrame, labels: DataFrame, host: Column, path: Column, doc_id: str = "doc_id", text: str = "text",
         label: str = "quality", threshold: float = 0.5) -> DataFrame:
    """(doc_id, evidence, host_quality, path_quality, quality, good) for every row of ``docs``."""
    scratch = Scratch(docs.sparkSession, "quality")
    known = labels.groupBy(F.col(doc_id).alias("doc_id")).agg(F.avg(label).alias("label"))
    rows = with_features(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(host, F.lit("")).alias("host"),
                                     F.coalesce(path, F.lit("")).alias("path"), F.col(text).alias("text")))
    rows = scratch.stage(rows.join(known, "doc_id", "left"), "features")
    rows = text_evidence(rows).withColumn("own", F.coalesce("label", "evidence"))
    paths = scratch.stage(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("good")), "paths")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = F.lit(min(0.999, max(0.001, 0.5 if total is None else total)))
    hosts = _shrunk(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), mean, "strength")
    hosts = hosts.select("host", ((F.col("good") + F.col("strength") * mean) / (F.col("n") + F.col("strength"))).alias(
        "host_quality"))
    paths = _shrunk(paths.join(hosts, "host"), F.col("host_quality"), "strength")
    logit = lambda p: F.log(F.greatest(p, F.lit(1e-3)) / F.greatest(1 - p, F.lit(1e-3)))
    others = (F.col("good") - F.col("own") + F.col("strength") * F.col("host_quality")) / (
        F.col("n") - 1 + F.col("strength"))
    score = logit(F.col("evidence")) + logit(F.col("path_quality")) - logit(mean)
    return rows.join(paths, ["host", "path"]).withColumn("path_quality", others).withColumn(
        "quality", 1 / (1 + F.exp(-score))).select(
        "doc_id", "evidence", "host_quality", "path_quality", "quality", (F.col("quality") >= threshold).alias("good"))


def quality_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; its source is the host and its language the path."""
    return rate(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), F.col("source"), F.col("lang"))
