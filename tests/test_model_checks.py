"""Checks around the models: equal inputs when training and serving, chosen bets, refreshed tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from laneform import tables
from laneform.operators import encoding
from laneform.plans import jobs, models


def _inputs(spark):
    levels = [F.lit("a").alias(c) for c in encoding.CATEGORIES]
    rows = spark.range(1).select(F.lit("r").alias("race_code"), F.lit(1).alias("lane"), F.lit("v").alias("venue"),
                                 F.lit(1.0).alias("age"), F.lit(2.0).alias("weight"), *levels)
    vocab = spark.createDataFrame([(c, "a") for c in encoding.CATEGORIES], "column_name string, value string")
    return rows, vocab


def test_every_difference_between_training_and_serving_is_reported(spark):
    rows, vocab = _inputs(spark)

    def found(serve):
        return {(r.kind, r.column_name) for r in models.input_problems(rows, serve, vocab).collect()}

    some = encoding.CATEGORIES[0]
    swapped = ["weight" if c == "age" else "age" if c == "weight" else c for c in rows.columns]
    assert found(rows) == set()
    assert found(rows.drop("age")) == {("missing_in_serving", "age")}
    assert found(rows.withColumn("more", F.lit(1))) == {("missing_in_training", "more")}
    assert found(rows.withColumn("age", F.lit("1"))) == {("type", "age")}
    assert found(rows.select(*swapped)) == {("order", "age"), ("order", "weight")}
    assert found(rows.withColumn(some, F.lit("new"))) == {("level", some)}


def test_audit_marks_exactly_the_given_bets(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    chosen = jobs.holdout_scores(spark, folder).orderBy("race_code", "lane").limit(3).select("race_code", "lane")
    got = models.score_audit(spark, folder, bets=chosen.union(chosen))
    assert got.where("bet").select("race_code", "lane").exceptAll(chosen).count() == 0
    assert got.where("bet").count() == 3
    assert got.count() == jobs.holdout_scores(spark, folder).count()


def test_archived_scores_do_not_depend_on_what_came_later(spark, data_root):
    folder, run = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-archive-")
    first = models.score_archived_cards(spark, folder, f"{run}/store").cache()
    assert first.where("finish_pos IS NOT NULL").count() > 0 and first.where("probability NOT BETWEEN 0 AND 1").isEmpty()
    days = sorted(r[0] for r in first.select(F.substring("race_code", 1, 8)).distinct().collect())
    until = days[len(days) // 3]
    for name in (*tables.RACE_TABLES, "page_archive"):
        if name != "race_results":
            os.symlink(f"{folder}/{name}.parquet", f"{run}/{name}.parquet")
    tables.read(spark, folder, "race_results").where(F.substring("race_code", 1, 8) < until).write.parquet(f"{run}/race_results.parquet")
    # The stored models are used again, with fewer results known.
    again = models.score_archived_cards(spark, run, f"{run}/store")
    before = F.substring("race_code", 1, 8) < until
    key = ["race_code", "lane", "target", "probability"]
    assert first.where(before).select(*key).exceptAll(again.where(before).select(*key)).isEmpty()
    assert again.where(F.substring("race_code", 1, 8) >= until).where("finish_pos IS NOT NULL").isEmpty()


def test_fitted_models_are_kept_for_equal_tables_only(spark, data_root):
    results = tables.read(spark, os.path.join(data_root, "sf0.001"), "race_results")
    assert models._content(results) == models._content(results.repartition(3))
    assert models._content(results) != models._content(results.where("race_code != '%s'" % results.first().race_code))
