"""Jobs over a table key spread over more tasks as the table grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from laneform import tables
from laneform.operators import cleaning


@pytest.mark.parametrize("job", ["results", "payouts"])
def test_tasks_grow_with_the_rows(spark, monkeypatch, job):
    monkeypatch.setattr(tables, "TASK_ROWS", 50)
    rows = spark.range(1000).select(F.format_string("20240101AAA%03d", F.col("id") % 500).alias("race_code"), F.lit(1).alias("lane"))
    if job == "results":
        found = cleaning.results_dedup(rows.selectExpr("*", "7 racer_id", "0 loaded_at").localCheckpoint(), ["race_code", "lane", "racer_id"])
    else:
        found = cleaning.payout_key_check(rows.selectExpr("race_code", "'win' pool", "1 slot", "'1' selection", "'paid' status", "100 amount").localCheckpoint())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1  # every aggregate comes after it
    sizes = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 12 and sum(r["count"] for r in sizes) == 500
