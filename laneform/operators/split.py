"""Chronological train/holdout split of races per venue.

A venue may hold a large share of all races, so the position of a race is not
taken from one window over the whole venue. Races are counted per venue-day
first (a small table bounded by the calendar), prefix sums over those days
give each day's offset, and a window over one venue-day (at most one race per
round) gives the position inside the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def race_positions(races: DataFrame, group: str = "venue") -> DataFrame:
    """Add ``seq`` (1-based position by race_ts, race_code) and ``n`` per group.

    ``races`` holds one row per race with ``group``, ``race_code``, ``race_ts``.
    """
    dated = races.withColumn("_day", F.to_date("race_ts"))
    days = dated.groupBy(group, "_day").agg(F.count(F.lit(1)).alias("_n_day"))
    w_days = Window.partitionBy(group).orderBy("_day")
    days = (days.withColumn("_before", F.coalesce(
                F.sum("_n_day").over(w_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("n", F.sum("_n_day").over(Window.partitionBy(group))))
    w_in_day = Window.partitionBy(group, "_day").orderBy("race_ts", "race_code")
    return (dated.withColumn("_pos", F.row_number().over(w_in_day))
            .join(days.select(group, "_day", "_before", "n"), [group, "_day"])
            .withColumn("seq", (F.col("_before") + F.col("_pos")).cast("int"))
            .drop("_day", "_pos", "_before"))


def time_split(results: DataFrame, test_size: float = 0.3) -> DataFrame:
    """Per venue, the first ``bround(n * (1 - test_size))`` races are training data.

    ``n`` is multiplied as a double, so 45 races at 0.3 give 31.499999... and
    31 training races. No race is split across the two sides.
    """
    races = results.select("venue", "race_code", "race_ts").dropDuplicates(["race_code"])
    pos = race_positions(races)
    k = F.bround(F.col("n").cast("double") * F.lit(1.0 - test_size), 0)
    return pos.select("venue", "race_code", "race_ts", "seq",
                      F.when(F.col("seq") <= k, "train").otherwise("holdout").alias("split"))


# Reference SQL (DuckDB dialect) stating what the jobs of this module return.
# Tests run it over the same tables, registered as views under their stored
# names, and compare the results with the Spark jobs.

TIME_SPLIT_SQL = """
WITH races AS (SELECT DISTINCT race_code, venue, race_ts FROM race_results),
o AS (SELECT *, row_number() OVER (PARTITION BY venue ORDER BY race_ts, race_code) AS seq,
             count(*) OVER (PARTITION BY venue) AS n FROM races)
SELECT venue, race_code, race_ts, CAST(seq AS INT) AS seq,
       CASE WHEN seq <= round_even(n * CAST(0.7 AS DOUBLE), 0) THEN 'train' ELSE 'holdout' END AS split
FROM o
"""
