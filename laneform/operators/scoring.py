"""Entrant scores, their standardisation within each race, and score reports.

Every bet threshold is on the within-race z-score scale. The z-score window
is partitioned by race, so each window group holds at most one row per lane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneform.functions.columns import PASS_DECIMALS, passes
from laneform.operators.cleaning import programmes_dedup, results_dedup
from laneform.operators.split import time_split

# A sample standard deviation below this is treated as zero.
MIN_STD = 1e-12


def race_z(score: str, by: list[str] | None = None) -> F.Column:
    """``(p - mean) / sample std`` of ``score`` within a race; NULL if undefined."""
    w = Window.partitionBy(*(by or ["race_code"]))
    sd = F.stddev_samp(score).over(w)
    return F.when(sd >= MIN_STD, (F.col(score) - F.avg(score).over(w)) / sd)


def scored_entrants(results: DataFrame, programmes: DataFrame, finishers: bool = True) -> DataFrame:
    """Entrants joined to their programme rows: the rows that get scores. With ``finishers`` only those."""
    res = results_dedup(results, ["race_code", "lane", "venue", "race_ts", "finish_pos", "racer_id"])
    if finishers:
        res = res.where(F.col("finish_pos").isNotNull())
    prog = programmes_dedup(programmes).select("race_code", "lane", "national_rating", "national_top2")
    return res.join(prog, ["race_code", "lane"], "inner")


def holdout_races(results: DataFrame, test_size: float = 0.3) -> DataFrame:
    """Race codes that the time split puts in the holdout."""
    return time_split(results, test_size).where(F.col("split") == "holdout").select("race_code")


def stand_in_scores(entrants: DataFrame) -> DataFrame:
    """Add stand-in probabilities and their z-scores within each race.

    The stand-in probabilities are the published ratings rescaled:
    ``p_win = national_rating / 10`` and ``p_top3 = national_top2 / 100``.
    """
    return (entrants.withColumn("p_win", F.col("national_rating") / 10.0)
            .withColumn("p_top3", F.col("national_top2") / 100.0)
            .withColumn("z_win", race_z("p_win"))
            .withColumn("z_top3", race_z("p_top3")))


def holdout_scores(results: DataFrame, programmes: DataFrame, test_size: float = 0.3,
                   keep_finish: bool = False, finishers: bool = True) -> DataFrame:
    """Stand-in win and top-3 scores of holdout entrants, z-scored within each race."""
    rows = scored_entrants(results, programmes, finishers).join(
        holdout_races(results, test_size), "race_code", "left_semi")
    rows = stand_in_scores(rows)
    cols = ["race_code", "lane", "venue", "race_ts", "p_win", "p_top3", "z_win", "z_top3"]
    return rows.select(*cols, *(["finish_pos"] if keep_finish else []))


def minmax_scores(scores: DataFrame) -> DataFrame:
    """Rescale z to 0..1 over the whole input, per target; NULL stays NULL.

    The minimum and maximum are one global aggregate whose four numbers are
    applied as literals, so no window or join spans the whole input.
    """
    b = scores.agg(F.min("z_win").alias("lo_w"), F.max("z_win").alias("hi_w"),
                   F.min("z_top3").alias("lo_t"), F.max("z_top3").alias("hi_t")).first()

    def scale(z, lo, hi):
        if lo is None or hi is None or not hi > lo:
            return F.lit(None).cast("double")
        return (F.col(z) - F.lit(lo)) / F.lit(hi - lo)

    return scores.select("race_code", "lane", scale("z_win", b["lo_w"], b["hi_w"]).alias("m_win"),
                         scale("z_top3", b["lo_t"], b["hi_t"]).alias("m_top3"))


def bet_flags(scores: DataFrame, target: str = "win", threshold: float = 0.5,
              bet_only: bool = True) -> DataFrame:
    """Mark entrants whose z for ``target`` passes ``threshold``."""
    z = F.col("z_win" if target == "win" else "z_top3")
    out = scores.select("race_code", "lane", z.alias("z"), passes(z, F.lit(threshold)).alias("bet"))
    return out.where("bet") if bet_only else out


def score_histogram(scores: DataFrame, width: float = 0.25, lo: float = -2.5,
                    hi: float = 2.5) -> DataFrame:
    """Counts of z per target in fixed-width buckets; outside values go to -1 or n.

    z is rounded to 9 decimals first, as in the bet rule, so a value a few
    ulps from a bucket edge lands in the same bucket in any engine.
    """
    n_buckets = int(round((hi - lo) / width))
    long = scores.select(F.explode(F.array(
        F.struct(F.lit("win").alias("target"), F.round("z_win", PASS_DECIMALS).alias("z")),
        F.struct(F.lit("top3").alias("target"), F.round("z_top3", PASS_DECIMALS).alias("z")))).alias("s")
    ).select("s.*")
    b = F.floor((F.col("z") - F.lit(lo)) / F.lit(width))
    bucket = (F.when(F.col("z").isNull(), F.lit(None))
              .when(F.col("z") < lo, F.lit(-1))
              .when(F.col("z") >= hi, F.lit(n_buckets))
              .otherwise(F.least(F.greatest(b, F.lit(0)), F.lit(n_buckets - 1))).cast("int"))
    return long.groupBy("target", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def pooled_auc(spark: SparkSession, labelled: DataFrame, score: str, label: str) -> tuple:
    """Exact ROC AUC (ties count one half) of ``score`` against a 0/1 ``label``.

    Uses Spark ML's evaluator with ``numBins=0``: a distributed sort by score,
    grouped by distinct score, integrated with the trapezoid rule.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = labelled.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("rawPrediction"), F.col(label).cast("double").alias("label"))
    counts = rows.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    n_pos = int(counts["pos"] or 0)
    n_neg = int(counts["n"] or 0) - n_pos
    if n_pos == 0 or n_neg == 0:
        return n_pos, n_neg, None
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    return n_pos, n_neg, float(ev.evaluate(rows))


def stand_in_auc(spark: SparkSession, scores: DataFrame) -> DataFrame:
    """Pooled holdout AUC of the stand-in z-scores, one row per target.

    ``scores`` must carry ``finish_pos`` (``holdout_scores(keep_finish=True)``).
    """
    out = []
    for target, z, cond in (("win", "z_win", F.col("finish_pos") == 1),
                            ("top3", "z_top3", F.col("finish_pos") <= 3)):
        # Equal scores of different races differ in the last bits; rounding makes them ties.
        rows = scores.select(F.round(z, 9).alias("_z"), cond.cast("int").alias("_y"))
        n_pos, n_neg, auc = pooled_auc(spark, rows, "_z", "_y")
        out.append((target, n_pos, n_neg, auc))
    return spark.createDataFrame(out, "target string, n_pos bigint, n_neg bigint, auc double")


# Reference SQL (DuckDB dialect) stating what the jobs of this module return.
# Tests run it over the same tables, registered as views under their stored
# names, and compare the results with the Spark jobs.

from laneform.operators.cleaning import RESULTS_DEDUP_SQL
from laneform.operators.split import TIME_SPLIT_SQL

def _passes(z: str, t: str) -> str:
    return f"round({z}, 9) >= round({t}, 9)"

ALL_HOLDOUT_SCORES_SQL = f"""
WITH res AS ({RESULTS_DEDUP_SQL}),
split AS ({TIME_SPLIT_SQL}),
e AS (
  SELECT r.race_code, r.lane, r.venue, r.race_ts, r.finish_pos,
         p.national_rating / 10.0 AS p_win, p.national_top2 / 100.0 AS p_top3
  FROM res r JOIN (SELECT DISTINCT * FROM race_programmes) p USING (race_code, lane)
  WHERE r.race_code IN (SELECT race_code FROM split WHERE split = 'holdout'))
SELECT race_code, lane, venue, race_ts, p_win, p_top3,
  CASE WHEN stddev_samp(p_win) OVER w >= 1e-12
       THEN (p_win - avg(p_win) OVER w) / stddev_samp(p_win) OVER w END AS z_win,
  CASE WHEN stddev_samp(p_top3) OVER w >= 1e-12
       THEN (p_top3 - avg(p_top3) OVER w) / stddev_samp(p_top3) OVER w END AS z_top3,
  finish_pos
FROM e WINDOW w AS (PARTITION BY race_code)
"""

# The same over finishers alone.
HOLDOUT_SCORES_SQL = ALL_HOLDOUT_SCORES_SQL.replace(
    "WHERE r.race_code IN", "WHERE r.finish_pos IS NOT NULL AND r.race_code IN")

HOLDOUT_SCORES_OUT_SQL = f"""
SELECT race_code, lane, venue, race_ts, p_win, p_top3, z_win, z_top3 FROM ({HOLDOUT_SCORES_SQL})
"""

MINMAX_SCORES_SQL = f"""
WITH s AS ({HOLDOUT_SCORES_SQL})
SELECT race_code, lane,
  CASE WHEN max(z_win) OVER () > min(z_win) OVER ()
       THEN (z_win - min(z_win) OVER ()) / (max(z_win) OVER () - min(z_win) OVER ()) END AS m_win,
  CASE WHEN max(z_top3) OVER () > min(z_top3) OVER ()
       THEN (z_top3 - min(z_top3) OVER ()) / (max(z_top3) OVER () - min(z_top3) OVER ()) END AS m_top3
FROM s
"""

BET_FLAGS_SQL = f"""
WITH s AS ({HOLDOUT_SCORES_SQL})
SELECT race_code, lane, z_win AS z, coalesce({_passes('z_win', '0.5')}, false) AS bet
FROM s WHERE coalesce({_passes('z_win', '0.5')}, false)
"""

SCORE_HISTOGRAM_SQL = f"""
WITH s AS ({HOLDOUT_SCORES_SQL}),
l AS (SELECT 'win' AS target, round(z_win, 9) AS z FROM s UNION ALL SELECT 'top3', round(z_top3, 9) FROM s)
SELECT target,
  CAST(CASE WHEN z IS NULL THEN NULL WHEN z < -2.5 THEN -1 WHEN z >= 2.5 THEN 20
       ELSE least(greatest(floor((z + 2.5) / 0.25), 0), 19) END AS INT) AS bucket,
  count(*) AS n
FROM l GROUP BY ALL
"""

STAND_IN_AUC_SQL = f"""
WITH s AS ({HOLDOUT_SCORES_SQL}),
l AS (SELECT 'win' AS target, round(z_win, 9) AS z, CAST(finish_pos = 1 AS INT) AS y FROM s WHERE z_win IS NOT NULL
      UNION ALL
      SELECT 'top3', round(z_top3, 9), CAST(finish_pos <= 3 AS INT) FROM s WHERE z_top3 IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY target ORDER BY z) AS lo_rank,
             count(*) OVER (PARTITION BY target, z) AS ties FROM l)
SELECT target, sum(y) AS n_pos, sum(1 - y) AS n_neg,
  CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
    (sum(CASE WHEN y = 1 THEN lo_rank + (ties - 1) / 2.0 END) - sum(y) * (sum(y) + 1) / 2.0)
    / (sum(y) * sum(1 - y)) END AS auc
FROM r GROUP BY target
"""
