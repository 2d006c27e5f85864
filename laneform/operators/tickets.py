"""Ticket builders: which bets a strategy places in each race.

A ticket is one bet of 100 on an ordered selection of lanes. Multi-leg
tickets pair picks inside one race through equi-joins on ``race_code``; a race
has at most six lanes, so a race yields at most 30 exacta and 120 trifecta
tickets. ``entry_score`` is the lowest score among the swept legs: the ticket
is live at every grid threshold that this score passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneform.functions.columns import passes, ticket_string

TICKET_COLUMNS = ["venue", "race_code", "ticket", "legs", "entry_score"]


def _picks(scores: DataFrame, score: str, threshold: float | None,
           exclude: Sequence[int], name: str) -> DataFrame:
    rows = scores.where(F.col(score).isNotNull())
    if threshold is not None:
        rows = rows.where(passes(F.col(score), F.lit(threshold)))
    if exclude:
        rows = rows.where(~F.col("lane").isin(list(exclude)))
    return rows.select("venue", "race_code", F.col("lane").alias(name),
                       F.col(score).alias(f"{name}_score"))


def single_tickets(scores: DataFrame, score: str = "z_win",
                   exclude: Sequence[int] = ()) -> DataFrame:
    """One ticket per entrant with a score: the entrant's lane."""
    p = _picks(scores, score, None, exclude, "a")
    return p.select("venue", "race_code", F.col("a").cast("string").alias("ticket"),
                    F.array("a").alias("legs"), F.col("a_score").alias("entry_score"))


def exacta_tickets(scores: DataFrame, t1: float, t3: float | None = None,
                   exclude_first: Sequence[int] = (), first_score: str = "z_win",
                   swept_score: str = "z_top3") -> DataFrame:
    """Every (a, b), a != b: a passes ``t1`` on the win score, b has a top-3 score.

    With ``t3`` the second leg must also pass it; without, every scored lane is
    a candidate and the sweep decides when the ticket is live.
    """
    a = _picks(scores, first_score, t1, exclude_first, "a")
    b = _picks(scores, swept_score, t3, (), "b").drop("venue")
    pairs = a.join(b, "race_code").where(F.col("a") != F.col("b"))
    return pairs.select("venue", "race_code", ticket_string(F.col("a"), F.col("b")).alias("ticket"),
                        F.array("a", "b").alias("legs"), F.col("b_score").alias("entry_score"))


def trifecta_tickets(scores: DataFrame, t1: float, t3: float | None = None,
                     exclude_first: Sequence[int] = (), first_score: str = "z_win",
                     swept_score: str = "z_top3") -> DataFrame:
    """Every (a, b, c) of different lanes: a a win pick, b and c ordered top-3 picks."""
    a = _picks(scores, first_score, t1, exclude_first, "a")
    b = _picks(scores, swept_score, t3, (), "b").drop("venue")
    c = _picks(scores, swept_score, t3, (), "c").drop("venue")
    trip = (a.join(b, "race_code").where(F.col("a") != F.col("b"))
            .join(c, "race_code").where((F.col("c") != F.col("a")) & (F.col("c") != F.col("b"))))
    return trip.select("venue", "race_code",
                       ticket_string(F.col("a"), F.col("b"), F.col("c")).alias("ticket"),
                       F.array("a", "b", "c").alias("legs"),
                       F.least("b_score", "c_score").alias("entry_score"))


def top2_pairs(scores: DataFrame, score: str = "z_win") -> DataFrame:
    """The two best-scored lanes of each race (score descending, then lane).

    The second lane's score is the ticket's entry score: at any threshold the
    ticket exists exactly when the second-best lane passes it.
    """
    w = Window.partitionBy("race_code").orderBy(F.col(score).desc(), F.col("lane"))
    ranked = (scores.where(F.col(score).isNotNull())
              .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2))
    pairs = ranked.groupBy("venue", "race_code").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("lane"))).alias("first_lane"),
        F.max(F.when(F.col("_rn") == 2, F.col("lane"))).alias("second_lane"),
        F.max(F.when(F.col("_rn") == 2, F.col(score))).alias("entry_score"))
    return pairs.where(F.col("second_lane").isNotNull())


def top2_exacta_tickets(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One exacta ticket per race from its two best win scores passing ``threshold``."""
    pairs = top2_pairs(scores).where(passes(F.col("entry_score"), F.lit(threshold)))
    return pairs.select("race_code", ticket_string(F.col("first_lane"), F.col("second_lane")).alias("ticket"),
                        "first_lane", "second_lane")


def top2_tickets_for_sweep(scores: DataFrame) -> DataFrame:
    """Top-2 exacta tickets in the ticket layout, for sweeping over a grid."""
    p = top2_pairs(scores)
    return p.select("venue", "race_code",
                    ticket_string(F.col("first_lane"), F.col("second_lane")).alias("ticket"),
                    F.array("first_lane", "second_lane").alias("legs"), "entry_score")


# Reference SQL (DuckDB dialect) stating what the jobs of this module return.
# Tests run it over the same tables, registered as views under their stored
# names, and compare the results with the Spark jobs.

from laneform.operators.scoring import HOLDOUT_SCORES_SQL, _passes


EXACTA_TICKETS_SQL = f"""
WITH s AS ({HOLDOUT_SCORES_SQL})
SELECT a.race_code, CAST(a.lane AS VARCHAR) || '-' || CAST(b.lane AS VARCHAR) AS ticket,
       [a.lane, b.lane] AS legs, b.z_top3 AS entry_score
FROM s a JOIN s b ON a.race_code = b.race_code AND a.lane <> b.lane
WHERE {_passes('a.z_win', '1.91')} AND {_passes('b.z_top3', '0.5')}
"""

TRIFECTA_TICKETS_SQL = f"""
WITH s AS ({HOLDOUT_SCORES_SQL})
SELECT a.race_code,
       CAST(a.lane AS VARCHAR) || '-' || CAST(b.lane AS VARCHAR) || '-' || CAST(c.lane AS VARCHAR) AS ticket,
       [a.lane, b.lane, c.lane] AS legs, least(b.z_top3, c.z_top3) AS entry_score
FROM s a JOIN s b ON a.race_code = b.race_code AND a.lane <> b.lane
         JOIN s c ON a.race_code = c.race_code AND c.lane <> a.lane AND c.lane <> b.lane
WHERE {_passes('a.z_win', '1.91')} AND {_passes('b.z_top3', '0.5')} AND {_passes('c.z_top3', '0.5')}
"""

TOP2_EXACTA_TICKETS_SQL = f"""
WITH s AS ({HOLDOUT_SCORES_SQL}),
p AS (SELECT race_code, lane, row_number() OVER (PARTITION BY race_code ORDER BY z_win DESC, lane) AS rn
      FROM s WHERE {_passes('z_win', '0.5')})
SELECT race_code, CAST(max(lane) FILTER (rn = 1) AS VARCHAR) || '-' || CAST(max(lane) FILTER (rn = 2) AS VARCHAR) AS ticket,
       max(lane) FILTER (rn = 1) AS first_lane, max(lane) FILTER (rn = 2) AS second_lane
FROM p GROUP BY race_code HAVING count(*) >= 2
"""
