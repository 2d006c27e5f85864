"""Cleaning of the stored base tables and simple derived views.

Stored tables carry repeated deliveries. Every job reads them through the
functions here, so a repeated row counts once everywhere. Repeats are few, so rows
are dealt by key to as many tasks as their number needs before they are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneform.functions.columns import race_url
from laneform.tables import by_key

RESULT_COLUMNS = [
    "race_code", "venue", "race_date", "round", "race_ts", "lane", "finish_pos",
    "finish_status", "racer_id", "racer_name", "motor_no", "boat_no", "exhibition_time",
    "entry_course", "start_timing", "race_seconds", "distance_m", "weather", "wind_dir",
    "wind_mps", "wave_cm", "technique", "loaded_at",
]

PROGRAMME_COLUMNS = [
    "race_code", "race_date", "venue", "round", "lane", "racer_id", "racer_name", "age",
    "branch", "weight", "grade", "national_rating", "national_top2", "local_rating",
    "local_top2", "motor_no", "motor_top2", "boat_no", "boat_top2", "meet_results",
]

# Pools and their slots in a complete race, in report order.
POOL_SLOTS = [("win", 1), ("place", 1), ("place", 2), ("exacta", 1), ("quinella", 1),
              ("wide", 1), ("wide", 2), ("wide", 3), ("trifecta", 1), ("trio", 1)]


def results_dedup(results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One result row per (race_code, lane): the row of the first load.

    Rows tied on ``loaded_at`` are identical, so ``min_by`` may pick any. The
    output keeps the order of ``columns`` (all stored columns by default).
    """
    order = columns or RESULT_COLUMNS
    rest = [c for c in order if c not in ("race_code", "lane")]
    if "loaded_at" not in results.columns:
        return results.dropDuplicates(["race_code", "lane"]).select(*order)
    packed = F.min_by(F.struct(*rest), F.col("loaded_at")).alias("r")
    rows = by_key(results.select(*dict.fromkeys(["race_code", "lane", *rest, "loaded_at"])), "race_code", "lane")
    out = rows.groupBy("race_code", "lane").agg(packed)
    return out.select(*[F.col(c) if c in ("race_code", "lane") else F.col(f"r.{c}").alias(c)
                        for c in order])


def programmes_dedup(programmes: DataFrame) -> DataFrame:
    """One programme row per (race_code, lane); repeats are identical copies."""
    return programmes.dropDuplicates(["race_code", "lane"])


def payouts_dedup(payouts: DataFrame) -> DataFrame:
    """One payout row per (race_code, pool, slot); repeats are identical copies."""
    return payouts.dropDuplicates(["race_code", "pool", "slot"])


def filter_venues(df: DataFrame, venues: list[str] | None = None, pattern: str | None = None,
                  race_code: str = "race_code") -> DataFrame:
    """Rows of some venues: by a list of 3-letter codes, or by a regex on the race code.

    The venue is read from the race key (characters 9-11), so the filter works
    on any table keyed by race and is pushed to the Parquet scan as a
    predicate on ``race_code``'s substring.
    """
    venue = F.substring(F.col(race_code), 9, 3)
    if venues is not None:
        df = df.where(venue.isin(list(venues)))
    if pattern is not None:
        df = df.where(F.col(race_code).rlike(pattern))
    return df


def finish_labels(results: DataFrame) -> DataFrame:
    """Finishers with ``rank1`` (won) and ``rank3`` (finished top 3) labels."""
    rows = results_dedup(results, ["race_code", "lane", "venue", "race_ts", "finish_pos"])
    return (rows.where(F.col("finish_pos").isNotNull())
            .select("race_code", "lane", "venue", "race_ts",
                    (F.col("finish_pos") == 1).cast("int").alias("rank1"),
                    (F.col("finish_pos") <= 3).cast("int").alias("rank3")))


# Output columns of an entry: result fields, then the programme's additions.
ENTRY_RESULT_COLUMNS = ["race_code", "lane", "venue", "race_ts", "racer_id", "racer_name", "motor_no",
                        "boat_no", "finish_pos", "finish_status", "exhibition_time", "entry_course",
                        "start_timing", "race_seconds", "distance_m", "weather", "wind_dir", "wind_mps",
                        "wave_cm", "technique"]
ENTRY_PROGRAMME_COLUMNS = ["age", "branch", "weight", "grade", "national_rating", "national_top2",
                           "local_rating", "local_top2", "motor_top2", "boat_top2", "meet_results"]


def entries_join(results: DataFrame, programmes: DataFrame) -> DataFrame:
    """Each stored result row beside its programme row, keyed by race and lane.

    Racer id, name, motor and boat come from the results; the programme adds
    the profile, the six published rates and the meet results.
    """
    res = results_dedup(results, ENTRY_RESULT_COLUMNS)
    prog = programmes_dedup(programmes).select("race_code", "lane", *ENTRY_PROGRAMME_COLUMNS)
    return (res.join(prog, ["race_code", "lane"], "inner")
            .select(*ENTRY_RESULT_COLUMNS, *ENTRY_PROGRAMME_COLUMNS))


def race_urls(results: DataFrame, venues: DataFrame,
              base: str = "https://races.example.test/result") -> DataFrame:
    """Result-page address of every stored race."""
    races = results.select("race_code", "venue", "race_date", "round").dropDuplicates(["race_code"])
    return (races.join(F.broadcast(venues.select("venue", "venue_no")), "venue", "left")
            .select("race_code",
                    race_url(base, F.col("round"), F.col("venue_no"), F.col("race_date")).alias("url")))


def payouts_wide(payouts: DataFrame) -> DataFrame:
    """One row per race with a (selection, amount) column pair per pool and slot.

    ``pivot`` gets the explicit list of pool-slots, so Spark needs no extra
    pass to discover them and the schema is fixed.
    """
    keyed = (payouts_dedup(payouts)
             .select("race_code",
                     F.concat_ws("_", "pool", F.col("slot").cast("string")).alias("ps"),
                     F.coalesce("selection", "status").alias("sel"), "amount"))
    names = [f"{p}_{s}" for p, s in POOL_SLOTS]
    wide = (keyed.groupBy("race_code").pivot("ps", names)
            .agg(F.first("sel").alias("sel"), F.first("amount").alias("amount")))
    return wide.select("race_code", *[c for n in names for c in
                                      (F.col(f"{n}_sel"), F.col(f"{n}_amount"))])


def payout_key_check(payouts: DataFrame) -> DataFrame:
    """Pool-slots of a race that hold more than one row, with distinct-row counts."""
    combo = F.struct("selection", "status", "amount")
    return (by_key(payouts.select("race_code", "pool", "slot", "selection", "status", "amount"), "race_code", "pool", "slot")
            .groupBy("race_code", "pool", "slot")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.to_json(F.struct(combo.alias("c")))).alias("n_distinct"))
            .where(F.col("n_rows") > 1))


# Reference SQL (DuckDB dialect) stating what the jobs of this module return.
# Tests run it over the same tables, registered as views under their stored
# names, and compare the results with the Spark jobs.

RESULTS_DEDUP_SQL = """
SELECT race_code, venue, race_date, round, race_ts, lane, finish_pos, finish_status, racer_id,
       racer_name, motor_no, boat_no, exhibition_time, entry_course, start_timing, race_seconds,
       distance_m, weather, wind_dir, wind_mps, wave_cm, technique, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY race_code, lane ORDER BY loaded_at) AS rn
      FROM race_results) WHERE rn = 1
"""

FINISH_LABELS_SQL = f"""
SELECT race_code, lane, venue, race_ts, CAST(finish_pos = 1 AS INT) AS rank1,
       CAST(finish_pos <= 3 AS INT) AS rank3
FROM ({RESULTS_DEDUP_SQL}) WHERE finish_pos IS NOT NULL
"""

ENTRIES_JOIN_SQL = f"""
SELECT r.race_code, r.lane, r.venue, r.race_ts, r.racer_id, r.racer_name, r.motor_no, r.boat_no,
       r.finish_pos, r.finish_status, r.exhibition_time, r.entry_course, r.start_timing,
       r.race_seconds, r.distance_m, r.weather, r.wind_dir, r.wind_mps, r.wave_cm, r.technique,
       p.age, p.branch, p.weight, p.grade, p.national_rating, p.national_top2, p.local_rating,
       p.local_top2, p.motor_top2, p.boat_top2, p.meet_results
FROM ({RESULTS_DEDUP_SQL}) r JOIN (SELECT DISTINCT * FROM race_programmes) p USING (race_code, lane)
"""

RACE_URLS_SQL = """
SELECT r.race_code, 'https://races.example.test/result?rno=' || lpad(CAST(r.round AS VARCHAR), 2, '0')
       || '&jcd=' || lpad(CAST(v.venue_no AS VARCHAR), 2, '0') || '&hd=' || strftime(r.race_date, '%Y%m%d') AS url
FROM (SELECT DISTINCT race_code, venue, race_date, round FROM race_results) r
LEFT JOIN venues v USING (venue)
"""

PAYOUTS_WIDE_SQL = "SELECT race_code, " + ", ".join(
    f"max(coalesce(selection, status)) FILTER (pool = '{p}' AND slot = {s}) AS {p}_{s}_sel, "
    f"max(amount) FILTER (pool = '{p}' AND slot = {s}) AS {p}_{s}_amount"
    for p, s in [("win", 1), ("place", 1), ("place", 2), ("exacta", 1), ("quinella", 1),
                 ("wide", 1), ("wide", 2), ("wide", 3), ("trifecta", 1), ("trio", 1)]
) + " FROM (SELECT DISTINCT * FROM payouts) GROUP BY race_code"

PAYOUT_KEY_CHECK_SQL = """
SELECT race_code, pool, slot, count(*) AS n_rows,
       count(DISTINCT (selection, status, amount)) AS n_distinct
FROM payouts GROUP BY ALL HAVING count(*) > 1
"""
