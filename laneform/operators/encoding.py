"""Category vocabularies, one-hot indicators and dense racer codes for the models.

A vocabulary is fitted once from the stored tables and reused for serving,
so a card's categories are encoded with the training levels: an unseen level
gives all zeros and never adds a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneform.operators.cleaning import programmes_dedup, results_dedup

# Categorical model inputs and the stored table each one comes from.
CATEGORY_SOURCES = [("branch", "programmes"), ("grade", "programmes"),
                    ("weather", "results"), ("wind_dir", "results")]
CATEGORIES = [c for c, _ in CATEGORY_SOURCES]


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def category_vocabularies(results: DataFrame, programmes: DataFrame) -> DataFrame:
    """Distinct values per categorical column with a 0-based level index in code-point order.

    ``n_rows`` counts stored rows holding the value, repeats included; NULL is
    not a value. The aggregate runs before any ordering, so the ranking window
    only sees the (small) set of distinct values of one column.
    """
    prog = _long(programmes, [c for c, s in CATEGORY_SOURCES if s == "programmes"])
    res = _long(results, [c for c, s in CATEGORY_SOURCES if s == "results"])
    counts = (prog.unionByName(res).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("level_idx"),
                         "n_rows")


def one_hot_long(entrants: DataFrame, vocab: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per entrant, categorical column and vocabulary level with a 0/1 flag.

    Every level of the vocabulary appears for every entrant; a value outside
    the vocabulary, or NULL, is 0 for all levels of its column.
    """
    key = key or ["race_code", "lane"]
    levels = (vocab.groupBy("column_name")
              .agg(F.sort_array(F.collect_list(F.struct("level_idx", "value"))).alias("levels")))
    vals = entrants.select(*key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in CATEGORIES])))
    return (vals.join(F.broadcast(levels), "column_name", "inner")
            .select(*key, "column_name", F.inline("levels"), "v")
            .select(*key, "column_name", "value",
                    F.coalesce((F.col("v") == F.col("value")).cast("int"), F.lit(0)).alias("flag")))


def entrant_categories(results: DataFrame, programmes: DataFrame) -> DataFrame:
    """Distinct (race_code, lane) in both tables with their four category values."""
    res = results_dedup(results, ["race_code", "lane", "weather", "wind_dir"])
    prog = programmes_dedup(programmes).select("race_code", "lane", "branch", "grade")
    return res.join(prog, ["race_code", "lane"], "inner")


def dense_codes(ids: DataFrame, col: str = "racer_id", start: F.Column | None = None,
                partitions: int | None = None) -> DataFrame:
    """Dense 0-based codes for the distinct values of ``col``, in ascending order.

    The distinct values are range-partitioned; each partition's count gives
    its offset (a running sum over one row per partition) and a window inside
    the partition numbers the rest. The only unpartitioned step runs over the
    partition counts, whatever the number or spread of the values. ``start``
    shifts every code.
    """
    spark = ids.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = (ids.select(col).where(F.col(col).isNotNull()).distinct()
         .repartitionByRange(n, col).withColumn("_b", F.spark_partition_id())
         .checkpoint())  # both uses below must see the same partitions
    counts = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offs = counts.select("_b", F.coalesce(F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_b").orderBy(col)
    code = F.col("_off") + F.row_number().over(w) - 1
    if start is not None:
        code = code + start
    return d.join(F.broadcast(offs), "_b").select(col, code.cast("int").alias("code"))


def encode_ids(results: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Racer id to dense code; with an existing vocabulary, unseen ids extend it in id order."""
    ids = results.select("racer_id")
    if existing is None:
        return dense_codes(ids)
    known = existing.select("racer_id", "code")
    unseen = ids.join(known.select("racer_id"), "racer_id", "left_anti")
    start = known.agg(F.coalesce(F.max("code") + 1, F.lit(0))).first()[0]
    fresh = dense_codes(unseen).select("racer_id", (F.col("code") + F.lit(start)).cast("int").alias("code"))
    return known.unionByName(fresh)


def base_table_row_counts(results: DataFrame, programmes: DataFrame, payouts: DataFrame) -> DataFrame:
    """Races whose stored tables disagree: not six result or programme lanes, not seven pools.

    ``n_form`` is the number of lanes the form table gets for the race, which
    is one per distinct stored result lane.
    """
    r = results.groupBy("race_code").agg(F.count_distinct("lane").alias("n_results"))
    p = programmes.groupBy("race_code").agg(F.count_distinct("lane").alias("n_programme"))
    q = payouts.groupBy("race_code").agg(F.count_distinct("pool").alias("n_payout_pools"))
    out = r.join(p, "race_code", "full").join(q, "race_code", "full")
    z = F.lit(0).cast("long")
    out = out.select("race_code", *[F.coalesce(F.col(c).cast("long"), z).alias(c)
                                    for c in ("n_results", "n_programme", "n_payout_pools")])
    return (out.withColumn("n_form", F.col("n_results"))
            .where((F.col("n_results") != 6) | (F.col("n_programme") != 6)
                   | (F.col("n_payout_pools") != 7) | (F.col("n_results") != F.col("n_programme"))))


# Reference SQL (DuckDB dialect) for the encoding jobs, compared with them in tests.

CATEGORY_VOCABULARIES_SQL = """
WITH l AS (
  SELECT 'branch' AS column_name, branch AS value FROM race_programmes
  UNION ALL SELECT 'grade', grade FROM race_programmes
  UNION ALL SELECT 'weather', weather FROM race_results
  UNION ALL SELECT 'wind_dir', wind_dir FROM race_results)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INT) AS level_idx,
       count(*) AS n_rows
FROM l WHERE value IS NOT NULL GROUP BY column_name, value
"""

ONE_HOT_CATEGORIES_SQL = f"""
WITH v AS ({CATEGORY_VOCABULARIES_SQL}),
r AS (SELECT race_code, lane, weather, wind_dir FROM
        (SELECT *, row_number() OVER (PARTITION BY race_code, lane ORDER BY loaded_at) AS rn FROM race_results)
      WHERE rn = 1),
p AS (SELECT DISTINCT race_code, lane, branch, grade FROM race_programmes),
e AS (SELECT * FROM r JOIN p USING (race_code, lane)),
x AS (SELECT race_code, lane, 'branch' AS column_name, branch AS val FROM e
      UNION ALL SELECT race_code, lane, 'grade', grade FROM e
      UNION ALL SELECT race_code, lane, 'weather', weather FROM e
      UNION ALL SELECT race_code, lane, 'wind_dir', wind_dir FROM e)
SELECT x.race_code, x.lane, x.column_name, v.value, CAST(coalesce(x.val = v.value, false) AS INT) AS flag
FROM x JOIN v USING (column_name)
"""

ENCODE_RACER_IDS_SQL = """
SELECT racer_id, CAST(row_number() OVER (ORDER BY racer_id) - 1 AS INT) AS code
FROM (SELECT DISTINCT racer_id FROM race_results)
"""

BASE_TABLE_ROW_COUNTS_SQL = """
WITH r AS (SELECT race_code, count(DISTINCT lane) AS n_results FROM race_results GROUP BY race_code),
p AS (SELECT race_code, count(DISTINCT lane) AS n_programme FROM race_programmes GROUP BY race_code),
q AS (SELECT race_code, count(DISTINCT pool) AS n_payout_pools FROM payouts GROUP BY race_code),
a AS (SELECT race_code, coalesce(n_results, 0) AS n_results, coalesce(n_programme, 0) AS n_programme,
             coalesce(n_payout_pools, 0) AS n_payout_pools
      FROM r FULL JOIN p USING (race_code) FULL JOIN q USING (race_code))
SELECT race_code, n_results, n_programme, n_payout_pools, n_results AS n_form FROM a
WHERE n_results <> 6 OR n_programme <> 6 OR n_payout_pools <> 7 OR n_results <> n_programme
"""
