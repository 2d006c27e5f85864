"""Point-in-time form features: rates and means over each racer's earlier races.

History of a target row is the same racer's stored rows with a strictly
earlier ``race_ts``; rows at the same time never count. Three scopes narrow
the history (every race, same venue, same lane) and three horizons take all
of it or only the latest 10 or 5 rows, ordered by ``race_ts`` then
``race_code``.

Rows move once, to a task that holds all rows of a racer. There running totals over the
racer's rows in time order give all scopes and horizons. A racer with more than ``BUSY`` rows
would be too much for one task, because one racer may hold a large share of all rows. Their
time is cut into stretches of that size, and each later stretch gets the totals and the
latest rows of those before it.

Measures that cannot be taken off a running total again, such as minima, take windows
instead, and busy racers are then computed in groups:

1. History rows collapse into one group per (scope key, ``race_ts``). A
   group holds at most one row per venue and round, so its size is bounded.
   Targets add empty groups at their own time.
2. A running sum over the groups of each scope key (ordered by time) gives,
   for every group, the totals strictly before it and the row count ``P``
   before it. A key has at most one group per race slot of the calendar.
3. Each history row gets its global position inside its scope key, from its
   group's offset plus a window over the small group.
4. Positions are cut into segments. A row near the end of one also enters the
   next, so a window over one segment sees the latest N rows up to every position.
   The latest N rows before a group are those up to position ``P``, found with
   one equi-join on (scope key, position).

A measure says how the values of two stretches of history join (sum, minimum or
maximum), so every measure works over every scope and horizon.

There every step is a hash aggregate, a window over bounded groups or an
equi-join, so busy racers spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from laneform.operators.cleaning import results_dedup
from laneform.tables import broadcast_if_small

# Sums of the 2-decimal timings are kept exact, as whole ten-thousandths.
EXACT = "decimal(18,4)"


MERGES = {"sum": F.sum, "min": F.min, "max": F.max}
# Positions in one segment.
SEGMENT = 4096
# The most rows a racer may have in one task, and about how many rows a task takes.
BUSY, TASK_ROWS = 100_000, 250_000


@dataclass(frozen=True)
class Measure:
    """A form measure over any columns of the history rows.

    Each part is an expression of one row and the way its values join: ``sum``, ``min``
    or ``max``. ``value`` makes the measure from the joined parts, which are NULL without history.
    """

    name: str
    parts: list[tuple[Column, str]]
    value: Callable[..., Column]


def mean(name: str, value: Column, counted: Column, empty: float | None = None, unit: int = 1) -> Measure:
    """Sum of ``value``, given in parts of ``unit``, over the number of ``counted`` rows; ``empty`` where there are none."""
    return Measure(name, [(F.when(counted, value).otherwise(0), "sum"), (F.when(counted, 1).otherwise(0), "sum")],
                   lambda v, n: F.when(n > 0, v.cast("double") / unit / n.cast("double")).otherwise(F.lit(empty).cast("double")))


def default_measures() -> list[Measure]:
    """Win rate, top-3 rate, mean finish (non-finishes as 0), mean start, mean exhibition."""
    fp, every = F.col("finish_pos"), F.lit(True)
    st, ex = F.col("start_timing"), F.col("exhibition_time")

    def exact(timing: Column) -> Column:
        return F.coalesce((timing.cast(EXACT) * 10_000).cast("long"), F.lit(0))

    return [
        mean("win_rate", F.when(fp == 1, 1).otherwise(0), every, 0.0),
        mean("top3_rate", F.when(fp <= 3, 1).otherwise(0), every, 0.0),
        mean("avg_finish", F.coalesce(fp, F.lit(0)), every),
        mean("avg_start", exact(st), st.isNotNull(), unit=10_000),
        mean("avg_exhibition", exact(ex), ex.isNotNull(), unit=10_000),
    ]


def running_measures() -> list[Measure]:
    """How often a racer does not finish, speed in metres a second, and lanes gained before the start."""
    seconds, course = F.col("race_seconds"), F.col("entry_course")
    return [
        mean("status_rate", F.when(F.col("finish_status").isNotNull(), 1).otherwise(0), F.lit(True), 0.0),
        mean("avg_speed", F.col("distance_m") / seconds, F.coalesce(seconds > 0, F.lit(False))),
        mean("avg_course_shift", F.coalesce(F.col("lane") - course, F.lit(0)), course.isNotNull()),
    ]


# Scope name and the columns that, beside racer_id, define it.
SCOPES = [("all", []), ("venue", ["venue"]), ("lane", ["lane"])]
# Horizons in output order: every earlier row, then the latest 10 and 5.
HORIZONS = [None, 10, 5]

HISTORY_COLUMNS = ["race_code", "lane", "racer_id", "venue", "race_ts", "finish_pos",
                   "start_timing", "exhibition_time"]
TARGET_COLUMNS = ["race_code", "lane", "racer_id", "venue", "race_ts"]


# Names of the default measures, in output order.
MEASURE_NAMES = ["win_rate", "top3_rate", "avg_finish", "avg_start", "avg_exhibition"]


def feature_names(measures: list[Measure] | None = None, scopes=None, horizons=None) -> list[str]:
    """Output columns ``{scope}_{measure}_{horizon}``, by horizon, scope, then measure."""
    names = [m.name for m in measures] if measures else MEASURE_NAMES
    return [f"{s}_{m}_{'all' if h is None else h}"
            for h in (horizons or HORIZONS) for s, _ in (scopes or SCOPES) for m in names]


def _parts(measures: list[Measure]) -> dict[str, tuple[Column, str]]:
    return {f"_p{i}_{j}": part for i, m in enumerate(measures) for j, part in enumerate(m.parts)}


def _merged(parts: dict, prefix: str = "", over: Window | None = None) -> list[Column]:
    """Every part joined over a group or a window."""
    found = {n: MERGES[how](n) for n, (_, how) in parts.items()}
    return [(c if over is None else c.over(over)).alias(f"{prefix}{n}") for n, c in found.items()]


def _values(scope: str, measures: list[Measure], horizons: list, prefix: str = "") -> list[Column]:
    """The measures of one scope from its joined parts."""
    return [m.value(*[F.col(f"{prefix}{h or 'all'}_p{i}_{j}") for j in range(len(m.parts))]).alias(f"{scope}_{m.name}_{h or 'all'}")
            for h in horizons for i, m in enumerate(measures)]


def _whole(parts: dict, history: DataFrame) -> set[str]:
    """Parts that are sums of whole numbers and never NULL: they can be taken off a running total again."""
    kinds = history.select(*[c.alias(n) for n, (c, _) in parts.items()]).schema
    return {n for n, (_, how) in parts.items() if how == "sum" and not kinds[n].nullable and isinstance(kinds[n].dataType, IntegralType)}


def _stretches(rows: DataFrame, busy: list, most: int) -> DataFrame:
    """``rows`` with ``_stretch``, the number of the time stretch of a busy racer, who has up to ``most`` rows."""
    n = 1 + most // BUSY
    # Collected, because approximate borders can differ from one evaluation to the next.
    borders = rows.where(F.col("racer_id").isin(busy)).groupBy("racer_id").agg(
        F.percentile_approx("race_ts", [k / n for k in range(1, n)], max(10_000, 10 * n)).alias("_borders"))
    small = rows.sparkSession.createDataFrame(borders.collect(), borders.schema)
    earlier = F.size(F.filter("_borders", lambda x: x < F.col("race_ts")))
    return rows.join(F.broadcast(small), "racer_id", "left").select(
        *rows.columns, F.when(F.col("_borders").isNull(), 0).otherwise(earlier).alias("_stretch"), F.size("_borders").alias("_last"))


def _carried(rows: DataFrame, parts: list[str], scopes: list, latest: int) -> DataFrame:
    """What each stretch of a busy racer hands on to every later one, for each scope: its ``latest`` rows and one row for all before them."""
    past, found = rows.where("_past AND _last > _stretch"), []
    for number, (_, extra) in enumerate(scopes):
        key = ["racer_id", *extra, "_stretch"]
        back = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in ("race_ts", "race_code", "lane")])
        turn = F.least(F.row_number().over(back), F.lit(latest + 1)).alias("_turn")
        groups = past.select(*TARGET_COLUMNS, "_stretch", "_last", *parts, turn).groupBy(*key, "_turn").agg(
            F.max(F.struct("race_ts", "race_code", F.col("lane").alias("_lane"), F.col("venue").alias("_venue"))).alias("_at"),
            F.max("_last").alias("_last"), *[F.sum(p).cast("long").alias(p) for p in parts])
        found.append(groups.select(
            "racer_id", "_at.race_ts", "_at.race_code", F.col("_at._lane").alias("lane"), F.col("_at._venue").alias("venue"), *parts,
            F.lit(True).alias("_past"), F.lit(False).alias("_asked"), F.lit(number).alias("_scope"),
            F.explode(F.sequence(F.col("_stretch") + 1, "_last")).alias("_stretch")))
    return reduce(DataFrame.unionByName, found)


def _totals(rows: DataFrame, parts: list[str], scopes: list, horizons: list) -> DataFrame:
    """The rows ``_asked`` for with the totals of ``parts`` over their history, as ``{scope}_{horizon}{part}``, NULL without history.

    History rows are those with ``_past``. All rows of a racer, or of a busy racer's ``_stretch``, are in one partition; a row with a
    ``_scope`` counts in that scope only.
    """
    kept = [c for c in rows.columns if c not in ("_past", "_asked", "_scope", "_stretch", *parts)]
    owner = [c for c in ("racer_id", "_stretch") if c in rows.columns]

    def codes(table: pa.Table, c: str) -> np.ndarray:
        return table[c].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        order = pc.sort_indices(table.select(["race_ts", "race_code", "lane"]), null_placement="at_start", sort_keys=[
            (c, "ascending") for c in ("race_ts", "race_code", "lane")]).to_numpy()
        time = codes(table, "race_ts")[order]
        time = np.cumsum(np.r_[False, time[1:] != time[:-1]])
        past, asked = (table[c].to_numpy() for c in ("_past", "_asked"))
        # A row can be a target and history too. As a target it stands before the history rows of its own time.
        a, b = asked[order], past[order]
        turn = np.argsort(np.r_[2 * time[a], 2 * time[b] + 1], kind="stable")
        row, is_past = np.r_[order[a], order[b]][turn], np.r_[np.zeros(a.sum(), bool), np.ones(b.sum(), bool)][turn]
        value = np.stack([table[p].to_numpy().astype(np.int64) for p in parts])
        place, n = np.cumsum(asked) - 1, int(asked.sum())
        only = pc.fill_null(table["_scope"], -1).to_numpy()[row] if "_scope" in table.column_names else None
        out = table.select(kept).take(pa.array(np.flatnonzero(asked)))
        for number, (scope, extra) in enumerate(scopes):
            key = np.zeros(len(past), np.int64)
            for c in (*owner, *extra):
                code = codes(table, c)
                key = key * (int(code.max()) + 1) + code
            own = np.arange(len(row)) if only is None else np.flatnonzero((only < 0) | (only == number))
            own = own[np.argsort(key[row[own]], kind="stable")]
            at, counts = row[own], is_past[own]
            group = key[at]
            begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            before = np.r_[0, np.cumsum(counts)]
            first = np.repeat(before[begin], np.diff(np.r_[begin, len(group)]))[~counts]
            last = before[:-1][~counts]
            total = np.concatenate([np.zeros((len(parts), 1), np.int64), np.cumsum(value[:, at[counts]], 1)], 1)
            back = np.empty(n, np.int64)
            back[place[at[~counts]]] = np.arange(n)
            first, last = first[back], last[back]
            for h in horizons:
                found = total[:, last] - total[:, first if h is None else np.maximum(first, last - h)]
                for p, x in zip(parts, found, strict=True):
                    out = out.append_column(f"{scope}_{h or 'all'}{p}", pa.array(x, mask=first == last))
        yield from out.to_batches(max_chunksize=10_000)

    names = [f"{scope}_{h or 'all'}{p}" for scope, _ in scopes for h in horizons for p in parts]
    return rows.mapInArrow(run, StructType([*(rows.schema[c] for c in kept), *(StructField(n, LongType()) for n in names)]))


def _running_features(rows: DataFrame, scopes: list, measures: list[Measure], horizons: list) -> DataFrame:
    """Features of the rows ``_asked`` for, from measures that are sums of whole numbers."""
    parts = list(_parts(measures))
    sizes = rows.groupBy("racer_id").count()
    found = sizes.agg(F.sum("count").alias("rows"), F.max("count").alias("most"),
                      F.collect_list(F.when(F.col("count") > BUSY, F.col("racer_id"))).alias("busy")).first()
    tasks, kept = 1 + (found["rows"] or 0) // TASK_ROWS, [c for c in rows.columns if c not in ("_past", "_asked", *parts)]
    if found["busy"]:
        rows = _stretches(rows, found["busy"], found["most"])
        carried = _carried(rows, parts, scopes, max([h for h in horizons if h is not None], default=0))
        rows = rows.drop("_last").unionByName(carried, allowMissingColumns=True).repartition(tasks, "racer_id", "_stretch")
    else:
        rows = rows.repartition(tasks, "racer_id")
    values = []
    for scope, extra in scopes:
        known = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in ("racer_id", *extra, "race_ts")))
        values += [F.when(known, v).alias(n) for v, n in zip(
            _values(scope, measures, horizons, f"{scope}_"), feature_names(measures, [(scope, extra)], horizons), strict=True)]
    return _totals(rows, parts, scopes, horizons).select(*kept, *values)


def _racer_features(history: DataFrame, targets: DataFrame, scopes: list, measures: list[Measure], horizons: list,
                    tasks: int) -> DataFrame:
    """Features, from windows, of all targets whose racers have few enough rows for one task."""
    parts = _parts(measures)
    rows = history.select(*TARGET_COLUMNS, F.lit(1).alias("_n"), *[c.alias(n) for n, (c, _) in parts.items()])
    whole = _whole(parts, history)
    moving = {n: p for n, p in parts.items() if n not in whole}
    marks = targets.select("*", F.lit(0).alias("_n"), *[F.lit(None).cast(rows.schema[n].dataType).alias(n) for n in parts])
    rows = rows.unionByName(marks, allowMissingColumns=True).repartition(tasks, "racer_id")
    for scope, extra in scopes:
        key, kept = ["racer_id", *extra], rows.columns
        # Targets stand before the history rows of their own time, at the position of the last row before them.
        before = Window.partitionBy(*key).orderBy("race_ts", "_n", "race_code", "lane").rowsBetween(Window.unboundedPreceding, 0)
        near = Window.partitionBy(*key).orderBy("_pos")
        rows = rows.select("*", F.sum("_n").over(before).alias("_pos"), *_merged(parts, "all", before))
        rows = rows.select("*", *[c for h in horizons if h is not None for c in (
            *_merged(moving, str(h), near.rangeBetween(1 - h, 0)),
            *[(F.col(f"all{n}") - F.coalesce(F.first(f"all{n}").over(near.rangeBetween(-h, -h)), F.lit(0))).alias(f"{h}{n}") for n in whole])])
        known = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in (*key, "race_ts")))
        rows = rows.select(*kept, *[F.when(known, v).alias(n) for v, n in zip(
            _values(scope, measures, horizons), feature_names(measures, [(scope, extra)], horizons), strict=True)])
    return rows.where("_n = 0")


def _scope_features(history: DataFrame, targets: DataFrame, scope: str, extra: list[str],
                    measures: list[Measure], horizons: list) -> DataFrame:
    """Features of one scope per target group (scope key, race_ts)."""
    key = ["racer_id", *extra]
    parts = _parts(measures)
    ids = list(dict.fromkeys([*key, "race_ts", "race_code", "lane"]))
    rows = history.select(*ids, F.lit(1).alias("_n"), *[c.alias(n) for n, (c, _) in parts.items()])
    # Targets contribute empty groups so that every target time has a group.
    marks = targets.select(*key, "race_ts", F.lit(0).alias("_n"),
                           *[F.lit(None).cast(rows.schema[n].dataType).alias(n) for n in parts])
    groups = (rows.select(*key, "race_ts", "_n", *parts).unionByName(marks)
              .groupBy(*key, "race_ts").agg(F.sum("_n").alias("_n"), *_merged(parts)))
    w_key = Window.partitionBy(*key).orderBy("race_ts").rowsBetween(Window.unboundedPreceding, -1)
    out = groups.select(*key, "race_ts", F.coalesce(F.sum("_n").over(w_key), F.lit(0)).alias("_pos"), *_merged(parts, "all", w_key))

    lagged = [h for h in horizons if h is not None]
    if lagged:
        in_group = Window.partitionBy(*key, "race_ts").orderBy("race_code", "lane")
        placed = rows.join(out.select(*key, "race_ts", F.col("_pos").alias("_before")), [*key, "race_ts"]).select(
            *key, (F.col("_before") + F.row_number().over(in_group)).alias("_pos"), *parts)
        own = F.floor((F.col("_pos") - 1) / SEGMENT)
        reach = F.floor((F.col("_pos") + max(lagged) - 2) / SEGMENT)
        cut = placed.withColumn("_segment", F.explode(F.sequence(own, reach)))
        near = Window.partitionBy(*key, "_segment").orderBy("_pos")
        latest = cut.select(*key, "_pos", "_segment", *[c for h in lagged for c in _merged(parts, str(h), near.rowsBetween(1 - h, 0))])
        out = out.join(latest.where(F.col("_segment") == own).drop("_segment"), [*key, "_pos"], "left")
    return out.select(*key, "race_ts", *_values(scope, measures, horizons))


def form_features(history: DataFrame, targets: DataFrame | Column, measures: list[Measure] | None = None,
                  scopes=None, horizons=None, keep: list[str] | None = None) -> DataFrame:
    """Form features of every target row against ``history``, with the columns ``keep`` of the targets.

    ``history`` holds one row per (race_code, lane) with ``TARGET_COLUMNS`` and what the measures read;
    ``targets`` holds one row per (race_code, lane) with ``TARGET_COLUMNS``, or is a condition that marks
    history rows as targets, which then move once. Targets never count as history unless they are also history rows.
    """
    ms = measures or default_measures()
    sc = scopes or SCOPES
    hz = horizons or HORIZONS
    own = [F.struct(*keep).alias("_own")] if keep else []
    result = ["race_code", "lane", *(["_own.*"] if keep else [])]
    names = feature_names(ms, sc, hz)
    parts, marked = _parts(ms), isinstance(targets, Column)
    if len(_whole(parts, history)) == len(parts):
        rows = history.select(*TARGET_COLUMNS, *(own if marked else []), F.lit(True).alias("_past"),
                              (F.coalesce(targets, F.lit(False)) if marked else F.lit(False)).alias("_asked"),
                              *[c.cast("long").alias(n) for n, (c, _) in parts.items()])
        if not marked:
            rows = rows.unionByName(targets.select(*TARGET_COLUMNS, *own, F.lit(False).alias("_past"), F.lit(True).alias("_asked"),
                                                   *[F.lit(0).cast("long").alias(n) for n in parts]), allowMissingColumns=True)
        return _running_features(rows, sc, ms, hz).select(*result, *names)
    tgt = (history.where(targets) if marked else targets).select(*TARGET_COLUMNS, *own)
    sizes = history.select("racer_id").unionAll(tgt.select("racer_id")).groupBy("racer_id").count()
    found = sizes.agg(F.sum("count").alias("rows"), F.collect_list(F.when(F.col("count") > BUSY, F.col("racer_id"))).alias("busy")).first()
    busy = F.coalesce(F.col("racer_id").isin(found["busy"]), F.lit(False))
    few = [x.where(~busy) if found["busy"] else x for x in (history, tgt)]
    rows = _racer_features(*few, sc, ms, hz, 1 + (found["rows"] or 0) // TASK_ROWS).select(*result, *names)
    if not found["busy"]:
        return rows
    out, theirs = tgt.where(busy), history.where(busy)
    for scope, extra in sc:
        out = out.join(_scope_features(theirs, tgt.where(busy), scope, extra, ms, hz), ["racer_id", *extra, "race_ts"], "left")
    return rows.unionByName(out.select(*result, *names))


def history_rows(results: DataFrame) -> DataFrame:
    """Stored results, one row per (race_code, lane), as form history."""
    return results_dedup(results, HISTORY_COLUMNS)


def history_of(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Form history of the target racers alone, so that a card of few racers costs little.

    Repeated loads are settled first: a later load may name another racer.
    """
    racers = targets.select("racer_id").distinct()
    return history_rows(results).join(broadcast_if_small(racers), "racer_id", "left_semi")


def stored_form(results: DataFrame) -> DataFrame:
    """Form features of every stored result row against all stored results."""
    hist = history_rows(results)
    return form_features(hist, F.lit(True))


def card_targets(programmes: DataFrame, results: DataFrame) -> DataFrame:
    """Programme entrants of races with no stored result, with their race time."""
    prog = (programmes.select("race_code", "lane", "racer_id", "venue", "race_date", "round")
            .dropDuplicates(["race_code", "lane"]))
    return (prog.join(results.select("race_code"), "race_code", "left_anti")
            .select("race_code", "lane", "racer_id", "venue",
                    F.timestamp_add("HOUR", F.col("round"),
                                    F.col("race_date").cast("timestamp_ntz")).alias("race_ts")))


def racer_form_history(results: DataFrame) -> DataFrame:
    """Each stored row with its position in the racer's history and prior counts.

    ``seq`` orders the racer's rows by race_ts then race_code; ``prior_rows``
    and ``prior_wins`` count rows with a strictly earlier race_ts.
    """
    hist = history_rows(results)
    win = F.when(F.col("finish_pos") == 1, 1).otherwise(0).cast("long")
    groups = (hist.groupBy("racer_id", "race_ts")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum(win).alias("_w")))
    w_key = Window.partitionBy("racer_id").orderBy("race_ts").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select("racer_id", "race_ts",
                           F.coalesce(F.sum("_n").over(w_key), F.lit(0)).alias("prior_rows"),
                           F.coalesce(F.sum("_w").over(w_key), F.lit(0)).alias("prior_wins"))
    w_grp = Window.partitionBy("racer_id", "race_ts").orderBy("race_code", "lane")
    return (hist.join(before, ["racer_id", "race_ts"], "inner")
            .select("race_code", "lane", "racer_id", "race_ts",
                    (F.col("prior_rows") + F.row_number().over(w_grp)).cast("int").alias("seq"),
                    F.col("prior_rows").cast("long").alias("prior_rows"),
                    F.col("prior_wins").cast("long").alias("prior_wins")))


# Reference SQL (DuckDB dialect) stating what the jobs of this module return.
# It is written the plain way, as a self-join of every row with the racer's
# earlier rows, and tests compare it with the Spark jobs.

def _no_history_default(c: str) -> str:
    return f"coalesce({c}, 0.0) AS {c}" if "_rate_" in c else c


def _form_sql(targets: str, history: str) -> str:
    aggs = []
    for h in (None, 10, 5):
        for scope, cond, rank in (("all", "TRUE", "r_all"), ("venue", "sv", "r_v"), ("lane", "sl", "r_l")):
            win = cond if h is None else f"{cond} AND {rank} <= {h}"
            hz = "all" if h is None else str(h)
            n = f"count(*) FILTER ({win})"
            aggs += [
                f"CASE WHEN {n} > 0 THEN (count(*) FILTER ({win} AND finish_pos = 1)) / {n} ELSE 0.0 END "
                f"AS {scope}_win_rate_{hz}",
                f"CASE WHEN {n} > 0 THEN (count(*) FILTER ({win} AND finish_pos <= 3)) / {n} ELSE 0.0 END "
                f"AS {scope}_top3_rate_{hz}",
                f"CASE WHEN {n} > 0 THEN sum(coalesce(finish_pos, 0)) FILTER ({win}) / {n} END "
                f"AS {scope}_avg_finish_{hz}",
                f"avg(start_timing) FILTER ({win}) AS {scope}_avg_start_{hz}",
                f"avg(exhibition_time) FILTER ({win}) AS {scope}_avg_exhibition_{hz}",
            ]
    return f"""
WITH h AS ({history}), t AS ({targets}),
p AS (
  SELECT t.race_code, t.lane, x.finish_pos, x.start_timing, x.exhibition_time,
         x.venue = t.venue AS sv, x.lane = t.lane AS sl,
         row_number() OVER (PARTITION BY t.race_code, t.lane
                            ORDER BY x.race_ts DESC, x.race_code DESC, x.lane DESC) AS r_all,
         row_number() OVER (PARTITION BY t.race_code, t.lane, x.venue = t.venue
                            ORDER BY x.race_ts DESC, x.race_code DESC, x.lane DESC) AS r_v,
         row_number() OVER (PARTITION BY t.race_code, t.lane, x.lane = t.lane
                            ORDER BY x.race_ts DESC, x.race_code DESC, x.lane DESC) AS r_l
  FROM t JOIN h x ON x.racer_id = t.racer_id AND x.race_ts < t.race_ts),
f AS (SELECT race_code, lane, {', '.join(aggs)} FROM p GROUP BY race_code, lane)
SELECT t.race_code, t.lane, {', '.join(_no_history_default(c) for c in feature_names())}
FROM t LEFT JOIN f USING (race_code, lane)
"""


HISTORY_SQL = """
SELECT race_code, lane, racer_id, venue, race_ts, finish_pos, start_timing, exhibition_time
FROM (SELECT *, row_number() OVER (PARTITION BY race_code, lane ORDER BY loaded_at) AS rn
      FROM race_results) WHERE rn = 1
"""

FORM_FEATURES_SQL = _form_sql(HISTORY_SQL, HISTORY_SQL)

CARD_TARGETS_SQL = """
SELECT DISTINCT race_code, lane, racer_id, venue, CAST(race_date AS TIMESTAMP) + to_hours(round) AS race_ts
FROM race_programmes WHERE race_code NOT IN (SELECT race_code FROM race_results)
"""

FORM_FOR_CARD_SQL = _form_sql(CARD_TARGETS_SQL, HISTORY_SQL)

CUSTOM_FORM_SQL = """
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_code, lane ORDER BY loaded_at) AS rn FROM race_results)
           WHERE rn = 1),
p AS (SELECT t.race_code, t.lane, x.finish_status, x.distance_m, x.race_seconds, x.lane - x.entry_course AS shift, s.scope,
             row_number() OVER (PARTITION BY t.race_code, t.lane, s.scope
                                ORDER BY x.race_ts DESC, x.race_code DESC, x.lane DESC) AS r
      FROM h t JOIN h x ON x.racer_id = t.racer_id AND x.race_ts < t.race_ts
      JOIN (VALUES ('all'), ('venue'), ('lane')) s(scope)
        ON s.scope = 'all' OR s.scope = 'venue' AND x.venue = t.venue OR s.scope = 'lane' AND x.lane = t.lane)
SELECT h.race_code, h.lane, f.* EXCLUDE (race_code, lane) REPLACE (""" + ", ".join(
    f"coalesce(f.{s}_status_rate_{h}, 0.0) AS {s}_status_rate_{h}" for h in ("all", 10, 5) for s in ("all", "venue", "lane")) + """)
FROM h LEFT JOIN (
  SELECT race_code, lane, """ + ", ".join(
    f"coalesce(count(finish_status) FILTER ({w}) / nullif(count(*) FILTER ({w}), 0), 0.0) AS {s}_status_rate_{h}, "
    f"avg(distance_m / race_seconds) FILTER ({w} AND race_seconds > 0) AS {s}_avg_speed_{h}, "
    f"avg(shift) FILTER ({w}) AS {s}_avg_course_shift_{h}"
    for h in ("all", 10, 5) for s in ("all", "venue", "lane")
    for w in [f"scope = '{s}'" + ("" if h == "all" else f" AND r <= {h}")]) + """
  FROM p GROUP BY race_code, lane) f USING (race_code, lane)
"""

RACER_FORM_HISTORY_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT a.race_code, a.lane, a.racer_id, a.race_ts,
       CAST((SELECT count(*) FROM h b WHERE b.racer_id = a.racer_id
             AND (b.race_ts < a.race_ts OR (b.race_ts = a.race_ts AND (b.race_code < a.race_code
                  OR (b.race_code = a.race_code AND b.lane <= a.lane))))) AS INT) AS seq,
       (SELECT count(*) FROM h b WHERE b.racer_id = a.racer_id AND b.race_ts < a.race_ts) AS prior_rows,
       (SELECT count(*) FROM h b WHERE b.racer_id = a.racer_id AND b.race_ts < a.race_ts
          AND b.finish_pos = 1) AS prior_wins
FROM h a
"""
