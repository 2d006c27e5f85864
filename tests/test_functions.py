"""Column expressions and the threshold grid on hand-worked values."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from laneform.functions import columns as C
from laneform.operators.backtest import TOP3_GRID, WIN_GRID, Grid


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_race_seconds_uses_tenths(spark):
    got = _one(spark, C.race_seconds(F.col("t")), "t string",
               [("1.50.6",), ("1.49.3",), (" .  .",), ("",), (None,)])
    assert got[:2] == [110.6, 109.3]
    assert got[2:] == [None, None, None]


def test_fold_width_and_spaces(spark):
    got = _one(spark, C.no_spaces(C.fold_width(F.col("t"))), "t string",
               [("１２Ｒ：３４",), ("上　健 五 ",)])
    assert got == ["12R:34", "上健五"]


def test_race_code_and_time(spark):
    df = spark.createDataFrame([(datetime.date(2024, 3, 5), "ABC", 7)], "d date, v string, r int")
    row = df.select(C.race_code(F.col("d"), F.col("v"), F.col("r")).alias("k"),
                    C.race_ts_from(F.col("d"), F.col("r")).alias("ts")).first()
    assert row["k"] == "20240305ABC07"
    assert row["ts"] == datetime.datetime(2024, 3, 5, 7, 0)


def test_race_url_keeps_leading_zero(spark):
    df = spark.createDataFrame([(3, 4, datetime.date(2024, 1, 9))], "r int, n int, d date")
    url = df.select(C.race_url("https://x.test/r", F.col("r"), F.col("n"), F.col("d"))).first()[0]
    assert url == "https://x.test/r?rno=03&jcd=04&hd=20240109"


def test_wind_direction_wraps_and_calm(spark):
    # heading 14, wind 2: (2 - 14) mod 16 = 4 -> west; odd differences have no label.
    got = _one(spark, C.wind_direction(F.col("w"), F.col("h")), "w int, h int",
               [(2, 14), (0, 0), (8, 0), (17, 5), (3, 0)])
    assert got == ["西", "南", "北", "無風", None]


def test_meet_slot(spark):
    got = _one(spark, C.meet_slot(F.col("c")), "c string", [("3",), (" ",), ("F",), ("K",), (None,)])
    assert got == [3, None, None, None, None]


def test_ticket_string_and_pass_rule(spark):
    df = spark.createDataFrame([(2, 1, 4, 0.5, 0.5), (1, 3, 2, None, 0.0),
                                (3, 2, 1, 0.4999999999, 0.5)], "a int, b int, c int, z double, t double")
    rows = df.select(C.ticket_string(F.col("a"), F.col("b"), F.col("c")).alias("k"),
                     C.passes(F.col("z"), F.col("t")).alias("p")).collect()
    assert [r["k"] for r in rows] == ["2-1-4", "1-3-2", "3-2-1"]
    # A NULL score never passes; a last-bit difference below 1e-9 does.
    assert [r["p"] for r in rows] == [True, False, True]


def test_snap_is_first_grid_value_strictly_above():
    assert abs(WIN_GRID.snap(0.2) - 0.5) < 1e-12
    assert abs(WIN_GRID.snap(0.4) - 0.5) < 1e-12
    assert abs(WIN_GRID.snap(1.1) - 1.13) < 1e-12
    assert abs(WIN_GRID.snap(1.9) - 1.91) < 1e-12
    assert WIN_GRID.snap(3.5) is None
    assert abs(TOP3_GRID.snap(0.0) - 0.02) < 1e-12


def test_imax_equals_brute_force(spark):
    rng = random.Random(3)
    grid = Grid(0.5, 3.5)
    values = [grid.value(i) for i in range(grid.n)]
    scores = [rng.uniform(-1, 4) for _ in range(300)] + values + [None, 0.5, 3.47, 3.5]
    got = _one(spark, grid.imax(F.col("z")), "z double", [(s,) for s in scores])

    def brute(z):
        if z is None:
            return -1
        live = [i for i, t in enumerate(values) if round(z, 9) >= round(t, 9)]
        return max(live) if live else -1

    assert got == [brute(z) for z in scores]


def test_dense_codes_on_sparse_ids(spark):
    from laneform.operators.encoding import dense_codes

    rng = random.Random(5)
    ids = [rng.randrange(-2**62, 2**62) for _ in range(500)]
    rows = [(i,) for i in ids + ids[:50] + [None]]
    got = {r["racer_id"]: r["code"] for r in dense_codes(
        spark.createDataFrame(rows, "racer_id bigint"), partitions=7).collect()}
    assert got == {v: k for k, v in enumerate(sorted(set(ids)))}
