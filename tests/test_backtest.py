"""Backtest properties: custom ticket builders, monotone sweeps, ledgers that add up to curves."""

from __future__ import annotations

import os
from dataclasses import replace
from statistics import mean

from pyspark.sql import functions as F

from laneform import tables
from laneform.operators import backtest as B
from laneform.operators import tickets as T
from laneform.operators.cleaning import filter_venues
from laneform.operators.scoring import holdout_scores


def _inputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scores = holdout_scores(tables.read(spark, folder, "race_results"),
                            tables.read(spark, folder, "race_programmes"))
    return scores, tables.read(spark, folder, "payouts")


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_custom_builder_equals_built_in_kind(spark, data_root):
    scores, payouts = _inputs(spark, data_root)
    exacta = B.STRATEGIES["exacta"]
    t1 = exacta.first_leg_threshold()

    def build(s):
        return T.exacta_tickets(s, t1, exacta.grid.lo)

    custom = replace(exacta, name="custom", builder=build)
    assert _rows(B.backtest(scores, payouts, custom)) == _rows(B.backtest(scores, payouts, exacta))


def test_bets_never_rise_with_threshold(spark, data_root):
    scores, payouts = _inputs(spark, data_root)
    for name in B.ALL_VENUE_STRATEGIES:
        rows = sorted((r["venue"], r["threshold_idx"], r["n_bets"])
                      for r in B.backtest(scores, payouts, B.STRATEGIES[name]).collect())
        for (v1, _, n1), (v2, _, n2) in zip(rows, rows[1:]):
            assert v1 != v2 or n2 <= n1, name


def test_ledger_adds_up_to_curve(spark, data_root):
    scores, payouts = _inputs(spark, data_root)
    for name in ("win", "place", "trifecta"):
        strat = B.STRATEGIES[name]
        curve = {(r["venue"], r["threshold_idx"]): (r["n_bets"], r["return_rate"])
                 for r in B.backtest(scores, payouts, strat).collect()}
        led = (B.ledger(scores, payouts, strat).groupBy("venue", "threshold_idx")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("paid", F.lit(0))).alias("paid")))
        got = {(r["venue"], r["threshold_idx"]): (r["n"], r["paid"] / (100.0 * r["n"])) for r in led.collect()}
        assert set(got) == set(curve)
        for k, (n, rate) in curve.items():
            assert got[k][0] == n and abs(got[k][1] - rate) < 1e-9, (name, k)


def test_filter_venues_by_list_and_pattern(spark, data_root):
    scores, _ = _inputs(spark, data_root)
    venues = sorted(r[0] for r in scores.select("venue").distinct().collect())[:2]
    by_list = filter_venues(scores, venues=venues)
    assert sorted(r[0] for r in by_list.select("venue").distinct().collect()) == venues
    by_pattern = filter_venues(scores, pattern=f"^.{{8}}({'|'.join(venues)})")
    assert by_pattern.count() == by_list.count()
