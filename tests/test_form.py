"""Point-in-time form against a brute-force loop, on small hand-built rows.

The rows include a racer at two venues in the same hour, non-finishers,
missing start and exhibition times, a repeated delivery of one row and a
racer with no history, so that ties, NULL measures and empty windows are all
exercised.
"""

from __future__ import annotations

import datetime
import math

import os
import tempfile

from pyspark.sql import functions as F

from laneform import tables
from laneform.operators import form
from laneform.plans import jobs

from .conftest import assert_rows_equal, duck

HISTORY_SCHEMA = ("race_code string, lane int, racer_id bigint, venue string, race_ts timestamp_ntz, "
                  "finish_pos int, start_timing double, exhibition_time double")


def _rows():
    t0 = datetime.datetime(2024, 1, 1)
    out = []
    # Racer 1: twelve races alternating two venues, some at the same hour.
    for k in range(12):
        ts = t0 + datetime.timedelta(hours=k // 2 * 3 + (k % 2 == 1 and k % 4 == 1) * 0)
        venue = "AAA" if k % 2 == 0 else "BBB"
        lane = 1 + k % 3
        fin = None if k in (3, 7) else 1 + (k * 5) % 6
        st = None if k in (2, 9) else 0.1 + k / 100
        ex = None if k == 3 else 6.5 + k / 100
        out.append((f"2024010{1 + k // 10}{venue}{k:02d}", lane, 1, venue, ts, fin, st, ex))
    # Racer 2: three races, the first delivered twice.
    for k in range(3):
        ts = t0 + datetime.timedelta(hours=5 * k + 1)
        out.append((f"20240102CCC{k:02d}", 4, 2, "CCC", ts, 1 + k, 0.2, 6.7))
    out.append(out[-3])
    # Racer 3: a single race, so it has no history.
    out.append(("20240103AAA01", 6, 3, "AAA", t0 + datetime.timedelta(days=2), 2, 0.15, 6.6))
    return out


def _brute(rows):
    uniq = {(r[0], r[1]): r for r in rows}
    hist = list(uniq.values())
    names = form.feature_names()
    out = {}
    for tgt in hist:
        code, lane, racer, venue, ts = tgt[:5]
        prior_all = sorted([h for h in hist if h[2] == racer and h[4] < ts], key=lambda h: (h[4], h[0], h[1]))
        feats = {}
        for horizon in (None, 10, 5):
            for scope in ("all", "venue", "lane"):
                prior = [h for h in prior_all if scope == "all" or (scope == "venue" and h[3] == venue)
                         or (scope == "lane" and h[1] == lane)]
                win = prior if horizon is None else prior[-horizon:]
                n = len(win)
                fins = [h[5] for h in win]
                sts = [h[6] for h in win if h[6] is not None]
                exs = [h[7] for h in win if h[7] is not None]
                h_name = "all" if horizon is None else str(horizon)
                feats[f"{scope}_win_rate_{h_name}"] = sum(f == 1 for f in fins) / n if n else 0.0
                feats[f"{scope}_top3_rate_{h_name}"] = (sum(f is not None and f <= 3 for f in fins) / n
                                                        if n else 0.0)
                feats[f"{scope}_avg_finish_{h_name}"] = sum(f or 0 for f in fins) / n if n else None
                feats[f"{scope}_avg_start_{h_name}"] = sum(sts) / len(sts) if sts else None
                feats[f"{scope}_avg_exhibition_{h_name}"] = sum(exs) / len(exs) if exs else None
        out[(code, lane)] = [feats[c] for c in names]
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_form_features_equal_brute_force(spark):
    rows = _rows()
    results = spark.createDataFrame(rows, HISTORY_SCHEMA)
    got = {(r["race_code"], r["lane"]): [r[c] for c in form.feature_names()]
           for r in form.stored_form(results).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    bad = [(k, c, g, w) for k in want for c, g, w in zip(form.feature_names(), got[k], want[k])
           if not _close(g, w)]
    assert not bad, bad[:5]


def test_busy_racers_have_the_same_form_as_others(spark, monkeypatch):
    results = spark.createDataFrame(_rows(), HISTORY_SCHEMA)
    plain = form.stored_form(results).toPandas()
    monkeypatch.setattr(form, "BUSY", 10)  # racer 1 alone has more rows
    assert_rows_equal(form.stored_form(results).toPandas(), plain)


def test_rows_move_once_for_all_scopes(spark):
    """Racers of ordinary size take one exchange beside the one that drops repeated deliveries."""
    hist = form.history_rows(spark.createDataFrame(_rows(), HISTORY_SCHEMA)).localCheckpoint()
    found = form.form_features(hist, hist.select(*form.TARGET_COLUMNS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan


def test_card_rows_never_count_as_history(spark):
    rows = _rows()
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    late = datetime.datetime(2024, 2, 1)
    # Two upcoming races of racer 1 at different hours: the later one must not see the earlier.
    targets = spark.createDataFrame(
        [("20240201AAA01", 1, 1, "AAA", late + datetime.timedelta(hours=1)),
         ("20240201AAA02", 1, 1, "AAA", late + datetime.timedelta(hours=2)),
         ("20240201AAA02", 2, 9, "AAA", late + datetime.timedelta(hours=2))],
        "race_code string, lane int, racer_id bigint, venue string, race_ts timestamp_ntz")
    got = {(r["race_code"], r["lane"]): r.asDict() for r in form.form_features(
        form.history_rows(history), targets).collect()}
    a, b = got[("20240201AAA01", 1)], got[("20240201AAA02", 1)]
    assert all(_close(a[c], b[c]) for c in form.feature_names())
    stranger = got[("20240201AAA02", 2)]
    assert stranger["all_win_rate_all"] == 0.0 and stranger["all_avg_finish_all"] is None


def test_future_rows_do_not_change_past_features(spark):
    rows = _rows()
    base = {(r["race_code"], r["lane"]): r.asDict() for r in
            form.stored_form(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()}
    later = rows + [("20240301AAA01", 1, 1, "AAA", datetime.datetime(2024, 3, 1, 1), 1, 0.1, 6.5)]
    again = {(r["race_code"], r["lane"]): r.asDict() for r in
             form.stored_form(spark.createDataFrame(later, HISTORY_SCHEMA)).collect()}
    for k, v in base.items():
        assert all(_close(v[c], again[k][c]) for c in form.feature_names())


def test_measures_that_cannot_be_subtracted(spark, monkeypatch):
    """Best exhibition time and worst finish over every horizon, with windows that cross segments."""
    monkeypatch.setattr(form, "SEGMENT", 4)
    rows = _rows()
    own = [form.Measure("best_time", [(F.col("exhibition_time"), "min")], lambda x: x),
           form.Measure("worst", [(F.col("finish_pos"), "max"), (F.lit(1), "sum")], lambda x, n: x * 100 + n)]
    hist = form.history_rows(spark.createDataFrame(rows, HISTORY_SCHEMA))
    got = {(r.race_code, r.lane): r for r in form.form_features(hist, hist.select(*form.TARGET_COLUMNS), own).collect()}
    uniq = list({(r[0], r[1]): r for r in rows}.values())
    for t in uniq:
        prior = sorted((h for h in uniq if h[2] == t[2] and h[4] < t[4]), key=lambda h: (h[4], h[0], h[1]))
        for scope, own_rows in {"all": prior, "venue": [h for h in prior if h[3] == t[3]], "lane": [h for h in prior if h[1] == t[1]]}.items():
            for horizon in (None, 10, 5):
                last = own_rows[-(horizon or 99):]
                times, places = [h[7] for h in last if h[7]], [h[5] for h in last if h[5]]
                r = got[t[0], t[1]]
                assert r[f"{scope}_best_time_{horizon or 'all'}"] == min(times, default=None)
                assert r[f"{scope}_worst_{horizon or 'all'}"] == (max(places) * 100 + len(last) if places else None)


def test_measures_over_other_result_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert_rows_equal(jobs.custom_form_measures(spark, folder).toPandas(),
                      duck(folder).execute(form.CUSTOM_FORM_SQL).df().fillna({
                          f"{s}_status_rate_{h}": 0.0 for s in ("all", "venue", "lane") for h in ("all", 10, 5)}))


def test_repaired_form_equals_form_computed_anew(spark, data_root):
    folder, store = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-form-") + "/form"
    results = tables.read(spark, folder, "race_results")
    # Two deliveries come late: one race of the middle of the time, and the last month.
    codes = sorted(r[0] for r in results.select("race_code").distinct().collect())
    late = F.col("race_code").isin(codes[len(codes) // 2]) | (F.col("race_code") >= codes[-30])
    known = form.history_rows(results.where(~late))
    jobs._write_form(form.form_features(known, known.select(*form.TARGET_COLUMNS)), store)
    files = lambda: {os.path.join(d, f) for d, _, fs in os.walk(store) for f in fs if f.endswith(".parquet")}
    before = files()
    changes = jobs.repair_form_table(spark, folder, store).collect()
    kinds = {(r.race_code, r.lane): r.change for r in changes}
    assert {k for k, v in kinds.items() if v == "added"} == {tuple(r) for r in results.where(late).select("race_code", "lane").collect()}
    assert "revised" in kinds.values()
    assert_rows_equal(spark.read.parquet(store).drop("batch_id", "race_month").toPandas(), form.stored_form(results).toPandas())
    assert len(before & files()) == len({d for d in os.listdir(store) if d.startswith("race_month=")}) - len({k[0][:6] for k in kinds})
    now = files()
    assert jobs.repair_form_table(spark, folder, store).isEmpty() and files() == now


def test_form_takes_other_columns_along(spark, monkeypatch):
    """Columns of the targets come back beside their form, for busy racers too, without moving the form again."""
    hist = form.history_rows(spark.createDataFrame(_rows(), HISTORY_SCHEMA)).localCheckpoint()
    targets = hist.select("*", F.concat("race_code", F.lit("!")).alias("note"))
    found = form.form_features(hist, targets, keep=["note", "finish_pos"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan
    want = form.form_features(hist, targets).join(targets.select("race_code", "lane", "note", "finish_pos"), ["race_code", "lane"]).toPandas()
    assert_rows_equal(found.toPandas(), want)
    monkeypatch.setattr(form, "BUSY", 10)
    assert_rows_equal(form.form_features(hist, targets, keep=["note", "finish_pos"]).toPandas(), want)


def test_history_rows_can_be_targets_without_a_second_copy(spark, monkeypatch):
    """A condition marks history rows as targets; their form equals that of the same rows given apart, for busy racers too."""
    hist = form.history_rows(spark.createDataFrame(_rows(), HISTORY_SCHEMA)).localCheckpoint()
    marked = F.col("lane") != 2
    want = form.form_features(hist, hist.where(marked).select(*form.TARGET_COLUMNS)).toPandas()
    found = form.form_features(hist, marked)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Union" not in plan
    assert_rows_equal(found.toPandas(), want)
    monkeypatch.setattr(form, "BUSY", 3)  # twelve rows in five stretches
    assert_rows_equal(form.form_features(hist, marked).toPandas(), want)
