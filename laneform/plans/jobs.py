"""Named jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the stored
tables (``race_results``, ``race_programmes``, ``payouts``, ``daily_reports``,
``race_pages``, ``venues`` as Parquet) and returns a DataFrame. Jobs that
keep state (stores, stream checkpoints) write below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform import tables
from laneform.operators import backtest as B
from laneform.operators import cleaning, encoding, form, scoring, split, tickets
from laneform.session import configure, run_dir


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return tables.read(spark, base_dir, name)


def _scores(spark, base_dir, keep_finish=False, stored=False, finishers=True) -> DataFrame:
    """Holdout stand-in scores; with ``stored`` written once and read back.

    Backtests read the scores several times (each strategy, each ticket
    leg), so they use the stored form and never recompute the split, the
    deduplication and the race windows.
    """
    scores = scoring.holdout_scores(_t(spark, base_dir, "race_results"),
                                    _t(spark, base_dir, "race_programmes"), keep_finish=keep_finish,
                                    finishers=finishers)
    return tables.stage(scores, run_dir(spark, "scores")) if stored else scores


def _history(spark, results: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Deduplicated form history, of the target racers if given, written once: every scope and horizon reads it."""
    rows = form.history_rows(results) if targets is None else form.history_of(results, targets)
    return tables.stage(rows, run_dir(spark, "history"))


# ---------------------------------------------------------------- cleaning

def results_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored result row per race and lane, keeping the first load."""
    return cleaning.results_dedup(_t(spark, base_dir, "race_results"))


def finish_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finishers with their win and top-3 labels."""
    return cleaning.finish_labels(_t(spark, base_dir, "race_results"))


def entries_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored result row with its programme row."""
    return cleaning.entries_join(_t(spark, base_dir, "race_results"),
                                 _t(spark, base_dir, "race_programmes"))


def race_urls(spark: SparkSession, base_dir: str,
              base: str = "https://races.example.test/result") -> DataFrame:
    """Result-page address of every stored race."""
    return cleaning.race_urls(_t(spark, base_dir, "race_results"),
                              tables.venue_map(spark, _t(spark, base_dir, "venues")), base)


def payouts_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payouts pivoted to one row per race."""
    return cleaning.payouts_wide(_t(spark, base_dir, "payouts"))


def payout_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pool-slots of a race stored more than once."""
    return cleaning.payout_key_check(_t(spark, base_dir, "payouts"))


# ---------------------------------------------------------------- split and scores

def time_split(spark: SparkSession, base_dir: str, test_size: float = 0.3) -> DataFrame:
    """Chronological train/holdout split of races per venue."""
    return split.time_split(_t(spark, base_dir, "race_results"), test_size)


def holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in win and top-3 scores, z-scored within each holdout race."""
    return _scores(spark, base_dir)


def minmax_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout z-scores rescaled to 0..1 over the whole input."""
    return scoring.minmax_scores(_scores(spark, base_dir))


def bet_flags(spark: SparkSession, base_dir: str, target: str = "win", threshold: float = 0.5,
              bet_only: bool = True) -> DataFrame:
    """Holdout entrants that are bets at a threshold on the z-score."""
    return scoring.bet_flags(_scores(spark, base_dir), target, threshold, bet_only)


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of holdout z-scores in fixed-width buckets."""
    return scoring.score_histogram(_scores(spark, base_dir))


def stand_in_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled holdout ROC AUC of the stand-in z-scores."""
    return scoring.stand_in_auc(spark, _scores(spark, base_dir, keep_finish=True))


# ---------------------------------------------------------------- tickets

def exacta_tickets(spark: SparkSession, base_dir: str, t1: float = 1.91,
                   t3: float = 0.5) -> DataFrame:
    """Exacta tickets pairing a win pick with a different top-3 pick."""
    return tickets.exacta_tickets(_scores(spark, base_dir, stored=True), t1, t3).drop("venue")


def trifecta_tickets(spark: SparkSession, base_dir: str, t1: float = 1.91,
                     t3: float = 0.5) -> DataFrame:
    """Trifecta tickets from a win pick and two ordered top-3 picks."""
    return tickets.trifecta_tickets(_scores(spark, base_dir, stored=True), t1, t3).drop("venue")


def top2_exacta_tickets(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """One exacta ticket per race from the two best win scores."""
    return tickets.top2_exacta_tickets(_scores(spark, base_dir), threshold)


# ---------------------------------------------------------------- backtests

def _backtest(spark, base_dir, name, threshold_r1=None) -> DataFrame:
    strategy = B.STRATEGIES[name]
    if threshold_r1 is not None:
        strategy = B.with_threshold_r1(strategy, threshold_r1)
    return B.backtest(_scores(spark, base_dir, stored=True), _t(spark, base_dir, "payouts"), strategy)


def backtest_win(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat win bets picked by the win score, swept over the win grid."""
    return _backtest(spark, base_dir, "win")


def backtest_win_ex1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win bets as backtest_win, never on lane 1."""
    return _backtest(spark, base_dir, "win_ex1")


def backtest_win_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win bets picked by the top-3 score, swept over the top-3 grid."""
    return _backtest(spark, base_dir, "win_top3")


def backtest_exacta(spark: SparkSession, base_dir: str, threshold_r1: float = 1.9) -> DataFrame:
    """Exacta bets: fixed win-score first leg, swept top-3 second leg."""
    return _backtest(spark, base_dir, "exacta", threshold_r1)


def backtest_exacta_ex1(spark: SparkSession, base_dir: str, threshold_r1: float = 0.2) -> DataFrame:
    """Exacta bets with lane 1 barred from the first leg."""
    return _backtest(spark, base_dir, "exacta_ex1", threshold_r1)


def backtest_trifecta(spark: SparkSession, base_dir: str, threshold_r1: float = 1.9) -> DataFrame:
    """Trifecta bets: fixed first leg, both other legs pass the swept threshold."""
    return _backtest(spark, base_dir, "trifecta", threshold_r1)


def backtest_trifecta_ex1(spark: SparkSession, base_dir: str, threshold_r1: float = 0.2) -> DataFrame:
    """Trifecta bets with lane 1 barred from the first leg."""
    return _backtest(spark, base_dir, "trifecta_ex1", threshold_r1)


def backtest_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place bets picked by the win score, swept over the win grid."""
    return _backtest(spark, base_dir, "place")


def backtest_exacta_top2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exacta bets on the two best win scores, swept over the win grid."""
    return _backtest(spark, base_dir, "exacta_top2")


def backtest_all_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven strategies for every venue in one result."""
    return B.backtest_all(_scores(spark, base_dir, stored=True), _t(spark, base_dir, "payouts"))


def backtest_including_non_finishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven strategies for all venues, with bets on entrants that did not finish.

    Nobody knows before the start who will finish, so these are the returns a
    bettor would have seen; stakes on non-finishers are lost.
    """
    return B.backtest_all(_scores(spark, base_dir, stored=True, finishers=False), _t(spark, base_dir, "payouts"))


def settle_quinella_wide_trio(spark: SparkSession, base_dir: str, threshold_r1: float = 1.1) -> DataFrame:
    """Quinella, wide and trio bets on the lanes of exacta and trifecta tickets, swept over the top-3 grid."""
    return B.backtest_unordered(_scores(spark, base_dir, stored=True), _t(spark, base_dir, "payouts"), threshold_r1)


def choose_thresholds(spark: SparkSession, base_dir: str, lower: int = 0) -> DataFrame:
    """The threshold of each venue and strategy that was best in early holdout races, and how it did in later ones."""
    scores = tables.stage(B.by_half(_scores(spark, base_dir)), run_dir(spark, "scores"))
    curves = tables.stage(B.backtest_all(scores, _t(spark, base_dir, "payouts")), run_dir(spark, "curves"))
    return B.chosen_thresholds(curves, lower)


def walk_forward_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each strategy's running balance when thresholds are chosen from earlier months only, as a bettor could have done."""
    daily = B.daily_bets(_scores(spark, base_dir), _t(spark, base_dir, "payouts"))
    return B.walk_forward(tables.stage(daily, run_dir(spark, "daily_bets")))


def upcoming_bet_slip(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """Tickets to buy for carded races without results, at the threshold that paid best in each venue's past races.

    Pages that cannot be read are listed in the rejects folder.
    """
    from laneform.plans.pages import write_page_rejects
    from laneform.sources import pages as P

    pages = _t(spark, base_dir, "race_pages")
    write_page_rejects(spark, P.card_rejects(pages).unionByName(P.prerace_rejects(pages)), rejects or run_dir(spark, "page_rejects"))
    cards = P.card_ready(P.parse_cards(pages), P.parse_prerace(pages)).join(
        _t(spark, base_dir, "race_results").select("race_code"), "race_code", "left_anti")
    scores = scoring.stand_in_scores(cards.withColumn("venue", F.substring("race_code", 9, 3)))
    return B.bet_slip(scores, _t(spark, base_dir, "payouts"), backtest_all_venues(spark, base_dir))


def refresh(spark: SparkSession, base_dir: str, store: str | None = None) -> tables.Refreshed:
    """Append landed races, and their form features, under ``store``; return the tables that include them.

    A second refresh of the same store appends nothing.
    """
    from laneform.plans import reports

    now = tables.Refreshed(base_dir, store or run_dir(spark, "tables"))
    reports.append_reports(spark, base_dir, now.store, _t(spark, base_dir, "daily_reports"))
    form_incremental(spark, now, f"{now.store}/form")
    return now


def refreshed_backtest(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Bring the tables up to date from the landed reports, then run all seven strategies over them."""
    return backtest_all_venues(spark, refresh(spark, base_dir, store))


def risk_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk columns for every curve row of all strategies."""
    return B.risk_series(backtest_all_venues(spark, base_dir))


def screen_curve(spark: SparkSession, base_dir: str, min_hit_rate: float = 0.3,
                 min_return_rate: float = 1.0) -> DataFrame:
    """Curve rows above a hit-rate or return-rate floor."""
    return B.screen_curve(backtest_all_venues(spark, base_dir), min_hit_rate, min_return_rate)


def race_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of holdout races each curve row bets on."""
    scores = _scores(spark, base_dir, stored=True)
    return B.race_coverage(B.backtest_all(scores, _t(spark, base_dir, "payouts")), scores)


LEDGER_STRATEGIES = ["win", "exacta", "trifecta"]


def ticket_ledger(spark: SparkSession, base_dir: str,
                  base: str = "https://races.example.test/result") -> DataFrame:
    """Every live ticket of the win, exacta and trifecta strategies with return and URL."""
    scores = _scores(spark, base_dir, stored=True)
    payouts = _t(spark, base_dir, "payouts")
    parts = [B.ledger(scores, payouts, B.STRATEGIES[n]).select(F.lit(n).alias("strategy"), "*")
             for n in LEDGER_STRATEGIES]
    led = parts[0].unionByName(parts[1]).unionByName(parts[2])
    urls = race_urls(spark, base_dir, base)
    return (led.join(urls, "race_code", "left")
            .select("strategy", "threshold_idx", "race_code", "ticket", "paid", "url"))


def ledger_at(spark: SparkSession, base_dir: str, strategy: str = "win", venue: str | None = None,
              target: float = 1.0, hit_only: bool = True,
              base: str = "https://races.example.test/result") -> DataFrame:
    """The ledger of one strategy and venue at the first curve threshold above ``target``.

    Without a venue, the first venue in code order is used.
    """
    scores = _scores(spark, base_dir, stored=True)
    payouts = _t(spark, base_dir, "payouts")
    strat = B.STRATEGIES[strategy]
    if venue is None:
        first = _t(spark, base_dir, "venues").agg(F.min("venue")).first()[0]
        venue = first
    cv = B.backtest(scores.where(F.col("venue") == venue), payouts, strat)
    pick = cv.where(F.col("threshold") > target).agg(F.min("threshold_idx")).first()[0]
    schema = "strategy string, threshold_idx int, race_code string, ticket string, paid int, url string"
    if pick is None:
        return spark.createDataFrame([], schema)
    led = B.ledger(scores.where(F.col("venue") == venue), payouts, strat, int(pick))
    if hit_only:
        led = led.where(F.col("paid").isNotNull())
    urls = race_urls(spark, base_dir, base)
    return (led.join(urls, "race_code", "left")
            .select(F.lit(strategy).alias("strategy"), "threshold_idx", "race_code", "ticket", "paid", "url"))


# ---------------------------------------------------------------- form features

FORM_SCHEMA = ("race_code string, lane int, "
               + ", ".join(f"{c} double" for c in form.feature_names())
               + ", batch_id string, race_month string")


def form_features(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Form of every stored entrant, written as a form table partitioned by race month.

    The table is overwritten at ``store`` (a fresh folder below the shared
    checkpoint folder by default) and the result is read back from it, which
    also cuts the lineage of the feature plan.
    """
    results = _t(spark, base_dir, "race_results")
    path = store or run_dir(spark, "form")
    batch = path.rsplit("/", 1)[-1]
    hist = _history(spark, results)
    (form.form_features(hist, F.lit(True))
     .withColumn("batch_id", F.lit(batch)).withColumn("race_month", tables.race_month())
     .write.mode("overwrite").partitionBy("race_month").parquet(path))
    return spark.read.schema(FORM_SCHEMA).parquet(path).select("race_code", "lane", *form.feature_names())


def form_incremental(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Append form rows for races not yet in the form table at ``store``; return the appended rows.

    Targets are stored entrants whose race_code is absent from the table;
    their features use the full stored history. Stored rows are never
    revised, so a rerun appends nothing. Without ``store`` a fresh, empty
    table is used and the result equals ``form_features``.
    """
    import uuid

    results = _t(spark, base_dir, "race_results")
    path = store or run_dir(spark, "form")
    stored = tables.read_or_empty(spark, path, FORM_SCHEMA)
    hist = _history(spark, results)
    known = stored.select("race_code").distinct().withColumn("_stored", F.lit(True))
    batch = uuid.uuid4().hex
    (form.form_features(hist.join(known, "race_code", "left"), F.col("_stored").isNull())
     .withColumn("batch_id", F.lit(batch)).withColumn("race_month", tables.race_month())
     .write.mode("append").partitionBy("race_month").parquet(path))
    return (spark.read.schema(FORM_SCHEMA).parquet(path).where(F.col("batch_id") == batch)
            .select("race_code", "lane", *form.feature_names()))


def form_for_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form of upcoming entrants (programme races without results) from stored results only."""
    results = _t(spark, base_dir, "race_results")
    targets = form.card_targets(_t(spark, base_dir, "race_programmes"), results)
    return form.form_features(_history(spark, results, targets), targets)


def custom_form_measures(spark: SparkSession, base_dir: str, measures: list[form.Measure] | None = None) -> DataFrame:
    """Form of every stored entrant for ``measures`` over any result columns.

    By default how often the racer did not finish, their speed and the lanes they gain before the start.
    """
    chosen = measures or form.running_measures()
    hist = tables.stage(cleaning.results_dedup(_t(spark, base_dir, "race_results")), run_dir(spark, "history"))
    return tables.stage(form.form_features(hist, hist.select(*form.TARGET_COLUMNS), chosen), run_dir(spark, "form"))


def repair_form_table(spark: SparkSession, base_dir: str, store: str | None = None, as_of: str = "2024-11-01 00:00") -> DataFrame:
    """Bring the form table at ``store`` up to date with results that came late; return the rows added or revised.

    A late row enters the history of the same racer's later races only, so only those are computed
    again, and only months in which a row changed are written. Without ``store`` the table is
    first built from what had been loaded by ``as_of``. A stopped run is completed by the next one.
    """
    results = _t(spark, base_dir, "race_results")
    path = store or run_dir(spark, "form")
    names = form.feature_names()
    if store is None:
        known = _history(spark, results.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz")))
        _write_form(form.form_features(known, F.lit(True)), path)
    stored = tables.read_or_empty(spark, path, FORM_SCHEMA)
    hist = _history(spark, results)
    new = hist.join(stored, ["race_code", "lane"], "left_anti")
    late = tables.stage(new.groupBy("racer_id").agg(F.min("race_ts").alias("_since")), run_dir(spark, "late"))
    theirs = hist.join(late, "racer_id")
    fresh = form.form_features(theirs, F.col("race_ts") >= F.col("_since"))
    old = stored.select("race_code", "lane", F.struct(*names).alias("_old"))

    def moved(c: str) -> F.Column:
        was, now = F.col(f"_old.{c}"), F.col(c)
        return F.coalesce(F.abs(was - now) > 1e-9, was.isNull() != now.isNull())

    change = F.when(F.col("_old").isNull(), "added").when(F.exists(F.array(*map(moved, names)), lambda x: x), "revised")
    changes = tables.stage(fresh.join(old, ["race_code", "lane"], "left").select("race_code", "lane", change.alias("change"), *names)
                           .where("change IS NOT NULL"), run_dir(spark, "form_changes"))
    months = [r[0] for r in changes.select(tables.race_month()).distinct().collect()]
    kept = stored.where(F.col("race_month").isin(months)).join(changes, ["race_code", "lane"], "left_anti")
    _write_form(tables.stage(kept.select("race_code", "lane", *names).unionByName(changes.drop("change")), run_dir(spark, "form_months")), path)
    return changes


def _write_form(rows: DataFrame, path: str) -> None:
    """Write form rows, replacing the months they cover and no others."""
    (rows.withColumn("batch_id", F.lit(path.rsplit("/", 1)[-1])).withColumn("race_month", tables.race_month())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("race_month").parquet(path))


def racer_form_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each racer's stored rows in time order with prior row and win counts."""
    return form.racer_form_history(_t(spark, base_dir, "race_results"))


# ---------------------------------------------------------------- encoding and checks

def category_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of each categorical model input with level index and row count."""
    return encoding.category_vocabularies(_t(spark, base_dir, "race_results"),
                                          _t(spark, base_dir, "race_programmes"))


def one_hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator rows per stored entrant and vocabulary level (long form)."""
    results = _t(spark, base_dir, "race_results")
    programmes = _t(spark, base_dir, "race_programmes")
    vocab = encoding.category_vocabularies(results, programmes)
    return encoding.one_hot_long(encoding.entrant_categories(results, programmes), vocab)


def one_hot_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card-ready entrants encoded with the vocabulary of the stored tables."""
    from laneform.sources import pages as P

    pages = _t(spark, base_dir, "race_pages")
    ready = P.card_ready(P.parse_cards(pages), P.parse_prerace(pages))
    vocab = encoding.category_vocabularies(_t(spark, base_dir, "race_results"),
                                           _t(spark, base_dir, "race_programmes"))
    return encoding.one_hot_long(ready, vocab)


def encode_racer_ids(spark: SparkSession, base_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """Racer ids to dense codes from 0 in numeric order (extending ``existing`` if given)."""
    return encoding.encode_ids(_t(spark, base_dir, "race_results"), existing)


def base_table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Races whose results, programmes, payouts and form disagree in size."""
    return encoding.base_table_row_counts(_t(spark, base_dir, "race_results"),
                                          _t(spark, base_dir, "race_programmes"),
                                          _t(spark, base_dir, "payouts"))
