"""Model jobs: training table, per-venue classifiers, tuning, scores, card scoring and checks.

Training rows are written once to the shared folder and read back, which cuts the long
feature plan from lineage. A model store holds the fitted trees, the encoding of their
inputs and the racer codes they were trained with, so any later session scores alike.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform import tables
from laneform.operators import backtest as B
from laneform.operators import boosting, encoding, models
from laneform.operators.cleaning import results_dedup
from laneform.operators.scoring import holdout_scores
from laneform.operators.split import race_positions
from laneform.plans.pages import card_features, write_page_rejects
from laneform.session import configure, run_dir
from laneform.sources import pages as P


class Trained(NamedTuple):
    """Fitted models with the racer codes they know, their training table and their holdout scores."""

    bank: models.Bank
    racers: DataFrame
    rows: DataFrame
    scores: DataFrame


# Fits of this process, by Spark application and what the tables held.
_FITS: dict[tuple, Trained] = {}


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return tables.read(spark, base_dir, name)


def _training(spark: SparkSession, results: DataFrame, programmes: DataFrame, test_size: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """Training rows of the given tables and the racer codes used in them, each written once and read back."""
    racers = tables.stage(encoding.encode_ids(results), run_dir(spark, "racers"))
    scratch = tables.Scratch(spark, "training")
    entrants = scratch.stage(models.training_entrants(results, programmes, racers, test_size), "entrants")
    tables.free_shuffles(spark)
    rows = tables.stage(models.training_rows(entrants), run_dir(spark, "training"))
    scratch.remove("entrants")
    tables.free_shuffles(spark)
    return rows, racers


def _stored_training(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return _training(spark, _t(spark, base_dir, "race_results"), _t(spark, base_dir, "race_programmes"))


def _content(df: DataFrame) -> tuple:
    """Number of rows and a sum of their hashes: alike for tables with the same rows."""
    hashes = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return tuple(df.agg(F.count(F.lit(1)), hashes).first())


def trained(spark: SparkSession, base_dir: str) -> Trained:
    """Models for the tables in ``base_dir``, fitted once for as long as the tables hold the same rows."""
    results, programmes = _t(spark, base_dir, "race_results"), _t(spark, base_dir, "race_programmes")
    key = (spark.sparkContext.applicationId, _content(results), _content(programmes))
    if key not in _FITS:
        rows, racers = _training(spark, results, programmes)
        bank = models.fit_bank(rows, run_dir(spark, "bins"))
        scores = tables.stage(models.score(bank, rows.where(F.col("split") == "holdout")), run_dir(spark, "scores"))
        _FITS[key] = Trained(bank, racers, rows, scores)
    return _FITS[key]


def save_models(spark: SparkSession, bank: models.Bank, racers: DataFrame, path: str) -> None:
    """Store models with the racer codes they know below ``path``."""
    models.save_bank(spark, bank, path)
    racers.write.mode("overwrite").parquet(f"{path}/racers")


def load_models(spark: SparkSession, path: str) -> tuple[models.Bank, DataFrame]:
    """What :func:`save_models` stored below ``path``."""
    return models.load_bank(spark, path), spark.read.parquet(f"{path}/racers")


def training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready rows: finishers with programme, pre-race, form, racer code, categories, labels."""
    return _stored_training(spark, base_dir)[0]


def train_models(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Fit one classifier per venue and target and report training size, holdout size and AUC.

    Models are saved under ``{store}/models``.
    """
    t = trained(spark, base_dir)
    save_models(spark, t.bank, t.racers, f"{store or run_dir(spark, 'models')}/models")
    auc = models.holdout_auc(t.scores, t.rows.where(F.col("split") == "holdout"))
    n = t.rows.groupBy("venue").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                    F.count_if(F.col("split") == "holdout").alias("n_holdout"))
    keys = spark.createDataFrame(sorted(t.bank.models), "venue string, target string")
    return (keys.join(n, "venue", "left").join(auc, ["venue", "target"], "left")
            .select("venue", "target", "n_train", "n_holdout", "auc"))


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout probabilities of each venue model and their within-race z-scores."""
    return trained(spark, base_dir).scores.select("race_code", "lane", "target", "probability", "z")


def model_score_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model z-scores in the layout the backtests read (one row per entrant)."""
    t = trained(spark, base_dir)
    hold = t.rows.where(F.col("split") == "holdout")
    wide = t.scores.groupBy("race_code", "lane", "venue").agg(
        F.max(F.when(F.col("target") == "rank1", F.col("z"))).alias("z_win"),
        F.max(F.when(F.col("target") == "rank3", F.col("z"))).alias("z_top3"))
    return wide.join(hold.select("race_code", "lane", "race_ts"), ["race_code", "lane"])


def backtest_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven strategies for all venues, betting on model z-scores."""
    return B.backtest_all(model_score_table(spark, base_dir), _t(spark, base_dir, "payouts"))


def feature_importance(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most important inputs of each venue model."""
    return models.importances(spark, trained(spark, base_dir).bank, n)


# Settings searched per (venue, target). The number of trees follows from the early stop.
TUNING_GRID = [boosting.Settings(depth, rate, 40) for depth in (2, 4) for rate in (0.1, 0.3)]
PARAMS_SCHEMA = "venue string, target string, max_depth int, learning_rate double, n_trees int, logloss double"


def tune_models(spark: SparkSession, base_dir: str, store: str | None = None, validation_share: float = 0.2,
                grid: list[boosting.Settings] | None = None, patience: int = 10, rows: DataFrame | None = None) -> DataFrame:
    """Search classifier settings per venue and target, validating inside the training period.

    The latest ``validation_share`` of each venue's training races judge models grown on the
    earlier ones. A model stops once ``patience`` trees have brought no lower loss. The setting with
    the lowest log loss is stored, with its number of trees, under ``{store}/params``.
    """
    rows = (rows if rows is not None else _stored_training(spark, base_dir)[0]).where(F.col("split") == "train")
    venues = [r[0] for r in rows.select("venue").distinct().collect()]
    races = race_positions(rows.select("venue", "race_code", "race_ts").dropDuplicates(["race_code"]))
    late = F.col("seq") > F.bround(F.col("n").cast("double") * F.lit(1.0 - validation_share), 0)
    # Stored, because the rows are read twice and would move for each.
    scratch = tables.Scratch(spark, "tuning")
    rows = scratch.stage(rows.join(races.select("race_code", late.alias("valid")), "race_code"), "rows")
    tables.free_shuffles(spark)
    path = store or run_dir(spark, "tuning")
    settings = {(v, t, k): s for v in venues for t in models.TARGETS for k, s in enumerate(grid or TUNING_GRID)}
    _, found, loss = models.fit_many(rows, settings, f"{path}/bins", patience)
    scratch.remove("rows")
    best = {k[:2]: k for k in sorted(found, key=lambda k: (loss[k], k[2]), reverse=True)}
    params = [(*k[:2], settings[k].max_depth, settings[k].learning_rate, max(1, len(found[k].inputs)),
               loss[k] if loss[k] < float("inf") else None) for k in sorted(best.values())]
    spark.createDataFrame(params, PARAMS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/params")
    return spark.read.schema(PARAMS_SCHEMA).parquet(f"{path}/params")


def model_settings_store(spark: SparkSession, base_dir: str, store: str | None = None,
                         scratch: bool = False) -> DataFrame:
    """Save tuned settings and the refitted models in the main or scratch store, then load them.

    Returns the loaded settings with the store they came from and whether the
    reloaded models reproduce the saved models' holdout probabilities.
    """
    root = f"{store or run_dir(spark, 'settings')}/{'scratch' if scratch else 'main'}"
    rows, racers = _stored_training(spark, base_dir)
    loaded = tune_models(spark, base_dir, root, rows=rows)
    settings = {(r["venue"], r["target"]): boosting.Settings(r["max_depth"], r["learning_rate"], r["n_trees"]) for r in loaded.collect()}
    bank = models.fit_bank(rows, run_dir(spark, "bins"), settings)
    save_models(spark, bank, racers, f"{root}/models")
    hold = rows.where(F.col("split") == "holdout")
    key = ["race_code", "lane", "venue", "target"]
    now, again = (models.score(b, hold).select(*key, F.col("probability").alias(p))
                  for b, p in ((bank, "saved"), (load_models(spark, f"{root}/models")[0], "loaded")))
    same = now.join(again, key, "full").groupBy("venue", "target").agg(
        F.bool_and(F.col("saved").eqNullSafe(F.col("loaded"))).alias("reload_identical"))
    return (loaded.join(same, ["venue", "target"], "left")
            .withColumn("store", F.lit("scratch" if scratch else "main")))


# ---------------------------------------------------------------- serving

def serving_rows(spark: SparkSession, base_dir: str, pages: DataFrame | None = None, racers: DataFrame | None = None) -> DataFrame:
    """Card-ready entrants with form features, racer codes and model input columns.

    ``pages`` defaults to the stored race pages; a stream passes the pages of
    the races it is scoring. ``racers`` are the codes that the models were trained
    with (those of the stored results by default); an unknown racer has none.
    """
    pages = pages if pages is not None else _t(spark, base_dir, "race_pages")
    results = _t(spark, base_dir, "race_results")
    ready = P.card_ready(P.parse_cards(pages), P.parse_prerace(pages))
    codes = (racers if racers is not None else encoding.encode_ids(results)).withColumnRenamed("code", "racer_code")
    rows = card_features(ready, results).join(codes, "racer_id", "left")
    rows = models.with_derived_inputs(rows).withColumn("venue", F.substring("race_code", 9, 3))
    return rows.select("race_code", "lane", "venue",
                       *[F.coalesce(F.col(c).cast("double"), F.lit(models.MISSING)).alias(c)
                         for c in models.numeric_inputs()],
                       *[F.col(c).cast("string").alias(c) for c in encoding.CATEGORIES])


def score_upcoming_card(spark: SparkSession, base_dir: str, pages: DataFrame | None = None,
                        store: str | None = None) -> DataFrame:
    """Win and top-3 scores for card entrants with pre-race data; bet when z >= 0.

    Uses the models that ``train_models`` saved under ``store``; without one they are fitted.
    """
    bank, racers = load_models(spark, f"{store}/models") if store else trained(spark, base_dir)[:2]
    return models.score(bank, serving_rows(spark, base_dir, pages, racers)).select(
        "race_code", "lane", "target", "probability", "z", F.coalesce(F.col("z") >= 0, F.lit(False)).alias("bet"))


def score_archived_cards(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Score every archived card as on its day, beside the finish that followed.

    The models are fitted on the races before the first archived one and stored under
    ``{store}/models``; if that folder has models, they are used as they are. Form counts only
    races before the entrant's own, so later results never change a score. Unreadable
    pages are listed in ``{store}/rejects``.
    """
    path = store or run_dir(spark, "archive")
    pages, results = _t(spark, base_dir, "page_archive"), _t(spark, base_dir, "race_results")
    write_page_rejects(spark, P.card_rejects(pages).unionByName(P.prerace_rejects(pages)), f"{path}/rejects")
    if tables.read_or_empty(spark, f"{path}/models/trees", models.BANK_SCHEMA).isEmpty():
        first = pages.agg(F.min(F.substring("race_code", 1, 8))).first()[0]
        before = F.substring("race_code", 1, 8) < F.lit(first)
        rows, racers = _training(spark, results.where(before), _t(spark, base_dir, "race_programmes").where(before), test_size=0.0)
        save_models(spark, models.fit_bank(rows, run_dir(spark, "bins")), racers, f"{path}/models")
    bank, racers = load_models(spark, f"{path}/models")
    finish = results_dedup(results, ["race_code", "lane", "finish_pos"])
    return models.score(bank, serving_rows(spark, base_dir, pages, racers)).join(finish, ["race_code", "lane"], "left").select(
        "race_code", "lane", "target", "probability", "z", "finish_pos")


def train_serve_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between training and serving inputs: columns, types, order and levels."""
    vocab = encoding.category_vocabularies(_t(spark, base_dir, "race_results"),
                                           _t(spark, base_dir, "race_programmes"))
    return input_problems(training_table(spark, base_dir).drop("race_ts", "split", *models.TARGETS),
                          serving_rows(spark, base_dir), vocab)


def input_problems(train: DataFrame, serve: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per way in which ``serve`` departs from ``train``, or from the levels in ``vocab``."""
    spark = train.sparkSession
    key = ["race_code", "lane", "venue"]
    train, serve = train.drop(*key), serve.drop(*key)
    problems = []
    tcols = [(f.name, f.dataType.simpleString()) for f in train.schema.fields]
    scols = [(f.name, f.dataType.simpleString()) for f in serve.schema.fields]
    tn, sn = [c for c, _ in tcols], [c for c, _ in scols]
    problems += [("missing_in_serving", c, "input column absent when serving") for c in tn if c not in sn]
    problems += [("missing_in_training", c, "serving column unknown to training") for c in sn if c not in tn]
    td, sd = dict(tcols), dict(scols)
    problems += [("type", c, f"{td[c]} vs {sd[c]}") for c in tn if c in sd and td[c] != sd[c]]
    common_t = [c for c in tn if c in sd]
    common_s = [c for c in sn if c in td]
    problems += [("order", a, f"position {i} holds {b} when serving")
                 for i, (a, b) in enumerate(zip(common_t, common_s)) if a != b]
    checks = spark.createDataFrame(problems, "kind string, column_name string, detail string")
    levels = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
              for c in encoding.CATEGORIES if c in sn]
    if not levels:
        return checks
    served = serve.select(F.inline(F.array(*levels)))
    unseen = (served.where(F.col("value").isNotNull()).distinct()
              .join(vocab.select("column_name", "value"), ["column_name", "value"], "left_anti")
              .groupBy("column_name").agg(F.concat_ws(", ", F.sort_array(F.collect_set("value"))).alias("v"))
              .select(F.lit("level").alias("kind"), "column_name",
                      F.concat(F.lit("values not in the training vocabulary: "), F.col("v")).alias("detail")))
    return checks.unionByName(unseen)


def score_audit(spark: SparkSession, base_dir: str, target: str = "win", threshold: float = 0.5,
                bets: DataFrame | None = None) -> DataFrame:
    """Every scored holdout entrant with ``bet``: whether it is in ``bets`` (race_code, lane).

    Without a bet table those count whose z for ``target`` passes ``threshold``.
    """
    from laneform.operators.scoring import bet_flags

    scores = holdout_scores(_t(spark, base_dir, "race_results"), _t(spark, base_dir, "race_programmes"))
    bets = bets if bets is not None else bet_flags(scores, target, threshold, True)
    bets = bets.select("race_code", "lane", F.lit(True).alias("_b")).distinct()
    return (scores.join(bets, ["race_code", "lane"], "left")
            .select("race_code", "lane", "venue", "race_ts", "z_win", "z_top3",
                    F.coalesce(F.col("_b"), F.lit(False)).alias("bet")))

