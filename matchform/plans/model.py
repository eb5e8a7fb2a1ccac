"""Model jobs: split, folds, training, tuning, evaluation, run log, scoring of upcoming games."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.ratings import elo_expected
from matchform.operators import boosting, matchup, model, ratings, reports
from matchform.operators import schedule as sched
from matchform.plans import features as fp
from matchform.session import joins_in_place, materialize, work_dir
from matchform.sources.sinks import VersionedTable, read_if_present, truncate_load
from matchform.sources.tables import DataSet

DEFAULT_AS_OF = "2024-01-15"
MODEL_NAME = "gradient_boosted_trees"
METRICS = ["accuracy", "precision", "recall", "f1", "auc"]

RUN_LOG_SCHEMA = (
    "model_name STRING, date_trained DATE, best_params STRING, best_cv_accuracy DOUBLE, "
    "validation_accuracy DOUBLE, validation_precision DOUBLE, validation_recall DOUBLE, validation_f1 DOUBLE, "
    "validation_auc DOUBLE, test_accuracy DOUBLE, test_precision DOUBLE, test_recall DOUBLE, test_f1 DOUBLE, "
    "test_auc DOUBLE, model_filename STRING, n_games BIGINT"
)


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def model_filename(as_of) -> str:
    """Saved-model name: 'model_' and the training date as YYYYMMDD."""
    return "model_" + _date(as_of).strftime("%Y%m%d")


# --- split and folds -------------------------------------------------------------------------


def split_rows(spark: SparkSession, data_dir: str, team_game: DataFrame | None = None) -> DataFrame:
    """Every paired game with its label and split, checkpointed.

    ``team_game`` passes team-game rows the caller already holds, so that the
    player-to-team chain is not computed a second time.
    """
    tg = team_game if team_game is not None else fp.team_game_rows(spark, data_dir, keep=False)
    # a side holds every column it is given, so only those of a result go in
    paired = fp.paired_rows(tg.select(*fp.RESULT_COLUMNS)).select("game_id", "date", "home_team_won")
    # kept before they are put in order, since ordering reads its rows twice
    with joins_in_place(spark):
        games = materialize(paired)
    return materialize(model.chronological_split(games))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled game assigned to train, validation or test by date (80/10/10)."""
    return split_rows(spark, data_dir).select("game_id", "date", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and date range of each split."""
    return model.split_summary(split_rows(spark, data_dir))


def fold_rows(split: DataFrame) -> DataFrame:
    """The train games of ``split`` with their folds."""
    train = split.where(F.col("split") == "train").select("game_id", "date", "home_team_won")
    return model.stratified_folds(train)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three label-stratified, contiguous folds over the training split."""
    return fold_rows(split_rows(spark, data_dir)).select("game_id", "home_team_won", "fold")


# --- the Elo baseline score ------------------------------------------------------------------


def elo_scored(spark: SparkSession, data_dir: str, team_game: DataFrame | None = None) -> DataFrame:
    """Validation and test games scored by the pre-game Elo expectation of a home win."""
    tg = team_game if team_game is not None else fp.team_results(spark, data_dir)
    rated = tg.select("game_id", "team_id", "is_home_game", "game_won").join(
        ratings.pre_game_ratings(tg).select("game_id", "team_id", "team_elo"), ["game_id", "team_id"], "left"
    )
    paired = matchup.pair_sides(rated)
    splits = split_rows(spark, data_dir, tg).where(F.col("split") != "train").select("game_id", "split", "home_team_won")
    scored = paired.select("game_id", elo_expected(F.col("home_team_elo"), F.col("away_team_elo")).alias("score"))
    out = splits.join(scored, "game_id")
    return out.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the home-win class for the Elo baseline score."""
    return model.classification_metrics(elo_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the Elo baseline score on validation and test."""
    return model.roc_auc(elo_scored(spark, data_dir))


# --- training --------------------------------------------------------------------------------


def training_table(
    spark: SparkSession, data_dir: str, team_game: DataFrame | None = None, team_features: DataFrame | None = None
) -> DataFrame:
    """The model's features with label and split, checkpointed; rows that the caller already holds are not computed again."""
    tg = team_game if team_game is not None else fp.team_game_rows(spark, data_dir)
    tf = team_features if team_features is not None else fp.team_feature_rows(spark, data_dir, team_game=tg)
    splits = split_rows(spark, data_dir, tg).select("game_id", "split")
    with joins_in_place(spark):
        return materialize(matchup.model_rows(tf).join(splits, "game_id"))


def fit_and_store(table: DataFrame, model_root: str, as_of, params: dict | None = None) -> PipelineModel:
    """Fit on the train split, save under the dated name and return the reloaded model."""
    fitted = model.train_model(table.where(F.col("split") == "train"), params)
    path = f"{model_root}/{model_filename(as_of)}"
    fitted.write().overwrite().save(path)
    return PipelineModel.load(path)


def train_outcome_model(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, model_root: str | None = None) -> DataFrame:
    """Train the home-win classifier, save and reload it, and score the held-out games."""
    table = training_table(spark, data_dir)
    root = model_root or work_dir(spark, "models")
    loaded = fit_and_store(table, root, as_of)
    held_out = table.where(F.col("split") != "train")
    return model.score(loaded, held_out).select("game_id", "split", "home_team_won", "probability", "prediction")


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual home wins of the held-out games, per band of probability."""
    return model.calibration(train_outcome_model(spark, data_dir))


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the model would have done in each past season, fitted on the seasons before it."""
    games = matchup.model_rows(fp.team_feature_rows(spark, data_dir))
    with joins_in_place(spark):
        games = materialize(games)
    return model.season_backtest(games)


def feature_importance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, model_root: str | None = None) -> DataFrame:
    """Accuracy that the trained model loses on the test games when one feature's values are shuffled."""
    table = training_table(spark, data_dir)
    fitted = fit_and_store(table, model_root or work_dir(spark, "models"), as_of)
    return model.shuffled_importance(fitted, table.where(F.col("split") == "test"))


def tune_outcome_model(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    """Grid search by three-fold cross-validated accuracy; the best candidate is refit on train."""
    table = training_table(spark, data_dir)
    folds = fold_rows(table).select("game_id", "fold")
    train = table.where(F.col("split") == "train").join(folds, "game_id")
    result, _, _, _ = model.tune(train, grid)
    return result


def _metric_row(scored: DataFrame) -> dict:
    metrics = {r.split: r for r in model.classification_metrics(scored).collect()}
    aucs = {r.split: r.auc for r in model.roc_auc(scored.withColumnRenamed("probability", "score")).collect()}
    out = {}
    for split in ("validation", "test"):
        m = metrics.get(split)
        for name in ("accuracy", "precision", "recall", "f1"):
            out[f"{split}_{name}"] = float(getattr(m, name)) if m is not None else None
        out[f"{split}_auc"] = aucs.get(split)
    return out


def log_run(spark: SparkSession, log_path: str, row: dict) -> DataFrame:
    """Append one run to the run log and return the whole log."""
    spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)


def model_run_log(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, grid: dict | None = None, log_path: str | None = None
) -> DataFrame:
    """Tune, refit and evaluate the classifier, then append the run to the run log."""
    as_of = _date(as_of)
    table = training_table(spark, data_dir)
    folds = fold_rows(table).select("game_id", "fold")
    train = table.where(F.col("split") == "train")
    _, best_model, best, best_cv = model.tune(train.join(folds, "game_id"), grid)
    path = f"{work_dir(spark, 'models')}/{model_filename(as_of)}"
    boosting.save(spark, best_model, model.MODEL_FEATURES, path)
    chance = boosting.probability(spark, *boosting.load(spark, path))
    scored = table.where(F.col("split") != "train").select("game_id", "split", "home_team_won", chance.alias("probability"))
    row = {
        "model_name": MODEL_NAME, "date_trained": as_of, "best_params": model.params_json(best),
        "best_cv_accuracy": float(best_cv), "model_filename": model_filename(as_of), "n_games": train.count(),
        **_metric_row(materialize(scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int")))),
    }
    log = log_run(spark, log_path or f"{work_dir(spark, 'runs')}/model_performance", row)
    return log.where((F.col("date_trained") == F.lit(as_of)) & (F.col("model_name") == MODEL_NAME))


def model_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, log_path: str | None = None) -> DataFrame:
    """Training runs by date with a validation and a test value for each of five metrics.

    Reads the run log that ``model_run_log`` writes. Where no run is logged yet, one with the default
    settings is trained and logged first.
    """
    path = log_path or f"{work_dir(spark, 'runs')}/model_performance"
    if read_if_present(spark, path) is None:
        model_run_log(spark, data_dir, as_of, {n: [v] for n, v in model.DEFAULT_PARAMS.items()}, path)
    return runs_long(spark.read.schema(RUN_LOG_SCHEMA).parquet(path))


def runs_long(log: DataFrame) -> DataFrame:
    """One row per (run, metric) with the validation and test values side by side, by date."""
    pairs = [
        F.struct(F.lit(m).alias("metric"), F.col(f"validation_{m}").alias("validation"), F.col(f"test_{m}").alias("test"))
        for m in METRICS
    ]
    return log.select(
        "date_trained", "model_name", F.date_format("date_trained", "yyyy-MM-dd").alias("run_date"),
        F.inline(F.array(*pairs)),
    )


# --- upcoming games --------------------------------------------------------------------------


def upcoming_inputs(spark: SparkSession, data_dir: str, as_of):
    """The data set, the schedule, the injured players' player-game rows, and checkpointed team-game rows.

    Only games dated before ``as_of`` count as history, for features and for training alike.
    The rows of the few injured players are computed anew, which moves far less than keeping everyone's.
    """
    ds = DataSet(spark, data_dir)
    schedule = sched.upcoming_schedule(ds.games, as_of)
    injured = ds.player_injuries.select("player_id").distinct()
    hurt = fp.player_game_rows(spark, data_dir, _date(as_of), injured)
    return ds, schedule, hurt, fp.team_game_rows(spark, data_dir, before=_date(as_of))


def upcoming_feature_rows(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, inputs=None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(schedule, upcoming matchup features, team features over history plus schedule)."""
    ds, schedule, hurt, tg = inputs or upcoming_inputs(spark, data_dir, as_of)
    sides = sched.resolve_team_ids(sched.schedule_sides(schedule), tg)
    load = sched.injured_team_load(ds.active_players, ds.player_injuries, hurt)
    placeholders = sched.placeholder_team_rows(sides, load)
    combined = tg.unionByName(placeholders, allowMissingColumns=True)
    tf = matchup.build_team_features(combined, ds.games, ds.city_aliases, ds.city_coords)
    with joins_in_place(spark):
        tf = materialize(tf)
    upcoming_ids = schedule.select("game_id")
    paired = matchup.matchup_features(tf).join(upcoming_ids, "game_id", "left_semi")
    return schedule, paired, tf


def upcoming_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feature rows of the coming week's games, with injuries standing in for absences."""
    return upcoming_feature_rows(spark, data_dir, as_of)[1]


def _scored_upcoming(spark: SparkSession, data_dir: str, as_of, model_path: str | None):
    inputs = upcoming_inputs(spark, data_dir, as_of)
    schedule, paired, tf = upcoming_feature_rows(spark, data_dir, as_of, inputs)
    if model_path is None:
        root = work_dir(spark, "models")
        played = tf.where("game_won IS NOT NULL")
        loaded = fit_and_store(training_table(spark, data_dir, inputs[3], played), root, as_of)
    else:
        loaded = PipelineModel.load(model_path)
    scored = model.score(loaded, paired).select("game_id", "probability", "prediction")
    return schedule, scored, tf


def win_probability(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, model_path: str | None = None) -> DataFrame:
    """Home-win probability of each upcoming game the model can score."""
    _, scored, _ = _scored_upcoming(spark, data_dir, as_of, model_path)
    return scored.select("game_id", F.col("probability").alias("home_win_probability"))


def predict_upcoming(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, model_path: str | None = None, store: str | None = None
) -> DataFrame:
    """Score the coming week's games, write the team snapshot and upsert the predicted winners."""
    as_of = _date(as_of)
    schedule, scored, tf = _scored_upcoming(spark, data_dir, as_of, model_path)
    store = store or work_dir(spark, "predictions")
    truncate_load(fp.team_snapshot_rows(tf), f"{store}/team_features", fp.TEAM_SNAPSHOT_SCHEMA_DDL)
    picks = schedule.join(scored, "game_id", "left").select(
        *[c for c in schedule.columns],
        F.when(F.col("prediction") == 1, F.col("home_team")).otherwise(F.col("away_team")).alias("predicted_winner"),
        F.lit(as_of).alias("prediction_date"),
    )
    picks = materialize(picks)
    table = VersionedTable(spark, f"{store}/predictions")
    stored = table.current()
    merged = picks if stored is None else reports.upsert(stored, picks)
    table.commit(merged.select(*reports.PREDICTION_COLUMNS))
    return picks.select(*reports.PREDICTION_COLUMNS)
