"""Home-win model: chronological split, stratified folds, features, gradient-boosted trees, metrics.

Global orderings (the split by date, folds by label, ranks for the ROC area)
are computed without a single-partition window: rows are range-partitioned
and sorted, each partition numbers its rows, and a small per-partition count
table turns local numbers into global positions.
"""

from __future__ import annotations

import itertools
import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.ratings import elo_expected
from matchform.operators import boosting
from matchform.operators.matchup import MODEL_FEATURES
from matchform.session import materialize

SPLIT_CUTS = (0.8, 0.9)
SEED = 42
# Default settings of a single fit, and the tuning grid in its listed order.
DEFAULT_PARAMS = {"trees": 100, "max_depth": 3, "learning_rate": 0.1, "row_sampling": 1.0, "feature_sampling": 1.0}
GRID = {
    "trees": [100, 200],
    "max_depth": [3, 5, 7],
    "learning_rate": [0.1, 0.01],
    "row_sampling": [1.0, 0.8],
    "feature_sampling": [1.0, 0.8],
}


def ordered_positions(df: DataFrame, order: list[str], groups: list[str] | None = None) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row within its group in ``order``.

    ``order`` must make rows unique within a group. Rows are range-partitioned
    on (groups, order) and sorted within partitions; a per-(partition, group)
    count table, bounded by partitions x groups, supplies the offsets.
    """
    groups = groups or []
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = groups + order
    ranged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    counts = ranged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if groups else (
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(F.broadcast(offsets.drop("_n")), ["_pid", *groups])
    return joined.withColumn("_pos", F.col("_offset") + F.col("_idx") - F.col("_first")).drop(
        "_pid", "_mid", "_idx", "_first", "_offset"
    )


def chronological_split(games: DataFrame, cuts: tuple[float, float] = SPLIT_CUTS) -> DataFrame:
    """Add ``split``: the first floor(0.8 n) games by (date, game_id) 'train', up to floor(0.9 n) 'validation', then 'test'."""
    n = F.broadcast(games.agg(F.count(F.lit(1)).alias("_total")))
    pos = ordered_positions(games, ["date", "game_id"]).crossJoin(n)
    train_end = F.floor(F.col("_total") * F.lit(cuts[0]))
    valid_end = F.floor(F.col("_total") * F.lit(cuts[1]))
    split = F.when(F.col("_pos") < train_end, "train").when(F.col("_pos") < valid_end, "validation").otherwise("test")
    return pos.withColumn("split", split).drop("_pos", "_total")


def split_summary(split: DataFrame) -> DataFrame:
    """Size and date range of each split."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def _fold_sizes(lo: int, hi: int, k: int) -> list[int]:
    """How many of the positions lo .. hi-1 fall on each residue modulo k."""
    return [len(range(lo + ((f - lo) % k), hi, k)) for f in range(k)]


def stratified_folds(train: DataFrame, label: str = "home_team_won", k: int = 3) -> DataFrame:
    """Add ``fold``: k contiguous, unshuffled folds stratified by label.

    Sorting all labels gives a list L; fold f takes, of each label value, as
    many rows as that value has at positions f, f + k, ... of L. Within a
    label, rows in (date, game_id) order are handed out in consecutive blocks,
    fold 0's first. Only the label counts reach the driver.
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    bounds: dict[int, list[int]] = {}
    start = 0
    for value in sorted(counts):
        sizes = _fold_sizes(start, start + counts[value], k)
        bounds[value] = list(itertools.accumulate(sizes))
        start += counts[value]
    pos = ordered_positions(train, ["date", "game_id"], [label])
    fold = None
    for value, ends in bounds.items():
        per_label = F.lit(k - 1)
        for f in reversed(range(k - 1)):
            per_label = F.when(F.col("_pos") < F.lit(ends[f]), F.lit(f)).otherwise(per_label)
        cond = F.col(label) == F.lit(value)
        fold = F.when(cond, per_label) if fold is None else fold.when(cond, per_label)
    return pos.withColumn("fold", fold.cast("int")).drop("_pos")


def classification_metrics(scored: DataFrame, label: str = "home_team_won", prediction: str = "prediction") -> DataFrame:
    """Per split: accuracy, and precision, recall and F1 of class 1 (zero denominators give 0)."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(y & p).alias("_tp"),
        F.count_if(~y & p).alias("_fp"),
        F.count_if(y & ~p).alias("_fn"),
        F.count_if(~y & ~p).alias("_tn"),
    )

    def ratio(a, b):
        return F.when(b != 0, a.cast("double") / b).otherwise(F.lit(0.0))

    precision = ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    out = agg.select(
        "split",
        ratio(F.col("_tp") + F.col("_tn"), F.col("_n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.when((F.col("precision") + F.col("recall")) != 0, F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def calibration(scored: DataFrame, label: str = "home_team_won", probability: str = "probability") -> DataFrame:
    """Per split and tenth of probability: games, their mean probability and the share that came true.

    Band b holds b/10 <= p < (b + 1)/10; 1.0 belongs to band 9.
    """
    band = sum((F.col(probability) >= b / 10).cast("int") for b in range(1, 10))
    return scored.groupBy("split", band.alias("band")).agg(
        F.count("*").alias("games"),
        F.avg(probability).alias("mean_probability"),
        F.avg((F.col(label) == 1).cast("double")).alias("home_win_share"),
    )


def roc_auc(scored: DataFrame, label: str = "home_team_won", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve per split (Mann-Whitney with mid-ranks; NULL if a class is absent)."""
    pos = ordered_positions(scored.select("split", "game_id", label, score), [score, "game_id"], ["split"])
    ties = pos.groupBy("split", score).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.count_if(F.col(label) == 1).alias("_pos_cnt"),
        F.min("_pos").alias("_first"),
    )
    mid_rank = F.col("_first") + F.lit(1.0) + (F.col("_cnt") - F.lit(1)) / F.lit(2.0)
    per_split = ties.groupBy("split").agg(
        F.sum(F.col("_pos_cnt") * mid_rank).alias("_rank_sum"),
        F.sum("_pos_cnt").alias("_n1"),
        F.sum("_cnt").alias("_n"),
    )
    n1, n0 = F.col("_n1").cast("double"), (F.col("_n") - F.col("_n1")).cast("double")
    auc = F.when((n1 > 0) & (n0 > 0), (F.col("_rank_sum") - n1 * (n1 + F.lit(1.0)) / F.lit(2.0)) / (n1 * n0))
    return per_split.select("split", auc.alias("auc"))


# --- the model -------------------------------------------------------------------------------


def _feature_means(train: DataFrame, features: list[str]) -> dict[str, float]:
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features]).first()
    # rounded, since the last digits of a sum depend on the order in which tasks finish
    return {c: (round(row[c], 9) if row[c] is not None else 0.0) for c in features}


def feature_stages(train: DataFrame, features: list[str] = MODEL_FEATURES) -> list:
    """Stages that fill missing features with their train-split means and assemble a vector."""
    means = _feature_means(train, features)
    fills = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), CAST({means[c]!r} AS DOUBLE)) AS `_f_{c}`" for c in features
    )
    impute = SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol="features")
    return [impute, assemble]


def gbt(params: dict | None = None) -> GBTClassifier:
    """Binary gradient-boosted trees with log loss and a fixed seed."""
    p = dict(DEFAULT_PARAMS, **(params or {}))
    return GBTClassifier(
        featuresCol="features", labelCol="label", lossType="logistic", seed=SEED,
        maxIter=int(p["trees"]), maxDepth=int(p["max_depth"]), stepSize=float(p["learning_rate"]),
        subsamplingRate=float(p["row_sampling"]),
        featureSubsetStrategy="all" if float(p["feature_sampling"]) >= 1.0 else str(p["feature_sampling"]),
    )


def labelled(df: DataFrame, label: str = "home_team_won") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


#: Least partitions of a fitting input, and most games in one. Row sampling follows partitions and row
#: order, so both depend on the rows only.
FIT_PARTITIONS, GAMES_PER_PARTITION = 8, 50_000


def fit_input(df: DataFrame, key: str = "game_id") -> DataFrame:
    """``df`` checkpointed in parts by ``key``, as many as its size asks for, each in the order of ``key``.

    The same rows therefore give the same model however they arrive.
    """
    partitions = max(FIT_PARTITIONS, -(-df.count() // GAMES_PER_PARTITION))
    return materialize(df.repartition(partitions, key).sortWithinPartitions(key))


def train_model(train: DataFrame, params: dict | None = None, features: list[str] = MODEL_FEATURES) -> PipelineModel:
    """Fit imputation, assembly and the classifier on the train split only.

    The classifier reads its input several times, so the feature vectors are assembled and kept first.
    """
    data = labelled(train).select("game_id", "label", *features)
    preparation = feature_stages(data, features)
    for stage in preparation:
        data = stage.transform(data)
    return PipelineModel([*preparation, gbt(params).fit(fit_input(data.select("game_id", "label", "features")))])


def score(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Add ``probability`` (of a home win) and ``prediction`` (1 if above 0.5) to each game."""
    out = model.transform(games)
    prob = vector_to_array(F.col("probability")).getItem(1)
    keep = [c for c in games.columns]
    return out.select(*keep, prob.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def season_backtest(games: DataFrame, params: dict | None = None, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Each season but the first, scored by a model fitted on all earlier ones, beside two simple rules.

    ``elo_accuracy`` picks the side with the higher rating before the game, ``home_accuracy`` always the
    home team. Only the list of seasons and their sizes reach the driver, which starts one fit for each.
    """
    sizes = {r.season: r["count"] for r in games.groupBy("season").count().collect()}
    won = F.col("home_team_won") == 1

    def share(pick):
        return F.avg(F.coalesce(pick == won, F.lit(False)).cast("double"))

    elo_pick = elo_expected(F.col("home_team_elo"), F.col("away_team_elo")) > 0.5
    report = games.sparkSession.createDataFrame(
        [], "season INT, train_games BIGINT, games BIGINT, model_accuracy DOUBLE, elo_accuracy DOUBLE, home_accuracy DOUBLE"
    )
    for season in sorted(sizes)[1:]:
        fitted = train_model(games.where(F.col("season") < season), params, features)
        known = sum(size for earlier, size in sizes.items() if earlier < season)
        scored = score(fitted, games.where(F.col("season") == season)).groupBy("season").agg(
            F.lit(known).cast("long").alias("train_games"), F.count("*").alias("games"),
            share(F.col("probability") > 0.5).alias("model_accuracy"), share(elo_pick).alias("elo_accuracy"),
            share(F.lit(True)).alias("home_accuracy"),
        )
        report = report.unionByName(scored)
    return report


def shuffled_importance(model: PipelineModel, games: DataFrame, features: list[str] = MODEL_FEATURES, deals: int = 5) -> DataFrame:
    """Accuracy that ``model`` loses on ``games`` when the values of one feature are dealt out anew.

    In each deal, every game takes the values of another game, drawn without replacement, one feature at
    a time. All deals and features are scored in one pass over ``deals`` x ``features`` copies of each game.
    """
    won = F.col("home_team_won") == 1

    def share(scored):
        return F.avg((scored == won).cast("double"))

    accuracy = score(model, games).agg(share(F.col("prediction") == 1).alias("test_accuracy"))
    *preparation, classifier = model.stages
    prepared = games
    for stage in preparation:
        prepared = stage.transform(prepared)
    own = ordered_positions(prepared.select("game_id", "home_team_won", vector_to_array("features").alias("_own")), ["game_id"])
    deal = F.explode(F.sequence(F.lit(1), F.lit(deals))).alias("_deal")
    drawn = own.select("game_id", "home_team_won", "_own", deal).withColumn("_draw", F.xxhash64(F.lit(SEED), "_deal", "game_id"))
    givers = own.select("_pos", F.col("_own").alias("_other"))
    pairs = ordered_positions(drawn, ["_draw", "game_id"], ["_deal"]).join(givers, "_pos")
    each = pairs.select("home_team_won", "_own", "_other", F.explode(F.sequence(F.lit(0), F.lit(len(features) - 1))).alias("_i"))
    mixed = F.transform("_own", lambda value, i: F.when(i == F.col("_i"), F.get("_other", F.col("_i"))).otherwise(value))
    scored = classifier.transform(each.select("home_team_won", "_i", array_to_vector(mixed).alias("features")))
    shuffled = scored.groupBy("_i").agg(share(vector_to_array("probability")[1] > 0.5).alias("shuffled_accuracy"))
    names = F.array(*[F.lit(f) for f in features])
    return shuffled.crossJoin(F.broadcast(accuracy)).select(
        F.get(names, F.col("_i")).alias("feature"), "test_accuracy", "shuffled_accuracy",
        (F.col("test_accuracy") - F.col("shuffled_accuracy")).alias("importance"),
    )


def grid_candidates(grid: dict | None = None) -> list[dict]:
    """Every combination of the grid, in listed order (first setting varies slowest)."""
    grid = grid or GRID
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def tune(train_with_folds: DataFrame, grid: dict | None = None, features: list[str] = MODEL_FEATURES):
    """Cross-validated accuracy of every grid candidate over the given folds; refit of the best.

    Returns (one row per candidate with ``cv_accuracy`` and ``best``, refit trees, best settings, its
    accuracy). Candidates that differ in the number of trees only share their fits: the smaller one is
    judged by the first trees of the larger one. The refit learns from the whole train split.
    """
    spark = train_with_folds.sparkSession
    data = materialize(labelled(train_with_folds).select("game_id", "label", "fold", *features))
    candidates = grid_candidates(grid)
    folds = sorted(r.fold for r in data.select("fold").distinct().collect())
    sizes: dict[tuple, set[int]] = {}
    for c in candidates:
        sizes.setdefault(tuple(c[n] for n in GRID if n != "trees"), set()).add(int(c["trees"]))
    fits = [boosting.Settings(max(trees), *shape, fold) for shape, trees in sizes.items() for fold in folds]
    fitted = boosting.fit_all(data, features, fits)
    judged = [(f.left_out, trees, tuple(sorted(sizes[f[1:5]]))) for f, trees in zip(fits, fitted)]
    shares = boosting.right_picks(data, features, judged)
    number = {(f[1:5], f.left_out): i for i, f in enumerate(fits)}
    scores = []
    for c in candidates:
        shape = tuple(c[n] for n in GRID if n != "trees")
        scores.append(sum(shares[number[shape, fold], int(c["trees"]), fold] for fold in folds) / len(folds))
    best_i = max(range(len(scores)), key=lambda i: (scores[i], -i))
    rows = [
        (int(c["trees"]), int(c["max_depth"]), float(c["learning_rate"]), float(c["row_sampling"]),
         float(c["feature_sampling"]), float(s), i == best_i)
        for i, (c, s) in enumerate(zip(candidates, scores))
    ]
    table = spark.createDataFrame(
        rows,
        "trees INT, max_depth INT, learning_rate DOUBLE, row_sampling DOUBLE, feature_sampling DOUBLE, "
        "cv_accuracy DOUBLE, best BOOLEAN",
    )
    best = candidates[best_i]
    refit = boosting.fit_all(data, features, [boosting.Settings(*(best[n] for n in GRID))])[0]
    return table, refit, best, scores[best_i]


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)
