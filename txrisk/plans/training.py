"""Model preparation, training, evaluation and scoring jobs over gold rows."""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import cleanse, features, metrics, model, prep, rates, sampling
from txrisk.plans.layers import bronze_rows
from txrisk.session import cut_lineage, run_dir, stored

log = logging.getLogger(__name__)

KEY, LABEL = prep.KEY, prep.LABEL
#: Fits of a cross-validation that run at the same time.
FITS_AT_ONCE = 6


def gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The gold rows of the landed drops with key, model inputs and label, stored once per job."""
    silver = stored(cleanse.cleanse(bronze_rows(spark, folder)), "silver")
    return stored(features.build_gold(silver).select(KEY, *prep.model_columns(), LABEL), "gold")


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled gold rows projected to the model inputs."""
    return prep.select_features(gold_rows(spark, folder))


def split_frame(spark: SparkSession, folder: str, seed: int = sampling.SEED) -> DataFrame:
    """Model rows with their train / validation / test assignment."""
    return stored(sampling.stratified_split(model_frame(spark, folder), seed=seed), "split_rows")


# ---------------------------------------------------------------------------
# Preparation queries
# ---------------------------------------------------------------------------

def select_model_features_query(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled gold rows with model inputs and label only."""
    return model_frame(spark, folder)


def one_hot_categories_query(spark: SparkSession, folder: str) -> DataFrame:
    """Drop-first indicator vocabulary of the categorical inputs."""
    return prep.indicator_vocabulary(model_frame(spark, folder))


def assemble_feature_matrix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-order feature arrays of the labelled gold rows; the matrix and its
    ordered feature names are stored side by side."""
    frame = model_frame(spark, folder)
    numeric = prep.numeric_inputs(frame)
    names = cut_lineage(prep.feature_table(numeric, prep.indicator_vocabulary(frame)))
    sparse = cut_lineage(prep.sparse_features(frame, numeric, names).select(KEY, "features", LABEL))
    matrix = sparse.withColumn("features", prep.dense_features(F.col("features"), names.count(), len(numeric)))
    root = run_dir(spark, "feature_matrix")
    matrix.write.parquet(os.path.join(root, "matrix"))
    names.select("position", "feature").write.parquet(os.path.join(root, "feature_names"))
    return spark.read.parquet(os.path.join(root, "matrix"))


def stratified_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per split and class; the per-row assignment is stored."""
    split = split_frame(spark, folder)
    split.select(KEY, "split").write.parquet(os.path.join(run_dir(spark, "split"), "assignment"))
    return split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))


def resampled_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The training split as sparse features with its SMOTE rows."""
    frame = split_frame(spark, folder)
    numeric = prep.numeric_inputs(frame)
    names = cut_lineage(prep.feature_table(numeric, prep.indicator_vocabulary(frame)))
    train = prep.sparse_features(frame.where(F.col("split") == "train"), numeric, names)
    return sampling.smote(cut_lineage(train.select(KEY, "features", LABEL)), prep.layout(numeric, names))


def smote_oversample_query(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows plus SMOTE rows; stores the resampled matrix and returns
    counts per origin and class."""
    path = os.path.join(run_dir(spark, "smote"), "train_matrix")
    resampled_training_rows(spark, folder).write.parquet(path)
    return spark.read.parquet(path).groupBy("origin", LABEL).agg(F.count(F.lit(1)).alias("rows"))


def class_weights_query(spark: SparkSession, folder: str, method: str = "smote") -> DataFrame:
    """Per-class weights over the resampled training rows."""
    return sampling.class_weights(cut_lineage(resampled_training_rows(spark, folder).select(LABEL)), method)


def scaler_of(train: DataFrame) -> DataFrame:
    """Mean and population deviation of the numeric inputs of training rows."""
    numeric = prep.numeric_inputs(train)
    return sampling.fit_scaler(train.select(prep.numeric_values(numeric).alias("features")), numeric)


def standardize_features_query(spark: SparkSession, folder: str) -> DataFrame:
    """Training mean and population deviation of the numeric inputs."""
    return scaler_of(split_frame(spark, folder).where(F.col("split") == "train"))


def train_rate_lookups(train: DataFrame) -> DataFrame:
    """Merchant and category fraud rates fitted on training rows only."""
    merchant = rates.fraud_rate_lookup(train, "merchant_id").select(
        F.lit("merchant").alias("kind"), F.col("merchant_id").alias("value"), "tx_count", "fraud_count",
        "fraud_rate")
    category = rates.fraud_rate_lookup(train, "merchant_category").select(
        F.lit("category").alias("kind"), F.col("merchant_category").alias("value"), "tx_count",
        "fraud_count", "fraud_rate")
    return merchant.unionByName(category)


def apply_rate_lookups(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Replace merchant and category fraud rates by the fitted lookups (0.0 when absent)."""
    for kind, key, out in (("merchant", "merchant_id", "merchant_fraud_rate"),
                           ("category", "merchant_category", "category_fraud_rate")):
        lk = lookups.where(F.col("kind") == kind).select(F.col("value").alias(key), "fraud_rate")
        df = rates.attach_rate(df.drop(out), lk, key, out)
    return df


def train_split_rate_lookups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant and category rates refitted on the training split; stored."""
    frame = split_frame(spark, folder)
    lookups = train_rate_lookups(frame.where(F.col("split") == "train"))
    path = os.path.join(run_dir(spark, "rate_lookups"), "lookups")
    lookups.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------

@dataclass
class TrainingSet:
    """What a fit needs, prepared once for any number of settings. ``rows`` are the resampled and weighted training
    rows, ``held`` the other rows with their split; both have sparse vectors."""
    rows: DataFrame
    held: DataFrame
    numeric: list
    names: DataFrame
    lookups: DataFrame
    scaler: DataFrame


@dataclass
class TrainedModel:
    model: object
    data: TrainingSet
    evaluation: DataFrame
    report: dict
    path: str
    version: str


def prepare_training(frame: DataFrame, method: str = "smote") -> TrainingSet:
    """Fit lookups, encodings and scaler on the training rows, then resample and weight them.
    ``frame`` holds labelled model rows with a ``split`` column."""
    is_train = F.col("split") == "train"
    lookups = cut_lineage(train_rate_lookups(frame.where(is_train)))
    frame = cut_lineage(apply_rate_lookups(frame, lookups))
    train = frame.where(is_train)
    numeric = prep.numeric_inputs(frame)
    names = cut_lineage(prep.feature_table(numeric, prep.indicator_vocabulary(train)))
    layout = prep.layout(numeric, names)
    matrix = cut_lineage(prep.sparse_features(frame, numeric, names).select(KEY, "features", LABEL, "split"))
    resampled = matrix.where(is_train).select(KEY, "features", LABEL)
    if method == "smote":
        resampled = cut_lineage(sampling.smote(resampled, layout))
    weighted = sampling.with_weights(resampled, sampling.class_weights(resampled, method))
    size = layout[0] + sum(layout[1])
    return TrainingSet(cut_lineage(model.to_vectors(weighted, size).select("vec", LABEL, "weight")),
                       cut_lineage(model.to_vectors(matrix.where(~is_train), size).select(KEY, "vec", LABEL, "split")),
                       numeric, names, lookups, cut_lineage(scaler_of(train)))


def fit_and_evaluate(data: TrainingSet, params: model.GbtParams) -> tuple[object, dict, DataFrame]:
    """Boosted trees up to the best round on the validation split: model, report, and metrics of the held-out splits."""
    fitted, report = model.fit_with_early_stopping(data.rows, data.held.where(F.col("split") == "validation"), params)
    scored = model.score(fitted, data.held).select("split", LABEL, F.col("fraud_probability").alias("score"))
    return fitted, report, evaluate(scored)


def fit_pipeline(spark: SparkSession, frame: DataFrame, params: model.GbtParams | None = None,
                 root: str | None = None, method: str = "smote") -> TrainedModel:
    """Prepare, fit and evaluate a model, and store it as a version with all that scoring needs.
    ``frame`` holds labelled model rows with a ``split`` column."""
    params = params or model.GbtParams()
    dist = frame.groupBy("split", LABEL).count().orderBy("split", LABEL).collect()
    log.info("class distribution before training: %s", [tuple(r) for r in dist])
    data = prepare_training(frame, method)
    fitted, report, evaluation = fit_and_evaluate(data, params)
    version = model.new_version()
    tables = {"lookups": data.lookups, "feature_names": data.names, "scaler": data.scaler, "metrics": evaluation}
    meta = {"numeric": data.numeric, "best_round": report["best_round"],
            "rounds_fitted": report["rounds_fitted"], "params": params.__dict__}
    path = model.save_version(root or run_dir(spark, "models"), version, fitted, tables, meta)
    log.info("feature importances: %s", [tuple(r) for r in model.importances(fitted, data.names).collect()])
    return TrainedModel(fitted, data, spark.read.parquet(os.path.join(path, "metrics")), report, path, version)


def evaluate(scored: DataFrame) -> DataFrame:
    """Rows, frauds, precision, recall, F1, AUC and pass/fail per split."""
    m = metrics.binary_metrics(scored, ["split"])
    auc = metrics.roc_auc(scored, ["split"])
    gate = metrics.GATE
    out = m.join(auc, "split")
    passed = ((F.col("precision") >= gate["precision"]) & (F.col("recall") >= gate["recall"])
              & (F.col("f1") >= gate["f1"]))
    return out.select("split", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
                      (F.col("tp") + F.col("fn")).alias("frauds"), "precision", "recall", "f1", "auc",
                      passed.alias("passed"))


def train_fraud_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end training from gold; held-out metrics per split."""
    return fit_pipeline(spark, split_frame(spark, folder)).evaluation


def train_gbt_query(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees with logistic loss on the weighted, resampled training
    matrix: the fitted model's settings, size and losses at the chosen round."""
    params = model.GbtParams()
    trained = fit_pipeline(spark, split_frame(spark, folder), params)
    rep, best = trained.report, trained.report["best_round"]
    row = (len(trained.model.trees), params.max_depth, params.step_size, params.subsampling_rate,
           params.feature_subset, params.seed, rep["rounds_fitted"], best,
           float(rep["train_logloss"][best - 1]), float(rep["val_logloss"][best - 1]), trained.data.names.count())
    return spark.createDataFrame([row], "trees int, max_depth int, step_size double, subsampling_rate double, "
                                        "feature_subset string, seed int, rounds_fitted int, best_round int, "
                                        "train_logloss double, val_logloss double, features int")


def early_stopping_rounds_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per boosting round: training and validation log loss, validation AUC,
    and the round chosen by the 20-round patience rule."""
    trained = fit_pipeline(spark, split_frame(spark, folder))
    rep = trained.report
    rows = [(i + 1, float(t), float(v), (i + 1) == rep["best_round"])
            for i, (t, v) in enumerate(zip(rep["train_logloss"], rep["val_logloss"]))]
    losses = spark.createDataFrame(rows, "round int, train_logloss double, val_logloss double, is_best boolean")
    auc = model.auc_each_iteration(rep["full_model"], trained.data.held.where(F.col("split") == "validation"), KEY)
    return (losses.join(auc, "round", "left")
            .select("round", "train_logloss", "val_logloss", F.col("auc").alias("val_auc"), "is_best"))


def top_feature_importances_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most important model inputs by name."""
    trained = fit_pipeline(spark, split_frame(spark, folder))
    return model.importances(trained.model, trained.data.names)


def prepare_for_scoring(df: DataFrame, lookups: DataFrame, numeric: list, names: DataFrame) -> DataFrame:
    """Apply saved lookups and encodings to gold rows (unseen values give 0)."""
    return model.to_vectors(prep.sparse_features(apply_rate_lookups(df, lookups), numeric, names), names.count())


def load_trained(spark: SparkSession, path: str):
    """A stored version: model, lookups, numeric inputs and feature table."""
    gbt_model, tables = model.load_version(spark, path, ["lookups", "feature_names"])
    return gbt_model, tables["lookups"], tables["meta"]["numeric"], tables["feature_names"]


def save_model_version_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trains, stores a version, reloads it and checks that scores are identical."""
    frame = split_frame(spark, folder)
    trained = fit_pipeline(spark, frame)
    gbt_model, lookups, numeric, names = load_trained(spark, trained.path)
    rows = frame.where(F.col("split") == "test")
    before = model.score(trained.model, prepare_for_scoring(rows, trained.data.lookups, trained.data.numeric, trained.data.names))
    after = model.score(gbt_model, prepare_for_scoring(rows, lookups, numeric, names))
    a = before.select(KEY, F.col("fraud_probability").alias("p1"))
    b = after.select(KEY, F.col("fraud_probability").alias("p2"))
    diff = a.join(b, KEY).agg(F.count(F.lit(1)).alias("rows"),
                              F.count_if(F.col("p1") != F.col("p2")).alias("changed"))
    return diff.select(F.lit(trained.version).alias("version"), F.lit(trained.path).alias("path"),
                       "rows", (F.col("changed") == 0).alias("identical_after_reload"))


def batch_score(spark: SparkSession, path: str, rows: DataFrame, out: str | None = None) -> DataFrame:
    """Score gold rows with a stored version and its stored lookups."""
    gbt_model, lookups, numeric, names = load_trained(spark, path)
    scored = model.score(gbt_model, prepare_for_scoring(rows, lookups, numeric, names))
    scored = scored.select(KEY, "fraud_probability", "prediction")
    if out:
        scored.write.mode("overwrite").parquet(out)
        return spark.read.parquet(out)
    return scored


def batch_score_transactions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trains and stores a version, then scores the unlabelled gold rows with it."""
    gold = gold_rows(spark, folder)
    frame = cut_lineage(sampling.stratified_split(prep.select_features(gold)))
    trained = fit_pipeline(spark, frame)
    unlabelled = gold.where(F.col(LABEL).isNull())
    out = os.path.join(run_dir(spark, "batch_scores"), "scores")
    return batch_score(spark, trained.path, unlabelled, out)


def cross_validate_query(spark: SparkSession, folder: str, folds: int = 3,
                         grid: tuple = tuple((depth, 0.1, model.GbtParams.max_iter) for depth in (3, 6))) -> DataFrame:
    """Mean validation AUC per (max depth, step size, most rounds) over stratified
    folds, with lookups, encodings and SMOTE fitted inside each training fold.
    Folds are prepared once for all settings. Every fit may be as long as that of the final
    model, whose rule also chooses the best round."""
    frame = cut_lineage(sampling.stratified_folds(model_frame(spark, folder), folds))

    def prepare(fold: int) -> TrainingSet:
        split = F.when(F.col("fold") == fold, "validation").otherwise("train")
        return prepare_training(frame.withColumn("split", split).drop("fold"))

    def auc(data: TrainingSet, depth: int, step: float, rounds: int) -> float:
        params = model.GbtParams(max_depth=depth, step_size=step, max_iter=rounds)
        return fit_and_evaluate(data, params)[2].first()["auc"]

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:  # a fit is many short jobs, so several share the cluster
        prepared = list(pool.map(prepare, range(folds)))
        fits = [[pool.submit(auc, data, *setting) for data in prepared] for setting in grid]
        results = [(*setting, folds, [f.result() for f in own]) for setting, own in zip(grid, fits)]
    found = spark.createDataFrame(results, "max_depth int, step_size double, max_iter int, folds int, fold_auc array<double>")
    mean = F.aggregate("fold_auc", F.lit(0.0), lambda total, x: total + x) / F.col("folds")
    return found.select("max_depth", "step_size", "max_iter", "folds", mean.alias("mean_auc"), "fold_auc")
