"""Evaluation of stored fraud scores per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions import calendar, rules
from txrisk.operators import metrics
from txrisk.plans.features import latest_transactions
from txrisk.session import table


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "scored_txn")


def binary_metrics_query(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and accuracy per model version."""
    return metrics.binary_metrics(_scores(spark, folder))


def roc_auc_query(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC per model version."""
    return metrics.roc_auc(_scores(spark, folder))


def classification_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per model version."""
    return metrics.classification_report(_scores(spark, folder))


def confusion_matrix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Actual by predicted counts per model version."""
    return metrics.confusion_matrix(_scores(spark, folder))


def model_gate_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail of each model version against the configured thresholds."""
    return metrics.model_gate(_scores(spark, folder))


def threshold_sweep_query(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall at thresholds 0.1 to 0.9 per model version."""
    return metrics.threshold_sweep(_scores(spark, folder))


def score_drift_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean score, flag rate and fraud labels per model version by event date."""
    scores = _scores(spark, folder)
    txns = latest_transactions(spark, folder).where(F.col("timestamp").isNotNull()).select(
        "transaction_id", calendar.utc_date(F.col("timestamp")).alias("event_date"))
    joined = scores.join(txns, "transaction_id", "inner")
    return (joined.groupBy("model_version", "event_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
                 F.avg(F.when(F.col("score") > metrics.THRESHOLD, 1.0).otherwise(0.0)).alias("flag_rate"),
                 F.count_if(F.col("is_fraud") == 1).alias("fraud_labelled")))


def model_calibration_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed fraud per score decile of each model version."""
    return metrics.calibration(_scores(spark, folder))


def ab_test_models_query(spark: SparkSession, folder: str) -> DataFrame:
    """Whether one model version ranks frauds better than another, or the difference may be chance."""
    return metrics.compare_auc(_scores(spark, folder))


def fraud_savings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each model version's decisions in payments and money: fraud stopped, fraud missed and good payments blocked.

    Amounts and labels are those of the latest transaction records, since labels get corrected after
    scoring. Payments without a usable amount count, but add no money."""
    latest = latest_transactions(spark, folder).where(F.col("is_fraud").isin(0, 1)).select(
        "transaction_id", F.col("is_fraud").alias("_label"),
        F.when(rules.is_real(F.col("amount")) & (F.col("amount") > 0), F.col("amount")).otherwise(0.0).alias("_amount"))
    blocked = rules.is_real(F.col("score")) & (F.col("score") > metrics.THRESHOLD)
    groups = {"frauds_stopped": blocked & (F.col("_label") == 1), "frauds_missed": ~blocked & (F.col("_label") == 1),
              "good_blocked": blocked & (F.col("_label") == 0)}
    money = {"frauds_stopped": "amount_stopped", "frauds_missed": "amount_missed", "good_blocked": "amount_good_blocked"}
    return _scores(spark, folder).join(latest, "transaction_id").groupBy("model_version").agg(
        F.count(F.lit(1)).alias("payments"), *(F.count_if(rows).alias(name) for name, rows in groups.items()),
        *(F.sum(F.when(rows, F.col("_amount")).otherwise(0.0)).alias(money[name]) for name, rows in groups.items()))


def fraud_label_delay_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of payment (UTC, from Monday), how many days passed until its frauds were known as such.

    A fraud is known from the first record that labels it, even if a later record was needed to settle
    other fields. ``known_share`` tells which part of a week's frauds a model would have seen by then."""
    key = "transaction_id"
    frauds = latest_transactions(spark, folder).where(
        (F.col("is_fraud") == 1) & F.col(key).isNotNull() & F.col("timestamp").isNotNull()).select(key, "timestamp")
    known = table(spark, folder, "txn_batches").where("is_fraud = 1").groupBy(key).agg(F.min("received_at").alias("_known"))
    waited = F.unix_micros("_known") - F.unix_micros("timestamp")
    delays = frauds.join(known, key).groupBy(
        F.date_trunc("week", calendar.utc_date(F.col("timestamp"))).cast("date").alias("event_week"),
        F.floor(F.greatest(waited, F.lit(0)) / F.lit(86400 * 1_000_000)).cast("long").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("frauds"))
    week = Window.partitionBy("event_week")  # one row per day of delay
    return delays.withColumn("known_frauds", F.sum("frauds").over(week.orderBy("delay_days"))).withColumn(
        "known_share", F.col("known_frauds") / F.sum("frauds").over(week))
