"""Aggregate reports over the deduplicated transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions import calendar, rules
from txrisk.operators import ranks, rates
from txrisk.plans.features import latest_transactions, time_since_last_query
from txrisk.session import table

DESCRIBED_COLUMNS = ("amount", "location_lat", "location_lon", "is_fraud")
QUARTILES = (0.25, 0.5, 0.75)
AMOUNT_PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def class_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud, legitimate and unlabelled transactions and the fraud percentage."""
    df = latest_transactions(spark, folder)
    total = F.count(F.lit(1))
    fraud = F.count_if(F.col("is_fraud") == 1)
    legit = F.count_if(F.col("is_fraud") == 0)
    return df.agg(total.alias("total"), fraud.alias("fraud"), legit.alias("legitimate")).select(
        "total", "fraud", "legitimate",
        (F.col("total") - F.col("fraud") - F.col("legitimate")).alias("unlabelled"),
        F.try_divide(F.col("fraud") * 100.0, F.col("total")).alias("fraud_pct"))


def describe_columns(df: DataFrame, columns=DESCRIBED_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column,
    ignoring NULL and NaN. Quartiles are exact (linear interpolation)."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in columns]))).where(rules.is_real(F.col("v")))
    moments = long.groupBy("column_name").agg(
        F.count("v").cast("double").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    stats = moments.select("column_name", F.inline(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value"))
        for s in ("count", "mean", "std", "min", "max")])))
    quart = ranks.interpolated_quantiles(long, ["column_name"], "v", QUARTILES).select(
        "column_name", F.concat((F.col("q") * 100).cast("int").cast("string"), F.lit("%")).alias("statistic"),
        "value")
    names = _names_frame(df, columns)
    full = names.crossJoin(F.broadcast(_statistic_names(df)))
    return (full.join(stats.unionByName(quart), ["column_name", "statistic"], "left")
            .select("column_name", "statistic", F.col("value").cast("double")))


def _names_frame(df: DataFrame, columns) -> DataFrame:
    return df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")


def _statistic_names(df: DataFrame) -> DataFrame:
    names = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    return df.sparkSession.createDataFrame([(s,) for s in names], "statistic string")


def describe_amounts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of amount, coordinates and label."""
    out = describe_columns(latest_transactions(spark, folder))
    # A column with no values still reports a count of 0.
    return out.withColumn("value", F.when((F.col("statistic") == "count") & F.col("value").isNull(),
                                          F.lit(0.0)).otherwise(F.col("value")))


def approx_amount_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount percentiles per normalised category (rank error well
    under 1% of the category size), with exact counts."""
    df = latest_transactions(spark, folder).where(rules.is_real(F.col("amount")))
    df = df.withColumn("category", rules.normalized_category(F.col("merchant_category")))
    qs = list(AMOUNT_PERCENTILES)
    agg = df.groupBy("category").agg(
        F.percentile_approx("amount", qs, 10000).alias("_qv"),
        F.count(F.lit(1)).alias("tx_count"))
    return agg.select("category", F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_qv").alias("amount_q"))), "tx_count")


def earliest_transactions_query(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` transactions in event time (ties by transaction_id, NULL last).
    Spark plans this as a distributed top-k (TakeOrderedAndProject)."""
    df = latest_transactions(spark, folder).where(F.col("timestamp").isNotNull())
    top = df.orderBy(F.col("timestamp").asc(), F.col("transaction_id").asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("timestamp").asc(), F.col("transaction_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "transaction_id", "timestamp", "amount", "user_id")


def daily_fraud_kpis_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and normalised category: transactions, labelled, frauds,
    fraud rate and positive amounts."""
    df = latest_transactions(spark, folder).where(F.col("timestamp").isNotNull())
    positive = F.when(rules.is_real(F.col("amount")) & (F.col("amount") > 0), F.col("amount"))
    fraud = F.col("is_fraud") == 1
    return (df.groupBy(calendar.utc_date(F.col("timestamp")).alias("event_date"),
                       rules.normalized_category(F.col("merchant_category")).alias("category"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count("is_fraud").alias("labelled"),
                 F.count_if(fraud).alias("fraud_count"),
                 F.coalesce(F.sum(positive), F.lit(0.0)).alias("amount_total"),
                 F.coalesce(F.sum(F.when(fraud, positive)), F.lit(0.0)).alias("fraud_amount"))
            .withColumn("fraud_rate", F.try_divide(F.col("fraud_count").cast("double"), F.col("labelled")))
            .select("event_date", "category", "tx_count", "labelled", "fraud_count", "fraud_rate",
                    "amount_total", "fraud_amount"))


def merchant_risk_top_query(spark: SparkSession, folder: str, min_labelled: int = 30,
                            top: int = 20) -> DataFrame:
    """The riskiest merchants by fraud rate among those with enough labels."""
    df = latest_transactions(spark, folder).where(
        F.col("merchant_id").isNotNull() & F.col("is_fraud").isNotNull())
    per = (df.groupBy("merchant_id")
           .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("is_fraud") == 1).alias("fraud_count"))
           .where(F.col("labelled") >= min_labelled)
           .withColumn("fraud_rate", F.col("fraud_count") / F.col("labelled")))
    order = [F.col("fraud_rate").desc(), F.col("labelled").desc(), F.col("merchant_id").asc()]
    best = per.orderBy(*order).limit(top)
    names = table(spark, folder, "merchant_registry").select("merchant_id", "merchant_name")
    best = best.join(names, "merchant_id", "left")
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "merchant_id", "merchant_name", "labelled", "fraud_count", "fraud_rate")


def user_risk_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per user: activity, frauds, spend, distinct cards and
    devices, fastest repeat, night share, first and last seen."""
    df = latest_transactions(spark, folder).where(F.col("user_id").isNotNull())
    gaps = time_since_last_query(spark, folder).select(
        F.col("transaction_id").alias("_tid"), "time_since_last_tx")
    df = df.join(gaps, df["transaction_id"].eqNullSafe(gaps["_tid"]), "left")
    hour = calendar.utc_hour(F.col("timestamp"))
    positive = F.when(rules.is_real(F.col("amount")) & (F.col("amount") > 0), F.col("amount"))
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
        F.coalesce(F.sum(positive), F.lit(0.0)).alias("total_amount"),
        F.count_distinct("card_number_hash").alias("distinct_cards"),
        F.count_distinct("device_id").alias("distinct_devices"),
        F.min("time_since_last_tx").alias("min_gap_s"),
        F.try_divide(F.count_if(hour.between(0, 5)).cast("double"),
                     F.count("timestamp")).alias("night_share"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def velocity_band_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and velocity band: transactions, frauds and first rows."""
    gaps = time_since_last_query(spark, folder).select(
        F.col("transaction_id").alias("_tid"), "time_since_last_tx", "velocity_score")
    df = latest_transactions(spark, folder).where(F.col("timestamp").isNotNull())
    df = df.join(gaps, df["transaction_id"].eqNullSafe(gaps["_tid"]), "inner")
    return (df.groupBy(calendar.utc_date(F.col("timestamp")).alias("event_date"), "velocity_score")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
                 F.count_if(F.col("time_since_last_tx") == rules.NO_PREVIOUS_GAP).alias("first_rows")))


def approx_distinct_cards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant over all landed rows: exact row count and a HyperLogLog++
    estimate of distinct cards (1% relative standard deviation)."""
    df = table(spark, folder, "txn_batches").where(F.col("merchant_id").isNotNull())
    return df.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.approx_count_distinct("card_number_hash", 0.01).alias("approx_cards"))


def merchant_fraud_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud-rate lookup per merchant (NULL merchant as UNKNOWN)."""
    df = latest_transactions(spark, folder)
    return rates.fraud_rate_lookup(df, "merchant_id", "UNKNOWN").select(
        "merchant_id", "tx_count", "fraud_count", "labelled", "fraud_rate")


def category_fraud_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud-rate lookup per category as stored (NULL as UNCATEGORIZED)."""
    df = latest_transactions(spark, folder)
    return rates.fraud_rate_lookup(df, "merchant_category", "UNCATEGORIZED").select(
        "merchant_category", "tx_count", "fraud_count", "fraud_rate")


def shared_identifier_daily(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` (a device or IP address) used by two or more users
    on the same UTC day, with users, transactions and frauds. Distinct users
    are counted exactly with a two-step aggregation, so a busy value is never
    collected into one list."""
    rows = df.where(F.col(column).isNotNull() & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    per_user = (rows.groupBy(calendar.utc_date(F.col("timestamp")).alias("event_date"), column, "user_id")
                .agg(F.count(F.lit(1)).alias("_tx"), F.count_if(F.col("is_fraud") == 1).alias("_fraud")))
    return (per_user.groupBy("event_date", column)
            .agg(F.count(F.lit(1)).alias("users"), F.sum("_tx").alias("tx_count"),
                 F.sum("_fraud").alias("fraud_count"))
            .where(F.col("users") >= 2))


def shared_devices_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """Devices used by two or more users on the same UTC day, with the number
    of users, transactions and frauds: a common sign of account takeover or
    card testing."""
    return shared_identifier_daily(latest_transactions(spark, folder), "device_id")


def shared_ips_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """IP addresses (exact text) used by two or more users on the same UTC day,
    with the number of users, transactions and frauds."""
    return shared_identifier_daily(latest_transactions(spark, folder), "ip_address")


# Weeks of history a merchant's weekly fraud rate is compared against.
DRIFT_WEEKS = 8


def merchant_risk_drift_query(spark: SparkSession, folder: str, weeks: int = DRIFT_WEEKS) -> DataFrame:
    """Per merchant and UTC week (Monday start): labelled transactions, frauds
    and fraud rate, against the same merchant's rate over the ``weeks`` weeks
    before, to spot merchants whose risk jumps. The window runs over the small
    merchant-by-week table, so a busy merchant is one row per week."""
    df = latest_transactions(spark, folder).where(
        F.col("merchant_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("is_fraud").isNotNull())
    day = calendar.utc_day_number(F.col("timestamp"))
    monday = day - F.pmod(day + F.lit(3), F.lit(7))
    weekly = (df.groupBy("merchant_id", monday.alias("_monday"))
              .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("is_fraud") == 1).alias("fraud_count")))
    before = Window.partitionBy("merchant_id").orderBy("_monday").rangeBetween(-7 * weeks, -7)
    prev_l = F.coalesce(F.sum("labelled").over(before), F.lit(0)).cast("long")
    prev_f = F.coalesce(F.sum("fraud_count").over(before), F.lit(0)).cast("long")
    out = weekly.select("merchant_id", F.date_from_unix_date("_monday").alias("week_start"), "labelled",
                        "fraud_count", (F.col("fraud_count") / F.col("labelled")).alias("fraud_rate"),
                        prev_l.alias("prior_labelled"), prev_f.alias("prior_fraud_count"))
    prior_rate = F.try_divide(F.col("prior_fraud_count").cast("double"), F.col("prior_labelled"))
    return out.withColumn("prior_fraud_rate", prior_rate).withColumn(
        "rate_change", F.col("fraud_rate") - F.col("prior_fraud_rate"))
