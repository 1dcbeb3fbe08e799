"""Per-transaction behavioural feature queries over the deduplicated drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import calendar, rules
from txrisk.operators import features, rolling
from txrisk.operators.dedup import dedup_latest_transactions
from txrisk.session import stored, table

LOOKBACKS = (3600, 86400, 604800, 2592000)


def latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest record of every transaction in the landed drops."""
    return dedup_latest_transactions(table(spark, folder, "txn_batches"))


def dedup_latest_query(spark: SparkSession, folder: str) -> DataFrame:
    """One record per transaction_id: latest received, then largest drop file."""
    return latest_transactions(spark, folder)


def _with_seconds(df: DataFrame) -> DataFrame:
    return df.withColumn("unix_timestamp", calendar.epoch_seconds(F.col("timestamp")))


def rolling_windows_query(spark: SparkSession, folder: str, method: str = "by_size") -> DataFrame:
    """Per transaction: the user's count and amount statistics over the
    trailing 24 hours, 7 days and 30 days."""
    df = stored(_with_seconds(latest_transactions(spark, folder)).select(
        "transaction_id", "user_id", "unix_timestamp", "amount"), "latest")
    out = rolling.trailing_stats(df, "user_id", "unix_timestamp", "amount", "transaction_id",
                                 [features.DAY, features.WEEK, features.MONTH], method, keep=True)
    d, w, m = (rolling.finish_stats(F.col(f"w{x}")) for x in (features.DAY, features.WEEK, features.MONTH))
    return out.select(
        "transaction_id", "user_id", "unix_timestamp",
        d["count"].alias("count_24h"), d["mean"].alias("avg_24h"),
        w["count"].alias("count_7d"), w["mean"].alias("avg_7d"), w["std"].alias("std_7d"),
        w["max"].alias("max_7d"), m["count"].alias("count_30d"))


def time_since_last_query(spark: SparkSession, folder: str, method: str = "bucketed") -> DataFrame:
    """Per transaction: seconds since the user's previous transaction and its velocity band."""
    df = _with_seconds(latest_transactions(spark, folder)).select(
        "transaction_id", "user_id", "unix_timestamp")
    out = features.add_time_since_last(df, "user_id", "", method)
    return out.select("transaction_id", "user_id", "unix_timestamp", "prev_tx_timestamp",
                      "time_since_last_tx", "velocity_score")


def amount_anomalies_query(spark: SparkSession, folder: str, method: str = "by_size") -> DataFrame:
    """Transactions above three times their user's 7-day mean amount, with the
    gap to the user's previous transaction (taken over all of the user's rows)."""
    df = stored(_with_seconds(latest_transactions(spark, folder)).select(
        "transaction_id", "user_id", "timestamp", "unix_timestamp", "amount"), "latest")
    out = rolling.trailing_stats(df, "user_id", "unix_timestamp", "amount", "transaction_id",
                                 [features.WEEK], method, keep=True, prev_col="prev_tx_timestamp")
    week = rolling.finish_stats(F.col(f"w{features.WEEK}"))
    gap = rules.gap_or_sentinel(F.col("unix_timestamp"), F.col("prev_tx_timestamp"))
    out = out.select(*df.columns, week["mean"].alias("user_avg_amount_7d"), week["count"].alias("count_7d"),
                     gap.alias("time_since_last_tx"))
    out = out.withColumn("velocity_score", rules.velocity_score(F.col("time_since_last_tx")))
    out = features.add_deviation(out).where(F.col("is_amount_anomaly") == 1)
    return out.select("transaction_id", "user_id", "timestamp", "amount",
                      F.col("user_avg_amount_7d").alias("avg_7d"), "count_7d",
                      "amount_deviation_ratio", "time_since_last_tx", "velocity_score")


def lookback_windows_query(spark: SparkSession, folder: str, method: str = "by_size") -> DataFrame:
    """Per transaction and lookback (1 h, 24 h, 7 d, 30 d): the user's row count
    and mean amount."""
    df = stored(_with_seconds(latest_transactions(spark, folder)).select(
        "transaction_id", "user_id", "unix_timestamp", "amount"), "latest")
    stats = rolling.trailing_stats(df, "user_id", "unix_timestamp", "amount", "transaction_id",
                                   LOOKBACKS, method)
    flat = stats.select("transaction_id", *[
        c for w in LOOKBACKS for c in (
            rolling.finish_stats(F.col(f"w{w}"))["count"].alias(f"c{w}"),
            rolling.finish_stats(F.col(f"w{w}"))["mean"].alias(f"m{w}"))])
    return flat.select("transaction_id", F.inline(F.array(*[
        F.struct(F.lit(w).alias("window_s"), F.col(f"c{w}").alias("tx_count"),
                 F.col(f"m{w}").alias("avg_amount"))
        for w in LOOKBACKS])))


def distinct_merchants_query(spark: SparkSession, folder: str, method: str = "bucketed") -> DataFrame:
    """Per transaction: distinct merchants the user paid at in the trailing 7 days."""
    df = _with_seconds(latest_transactions(spark, folder)).select(
        "transaction_id", "user_id", "merchant_id", "unix_timestamp")
    out = rolling.distinct_in_window(df, "user_id", "merchant_id", "unix_timestamp", "transaction_id",
                                     features.WEEK, "distinct_merchants_7d", method)
    return out.select("transaction_id", "user_id",
                      F.coalesce("distinct_merchants_7d", F.lit(0)).cast("long").alias("distinct_merchants_7d"))


def card_velocity_query(spark: SparkSession, folder: str, method: str = "bucketed") -> DataFrame:
    """Per transaction: seconds since the previous use of the same card and its
    velocity band; a NULL card has no history."""
    df = _with_seconds(latest_transactions(spark, folder)).select(
        "transaction_id", "card_number_hash", "unix_timestamp")
    carded = df.where(F.col("card_number_hash").isNotNull())
    out = features.add_time_since_last(carded, "card_number_hash", "card_", method)
    no_card = df.where(F.col("card_number_hash").isNull()).withColumns({
        "card_prev_tx_timestamp": F.lit(None).cast("long"),
        "card_time_since_last_tx": F.lit(rules.NO_PREVIOUS_GAP).cast("long"),
        "card_velocity_score": F.lit(rules.VELOCITY_ELSE),
    })
    return out.unionByName(no_card).select(
        "transaction_id", "card_number_hash",
        F.col("card_prev_tx_timestamp").alias("card_prev_timestamp"),
        F.col("card_time_since_last_tx").alias("card_time_since_last"),
        "card_velocity_score")


def first_merchant_visit_query(spark: SparkSession, folder: str, method: str = "bucketed") -> DataFrame:
    """Flags each transaction that is the user's first at that merchant (NULL
    merchant as UNKNOWN), with the number of earlier visits."""
    df = latest_transactions(spark, folder).select(
        "transaction_id", "user_id", F.coalesce("merchant_id", F.lit("UNKNOWN")).alias("merchant_id"),
        "timestamp")
    out = rolling.count_before(df, ["user_id", "merchant_id"], "timestamp", "transaction_id",
                               "prior_visits", method)
    return out.select("transaction_id", "user_id", "merchant_id",
                      F.when(F.col("prior_visits") == 0, 1).otherwise(0).alias("is_new_merchant"),
                      "prior_visits")


def unusual_hour_query(spark: SparkSession, folder: str, share: float = 0.02, min_history: int = 20,
                       method: str = "bucketed") -> DataFrame:
    """Flags transactions at an hour of day the user rarely used before."""
    df = latest_transactions(spark, folder).where(F.col("timestamp").isNotNull()).select(
        "transaction_id", "user_id", "timestamp", calendar.utc_hour(F.col("timestamp")).alias("tx_hour"))
    df = rolling.count_before(df, ["user_id"], "timestamp", "transaction_id", "prior_rows", method)
    df = rolling.count_before(df, ["user_id", "tx_hour"], "timestamp", "transaction_id",
                              "prior_same_hour", method)
    flag = (F.col("prior_rows") >= min_history) & (F.col("prior_same_hour") < share * F.col("prior_rows"))
    return df.select("transaction_id", "user_id", "tx_hour", "prior_rows", "prior_same_hour",
                     F.when(flag, 1).otherwise(0).alias("is_unusual_hour"))


def impossible_travel_query(spark: SparkSession, folder: str, max_kmh: float = 900.0,
                            method: str = "bucketed") -> DataFrame:
    """Distance and speed from the user's previous valid location; flags travel
    faster than ``max_kmh`` (or a jump of over 1 km in no time)."""
    df = latest_transactions(spark, folder).where(F.col("timestamp").isNotNull()).select(
        "transaction_id", "user_id", "timestamp", "location_lat", "location_lon")
    valid = rules.location_valid(F.col("location_lat"), F.col("location_lon"))
    df = df.withColumn("_valid", valid)
    df = rolling.last_matching_before(df, "user_id", "timestamp", "transaction_id", F.col("_valid"),
                                      ["timestamp", "location_lat", "location_lon"], "_ref", method)
    has = F.col("_valid") & F.col("_ref").isNotNull()
    dist = rules.haversine_km(F.col("_ref.location_lat"), F.col("_ref.location_lon"),
                              F.col("location_lat"), F.col("location_lon"))
    elapsed = (F.unix_micros("timestamp") - F.unix_micros(F.col("_ref.timestamp"))) / F.lit(1e6)
    df = df.withColumns({
        "distance_km": F.when(has, dist),
        "elapsed_s": F.when(has, elapsed),
    })
    df = df.withColumn("speed_kmh", F.when(F.col("elapsed_s") != 0,
                                           F.col("distance_km") / F.col("elapsed_s") * 3600))
    impossible = ((F.col("speed_kmh") > max_kmh)
                  | ((F.col("elapsed_s") == 0) & (F.col("distance_km") > 1)))
    return df.select("transaction_id", "user_id", "distance_km", "elapsed_s", "speed_kmh",
                     F.when(impossible, 1).otherwise(0).alias("is_impossible"))


# Frauds of one user at most this many seconds apart belong to the same burst.
BURST_GAP_S = 600


def fraud_bursts_query(spark: SparkSession, folder: str, gap_s: int = BURST_GAP_S,
                       method: str = "bucketed") -> DataFrame:
    """Bursts of fraud: runs of a user's fraudulent transactions each at most
    ``gap_s`` seconds after the previous one, with at least two frauds. One row
    per burst: user, first and last time, frauds and their total amount."""
    frauds = latest_transactions(spark, folder).where(
        (F.col("is_fraud") == 1) & F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    frauds = _with_seconds(frauds).select("transaction_id", "user_id", "timestamp", "unix_timestamp", "amount")
    frauds = rolling.neighbour_seconds(frauds, ["user_id"], "unix_timestamp", "transaction_id",
                                       "_prev", None, method)
    frauds = frauds.withColumn("_starts", F.col("_prev").isNull()
                               | (F.col("unix_timestamp") - F.col("_prev") > gap_s))
    # Order by (whole second, transaction_id) throughout, as the gaps are.
    frauds = frauds.withColumn("_second", F.timestamp_seconds("unix_timestamp"))
    frauds = rolling.last_matching_before(frauds, "user_id", "_second", "transaction_id", F.col("_starts"),
                                          ["timestamp"], "_open", method)
    start = F.when(F.col("_starts"), F.col("timestamp")).otherwise(F.col("_open.timestamp"))
    real = F.when(rules.is_real(F.col("amount")), F.col("amount"))
    return (frauds.groupBy("user_id", start.alias("burst_start"))
            .agg(F.max("timestamp").alias("burst_end"), F.count(F.lit(1)).alias("frauds"),
                 F.coalesce(F.sum(real), F.lit(0.0)).alias("fraud_amount"))
            .where(F.col("frauds") >= 2))
