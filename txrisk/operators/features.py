"""Gold features: per-user behaviour, velocity, amount deviation and risk rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import calendar, rules
from txrisk.operators import rates, rolling
from txrisk.schema import GOLD_COLUMNS
from txrisk.session import cut_lineage

DAY = 86400
WEEK = 7 * DAY
MONTH = 30 * DAY

# Transactions this many times the user's 7-day mean amount are anomalies.
ANOMALY_RATIO = 3.0
# Hours of day (inclusive) that count as night.
NIGHT_HOURS = (0, 5)


def add_epoch_seconds(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn("unix_timestamp", calendar.epoch_seconds(F.col(ts)))


def add_time_since_last(df: DataFrame, key: str = "user_id", prefix: str = "",
                        method: str = "bucketed") -> DataFrame:
    """Previous transaction second of the same key, gap and velocity band.

    Order is (unix_timestamp, transaction_id) with NULL times first; the first
    row of a key (and any untimed row) gets a NULL previous time and the
    999999-second sentinel gap.
    """
    prev, gap, score = (f"{prefix}prev_tx_timestamp", f"{prefix}time_since_last_tx",
                        f"{prefix}velocity_score")
    out = rolling.neighbour_seconds(df, [key], "unix_timestamp", "transaction_id", prev, None, method)
    return out.withColumns({
        gap: rules.gap_or_sentinel(F.col("unix_timestamp"), F.col(prev)),
    }).withColumn(score, rules.velocity_score(F.col(gap)))


def add_user_windows(df: DataFrame, method: str = "by_size") -> DataFrame:
    """24-hour, 7-day and 30-day trailing user statistics of the amount."""
    stats = rolling.trailing_stats(df, "user_id", "unix_timestamp", "amount", "transaction_id",
                                   [DAY, WEEK, MONTH], method)
    d, w, m = (rolling.finish_stats(F.col(f"w{x}")) for x in (DAY, WEEK, MONTH))
    stats = stats.select(
        F.col("transaction_id").alias("_tid"),
        d["count"].alias("user_tx_count_24h"),
        d["mean"].alias("user_avg_amount_24h"),
        w["count"].alias("user_tx_count_7d"),
        w["mean"].alias("user_avg_amount_7d"),
        w["std"].alias("user_std_amount_7d"),
        w["max"].alias("user_max_amount_7d"),
        m["count"].alias("user_tx_count_30d"),
    )
    joined = df.join(stats, df["transaction_id"].eqNullSafe(stats["_tid"]), "left")
    return joined.drop("_tid")


def add_user_windows_and_gap(df: DataFrame, method: str = "by_size") -> DataFrame:
    """24-hour, 7-day and 30-day user statistics plus the gap to the user's
    previous transaction, in one pass over the users' rows."""
    out = rolling.trailing_stats(df, "user_id", "unix_timestamp", "amount", "transaction_id",
                                 [DAY, WEEK, MONTH], method, keep=True, prev_col="prev_tx_timestamp")
    d, w, m = (rolling.finish_stats(F.col(f"w{x}")) for x in (DAY, WEEK, MONTH))
    out = out.select(
        *df.columns,
        d["count"].alias("user_tx_count_24h"),
        d["mean"].alias("user_avg_amount_24h"),
        w["count"].alias("user_tx_count_7d"),
        w["mean"].alias("user_avg_amount_7d"),
        w["std"].alias("user_std_amount_7d"),
        w["max"].alias("user_max_amount_7d"),
        m["count"].alias("user_tx_count_30d"),
        "prev_tx_timestamp",
    )
    gap = rules.gap_or_sentinel(F.col("unix_timestamp"), F.col("prev_tx_timestamp"))
    return out.withColumn("time_since_last_tx", gap).withColumn(
        "velocity_score", rules.velocity_score(F.col("time_since_last_tx")))


def add_deviation(df: DataFrame) -> DataFrame:
    """amount / 7-day mean when that mean is above 0, else 1.0; anomaly when the
    ratio is strictly above 3 (NULL and NaN ratios are not anomalies)."""
    avg = F.col("user_avg_amount_7d")
    ratio = F.when(avg > 0, F.col("amount") / avg).otherwise(F.lit(1.0))
    df = df.withColumn("amount_deviation_ratio", ratio)
    r = F.col("amount_deviation_ratio")
    return df.withColumn("is_amount_anomaly",
                         F.when(rules.is_real(r) & (r > ANOMALY_RATIO), 1).otherwise(0))


def add_night_flag(df: DataFrame) -> DataFrame:
    hour = (F.col("transaction_hour") if "transaction_hour" in df.columns
            else calendar.utc_hour(F.col("timestamp")))
    lo, hi = NIGHT_HOURS
    return df.withColumn("is_night_tx", F.when(hour.between(lo, hi), 1).otherwise(0))


def add_risk_rates(df: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Merchant and category fraud rates, fitted on ``fit_on`` (default: ``df``)."""
    src = df if fit_on is None else fit_on
    df = rates.attach_rate(df, cut_lineage(rates.fraud_rate_lookup(src, "merchant_id")),
                           "merchant_id", "merchant_fraud_rate")
    return rates.attach_rate(df, cut_lineage(rates.fraud_rate_lookup(src, "merchant_category")),
                             "merchant_category", "category_fraud_rate")


def build_gold(silver: DataFrame, method: str = "by_size", fit_on: DataFrame | None = None) -> DataFrame:
    """All 41 gold columns from silver rows; one output row per input row.
    Rate lookups are fitted on ``fit_on`` (default: the silver rows), read
    straight from the input so the window stages run once. Both are read
    several times, so they should be stored tables."""
    df = (silver.transform(add_epoch_seconds)
          .transform(add_user_windows_and_gap, method)
          .transform(add_deviation)
          .transform(add_night_flag)
          .transform(add_risk_rates, silver if fit_on is None else fit_on))
    cols = [c for c in GOLD_COLUMNS if c in df.columns]
    return df.select(*cols)
