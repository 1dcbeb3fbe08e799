"""Fraud-rate lookups per merchant and per category, and attaching them to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.lookups import broadcast_if_small


def fraud_rate_lookup(df: DataFrame, key: str, null_as: str | None = None) -> DataFrame:
    """One row per ``key`` value: tx_count (all rows, unlabelled included),
    fraud_count (is_fraud = 1), labelled (is_fraud not NULL) and
    fraud_rate = fraud_count / tx_count, without smoothing.

    A plain hash aggregate: partial counts are combined map-side, so a merchant
    with a large share of traffic costs no more than any other.
    """
    k = F.col(key) if null_as is None else F.coalesce(F.col(key), F.lit(null_as))
    return (df.groupBy(k.alias(key))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
                 F.count("is_fraud").alias("labelled"))
            .withColumn("fraud_rate", F.col("fraud_count") / F.col("tx_count")))


def attach_rate(df: DataFrame, lookup: DataFrame, key: str, out: str) -> DataFrame:
    """Left-join ``lookup.fraud_rate`` onto rows by ``key`` as ``out``; a key
    absent from the lookup (or NULL) gets 0.0.

    A lookup of usual size is broadcast, so that the rows, which are many and wide,
    stay where they are. It is counted first and so should be stored.
    """
    right = broadcast_if_small(lookup.select(F.col(key).alias("_rk"), F.col("fraud_rate").alias("_rate")))
    joined = df.join(right, df[key] == right["_rk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_rate"), F.lit(0.0))).drop("_rk", "_rate")
