"""Deduplication of transaction records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key: str, latest_first: Sequence, rest: Sequence[str]) -> DataFrame:
    """One row per ``key`` (NULL keys are one key): the first row in the order
    ``latest_first`` then ``rest`` ascending (NULLs first, NaN largest).

    ``row_number() == 1`` plans as a partial top-1 before the shuffle
    (WindowGroupLimit), so even a key shared by a large share of rows is cut to
    one row per input partition before it is exchanged.
    """
    order = list(latest_first) + [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def dedup_latest_transactions(batches: DataFrame) -> DataFrame:
    """Latest record per transaction_id from landed drops.

    Latest ``received_at`` wins, then the largest ``source_file``, then the row
    smallest in the remaining columns in schema order, so the result is
    deterministic and idempotent. Exact copies collapse to one row.
    """
    rest = [c for c in batches.columns if c not in ("transaction_id", "received_at", "source_file")]
    return keep_latest(batches, "transaction_id",
                       [F.col("received_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()],
                       rest)


def dedup_latest_bronze(bronze: DataFrame) -> DataFrame:
    """Latest record per transaction_id in bronze, by ingestion time then source file."""
    rest = [c for c in bronze.columns
            if c not in ("transaction_id", "ingestion_timestamp", "source_file")]
    return keep_latest(bronze, "transaction_id",
                       [F.col("ingestion_timestamp").desc_nulls_last(),
                        F.col("source_file").desc_nulls_last()],
                       rest)


def dedup_exact(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (hash aggregate with map-side combine)."""
    return df.dropDuplicates()
