"""Bronze-to-silver cleansing steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import calendar, rules
from txrisk.operators.dedup import dedup_latest_bronze
from txrisk.schema import SILVER_COLUMNS


def _as_of_columns(as_of: dt.datetime | None):
    if as_of is None:
        ts = F.current_timestamp()
    else:
        ts = F.lit(as_of).cast("timestamp")
    return ts, calendar.utc_date(ts)


def flag_and_fill(df: DataFrame) -> DataFrame:
    """Amount validity and quality flag, merchant defaults, location validity.
    Rows are flagged, never removed."""
    return df.withColumns({
        "is_amount_valid": rules.amount_valid(F.col("amount")),
        "quality_flag": F.when(rules.amount_valid(F.col("amount")) == 0, F.lit("INVALID_AMOUNT"))
                         .otherwise(F.lit("OK")),
        "merchant_id": F.coalesce(F.col("merchant_id"), F.lit("UNKNOWN")),
        "merchant_category": F.coalesce(F.col("merchant_category"), F.lit("UNCATEGORIZED")),
        "has_valid_location": F.when(rules.location_valid(F.col("location_lat"), F.col("location_lon")), 1)
                               .otherwise(0),
    })


def add_processing_metadata(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    ts, date = _as_of_columns(as_of)
    return df.withColumns({"cleansed_timestamp": ts, "processing_date": date})


def add_calendar(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """UTC hour, day of week (1 Sunday .. 7 Saturday) and weekend flag."""
    dow = calendar.utc_day_of_week(F.col(ts))
    return df.withColumns({
        "transaction_hour": calendar.utc_hour(F.col(ts)),
        "transaction_day_of_week": dow,
        "is_weekend": F.when(dow.isin(1, 7), 1).otherwise(0),
    })


def add_amount_category(df: DataFrame) -> DataFrame:
    return df.withColumn("amount_category", rules.amount_category(F.col("amount")))


def add_row_id(df: DataFrame) -> DataFrame:
    """A unique, non-consecutive long per row."""
    return df.withColumn("silver_row_id", F.monotonically_increasing_id())


def cleanse(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Silver rows from bronze: the latest record per transaction_id (exact
    copies collapse with it), flagged, filled and enriched. Same columns as the
    silver table, in order."""
    latest = dedup_latest_bronze(bronze)
    out = (latest.transform(flag_and_fill)
           .transform(add_processing_metadata, as_of)
           .transform(add_calendar)
           .transform(add_amount_category)
           .transform(add_row_id))
    return out.select(*SILVER_COLUMNS)
