"""Layered batch jobs: landed drops to bronze, silver and gold tables."""

from __future__ import annotations

import datetime as dt
import logging
import os
import time

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions import calendar
from txrisk.operators import cleanse, features
from txrisk.operators.dedup import dedup_exact, keep_latest
from txrisk.schema import BRONZE_COLUMNS, GOLD_COLUMNS, SILVER_COLUMNS
from txrisk.session import cut_lineage, run_dir, stored, table
from txrisk.sources import bronze as bronze_io

log = logging.getLogger(__name__)

# Shuffle partitions per writer task of one event date when gold is stored.
DATE_SPREAD = 32

GOLD_QUERY_COLUMNS = [
    "transaction_id", "user_id", "unix_timestamp", "user_tx_count_24h", "user_avg_amount_24h",
    "user_tx_count_7d", "user_avg_amount_7d", "user_std_amount_7d", "user_max_amount_7d",
    "user_tx_count_30d", "prev_tx_timestamp", "time_since_last_tx", "velocity_score",
    "amount_deviation_ratio", "is_amount_anomaly", "is_night_tx", "merchant_fraud_rate",
    "category_fraud_rate",
]


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the landed Parquet drops (not written)."""
    return bronze_io.bronze_from_batches(table(spark, folder, "txn_batches"))


def _read_layer(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------

def ingest_parquet_bronze(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the landed Parquet drops to bronze, partitioned by ingestion date;
    returns the rows of this load as stored."""
    target = target or os.path.join(run_dir(spark, "bronze"), "bronze")
    written = bronze_io.append_partitioned(bronze_rows(spark, folder), target)
    log.info("bronze load wrote %d rows", written)
    return _read_layer(spark, target, BRONZE_COLUMNS)


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------

def write_silver(silver: DataFrame, path: str) -> dict:
    """Overwrite the whole silver table partitioned by processing_date and
    report rows written and invalid amounts in the same pass."""
    obs = Observation("silver")
    (silver.observe(obs, F.count(F.lit(1)).alias("rows_out"),
                    F.count_if(F.col("is_amount_valid") == 0).alias("invalid_amounts"))
     .write.mode("overwrite").partitionBy("processing_date").parquet(path))
    return dict(obs.get)


def quality_counts(silver: DataFrame) -> DataFrame:
    """Silver rows per quality flag."""
    return silver.groupBy("quality_flag").agg(F.count(F.lit(1)).alias("row_count"))


def run_silver(spark: SparkSession, bronze: DataFrame, path: str,
               as_of: dt.datetime | None = None) -> DataFrame:
    """Cleanse bronze into the silver table at ``path``; returns the stored table."""
    obs_in = Observation("silver_in")
    bronze = bronze.observe(obs_in, F.count(F.lit(1)).alias("rows_in"))
    report = write_silver(cleanse.cleanse(bronze, as_of), path)
    report["rows_in"] = obs_in.get["rows_in"]
    stored = _read_layer(spark, path, SILVER_COLUMNS)
    flags = {r["quality_flag"]: r["row_count"] for r in quality_counts(stored).collect()}
    log.info("silver %s: %s; quality flags %s", path, report, flags)
    return stored


def build_silver_query(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Bronze (from the landed drops) cleansed into silver: one latest row per
    transaction, flags, merchant defaults and calendar fields."""
    path = os.path.join(run_dir(spark, "silver"), "silver")
    return run_silver(spark, bronze_rows(spark, folder), path, as_of)


def quality_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows per quality flag."""
    silver = cleanse.cleanse(bronze_rows(spark, folder))
    return quality_counts(silver)


def fraud_rate_by_hour_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate by UTC hour of day and weekend flag over labelled silver rows."""
    silver = cleanse.cleanse(bronze_rows(spark, folder))
    rows = silver.where(F.col("timestamp").isNotNull() & F.col("is_fraud").isNotNull())
    return (rows.groupBy("transaction_hour", "is_weekend")
            .agg(F.count(F.lit(1)).alias("labelled"),
                 F.count_if(F.col("is_fraud") == 1).alias("fraud_count"))
            .withColumn("fraud_rate", F.col("fraud_count") / F.col("labelled")))


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------

def build_gold_query(spark: SparkSession, folder: str) -> DataFrame:
    """Behavioural features of every silver row."""
    silver = stored(cleanse.cleanse(bronze_rows(spark, folder)), "silver")
    return features.build_gold(silver).select(*GOLD_QUERY_COLUMNS)


def write_gold(gold: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Store gold partitioned by UTC event date (NULL times in the default partition).

    Rows are hash-partitioned by (event_date, salt) first, with the salt width
    growing with the session's shuffle width: each date is written by a few
    tasks (few files per date) yet a busy date never lands in one task."""
    obs = Observation("gold")
    out = gold.withColumn("event_date", calendar.utc_date(F.col("timestamp")))
    parts = int(gold.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("user_id", "transaction_id"), F.lit(max(1, parts // DATE_SPREAD)))
    out = out.repartition("event_date", salt)
    (out.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))
    return obs.get["rows"]


def raw_to_gold(spark: SparkSession, folder: str, root: str | None = None,
                as_of: dt.datetime | None = None) -> dict:
    """The whole batch chain: landed drops appended to bronze, silver rebuilt,
    gold derived and stored. Returns the table paths and per-stage counts."""
    root = root or run_dir(spark, "raw_to_gold")
    paths = {k: os.path.join(root, k) for k in ("bronze", "silver", "gold")}
    started = time.monotonic()
    batches = table(spark, folder, "txn_batches")
    obs_raw = Observation("raw")
    raw = batches.observe(obs_raw, F.count(F.lit(1)).alias("rows"))
    bronze_written = bronze_io.append_partitioned(bronze_io.bronze_from_batches(raw), paths["bronze"])
    bronze = _read_layer(spark, paths["bronze"], BRONZE_COLUMNS)
    silver = run_silver(spark, bronze, paths["silver"], as_of)
    gold_written = write_gold(features.build_gold(silver), paths["gold"])
    elapsed = time.monotonic() - started
    report = {
        "raw_rows": obs_raw.get["rows"], "bronze_rows": bronze_written,
        "gold_rows": gold_written, "seconds": round(elapsed, 3),
        "rows_per_second": round(obs_raw.get["rows"] / elapsed, 1) if elapsed > 0 else None,
        **paths,
    }
    log.info("raw to gold: %s", report)
    return report


def raw_to_gold_query(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the batch chain and summarises the stored gold table per event date."""
    report = raw_to_gold(spark, folder)
    gold = spark.read.parquet(report["gold"])
    return (gold.groupBy(calendar.utc_date(F.col("timestamp")).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
                 F.sum("user_tx_count_24h").cast("long").alias("sum_tx_count_24h")))


def gold_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored gold table with its 41 columns in order."""
    return spark.read.parquet(path).select(*GOLD_COLUMNS)


# ---------------------------------------------------------------------------
# Incremental maintenance
# ---------------------------------------------------------------------------

def refresh_gold_from(spark: SparkSession, silver: DataFrame, gold_path: str,
                      from_date: dt.date) -> None:
    """Compute gold for the event dates from ``from_date`` on and overwrite only those partitions.

    Silver gives the rows of these dates. The 30 days before, which their windows reach back
    to, are read from the stored gold table by event date. Each user's latest earlier second is
    added as an empty anchor row, so that the first gap is exact. Risk rates use all of silver.
    """
    start = dt.datetime.combine(from_date, dt.time(0), tzinfo=dt.timezone.utc)
    history_start = start - dt.timedelta(seconds=features.MONTH)
    ts, date = F.col("timestamp"), F.col("event_date")
    stored = spark.read.parquet(gold_path)
    new = silver.where(ts >= F.lit(start)).select(*SILVER_COLUMNS)
    recent = stored.where((date >= F.lit(history_start.date())) & (date < F.lit(from_date))).select(*SILVER_COLUMNS)
    anchors = (stored.where(date < F.lit(history_start.date()))
               .groupBy("user_id").agg(F.max("timestamp").alias("timestamp"))
               .withColumn("transaction_id", F.concat(F.lit("\u0000anchor:"), F.coalesce("user_id", F.lit("")))))
    rows = new.unionByName(recent).unionByName(anchors, allowMissingColumns=True)
    gold = features.build_gold(rows, fit_on=silver)
    write_gold(gold.where(ts >= F.lit(start)), gold_path)


def incremental_gold_refresh_query(spark: SparkSession, folder: str,
                                   from_date: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """Gold stored up to ``from_date``, then extended by the later event dates; returns these
    as stored. They equal a full build."""
    root = run_dir(spark, "gold_refresh")
    silver = run_silver(spark, bronze_rows(spark, folder), os.path.join(root, "silver"))
    start = dt.datetime.combine(from_date, dt.time(0), tzinfo=dt.timezone.utc)
    earlier = silver.where(F.col("timestamp").isNull() | (F.col("timestamp") < F.lit(start)))
    path = os.path.join(root, "gold")
    write_gold(features.build_gold(earlier, fit_on=silver), path)
    refresh_gold_from(spark, silver, path, from_date)
    stored = spark.read.parquet(path).where(F.col("event_date") >= F.lit(from_date))
    return stored.select("transaction_id", "user_id", "unix_timestamp", "user_tx_count_24h",
                         "user_avg_amount_7d", "user_tx_count_30d", "time_since_last_tx",
                         "velocity_score", "amount_deviation_ratio", "merchant_fraud_rate")


def upsert_silver(spark: SparkSession, silver_path: str, batch_bronze: DataFrame,
                  as_of: dt.datetime | None = None) -> dict:
    """Merge a bronze batch into the silver table at ``silver_path``.

    Each transaction keeps its latest record (same ordering as the full
    rebuild). Only partitions holding replaced rows and the partition of this
    run are rewritten (dynamic partition overwrite). The cleansed batch and the
    stored rows that it meets are needed several times, so each is stored once.
    """
    current = _read_layer(spark, silver_path, SILVER_COLUMNS)
    incoming = stored(cleanse.cleanse(batch_bronze, as_of), "incoming")
    key = "transaction_id"
    inc_keys = incoming.select(F.col(key).alias("_ik"))
    matched = stored(current.join(inc_keys, current[key].eqNullSafe(inc_keys["_ik"]), "left_semi"), "matched")
    candidates = matched.withColumn("_new", F.lit(False)).unionByName(
        incoming.withColumn("_new", F.lit(True)))
    rest = [c for c in BRONZE_COLUMNS if c not in (key, "ingestion_timestamp", "source_file")]
    # Same order as a full rebuild; on a complete tie the stored row stays.
    winners = keep_latest(candidates, key,
                          [F.col("ingestion_timestamp").desc_nulls_last(),
                           F.col("source_file").desc_nulls_last()],
                          rest + ["_new"])
    changed = cut_lineage(winners.where("_new").drop("_new"))
    replaced_dates = (matched.join(changed.select(F.col(key).alias("_ck")),
                                   matched[key].eqNullSafe(F.col("_ck")), "left_semi")
                      .select("processing_date"))
    touched = cut_lineage(replaced_dates.unionByName(changed.select("processing_date")).distinct())
    # There are few dates; dealt out by them, a date's rows would all go to one task.
    kept = (current.join(F.broadcast(touched), "processing_date", "left_semi")
            .join(changed.select(F.col(key).alias("_ck")),
                  current[key].eqNullSafe(F.col("_ck")), "left_anti"))
    rewrite = cut_lineage(kept.unionByName(changed))
    obs = Observation("upsert")
    inserted = changed.join(matched.select(F.col(key).alias("_mk")),
                            changed[key].eqNullSafe(F.col("_mk")), "left_anti").count()
    (rewrite.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("processing_date").parquet(silver_path))
    # Only dates with rows are overwritten; a date that lost all of them gets an empty table.
    emptied = touched.join(rewrite.select("processing_date").distinct(), "processing_date", "left_anti")
    for (date,) in emptied.where("processing_date is not null").collect():
        (rewrite.drop("processing_date").limit(0).write.mode("overwrite")
         .parquet(os.path.join(silver_path, f"processing_date={date}")))
    total_changed = changed.count()
    report = {"inserted": inserted, "updated": total_changed - inserted, "rows_rewritten": obs.get["rows"]}
    log.info("upsert into %s: %s", silver_path, report)
    return report


def upsert_silver_query(spark: SparkSession, folder: str,
                        cut: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Silver built from drops received before ``cut``, then the later drops
    merged in; returns the merged silver table."""
    path = os.path.join(run_dir(spark, "upsert_silver"), "silver")
    bronze = bronze_rows(spark, folder)
    before = bronze.where(F.col("ingestion_timestamp") < F.lit(cut))
    after = bronze.where(F.col("ingestion_timestamp") >= F.lit(cut))
    run_silver(spark, before, path)
    upsert_silver(spark, path, after)
    merged = _read_layer(spark, path, SILVER_COLUMNS)
    return merged.select("transaction_id", "timestamp", "amount", "merchant_id", "merchant_category",
                         "user_id", "is_fraud", "ingestion_timestamp", "source_file",
                         "is_amount_valid", "quality_flag", "has_valid_location",
                         "amount_category", "transaction_hour")


# ---------------------------------------------------------------------------
# Stage audit
# ---------------------------------------------------------------------------

def row_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, out, dropped and invalid amounts per stage from raw drops to silver."""
    raw = table(spark, folder, "txn_batches")
    bronze = bronze_io.bronze_from_batches(raw)
    exact = dedup_exact(bronze)
    silver = cleanse.cleanse(bronze)

    def counts(df: DataFrame, stage: str) -> DataFrame:
        invalid = F.col("amount").isNull() | ~(F.col("amount") > 0)
        return df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows_out"),
                      F.count_if(invalid).alias("invalid_amounts"))

    stages = (counts(raw, "raw").unionByName(counts(bronze, "bronze"))
              .unionByName(counts(exact, "exact_dedup")).unionByName(counts(silver, "silver")))
    order = F.create_map(*[x for i, s in enumerate(["raw", "bronze", "exact_dedup", "silver"])
                           for x in (F.lit(s), F.lit(i))])
    w = Window.orderBy(order[F.col("stage")])
    rows_in = F.coalesce(F.lag("rows_out").over(w), F.col("rows_out"))
    return stages.select("stage", rows_in.alias("rows_in"), "rows_out",
                         (rows_in - F.col("rows_out")).alias("rows_dropped"), "invalid_amounts")
