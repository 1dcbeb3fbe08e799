"""Layer jobs: incremental refresh and merge agree with full rebuilds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from txrisk.operators import cleanse, features
from txrisk.plans import layers
from txrisk.schema import SILVER_COLUMNS
from txrisk.session import run_dir

COLS = ["transaction_id", "user_id", "unix_timestamp", "user_tx_count_24h", "user_avg_amount_7d",
        "user_std_amount_7d", "user_tx_count_30d", "prev_tx_timestamp", "time_since_last_tx", "velocity_score",
        "amount_deviation_ratio", "merchant_fraud_rate", "category_fraud_rate"]


def _rows(df):
    return sorted(df.select(*COLS).collect(), key=lambda r: r[0] or "")


def _assert_same(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for c in COLS:
            x, y = ra[c], rb[c]
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9, nan_ok=True), (ra[0], c)
            else:
                assert x == y, (ra[0], c)


def test_incremental_refresh_equals_full_build(spark, odd):
    silver = cleanse.cleanse(layers.bronze_rows(spark, odd), dt.datetime(2024, 4, 1))
    path = os.path.join(run_dir(spark, "refresh_test"), "silver")
    silver.write.parquet(path)
    silver = spark.read.parquet(path).select(*SILVER_COLUMNS)
    full = features.build_gold(silver).where("timestamp is not null").cache()
    frm = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
    old, new = full.where(F.col("timestamp") < F.lit(frm)), full.where(F.col("timestamp") >= F.lit(frm))
    gold_path = os.path.join(run_dir(spark, "refresh_test"), "gold")
    layers.write_gold(old, gold_path)
    assert new.count() > 0 and old.count() > 0
    for _ in range(2):
        layers.refresh_gold_from(spark, silver, gold_path, frm.date())
        stored = spark.read.parquet(gold_path)
        _assert_same(_rows(stored.where(F.col("timestamp") >= F.lit(frm))), _rows(new))
        _assert_same(_rows(stored.where(F.col("timestamp") < F.lit(frm))), _rows(old))


def test_upsert_equals_full_rebuild(spark, odd):
    merged = layers.upsert_silver_query(spark, odd)
    full = cleanse.cleanse(layers.bronze_rows(spark, odd))
    cols = ["transaction_id", "amount", "is_fraud", "ingestion_timestamp", "source_file", "quality_flag"]
    assert sorted(map(_plain, merged.select(*cols).collect()), key=str) == sorted(
        map(_plain, full.select(*cols).collect()), key=str)


def test_upsert_empties_a_replaced_partition(spark, odd):
    bronze = layers.bronze_rows(spark, odd).where(F.col("transaction_id").isNotNull()).limit(50)
    bronze = spark.createDataFrame(bronze.dropDuplicates(["transaction_id"]).collect(), bronze.schema)
    later = bronze.withColumns({"amount": F.lit(1.0), "ingestion_timestamp": F.col("ingestion_timestamp") + F.expr("INTERVAL 90 DAYS")})
    path = os.path.join(run_dir(spark, "upsert_test"), "silver")
    cleanse.cleanse(bronze, dt.datetime(2024, 4, 1)).write.partitionBy("processing_date").parquet(path)
    for _ in range(2):
        layers.upsert_silver(spark, path, later, dt.datetime(2024, 7, 1))
        stored = spark.read.parquet(path).select("transaction_id", "amount").collect()
        assert sorted(map(tuple, stored)) == sorted((r.transaction_id, 1.0) for r in bronze.collect())


def test_upsert_reads_its_batch_once(spark, odd):
    bronze = layers.bronze_rows(spark, odd).where("transaction_id is not null").limit(50).localCheckpoint()
    path = os.path.join(run_dir(spark, "upsert_test"), "silver")
    cleanse.cleanse(bronze, dt.datetime(2024, 4, 1)).write.partitionBy("processing_date").parquet(path)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    layers.upsert_silver(spark, path, bronze.mapInArrow(counted, bronze.schema), dt.datetime(2024, 7, 1))
    assert read.value == 50


def _plain(row):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in row)
