"""Reports over small tables that the tests write, with counts worked out by hand."""

import datetime as dt
import json
import os

from pyspark.sql.types import StructType

from txrisk.plans import layers, scores
from txrisk.schema import TXN_COLUMNS, TXN_SCHEMA
from txrisk.session import run_dir
from txrisk.sources import csv_feed

NOON = dt.datetime(2024, 1, 3, 12, tzinfo=dt.timezone.utc)


def _write_drops(spark, folder, records):
    rows = [(*map(record.get, TXN_COLUMNS), "drop", received) for record, received in records]
    schema = StructType(list(TXN_SCHEMA.fields)).add("source_file", "string").add("received_at", "timestamp")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "txn_batches.parquet"))


def test_quality_summary_counts_latest_records(spark):
    folder = run_dir(spark, "reports_test")
    # Made-up drops: b's correction makes its amount valid, c and d stay invalid, the copy of a counts once.
    sent = [("a", 5.0, 0), ("a", 5.0, 0), ("b", -1.0, 0), ("b", 1.0, 1), ("c", 0.0, 0), ("d", None, 0)]
    _write_drops(spark, folder, [({"transaction_id": t, "amount": amount, "timestamp": NOON}, NOON + dt.timedelta(hours=hours))
                                 for t, amount, hours in sent])
    got = {r["quality_flag"]: r["row_count"] for r in layers.quality_summary_query(spark, folder).collect()}
    assert got == {"OK": 2, "INVALID_AMOUNT": 2}


def test_schema_report_counts_fields(spark):
    header = ",".join(TXN_COLUMNS)
    # Made-up exports; the second file swaps two names in its header.
    lines = {"one.csv": ["﻿" + header + "\r", "T1,2024-01-03 10:00:00,abc,M,food,U,c,1,2,d,i,1\r", ",,7,M,food, ,c,x,2,d,i,0"],
             "two.csv": [header.replace("device_id,ip_address", "ip_address,device_id"), "T2,soon,8,M,food,U,c,,2,d,i,"]}
    table = spark.createDataFrame([(name, i, line) for name, own in lines.items() for i, line in enumerate(own, 1)],
                                  "file_name string, line_no int, line string")
    got = {r["column_name"]: tuple(r)[2:] for r in csv_feed.validate_schema(table).orderBy("position").collect()}
    assert list(got) == TXN_COLUMNS
    assert got["transaction_id"] == (True, 2, 0, 1, True, 1)
    assert got["timestamp"] == (True, 2, 1, 2, True, 2)
    assert got["amount"] == (True, 3, 1, 1, True, 1)
    assert got["user_id"][:3] == (True, 2, 0)
    assert got["location_lat"] == (True, 2, 1, 2, False, 0)
    assert got["is_fraud"] == (True, 2, 0, 1, False, 0)
    assert [c for c in TXN_COLUMNS if not got[c][0]] == ["device_id", "ip_address"]


def test_savings_use_latest_labels_and_usable_amounts(spark):
    folder = run_dir(spark, "reports_test")
    # Made-up payments: b turns out to be fraud later, e has no label, f no usable amount.
    sent = [("a", 10.0, 1, 0), ("b", 20.0, 0, 0), ("b", 25.0, 1, 1), ("c", 40.0, 0, 0), ("d", 80.0, 0, 0), ("e", 7.0, None, 0),
            ("f", float("nan"), 1, 0), ("g", -3.0, 1, 0)]
    _write_drops(spark, folder, [({"transaction_id": t, "amount": x, "is_fraud": label, "timestamp": NOON},
                                  NOON + dt.timedelta(hours=h)) for t, x, label, h in sent])
    given = [("a", 0.9), ("b", 0.5), ("c", 0.51), ("d", float("nan")), ("e", 0.9), ("f", 0.9), ("g", 0.1), ("lost", 0.9)]
    spark.createDataFrame([("v1", t, 0, s, NOON) for t, s in given] + [("v2", "e", 0, 0.9, NOON)],
                          "model_version string, transaction_id string, is_fraud int, score double, scored_at timestamp"
                          ).write.parquet(os.path.join(folder, "scored_txn.parquet"))
    got = [tuple(r) for r in scores.fraud_savings_query(spark, folder).collect()]
    assert got == [("v1", 6, 2, 2, 1, 10.0, 25.0, 40.0)]


def test_label_delay_counts_from_the_first_fraud_label(spark):
    folder = run_dir(spark, "reports_test")
    # Made-up records of payments at noon on Wednesday: (transaction, label, hours until received).
    sent = [("a", 1, 2), ("b", 0, 2), ("b", 1, 48), ("b", 1, 90), ("c", 1, -5), ("d", 1, 2), ("d", 0, 30), (None, 1, 2), ("e", 1, 47)]
    _write_drops(spark, folder, [({"transaction_id": t, "is_fraud": label, "timestamp": NOON, "amount": 1.0},
                                  NOON + dt.timedelta(hours=h)) for t, label, h in sent])
    monday = dt.date(2024, 1, 1)
    got = sorted(tuple(r) for r in scores.fraud_label_delay_query(spark, folder).collect())
    assert got == [(monday, 0, 2, 2, 0.5), (monday, 1, 1, 3, 0.75), (monday, 2, 1, 4, 1.0)]
