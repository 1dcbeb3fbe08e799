"""Row-level rules of the silver and gold layers on hand-made edge rows."""

import datetime as dt

from pyspark.sql import functions as F

from txrisk.operators import cleanse, features
from txrisk.operators.dedup import dedup_latest_transactions
from txrisk.schema import TXN_SCHEMA

UTC = dt.timezone.utc


def test_amount_flags_and_categories(spark):
    rows = [(-5.0,), (0.0,), (0.01,), (49.99,), (50.0,), (199.99,), (200.0,), (float("nan"),), (None,)]
    df = spark.createDataFrame(rows, "amount double")
    out = cleanse.add_amount_category(cleanse.flag_and_fill(
        df.withColumns({"merchant_id": F.lit(None).cast("string"), "merchant_category": F.lit(None).cast("string"),
                        "location_lat": F.lit(0.0), "location_lon": F.lit(0.0)})))
    got = [(r["is_amount_valid"], r["amount_category"], r["quality_flag"]) for r in out.collect()]
    assert got == [(0, "small", "INVALID_AMOUNT"), (0, "small", "INVALID_AMOUNT"), (1, "small", "OK"),
                   (1, "small", "OK"), (1, "medium", "OK"), (1, "medium", "OK"), (1, "large", "OK"),
                   (1, "large", "OK"), (0, "large", "INVALID_AMOUNT")]
    assert {(r["merchant_id"], r["merchant_category"]) for r in out.collect()} == {("UNKNOWN", "UNCATEGORIZED")}


def test_location_validity(spark):
    rows = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (90.000001, 0.0), (0.0, -181.0), (None, 0.0)]
    df = spark.createDataFrame(rows, "location_lat double, location_lon double").withColumns(
        {"amount": F.lit(1.0), "merchant_id": F.lit("m"), "merchant_category": F.lit("c")})
    assert [r["has_valid_location"] for r in cleanse.flag_and_fill(df).collect()] == [1, 1, 1, 0, 0, 0]


def test_calendar_fields_in_utc(spark):
    rows = [(dt.datetime(2024, 1, 6, 5, 59, 59, tzinfo=UTC),), (dt.datetime(2024, 1, 7, 6, 0, 0, tzinfo=UTC),),
            (dt.datetime(2024, 1, 8, 0, 0, 0, tzinfo=UTC),), (None,)]
    df = spark.createDataFrame(rows, "timestamp timestamp")
    out = features.add_night_flag(cleanse.add_calendar(df)).collect()
    got = [(r["transaction_hour"], r["transaction_day_of_week"], r["is_weekend"], r["is_night_tx"]) for r in out]
    assert got == [(5, 7, 1, 1), (6, 1, 1, 0), (0, 2, 0, 1), (None, None, 0, 0)]


def _txn(tid, ts, amount, user="u1", **kw):
    row = {c: None for c in TXN_SCHEMA.fieldNames()}
    row.update(transaction_id=tid, timestamp=ts, amount=amount, user_id=user, **kw)
    return row


def test_anomaly_needs_ratio_strictly_above_three(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    for last, expected in ((90.0, 0), (91.0, 1)):
        rows = [_txn(f"t{i}", t0 + dt.timedelta(minutes=i), a) for i, a in enumerate([10.0, 10.0, 10.0, last])]
        df = features.add_epoch_seconds(spark.createDataFrame(rows, TXN_SCHEMA))
        out = features.add_deviation(features.add_user_windows(df)).where("transaction_id = 't3'").first()
        assert out["is_amount_anomaly"] == expected
        if expected == 0:
            assert out["amount_deviation_ratio"] == 3.0


def test_dedup_keeps_latest_then_largest_file_then_smallest_values(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    later = t + dt.timedelta(days=1)
    schema = TXN_SCHEMA.add("source_file", "string").add("received_at", "timestamp")
    rows = [
        {**_txn("a", t, 1.0), "source_file": "f1", "received_at": t},
        {**_txn("a", t, 2.0), "source_file": "f2", "received_at": later},
        {**_txn("b", t, 5.0), "source_file": "f1", "received_at": t},
        {**_txn("b", t, 3.0), "source_file": "f1", "received_at": t},
        {**_txn("b", t, 9.0), "source_file": "f0", "received_at": t},
        {**_txn(None, t, 7.0), "source_file": "f1", "received_at": t},
        {**_txn(None, t, 8.0), "source_file": "f1", "received_at": t},
    ]
    df = spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)
    out = dedup_latest_transactions(df)
    got = sorted((r["transaction_id"] or "", r["amount"]) for r in out.collect())
    assert got == [("", 7.0), ("a", 2.0), ("b", 3.0)]
    again = sorted((r["transaction_id"] or "", r["amount"]) for r in dedup_latest_transactions(out).collect())
    assert again == got
