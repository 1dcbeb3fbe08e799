"""Jobs on small made-up drops, with results worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from txrisk.operators import cleanse, dedup, prep
from txrisk.plans import features, layers, reports
from txrisk.schema import TXN_COLUMNS, TXN_FIELDS
from txrisk.session import run_dir

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DROP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TXN_FIELDS]
                           + [T.StructField("received_at", T.TimestampType()), T.StructField("source_file", T.StringType())])


def _drops(spark, rows):
    """A folder holding made-up drops; each row names only the fields that matter."""
    folder = run_dir(spark, "operators_test")
    full = []
    for i, row in enumerate(rows):
        row = {"transaction_id": f"t{i:03d}", "user_id": "u", "amount": 10.0, "received_at": T0, "source_file": "a"} | row
        full.append(tuple(row.get(c) for c in DROP_SCHEMA.names))
    spark.createDataFrame(full, DROP_SCHEMA).write.parquet(os.path.join(folder, "txn_batches.parquet"))
    return folder


def _by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


def _at(**offset):
    return T0 + dt.timedelta(**offset)


def test_impossible_travel(spark):
    places = [("a", 0, 0.0, 0.0), ("b", 1, None, 5.0), ("c", 1, 0.0, 1.0), ("d", 1, 0.0, 10.0), ("e", 3, 0.0, 10.0),
              ("f", 4, 91.0, 0.0), ("g", 5, 0.0, 20.0)]
    out = _by_id(features.impossible_travel_query(spark, _drops(spark, [
        {"transaction_id": t, "timestamp": _at(hours=h), "location_lat": lat, "location_lon": lon}
        for t, h, lat, lon in places])))
    degree = 6371 * 3.141592653589793 / 180
    assert out["a"]["distance_km"] is None and out["b"]["distance_km"] is None and out["f"]["speed_kmh"] is None
    assert out["c"]["distance_km"] == pytest.approx(degree) and out["c"]["speed_kmh"] == pytest.approx(degree)
    assert out["d"]["elapsed_s"] == 0 and out["d"]["speed_kmh"] is None
    assert out["g"]["elapsed_s"] == 7200 and out["g"]["speed_kmh"] == pytest.approx(5 * degree)
    assert {t for t, r in out.items() if r["is_impossible"]} == {"d"}
    fast = _by_id(features.impossible_travel_query(spark, _drops(spark, [
        {"timestamp": T0, "location_lat": 0.0, "location_lon": 0.0},
        {"timestamp": _at(hours=1), "location_lat": 9.0, "location_lon": 0.0}])))
    assert fast["t001"]["is_impossible"] == 1


def test_unusual_hour_needs_history(spark):
    # Noon on 60 days; midnight after 10, 30 and 60 of them.
    rows = [{"transaction_id": f"noon{d:02d}", "timestamp": _at(days=d, hours=12)} for d in range(60)]
    rows += [{"transaction_id": f"night{d}", "timestamp": _at(days=d)} for d in (10, 30, 60)]
    out = _by_id(features.unusual_hour_query(spark, _drops(spark, rows)))
    assert {t for t, r in out.items() if r["is_unusual_hour"]} == set()
    assert (out["night10"]["prior_rows"], out["night30"]["prior_rows"], out["night60"]["prior_same_hour"]) == (10, 31, 2)
    out = _by_id(features.unusual_hour_query(spark, _drops(spark, [r for r in rows if r["transaction_id"] != "night10"])))
    assert {t for t, r in out.items() if r["is_unusual_hour"]} == {"night30", "night60"}


def test_card_velocity_without_card(spark):
    out = _by_id(features.card_velocity_query(spark, _drops(spark, [
        {"timestamp": _at(seconds=s), "card_number_hash": c, "user_id": u}
        for s, c, u in [(0, "x", "u"), (0, None, "u"), (30, None, "u"), (59, "x", "v"), (400, "x", "u")]])))
    got = [(r["card_prev_timestamp"], r["card_time_since_last"], r["card_velocity_score"]) for _, r in sorted(out.items())]
    start = int(T0.timestamp())
    assert got == [(None, 999999, 0.0), (None, 999999, 0.0), (None, 999999, 0.0), (start, 59, 10.0), (start + 59, 341, 2.0)]


def test_earliest_transactions_order(spark):
    times = {"c": _at(), "a": _at(seconds=1), "b": _at(), "n": None, "z": _at(days=1)}
    rows = reports.earliest_transactions_query(
        spark, _drops(spark, [{"transaction_id": t, "timestamp": v} for t, v in times.items()]), 3).collect()
    assert [(r["rank"], r["transaction_id"]) for r in sorted(rows)] == [(1, "b"), (2, "c"), (3, "a")]


def test_row_audit_counts_each_stage(spark):
    empty = {c: None for c in TXN_COLUMNS}
    nan = {"transaction_id": "n", "amount": float("nan")}
    rows = [{"transaction_id": "x"}, {"transaction_id": "x"}, {"transaction_id": "x", "amount": -1.0, "source_file": "b"},
            {"transaction_id": None, "amount": None}, {"transaction_id": None, "amount": 0.0}, nan, empty]
    out = {r["stage"]: tuple(r)[1:] for r in layers.row_audit_query(spark, _drops(spark, rows)).collect()}
    assert out["raw"] == (7, 7, 0, 4)
    assert out["bronze"] == (7, 6, 1, 3)
    assert out["exact_dedup"] == (6, 5, 1, 3)
    assert out["silver"] == (5, 3, 2, 2)


def test_exact_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (None, None), (None, None)], "a int, b string")
    assert sorted(map(tuple, dedup.dedup_exact(df).collect()), key=str) == [(1, "a"), (1, None), (None, None)]


def test_silver_metadata_and_row_ids(spark):
    as_of = dt.datetime(2024, 5, 6, 7, 8, 9)
    bronze = layers.bronze_rows(spark, _drops(spark, [{} for _ in range(500)]))
    rows = cleanse.cleanse(bronze, as_of).collect()
    assert len({r["silver_row_id"] for r in rows}) == len(rows) == 500
    assert {(r["cleansed_timestamp"].replace(tzinfo=None), r["processing_date"]) for r in rows} == {(as_of, as_of.date())}


def test_model_inputs_leave_out_identifiers_and_unlabelled_rows(spark):
    gold = spark.createDataFrame([("a", "u", 1.0, "m", 1), ("b", "u", 2.0, "m", None), ("c", "u", 3.0, "m", 0)],
                                 "transaction_id string, user_id string, amount double, merchant_id string, is_fraud int")
    out = prep.select_features(gold)
    assert out.columns == ["transaction_id", "amount", "merchant_id", "is_fraud"]
    assert sorted(r["transaction_id"] for r in out.collect()) == ["a", "c"]
