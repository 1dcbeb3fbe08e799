"""Trailing windows, gaps and running counts: hand-computed edges and
agreement of the hour-bucketed plans with plain key-partitioned windows."""

import random

import pytest
from pyspark.sql import functions as F

from txrisk.operators import features, rolling

BASE = 1704067200  # 2024-01-01 00:00:00 UTC
# One user's events: (id, offset seconds); e09 and e10 share a second.
EDGE_OFFSETS = [("e01", 0), ("e02", 59), ("e03", 119), ("e04", 418), ("e05", 718), ("e06", 4317),
                ("e07", 7917), ("e08", 86400), ("e09", 86401), ("e10", 86401), ("e11", 604800),
                ("e12", 604801), ("e13", 2592000), ("e14", 2592001)]
# Expected (count 1 h, 24 h, 7 d, 30 d, gap, velocity) per event.
EDGE_EXPECTED = {
    "e01": (1, 1, 1, 1, 999999, 0.0), "e02": (2, 2, 2, 2, 59, 10.0), "e03": (3, 3, 3, 3, 60, 5.0),
    "e04": (4, 4, 4, 4, 299, 5.0), "e05": (5, 5, 5, 5, 300, 2.0), "e06": (2, 6, 6, 6, 3599, 2.0),
    "e07": (2, 7, 7, 7, 3600, 0.0), "e08": (1, 8, 8, 8, 78483, 0.0), "e09": (3, 9, 10, 10, 1, 10.0),
    "e10": (3, 9, 10, 10, 0, 10.0), "e11": (1, 1, 11, 11, 518399, 0.0), "e12": (2, 2, 11, 12, 1, 10.0),
    "e13": (1, 1, 1, 13, 1987199, 0.0), "e14": (2, 2, 2, 13, 1, 10.0),
}
WINDOWS = [3600, 86400, 604800, 2592000]


@pytest.fixture(scope="module")
def edges(spark):
    rows = [(tid, "u1", BASE + off, 10.0) for tid, off in EDGE_OFFSETS]
    return spark.createDataFrame(rows, "transaction_id string, user_id string, unix_timestamp long, amount double")


@pytest.mark.parametrize("method", ["bucketed", "native"])
def test_window_edges(spark, edges, method):
    stats = rolling.trailing_stats(edges, "user_id", "unix_timestamp", "amount", "transaction_id", WINDOWS, method)
    gaps = features.add_time_since_last(edges, "user_id", "", method)
    got = {r["transaction_id"]: tuple(r[f"w{w}"]["rows"] for w in WINDOWS) for r in stats.collect()}
    gap = {r["transaction_id"]: (r["time_since_last_tx"], r["velocity_score"]) for r in gaps.collect()}
    for tid, exp in EDGE_EXPECTED.items():
        assert got[tid] == exp[:4], tid
        assert gap[tid] == exp[4:], tid


def _random_rows(n, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A hot user with a large share of rows, a NULL user, and ordinary users.
        user = "hot" if rnd.random() < 0.3 else (None if rnd.random() < 0.05 else f"u{rnd.randint(1, 20)}")
        ts = None if rnd.random() < 0.03 else BASE + rnd.randint(0, 40 * 86400)
        if rnd.random() < 0.1 and rows and rows[-1][2] is not None:
            ts = rows[-1][2]
        amount = rnd.choice([None, float("nan"), 0.0, -5.0, 10.0, 10.0]) if rnd.random() < 0.1 else round(
            rnd.expovariate(1 / 50), 2)
        merchant = None if rnd.random() < 0.05 else f"m{rnd.randint(1, 15)}"
        rows.append((f"t{i:05d}", user, ts, amount, merchant))
    return rows


@pytest.fixture(scope="module")
def random_rows(spark):
    schema = "transaction_id string, user_id string, unix_timestamp long, amount double, merchant_id string"
    return spark.createDataFrame(_random_rows(1500), schema)


def _stats_frame(stats):
    cols = ["transaction_id"]
    for w in WINDOWS:
        fin = rolling.finish_stats(F.col(f"w{w}"))
        cols += [fin[k].alias(f"{k}_{w}") for k in ("count", "mean", "std", "max")]
    return stats.select(*cols)


def test_trailing_stats_match_plain_windows(spark, random_rows):
    a = _stats_frame(rolling.trailing_stats(random_rows, "user_id", "unix_timestamp", "amount",
                                            "transaction_id", WINDOWS, "bucketed")).collect()
    b = _stats_frame(rolling.trailing_stats(random_rows, "user_id", "unix_timestamp", "amount",
                                            "transaction_id", WINDOWS, "native")).collect()
    a = sorted(a, key=lambda r: r["transaction_id"])
    b = sorted(b, key=lambda r: r["transaction_id"])
    assert len(a) == len(b) == 1500
    for ra, rb in zip(a, b):
        for c in ra.asDict():
            x, y = ra[c], rb[c]
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9, nan_ok=True), (ra["transaction_id"], c)
            else:
                assert x == y, (ra["transaction_id"], c)


def test_only_large_keys_are_dealt_out(spark, random_rows):
    args = (random_rows, "user_id", "unix_timestamp", "amount", "transaction_id", WINDOWS)
    mixed = rolling.trailing_stats(*args, "by_size", prev_col="prev", plain_rows=200)
    plain = rolling.trailing_stats(*args, "native", prev_col="prev")
    counts = [sorted(df.select("transaction_id", "prev", *[f"w{w}.rows" for w in WINDOWS]).collect(), key=str)
              for df in (mixed, plain)]
    assert counts[0] == counts[1] and len(counts[0]) == 1500
    small = rolling.trailing_stats(*args, "by_size", plain_rows=10**6)
    assert small.where("w3600.rows > 0").count() == 1500


def test_neighbours_and_counts_match_plain_windows(spark, random_rows):
    a = rolling.neighbour_seconds(random_rows, ["user_id"], "unix_timestamp", "transaction_id", "p", "n", "bucketed")
    b = rolling.neighbour_seconds(random_rows, ["user_id"], "unix_timestamp", "transaction_id", "p", "n", "native")
    assert sorted(a.select("transaction_id", "p", "n").collect()) == sorted(
        b.select("transaction_id", "p", "n").collect())
    c = rolling.count_before(random_rows, ["user_id", "merchant_id"], "unix_timestamp", "transaction_id", "k")
    d = rolling.count_before(random_rows, ["user_id", "merchant_id"], "unix_timestamp", "transaction_id", "k",
                             "native")
    assert sorted(c.select("transaction_id", "k").collect()) == sorted(d.select("transaction_id", "k").collect())


def test_distinct_in_window_matches_plain_windows(spark, random_rows):
    args = ("user_id", "merchant_id", "unix_timestamp", "transaction_id", 604800, "d")
    a = rolling.distinct_in_window(random_rows, *args, method="bucketed")
    b = rolling.distinct_in_window(random_rows, *args, method="native")
    assert _distinct_counts(a) == _distinct_counts(b)


def _distinct_counts(df):
    return sorted((r[0], r[1] or 0) for r in df.select("transaction_id", "d").collect())


def test_equal_amounts_have_zero_deviation(spark):
    rows = [(f"t{i}", "u", BASE + i * 5000, 19.99) for i in range(40)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, unix_timestamp long, amount double")
    stats = rolling.trailing_stats(df, "user_id", "unix_timestamp", "amount", "transaction_id", [604800])
    fin = rolling.finish_stats(F.col("w604800"))
    assert {r[0] for r in stats.select(fin["std"]).collect()} == {0.0}


def test_gold_features_bucketed_match_plain_windows(spark, odd):
    from txrisk.operators import cleanse
    from txrisk.plans.layers import bronze_rows
    silver = cleanse.cleanse(bronze_rows(spark, odd)).drop("silver_row_id", "cleansed_timestamp")
    cols = ["transaction_id", "user_tx_count_24h", "user_avg_amount_24h", "user_tx_count_7d", "user_avg_amount_7d",
            "user_std_amount_7d", "user_max_amount_7d", "user_tx_count_30d", "prev_tx_timestamp",
            "time_since_last_tx", "velocity_score", "amount_deviation_ratio", "is_amount_anomaly",
            "merchant_fraud_rate", "category_fraud_rate"]
    a = sorted(features.build_gold(silver, "bucketed").select(*cols).collect(), key=lambda r: r[0] or "")
    b = sorted(features.build_gold(silver, "native").select(*cols).collect(), key=lambda r: r[0] or "")
    assert len(a) == len(b) > 10000
    for ra, rb in zip(a, b):
        for c in cols:
            x, y = ra[c], rb[c]
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9, nan_ok=True), (ra[0], c)
            else:
                assert x == y, (ra[0], c)


def test_larger_tables_get_more_tasks_for_their_windows(spark, monkeypatch):
    monkeypatch.setattr(rolling, "TASK_ROWS", 10)
    cores = spark.sparkContext.defaultParallelism
    rows = [(f"t{i}", f"u{i % 50}" if i % 3 else "hot", BASE + i * 7200, float(i % 7)) for i in range(20 * cores + 60)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, unix_timestamp long, amount double")
    args = ("user_id", "unix_timestamp", "amount", "transaction_id", [86400, 604800])
    found = rolling.trailing_stats(df, *args, plain_rows=30)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    flat = lambda out: {r[0]: tuple((w["rows"], w["n"], round(w["mean"], 9), w["mx"]) for w in r[1:]) for r in out.collect()}
    assert flat(found) == flat(rolling.trailing_stats(df, *args, method="native"))
