"""Spark queries against their reference SQL, run by DuckDB over the same
sf0.01 tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from txrisk.plans import features, reports, scores
from txrisk.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    "dedup_latest_transactions": features.dedup_latest_query,
    "class_distribution": reports.class_distribution_query,
    "merchant_fraud_rates": reports.merchant_fraud_rates_query,
    "category_fraud_rates": reports.category_fraud_rates_query,
    "daily_fraud_kpis": reports.daily_fraud_kpis_query,
    "time_since_last_transaction": features.time_since_last_query,
    "user_rolling_windows": features.rolling_windows_query,
    "first_merchant_visit": features.first_merchant_visit_query,
    "binary_metrics": scores.binary_metrics_query,
    "confusion_matrix": scores.confusion_matrix_query,
    "roc_auc": scores.roc_auc_query,
    "threshold_sweep": scores.threshold_sweep_query,
    "shared_devices_daily": reports.shared_devices_daily_query,
    "fraud_bursts": features.fraud_bursts_query,
    "merchant_risk_drift": reports.merchant_risk_drift_query,
    "shared_ips_daily": reports.shared_ips_daily_query,
}
TABLES = ["txn_batches", "scored_txn", "merchant_registry", "country_currency", "txn_csv_lines", "txn_json_feed"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    df = QUERIES[name](spark, sf001)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cur = duck.execute(REFERENCE_SQL[name])
    assert [d[0] for d in cur.description] == df.columns
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert len(got) == len(want)
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
