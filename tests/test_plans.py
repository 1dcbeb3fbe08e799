"""Physical-plan properties of the batch queries."""

import pytest

from txrisk.plans import features, layers, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [features.amount_anomalies_query, features.rolling_windows_query,
                                   layers.build_gold_query, reports.daily_fraud_kpis_query])
def test_no_python_evaluation_on_batch_paths(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dedup_plans_partial_top1_before_shuffle(spark, sf001):
    df = features.dedup_latest_query(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = reports.approx_distinct_cards_query(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<merchant_id:string,card_number_hash:string>" in plan
    assert "IsNotNull(merchant_id)" in plan
