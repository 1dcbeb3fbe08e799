"""Metric operators on hand-made scores and against brute force."""

import random

import pytest

from txrisk.operators import metrics

SCHEMA = "model_version string, transaction_id string, is_fraud int, score double"


@pytest.fixture(scope="module")
def small(spark):
    fraud = [0.9, 0.6, 0.4]
    legit = [0.7, 0.6, 0.5, 0.2, 0.1]
    rows = [("v", f"f{i}", 1, s) for i, s in enumerate(fraud)] + [("v", f"l{i}", 0, s) for i, s in enumerate(legit)]
    rows.append(("v", "x", None, 0.99))  # unlabelled rows are ignored
    return spark.createDataFrame(rows, SCHEMA)


def test_binary_metrics_by_hand(small):
    r = metrics.binary_metrics(small).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 2, 1, 3)
    assert r["precision"] == pytest.approx(1 / 2)
    assert r["recall"] == pytest.approx(2 / 3)
    assert r["f1"] == pytest.approx(4 / 7)
    assert r["accuracy"] == pytest.approx(5 / 8)


def test_auc_by_hand(small):
    r = metrics.roc_auc(small).first()
    assert (r["positives"], r["negatives"]) == (3, 5)
    assert r["auc"] == pytest.approx(0.7)


def test_auc_matches_pair_count(spark):
    rnd = random.Random(3)
    rows = [("v", f"t{i}", rnd.random() < 0.2, round(rnd.random(), 1)) for i in range(400)]
    rows = [(v, t, int(y), s) for v, t, y, s in rows]
    got = metrics.roc_auc(spark.createDataFrame(rows, SCHEMA)).first()["auc"]
    pos = [s for *_, y, s in rows if y == 1]
    neg = [s for *_, y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_report_and_matrix(small):
    rep = {r["label"]: r for r in metrics.classification_report(small).collect()}
    assert rep["Fraud"]["support"] == 3 and rep["Legit"]["support"] == 5
    assert rep["accuracy"]["f1"] == pytest.approx(5 / 8)
    assert rep["macro avg"]["precision"] == pytest.approx((0.5 + 0.75) / 2)
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in metrics.confusion_matrix(small).collect()}
    assert cells == {(0, 0): 3, (0, 1): 2, (1, 0): 1, (1, 1): 2}


def test_threshold_sweep_is_monotone(small):
    rows = sorted(metrics.threshold_sweep(small).collect(), key=lambda r: r["threshold"])
    flagged = [r["flagged"] for r in rows]
    assert flagged == sorted(flagged, reverse=True)
    assert rows[4]["threshold"] == 0.5 and rows[4]["tp"] == 2 and rows[4]["flagged"] == 4


def test_gate(small):
    gate = {r["metric"]: r["passed"] for r in metrics.model_gate(small).collect()}
    assert gate == {"precision": False, "recall": False, "f1": False}
