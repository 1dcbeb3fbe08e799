"""Calibration and comparison of model versions against plain loops over all rows."""

import random
import statistics

import pytest

from txrisk.operators import metrics

SCHEMA = "model_version string, is_fraud int, score double"


def _scores():
    rnd = random.Random(3)
    rows = [(v, y, round(min(max(rnd.gauss(0.3 + gap * y, 0.2), 0.0), 1.0), 2))
            for v, gap in (("a", 0.1), ("b", 0.5)) for y in (0, 0, 0, 1) * 30]
    return rows + [("a", None, 0.9), ("b", 1, float("nan")), ("c", 0, 0.5), ("c", 0, 0.7)]


def _placements(rows, version):
    own = {y: [s for v, k, s in rows if v == version and k == y and s == s] for y in (0, 1)}
    return [[sum((x > o) + (x == o) / 2 if y else (x < o) + (x == o) / 2 for o in own[1 - y]) / len(own[1 - y])
             for x in own[y]] for y in (1, 0)]


def test_auc_difference_matches_placements(spark):
    rows = _scores()
    got = {(r["version_a"], r["version_b"]): r for r in metrics.compare_auc(spark.createDataFrame(rows, SCHEMA)).collect()}
    a, b = _placements(rows, "a"), _placements(rows, "b")
    error = sum(statistics.variance(x) / len(x) for x in (*a, *b)) ** 0.5
    difference = statistics.mean(b[0]) - statistics.mean(a[0])
    r = got["a", "b"]
    assert (r["difference"], r["std_error"], r["low"]) == pytest.approx((difference, error, difference - 1.96 * error))
    assert r["better"] == "b" and set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert tuple(got["a", "c"])[3:] == (None,) * 6  # c has no fraud


def test_calibration_counts_rows_below(spark):
    rows, want = _scores(), {}
    for version in "abc":
        own = [(s, y) for v, y, s in rows if v == version and y is not None and s == s]
        for s, y in own:
            want.setdefault((version, 1 + 10 * sum(o < s for o, _ in own) // len(own)), []).append((s, y))
    got = {(r["model_version"], r["decile"]): tuple(r)[2:] for r in metrics.calibration(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(want)
    for key, own in want.items():
        s, y = zip(*own)
        assert got[key] == pytest.approx((len(own), sum(y), min(s), max(s), sum(s) / len(s), sum(y) / len(y)))
