"""Splits, exact ranks, nearest neighbours and SMOTE."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators import prep, ranks


def test_interpolated_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    vals = [float(rnd.randint(0, 50)) for _ in range(777)] + [float("nan"), None]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    got = {r["q"]: r["value"] for r in ranks.interpolated_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    real = np.array([v for v in vals if v is not None and v == v])
    for q in (0.25, 0.5, 0.75):
        assert got[q] == pytest.approx(float(np.quantile(real, q)))


def test_dense_features_fill_runs_of_zeros(spark):
    rows = [({0: 2.0, 3: 1.0, 6: 0.5},), ({7: 1.0, 2: 4.0},), ({},), ({1: 5.0},)]
    df = spark.createDataFrame(rows, "f map<int,double>")
    assert [r[0] for r in df.select(prep.dense_features(F.col("f"), 8, 2)).collect()] == [
        [m.get(i, 0.0) for i in range(8)] for m, in rows]


def _points(n=200, seed=2):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        num = [float(x) for x in rng.integers(0, 4, 3)] + [float(rng.normal() * 50)]
        block = [0.0] * 4
        p = int(rng.integers(-1, 4))
        if p >= 0:
            block[p] = 1.0
        rows.append((f"t{i:03d}", num + block, 1))
    return rows


SPARSE = "transaction_id string, features map<int,double>, is_fraud int"


def sparse(rows):
    return [(k, {i: v for i, v in enumerate(x) if v}, y) for k, x, y in rows]
