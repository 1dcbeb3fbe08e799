"""Classification metrics over scored rows (label 0/1, score), per model version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.rules import safe_ratio
from txrisk.operators import ranks

THRESHOLD = 0.5
SWEEP = tuple(round(0.1 * i, 1) for i in range(1, 10))
# Configured model thresholds that a version must meet.
GATE = {"precision": 0.80, "recall": 0.70, "f1": 0.75}


def labelled(scored: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows whose label is 0 or 1."""
    return scored.where(F.col(label).isin(0, 1))


def _f1(p: Column, r: Column) -> Column:
    return safe_ratio(2 * p * r, p + r)


def confusion_counts(scored: DataFrame, groups: Sequence[str], label="is_fraud", score="score",
                     threshold: float = THRESHOLD) -> DataFrame:
    """tp, fp, fn, tn per group with prediction = score > threshold; one pass."""
    pred = F.col(score) > threshold
    actual = F.col(label) == 1
    return labelled(scored, label).groupBy(*groups).agg(
        F.count_if(pred & actual).alias("tp"), F.count_if(pred & ~actual).alias("fp"),
        F.count_if(~pred & actual).alias("fn"), F.count_if(~pred & ~actual).alias("tn"))


def binary_metrics(scored: DataFrame, groups: Sequence[str] = ("model_version",), label="is_fraud",
                   score="score", threshold: float = THRESHOLD) -> DataFrame:
    """Precision, recall, F1 and accuracy of the positive class; empty denominators give 0."""
    c = confusion_counts(scored, list(groups), label, score, threshold)
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(*groups, "tp", "fp", "fn", "tn", p.alias("precision"), r.alias("recall"),
                    _f1(p, r).alias("f1"),
                    safe_ratio(F.col("tp") + F.col("tn"),
                               F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("accuracy"))


def roc_auc(scored: DataFrame, groups: Sequence[str] = ("model_version",), label="is_fraud",
            score="score") -> DataFrame:
    """Exact ROC AUC: the share of (positive, negative) pairs ranked correctly,
    ties counting half. Computed from per-score class counts and running
    negative totals, so no pair is ever formed."""
    groups = list(groups)
    rows = labelled(scored, label).where(F.col(score).isNotNull())
    per_score = rows.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    cum = ranks.running_totals(per_score, groups, score, ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.groupBy(*groups).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (below + F.col("neg") * 0.5)).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*groups, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      auc.alias("auc"))


def classification_report(scored: DataFrame, groups: Sequence[str] = ("model_version",),
                          label="is_fraud", score="score", threshold: float = THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    groups = list(groups)
    c = confusion_counts(scored, groups, label, score, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    acc = safe_ratio(tp + tn, total)

    def weighted(a, b):
        return safe_ratio(a * s0 + b * s1, total)

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), support.cast("long").alias("support"))

    return c.select(*groups, F.inline(F.array(
        row("Legit", p0, r0, f1_0, s0),
        row("Fraud", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    )))


def confusion_matrix(scored: DataFrame, groups: Sequence[str] = ("model_version",), label="is_fraud",
                     score="score", threshold: float = THRESHOLD) -> DataFrame:
    """All four (actual, predicted) cells per group, 0 when empty."""
    c = confusion_counts(scored, list(groups), label, score, threshold)

    def cell(a, p, col):
        return F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(col).alias("rows"))

    return c.select(*groups, F.inline(F.array(cell(0, 0, "tn"), cell(0, 1, "fp"),
                                              cell(1, 0, "fn"), cell(1, 1, "tp"))))


def model_gate(scored: DataFrame, thresholds: dict | None = None, groups=("model_version",),
               label="is_fraud", score="score") -> DataFrame:
    """Pass or fail per metric against the configured thresholds."""
    thresholds = thresholds or GATE
    m = binary_metrics(scored, groups, label, score)
    return m.select(*groups, F.inline(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).alias("value"), F.lit(float(v)).alias("threshold"),
                 (F.col(k) >= float(v)).alias("passed"))
        for k, v in thresholds.items()])))


def threshold_sweep(scored: DataFrame, thresholds=SWEEP, groups=("model_version",), label="is_fraud",
                    score="score") -> DataFrame:
    """Flagged rows, true positives, precision and recall at each threshold, in one pass."""
    rows = labelled(scored, label)
    fraud = F.col(label) == 1
    aggs = [F.count_if(fraud).alias("_pos")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(F.col(score) > t).alias(f"_f{i}"),
                 F.count_if((F.col(score) > t) & fraud).alias(f"_t{i}")]
    c = rows.groupBy(*groups).agg(*aggs)
    return c.select(*groups, F.inline(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_f{i}").alias("flagged"),
                 F.col(f"_t{i}").alias("tp"),
                 safe_ratio(F.col(f"_t{i}"), F.col(f"_f{i}")).alias("precision"),
                 safe_ratio(F.col(f"_t{i}"), F.col("_pos")).alias("recall"))
        for i, t in enumerate(thresholds)])))


def _by_score(scored: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """Frauds (``pos``) and legitimate rows (``neg``) of each distinct score, with running totals and group sizes."""
    rows = labelled(scored, label).where(F.col(score).isNotNull() & ~F.isnan(score))
    counts = rows.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    return ranks.running_totals(counts, groups, score, ["pos", "neg"])


def calibration(scored: DataFrame, groups: Sequence[str] = ("model_version",), label="is_fraud", score="score") -> DataFrame:
    """Mean score and observed fraud rate of each score decile. Equal scores always share a decile."""
    rows = F.col("pos") + F.col("neg")
    lower = F.col("cum_pos") + F.col("cum_neg") - rows
    decile = F.call_function("div", 10 * lower, F.col("all_pos") + F.col("all_neg")) + 1
    return _by_score(scored, groups, label, score).groupBy(*groups, decile.cast("int").alias("decile")).agg(
        F.sum(rows).alias("rows"), F.sum("pos").alias("frauds"), F.min(score).alias("min_score"),
        F.max(score).alias("max_score"), (F.sum(F.col(score) * rows) / F.sum(rows)).alias("mean_score"),
        (F.sum("pos") / F.sum(rows)).alias("fraud_rate"))


def compare_auc(scored: DataFrame, version: str = "model_version", label="is_fraud", score="score") -> DataFrame:
    """Difference in ROC AUC of each pair of versions with its 95% interval; ``better`` is set if zero lies outside.

    A row's placement is the share of rows of the other class that it is ranked rightly against. The variance of an AUC
    follows from those of the placements, so no pair of rows is formed."""
    right = {"pos": (F.col("cum_neg") - F.col("neg") / 2) / F.col("all_neg"),
             "neg": (F.col("all_pos") - F.col("cum_pos") + F.col("pos") / 2) / F.col("all_pos")}
    sums = [F.sum(F.when(F.col(f"all_{'neg' if c == 'pos' else 'pos'}") > 0, F.col(c) * x ** k)).alias(f"{c}_{k}")
            for c, x in right.items() for k in (1, 2)]
    found = _by_score(scored, [version], label, score).groupBy(version).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), *sums)

    def variance(c: str):  # of the mean placement; NULL with fewer than two rows
        spread = F.greatest(F.col(f"{c}_2") - F.col(f"{c}_1") ** 2 / F.col(c), F.lit(0.0))
        return F.when(F.col(c) > 1, spread / (F.col(c) - 1) / F.col(c))

    auc = F.when((F.col("pos") > 0) & (F.col("neg") > 0), F.col("pos_1") / F.col("pos"))
    each = found.select(version, auc.alias("auc"), (variance("pos") + variance("neg")).alias("variance"))
    a, b = (each.select(*(F.col(c).alias(f"{n}_{x}") for c, n in ((version, "version"), ("auc", "auc"), ("variance", "variance"))))
            for x in "ab")
    error = F.sqrt(F.col("variance_a") + F.col("variance_b"))
    return a.join(b, F.col("version_a") < F.col("version_b")).select(
        "version_a", "version_b", "auc_a", "auc_b", (F.col("auc_b") - F.col("auc_a")).alias("difference"),
        error.alias("std_error")).withColumns({
            "low": F.col("difference") - 1.96 * F.col("std_error"), "high": F.col("difference") + 1.96 * F.col("std_error")}).withColumn(
        "better", F.when(F.col("low") > 0, F.col("version_b")).when(F.col("high") < 0, F.col("version_a")))
