"""Exact order statistics without sending a whole group to one task.

Rows are dealt out by ranges of their order, as many as the data needs. A running total is the one
within a range plus the total of the earlier ranges, taken from a table with one row for each group and range.
That table is small, so it is broadcast and rows are not shuffled by group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import cut_lineage


def running_totals(df: DataFrame, groups: Sequence[str], order: str, sums: Sequence[str],
                   tie: str | None = None) -> DataFrame:
    """Add, for each column ``c`` in ``sums``, ``cum_<c>`` (its total over rows of the group up to this one in the
    order of ``order``) and ``all_<c>`` (its total over the group). Rows should differ in (groups, order, tie)."""
    groups, ordering = list(groups), [order] + ([tie] if tie else [])
    ranged = df.repartitionByRange(*groups, *ordering).withColumn("_range", F.spark_partition_id())
    ranged = cut_lineage(ranged)  # the same ranges must serve both the totals and the rows
    group, ranges = Window.partitionBy(*groups), Window.partitionBy(*groups).orderBy("_range")
    per_range = ranged.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_in_{c}") for c in sums])
    offsets = per_range.select(*groups, "_range", *[column for c in sums for column in (
        (F.sum(f"_in_{c}").over(ranges) - F.col(f"_in_{c}")).alias(f"_before_{c}"),
        F.sum(f"_in_{c}").over(group).alias(f"all_{c}"))])
    inside = Window.partitionBy(*groups, "_range").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    met = ranged.join(F.broadcast(offsets), groups + ["_range"])
    return met.withColumns({f"cum_{c}": F.sum(c).over(inside) + F.col(f"_before_{c}") for c in sums}).drop(
        "_range", *[f"_before_{c}" for c in sums])


def cumulative_counts(df: DataFrame, groups: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Distinct (groups, value) rows with ``c`` (rows with that value) and
    ``cum`` (rows with a value <= it) within the group, plus ``n`` (group size).
    NULL and NaN values are ignored."""
    real = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    w = F.col(weight) if weight else F.lit(1)
    counts = real.groupBy(*groups, value).agg(F.sum(w).cast("long").alias("c"))
    return running_totals(counts, groups, value, ["c"]).withColumnsRenamed({"all_c": "n", "cum_c": "cum"})


def value_at_rank(cum: DataFrame, groups: Sequence[str], value: str, rank: Column, label: Column) -> DataFrame:
    """Pick, per group and label, the value whose 0-based ``rank`` falls in it.
    ``rank`` and ``label`` may reference the group size ``n``; ``label`` may be an array."""
    groups = list(groups)
    targets = cum.select(*groups, "n").distinct().select(
        *groups, "n", F.explode(label).alias("_lab"))
    targets = targets.withColumn("_i", rank)
    targets = F.broadcast(targets.drop("n"))
    hit = cum.join(targets, groups, "inner") if groups else cum.crossJoin(targets)
    return hit.where((F.col("cum") - F.col("c") <= F.col("_i")) & (F.col("_i") < F.col("cum"))).select(
        *groups, "_lab", F.col(value).alias("_v"))


def interpolated_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                           probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics at
    position ``q * (n - 1)`` (0-based). Returns groups, q, value."""
    groups = list(groups)
    cum = cumulative_counts(df, groups, value)
    labels = F.array(*[F.lit(float(q)) for q in probs])
    pos = F.col("_lab") * (F.col("n") - 1)
    lo = value_at_rank(cum, groups, value, F.floor(pos).cast("long"), labels).withColumnRenamed("_v", "_lo")
    hi = value_at_rank(cum, groups, value, F.ceil(pos).cast("long"), labels).withColumnRenamed("_v", "_hi")
    sizes = cum.select(*groups, "n").distinct()
    out = lo.join(hi, groups + ["_lab"]).join(sizes, groups)
    frac = F.col("_lab") * (F.col("n") - 1) - F.floor(F.col("_lab") * (F.col("n") - 1))
    return out.select(*groups, F.col("_lab").alias("q"),
                      (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias("value"))
