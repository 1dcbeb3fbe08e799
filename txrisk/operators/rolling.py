"""Per-key trailing-window statistics, neighbours and running counts that stay
parallel when one key holds a large share of all rows.

A window partitioned by user alone sends each user to one task and, for sliding
frames, recomputes the frame on every row. One fleet account with a tenth of all
transactions would then be one long task. Every operator here instead partitions
by (key, sub-bucket of the event time) and stitches sub-buckets together through
small per-bucket summary tables. A sub-bucket is a day for trailing frames whose
windows are whole days, and an hour otherwise:

* Trailing frames ``[t - W, t]`` use the two-part decomposition of sliding-window
  aggregation (van Herk / Gil-Werman): with ``b = floor(t / W)`` the frame is the
  tail of bucket ``b - 1`` from ``t - W`` plus the head of bucket ``b`` up to ``t``.
  Heads and tails are running aggregates (linear time), and the sub-buckets in
  between come from the per-bucket summaries. Parts are merged with Chan's
  parallel variance update (running merges use sums shifted by a per-bucket
  reference), so equal values give a zero deviation.
* Previous/next neighbours and running counts use the same two levels: a window
  inside the sub-bucket plus a lag or prefix sum over the bucket summaries.

``method="native"`` computes the same results with plain key-partitioned range
windows. They shuffle each row once, where sub-buckets take a probe per window and
joins, but one task does all of a key. So ``method="by_size"``, the default of trailing
frames, uses plain windows for keys of up to ``PLAIN_ROWS`` rows and sub-buckets for the rest.
There, a larger table gets more tasks and not larger ones, so that sorts stay in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import cut_lineage

# Width of the sub-bucket that bounds every window partition, in seconds.
HOUR = 3600
DAY = 86400
# Keys with more rows than this are dealt out by sub-buckets.
PLAIN_ROWS = 5000
# Rows that a task sorts for its windows; each takes about 2 KB of memory.
TASK_ROWS = 150_000


def sub_bucket_width(windows: Sequence[int]) -> int:
    """Sub-bucket for trailing frames: the largest width dividing every window,
    capped at a day so that one key's busiest bucket stays small."""
    width = DAY
    for w in windows:
        width = math.gcd(width, int(w))
    return width

# Relative size of floating-point rounding in merged means.
RESOLUTION = 1e-12


# ---------------------------------------------------------------------------
# Mergeable statistics: (rows, n, mean, m2, mx, nan)
#   rows: rows in the frame, n: real (non-NULL, non-NaN) values,
#   mean/m2: mean and sum of squared deviations of the real values,
#   mx: maximum real value, nan: NaN values.
# ---------------------------------------------------------------------------

def _stat_struct(rows, n, mean, m2, mx, nan) -> Column:
    return F.struct(
        rows.cast("long").alias("rows"), n.cast("long").alias("n"),
        mean.cast("double").alias("mean"), m2.cast("double").alias("m2"),
        mx.cast("double").alias("mx"), nan.cast("long").alias("nan"),
    )


def _empty_stats() -> Column:
    return _stat_struct(F.lit(0), F.lit(0), F.lit(None), F.lit(None), F.lit(None), F.lit(0))


def _merge(a: Column, b: Column) -> Column:
    """Combine two disjoint frames (Chan et al. pairwise update)."""
    na, nb = a["n"], b["n"]
    n = na + nb
    delta = b["mean"] - a["mean"]
    mean = (F.when(na == 0, b["mean"]).when(nb == 0, a["mean"])
            .otherwise(a["mean"] + delta * nb / n))
    m2 = (F.when(na == 0, b["m2"]).when(nb == 0, a["m2"])
          .otherwise(a["m2"] + b["m2"] + delta * delta * na * nb / n))
    return _stat_struct(a["rows"] + b["rows"], n, mean, m2,
                        F.greatest(a["mx"], b["mx"]), a["nan"] + b["nan"])


def _running_merge(tot: Column, ref: Column, w) -> Column:
    """Merge of the per-hour summaries in window frame ``w``.

    Means and squared deviations are accumulated relative to a per-bucket
    reference value ``ref`` (shifted sums), so running window sums replace a
    pairwise merge while equal values still give exactly zero deviation.
    """
    n = tot["n"]
    d = F.coalesce(tot["mean"] - ref, F.lit(0.0))
    s1 = F.sum(n * d).over(w)
    s2 = F.sum(F.coalesce(tot["m2"], F.lit(0.0)) + n * d * d).over(w)
    cnt = F.coalesce(F.sum(n).over(w), F.lit(0))
    mean = F.when(cnt > 0, ref + s1 / cnt)
    m2 = F.when(cnt > 0, F.greatest(s2 - s1 * s1 / cnt, F.lit(0.0)))
    return _stat_struct(F.coalesce(F.sum(tot["rows"]).over(w), F.lit(0)), cnt, mean, m2,
                        F.max(tot["mx"]).over(w), F.coalesce(F.sum(tot["nan"]).over(w), F.lit(0)))


def _coalesce_stats(s: Column) -> Column:
    return F.coalesce(s, _empty_stats())


def _window_stats(value: Column, counted: Column, w) -> Column:
    """Statistics of ``value`` over window ``w``; ``counted`` marks real rows."""
    real = F.when(value.isNotNull() & ~F.isnan(value), value)
    n = F.count(real).over(w)
    return _stat_struct(
        F.sum(F.when(counted, 1).otherwise(0)).over(w),
        n,
        F.avg(real).over(w),
        F.var_pop(real).over(w) * n,
        F.max(real).over(w),
        F.sum(F.when(F.isnan(value), 1).otherwise(0)).over(w),
    )


def _group_stats(value: Column, counted: Column | None = None) -> Column:
    real = F.when(value.isNotNull() & ~F.isnan(value), value)
    n = F.count(real)
    rows = F.count(F.lit(1)) if counted is None else F.count_if(counted)
    return _stat_struct(rows, n, F.avg(real), F.var_pop(real) * n,
                        F.max(real), F.sum(F.when(F.isnan(value), 1).otherwise(0)))


def finish_stats(s: Column) -> dict[str, Column]:
    """Turn merged statistics into count / mean / sample std / max.

    Counts count rows; mean, deviation and max skip NULL values and become NaN
    when a NaN is in the frame; the deviation of fewer than two values is 0.
    """
    values = s["n"] + s["nan"]
    has_nan = s["nan"] > 0
    std = F.sqrt(F.greatest(s["m2"], F.lit(0.0)) / (s["n"] - 1))
    # Merged part means can differ in the last bit even when all values are
    # equal; deviations below that resolution are reported as exactly 0.
    noise = F.lit(RESOLUTION) * F.greatest(F.abs(s["mean"]), F.lit(1.0))
    return {
        "count": s["rows"],
        "mean": F.when(has_nan, F.lit(float("nan"))).otherwise(s["mean"]),
        "std": (F.when(values < 2, F.lit(0.0))
                .when(has_nan, F.lit(float("nan")))
                .when(std <= noise, F.lit(0.0))
                .otherwise(std)),
        "max": F.when(has_nan, F.lit(float("nan"))).otherwise(s["mx"]),
    }


def encode_key(c: Column) -> Column:
    """A non-NULL string standing for a possibly NULL key (NULL and '' stay
    distinct), so internal joins are plain equi-joins that can reuse the
    partitioning of the window before them."""
    return F.concat(F.when(c.isNull(), F.lit("\u0001")).otherwise(F.lit("\u0000")),
                    F.coalesce(c.cast("string"), F.lit("")))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how="left") -> DataFrame:
    """Join on ``keys`` treating NULL as an ordinary value; keeps left's key columns."""
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about so many ``rows``, dealt out by ``keys`` to tasks of ``TASK_ROWS``. Where the cores
    take no more than that, Spark deals it out as it needs."""
    tasks = math.ceil(rows / TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


# ---------------------------------------------------------------------------
# Trailing-window statistics
# ---------------------------------------------------------------------------

def trailing_stats(
    df: DataFrame,
    key: str,
    seconds: str,
    value: str,
    row_id: str,
    windows: Iterable[int],
    method: str = "by_size",
    keep: bool = False,
    prev_col: str | None = None,
    plain_rows: int = PLAIN_ROWS,
) -> DataFrame:
    """Per row, statistics of ``value`` over the same-``key`` rows whose
    ``seconds`` lie in ``[t - W, t]`` (both ends, same-second rows included).

    Returns ``row_id`` plus one struct column ``w<W>`` per window with fields
    rows/n/mean/m2/mx/nan (see :func:`finish_stats`). NULL keys form one
    history; rows with NULL ``seconds`` window only over the key's NULL-time rows.
    ``row_id`` must be unique (NULL counts as one value). Every W must be a
    multiple of an hour.

    With ``keep`` the input columns are carried along (no join back is
    needed); with ``prev_col`` the ``seconds`` of the previous same-key row in
    (``seconds``, ``row_id``) order is added (NULL for the first timed row and
    for untimed rows), computed in the same partitioning.
    """
    windows = sorted(set(int(w) for w in windows))
    payload = [F.col(c) for c in df.columns] if keep else []
    base = df.select(*payload, encode_key(F.col(key)).alias("_k"), F.col(seconds).cast("long").alias("_s"),
                     F.col(value).cast("double").alias("_v"), F.col(row_id).alias("_rid"),
                     encode_key(F.col(row_id)).alias("_prid"))
    out_cols = [c for c in df.columns] if keep else []
    timed = base.where(F.col("_s").isNotNull())
    untimed = base.where(F.col("_s").isNull())

    # Rows without a time form one frame per key, whatever the window.
    untimed_stats = untimed.groupBy("_k").agg(_group_stats(F.col("_v")).alias("_st"))
    prev = [F.lit(None).cast("long").alias(prev_col)] if prev_col else []
    untimed_out = untimed.join(untimed_stats, "_k", "left").select(
        *out_cols, "_rid", *[F.col("_st").alias(f"w{w}") for w in windows], *prev)

    if method == "native":
        timed_out = _plain_trailing(timed, windows, out_cols, prev_col)
    elif method == "bucketed":
        timed_out = _bucketed_trailing(timed, windows, out_cols, prev_col)
    elif method == "by_size":
        # at most a row for each ``plain_rows`` rows of the table
        sizes = cut_lineage(timed.groupBy("_k").count().where(F.col("count") > plain_rows))
        large, many = F.broadcast(sizes.select("_k")), sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        small = deal_out(timed.join(large, "_k", "left_anti"), df.count() - many, "_k")
        timed_out = _plain_trailing(small, windows, out_cols, prev_col).unionByName(
            _bucketed_trailing(timed.join(large, "_k", "left_semi"), windows, out_cols, prev_col, many))
    else:
        raise ValueError(f"unknown method {method!r}")
    out = timed_out.unionByName(untimed_out)
    return out if keep else out.withColumnRenamed("_rid", row_id)


def _plain_trailing(timed: DataFrame, windows: list[int], out_cols: list[str], prev_col: str | None) -> DataFrame:
    frames = {f"w{w}": _window_stats(F.col("_v"), F.lit(True), Window.partitionBy("_k").orderBy("_s").rangeBetween(-w, 0))
              for w in windows}
    if prev_col:
        frames[prev_col] = F.lag("_s").over(Window.partitionBy("_k").orderBy("_s", "_rid"))
    return timed.select("*", *[column.alias(name) for name, column in frames.items()]).select(*out_cols, "_rid", *frames)


def _bucketed_trailing(timed: DataFrame, windows: list[int], out_cols: list[str] | None = None,
                       prev_col: str | None = None, rows: int = 0) -> DataFrame:
    out_cols = out_cols or []
    for w in windows:
        if w % HOUR or w <= 0:
            raise ValueError(f"window {w} must be a positive multiple of {HOUR} seconds")
    width = sub_bucket_width(windows)
    hour = F.floor(F.col("_s") / width)
    real_rows = deal_out(timed.withColumn("_g", hour), rows, "_k", "_g")

    # Probes sit at t - W, in the sub-bucket where the tail part of each frame starts.
    probes = timed.select(
        "_k", "_prid", F.explode(F.array(*[F.lit(w) for w in windows])).alias("_w"), "_s",
    ).select("_k", (F.col("_s") - F.col("_w")).alias("_s"),
             F.lit(None).cast("double").alias("_v"), "_prid", "_w")
    mixed = (timed.select("_k", "_s", "_v", F.lit(None).cast("string").alias("_prid"),
                          F.lit(None).cast("int").alias("_w"))
             .unionByName(probes)
             .withColumn("_g", hour)
             .withColumn("_real", F.col("_w").isNull()))

    # 1. Per-sub-bucket summaries (probe-only buckets included, as empty
    #    summaries), and for every window the merged summaries of the earlier
    #    and of the later sub-buckets in the same W-bucket.
    hours = (mixed.groupBy("_k", "_g").agg(_group_stats(F.col("_v"), F.col("_real")).alias("_tot"),
                                            F.max(F.when(F.col("_real"), F.col("_s"))).alias("_last"))
             .repartition("_k"))
    hours = hours.withColumn("_last_before", F.last("_last", ignorenulls=True).over(
        Window.partitionBy("_k").orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)))
    for w in windows:
        if w == width:
            # The W-bucket is the sub-bucket itself: nothing lies before or after.
            hours = hours.withColumn(f"_pre{w}", _empty_stats()).withColumn(f"_suf{w}", _empty_stats())
            continue
        bucket = F.floor(F.col("_g") / (w // width))
        part = Window.partitionBy("_k", bucket)
        hours = hours.withColumn("_ref", F.min(F.col("_tot.mean")).over(part))
        before = part.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
        after = part.orderBy(F.col("_g").desc()).rowsBetween(Window.unboundedPreceding, -1)
        hours = hours.withColumn(f"_pre{w}", _running_merge(F.col("_tot"), F.col("_ref"), before))
        hours = hours.withColumn(f"_suf{w}", _running_merge(F.col("_tot"), F.col("_ref"), after))
    hours = hours.drop("_tot", *(["_ref"] if "_ref" in hours.columns else []))

    # 2. Head part of each frame: earlier sub-buckets of its W-bucket plus the
    #    running aggregate of its own sub-bucket up to and including its second.
    head_w = (Window.partitionBy("_k", "_g").orderBy("_s")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    heads = real_rows.withColumn("_head", _window_stats(F.col("_v"), F.lit(True), head_w))
    prev = []
    if prev_col:
        heads = heads.withColumn("_lag", F.lag("_s").over(Window.partitionBy("_k", "_g").orderBy("_s", "_rid")))
        prev = [F.coalesce(F.col("_lag"), F.col("_last_before")).alias(prev_col)]
    heads = heads.join(hours.select("_k", "_g", "_last_before", *[f"_pre{w}" for w in windows]),
                       ["_k", "_g"], "left")
    heads = heads.select(*out_cols, "_prid", "_rid", *prev,
                         *[_merge(F.col(f"_pre{w}"), F.col("_head")).alias(f"_h{w}") for w in windows])

    # 3. Tail part: the rest of the probe's sub-bucket from t - W (descending
    #    running aggregate over real rows), then the later sub-buckets of that W-bucket.
    tail_w = (Window.partitionBy("_k", "_g").orderBy(F.col("_s").desc())
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    tails = (deal_out(mixed, rows * (1 + len(windows)), "_k", "_g").withColumn("_tail", _window_stats(F.col("_v"), F.col("_real"), tail_w))
             .where(~F.col("_real")))
    tails = tails.join(hours.select("_k", "_g", *[f"_suf{w}" for w in windows]), ["_k", "_g"], "left")
    suffix_of_window = F.coalesce(*[F.when(F.col("_w") == w, F.col(f"_suf{w}")) for w in windows])
    tails = tails.select("_prid", "_w", _merge(F.col("_tail"), suffix_of_window).alias("_t"))
    tails = tails.groupBy("_prid").agg(
        *[F.first(F.when(F.col("_w") == w, F.col("_t")), ignorenulls=True).alias(f"_t{w}")
          for w in windows])

    # 4. Frame = tail of the previous bucket + head of the current one.
    joined = heads.join(tails, "_prid", "left")
    return joined.select(*out_cols, "_rid", *([prev_col] if prev_col else []), *[_merge(F.col(f"_t{w}"), F.col(f"_h{w}")).alias(f"w{w}")
                                   for w in windows])


# ---------------------------------------------------------------------------
# Previous / next row in (seconds, tie) order
# ---------------------------------------------------------------------------

def neighbour_seconds(
    df: DataFrame,
    keys: Sequence[str],
    seconds: str,
    tie: str,
    prev_col: str | None = "prev_seconds",
    next_col: str | None = None,
    method: str = "bucketed",
) -> DataFrame:
    """Add the ``seconds`` of the previous and/or next row of the same ``keys``
    in (``seconds``, ``tie``) order. Rows with NULL ``seconds`` sort first; they
    and the first timed row get NULL as previous value, and untimed rows get NULL
    as next value.
    """
    keys = list(keys)
    timed = df.where(F.col(seconds).isNotNull())
    untimed = df.where(F.col(seconds).isNull())
    for c in (prev_col, next_col):
        if c:
            untimed = untimed.withColumn(c, F.lit(None).cast("long"))

    s = F.col(seconds).cast("long")
    if method == "native":
        w = Window.partitionBy(*keys).orderBy(seconds, tie)
        if prev_col:
            timed = timed.withColumn(prev_col, F.lag(s).over(w))
        if next_col:
            timed = timed.withColumn(next_col, F.lead(s).over(w))
        return timed.unionByName(untimed)

    timed = timed.withColumn("_g", F.floor(s / HOUR))
    w = Window.partitionBy(*keys, "_g").orderBy(seconds, tie)
    hours = timed.groupBy(*keys, "_g").agg(F.min(s).alias("_lo"), F.max(s).alias("_hi"))
    hw = Window.partitionBy(*keys).orderBy("_g")
    hours = hours.select(*keys, "_g",
                         F.lag("_hi").over(hw).alias("_prev_hi"),
                         F.lead("_lo").over(hw).alias("_next_lo"))
    timed = _null_safe_join(timed, hours, keys + ["_g"])
    if prev_col:
        timed = timed.withColumn(prev_col, F.coalesce(F.lag(s).over(w), F.col("_prev_hi")))
    if next_col:
        timed = timed.withColumn(next_col, F.coalesce(F.lead(s).over(w), F.col("_next_lo")))
    return timed.drop("_g", "_prev_hi", "_next_lo").unionByName(untimed)


# ---------------------------------------------------------------------------
# Running counts
# ---------------------------------------------------------------------------

def count_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    tie: str,
    out: str,
    method: str = "bucketed",
) -> DataFrame:
    """Add ``out``: the number of same-``keys`` rows strictly before each row in
    (``order``, ``tie``) order, NULL ``order`` first. ``order`` is a timestamp or
    epoch-seconds column.
    """
    keys = list(keys)
    if method == "native":
        w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first(), F.col(tie))
        return df.withColumn(out, (F.row_number().over(w) - 1).cast("long"))
    sec = F.col(order).cast("long") if dict(df.dtypes)[order] != "timestamp" else F.unix_seconds(order)
    df = df.withColumn("_g", F.floor(sec / HOUR))
    inner = Window.partitionBy(*keys, "_g").orderBy(F.col(order).asc_nulls_first(), F.col(tie))
    hours = df.groupBy(*keys, "_g").agg(F.count(F.lit(1)).alias("_c"))
    hw = (Window.partitionBy(*keys).orderBy(F.col("_g").asc_nulls_first())
          .rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(*keys, "_g", F.coalesce(F.sum("_c").over(hw), F.lit(0)).alias("_off"))
    df = _null_safe_join(df, hours, keys + ["_g"])
    return (df.withColumn(out, (F.row_number().over(inner) - 1 + F.col("_off")).cast("long"))
            .drop("_g", "_off"))


def distinct_in_window(
    df: DataFrame,
    key: str,
    item: str,
    seconds: str,
    row_id: str,
    window: int,
    out: str,
    method: str = "bucketed",
) -> DataFrame:
    """Add ``out``: distinct non-NULL ``item`` values among same-``key`` rows with
    seconds in ``[t - window, t]``. Rows with NULL time count over the key's
    NULL-time rows.

    Each (key, item) is active over the union of ``[s, s + window]`` of its
    occurrences. Merged runs give +1 at their start and -1 one second after their
    end, so the distinct count at ``t`` is a running sum of those events.
    """
    s = F.col(seconds).cast("long")
    timed = df.where(F.col(seconds).isNotNull())
    untimed = df.where(F.col(seconds).isNull())
    untimed_counts = untimed.groupBy(key).agg(F.count_distinct(item).alias(out))
    untimed = _null_safe_join(untimed, untimed_counts, [key])

    if method == "native":
        w = Window.partitionBy(key).orderBy(s).rangeBetween(-window, 0)
        timed = timed.withColumn(out, F.size(F.collect_set(item).over(w)).cast("long"))
        return timed.unionByName(untimed)

    occ = timed.where(F.col(item).isNotNull()).select(key, item, s.alias("_s"), F.col(row_id))
    occ = neighbour_seconds(occ, [key, item], "_s", row_id, "_prev", "_next", method)
    starts = occ.where(F.col("_prev").isNull() | (F.col("_s") - F.col("_prev") > window)).select(
        key, F.col("_s").alias("_t"), F.lit(1).alias("_d"))
    ends = occ.where(F.col("_next").isNull() | (F.col("_next") - F.col("_s") > window)).select(
        key, (F.col("_s") + window + 1).alias("_t"), F.lit(-1).alias("_d"))
    events = starts.unionByName(ends).withColumn("_probe", F.lit(None).cast(df.schema[row_id].dataType))
    probes = timed.select(key, s.alias("_t"), F.lit(0).alias("_d"), F.col(row_id).alias("_probe"))
    allev = events.unionByName(probes).withColumn("_g", F.floor(F.col("_t") / HOUR))
    inner = (Window.partitionBy(key, "_g").orderBy("_t")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    hours = allev.groupBy(key, "_g").agg(F.sum("_d").alias("_sum"))
    hw = Window.partitionBy(key).orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(key, "_g", F.coalesce(F.sum("_sum").over(hw), F.lit(0)).alias("_off"))
    counted = (allev.withColumn("_run", F.sum("_d").over(inner))
               .where(F.col("_d") == 0))
    counted = _null_safe_join(counted, hours, [key, "_g"])
    counted = counted.select(F.col("_probe").alias(row_id),
                             (F.col("_run") + F.col("_off")).cast("long").alias(out))
    timed = _null_safe_join(timed, counted, [row_id])
    return timed.unionByName(untimed)


def last_matching_before(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    flag: Column,
    payload: Sequence[str],
    out: str,
    method: str = "bucketed",
) -> DataFrame:
    """Add struct ``out``: ``payload`` of the latest earlier same-``key`` row in
    (``ts``, ``tie``) order for which ``flag`` holds (NULL if none). ``ts`` must
    be non-NULL on every row."""
    item = F.when(flag, F.struct(*[F.col(c) for c in payload]))
    if method == "native":
        w = (Window.partitionBy(key).orderBy(ts, tie)
             .rowsBetween(Window.unboundedPreceding, -1))
        return df.withColumn(out, F.last(item, ignorenulls=True).over(w))
    df = df.withColumn("_g", F.floor(F.unix_seconds(F.col(ts)) / HOUR))
    inner = Window.partitionBy(key, "_g").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, -1)
    hours = df.groupBy(key, "_g").agg(
        F.max_by(item, F.when(flag, F.struct(F.col(ts), F.col(tie)))).alias("_last"))
    hw = Window.partitionBy(key).orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(key, "_g", F.last("_last", ignorenulls=True).over(hw).alias("_before"))
    df = _null_safe_join(df, hours, [key, "_g"])
    return (df.withColumn(out, F.coalesce(F.last(item, ignorenulls=True).over(inner), F.col("_before")))
            .drop("_g", "_before"))
