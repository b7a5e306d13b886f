"""Profiles and chart-ready summaries, each a single Spark aggregation plan.

Scalars that parameterise a second pass (a histogram's range, box quartiles) are
collected to the driver: they are bounded by the number of groups or columns, never
by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over complete pairs; null for fewer than two pairs or a constant side.

    Spark's ``corr`` divides by zero on a constant column; ``try_divide`` yields null.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    xs = F.when(y.isNotNull(), x)
    ys = F.when(x.isNotNull(), y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def describe(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max for each column.

    Quartiles interpolate linearly between neighbouring values (position q(n-1)) and
    come from ``exact_quantiles``, so no column is gathered in one task.  With
    ``approx_accuracy`` they come from ``percentile_approx`` instead: each is a value of
    the column whose rank is within n / accuracy of the exact rank, computed from a
    bounded-size sketch rather than all distinct values of the column.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        if approx_accuracy is None:
            qs = F.lit(None).cast("array<double>")
        else:
            qs = F.percentile_approx(v, [0.25, 0.5, 0.75], approx_accuracy).cast("array<double>")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("n_values"),
                F.avg(v).alias("mean_value"),
                F.stddev_samp(v).alias("std_value"),
                F.min(v).alias("min_value"),
                qs.alias("q"),
                F.max(v).alias("max_value"),
            ).alias(c)
        )
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("s")).select("s.*")
    if approx_accuracy is None:
        # Exact quartiles of every column from one stacked (column, value) table.
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in columns])
        ).alias("s")).select("s.*")
        quart = exact_quantiles(stacked, "_v", [0.25, 0.5, 0.75], ["column_name"]).select(
            "column_name", F.array("q0", "q1", "q2").alias("_eq"))
        long = long.join(quart, "column_name", "left").withColumn("q", F.col("_eq")).drop("_eq")
    return long.select(
        "column_name", "n_values", "mean_value", "std_value", "min_value",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
        "max_value",
    )


def quantiles(df: DataFrame, value: str, probs: Sequence[float], group_cols: Sequence[str] = (),
              approx_accuracy: int | None = None) -> DataFrame:
    """Per-group quantiles of ``value`` (nulls ignored), one column ``q<i>`` per probability.

    Exact quantiles come from ``exact_quantiles`` (no group gathered in one task); a
    group without values gets nulls.
    """
    v = F.col(value).cast("double")
    if approx_accuracy is None:
        q = exact_quantiles(df, value, probs, group_cols)
        if group_cols:
            return join_on_keys(df.select(*group_cols).distinct(), q, list(group_cols), "left")
        if q.isEmpty():
            empty = df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(f"q{i}")
                                                       for i in range(len(probs))])
            return empty
        return q
    else:
        agg = F.percentile_approx(v, [float(p) for p in probs], approx_accuracy).cast("array<double>")
    out = df.groupBy(*group_cols).agg(agg.alias("_q"))
    return out.select(*group_cols, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram from the minimum to the maximum of ``value``.

    Bins are closed on the left; the last is also closed on the right.  Empty bins are
    present with ``n = 0``.  When every value is equal the bins span ``lo - 0.5`` to
    ``lo + 0.5`` and all values fall in the middle bin.  Returns ``bin, lower, upper, n``.
    """
    v = F.col(value).cast("double")
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    if hi > lo:
        start, width = float(lo), (float(hi) - float(lo)) / bins
        bucket = F.when(v == F.lit(float(hi)), bins - 1).otherwise(
            F.least(F.floor((v - F.lit(start)) / F.lit(width)), F.lit(bins - 1))).cast("int")
    else:
        start, width = float(lo) - 0.5, 1.0 / bins
        bucket = F.lit(bins // 2)
    counts = df.where(v.isNotNull()).groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(start) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(start) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other (a null group is a group too)."""
    if not keys:
        raise ValueError("keys must not be empty")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def box_stats(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Box-plot numbers per group: linear quartiles, IQR, whiskers and outlier count.

    Whiskers sit at the most extreme values within 1.5 IQR of the quartiles; a value is
    an outlier exactly when it lies beyond a fence, so one pass after the quartiles gives
    whiskers and outliers together.  The quartile table has one row per group.
    """
    group_cols = list(group_cols)
    vals = df.select(*group_cols, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    quart = (
        exact_quantiles(vals, "_v", [0.25, 0.5, 0.75], group_cols)
        .select(*group_cols, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    )
    if group_cols:
        joined = join_on_keys(vals, quart, group_cols)
    else:
        q = quart.first()
        if q is None or q["q1"] is None:
            return quart.select("q1", "median", "q3", "iqr", F.lit(None).cast("double").alias("whisker_low"),
                                F.lit(None).cast("double").alias("whisker_high"),
                                F.lit(0).cast("bigint").alias("n_outliers"))
        joined = vals.select("_v", *[F.lit(q[c]).alias(c) for c in ("q1", "median", "q3", "iqr")])
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    return joined.groupBy(*group_cols, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence)).cast("bigint").alias("n_outliers"),
    )


def value_shares(df: DataFrame, column: str, count_name: str = "n", share_name: str = "share") -> DataFrame:
    """Count and share of each non-null value; shares sum to 1.

    The total is a window over the aggregated result, whose size is the number of
    distinct values, so no row-level data meets a single task.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn(share_name, F.col(count_name) / F.sum(count_name).over(Window.partitionBy()))


def null_profile(df: DataFrame, round_to: int | None = 4) -> DataFrame:
    """Per column: type, non-null count, share of nulls and whether any value is missing.

    One aggregation over the table computes every column's count at once; the wide
    result is unpivoted into one row per column.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = wide.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                                     F.lit(types[c]).alias("data_type"), F.col(c).alias("non_null"))
                            for i, c in enumerate(cols)])).alias("s"),
    ).select("__rows", "s.*")
    share = F.try_divide(F.col("__rows") - F.col("non_null"), F.col("__rows")).cast("double")
    if round_to is not None:
        share = F.round(share, round_to)
    return long.select(
        "column_name", "data_type", F.col("non_null").cast("bigint").alias("non_null"),
        share.alias("null_share"), (F.col("non_null") < F.col("__rows")).alias("has_null"),
    )


def value_counts_of(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n) of every non-null value of several columns as text, from one scan and one shuffle."""
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    return pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact per-group quantiles without holding a whole group in one task.

    Same definition as Spark's ``percentile``: position ``p (n - 1)`` interpolated
    linearly between the neighbouring order statistics.  Values are counted per (group,
    value) with a map-side combine and range-partitioned by group and value, so a group
    with most of the rows spreads over many tasks.  Row counts per partition give each
    partition its offset in a group; the values at the wanted ranks are then read off
    running sums within partitions.  Returns the group columns and ``q<i>`` per
    probability; groups with no values are absent.
    """
    from quarry.session import cut_lineage

    keys = list(group_cols) or ["_k"]
    if not group_cols:
        df = df.withColumn("_k", F.lit(0))
    counts = (df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")))
    ranged = cut_lineage(counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys, "_part").agg(F.sum("_n").alias("_size")).select(
        *keys, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(group).alias("_total"))
    run = Window.partitionBy("_part", *keys).orderBy("_v")
    placed = join_on_keys(ranged, offsets, [*keys, "_part"]).withColumn("_end", F.col("_before") + F.sum("_n").over(run))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_v")))

    places = [F.lit(float(p)) * (F.col("_total") - 1) for p in probs]
    found = placed.groupBy(*keys).agg(
        F.first("_total").alias("_total"), *[at(F.floor(x)).alias(f"_low{i}") for i, x in enumerate(places)],
        *[at(F.ceil(x)).alias(f"_high{i}") for i, x in enumerate(places)])

    def between(i: int, place: Column) -> Column:
        part = place - F.floor(place)
        return F.when(part == 0, F.col(f"_low{i}")).otherwise((1 - part) * F.col(f"_low{i}") + part * F.col(f"_high{i}"))

    return found.select(*group_cols, *[between(i, x).alias(f"q{i}") for i, x in enumerate(places)])
