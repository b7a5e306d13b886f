"""Repeatable randomness that does not depend on partitioning or row order.

A row's random number is a hash of the seed and the row's own content, so the same
input gives the same draws under any partitioning, on any cluster, on every rerun.
Identical rows therefore draw alike; where a fixed number of rows must be chosen
(an exact split), identical rows are first collapsed into one group with a count,
ranked once, and expanded again, so a hot group of copies never meets one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_BUCKET_BITS = 12
#: Cells of [0, 1) in which intervals are looked up.
CELLS = 4096


def row_hash(seed: int, cols: Sequence[str | Column]) -> Column:
    """64-bit hash of the seed and the columns, with nulls told apart from values."""
    parts: list[Column] = [F.lit(int(seed))]
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts += [col, col.isNull()]
    return F.xxhash64(*parts)


def uniform(seed: int, cols: Sequence[str | Column]) -> Column:
    """A uniform number in [0, 1) derived from the seed and the columns (53 random bits)."""
    return row_hash(seed, cols).bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def weighted_choice(u: Column, values: Sequence[object], weights: Sequence[float]) -> Column:
    """Map a uniform number to one of ``values`` with probabilities proportional to ``weights``.

    The cut points are literals (the distribution is small: one entry per distinct value),
    so the draw stays a JVM expression without a join.
    """
    total = float(sum(weights))
    if not values or total <= 0:
        return F.lit(None)
    expr = None
    cum = 0.0
    for v, w in zip(values[:-1], weights[:-1]):
        cum += float(w) / total
        expr = F.when(u < F.lit(cum), F.lit(v)) if expr is None else expr.when(u < F.lit(cum), F.lit(v))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def share_intervals(counts: DataFrame, value: str) -> DataFrame:
    """Cut [0, 1) into one interval per row of ``counts`` (value, n), as long as the value's share.

    Returns ``value, start, end, cell``: a uniform number u draws the value with
    start <= u < end, found among the rows whose cell is floor(u * CELLS).  Values are put
    in line by their hash, part by part, so no task holds them all.
    """
    parts = counts.select(F.col(value).alias("value"), "n", F.xxhash64(value).alias("_h")).withColumn("_part", F.pmod("_h", F.lit(1024)))
    line = Window.orderBy("_part")
    offsets = parts.groupBy("_part").agg(F.sum("n").alias("_n")).select(
        "_part", (F.sum("_n").over(line) - F.col("_n")).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_total"))
    end = F.col("_before") + F.sum("n").over(Window.partitionBy("_part").orderBy("_h", "value"))
    cuts = parts.join(offsets, "_part").select("value", ((end - F.col("n")) / F.col("_total")).alias("start"), (end / F.col("_total")).alias("end"))
    cells = F.sequence(F.floor(F.col("start") * CELLS), F.floor(F.col("end") * CELLS))
    return cuts.withColumn("cell", F.explode(cells))


def expand_counts(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Turn one row with a count ``c`` into ``c`` identical rows, in bounded chunks.

    A row is first split into ``ceil(c / chunk)`` chunk rows, which are spread over tasks,
    and only then expanded, so a count holding a large share of the data is not
    generated by one task.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.ceil(n / chunk).cast("int") - 1)))
    chunks = chunks.withColumn("_len", F.least(F.lit(chunk), n - F.col("_chunk") * chunk).cast("int"))
    chunks = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns if c != count_col][:4])
    out = chunks.withColumn("_i", F.explode(F.array_repeat(F.lit(0), F.col("_len"))))
    return out.drop("_chunk", "_len", "_i", count_col)


def _signed(value: int, bits: int) -> int:
    """A ``bits``-bit unsigned prefix as the value Spark holds in a (signed) long."""
    return value - (1 << 64) if bits == 64 and value >= (1 << 63) else value


def _locate_cut(groups: DataFrame, k: int, max_groups_ranked: int) -> tuple[int, int, int]:
    """Find the hash prefix holding the k-th row: returns (prefix, prefix_bits, rows before it).

    Bucket totals by the next 12 hash bits are collected (at most 4096 numbers) and
    the bucket containing position k is refined again until it holds at most
    ``max_groups_ranked`` groups, so the final row-level ranking stays small however
    many rows the table has.
    """
    prefix, bits, before = 0, 0, 0
    while bits < 64:
        step = min(_BUCKET_BITS, 64 - bits)
        scope = groups if bits == 0 else groups.where(
            F.shiftrightunsigned(F.col("_h"), 64 - bits) == F.lit(_signed(prefix, bits)))
        sub = F.shiftrightunsigned(F.col("_h"), 64 - bits - step).bitwiseAND(F.lit((1 << step) - 1))
        totals = sorted((r["_s"], r["_n"], r["_g"]) for r in scope.groupBy(sub.alias("_s")).agg(
            F.sum("_copies").alias("_n"), F.count(F.lit(1)).alias("_g")).collect())
        chosen = None
        for b, n, g in totals:
            if before + n >= k:
                chosen = (b, g)
                break
            before += n
        prefix, bits = (prefix << step) | chosen[0], bits + step
        if chosen[1] <= max_groups_ranked:
            break
    return prefix, bits, before


def exact_split(df: DataFrame, fraction: float, seed: int, label_col: str = "split",
                held_out: str = "val", kept: str = "train", max_groups_ranked: int = 1_000_000) -> DataFrame:
    """Label exactly ``ceil(fraction * N)`` rows ``held_out`` and the rest ``kept``.

    Rows are ordered by a hash of the seed and their content.  Identical rows are
    collapsed with a count (partial aggregation makes a hot group of copies cheap); the
    hash prefix holding the cut is located from bucket totals (at most 4096 per step),
    and only the groups under that prefix are ranked one by one.  Groups are expanded
    back into rows at the end, so the output is one row per input row.
    """
    from quarry.session import cut_lineage

    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_h", row_hash(seed, cols))
    # The groups are read several times (bucket totals, the cut prefix, expansion).
    groups = cut_lineage(groups)
    n_rows = groups.agg(F.sum("_copies")).first()[0] or 0
    k = int(math.ceil(fraction * n_rows - 1e-9))
    if k <= 0:
        labelled = groups.select(*cols, F.lit(kept).alias(label_col), F.col("_copies").alias("_c"))
        return expand_counts(labelled, "_c")
    prefix, bits, before = _locate_cut(groups, k, max_groups_ranked)
    prefix = _signed(prefix, bits)
    top = F.shiftrightunsigned(F.col("_h"), 64 - bits) if bits < 64 else F.col("_h")
    groups = groups.withColumn("_top", top)
    # Inside the cut prefix, order by hash then content: a total order on groups.
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols]
    w = Window.partitionBy("_top").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_cut = groups.where(F.col("_top") == F.lit(prefix)).withColumn("_run", F.sum("_copies").over(w))
    need = k - before
    in_cut = in_cut.withColumn(
        "_held", F.greatest(F.lit(0), F.least(F.col("_copies"), F.lit(need) - (F.col("_run") - F.col("_copies")))))
    # Prefixes shorter than 64 bits are non-negative, so they compare like the hash order.
    rest = groups.where(F.col("_top") != F.lit(prefix)).withColumn(
        "_held", F.when(_unsigned_less(F.col("_top"), F.lit(prefix), bits), F.col("_copies")).otherwise(F.lit(0)))
    both = in_cut.drop("_run").unionByName(rest)
    held = both.select(*cols, F.lit(held_out).alias(label_col), F.col("_held").alias("_c"))
    kept_rows = both.select(*cols, F.lit(kept).alias(label_col), (F.col("_copies") - F.col("_held")).alias("_c"))
    return expand_counts(held.unionByName(kept_rows), "_c")


def _unsigned_less(a: Column, b: Column, bits: int) -> Column:
    """a < b for prefixes of ``bits`` bits held in signed longs (only 64-bit prefixes can be negative)."""
    if bits < 64:
        return a < b
    flip = F.lit(-(1 << 63))
    return a.bitwiseXOR(flip) < b.bitwiseXOR(flip)
