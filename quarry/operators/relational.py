"""Relational helpers: positional row numbers without a single-task sort, slices, levels.

A window without ``partitionBy`` sorts every row in one task.  ``row_numbers``
instead range-partitions the rows on the order key (with a random tie-breaker, so a
value repeated across a large share of rows still spreads over several partitions),
materialises that partitioning, counts each partition (one number per partition),
and adds each partition's offset to its local numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of the largest table that one partition of a join of large tables holds.
ROWS_PER_PARTITION = 500_000


def spread_by_key(tables: Sequence[DataFrame], key: str) -> list[DataFrame]:
    """Deal stored tables that will be joined on ``key`` to as many partitions as their rows need.

    Spark sizes the partitions of a join by their compressed bytes.  Rows that compress well
    then fill a task's memory, the more of them the larger the tables.  Counting a Parquet
    table reads only its footers.  Filters and column choices made afterwards still reach the files.
    """
    largest = max(table.count() for table in tables)
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    parts = max(cores, -(-largest // ROWS_PER_PARTITION))
    return [table.repartition(parts, key) for table in tables]


def join_large(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the data: by shuffle and sort, never by broadcast.

    Spark broadcasts a table whose files are small, but columns that compress well can need a
    hundred times their file size in memory, on Spark's driver and in every task.
    """
    return left.join(right.hint("merge"), on, how)


def row_numbers(df: DataFrame, order: Sequence[str | Column], name: str = "row_number", num_partitions: int | None = None,
                seed: int = 17) -> DataFrame:
    """Number rows 1..N in ``order`` (ties in an arbitrary but fixed order), across the cluster."""
    from quarry.session import cut_lineage

    parts = num_partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.withColumn("_tie", F.rand(seed)).repartitionByRange(parts, *keys, F.col("_tie"))
    ranged = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()))
    counts = sorted((r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = {}, 0
    for pid, n in counts:
        offsets[pid] = total
        total += n
    offset = F.lit(0)
    if offsets:
        pairs = []
        for pid, off in offsets.items():
            pairs += [F.lit(pid), F.lit(off)]
        offset = F.element_at(F.create_map(*pairs), F.col("_pid"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*keys, F.col("_tie")))
    return ranged.withColumn(name, (local + offset).cast("long")).drop("_tie", "_pid")


def slice_rows(df: DataFrame, order: Sequence[str | Column], start: int, stop: int | None = None) -> DataFrame:
    """Rows at zero-based positions start .. stop - 1 in ``order`` (like ``rows[start:stop]``)."""
    numbered = row_numbers(df, order, "_pos")
    cond = F.col("_pos") > start
    if stop is not None:
        cond = cond & (F.col("_pos") <= stop)
    return numbered.where(cond).drop("_pos")


def top_k(df: DataFrame, value: str | Column, k: int, by_magnitude: bool = False, largest: bool = True,
          tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest (or smallest) value, optionally by magnitude, sign kept.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a merge of k rows
    per partition, never a full sort.
    """
    v = F.col(value) if isinstance(value, str) else value
    key = F.abs(v) if by_magnitude else v
    key = key.desc() if largest else key.asc()
    return df.orderBy(key, *[F.col(c) for c in tie_breakers]).limit(k)


def column_stats(df: DataFrame, column: str) -> DataFrame:
    """Mean, maximum and mode (smallest value on a tie) of one column, from counts of its values."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    mode = top_k(counts, "_n", 1, tie_breakers=[column]).select(F.col(column).alias("mode"))
    return df.agg(F.avg(column).alias("mean"), F.max(column).alias("max")).join(mode, how="left")


def nominal_levels(df: DataFrame, column: str) -> DataFrame:
    """The levels of a nominal category: its sorted distinct non-null values with a 0-based code."""
    levels = df.where(F.col(column).isNotNull()).select(column).distinct()
    return row_numbers(levels, [column], "code").select(column, (F.col("code") - 1).alias("code"))
