"""Missing-data operators: profiles, drops and fills.

Values that summarise a column come from counts of its distinct values.  Only single
values are collected; tables of values stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import top_k
from quarry.operators.sampling import CELLS, share_intervals, uniform
from quarry.session import cut_lineage

#: Rows up to which a table of shares is sent to every task.
BROADCAST_ROWS = 100_000


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows missing any of ``columns`` (every occurrence kept)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def fill_constant(df: DataFrame, column: str, value: object) -> DataFrame:
    """Replace nulls of one column by a literal."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def fill_where(df: DataFrame, column: str, condition: Column, value: object) -> DataFrame:
    """Replace nulls of ``column`` by ``value`` only on rows where ``condition`` holds."""
    return df.withColumn(column, F.when(condition & F.col(column).isNull(), F.lit(value)).otherwise(F.col(column)))


def column_mode(df: DataFrame, column: str):
    """The commonest non-null value; the smallest value wins a tie (None for an all-null column)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return commonest(counts)


def commonest(counts: DataFrame):
    """The value with the largest n in (value, n), the smallest value on a tie; None without rows."""
    row = top_k(counts, "n", 1, tie_breakers=["value"]).first()
    return row and row["value"]


def fill_mode(df: DataFrame, column: str) -> DataFrame:
    """Replace nulls by the column's commonest value."""
    m = column_mode(df, column)
    return df if m is None else fill_constant(df, column, m)


def fill_proportional(df: DataFrame, column: str, seed: int, key_columns: Sequence[str] | None = None,
                      counts: DataFrame | None = None) -> DataFrame:
    """Replace nulls by seeded draws that follow the shares of the column's present values.

    Each row's draw is a hash of the seed and ``key_columns`` (default: every column as
    it stands), so the result does not depend on partitioning or row order.  It is looked
    up in a table of the values' shares, which may be of any size.  ``counts`` (value, n)
    may be given when already computed; without values the nulls stay.
    """
    if counts is None:
        counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    shares = cut_lineage(share_intervals(counts, "value"))
    if shares.count() <= BROADCAST_ROWS:
        shares = F.broadcast(shares)
    drawn = df.withColumn("_u", uniform(seed, list(key_columns) if key_columns else df.columns)).withColumn(
        "_cell", F.floor(F.col("_u") * CELLS))
    found = (F.col("_cell") == F.col("cell")) & (F.col("_u") >= F.col("start")) & (F.col("_u") < F.col("end"))
    filled = {c: F.col(f"`{c}`") for c in df.columns} | {column: F.coalesce(F.col(column), F.col("_share.value"))}
    shares = shares.select(F.struct("value").alias("_share"), "start", "end", "cell")
    return drawn.join(shares, found, "left").select(*[value.alias(c) for c, value in filled.items()])


def sparse_columns(df: DataFrame, threshold: float = 0.5) -> list[str]:
    """Columns whose share of nulls is above ``threshold`` (one aggregation over all columns)."""
    row = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    n = row["__n"]
    if not n:
        return []
    return [c for c in df.columns if (n - row[c]) / n > threshold]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop every column more than ``threshold`` null; exactly ``threshold`` is kept."""
    return df.drop(*sparse_columns(df, threshold))
