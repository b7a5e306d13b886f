"""Ranks within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import written


def group_key(column: str | Column) -> Column:
    """A text that is never null and sorts like ``column`` as text, nulls first."""
    value = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def ranked(rows: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[str | Column]) -> DataFrame:
    """Add ``rank``, each row's place from 0 in its group, and ``size``, the rows of the group.

    ``bucket`` cuts a group into parts that follow each other in ``order``.  Only the
    counts of the parts are put in line group by group; rows are sorted within their
    part.  Groups and buckets must not be null.
    """
    keys = [*groups, bucket]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*groups)
    before = F.sum("n").over(whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    parts = counts.select(*keys, F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return rows.join(parts, keys).withColumn("rank", F.col("before") + place).drop("before")


def in_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows, stored in ranges of ``order`` of about equal size, with the number of each row's range in ``range``."""
    return written(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
