"""How far the distribution of each column differs between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def column_drift(old: DataFrame, new: DataFrame, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """(feature, n_old, n_new, old_null_share, new_null_share, distance) for each column.

    ``distance`` compares the values that are present: for numbers it is the largest
    difference between the shares of values up to x, for texts half the summed differences
    of the shares of each text.  It lies between 0 and 1, and is null if a side has no
    value.  NaN counts as null; null shares are null for a table without rows.

    Values are counted first.  Running sums are built in ranges of values, so a column may
    have any number of different ones.
    """
    def number(c: str) -> Column:
        return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))

    columns = [F.struct(F.lit(c).alias("feature"), number(c).alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers]
    columns += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
    sides = [side.select(F.lit(i).alias("side"), F.inline(F.array(*columns))) for i, side in enumerate((old, new))]
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    counts = sides[0].union(sides[1]).groupBy("feature", "number", "text").agg(
        F.count_if(F.col("side") == 0).alias("n0"), F.count_if(F.col("side") == 1).alias("n1"))
    counts = cut_lineage(counts.repartitionByRange("feature", "number", "text").withColumn("range", F.spark_partition_id()))

    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.where(present).groupBy("feature", "range").agg(F.sum("n0").alias("s0"), F.sum("n1").alias("s1")).select(
        "feature", "range", *[F.sum(f"s{i}").over(whole).alias(f"all{i}") for i in (0, 1)],
        *[F.coalesce(F.sum(f"s{i}").over(earlier), F.lit(0)).alias(f"before{i}") for i in (0, 1)])
    run = Window.partitionBy("feature", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    upto = [F.try_divide(F.col(f"before{i}") + F.sum(f"n{i}").over(run), F.col(f"all{i}")) for i in (0, 1)]
    own = [F.try_divide(F.col(f"n{i}"), F.col(f"all{i}")) for i in (0, 1)]
    gaps = counts.where(present).join(ranges, ["feature", "range"]).select(
        "feature", "number", F.abs(upto[0] - upto[1]).alias("upto"), F.abs(own[0] - own[1]).alias("own"))
    distances = gaps.groupBy("feature").agg(
        F.when(F.count("number") > 0, F.max("upto")).otherwise(F.sum("own") / 2).alias("distance"))

    totals = counts.groupBy("feature").agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in (0, 1)],
                                           *[F.coalesce(F.sum(F.when(~present, F.col(f"n{i}"))), F.lit(0)).alias(f"null{i}") for i in (0, 1)])
    features = old.sparkSession.createDataFrame([(c,) for c in [*numbers, *texts]], "feature string")
    rows = [F.coalesce(f"n{i}", F.lit(0)) for i in (0, 1)]
    shares = [F.try_divide(F.col(f"null{i}"), F.col(f"n{i}")) for i in (0, 1)]
    return features.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", rows[0].alias("n_old"), rows[1].alias("n_new"), shares[0].alias("old_null_share"),
        shares[1].alias("new_null_share"), "distance")
