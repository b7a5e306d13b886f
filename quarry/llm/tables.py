"""Intermediate tables in the shared folder.

A table that several later steps read is written once as Parquet below
``spark.checkpoint.dir``.  Any executor can read it again, so the loss of one costs no
more than its running tasks, and the shuffles behind the table are not needed any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir

#: A key with more than this part of all rows is dealt to several tasks.
HOT_SHARE = 1000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and return the table read back.

    Its shuffle files go as soon as it is written, which bounds the disk that a job of
    several steps takes.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def joined_evenly(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with ``others``, which has each ``key`` once, where many rows may share a key.

    Keys with over a thousandth of all rows, of which there are under a thousand, are
    dealt out: their rows by a hash, with a copy of the other side's row for each part.
    ``rows`` is read twice, so it should be a stored table.
    """
    total = rows.count()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * HOT_SHARE > total)
    hot = F.broadcast(counts.select(key, F.ceil(F.col("n") * HOT_SHARE / max(total, 1)).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("part", F.pmod(F.xxhash64(*rows.columns), parts)).drop("parts")
    copies = others.join(hot, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    return dealt.join(copies, [key, "part"]).drop("part")
