"""Pollution episodes of every site, kept current as sensor documents arrive.

An episode is a run of consecutive hours whose PM2.5 level exceeds a limit.  Each
micro-batch adds its hourly sums to a log, as a partition named by its id; the series of
the sites that it touches are then rebuilt and their episodes compared with the stored ones.
A late document may start, stretch, split, join or end episodes, at any time of the past.

Only differences are stored, also as a partition named by the batch: new and changed
episodes, and marks for those that no longer exist.  An episode's latest row counts.  A batch
that stopped half-way writes the same partitions again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.timeseries import hour_floor, local_time, regular_hourly
from quarry.plans.air_quality import LOCAL_ZONE, PM25_MEASUREMENT, series_readings
from quarry.sources.tables import AIR_READINGS

POLLUTED_ABOVE = 35.0
#: A level must exceed the limit by more than this: means of the same values vary with their order.
ROUNDING = 1e-6
HOURS_SCHEMA = "site long, hour_local timestamp_ntz, n long, total double, batch_id long"
EPISODE = ["end_local", "n_hours", "peak", "mean_value", "is_open"]
#: ``exists`` is false once late documents have undone an episode.
CHANGES_SCHEMA = ("site long, start_local timestamp_ntz, end_local timestamp_ntz, n_hours long, peak double, "
                  "mean_value double, is_open boolean, exists boolean, batch_id long")


def _store(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows as its own partition, in place of those of an earlier try."""
    (rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder))


def pollution_episodes(series: DataFrame, limit: float = POLLUTED_ABOVE) -> DataFrame:
    """Runs of hours above ``limit`` in regular hourly series (site, hour_local, hourly_value).

    Polluted hours of a run share the number of clean hours before them.  An episode is open
    if it holds the last hour of its series.
    """
    site = Window.partitionBy("site")
    polluted = F.col("hourly_value") > limit + ROUNDING
    marked = series.withColumn("polluted", polluted).withColumn("last_hour", F.max("hour_local").over(site)).withColumn(
        "clean_before", F.count_if(~F.col("polluted")).over(site.orderBy("hour_local").rowsBetween(Window.unboundedPreceding, 0)))
    return marked.where("polluted").groupBy("site", "clean_before").agg(
        F.min("hour_local").alias("start_local"), F.max("hour_local").alias("end_local"), F.count(F.lit(1)).alias("n_hours"),
        F.max("hourly_value").alias("peak"), F.avg("hourly_value").alias("mean_value"),
        F.bool_or(F.col("hour_local") == F.col("last_hour")).alias("is_open")).drop("clean_before")


def episodes_table(spark: SparkSession, episodes_dir: str, before_batch: int | None = None) -> DataFrame:
    """The current episodes, one row per site and start; or those before a batch."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(episodes_dir)
    if before_batch is not None:
        changes = changes.where(F.col("batch_id") < before_batch)
    latest = changes.groupBy("site", "start_local").agg(F.max_by(F.struct(*EPISODE, "exists"), "batch_id").alias("latest"))
    return latest.where("latest.exists").select("site", "start_local", *[f"latest.{name}" for name in EPISODE])


def merge_episodes(docs: DataFrame, hours_dir: str, episodes_dir: str, batch_id: int, limit: float = POLLUTED_ABOVE) -> None:
    """Add a batch of documents to the hours, and store what it changes in the episodes."""
    spark = docs.sparkSession
    usable = series_readings(docs.where(F.col("metadata.measurement") == PM25_MEASUREMENT))
    _store(usable.groupBy("site", hour_floor(local_time("ts", LOCAL_ZONE)).alias("hour_local")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")), hours_dir, batch_id)

    hours = spark.read.schema(HOURS_SCHEMA).parquet(hours_dir).where(F.col("batch_id") <= int(batch_id))
    touched = hours.where(F.col("batch_id") == int(batch_id)).select("site").distinct()
    means = hours.join(touched, "site", "left_semi").groupBy("site", "hour_local").agg((F.sum("total") / F.sum("n")).alias("mean"))
    now = pollution_episodes(regular_hourly(means, ["site"], "hour_local", "mean", "hourly_value"), limit)

    spark.createDataFrame([], CHANGES_SCHEMA).write.mode("ignore").partitionBy("batch_id").parquet(episodes_dir)
    before = episodes_table(spark, episodes_dir, int(batch_id)).join(touched, "site", "left_semi")
    new, old = (df.select("site", "start_local", F.struct(*EPISODE).alias(name)) for df, name in ((now, "new"), (before, "old")))
    changed = new.join(old, ["site", "start_local"], "full_outer").where(~F.col("new").eqNullSafe(F.col("old")))
    _store(changed.select("site", "start_local", *[f"new.{name}" for name in EPISODE], F.col("new").isNotNull().alias("exists")),
           episodes_dir, batch_id)


def start_episode_stream(spark: SparkSession, source_dir: str, hours_dir: str, episodes_dir: str, checkpoint_dir: str,
                         limit: float = POLLUTED_ABOVE, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Stream documents from ``source_dir`` into the episode table.

    Progress is kept in ``checkpoint_dir``; a restart goes on with the first unfinished batch.
    The stored folders belong to one stream and one limit.
    """
    reader = spark.readStream.schema(AIR_READINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source_dir).writeStream.outputMode("append")
              .foreachBatch(lambda batch, batch_id: merge_episodes(batch, hours_dir, episodes_dir, batch_id, limit))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
