"""Online PM2.5 forecasting: keep the hourly series current and re-forecast as documents arrive.

Each micro-batch of site documents is reduced to per-hour sums and counts and merged
into a stored hour table under its batch id (idempotent, as in
``quarry.streaming.hourly``).  The regular series is then rebuilt from the stored
hours and every test hour is re-forecast walking forward, so a late document that
changes an earlier hour also changes every forecast that used it.

The forecasts table is keyed by hour.  Each batch adds only the hours that it changes, as
a partition named by its id, and an hour's latest row counts.  So the table can be read at
any time, also while a batch is written, and a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.timeseries import hour_floor, index_series, local_time, regular_hourly, train_count
from quarry.sources.tables import AIR_READINGS

SERIES_KEYS = ["site", "measurement"]
HOURS_SCHEMA = "site long, measurement string, hour_local timestamp_ntz, n long, total double, batch_id long"
#: ``tested`` is false once an hour has left the forecast hours, as the series grows.
CHANGES_SCHEMA = "hour_local timestamp_ntz, actual double, forecast double, tested boolean, batch_id long"


def _site_hours(docs: DataFrame, site: int, measurement: str, zone: str, outlier_limit: float) -> DataFrame:
    value_col = "p2" if measurement == "P2" else "p1"
    kept = docs.where((F.col("metadata.site") == site) & (F.col("metadata.measurement") == measurement)
                      & F.col(value_col).isNotNull() & (F.col(value_col) < outlier_limit))
    return kept.groupBy(F.col("metadata.site").alias("site"), F.col("metadata.measurement").alias("measurement"),
                        hour_floor(local_time("ts", zone)).alias("hour_local")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value_col).alias("total"))


def merge_hours(docs: DataFrame, hours_dir: str, batch_id: int, site: int, measurement: str, zone: str,
                outlier_limit: float) -> None:
    """Store one batch's per-hour sums and counts as the partition ``batch_id``."""
    (_site_hours(docs, site, measurement, zone, outlier_limit).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(hours_dir))


def current_series(spark: SparkSession, hours_dir: str) -> DataFrame:
    """The regular hourly series rebuilt from every merged batch."""
    parts = spark.read.schema(HOURS_SCHEMA).parquet(hours_dir)
    means = parts.groupBy(*SERIES_KEYS, "hour_local").agg((F.sum("total") / F.sum("n")).alias("v"))
    return regular_hourly(means, SERIES_KEYS, "hour_local", "v", "hourly_value")


def forecasts_table(spark: SparkSession, forecasts_dir: str, before_batch: int | None = None) -> DataFrame:
    """The current forecasts, one row per test hour; or those before a batch."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(forecasts_dir)
    if before_batch is not None:
        changes = changes.where(F.col("batch_id") < before_batch)
    latest = changes.groupBy("hour_local").agg(
        F.max_by(F.struct("actual", "forecast", "tested"), "batch_id").alias("latest"))
    return latest.where("latest.tested").select("hour_local", "latest.actual", "latest.forecast")


def refresh_forecasts(spark: SparkSession, hours_dir: str, forecasts_dir: str, batch_id: int, order: int = 26,
                      train_fraction: float = 0.9) -> None:
    """Re-forecast every test hour of the current series and upsert the hours that change."""
    from quarry.models.autoregression import walk_forward

    series = index_series(current_series(spark, hours_dir), SERIES_KEYS, "hour_local")
    wf = walk_forward(series, SERIES_KEYS, "hour_local", "hourly_value", order,
                      train_count(F.col("n"), train_fraction))
    spark.createDataFrame([], CHANGES_SCHEMA).write.mode("ignore").partitionBy("batch_id").parquet(forecasts_dir)
    new = wf.select("hour_local", F.struct("actual", "forecast").alias("new"))
    old = forecasts_table(spark, forecasts_dir, batch_id).select("hour_local", F.struct("actual", "forecast").alias("old"))
    changed = new.join(old, "hour_local", "full_outer").where(~F.col("new").eqNullSafe(F.col("old")))
    (changed.select("hour_local", "new.actual", "new.forecast", F.col("new").isNotNull().alias("tested"),
                    F.lit(int(batch_id)).cast("long").alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(forecasts_dir))


def start_forecast_stream(spark: SparkSession, source_dir: str, hours_dir: str, forecasts_dir: str,
                          checkpoint_dir: str, site: int = 11, measurement: str = "P2",
                          zone: str = "Africa/Dar_es_Salaam", outlier_limit: float = 100.0, order: int = 26,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream site documents into the hour table and keep the forecasts table current."""
    reader = spark.readStream.schema(AIR_READINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    docs = reader.parquet(source_dir).where(
        (F.col("metadata.site") == site) & (F.col("metadata.measurement") == measurement))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_hours(batch, hours_dir, batch_id, site, measurement, zone, outlier_limit)
        refresh_forecasts(batch.sparkSession, hours_dir, forecasts_dir, batch_id, order)

    writer = docs.writeStream.outputMode("append").foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
