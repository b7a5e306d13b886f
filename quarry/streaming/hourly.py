"""Hourly aggregates of sensor documents, maintained incrementally and idempotently.

The stored table is keyed by ``(site, measurement, hour_utc)`` and partitioned by
day.  Every merged batch first records its own partial aggregate (documents and value
sum per key) in a batch log, as partitions named by the batch id; then the days it
touched are recomputed from the log and replaced in the current table.  Writing a
batch replaces exactly its own log partitions, so rerunning a batch that failed half-way
cannot count a document twice.  A batch's id is recorded last; a batch whose id is
recorded is complete, and merging that id again does nothing.  Batch ids belong to the
table: give each stream (each checkpoint folder) a table of its own.

The stream reads documents as they arrive, in any order and however late; each
micro-batch is merged under its (checkpointed) batch id, so a restart replays an
unfinished batch into the same partition.  No hour is ever closed: a late document
simply adds to its hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.timeseries import hour_floor
from quarry.sources.tables import AIR_READINGS

HOURLY_KEYS = ["site", "measurement", "hour_utc"]
MERGED_SCHEMA = "batch_id long"
#: Stored tables are read with their schemas: batches without usable documents leave them empty.
TOTALS_SCHEMA = "site long, measurement string, hour_utc timestamp_ntz, n_readings long, value_sum double"
LOG_SCHEMA = f"{TOTALS_SCHEMA}, day date, batch_id long"
CURRENT_SCHEMA = f"{TOTALS_SCHEMA}, mean_value double, day date"
MEASUREMENT_VALUES = {"P1": "p1", "P2": "p2", "temperature": "temperature", "humidity": "humidity"}


def document_value() -> F.Column:
    """The value of the column named by the document's measurement."""
    m = F.col("metadata.measurement")
    expr = None
    for name, col in MEASUREMENT_VALUES.items():
        expr = F.when(m == name, F.col(col)) if expr is None else expr.when(m == name, F.col(col))
    return expr


def hourly_partials(docs: DataFrame) -> DataFrame:
    """Documents and value sum per (site, measurement, UTC hour); unusable documents skipped."""
    flat = docs.select(F.col("metadata.site").alias("site"), F.col("metadata.measurement").alias("measurement"),
                       hour_floor("ts").alias("hour_utc"), document_value().alias("value"))
    usable = flat.where(F.col("site").isNotNull() & F.col("measurement").isNotNull() & F.col("value").isNotNull())
    return usable.groupBy(*HOURLY_KEYS).agg(F.count(F.lit(1)).alias("n_readings"), F.sum("value").alias("value_sum"))


def _log_dir(table_dir: str) -> str:
    return os.path.join(table_dir, "batches")


def _current_dir(table_dir: str) -> str:
    return os.path.join(table_dir, "current")


def _merged_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids of the complete batches; the record is created empty where there is none yet."""
    path = os.path.join(table_dir, "merged")
    spark.createDataFrame([], MERGED_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(MERGED_SCHEMA).parquet(path)


def merge_partials(partials: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge one batch's partial aggregate into the keyed hourly table, unless its id is merged already.

    1. The partials are written to the batch log as the partitions ``(day, batch_id)``
       of this batch, replacing them if the batch ran before.
    2. For every day the batch touched, the current table's rows are recomputed as the
       per-key totals over the log and that day's partition is replaced.
    3. The batch id is recorded as merged.
    Replaying an unfinished batch rewrites the same log partitions and recomputes the same totals,
    so it can never count a document twice; untouched days are not rewritten.
    """
    spark = partials.sparkSession
    if not _merged_ids(spark, table_dir).where(F.col("batch_id") == int(batch_id)).isEmpty():
        return
    logged = partials.withColumn("day", F.to_date("hour_utc")).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    # One file per day partition: a batch's partials and a day's totals are small.
    (logged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(_log_dir(table_dir)))
    log = spark.read.schema(LOG_SCHEMA).parquet(_log_dir(table_dir))
    touched = log.where(F.col("batch_id") == int(batch_id)).select("day").distinct()
    totals = log.join(touched, "day", "left_semi").groupBy(*HOURLY_KEYS, "day").agg(
        F.sum("n_readings").cast("bigint").alias("n_readings"), F.sum("value_sum").alias("value_sum"))
    current = totals.withColumn("mean_value", F.col("value_sum") / F.col("n_readings"))
    (current.select(*HOURLY_KEYS, "n_readings", "value_sum", "mean_value", "day").repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
     .parquet(_current_dir(table_dir)))
    (spark.range(int(batch_id), int(batch_id) + 1, numPartitions=1).toDF("batch_id")
     .write.mode("append").parquet(os.path.join(table_dir, "merged")))


def merge_documents(docs: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge a batch of raw documents into the hourly table; rerunning a batch id changes nothing."""
    merge_partials(hourly_partials(docs), table_dir, batch_id)


def merged_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Ids of the batches merged so far."""
    return sorted({row.batch_id for row in _merged_ids(spark, table_dir).collect()})


def hourly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current hourly table, one row per (site, measurement, hour_utc)."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(_current_dir(table_dir)).select(*HOURLY_KEYS, "n_readings", "value_sum", "mean_value")


def start_hourly_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream documents from ``source_dir`` (Parquet files as they land) into the hourly table.

    Progress is checkpointed in ``checkpoint_dir``; stopping and restarting resumes
    from the last committed batch, and a batch that did not commit is replayed into
    its own partition.
    """
    reader = spark.readStream.schema(AIR_READINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    docs = reader.parquet(source_dir)
    # Each micro-batch is aggregated on its own and merged additively: the stored table
    # is the state, so no hour has to be held open in a state store.
    writer = (docs.writeStream.outputMode("append")
              .foreachBatch(lambda batch, batch_id: merge_documents(batch, table_dir, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
