"""Streaming pipelines over trip and quote files arriving in a landing folder.

Each pipeline reads new files with an explicit schema, keeps its progress in
a checkpoint folder, and writes to a sink that is exactly-once across
restarts: the file sink's own log for appended rows, and an idempotent
overwrite of the whole result table for aggregates in complete mode.

Re-sent copies are removed with streaming de-duplication on the record id.
Copies may arrive arbitrarily late, so the de-duplication state keeps every
id seen; with the RocksDB state store that state lives on executor disks,
partitioned by id, and is restored from the checkpoint after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.operators.cleaning import CLEAN_COLUMNS, FILL_DEFAULTS, fill_defaults, pickup_month, training_keep
from farelens.operators.quality import check_struct, trip_checks
from farelens.sources.tables import PICKUP, QUOTE_SCHEMA, TRIP_SCHEMA, nan_to_null

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Bytes of new files taken into one batch; a larger file is a batch of its own.
BATCH_BYTES = 2 * 1024**3


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on executor disks) unless another provider was chosen.

    De-duplication state grows with the number of distinct ids, which the
    default heap-backed provider would hold in executor memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def read_trip_stream(spark: SparkSession, path: str, pattern: str = "*.parquet", bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """New trip files of a folder as a stream, in file order, with the trip schema.

    ``path`` is a folder or a pattern of files and folders.
    """
    stream = (
        spark.readStream.schema(TRIP_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(path)
    )
    return nan_to_null(stream)


def read_quote_stream(spark: SparkSession, path: str, pattern: str = "*.parquet", bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    stream = (
        spark.readStream.schema(QUOTE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(path)
    )
    return nan_to_null(stream)


def clean_stream(trips: DataFrame, months: list[str]) -> DataFrame:
    """Training-mode cleaning of a trip stream restricted to ``months``, one row per trip id ever."""
    kept = trips.where(F.col("source_month").isin(months) & training_keep()).select(*CLEAN_COLUMNS)
    return fill_defaults(kept.dropDuplicates(["trip_id"]), {"RatecodeID": FILL_DEFAULTS["RatecodeID"]})


def monthly_fare_stream(trips: DataFrame) -> DataFrame:
    """Per pickup month of clean trips: count, mean fare, mean distance and total fare, updated as rows arrive."""
    kept = trips.where(training_keep()).select("trip_id", PICKUP, "trip_distance", "total_amount", "tip_amount")
    distinct = kept.dropDuplicates(["trip_id"])
    fare = F.col("total_amount") - F.col("tip_amount")
    return distinct.groupBy(pickup_month().alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(fare).alias("mean_fare"), F.avg("trip_distance").alias("mean_distance"),
        F.sum(fare).alias("total_fare"),
    )


def quality_count_stream(trips: DataFrame) -> DataFrame:
    """Running row and violation counts of the trip checks per delivery month."""
    checks = trip_checks()
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(c.violated).alias(f"_v{i}") for i, c in enumerate(checks)]
    return trips.groupBy("source_month").agg(*aggs)


def quality_report_from_counts(counts: DataFrame) -> DataFrame:
    """Turn running counts into report rows, with the same rates and verdicts as the batch report."""
    structs = [check_struct(c, F.col("_n"), F.col(f"_v{i}")) for i, c in enumerate(trip_checks())]
    return counts.select("source_month", F.inline(F.array(*structs))).select(
        "source_month", "name", "column", "violations", "observed", "passed"
    )


def append_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files; the sink's log makes each batch land exactly once."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def overwrite_table(df: DataFrame, path: str, checkpoint: str, transform=None, available_now: bool = True) -> StreamingQuery:
    """Keep a complete aggregate in a Parquet table, replaced as a whole at every batch (idempotent)."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(path)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery, timeout: float | None = None) -> None:
    """Wait until an available-now query has processed every file present at its start."""
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
