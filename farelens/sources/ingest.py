"""Monthly ingest of trip deliveries into a stored trip table, driven by a month manifest.

The store is partitioned by split and month. A month counts as held only
once its partition is complete and a row for it is in the store's ingest
log, so a run that stops half-way leaves nothing that a later run trusts:
the next run rewrites that month's partition (dynamic partition overwrite)
and only then logs it. Re-sent copies are stored once per trip id.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from farelens.operators.cleaning import dedupe_copies
from farelens.sources.tables import month_label

LOG_SCHEMA = "split string, year int, month int, source_month string, rows_stored bigint, stored_at timestamp_ntz"


def held_months(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(store, "_ingest_log"))
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def ingest_months(spark: SparkSession, manifest: DataFrame, trips: DataFrame, store: str, dry_run: bool = False) -> DataFrame:
    """Load delivered manifest months not yet held; report coverage per manifest row.

    Returns split, year, month, rows_delivered, distinct_trips and status
    ('loaded', 'present' or 'missing'). With ``dry_run`` nothing is written
    and the status says what a real run would do.
    """
    targets = manifest.select("split", "year", "month", month_label(F.col("year"), F.col("month")).alias("source_month")).distinct()
    months = [r["source_month"] for r in targets.select("source_month").distinct().collect()]
    delivered = trips.where(F.col("source_month").isin(months))
    coverage = delivered.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows_delivered"), F.count_distinct("trip_id").alias("distinct_trips")
    )
    held = held_months(spark, store).select("source_month").distinct().withColumn("_held", F.lit(True))
    report = (
        targets.join(coverage, "source_month", "left").join(held, "source_month", "left")
        .select(
            "split", "year", "month", "source_month",
            F.coalesce("rows_delivered", F.lit(0)).cast("bigint").alias("rows_delivered"),
            F.coalesce("distinct_trips", F.lit(0)).cast("bigint").alias("distinct_trips"),
            F.coalesce("_held", F.lit(False)).alias("_held"),
        )
    )
    plan = report.collect()
    to_load = [r for r in plan if not r["_held"] and r["rows_delivered"] > 0]
    if to_load and not dry_run:
        load_months = [r["source_month"] for r in to_load]
        split_of = F.create_map(*[x for r in to_load for x in (F.lit(r["source_month"]), F.lit(r["split"]))])
        rows = (
            dedupe_copies(trips.where(F.col("source_month").isin(load_months)), together="source_month")
            .withColumn("split", F.element_at(split_of, F.col("source_month")))
            .withColumn("year", F.substring("source_month", 1, 4).cast("int"))
            .withColumn("month", F.substring("source_month", 6, 2).cast("int"))
        )
        (
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("split", "year", "month").parquet(os.path.join(store, "trips"))
        )
        now = dt.datetime.now()
        log = [(r["split"], r["year"], r["month"], r["source_month"], r["distinct_trips"], now) for r in to_load]
        spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(store, "_ingest_log"))

    def status(r) -> str:
        if r["_held"]:
            return "present"
        if r["rows_delivered"] == 0:
            return "missing"
        return "loaded"

    out = [(r["split"], r["year"], r["month"], r["rows_delivered"], r["distinct_trips"], status(r)) for r in plan]
    return spark.createDataFrame(
        out, "split string, year int, month int, rows_delivered bigint, distinct_trips bigint, status string"
    )
