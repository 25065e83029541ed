"""Cleaning jobs: cleaned train and test tables, the cleaning funnel, and monitoring prep.

Jobs that store a table write it under a new folder below the session's
working root, partitioned by delivery month, and return the stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import cleaning as cl
from farelens.operators.quality import validation_report
from farelens.plans.inputs import ALL_SPLITS_SQL, CLEAN_TRAIN_SQL, SPLIT_MONTHS_SQL, tables
from farelens.session import run_folder
from farelens.sources.tables import PICKUP


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store a table as Parquet and return it read back from storage.

    The rows of a partition are brought together first, in tasks of even size, so that the number of files
    follows from the bytes and not from the number of tasks.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def clean_training_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw train trips, count the funnel, and store the training-mode cleaned table.

    The validation report and the funnel are stored beside the cleaned table;
    failed checks are reported, never raised.
    """
    t = tables(spark, folder)
    raw = t.split_trips("train")
    out = run_folder(spark, "clean_train")
    validation_report(raw).write.mode("overwrite").parquet(os.path.join(out, "validation"))
    cl.cleaning_funnel(raw).write.mode("overwrite").parquet(os.path.join(out, "funnel"))
    return write_table(cl.clean_training(raw), os.path.join(out, "trips"), ["source_month"])


CLEAN_TRAINING_TRIPS_SQL = CLEAN_TRAIN_SQL + "\nSELECT * FROM clean_train"


def clean_inference_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Store the test months' trips in inference mode: one row per trip, none dropped."""
    t = tables(spark, folder)
    out = run_folder(spark, "clean_test")
    return write_table(cl.clean_inference(t.split_trips("test")), os.path.join(out, "trips"), ["source_month"])


CLEAN_INFERENCE_TRIPS_SQL = ALL_SPLITS_SQL + "\nSELECT * FROM test_trips"


def default_fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store every split's trips, and count the missing values that defaults replaced.

    One row per split of the manifest and column with a default. The counts are taken while the cleaned
    tables are written. Test trips are cleaned in inference mode, the others in training mode.
    """
    t = tables(spark, folder)
    out = run_folder(spark, "clean_splits")
    rows = []
    for split in sorted(t.split_months()):
        cleaned, fills = cl.clean_and_count_fills(t.split_trips(split), training=split != "test")
        write_table(cleaned, os.path.join(out, split), ["source_month"])
        counts = fills.get
        n = counts["rows_in"]
        rows += [(split, c, n, counts[c], 100.0 * counts[c] / n if n else None) for c in cl.FILL_DEFAULTS]
    return spark.createDataFrame(rows, "split string, column string, rows_in bigint, filled bigint, filled_pct double")


DEFAULT_FILL_COUNTS_SQL = "WITH " + SPLIT_MONTHS_SQL + """,
d AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1),
r AS (SELECT split, d.* FROM d JOIN split_months ON source_month = ym
      WHERE split = 'test' OR (tpep_pickup_datetime >= TIMESTAMP '2023-12-01 00:00:00' AND tpep_dropoff_datetime IS NOT NULL
        AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
        AND total_amount IS NOT NULL AND tip_amount IS NOT NULL)),
c AS (SELECT split, 'RatecodeID' AS "column", count(*) AS n, count(*) - count(RatecodeID) AS filled FROM r GROUP BY 1
      UNION ALL SELECT split, 'store_and_fwd_flag', count(*), count(*) - count(store_and_fwd_flag) FROM r GROUP BY 1
      UNION ALL SELECT split, 'Airport_fee', count(*), count(*) - count(Airport_fee) FROM r GROUP BY 1)
SELECT split, "column", n AS rows_in, filled, 100.0 * filled / n AS filled_pct FROM c"""


def quarantine_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Store the train trips that cleaning rejects, as delivered, with every rule that each of them breaks."""
    rejected = tables(spark, folder).split_trips("train").where(F.size(cl.broken_rules()) > 0)
    one = cl.dedupe_copies(rejected).withColumn("broken_rules", cl.broken_rules())
    stored = write_table(one, os.path.join(run_folder(spark, "quarantine"), "trips"), ["source_month"])
    return stored.select("trip_id", "VendorID", "source_month", "broken_rules")


QUARANTINE_REJECTED_TRIPS_SQL = "WITH " + SPLIT_MONTHS_SQL + """,
d AS (SELECT * FROM trips WHERE source_month IN (SELECT ym FROM split_months WHERE split = 'train')
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1),
r AS (SELECT trip_id, VendorID, source_month, list_filter([
    CASE WHEN tpep_pickup_datetime < TIMESTAMP '2023-12-01 00:00:00' THEN 'before_floor' END,
    CASE WHEN fare_amount < 3 OR fare_amount >= 500 THEN 'fare_range' END,
    CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL OR PULocationID IS NULL
           OR DOLocationID IS NULL OR payment_type IS NULL OR fare_amount IS NULL OR total_amount IS NULL OR tip_amount IS NULL
         THEN 'missing_value' END,
    CASE WHEN trip_distance < 0 THEN 'negative_distance' END,
    CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'time_order' END,
    CASE WHEN total_amount <= 0 OR total_amount >= 500 THEN 'total_range' END], lambda x: x IS NOT NULL) AS broken_rules FROM d)
SELECT * FROM r WHERE len(broken_rules) > 0"""


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each training rule, in order, over raw train-month rows."""
    return cl.cleaning_funnel(tables(spark, folder).split_trips("train"))


CLEANING_FUNNEL_SQL = "WITH " + SPLIT_MONTHS_SQL + """,
raw AS (SELECT * FROM trips WHERE source_month IN (SELECT ym FROM split_months WHERE split = 'train')),
d AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1),
tagged AS (
  SELECT CASE
    WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL
         OR PULocationID IS NULL OR DOLocationID IS NULL OR total_amount IS NULL OR tip_amount IS NULL THEN 2
    WHEN tpep_pickup_datetime < TIMESTAMP '2023-12-01 00:00:00' THEN 3
    WHEN payment_type IS NULL OR fare_amount IS NULL THEN 4
    WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 5
    WHEN trip_distance < 0 THEN 6
    WHEN NOT (total_amount > 0 AND total_amount < 500 AND fare_amount >= 3 AND fare_amount < 500) THEN 7
    END AS step
  FROM d),
steps AS (
  SELECT * FROM (VALUES (1, 'duplicate_copy'), (2, 'critical_null'), (3, 'before_floor'), (4, 'remaining_null'),
                        (5, 'time_order'), (6, 'negative_distance'), (7, 'monetary')) AS s(step, rule)),
dropped AS (
  SELECT s.step, s.rule,
    CASE WHEN s.step = 1 THEN (SELECT count(*) FROM raw) - (SELECT count(*) FROM d)
         ELSE (SELECT count(*) FROM tagged t WHERE t.step = s.step) END AS dropped
  FROM steps s),
flow AS (
  SELECT step, rule, dropped,
    (SELECT count(*) FROM raw) - coalesce(sum(dropped) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_in
  FROM dropped)
SELECT CAST(step AS INTEGER) AS step, rule, rows_in, dropped, rows_in - dropped AS rows_out FROM flow"""


def clean_monitoring_months(spark: SparkSession, folder: str, sort_by_pickup: bool = False) -> DataFrame:
    """Prepare all delivered trips for monthly monitoring, store them, and count trips per pickup month.

    Rows are sorted by pickup only when asked, since a global sort is a full
    range shuffle.
    """
    t = tables(spark, folder)
    kept = cl.clean_monitoring(t.trips())
    out = run_folder(spark, "monitoring")
    if sort_by_pickup:
        kept = kept.orderBy(PICKUP, "trip_id")
    stored = write_table(kept, os.path.join(out, "trips"))
    return cl.monitoring_months(stored)


CLEAN_MONITORING_MONTHS_SQL = """
WITH d AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips FROM d
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND total_amount IS NOT NULL
  AND tip_amount IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
GROUP BY 1"""
