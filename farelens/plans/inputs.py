"""The standard inputs every job starts from: cleaned train, drift and test trips.

* clean train trips: train-month deliveries cleaned in training mode
* clean drift trips: the drift month cleaned in training mode
* test trips: test-month deliveries cleaned in inference mode (every trip kept)

The SQL constants state the same inputs for DuckDB over tables registered
under their own names; the query SQL in the other plan modules builds on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.cleaning import clean_inference, clean_training
from farelens.sources.tables import TripTables


def tables(spark: SparkSession, folder: str) -> TripTables:
    return TripTables(spark, folder)


def clean_train_trips(t: TripTables) -> DataFrame:
    return clean_training(t.split_trips("train"))


def clean_trip_history(t: TripTables) -> DataFrame:
    """Trips of all months in the manifest, whatever their split, cleaned in training mode."""
    months = sorted({m for some in t.split_months().values() for m in some})
    return clean_training(t.trips().where(F.col("source_month").isin(months)))


def clean_drift_trips(t: TripTables) -> DataFrame:
    return clean_training(t.split_trips("drift"))


def test_trips(t: TripTables) -> DataFrame:
    return clean_inference(t.split_trips("test"))


def with_fare(df: DataFrame) -> DataFrame:
    return df.withColumn("fare", F.col("total_amount") - F.col("tip_amount"))


# Month labels of each manifest split.
SPLIT_MONTHS_SQL = """
split_months AS (
  SELECT DISTINCT split, printf('%04d-%02d', year, month) AS ym FROM month_targets
)"""

# One row per trip_id of the given split's deliveries (copies are identical rows).
_DISTINCT_SPLIT_SQL = """
{name}_raw AS (
  SELECT * FROM trips WHERE source_month IN (SELECT ym FROM split_months WHERE split = '{split}')
),
{name}_distinct AS (
  SELECT * FROM {name}_raw QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1
)"""

# Training-mode rules; rows failing any of them are dropped.
_TRAINING_RULES_SQL = """
  tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND total_amount IS NOT NULL AND tip_amount IS NOT NULL
  AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
  AND tpep_pickup_datetime >= TIMESTAMP '2023-12-01 00:00:00'
  AND tpep_dropoff_datetime >= tpep_pickup_datetime
  AND trip_distance >= 0
  AND total_amount > 0 AND total_amount < 500
  AND fare_amount >= 3 AND fare_amount < 500"""

_CLEAN_COLUMNS_SQL = """trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
    PULocationID, DOLocationID, coalesce(RatecodeID, 1) AS RatecodeID, payment_type,
    fare_amount, total_amount, tip_amount, source_month"""

# CTEs: split_months, clean_train (clean train trips).
CLEAN_TRAIN_SQL = (
    "WITH "
    + SPLIT_MONTHS_SQL
    + ","
    + _DISTINCT_SPLIT_SQL.format(name="train", split="train")
    + f""",
clean_train AS (
  SELECT {_CLEAN_COLUMNS_SQL} FROM train_distinct WHERE {_TRAINING_RULES_SQL}
)"""
)

# CTEs: clean_train plus clean_drift (the drift month, training mode) and test_trips (inference mode).
ALL_SPLITS_SQL = (
    CLEAN_TRAIN_SQL
    + ","
    + _DISTINCT_SPLIT_SQL.format(name="drift", split="drift")
    + f""",
clean_drift AS (
  SELECT {_CLEAN_COLUMNS_SQL} FROM drift_distinct WHERE {_TRAINING_RULES_SQL}
),"""
    + _DISTINCT_SPLIT_SQL.format(name="test", split="test")
    + f""",
test_trips AS (
  SELECT {_CLEAN_COLUMNS_SQL} FROM test_distinct
)"""
)

# CTEs: all of the above plus history (trips of all manifest months, training mode).
HISTORY_SQL = ALL_SPLITS_SQL + f""",
every_distinct AS (
  SELECT * FROM trips WHERE source_month IN (SELECT ym FROM split_months)
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1
),
history AS (
  SELECT {_CLEAN_COLUMNS_SQL} FROM every_distinct WHERE {_TRAINING_RULES_SQL}
)"""
