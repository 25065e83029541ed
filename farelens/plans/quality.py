"""Data-quality jobs over raw deliveries: suite reports, profiles, schema and size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import quality as q
from farelens.plans.inputs import SPLIT_MONTHS_SQL, tables


def validate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve checks on raw train-month trips, plus an overall verdict row."""
    return q.validation_report(tables(spark, folder).split_trips("train"))


# Each check as (name, column, violation predicate, kind, threshold), over rows of a table "r".
_CHECKS_SQL = """
checks AS (
  SELECT * FROM (VALUES
    (1, 'not_null', 'tpep_pickup_datetime', 'pass', 1.0),
    (2, 'not_null', 'tpep_dropoff_datetime', 'pass', 1.0),
    (3, 'pair_order', 'tpep_pickup_datetime, tpep_dropoff_datetime', 'order', 0.0),
    (4, 'not_null', 'PULocationID', 'pass', 1.0),
    (5, 'between', 'PULocationID', 'pass', 1.0),
    (6, 'not_null', 'DOLocationID', 'pass', 1.0),
    (7, 'between', 'DOLocationID', 'pass', 1.0),
    (8, 'between', 'trip_distance', 'pass', 1.0),
    (9, 'cash_tip', 'payment_type, tip_amount', 'rate', 0.005),
    (10, 'not_null', 'total_amount', 'pass', 1.0),
    (11, 'between', 'total_amount', 'pass', 1.0),
    (12, 'between', 'fare_amount', 'pass', 0.95)
  ) AS c(id, name, col, kind, threshold)
),
counts AS (
  SELECT {group_select} count(*) AS n,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS v1,
    count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS v2,
    count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS v3,
    count(*) FILTER (WHERE PULocationID IS NULL) AS v4,
    count(*) FILTER (WHERE NOT coalesce(PULocationID >= 1 AND PULocationID <= 265, false)) AS v5,
    count(*) FILTER (WHERE DOLocationID IS NULL) AS v6,
    count(*) FILTER (WHERE NOT coalesce(DOLocationID >= 1 AND DOLocationID <= 265, false)) AS v7,
    count(*) FILTER (WHERE NOT coalesce(trip_distance >= 0, false)) AS v8,
    count(*) FILTER (WHERE payment_type = 2 AND tip_amount > 0) AS v9,
    count(*) FILTER (WHERE total_amount IS NULL) AS v10,
    count(*) FILTER (WHERE NOT coalesce(total_amount >= 0, false)) AS v11,
    count(*) FILTER (WHERE NOT coalesce(fare_amount >= 3, false)) AS v12
  FROM r {group_by}
),
per_check AS (
  SELECT {group_cols} c.name, c.col AS "column", c.threshold,
    [v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12][c.id] AS violations, n, c.kind
  FROM counts, checks c
),
rated AS (
  SELECT *, CASE WHEN kind = 'pass' THEN 1.0 - violations / n ELSE violations / n END AS observed
  FROM per_check
)"""

VALIDATE_TRIPS_SQL = (
    "WITH "
    + SPLIT_MONTHS_SQL
    + """,
r AS (SELECT * FROM trips WHERE source_month IN (SELECT ym FROM split_months WHERE split = 'train')),"""
    + _CHECKS_SQL.format(group_select="", group_by="", group_cols="")
    + """,
report AS (
  SELECT name, "column",
    CASE WHEN kind = 'pass' THEN observed >= threshold WHEN kind = 'order' THEN violations = 0
         ELSE observed <= threshold END AS passed,
    observed, threshold
  FROM rated)
SELECT * FROM report
UNION ALL
SELECT 'all', NULL, bool_and(passed), NULL, NULL FROM report"""
)


def monthly_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve checks per delivery month, over every delivered row, in one grouped pass."""
    return q.monthly_quality(tables(spark, folder).trips())


MONTHLY_QUALITY_REPORT_SQL = (
    "WITH r AS (SELECT * FROM trips),"
    + _CHECKS_SQL.format(group_select="source_month,", group_by="GROUP BY source_month", group_cols="source_month,")
    + """
SELECT source_month, name, "column", violations, observed,
  CASE WHEN kind = 'pass' THEN observed >= threshold WHEN kind = 'order' THEN violations = 0
       ELSE observed <= threshold END AS passed
FROM rated"""
)


def profile_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column of raw train trips."""
    return q.profile_columns(tables(spark, folder).split_trips("train"))


_PROFILED = (
    ("VendorID", "bigint"), ("passenger_count", "double"), ("trip_distance", "double"), ("RatecodeID", "bigint"),
    ("PULocationID", "bigint"), ("DOLocationID", "bigint"), ("payment_type", "bigint"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("improvement_surcharge", "double"), ("total_amount", "double"), ("congestion_surcharge", "double"),
    ("Airport_fee", "double"), ("cbd_congestion_fee", "double"),
)

PROFILE_TRIP_COLUMNS_SQL = (
    "WITH "
    + SPLIT_MONTHS_SQL
    + """,
r AS (SELECT * FROM trips WHERE source_month IN (SELECT ym FROM split_months WHERE split = 'train'))
"""
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", '{t}' AS dtype, count({c}) AS count, avg({c}::DOUBLE) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c}::DOUBLE) AS min,
  quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
  quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM r"""
        for c, t in _PROFILED
    )
)


def narrow_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest type holding each trip column's values."""
    return q.narrow_types(tables(spark, folder).trips())


def check_trip_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Required trip columns are present and both trip times are timestamps.

    The schema is the one stored in the files, not the reader's declared one.
    """
    schema = spark.read.parquet(tables(spark, folder).path("trips")).schema
    return spark.createDataFrame(q.schema_checks(schema), "name string, column string, passed boolean, detail string")


def check_trip_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per delivered month, checked against inclusive bounds (at least one row)."""
    return q.row_count_check(tables(spark, folder).trips(["source_month"]))


CHECK_TRIP_ROW_COUNT_SQL = """
SELECT source_month, count(*) AS row_count, count(*) >= 1 AS passed FROM trips GROUP BY 1"""
