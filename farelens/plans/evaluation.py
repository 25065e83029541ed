"""Error-analysis jobs that use the tariff estimate as a stand-in predictor.

Because the estimate is a fixed rule, every result here is determined by the
data and can be stated in SQL; the same operators serve fitted models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.stats import computed_once
from farelens.operators import evaluation as ev
from farelens.operators import features as ft
from farelens.plans.features import zone_attributes, tariff_sql_over
from farelens.plans.inputs import ALL_SPLITS_SQL, clean_drift_trips, clean_train_trips, tables, test_trips
from farelens.sources.tables import PICKUP, TripTables

_NEEDED = (PICKUP, "trip_distance", "PULocationID", "DOLocationID")


def tariff_predictions(t: TripTables, trips: DataFrame) -> DataFrame:
    """Trips with a label and every input of the estimate, and the estimate as prediction."""
    dim, small = zone_attributes(t)
    labelled = ft.with_label(trips).where(F.col(ft.LABEL).isNotNull())
    for c in _NEEDED:
        labelled = labelled.where(F.col(c).isNotNull())
    est = ft.with_tariff(ft.with_zones(ft.with_calendar(labelled), dim, small=small))
    return est.select(
        "trip_id", PICKUP, "trip_distance", "PULocationID", "DOLocationID",
        F.col(ft.LABEL).alias("actual"), F.col("est_total_fare_without_tolls").alias("predicted"),
    )


def tariff_errors(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return ev.with_errors(tariff_predictions(t, test_trips(t)))


def row_errors(spark: SparkSession, folder: str) -> DataFrame:
    # The distance quartiles are found first, so the rows are needed more than once.
    return ev.with_segments(computed_once(tariff_errors(spark, folder)), PICKUP)


def row_error_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trip error of the tariff estimate on test trips, with segment labels."""
    return row_errors(spark, folder).select(
        "trip_id", "actual", "predicted", "abs_error", "pct_error", *ev.SEGMENT_COLUMNS
    )


_ROW_ERRORS_SQL = ALL_SPLITS_SQL + """,
scored AS (SELECT * FROM test_trips WHERE total_amount - tip_amount IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
           AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)""" + tariff_sql_over(
    "scored"
) + """,
errs AS (
  SELECT trip_id, total_amount - tip_amount AS actual, est_total_fare_without_tolls AS predicted,
         abs(total_amount - tip_amount - est_total_fare_without_tolls) AS abs_error,
         CASE WHEN total_amount - tip_amount >= 1
              THEN 100.0 * abs(total_amount - tip_amount - est_total_fare_without_tolls) / (total_amount - tip_amount) END AS pct_error,
         pickup_hour, day_of_week, PULocationID, trip_distance
  FROM tariffed),
edges AS (SELECT quantile_cont(trip_distance, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM errs),
labelled AS (
  SELECT trip_id, actual, predicted, abs_error, pct_error,
    CASE WHEN pickup_hour IN (7, 8, 9, 16, 17, 18, 19) THEN 'Rush Hour' ELSE 'Off-Peak' END AS rush_hour_label,
    ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][day_of_week + 1] AS day_name,
    CASE WHEN PULocationID IN (1, 132, 138) THEN 'Airport' ELSE 'Non-Airport' END AS trip_type,
    CASE WHEN trip_distance >= e[1] AND trip_distance <= e[2] THEN 'Q1 (short)'
         WHEN trip_distance > e[2] AND trip_distance <= e[3] THEN 'Q2'
         WHEN trip_distance > e[3] AND trip_distance <= e[4] THEN 'Q3'
         WHEN trip_distance > e[4] AND trip_distance <= e[5] THEN 'Q4 (long)' END AS distance_bucket,
    CASE WHEN pickup_hour < 6 THEN 'Overnight' WHEN pickup_hour IN (7, 8, 9, 16, 17, 18, 19) THEN 'Rush Hour'
         ELSE 'Off-Peak' END AS time_of_day
  FROM errs, edges)"""

ROW_ERROR_SEGMENTS_SQL = _ROW_ERRORS_SQL + "\nSELECT * FROM labelled"


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, p90 and max absolute error and mean percent error of the tariff estimate."""
    return ev.error_summary(computed_once(tariff_errors(spark, folder).select("abs_error", "pct_error")))


ERROR_SUMMARY_SQL = _ROW_ERRORS_SQL + """
SELECT count(*) AS n, avg(abs_error) AS mean_abs_error, quantile_cont(abs_error, 0.5) AS median_abs_error,
       quantile_cont(abs_error, 0.9) AS p90_abs_error, max(abs_error) AS max_abs_error, avg(pct_error) AS mean_pct_error
FROM labelled"""


def error_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """MAE and trip count for every value of the five segment columns, worst first within a segment."""
    return ev.order_segments(ev.error_by_segment(row_errors(spark, folder)))


ERROR_BY_SEGMENT_SQL = _ROW_ERRORS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS segment, {c} AS value, count(*) AS n, avg(abs_error) AS mae FROM labelled WHERE {c} IS NOT NULL GROUP BY 2"
    for c in ev.SEGMENT_COLUMNS
)


def error_histogram_by_segment(spark: SparkSession, folder: str, segment: str = "time_of_day") -> DataFrame:
    """Density of absolute error capped at 100, in 40 bins shared by all values of a segment column."""
    return ev.error_histogram(row_errors(spark, folder), segment)


ERROR_HISTOGRAM_BY_SEGMENT_SQL = _ROW_ERRORS_SQL + """,
f AS (SELECT time_of_day AS value, least(abs_error, 100.0) AS v FROM labelled),
st AS (SELECT min(v) AS mn, (max(v) - min(v)) / 40 AS w FROM f),
per AS (SELECT value, count(*) AS n FROM f GROUP BY 1),
grid AS (SELECT per.value, CAST(range AS INTEGER) AS bin, mn + (range - 1) * w AS lo, mn + range * w AS hi, w, n
         FROM per, st, range(1, 41)),
cnt AS (SELECT value, least(greatest(CAST(floor((v - mn) / w) AS INTEGER) + 1, 1), 40) AS bin, count(*) AS c
        FROM f, st GROUP BY 1, 2)
SELECT g.value, g.bin, g.lo, g.hi, coalesce(c.c, 0) AS trips, coalesce(c.c, 0) / (g.n * g.w) AS density
FROM grid g LEFT JOIN cnt c USING (value, bin)"""


def tariff_estimate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE and MAPE of the tariff estimate against actual fares, per split."""
    t = tables(spark, folder)
    parts = [
        tariff_predictions(t, clean_train_trips(t)).withColumn("split", F.lit("train")),
        tariff_predictions(t, clean_drift_trips(t)).withColumn("split", F.lit("drift")),
        tariff_predictions(t, test_trips(t)).withColumn("split", F.lit("test")),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return ev.metrics_by(both, "split", "actual", "predicted")


TARIFF_ESTIMATE_METRICS_SQL = ALL_SPLITS_SQL + """,
unioned AS (
  SELECT 'train' AS split, * FROM clean_train UNION ALL SELECT 'drift', * FROM clean_drift
  UNION ALL SELECT 'test', * FROM test_trips),
scored AS (SELECT * FROM unioned WHERE total_amount - tip_amount IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
           AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)""" + tariff_sql_over(
    "scored"
) + """
SELECT split, count(*) AS n,
  round(sqrt(avg(pow(est_total_fare_without_tolls - (total_amount - tip_amount), 2))), 4) AS rmse,
  round(avg(abs(est_total_fare_without_tolls - (total_amount - tip_amount))), 4) AS mae,
  round(100.0 * avg(CASE WHEN total_amount - tip_amount >= 1
        THEN abs(est_total_fare_without_tolls - (total_amount - tip_amount)) / (total_amount - tip_amount) END), 4) AS mape
FROM tariffed GROUP BY split"""
