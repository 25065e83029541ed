"""Sampling and period jobs: exact and stratified samples, period labels, weighted unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import calendar as cal
from farelens.operators import sampling as smp
from farelens.operators.cleaning import dedupe_copies
from farelens.plans.inputs import ALL_SPLITS_SQL, SPLIT_MONTHS_SQL, clean_drift_trips, clean_train_trips, tables
from farelens.sources.tables import PICKUP

SAMPLE_COLUMNS = ["trip_id", PICKUP, "trip_distance", "PULocationID", "DOLocationID", "fare_amount", "total_amount", "tip_amount"]


def sample_trips_exact(spark: SparkSession, folder: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly min(n, rows) clean train trips."""
    clean = clean_train_trips(tables(spark, folder)).select(*SAMPLE_COLUMNS)
    return smp.sample_exact(clean, n, seed)


def stratified_tuning_sample(spark: SparkSession, folder: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """The tuning sample: exactly min(n, N) clean train trips with a positive label, stratified by hour and weekday."""
    clean = clean_train_trips(tables(spark, folder))
    labelled = clean.where((F.col("total_amount") - F.col("tip_amount")) > 0).select(
        "trip_id", cal.hour_of(PICKUP).alias("pickup_hour"), cal.weekday_of(PICKUP).alias("day_of_week")
    )
    return smp.stratified_sample(labelled, ["pickup_hour", "day_of_week"], n, seed)


def split_trips_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered trip of a manifest month with its period: train, test, adapt or evaluate."""
    t = tables(spark, folder)
    months = t.split_months()
    split_map = F.create_map(*[x for sp, ms in months.items() for m in ms for x in (F.lit(m), F.lit(sp))])
    all_months = [m for ms in months.values() for m in ms]
    trips = dedupe_copies(t.trips(["trip_id", PICKUP, "source_month"]).where(F.col("source_month").isin(all_months)))
    labelled = smp.label_periods(trips, F.try_element_at(split_map, F.col("source_month")), PICKUP)
    return labelled.select("trip_id", "source_month", "period")


SPLIT_TRIPS_BY_PERIOD_SQL = "WITH " + SPLIT_MONTHS_SQL + """,
d AS (SELECT t.trip_id, t.source_month, t.tpep_pickup_datetime, s.split FROM trips t JOIN split_months s ON t.source_month = s.ym
      QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY t.trip_id) = 1)
SELECT trip_id, source_month,
  CASE WHEN split = 'drift' THEN
         CASE WHEN day(tpep_pickup_datetime) <= 21 THEN 'adapt' WHEN tpep_pickup_datetime IS NOT NULL THEN 'evaluate' END
       ELSE split END AS period
FROM d"""


def recent_adapt_trips(t) -> DataFrame:
    """Drift-month trips cleaned in training mode with pickup on days 1-21."""
    return clean_drift_trips(t).where(F.dayofmonth(PICKUP) <= 21)


def evaluate_trips(t) -> DataFrame:
    """Drift-month trips cleaned in training mode with pickup on day 22 or later."""
    return clean_drift_trips(t).where(F.dayofmonth(PICKUP) >= 22)


def weighted_recent_union(spark: SparkSession, folder: str, recent_weight: float = 3.0) -> DataFrame:
    """Old clean train trips (weight 1) stacked with recent adapt trips (weight ``recent_weight``)."""
    t = tables(spark, folder)
    union = smp.weighted_union(clean_train_trips(t), recent_adapt_trips(t), recent_weight)
    return union.select("trip_id", "origin", "weight")


WEIGHTED_RECENT_UNION_SQL = ALL_SPLITS_SQL + """
SELECT trip_id, 'old' AS origin, 1.0::DOUBLE AS weight FROM clean_train
UNION ALL
SELECT trip_id, 'recent', 3.0::DOUBLE FROM clean_drift WHERE day(tpep_pickup_datetime) <= 21"""
