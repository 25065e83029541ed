"""Exploratory reports agree with their SQL statements, and obey their laws."""

from __future__ import annotations

import pytest
from sqlcheck import assert_same_rows
from pyspark.sql import functions as F

from farelens.plans import reports as plan

PAIRS = [
    (plan.fare_by_hour, plan.FARE_BY_HOUR_SQL),
    (plan.fare_by_weekday, plan.FARE_BY_WEEKDAY_SQL),
    (plan.weekend_trip_counts, plan.WEEKEND_TRIP_COUNTS_SQL),
    (plan.fare_by_payment_type, plan.FARE_BY_PAYMENT_TYPE_SQL),
    (plan.fare_by_ratecode, plan.FARE_BY_RATECODE_SQL),
    (plan.dataset_sizes, plan.DATASET_SIZES_SQL),
    (plan.fare_by_distance_band, plan.FARE_BY_DISTANCE_BAND_SQL),
    (plan.overnight_fare_summary, plan.OVERNIGHT_FARE_SUMMARY_SQL),
    (plan.rush_hour_fare_summary, plan.RUSH_HOUR_FARE_SUMMARY_SQL),
    (plan.holiday_fare_summary, plan.HOLIDAY_FARE_SUMMARY_SQL),
    (plan.airport_fare_summary, plan.AIRPORT_FARE_SUMMARY_SQL),
    (plan.airport_trip_share, plan.AIRPORT_TRIP_SHARE_SQL),
    (plan.speed_by_hour, plan.SPEED_BY_HOUR_SQL),
    (plan.tip_by_payment_type, plan.TIP_BY_PAYMENT_TYPE_SQL),
    (plan.fare_per_mile_by_hour, plan.FARE_PER_MILE_BY_HOUR_SQL),
    (plan.short_trip_fare_histogram, plan.SHORT_TRIP_FARE_HISTOGRAM_SQL),
    (plan.fare_histogram, plan.FARE_HISTOGRAM_SQL),
    (plan.distance_histogram, plan.DISTANCE_HISTOGRAM_SQL),
    (plan.fare_density_curve, plan.FARE_DENSITY_CURVE_SQL),
    (plan.fare_by_pickup_borough, plan.FARE_BY_PICKUP_BOROUGH_SQL),
    (plan.fare_by_pickup_service_zone, plan.FARE_BY_PICKUP_SERVICE_ZONE_SQL),
    (plan.zone_pair_fare_matrix, plan.ZONE_PAIR_FARE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, rel=1e-7)


@pytest.mark.parametrize("job,sql", PAIRS[:6], ids=[p[0].__name__ for p in PAIRS[:6]])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql, rel=1e-7)


def test_fare_histogram_density_integrates_to_one(spark, sf001):
    rows = plan.fare_histogram(spark, sf001).collect()
    assert len(rows) == 50
    total = sum(r["density"] * (r["hi"] - r["lo"]) for r in rows)
    assert abs(total - 1.0) < 1e-9


def test_airport_shares_sum_to_one(spark, sf001):
    rows = plan.airport_trip_share(spark, sf001).collect()
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-12


def test_approx_column_quantiles_rank_error(spark, sf001):
    from farelens.sources.tables import read_trips

    out = {r["column"]: r for r in plan.approx_column_quantiles(spark, sf001).collect()}
    trips = read_trips(spark, f"{sf001}/trips.parquet")
    values = sorted(v for (v,) in trips.select("fare_amount").where(F.col("fare_amount").isNotNull()).collect())
    n = len(values)
    row = out["fare_amount"]
    assert row["count"] == n
    for q, name in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
        v = row[name]
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert "trip_id" not in out


def test_approx_zone_quantiles_ordered(spark, sf001):
    rows = plan.approx_fare_quantiles_by_zone(spark, sf001).collect()
    assert rows and all(r["fare_p50"] <= r["fare_p90"] for r in rows)
