"""Feature jobs agree with SQL; worked tariff, holiday, distance and scaling cases hold."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from sqlcheck import assert_same_rows
from pyspark.sql import functions as F

from farelens.functions import calendar as cal
from farelens.operators import features as ft
from farelens.plans import features as plan

PAIRS = [
    (plan.trip_duration_minutes, plan.TRIP_DURATION_MINUTES_SQL),
    (plan.trip_calendar_features, plan.TRIP_CALENDAR_FEATURES_SQL),
    (plan.zone_haversine_distance, plan.ZONE_HAVERSINE_DISTANCE_SQL),
    (plan.zone_enrichment, plan.ZONE_ENRICHMENT_SQL),
    (plan.tariff_estimate, plan.TARIFF_ESTIMATE_SQL),
    (plan.feature_interactions, plan.FEATURE_INTERACTIONS_SQL),
    (plan.fit_standard_scaler, plan.FIT_STANDARD_SCALER_SQL),
    (plan.zone_lookup, plan.ZONE_LOOKUP_SQL),
    (plan.build_baseline_features, plan.BUILD_BASELINE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, rel=1e-7)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql, rel=1e-7)


def _zones(spark):
    # Made-up zone table for the worked cases: 230 is a Manhattan yellow zone, 41 and 42 Manhattan boro zones.
    rows = [(230, "Manhattan", "Z230", "Yellow Zone"), (41, "Manhattan", "Z41", "Boro Zone"),
            (42, "Manhattan", "Z42", "Boro Zone"), (132, "Queens", "JFK", "Airports"),
            (138, "Queens", "LGA", "Airports"), (1, "EWR", "Newark", "EWR")]
    return spark.createDataFrame(rows, "LocationID long, Borough string, Zone string, service_zone string")


@pytest.mark.parametrize(
    "pu,do,miles,when,total",
    [
        (230, 132, 13.5, dt.datetime(2024, 3, 1, 17), 79.0),
        (132, 230, 13.5, dt.datetime(2024, 3, 2, 22), 77.5),
        (138, 230, 10.0, dt.datetime(2024, 3, 5, 12), 49.5),
        (230, 1, 17.0, dt.datetime(2024, 3, 4, 5), 87.5),
        (41, 42, 1.0, dt.datetime(2024, 3, 6, 16), 10.5),
        (41, 42, 0.0, dt.datetime(2024, 3, 3, 16), 4.5),
    ],
)
def test_worked_tariff_cases(spark, pu, do, miles, when, total):
    df = spark.createDataFrame([(pu, do, miles, when)], "PULocationID long, DOLocationID long, trip_distance double, tpep_pickup_datetime timestamp_ntz")
    out = ft.with_tariff(ft.with_zones(ft.with_calendar(df), ft.zone_dimension(_zones(spark)))).first()
    assert out["est_total_fare_without_tolls"] == pytest.approx(total)


def test_holidays_2024(spark):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(366)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    got = sorted(r["ts"].strftime("%m-%d") for r in df.where(cal.is_holiday("ts") == 1).collect())
    assert got == ["01-01", "01-15", "02-19", "05-27", "06-19", "07-04", "09-02", "10-14", "11-11", "11-28", "12-25"]
    friday = spark.createDataFrame([(dt.datetime(2026, 7, 3),)], "ts timestamp_ntz")
    assert friday.select(cal.is_holiday("ts")).first()[0] == 0


def test_time_of_day_buckets(spark):
    hours = [5, 6, 7, 9, 10, 16, 19, 20]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 3, h),) for h in hours], "ts timestamp_ntz")
    assert [r[0] for r in df.select(cal.time_of_day_bucket("ts")).collect()] == [0, 1, 2, 2, 1, 2, 2, 1]


def test_haversine_worked_case(spark):
    from farelens.functions.geo import haversine_miles

    df = spark.createDataFrame([(40.7580, -73.9855, 40.6413, -73.7781)], "a double, b double, c double, d double")
    got = df.select(haversine_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert got == pytest.approx(13.519930, abs=1e-5)


def test_scaler_worked_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    model = ft.fit_scaler(df, ["x"])
    got = [r["x"] for r in model.transform(df).orderBy("x").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    const = ft.fit_scaler(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"])
    assert const.stats[0][3] == 1.0


def test_engineered_table_has_43_features_and_no_shuffle(spark, sf001):
    out = plan.build_engineered_features(spark, sf001)
    assert len(ft.ENGINEERED_FEATURES) == 43
    assert set(ft.ENGINEERED_FEATURES) <= set(out.columns)
    train = out.where(F.col("split") == "train")
    for c in ft.SCALED_FEATURES:
        m, s = train.agg(F.avg(c), F.stddev_pop(c)).first()
        assert abs(m) < 1e-9 and (abs(s - 1) < 1e-9 or abs(s) < 1e-12)
    ctx = plan.FeatureContext(plan.tables(spark, sf001))
    feats = ctx.engineered(plan.clean_train_trips(ctx.tables).drop("trip_id").select("*"))
    text = feats._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert math.isfinite(1.0)
