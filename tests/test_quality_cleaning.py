"""Quality checks, cleaning and sampling agree with SQL and obey their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same_rows

from farelens.operators import cleaning as cl
from farelens.plans import cleaning, quality, sampling
from farelens.plans.inputs import clean_train_trips, tables

PAIRS = [
    (quality.validate_trips, quality.VALIDATE_TRIPS_SQL),
    (quality.monthly_quality_report, quality.MONTHLY_QUALITY_REPORT_SQL),
    (quality.profile_trip_columns, quality.PROFILE_TRIP_COLUMNS_SQL),
    (quality.check_trip_row_count, quality.CHECK_TRIP_ROW_COUNT_SQL),
    (cleaning.clean_training_trips, cleaning.CLEAN_TRAINING_TRIPS_SQL),
    (cleaning.clean_inference_trips, cleaning.CLEAN_INFERENCE_TRIPS_SQL),
    (cleaning.cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL),
    (cleaning.clean_monitoring_months, cleaning.CLEAN_MONITORING_MONTHS_SQL),
    (sampling.split_trips_by_period, sampling.SPLIT_TRIPS_BY_PERIOD_SQL),
    (sampling.weighted_recent_union, sampling.WEIGHTED_RECENT_UNION_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, rel=1e-7)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql, rel=1e-7)


def test_cleaning_is_idempotent(spark, odd):
    once = clean_train_trips(tables(spark, odd))
    twice = cl.clean_training(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_funnel_chains_and_ends_at_clean_count(spark, odd):
    rows = sorted(cleaning.cleaning_funnel(spark, odd).collect(), key=lambda r: r["step"])
    for prev, cur in zip(rows, rows[1:]):
        assert cur["rows_in"] == prev["rows_out"]
    assert rows[-1]["rows_out"] == clean_train_trips(tables(spark, odd)).count()


def test_worked_cleaning_cases(spark):
    import datetime as dt

    base = dict(trip_id=1, tpep_pickup_datetime=dt.datetime(2023, 12, 1), tpep_dropoff_datetime=dt.datetime(2023, 12, 1),
                trip_distance=0.0, PULocationID=1, DOLocationID=2, RatecodeID=None, payment_type=1,
                fare_amount=3.0, total_amount=4.0, tip_amount=0.0, source_month="2023-12")
    bad = [dict(base, trip_id=2, fare_amount=2.99), dict(base, trip_id=3, fare_amount=500.0),
           dict(base, trip_id=4, total_amount=0.0), dict(base, trip_id=5, total_amount=500.0),
           dict(base, trip_id=6, payment_type=None)]
    schema = ("trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "trip_distance double, PULocationID long, DOLocationID long, RatecodeID long, payment_type long, "
              "fare_amount double, total_amount double, tip_amount double, source_month string")
    df = spark.createDataFrame([base] + bad, schema)
    kept = cl.clean_training(df).collect()
    assert [r["trip_id"] for r in kept] == [1] and kept[0]["RatecodeID"] == 1
    assert cl.clean_inference(df).count() == 6


def test_validation_nulls_fail_between_and_pass_order(spark):
    import datetime as dt

    from farelens.operators import quality as q

    df = spark.createDataFrame(
        [(None, None, dt.datetime(2024, 1, 1))], "trip_distance double, a timestamp_ntz, b timestamp_ntz"
    )
    rows = q.run_checks(df, [q.between_check("trip_distance", 0.0), q.pair_order_check("a", "b")]).collect()
    assert [r["passed"] for r in rows] == [False, True]


def test_stratified_sample_exact_size(spark, sf001):
    s = sampling.stratified_tuning_sample(spark, sf001, n=1000)
    rows = s.collect()
    assert len(rows) == 1000 and len({r["trip_id"] for r in rows}) == 1000
    strata = {(r["pickup_hour"], r["day_of_week"]) for r in rows}
    assert len(strata) == 168


def test_narrow_types_law(spark, sf001):
    rows = {r["column"]: r for r in quality.narrow_column_types(spark, sf001).collect()}
    assert rows["PULocationID"]["narrowed_type"] == "smallint"
    assert rows["fare_amount"]["narrowed_type"] == "float"
    assert rows["source_month"]["narrowed_type"] == "string"


def test_schema_check(spark, sf001):
    rows = {(r["name"], r["column"]): r for r in quality.check_trip_schema(spark, sf001).collect()}
    assert rows[("required_columns", None)]["passed"]
    assert rows[("is_timestamp", "tpep_pickup_datetime")]["detail"] == "timestamp_ntz"


def test_date_floor_is_the_same_in_every_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("SELECT timestamp_ntz'2023-11-30 23:59:59' t UNION ALL SELECT timestamp_ntz'2023-12-01 00:00:00'")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert times.where(times["t"] >= cl._floor_literal(cl.DATE_FLOOR)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_copies_are_removed_only_after_trips_are_dealt_out_by_id(spark, sf0001):
    trips = cl.dedupe_copies(tables(spark, sf0001).trips())
    plan = trips._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the last step to the first.
    assert "Aggregate" in plan and plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange") :]


def test_copies_leave_and_months_come_together_in_one_shuffle(spark, capsys):
    rows = [(i, f"2024-0{1 + i % 3}", float(i)) for i in range(3000)]
    trips = spark.createDataFrame(rows + rows[::7], "trip_id long, source_month string, fare_amount double")
    found = cl.dedupe_copies(trips, together="source_month")
    found.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert sorted(tuple(r) for r in found.collect()) == rows
    # Each task holds one month, or the end of one and the start of the next.
    held = found.select("source_month", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(held) <= len({r["task"] for r in held}) + 2
