"""Fare ranges hold the share of fares that they promise, and are narrow enough to be of use."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from farelens.operators.intervals import add_ranges, learn_ranges
from farelens.plans.fare_ranges import estimate_fare_ranges
from farelens.plans.inputs import tables
from farelens.plans.sampling import evaluate_trips, recent_adapt_trips


def test_ranges_of_trips(spark, sf001):
    found = estimate_fare_ranges(spark, sf001).toPandas()
    t = tables(spark, sf001)
    assert len(found) == evaluate_trips(t).where("total_amount > tip_amount").count()
    assert ((found.fare_low >= 3) & (found.fare_low <= found.fare_high)).all()
    inside = (found.label >= found.fare_low) & (found.label <= found.fare_high)
    assert 0.85 <= inside.mean() <= 0.95
    fares = recent_adapt_trips(t).where("total_amount > tip_amount").select(F.percentile(F.expr("total_amount - tip_amount"), F.array(F.lit(0.05), F.lit(0.95))))
    low, high = fares.first()[0]
    assert (found.fare_high - found.fare_low).mean() < (high - low) / 2


def test_ranges_run_on_odd_rows(spark, odd):
    rows = estimate_fare_ranges(spark, odd).collect()
    assert all(3 <= r.fare_low <= r.fare_high for r in rows)


def test_ranges_follow_prices_and_empty_inputs(spark):
    rnd = np.random.default_rng(2)

    def trips(n, price):
        x = rnd.uniform(0, 20, n)
        return spark.createDataFrame([(float(a), float(price * (3 + 2 * a) * s)) for a, s in zip(x, rnd.uniform(0.8, 1.2, n))], "x double, y double")

    old, new, later = trips(4000, 1), trips(2000, 1.5), trips(2000, 1.5)
    ranges = learn_ranges(old, new, "y", "x")
    share = add_ranges(later, ranges, "x", 0.0).agg(F.avg(F.expr("y between low and high").cast("int"))).first()[0]
    assert 0.85 <= share <= 0.95
    assert learn_ranges(old, new.where("false"), "y", "x").count() == ranges.count()
    none = learn_ranges(old.where("false"), new, "y", "x")
    assert none.count() == 0
    assert add_ranges(later, none, "x", 0.0).where("low is not null").count() == 0
