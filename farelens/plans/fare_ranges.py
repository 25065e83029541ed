"""Fare ranges: how sure the price of a trip is before it begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.features import LABEL, with_label
from farelens.operators.intervals import add_ranges, learn_ranges
from farelens.plans.inputs import clean_train_trips, tables
from farelens.plans.sampling import evaluate_trips, recent_adapt_trips
from farelens.sources.store import VersionedStore

LEAST_FARE = 3.0


def estimate_fare_ranges(spark: SparkSession, folder: str, coverage: float = 0.9) -> DataFrame:
    """For each trip of the drift month's last days, a range that holds the fare for the share ``coverage`` of trips.

    Ranges follow from the trip's distance. They are learned from train trips, moved to the price level of the
    month's first 21 days, and stored as the next version of ``fare_ranges``, to be added to quotes later.
    """
    t = tables(spark, folder)
    train, recent, later = (
        with_label(some).where(F.col(LABEL) > 0) for some in (clean_train_trips(t), recent_adapt_trips(t), evaluate_trips(t))
    )
    ranges = learn_ranges(train, recent, LABEL, "trip_distance", coverage)
    store = VersionedStore(spark, name="models")
    store.write_dataset("fare_ranges", ranges)
    priced = add_ranges(later, spark.read.parquet(store.latest_path("fare_ranges")), "trip_distance", LEAST_FARE)
    return priced.select("trip_id", F.col(LABEL).alias("label"), F.col("low").alias("fare_low"), F.col("high").alias("fare_high"))
