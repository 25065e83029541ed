"""Exploratory summaries of cleaned trips: the tables behind the workload's charts.

Every report is a grouped aggregate with partial (map-side) aggregation, so a
hot key such as an airport zone costs one partial row per task, not a skewed
shuffle. Medians and percentiles are exact with linear interpolation; fares
and distances are recorded in cents and hundredths, which keeps the number of
distinct values, and therefore the percentile state, small.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import calendar as cal
from farelens.functions.stats import computed_once, exact_quantiles, fare_label, histogram, median
from farelens.sources.tables import DROPOFF, PICKUP

# Payment type codes and their names.
PAYMENT_NAMES = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute", 5: "Unknown", 6: "Voided Trip"}
# Rate codes and their names.
RATECODE_NAMES = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated",
    6: "Group Ride",
    99: "Unknown",
}
# Airport zones: Newark (1), JFK (132) and LaGuardia (138).
AIRPORT_ZONES = (1, 132, 138)
# Public holidays listed for the holiday report (a fixed list, not a rule).
REPORT_HOLIDAYS = (
    "2024-01-01", "2024-01-15", "2024-02-19", "2024-05-27", "2024-07-04",
    "2024-09-02", "2024-10-14", "2024-11-11", "2024-11-28", "2024-12-25",
    "2025-01-01", "2025-01-20", "2025-02-17", "2025-05-26", "2025-07-04",
    "2025-09-01", "2025-10-13", "2025-11-11", "2025-11-27", "2025-12-25",
)


def code_name(code: Column, names: dict[int, str]) -> Column:
    """Name of a code from a fixed table, or the code's decimal digits."""
    m = F.create_map(*[x for k, v in names.items() for x in (F.lit(k).cast("bigint"), F.lit(v))])
    return F.coalesce(F.try_element_at(m, code.cast("bigint")), code.cast("string"))


def _fare(df: DataFrame) -> DataFrame:
    return df.withColumn("fare", fare_label())


def mean_fare_by(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    return _fare(df).groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("mean_fare")
    )


def fare_by_hour(clean: DataFrame) -> DataFrame:
    return mean_fare_by(clean, cal.hour_of(PICKUP), "pickup_hour")


def fare_by_weekday(clean: DataFrame) -> DataFrame:
    out = mean_fare_by(clean, cal.weekday_of(PICKUP), "day_of_week")
    return out.select("day_of_week", cal.day_name(F.col("day_of_week")).alias("day_name"), "trips", "mean_fare")


def weekend_trip_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(cal.is_weekend(PICKUP).alias("is_weekend")).agg(F.count(F.lit(1)).alias("trips"))


def fare_by_payment_type(clean: DataFrame) -> DataFrame:
    out = mean_fare_by(clean, F.col("payment_type"), "payment_type")
    return out.select(
        "payment_type", code_name(F.col("payment_type"), PAYMENT_NAMES).alias("payment_name"), "trips", "mean_fare"
    )


def fare_by_ratecode(clean: DataFrame) -> DataFrame:
    out = mean_fare_by(clean, F.col("RatecodeID"), "RatecodeID")
    return out.select(
        "RatecodeID", code_name(F.col("RatecodeID"), RATECODE_NAMES).alias("ratecode_name"), "trips", "mean_fare"
    )


def fare_by_distance_band(clean: DataFrame, max_miles: float = 50.0) -> DataFrame:
    """One-mile bands [k, k+1) for 0 < miles < max; exactly max falls in no band."""
    d = F.col("trip_distance")
    band = F.floor(d).cast("int")
    kept = _fare(clean).where((d > 0) & (d <= max_miles)).withColumn("band_lo", band).where(F.col("band_lo") < int(max_miles))
    return kept.groupBy("band_lo").agg(
        (F.col("band_lo") + F.lit(0.5)).alias("midpoint"),
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare").alias("mean_fare"),
        median("fare").alias("median_fare"),
    )


def segment_summary(clean: DataFrame, is_member: Column, key: str, member: str, other: str) -> DataFrame:
    """Trips, mean and median fare, and mean distance for a segment and the rest."""
    return _fare(clean).groupBy(F.when(is_member, F.lit(member)).otherwise(F.lit(other)).alias(key)).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare").alias("mean_fare"),
        median("fare").alias("median_fare"),
        F.avg("trip_distance").alias("mean_distance"),
    )


def is_airport_trip(pu: str = "PULocationID", do: str = "DOLocationID") -> Column:
    return F.col(pu).isin(*AIRPORT_ZONES) | F.col(do).isin(*AIRPORT_ZONES)


def overnight_fare_summary(clean: DataFrame) -> DataFrame:
    out = segment_summary(clean, cal.is_overnight(cal.hour_of(PICKUP)), "ride_time", "Overnight ride", "Non-overnight ride")
    return out.select("ride_time", "trips", "mean_fare", "median_fare", "mean_distance")


def rush_hour_fare_summary(clean: DataFrame) -> DataFrame:
    cond = cal.is_weekday_evening_rush(cal.hour_of(PICKUP), cal.weekday_of(PICKUP))
    return segment_summary(clean, cond, "ride_period", "Rush-hour ride", "Non-rush-hour ride")


def holiday_fare_summary(clean: DataFrame, holidays=REPORT_HOLIDAYS) -> DataFrame:
    dates = [F.lit(d).cast("date") for d in holidays]
    cond = F.to_date(F.col(PICKUP)).isin(*dates)
    return segment_summary(clean, cond, "day_type", "Holiday", "Non-holiday")


def airport_fare_summary(clean: DataFrame) -> DataFrame:
    return segment_summary(clean, is_airport_trip(), "ride_type", "Airport ride", "Non-airport ride")


def airport_trip_share(clean: DataFrame) -> DataFrame:
    """Trips, share of all trips, and mean fare for airport routes and local rides.

    The share divides by a total over the two-row aggregate, so the window
    that computes it sees only those two rows.
    """
    label = F.when(is_airport_trip(), F.lit("Airport/Toll Route")).otherwise(F.lit("Local Ride"))
    agg = _fare(clean).groupBy(label.alias("trip_type")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("mean_fare")
    )
    total = F.sum("trips").over(_whole())
    return agg.select("trip_type", "trips", (F.col("trips") / total).alias("share"), "mean_fare")


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(1))


def speed_by_hour(clean: DataFrame, min_minutes: float = 2.0, min_miles: float = 0.5, max_mph: float = 80.0) -> DataFrame:
    minutes = cal.duration_minutes(PICKUP, DROPOFF)
    df = clean.select(cal.hour_of(PICKUP).alias("pickup_hour"), minutes.alias("m"), F.col("trip_distance").alias("d"))
    df = df.where((F.col("m") > min_minutes) & (F.col("d") > min_miles))
    df = df.withColumn("mph", F.col("d") / (F.col("m") / F.lit(60.0))).where(F.col("mph") < max_mph)
    return df.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"), F.avg("mph").alias("mean_speed_mph"))


def tip_by_payment_type(clean: DataFrame) -> DataFrame:
    df = clean.where(F.col("payment_type").isin(1, 2))
    out = df.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"), F.avg("tip_amount").alias("mean_tip"))
    return out.select(
        "payment_type", code_name(F.col("payment_type"), PAYMENT_NAMES).alias("payment_name"), "trips", "mean_tip"
    )


def fare_per_mile_by_hour(clean: DataFrame, min_miles: float = 0.5, max_ratio: float = 20.0) -> DataFrame:
    df = _fare(clean).where(F.col("trip_distance") > min_miles)
    df = df.select(cal.hour_of(PICKUP).alias("pickup_hour"), (F.col("fare") / F.col("trip_distance")).alias("fpm"))
    df = df.where(F.col("fpm") < max_ratio)
    return df.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"), F.avg("fpm").alias("mean_fare_per_mile"))


def short_trip_fare_histogram(clean: DataFrame, max_miles: float = 0.5, bins: int = 40) -> DataFrame:
    d = F.col("trip_distance")
    short = _fare(clean).where((d > 0) & (d <= max_miles))
    return histogram(short, "fare", bins).select("bin", "lo", "hi", "trips")


def fare_by_zone_attribute(clean: DataFrame, zones: DataFrame, attribute: str, out_name: str) -> DataFrame:
    """Trips and mean fare by an attribute of the pickup zone; unmatched or null values are left out."""
    from farelens.operators.joins import lookup_join

    dim = zones.select(F.col("LocationID").alias("PULocationID"), F.col(attribute).alias(out_name))
    joined = lookup_join(_fare(clean), dim, "PULocationID", how="inner")
    return joined.where(F.col(out_name).isNotNull()).groupBy(out_name).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("mean_fare")
    )


def fare_histogram(clean: DataFrame, bins: int = 50, display_percentile: float = 0.995) -> DataFrame:
    """Fare density in equal bins, with the display limit percentile on every row."""
    fares = computed_once(_fare(clean).select("fare"))
    p = exact_quantiles(fares, "fare", display_percentile)
    return histogram(fares, "fare", bins).withColumn("p995", F.lit(p).cast("double"))


def distance_histogram(clean: DataFrame, bins: int = 50, cutoff_percentile: float = 0.995) -> DataFrame:
    """Distances up to their cutoff percentile, in equal bins, as densities."""
    distances = computed_once(clean.select("trip_distance"))
    cutoff = exact_quantiles(distances, "trip_distance", cutoff_percentile)
    kept = distances.where(F.col("trip_distance") <= F.lit(cutoff))
    return histogram(kept, "trip_distance", bins).withColumn("cutoff", F.lit(cutoff).cast("double"))


def gaussian_kde(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``value`` on an even grid from min to max.

    Bandwidth is Scott's rule, h = s * N^(-1/5) with the sample standard
    deviation. Values are first reduced to (value, count) pairs; each task
    then adds its pairs' kernels onto the grid with numpy, and one small
    grouped sum combines the tasks. No row-by-grid pairs are materialised.
    """
    spark = df.sparkSession
    x = F.col(value).cast("double")
    vals = df.select(x.alias("v")).where(F.col("v").isNotNull())
    st = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("mn"), F.max("v").alias("mx")
    ).first()
    n, s, mn, mx = st["n"], st["s"], st["mn"], st["mx"]
    if not n or s is None or s == 0:
        grid = [(k, mn, None) for k in range(1, points + 1)] if n else []
        return spark.createDataFrame(grid, "point int, x double, density double")
    h = s * n ** (-0.2)
    step = (mx - mn) / (points - 1)
    grid = np.array([mn + k * step for k in range(points)])
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))

    def kernel_sums(batches):
        acc = np.zeros(points)
        for pdf in batches:
            v = pdf["v"].to_numpy()
            c = pdf["c"].to_numpy().astype(float)
            for start in range(0, len(v), 4096):
                z = (grid[None, :] - v[start : start + 4096, None]) / h
                acc += (c[start : start + 4096, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(1, points + 1, dtype="int32"), "s": acc})

    partial = counts.mapInPandas(kernel_sums, "point int, s double")
    out = partial.groupBy("point").agg(F.sum("s").alias("s"))
    xs = F.element_at(F.array(*[F.lit(float(g)) for g in grid]), F.col("point"))
    return out.select("point", xs.alias("x"), (F.col("s") * F.lit(norm)).alias("density"))


def approx_column_quantiles(trips: DataFrame, exclude=("trip_id",), accuracy: int = 10_000) -> DataFrame:
    """Non-null count and approximate p01, p25, p50, p75, p99 of every numeric column, in one pass.

    ``percentile_approx`` keeps a mergeable sketch per task; with the default
    accuracy the rank error is at most n / accuracy.
    """
    numeric = [f.name for f in trips.schema.fields if f.dataType.typeName() in ("long", "double") and f.name not in exclude]
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    aggs = []
    for c in numeric:
        aggs.append(F.count(c).alias(f"{c}__n"))
        aggs.append(F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(f"{c}__q"))
    row = trips.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__n").alias("count"),
            *[F.col(f"{c}__q")[i].alias(name) for i, name in enumerate(["p01", "p25", "p50", "p75", "p99"])],
        )
        for c in numeric
    ]
    return row.select(F.inline(F.array(*structs)))


def approx_fare_quantiles_by_zone(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and approximate median and 90th percentile fare per pickup zone."""
    q = F.percentile_approx(F.col("fare"), [0.5, 0.9], accuracy)
    out = _fare(clean).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return out.select("PULocationID", "trips", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90"))
