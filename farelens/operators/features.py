"""Model features for trips: calendar, zone geography, tariff estimate, one-hot flags, scaling.

All features are column expressions or broadcast lookups into the 265-row
zone dimension, so a feature table is one narrow stage over the trips: no
shuffle, no Python UDF. The only fitted step is the standard scaler, whose
statistics come from one aggregate over the training rows.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import calendar as cal
from farelens.functions.geo import haversine_miles
from farelens.functions.tariff import DEFAULT_TARIFF, Tariff, estimate_columns
from farelens.operators.joins import lookup_join
from farelens.sources.tables import PICKUP

# Borough and service-zone vocabularies of the one-hot features, with 'Unknown' for missing values.
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR", "Unknown")
SERVICE_ZONES = ("Yellow Zone", "Boro Zone", "Airports", "EWR", "Unknown")
UNKNOWN = "Unknown"

CALENDAR_FEATURES = (
    "pickup_hour", "day_of_week", "is_weekend", "is_holiday", "is_rush_hour", "time_of_day_bucket",
    "pickup_hour_sin", "pickup_hour_cos",
)
BASELINE_FEATURES = ("trip_distance", "PULocationID", "DOLocationID", "pickup_hour", "day_of_week")
BASELINE_SCALED = ("trip_distance", "pickup_hour", "day_of_week")
TARIFF_FEATURES = (
    "est_base_fare", "est_congestion_surcharge", "est_extra", "est_airport_fee",
    "est_improvement_surcharge", "est_mta_tax", "est_total_fare_without_tolls",
)
# Columns standardised in the engineered feature table.
SCALED_FEATURES = (
    "trip_distance", "pickup_hour", "day_of_week", "is_weekend", "is_holiday", "haversine_distance",
    "time_of_day_bucket", "pickup_hour_sin", "pickup_hour_cos", "est_base_fare", "est_congestion_surcharge",
    "est_extra", "est_airport_fee", "est_total_fare_without_tolls",
)
LABEL = "total_fare_amount"


def one_hot_name(prefix: str, value: str) -> str:
    return f"{prefix}_{value.replace(' ', '_').replace('/', '_')}"


ONE_HOT_FEATURES = tuple(
    [one_hot_name("pu_borough", b) for b in BOROUGHS]
    + [one_hot_name("do_borough", b) for b in BOROUGHS]
    + [one_hot_name("pu_service_zone", s) for s in SERVICE_ZONES]
    + [one_hot_name("do_service_zone", s) for s in SERVICE_ZONES]
)

# The 43 engineered features, in model input order.
ENGINEERED_FEATURES = (
    BASELINE_FEATURES
    + ("is_weekend", "is_holiday", "haversine_distance", "is_rush_hour", "time_of_day_bucket")
    + TARIFF_FEATURES
    + ONE_HOT_FEATURES
    + ("pickup_hour_sin", "pickup_hour_cos")
)


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, F.col("total_amount") - F.col("tip_amount"))


def with_calendar(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Hour, weekday (Monday = 0), weekend, holiday, rush hour, day part and cyclical hour."""
    hour = cal.hour_of(ts)
    return df.select(
        "*",
        hour.alias("pickup_hour"),
        cal.weekday_of(ts).alias("day_of_week"),
        cal.is_weekend(ts).alias("is_weekend"),
        cal.is_holiday(ts).alias("is_holiday"),
        cal.is_rush_hour(ts).alias("is_rush_hour"),
        cal.time_of_day_bucket(ts).alias("time_of_day_bucket"),
        cal.hour_sin(hour).alias("pickup_hour_sin"),
        cal.hour_cos(hour).alias("pickup_hour_cos"),
    )


def unknown_point(centroids: DataFrame) -> tuple[float | None, float | None]:
    """The 'Unknown' borough centroid, the fallback point of unmapped zones."""
    row = centroids.where(F.col("Borough") == UNKNOWN).select("lat", "lon").first()
    return (row["lat"], row["lon"]) if row else (None, None)


def zone_dimension(zones: DataFrame, points: DataFrame | None = None, centroids: DataFrame | None = None) -> DataFrame:
    """One row per zone id: borough and service zone ('Unknown' when null), role flags and a point.

    A zone's point is its own, else its borough's centroid, else the
    'Unknown' centroid.
    """
    z = zones.select(
        "LocationID",
        F.coalesce("Borough", F.lit(UNKNOWN)).alias("borough"),
        F.coalesce("service_zone", F.lit(UNKNOWN)).alias("service_zone"),
        F.col("Borough").alias("_raw_borough"),
    )
    z = z.withColumn("manhattan", (F.col("borough") == "Manhattan").cast("int"))
    z = z.withColumn("congestion", ((F.col("borough") == "Manhattan") & (F.col("service_zone") == "Yellow Zone")).cast("int"))
    if points is None or centroids is None:
        return z.drop("_raw_borough")
    ulat, ulon = unknown_point(centroids)
    p = points.select("LocationID", F.col("lat").alias("_plat"), F.col("lon").alias("_plon"))
    c = centroids.select(F.col("Borough").alias("_raw_borough"), F.col("lat").alias("_clat"), F.col("lon").alias("_clon"))
    z = lookup_join(z, p, "LocationID", "left")
    z = lookup_join(z, c, "_raw_borough", "left")
    return z.select(
        "LocationID", "borough", "service_zone", "manhattan", "congestion",
        F.coalesce("_plat", "_clat", F.lit(ulat).cast("double")).alias("lat"),
        F.coalesce("_plon", "_clon", F.lit(ulon).cast("double")).alias("lon"),
    )


def with_zones(df: DataFrame, dim: DataFrame, unknown: tuple | None = None, small: bool | None = None) -> DataFrame:
    """Attach both ends' zone attributes; ids without a zone row read as 'Unknown'.

    Two broadcast lookups into the size-checked zone dimension; ``small=True``
    says the dimension's size is already proven.
    """
    has_points = "lat" in dim.columns
    out = df
    for end, key in (("pu", "PULocationID"), ("do", "DOLocationID")):
        cols = [F.col("LocationID").alias(key)]
        for c in ("borough", "service_zone", "manhattan", "congestion") + (("lat", "lon") if has_points else ()):
            cols.append(F.col(c).alias(f"_{end}_{c}"))
        out = lookup_join(out, dim.select(*cols), key, "left", small=small)
    sel = ["*"]
    for end in ("pu", "do"):
        sel += [
            F.coalesce(f"_{end}_borough", F.lit(UNKNOWN)).alias(f"{end}_borough"),
            F.coalesce(f"_{end}_service_zone", F.lit(UNKNOWN)).alias(f"{end}_service_zone"),
            F.coalesce(f"_{end}_manhattan", F.lit(0)).alias(f"{end}_manhattan"),
            F.coalesce(f"_{end}_congestion", F.lit(0)).alias(f"{end}_congestion"),
        ]
        if has_points:
            ulat, ulon = unknown if unknown else (None, None)
            sel += [
                F.coalesce(f"_{end}_lat", F.lit(ulat).cast("double")).alias(f"{end}_lat"),
                F.coalesce(f"_{end}_lon", F.lit(ulon).cast("double")).alias(f"{end}_lon"),
            ]
    out = out.select(*sel)
    return out.drop(*[c for c in out.columns if c.startswith("_pu_") or c.startswith("_do_")])


def with_haversine(df: DataFrame) -> DataFrame:
    return df.withColumn("haversine_distance", haversine_miles(F.col("pu_lat"), F.col("pu_lon"), F.col("do_lat"), F.col("do_lon")))


def with_tariff(df: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """The tariff estimate; needs calendar and zone columns."""
    cols = estimate_columns(
        F.col("trip_distance"), F.col("PULocationID"), F.col("DOLocationID"), F.col("pickup_hour"), F.col("day_of_week"),
        F.col("pu_manhattan"), F.col("do_manhattan"), F.col("pu_congestion"), F.col("do_congestion"), tariff,
    )
    return df.select("*", *cols)


def with_one_hot(df: DataFrame) -> DataFrame:
    """24 borough and service-zone flags for both ends; a value outside the vocabulary sets none."""
    cols = []
    for end in ("pu", "do"):
        for b in BOROUGHS:
            cols.append((F.col(f"{end}_borough") == b).cast("int").alias(one_hot_name(f"{end}_borough", b)))
    for end in ("pu", "do"):
        for s in SERVICE_ZONES:
            cols.append((F.col(f"{end}_service_zone") == s).cast("int").alias(one_hot_name(f"{end}_service_zone", s)))
    return df.select("*", *cols)


def with_interactions(df: DataFrame) -> DataFrame:
    """Distance x day part, pickup zone x hour, distance x rush flag (unscaled inputs)."""
    return df.select(
        "*",
        (F.col("trip_distance") * F.col("time_of_day_bucket")).alias("distance_x_time_of_day"),
        (F.col("PULocationID") * F.col("pickup_hour")).alias("pickup_zone_x_hour"),
        (F.col("trip_distance") * F.col("is_rush_hour")).alias("distance_x_rush_hour"),
    )


def engineered(df: DataFrame, dim: DataFrame, unknown: tuple | None, tariff: Tariff = DEFAULT_TARIFF,
               small: bool | None = None) -> DataFrame:
    """All engineered features, unscaled, plus the label, keeping the input columns."""
    out = with_label(df)
    out = with_calendar(out)
    out = with_zones(out, dim, unknown, small)
    out = with_haversine(out)
    out = with_tariff(out, tariff)
    return with_one_hot(out)


class ScalerModel:
    """Fitted standardisation: x -> (x - mean) / std per column."""

    def __init__(self, stats: list[tuple[str, int, float | None, float | None]]):
        self.stats = stats

    @property
    def columns(self) -> list[str]:
        return [s[0] for s in self.stats]

    def transform(self, df: DataFrame) -> DataFrame:
        params = {c: (m, s) for c, _, m, s in self.stats}
        cols = []
        for name in df.columns:
            if name in params:
                m, s = params[name]
                cols.append(((F.col(name) - F.lit(m)) / F.lit(s)).cast("double").alias(name))
            else:
                cols.append(F.col(name))
        return df.select(*cols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.stats, "column string, n bigint, mean double, std double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScalerModel":
        rows = spark.read.parquet(path).collect()
        return cls([(r["column"], r["n"], r["mean"], r["std"]) for r in rows])

    def to_json(self) -> str:
        return json.dumps(self.stats)


def fit_scaler(df: DataFrame, columns) -> ScalerModel:
    """Mean and population std of each column in one aggregate; a zero std becomes 1."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    stats = []
    for c in columns:
        s = row[f"{c}__s"]
        stats.append((c, row[f"{c}__n"], row[f"{c}__m"], 1.0 if s is None or s == 0 else s))
    return ScalerModel(stats)


def scalers_as_of(df: DataFrame, columns, period: str) -> dict[str, ScalerModel]:
    """For every period but the first, the scaler of all rows before it.

    One aggregate gives count, mean and variance of each period; those of the periods before another one
    follow from them without reading the rows again. The periods must be few: their statistics are collected.
    """
    stats = F.array(*[F.struct(F.count(x), F.avg(x), F.var_pop(x)) for x in (F.col(c).cast("double") for c in columns)])
    rows = df.groupBy(period).agg(stats.alias("stats")).orderBy(period).collect()
    out = {}
    for i, row in enumerate(rows[1:], 1):
        pooled = []
        for k, column in enumerate(columns):
            parts = [tuple(r["stats"][k]) for r in rows[:i] if r["stats"][k][0]]
            n = sum(count for count, _, _ in parts)
            mean = sum(count * m for count, m, _ in parts) / n if n else None
            variance = sum(count * (v + (m - mean) ** 2) for count, m, v in parts) / n if n else 0.0
            pooled.append((column, n, mean, variance**0.5 or 1.0))
        out[row[period]] = ScalerModel(pooled)
    return out


def scaler_path(folder: str) -> str:
    return os.path.join(folder, "scaler")
