"""Feature jobs: per-trip calendar, zone, distance and tariff features; fitted scaling; feature tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import calendar as cal
from farelens.operators import features as ft
from farelens.operators.joins import small_table
from farelens.plans.cleaning import write_table
from farelens.plans.inputs import ALL_SPLITS_SQL, CLEAN_TRAIN_SQL, clean_train_trips, tables, test_trips
from farelens.session import run_folder
from farelens.sources.tables import DROPOFF, PICKUP, TripTables


class FeatureContext:
    """The zone dimension (with points) and fallback point shared by every feature build."""

    def __init__(self, t: TripTables):
        self.tables = t
        centroids = t.borough_centroids()
        self.unknown = ft.unknown_point(centroids)
        dim = ft.zone_dimension(t.zones(), t.zone_points(), centroids)
        local = small_table(dim)
        self.small = local is not None
        self.dim = local if self.small else dim

    def engineered(self, trips: DataFrame) -> DataFrame:
        return ft.engineered(trips, self.dim, self.unknown, small=self.small)


def zone_attributes(t: TripTables) -> tuple[DataFrame, bool]:
    """The zone attributes (no points), and whether they are small enough to broadcast."""
    dim = ft.zone_dimension(t.zones())
    local = small_table(dim)
    return (dim, False) if local is None else (local, True)


def trip_duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional minutes between pickup and dropoff of each clean train trip."""
    clean = clean_train_trips(tables(spark, folder))
    return clean.select("trip_id", cal.duration_minutes(PICKUP, DROPOFF).alias("duration_minutes"))


TRIP_DURATION_MINUTES_SQL = CLEAN_TRAIN_SQL + """
SELECT trip_id, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS duration_minutes
FROM clean_train"""


def trip_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar features of each clean train trip's pickup time."""
    clean = ft.with_calendar(clean_train_trips(tables(spark, folder)))
    return clean.select(
        "trip_id", "pickup_hour", "day_of_week", "is_weekend", "is_holiday", "is_rush_hour", "time_of_day_bucket",
        F.col("pickup_hour_sin").alias("hour_sin"), F.col("pickup_hour_cos").alias("hour_cos"),
    )


# Calendar columns over a relation with column tpep_pickup_datetime.
CALENDAR_COLUMNS_SQL = """
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week,
  CAST(isodow(tpep_pickup_datetime) >= 6 AS INTEGER) AS is_weekend,
  CAST((month(tpep_pickup_datetime) = 1 AND day(tpep_pickup_datetime) = 1)
    OR (month(tpep_pickup_datetime) = 6 AND day(tpep_pickup_datetime) = 19)
    OR (month(tpep_pickup_datetime) = 7 AND day(tpep_pickup_datetime) = 4)
    OR (month(tpep_pickup_datetime) = 11 AND day(tpep_pickup_datetime) = 11)
    OR (month(tpep_pickup_datetime) = 12 AND day(tpep_pickup_datetime) = 25)
    OR (month(tpep_pickup_datetime) IN (1, 2) AND isodow(tpep_pickup_datetime) = 1 AND day(tpep_pickup_datetime) BETWEEN 15 AND 21)
    OR (month(tpep_pickup_datetime) = 9 AND isodow(tpep_pickup_datetime) = 1 AND day(tpep_pickup_datetime) BETWEEN 1 AND 7)
    OR (month(tpep_pickup_datetime) = 10 AND isodow(tpep_pickup_datetime) = 1 AND day(tpep_pickup_datetime) BETWEEN 8 AND 14)
    OR (month(tpep_pickup_datetime) = 11 AND isodow(tpep_pickup_datetime) = 4 AND day(tpep_pickup_datetime) BETWEEN 22 AND 28)
    OR (month(tpep_pickup_datetime) = 5 AND isodow(tpep_pickup_datetime) = 1
        AND day(tpep_pickup_datetime) > day(last_day(tpep_pickup_datetime)) - 7) AS INTEGER) AS is_holiday,
  CAST(hour(tpep_pickup_datetime) IN (7, 8, 9, 16, 17, 18, 19) AS INTEGER) AS is_rush_hour,
  CAST(CASE WHEN hour(tpep_pickup_datetime) < 6 THEN 0
            WHEN hour(tpep_pickup_datetime) IN (7, 8, 9, 16, 17, 18, 19) THEN 2 ELSE 1 END AS INTEGER) AS time_of_day_bucket,
  sin(2 * pi() * hour(tpep_pickup_datetime) / 24.0) AS hour_sin,
  cos(2 * pi() * hour(tpep_pickup_datetime) / 24.0) AS hour_cos"""

TRIP_CALENDAR_FEATURES_SQL = CLEAN_TRAIN_SQL + f"""
SELECT trip_id, {CALENDAR_COLUMNS_SQL} FROM clean_train"""

# Zone dimension with attributes and a representative point per zone id.
ZONE_DIMENSION_SQL = """
unknown_point AS (SELECT lat, lon FROM borough_centroids WHERE Borough = 'Unknown'),
zone_dim AS (
  SELECT z.LocationID, coalesce(z.Borough, 'Unknown') AS borough, coalesce(z.service_zone, 'Unknown') AS service_zone,
         CAST(coalesce(z.Borough, 'Unknown') = 'Manhattan' AS INTEGER) AS manhattan,
         CAST(coalesce(z.Borough, 'Unknown') = 'Manhattan' AND coalesce(z.service_zone, 'Unknown') = 'Yellow Zone' AS INTEGER) AS congestion,
         coalesce(p.lat, c.lat, (SELECT lat FROM unknown_point)) AS lat,
         coalesce(p.lon, c.lon, (SELECT lon FROM unknown_point)) AS lon
  FROM taxi_zones z LEFT JOIN zone_points p ON z.LocationID = p.LocationID
  LEFT JOIN borough_centroids c ON z.Borough = c.Borough
)"""


def _zoned_sql(source: str) -> str:
    return f"""
zoned AS (
  SELECT t.*,
    coalesce(pz.borough, 'Unknown') AS pu_borough, coalesce(pz.service_zone, 'Unknown') AS pu_service_zone,
    coalesce(dz.borough, 'Unknown') AS do_borough, coalesce(dz.service_zone, 'Unknown') AS do_service_zone,
    coalesce(pz.manhattan, 0) AS pu_manhattan, coalesce(dz.manhattan, 0) AS do_manhattan,
    coalesce(pz.congestion, 0) AS pu_congestion, coalesce(dz.congestion, 0) AS do_congestion,
    coalesce(pz.lat, (SELECT lat FROM unknown_point)) AS pu_lat, coalesce(pz.lon, (SELECT lon FROM unknown_point)) AS pu_lon,
    coalesce(dz.lat, (SELECT lat FROM unknown_point)) AS do_lat, coalesce(dz.lon, (SELECT lon FROM unknown_point)) AS do_lon
  FROM {source} t LEFT JOIN zone_dim pz ON t.PULocationID = pz.LocationID
  LEFT JOIN zone_dim dz ON t.DOLocationID = dz.LocationID
)"""


HAVERSINE_SQL = """2 * 3956.0 * asin(sqrt(least(
    pow(sin((radians(do_lat) - radians(pu_lat)) / 2), 2)
    + cos(radians(pu_lat)) * cos(radians(do_lat)) * pow(sin((radians(do_lon) - radians(pu_lon)) / 2), 2), 1.0)))"""


def zone_haversine_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle miles between the representative points of each clean train trip's zones."""
    t = tables(spark, folder)
    ctx = FeatureContext(t)
    df = ft.with_haversine(ft.with_zones(clean_train_trips(t), ctx.dim, ctx.unknown))
    return df.select("trip_id", "pu_lat", "pu_lon", "do_lat", "do_lon", F.col("haversine_distance").alias("haversine_miles"))


ZONE_HAVERSINE_DISTANCE_SQL = CLEAN_TRAIN_SQL + "," + ZONE_DIMENSION_SQL + "," + _zoned_sql("clean_train") + f"""
SELECT trip_id, pu_lat, pu_lon, do_lat, do_lon, {HAVERSINE_SQL} AS haversine_miles FROM zoned"""


def zone_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Borough, service zone, Manhattan and congestion-area flags of both ends of each clean train trip."""
    t = tables(spark, folder)
    dim, small = zone_attributes(t)
    df = ft.with_zones(clean_train_trips(t), dim, small=small)
    return df.select(
        "trip_id", "pu_borough", "pu_service_zone", "do_borough", "do_service_zone",
        F.col("pu_manhattan").cast("int").alias("pu_manhattan"), F.col("do_manhattan").cast("int").alias("do_manhattan"),
        F.col("pu_congestion").cast("int").alias("pu_congestion"), F.col("do_congestion").cast("int").alias("do_congestion"),
    )


ZONE_ENRICHMENT_SQL = CLEAN_TRAIN_SQL + "," + ZONE_DIMENSION_SQL + "," + _zoned_sql("clean_train") + """
SELECT trip_id, pu_borough, pu_service_zone, do_borough, do_service_zone,
       CAST(pu_manhattan AS INTEGER) AS pu_manhattan, CAST(do_manhattan AS INTEGER) AS do_manhattan,
       CAST(pu_congestion AS INTEGER) AS pu_congestion, CAST(do_congestion AS INTEGER) AS do_congestion
FROM zoned"""


def tariff_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """The rule-based tariff estimate of each clean train trip, as six components and their sum."""
    t = tables(spark, folder)
    dim, small = zone_attributes(t)
    df = ft.with_tariff(ft.with_zones(ft.with_calendar(clean_train_trips(t)), dim, small=small))
    return df.select("trip_id", *ft.TARIFF_FEATURES)


# Tariff components over a relation with calendar and zone columns.
TARIFF_COLUMNS_SQL = """
  CASE WHEN flat THEN 70.0 ELSE 3.0 + 3.5 * trip_distance END AS est_base_fare,
  CASE WHEN pu_congestion = 1 OR do_congestion = 1 THEN 2.5 ELSE 0.0 END AS est_congestion_surcharge,
  CASE WHEN pickup_hour >= 20 OR pickup_hour < 6 THEN 1.0
       WHEN day_of_week < 5 AND pickup_hour BETWEEN 16 AND 19 THEN CASE WHEN flat THEN 5.0 ELSE 2.5 END
       ELSE 0.0 END AS est_extra,
  (CASE WHEN PULocationID IN (132, 138) THEN 2.5 ELSE 0.0 END
   + CASE WHEN PULocationID = 138 OR DOLocationID = 138 THEN 5.0 ELSE 0.0 END
   + CASE WHEN PULocationID = 1 OR DOLocationID = 1 THEN 20.0 ELSE 0.0 END) AS est_airport_fee,
  1.0 AS est_improvement_surcharge,
  0.5 AS est_mta_tax"""

_TARIFF_INPUT_SQL = """,
cal AS (SELECT *, """ + CALENDAR_COLUMNS_SQL + """ FROM zoned),
flagged AS (SELECT *, ((PULocationID = 132 AND do_manhattan = 1) OR (DOLocationID = 132 AND pu_manhattan = 1)) AS flat FROM cal),
est AS (SELECT *, """ + TARIFF_COLUMNS_SQL + """ FROM flagged),
tariffed AS (SELECT *, est_base_fare + est_congestion_surcharge + est_extra + est_airport_fee
                       + est_improvement_surcharge + est_mta_tax AS est_total_fare_without_tolls FROM est)"""

TARIFF_ESTIMATE_SQL = CLEAN_TRAIN_SQL + "," + ZONE_DIMENSION_SQL + "," + _zoned_sql("clean_train") + _TARIFF_INPUT_SQL + """
SELECT trip_id, est_base_fare, est_congestion_surcharge, est_extra, est_airport_fee, est_improvement_surcharge,
       est_mta_tax, est_total_fare_without_tolls FROM tariffed"""


def tariff_sql_over(source_sql_name: str) -> str:
    """CTEs ending in 'tariffed': a relation's rows with zone, calendar and tariff columns."""
    return "," + ZONE_DIMENSION_SQL + "," + _zoned_sql(source_sql_name) + _TARIFF_INPUT_SQL


def feature_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distance x day part, pickup zone x hour and distance x rush flag of each clean train trip."""
    df = ft.with_interactions(ft.with_calendar(clean_train_trips(tables(spark, folder))))
    return df.select(
        "trip_id", F.col("distance_x_time_of_day").cast("double"), F.col("pickup_zone_x_hour").cast("bigint"),
        F.col("distance_x_rush_hour").cast("double"),
    )


FEATURE_INTERACTIONS_SQL = CLEAN_TRAIN_SQL + f""",
cal AS (SELECT *, {CALENDAR_COLUMNS_SQL} FROM clean_train)
SELECT trip_id, CAST(trip_distance * time_of_day_bucket AS DOUBLE) AS distance_x_time_of_day,
       CAST(PULocationID * pickup_hour AS BIGINT) AS pickup_zone_x_hour,
       CAST(trip_distance * is_rush_hour AS DOUBLE) AS distance_x_rush_hour
FROM cal"""


def training_rows(ctx: FeatureContext, trips: DataFrame) -> DataFrame:
    """Engineered, unscaled features of trips with a positive label."""
    return ctx.engineered(trips).where(F.col(ft.LABEL) > 0)


def fit_standard_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the scaling statistics of the fourteen standardised columns on clean train rows."""
    t = tables(spark, folder)
    ctx = FeatureContext(t)
    model = ft.fit_scaler(training_rows(ctx, clean_train_trips(t)), ft.SCALED_FEATURES)
    model.save(spark, os.path.join(run_folder(spark, "scaler"), "scaler"))
    return model.to_frame(spark)


_SCALED_SQL_EXPR = {
    "trip_distance": "trip_distance",
    "pickup_hour": "pickup_hour",
    "day_of_week": "day_of_week",
    "is_weekend": "is_weekend",
    "is_holiday": "is_holiday",
    "haversine_distance": HAVERSINE_SQL,
    "time_of_day_bucket": "time_of_day_bucket",
    "pickup_hour_sin": "hour_sin",
    "pickup_hour_cos": "hour_cos",
    "est_base_fare": "est_base_fare",
    "est_congestion_surcharge": "est_congestion_surcharge",
    "est_extra": "est_extra",
    "est_airport_fee": "est_airport_fee",
    "est_total_fare_without_tolls": "est_total_fare_without_tolls",
}

FIT_STANDARD_SCALER_SQL = CLEAN_TRAIN_SQL + tariff_sql_over("clean_train") + """,
rows AS (SELECT * FROM tariffed WHERE total_amount - tip_amount > 0)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS "column", count({expr}) AS n, avg({expr}) AS mean,
  CASE WHEN stddev_pop({expr}) = 0 OR stddev_pop({expr}) IS NULL THEN 1.0 ELSE stddev_pop({expr}) END AS std FROM rows"""
    for name, expr in _SCALED_SQL_EXPR.items()
)


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Zones with 'Unknown' for missing names and a 'Borough - Zone' display name."""
    z = tables(spark, folder).zones()
    borough = F.coalesce("Borough", F.lit(ft.UNKNOWN))
    zone = F.coalesce("Zone", F.lit(ft.UNKNOWN))
    return z.select(
        "LocationID", borough.alias("borough"), zone.alias("zone"),
        F.coalesce("service_zone", F.lit(ft.UNKNOWN)).alias("service_zone"),
        F.concat_ws(" - ", borough, zone).alias("display_name"),
    )


ZONE_LOOKUP_SQL = """
SELECT LocationID, coalesce(Borough, 'Unknown') AS borough, coalesce(Zone, 'Unknown') AS zone,
       coalesce(service_zone, 'Unknown') AS service_zone,
       coalesce(Borough, 'Unknown') || ' - ' || coalesce(Zone, 'Unknown') AS display_name
FROM taxi_zones"""


def baseline_table(t: TripTables, out: str | None = None) -> tuple[DataFrame, ft.ScalerModel]:
    """Train and test baseline feature rows with three columns scaled on train statistics."""
    def prep(df: DataFrame, split: str) -> DataFrame:
        df = ft.with_calendar(ft.with_label(df))
        return df.select("trip_id", F.lit(split).alias("split"), *ft.BASELINE_FEATURES, ft.LABEL)

    train = prep(clean_train_trips(t), "train").where(F.col(ft.LABEL) > 0)
    test = prep(test_trips(t), "test")
    scaler = ft.fit_scaler(train, ft.BASELINE_SCALED)
    if out:
        scaler.save(t.spark, ft.scaler_path(out))
    both = scaler.transform(train.unionByName(test))
    both = both.select(
        "trip_id", "split", "trip_distance", "PULocationID", "DOLocationID",
        F.col("pickup_hour").cast("double"), F.col("day_of_week").cast("double"), ft.LABEL,
    )
    return both, scaler


def build_baseline_features(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five-feature baseline table for train and test trips, with the train scaler."""
    t = tables(spark, folder)
    out = run_folder(spark, "baseline_features")
    table, _ = baseline_table(t, out)
    return write_table(table, os.path.join(out, "features"), ["split"])


BUILD_BASELINE_FEATURES_SQL = ALL_SPLITS_SQL + """,
rows AS (
  SELECT trip_id, 'train' AS split, trip_distance, PULocationID, DOLocationID,
         CAST(hour(tpep_pickup_datetime) AS DOUBLE) AS h, CAST(isodow(tpep_pickup_datetime) - 1 AS DOUBLE) AS d,
         total_amount - tip_amount AS total_fare_amount
  FROM clean_train WHERE total_amount - tip_amount > 0
  UNION ALL
  SELECT trip_id, 'test', trip_distance, PULocationID, DOLocationID,
         CAST(hour(tpep_pickup_datetime) AS DOUBLE), CAST(isodow(tpep_pickup_datetime) - 1 AS DOUBLE),
         total_amount - tip_amount
  FROM test_trips),
st AS (
  SELECT avg(trip_distance) AS m1, CASE WHEN stddev_pop(trip_distance) = 0 THEN 1.0 ELSE stddev_pop(trip_distance) END AS s1,
         avg(h) AS m2, CASE WHEN stddev_pop(h) = 0 THEN 1.0 ELSE stddev_pop(h) END AS s2,
         avg(d) AS m3, CASE WHEN stddev_pop(d) = 0 THEN 1.0 ELSE stddev_pop(d) END AS s3
  FROM rows WHERE split = 'train')
SELECT trip_id, split, (trip_distance - m1) / s1 AS trip_distance, PULocationID, DOLocationID,
       (h - m2) / s2 AS pickup_hour, (d - m3) / s3 AS day_of_week, total_fare_amount
FROM rows, st"""


def engineered_table(ctx: FeatureContext, features=ft.ENGINEERED_FEATURES) -> tuple[DataFrame, DataFrame, ft.ScalerModel]:
    """Unscaled engineered train rows (positive label) and test rows, and the scaler fitted on train."""
    t = ctx.tables
    train = training_rows(ctx, clean_train_trips(t))
    test = ctx.engineered(test_trips(t))
    scaler = ft.fit_scaler(train, [c for c in ft.SCALED_FEATURES if c in features])
    return train, test, scaler


def build_engineered_features(spark: SparkSession, folder: str) -> DataFrame:
    """Store the 43-feature engineered table for train and test trips, scaled with train statistics."""
    t = tables(spark, folder)
    ctx = FeatureContext(t)
    train, test, scaler = engineered_table(ctx)
    out = run_folder(spark, "engineered_features")
    scaler.save(spark, ft.scaler_path(out))
    cols = ["trip_id", "split", *ft.ENGINEERED_FEATURES, ft.LABEL]
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return write_table(scaler.transform(both.select(*cols)), os.path.join(out, "features"), ["split"])
