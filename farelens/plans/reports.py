"""Exploratory report jobs over clean train trips, each with its SQL statement where one exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import reports as rep
from farelens.operators.cleaning import clean_inference, clean_training
from farelens.plans.inputs import CLEAN_TRAIN_SQL, SPLIT_MONTHS_SQL, clean_train_trips, tables


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_train_trips(tables(spark, folder))


def fare_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare by pickup hour over clean train trips."""
    return rep.fare_by_hour(_clean(spark, folder))


FARE_BY_HOUR_SQL = CLEAN_TRAIN_SQL + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(total_amount - tip_amount) AS mean_fare
FROM clean_train GROUP BY 1"""


def fare_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare by pickup weekday (Monday = 0) with weekday names."""
    return rep.fare_by_weekday(_clean(spark, folder))


FARE_BY_WEEKDAY_SQL = CLEAN_TRAIN_SQL + """
SELECT CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(tpep_pickup_datetime)] AS day_name,
       count(*) AS trips, avg(total_amount - tip_amount) AS mean_fare
FROM clean_train GROUP BY 1, 2"""


def weekend_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean train trips picked up on weekdays (0) and weekends (1)."""
    return rep.weekend_trip_counts(_clean(spark, folder))


WEEKEND_TRIP_COUNTS_SQL = CLEAN_TRAIN_SQL + """
SELECT CAST(CASE WHEN isodow(tpep_pickup_datetime) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, count(*) AS trips
FROM clean_train GROUP BY 1"""


def fare_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare by payment type with payment names."""
    return rep.fare_by_payment_type(_clean(spark, folder))


FARE_BY_PAYMENT_TYPE_SQL = CLEAN_TRAIN_SQL + """
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip'
            ELSE CAST(payment_type AS VARCHAR) END AS payment_name,
       count(*) AS trips, avg(total_amount - tip_amount) AS mean_fare
FROM clean_train GROUP BY 1, 2"""


def fare_by_ratecode(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare by rate code with rate names."""
    return rep.fare_by_ratecode(_clean(spark, folder))


FARE_BY_RATECODE_SQL = CLEAN_TRAIN_SQL + """
SELECT RatecodeID,
       CASE RatecodeID WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated' WHEN 6 THEN 'Group Ride'
            WHEN 99 THEN 'Unknown' ELSE CAST(RatecodeID AS VARCHAR) END AS ratecode_name,
       count(*) AS trips, avg(total_amount - tip_amount) AS mean_fare
FROM clean_train GROUP BY 1, 2"""


def dataset_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and cleaned row counts per manifest split, and the share retained.

    Train and drift months are cleaned in training mode; test months in
    inference mode (one row per distinct trip).
    """
    t = tables(spark, folder)
    months = t.split_months()
    split_of = F.try_element_at(
        F.create_map(*[x for sp, ms in months.items() for m in ms for x in (F.lit(m), F.lit(sp))]), F.col("source_month")
    )
    raw = t.trips().where(F.col("source_month").isin([m for ms in months.values() for m in ms]))
    raw_n = raw.groupBy(split_of.alias("split")).agg(F.count(F.lit(1)).alias("raw_rows"))
    training = clean_training(raw.where(split_of.isin("train", "drift")))
    inference = clean_inference(raw.where(split_of == "test"))
    clean_n = (
        training.unionByName(inference)
        .groupBy(split_of.alias("split"))
        .agg(F.count(F.lit(1)).alias("clean_rows"))
    )
    splits = spark.createDataFrame([(s,) for s in ("train", "drift", "test") if s in months], "split string")
    out = splits.join(raw_n, "split", "left").join(clean_n, "split", "left")
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    clean_rows = F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "split",
        raw_rows.alias("raw_rows"),
        clean_rows.alias("clean_rows"),
        F.when(raw_rows > 0, F.lit(100.0) * clean_rows / raw_rows).alias("retained_pct"),
    )


DATASET_SIZES_SQL = """
WITH """ + SPLIT_MONTHS_SQL + """,
raw AS (SELECT s.split, t.* FROM trips t JOIN split_months s ON t.source_month = s.ym),
dist AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY split, trip_id ORDER BY trip_id) = 1),
raw_n AS (SELECT split, count(*) AS n FROM raw GROUP BY 1),
clean_n AS (
  SELECT split, count(*) AS n FROM dist
  WHERE split = 'test' OR (
    tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND total_amount IS NOT NULL AND tip_amount IS NOT NULL
    AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
    AND tpep_pickup_datetime >= TIMESTAMP '2023-12-01 00:00:00'
    AND tpep_dropoff_datetime >= tpep_pickup_datetime AND trip_distance >= 0
    AND total_amount > 0 AND total_amount < 500 AND fare_amount >= 3 AND fare_amount < 500)
  GROUP BY 1),
splits AS (SELECT DISTINCT split FROM month_targets WHERE split IN ('train', 'drift', 'test'))
SELECT s.split, coalesce(r.n, 0) AS raw_rows, coalesce(c.n, 0) AS clean_rows,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 100.0 * coalesce(c.n, 0) / r.n END AS retained_pct
FROM splits s LEFT JOIN raw_n r USING (split) LEFT JOIN clean_n c USING (split)"""


def fare_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Fare statistics per one-mile distance band up to fifty miles."""
    return rep.fare_by_distance_band(_clean(spark, folder))


FARE_BY_DISTANCE_BAND_SQL = CLEAN_TRAIN_SQL + """
SELECT CAST(floor(trip_distance) AS INTEGER) AS band_lo, floor(trip_distance) + 0.5 AS midpoint,
       count(*) AS trips, avg(total_amount - tip_amount) AS mean_fare,
       quantile_cont(total_amount - tip_amount, 0.5) AS median_fare
FROM clean_train WHERE trip_distance > 0 AND trip_distance <= 50 AND floor(trip_distance) < 50
GROUP BY 1, 2"""


_SEGMENT_SQL = CLEAN_TRAIN_SQL + """
SELECT CASE WHEN {cond} THEN '{member}' ELSE '{other}' END AS {key}, count(*) AS trips,
       avg(total_amount - tip_amount) AS mean_fare, quantile_cont(total_amount - tip_amount, 0.5) AS median_fare,
       avg(trip_distance) AS mean_distance
FROM clean_train GROUP BY 1"""


def overnight_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fares of overnight pickups (8 pm to 6 am) against all other trips."""
    return rep.overnight_fare_summary(_clean(spark, folder))


OVERNIGHT_FARE_SUMMARY_SQL = _SEGMENT_SQL.format(
    cond="hour(tpep_pickup_datetime) >= 20 OR hour(tpep_pickup_datetime) < 6",
    member="Overnight ride", other="Non-overnight ride", key="ride_time",
)


def rush_hour_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fares and distances of weekday 16-19 pickups against all other trips."""
    return rep.rush_hour_fare_summary(_clean(spark, folder))


RUSH_HOUR_FARE_SUMMARY_SQL = _SEGMENT_SQL.format(
    cond="isodow(tpep_pickup_datetime) <= 5 AND hour(tpep_pickup_datetime) BETWEEN 16 AND 19",
    member="Rush-hour ride", other="Non-rush-hour ride", key="ride_period",
)


def holiday_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fares and distances of trips on listed holidays against all other trips."""
    return rep.holiday_fare_summary(_clean(spark, folder))


HOLIDAY_FARE_SUMMARY_SQL = _SEGMENT_SQL.format(
    cond="CAST(tpep_pickup_datetime AS DATE) IN ("
    + ", ".join(f"DATE '{d}'" for d in rep.REPORT_HOLIDAYS)
    + ")",
    member="Holiday", other="Non-holiday", key="day_type",
)


def airport_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fares and distances of trips touching an airport zone against all other trips."""
    return rep.airport_fare_summary(_clean(spark, folder))


AIRPORT_FARE_SUMMARY_SQL = _SEGMENT_SQL.format(
    cond="PULocationID IN (1, 132, 138) OR DOLocationID IN (1, 132, 138)",
    member="Airport ride", other="Non-airport ride", key="ride_type",
)


def airport_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips and mean fare on airport routes against local rides."""
    return rep.airport_trip_share(_clean(spark, folder))


AIRPORT_TRIP_SHARE_SQL = CLEAN_TRAIN_SQL + """,
g AS (
  SELECT CASE WHEN PULocationID IN (1, 132, 138) OR DOLocationID IN (1, 132, 138)
              THEN 'Airport/Toll Route' ELSE 'Local Ride' END AS trip_type,
         count(*) AS trips, avg(total_amount - tip_amount) AS mean_fare
  FROM clean_train GROUP BY 1)
SELECT trip_type, trips, trips / sum(trips) OVER () AS share, mean_fare FROM g"""


def speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed by pickup hour over trips longer than 2 minutes and half a mile, below 80 mph."""
    return rep.speed_by_hour(_clean(spark, folder))


SPEED_BY_HOUR_SQL = CLEAN_TRAIN_SQL + """,
s AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS m,
         trip_distance AS d
  FROM clean_train),
k AS (SELECT pickup_hour, d / (m / 60.0) AS mph FROM s WHERE m > 2 AND d > 0.5)
SELECT pickup_hour, count(*) AS trips, avg(mph) AS mean_speed_mph FROM k WHERE mph < 80 GROUP BY 1"""


def tip_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip for card and cash payments."""
    return rep.tip_by_payment_type(_clean(spark, folder))


TIP_BY_PAYMENT_TYPE_SQL = CLEAN_TRAIN_SQL + """
SELECT payment_type, CASE payment_type WHEN 1 THEN 'Credit Card' ELSE 'Cash' END AS payment_name,
       count(*) AS trips, avg(tip_amount) AS mean_tip
FROM clean_train WHERE payment_type IN (1, 2) GROUP BY 1, 2"""


def fare_per_mile_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-trip fare per mile by pickup hour, for trips over half a mile and ratios below 20."""
    return rep.fare_per_mile_by_hour(_clean(spark, folder))


FARE_PER_MILE_BY_HOUR_SQL = CLEAN_TRAIN_SQL + """,
r AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
             (total_amount - tip_amount) / trip_distance AS fpm
      FROM clean_train WHERE trip_distance > 0.5)
SELECT pickup_hour, count(*) AS trips, avg(fpm) AS mean_fare_per_mile FROM r WHERE fpm < 20 GROUP BY 1"""


_HISTOGRAM_SQL = """,
f AS ({values}),
st AS (SELECT min(v) AS mn, max(v) AS mx, count(*) AS n, (max(v) - min(v)) / {bins} AS w FROM f),
grid AS (SELECT CAST(range AS INTEGER) AS bin, mn + (range - 1) * w AS lo, mn + range * w AS hi, w, n
         FROM st, range(1, {bins} + 1)),
cnt AS (SELECT least(greatest(CAST(floor((v - mn) / w) AS INTEGER) + 1, 1), {bins}) AS bin, count(*) AS c
        FROM f, st GROUP BY 1)"""


def short_trip_fare_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fare counts in forty equal bins for trips of at most half a mile."""
    return rep.short_trip_fare_histogram(_clean(spark, folder))


SHORT_TRIP_FARE_HISTOGRAM_SQL = CLEAN_TRAIN_SQL + _HISTOGRAM_SQL.format(
    values="SELECT total_amount - tip_amount AS v FROM clean_train WHERE trip_distance > 0 AND trip_distance <= 0.5",
    bins=40,
) + """
SELECT g.bin, g.lo, g.hi, coalesce(c.c, 0) AS trips FROM grid g LEFT JOIN cnt c USING (bin)"""


def fare_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fare densities in 50 equal bins, with the 99.5th percentile display limit."""
    return rep.fare_histogram(_clean(spark, folder))


FARE_HISTOGRAM_SQL = CLEAN_TRAIN_SQL + _HISTOGRAM_SQL.format(
    values="SELECT total_amount - tip_amount AS v FROM clean_train", bins=50
) + """,
p AS (SELECT quantile_cont(v, 0.995) AS p995 FROM f)
SELECT g.bin, g.lo, g.hi, coalesce(c.c, 0) AS trips, coalesce(c.c, 0) / (g.n * g.w) AS density, p.p995
FROM grid g LEFT JOIN cnt c USING (bin), p"""


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distance densities in 50 equal bins, up to the 99.5th percentile."""
    return rep.distance_histogram(_clean(spark, folder))


DISTANCE_HISTOGRAM_SQL = CLEAN_TRAIN_SQL + """,
cut AS (SELECT quantile_cont(trip_distance, 0.995) AS cutoff FROM clean_train)""" + _HISTOGRAM_SQL.format(
    values="SELECT trip_distance AS v FROM clean_train, cut WHERE trip_distance <= cutoff", bins=50
) + """
SELECT g.bin, g.lo, g.hi, coalesce(c.c, 0) AS trips, coalesce(c.c, 0) / (g.n * g.w) AS density, cut.cutoff
FROM grid g LEFT JOIN cnt c USING (bin), cut"""


def fare_density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of fare on 200 even points from min to max."""
    df = _clean(spark, folder).select((F.col("total_amount") - F.col("tip_amount")).alias("fare"))
    return rep.gaussian_kde(df, "fare", 200)


FARE_DENSITY_CURVE_SQL = CLEAN_TRAIN_SQL + """,
f AS (SELECT total_amount - tip_amount AS v FROM clean_train),
st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS mn, max(v) AS mx,
              stddev_samp(v) * pow(count(*), -0.2) AS h FROM f),
vc AS (SELECT v, count(*) AS c FROM f GROUP BY v),
grid AS (SELECT CAST(range + 1 AS INTEGER) AS point, mn + range * ((mx - mn) / 199) AS x FROM st, range(0, 200))
SELECT point, x, sum(c * exp(-0.5 * ((x - v) / h) * ((x - v) / h))) * (1.0 / (n * h * sqrt(2 * pi()))) AS density
FROM grid, vc, st GROUP BY point, x, n, h"""


def fare_by_pickup_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean fare by pickup borough; unknown zones and null boroughs are left out."""
    t = tables(spark, folder)
    return rep.fare_by_zone_attribute(clean_train_trips(t), t.zones(), "Borough", "borough")


FARE_BY_PICKUP_BOROUGH_SQL = CLEAN_TRAIN_SQL + """
SELECT z.Borough AS borough, count(*) AS trips, avg(c.total_amount - c.tip_amount) AS mean_fare
FROM clean_train c JOIN taxi_zones z ON c.PULocationID = z.LocationID
WHERE z.Borough IS NOT NULL GROUP BY 1"""


def fare_by_pickup_service_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean fare by pickup service zone; unknown zones and null values are left out."""
    t = tables(spark, folder)
    return rep.fare_by_zone_attribute(clean_train_trips(t), t.zones(), "service_zone", "service_zone")


FARE_BY_PICKUP_SERVICE_ZONE_SQL = CLEAN_TRAIN_SQL + """
SELECT z.service_zone AS service_zone, count(*) AS trips, avg(c.total_amount - c.tip_amount) AS mean_fare
FROM clean_train c JOIN taxi_zones z ON c.PULocationID = z.LocationID
WHERE z.service_zone IS NOT NULL GROUP BY 1"""


def approx_column_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and tails of every numeric trip column over all delivered rows."""
    return rep.approx_column_quantiles(tables(spark, folder).trips())


def approx_fare_quantiles_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup zone over clean train trips."""
    return rep.approx_fare_quantiles_by_zone(_clean(spark, folder))


def zone_pair_fare_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare and mean distance per (pickup borough, dropoff borough) over clean train trips.

    Missing boroughs read as 'Unknown'. The table behind a borough-to-borough
    fare review: flat-rate and cross-borough routes stand out at once.
    """
    from farelens.operators import features as ft
    from farelens.plans.features import zone_attributes

    t = tables(spark, folder)
    dim, small = zone_attributes(t)
    zoned = ft.with_zones(clean_train_trips(t), dim, small=small)
    fare = F.col("total_amount") - F.col("tip_amount")
    return zoned.groupBy("pu_borough", "do_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(fare).alias("mean_fare"), F.avg("trip_distance").alias("mean_distance")
    )


ZONE_PAIR_FARE_MATRIX_SQL = CLEAN_TRAIN_SQL + """
SELECT coalesce(pz.Borough, 'Unknown') AS pu_borough, coalesce(dz.Borough, 'Unknown') AS do_borough, count(*) AS trips,
       avg(c.total_amount - c.tip_amount) AS mean_fare, avg(c.trip_distance) AS mean_distance
FROM clean_train c LEFT JOIN taxi_zones pz ON c.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON c.DOLocationID = dz.LocationID
GROUP BY 1, 2"""
