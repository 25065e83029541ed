"""Typed readers for the trip, zone, coordinate, manifest and quote tables.

Every reader uses an explicit schema, so months delivered with slightly
different physical types still read as one table, and a missing required
column fails at read time instead of producing silent nulls downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("source_month", T.StringType()),
    ]
)

# Columns every trip delivery must carry; the rest may be absent in older files.
REQUIRED_TRIP_COLUMNS = (
    "trip_id",
    PICKUP,
    DROPOFF,
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "source_month",
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
POINT_SCHEMA = T.StructType(
    [T.StructField("LocationID", T.LongType()), T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
)
CENTROID_SCHEMA = T.StructType(
    [T.StructField("Borough", T.StringType()), T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
)
MANIFEST_SCHEMA = T.StructType(
    [T.StructField("split", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_hour", T.LongType()),
        T.StructField("day_of_week", T.LongType()),
    ]
)



def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL, so that comparisons treat both as missing."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(~F.isnan(c), c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def check_columns(spark: SparkSession, path: str, required: tuple[str, ...]) -> None:
    """Fail when the files at ``path`` lack any required column."""
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")


def check_each_file(spark: SparkSession, path: str, required: tuple[str, ...]) -> None:
    """Fail when a file at ``path`` holds rows but no value at all in a required column."""
    held = spark.read.schema(TRIP_SCHEMA).parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
    counts = held.agg(*[F.count(c).alias(c) for c in required])
    bad = counts.where(" or ".join(f"`{c}` = 0" for c in required)).orderBy("file").first()
    if bad:
        raise ValueError(f"{bad['file']} lacks required columns: {', '.join(c for c in required if bad[c] == 0)}")


def read_trips(spark: SparkSession, path: str, columns: list[str] | None = None, check: bool = True) -> DataFrame:
    """Read trip deliveries with the explicit trip schema.

    ``columns`` prunes the scan; NaN money or distance values become NULL.
    """
    if check:
        check_columns(spark, path, REQUIRED_TRIP_COLUMNS)
    df = spark.read.schema(TRIP_SCHEMA).parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return nan_to_null(df)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone table from Parquet, or from the published CSV lookup (header row, 'N/A' as null)."""
    if path.lower().endswith(".csv"):
        return spark.read.schema(ZONE_SCHEMA).option("header", True).option("nullValue", "N/A").csv(path)
    return spark.read.schema(ZONE_SCHEMA).parquet(path)


def read_zone_points(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POINT_SCHEMA).parquet(path)


def read_borough_centroids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CENTROID_SCHEMA).parquet(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_quote_requests(spark: SparkSession, path: str) -> DataFrame:
    return nan_to_null(spark.read.schema(QUOTE_SCHEMA).parquet(path))


def month_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' for integer year and month columns."""
    return F.format_string("%04d-%02d", year, month)


class TripTables:
    """The workload's tables in one folder, as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._months: dict[str, list[str]] | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def trips(self, columns: list[str] | None = None) -> DataFrame:
        return read_trips(self.spark, self.path("trips"), columns)

    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.path("taxi_zones"))

    def zone_points(self) -> DataFrame:
        return read_zone_points(self.spark, self.path("zone_points"))

    def borough_centroids(self) -> DataFrame:
        return read_borough_centroids(self.spark, self.path("borough_centroids"))

    def manifest(self) -> DataFrame:
        return read_manifest(self.spark, self.path("month_targets"))

    def quote_requests(self) -> DataFrame:
        return read_quote_requests(self.spark, self.path("quote_requests"))

    def split_months(self) -> dict[str, list[str]]:
        """Month labels of each manifest split, read once onto the driver.

        Only different months are collected: twelve a year, however many rows the manifest has.
        """
        if self._months is None:
            rows = (
                self.manifest()
                .select("split", month_label(F.col("year"), F.col("month")).alias("ym"))
                .distinct()
                .collect()
            )
            months: dict[str, list[str]] = {}
            for r in rows:
                months.setdefault(r["split"], []).append(r["ym"])
            self._months = {k: sorted(v) for k, v in months.items()}
        return self._months

    def months(self, split: str) -> list[str]:
        return self.split_months().get(split, [])

    def split_trips(self, split: str, columns: list[str] | None = None) -> DataFrame:
        """Raw trips delivered in the months of one manifest split.

        The month list becomes an ``IN`` filter on ``source_month`` that the
        Parquet scan applies, so other months' row groups are skipped.
        """
        months = self.months(split)
        df = self.trips().where(F.col("source_month").isin(months))
        return df.select(*columns) if columns is not None else df
