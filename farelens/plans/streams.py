"""Streaming jobs over a folder of tables: the trip file (or new files beside it) read as a stream.

Each job runs its stream until every file present has been processed
(available-now trigger), with progress kept in a checkpoint folder, and
returns the sink's final contents. Running a job again with the same output
folder resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farelens.plans.inputs import tables
from farelens.plans.modeling import ModelingContext, frozen_model, price_quotes, quote_features
from farelens.session import run_folder
from farelens.streaming import pipelines as sp


def table_source(folder: str, name: str) -> str:
    """A table of ``folder`` as a stream source, whether it is one file or a folder of part files.

    The braces make it a pattern: a stream takes a plain path for a folder only.
    """
    return os.path.join(folder, f"{{{name}.parquet}}")


def stream_clean_trips_into(spark: SparkSession, source: str, months: list[str], out: str, pattern: str = "trips*.parquet") -> DataFrame:
    """Clean new trip files of ``source`` into ``out``; a rerun with the same ``out`` resumes."""
    sp.use_rocksdb_state(spark)
    stream = sp.clean_stream(sp.read_trip_stream(spark, source, pattern), months)
    sp.run_to_end(sp.append_to_files(stream, os.path.join(out, "trips"), os.path.join(out, "_checkpoint")))
    return spark.read.schema(stream.schema).parquet(os.path.join(out, "trips"))


def stream_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean train-month trips as a stream into an appended table; copies are dropped across batches."""
    months = tables(spark, folder).months("train")
    return stream_clean_trips_into(spark, table_source(folder, "trips"), months, run_folder(spark, "stream_clean"), "*")


def stream_monthly_fare_summary_into(spark: SparkSession, source: str, out: str, pattern: str = "trips*.parquet") -> DataFrame:
    """Maintain the monthly fare summary of new trip files of ``source`` in ``out``."""
    sp.use_rocksdb_state(spark)
    stream = sp.monthly_fare_stream(sp.read_trip_stream(spark, source, pattern))
    path = os.path.join(out, "summary")
    sp.run_to_end(sp.overwrite_table(stream, path, os.path.join(out, "_checkpoint")))
    return spark.read.parquet(path)


def stream_monthly_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup month counts and fare statistics of clean trips, maintained over the arriving stream."""
    return stream_monthly_fare_summary_into(spark, table_source(folder, "trips"), run_folder(spark, "stream_fares"), "*")


STREAM_MONTHLY_FARE_SUMMARY_SQL = """
WITH d AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       avg(total_amount - tip_amount) AS mean_fare, avg(trip_distance) AS mean_distance,
       sum(total_amount - tip_amount) AS total_fare
FROM d
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND total_amount IS NOT NULL AND tip_amount IS NOT NULL
  AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
  AND tpep_pickup_datetime >= TIMESTAMP '2023-12-01 00:00:00' AND tpep_dropoff_datetime >= tpep_pickup_datetime
  AND trip_distance >= 0 AND total_amount > 0 AND total_amount < 500 AND fare_amount >= 3 AND fare_amount < 500
GROUP BY 1"""


def stream_monthly_quality_counts_into(spark: SparkSession, source: str, out: str, pattern: str = "trips*.parquet") -> DataFrame:
    """Maintain the per-month quality counts of new trip files of ``source`` in ``out``."""
    stream = sp.quality_count_stream(sp.read_trip_stream(spark, source, pattern))
    path = os.path.join(out, "quality")
    sp.run_to_end(sp.overwrite_table(stream, path, os.path.join(out, "_checkpoint"), sp.quality_report_from_counts))
    return spark.read.parquet(path)


def stream_monthly_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running violation counts of the trip checks per delivery month, over every arriving row."""
    return stream_monthly_quality_counts_into(spark, table_source(folder, "trips"), run_folder(spark, "stream_quality"), "*")


def stream_quote_scoring_into(spark: SparkSession, folder: str, source: str, out: str, pattern: str = "quote_requests*.parquet") -> DataFrame:
    """Price new request files of ``source`` with the frozen model of ``folder``; answers go to ``out``."""
    sp.use_rocksdb_state(spark)
    mc = ModelingContext(spark, folder)
    model = frozen_model(mc)
    requests = sp.read_quote_stream(spark, source, pattern).dropDuplicates(["request_id"])
    answers = price_quotes(model, quote_features_stream(mc, requests))
    sp.run_to_end(sp.append_to_files(answers, os.path.join(out, "answers"), os.path.join(out, "_checkpoint")))
    return spark.read.schema(answers.schema).parquet(os.path.join(out, "answers"))


def quote_features_stream(mc: ModelingContext, requests: DataFrame) -> DataFrame:
    """Quote features of a de-duplicated request stream (the batch form removes copies itself)."""
    return quote_features(mc, requests, dedupe=False)


def stream_quote_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Price quote requests as they arrive with the stored frozen model; each request id is answered once."""
    requests = table_source(folder, "quote_requests")
    return stream_quote_scoring_into(spark, folder, requests, run_folder(spark, "stream_quotes"), "*")
