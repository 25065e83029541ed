"""Storage jobs: monthly ingest, versioned dataset snapshots and the metrics history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.stats import regression_metric_aggs
from farelens.operators import drift as dr
from farelens.operators import features as ft
from farelens.operators.cleaning import clean_monitoring, pickup_month
from farelens.plans.evaluation import tariff_predictions
from farelens.plans.inputs import SPLIT_MONTHS_SQL, clean_drift_trips, clean_train_trips, tables, test_trips
from farelens.session import run_folder
from farelens.sources import ingest
from farelens.sources.store import VersionedStore, append_metrics, metrics_history_path
from farelens.sources.tables import REQUIRED_TRIP_COLUMNS, check_columns, check_each_file


def ingest_trip_months_into(spark: SparkSession, folder: str, store: str, dry_run: bool = False) -> DataFrame:
    t = tables(spark, folder)
    check_columns(spark, t.path("trips"), REQUIRED_TRIP_COLUMNS)
    check_each_file(spark, t.path("trips"), REQUIRED_TRIP_COLUMNS)
    return ingest.ingest_months(spark, t.manifest(), t.trips(), store, dry_run)


def ingest_trip_months(spark: SparkSession, folder: str, dry_run: bool = False) -> DataFrame:
    """Load the manifest's delivered months into a new trip store and report coverage per month."""
    return ingest_trip_months_into(spark, folder, run_folder(spark, "trip_store"), dry_run)


INGEST_TRIP_MONTHS_SQL = "WITH " + SPLIT_MONTHS_SQL + """,
targets AS (SELECT DISTINCT split, year, month, printf('%04d-%02d', year, month) AS ym FROM month_targets),
cov AS (SELECT source_month, count(*) AS n, count(DISTINCT trip_id) AS d FROM trips GROUP BY 1)
SELECT split, year, month, coalesce(n, 0) AS rows_delivered, coalesce(d, 0) AS distinct_trips,
       CASE WHEN coalesce(n, 0) = 0 THEN 'missing' ELSE 'loaded' END AS status
FROM targets LEFT JOIN cov ON cov.source_month = targets.ym"""


def snapshot_dataset_version(spark: SparkSession, folder: str, name: str = "clean_train",
                             active_features: list[str] | None = None) -> DataFrame:
    """Store the clean train trips as the next version of a named dataset and return its manifest row."""
    store = VersionedStore(spark, name="datasets")
    entry = store.write_dataset(name, clean_train_trips(tables(spark, folder)), active_features)
    return entry.select("name", "version", "row_count", "column_names", "active_features")


def append_metrics_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append this run's per-model (per split) and per-month drift metrics to the history, in long form.

    Per model: the tariff estimate's n, RMSE, MAE and MAPE on each split.
    Per month: PSI, KS statistic and p-value of the label between clean
    train trips and each pickup month of monitoring-ready trips.
    """
    t = tables(spark, folder)
    run = uuid.uuid4().hex[:12]
    parts = [
        tariff_predictions(t, clean_train_trips(t)).withColumn("split", F.lit("train")),
        tariff_predictions(t, clean_drift_trips(t)).withColumn("split", F.lit("drift")),
        tariff_predictions(t, test_trips(t)).withColumn("split", F.lit("test")),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    model_metrics = both.groupBy("split").agg(*regression_metric_aggs("actual", "predicted", None)).withColumn(
        "model", F.lit("tariff_estimate")
    )
    ref = ft.with_label(clean_train_trips(t))
    monitored = ft.with_label(clean_monitoring(t.trips())).withColumn("month", pickup_month())
    monthly = dr.drift_report(ref, monitored, [ft.LABEL], key="month").select(
        "month", F.col("psi").alias("label_psi"), F.col("ks_statistic").alias("label_ks"), F.col("ks_pvalue").alias("label_ks_pvalue"),
        F.col("drifted").alias("label_drifted"), F.col("n_cur").alias("n_trips"),
    )
    path = metrics_history_path(spark)
    append_metrics(spark, run, "model", model_metrics, "model", "split", path)
    append_metrics(spark, run, "month", monthly, None, "month", path)
    return spark.read.parquet(path).where(F.col("run_id") == run)
