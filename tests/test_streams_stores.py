"""Streaming jobs survive restarts; ingest, snapshots and history keep their promises."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from farelens.plans import stores, streams
from farelens.plans.inputs import clean_train_trips, tables
from farelens.sources.store import VersionedStore
from farelens.sources.tables import REQUIRED_TRIP_COLUMNS, check_each_file


def _split_files(spark, folder: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Write a table as several files in file order, staged beside a new landing folder."""
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    staged = tempfile.mkdtemp(prefix="staged-", dir="/tmp")
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).withColumn("_pos", F.monotonically_increasing_id())
    bounds = df.select(F.ntile(parts).over(Window.orderBy("_pos")).alias("part"), "*").drop("_pos")
    paths = []
    for p in range(1, parts + 1):
        out = os.path.join(staged, f"{name}_{p}")
        bounds.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(out)
        files = [f for f in os.listdir(out) if f.endswith(".parquet")]
        paths.append((os.path.join(out, files[0]), os.path.join(landing, f"{name}_{p:03d}.parquet")))
    return landing, paths


def _deliver(paths, upto):
    for src, dst in paths[:upto]:
        if not os.path.exists(dst):
            os.link(src, dst)


def test_stream_clean_trips_resumes_without_loss_or_duplicates(spark, sf0001):
    landing, paths = _split_files(spark, sf0001, "trips", 3)
    # Re-sent copies follow their originals in file order, so some land in a later file.
    months = tables(spark, sf0001).months("train")
    out = tempfile.mkdtemp(prefix="stream-clean-", dir="/tmp")
    _deliver(paths, 2)
    first = streams.stream_clean_trips_into(spark, landing, months, out).count()
    _deliver(paths, 3)
    final = streams.stream_clean_trips_into(spark, landing, months, out)
    again = streams.stream_clean_trips_into(spark, landing, months, out)
    want = sorted(clean_train_trips(tables(spark, sf0001)).collect())
    assert first <= len(want)
    assert sorted(final.collect()) == want
    assert sorted(again.collect()) == want


def test_stream_monthly_summary_restart_gives_same_result(spark, sf0001):
    landing, paths = _split_files(spark, sf0001, "trips", 2)
    out = tempfile.mkdtemp(prefix="stream-fares-", dir="/tmp")
    _deliver(paths, 1)
    streams.stream_monthly_fare_summary_into(spark, landing, out)
    _deliver(paths, 2)
    result = sorted(streams.stream_monthly_fare_summary_into(spark, landing, out).collect())
    direct = sorted(streams.stream_monthly_fare_summary(spark, sf0001).collect())
    assert [r["pickup_month"] for r in result] == [r["pickup_month"] for r in direct]
    for a, b in zip(result, direct):
        assert a["trips"] == b["trips"] and abs(a["total_fare"] - b["total_fare"]) < 1e-6


def test_stream_quality_counts_match_batch(spark, sf0001):
    from farelens.plans.quality import monthly_quality_report

    landing, paths = _split_files(spark, sf0001, "trips", 2)
    out = tempfile.mkdtemp(prefix="stream-quality-", dir="/tmp")
    _deliver(paths, 1)
    streams.stream_monthly_quality_counts_into(spark, landing, out)
    _deliver(paths, 2)
    got = sorted(streams.stream_monthly_quality_counts_into(spark, landing, out).select("source_month", "name", "column", "violations").collect())
    want = sorted(monthly_quality_report(spark, sf0001).select("source_month", "name", "column", "violations").collect())
    assert got == want


def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path):
    for name in ("trips", "month_targets"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job, columns in (
        (streams.stream_clean_trips, ["trip_id"]),
        (streams.stream_monthly_fare_summary, ["pickup_month", "trips"]),
        (streams.stream_monthly_quality_counts, ["source_month", "name", "column", "violations"]),
    ):
        want = sorted(job(spark, sf0001).select(*columns).collect())
        assert want
        assert sorted(job(spark, str(tmp_path)).select(*columns).collect()) == want


def test_ingest_dry_run_restart_and_copies(spark, sf0001):
    store = tempfile.mkdtemp(prefix="trip-store-", dir="/tmp")
    dry = {(r["year"], r["month"]): r["status"] for r in stores.ingest_trip_months_into(spark, sf0001, store, dry_run=True).collect()}
    assert not os.path.exists(os.path.join(store, "trips"))
    assert dry[(2026, 3)] == "missing" and dry[(2024, 1)] == "loaded"
    first = {(r["year"], r["month"]): r for r in stores.ingest_trip_months_into(spark, sf0001, store).collect()}
    second = {(r["year"], r["month"]): r["status"] for r in stores.ingest_trip_months_into(spark, sf0001, store).collect()}
    assert all(s in ("present", "missing") for s in second.values())
    held = spark.read.parquet(os.path.join(store, "trips"))
    per_month = {(r["year"], r["month"]): r["count"] for r in held.groupBy("year", "month").count().collect()}
    for key, r in first.items():
        if r["status"] == "loaded":
            assert per_month[key] == r["distinct_trips"]
    assert held.count() == held.select("trip_id").distinct().count()


def test_snapshot_versions_increase(spark, sf0001):
    a = stores.snapshot_dataset_version(spark, sf0001, name="test_snapshot").first()
    b = stores.snapshot_dataset_version(spark, sf0001, name="test_snapshot").first()
    assert b["version"] == a["version"] + 1
    assert a["row_count"] == b["row_count"] and a["column_names"] == b["column_names"]


def test_metrics_history_appends(spark, sf0001):
    rows = stores.append_metrics_history(spark, sf0001).collect()
    assert {r["scope"] for r in rows} == {"model", "month"}


def test_snapshot_after_an_interrupted_write(spark, tmp_path):
    class Broken(VersionedStore):
        def _append(self, *args):
            raise RuntimeError("interrupted")

    rows = spark.range(5)
    with pytest.raises(RuntimeError):
        Broken(spark, str(tmp_path)).write_dataset("a", rows)
    entry = VersionedStore(spark, str(tmp_path)).write_dataset("a", rows).first()
    assert (entry["version"], entry["row_count"]) == (1, 5)


def test_a_file_without_a_required_column_fails(spark, sf0001, tmp_path):
    trips = spark.read.parquet(os.path.join(sf0001, "trips.parquet")).limit(50)
    path = str(tmp_path / "trips.parquet")
    trips.coalesce(1).write.parquet(path)
    check_each_file(spark, path, REQUIRED_TRIP_COLUMNS)
    trips.drop("fare_amount").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="fare_amount"):
        check_each_file(spark, path, REQUIRED_TRIP_COLUMNS)
