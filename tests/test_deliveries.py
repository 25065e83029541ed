"""Months are replaced whole or not at all, and files of differing types read as one table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from farelens.sources.redelivery import MonthStore
from farelens.sources.tables import TripTables


@pytest.fixture
def trips(spark, sf0001):
    return TripTables(spark, sf0001).trips()


def ids(df):
    return sorted(r[0] for r in df.select("trip_id").collect())


def test_replacing_a_month(spark, trips, tmp_path):
    store = MonthStore(spark, str(tmp_path / "store"))
    old = trips.where("source_month in ('2024-01', '2024-02')")
    first = {r.month: r for r in store.replace(old).collect()}
    assert {r.status for r in first.values()} == {"new"}
    assert ids(store.read()) == ids(old.select("trip_id").distinct())
    january = trips.where("source_month = '2024-01' and trip_id % 10 != 3")
    new = january.withColumn("tip_amount", F.when(F.col("trip_id") % 10 == 4, None).otherwise(F.col("tip_amount")))
    report = {r.month: r for r in store.replace(new.unionByName(new).repartition(3)).collect()}
    n = ids(old.where("source_month = '2024-01'").select("trip_id").distinct())
    assert tuple(report["2024-01"]) == (
        "2024-01", "replaced", len(n), 0, sum(i % 10 == 3 for i in n),
        january.where("trip_id % 10 = 4 and tip_amount is not null").select("trip_id").distinct().count(), sum(i % 10 != 3 for i in n),
    )
    kept = first["2024-02"].rows_after
    assert tuple(report["2024-02"]) == ("2024-02", "kept", kept, 0, 0, 0, kept)
    assert ids(store.read(["2024-01"])) == [i for i in n if i % 10 != 3]
    again = {r.month: r for r in store.replace(new).collect()}["2024-01"]
    assert (again.added, again.removed, again.changed, again.rows_before) == (0, 0, 0, again.rows_after)


def test_a_stopped_replacement_changes_nothing(spark, trips, tmp_path):
    class Stopped(MonthStore):
        def commit(self, *args):
            raise RuntimeError("stopped")

    root = str(tmp_path / "store")
    old = trips.where("source_month in ('2024-01', '2024-02')")
    MonthStore(spark, root).replace(old)
    new = old.where("trip_id % 2 = 0")
    with pytest.raises(RuntimeError):
        Stopped(spark, root).replace(new)
    assert ids(MonthStore(spark, root).read()) == ids(old.select("trip_id").distinct())
    report = MonthStore(spark, root).replace(new).collect()
    assert ids(MonthStore(spark, root).read()) == ids(new.select("trip_id").distinct())
    assert {r.status for r in report} == {"replaced"} and all(r.removed > 0 == r.added for r in report)
