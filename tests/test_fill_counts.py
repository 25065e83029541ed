"""Filled defaults are counted, rejected trips are kept aside, and the cleaned tables stay as they are."""

from __future__ import annotations

import pytest
from sqlcheck import assert_same_rows

from farelens.operators import cleaning as cl
from farelens.plans import cleaning as plan
from farelens.plans.inputs import tables


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_fill_counts_match_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    assert_same_rows(plan.default_fill_counts(spark, folder), folder, plan.DEFAULT_FILL_COUNTS_SQL)


@pytest.mark.parametrize("training", [True, False])
def test_counted_cleaning_equals_plain_cleaning(spark, odd, training):
    trips = tables(spark, odd).split_trips("train")
    counted, fills = cl.clean_and_count_fills(trips, training)
    plain = (cl.clean_training if training else cl.clean_inference)(trips)
    assert sorted(map(repr, counted.collect())) == sorted(map(repr, plain.collect()))
    assert fills.get["rows_in"] >= plain.count()
    # Counting again after the fill finds nothing left to fill.
    again, none = cl.clean_and_count_fills(cl.fill_defaults(trips), training)
    again.count()
    assert [none.get[c] for c in cl.FILL_DEFAULTS] == [0, 0, 0]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_rejected_trips_match_sql_and_complete_the_cleaned_ones(spark, data, request):
    folder = request.getfixturevalue(data)
    rejected = plan.quarantine_rejected_trips(spark, folder)
    assert_same_rows(rejected, folder, plan.QUARANTINE_REJECTED_TRIPS_SQL)
    trips = tables(spark, folder).split_trips("train")
    kept = cl.clean_training(trips)
    assert kept.join(rejected, "trip_id", "left_semi").isEmpty()
    assert kept.count() + rejected.count() == trips.select("trip_id").distinct().count()


def test_partitions_are_written_in_few_files(spark, sf0001, tmp_path):
    trips = tables(spark, sf0001).trips().repartition(16)
    stored = plan.write_table(trips, str(tmp_path / "trips"), ["source_month"])
    assert len(stored.inputFiles()) == trips.select("source_month").distinct().count()
