"""Feature steps can be put together freely, and model comparisons agree with separate scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelens.operators import features as ft
from farelens.operators import models as md
from farelens.plans.inputs import clean_train_trips
from farelens.plans.modeling import ModelingContext

LINEAR = md.ModelSpec("linear")


@pytest.fixture(scope="module")
def context(spark, sf0001):
    return ModelingContext(spark, sf0001)


def test_models_compared_in_one_pass_equal_separate_scores(context):
    train, test = context.train_rows(), context.test_rows()
    models = {
        "linear": context.fit(LINEAR), "short": context.fit(LINEAR, ["trip_distance", "pickup_hour"]),
        "tree": context.fit(md.ModelSpec("decision_tree", {"min_leaf": 50})),
        "svr": md.fit_model(md.ModelSpec("linear_svr"), train, ["trip_distance"], scale_columns=["trip_distance"]),
    }
    found = {r.model: r for r in md.compare_models(models, test).collect()}
    for name, model in models.items():
        error = F.abs(F.col("prediction") - F.col(ft.LABEL))
        n, mae = model.transform(test).agg(F.count(error), F.avg(error)).first()
        assert (found[name].n, found[name].mae) == (n, pytest.approx(mae))


def test_scalers_as_of_equal_fits_on_the_earlier_rows(context):
    rows = context.train_rows()
    found = ft.scalers_as_of(rows, ft.SCALED_FEATURES, "source_month")
    months = sorted(r[0] for r in rows.select("source_month").distinct().collect())
    assert list(found) == months[1:]
    for month, scaler in found.items():
        for a, b in zip(scaler.stats, ft.fit_scaler(rows.where(F.col("source_month") < month), ft.SCALED_FEATURES).stats):
            assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:])
