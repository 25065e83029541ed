"""Model families, scoring, quotes and tuning helpers obey their laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same_rows

from farelens.operators import models as md
from farelens.plans import modeling


def test_linear_matches_sql_and_reloads(spark, sf001):
    assert_same_rows(modeling.fit_linear_fare_model(spark, sf001), sf001, modeling.FIT_LINEAR_FARE_MODEL_SQL, rel=1e-6)


def test_ridge_matches_sql(spark, sf001):
    assert_same_rows(modeling.fit_ridge_fare_model(spark, sf001), sf001, modeling.FIT_RIDGE_FARE_MODEL_SQL, rel=1e-6)


def _toy(spark, n=400, seed=1):
    # Made-up regression rows for the estimator laws.
    rnd = np.random.default_rng(seed)
    x1 = rnd.normal(size=n)
    x2 = rnd.normal(size=n)
    y = 3.0 + 2.0 * x1 - 1.0 * x2 + rnd.normal(scale=0.3, size=n)
    rows = [(int(i), float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "trip_id long, x1 double, x2 double, total_fare_amount double"), x1, x2, y


def test_ridge_shrinks_and_alpha_zero_is_least_squares(spark):
    df, x1, x2, y = _toy(spark)
    x = np.column_stack([x1, x2])
    xc, yc = x - x.mean(axis=0), y - y.mean()
    for alpha in (0.0, 1.0, 100.0):
        m = md.fit_model(md.ModelSpec("ridge", {"alpha": alpha}), df, ["x1", "x2"])
        want = np.linalg.solve(xc.T @ xc + alpha * np.eye(2), xc.T @ yc)
        got = np.array([c for f, c in m.coefficients() if f != "(intercept)"])
        assert got == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_weight_three_equals_three_copies(spark):
    df, *_ = _toy(spark, 200)
    w = df.withColumn("weight", F.when(F.col("trip_id") % 5 == 0, F.lit(3.0)).otherwise(F.lit(1.0)))
    copies = df.unionByName(df.where(F.col("trip_id") % 5 == 0)).unionByName(df.where(F.col("trip_id") % 5 == 0))
    a = md.fit_model(md.ModelSpec("linear"), w, ["x1", "x2"], weight="weight").coefficients()
    b = md.fit_model(md.ModelSpec("linear"), copies, ["x1", "x2"]).coefficients()
    assert [c for _, c in a] == pytest.approx([c for _, c in b], rel=1e-8)


def test_linear_svr_minimises_its_objective(spark):
    df, x1, x2, y = _toy(spark)
    m = md.fit_model(md.ModelSpec("linear_svr", {"C": 1.0, "epsilon": 0.1}), df, ["x1", "x2"])
    theta = np.array([c for _, c in m.coefficients()])
    x = np.column_stack([x1, x2, np.ones(len(y))])

    def objective(t):
        r = np.maximum(np.abs(y - x @ t) - 0.1, 0.0)
        return 0.5 * t @ t + (r * r).sum()

    base = objective(theta)
    rnd = np.random.default_rng(0)
    for _ in range(50):
        assert objective(theta + rnd.normal(scale=1e-3, size=3)) >= base - 1e-9


def test_saved_model_predicts_identically(spark, sf0001):
    mc = modeling.ModelingContext(spark, sf0001)
    model = mc.fit(md.ModelSpec("decision_tree", {"min_leaf": 20}))
    version, path = mc.store.save_model("test_tree", model)
    again = md.FareModel.load(spark, path)
    rows = mc.test_rows()
    a = sorted(model.transform(rows).select("trip_id", "prediction").collect())
    b = sorted(again.transform(rows).select("trip_id", "prediction").collect())
    assert a == b and len(a) > 0


def test_scoring_keeps_every_row_and_nulls_missing_features(spark, sf0001):
    mc = modeling.ModelingContext(spark, sf0001)
    model = mc.fit(md.ModelSpec("linear"))
    trips = modeling.test_trips(mc.tables)
    feats = mc.features.engineered(trips)
    scored = modeling.score_table(model, feats)
    assert scored.count() == trips.count()
    missing = feats.where(~md.all_present(model.features)).count()
    assert scored.where(F.col("prediction").isNull()).count() == missing


def test_quote_law(spark, odd):
    mc = modeling.ModelingContext(spark, odd)
    model = mc.fit(md.ModelSpec("linear"))
    reqs = mc.tables.quote_requests()
    feats = modeling.quote_features(mc, reqs)
    quotes = {r["request_id"]: r["quote"] for r in modeling.price_quotes(model, feats).collect()}
    assert len(quotes) == reqs.select("request_id").distinct().count()
    valid = {
        r["request_id"]: r["v"]
        for r in reqs.select(
            "request_id",
            (F.col("PULocationID").between(1, 265) & F.col("DOLocationID").between(1, 265)
             & F.col("pickup_hour").between(0, 23) & F.col("day_of_week").between(0, 6)
             & F.col("trip_distance").isNotNull() & (F.col("trip_distance") >= 0)).alias("v"),
        ).collect()
    }
    for rid, q in quotes.items():
        if valid[rid]:
            assert q is not None and q >= 3
        else:
            assert q is None


def test_network_batches_span_frames():
    frames = [pd.DataFrame({"a": range(i, i + n)}) for i, n in [(0, 3), (3, 0), (3, 9), (12, 2)]]
    got = [b["a"].tolist() for b in md.batches_of(frames, 5)]
    assert got == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9], [10, 11, 12, 13]]
    assert list(md.batches_of([], 5)) == []


def test_tree_models_beat_the_mean(spark, sf0001):
    mc = modeling.ModelingContext(spark, sf0001)
    train, test = mc.train_rows(), mc.test_rows()
    mean = train.agg(F.avg("total_fare_amount")).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("total_fare_amount") - F.lit(mean)))).first()[0]
    for family, params in [("decision_tree", {"min_leaf": 50}), ("gradient_boosting", {"rounds": 20})]:
        row = modeling.test_metrics(mc.fit(md.ModelSpec(family, params)), test, family).first()
        assert row["mae"] < baseline


def test_importance_laws(spark, sf0001):
    imp = modeling.model_feature_importance(spark, sf0001).collect()
    assert 0 < len(imp) <= 20
    assert [r["rank"] for r in imp] == list(range(1, len(imp) + 1))
    assert all(a["importance"] >= b["importance"] for a, b in zip(imp, imp[1:]))
    mc = modeling.ModelingContext(spark, sf0001)
    unused = {f for f, v in modeling.frozen_model(mc).importances() if v == 0.0}
    perm = {r["feature"]: r for r in modeling.permutation_importance(spark, sf0001, n_rows=300).collect()}
    assert unused and all(abs(perm[f]["importance_mean"]) < 1e-9 for f in unused)


def test_zone_quantiles_within_rank_error(spark, sf001):
    from farelens.plans import reports
    from farelens.plans.inputs import clean_train_trips, tables

    got = {r["PULocationID"]: r for r in reports.approx_fare_quantiles_by_zone(spark, sf001).collect()}
    fares = {}
    for r in clean_train_trips(tables(spark, sf001)).select("PULocationID", (F.col("total_amount") - F.col("tip_amount")).alias("f")).collect():
        fares.setdefault(r["PULocationID"], []).append(r["f"])
    for zone, values in fares.items():
        values.sort()
        n = len(values)
        for q, name in [(0.5, "fare_p50"), (0.9, "fare_p90")]:
            v = got[zone][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            tol = max(1.0, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol
        assert got[zone]["trips"] == n


def test_network_learns_a_toy_function(spark):
    df, x1, x2, y = _toy(spark, 2000, seed=3)
    before = float(np.mean((y - y.mean()) ** 2))
    params = {"hidden": [16], "epochs": 30, "batch_size": 64, "learning_rate": 0.01, "validation_share": 0.1}
    model = md.fit_model(md.ModelSpec("neural_network", params), df.repartition(2), ["x1", "x2"])
    scored = model.transform(df).select(((F.col("prediction") - F.col("total_fare_amount")) ** 2).alias("e"))
    after = scored.agg(F.avg("e")).first()[0]
    assert after < 0.2 * before
    flat = md.mlp_forward  # the Spark prediction equals the numpy forward pass
    net = model.fitted
    shapes = [tuple(s) for s in net["shapes"]]
    w = np.array(net["weights"])
    layers, pos = [], 0
    for s in shapes:
        size = int(np.prod(s))
        layers.append(w[pos : pos + size].reshape(s))
        pos += size
    rows = model.transform(df.limit(5)).select("x1", "x2", "prediction").collect()
    want = flat(layers, np.array([[r["x1"], r["x2"]] for r in rows]))
    assert [r["prediction"] for r in rows] == pytest.approx(list(want), rel=1e-9)
