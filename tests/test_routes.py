"""Percentiles of groups equal numpy's, and route fares equal SQL."""

from __future__ import annotations

import numpy as np
import pytest
from sqlcheck import assert_same_rows

from farelens.functions.ranks import grouped_percentiles
from farelens.operators.history import HOUR, trailing_means
from farelens.plans import routes

PS = [0.0, 0.1, 0.5, 0.77, 1.0]


@pytest.mark.parametrize("ranges", [2, 256])
def test_grouped_percentiles_equal_numpy(spark, ranges):
    rnd = np.random.default_rng(3)
    groups = {
        "continuous": rnd.normal(size=3000), "tied": rnd.integers(0, 4, 500).astype(float), "equal": np.full(300, 7.5),
        "one": np.array([-2.0]), "two": np.array([1.0, 4.0]), "wide": np.exp(20 * rnd.normal(size=50)), None: np.array([3.0, 5.0]),
    }
    rows = [(g, float(v), None if i % 3 else -float(v)) for g, some in groups.items() for i, v in enumerate(some)]
    rows += [("one", None, float("nan")), ("none", None, None)]
    df = spark.createDataFrame(rows, "g string, a double, b double")
    found = {(r.g, r.measure): (r.n, r.percentiles) for r in grouped_percentiles(df, ["g"], ["a", "b"], PS, ranges).collect()}
    wanted = {(g, "a"): some for g, some in groups.items()} | {(g, "b"): -some[::3] for g, some in groups.items()}
    assert found.keys() == wanted.keys()
    for key, some in wanted.items():
        assert found[key] == (len(some), pytest.approx(np.quantile(some, PS).tolist()))
    assert grouped_percentiles(df.where("false"), ["g"], ["a"], PS).count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_route_fares_match_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    assert_same_rows(routes.quote_route_fares(spark, folder), folder, routes.QUOTE_ROUTE_FARES_SQL)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_route_history_matches_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    assert_same_rows(routes.route_history_features(spark, folder), folder, routes.ROUTE_HISTORY_FEATURES_SQL)


def test_trailing_means_at_the_limits(spark):
    rnd = np.random.default_rng(5)
    at = [*(int(x) * HOUR // 4 for x in rnd.integers(-40, 60, 300)), 5 * HOUR, 5 * HOUR - 1, 5 * HOUR + 1]
    events = [(i % 2, a, float(i)) for i, a in enumerate(at)]
    moments = [(i, i % 3, a) for i, a in enumerate([*at, 8 * HOUR, 8 * HOUR + 1, 8 * HOUR - 1])] + [(900, None, HOUR), (901, 1, None)]
    found = trailing_means(
        spark.createDataFrame(moments, "id int, k int, at long"), spark.createDataFrame(events, "k int, at long, value double"), ["k"], 3
    )
    for r in found.collect():
        near = [v for k, a, v in events if k == r.k and r["at"] is not None and 0 < r["at"] - a <= 3 * HOUR]
        assert (r.n, r.mean) == (len(near), pytest.approx(np.mean(near)) if near else None)
    assert found.count() == len(moments)
