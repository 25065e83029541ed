"""Error analysis with the tariff estimate agrees with SQL and obeys its laws."""

from __future__ import annotations

import pytest
from sqlcheck import assert_same_rows
from pyspark.sql import functions as F
from farelens.plans import evaluation as plan

PAIRS = [
    (plan.row_error_segments, plan.ROW_ERROR_SEGMENTS_SQL),
    (plan.error_summary, plan.ERROR_SUMMARY_SQL),
    (plan.error_by_segment, plan.ERROR_BY_SEGMENT_SQL),
    (plan.error_histogram_by_segment, plan.ERROR_HISTOGRAM_BY_SEGMENT_SQL),
    (plan.tariff_estimate_metrics, plan.TARIFF_ESTIMATE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, rel=1e-7)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql, rel=1e-7)


def test_segment_counts_sum_to_rows(spark, sf001):
    rows = plan.row_error_segments(spark, sf001)
    n = rows.count()
    seg = plan.error_by_segment(spark, sf001).groupBy("segment").agg(F.sum("n").alias("n")).collect()
    for r in seg:
        if r["segment"] != "distance_bucket":
            assert r["n"] == n
    s = plan.error_summary(spark, sf001).first()
    assert s["median_abs_error"] <= s["p90_abs_error"] <= s["max_abs_error"]


def test_exact_quantiles_match_numpy_with_ties_nulls_and_nan(spark):
    import numpy as np

    from farelens.functions.stats import exact_quantiles

    rng = np.random.default_rng(7)
    x = np.concatenate([np.full(3000, 3.0), np.round(rng.exponential(5, size=4000), 1), [1e6, -2.5]])
    df = spark.createDataFrame([(float(a),) for a in x] + [(None,), (float("nan"),)], "x double")
    ps = [0.0, 0.1, 0.25, 0.5, 0.9, 0.995, 1.0]
    got = exact_quantiles(df, "x", ps, cuts=8)
    assert np.allclose(got, np.quantile(x, ps))
    assert exact_quantiles(df.where("x = 3.0"), "x", 0.5) == 3.0
    assert exact_quantiles(df.where("x is null"), "x", [0.5]) == [None]
