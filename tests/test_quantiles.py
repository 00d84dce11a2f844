"""Exact nearest-rank quantiles against brute force, including repeated values and narrowing rounds."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from harborline.operators.scoring import approx_quantiles, exact_quantiles


def brute(values, q):
    v = sorted(x for x in values if x is not None)
    return v[math.ceil(q * len(v)) - 1] if v else None


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
                min_size=0, max_size=400),
       st.sampled_from([0.5, 0.95, 0.99]))
def test_exact_quantile_matches_brute_force(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, ["x"], q, accuracy=100, max_candidates=3)["x"]
    assert got == brute(values, q)


def test_approximate_quantile_rank_error_is_small(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = approx_quantiles(df, ["x"], 0.95)["x"]
    v = sorted(values)
    n = len(v)
    target = math.ceil(0.95 * n)
    ranks = [i + 1 for i, x in enumerate(v) if x == got]
    assert min(abs(r - target) for r in ranks) <= 0.001 * n + 1
