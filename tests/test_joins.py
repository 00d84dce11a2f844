"""Joins with hot keys give the plain join's rows."""

from __future__ import annotations

import pytest

from harborline.operators.joins import skew_safe_join


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("keys", [[7] * 60 + [None] * 50 + list(range(20)), [None] * 80 + [1, 2], [5] * 90, []])
def test_hot_and_null_keys_match_the_plain_join(spark, how, keys):
    left = spark.createDataFrame(list(enumerate(keys)), "id int, k int")
    right = spark.createDataFrame([(7, "a"), (7, "b"), (3, "c"), (None, "d")], "k int, name string")
    rows = lambda df: sorted((repr(r.asDict()) for r in df.select(*sorted(df.columns)).collect()))
    assert rows(skew_safe_join(left, right, ["k"], how, min_share=0.2)) == rows(left.join(right, ["k"], how))
