"""Exact search against all inner products, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from harborline.llm.exactsearch import fixed_point, search_exactly


def all_products(rows, is_query, neighbours):
    """(query_id, rank, vec_id, score) by scoring every pair with whole numbers of any size."""
    found = set()
    for query, vector in rows:
        if not is_query(query):
            continue
        scores = [(-max(-2 ** 63, min(2 ** 63 - 1, sum(a * b for a, b in zip(vector, other)))), own)
                  for own, other in rows if own != query and len(other) == len(vector)]
        found |= {(query, rank, own, -score) for rank, (score, own) in enumerate(sorted(scores)[:neighbours], 1)}
    return found


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [int(x) for x in v], "x") for i, v in rows],
                                 "vec_id long, vector array<long>, score string")


def test_equals_all_products_with_ties(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 40, (6, 30))
    rows = [(i, np.floor(centres[i % 6] + rng.normal(0, 4, 30)).astype(int).tolist()) for i in range(900)]
    rows += [(i, rows[5][1]) for i in range(900, 1300)]  # many copies of one vector: ties to the smaller id
    rows += [(2000 + i, [2 ** 45 + i] * 30) for i in range(3)]  # products beyond the exact range of doubles
    rows += [(3000 + i, [0] * 30) for i in range(3)] + [(4000 + i, [i, 1]) for i in range(4)]
    found = search_exactly(frame(spark, rows), F.col("vec_id") % 10 == 0, 20).collect()
    wanted = all_products(rows, lambda i: i % 10 == 0, 20)
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_rows_that_take_no_part(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3, 1]), (2, None), (None, [9, 9]), (3, [-1, 0])]
    found = sorted(tuple(r) for r in search_exactly(frame(spark, rows), F.col("vec_id") == 0).collect())
    assert found == [(0, 1, 1, 5), (0, 2, 3, -1)]
    assert search_exactly(frame(spark, rows[:0]), F.col("vec_id") == 0).count() == 0


def test_fixed_point(spark):
    inf, nan = float("inf"), float("nan")
    rows = [([0.5, -0.51],), ([1.0, None],), ([nan],), ([-inf],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v"), 64, 100).alias("x"))
    assert [r.x for r in df.collect()] == [[132, 67], None, None, None, None, []]
