"""Keyed survivorship and whole-row de-duplication.

Both are hash/sort aggregates with map-side partial aggregation, so a key holding a
large share of the rows is reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def survivorship(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per non-NULL key; every other column takes its own largest non-NULL value.

    The output row may combine values of different input rows.  Text compares by
    code point.  Repeats and input order do not change the result, and partial
    results of several inputs fold with the same function (``max`` is idempotent).
    """
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols]).select(*keys, *cols)


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows equal in every column but ``ignore`` appear once (the first one seen is kept)."""
    subset = [c for c in df.columns if c not in set(ignore)]
    return df.dropDuplicates(subset)
