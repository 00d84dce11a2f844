"""Joins that stay balanced when a few keys hold a large share of the rows.

A claim feed can name one fleet policy on a tenth of its rows (or more).  A plain
shuffle join sends every row of that key to one task.  ``skew_safe_join`` finds
such hot keys from a partially aggregated key count, spreads each hot key's left
rows over several salt buckets, and copies the (few) matching right rows into
every bucket.  The result is exactly the plain join's; only the work is spread.
A key is hot if it fills a partition of its own, so there are never more hot keys than
shuffle partitions, and only that list is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
N_SALT = "__n_salt"


def find_hot_keys(df: DataFrame, on: Sequence[str], min_share: float, min_rows: int = 2) -> tuple[list[tuple], int]:
    """Keys holding at least ``min_share`` of the rows, NULL keys included.

    Returns ``(hot, total)`` where ``hot`` is a list of ``(*key, count)`` and ``total``
    counts the rows.  The per-key counts use map-side partial aggregation; at most
    ``1 / min_share`` keys can qualify and reach the driver.
    """
    from pyspark import StorageLevel

    # One pass computes the per-key counts; the total and the top keys are read from
    # that (much smaller) result, kept while both are taken.
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("__n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = int(counts.agg(F.sum("__n").alias("t")).collect()[0]["t"] or 0)
        top = counts.where(F.col("__n") >= max(min_rows, math.ceil(min_share * total))).collect()
    finally:
        counts.unpersist()
    return [tuple(r[k] for k in on) + (int(r["__n"]),) for r in top], total


def skew_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                   min_share: float | None = None, spread_by: Sequence[str] | None = None,
                   copy_right: bool = False) -> DataFrame:
    """Equi-join on the same-named columns ``on``, splitting hot left keys over salt buckets.

    ``how`` is ``inner``, ``left`` or ``left_anti``.  A key is hot from ``min_share`` of the
    left rows, by default one shuffle partition's even share, and gets a bucket for each
    such share.  Rows with a NULL key match nothing and are spread over all partitions.  A
    left row's bucket comes from a hash of its columns ``spread_by`` (all by default), so a
    retried task puts it in the same place.  Name a few telling columns where rows are wide:
    Spark derives facts from the hash while it plans, and those grow with each column.
    With ``copy_right`` every task gets all of ``right``, which must be small: then no left
    row moves, so no key is hot.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError("skew_safe_join supports inner, left and left_anti joins")
    if copy_right:
        return left.join(F.broadcast(right), list(on), how)
    spark = left.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    hot, total = find_hot_keys(left, on, min_share or 1 / parts)
    if not hot:
        return left.join(right, list(on), how)
    rows = [key[:-1] + (max(2, math.ceil(key[-1] * parts / total)),) for key in hot if None not in key]
    key_types = {f.name: f.dataType for f in left.schema.fields if f.name in on}
    schema = ", ".join(f"`{k}` {key_types[k].simpleString()}" for k in on) + f", {N_SALT} int"
    hot_df = F.broadcast(spark.createDataFrame(rows, schema))

    row_hash = F.xxhash64(*(spread_by or left.columns))
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in on])
    salted_left = (left.join(hot_df, list(on), "left")
                       .withColumn(SALT, F.pmod(row_hash, F.when(no_key, parts).otherwise(F.coalesce(N_SALT, F.lit(1))))
                                   .cast("int"))
                       .drop(N_SALT))
    copied_right = (right.join(hot_df, list(on), "left")
                         .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(N_SALT), F.lit(1)) - 1)))
                         .drop(N_SALT))
    return salted_left.join(copied_right, list(on) + [SALT], how).drop(SALT)


def enrich_join(left: DataFrame, right: DataFrame, on: Sequence[str], **kwargs) -> DataFrame:
    """Inner equi-join that fetches columns of ``right`` for each matching left row."""
    return skew_safe_join(left, right, on, "inner", **kwargs)
