"""Approximate nearest neighbours by inner product, from a permutation index.

Every vector is represented by its nearest pivots, in order.  Blocks of vectors post them
in one inverted file per pivot.  A query adds up the files of its own nearest pivots,
which ranks the block by the footrule distance between the two orders; the best share of
the block is then ranked by the exact inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructField, StructType

from harborline.llm.arrow import add_columns
from harborline.session import materialize

PIVOTS = 128
ORDERED_PIVOTS = 40
#: Share of a block that is ranked exactly.
RERANKED = 0.5
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


def usable(vector: Column) -> Column:
    """Vectors that are not null, not all zero, and hold finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` pivots of largest inner product with each vector, nearest first."""
    near = vectors @ pivots.T
    top = np.argpartition(-near, min(count, near.shape[1]) - 1, axis=1)[:, :count]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, axis=1), axis=1, kind="stable"), axis=1)


def build_index(vectors: DataFrame, pivots: int = PIVOTS, ordered: int = ORDERED_PIVOTS) -> DataFrame:
    """(vec_id, vector, as_query, as_entry) for every usable row of ``vec_id, vector``.

    At most ``pivots`` rows are sampled as pivots and reach the driver.  So that long
    vectors, which have large inner products with everything, are found too, entries and
    pivots get one more component that brings all of them to the length of the longest.
    Vectors of another dimension than most of the sample take no part.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    dimensions = [len(r.vector) for r in sample] or [1]
    dimension = max(set(dimensions), key=lambda d: (dimensions.count(d), d))
    rows = rows.where(F.size("vector") == dimension)
    longest = rows.agg(F.max(length)).first()[0] or 1.0
    distinct = {tuple(r.vector) for r in sample if len(r.vector) == dimension}
    chosen = np.array(sorted(distinct)).reshape(-1, dimension) / longest

    def lifted(matrix: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0.0, 1.0 - (matrix * matrix).sum(axis=1)))
        return np.column_stack((matrix, rest))

    fields = StructType([StructField(n, ArrayType(ShortType(), False)) for n in ("as_query", "as_entry")])

    def make():
        ends = lifted(chosen)

        def orders(batch: list) -> list:
            if not batch:
                return [[], []]
            matrix = np.array(batch)
            flat = np.column_stack((matrix / np.linalg.norm(matrix, axis=1)[:, None], np.zeros(len(matrix))))
            return [list(nearest_pivots(m, ends, ordered).astype(np.int16)) for m in (flat, lifted(matrix / longest))]

        return orders

    return materialize(add_columns(rows, ["vector"], fields, make), spark, "permutation-index")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _ranked_block(queries: pa.Table, entries: pa.Table, neighbours: int, reranked: float) -> pa.Table:
    """The best ``neighbours`` of one block for each query of another."""
    names = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(entries):
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
    entries = entries.sort_by("vec_id")
    ids, vectors = entries["vec_id"].to_numpy(), _matrix(entries["vector"])
    orders = _matrix(entries["as_entry"]).astype(np.int64)
    count, places = len(ids), orders.shape[1]
    by_pivot = np.argsort(orders, axis=None, kind="stable")
    holders, gains = by_pivot // places, (places - by_pivot % places).astype(np.int32)
    files = np.searchsorted(orders.ravel()[by_pivot], np.arange(orders.max() + 2))
    exact = min(count, max(int(reranked * count), 10 * neighbours))
    found = []
    for query, vector, order in zip(queries["vec_id"].to_pylist(), _matrix(queries["vector"]),
                                    _matrix(queries["as_query"])):
        # The footrule distance falls by twice the smaller gain for each pivot that both orders hold.
        closeness = np.zeros(count, dtype=np.int64)
        for place, pivot in enumerate(order.tolist()):
            if pivot + 1 < len(files):
                posted = slice(files[pivot], files[pivot + 1])
                closeness[holders[posted]] += np.minimum(gains[posted], places - place)
        keyed = closeness * count - np.arange(count)  # ties go to the smaller id
        near = np.argpartition(-keyed, exact - 1)[:exact]
        near = near[ids[near] != query]
        scores = vectors[near] @ vector
        best = near[np.lexsort((ids[near], -scores))[:neighbours]]
        found.append((np.full(len(best), query), ids[best], (vectors[best] * vector).sum(axis=1)))
    return pa.table([np.concatenate(c) for c in zip(*found)], names=names)


def search(index: DataFrame, is_query: Column, neighbours: int = 20, reranked: float = RERANKED) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest entries found for the entries that are queries.

    Every query meets every block of the index, except its own row.  Nearest first, ties
    to the smaller vec_id; fewer rows where the index holds fewer others.
    """
    sizes = index.agg(F.count("*").alias("entries"), F.count_if(is_query).alias("queries")).first()
    entry_blocks = max(1, -(-sizes.entries // BLOCK_VECTORS))
    query_blocks = max(1, -(-sizes.queries // BLOCK_QUERIES))
    place = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = index.where(is_query).select("vec_id", "vector", "as_query", place(query_blocks).alias("q"),
                                           every(entry_blocks).alias("e"))
    entries = index.select("vec_id", "vector", "as_entry", place(entry_blocks).alias("e"),
                           every(query_blocks).alias("q"))

    def block(left: pa.Table, right: pa.Table) -> pa.Table:
        return _ranked_block(left, right, neighbours, reranked)

    found = (queries.groupBy("q", "e").cogroup(entries.groupBy("q", "e"))
             .applyInArrow(block, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
