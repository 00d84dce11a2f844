"""Exact nearest vectors by integer inner product, by branch and bound over columns.

Blocks of entries lie in memory column by column.  A query adds up its score a few columns
at a time, those of largest mass first.  What the columns left can still add is at most the
product of the two remaining lengths, so an entry that cannot reach the best scores known
any more is dropped, and the columns that follow are read for the survivors only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborline.llm.arrow import prepare

#: Numbers in one block of entries or queries (32 MB as doubles).
BLOCK_VALUES = 1 << 22
#: Columns read before the first look at the bounds.
FIRST_COLUMNS = 8
#: Queries that take their steps together, until at most this share of the entries survives.
QUERIES_TOGETHER = 64
COMPACTED = 0.1
#: Doubles hold sums of whole numbers up to here exactly.
EXACT = 2.0 ** 53
LONGEST = 2 ** 63 - 1
FOUND = "query_id long, query_row long, vec_id long, score long"


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """``floor(scale * x) + offset`` of each component; null for a vector that is null or holds null, NaN or infinity."""
    whole = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + F.lit(offset).cast("long")))


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _column_steps(count: int) -> list[slice]:
    """All columns in steps, each as long as what came before it."""
    ends = [0]
    while ends[-1] < count or len(ends) == 1:
        ends.append(min(max(FIRST_COLUMNS, 2 * ends[-1]), max(count, 1)))
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def _remaining_lengths(columns: np.ndarray, steps: list[slice]) -> list[np.ndarray]:
    """For each step, the length that every vector has left in the columns after it."""
    left, lengths = np.zeros(columns.shape[1]), []
    for step in reversed(steps):
        lengths.append(np.sqrt(left) * (1 + 1e-9))  # rounded up, so that the bound stays a bound
        left = left + (columns[step] ** 2).sum(axis=0)
    return lengths[::-1]


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, entries: np.ndarray,
                  neighbours: int) -> list[tuple[np.ndarray, list[int]]]:
    """For each query the ids and scores of its best entries: highest first, ties to smaller ids.

    Both sides are matrices of whole numbers with a vector in each row.  Entries of the
    query's own id are left out.
    """
    by_id = np.argsort(ids, kind="stable")
    ids, entries = ids[by_id], entries[by_id]
    mass = (entries.astype(float) ** 2).sum(axis=0) * (queries.astype(float) ** 2).sum(axis=0)
    order = np.argsort(-mass, kind="stable")
    columns = np.ascontiguousarray(entries.T[order], dtype=float)
    asked = np.ascontiguousarray(queries.T[order], dtype=float)
    steps = _column_steps(len(order))
    entry_left, query_left = _remaining_lengths(columns, steps), _remaining_lengths(asked, steps)
    lengths, query_lengths = np.sqrt((columns ** 2).sum(axis=0)), np.sqrt((asked ** 2).sum(axis=0))
    found = []
    for start in range(0, len(query_ids), QUERIES_TOGETHER):
        chunk = slice(start, min(start + QUERIES_TOGETHER, len(query_ids)))
        # Doubles hold the scores of ordinary entries exactly; the rest are looked at apart.
        wide = query_lengths[chunk, None] * lengths >= EXACT
        own = ids == query_ids[chunk, None]
        partial = np.where(wide | own, -np.inf, 0.0)
        reach = np.full(len(partial), -np.inf)
        for done, step in enumerate(steps):
            partial += asked[step, chunk].T @ columns[step]
            if len(ids) >= neighbours:
                # The exact scores of the leading entries: nothing below the least of them matters.
                leaders = np.argpartition(partial, len(ids) - neighbours, axis=1)[:, len(ids) - neighbours:]
                rest = np.einsum("dq,dqn->qn", asked[step.stop:, chunk], columns[step.stop:, leaders])
                reach = np.maximum(reach, (np.take_along_axis(partial, leaders, axis=1) + rest).min(axis=1))
            alive = partial + query_left[done][chunk, None] * entry_left[done] >= reach[:, None]
            if alive.mean() <= COMPACTED:
                break
        alive &= np.isfinite(partial)
        for i, q in enumerate(range(chunk.start, chunk.stop)):
            kept = np.flatnonzero(alive[i])
            scores = partial[i, kept]
            for later in range(done + 1, len(steps)):
                scores = scores + asked[steps[later], q] @ columns[steps[later]][:, kept]
                able = scores + query_left[later][q] * entry_left[later][kept] >= reach[i]
                kept, scores = kept[able], scores[able]
            best = np.lexsort((kept, -scores))[:neighbours]
            kept, scores = kept[best], scores[best].astype(np.int64).tolist()
            large = np.flatnonzero(wide[i] & ~own[i])
            if len(large):  # whole numbers of any size
                exact = np.clip(entries[large].astype(object) @ queries[q].astype(object), -LONGEST - 1, LONGEST)
                ranked = sorted([*zip(scores, kept), *zip(exact, large)], key=lambda s: (-s[0], s[1]))[:neighbours]
                scores, kept = [s for s, _ in ranked], np.array([i for _, i in ranked], dtype=int)
            found.append((ids[kept], scores))
    return found


def search_exactly(vectors: DataFrame, is_query: Column, neighbours: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the entries of highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers (see
    ``fixed_point``); ``is_query`` picks the queries among its rows.  Every other row is a
    candidate of each query, and all are returned if there are fewer than ``neighbours``.
    Equal scores go to the smaller ``vec_id``.  Rows without an id or a vector, or with a
    null inside the vector, take no part.  Only vectors of equal length meet.  Rows of the
    query's own id are no candidates; repeated query rows answer once, and different
    vectors of one id have their own lists.  Scores beyond the range of long count as its
    end.  Other columns are ignored.

    Each pair of a query block and an entry block is one task, so a row is copied once for
    each block of the other side and no task holds more than two blocks.
    """
    prepare(vectors)
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"), is_query.alias("asks"),
                          F.size("vector").alias("length")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    size = rows.agg(F.count("*").alias("entries"), F.count_if("asks").alias("queries"),
                    F.max("length").alias("length")).first()
    per_block = max(1, BLOCK_VALUES // max(1, size.length or 1))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    entry_blocks = max(-(-size.entries // per_block), min(2 * cores, -(-size.entries // 1024)), 1)
    query_blocks = max(-(-size.queries // per_block), 1)

    def place(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    queries = (rows.where("asks").select("vec_id", "vector", "length").distinct()
               .select("*", place(query_blocks).alias("q"), every(entry_blocks).alias("e")))
    entries = rows.select("vec_id", "vector", "length", place(entry_blocks).alias("e"), every(query_blocks).alias("q"))
    keys = ["length", "q", "e"]

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            ids = left["vec_id"].to_numpy()
            found = best_of_block(ids, _rows(left["vector"]), right["vec_id"].to_numpy(), _rows(right["vector"]),
                                  neighbours)
        counts = [len(own) for own, _ in found]
        scores = [s for _, own in found for s in own]
        return pa.table({
            "query_id": pa.array(np.repeat(left["vec_id"].to_numpy(), counts) if found else [], pa.int64()),
            "query_row": pa.array(np.repeat(left["row"].to_numpy(), counts) if found else [], pa.int64()),
            "vec_id": pa.array(np.concatenate([own for own, _ in found]) if found else [], pa.int64()),
            "score": pa.array(scores, pa.int64())})

    found = (queries.withColumn("row", F.xxhash64("vector")).groupBy(*keys)
             .cogroup(entries.groupBy(*keys)).applyInArrow(pair, FOUND))
    best = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
