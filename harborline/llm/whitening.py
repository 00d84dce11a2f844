"""Whiten embeddings: leading principal components scaled to unit variance.

Spark sums the moments of the vectors part by part.  Only the mean and the covariance,
whose size depends on the dimension alone, reach the driver, where ``eigen`` takes the
leading components out of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.llm.arrow import prepare
from harborline.llm.eigen import leading_pairs
from harborline.session import materialize

COMPONENTS = 8
#: Entries are whole numbers of at most this size, so that sums of a task fit a long.
LARGEST = 1 << 40


def _matrix(batch: pa.RecordBatch, name: str = "vector") -> np.ndarray:
    values = batch.column(name)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def sums_by_length(rows: DataFrame) -> list:
    """(length, vectors, sums) of the vectors of most common length: one row for all of them, or none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            lengths, vectors = batch.column("length").to_numpy(), batch.column("vector")
            for length in np.unique(lengths):
                own = vectors.filter(pa.array(lengths == length))
                values = own.flatten().to_numpy().reshape(len(own), -1)
                total = totals.setdefault(int(length), [0, np.zeros(int(length), dtype=np.int64)])
                total[0] += len(own)
                total[1] += values.sum(axis=0)
        for length, (count, sums) in totals.items():
            places = np.arange(length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(length, length)), pa.array(places), pa.array(np.full(length, count)), pa.array(sums)],
                names=["length", "place", "vectors", "total"])

    parts = rows.mapInArrow(run, "length long, place long, vectors long, total long")
    per_place = parts.groupBy("length", "place").agg(F.sum("vectors").alias("vectors"),
                                                     F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return (per_place.groupBy("length").agg(F.max("vectors").alias("vectors"),
                                            F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums"))
            .orderBy(F.desc("vectors"), "length").limit(1).collect())


def covariance(rows: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """The covariance of all vectors around ``mean``, divided by ``count``."""
    size = len(mean)
    upper = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])],
                                         names=["i", "j", "total"])

    parts = rows.select("vector").mapInArrow(run, "i long, j long, total double")
    sums = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    matrix = np.zeros((size, size))
    matrix[sums["i"], sums["j"]] = matrix[sums["j"], sums["i"]] = sums["total"] / count
    return matrix


def squared_deviations(vectors: np.ndarray, sums: list[int], count: int) -> list[int | None]:
    """The sum of ``(count * x - sum) ** 2`` of each vector, exactly; None where it exceeds a long."""
    farthest = np.abs(vectors).max(initial=0) * float(count) + max(map(abs, sums), default=0)
    if farthest < 2.0 ** 62:
        apart = vectors * count - np.array(sums, dtype=np.int64)
        if np.abs(apart).max(initial=0).astype(float) ** 2 * max(1, len(sums)) < 2.0 ** 62:
            return (apart * apart).sum(axis=1).tolist()
    apart = vectors.astype(object) * count - np.array(sums, dtype=object)
    return [total if total < 2 ** 63 else None for total in (apart * apart).sum(axis=1)]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, the component of largest variance first.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.  Every vector takes
    part but those that are null or empty, hold a null or an entry beyond ``LARGEST``, or
    have another length than most; repeated rows and rows without an id do.  Returns
    ``vec_id``, ``component`` (from 1), ``n`` (the number of vectors), ``deviation``
    (squared distance of ``n`` times the vector from the sum of all; null beyond a long),
    ``whitened`` (the centred vector on the component, over its standard deviation),
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far
    the covariance of the whitened values is from the identity).  Components without
    variance are left out, so equal vectors, or a single one, give no rows.
    """
    prepare(vectors)
    vector = F.col("vector")
    rows = vectors.select("vec_id", vector.cast("array<long>").alias("vector"),
                          F.size("vector").cast("long").alias("length")).where(
        (F.size("vector") > 0) & ~F.exists(vector, lambda x: x.isNull() | (x < -LARGEST) | (x > LARGEST)))
    found = sums_by_length(rows)
    count, sums = (found[0].vectors, [int(s.total) for s in found[0].sums]) if found else (1, [])
    rows = rows.where(F.col("length") == len(sums)).select("vec_id", "vector")
    mean = np.array([s / count for s in sums])
    matrix = covariance(rows, mean, count)
    values, directions = leading_pairs(matrix, components)
    projection, shares = directions / np.sqrt(values), values / (np.trace(matrix) or 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch)
            whitened = pa.array(list((own - mean) @ projection), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(squared_deviations(own, sums, count), pa.int64()), whitened],
                names=["vec_id", "deviation", "whitened"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    placed = materialize(rows.mapInArrow(project, f"vec_id {id_type}, deviation long, whitened array<double>"),
                         vectors.sparkSession, "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    error = 0.0
    if pairs:
        products = placed.agg(*[F.sum(F.col("whitened")[i] * F.col("whitened")[j]) for i, j in pairs]).first()
        error = max(abs(total / count - (i == j)) for (i, j), total in zip(pairs, products))
    explained = F.array(*[F.lit(float(s)) for s in shares]).cast("array<double>")
    return (placed.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))
