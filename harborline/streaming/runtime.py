"""Shared pieces of the streaming jobs: sources, runs and idempotent batch sinks."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from harborline import storage

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema=None, files_per_batch: int | None = None,
                file_format: str = "parquet") -> DataFrame:
    """A stream of the files arriving in ``folder``, oldest first."""
    if schema is None:
        schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.format(file_format).load(folder)


def arriving_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the paths of the files arriving in ``folder``, oldest first; the files are not opened."""
    return file_stream(spark, folder, "path string, modificationTime timestamp, length long, content binary",
                       files_per_batch, "binaryFile").select("path")


def read_files(spark: SparkSession, folder: str, paths: Sequence[str], schema: StructType) -> DataFrame:
    """The rows of some Parquet files below ``folder``."""
    if not paths:
        return spark.createDataFrame([], schema)
    exact = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]  # names are no patterns
    return spark.read.schema(schema).option("basePath", folder).parquet(*exact)


def run_available(query_builder, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start a checkpointed query that takes everything available, then stops; wait for it."""
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch under its batch id; a replay leaves a complete batch as it is.

    So values made while writing, such as ids and load times, are never issued again.
    """
    if storage.exists(df.sparkSession, storage.join(path, f"{BATCH}={batch_id}", "_SUCCESS")):
        return
    df.write.mode("overwrite").parquet(storage.join(path, f"{BATCH}={batch_id}"))


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All stored micro-batches of a sink (schemas merged; the batch id column kept)."""
    if not any(n.startswith(f"{BATCH}=") for n in storage.list_names(spark, path)):
        return None
    return spark.read.option("mergeSchema", "true").parquet(path)


def other_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Stored micro-batches except ``batch_id`` (what earlier batches already wrote)."""
    stored = read_batches(spark, path)
    return None if stored is None else stored.where(F.col(BATCH) != batch_id)


def foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None]):
    """A writer that calls ``handler(batch_df, batch_id)`` for each micro-batch."""
    return stream.writeStream.foreachBatch(handler)
