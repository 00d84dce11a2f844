"""Add columns computed in Arrow batches, leaving all other columns as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from harborline.session import ship_package

#: Rows per Arrow batch.  Texts vary from a word to megabytes, so batches stay short.
BATCH_ROWS = 512


def prepare(df: DataFrame) -> None:
    """Ship the library to the executors and keep the Arrow batches of this session short."""
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns of these names, whatever their letter case."""
    taken = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, inputs: list[str], added: StructType,
                make: Callable[[], Callable[..., list]], drop: list[str] | None = None,
                as_arrow: bool = False) -> DataFrame:
    """Columns ``added``, computed from the columns ``inputs`` one Arrow batch at a time.

    ``make`` runs once per task and returns the function that takes the input columns
    as Python lists, or ``as_arrow``, and returns the values of each added column.  An added
    column replaces an existing one of its name; columns in ``drop`` are not returned.
    """
    prepare(df)
    gone = {c.lower() for c in (drop or [])} | {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    names = [f.name for f in kept]
    sources = [f"__in{i}" for i in range(len(inputs))]
    schema = StructType([StructField(f.name, f.dataType, True) for f in kept] + list(added))
    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in added]
    added_names = [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            values = compute(*[columns[s] if as_arrow else columns[s].to_pylist() for s in sources])
            made = [v if as_arrow else pa.array(v, type=t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([columns[n] for n in names] + made, names=names + added_names)

    picked = df.select(*[df[f"`{n}`"] for n in names], *[df[f"`{c}`"].alias(s) for c, s in zip(inputs, sources)])
    return picked.mapInArrow(run, schema)
