"""Tables that grow in steps, where a step appears in all tables at once or in none.

Each step writes its own part of each table, and one marker commits them together; readers
see committed steps only, so a stop at any point leaves nothing half done.  Where parts are
partial results, such as maxima per key, they are merged when the table is read.  Every few
steps their parts are merged into one, every few of those into a larger one and so on:
each row is rewritten a few times however long the table grows, and a read opens few parts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from harborline import storage

STEPS = "steps"
#: Files that a task may write at once where a table is partitioned.
OPEN_FILES = 16
Merge = Callable[[DataFrame], DataFrame]


def write_partitioned(rows: DataFrame, path: str, by: Sequence[str], values: int) -> None:
    """Write ``rows`` as Parquet, partitioned by columns of at most about ``values`` different values.

    Each task keeps a file open for each of so few values, which saves sorting the rows by them.
    """
    conf, key = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, str(values))
    try:
        rows.write.mode("overwrite").partitionBy(*by).parquet(path)
    finally:
        conf.set(key, before)


class TableLog:
    """Parquet tables laid out as ``<root>/<table>/steps=<first>-<last>``.

    Steps are numbered from 0.  ``fanout`` parts are merged into one at a time.  Parts
    that were merged stay, as a reader may still hold them.
    """

    def __init__(self, spark: SparkSession, root: str, fanout: int = 8):
        self.spark, self.root, self.fanout = spark, root, fanout

    def _marker(self, step: int) -> str:
        return storage.join(self.root, "_committed", f"{step:012d}")

    def is_committed(self, step: int) -> bool:
        return storage.exists(self.spark, self._marker(step))

    def last_step(self) -> int:
        """The newest committed step, -1 if there is none."""
        return max(map(int, storage.list_names(self.spark, storage.join(self.root, "_committed"))), default=-1)

    def commit(self, step: int) -> None:
        """Make all that ``step`` has written visible."""
        storage.write_bytes(self.spark, self._marker(step), b"")

    def _part(self, table: str, first: int, last: int) -> str:
        return storage.join(self.root, table, f"{STEPS}={first:012d}-{last:012d}")

    def write(self, table: str, rows: DataFrame, step: int, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store the part of ``table`` that belongs to ``step``, replacing that of a stopped attempt; return it.

        All parts of a table are partitioned by the same columns.
        """
        if self.is_committed(step):
            raise ValueError(f"step {step} is committed already")
        write_partitioned(rows, self._part(table, step, step), partition_by, OPEN_FILES)
        stored = self._load(table, [self._part(table, step, step)], rows.schema)
        return stored.select(*[f"`{c}`" for c in rows.columns])

    def _load(self, table: str, parts: list[str], schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.option("basePath", storage.join(self.root, table)).option("mergeSchema", "true")
        return (reader.schema(schema) if schema else reader).parquet(*parts).drop(STEPS)

    def _parts(self, table: str, first: int, last: int) -> list[str]:
        """The fewest stored parts that hold the steps ``first`` to ``last``."""
        by_start: dict[int, list[int]] = {}
        for name in storage.list_names(self.spark, storage.join(self.root, table)):
            start, end = map(int, name.removeprefix(f"{STEPS}=").split("-"))
            if first <= start and end <= last:
                by_start.setdefault(start, []).append(end)
        parts, step = [], first
        for start in sorted(by_start):
            if start < step:
                continue
            for end in sorted(by_start[start], reverse=True):
                names = storage.list_names(self.spark, self._part(table, start, end))
                if "_SUCCESS" in names:
                    if any(not n.startswith("_") for n in names):  # a part without rows may hold no file
                        parts.append(self._part(table, start, end))
                    step = end + 1
                    break
        return parts

    def read(self, table: str, merge: Merge | None = None, through: int | None = None,
             since: int = 0) -> DataFrame | None:
        """The rows of the committed steps from ``since`` on, or None without any.

        ``through`` is the last step to read and may be an open one.
        Columns that came later are NULL in older rows.  ``merge`` combines partial results.
        """
        parts = self._parts(table, since, self.last_step() if through is None else through)
        if not parts:
            return None
        rows = self._load(table, parts)
        return merge(rows) if merge else rows

    def compact(self, table: str, step: int, merge: Merge | None = None, partition_by: Sequence[str] = ()) -> None:
        """Merge the parts of the steps before and at ``step`` if these complete a larger part.

        ``merge`` must give the same result over its own results as over the rows themselves.
        """
        width = 1
        while (step + 1) % (width * self.fanout) == 0:
            width *= self.fanout
        parts = self._parts(table, step + 1 - width, step) if width > 1 else []
        if len(parts) > 1:
            rows = self._load(table, parts)
            write_partitioned(merge(rows) if merge else rows, self._part(table, step + 1 - width, step), partition_by,
                              OPEN_FILES)
