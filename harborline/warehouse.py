"""Stored layer tables under the shared work folder.

A refresh writes a table as a new immutable version and readers take the newest
complete one, so the tables a job returns are the rows it stored, a DataFrame read
earlier is never broken by a later refresh, and later stages start from stored rows
instead of re-running the upstream plan.  Append-only tables (raw feeds, the
question log) grow in one folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from harborline import storage
from harborline.session import work_path

APPENDED = "appended"


class Warehouse:
    """Parquet tables laid out as ``<root>/<layer>/<name>/<version>``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or work_path(spark, "warehouse")

    def table_path(self, layer: str, name: str) -> str:
        return storage.join(self.root, layer, name)

    def append_path(self, layer: str, name: str) -> str:
        """The folder an append-only table grows in."""
        return storage.join(self.table_path(layer, name), APPENDED)

    def _versions(self, layer: str, name: str) -> list[str]:
        base = self.table_path(layer, name)
        return [v for v in storage.list_names(self.spark, base)
                if v.startswith("v=") and storage.exists(self.spark, storage.join(base, v, "_SUCCESS"))]

    def latest(self, layer: str, name: str) -> str | None:
        """Path of the newest complete version (or of the appended rows), if any."""
        versions = self._versions(layer, name)
        if versions:
            return storage.join(self.table_path(layer, name), versions[-1])
        appended = self.append_path(layer, name)
        return appended if storage.exists(self.spark, storage.join(appended, "_SUCCESS")) else None

    def exists(self, layer: str, name: str) -> bool:
        return self.latest(layer, name) is not None

    def save(self, layer: str, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Store ``df`` as a new version (or append it) and return the stored table."""
        if mode == "append":
            path = self.append_path(layer, name)
            df.write.mode("append").parquet(path)
            return self.spark.read.option("mergeSchema", "true").parquet(path)
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = storage.join(self.table_path(layer, name), f"v={stamp}-{uuid.uuid4().hex[:8]}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.latest(layer, name)
        if path is None:
            raise FileNotFoundError(f"no stored table {layer}/{name}")
        return self.spark.read.option("mergeSchema", "true").parquet(path)
