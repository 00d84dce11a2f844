"""Session settings and the shared work folder.

Jobs that write intermediate tables (reply stores, stream sinks, lineage cuts) put
them under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
must point at shared storage; only a local session gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "harborline", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: UTC clock, AQE and skew-join splitting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "8g",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Load times and calendar days are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is made
    and registered; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running on a cluster")
        root = tempfile.mkdtemp(prefix="harborline-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work folder."""
    return os.path.join(work_root(spark), *parts)


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A path below the work folder that no earlier run used."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the work folder and read it back.

    Cuts lineage, so later stages re-read stored rows instead of recomputing them,
    and a lost executor does not force the upstream plan to run again.
    """
    path = fresh_work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Python UDFs and ``applyInPandas`` functions refer to library code; the package is
    zipped into the work folder and added with ``addPyFile``, which distributes it
    to every executor.
    """
    import io
    import zipfile

    from harborline import storage

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, parent))
    target = storage.join(work_path(spark, f"pyfiles-{app}"), "harborline.zip")
    storage.write_bytes(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
