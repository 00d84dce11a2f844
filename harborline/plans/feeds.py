"""Names of the layer tables and how to read them from a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harborline import storage

# Raw (bronze) table of each feed.
BRONZE = {
    "customers": "bronze_customers",
    "policy": "bronze_policies",
    "cars": "bronze_cars",
    "sales": "bronze_car_sales",
    "claims": "bronze_claims",
}

ENTITIES = ("customers", "policy", "cars", "sales", "claims")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table ``<folder>/<name>.parquet`` (or ``<folder>/<name>`` when that exists)."""
    path = storage.join(folder, f"{name}.parquet")
    if not storage.exists(spark, path) and storage.exists(spark, storage.join(folder, name)):
        path = storage.join(folder, name)
    return spark.read.parquet(path)


def bronze(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The raw table of one feed."""
    return read_table(spark, folder, BRONZE[entity])
