"""Raw (bronze) tables fed from landing files, each file loaded once.

A refresh anti-joins the landing files against the paths already stored, parses
only the new ones and appends them.  Spark commits an append only when the whole
job succeeds, so a stopped refresh leaves either all or none of its files, and the
next refresh picks up exactly what is missing.  Files with new header names add
columns; older rows read NULL in them (Parquet schema merging on read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborline.sources.landing import CSV_FEEDS, JSON_FEEDS, ingest_feed
from harborline.warehouse import Warehouse

FEEDS = tuple(CSV_FEEDS) + tuple(JSON_FEEDS)


def new_files(wh: Warehouse, landing: DataFrame, feed: str) -> DataFrame:
    """Landing rows whose path is not yet in the feed's bronze table."""
    if not wh.exists("bronze", feed):
        return landing
    loaded = wh.read("bronze", feed).select("file_path").distinct()
    return landing.join(loaded, "file_path", "left_anti")


def refresh_feed(wh: Warehouse, landing: DataFrame, feed: str, load_time: Column | None = None) -> DataFrame:
    """Append the rows of new files of one feed and return the whole stored bronze table."""
    rows = ingest_feed(new_files(wh, landing, feed), feed, load_time)
    return wh.save("bronze", feed, rows, mode="append")


def refresh_all(wh: Warehouse, landing: DataFrame, load_time: Column | None = None) -> dict[str, DataFrame]:
    """Refresh the five raw tables from one landing table."""
    return {feed: refresh_feed(wh, landing, feed, load_time) for feed in FEEDS}


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Files and rows stored per feed (one small aggregate per table)."""
    parts = [df.agg(F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("rows"))
             .select(F.lit(feed).alias("feed"), "files", "rows") for feed, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
