"""Cut a table into contiguous shards of nearly equal bytes.

Rows are range-partitioned into a global order.  The totals of the partitions give each
partition the bytes before it, a running sum inside the partition gives each row the
bytes before it, and equal steps of the grand total cut the order into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborline.llm.arrow import without
from harborline.session import materialize


def shard_by_bytes(rows: DataFrame, size: str, order: list[str], shards: int = 8) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place inside the shard.

    A row belongs to the shard that holds its middle byte, so a shard differs from the
    equal share by one row at most.  ``order`` names the columns that put the rows in
    their global order; rows equal in all of them must be equal in ``size`` too.  A null
    size counts as 0, nulls sort first, repeated rows are placed each, an empty table
    gives no rows, and existing columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    keys = [F.col(f"`{c}`") for c in order]
    ranged = (without(rows, ["shard", "slot"]).repartitionByRange(*keys)
              .withColumn("__part", F.spark_partition_id()))
    stored = materialize(ranged, spark, "ranged-rows")
    bytes_of = F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0))

    ahead = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = (stored.groupBy("__part").agg(F.sum(bytes_of).alias("__bytes"), F.count("*").alias("__rows"))
              .select("__part", F.coalesce(F.sum("__bytes").over(ahead), F.lit(0)).alias("__bytes_before"),
                      F.coalesce(F.sum("__rows").over(ahead), F.lit(0)).alias("__rows_before"),
                      F.greatest(F.sum("__bytes").over(everything), F.lit(1)).alias("__all_bytes")))

    inside = Window.partitionBy("__part").orderBy(*keys)
    placed = (stored.join(F.broadcast(totals), "__part")  # one row for each partition
              .withColumn("__end", F.col("__bytes_before") + F.sum(bytes_of).over(
                  inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("__index", F.col("__rows_before") + F.row_number().over(inside) - 1)
              .withColumn("__size", bytes_of)
              .withColumn("shard", F.least(F.expr(f"(2 * __end - __size) * {shards} div (2 * __all_bytes)"),
                                           F.lit(shards - 1)).cast("int")))
    starts = placed.groupBy("shard").agg(F.min("__index").alias("__first"))
    return (placed.join(F.broadcast(starts), "shard")  # one row for each shard
            .select(*[F.col(f"`{c}`") for c in stored.columns if c != "__part"], "shard",
                    (F.col("__index") - F.col("__first")).alias("slot")))
