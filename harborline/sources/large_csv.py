"""Read CSV files of any size in parts, also where quoted fields hold line breaks.

Spark cuts a large file into blocks at line ends, and a block cannot tell whether it starts
inside a quoted field.  What a line or a whole block does to that state is one of four
effects, and effects combine: a first pass over the quoted lines finds the effect of each
block, and a running combination tells every block how it starts.  Lines of blocks without
a field across lines are records as they are.  Only in the other blocks are lines put
together, by the line that starts their record, wherever that lies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborline.session import materialize
from harborline.sources.landing import bind_by_name, clean_text, header_names, header_width, split_fields

#: A line that starts outside quotes and ends inside a quoted field.
OPENS = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]++|"")*+$'
#: Effects: twice the state after starting outside quotes plus the state after starting inside (1 is inside).
CLOSES, LEAVES, FLIPS, LEFT_OPEN = range(4)
SPLITS_KEY = "spark.sql.files.minPartitionNum"
BLOCK = ["file_path", "block"]


def line_effect(line: Column) -> Column:
    """What a line does to the state of being inside a quoted field."""
    return F.when(~line.contains('"'), LEAVES).otherwise(
        2 * line.rlike(OPENS).cast("int") + F.concat(F.lit('"'), line).rlike(OPENS).cast("int"))


def with_states(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """``rows`` with the states after each one, if the first row of its keys starts outside or inside quotes."""
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    effect = F.col("effect")
    # The last row that sets the state whatever it was, and the parity of the flips since.
    flipped = rows.withColumn("__flips", F.sum((effect == FLIPS).cast("int")).over(so_far).cast("int") % 2)
    fixed = F.when(effect.isin(CLOSES, LEFT_OPEN), (effect == LEFT_OPEN).cast("int").bitwiseXOR(F.col("__flips")))
    anchored = flipped.withColumn("__fixed", F.last(fixed, ignorenulls=True).over(so_far))
    return anchored.select(*rows.columns, *[
        F.coalesce("__fixed", F.lit(start)).bitwiseXOR(F.col("__flips")).alias(name)
        for start, name in enumerate(("from_outside", "from_inside"))])


def read_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """(file_path, block, place, line) of the files under ``root``; ``place`` grows within a block."""
    if not spark.conf.get(SPLITS_KEY, None):  # all passes must cut the files alike, also if executors come and go
        spark.conf.set(SPLITS_KEY, str(spark.sparkContext.defaultParallelism))
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .option("lineSep", "\n").text(root))
    return text.select(F.col("_metadata.file_path").alias("file_path"),
                       F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("place"), clean_text(F.col("value")).alias("line"))


def block_states(lines: DataFrame) -> DataFrame:
    """One row per block: its first line with content, and how it starts and ends.

    ``starts_inside`` says whether the block starts inside a quoted field, ``owner`` which
    line started the record that reaches into it, ``opened`` whether a record reaches over
    a line end in it, and ``unclosed`` where its quote is that no later one closes.
    """
    firsts = lines.groupBy(*BLOCK).agg(F.min(F.when(F.trim("line") != "", F.struct("place", "line"))).alias("first"))
    quoted = with_states(lines.select(*BLOCK, "place", line_effect(F.col("line")).alias("effect"))
                         .where(F.col("effect") != LEAVES), BLOCK, "place")
    before = Window.partitionBy(*BLOCK).orderBy("place")
    opening = [F.when((F.lag(state, 1, start).over(before) == 0) & (F.col(state) == 1), F.col("place")).alias(name)
               for start, (state, name) in enumerate((("from_outside", "opened_outside"),
                                                      ("from_inside", "opened_inside")))]
    effects = quoted.select("*", *opening).groupBy(*BLOCK).agg(
        (2 * F.max_by("from_outside", "place") + F.max_by("from_inside", "place")).alias("effect"),
        F.max("opened_outside").alias("opened_outside"), F.max("opened_inside").alias("opened_inside"))
    stored = materialize(firsts.join(effects, BLOCK, "left").fillna(LEAVES, ["effect"]), lines.sparkSession,
                         "csv-blocks")

    ordered = Window.partitionBy("file_path").orderBy("block")
    whole = Window.partitionBy("file_path")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    started = with_states(stored, ["file_path"], "block").withColumn(
        "inside", F.lag("from_outside", 1, 0).over(ordered) == 1)
    place = F.when(F.col("inside"), F.col("opened_inside")).otherwise(F.col("opened_outside"))
    opened = started.withColumn("opening", F.when(place.isNotNull(), F.struct("block", place.alias("place"))))
    # A quote that the file never closes is an ordinary character, so nothing after it is inside.
    last = opened.withColumn("never_closed", F.when(F.max_by("from_outside", "block").over(whole) == 1,
                                                    F.max("opening").over(whole)))
    return last.select(
        *BLOCK, "first", F.last("opening", ignorenulls=True).over(earlier).alias("owner"),
        F.col("opening").isNotNull().alias("opened"),
        (F.col("inside") & ~F.coalesce(F.col("never_closed.block") < F.col("block"), F.lit(False)))
        .alias("starts_inside"),
        F.when(F.col("never_closed.block") == F.col("block"), F.col("never_closed.place")).alias("unclosed"))


def joined_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """(file_path, start, record) of the given blocks, their lines put together to records."""
    effect = F.when(F.col("place") == F.col("unclosed"), LEAVES).otherwise(line_effect(F.col("line")))
    states = with_states(lines.join(blocks, BLOCK).withColumn("effect", effect), BLOCK, "place")
    after = F.when(F.col("starts_inside"), F.col("from_inside")).otherwise(F.col("from_outside"))
    order = Window.partitionBy(*BLOCK).orderBy("place")
    inside = F.coalesce(F.lag("after").over(order), F.col("starts_inside").cast("int")) == 1
    begun = (states.withColumn("after", after).withColumn("inside", inside)
             .withColumn("own", F.last(F.when(~F.col("inside"), F.struct("block", "place")), ignorenulls=True)
                         .over(order.rowsBetween(Window.unboundedPreceding, 0))))
    parts = begun.groupBy("file_path", F.coalesce("own", "owner").alias("start")).agg(
        F.sort_array(F.collect_list(F.struct("block", "place", "line"))).alias("lines"))
    return parts.select("file_path", "start", F.array_join("lines.line", "\n").alias("record"))


def read_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """(file_path, start, record) of all files; ``start`` is the block and place of its first line."""
    crossed = blocks.where(F.col("opened") | F.col("starts_inside")).drop("first", "opened")
    plain = lines
    if not crossed.isEmpty():
        plain = lines.join(crossed.select(*BLOCK), BLOCK, "left_anti")
    records = plain.select("file_path", F.struct("block", "place").alias("start"), F.col("line").alias("record"))
    if plain is not lines:
        records = records.unionByName(joined_records(lines, crossed))
    return records.where(F.trim("record") != "")


def read_csv_folder(spark: SparkSession, root: str, glob: str, columns: Sequence[tuple[str, str]],
                    late: Sequence[tuple[str, str]] = (), load_time: Column | None = None,
                    drop_blank: bool = False) -> DataFrame:
    """Raw rows of the header CSV files under ``root`` whose names match ``glob``, as ``parse_csv_files`` gives them.

    Many tasks read each large file.  A header is the first line with content and holds no
    line break.  Only the distinct header lines reach the driver.
    """
    lines = read_lines(spark, root, glob)
    blocks = block_states(lines)
    headers = blocks.where(F.col("first").isNotNull()).groupBy("file_path").agg(
        F.min(F.struct("block", "first.place", "first.line")).alias("header"))
    texts = [r.line for r in headers.select("header.line").distinct().collect()]
    width = header_width(texts)
    named = headers.select("file_path", F.struct("header.block", "header.place").alias("__header"),
                           header_names(F.col("header.line"), width).alias("__names"))
    rows = (read_records(lines, blocks).join(named, "file_path").where(F.col("start") != F.col("__header"))
            .select("file_path", "__names", split_fields(F.col("record"), width).alias("__fields")))
    return bind_by_name(rows, texts, columns, late, load_time, drop_blank)
