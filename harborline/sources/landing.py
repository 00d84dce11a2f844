"""Load landing files into raw (bronze) rows, whatever their headers.

A landing file is one row ``(file_id, file_path, feed, arrived_at, content)``.  CSV files
of any size in a folder are read in parts by ``large_csv`` and bound the same way.  The
parsing runs inside Spark: each file's text is split into lines, the header line is
kept beside its data lines, and every data line is parsed with ``from_csv`` and
bound to columns **by header name**, so files with different headers or column
orders load correctly in one scan.  Values that do not fit their column's type
become NULL and are kept as JSON in ``_rescued_data``.

Only header lines (one short string per distinct header) reach the driver, to fix
the output schema; data rows never do.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborline.plans.claims import RAW_TEXT_FIELDS
from harborline.session import ship_package

# Typed columns of each CSV feed, in table order.
CSV_FEEDS = {
    "customers": {
        "pattern": "*customers*.csv",
        "columns": [("CustomerID", "bigint"), ("Customer_ID", "bigint"), ("cust_id", "bigint"),
                    ("Region", "string"), ("Reg", "string"), ("State", "string"), ("City", "string"),
                    ("City_in_state", "string"), ("Education", "string"), ("Edu", "string"),
                    ("Marital_status", "string"), ("Marital", "string"), ("Job", "string"),
                    ("Default", "bigint"), ("Balance", "double"), ("HHInsurance", "bigint"), ("CarLoan", "bigint")],
        # Columns the feed added later; they follow the lineage columns.
        "late": [("Email_Opt_In", "boolean")],
    },
    "policy": {
        "pattern": "*policy*.csv",
        "columns": [("policy_number", "bigint"), ("policy_bind_date", "date"), ("policy_state", "string"),
                    ("policy_csl", "string"), ("policy_deductable", "bigint"), ("policy_annual_premium", "double"),
                    ("umbrella_limit", "bigint"), ("car_id", "bigint"), ("customer_id", "bigint")],
        "late": [],
    },
    "cars": {
        "pattern": "*cars*.csv",
        "columns": [("car_id", "bigint"), ("name", "string"), ("km_driven", "bigint"), ("fuel", "string"),
                    ("transmission", "string"), ("mileage", "string"), ("engine", "string"),
                    ("max_power", "string"), ("torque", "string"), ("seats", "bigint"), ("model", "string")],
        "late": [],
    },
    "sales": {
        "pattern": "*sales*.csv",
        "columns": [("sales_id", "bigint"), ("ad_placed_on", "string"), ("sold_on", "string"),
                    ("original_selling_price", "double"), ("Region", "string"), ("State", "string"),
                    ("City", "string"), ("seller_type", "string"), ("owner", "string"), ("car_id", "bigint")],
        "late": [],
        "drop_blank": True,
    },
}
JSON_FEEDS = {"claims": {"pattern": "*claims*.json", "fields": list(RAW_TEXT_FIELDS)}}
LINEAGE = ("_rescued_data", "file_path", "load_timestamp")

BIGINT_TEXT = r"^\s*[+-]?\d+\s*$"
DOUBLE_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_TEXT = r"^\s*\d{4}-\d{2}-\d{2}\s*$"
BOOLEAN_TEXT = r"^\s*(?i:true|false)\s*$"


def glob_to_like(pattern: str) -> str:
    """A file-name glob (``*`` and ``?``) as a case-sensitive SQL LIKE pattern."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def select_files(landing: DataFrame, pattern: str) -> DataFrame:
    """Files whose name matches ``pattern`` (case counting), each path once, from its first arrival."""
    matching = landing.where(file_name(F.col("file_path")).like(glob_to_like(pattern)))
    # Choose each path's first delivery from a small projection (path, time, id) and keep
    # those ids with a semi-join, so file contents are not shuffled to pick them.
    first = (matching.select("file_path", "arrived_at", "file_id")
             .groupBy("file_path")
             .agg(F.min_by("file_id", F.struct("arrived_at", "file_id")).alias("file_id")))
    return matching.join(first.select("file_id"), "file_id", "left_semi")


def spread_files(files: DataFrame) -> DataFrame:
    """The same files dealt over all cores.

    Parsing a file takes far longer than moving it, and a table of thousands of files may
    be stored in one piece, which one task would read and parse alone.
    """
    return files.repartition(2 * files.sparkSession.sparkContext.defaultParallelism, "file_path")


def read_landing_folder(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Real files under ``root`` as landing rows (recursive, name glob applied per file)."""
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", glob).load(root))
    return raw.select(F.xxhash64("path").alias("file_id"), F.col("path").alias("file_path"),
                      F.lit(None).cast("string").alias("feed"),
                      F.col("modificationTime").alias("arrived_at"),
                      F.decode(F.col("content"), "UTF-8").alias("content"))


def clean_text(content: Column) -> Column:
    """File text without byte-order marks at line starts and without carriage returns."""
    return F.regexp_replace(F.regexp_replace(content, "(?m)^\ufeff", ""), "\r", "")


#: One CSV record.  A quote opens a field only at the field's start, and such a field may hold
#: line breaks; any other quote, or one that is never closed, is an ordinary character.
RECORD = r'(?:(?<![^,\n])"(?:[^"]++|"")*+"|[^\n"]++|")++'
#: The first record that is not blank, in a text as it arrived.
FIRST_RECORD = "\\A(?:\ufeff?[ \r]*+\n)*+\ufeff?(" + RECORD.replace("^,", "^\ufeff,") + ")"


def _lines(content: Column) -> Column:
    """Non-empty CSV records of a file, in order."""
    return F.filter(F.regexp_extract_all(clean_text(content), F.lit(RECORD), F.lit(0)), lambda x: F.trim(x) != "")


def split_fields(line: Column, width: int) -> Column:
    """The fields of one CSV line (double quotes honoured), as an array of ``width`` strings."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, {"mode": "PERMISSIVE", "escape": "\"", "inputBufferSize": "4096"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def with_header(files: DataFrame) -> DataFrame:
    """One row per file with its header line and its data lines."""
    lines = _lines(F.col("content"))
    return files.select("file_id", "file_path", "feed", "arrived_at", _header_line().alias("header_line"),
                        F.slice(lines, 2, 1 << 30).alias("data_lines"))


def _header_line() -> Column:
    """The first record of ``content``, found without splitting the rest; NULL in a blank file."""
    first = clean_text(F.regexp_extract("content", FIRST_RECORD, 1))
    return F.when(F.trim(first) != "", first)


def header_names(header_line: Column, width: int) -> Column:
    return F.transform(split_fields(header_line, width), lambda n: F.trim(n))


def header_lines(files: DataFrame) -> list[str]:
    """Distinct header lines of the files (one short string each)."""
    return [r["header_line"] for r in files.select(_header_line().alias("header_line")).distinct().collect()
            if r["header_line"] is not None]


def header_width(headers: Sequence[str]) -> int:
    widths = [len(_split_header_text(h)) for h in headers]
    return max(widths) if widths else 1


def _split_header_text(header: str) -> list[str]:
    """Header names of one header line (driver side, for the output schema only)."""
    import csv

    return [n.strip() for n in next(csv.reader([header]))] if header else []


def _fits(raw: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, fits) for one raw field; ``fits`` is NULL-safe TRUE when the text is usable."""
    if type_name == "bigint":
        typed = F.when(raw.rlike(BIGINT_TEXT), F.trim(raw).try_cast("bigint"))
    elif type_name == "double":
        typed = F.when(raw.rlike(DOUBLE_TEXT), F.trim(raw).try_cast("double"))
    elif type_name == "date":
        typed = F.when(raw.rlike(DATE_TEXT), F.try_to_date(F.trim(raw), "yyyy-MM-dd"))
    elif type_name == "boolean":
        typed = F.when(raw.rlike(BOOLEAN_TEXT), F.lower(F.trim(raw)) == "true")
    else:
        typed = raw
    return typed, raw.isNull() | typed.isNotNull()


def parse_csv_files(files: DataFrame, columns: Sequence[tuple[str, str]], late: Sequence[tuple[str, str]] = (),
                    load_time: Column | None = None, headers: Sequence[str] | None = None,
                    drop_blank: bool = False) -> DataFrame:
    """Raw rows of header CSV files, bound by header name and typed, with lineage.

    Output columns: ``columns``, then ``_rescued_data``, ``file_path``,
    ``load_timestamp``, then ``late`` columns and any header names not listed (as text).
    """
    headers = list(headers) if headers is not None else header_lines(files)
    width = header_width(headers)
    # Parse each header and each data line exactly once: the parses sit below and
    # inside the generator, so later projections read their results.
    per_file = with_header(spread_files(files)).select("file_path", header_names(F.col("header_line"), width).alias("__names"),
                                         "data_lines")
    rows = per_file.select("file_path", "__names", F.explode(
        F.transform("data_lines", lambda line: split_fields(line, width))).alias("__fields"))
    return bind_by_name(rows, headers, columns, late, load_time, drop_blank)


def bind_by_name(rows: DataFrame, headers: Sequence[str], columns: Sequence[tuple[str, str]],
                 late: Sequence[tuple[str, str]] = (), load_time: Column | None = None,
                 drop_blank: bool = False) -> DataFrame:
    """Typed columns from ``__fields``, each found by its place in ``__names`` (see ``parse_csv_files``)."""
    known = {n for n, _ in columns} | {n for n, _ in late}
    extra = sorted({n for h in headers for n in _split_header_text(h) if n and n not in known})
    typed_cols = list(columns) + list(late) + [(n, "string") for n in extra]
    values, rescued = {}, []
    for name, type_name in typed_cols:
        pos = F.array_position(F.col("__names"), name)
        raw = F.when(pos > 0, F.element_at(F.col("__fields"), pos.cast("int")))
        raw = F.when(raw != "", raw)
        typed, fits = _fits(raw, type_name)
        values[name] = typed.cast(type_name).alias(name)
        if type_name != "string":
            rescued.append(F.when(~fits, F.struct(F.lit(name).alias("k"), raw.alias("v"))))
    bad = F.filter(F.array(*rescued), lambda x: x.isNotNull()) if rescued else F.array()
    rescued_json = F.when(F.size(bad) > 0, F.to_json(F.map_concat(
        F.map_from_entries(bad), F.create_map(F.lit("_file_path"), F.col("file_path")))))
    out = rows.select(
        *[values[n] for n, _ in columns],
        rescued_json.alias("_rescued_data"),
        F.col("file_path"),
        (load_time if load_time is not None else F.current_timestamp()).alias("load_timestamp"),
        *[values[n] for n, _ in late],
        *[values[n] for n in extra],
    )
    if drop_blank:
        out = out.dropna(how="all", subset=[c for c in out.columns if c not in LINEAGE])
    return out


def _text_members(contents: pd.Series) -> pd.Series:
    """A JSON array of objects with every member as text, numbers as they are written; else None."""
    import json

    def as_text(value):
        return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)

    def read(content):
        try:
            rows = json.loads(content, parse_int=str, parse_float=str)
        except (TypeError, ValueError):
            return None
        if not isinstance(rows, list):
            return None
        return json.dumps([{k: as_text(v) for k, v in row.items()} for row in rows if isinstance(row, dict)])

    return contents.map(read)


def parse_json_files(files: DataFrame, fields: Sequence[str], load_time: Column | None = None) -> DataFrame:
    """Raw rows of multi-line JSON files holding one array of objects; every field as text.

    Members not listed in ``fields`` go into ``_rescued_data`` with ``_file_path``.
    A file that is not a JSON array gives no rows.
    """
    ship_package(files.sparkSession)
    members = F.pandas_udf(_text_members, "string")(clean_text(F.col("content")))
    objects = F.from_json(members, "array<map<string,string>>")
    rows = spread_files(files).select("file_path", F.explode(objects).alias("__obj"))
    listed = F.array(*[F.lit(f) for f in fields])
    others = F.map_filter(F.col("__obj"), lambda k, v: ~F.array_contains(listed, k))
    rescued = F.when(F.size(others) > 0, F.to_json(F.map_concat(
        others, F.create_map(F.lit("_file_path"), F.col("file_path")))))
    return rows.select(
        *[F.col("__obj")[f].alias(f) for f in fields],
        rescued.alias("_rescued_data"),
        F.col("file_path"),
        (load_time if load_time is not None else F.current_timestamp()).alias("load_timestamp"),
    )


def ingest_csv_feed(landing: DataFrame, feed: str, load_time: Column | None = None) -> DataFrame:
    """New CSV files of one feed as raw rows (see ``CSV_FEEDS``)."""
    spec = CSV_FEEDS[feed]
    files = select_files(landing, spec["pattern"])
    return parse_csv_files(files, spec["columns"], spec["late"], load_time, drop_blank=spec.get("drop_blank", False))


def ingest_json_feed(landing: DataFrame, feed: str = "claims", load_time: Column | None = None) -> DataFrame:
    """New JSON files of one feed as raw rows, every field as text."""
    spec = JSON_FEEDS[feed]
    return parse_json_files(select_files(landing, spec["pattern"]), spec["fields"], load_time)


def ingest_feed(landing: DataFrame, feed: str, load_time: Column | None = None) -> DataFrame:
    return ingest_json_feed(landing, feed, load_time) if feed in JSON_FEEDS else ingest_csv_feed(landing, feed,
                                                                                                   load_time)


def ingest_folder(spark: SparkSession, root: str, feed: str, load_time: Column | None = None) -> DataFrame:
    """Raw rows of the files of one feed found anywhere under ``root`` (real files on storage).

    CSV files may be of any size, since many tasks share each one; a JSON file is one array
    and read by one task.
    """
    if feed in JSON_FEEDS:
        return ingest_feed(read_landing_folder(spark, root, JSON_FEEDS[feed]["pattern"]), feed, load_time)
    from harborline.sources.large_csv import read_csv_folder

    spec = CSV_FEEDS[feed]
    return read_csv_folder(spark, root, spec["pattern"], spec["columns"], spec["late"], load_time,
                           drop_blank=spec.get("drop_blank", False))


def header_variants(landing: DataFrame) -> DataFrame:
    """Distinct header lines per CSV feed: names, column count, files and first arrival."""
    parts = []
    for feed, spec in CSV_FEEDS.items():
        files = with_header(select_files(landing, spec["pattern"]))
        parts.append(files.select(F.lit(feed).alias("feed"), "file_path", "arrived_at", "header_line"))
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    headers = [r["header_line"] for r in allf.select("header_line").distinct().collect() if r["header_line"]]
    width = header_width(headers)
    names = F.filter(header_names(F.col("header_line"), width), lambda x: x.isNotNull())
    return (allf.select("feed", "file_path", "arrived_at", F.array_join(names, ",").alias("header"),
                        F.size(names).alias("n_columns"))
                .groupBy("feed", "header")
                .agg(F.max("n_columns").cast("int").alias("n_columns"),
                     F.count_distinct("file_path").alias("n_files"),
                     F.min("arrived_at").alias("first_arrival")))


def infer_column_types(landing: DataFrame) -> DataFrame:
    """A type per feed and header name: the first of bigint, double, boolean, date that fits every value."""
    parts = []
    for feed, spec in CSV_FEEDS.items():
        parts.append(with_header(select_files(landing, spec["pattern"])).select(
            F.lit(feed).alias("feed"), "header_line", "data_lines"))
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    headers = [r["header_line"] for r in allf.select("header_line").distinct().collect() if r["header_line"]]
    width = header_width(headers)
    per_file = allf.select("feed", header_names(F.col("header_line"), width).alias("names"), "data_lines")
    lines = per_file.select("feed", "names", F.explode(
        F.transform("data_lines", lambda line: split_fields(line, width))).alias("vals"))
    cells = lines.select("feed", F.explode(F.arrays_zip("names", "vals")).alias("cell"))
    # Names count even where no file with them holds a data line.
    unseen = per_file.select("feed", F.explode("names").alias("names")).select(
        "feed", F.struct("names", F.lit(None).cast("string").alias("vals")).alias("cell"))
    cells = cells.unionByName(unseen).select("feed", F.col("cell")["names"].alias("column_name"),
                         F.trim(F.col("cell")["vals"]).alias("v")).where(F.col("column_name").isNotNull()
                                                                        & (F.col("column_name") != ""))
    non_empty = F.col("v").isNotNull() & (F.col("v") != "")

    def all_fit(cond):
        return F.coalesce(F.bool_and(F.when(non_empty, cond)), F.lit(False))

    agg = cells.groupBy("feed", "column_name").agg(
        F.count_if(non_empty).alias("non_empty_values"),
        all_fit(F.col("v").rlike(r"^[+-]?\d+$") & F.col("v").try_cast("bigint").isNotNull()).alias("is_bigint"),
        all_fit(F.col("v").rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
                & F.col("v").try_cast("double").isNotNull()).alias("is_double"),
        all_fit(F.lower(F.col("v")).isin("true", "false")).alias("is_boolean"),
        all_fit(F.col("v").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(F.col("v"), "yyyy-MM-dd").isNotNull())
        .alias("is_date"),
    )
    inferred = (F.when(F.col("non_empty_values") == 0, F.lit("string"))
                .when(F.col("is_bigint"), F.lit("bigint"))
                .when(F.col("is_double"), F.lit("double"))
                .when(F.col("is_boolean"), F.lit("boolean"))
                .when(F.col("is_date"), F.lit("date"))
                .otherwise(F.lit("string")))
    return agg.select("feed", "column_name", inferred.alias("inferred_type"),
                      F.col("non_empty_values").cast("bigint"))

