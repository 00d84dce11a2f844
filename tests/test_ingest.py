"""Landing-file ingestion equals a plain-Python reading of the same files."""

from __future__ import annotations

import csv
import datetime as dt
import fnmatch
import json
import re

import pytest
from pyspark.sql import functions as F

from harborline.sources import landing as L
from tests.conftest import data_dir

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _first_arrivals(files, pattern):
    chosen = {}
    for f in files:
        name = f["file_path"].rsplit("/", 1)[-1]
        if not fnmatch.fnmatchcase(name, pattern):
            continue
        key = (f["arrived_at"], f["file_id"])
        if f["file_path"] not in chosen or key < chosen[f["file_path"]][0]:
            chosen[f["file_path"]] = (key, f)
    return [v[1] for v in chosen.values()]


def _typed(raw, type_name):
    if raw is None:
        return None, True
    s = raw.strip()
    if type_name == "bigint":
        if re.fullmatch(r"\s*[+-]?\d+\s*", raw) and INT64[0] <= int(s) <= INT64[1]:
            return int(s), True
        return None, False
    if type_name == "double":
        if re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", raw):
            return float(s), True
        return None, False
    if type_name == "date":
        try:
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
                return dt.date.fromisoformat(s), True
        except ValueError:
            pass
        return None, False
    if type_name == "boolean":
        if s.lower() in ("true", "false"):
            return s.lower() == "true", True
        return None, False
    return raw, True


def reference_csv(files, spec):
    out = []
    typed_cols = spec["columns"] + spec["late"]
    for f in _first_arrivals(files, spec["pattern"]):
        text = f["content"]
        text = text[1:] if text.startswith("\ufeff") else text
        lines = [line for line in text.replace("\r", "").split("\n") if line.strip() != ""]
        if not lines:
            continue
        header = [n.strip() for n in next(csv.reader([lines[0]]))]
        for line in lines[1:]:
            fields = next(csv.reader([line]))
            row, rescued = {}, {}
            for name, type_name in typed_cols:
                raw = fields[header.index(name)] if name in header and header.index(name) < len(fields) else None
                raw = None if raw == "" else raw
                value, ok = _typed(raw, type_name)
                row[name] = value
                if not ok:
                    rescued[name] = raw
            if spec.get("drop_blank") and all(row[n] is None for n, _ in typed_cols):
                continue
            row["_rescued_data"] = dict(rescued, _file_path=f["file_path"]) if rescued else None
            row["file_path"] = f["file_path"]
            out.append(row)
    return out


def reference_json(files, spec):
    out = []
    for f in _first_arrivals(files, spec["pattern"]):
        text = f["content"].lstrip("\ufeff")
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        for obj in doc:
            row = {}
            for name in spec["fields"]:
                v = obj.get(name)
                row[name] = v if (v is None or isinstance(v, str)) else json.dumps(v)
            others = {k: (v if isinstance(v, str) or v is None else json.dumps(v))
                      for k, v in obj.items() if k not in spec["fields"]}
            row["_rescued_data"] = dict(others, _file_path=f["file_path"]) if others else None
            row["file_path"] = f["file_path"]
            out.append(row)
    return out


def _key(row, cols):
    return tuple(json.dumps(row[c], sort_keys=True, default=str) for c in cols)


def _spark_rows(df, cols):
    out = []
    for r in df.collect():
        d = r.asDict()
        if d.get("_rescued_data"):
            d["_rescued_data"] = json.loads(d["_rescued_data"])
        out.append({c: d.get(c) for c in cols})
    return out


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("feed", sorted(L.CSV_FEEDS))
def test_csv_feed_matches_python_reading(spark, folder_name, feed):
    folder = data_dir(folder_name)
    landing = spark.read.parquet(f"{folder}/landing_files.parquet")
    spec = L.CSV_FEEDS[feed]
    cols = [n for n, _ in spec["columns"] + spec["late"]] + ["_rescued_data", "file_path"]
    expected = sorted(_key(r, cols) for r in reference_csv([r.asDict() for r in landing.collect()], spec))
    got = sorted(_key(r, cols) for r in _spark_rows(L.ingest_csv_feed(landing, feed), cols))
    assert got == expected


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_json_feed_matches_python_reading(spark, folder_name):
    folder = data_dir(folder_name)
    landing = spark.read.parquet(f"{folder}/landing_files.parquet")
    spec = L.JSON_FEEDS["claims"]
    cols = list(spec["fields"]) + ["_rescued_data", "file_path"]
    expected = sorted(_key(r, cols) for r in reference_json([r.asDict() for r in landing.collect()], spec))
    got = sorted(_key(r, cols) for r in _spark_rows(L.ingest_json_feed(landing), cols))
    assert got == expected


def test_header_drift_and_odd_files(spark):
    # Made-up files for the test: two header variants, a BOM, CRLF ends, a quoted comma,
    # a blank line, a re-delivered path and a name in other case.
    t0 = dt.datetime(2026, 1, 1)
    files = [
        (1, "/in/a/customers_1.csv", "customers", t0, "\ufeffCustomerID,Region,City,Balance\r\n7,E,\"A, B\",1.5\r\n\r\n"),
        (2, "/in/a/customers_2.csv", "customers", t0 + dt.timedelta(days=1),
         "cust_id,Reg,Balance,Email_Opt_In\n8,W,\"1,204.50\",TRUE\n"),
        (3, "/in/a/customers_2.csv", "customers", t0 + dt.timedelta(days=2), "cust_id,Reg\n9,S\n"),
        (4, "/in/a/Customers_3.CSV", "customers", t0, "CustomerID\n10\n"),
    ]
    landing = spark.createDataFrame(files, "file_id long, file_path string, feed string, arrived_at timestamp, "
                                           "content string")
    rows = {(r["CustomerID"] or r["cust_id"]): r for r in L.ingest_csv_feed(landing, "customers").collect()}
    assert set(rows) == {7, 8}
    assert rows[7]["City"] == "A, B" and rows[7]["Region"] == "E" and rows[7]["Balance"] == 1.5
    assert rows[8]["Reg"] == "W" and rows[8]["Balance"] is None and rows[8]["Email_Opt_In"] is True
    assert json.loads(rows[8]["_rescued_data"]) == {"Balance": "1,204.50", "_file_path": "/in/a/customers_2.csv"}
    assert rows[7]["Email_Opt_In"] is None


def test_real_files_in_a_folder(spark, tmp_path):
    # Made-up files for the test, in nested folders, one not matching the feed pattern.
    (tmp_path / "2026" / "01").mkdir(parents=True)
    (tmp_path / "2026" / "01" / "cars_20260101_1.csv").write_text(
        "car_id,name,km_driven,fuel\n1,Kodan Jet,45k,Petrol\n2,Brixa,1200,Diesel\n")
    (tmp_path / "2026" / "01" / "claims_20260101_1.json").write_text(
        '[{"ClaimID": "7", "PolicyID": 99999, "note": "x"}, {"ClaimID": "8"}]')
    (tmp_path / "readme.txt").write_text("not a feed file")
    cars = {r["car_id"]: r for r in L.ingest_folder(spark, str(tmp_path), "cars").collect()}
    assert cars[2]["km_driven"] == 1200 and cars[1]["km_driven"] is None
    assert json.loads(cars[1]["_rescued_data"])["km_driven"] == "45k"
    claims = {r["ClaimID"]: r for r in L.ingest_folder(spark, str(tmp_path), "claims").collect()}
    assert claims["7"]["PolicyID"] == "99999" and claims["8"]["PolicyID"] is None
    assert json.loads(claims["7"]["_rescued_data"])["note"] == "x"


@pytest.mark.parametrize("feed", ["sales", "claims"])
def test_files_stored_in_one_piece_are_parsed_by_many_tasks(spark, feed):
    files = spark.read.parquet(f"{data_dir('sf0.001')}/landing_files.parquet")
    copy = F.col("copy").cast("string")  # the same files under twenty made-up folders
    landing = (files.crossJoin(spark.range(20).withColumnRenamed("id", "copy"))
               .withColumns({"file_path": F.concat(copy, F.lit("/"), "file_path"), "file_id": F.xxhash64("copy", "file_id")})
               .drop("copy").coalesce(1))
    tasks = L.ingest_feed(landing, feed).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 1
