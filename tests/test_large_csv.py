"""CSV files cut into many parts equal a reading by one task.  All file contents are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from harborline.sources.landing import parse_csv_files, read_landing_folder
from harborline.sources.large_csv import SPLITS_KEY, read_csv_folder, read_lines

COLUMNS = [("car_id", "bigint"), ("name", "string"), ("km_driven", "bigint"), ("fuel", "string")]


@pytest.fixture
def small_parts(spark):
    """Blocks of a few hundred bytes, so that quoted fields reach over their ends."""
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1", SPLITS_KEY: "1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def rows_of(df):
    return sorted(repr(r) for r in df.drop("load_timestamp").withColumn(
        "file_path", F.element_at(F.split("file_path", "/"), -1)).withColumn(
        "_rescued_data", F.regexp_replace("_rescued_data", '"_file_path":"[^"]*"', "")).collect())


NAMES = ['Kodan Jet', 'Tyre 15" rim', '"Brixa, blue"', '"Two\nlines"', '"He said ""go"""', '"Long\n\n' + 'a, "" b\n' * 150 + 'end"',
         '""', '"Quote at the end\n"', "", '"Closed" early" x']


def write_file(path, rng, lines, ending="\n", tail=""):
    header = ["car_id", "name", "km_driven", "fuel"]
    order = rng.sample(range(4), 4)
    text = ["﻿" + ",".join(header[i] for i in order)]
    for n in range(lines):
        fields = [str(n), rng.choice(NAMES), rng.choice(["12", "45k", ""]), rng.choice(["Petrol", '"Die""sel"'])]
        text.append(",".join(fields[i] for i in order))
        if rng.random() < 0.05:
            text.append("  ")
    path.write_bytes((ending.join(text) + ending + tail).encode())


@pytest.mark.parametrize("seed", range(3))
def test_parts_equal_one_task(spark, small_parts, tmp_path, seed):
    rng = random.Random(seed)
    write_file(tmp_path / "cars_1.csv", rng, 150)
    write_file(tmp_path / "cars_2.csv", rng, 90, ending="\r\n")
    write_file(tmp_path / "cars_3.csv", rng, 60, tail='1,"never closed,2,x\n5,a ""b"",6,"",y\n' + "7,b,8,Petrol\n" * 80)
    (tmp_path / "cars_4.csv").write_text("\n\n")
    assert read_lines(spark, str(tmp_path), "*.csv").select("file_path", "block").distinct().count() > 30
    whole = parse_csv_files(read_landing_folder(spark, str(tmp_path), "*cars*.csv"), COLUMNS)
    parts = read_csv_folder(spark, str(tmp_path), "*cars*.csv", COLUMNS)
    assert parts.columns == whole.columns and rows_of(parts) == rows_of(whole)


def test_inch_marks_and_unclosed_quotes(spark, tmp_path):
    (tmp_path / "cars_1.csv").write_text('car_id,name,km_driven\n1,Tyre 15" rim,5\n2,Tyre 16" rim,6\n3,"A\nB",7\n4,"open,8\n')
    for rows in (read_csv_folder(spark, str(tmp_path), "*", COLUMNS),
                 parse_csv_files(read_landing_folder(spark, str(tmp_path)), COLUMNS)):
        names = {r.car_id: r.name for r in rows.collect()}
        assert set(names) == {1, 2, 3, 4}
        assert (names[1], names[2], names[3]) == ('Tyre 15" rim', 'Tyre 16" rim', "A\nB")
