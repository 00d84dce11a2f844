"""Stored tables: newest complete version wins, earlier reads stay valid, appends grow."""

from __future__ import annotations

import tempfile

import pytest

from harborline import storage
from harborline.warehouse import Warehouse


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="harborline-wh-"))


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_overwrite_keeps_earlier_reads(spark, wh):
    first = wh.save("silver", "t", spark.range(3))
    second = wh.save("silver", "t", spark.range(10, 12))
    assert _ids(wh.read("silver", "t")) == [10, 11]
    # A DataFrame returned before the second refresh still reads its own rows.
    assert _ids(first) == [0, 1, 2]
    assert _ids(second) == [10, 11]


def test_incomplete_version_is_ignored(spark, wh):
    wh.save("gold", "t", spark.range(2))
    # A version folder without a success marker, as a failed writer would leave it.
    partial = storage.join(wh.table_path("gold", "t"), "v=99999999T999999999999-partial")
    spark.range(100, 105).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(partial)
    assert not storage.exists(spark, storage.join(partial, "_SUCCESS"))
    assert _ids(wh.read("gold", "t")) == [0, 1]


def test_append_grows_and_missing_table_raises(spark, wh):
    assert not wh.exists("bronze", "feed")
    with pytest.raises(FileNotFoundError):
        wh.read("bronze", "feed")
    wh.save("bronze", "feed", spark.range(2), mode="append")
    wh.save("bronze", "feed", spark.range(5, 7), mode="append")
    assert _ids(wh.read("bronze", "feed")) == [0, 1, 5, 6]
