"""Tables kept step by step equal their batch versions, through stops, late policies and merges."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from harborline import storage
from harborline.plans import claims, gold, sales
from harborline.session import work_root
from harborline.streaming import refresh
from harborline.streaming.tablelog import TableLog
from tests.conftest import data_dir

VOLATILE = {"dw_insert_timestamp", "quarantine_timestamp", "issue_id", "load_timestamp"}


def rows_of(df):
    columns = sorted(c for c in df.columns if c not in VOLATILE)
    return sorted(map(repr, df.select(*[f"`{c}`" for c in columns]).collect()))


def test_open_steps_are_invisible_and_merges_change_nothing(spark, tmp_path):
    log = TableLog(spark, str(tmp_path), fanout=2)

    def largest(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    for step in range(8):
        part = spark.createDataFrame([(1, step), (step, 10 - step)], "k int, v int")
        log.write("t", part.withColumn("added", F.lit("x")) if step > 5 else part, step, ["k"])
        assert log.last_step() == step - 1
        before = log.read("t", largest)
        assert (before is None) == (step == 0)
        log.commit(step)
        wanted = rows_of(log.read("t", largest))
        log.compact("t", step, largest, ["k"])
        assert rows_of(log.read("t", largest)) == wanted
    assert {r.k: r.v for r in log.read("t", largest).collect()} == {1: 9, 0: 10, **{k: 10 - k for k in range(2, 8)}}
    assert len(log._parts("t", 0, 7)) == 1 and len(log._parts("t", 0, 6)) == 3
    with pytest.raises(ValueError):
        log.write("t", part, 7, ["k"])


def deliver(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_late_policies_and_a_stop_before_commit(spark, tmp_path, monkeypatch):
    odd = data_dir("odd")
    claim_rows = spark.read.parquet(f"{odd}/bronze_claims.parquet")
    policy_rows = spark.read.parquet(f"{odd}/bronze_policies.parquet")
    late = F.pmod(F.xxhash64("policy_number", "load_timestamp"), F.lit(3)) == 0
    folders = {feed: str(tmp_path / feed) for feed in ("claims", "policy")}
    root, checkpoint = str(tmp_path / "tables"), str(tmp_path / "checkpoint")
    tables = ["silver_claims", "fact_claims", "expectation_metrics_claims"]
    early_claims = F.pmod(F.xxhash64("ClaimID"), F.lit(2)) == 0
    waves = [(claim_rows.where(early_claims), policy_rows.where(~late)),
             (claim_rows.where(~early_claims | early_claims.isNull()), policy_rows.where(late | late.isNull()))]
    commit = TableLog.commit
    for new_claims, new_policies in waves:
        deliver(new_claims, folders["claims"])
        deliver(new_policies, folders["policy"])

        def stop(log, step):
            raise RuntimeError("stopped before the commit")
        monkeypatch.setattr(TableLog, "commit", stop)
        seen = TableLog(spark, root).last_step()
        with pytest.raises(StreamingQueryException):
            refresh.refresh_from_feeds(spark, folders, root, checkpoint, tables)
        assert TableLog(spark, root).last_step() == seen
        monkeypatch.setattr(TableLog, "commit", commit)
        log = refresh.refresh_from_feeds(spark, folders, root, checkpoint, tables)
    log = refresh.refresh_from_feeds(spark, folders, root, checkpoint, tables)  # nothing new
    silver = claims.silver(claim_rows, policy_rows)
    assert rows_of(refresh.read_table(log, "silver_claims")) == rows_of(silver)
    assert rows_of(refresh.read_table(log, "fact_claims")) == rows_of(gold.fact_claims(silver))
    assert rows_of(refresh.metric_totals(refresh.read_table(log, "expectation_metrics_claims"))) == rows_of(
        claims.metrics(claim_rows, policy_rows))


@pytest.mark.parametrize("copied", [1_000_000, 0])
def test_late_policies_leave_earlier_claims_in_place(spark, tmp_path, monkeypatch, capsys, copied):
    monkeypatch.setattr(refresh, "COPIED_POLICIES", copied)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to copy unasked
    odd = data_dir("odd")
    claim_rows = spark.read.parquet(f"{odd}/bronze_claims.parquet")
    policy_rows = spark.read.parquet(f"{odd}/bronze_policies.parquet")
    log = TableLog(spark, str(tmp_path))
    refresh.join_new_claims(log, {"claims": claim_rows}, 0)
    log.commit(0)
    late = refresh.join_new_claims(log, {"policy": policy_rows}, 1)
    assert rows_of(claims.silver_from_joined(late)) == rows_of(claims.silver(claim_rows, policy_rows))
    capsys.readouterr()
    late.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == (copied == 0)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeated_sales_across_steps_count_once(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('odd')}/bronze_car_sales.parquet")
    for _ in range(3):
        deliver(raw, str(tmp_path / "in"))
        log = refresh.refresh_from_feeds(spark, {"sales": str(tmp_path / "in")}, str(tmp_path / "out"),
                                         str(tmp_path / "checkpoint"), ["fact_sales"])
    assert rows_of(refresh.read_table(log, "fact_sales")) == rows_of(gold.fact_sales(sales.silver(raw)))


class CountingModel:
    """Made-up replies; every call leaves a file, so that calls in worker processes count too."""

    name = "counting"

    def __init__(self, folder):
        self.folder = str(folder)

    def complete(self, prompt, system=None, max_tokens=None, temperature=None):
        import os
        import uuid

        open(os.path.join(self.folder, uuid.uuid4().hex), "w").close()
        return "Explained."


def test_each_issue_is_explained_once(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    raw = spark.read.parquet(f"{data_dir('odd')}/bronze_cars.parquet")
    seen = {}
    for _ in range(2):
        deliver(raw, str(tmp_path / "in"))
        for _ in range(2):  # the second run finds nothing new
            log = refresh.refresh_from_feeds(spark, {"cars": str(tmp_path / "in")}, str(tmp_path / "out"),
                                             str(tmp_path / "checkpoint"), ["dq_issues_cars"])
            rows = {r.issue_id: r for r in refresh.explain_new_issues(log, CountingModel(calls)).read(
                "dq_explanations").collect()}
            assert set(rows) == {r.issue_id for r in refresh.combined_issues(log).collect()}
            assert all(rows[i] == r for i, r in seen.items())
            seen = rows
    assert len(seen) > 0 and {r.generation_status for r in seen.values()} == {"Success"}


def test_arrived_rows_are_stored_and_not_cached(spark, tmp_path, monkeypatch):
    def no_cache(self, *_):
        raise AssertionError("wide rows take many times their stored size in a cache")

    monkeypatch.setattr(type(spark.range(1)), "persist", no_cache)
    folder = str(tmp_path / "sales")
    deliver(spark.read.parquet(f"{data_dir('odd')}/bronze_car_sales.parquet"), folder)
    log = refresh.refresh_from_feeds(spark, {"sales": folder}, str(tmp_path / "tables"), str(tmp_path / "ckpt"), ["silver_sales"])
    assert rows_of(refresh.read_table(log, "silver_sales")) == rows_of(sales.silver(spark.read.parquet(folder)))


def test_arrived_files_are_read_in_place_whatever_their_names(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('odd')}/bronze_car_sales.parquet")
    deliver(raw, str(tmp_path / "other"))
    folder = tmp_path / "sales"
    folder.mkdir()
    next((tmp_path / "other").glob("*.parquet")).rename(folder / "part {1,2} [a] 100%.parquet")
    work = work_root(spark)
    held = set(storage.list_names(spark, work))
    log = refresh.refresh_from_feeds(spark, {"sales": str(folder)}, str(tmp_path / "tables"), str(tmp_path / "ckpt"), ["silver_sales"])
    assert rows_of(refresh.read_table(log, "silver_sales")) == rows_of(sales.silver(raw))
    assert set(storage.list_names(spark, work)) == held               # no second copy of the batch
