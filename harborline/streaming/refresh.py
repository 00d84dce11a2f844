"""Incremental versions of the warehouse jobs, each one checkpointed streaming query.

A query takes everything that has arrived and stops, so calling it again after new files
land resumes from the checkpoint.  Each micro-batch is one step of a ``TableLog``: it adds
its own rows, or its own partial results per key, to every table that the query keeps, and
commits them together.  ``read_table`` returns a table as it stands.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborline import storage
from harborline.operators.quality import combine_issues, expectation_counts, with_failing_pct
from harborline.plans import anomaly, cars, claims, customers, gold, kpis, policy, sales
from harborline.plans.feeds import BRONZE
from harborline.plans.reports import dq_explanations
from harborline.sources.landing import ingest_feed
from harborline.streaming.runtime import (
    BATCH, arriving_files, file_stream, foreach_batch, other_batches, read_batches, read_files, run_available, write_batch,
)
from harborline.streaming.tablelog import TableLog
from harborline.warehouse import Warehouse

MODULES = {"customers": customers, "policy": policy, "cars": cars, "sales": sales, "claims": claims}
DIMENSIONS = {"customers": gold.dim_customers, "policy": gold.dim_policy, "cars": gold.dim_cars}
CLAIM_TABLES = ("silver_claims", "fact_claims", "expectation_metrics_claims")
#: Up to so many new policies are copied to the tasks that read the earlier claims, which then stay in place.
COPIED_POLICIES = 1_000_000


def unique_sales(facts: DataFrame) -> DataFrame:
    """Each sales fact once, with the time it was first written."""
    return facts.groupBy(*gold.FACT_SALE_COLUMNS).agg(F.min("dw_insert_timestamp").alias("dw_insert_timestamp"))


def metric_totals(per_step: DataFrame) -> DataFrame:
    """Totals over all steps of per-step expectation counts."""
    return with_failing_pct(_summed_counts(per_step))


def _summed_counts(counts: DataFrame) -> DataFrame:
    return (counts.groupBy("rule_name", "action")
            .agg(F.sum("rows_checked").alias("rows_checked"), F.sum("failing_rows").alias("failing_rows")))


#: How the parts of these tables combine; all other tables are the rows of all steps.
MERGES = {"dim_customers": gold.dim_customers, "dim_policy": gold.dim_policy, "dim_cars": gold.dim_cars,
          "fact_claims": gold.fact_claims, "fact_sales": unique_sales, "expectation_metrics_claims": _summed_counts}


def read_table(log: TableLog, name: str, through: int | None = None) -> DataFrame | None:
    """A table that a refresh keeps, as of the newest step (or of step ``through``)."""
    return log.read(name, MERGES.get(name), through)


# ------------------------------------------------------------------ file ingest

def ingest_landing(spark: SparkSession, landing_dir: str, feed: str, sink: str, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Load the landing files that arrived since the last run into the feed's raw sink.

    A path already loaded by an earlier batch is skipped, so a file delivered again
    adds nothing; new header names add columns to later batches only.
    """
    seen = f"{sink.rstrip('/')}-paths"  # every path delivered, also of files that gave no rows

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = other_batches(spark, seen, batch_id)
        files = batch if earlier is None else batch.join(earlier.select("file_path").distinct(), "file_path",
                                                         "left_anti")
        write_batch(ingest_feed(files, feed), sink, batch_id)
        write_batch(batch.select("file_path").distinct(), seen, batch_id)

    stream = file_stream(spark, landing_dir, files_per_batch=files_per_batch)
    run_available(foreach_batch(stream, handle), checkpoint, f"ingest_{feed}")


def read_raw(spark: SparkSession, sink: str) -> DataFrame | None:
    """The raw rows loaded so far (columns of all batches; older rows NULL in new ones)."""
    stored = read_batches(spark, sink)
    return None if stored is None else stored.drop(BATCH)


# ------------------------------------------------------------------ one step

def join_new_claims(log: TableLog, raw: dict[str, DataFrame], step: int) -> DataFrame:
    """The claim-policy rows that this step's claims and policies add to those joined before.

    Claims and policy dates are kept in the log, so a policy finds its claims however late it
    comes.  New claims meet all policies; earlier claims meet the new policies only.
    """
    earlier = log.read("claim_rows", through=step - 1)
    added = new_policies = None
    if "policy" in raw:
        new_policies = log.write("policy_rows", claims.policy_dates(raw["policy"]), step)
    policies = log.read("policy_rows", through=step)
    if "claims" in raw:
        own = log.write("claim_rows", claims.parse(raw["claims"]), step)
        # Without any policy yet, the join is with an empty table of the same columns.
        known = policies if policies is not None else own.sparkSession.createDataFrame(
            [], "policyid long, policy_bind_date date, policy_loaded timestamp")
        added = claims.date_claims(own, known)
    if earlier is not None and new_policies is not None:
        late = claims.date_claims(earlier, new_policies, copy_right=new_policies.count() <= COPIED_POLICIES)
        added = late if added is None else added.unionByName(late)
    return added


def refresh_step(log: TableLog, raw: dict[str, DataFrame], step: int, tables: Collection[str]) -> None:
    """Add what new raw rows, by feed, bring to each of ``tables``.  Does not commit."""
    def put(name: str, rows) -> DataFrame | None:
        return log.write(name, rows(), step) if name in tables else None

    for feed, rows in raw.items():
        module = MODULES[feed]
        put(f"{feed}_quarantine", lambda: module.quarantine_rows(rows))
        put(f"dq_issues_{feed}", lambda: module.issues(rows))
        if feed == "claims":
            continue
        clean = put(f"silver_{feed}", lambda: module.silver(rows))
        clean = module.silver(rows) if clean is None else clean
        if feed in DIMENSIONS:
            put(f"dim_{feed}", lambda: DIMENSIONS[feed](clean))
        else:
            put("fact_sales", lambda: gold.fact_sales(clean))
    if any(t in tables for t in CLAIM_TABLES) and ("claims" in raw or "policy" in raw):
        joined = join_new_claims(log, raw, step)
        if joined is None:  # policies before any claim
            return
        put("expectation_metrics_claims", lambda: expectation_counts(joined, claims.EXPECTATIONS))
        clean = put("silver_claims", lambda: claims.silver_from_joined(joined))
        clean = claims.silver_from_joined(joined) if clean is None else clean
        put("fact_claims", lambda: gold.fact_claims(clean))


def _finish(log: TableLog, step: int, tables: Collection[str]) -> None:
    log.commit(step)
    for name in tables:
        log.compact(name, step, MERGES.get(name))
    log.compact("claim_rows", step)
    log.compact("policy_rows", step)
    log.compact("held_paths", step)


# ------------------------------------------------------------------ refresh from raw tables

def refresh_from_feeds(spark: SparkSession, folders: dict[str, str], root: str, checkpoint: str,
                       tables: Collection[str], files_per_batch: int | None = None) -> TableLog:
    """Bring ``tables`` under ``root`` up to date with the raw rows arriving in one folder per feed.

    All feeds are one stream with one checkpoint.
    """
    log = TableLog(spark, root)
    schemas = {feed: spark.read.parquet(folder).schema for feed, folder in folders.items()}
    arrivals = [arriving_files(spark, folder, files_per_batch).select(F.lit(feed).alias("feed"), "path")
                for feed, folder in folders.items()]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        # Only the files' names come through the stream: each table then reads just the columns that it needs.
        paths = {feed: [] for feed in folders}
        for arrived in batch.collect():
            paths[arrived.feed].append(arrived.path)
        raw = {feed: read_files(spark, folders[feed], paths[feed], schemas[feed]) for feed in folders}
        refresh_step(log, raw, batch_id, tables)
        _finish(log, batch_id, tables)

    run_available(foreach_batch(reduce(DataFrame.union, arrivals), handle), checkpoint, "_".join(["refresh", *folders]))
    return log


# ------------------------------------------------------------------ refresh from landing files

WAREHOUSE_TABLES = (*[f"silver_{f}" for f in MODULES], *[f"{f}_quarantine" for f in MODULES],
                    *[f"dq_issues_{f}" for f in MODULES], *[f"dim_{f}" for f in DIMENSIONS], "fact_claims", "fact_sales")


def start_warehouse(log: TableLog, bronze: dict[str, DataFrame]) -> None:
    """Step 0 of a warehouse: all tables over the raw rows that exist before any landing file."""
    if log.is_committed(0):
        return
    paths = None
    for rows in bronze.values():
        own = rows.select("file_path").distinct()
        paths = own if paths is None else paths.union(own)
    log.write("held_paths", paths, 0)
    refresh_step(log, bronze, 0, WAREHOUSE_TABLES)
    log.commit(0)


def refresh_warehouse(log: TableLog, landing_dir: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Load the landing files that arrived and bring every table of the warehouse up to date with them.

    Each micro-batch appears in the raw, clean, quarantine, issue, dimension and fact tables
    together.  A path that the warehouse holds is not loaded again.  The KPI and anomaly
    score tables are refreshed once, after all files.
    """
    spark = log.spark
    before = log.last_step()

    def handle(batch: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        if log.is_committed(step):
            return
        # Of the known paths, only those delivered again matter: never more than the batch's files.
        again = (log.read("held_paths", through=step - 1).join(batch.select("file_path"), "file_path", "left_semi")
                 .distinct())
        files = batch.join(again, "file_path", "left_anti")
        raw = {feed: log.write(BRONZE[feed], ingest_feed(files, feed), step) for feed in MODULES}
        log.write("held_paths", files.select("file_path").distinct(), step)
        refresh_step(log, raw, step, WAREHOUSE_TABLES)
        _finish(log, step, WAREHOUSE_TABLES)

    stream = file_stream(spark, landing_dir, files_per_batch=files_per_batch)
    run_available(foreach_batch(stream, handle), checkpoint, "refresh_warehouse")
    if log.last_step() > before or not reports(log).exists("gold", "business_kpis"):
        refresh_reports(log)


def reports(log: TableLog) -> Warehouse:
    """Where the warehouse keeps its KPI and anomaly score tables."""
    return Warehouse(log.spark, storage.join(log.root, "reports"))


def refresh_reports(log: TableLog) -> None:
    """Store the KPIs and anomaly scores of the tables as they stand."""
    dims = [read_table(log, name) for name in ("dim_policy", "fact_claims", "dim_customers")]
    reports(log).save("gold", "business_kpis", kpis.business_kpis(*dims))
    reports(log).save("scores", "claim_anomaly_scores", anomaly.scores(read_table(log, "silver_claims")))


def combined_issues(log: TableLog, through: int | None = None, since: int = 0) -> DataFrame:
    """The issue logs of all feeds as one table."""
    logs = [log.read(f"dq_issues_{feed}", None, through, since) for feed in MODULES]
    return combine_issues([rows for rows in logs if rows is not None])


def warehouse_counts(log: TableLog, bronze: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, rows_after): rows of each table over the first raw rows, and now."""
    def count(rows: DataFrame | None) -> int:
        return 0 if rows is None else rows.count()

    found = []
    for feed, name in BRONZE.items():
        held = bronze[feed].count()
        found.append((name, held, held + count(log.read(name))))
    found.append(("dq_issues_combined", combined_issues(log, 0).count(), combined_issues(log).count()))
    for name in WAREHOUSE_TABLES:
        if not name.startswith("dq_issues_"):
            found.append((name, count(read_table(log, name, 0)), count(read_table(log, name))))
    return log.spark.createDataFrame(found, "table_name string, rows_before long, rows_after long")


def explain_new_issues(log: TableLog, client) -> TableLog:
    """Explain each issue of ``log`` once, in the step after it was first logged; return the log of explanations.

    Steps that are explained are never sent to the model again.  If a run stops inside a
    step, the next one finds the replies that were stored already.
    """
    explained = TableLog(log.spark, storage.join(log.root, "explanations"))
    for step in range(explained.last_step() + 1, log.last_step() + 1):
        issues = combined_issues(log, step, step)
        replies = storage.join(explained.root, "replies", str(step))
        explained.write("dq_explanations", dq_explanations(issues, client, replies), step)
        explained.commit(step)
        explained.compact("dq_explanations", step)
    return explained
