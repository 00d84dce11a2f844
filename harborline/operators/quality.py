"""Data-quality rules: expectations, violation counts, quarantine and issue logs.

A rule is a named row predicate.  Expectations keep a row only when the predicate
is TRUE (NULL fails); quarantine and issue conditions are WHERE-style matches, so a
NULL condition does not match.  Each operator makes one pass over its input: many
rules are evaluated side by side in one projection or one aggregate, never as one
scan per rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborline.functions.columns import pct_half_up, violated

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Expectation:
    """A predicate that must hold; ``action`` is ``drop`` (row removed) or ``warn`` (counted)."""

    name: str
    predicate: Callable[[], Column]
    action: str = WARN


@dataclass(frozen=True)
class IssueRule:
    """A condition that logs one issue row per matching record."""

    column: str
    rule_name: str
    condition: Callable[[], Column]
    value: Callable[[], Column]
    business_context: str
    suggested_fix: str


@dataclass
class IssueSpec:
    """Everything an issue log needs for one table."""

    table: str
    rules: Sequence[IssueRule]
    record_label: Callable[[], Column]
    file_path: str = "file_path"
    loaded_at: str = "load_timestamp"
    extra: dict = field(default_factory=dict)


ISSUE_SCHEMA = T.StructType([
    T.StructField("issue_id", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("affected_ratio", T.IntegerType()),
    T.StructField("business_context", T.StringType()),
    T.StructField("suggested_fix", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_loaded_date", T.TimestampType()),
])

METRICS_SCHEMA = "rule_name string, action string, rows_checked bigint, failing_rows bigint, failing_pct double"


def expect_drop(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Keep the rows that pass every ``drop`` expectation (a NULL predicate fails)."""
    keep = [F.coalesce(e.predicate(), F.lit(False)) for e in expectations if e.action == DROP]
    if not keep:
        return df
    cond = keep[0]
    for k in keep[1:]:
        cond = cond & k
    return df.filter(cond)


def expectation_counts(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Raw counts in one aggregate: ``rows_checked`` and one ``failing`` count per rule.

    Returns one row per rule with bigint counts; merging the rows of several inputs
    (e.g. the waves of a stream) is a plain sum.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(violated(e.predicate())).alias(f"__f{i}") for i, e in enumerate(expectations)]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(e.name).alias("rule_name"), F.lit(e.action).alias("action"),
                 F.col("__rows").alias("rows_checked"), F.col(f"__f{i}").alias("failing_rows"))
        for i, e in enumerate(expectations)
    ]
    return wide.select(F.inline(F.array(*entries)))


def with_failing_pct(counts: DataFrame) -> DataFrame:
    """Add ``failing_pct`` = 100 * failing / checked, rounded half up to 2 places."""
    return counts.select(
        "rule_name", "action",
        F.col("rows_checked").cast("bigint").alias("rows_checked"),
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        pct_half_up(F.col("failing_rows"), F.col("rows_checked")).alias("failing_pct"),
    )


def expectation_metrics(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """How many rows break each expectation, from one aggregate over ``df``."""
    return with_failing_pct(expectation_counts(df, expectations))


def observe_expectations(df: DataFrame, expectations: Sequence[Expectation], name: str):
    """Attach violation counters to ``df`` without an extra pass (works on streams too).

    Returns ``(observed_df, observation)``; read ``observation.get`` after an action.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    aggs += [F.count_if(violated(e.predicate())).alias(e.name) for e in expectations]
    return df.observe(obs, *aggs), obs


def metrics_from_observation(spark, observed: dict, expectations: Sequence[Expectation]) -> DataFrame:
    """The expectation counts collected by ``observe_expectations`` as a metrics table."""
    rows = [(e.name, e.action, int(observed.get("rows_checked", 0)), int(observed.get(e.name, 0)))
            for e in expectations]
    counts = spark.createDataFrame(rows, "rule_name string, action string, rows_checked bigint, failing_rows bigint")
    return with_failing_pct(counts)


def drop_and_count(df: DataFrame, expectations: Sequence[Expectation], name: str):
    """Rows passing the drop rules, with every rule's violations counted in the same pass.

    Returns ``(kept, observation)``; the counts are ready once ``kept`` has been written.
    """
    observed, obs = observe_expectations(df, expectations, name)
    return expect_drop(observed, expectations), obs


def quarantine(df: DataFrame, drop_when: Sequence[Callable[[], Column]],
               warn_when: Sequence[Callable[[], Column]], now: Column | None = None) -> DataFrame:
    """Rows matching any drop or warn condition, labelled ``DROP`` / ``WARN``.

    One scan: a row matching both kinds appears twice.  The output keeps the input
    columns and adds ``quarantine_timestamp``, ``invalid_data`` and ``validation_action``.
    """
    def any_of(conds):
        if not conds:
            return F.lit(False)
        out = F.coalesce(conds[0](), F.lit(False))
        for c in conds[1:]:
            out = out | F.coalesce(c(), F.lit(False))
        return out

    labels = F.filter(
        F.array(F.when(any_of(drop_when), F.lit("DROP")), F.when(any_of(warn_when), F.lit("WARN"))),
        lambda x: x.isNotNull(),
    )
    base = df.columns
    return (df.withColumn("__action", F.explode(labels))
              .select(*[F.col(c) for c in base],
                      (now if now is not None else F.current_timestamp()).alias("quarantine_timestamp"),
                      F.lit(False).alias("invalid_data"),
                      F.col("__action").alias("validation_action")))


def issue_log(df: DataFrame, spec: IssueSpec, issue_id: Column | None = None) -> DataFrame:
    """One row per record and broken rule, in the fixed eleven-column issue schema.

    All rules are evaluated in one projection; the matching entries are unnested with
    ``inline``, so the input is scanned once whatever the number of rules.
    """
    entries = F.array(*[
        F.struct(
            F.coalesce(r.condition(), F.lit(False)).alias("hit"),
            F.lit(r.column).alias("column"),
            F.lit(r.rule_name).alias("rule_name"),
            r.value().cast("string").alias("value"),
            F.lit(r.business_context).alias("business_context"),
            F.lit(r.suggested_fix).alias("suggested_fix"),
        )
        for r in spec.rules
    ])
    hits = df.select(
        F.inline(F.filter(entries, lambda e: e["hit"])),
        spec.record_label().alias("record_id"),
        F.col(spec.file_path).alias("file_path"),
        F.col(spec.loaded_at).cast("timestamp").alias("file_loaded_date"),
    )
    return hits.select(
        (issue_id if issue_id is not None else F.expr("uuid()")).alias("issue_id"),
        F.lit(spec.table).alias("table"),
        "column", "rule_name", "value", "record_id",
        F.lit(1).alias("affected_ratio"),
        "business_context", "suggested_fix", "file_path", "file_loaded_date",
    )


def audit_counts(df: DataFrame, drop_when: Sequence[Callable[[], Column]], warn_when: Sequence[Callable[[], Column]],
                 issue_rules: Sequence[IssueRule], keep: Sequence[Expectation] | None = None) -> DataFrame:
    """Rows, DROP rows, WARN rows, issue rows and (optionally) kept rows, from one aggregate.

    Equal to counting the quarantine and issue tables, without building them.
    """
    def any_of(conds):
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c(), F.lit(False))
        return out

    hits = F.filter(F.array(*[F.coalesce(r.condition(), F.lit(False)) for r in issue_rules]), lambda x: x)
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(any_of(drop_when)).alias("drop_rows"),
            F.count_if(any_of(warn_when)).alias("warn_rows"),
            F.coalesce(F.sum(F.size(hits)), F.lit(0)).cast("bigint").alias("issue_rows")]
    if keep is not None:
        passing = F.lit(True)
        for e in keep:
            if e.action == DROP:
                passing = passing & F.coalesce(e.predicate(), F.lit(False))
        aggs.append(F.count_if(passing).alias("kept_rows"))
    return df.agg(*aggs)


def record_label(parts: Sequence[tuple[str, Column]], file_path: Column | None = None) -> Column:
    """A readable record id such as ``CustomerID:17 | file:customers_0001.csv``.

    NULL parts read ``NULL``; the file path is shortened to its last part.
    """
    pieces = [F.concat(F.lit(f"{label}:"), F.coalesce(col.cast("string"), F.lit("NULL"))) for label, col in parts]
    if file_path is not None:
        pieces.append(F.concat(F.lit("file:"), F.coalesce(F.element_at(F.split(file_path, "/"), -1), F.lit("unknown"))))
    return F.concat_ws(" | ", *pieces)


def combine_issues(logs: Sequence[DataFrame]) -> DataFrame:
    """Union the issue logs by column name into the one issue schema."""
    cols = [f.name for f in ISSUE_SCHEMA.fields]
    out = None
    for log in logs:
        part = log.select(*[F.col(c).cast(ISSUE_SCHEMA[c].dataType) for c in cols])
        out = part if out is None else out.unionByName(part)
    return out


def cap_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """At most ``n`` rows of ``df``; ordered when ``order`` is given (a top-n, not a sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Rows whose (non-NULL) key occurs in two or more rows, with the key's row count.

    The counts come from a partially aggregated group-by (map-side combine), and
    are joined back with a skew-safe join, so a key holding a large share of the
    rows neither lands whole in one task nor builds an all-pairs product.
    """
    from harborline.operators.joins import skew_safe_join

    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) >= 2)
    return skew_safe_join(present, counts, list(keys), how="inner")


def keep_issue_ids(issues: DataFrame, logged: DataFrame | None) -> DataFrame:
    """``issues`` with the ids under which ``logged`` holds the same issues already; new ones keep their own.

    Equal issues are matched by number, so none is lost or named twice.
    """
    if logged is None:
        return issues
    content = [f"`{c}`" for c in issues.columns if c != "issue_id"]

    def numbered(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("__content", F.md5(F.to_json(F.struct(*content))))
        return keyed.withColumn("__number", F.row_number().over(Window.partitionBy("__content").orderBy("issue_id")))

    known = numbered(logged).select("__content", "__number", F.col("issue_id").alias("__known"))
    return numbered(issues).join(known, ["__content", "__number"], "left").select(
        *[F.coalesce("__known", "issue_id").alias("issue_id") if c == "issue_id" else F.col(f"`{c}`")
          for c in issues.columns])
