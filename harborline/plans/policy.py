"""Policy feed: drop rules, expectations, quarantine and issue logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.columns import plain_number_text
from harborline.operators.quality import (
    DROP, WARN, Expectation, IssueRule, IssueSpec, expect_drop, expectation_metrics,
    issue_log, quarantine, record_label,
)

TABLE = "bronze_policies"

CSL_VALUES = ("100/300", "250/500", "500/1000")
DEDUCTIBLES = (500, 1000, 2000)
UMBRELLA_CAP_FOR_LOW_CSL = 5_000_000

POLICY_COLUMNS = ("policy_number", "policy_bind_date", "policy_state", "policy_csl", "policy_deductable",
                  "policy_annual_premium", "umbrella_limit", "car_id", "customer_id")


def _c(name):
    return F.col(name)


EXPECTATIONS = [
    Expectation("valid_policy_number", lambda: _c("policy_number").isNotNull(), DROP),
    Expectation("valid_bind_date", lambda: _c("policy_bind_date").isNotNull()
                & (_c("policy_bind_date") <= F.current_date()), DROP),
    # As the feed defines it, a present state passes whatever its length.
    Expectation("valid_state", lambda: _c("policy_state").isNotNull() | (F.length("policy_state") == 2), WARN),
    Expectation("valid_csl_not_null", lambda: _c("policy_csl").isNotNull(), DROP),
    Expectation("valid_csl", lambda: _c("policy_csl").isin(*CSL_VALUES), WARN),
    Expectation("valid_deductible", lambda: _c("policy_deductable").isin(*DEDUCTIBLES), WARN),
    # A present premium passes, even when it is zero or negative.
    Expectation("valid_premium", lambda: _c("policy_annual_premium").isNotNull()
                | (_c("policy_annual_premium") > 0), DROP),
    Expectation("valid_umbrella", lambda: _c("umbrella_limit").isNotNull() & (_c("umbrella_limit") >= 0), WARN),
    Expectation("valid_umbrella_csl", lambda: ~((_c("umbrella_limit") > UMBRELLA_CAP_FOR_LOW_CSL)
                                                & (_c("policy_csl") == "100/300")), WARN),
    Expectation("valid_car_id", lambda: _c("car_id").isNotNull(), DROP),
    Expectation("valid_customer_id", lambda: _c("customer_id").isNotNull(), DROP),
]


def silver(bronze: DataFrame) -> DataFrame:
    """Raw policy rows that pass the drop rules, columns unchanged."""
    return expect_drop(bronze, EXPECTATIONS)


def metrics(bronze: DataFrame) -> DataFrame:
    """Violation counts of the eleven policy expectations."""
    return expectation_metrics(bronze, EXPECTATIONS)


def quarantine_conditions(bronze: DataFrame):
    """The DROP and WARN conditions of raw rows (WHERE-style: NULL does not match)."""
    drop = [
        lambda: _c("policy_number").isNull(),
        lambda: _c("policy_bind_date").isNull(),
        lambda: _c("car_id").isNull(),
        lambda: _c("customer_id").isNull(),
        lambda: _c("policy_bind_date") > F.current_date(),
        lambda: _c("policy_annual_premium").isNull() | (_c("policy_annual_premium") <= 0),
    ]
    warn = [
        lambda: (_c("umbrella_limit") > UMBRELLA_CAP_FOR_LOW_CSL) & (_c("policy_csl") == "100/300"),
        lambda: _c("umbrella_limit").isNull() | (_c("umbrella_limit") < 0),
        lambda: _c("policy_state").isNull() | (F.length("policy_state") != 2),
        lambda: ~_c("policy_csl").isin(*CSL_VALUES),
        lambda: ~_c("policy_deductable").isin(*DEDUCTIBLES),
    ]
    return drop, warn


def quarantine_rows(bronze: DataFrame, now=None) -> DataFrame:
    """Raw rows breaking a drop or warn condition, labelled DROP / WARN."""
    drop, warn = quarantine_conditions(bronze)
    return quarantine(bronze, drop, warn, now)


def issue_spec(table: str = TABLE) -> IssueSpec:
    rules = [
        IssueRule("policy_number", "missing_policy_number", lambda: _c("policy_number").isNull(), lambda: F.lit(None),
                  "A policy without a number cannot be matched to its claims.",
                  "Recover the policy number from the policy administration system."),
        IssueRule("policy_bind_date", "bind_date_in_future", lambda: _c("policy_bind_date") > F.current_date(),
                  lambda: _c("policy_bind_date").cast("string"),
                  "A bind date in the future makes claim dates and policy tenure wrong.",
                  "Correct the bind date; check for a mistyped year."),
        IssueRule("policy_annual_premium", "non_positive_premium", lambda: _c("policy_annual_premium") <= 0,
                  lambda: plain_number_text(_c("policy_annual_premium")),
                  "A premium of zero or less understates premium revenue.",
                  "Confirm the premium with underwriting and restate it."),
        IssueRule("policy_CSL", "missing_csl", lambda: _c("policy_csl").isNull(), lambda: F.lit(None),
                  "Without a combined single limit the coverage of the policy is unknown.",
                  "Supply the CSL (100/300, 250/500 or 500/1000)."),
    ]

    def label():
        return record_label([("PolicyNumber", _c("policy_number"))], _c("file_path"))

    return IssueSpec(table, rules, label)


def issues(bronze: DataFrame, table: str = TABLE) -> DataFrame:
    """One issue row per raw policy row and broken policy rule."""
    return issue_log(bronze, issue_spec(table))
