"""Customer feed: alias merging, region codes, swapped fields, rules and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.columns import first_present, plain_number_text, repair_swapped, standardize_codes
from harborline.operators.quality import (
    DROP, WARN, Expectation, IssueRule, IssueSpec, expect_drop, expectation_metrics,
    issue_log, quarantine, record_label,
)

TABLE = "bronze_customers"

# Alias groups: each source file fills one name of each group.
ID_ALIASES = ("CustomerID", "Customer_ID", "cust_id")
REGION_ALIASES = ("Region", "Reg")
CITY_ALIASES = ("City", "City_in_state")
EDUCATION_ALIASES = ("Education", "Edu")
MARITAL_ALIASES = ("Marital_status", "Marital")

# Region spellings, upper-cased and trimmed, and the standard name for each.
REGION_CODES = {
    "E": "East", "EAST": "East",
    "W": "West", "WEST": "West",
    "S": "South", "SOUTH": "South",
    "N": "North", "NORTH": "North",
    "C": "Central", "CENTRAL": "Central",
}
REGIONS = ("East", "West", "Central", "South")
# Raw region values accepted by the quarantine and issue rules (exact spelling).
RAW_REGIONS = ("East", "West", "Central", "South", "E", "W", "C", "S")
EDUCATION = ("primary", "secondary", "tertiary")
MARITAL = ("married", "single", "divorced")
FLAG_VALUES = (0, 1)

SILVER_COLUMNS = ("customer_id", "region", "state", "city", "education", "marital_status", "job",
                  "default_flag", "balance", "hh_insurance", "car_loan", "file_path", "load_timestamp")


def region_standard(raw):
    """Standard region name for a raw spelling; unknown spellings pass through."""
    return standardize_codes(raw, REGION_CODES)


def project(bronze: DataFrame) -> DataFrame:
    """Silver columns before any row is dropped: merged aliases, standard regions, repaired swaps."""
    education, marital = repair_swapped(first_present(bronze, EDUCATION_ALIASES),
                                        first_present(bronze, MARITAL_ALIASES), MARITAL)
    return bronze.select(
        first_present(bronze, ID_ALIASES).cast("bigint").alias("customer_id"),
        region_standard(first_present(bronze, REGION_ALIASES)).alias("region"),
        F.col("State").alias("state"),
        first_present(bronze, CITY_ALIASES).alias("city"),
        education.alias("education"),
        marital.alias("marital_status"),
        F.col("Job").alias("job"),
        F.col("Default").cast("bigint").alias("default_flag"),
        F.col("Balance").cast("double").alias("balance"),
        F.col("HHInsurance").cast("bigint").alias("hh_insurance"),
        F.col("CarLoan").cast("bigint").alias("car_loan"),
        F.col("file_path"),
        F.col("load_timestamp"),
    )


EXPECTATIONS = [
    Expectation("valid_customer_id", lambda: F.col("customer_id").isNotNull(), DROP),
    Expectation("valid_region", lambda: F.col("region").isin(*REGIONS), DROP),
    Expectation("valid_state", lambda: F.col("state").isNotNull(), DROP),
    Expectation("valid_city", lambda: F.col("city").isNotNull(), WARN),
    Expectation("valid_education", lambda: F.col("education").isin(*EDUCATION), WARN),
    Expectation("valid_marital", lambda: F.col("marital_status").isin(*MARITAL), WARN),
    Expectation("valid_default_flag", lambda: F.col("default_flag").isin(*FLAG_VALUES), WARN),
    Expectation("valid_hhinsurance_flag", lambda: F.col("hh_insurance").isin(*FLAG_VALUES), WARN),
    Expectation("valid_carloan_flag", lambda: F.col("car_loan").isin(*FLAG_VALUES), WARN),
    Expectation("valid_balance", lambda: F.col("balance").isNotNull() & (F.col("balance") >= 0), DROP),
]


def silver(bronze: DataFrame) -> DataFrame:
    """Clean customers: one row per kept raw row (repeats stay)."""
    return expect_drop(project(bronze), EXPECTATIONS)


def metrics(bronze: DataFrame) -> DataFrame:
    """Violation counts of the ten customer expectations over the projected rows."""
    return expectation_metrics(project(bronze), EXPECTATIONS)


def _ids_missing(df: DataFrame):
    cols = [F.col(c).isNull() for c in ID_ALIASES if c in df.columns]
    out = F.lit(True)
    for c in cols:
        out = out & c
    return out


def quarantine_conditions(bronze: DataFrame):
    """The DROP and WARN conditions of raw rows (WHERE-style: NULL does not match)."""
    raw_region = first_present(bronze, REGION_ALIASES)
    city = first_present(bronze, CITY_ALIASES)
    edu = first_present(bronze, EDUCATION_ALIASES)
    mar = first_present(bronze, MARITAL_ALIASES)
    drop = [
        lambda: _ids_missing(bronze),
        lambda: ~raw_region.isin(*RAW_REGIONS),
        lambda: F.col("State").isNull(),
        lambda: F.col("Balance").isNull() | (F.col("Balance") < 0),
    ]
    warn = [
        lambda: city.isNull(),
        lambda: ~edu.isin(*EDUCATION),
        lambda: ~mar.isin(*MARITAL),
        lambda: ~F.col("Default").isin(*FLAG_VALUES),
        lambda: ~F.col("HHInsurance").isin(*FLAG_VALUES),
        lambda: ~F.col("CarLoan").isin(*FLAG_VALUES),
    ]
    return drop, warn


def quarantine_rows(bronze: DataFrame, now=None) -> DataFrame:
    """Raw rows breaking a drop or warn condition, labelled DROP / WARN."""
    drop, warn = quarantine_conditions(bronze)
    return quarantine(bronze, drop, warn, now)


def issue_spec(bronze: DataFrame, table: str = TABLE) -> IssueSpec:
    raw_region = first_present(bronze, REGION_ALIASES)
    rules = [
        IssueRule("customer_id", "missing_customer_id", lambda: _ids_missing(bronze), lambda: F.lit(None),
                  "A customer without an id cannot be linked to policies, claims or sales.",
                  "Fill CustomerID, Customer_ID or cust_id from the source system."),
        IssueRule("region", "unknown_region_code", lambda: raw_region.isNotNull() & ~raw_region.isin(*RAW_REGIONS),
                  lambda: raw_region,
                  "Regional reporting only knows East, West, Central and South.",
                  "Map the spelling to one of the four regions or fix it at the source."),
        IssueRule("state", "missing_state", lambda: F.col("State").isNull(), lambda: F.lit(None),
                  "Customers without a state cannot be placed in state-level reports.",
                  "Supply the customer's state."),
        IssueRule("balance", "negative_balance", lambda: F.col("Balance") < 0,
                  lambda: plain_number_text(F.col("Balance")),
                  "A negative account balance distorts customer value and default risk figures.",
                  "Check the balance with finance and correct the sign or the amount."),
    ]

    def label():
        return record_label([("CustomerID", first_present(bronze, ID_ALIASES))], F.col("file_path"))

    return IssueSpec(table, rules, label)


def issues(bronze: DataFrame, table: str = TABLE) -> DataFrame:
    """One issue row per raw customer row and broken customer rule."""
    return issue_log(bronze, issue_spec(bronze, table))
