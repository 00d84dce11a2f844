"""Car-sale feed: drop rules, time shapes, quarantine and issue logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.columns import SALE_TIME_SHAPE, plain_number_text
from harborline.operators.quality import (
    DROP, WARN, Expectation, IssueRule, IssueSpec, expect_drop, expectation_metrics,
    issue_log, quarantine, record_label,
)

TABLE = "bronze_car_sales"

REGIONS = ("Central", "East", "South", "West")
SELLER_TYPES = ("Dealer", "Individual", "Trustmark Dealer")
OWNERS = ("First Owner", "Second Owner", "Third Owner", "Fourth & Above Owner")
SALE_COLUMNS = ("sales_id", "ad_placed_on", "sold_on", "original_selling_price", "Region", "State", "City",
                "seller_type", "owner", "car_id")


def _c(name):
    return F.col(name)


EXPECTATIONS = [
    Expectation("valid_sales_id", lambda: _c("sales_id").isNotNull(), DROP),
    Expectation("valid_ad_placed_on", lambda: _c("ad_placed_on").isNotNull()
                & _c("ad_placed_on").rlike(SALE_TIME_SHAPE), WARN),
    Expectation("valid_sold_on_format", lambda: (_c("sold_on") != "NULL") | _c("sold_on").rlike(SALE_TIME_SHAPE),
                WARN),
    Expectation("valid_selling_price", lambda: _c("original_selling_price").isNotNull(), WARN),
    Expectation("valid_region", lambda: _c("Region").isin(*REGIONS), DROP),
    Expectation("valid_state", lambda: _c("State") != "NULL", WARN),
    Expectation("valid_city", lambda: _c("City") != "NULL", WARN),
    Expectation("valid_seller_type", lambda: _c("seller_type").isin(*SELLER_TYPES), WARN),
    Expectation("valid_owner", lambda: _c("owner").isin(*OWNERS), WARN),
    Expectation("valid_car_id", lambda: _c("car_id").isNotNull(), DROP),
]


def silver(bronze: DataFrame) -> DataFrame:
    """Raw sale rows that pass the drop rules, columns unchanged."""
    return expect_drop(bronze, EXPECTATIONS)


def metrics(bronze: DataFrame) -> DataFrame:
    """Violation counts of the ten sale expectations."""
    return expectation_metrics(bronze, EXPECTATIONS)


def quarantine_conditions(bronze: DataFrame):
    """The DROP and WARN conditions of raw rows (WHERE-style: NULL does not match)."""
    drop = [
        lambda: _c("sales_id").isNull(),
        lambda: _c("original_selling_price").isNull() | (_c("original_selling_price") <= 0),
        lambda: ~_c("Region").isin(*REGIONS),
        lambda: _c("car_id").isNull(),
    ]
    warn = [
        lambda: _c("sold_on") == "NULL",
        lambda: (_c("ad_placed_on") == "NULL") | ~_c("ad_placed_on").rlike(SALE_TIME_SHAPE),
        lambda: (_c("State") == "NULL") | (_c("City") == "NULL"),
        lambda: ~_c("seller_type").isin(*SELLER_TYPES),
        lambda: ~_c("owner").isin(*OWNERS),
    ]
    return drop, warn


def quarantine_rows(bronze: DataFrame, now=None) -> DataFrame:
    """Raw rows breaking a drop or warn condition, labelled DROP / WARN."""
    drop, warn = quarantine_conditions(bronze)
    return quarantine(bronze, drop, warn, now)


def issue_spec(table: str = TABLE) -> IssueSpec:
    price = _c("original_selling_price")
    rules = [
        IssueRule("sales_id", "missing_sales_id", lambda: _c("sales_id").isNull(), lambda: F.lit("NULL"),
                  "A sale without an id cannot be reconciled with payments or listings.",
                  "Recover the sale id from the listing platform."),
        IssueRule("original_selling_price", "invalid_selling_price", lambda: price.isNull() | (price <= 0),
                  lambda: F.coalesce(plain_number_text(price), F.lit("NULL")),
                  "Missing or non-positive prices distort revenue and price trend figures.",
                  "Enter the listed selling price as a positive amount."),
        IssueRule("Region", "unknown_region", lambda: _c("Region").isNotNull() & ~_c("Region").isin(*REGIONS),
                  lambda: _c("Region"),
                  "Regional sales figures only know Central, East, South and West.",
                  "Map the region to one of the four names with the exact spelling."),
        IssueRule("car_id", "missing_car_id", lambda: _c("car_id").isNull(), lambda: F.lit("NULL"),
                  "A sale without a car cannot be tied to the car inventory.",
                  "Link the sale to the car id it sold."),
    ]

    def label():
        return record_label([("SalesID", _c("sales_id")), ("CarID", _c("car_id"))], _c("file_path"))

    return IssueSpec(table, rules, label)


def issues(bronze: DataFrame, table: str = TABLE) -> DataFrame:
    """One issue row per raw sale row and broken sale rule."""
    return issue_log(bronze, issue_spec(table))


def drop_blank_rows(bronze: DataFrame, ignore=("file_path", "load_timestamp", "_rescued_data")) -> DataFrame:
    """Remove rows whose source columns are all NULL (empty text and 'NULL' count as values)."""
    subset = [c for c in bronze.columns if c not in ignore]
    return bronze.dropna(how="all", subset=subset)
