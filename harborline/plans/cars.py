"""Car feed: drop rules, unit checks, quarantine and issue logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.operators.quality import (
    DROP, WARN, Expectation, IssueRule, IssueSpec, expect_drop, expectation_metrics,
    issue_log, quarantine, record_label,
)

TABLE = "bronze_cars"

FUELS = ("Petrol", "Diesel", "CNG", "LPG")
CAR_COLUMNS = ("car_id", "name", "km_driven", "fuel", "transmission", "mileage", "engine",
               "max_power", "torque", "seats", "model")


def _c(name):
    return F.col(name)


def mileage_has_unit():
    return _c("mileage").ilike("%kmpl%") | _c("mileage").ilike("%km%kg%")


def engine_has_unit():
    return _c("engine").ilike("%CC%")


def power_has_unit():
    return _c("max_power").ilike("%bhp%")


EXPECTATIONS = [
    Expectation("valid_car_id", lambda: _c("car_id").isNotNull(), DROP),
    Expectation("valid_car_name", lambda: _c("name").isNotNull(), DROP),
    Expectation("valid_km", lambda: _c("km_driven").isNotNull() & (_c("km_driven") > 0), DROP),
    Expectation("valid_fuel", lambda: _c("fuel").isin(*FUELS), DROP),
    Expectation("valid_transmission", lambda: _c("transmission").isNotNull(), WARN),
    Expectation("valid_mileage_format", mileage_has_unit, WARN),
    Expectation("valid_engine_format", engine_has_unit, WARN),
    Expectation("valid_power_format", power_has_unit, WARN),
]


def silver(bronze: DataFrame) -> DataFrame:
    """Raw car rows that pass the drop rules, columns unchanged."""
    return expect_drop(bronze, EXPECTATIONS)


def metrics(bronze: DataFrame) -> DataFrame:
    """Violation counts of the eight car expectations."""
    return expectation_metrics(bronze, EXPECTATIONS)


def quarantine_conditions(bronze: DataFrame):
    """The DROP and WARN conditions of raw rows (WHERE-style: NULL does not match)."""
    drop = [
        lambda: _c("car_id").isNull(),
        lambda: ~_c("fuel").isin(*FUELS),
        lambda: _c("name").isNull(),
    ]
    warn = [
        lambda: _c("km_driven").isNull() | (_c("km_driven") < 0),
        lambda: _c("transmission").isNull(),
        lambda: _c("mileage").isNotNull() & ~mileage_has_unit(),
        lambda: _c("engine").isNotNull() & ~engine_has_unit(),
        lambda: _c("max_power").isNotNull() & ~power_has_unit(),
    ]
    return drop, warn


def quarantine_rows(bronze: DataFrame, now=None) -> DataFrame:
    """Raw rows breaking a drop or warn condition, labelled DROP / WARN."""
    drop, warn = quarantine_conditions(bronze)
    return quarantine(bronze, drop, warn, now)


def _or_null_text(c):
    return F.coalesce(c, F.lit("NULL"))


def issue_spec(table: str = TABLE) -> IssueSpec:
    rules = [
        IssueRule("car_id", "missing_car_id", lambda: _c("car_id").isNull(), lambda: F.lit("NULL"),
                  "A car without an id cannot be linked to its sales or policies.",
                  "Assign the car id from the inventory system."),
        IssueRule("name", "missing_car_name", lambda: _c("name").isNull(), lambda: F.lit("NULL"),
                  "A car without a name cannot be shown in inventory or pricing reports.",
                  "Fill in the make and model name."),
        IssueRule("km_driven", "invalid_km_driven", lambda: _c("km_driven").isNull() | (_c("km_driven") < 0),
                  lambda: _or_null_text(_c("km_driven").cast("string")),
                  "Missing or negative distance makes used-car valuations unreliable.",
                  "Read the odometer value again and store it as a whole number of km."),
        IssueRule("fuel", "unknown_fuel_type", lambda: _c("fuel").isNotNull() & ~_c("fuel").isin(*FUELS),
                  lambda: _c("fuel"),
                  "Fuel type drives pricing and emissions reporting; only Petrol, Diesel, CNG and LPG are known.",
                  "Map the value to one of the four fuel types with the exact spelling."),
    ]

    def label():
        return record_label([("CarID", _c("car_id")), ("Name", _c("name"))], _c("file_path"))

    return IssueSpec(table, rules, label)


def issues(bronze: DataFrame, table: str = TABLE) -> DataFrame:
    """One issue row per raw car row and broken car rule."""
    return issue_log(bronze, issue_spec(table))
