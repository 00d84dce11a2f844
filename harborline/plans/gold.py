"""Gold layer: three dimensions and two facts built from the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborline.functions.columns import date_key
from harborline.operators.aggregates import distinct_rows, survivorship
from harborline.plans import cars, claims, customers, policy

DIM_CUSTOMER_COLUMNS = ("region", "state", "city", "education", "marital_status", "job", "default_flag",
                        "balance", "hh_insurance", "car_loan")
DIM_POLICY_COLUMNS = policy.POLICY_COLUMNS[1:]
DIM_CAR_COLUMNS = cars.CAR_COLUMNS[1:]
FACT_CLAIM_COLUMNS = claims.SILVER_COLUMNS[1:]
FACT_SALE_COLUMNS = ("sales_id", "car_id", "region", "state", "city", "ad_placed_date_key", "sold_date_key",
                     "seller_type", "owner", "original_selling_price", "net_selling_price", "is_sold",
                     "days_to_sell")


def dim_customers(silver_customers: DataFrame) -> DataFrame:
    """One row per customer id, each attribute its own maximum over the clean rows."""
    return survivorship(silver_customers, ["customer_id"], DIM_CUSTOMER_COLUMNS)


def dim_policy(silver_policy: DataFrame) -> DataFrame:
    """One row per policy number, each of the eight attributes its own maximum."""
    return survivorship(silver_policy, ["policy_number"], DIM_POLICY_COLUMNS)


def dim_cars(silver_cars: DataFrame) -> DataFrame:
    """One row per car id, each attribute its own maximum over the clean rows."""
    return survivorship(silver_cars, ["car_id"], DIM_CAR_COLUMNS)


def fact_claims(silver_claims: DataFrame) -> DataFrame:
    """One row per claim id over the clean joined claims, each column its own maximum."""
    return survivorship(silver_claims, ["claimid"], FACT_CLAIM_COLUMNS)


def unsold(sold_on: Column) -> Column:
    """A sale is open when ``sold_on`` is NULL or the text ``NULL``."""
    return sold_on.isNull() | (sold_on == "NULL")


def sale_facts(silver_sales: DataFrame, keep=()) -> DataFrame:
    """Per-row fact columns of clean sales, before de-duplication and stamping.

    ``keep`` names input columns carried along after the fact columns (e.g. a load time).
    """
    ad_key = date_key(F.col("ad_placed_on"))
    sold_key = date_key(F.col("sold_on"))
    ad_day = F.to_date(ad_key.cast("string"), "yyyyMMdd")
    sold_day = F.to_date(sold_key.cast("string"), "yyyyMMdd")
    return silver_sales.select(
        F.col("sales_id").cast("bigint").alias("sales_id"),
        F.col("car_id").cast("bigint").alias("car_id"),
        F.col("Region").alias("region"),
        F.col("State").alias("state"),
        F.col("City").alias("city"),
        ad_key.alias("ad_placed_date_key"),
        sold_key.alias("sold_date_key"),
        "seller_type", "owner",
        F.col("original_selling_price").cast("double").alias("original_selling_price"),
        F.col("original_selling_price").cast("double").alias("net_selling_price"),
        (~unsold(F.col("sold_on"))).alias("is_sold"),
        F.datediff(sold_day, ad_day).alias("days_to_sell"),
        *keep,
    )


def fact_sales(silver_sales: DataFrame, now: Column | None = None) -> DataFrame:
    """Sales fact: date keys, sold flag and days to sell; repeats removed before stamping."""
    facts = distinct_rows(sale_facts(silver_sales))
    return facts.withColumn("dw_insert_timestamp", now if now is not None else F.current_timestamp())
