"""Results worked out by hand for a few made-up raw rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from harborline.plans import claims, customers, gold, rag
from harborline.sources.landing import infer_column_types, ingest_feed
from tests.conftest import data_dir


def raw(spark, table, rows):
    """Rows of a raw table; columns that are not given are null."""
    schema = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def landing(spark, files):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, path, feed, at, text) for i, (path, feed, text) in enumerate(files)],
                                 "file_id long, file_path string, feed string, arrived_at timestamp, content string")


def test_clean_customers_and_their_dimension(spark):
    rows = raw(spark, "bronze_customers", [
        {"cust_id": 1, "Reg": " e ", "State": "S", "City_in_state": "C", "Edu": "married", "Marital": "primary", "Balance": 5.0},
        {"CustomerID": 1, "Region": "WEST", "State": "T", "City": "A", "Education": "tertiary", "Balance": 3.0},
        {"Customer_ID": 2, "Region": "Centrl", "State": "S", "Balance": 1.0},
        {"CustomerID": 3, "Region": "N", "State": "S", "Balance": 1.0},
        {"CustomerID": 4, "Region": "S", "State": "S", "Balance": -1.0},
        {"Region": "S", "State": "S", "Balance": 1.0}])
    clean = customers.silver(rows)
    columns = ["customer_id", "region", "city", "education", "marital_status"]
    assert sorted(map(tuple, clean.select(*columns).collect()), key=str) == [
        (1, "East", "C", "primary", "married"), (1, "West", "A", "tertiary", None)]
    (one,) = gold.dim_customers(clean).collect()
    assert (one.customer_id, one.region, one.state, one.city, one.balance) == (1, "West", "T", "C", 5.0)


def test_fraud_flags(spark):
    base = {"PolicyID": "7", "incident_date": "1", "Claim_Logged_On": "2", "Claim_Processed_On": "3", "Claim_Rejected": "N",
            "police_report_available": "YES", "witnesses": "1", "injury": "100"}
    cases = {
        "1": {}, "2": {"injury": "20001", "police_report_available": "NO"},
        "3": {"incident_type": "Vehicle Theft", "authorities_contacted": "None"},
        "4": {"incident_severity": "Minor Damage", "injury": "20001"}, "5": {"witnesses": "0", "injury": "15001"},
        "6": {"Claim_Processed_On": None}, "7": {"injury": "20000", "police_report_available": "NO"}}
    rows = raw(spark, "bronze_claims", [base | {"ClaimID": i} | changed for i, changed in cases.items()])
    policies = raw(spark, "bronze_policies", [{"policy_number": 7, "policy_bind_date": dt.date(2020, 1, 1)}])
    flags = ["flag_high_amount_no_report", "flag_theft_no_authority", "flag_damage_severity_mismatch",
             "flag_no_witness_high_claim", "flag_unprocessed_claim"]
    got = {r.claimid: [f for f in flags if r[f]] for r in claims.silver(rows, policies).collect()}
    assert got == {1: [], 2: [flags[0]], 3: [flags[1]], 4: [flags[2]], 5: [flags[3]], 6: [flags[4]], 7: []}


def test_quoted_line_breaks_stay_in_their_field(spark):
    text = 'car_id,name\n7,"A\nB, ""c"""\n\n8,D\n'
    rows = ingest_feed(landing(spark, [("cars/cars_1.csv", "cars", text)]), "cars")
    assert sorted(map(tuple, rows.select("car_id", "name").collect())) == [(7, 'A\nB, "c"'), (8, "D")]


def test_json_numbers_keep_their_spelling(spark):
    text = '[{"ClaimID": 1, "injury": 12345678.50, "vehicle": 12345678901234567890.123456789, "witnesses": null, "property": true}]'
    (row,) = ingest_feed(landing(spark, [("x/new_claims_1.json", "claims", text), ("x/bad_claims.json", "claims", "[1")]),
                         "claims").collect()
    assert (row.ClaimID, row.injury, row.vehicle, row.witnesses, row.property) == (
        "1", "12345678.50", "12345678901234567890.123456789", None, "true")


def test_names_without_data_lines_are_listed(spark):
    files = landing(spark, [("cars/cars_1.csv", "cars", "car_id,colour\n"), ("cars/cars_2.csv", "cars", "car_id\n5\n")])
    got = {r.column_name: (r.inferred_type, r.non_empty_values) for r in infer_column_types(files).collect()}
    assert got == {"car_id": ("bigint", 1), "colour": ("string", 0)}


def test_large_premiums_read_as_plain_numbers(spark):
    policy = raw(spark, "bronze_policies", [{"policy_number": 7, "policy_annual_premium": 12345678.5}])
    (row,) = rag.policy_documents(policy).select(F.col("text")).collect()
    assert "- Annual Premium: 12345678.5\n" in row.text
