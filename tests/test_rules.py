"""Hand-worked cases for the cleaning, audit, gold and scoring rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from harborline.operators.aggregates import survivorship
from harborline.plans import cars, claims, customers, gold, policy, sales

CUSTOMER_SCHEMA = ("CustomerID bigint, Customer_ID bigint, cust_id bigint, Region string, Reg string, State string, "
                   "City string, City_in_state string, Education string, Edu string, Marital_status string, "
                   "Marital string, Job string, Default bigint, Balance double, HHInsurance bigint, CarLoan bigint, "
                   "_rescued_data string, file_path string, load_timestamp timestamp")
T0 = dt.datetime(2025, 1, 2, 3, 4, 5)


def customer(cid, region, edu="primary", marital="single", balance=10.0, city="Ashton", state="OH"):
    return (cid, None, None, region, None, state, city, None, edu, None, marital, None, "admin.", 0, balance, 0, 1,
            None, "/in/customers_1.csv", T0)


def test_customer_region_cases(spark):
    rows = [customer(1, " e "), customer(2, "N"), customer(3, None)]
    b = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    silver = {r["customer_id"]: r["region"] for r in customers.silver(b).collect()}
    assert silver == {1: "East"}
    q = [(r["CustomerID"], r["validation_action"]) for r in customers.quarantine_rows(b).collect()]
    assert sorted(q) == [(1, "DROP"), (2, "DROP")]
    issues = sorted((r["column"], r["value"]) for r in customers.issues(b).collect())
    assert issues == [("region", " e "), ("region", "N")]


def test_customer_swap_and_balance(spark):
    rows = [customer(1, "East", edu="married", marital="tertiary"),
            customer(2, "West", balance=-1.0, city=None)]
    b = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    s = customers.silver(b).collect()
    assert [(r["education"], r["marital_status"]) for r in s] == [("tertiary", "married")]
    q = sorted((r["CustomerID"], r["validation_action"]) for r in customers.quarantine_rows(b).collect())
    assert q == [(1, "WARN"), (2, "DROP"), (2, "WARN")]
    issues = [(r["column"], r["value"]) for r in customers.issues(b).collect()]
    assert issues == [("balance", "-1.0")]


POLICY_SCHEMA = ("policy_number bigint, policy_bind_date date, policy_state string, policy_csl string, "
                 "policy_deductable bigint, policy_annual_premium double, umbrella_limit bigint, car_id bigint, "
                 "customer_id bigint, _rescued_data string, file_path string, load_timestamp timestamp")


def pol(number, bind=dt.date(2020, 1, 1), premium=1000.0, loaded=T0):
    return (number, bind, "OH", "250/500", 1000, premium, 0, 7, 8, None, "/in/policy_1.csv", loaded)


def test_zero_premium_is_kept_but_quarantined(spark):
    b = spark.createDataFrame([pol(1, premium=0.0)], POLICY_SCHEMA)
    assert policy.silver(b).count() == 1
    assert [r["validation_action"] for r in policy.quarantine_rows(b).collect()] == ["DROP"]
    assert [(r["column"], r["value"]) for r in policy.issues(b).collect()] == [("policy_annual_premium", "0.0")]


CAR_SCHEMA = ("car_id bigint, name string, km_driven bigint, fuel string, transmission string, mileage string, "
              "engine string, max_power string, torque string, seats bigint, model string, _rescued_data string, "
              "file_path string, load_timestamp timestamp")


def test_zero_km_car_dropped_without_trace(spark):
    row = (1, "Kodan Jet", 0, "Petrol", "Manual", "19.5 kmpl", "1197 CC", "82.5 bhp", "x", 5, "m", None,
           "/in/cars_1.csv", T0)
    b = spark.createDataFrame([row], CAR_SCHEMA)
    assert cars.silver(b).count() == 0
    assert cars.quarantine_rows(b).count() == 0
    assert cars.issues(b).count() == 0


CLAIM_FIELDS = claims.RAW_TEXT_FIELDS
CLAIM_SCHEMA = ", ".join(f"{f} string" for f in CLAIM_FIELDS) + ", _rescued_data string, file_path string, " \
                                                                "load_timestamp timestamp"


def claim(cid, pid, inc="10", logged="3", processed="4", injury="1000", report="YES", witnesses="1",
          severity="Major Damage", itype="Parked Car", authorities="Police", bodily="1"):
    values = {"ClaimID": cid, "PolicyID": pid, "incident_date": inc, "Claim_Logged_On": logged,
              "Claim_Processed_On": processed, "incident_state": "OH", "incident_city": "Ashton",
              "incident_type": itype, "collision_type": "?", "incident_severity": severity,
              "authorities_contacted": authorities, "police_report_available": report, "property_damage": "NO",
              "Claim_Rejected": "N", "injury": injury, "property": "10", "vehicle": "10", "bodily_injuries": bodily,
              "witnesses": witnesses, "number_of_vehicles_involved": "1", "claim_channel": None}
    return tuple(values[f] for f in CLAIM_FIELDS) + (None, "/in/claims_1.json", T0)


def test_claim_dates_and_processing_days(spark):
    c = spark.createDataFrame([claim("1", "5", "10:00.0", "3", "day 4")], CLAIM_SCHEMA)
    p = spark.createDataFrame([pol(5)], POLICY_SCHEMA)
    r = claims.silver(c, p).collect()[0]
    assert (r["incident_date"], r["claim_logged_on"], r["claim_processed_on"]) == (
        dt.date(2020, 1, 11), dt.date(2020, 1, 14), dt.date(2020, 1, 18))
    assert r["days_to_process_claim"] == 4
    assert r["collision_type"] is None


def test_unprocessed_and_high_amount_flags(spark):
    c = spark.createDataFrame([claim("1", "5", processed="NULL", injury="20001", report="?")], CLAIM_SCHEMA)
    p = spark.createDataFrame([pol(5)], POLICY_SCHEMA)
    r = claims.silver(c, p).collect()[0]
    assert r["claim_processed_on"] is None and r["days_to_process_claim"] is None
    assert r["flag_unprocessed_claim"] == 1
    assert r["police_report_available"] is None
    assert r["flag_high_amount_no_report"] == 1


def test_policy_twice_gives_two_silver_rows_one_fact_row(spark):
    c = spark.createDataFrame([claim("1", "5")], CLAIM_SCHEMA)
    p = spark.createDataFrame([pol(5), pol(5, bind=dt.date(2020, 2, 1))], POLICY_SCHEMA)
    s = claims.silver(c, p)
    assert s.count() == 2
    f = gold.fact_claims(s).collect()
    assert len(f) == 1 and f[0]["incident_date"] == dt.date(2020, 2, 11)


def test_hot_policy_join_equals_plain_join(spark):
    rows = [claim(str(i), "99999" if i % 3 else str(i % 7), inc=str(i % 9)) for i in range(300)]
    c = spark.createDataFrame(rows, CLAIM_SCHEMA)
    p = spark.createDataFrame([pol(99999)] + [pol(k) for k in range(7)] + [pol(3)], POLICY_SCHEMA)
    salted = claims.silver(c, p, min_share=0.05)        # policy 99999 is hot and gets salted
    plain = claims.silver(c, p, min_share=1.0)          # nothing is hot: a plain join
    assert "__salt" not in salted.columns
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    # 200 claims name the fleet policy; the other 100 match one policy each, and those
    # naming policy 3 match it twice.
    twice = sum(1 for i in range(300) if i % 3 == 0 and i % 7 == 3)
    assert salted.count() == 200 + 100 + twice


SALE_SCHEMA = ("sales_id bigint, ad_placed_on string, sold_on string, original_selling_price double, Region string, "
               "State string, City string, seller_type string, owner string, car_id bigint, _rescued_data string, "
               "file_path string, load_timestamp timestamp")


def test_sale_keys_and_days_across_midnight(spark):
    rows = [(1, "01-03-2021 23:59", "02-03-2021 00:01", 100.0, "East", "OH", "A", "Dealer", "First Owner", 3,
             None, "/in/sales_1.csv", T0),
            (2, "01-03-2021 23:59", "NULL", 100.0, "East", "OH", "A", "Dealer", "First Owner", 3,
             None, "/in/sales_1.csv", T0),
            (2, "01-03-2021 23:59", "NULL", 100.0, "East", "OH", "A", "Dealer", "First Owner", 3,
             None, "/in/sales_2_resend.csv", T0)]
    f = {r["sales_id"]: r for r in gold.fact_sales(sales.silver(spark.createDataFrame(rows, SALE_SCHEMA))).collect()}
    assert (f[1]["ad_placed_date_key"], f[1]["sold_date_key"], f[1]["days_to_sell"], f[1]["is_sold"]) == (
        20210301, 20210302, 1, True)
    assert f[2]["is_sold"] is False and f[2]["sold_date_key"] is None
    assert gold.fact_sales(sales.silver(spark.createDataFrame(rows, SALE_SCHEMA))).count() == 2


def test_survivorship_mixes_columns(spark):
    df = spark.createDataFrame([(1, "East", 900.0), (1, "West", 100.0), (1, None, None)], "k int, r string, b double")
    assert [tuple(r) for r in survivorship(df, ["k"], ["r", "b"]).collect()] == [(1, "West", 900.0)]
