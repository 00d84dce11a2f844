"""Claim feed: text parsing, the policy join, derived dates, fraud flags, rules and logs.

Raw claim fields are text.  The text ``NULL`` means missing; ids and counts are read
only from signed-digit text and amounts only from decimal text, so ``$1,200`` or
``two`` become NULL instead of raising under ANSI mode.  Day offsets are the first
run of digits (``12:00.0``, ``12``, ``day 12``).

Each claim is joined to every raw policy row with its number (a policy present
twice gives two rows).  Claims name a fleet policy on a large share of rows, so the
join splits hot policy numbers over salt buckets (see ``operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.columns import (
    chain_dates, extract_offset, flag_rules, is_missing, null_sentinels, processing_days, read_amount, read_int,
    read_long, restrict_domain,
)
from harborline.operators.joins import enrich_join, skew_safe_join
from harborline.operators.quality import (
    DROP, WARN, Expectation, IssueRule, IssueSpec, expect_drop, expectation_metrics,
    issue_log, quarantine, record_label,
)

TABLE = "bronze_claims"

COLLISION_TYPES = ("Front Collision", "Rear Collision", "Side Collision")
SEVERITIES = ("Minor Damage", "Major Damage", "Trivial Damage")
INCIDENT_TYPES = ("Multi-vehicle Collision", "Single Vehicle Collision", "Vehicle Theft", "Parked Car")
AUTHORITIES = ("Police", "Fire", "Ambulance", "Other", "None")
YES_NO = ("YES", "NO")
REJECTED = ("Y", "N")
UNKNOWN = "?"

RAW_TEXT_FIELDS = ("ClaimID", "PolicyID", "incident_date", "Claim_Logged_On", "Claim_Processed_On",
                   "incident_state", "incident_city", "incident_type", "collision_type", "incident_severity",
                   "authorities_contacted", "police_report_available", "property_damage", "Claim_Rejected",
                   "injury", "property", "vehicle", "bodily_injuries", "witnesses", "number_of_vehicles_involved",
                   "claim_channel")

SILVER_COLUMNS = (
    "claimid", "policyid", "incident_state", "incident_city", "incident_type", "collision_type",
    "incident_severity", "authorities_contacted", "number_of_vehicles_involved", "Claim_Rejected",
    "incident_happened_in_days", "claim_logged_in_days", "claim_processed_in_days", "incident_date",
    "claim_logged_on", "claim_processed_on", "days_to_process_claim", "injury_amount",
    "property_damage_amount", "vehicle_damage_amount", "bodily_injuries", "witnesses",
    "police_report_available", "property_damage",
    "flag_high_amount_no_report", "flag_theft_no_authority", "flag_damage_severity_mismatch",
    "flag_no_witness_high_claim", "flag_unprocessed_claim",
)
FLAG_COLUMNS = SILVER_COLUMNS[-5:]

HIGH_INJURY = 20_000
NO_WITNESS_INJURY = 15_000


def _t(name):
    """A raw text field with the placeholder ``NULL`` read as missing."""
    return null_sentinels(F.col(name))


def parse(bronze: DataFrame) -> DataFrame:
    """Typed claim fields read from the raw text, before the policy join."""
    report_raw = _t("police_report_available")
    return bronze.select(
        read_long(F.col("ClaimID")).alias("claimid"),
        read_long(F.col("PolicyID")).alias("policyid"),
        _t("incident_state").alias("incident_state"),
        _t("incident_city").alias("incident_city"),
        _t("incident_type").alias("incident_type"),
        null_sentinels(F.col("collision_type"), ("NULL", UNKNOWN)).alias("collision_type"),
        _t("incident_severity").alias("incident_severity"),
        _t("authorities_contacted").alias("authorities_contacted"),
        read_int(F.col("number_of_vehicles_involved")).alias("number_of_vehicles_involved"),
        restrict_domain(F.col("Claim_Rejected"), REJECTED).alias("Claim_Rejected"),
        extract_offset("incident_date").alias("incident_happened_in_days"),
        extract_offset("Claim_Logged_On").alias("claim_logged_in_days"),
        extract_offset("Claim_Processed_On").alias("claim_processed_in_days"),
        read_amount(F.col("injury")).alias("injury_amount"),
        read_amount(F.col("property")).alias("property_damage_amount"),
        read_amount(F.col("vehicle")).alias("vehicle_damage_amount"),
        read_int(F.col("bodily_injuries")).alias("bodily_injuries"),
        read_int(F.col("witnesses")).alias("witnesses"),
        report_raw.alias("__report_raw"),
        restrict_domain(report_raw, YES_NO).alias("police_report_available"),
        restrict_domain(F.col("property_damage"), YES_NO).alias("property_damage"),
        _t("claim_channel").alias("claim_channel") if "claim_channel" in bronze.columns
        else F.lit(None).cast("string").alias("claim_channel"),
        F.col("load_timestamp").alias("claim_loaded"),
        F.col("file_path").alias("claim_file_path"),
    )


def policy_dates(bronze_policies: DataFrame) -> DataFrame:
    """The policy columns the claim join needs: number, bind date and load time."""
    return bronze_policies.select(
        F.col("policy_number").cast("bigint").alias("policyid"),
        F.col("policy_bind_date").cast("date").alias("policy_bind_date"),
        F.col("load_timestamp").alias("policy_loaded"),
    )


def joined(bronze_claims: DataFrame, bronze_policies: DataFrame, literal_days: bool = False,
           **join_opts) -> DataFrame:
    """Claims joined to raw policies, with dates, processing days and fraud flags.

    Keeps the lineage columns ``claim_loaded``, ``policy_loaded`` and
    ``claim_file_path`` beside the silver columns; no row is dropped yet.
    """
    return date_claims(parse(bronze_claims), policy_dates(bronze_policies), literal_days, **join_opts)


def date_claims(parsed: DataFrame, policies: DataFrame, literal_days: bool = False, **join_opts) -> DataFrame:
    """``joined`` for rows that ``parse`` and ``policy_dates`` have read already."""
    join_opts = {"spread_by": ["claimid", "claim_file_path"]} | join_opts
    j = enrich_join(parsed, policies, ["policyid"], **join_opts)
    incident, logged, processed = chain_dates(
        F.col("policy_bind_date"),
        [F.col("incident_happened_in_days"), F.col("claim_logged_in_days"), F.col("claim_processed_in_days")])
    injury = F.col("injury_amount")
    dated = j.select(
        *[c for c in j.columns if c != "policy_bind_date"],
        incident.alias("incident_date"),
        logged.alias("claim_logged_on"),
        processed.alias("claim_processed_on"),
        processing_days(F.col("claim_logged_in_days"), F.col("claim_processed_in_days"), literal_days)
        .alias("days_to_process_claim"),
    )
    return dated.select("*", *flag_rules({
        "flag_high_amount_no_report": (injury > HIGH_INJURY) & (F.col("__report_raw") != "YES"),
        "flag_theft_no_authority": (F.col("incident_type") == "Vehicle Theft")
        & (F.col("authorities_contacted") == "None"),
        "flag_damage_severity_mismatch": (F.col("incident_severity") == "Minor Damage") & (injury > HIGH_INJURY),
        "flag_no_witness_high_claim": (F.col("witnesses") == 0) & (injury > NO_WITNESS_INJURY),
        "flag_unprocessed_claim": F.col("claim_processed_on").isNull(),
    }))


EXPECTATIONS = [
    Expectation("valid_claim_id", lambda: F.col("claimid").isNotNull(), DROP),
    Expectation("valid_policy_id", lambda: F.col("policyid").isNotNull(), DROP),
    Expectation("valid_collision_type", lambda: F.col("collision_type").isin(*COLLISION_TYPES), WARN),
    Expectation("valid_incident_severity", lambda: F.col("incident_severity").isin(*SEVERITIES), WARN),
    Expectation("valid_incident_type", lambda: F.col("incident_type").isin(*INCIDENT_TYPES), WARN),
    Expectation("valid_authorities_contacted", lambda: F.col("authorities_contacted").isin(*AUTHORITIES), WARN),
    Expectation("valid_police_report", lambda: F.col("police_report_available").isin(*YES_NO), WARN),
    Expectation("valid_property_damage", lambda: F.col("property_damage").isin(*YES_NO), WARN),
    Expectation("valid_claim_rejected", lambda: F.col("Claim_Rejected").isin(*REJECTED), DROP),
    Expectation("valid_bodily_injuries", lambda: F.col("bodily_injuries").isNotNull()
                & (F.col("bodily_injuries") > 0), WARN),
    Expectation("valid_witnesses", lambda: F.col("witnesses").isNotNull() & (F.col("witnesses") > 0), WARN),
    Expectation("valid_vehicles_involved", lambda: F.col("number_of_vehicles_involved").isNotNull()
                & (F.col("number_of_vehicles_involved") >= 0), WARN),
    Expectation("valid_incident_date", lambda: F.col("incident_date").isNotNull(), DROP),
    Expectation("valid_claim_logged_date", lambda: F.col("claim_logged_on").isNotNull(), DROP),
]


def silver_from_joined(joined_rows: DataFrame) -> DataFrame:
    """Apply the drop rules to joined rows and keep the silver columns."""
    return expect_drop(joined_rows, EXPECTATIONS).select(*SILVER_COLUMNS)


def silver(bronze_claims: DataFrame, bronze_policies: DataFrame, **join_opts) -> DataFrame:
    """Clean claims: joined, derived and flagged, rows failing a drop rule removed."""
    return silver_from_joined(joined(bronze_claims, bronze_policies, **join_opts))


def metrics(bronze_claims: DataFrame, bronze_policies: DataFrame, **join_opts) -> DataFrame:
    """Violation counts of the fourteen claim expectations over the joined rows."""
    return expectation_metrics(joined(bronze_claims, bronze_policies, **join_opts), EXPECTATIONS)


def quarantine_conditions(bronze: DataFrame):
    """The DROP and WARN conditions of raw rows (WHERE-style: NULL does not match)."""
    c = F.col
    drop = [
        lambda: is_missing("ClaimID"),
        lambda: is_missing("PolicyID"),
        lambda: is_missing("incident_date"),
        lambda: is_missing("Claim_Logged_On"),
        lambda: is_missing("Claim_Rejected") | ~c("Claim_Rejected").isin(*REJECTED),
    ]
    warn = [
        lambda: ~c("collision_type").isin(*COLLISION_TYPES, UNKNOWN),
        lambda: ~c("incident_severity").isin(*SEVERITIES),
        lambda: ~c("incident_type").isin(*INCIDENT_TYPES),
        lambda: ~c("authorities_contacted").isin(*AUTHORITIES),
        lambda: ~c("police_report_available").isin(*YES_NO, UNKNOWN),
        lambda: ~c("property_damage").isin(*YES_NO, UNKNOWN),
        lambda: is_missing("bodily_injuries") | (read_long(c("bodily_injuries")) < 0),
        lambda: is_missing("witnesses") | (read_long(c("witnesses")) < 0),
        lambda: is_missing("number_of_vehicles_involved") | (read_long(c("number_of_vehicles_involved")) <= 0),
    ]
    return drop, warn


def quarantine_rows(bronze: DataFrame, now=None) -> DataFrame:
    """Raw rows breaking a drop or warn condition, labelled DROP / WARN."""
    drop, warn = quarantine_conditions(bronze)
    return quarantine(bronze, drop, warn, now)


def _missing_rule(column, rule_name, context, fix):
    return IssueRule(column, rule_name, lambda: is_missing(column), lambda: F.lit("NULL"), context, fix)


def issue_spec(table: str = TABLE) -> IssueSpec:
    rules = [
        _missing_rule("ClaimID", "missing_claim_id",
                      "A claim without an id cannot be tracked, paid or audited.",
                      "Recover the claim id from the claims system."),
        _missing_rule("PolicyID", "missing_policy_id",
                      "A claim without a policy cannot be checked against coverage.",
                      "Link the claim to the policy it was filed under."),
        _missing_rule("incident_date", "missing_incident_date",
                      "Without an incident date the claim cannot be placed in time or checked for delays.",
                      "Supply the incident date offset."),
        _missing_rule("Claim_Logged_On", "missing_logged_date",
                      "Without a logged date reporting delays and processing times are unknown.",
                      "Supply the date the claim was logged."),
        IssueRule("Claim_Rejected", "invalid_rejection_flag",
                  lambda: is_missing("Claim_Rejected") | ~F.col("Claim_Rejected").isin(*REJECTED),
                  lambda: F.coalesce(F.col("Claim_Rejected"), F.lit("NULL")),
                  "Rejection rates and payouts depend on a clear Y or N decision.",
                  "Record the decision as Y or N."),
    ]

    def label():
        return record_label([("ClaimID", F.col("ClaimID")), ("PolicyID", F.col("PolicyID"))], F.col("file_path"))

    return IssueSpec(table, rules, label)


def issues(bronze: DataFrame, table: str = TABLE) -> DataFrame:
    """One issue row per raw claim row and broken claim rule."""
    return issue_log(bronze, issue_spec(table))


def without_policy(bronze_claims: DataFrame, bronze_policies: DataFrame) -> DataFrame:
    """Raw claim rows with readable ids whose policy id matches no policy number."""
    claims = bronze_claims.select(
        read_long(F.col("ClaimID")).alias("claimid"),
        read_long(F.col("PolicyID")).alias("policyid"),
        "file_path", "load_timestamp",
    ).where(F.col("claimid").isNotNull() & F.col("policyid").isNotNull())
    numbers = (bronze_policies.select(F.col("policy_number").cast("bigint").alias("policyid"))
               .where(F.col("policyid").isNotNull()).distinct())
    return skew_safe_join(claims, numbers, ["policyid"], "left_anti").select("claimid", "policyid", "file_path",
                                                                           "load_timestamp")


def late_policy_rows(joined_rows: DataFrame) -> DataFrame:
    """Clean joined rows whose policy row was loaded after the claim row."""
    kept = expect_drop(joined_rows, EXPECTATIONS)
    lag_seconds = F.unix_micros(F.col("policy_loaded")) - F.unix_micros(F.col("claim_loaded"))
    return (kept.where(F.col("policy_loaded") > F.col("claim_loaded"))
                .select("claimid", "policyid", F.col("claim_loaded"), F.col("policy_loaded"),
                        F.floor(lag_seconds / 86_400_000_000).cast("int").alias("lag_days")))


def channel_summary(joined_rows: DataFrame) -> DataFrame:
    """Clean claim rows per intake channel: claims, rejection rate, payout and processing time.

    The channel joined the feed later, so older rows have none; they are grouped as
    ``unknown``.  One aggregate over the clean joined rows.
    """
    from harborline.operators.kpi import exact, kpi_rate, rounded_avg, rounded_sum

    kept = expect_drop(joined_rows, EXPECTATIONS)
    all_three = (F.col("injury_amount").isNotNull() & F.col("property_damage_amount").isNotNull()
                 & F.col("vehicle_damage_amount").isNotNull())
    payout = exact("injury_amount") + exact("property_damage_amount") + exact("vehicle_damage_amount")
    days = exact(F.col("days_to_process_claim"))
    agg = (kept.withColumn("channel", F.coalesce(F.col("claim_channel"), F.lit("unknown")))
               .groupBy("channel")
               .agg(F.count(F.lit(1)).alias("claim_rows"),
                    F.count_distinct("claimid").alias("claims"),
                    F.count_if(F.col("Claim_Rejected") == "Y").alias("rejected_rows"),
                    F.sum(F.when(all_three, payout)).alias("payout"),
                    F.sum(days).alias("days_sum"), F.count(days).alias("days_n")))
    return agg.select("channel", F.col("claim_rows").cast("bigint"), F.col("claims").cast("bigint"),
                      kpi_rate(F.col("rejected_rows"), F.col("claim_rows")).alias("rejection_rate_pct"),
                      rounded_sum(F.col("payout")).alias("total_payout"),
                      rounded_avg(F.col("days_sum"), F.col("days_n")).alias("avg_processing_days"))
