"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

Every job reads the whole input tables, builds one Spark plan from the operators
and insurance rules, stores what its layer stores, and returns the result as a
DataFrame (nothing is collected).  Jobs that reuse an expensive intermediate (the
joined clean claims) write it once to the work folder and read it back, which
also cuts the lineage a lost executor would otherwise force Spark to recompute.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborline.operators.quality import (
    cap_rows, combine_issues, drop_and_count, duplicate_key_rows, keep_issue_ids, metrics_from_observation,
)
from harborline.operators.generate import TemplateModel, extract_reply_text as reply_text_of
from harborline.operators.nearest import knn_search as exact_knn
from harborline.operators.retrieval import chunk_words, most_common_length
from harborline.operators.retrieval import retrieval_confidence as confidence_of
from harborline.plans import (
    anomaly, bronze, cars, claims, customers, feeds, gold, kpis, monitoring, policy, portfolio, rag, refresh,
    reports, sales,
)
from harborline.session import materialize, use_utc, work_path
from harborline.sources import landing as landing_src
from harborline.warehouse import Warehouse

FEED_MODULES = {"customers": customers, "policy": policy, "cars": cars, "sales": sales, "claims": claims}


def _start(spark: SparkSession, folder: str | None = None) -> Warehouse:
    """UTC clock and the warehouse of this input folder (one warehouse per input)."""
    use_utc(spark)
    where = folder if "://" in (folder or "") else os.path.abspath(folder or ".")
    tag = hashlib.sha1(where.encode()).hexdigest()[:12] if folder else "shared"
    return Warehouse(spark, work_path(spark, "warehouse", tag))


def _bronze(spark, folder, entity) -> DataFrame:
    return feeds.bronze(spark, folder, entity)


# ---------------------------------------------------------------- silver layer

def _silver_entity(spark, folder, entity, wh: Warehouse | None = None) -> DataFrame:
    """Store a feed's silver table; its expectation counts come from the same pass."""
    wh = wh or _start(spark, folder)
    mod = FEED_MODULES[entity]
    b = _bronze(spark, folder, entity)
    if entity == "claims":
        checked, columns = claims.joined(b, _bronze(spark, folder, "policy")), list(claims.SILVER_COLUMNS)
    elif entity == "customers":
        checked, columns = customers.project(b), list(customers.SILVER_COLUMNS)
    else:
        checked, columns = b, b.columns
    kept, obs = drop_and_count(checked, mod.EXPECTATIONS, f"silver_{entity}")
    stored = wh.save("silver", entity, kept.select(*columns))
    wh.save("metrics", entity, metrics_from_observation(spark, obs.get, mod.EXPECTATIONS))
    return stored


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers; stores the silver table and the expectation counts."""
    return _silver_entity(spark, folder, "customers")


def silver_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Raw policies that pass the drop rules; stores silver and expectation counts."""
    return _silver_entity(spark, folder, "policy")


def silver_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cars that pass the drop rules; stores silver and expectation counts."""
    return _silver_entity(spark, folder, "cars")


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales that pass the drop rules; stores silver and expectation counts."""
    return _silver_entity(spark, folder, "sales")


def silver_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Clean claims joined to raw policies; stores silver and expectation counts."""
    return _silver_entity(spark, folder, "claims")


def _stored_silver_claims(spark, folder) -> DataFrame:
    b = _bronze(spark, folder, "claims")
    p = _bronze(spark, folder, "policy")
    return materialize(claims.silver(b, p), spark, "silver-claims")


# ------------------------------------------------------ expectation counts

def _metrics(spark, folder, entity) -> DataFrame:
    wh = _start(spark, folder)
    b = _bronze(spark, folder, entity)
    m = (claims.metrics(b, _bronze(spark, folder, "policy")) if entity == "claims"
         else FEED_MODULES[entity].metrics(b))
    return wh.save("metrics", entity, m)


def expectation_metrics_customers(spark, folder):
    """Rows breaking each of the ten customer expectations."""
    return _metrics(spark, folder, "customers")


def expectation_metrics_policy(spark, folder):
    """Rows breaking each of the eleven policy expectations."""
    return _metrics(spark, folder, "policy")


def expectation_metrics_cars(spark, folder):
    """Rows breaking each of the eight car expectations."""
    return _metrics(spark, folder, "cars")


def expectation_metrics_sales(spark, folder):
    """Rows breaking each of the ten sale expectations."""
    return _metrics(spark, folder, "sales")


def expectation_metrics_claims(spark, folder):
    """Joined claim rows breaking each of the fourteen claim expectations."""
    return _metrics(spark, folder, "claims")


# ------------------------------------------------------ quarantine and issues

def _quarantine(spark, folder, entity) -> DataFrame:
    wh = _start(spark, folder)
    return wh.save("quarantine", entity, FEED_MODULES[entity].quarantine_rows(_bronze(spark, folder, entity)))


def customers_quarantine(spark, folder):
    """Raw customer rows breaking a drop or warn rule."""
    return _quarantine(spark, folder, "customers")


def policy_quarantine(spark, folder):
    """Raw policy rows breaking a drop or warn rule."""
    return _quarantine(spark, folder, "policy")


def cars_quarantine(spark, folder):
    """Raw car rows breaking a drop or warn rule."""
    return _quarantine(spark, folder, "cars")


def sales_quarantine(spark, folder):
    """Raw sale rows breaking a drop or warn rule."""
    return _quarantine(spark, folder, "sales")


def claims_quarantine(spark, folder):
    """Raw claim rows breaking a drop or warn rule."""
    return _quarantine(spark, folder, "claims")


def _issues(spark, folder, entity, wh=None) -> DataFrame:
    wh = wh or _start(spark, folder)
    return wh.save("issues", entity, FEED_MODULES[entity].issues(_bronze(spark, folder, entity)))


def dq_issues_customers(spark, folder):
    """One issue per raw customer row and broken rule."""
    return _issues(spark, folder, "customers")


def dq_issues_policy(spark, folder):
    """One issue per raw policy row and broken rule."""
    return _issues(spark, folder, "policy")


def dq_issues_cars(spark, folder):
    """One issue per raw car row and broken rule."""
    return _issues(spark, folder, "cars")


def dq_issues_sales(spark, folder):
    """One issue per raw sale row and broken rule."""
    return _issues(spark, folder, "sales")


def dq_issues_claims(spark, folder):
    """One issue per raw claim row and broken rule."""
    return _issues(spark, folder, "claims")


def _all_issue_logs(spark, folder):
    return [FEED_MODULES[e].issues(_bronze(spark, folder, e)) for e in feeds.ENTITIES]


def dq_issues_combined(spark, folder):
    """The five issue logs in one table; an issue that was logged before keeps its id."""
    wh = _start(spark, folder)
    logged = wh.read("issues", "combined") if wh.exists("issues", "combined") else None
    return wh.save("issues", "combined", keep_issue_ids(combine_issues(_all_issue_logs(spark, folder)), logged))


def dq_issues_capped(spark, folder):
    """Combined issues with claim and customer issues capped at five rows each."""
    wh = _start(spark, folder)
    logs = {e: FEED_MODULES[e].issues(_bronze(spark, folder, e)) for e in feeds.ENTITIES}
    capped = [logs["cars"], logs["policy"], logs["sales"], cap_rows(logs["claims"], 5), cap_rows(logs["customers"], 5)]
    return wh.save("issues", "capped", combine_issues(capped))


# ------------------------------------------------------------------ gold layer

def dim_customers(spark, folder):
    """Customer dimension: one row per customer id, each attribute its own maximum."""
    wh = _start(spark, folder)
    return wh.save("gold", "dim_customers", gold.dim_customers(customers.silver(_bronze(spark, folder, "customers"))))


def dim_policy(spark, folder):
    """Policy dimension: one row per policy number, each attribute its own maximum."""
    wh = _start(spark, folder)
    return wh.save("gold", "dim_policy", gold.dim_policy(policy.silver(_bronze(spark, folder, "policy"))))


def dim_cars(spark, folder):
    """Car dimension: one row per car id, each attribute its own maximum."""
    wh = _start(spark, folder)
    return wh.save("gold", "dim_cars", gold.dim_cars(cars.silver(_bronze(spark, folder, "cars"))))


def fact_claims(spark, folder):
    """Claim fact: one row per claim id over the clean joined claims."""
    wh = _start(spark, folder)
    sc = claims.silver(_bronze(spark, folder, "claims"), _bronze(spark, folder, "policy"))
    return wh.save("gold", "fact_claims", gold.fact_claims(sc))


def fact_sales(spark, folder):
    """Sales fact: date keys, sold flag, days to sell, repeats removed before stamping."""
    wh = _start(spark, folder)
    return wh.save("gold", "fact_sales", gold.fact_sales(sales.silver(_bronze(spark, folder, "sales"))))


# ------------------------------------------------------------ scores and KPIs

def claim_amount_thresholds(spark, folder):
    """Exact nearest-rank p95 of the three claim amounts over clean claims."""
    _start(spark, folder)
    return anomaly.thresholds_frame(_stored_silver_claims(spark, folder), exact=True)


def claim_amount_thresholds_approx(spark, folder):
    """Sketch-based p95 of the three claim amounts (rank error at most n / 10000)."""
    _start(spark, folder)
    return anomaly.thresholds_frame(_stored_silver_claims(spark, folder), exact=False)


def _scores(spark, folder, exact=True):
    sc = _stored_silver_claims(spark, folder)
    limits = anomaly.thresholds(sc, exact=exact)
    return anomaly.score(sc, limits), limits


def claim_anomaly_scores(spark, folder):
    """Every clean claim row firing at least one anomaly rule, with score and band."""
    _start(spark, folder)
    return _scores(spark, folder)[0]


def claim_anomaly_scores_approx(spark, folder):
    """Anomaly scores against sketch-based thresholds."""
    _start(spark, folder)
    return _scores(spark, folder, exact=False)[0]


def claim_priority_quota(spark, folder):
    """Two HIGH, two MEDIUM and one LOW claim for the investigator queue."""
    _start(spark, folder)
    return anomaly.priority_quota(_scores(spark, folder)[0])


def claim_random_sample(spark, folder, n: int = 5, seed: int = 42):
    """Five scored claims at random, repeatable for a seed."""
    _start(spark, folder)
    return anomaly.random_sample(_scores(spark, folder)[0], n, seed)


def anomaly_rule_counts(spark, folder):
    """Scored rows firing each anomaly rule, with weight, label and HIGH count."""
    _start(spark, folder)
    scored, limits = _scores(spark, folder)
    return anomaly.rule_counts(scored, limits)


def _gold_inputs(spark, folder):
    dc = gold.dim_customers(customers.silver(_bronze(spark, folder, "customers")))
    dp = gold.dim_policy(policy.silver(_bronze(spark, folder, "policy")))
    fc = gold.fact_claims(claims.silver(_bronze(spark, folder, "claims"), _bronze(spark, folder, "policy")))
    return dp, fc, dc


def business_kpis(spark, folder):
    """Ten KPIs from one aggregate each over policy, claim and customer gold tables."""
    wh = _start(spark, folder)
    return wh.save("gold", "business_kpis", kpis.business_kpis(*_gold_inputs(spark, folder)))


def fraud_flag_summary(spark, folder):
    """Silver claim rows raised by each of the five fraud flags."""
    _start(spark, folder)
    sc = claims.silver(_bronze(spark, folder, "claims"), _bronze(spark, folder, "policy"))
    return kpis.fraud_flag_summary(sc, claims.FLAG_COLUMNS)


# ---------------------------------------------------------------- monitoring

def _bronze_all(spark, folder):
    return {e: _bronze(spark, folder, e) for e in feeds.ENTITIES}


def drop_blank_sales_rows(spark, folder):
    """Raw sale rows without any source value removed."""
    return sales.drop_blank_rows(_bronze(spark, folder, "sales"))


def duplicate_car_ids(spark, folder):
    """Raw car rows whose car id occurs in two or more rows."""
    return duplicate_key_rows(_bronze(spark, folder, "cars"), ["car_id"])


def claims_without_policy(spark, folder):
    """Raw claims with readable ids that the policy join loses."""
    return claims.without_policy(_bronze(spark, folder, "claims"), _bronze(spark, folder, "policy"))


def policy_orphans(spark, folder):
    """Policies referring to a car or customer missing from the raw tables."""
    return monitoring.policy_orphans(_bronze(spark, folder, "policy"), _bronze(spark, folder, "cars"),
                                     _bronze(spark, folder, "customers"))


def late_policy_claims(spark, folder):
    """Clean claim rows whose policy row loaded after the claim row."""
    _start(spark, folder)
    return claims.late_policy_rows(claims.joined(_bronze(spark, folder, "claims"), _bronze(spark, folder, "policy")))


def region_code_map(spark, folder):
    """Raw customer region spellings, their standard names and row counts."""
    return monitoring.region_code_map(_bronze(spark, folder, "customers"))


def bronze_changes_since(spark, folder, since: str = "2026-01-01 00:00:00"):
    """Raw claim rows loaded after ``since`` (UTC)."""
    _start(spark, folder)
    return monitoring.changes_since(_bronze(spark, folder, "claims"), since)


def bronze_feed_stats(spark, folder):
    """Rows, files and late files per bronze table and UTC load day."""
    _start(spark, folder)
    return monitoring.feed_stats(_bronze_all(spark, folder))


def rescued_values(spark, folder):
    """Every value bronze kept aside in ``_rescued_data``."""
    return monitoring.rescued_values(_bronze_all(spark, folder))


def layer_reconciliation(spark, folder):
    """Per feed: raw rows, clean rows, DROP and WARN quarantine rows and issues (one pass per feed)."""
    _start(spark, folder)
    parts = []
    for e in feeds.ENTITIES:
        b = _bronze(spark, folder, e)
        mod = FEED_MODULES[e]
        silver_rows = None
        if e == "claims":
            silver_rows = claims.silver(b, _bronze(spark, folder, "policy"))
        elif e == "customers":
            silver_rows = customers.silver(b)
        parts.append(monitoring.reconcile_feed(e, mod, b, silver_rows))
    return reduce(DataFrame.unionByName, parts)


def dq_scorecard(spark, folder):
    """Issues per table and column for a data steward's overview."""
    return monitoring.dq_scorecard(combine_issues(_all_issue_logs(spark, folder)))


def quarantine_summary(spark, folder):
    """Quarantined rows per feed, action and source file, with share of the file."""
    parts = []
    for e in feeds.ENTITIES:
        b = _bronze(spark, folder, e)
        parts.append(monitoring.quarantine_summary(e, FEED_MODULES[e].quarantine_rows(b), b))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------ landing files

def _landing(spark, folder) -> DataFrame:
    return feeds.read_table(spark, folder, "landing_files")


def _ingest(spark, folder, feed) -> DataFrame:
    wh = _start(spark, folder)
    return bronze.refresh_feed(wh, _landing(spark, folder), feed)


def ingest_customer_files(spark, folder):
    """New customer CSV files appended to the raw table (drifting headers bound by name)."""
    return _ingest(spark, folder, "customers")


def ingest_policy_files(spark, folder):
    """New policy CSV files appended to the raw table, whatever their column order."""
    return _ingest(spark, folder, "policy")


def ingest_car_files(spark, folder):
    """New car CSV files appended to the raw table."""
    return _ingest(spark, folder, "cars")


def ingest_sales_files(spark, folder):
    """New sale CSV files appended to the raw table, blank rows dropped."""
    return _ingest(spark, folder, "sales")


def ingest_claim_files(spark, folder):
    """New multi-line JSON claim files appended to the raw table, every field as text."""
    return _ingest(spark, folder, "claims")


def bronze_refresh_all(spark, folder):
    """All five feeds refreshed from the landing files; files and rows stored per feed."""
    wh = _start(spark, folder)
    return bronze.load_summary(bronze.refresh_all(wh, _landing(spark, folder)))


def infer_column_types(spark, folder):
    """A type per CSV feed and header name, inferred from all its landing files."""
    return landing_src.infer_column_types(_landing(spark, folder))


def header_variants(spark, folder):
    """Distinct header lines per CSV feed, to show schema drift across files."""
    return landing_src.header_variants(_landing(spark, folder))


# ------------------------------------------------------------- policy search

def _dim_policy(spark, folder):
    return gold.dim_policy(policy.silver(_bronze(spark, folder, "policy")))


def policy_documents(spark, folder):
    """One text document per policy of the policy dimension."""
    return rag.policy_documents(_dim_policy(spark, folder))


def policy_chunks(spark, folder):
    """Policy documents split into chunks of at most 200 words."""
    return rag.policy_chunks(rag.policy_documents(_dim_policy(spark, folder)))


def document_chunks(spark, folder):
    """Shared documents split into chunks of at most 200 words."""
    docs = feeds.read_table(spark, folder, "documents")
    return chunk_words(docs, "text", ["doc_id"], rag.CHUNK_WORDS)


def embed_policy_chunks(spark, folder, encoder=None):
    """Policy chunks with vectors from a caller-supplied batch encoder."""
    return rag.encoded_vectors(policy_chunks(spark, folder), "chunk", encoder)


def policy_vector_table(spark, folder, encoder=None):
    """The searchable vector table of policy chunks, stored."""
    wh = _start(spark, folder)
    return wh.save("search", "policy_vectors", embed_policy_chunks(spark, folder, encoder))


def _embedding_vectors(spark, folder):
    emb = feeds.read_table(spark, folder, "embeddings")
    n = most_common_length(emb, "embedding")
    return emb.where(F.col("embedding").isNotNull() & (F.size("embedding") == F.lit(n if n is not None else -1)))


def knn_search(spark, folder):
    """The five nearest other vectors of every embedding, exactly, by squared distance."""
    vecs = materialize(_embedding_vectors(spark, folder).select(F.col("vec_id"), F.col("embedding").alias("vector")),
                       spark, "knn-vectors")
    hits = exact_knn(vecs.select(F.col("vec_id").alias("query_id"), "vector"), vecs, k=5, key_cols=("vec_id",),
                     exclude_self=True)
    return hits.select("query_id", "rank", F.col("vec_id").alias("neighbor_id"), "distance")


def retrieval_confidence(spark, folder):
    """Per vector: mean distance of its five nearest neighbours and 1 / (1 + mean)."""
    return confidence_of(knn_search(spark, folder))


def _answers(spark, folder, encoder=None, hashed=True):
    questions = feeds.read_table(spark, folder, "policy_questions")
    chunks = policy_chunks(spark, folder)
    if hashed:
        cv, qv = rag.hashed_vectors(chunks, "chunk"), rag.hashed_vectors(questions, "question")
    else:
        cv, qv = rag.encoded_vectors(chunks, "chunk", encoder), rag.encoded_vectors(questions, "question", encoder)
    cv = materialize(cv, spark, "chunk-vectors")
    return rag.answer_questions(questions, cv, qv)


def policy_question_answers_hashed(spark, folder):
    """Answers to every stored question from its five nearest chunks (hashed-term encoder), logged."""
    wh = _start(spark, folder)
    answers = wh.save("search", "last_answers", _answers(spark, folder))
    wh.save("search", "rag_query_history", rag.query_log_rows(answers), mode="append")
    return answers.select(*rag.ANSWER_COLUMNS)


def policy_question_answers(spark, folder, encoder=None):
    """Answers to every stored question under a caller-supplied encoder."""
    return _answers(spark, folder, encoder, hashed=False).select(*rag.ANSWER_COLUMNS)


def rag_query_log(spark, folder):
    """Append one history row per answered question and return the history table."""
    wh = _start(spark, folder)
    answers = _answers(spark, folder)
    return wh.save("search", "rag_query_history", rag.query_log_rows(answers), mode="append")


# ------------------------------------------------------------ model replies

def _replies(spark, kind):
    return work_path(spark, "replies", kind)


def extract_reply_text(spark, folder):
    """Readable text of every stored raw model reply."""
    replies = feeds.read_table(spark, folder, "model_replies")
    return reply_text_of(replies.select("reply_id", "raw_reply"), "raw_reply").select("reply_id", "reply_text")


def dq_issue_prompts(spark, folder):
    """The explanation prompt of every logged issue, never NULL."""
    return reports.dq_issue_prompts(dq_issues_combined(spark, folder))


def dq_explanation_report(spark, folder, client=None):
    """A plain-language explanation per logged issue from the caller's model."""
    wh = _start(spark, folder)
    out = reports.dq_explanations(dq_issues_combined(spark, folder), client or TemplateModel(),
                                  _replies(spark, "dq_explanations"))
    return wh.save("reports", "dq_explanation_report", out)


def claim_anomaly_explanations(spark, folder, client=None):
    """Investigation briefs for the five quota-picked claims; the stored view is refreshed."""
    wh = _start(spark, folder)
    picks = anomaly.priority_quota(_scores(spark, folder)[0])
    out = reports.claim_briefs(picks, client or TemplateModel(), _replies(spark, "claim_briefs"))
    return wh.save("reports", "claim_anomaly_explanations", out)


def generate_claim_briefs(spark, folder, client=None, concurrency: int = 8):
    """A brief for every scored claim row, calls bounded to ``concurrency`` at a time."""
    scored = materialize(_scores(spark, folder)[0], spark, "scored-claims")
    settings = reports.GenerationSettings(max_tokens=400, temperature=0.3, concurrency=concurrency)
    return reports.claim_briefs(scored, client or TemplateModel(), _replies(spark, "claim_briefs"), settings)


def claim_investigation_briefs(spark, folder, client=None, n: int = 5, seed: int = 42):
    """Briefs for five random scored claims, as an investigator's spot check."""
    sample = anomaly.random_sample(_scores(spark, folder)[0], n, seed)
    return reports.notebook_briefs(sample, client or TemplateModel(), _replies(spark, "notebook_briefs"))


def ai_business_insights(spark, folder, client=None):
    """The ten KPI rows with a model-written executive summary; the stored view is refreshed."""
    wh = _start(spark, folder)
    kpi_rows = wh.save("gold", "business_kpis", kpis.business_kpis(*_gold_inputs(spark, folder)))
    out = reports.kpi_insights(kpi_rows, client or TemplateModel(), _replies(spark, "kpi_summaries"))
    return wh.save("reports", "ai_business_insights", out)


def full_refresh_run(spark, folder, client=None):
    """Every layer refreshed from the raw tables plus new landing files; rows per stored table."""
    wh = _start(spark, folder)
    raw = _bronze_all(spark, folder)
    return refresh.full_refresh(wh, raw, _landing(spark, folder), client or TemplateModel(),
                                work_path(spark, "replies"))


# ------------------------------------------------------------ added reports

def claim_channel_summary(spark, folder):
    """Clean claims per intake channel: rows, claims, rejection rate, payout, processing days."""
    _start(spark, folder)
    return claims.channel_summary(claims.joined(_bronze(spark, folder, "claims"), _bronze(spark, folder, "policy")))


def issue_trend_by_load_day(spark, folder):
    """Logged issues per table, column and load day, to see whether feed quality improves."""
    _start(spark, folder)
    return monitoring.issue_trend(combine_issues(_all_issue_logs(spark, folder)))


def policy_premium_bands(spark, folder):
    """Policies and total premium per state and coverage limit."""
    return portfolio.premium_bands(dim_policy(spark, folder))


def loss_ratio_by_bind_year(spark, folder):
    """Claim payouts against premiums per bind year and coverage limit."""
    return portfolio.loss_ratios(dim_policy(spark, folder), fact_claims(spark, folder))


def customer_portfolio(spark, folder):
    """Policies, premiums, claims and payouts of every customer in one row."""
    return portfolio.customer_portfolios(dim_customers(spark, folder), dim_policy(spark, folder),
                                         fact_claims(spark, folder))
