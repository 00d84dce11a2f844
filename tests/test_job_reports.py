"""Reports, samples and model-written texts of the jobs, over the stored tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from harborline import jobs
from harborline.plans import feeds
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def _rows(df):
    return Counter(map(repr, df.collect()))


def test_capped_issue_log_keeps_five_claim_and_customer_issues(spark, folder):
    full = dict(jobs.dq_issues_combined(spark, folder).groupBy("table").count().collect())
    capped = dict(jobs.dq_issues_capped(spark, folder).groupBy("table").count().collect())
    short = [t for t in full if capped.get(t) != full[t]]
    assert all(capped[t] == 5 < full[t] for t in short) and len(short) <= 2


def test_random_sample_is_repeatable_and_taken_from_the_scores(spark, folder):
    first, again = _rows(jobs.claim_random_sample(spark, folder)), _rows(jobs.claim_random_sample(spark, folder))
    scores = _rows(jobs.claim_anomaly_scores(spark, folder))
    assert first == again and first.total() == 5 and not first - scores


def test_rescued_values_list_every_member_kept_aside(spark, folder):
    expected = Counter()
    for entity, name in feeds.BRONZE.items():
        for (raw,) in feeds.bronze(spark, folder, entity).select("_rescued_data").dropna().collect():
            value = json.loads(raw) if raw.lstrip().startswith("{") else {}
            expected.update((name, field) for field in value if field != "_file_path")
    got = Counter((r.table_name, r.field) for r in jobs.rescued_values(spark, folder).collect())
    assert got == expected


def test_prompts_and_explanations_share_the_stored_issue_ids(spark, folder):
    ids = {r.issue_id for r in jobs.dq_issues_combined(spark, folder).select("issue_id").collect()}
    prompts = {r.issue_id for r in jobs.dq_issue_prompts(spark, folder).select("issue_id").collect()}
    report = {r.issue_id for r in jobs.dq_explanation_report(spark, folder).select("issue_id").collect()}
    assert ids == prompts == report


def test_every_scored_claim_gets_a_brief(spark, folder):
    scores = jobs.claim_anomaly_scores(spark, folder).select("claimid")
    assert _rows(jobs.generate_claim_briefs(spark, folder).select("claimid")) == _rows(scores)
    assert jobs.claim_investigation_briefs(spark, folder).count() == 5
    picks = jobs.claim_priority_quota(spark, folder).select("claimid")
    assert _rows(jobs.claim_anomaly_explanations(spark, folder).select("claimid")) == _rows(picks)


def test_each_question_adds_one_log_row(spark, folder):
    questions = feeds.read_table(spark, folder, "policy_questions").count()
    before = jobs.rag_query_log(spark, folder).count()
    assert jobs.rag_query_log(spark, folder).count() == before + questions


def test_vector_table_has_a_vector_for_each_chunk(spark, folder):
    vectors = jobs.policy_vector_table(spark, folder)
    assert vectors.count() == jobs.policy_chunks(spark, folder).count()
