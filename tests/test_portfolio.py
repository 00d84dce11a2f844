"""Premiums against payouts, worked out by hand for made-up policies and claims."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harborline import jobs
from tests.conftest import data_dir


def in_order(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reports_add_up_to_the_dimensions(spark):
    folder = data_dir("odd")
    policies, facts = jobs.dim_policy(spark, folder).count(), jobs.fact_claims(spark, folder).count()
    assert jobs.policy_premium_bands(spark, folder).agg(F.sum("policies")).first()[0] == policies
    totals = jobs.loss_ratio_by_bind_year(spark, folder).agg(F.sum("policies"), F.sum("claims")).first()
    assert tuple(totals) == (policies, facts)
    assert jobs.customer_portfolio(spark, folder).count() == jobs.dim_customers(spark, folder).count()
