"""Stored outputs of the jobs agree with each other."""

from __future__ import annotations

import pytest

from harborline import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("entity", ["customers", "policy", "cars", "sales", "claims"])
def test_counts_seen_while_writing_silver_equal_the_metrics_job(spark, entity):
    folder = data_dir("odd")
    getattr(jobs, f"silver_{entity}")(spark, folder)
    stored = sorted(map(tuple, jobs._start(spark, folder).read("metrics", entity).collect()))
    direct = sorted(map(tuple, getattr(jobs, f"expectation_metrics_{entity}")(spark, folder).collect()))
    assert stored == direct


def test_landing_refresh_loads_each_file_once(spark):
    folder = data_dir("odd")
    first = jobs.bronze_refresh_all(spark, folder).collect()
    again = jobs.bronze_refresh_all(spark, folder).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
