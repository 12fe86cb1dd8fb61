"""Every job with expected-rows SQL returns exactly the rows DuckDB computes over the same tables."""

from __future__ import annotations

import os

import pytest

from quotelake.plans import feed, runs, stored, trends
from tests.compare import assert_same
from tests.conftest import data_root

JOBS = [
    (module, name)
    for module in (feed, runs, stored, trends)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[:-4].lower())
]

SLOW = {"describe_numeric_by_hour", "strict_run_statistics", "lenient_response_load", "strict_response_load"}


def _folders():
    return ["sf0.001", "odd"]


@pytest.mark.parametrize("folder_name", _folders())
@pytest.mark.parametrize("module,name", JOBS, ids=[n[:-4].lower() for _, n in JOBS])
def test_job_matches_expected_rows_sql(spark, module, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    job = getattr(module, name[:-4].lower())
    assert_same(job(spark, folder), folder, getattr(module, name))


@pytest.mark.parametrize("name", ["band_breaches", "strict_feed_load", "lenient_feed_load", "run_load_summary"])
def test_jobs_match_at_larger_scale(spark, sf001, name):
    module = feed if hasattr(feed, name) else runs
    assert_same(getattr(module, name)(spark, sf001), sf001, getattr(module, name.upper() + "_SQL"))


def test_every_job_has_its_sql():
    assert len(JOBS) >= 36
