"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from footfall.plans import (
    access_jobs, hit_jobs, report_jobs, repo_jobs, rollup_jobs, traffic_jobs, usage_jobs)
from footfall.plans.oracles import oracle_queries
from footfall.streaming import incremental, manifests

from compare import assert_same

JOBS = {}
for module in (access_jobs, rollup_jobs, hit_jobs, repo_jobs, report_jobs, usage_jobs, traffic_jobs,
               incremental, manifests):
    for name in oracle_queries():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, sf001, name):
    job = JOBS[name]
    assert_same(job(spark, sf001), sf001, oracle_queries()[name])
