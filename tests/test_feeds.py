"""Completeness of feeds and the load of repository tables; responses are made up or from the sample."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from footfall.plans import repo_jobs
from footfall.sources.sinks import read_output

DAY = dt.datetime(2026, 3, 1, 5)


def test_repository_history(spark, sf001):
    report = repo_jobs.repo_history_load(spark, sf001).collect()
    counts = {(r.table_name, r.repo): r.rows_written for r in report}
    assert len(counts) == len(report) == 8 * len({r.repo for r in report})
    payloads = repo_jobs._payloads(spark, sf001)
    last = repo_jobs._last_pull(payloads)
    snapshot = repo_jobs.repo_top_referrers(spark, sf001, last)
    stored = read_output(spark, sf001, "repo_top_referrers", repo_jobs.REPO_TOP_REFERRERS)
    assert Counter(map(tuple, snapshot.collect())) <= Counter(map(tuple, stored.collect()))
    want = {r.repo: r["count"] for r in stored.groupBy("repo").count().collect()}
    assert want == {repo: n for (name, repo), n in counts.items() if name == "repo_top_referrers" and n}
    forks = {r.repo: r["count"] for r in repo_jobs.repo_forks(spark, sf001, last).groupBy("repo").count().collect()}
    assert forks == {repo: n for (name, repo), n in counts.items() if name == "repo_forks" and n}
