"""Jobs over inputs that changed since an earlier run.  The rows are made up for the tests."""

import datetime as dt
import json
from collections import Counter

import pytest

from footfall.plans import repo_jobs, report_jobs
from footfall.plans.access_logs import api_errors
from footfall.sources.schemas import TABLES
from footfall.sources.sinks import read_output
from footfall.sources.tables import latest_traffic_day


def rows_of(spark, table, rows):
    names = TABLES[table].fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], TABLES[table])


def test_default_day_follows_a_replaced_log(spark, tmp_path):
    for day in (9, 28):
        stamp = dt.datetime(2026, 3, day, 12)
        rows_of(spark, "portal_log", [{"timestamp": stamp, "log_date": dt.date(2026, 3, day)},
                                      {"timestamp": stamp - dt.timedelta(days=2), "log_date": dt.date(2026, 3, day)}]
                ).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/portal_log.parquet")
        assert latest_traffic_day(spark, str(tmp_path)) == dt.date(2026, 3, day)


def body(date):
    return json.dumps({"rows": [{"dimension_values": [{"value": date}, {"value": "Peru"}],
                                 "metric_values": [{"value": "1"}] * 7}]})


def test_audience_backfill_equals_daily_runs(spark, tmp_path):
    def landed(pulls):
        rows_of(spark, "report_payloads", [{
            "payload_id": i, "api": "ga4", "property_id": "1", "website": "w", "report": "audience", "page": 1,
            "start_date": dt.date(2026, 3, day), "end_date": dt.date(2026, 3, day),
            "pulled_at": dt.datetime(2026, 3, 20, i), "body": text} for i, (day, text) in enumerate(pulls)]
                ).write.mode("overwrite").parquet(f"{tmp_path}/report_payloads.parquet")

    pulls = [(1, body("20260301")), (2, body("no date")), (3, body("20260303"))]
    for pulls in (pulls, [*pulls, (3, "{}")]):
        landed(pulls)
        daily = [r for day in (1, 2, 3) for r in report_jobs.ga4_audience(
            spark, str(tmp_path), f"2026-03-0{day}").collect()]
        backfill = report_jobs.ga4_audience_backfill(spark, str(tmp_path)).collect()
        assert daily and sorted(map(str, backfill)) == sorted(map(str, daily))


@pytest.mark.parametrize("url", [None, "/favicon.ico", "/about"])
def test_errors_outside_the_api_are_counted(spark, url):
    log = rows_of(spark, "api_log", [{"timestamp": dt.datetime(2026, 3, 1), "httpRequest": {
        "status": 404, "requestUrl": url}}])
    assert [(r.apiRequestCategory, r.requests) for r in api_errors(log).collect()] == [("other", 1)]


def clone_pulls(spark, root, pulls):
    """Land pulls of one repository: (pull day, clones of the day before)."""
    rows_of(spark, "repo_payloads", [{
        "payload_id": day, "entity": "o/r", "endpoint": "clones", "page": 1, "http_status": 200,
        "pulled_at": dt.datetime(2026, 3, day, 7), "body": json.dumps({"count": n, "uniques": 1, "clones": [
            {"timestamp": f"2026-03-{day - 1:02}T00:00:00Z", "count": n, "uniques": 1}]})} for day, n in pulls]
            ).write.mode("overwrite").parquet(f"{root}/repo_payloads.parquet")


def test_clone_history_outlives_its_pulls(spark, tmp_path):
    def history():
        return {r.timestamp.day: r.clone_count
                for r in repo_jobs.repo_clones_backfill(spark, str(tmp_path)).collect()}

    clone_pulls(spark, tmp_path, [(2, 5), (3, 6)])
    assert history() == {1: 5, 2: 6}
    clone_pulls(spark, tmp_path, [(3, 7), (4, 8)])
    assert history() == {1: 5, 2: 7, 3: 8}


def test_results_of_other_inputs_and_earlier_runs_stay_readable(spark, tmp_path):
    results = []
    for name, pulls in (("a", [(2, 5)]), ("b", [(2, 6)]), ("a", [(2, 7)])):
        clone_pulls(spark, tmp_path / name, pulls)
        results.append(repo_jobs.repo_clones(spark, str(tmp_path / name), "2026-03-01"))
    assert [r.first().clone_count for r in results] == [5, 6, 7]


def test_history_load_equals_the_daily_and_legacy_jobs(spark, sf001):
    report = {(r.table_name, r.report_date): r.rows_written
              for r in report_jobs.web_reports_history_load(spark, sf001).collect()}
    day = max(date for name, date in report if name == "ga4_audience")
    for name, job in report_jobs.GA4_DAILY.items():
        table = read_output(spark, sf001, name, report_jobs.GA4_BY_DAY[name][2])
        rows = Counter(map(tuple, job(spark, sf001, day).collect()))
        assert report[name, day] == rows.total() and rows <= Counter(map(tuple, table.collect()))
        assert table.count() == sum(n for (table_name, _), n in report.items() if table_name == name)
    for job in report_jobs.LEGACY_TABLES:
        assert job(spark, sf001).count() == sum(n for (name, _), n in report.items() if name == job.__name__)
    part = report_jobs.web_reports_history_load(spark, sf001, day, day).collect()
    assert {(r.table_name, r.report_date): r.rows_written for r in part}.items() <= report.items()
