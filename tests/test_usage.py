"""Usage and overview jobs beside the jobs whose rows they sum up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from footfall.plans import access_jobs, repo_jobs, usage
from footfall.plans import access_logs as al
from footfall.session import open_days
from footfall.sources.schemas import TABLES
from footfall.sources.sinks import newest_runs, read_output, write_day, write_days


def test_backfill_equals_the_daily_runs(spark, sf001):
    """Rows and counts; the days around stay as they are, and a later run of one day replaces it."""
    days = [dt.date(2026, 3, 13) + dt.timedelta(days=n) for n in range(4)]
    daily = {(r.run_date, r.table_name, r.rows_written) for day in days
             for r in access_jobs.access_logs_daily_run(spark, sf001, day).collect()}
    jobs = access_jobs.DAILY_SCHEMA.items()
    before = {name: Counter(map(tuple, read_output(spark, sf001, name, schema).collect())) for name, schema in jobs}
    report = access_jobs.access_logs_backfill(spark, sf001, days[1], days[2])
    assert {tuple(r) for r in report.collect()} == {r for r in daily if r[0] in days[1:3]}
    after = {name: Counter(map(tuple, read_output(spark, sf001, name, schema).collect())) for name, schema in jobs}
    assert after == before
    runs = [run for run in newest_runs(spark, sf001, "viewer_hits") if "days=" in run]
    assert len(runs) == 2
    access_jobs.viewer_hits(spark, sf001, days[1])
    assert len([run for run in newest_runs(spark, sf001, "viewer_hits") if "days=" in run]) == 1


def test_backfill_empties_days_without_rows(spark, sf001):
    day = dt.date(2026, 2, 1)  # before all logs
    schema = access_jobs.LANDING_PAGE_VIEWS
    held = read_output(spark, sf001, "landing_page_views", schema).count()
    made_up = spark.createDataFrame([(None, "192.0.2.1", "/", None, None, None)], schema)
    write_day(made_up, sf001, "landing_page_views", day)
    assert read_output(spark, sf001, "landing_page_views", schema).count() == held + 1
    report = access_jobs.access_logs_backfill(spark, sf001, day, day).collect()
    assert len(report) == 8 and not any(r.rows_written for r in report)
    assert read_output(spark, sf001, "landing_page_views", schema).count() == held


def test_rows_unfolded_while_written_stay_in_order(spark, tmp_path):
    """Also where a task writes more days than it may keep open."""
    first = dt.date(2026, 1, 1)
    rows = spark.range(4000).select(F.date_add(F.lit(first), (F.col("id") % 40).cast("int")).alias("day"),
                                    F.col("id").alias("time"))
    with open_days(spark, 8):
        written = write_days(rows, str(tmp_path), "made_up", first, first + dt.timedelta(days=39), "time",
                             unfold=lambda df: df.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("part")))
    assert written.count() == written.distinct().count() == 8000
    files = {}
    for row in written.select("time", F.input_file_name().alias("file")).collect():
        files.setdefault(row.file, []).append(row.time)
    assert len(files) >= 40 and all(times == sorted(times, reverse=True) for times in files.values())


def test_overview_sums_up_the_repository_tables(spark, sf001):
    pull = repo_jobs._last_pull(repo_jobs._payloads(spark, sf001))
    rows = {r.repo: r for r in repo_jobs.repo_overview(spark, sf001, ["made-up/unlisted"]).collect()}
    assert rows["made-up/unlisted"].privacy == "public" and rows["made-up/unlisted"].last_listed is None
    for name, job in (("stars", repo_jobs.repo_stargazers), ("forks", repo_jobs.repo_forks)):
        counts = {r.repo: r["count"] for r in job(spark, sf001, pull).groupBy("repo").count().collect()}
        assert {repo: r[name] for repo, r in rows.items() if r[name]} == counts
    assert sum(r.clones for r in rows.values()) == sum(
        r.clone_count for r in repo_jobs.repo_clones_backfill(spark, sf001).collect())


def test_reports_keep_days_whose_pulls_are_gone(spark, sf001, tmp_path):
    payloads = spark.read.parquet(f"{sf001}/repo_payloads.parquet")
    for name in ("repo_payloads", "later"):
        kept = payloads if name == "repo_payloads" else payloads.where("pulled_at >= '2026-03-25'")
        kept.write.parquet(f"{tmp_path}/{name}.parquet")
    root = str(tmp_path)

    def totals():
        overview = repo_jobs.repo_overview(spark, root).agg({"clones": "sum", "views": "sum"}).first()
        weekly = repo_jobs.repo_traffic_weekly(spark, root)
        return tuple(overview), Counter(map(tuple, weekly.collect()))

    repo_jobs.repo_clones_backfill(spark, root)
    repo_jobs.repo_views_backfill(spark, root)
    before = totals()
    (tmp_path / "repo_payloads.parquet").rename(tmp_path / "all.parquet")
    (tmp_path / "later.parquet").rename(tmp_path / "repo_payloads.parquet")
    assert totals() == before


def test_service_reach(spark):
    """Made-up requests: a copy, an address seen before, one without IPv4 and two services."""
    def rows(table, *found):
        names = TABLES[table].fieldNames()
        return spark.createDataFrame([tuple(row.get(n) for n in names) for row in found], TABLES[table])

    def request(number, day, ip):
        return {"insertId": str(number), "timestamp": dt.datetime(2026, 3, day), "httpRequest": {"remoteIp": ip}}

    first = request(1, 2, "10.0.0.1")
    portal = rows("portal_log", first, first, request(2, 9, "10.0.0.1"), request(3, 9, "::1"))
    s3 = rows("s3_log", {"request_id": "a", "time": dt.datetime(2026, 3, 10), "remote_ip": "10.0.0.1"})
    geo = rows("geoip_blocks", {"network": 10 << 24, "mask": 16, "country_name": "Peru"})
    got = usage.service_reach({"portal": portal}, rows("storage_log"), s3, geo).collect()
    one, two = dt.date(2026, 3, 1), dt.date(2026, 3, 8)
    assert sorted(map(tuple, got)) == [
        (one, "all", 1, 1, 1, 1), (one, "portal", 1, 1, 1, 1), (two, "all", 3, 1, 0, 1),
        (two, "portal", 2, 1, 0, 1), (two, "s3", 1, 1, 1, 1)]


def test_new_followers_are_those_of_the_day_and_week_before(spark, sf001):
    run = repo_jobs._last_pull(repo_jobs._payloads(spark, sf001).where("endpoint IN ('stargazers', 'forks')"))
    monday = run - dt.timedelta(days=run.weekday())
    day, week = str(run - dt.timedelta(days=1)), str(monday - dt.timedelta(days=7))
    want = {(r.repo, "star", r.user_login) for r in repo_jobs.repo_stargazers(spark, sf001, run).collect()
            if r.starred_at[:10] == day}
    want |= {(r.repo, "fork", r.full_name) for r in repo_jobs.repo_forks(spark, sf001, run).collect()
             if week <= r.created_at[:10] < str(monday)}
    for _ in range(2):  # a rerun replaces the same day and week
        got = [tuple(r)[:3] for r in repo_jobs.repo_new_stars_forks(spark, sf001).collect()]
        assert want and sorted(got) == sorted(want)


def test_study_paths_shuffle_hits_once(spark):
    """Steps within and across half hours, from made-up log entries; the log is read and dealt out once."""
    t0 = dt.datetime(2026, 3, 2, 10, 0)
    host = al.VIEWER_HOST + al.VIEWER_ROUTES[0]
    entries = [(0, "a", "1.1"), (0, "a", "1.1"),               # delivered twice
               (10, "a", "2.2"), (29, "a", "2.2"), (31, "a", "1.1"),  # the last one in the next half hour
               (61, "a", "3.3"), (92, "a", "1.1"),            # 30 minutes later, then a minute too late
               (93, "a", "9.9"), (94, "a", "2.2"),            # an unknown study between two known ones
               (5, " ", "1.1"), (6, " ", "2.2"), (7, None, "1.1"), (8, None, "2.2"),  # nobody's
               (95, "b", "2.2"), (96, "b", "3.3"), (None, "b", "1.1")]
    log = spark.createDataFrame(
        [(f"{minute} {ip} {study}", None if minute is None else t0 + dt.timedelta(minutes=minute), t0, None,
          ("GET", host + study, 200, 1, ip, None, None, None), t0.date()) for minute, ip, study in entries],
        TABLES["viewer_log"])
    studies = spark.createDataFrame([("1.1", "x"), ("1.1", "y"), ("2.2", "y"), ("3.3", None)],
                                    "StudyInstanceUID string, collection_id string")
    paths = usage.study_paths(log, studies)
    got = {(r.from_collection, r.to_collection): (r.steps, r.visits, r.study_pairs) for r in paths.collect()}
    assert got == {("x", "y"): (2, 2, 1), ("y", "x"): (1, 1, 1), ("x", None): (1, 1, 1), ("y", None): (1, 1, 1)}
    final = paths._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    dealt = [line for line in final.splitlines() if "REPARTITION_BY_COL" in line and "_slot" in line]
    assert len(dealt) == 3 and sum("ReusedExchange" not in line for line in dealt) == 1
