"""Service load and commit privacy on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from footfall.plans import repos, traffic
from footfall.sources.schemas import TABLES

DAY = dt.datetime(2026, 3, 1)


def log(spark, requests):
    """A request log with these minutes of the day, addresses and agents."""
    return spark.createDataFrame(
        [(str(i), DAY + dt.timedelta(minutes=minute), None, None, None, {"remoteIp": ip, "userAgent": agent})
         for i, (minute, ip, agent) in enumerate(requests)], "insertId string, timestamp timestamp, a int, b int, "
        "c int, httpRequest struct<remoteIp: string, userAgent: string>")


def test_peak_visits(spark):
    minutes = [(5, "a"), (20, "a"), (45, "a"), (75, "a"), (20, "b"), (45, "c"), (46, " "), (47, None),
               (300, "b"), (330, "b"), (360.5, "b")]
    requests = log(spark, [(minute, ip, None) for minute, ip in minutes])
    rows = traffic.peak_visits({"portal": requests.union(requests)}).orderBy("hour").collect()
    at = {r.hour.hour: (r.visits_started, r.peak_visits, r.peak_at and (r.peak_at - DAY).seconds / 60) for r in rows}
    # a is open from 5 to 75 and still at the full hour; the last request of b starts a new visit.
    assert at == {0: (3, 2, 20), 1: (0, 1, 60), 2: (0, 0, None), 3: (0, 0, None), 4: (0, 0, None),
                  5: (1, 1, 300), 6: (1, 1, 360.5)}


def test_robots(spark):
    requests = [(60 * hour, "busy", "x") for hour in range(12)] + [(5, "named", "GoogleBot/2"), (6, "person", None),
                                                                    (7, None, "a monitor"), (8, "", None)]
    logs = {"portal": log(spark, requests), "api": log(spark, [(60 * h, "busy", "x") for h in range(10, 20)])}
    none = spark.createDataFrame([], TABLES["storage_log"]), spark.createDataFrame([], TABLES["s3_log"])
    clients = traffic.daily_clients(traffic.service_requests(logs, *none, "ip", "agent"))
    assert {(r.ip, r.reason) for r in clients.collect()} == {
        ("busy", "hours"), ("named", "agent"), ("person", None), (None, "agent"), (None, None)}
    assert {tuple(r)[1:] for r in traffic.robot_traffic(clients).collect()} == {
        ("portal", 16, 3, 14, 2), ("api", 10, 1, 10, 1)}


def test_commit_privacy(spark):
    """A repository that turns private and back, one never listed."""
    def listing(day, private):
        body = json.dumps([{"full_name": "o/r", "private": private}])
        return (day, "o", "repositories", 1, DAY + dt.timedelta(days=day), 200, body)

    payloads = spark.createDataFrame(
        [listing(1, False), listing(2, False), listing(5, True), listing(6, True), listing(9, False)],
        "payload_id long, entity string, endpoint string, page int, pulled_at timestamp, http_status int, body string")
    commits = spark.createDataFrame(
        [(str(day), "o/r", None, DAY + dt.timedelta(days=day)) for day in (0, 1, 4, 5, 8, 9, 20)]
        + [("x", "o/none", None, DAY)], "sha string, repo string, author_login string, committed_at timestamp")
    assert repos.privacy_periods(payloads).count() == 3
    assert {r.sha: (r.privacy, r.basis) for r in repos.commit_privacy(commits, payloads).collect()} == {
        "0": ("public", "first_listing"), "1": ("public", "listed"), "4": ("public", "listed"),
        "5": ("private", "listed"), "8": ("private", "listed"), "9": ("public", "listed"),
        "20": ("public", "listed"), "x": (None, "unlisted")}
