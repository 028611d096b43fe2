"""Manifest downloads and the file requests after them: any order of arrival, restarts, edges of the day."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from footfall.plans.traffic_oracles import MANIFEST_DOWNLOADS_SQL
from footfall.sources.tables import read_table
from footfall.streaming import manifests as md

from compare import assert_same

LOGS = ("portal_log", "storage_log", "s3_log")


def test_files_after_matches_all_pairs(spark):
    """Made-up requests of two busy addresses, many exactly at the edges of a minute, an hour or the day."""
    rng = random.Random(3)
    start = dt.datetime(2026, 3, 1)
    steps = [dt.timedelta(0), dt.timedelta(microseconds=1), dt.timedelta(minutes=1), dt.timedelta(hours=1)]
    times = [start + dt.timedelta(minutes=rng.randrange(180)) + rng.choice([-1, 1]) * rng.choice(steps)
             for _ in range(150)]
    downloads = [(str(i), time, rng.choice("ab"), None) for i, time in enumerate(times)]
    files = [(rng.choice("ab"), time + dt.timedelta(hours=rng.choice([0, 1, 12, 23, 24, 25])) + rng.choice(steps),
              rng.choice([None, 5, 7])) for time in times for _ in range(4)]
    got = md.files_after(spark.createDataFrame(downloads, "id string, time timestamp, ip string, cohort_id string"),
                         spark.createDataFrame(files, "ip string, time timestamp, bytes long")).collect()
    want = set()
    for name, time, ip, cohort in downloads:
        after = [(t, size or 0) for at, t, size in files if at == ip and time <= t <= time + dt.timedelta(days=1)]
        want.add((name, time, ip, cohort, len(after), sum(size for _, size in after), min(after)[0] if after else None))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_order_of_arrival_and_restart(spark, sf001):
    """Logs land one after another, file requests before and after the manifest downloads they follow.

    A day of each log lands twice, and the stream stops after each log.
    """
    root, state = (tempfile.mkdtemp(prefix=f"footfall-{name}-") for name in ("landing", "state"))
    for log in LOGS:  # empty folders of logs that are still to come
        read_table(spark, sf001, log).limit(0).write.parquet(os.path.join(root, f"{log}.parquet"))
    for log in ("s3_log", "portal_log", "storage_log"):
        time = "timestamp" if log == "portal_log" else "time"
        rows = read_table(spark, sf001, log)
        for part in (f"{time} >= '2026-03-12'", f"{time} < '2026-03-13'"):
            rows.where(part).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{log}.parquet"))
        found = md.manifest_downloads_stream(spark, root, os.path.join(state, "ck"), os.path.join(state, "out"), 1)
    assert_same(found, sf001, MANIFEST_DOWNLOADS_SQL)


def test_replayed_batch_counts_once(spark, sf001):
    """A run that fails after its counts were written, but before its progress was saved."""
    state = tempfile.mkdtemp(prefix="footfall-state-")
    for checkpoint in ("lost", "kept"):
        found = md.manifest_downloads_stream(
            spark, sf001, os.path.join(state, checkpoint), os.path.join(state, "out"))
    assert_same(found, sf001, MANIFEST_DOWNLOADS_SQL)
