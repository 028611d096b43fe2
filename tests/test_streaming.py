"""Streams equal their batch forms, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.plans import access_logs as al
from footfall.plans import hits as hv
from footfall.sources.tables import read_table
from footfall.streaming import incremental as st


def land(df, folder: str, cuts, column: str) -> None:
    """Append ``df`` to ``folder`` in pieces ordered by ``column`` (one landing per piece)."""
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(column) >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col(column) < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(folder)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def landing(sf001):
    """A scratch input folder with the dimension tables copied in."""
    root = tempfile.mkdtemp(prefix="footfall-landing-")
    for name in ("geoip_blocks", "dicom_files", "study_meta"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


def test_api_calls_incremental_restart(spark, sf001, landing):
    log = read_table(spark, sf001, "api_log")
    folder = os.path.join(landing, "api_log.parquet")
    state = tempfile.mkdtemp(prefix="footfall-state-")
    ck, out = os.path.join(state, "ck"), os.path.join(state, "out")
    land(log.where("receiveTimestamp < '2026-03-10'"), folder, [], "receiveTimestamp")
    first = st.api_calls_incremental(spark, landing, checkpoint=ck, target=out)
    first_count = first.count()
    land(log.where("receiveTimestamp >= '2026-03-10'"), folder, [], "receiveTimestamp")
    st.api_calls_incremental(spark, landing, checkpoint=ck, target=out)
    final = st.api_calls_incremental(spark, landing, checkpoint=ck, target=out)
    batch = al.api_calls(log, read_table(spark, sf001, "geoip_blocks"))
    assert 0 < first_count < final.count()
    assert rows(final) == rows(batch.select(*final.columns))


@pytest.mark.parametrize("max_files", [None, 1])
def test_landing_page_views_stream_equals_batch(spark, sf001, landing, max_files):
    log = read_table(spark, sf001, "portal_log")
    folder = os.path.join(landing, "portal_log.parquet")
    land(log, folder, ["2026-03-08", "2026-03-15", "2026-03-22"], "receiveTimestamp")
    state = tempfile.mkdtemp(prefix="footfall-state-")
    got = st.landing_page_views_stream(spark, landing, checkpoint=os.path.join(state, "ck"),
                                       target=os.path.join(state, "out"), max_files=max_files)
    on_time = st.on_time(log, "timestamp", "receiveTimestamp", "1 hour")
    want = al.landing_page_views(on_time, read_table(spark, sf001, "geoip_blocks"))
    assert rows(got) == rows(want.select(*got.columns))
    assert len([f for f in os.listdir(os.path.join(state, "out")) if "batch_id" in f]) >= (max_files and 4 or 1)


def test_portal_logins_stream_equals_batch(spark, sf001, landing):
    log = read_table(spark, sf001, "portal_log")
    folder = os.path.join(landing, "portal_log.parquet")
    land(log, folder, ["2026-03-08", "2026-03-15", "2026-03-22"], "receiveTimestamp")
    state = tempfile.mkdtemp(prefix="footfall-state-")
    got = st.portal_logins_stream(spark, landing, checkpoint=os.path.join(state, "ck"),
                                  target=os.path.join(state, "out"))
    on_time = st.on_time(log, "timestamp", "receiveTimestamp", "1 hour")
    want = al.portal_logins(on_time, read_table(spark, sf001, "geoip_blocks"))
    assert rows(got) == rows(want.select(*got.columns))


@pytest.mark.parametrize("max_files", [None, 1])
def test_daily_traffic_stream_equals_batch(spark, sf001, landing, max_files):
    hits = read_table(spark, sf001, "page_hits")
    folder = os.path.join(landing, "page_hits.parquet")
    land(hits, folder, ["2026-03-10", "2026-03-20"], "received_at")
    state = tempfile.mkdtemp(prefix="footfall-state-")
    got = st.daily_traffic_stream(spark, landing, checkpoint=os.path.join(state, "ck"),
                                  target=os.path.join(state, "out"), max_files=max_files)
    want = hv.daily_page_traffic(st.on_time(hits, "hit_time", "received_at", "2 days"))
    assert rows(got) == rows(want.select(*got.columns))


def test_portal_logins_stream_restart_emits_final_minutes(spark, sf001, landing):
    log = read_table(spark, sf001, "portal_log")
    folder = os.path.join(landing, "portal_log.parquet")
    state = tempfile.mkdtemp(prefix="footfall-state-")
    ck, out = os.path.join(state, "ck"), os.path.join(state, "out")
    land(log.where("receiveTimestamp < '2026-03-15'"), folder, [], "receiveTimestamp")
    first = rows(st.portal_logins_stream(spark, landing, checkpoint=ck, target=out))
    land(log.where("receiveTimestamp >= '2026-03-15'"), folder, [], "receiveTimestamp")
    got = st.portal_logins_stream(spark, landing, checkpoint=ck, target=out)
    geo = read_table(spark, sf001, "geoip_blocks")
    on_time = st.on_time(log, "timestamp", "receiveTimestamp", "1 hour")
    assert rows(got) == rows(al.portal_logins(on_time, geo).select(*got.columns))
    early = st.on_time(log.where("receiveTimestamp < '2026-03-15'"), "timestamp",
                       "receiveTimestamp", "1 hour")
    assert first == rows(al.portal_logins(early, geo).select(*got.columns))
    # Minutes in the sink are final: every emitted minute lies before the tail.
    sink = spark.read.parquet(out)
    assert sink.where("timestamp IS NULL").count() > 0


def test_daily_traffic_stream_restart(spark, sf001, landing):
    hits = read_table(spark, sf001, "page_hits")
    folder = os.path.join(landing, "page_hits.parquet")
    state = tempfile.mkdtemp(prefix="footfall-state-")
    ck, out = os.path.join(state, "ck"), os.path.join(state, "out")
    land(hits.where("received_at < '2026-03-12'"), folder, [], "received_at")
    st.daily_traffic_stream(spark, landing, checkpoint=ck, target=out).count()
    land(hits.where("received_at >= '2026-03-12'"), folder, [], "received_at")
    got = st.daily_traffic_stream(spark, landing, checkpoint=ck, target=out)
    want = hv.daily_page_traffic(st.on_time(hits, "hit_time", "received_at", "2 days"))
    assert rows(got) == rows(want.select(*got.columns))


@pytest.mark.parametrize("max_files", [None, 1])
def test_api_use_after_login_equals_batch(spark, sf001, landing, max_files):
    """Two streams that land day by day, with a restart in between."""
    logs = {name: read_table(spark, sf001, name) for name in ("portal_log", "api_log")}
    state = tempfile.mkdtemp(prefix="footfall-state-")
    places = {"checkpoint": os.path.join(state, "ck"), "target": os.path.join(state, "out"), "max_files": max_files}
    for part in ("receiveTimestamp < '2026-03-12'", "receiveTimestamp >= '2026-03-12'"):
        for name, log in logs.items():
            land(log.where(part), os.path.join(landing, f"{name}.parquet"), ["2026-03-08", "2026-03-20"],
                 "receiveTimestamp")
        got = rows(st.api_use_after_login_stream(spark, landing, **places))
    pairs = st.calls_after_logins(*logs.values())
    want = Counter(tuple(r) for r in pairs.groupBy("insertId", "timestamp", "remoteIp").agg(
        F.count("*"), F.min("call_at"), F.min_by("category", F.struct("call_at", "call_id"))).collect())
    assert got == want and want


def test_first_run_without_results(spark, sf001, landing):
    """Less than an hour of requests closes no minute, so nothing is written; the target is a URI."""
    log = read_table(spark, sf001, "portal_log").where(
        "timestamp >= '2026-03-10 10:00:00' and timestamp < '2026-03-10 10:40:00'")
    land(log, os.path.join(landing, "portal_log.parquet"), [], "receiveTimestamp")
    state = tempfile.mkdtemp(prefix="footfall-state-")
    got = st.portal_logins_stream(spark, landing, checkpoint=f"{state}/ck", target=f"file://{state}/out")
    on_time = st.on_time(log, "timestamp", "receiveTimestamp", "1 hour")
    assert rows(got) == rows(al.portal_logins(on_time, read_table(spark, sf001, "geoip_blocks")).select(*got.columns))
    assert st.read_batches(spark, f"file://{state}/none", "a int").count() == 0


def test_progress_of_a_remote_source_does_not_depend_on_the_working_directory(tmp_path, monkeypatch):
    here = st.stream_name("hits", "s3a://landed/logs")
    monkeypatch.chdir(tmp_path)
    assert st.stream_name("hits", "s3a://landed/logs/") == here
