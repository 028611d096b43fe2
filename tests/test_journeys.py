"""Visitor reports against plain Python over the same hits."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall.plans import journey_jobs, journeys

GAP = dt.timedelta(minutes=30)


@pytest.fixture(scope="module")
def hits(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/page_hits.parquet").distinct().collect()
    return sorted(rows, key=lambda r: (r.property_id, r.client_id, r.hit_time, r.hit_id))


def visits_of(hits):
    """Visits of each visitor in order of time, as lists of hits."""
    visitors = defaultdict(list)
    for hit in hits:
        visits = visitors[hit.property_id, hit.client_id]
        if not visits or hit.hit_time - visits[-1][-1].hit_time > GAP:
            visits.append([])
        visits[-1].append(hit)
    return visitors


def test_active_visitors(spark, sf001, hits):
    seen, days = defaultdict(set), defaultdict(set)
    for hit in hits:
        day = hit.hit_time.date()
        days[hit.property_id].add(day)
        seen[hit.property_id, day, hit.country].add(hit.client_id)
    want = {}
    for name, used in days.items():
        countries = {country for prop, _, country in seen if prop == name}
        for n in range((max(used) - min(used)).days + 1):
            day = min(used) + dt.timedelta(days=n)

            def within(period, among):
                return set().union(*(seen[name, day - dt.timedelta(days=k), c] for k in range(period) for c in among))

            for level, country, among in [*(("country", c, [c]) for c in countries), ("total", None, countries)]:
                counts = tuple(float(len(within(period, among))) for period in journeys.PERIODS)
                if counts[-1]:
                    want[name, day, level, country] = counts
    rows = journey_jobs.active_visitors_rolling(spark, sf001).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in rows} == want and len(rows) == len(want)


def test_frequent_paths(spark, sf001, hits):
    """With low limits, so that long paths and paths that come back to a page occur."""
    totals, counts = Counter(), Counter()
    for (name, _), visits in visits_of(hits).items():
        for visit in visits:
            totals[name] += 1
            pages = [hit.page_path for hit in visit if hit.event_name == "page_view"]
            pages = [page for i, page in enumerate(pages) if not i or page != pages[i - 1]]
            counts.update({(name, tuple(pages[a:b])) for a in range(len(pages)) for b in range(a + 2, len(pages) + 1)})
    for min_visits, one_in in ((5, 100), (2, 10_000)):
        want = {(name, " > ".join(path), len(path), n, n / totals[name]) for (name, path), n in counts.items()
                if n >= min_visits and n * one_in >= totals[name]}
        rows = journey_jobs.frequent_page_paths(spark, sf001, min_visits, one_in).collect()
        assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    assert max(len(path.split(" > ")) for _, path, *_ in want) > 2


def chance(journeys_, removed=()):
    """Chance of the goal in the Markov chain of the journeys, without the moves into ``removed``."""
    moves = defaultdict(Counter)
    for sources, reached in journeys_:
        steps = ["start", *(("at", s) for s in sources), "goal" if reached else "none"]
        for a, b in zip(steps, steps[1:]):
            moves[a][b] += 1
    places = list(moves)
    step, goal = np.zeros((len(places), len(places))), np.zeros(len(places))
    for a, after in moves.items():
        for b, n in after.items():
            share = n / after.total()
            if b == "goal":
                goal[places.index(a)] = share
            elif b != "none" and b not in removed:
                step[places.index(a), places.index(b)] = share
    return np.linalg.solve(np.eye(len(places)) - step, goal)[places.index("start")]


def test_source_attribution(spark, sf001, hits):
    found, counts = defaultdict(list), Counter()
    for (name, _), visits in visits_of(hits).items():
        sources = []
        for i, visit in enumerate(visits):
            sources.append(visit[0].traffic_source)
            counts[name, sources[-1]] += 1
            reached = any(hit.event_name == "file_download" for hit in visit)
            if reached or i == len(visits) - 1:
                found[name].append((sources, reached))
                sources = []
    rows = {(r.property_id, r.source): r for r in journey_jobs.source_attribution(spark, sf001).collect()}
    assert {key: r.visits for key, r in rows.items()} == dict(counts)
    for name, ways in found.items():
        whole = chance(ways)
        effects = {s: (whole - chance(ways, [("at", s)])) / whole for n, s in counts if n == name}
        goals = sum(reached for _, reached in ways)
        for source, effect in effects.items():
            row = rows[name, source]
            assert np.isclose(row.removal_effect, effect, atol=1e-9)
            assert np.isclose(row.credited_downloads, goals * effect / sum(effects.values()))


def test_no_downloads(spark):
    """Made-up hits of one visitor who never downloads."""
    time = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([("p", "c", i, time + i * GAP * 2, "page_view", None) for i in range(3)],
                               "property_id string, client_id string, hit_id long, hit_time timestamp, "
                               "event_name string, traffic_source string")
    assert [tuple(r) for r in journeys.source_attribution(df).collect()] == [("p", None, 3, None, 0.0)]
