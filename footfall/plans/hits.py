"""Audience, acquisition and behavior reports computed from raw analytics hits.

The hosted analytics service computes these from hits; here Spark does:

* hits are de-duplicated by ``hit_id`` (a shuffle on a uniform key);
* :func:`assign_sessions` splits each client's hits into visits at gaps over
  30 minutes from per-slot aggregates, so a bot client never lands in one task;
  sessions are totals of slots, so their hits are shuffled only once;
  time on page takes the next view per (client, minute) with neighbours across
  minutes from a per-minute table (see :mod:`footfall.operators.sequences`);
* reports are group-by aggregates over sessions, or over (session, page) rows
  for the behavior report, so every distinct count is a two-level aggregate.

Definitions: a session belongs to the UTC date of its first hit; it is engaged
when it lasts over 10 seconds or has two or more page views, and a bounce when
it has exactly one page view.  A client is new in its first session.  Source,
medium, country and landing page come from the session's first hit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import classify
from footfall.operators.ranking import distinct_near, top_k
from footfall.operators.sequences import next_across_buckets
from footfall.session import stage
from footfall.sources.tables import as_date

CLIENT = ("property_id", "client_id")
HIT_ORDER = ("hit_time", "hit_id")
SESSION = ("property_id", "client_id", "session_start")


#: What sessions need of a hit.
SESSION_COLUMNS = (*CLIENT, "hit_time", "event_name", "page_path", "traffic_source",
                   "traffic_medium", "country")


def unique_hits(hits: DataFrame, columns: Sequence[str] = SESSION_COLUMNS,
                near: Sequence[str] = ()) -> DataFrame:
    """Each hit once, with ``hit_id`` and ``columns``.

    Repeated deliveries are identical rows sharing ``hit_id``, so a hash-aggregated
    ``distinct`` removes them; only the columns named are read and shuffled.

    With some of ``columns`` named in ``near``, hits are dealt out and sorted by them
    (see :func:`~footfall.operators.ranking.distinct_near`).
    """
    h = hits.select("hit_id", *columns)
    return distinct_near(h, near) if near else h.distinct()


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def with_slot(hits: DataFrame, gap_minutes: int, time: str = "hit_time") -> DataFrame:
    """Add ``_slot``: which stretch of time, as long as the gap between sessions, a hit is in.

    Hits without a time are in no slot, and so in no session; they are left out.
    """
    slot_us = gap_minutes * 60 * 1_000_000
    return (hits.withColumn("_slot", F.floor(F.unix_micros(time) / F.lit(slot_us)))
            .where(F.col("_slot").isNotNull()))


def assign_sessions(hits: DataFrame, gap_minutes: int = 30,
                    keys: Sequence[str] = CLIENT, time: str = "hit_time",
                    tie: str = "hit_id", per_slot: Sequence[Column] = ()) -> DataFrame:
    """Add ``session_start`` to every de-duplicated hit of each entity ``keys``.

    Time is cut into slots as long as the gap.  Two hits in one slot are less
    than a gap apart, so only the first hit of a slot can start a session, and
    it does when the last hit of the entity's previous active slot is more than
    a gap before it.  Both facts are per-slot aggregates (first and last hit),
    combined on the map side however busy an entity is; the ordered scan runs
    over the small per-entity slot table, and every hit takes the latest start
    of its slot or of an earlier one through one equi-join.  No task ever sorts
    one entity's hits.  Ties in ``time`` are ordered by ``tie``.  Hits that come from
    :func:`with_slot`, dealt out by ``keys`` and ``_slot``, are not shuffled again.

    All hits of a slot are in one session.  Callers that only need totals of
    sessions name the aggregates in ``per_slot`` and get a row for each slot
    instead of each hit: ``keys``, ``session_start``, ``slot_first`` (``time``
    and ``tie`` of its first hit), ``slot_last`` (``time`` of its last) and the
    aggregates.  Hits then need no join.
    """
    dealt = "_slot" in hits.columns
    h = hits if dealt else with_slot(hits, gap_minutes, time)
    if per_slot:
        # As in the join below, hits without an entity are in no session.
        h = h.dropna(subset=list(keys))
    slots = h.groupBy(*keys, "_slot").agg(F.min(F.struct(time, tie)).alias("slot_first"),
                                          F.max(time).alias("slot_last"), *per_slot)
    w = Window.partitionBy(*keys).orderBy("_slot")
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    prev_last = F.lag("slot_last").over(w)
    first_time = F.col("slot_first")[time]
    slots = slots.withColumn("_start", F.when(prev_last.isNull()
                                              | (first_time > prev_last + gap), first_time))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = slots.withColumn("session_start", F.max("_start").over(upto))
    if per_slot:
        return starts.drop("_slot", "_start")
    starts = starts.select(*keys, "_slot", "session_start")
    # The slot table grows with traffic.  Where hits are dealt out by slot already, it alone
    # has to move for a merge join, so it is never broadcast on an estimate.
    return h.join(starts.hint("merge") if dealt else starts, [*keys, "_slot"])


def sessions_from_assigned(slots: DataFrame) -> DataFrame:
    """One row per session from slots that carry ``session_start`` and :func:`slot_totals`."""
    s = (slots.groupBy(*SESSION)
         .agg(F.max("slot_last").alias("session_end"), F.sum("hits").alias("hits"),
              F.sum("page_views").alias("page_views"),
              F.min_by("first_hit", "slot_first").alias("_first")))
    client_first = F.min("session_start").over(Window.partitionBy(*CLIENT))
    duration = seconds_between(F.col("session_start"), F.col("session_end"))
    return s.select(*SESSION, "session_end",
                    F.to_date("session_start").alias("session_date"),
                    "hits", "page_views",
                    duration.alias("duration_seconds"),
                    ((duration > 10) | (F.col("page_views") >= 2)).alias("engaged"),
                    (F.col("page_views") == 1).alias("bounce"),
                    "_first.landing_page", "_first.source", "_first.medium", "_first.country",
                    (F.col("session_start") == client_first).alias("is_new_user"))


def slot_totals() -> list[Column]:
    """What sessions need of the hits in one slot."""
    first = F.struct(F.col("page_path").alias("landing_page"),
                     F.col("traffic_source").alias("source"),
                     F.col("traffic_medium").alias("medium"), "country")
    return [F.count(F.lit(1)).alias("hits"),
            F.count_if(F.col("event_name") == "page_view").alias("page_views"),
            F.min_by(first, F.struct(*HIT_ORDER)).alias("first_hit")]


def sessions(hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits built from raw hits: one row per session.

    Copies of a hit have its client and time, so hits are dealt out once, by client
    and slot, both to remove copies and to total the slots.
    """
    unique = unique_hits(with_slot(hits, gap_minutes), (*SESSION_COLUMNS, "_slot"),
                         near=(*CLIENT, "_slot"))
    return sessions_from_assigned(assign_sessions(unique, gap_minutes, per_slot=slot_totals()))


def _report_metrics() -> list[Column]:
    """Metrics of sessions, for groups within one property.

    A client is new in one session of a property only, so new sessions are new users.
    """
    return [F.count_distinct("client_id").alias("totalUsers"),
            F.count_if("is_new_user").alias("newUsers"),
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("engaged").alias("engagedSessions"),
            F.count_if("bounce").alias("bounces"),
            F.sum("page_views").alias("screenPageViews"),
            F.avg("duration_seconds").alias("averageSessionDuration"),
            F.sum("duration_seconds").alias("totalSessionDuration")]


def _report(sess: DataFrame, *group: str) -> DataFrame:
    """Metrics per property, day and ``group``.

    Sessions are dealt out by group and client first: counted in tasks of their own, they
    need no memory beside what builds the sessions.
    """
    by = ("property_id", "session_date", *group)
    return sess.repartition(*by, "client_id").groupBy(*by).agg(*_report_metrics())


def audience_report(sess: DataFrame) -> DataFrame:
    """Audience per property, day and country of the session's first hit."""
    return _report(sess, "country")


def channel_grouping() -> Column:
    """Channel of a session from its first hit's source and medium."""
    source, medium = F.col("source"), F.col("medium")

    def holds(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return classify([
        (holds(medium == "organic"), "Organic Search"),
        (holds((source == "(direct)") | (medium == "(none)")), "Direct"),
        (holds(medium == "referral"), "Referral"),
        (holds(medium == "email"), "Email"),
    ], default="Unassigned")


def acquisition_report(sess: DataFrame) -> DataFrame:
    """Acquisition per property, day, channel, source and medium."""
    return _report(sess.withColumn("channelGrouping", channel_grouping()),
                   "channelGrouping", "source", "medium")


def behavior_report(hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Behavior per property, day, page path and title from page views.

    Time on page of a view is the time to the next view of the same session;
    the last view adds 0.  Entrances, exits and bounces come from each
    session's first and last view, found by aggregation.
    """
    columns = (*CLIENT, "hit_time", "event_name", "page_path", "page_title")
    assigned = assign_sessions(unique_hits(hits, columns), gap_minutes)
    # The views feed three branches; writing them once keeps each branch from
    # recomputing the sessions.
    views = stage(assigned.where(F.col("event_name") == "page_view")
                  .select(*CLIENT, "hit_id", "hit_time", "session_start", "page_path",
                          "page_title")
                  .withColumn("_bucket", F.date_trunc("minute", "hit_time"))
                  .withColumn("session_date", F.to_date("session_start")), "page-views")
    timed = next_across_buckets(views, CLIENT, "_bucket", HIT_ORDER,
                                ["hit_time", "session_start"], prefix="_next_")
    same = F.coalesce(F.col("_next_session_start") == F.col("session_start"), F.lit(False))
    page = ["property_id", "session_date", "page_path", "page_title"]
    per_session_page = (timed.withColumn("_time", F.when(same, seconds_between(
        F.col("hit_time"), F.col("_next_hit_time"))).otherwise(F.lit(0.0)))
        .groupBy(*page, "client_id", "session_start")
        .agg(F.count(F.lit(1)).alias("pageviews"), F.sum("_time").alias("timeOnPage")))
    order = F.struct(*HIT_ORDER)
    target = F.struct("page_path", "page_title")
    per_session = views.groupBy(*SESSION, "session_date").agg(
        F.min_by(target, order).alias("_first"), F.max_by(target, order).alias("_last"),
        F.count(F.lit(1)).alias("_views"))
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    one_if = (lambda c: F.when(c, one).otherwise(zero))
    viewed = per_session_page.select(*page, "pageviews", one.alias("uniquePageviews"),
                                     zero.alias("entrances"), zero.alias("exits"),
                                     zero.alias("bounces"), "timeOnPage",
                                     one.alias("sessions"))
    entries = per_session.select("property_id", "session_date", "_first.page_path",
                                 "_first.page_title", zero.alias("pageviews"),
                                 zero.alias("uniquePageviews"), one.alias("entrances"),
                                 zero.alias("exits"), one_if(F.col("_views") == 1).alias("bounces"),
                                 F.lit(0.0).alias("timeOnPage"), zero.alias("sessions"))
    exits = per_session.select("property_id", "session_date", "_last.page_path",
                               "_last.page_title", zero.alias("pageviews"),
                               zero.alias("uniquePageviews"), zero.alias("entrances"),
                               one.alias("exits"), zero.alias("bounces"),
                               F.lit(0.0).alias("timeOnPage"), zero.alias("sessions"))
    metrics = ["pageviews", "uniquePageviews", "entrances", "exits", "bounces", "timeOnPage",
               "sessions"]
    return (viewed.unionByName(entries).unionByName(exits).groupBy(*page)
            .agg(*[F.sum(m).alias(m) for m in metrics]))


def page_views(hits: DataFrame, item: str = "page_path") -> DataFrame:
    """Page views with visitor, time and ``item``, each hit once."""
    return unique_hits(hits.where(F.col("event_name") == "page_view"), (*CLIENT, "hit_time", item))


def daily_page_traffic(hits: DataFrame) -> DataFrame:
    """Page views and unique visitors per property, page and UTC day."""
    return (page_views(hits).withColumn("day", F.to_date("hit_time"))
            .groupBy("property_id", "page_path", "day")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count_distinct("client_id").alias("unique_visitors")))


def trailing_top(hits: DataFrame, item: str, day, days: int = 14, k: int = 10) -> DataFrame:
    """Top ``k`` items per property over the ``days`` days ending on ``day``."""
    end = as_date(day) + dt.timedelta(days=1)
    start = end - dt.timedelta(days=days)
    window = page_views(hits, item).where(
        (F.col("hit_time") >= F.lit(start).cast("timestamp"))
        & (F.col("hit_time") < F.lit(end).cast("timestamp"))
        & F.col(item).isNotNull())
    counts = window.groupBy("property_id", item).agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("client_id").alias("uniques"))
    return top_k(counts, ["property_id"], [F.col("count").desc(), F.col(item).asc()], k)
