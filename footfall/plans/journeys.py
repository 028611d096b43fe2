"""What visitors do over time on the websites: activity, routes and ways to a download."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.sequences import next_across_buckets
from footfall.plans.hits import CLIENT, HIT_ORDER, SESSION, assign_sessions, unique_hits
from footfall.session import stage

#: Days that the periods of active visitors cover.
PERIODS = (1, 7, 28)


def visitor_sketches(hits: DataFrame, lg_nominal_entries: int = 15) -> DataFrame:
    """Visitors of each property, country and day as a sketch that can be merged.

    Merging sketches gives the visitors of any other period or group of countries:
    exactly up to ``2 ** lg_nominal_entries`` visitors, and with a standard error of
    0.55 % beyond.
    """
    # A sketch leaves out empty texts, hence the letter.
    visitor = F.concat(F.lit("c"), F.col("client_id"))
    return hits.groupBy("property_id", "country", F.to_date("hit_time").alias("day")).agg(
        F.theta_sketch_agg(visitor, lg_nominal_entries).alias("visitors"))


def active_visitors(sketches: DataFrame, lg_nominal_entries: int = 15) -> DataFrame:
    """Visitors over the last 1, 7 and 28 days for every day, per country and in total.

    Each daily sketch counts towards the days it is in reach of, so hits are not
    read again.
    """
    last = F.max("day").over(Window.partitionBy("property_id"))
    reach = F.least(F.date_add("day", PERIODS[-1] - 1), F.col("last"))
    days = sketches.withColumn("last", last).withColumn(
        "until", F.explode(F.sequence(F.col("day"), reach)))
    age = F.date_diff("until", "day")
    names = [f"active_{period}d" for period in PERIODS]

    def merged(column: Column) -> Column:
        return F.theta_union_agg(column, lg_nominal_entries)

    countries = days.groupBy("property_id", F.col("until").alias("day"), "country").agg(
        *[merged(F.when(age < period, F.col("visitors"))).alias(name) for name, period in zip(names, PERIODS)])
    total = countries.groupBy("property_id", "day").agg(*[merged(F.col(name)).alias(name) for name in names])
    both = countries.withColumn("level", F.lit("country")).unionByName(
        total.withColumn("level", F.lit("total")), allowMissingColumns=True)
    return both.select("property_id", "day", "level", "country", *[
        F.coalesce(F.theta_sketch_estimate(name).cast("double"), F.lit(0.0)).alias(name) for name in names])


def frequent_paths(hits: DataFrame, min_visits: int = 5, one_in: int = 100, gap_minutes: int = 30) -> DataFrame:
    """Page sequences that occur in many visits of a property, of any length.

    A path holds pages that directly follow one another in a visit; a page that is
    repeated directly counts once.  It has to occur in ``min_visits`` visits and in one
    of ``one_in`` of all.  Paths grow page by page: one can only be frequent if both
    the path without its last page and the one without its first are, so each step
    joins the places of frequent paths with those one page further on.
    """
    assigned = assign_sessions(unique_hits(hits, (*CLIENT, "hit_time", "event_name", "page_path")), gap_minutes)
    assigned = stage(assigned.select(*SESSION, "hit_id", "hit_time", "event_name", "page_path"), "visit-hits")
    totals = stage(assigned.select(*SESSION).distinct().groupBy("property_id").agg(
        F.count(F.lit(1)).alias("all_visits")), "visits")

    def followed(views: DataFrame, *values: str) -> DataFrame:
        views = views.withColumn("_bucket", F.date_trunc("minute", "hit_time"))
        found = next_across_buckets(views, CLIENT, "_bucket", HIT_ORDER, ["session_start", *values], prefix="_next_")
        return found.withColumn("_follows", F.coalesce(
            F.col("_next_session_start") == F.col("session_start"), F.lit(False)))

    views = assigned.where("event_name = 'page_view'").drop("event_name")
    last_of_run = followed(views, "page_path").where(
        ~(F.col("_follows") & (F.col("_next_page_path") == F.col("page_path")))).select(*views.columns)
    places = followed(stage(last_of_run, "page-runs"), "hit_id").select(
        *SESSION, "hit_id", F.when(F.col("_follows"), F.col("_next_hit_id")).alias("next_id"),
        F.array("page_path").alias("path"))
    found = []
    while True:
        places = stage(places, "path-places")
        counts = (places.select(*SESSION, "path").distinct().groupBy("property_id", "path")
                  .agg(F.count(F.lit(1)).alias("visits")).join(totals, "property_id")
                  .where((F.col("visits") >= min_visits) & (F.col("visits") * one_in >= F.col("all_visits"))))
        frequent = stage(counts, "frequent-paths")
        if frequent.isEmpty():
            break
        found.append(frequent)
        places = places.join(frequent.select("property_id", "path"), ["property_id", "path"], "left_semi")
        after = places.select(F.col("hit_id").alias("next_id"), F.element_at("path", -1).alias("page"))
        places = places.join(after, "next_id").select(
            *SESSION, "hit_id", "next_id", F.concat("path", F.array("page")).alias("path"))
    longer = found[1:] or [frequent]
    paths = longer[0]
    for more in longer[1:]:
        paths = paths.unionByName(more)
    return paths.select("property_id", F.array_join("path", " > ").alias("path"), F.size("path").alias("pages"),
                        "visits", (F.col("visits") / F.col("all_visits")).alias("share"))


# ------------------------------------------------------------------------- attribution


def source_moves(hits: DataFrame, goal: str = "file_download", gap_minutes: int = 30) -> DataFrame:
    """How often visitors came from one source after another on their way to the ``goal``.

    A journey is a row of a visitor's visits up to the first with a ``goal`` event.
    Columns ``from_kind`` and ``to_kind`` are ``start``, ``visit`` (with the source beside
    it), ``goal`` or ``none``, the end of a journey without it.
    """
    columns = (*CLIENT, "hit_time", "event_name", "traffic_source")
    visits = assign_sessions(unique_hits(hits, columns), gap_minutes).groupBy(*SESSION).agg(
        F.min_by(F.struct("traffic_source"), F.struct(*HIT_ORDER)).alias("_first"),
        F.max(F.col("event_name") == goal).alias("_reached"))
    order = Window.partitionBy(*CLIENT).orderBy("session_start")
    source = F.col("_first.traffic_source")
    before = F.lag(F.struct(source.alias("source"), "_reached")).over(order)
    visits = visits.select("property_id", source.alias("source"), "_reached", before.alias("_before"),
                           F.lead("session_start").over(order).isNull().alias("_last"))
    fresh = F.col("_before").isNull() | F.col("_before._reached")
    nothing = F.lit(None).cast("string")
    into = F.struct(F.when(fresh, "start").otherwise("visit").alias("from_kind"),
                    F.when(~fresh, F.col("_before.source")).alias("from_source"),
                    F.lit("visit").alias("to_kind"), F.col("source").alias("to_source"))
    out = F.struct(F.lit("visit").alias("from_kind"), F.col("source").alias("from_source"),
                   F.when(F.col("_reached"), "goal").otherwise("none").alias("to_kind"),
                   nothing.alias("to_source"))
    moves = F.when(F.col("_reached") | F.col("_last"), F.array(into, out)).otherwise(F.array(into))
    return visits.select("property_id", F.inline(moves)).groupBy(
        "property_id", "from_kind", "from_source", "to_kind", "to_source").agg(F.count(F.lit(1)).alias("moves"))


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """Share of goals that one property would lose without each source.

    Moves form a Markov chain.  With ``stay`` the expected visits of each source from
    each other, a source is ever reached with its expected visits from the start
    over those from itself, and all goals reached from there on are lost with it.
    """
    visits = moves[moves.to_kind == "visit"].groupby("to_source", dropna=False).moves.sum()
    number = {None if pd.isna(name) else name: i for i, name in enumerate(visits.index)}
    size = len(number)
    step, start, goal = np.zeros((size, size)), np.zeros(size), np.zeros(size)
    for move in moves.itertuples():
        a = number.get(None if pd.isna(move.from_source) else move.from_source)
        b = number.get(None if pd.isna(move.to_source) else move.to_source)
        if move.from_kind == "start":
            start[b] += move.moves
        elif move.to_kind == "visit":
            step[a, b] += move.moves
        elif move.to_kind == "goal":
            goal[a] += move.moves
    goals, total = goal.sum(), visits.to_numpy(float)  # every visit is left by one move
    stay = np.linalg.inv(np.eye(size) - step / total[:, None])
    reach = stay @ (goal / total)
    start /= start.sum()
    chance = start @ reach
    lost = (start @ stay) / np.diag(stay) * reach
    effect = lost / chance if chance > 0 else np.full(size, np.nan)
    credit = goals * lost / lost.sum() if chance > 0 else np.zeros(size)
    return pd.DataFrame({"property_id": moves.property_id.iloc[0], "source": list(number),
                         "visits": visits.to_numpy(), "removal_effect": effect, "credited_downloads": credit})


def source_attribution(hits: DataFrame) -> DataFrame:
    """Credit for downloads by traffic source, earlier visits of the same visitor included.

    Only the counted moves of a property meet in one task: one row for each pair of
    its sources.
    """
    rows = source_moves(hits).groupBy("property_id").applyInPandas(
        removal_effects, "property_id string, source string, visits bigint, removal_effect double, "
                         "credited_downloads double")
    return rows.withColumn("removal_effect", F.when(~F.isnan("removal_effect"), F.col("removal_effect")))
