"""Repository-activity jobs over landed payloads, as ``(spark, root)`` entry points.

``day`` is the day measured (default: the most recent day of portal traffic);
daily snapshots come from the pulls of the following day, ``pull_date``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.plans import repos
from footfall.plans.access_jobs import run_report
from footfall.sources.sinks import (conform, read_output, replace_table, replace_table_counted,
                                    run_all, write_day, write_day_counted, write_days)
from footfall.sources.tables import as_date, read_table, resolve_day
from footfall.sources.typing import ddl_schema

REPOSITORIES = ddl_schema(
    "repo string, organization string, privacy string, timestamp_data_pulled timestamp")
REPO_CLONES = ddl_schema(
    "repo string, timestamp timestamp, clone_count bigint, unique_clone_count bigint, "
    "timestamp_data_pulled timestamp")
REPO_VIEWS = ddl_schema(
    "repo string, timestamp timestamp, views_count bigint, unique_view_count bigint, "
    "timestamp_data_pulled timestamp")
REPO_TOP_REFERRERS = ddl_schema(
    "repo string, referrer string, referrer_count_all bigint, referrer_count_unique bigint, "
    "timestamp_data_pulled timestamp")
REPO_TOP_PATHS = ddl_schema(
    "repo string, path string, title string, paths_count_all bigint, "
    "paths_count_unique bigint, timestamp_data_pulled timestamp")
REPO_CONTRIBUTOR_WEEKS = ddl_schema(
    "repo string, w timestamp, a bigint, d bigint, c bigint, login string, html_url string, "
    "type string, site_admin boolean, timestamp_data_pulled timestamp")
REPO_STARGAZERS = ddl_schema(
    "repo string, starred_at string, user_login string, user_html_url string, "
    "user_type string, user_site_admin boolean, timestamp_data_pulled timestamp")
REPO_FORKS = ddl_schema(
    "repo string, full_name string, private boolean, html_url string, fork boolean, "
    "created_at string, owner_login string, owner_html_url string, "
    "timestamp_data_pulled timestamp")
REPO_PAYLOAD_REJECTS = ddl_schema(
    "payload_id bigint, entity string, endpoint string, pulled_at timestamp, "
    "http_status int, reason string")
REPO_TRAFFIC_WEEKLY = ddl_schema(
    "repo string, week date, clones bigint, unique_clones bigint, views bigint, "
    "unique_views bigint")
REPO_STAR_HISTORY = ddl_schema("repo string, day date, new_stars bigint, cumulative_stars bigint")
CONTRIBUTOR_LEADERBOARD = ddl_schema(
    "repo string, rank int, login string, commits bigint, additions bigint, deletions bigint")
REPO_REFERRER_TREND = ddl_schema(
    "repo string, pull_date date, referrer string, referrer_count_all bigint, "
    "previous_pull_date date, previous_count_all bigint, change bigint")
REPO_NEW_STARS_FORKS = ddl_schema("repo string, kind string, name string, happened_at timestamp")
REPO_OVERVIEW = ddl_schema(
    "repo string, privacy string, last_listed date, stars bigint, forks bigint, "
    "contributors bigint, commits bigint, clones bigint, views bigint")
COMMIT_PRIVACY = ddl_schema(
    "sha string, repo string, author_login string, committed_at timestamp, privacy string, basis string")
WEEKLY_COMMIT_ACTIVITY = ddl_schema(
    "repo string, author_login string, week date, additions bigint, deletions bigint, "
    "commits bigint")


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_payloads")


def _pull_date(spark: SparkSession, root: str, pull_date) -> dt.date:
    if pull_date is not None:
        return as_date(pull_date)
    return resolve_day(spark, root, None) + dt.timedelta(days=1)


def compute_repositories(spark, root, pull_date, extra: Sequence[str] = (),
                         private_extra: Sequence[str] = ()) -> DataFrame:
    return conform(repos.repositories(_payloads(spark, root), pull_date, extra, private_extra),
                   REPOSITORIES)


def compute_repo_clones(spark, root, day) -> DataFrame:
    return conform(repos.daily_traffic(_payloads(spark, root), "clones", day, "clone_count",
                                       "unique_clone_count"), REPO_CLONES)


def compute_repo_views(spark, root, day) -> DataFrame:
    return conform(repos.daily_traffic(_payloads(spark, root), "views", day, "views_count",
                                       "unique_view_count"), REPO_VIEWS)


def compute_top_referrers(spark, root, pull_date) -> DataFrame:
    return conform(repos.top_referrers(_payloads(spark, root), pull_date), REPO_TOP_REFERRERS)


def compute_top_paths(spark, root, pull_date) -> DataFrame:
    return conform(repos.top_paths(_payloads(spark, root), pull_date), REPO_TOP_PATHS)


def compute_contributor_weeks(spark, root, pull_date) -> DataFrame:
    return conform(repos.contributor_weeks(_payloads(spark, root), pull_date),
                   REPO_CONTRIBUTOR_WEEKS)


def compute_rejects(spark, root, pulled_on=None) -> DataFrame:
    payloads = _payloads(spark, root)
    if pulled_on is not None:
        payloads = payloads.where(F.to_date("pulled_at") == F.lit(as_date(pulled_on)))
    return conform(repos.payload_rejects(payloads), REPO_PAYLOAD_REJECTS)


def repositories(spark: SparkSession, root: str, pull_date=None,
                 extra: Sequence[str] = (), private_extra: Sequence[str] = ()) -> DataFrame:
    """Repository dimension with organization and privacy; the table is replaced.

    ``extra`` adds repositories (``org/name``) that no listing has; those also in
    ``private_extra`` are private.
    """
    p = _pull_date(spark, root, pull_date)
    return replace_table(compute_repositories(spark, root, p, extra, private_extra), root,
                         "repositories")


def repo_clones(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Clone counts of a day per repository, from the next day's pull."""
    day = resolve_day(spark, root, day)
    return write_day(compute_repo_clones(spark, root, day), root, "repo_clones", day)


def repo_views(spark: SparkSession, root: str, day=None) -> DataFrame:
    """View counts of a day per repository, from the next day's pull."""
    day = resolve_day(spark, root, day)
    return write_day(compute_repo_views(spark, root, day), root, "repo_views", day)


def _traffic_history(spark: SparkSession, root: str, endpoint: str, schema: StructType) -> DataFrame:
    """The stored history of clones or views, with all landed pulls merged into it."""
    counts = [field.name for field in schema if field.name.endswith("_count")]
    found = conform(repos.traffic_history(_payloads(spark, root), endpoint, *counts), schema)
    return repos.merged_history(read_output(spark, root, f"repo_{endpoint}_history", schema), found)


def repo_clones_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Clone history: the latest complete figure of every repository and day.

    All landed pulls are merged into the stored history, so days whose pulls
    are no longer there stay.
    """
    return replace_table(_traffic_history(spark, root, "clones", REPO_CLONES), root, "repo_clones_history")


def repo_views_backfill(spark: SparkSession, root: str) -> DataFrame:
    """View history, kept in the way of :func:`repo_clones_backfill`."""
    return replace_table(_traffic_history(spark, root, "views", REPO_VIEWS), root, "repo_views_history")


def repo_top_referrers(spark: SparkSession, root: str, pull_date=None) -> DataFrame:
    """Snapshot of each repository's top referrers from one day's pull."""
    p = _pull_date(spark, root, pull_date)
    return write_day(compute_top_referrers(spark, root, p), root, "repo_top_referrers", p)


def repo_top_paths(spark: SparkSession, root: str, pull_date=None) -> DataFrame:
    """Snapshot of each repository's top paths from one day's pull."""
    p = _pull_date(spark, root, pull_date)
    return write_day(compute_top_paths(spark, root, p), root, "repo_top_paths", p)


def repo_contributor_weeks(spark: SparkSession, root: str, pull_date=None) -> DataFrame:
    """Weekly contributor statistics from the latest pull; the table is replaced."""
    p = _pull_date(spark, root, pull_date)
    return replace_table(compute_contributor_weeks(spark, root, p), root, "repo_contributor_weeks")


def repo_stargazers(spark: SparkSession, root: str, pull_date=None) -> DataFrame:
    """Who starred each repository and when, from every page of the latest pull."""
    p = _pull_date(spark, root, pull_date)
    df = conform(repos.stargazers(_payloads(spark, root), p), REPO_STARGAZERS)
    return write_day(df, root, "repo_stargazers", p, partition="pulled")


def repo_forks(spark: SparkSession, root: str, pull_date=None) -> DataFrame:
    """Direct forks with their owners, from every page of the latest pull."""
    p = _pull_date(spark, root, pull_date)
    df = conform(repos.forks(_payloads(spark, root), p), REPO_FORKS)
    return write_day(df, root, "repo_forks", p, partition="pulled")


def repo_payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of every landed response that cannot be used, with the reason."""
    return replace_table(compute_rejects(spark, root), root, "repo_payload_rejects")


def repo_traffic_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly clones and views per repository from the daily histories."""
    return conform(repos.traffic_weekly(_traffic_history(spark, root, "clones", REPO_CLONES),
                                        _traffic_history(spark, root, "views", REPO_VIEWS)), REPO_TRAFFIC_WEEKLY)


def repo_star_history(spark: SparkSession, root: str, pull_date=None) -> DataFrame:
    """New and cumulative stars per repository and day."""
    p = _pull_date(spark, root, pull_date)
    return conform(repos.star_history(repos.stargazers(_payloads(spark, root), p)),
                   REPO_STAR_HISTORY)


def contributor_leaderboard(spark: SparkSession, root: str, pull_date=None) -> DataFrame:
    """Top five contributors per repository by commits over the last twelve weeks."""
    p = _pull_date(spark, root, pull_date)
    weeks = repos.contributor_weeks(_payloads(spark, root), p)
    return conform(repos.contributor_leaderboard(weeks, p), CONTRIBUTOR_LEADERBOARD)


def _last_pull(payloads: DataFrame) -> dt.date | None:
    return payloads.agg(F.max(F.to_date("pulled_at"))).first()[0]


def repo_new_stars_forks(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Stars of the previous day and forks of the previous full week, added to their histories."""
    payloads = _payloads(spark, root)
    run_date = run_date or _last_pull(payloads.where(F.col("endpoint").isin("stargazers", "forks")))
    if run_date is None:
        return spark.createDataFrame([], REPO_NEW_STARS_FORKS)
    run_date = as_date(run_date)
    stars, forks = (conform(rows, REPO_NEW_STARS_FORKS) for rows in repos.new_followers(payloads, run_date))
    monday = run_date - dt.timedelta(days=run_date.weekday() + 7)
    return write_day(stars, root, "repo_new_stars", run_date - dt.timedelta(days=1)).unionByName(
        write_day(forks, root, "repo_new_forks", monday, partition="week"))


def repo_overview(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    """Privacy, followers, commits and traffic of every known repository; the table is replaced."""
    payloads = _payloads(spark, root)
    clones = _traffic_history(spark, root, "clones", REPO_CLONES).groupBy("repo").agg(
        F.sum("clone_count").alias("clones"))
    views = _traffic_history(spark, root, "views", REPO_VIEWS).groupBy("repo").agg(F.sum("views_count").alias("views"))
    # Without any pull the date does not matter.
    rows = repos.overview(payloads, _last_pull(payloads) or dt.date.min, clones, views, extra)
    return replace_table(conform(rows, REPO_OVERVIEW), root, "repo_overview")


def repo_referrer_trend(spark: SparkSession, root: str) -> DataFrame:
    """Referrer counts per repository and daily snapshot, with the change since the last one."""
    return conform(repos.referrer_trend(_payloads(spark, root)), REPO_REFERRER_TREND)


def weekly_commit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Additions, deletions and commits per repository, author and Sunday week."""
    return conform(repos.weekly_commit_activity(read_table(spark, root, "repo_commits")),
                   WEEKLY_COMMIT_ACTIVITY)


def repo_activity_daily_run(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Run the daily repository jobs for a day; report rows written per table.

    Snapshot jobs read the pulls of the following day.  Every target is
    replaced for its run key, so reruns and restarts never duplicate rows.
    """
    day = resolve_day(spark, root, day)
    pull = day + dt.timedelta(days=1)
    tasks = [
        ("repositories", lambda: replace_table_counted(
            compute_repositories(spark, root, pull), root, "repositories")),
        ("repo_clones", lambda: write_day_counted(
            compute_repo_clones(spark, root, day), root, "repo_clones", day)),
        ("repo_views", lambda: write_day_counted(
            compute_repo_views(spark, root, day), root, "repo_views", day)),
        ("repo_top_referrers", lambda: write_day_counted(
            compute_top_referrers(spark, root, pull), root, "repo_top_referrers", pull)),
        ("repo_top_paths", lambda: write_day_counted(
            compute_top_paths(spark, root, pull), root, "repo_top_paths", pull)),
        ("repo_contributor_weeks", lambda: replace_table_counted(
            compute_contributor_weeks(spark, root, pull), root, "repo_contributor_weeks")),
        ("repo_payload_rejects", lambda: write_day_counted(
            compute_rejects(spark, root, pull), root, "repo_payload_rejects_daily", pull,
            partition="pulled")),
    ]
    written = run_all(tasks)
    return run_report(spark, [(name, day, rows) for name, rows in written])


def commit_privacy(spark: SparkSession, root: str) -> DataFrame:
    """Every commit with the privacy that its repository had at the time."""
    return conform(repos.commit_privacy(read_table(spark, root, "repo_commits"), _payloads(spark, root)),
                   COMMIT_PRIVACY)


HISTORY_LOAD = ddl_schema("table_name string, repo string, rows_written bigint")


def repo_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all repository-activity tables from every landed response.

    Snapshots of top referrers and paths are kept for every pull date.  Reports the rows
    of every repository in each of the eight tables, 0 included, so that gaps show.
    Responses that cannot be used go to the table ``repo_payload_rejects``.
    """
    payloads = _payloads(spark, root)
    span = payloads.agg(F.min(F.to_date("pulled_at")), F.max(F.to_date("pulled_at"))).first()
    if span[0] is None:
        return spark.createDataFrame([], HISTORY_LOAD)

    def snapshots(table: str, plan, schema: StructType):
        def write() -> DataFrame:
            rows = conform(plan(payloads, None), schema)
            return write_days(rows.withColumn("day", F.to_date("timestamp_data_pulled")), root, table, *span)
        return table, write

    written = run_all([
        ("repositories", lambda: repositories(spark, root, span[1])),
        ("repo_contributor_weeks", lambda: repo_contributor_weeks(spark, root, span[1])),
        ("repo_stargazers", lambda: repo_stargazers(spark, root, span[1])),
        ("repo_forks", lambda: repo_forks(spark, root, span[1])),
        ("repo_clones_backfill", lambda: repo_clones_backfill(spark, root)),
        ("repo_views_backfill", lambda: repo_views_backfill(spark, root)),
        snapshots("repo_top_referrers", repos.top_referrers, REPO_TOP_REFERRERS),
        snapshots("repo_top_paths", repos.top_paths, REPO_TOP_PATHS),
        ("repo_payload_rejects", lambda: repo_payload_rejects(spark, root)),
    ])[:-1]
    counts = None
    for name, table in written:
        part = table.groupBy("repo").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    # One column for each table, so that a repository has its zeros too.
    names = [name for name, _ in written]
    wide = counts.groupBy("repo").pivot("table_name", names).agg(F.sum("rows")).na.fill(0, names)
    return conform(wide.unpivot("repo", names, "table_name", "rows_written"), HISTORY_LOAD)
