"""Repository activity from landed code-hosting API responses.

The fetcher lands every response page in ``repo_payloads``; these jobs decode
them with ``from_json`` and ``inline`` and never call the API themselves.  All
selection of "the latest pull" is a per-repository aggregate or a window over
payload rows, which are few per repository and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timefn import day_start, parse_iso_instant, week_start_sunday
from footfall.operators.catalog import label_membership
from footfall.operators.ranking import top_k
from footfall.sources.payloads import decode_repo_body, is_json, repo_payload_valid
from footfall.sources.tables import as_date


def valid_payloads(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Usable responses of one endpoint, with ``pulled_date`` (UTC)."""
    rows = payloads.where(F.col("endpoint") == endpoint)
    return (rows.where(repo_payload_valid(F.col("endpoint"), F.col("http_status"), F.col("body")))
            .withColumn("pulled_date", F.to_date("pulled_at")))


def latest_payload(rows: DataFrame, keys: Sequence[str] = ("entity",)) -> DataFrame:
    """Per entity, or other ``keys``, the single payload with the latest ``pulled_at``."""
    w = Window.partitionBy(*keys).orderBy(F.col("pulled_at").desc(), F.col("payload_id").desc())
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def latest_pull_day(rows: DataFrame, on_or_before: dt.date) -> DataFrame:
    """Per entity, every page pulled on its latest pull date on or before a date."""
    upto = rows.where(F.col("pulled_date") <= F.lit(on_or_before))
    last = upto.groupBy("entity").agg(F.max("pulled_date").alias("pulled_date"))
    return upto.join(last, ["entity", "pulled_date"], "left_semi")


def repositories(payloads: DataFrame, pull_date, extra: Sequence[str] = (),
                 private_extra: Sequence[str] = ()) -> DataFrame:
    """Listed repositories of each organization plus extra ones, with privacy.

    Extra names (``org/name``) that no listing contains are added with the
    organization taken from the name; they are public unless also named in
    ``private_extra``.
    """
    pages = latest_pull_day(valid_payloads(payloads, "repositories"), as_date(pull_date))
    listed = (pages.select("entity", "pulled_at",
                           F.inline(decode_repo_body("repositories", F.col("body"))))
              .where(F.col("full_name").isNotNull())
              .groupBy(F.col("full_name").alias("repo"))
              .agg(F.max_by(F.struct("entity", "private"), F.col("pulled_at")).alias("_r"),
                   F.max("pulled_at").alias("timestamp_data_pulled"))
              .select("repo", F.col("_r.entity").alias("organization"),
                      F.when(F.col("_r.private"), "private").otherwise("public").alias("privacy"),
                      "timestamp_data_pulled"))
    if not extra:
        return listed
    spark = payloads.sparkSession
    names = spark.createDataFrame([(e,) for e in dict.fromkeys(extra)], "repo string")
    private = spark.createDataFrame([(e, "private") for e in dict.fromkeys(private_extra)],
                                    "repo string, privacy string")
    extras = label_membership(names.join(listed, "repo", "left_anti"), "repo", private,
                              "privacy", "public")
    extras = extras.select("repo", F.substring_index("repo", "/", 1).alias("organization"),
                           "privacy", F.lit(None).cast("timestamp").alias("timestamp_data_pulled"))
    return listed.unionByName(extras)


def _traffic_elements(payloads: DataFrame, endpoint: str) -> DataFrame:
    rows = valid_payloads(payloads, endpoint)
    decoded = rows.select("entity", "payload_id", "pulled_at", "pulled_date",
                          decode_repo_body(endpoint, F.col("body"))[endpoint].alias("_items"))
    return decoded.select("entity", "payload_id", "pulled_at", "pulled_date",
                          F.inline("_items")).withColumn("_ts", parse_iso_instant(F.col("timestamp")))


def daily_traffic(payloads: DataFrame, endpoint: str, day, count_col: str,
                  uniques_col: str) -> DataFrame:
    """One day's counts per repository from the latest pull of the following day."""
    day = as_date(day)
    pulls = (valid_payloads(payloads, endpoint)
             .where(F.col("pulled_date") == F.lit(day + dt.timedelta(days=1))))
    latest = latest_payload(pulls)
    items = latest.select("entity", "pulled_at",
                          F.inline(decode_repo_body(endpoint, F.col("body"))[endpoint]))
    ts = parse_iso_instant(F.col("timestamp"))
    return (items.withColumn("_ts", ts)
            .where(F.to_date("_ts") == F.lit(day))
            .select(F.col("entity").alias("repo"), F.col("_ts").alias("timestamp"),
                    F.col("count").alias(count_col), F.col("uniques").alias(uniques_col),
                    F.col("pulled_at").alias("timestamp_data_pulled")))


def traffic_history(payloads: DataFrame, endpoint: str, count_col: str,
                    uniques_col: str) -> DataFrame:
    """Full daily history per repository, each day from its latest complete pull.

    A pull covers the days before its pull date plus a partial pull day; the
    partial day is ignored and a later pull of a day replaces an earlier one.
    """
    items = _traffic_elements(payloads, endpoint).withColumn("_day", F.to_date("_ts"))
    complete = items.where(F.col("_day") < F.col("pulled_date"))
    best = complete.groupBy(F.col("entity").alias("repo"), "_day").agg(
        F.max_by(F.struct("count", "uniques", "pulled_at"), F.col("pulled_at")).alias("_b"))
    return best.select("repo", day_start(F.col("_day")).alias("timestamp"),
                       F.col("_b.count").alias(count_col),
                       F.col("_b.uniques").alias(uniques_col),
                       F.col("_b.pulled_at").alias("timestamp_data_pulled"))


def merged_history(stored: DataFrame, found: DataFrame) -> DataFrame:
    """Stored and newly found days of each repository; the later pull of a day wins."""
    both = stored.withColumn("_new", F.lit(False)).unionByName(found.withColumn("_new", F.lit(True)))
    return both.groupBy("repo", "timestamp").agg(
        F.max_by(F.struct(*found.columns), F.struct("timestamp_data_pulled", "_new")).alias("_b")
    ).select("_b.*")


def top_snapshot(payloads: DataFrame, endpoint: str, pull_date,
                 fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Elements of each repository's latest valid ``endpoint`` payload on a date, or on every date if null."""
    pulls = valid_payloads(payloads, endpoint)
    if pull_date is not None:
        pulls = pulls.where(F.col("pulled_date") == F.lit(as_date(pull_date)))
    latest = latest_payload(pulls, ["entity", "pulled_date"])
    items = latest.select("entity", "pulled_at",
                          F.inline(decode_repo_body(endpoint, F.col("body"))))
    return items.select(F.col("entity").alias("repo"),
                        *[F.col(src).alias(out) for src, out in fields],
                        F.col("pulled_at").alias("timestamp_data_pulled"))


def top_referrers(payloads: DataFrame, pull_date) -> DataFrame:
    return top_snapshot(payloads, "referrers", pull_date,
                        [("referrer", "referrer"), ("count", "referrer_count_all"),
                         ("uniques", "referrer_count_unique")])


def top_paths(payloads: DataFrame, pull_date) -> DataFrame:
    return top_snapshot(payloads, "paths", pull_date,
                        [("path", "path"), ("title", "title"), ("count", "paths_count_all"),
                         ("uniques", "paths_count_unique")])


def contributor_weeks(payloads: DataFrame, pull_date) -> DataFrame:
    """One row per repository, contributor and week of the latest statistics."""
    rows = valid_payloads(payloads, "contributors").where(
        F.col("pulled_date") <= F.lit(as_date(pull_date)))
    latest = latest_payload(rows)
    people = latest.select("entity", "pulled_at",
                           F.inline(decode_repo_body("contributors", F.col("body"))))
    weeks = people.select("entity", "pulled_at", "author",
                          F.explode_outer("weeks").alias("_wk"))
    return weeks.select(F.col("entity").alias("repo"),
                        F.timestamp_seconds(F.col("_wk.w")).alias("w"),
                        F.col("_wk.a").alias("a"), F.col("_wk.d").alias("d"),
                        F.col("_wk.c").alias("c"),
                        F.col("author.login").alias("login"),
                        F.col("author.html_url").alias("html_url"),
                        F.col("author.type").alias("type"),
                        F.col("author.site_admin").alias("site_admin"),
                        F.col("pulled_at").alias("timestamp_data_pulled"))


def flatten_struct(df: DataFrame, col: str, sep: str = "_") -> list:
    """Columns of a struct, named ``<col><sep><field>`` (literal dots become ``sep``)."""
    fields = df.schema[col].dataType.fields
    return [F.col(col)[f.name].alias(f"{col}{sep}{f.name}".replace(".", sep)) for f in fields]


def stargazers(payloads: DataFrame, pull_date) -> DataFrame:
    """Who starred each repository and when, from every page of the latest pull."""
    pages = latest_pull_day(valid_payloads(payloads, "stargazers"), as_date(pull_date))
    items = pages.select("entity", "pulled_at",
                         F.inline(decode_repo_body("stargazers", F.col("body"))))
    flat = items.select(F.col("entity").alias("repo"), "starred_at", "pulled_at",
                        *flatten_struct(items, "user"))
    return (flat.groupBy("repo", "user_login", "starred_at")
            .agg(F.max_by(F.struct("user_html_url", "user_type", "user_site_admin"),
                          F.col("pulled_at")).alias("_u"),
                 F.max("pulled_at").alias("timestamp_data_pulled"))
            .select("repo", "starred_at", "user_login", "_u.user_html_url", "_u.user_type",
                    "_u.user_site_admin", "timestamp_data_pulled"))


def forks(payloads: DataFrame, pull_date) -> DataFrame:
    """Direct forks of each repository with their owners, from every page.

    A name can be listed twice in one pull (a fork deleted and created again);
    the one created last holds the name and is kept.
    """
    pages = latest_pull_day(valid_payloads(payloads, "forks"), as_date(pull_date))
    items = pages.select("entity", "pulled_at",
                         F.inline(decode_repo_body("forks", F.col("body"))))
    flat = items.select(F.col("entity").alias("repo"), "full_name", "private", "html_url",
                        "fork", "created_at", "pulled_at", *flatten_struct(items, "owner"))
    return (flat.groupBy("repo", "full_name")
            .agg(F.max_by(F.struct("private", "html_url", "fork", "created_at", "owner_login",
                                   "owner_html_url"),
                          F.struct("pulled_at", "created_at")).alias("_f"),
                 F.max("pulled_at").alias("timestamp_data_pulled"))
            .select("repo", "full_name", "_f.private", "_f.html_url", "_f.fork",
                    "_f.created_at", "_f.owner_login", "_f.owner_html_url",
                    "timestamp_data_pulled"))


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Responses that cannot be used, with the first reason that applies."""
    status, body, endpoint = F.col("http_status"), F.col("body"), F.col("endpoint")
    valid = repo_payload_valid(endpoint, status, body)
    reason = (F.when(F.coalesce(status != 200, F.lit(True)), "status")
              .when(~F.coalesce(is_json(body), F.lit(False)), "unparsable")
              .otherwise("shape"))
    return (payloads.where(~valid)
            .select("payload_id", "entity", "endpoint", "pulled_at", "http_status",
                    reason.alias("reason")))


def traffic_weekly(clones: DataFrame, views: DataFrame) -> DataFrame:
    """Weekly clones and views per repository (Sunday weeks), 0 where absent."""
    zero = F.lit(0).cast("bigint")
    c = clones.select("repo", week_start_sunday(F.to_date("timestamp")).alias("week"),
                      F.col("clone_count").alias("clones"),
                      F.col("unique_clone_count").alias("unique_clones"),
                      zero.alias("views"), zero.alias("unique_views"))
    v = views.select("repo", week_start_sunday(F.to_date("timestamp")).alias("week"),
                     zero.alias("clones"), zero.alias("unique_clones"),
                     F.col("views_count").alias("views"),
                     F.col("unique_view_count").alias("unique_views"))
    return (c.unionByName(v).groupBy("repo", "week")
            .agg(*[F.coalesce(F.sum(x), zero).alias(x)
                   for x in ("clones", "unique_clones", "views", "unique_views")]))


def star_history(stars: DataFrame) -> DataFrame:
    """New and cumulative stars per repository and day."""
    daily = (stars.withColumn("day", F.to_date(parse_iso_instant(F.col("starred_at"))))
             .where(F.col("day").isNotNull())
             .groupBy("repo", "day").agg(F.count(F.lit(1)).alias("new_stars")))
    w = (Window.partitionBy("repo").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_stars", F.sum("new_stars").over(w))


def new_followers(payloads: DataFrame, run_date) -> tuple[DataFrame, DataFrame]:
    """Stars of the day before ``run_date`` and forks of the last full week (from Monday)."""
    run_date = as_date(run_date)
    monday = run_date - dt.timedelta(days=run_date.weekday())

    def between(rows: DataFrame, kind: str, name: str, text: str, start, end) -> DataFrame:
        happened = parse_iso_instant(F.col(text))
        return (rows.select("repo", F.lit(kind).alias("kind"), F.col(name).alias("name"),
                            happened.alias("happened_at"))
                .where((F.col("happened_at") >= F.lit(start).cast("timestamp"))
                       & (F.col("happened_at") < F.lit(end).cast("timestamp"))).distinct())

    return (between(stargazers(payloads, run_date), "star", "user_login", "starred_at",
                    run_date - dt.timedelta(days=1), run_date),
            between(forks(payloads, run_date), "fork", "full_name", "created_at",
                    monday - dt.timedelta(days=7), monday))


def overview(payloads: DataFrame, pull_date, clones: DataFrame, views: DataFrame,
             extra: Sequence[str] = ()) -> DataFrame:
    """One row per repository that was listed, pulled or named in ``extra``.

    A repository that no listing has is public if named in ``extra``, else private.
    """
    listed = (valid_payloads(payloads, "repositories")
              .select("pulled_at", F.inline(decode_repo_body("repositories", F.col("body"))))
              .where(F.col("full_name").isNotNull()).groupBy(F.col("full_name").alias("repo"))
              .agg(F.max(F.to_date("pulled_at")).alias("last_listed"),
                   F.max_by(F.coalesce("private", F.lit(False)), "pulled_at").alias("private")))
    pulled = payloads.where("endpoint <> 'repositories' AND http_status = 200").select(
        F.col("entity").alias("repo")).distinct()
    named = payloads.sparkSession.createDataFrame([(name, True) for name in extra], "repo string, named boolean")
    weeks = contributor_weeks(payloads, pull_date).groupBy("repo").agg(
        F.count_distinct(F.when(F.col("c") > 0, F.col("login"))).alias("contributors"),
        F.sum("c").alias("commits"))

    rows = listed
    for part in (pulled, named, weeks, clones, views,
                 stargazers(payloads, pull_date).groupBy("repo").agg(F.count(F.lit(1)).alias("stars")),
                 forks(payloads, pull_date).groupBy("repo").agg(F.count(F.lit(1)).alias("forks"))):
        rows = rows.unionByName(part, allowMissingColumns=True)
    private = F.coalesce(F.max("private"), F.max("named").isNull())
    return rows.groupBy("repo").agg(
        F.when(private, "private").otherwise("public").alias("privacy"),
        F.max("last_listed").alias("last_listed"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c)
          for c in ("stars", "forks", "contributors", "commits", "clones", "views")])


def contributor_leaderboard(weeks: DataFrame, pull_date, days: int = 84,
                            k: int = 5) -> DataFrame:
    """Top contributors per repository by commits over the weeks before a date."""
    end = as_date(pull_date)
    start = end - dt.timedelta(days=days)
    w = F.col("w")
    totals = (weeks.where(F.col("login").isNotNull()
                          & (w >= F.lit(start).cast("timestamp"))
                          & (w < F.lit(end).cast("timestamp")))
              .groupBy("repo", "login")
              .agg(F.sum("c").alias("commits"), F.sum("a").alias("additions"),
                   F.sum("d").alias("deletions")))
    return top_k(totals, ["repo"], [F.col("commits").desc(), F.col("login").asc()], k)


def weekly_commit_activity(commits: DataFrame) -> DataFrame:
    """Additions, deletions and commits per repository, author and Sunday week."""
    once = commits.select("sha", "repo", "author_login", "committed_at", "additions",
                          "deletions").distinct()
    return (once.withColumn("week", week_start_sunday(F.to_date("committed_at")))
            .groupBy("repo", "author_login", "week")
            .agg(F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions"),
                 F.count(F.lit(1)).alias("commits")))


def referrer_trend(payloads: DataFrame) -> DataFrame:
    """Each repository's referrer counts per daily snapshot against its previous snapshot.

    A snapshot is the latest valid referrers payload of a repository on a pull
    date.  ``previous_count_all`` is the referrer's count in the repository's
    previous snapshot: 0 when the referrer was not listed there, NULL when
    there is no earlier snapshot.  Windows run per repository over snapshot
    dates only, so they stay small however many referrers a repository has.
    """
    rows = valid_payloads(payloads, "referrers")
    w = Window.partitionBy("entity", "pulled_date").orderBy(F.col("pulled_at").desc(),
                                                            F.col("payload_id").desc())
    daily = rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    items = daily.select(F.col("entity").alias("repo"), F.col("pulled_date").alias("pull_date"),
                         F.inline(decode_repo_body("referrers", F.col("body"))))
    items = items.select("repo", "pull_date", "referrer",
                         F.col("count").alias("referrer_count_all"))
    dates = daily.select(F.col("entity").alias("repo"), F.col("pulled_date").alias("pull_date"))
    prev = dates.withColumn("previous_pull_date", F.lag("pull_date").over(
        Window.partitionBy("repo").orderBy("pull_date")))
    before = items.select("repo", F.col("pull_date").alias("previous_pull_date"), "referrer",
                          F.col("referrer_count_all").alias("_before"))
    joined = (items.join(prev, ["repo", "pull_date"])
              .join(before, ["repo", "previous_pull_date", "referrer"], "left"))
    previous = F.when(F.col("previous_pull_date").isNotNull(), F.coalesce("_before", F.lit(0)))
    return joined.select("repo", "pull_date", "referrer", "referrer_count_all",
                         "previous_pull_date", previous.cast("bigint").alias("previous_count_all"),
                         (F.col("referrer_count_all") - previous).cast("bigint").alias("change"))


def privacy_periods(payloads: DataFrame) -> DataFrame:
    """Times over which each repository was listed with one privacy: ``since`` to before ``until``.

    A period lasts until a listing that says otherwise, the last one without end, so
    a repository has as many periods as changes, however often it is listed.
    """
    listed = (valid_payloads(payloads, "repositories")
              .select("pulled_at", F.inline(decode_repo_body("repositories", F.col("body"))))
              .where(F.col("full_name").isNotNull())
              .groupBy(F.col("full_name").alias("repo"), F.col("pulled_at").alias("since"))
              .agg(F.max(F.when(F.col("private"), "private").otherwise("public")).alias("privacy")))
    order = Window.partitionBy("repo").orderBy("since")
    changes = listed.withColumn("_last", F.lag("privacy").over(order)).where(
        F.col("_last").isNull() | (F.col("_last") != F.col("privacy")))
    return changes.select("repo", "privacy", "since", F.lead("since").over(order).alias("until"),
                          F.col("_last").isNull().alias("first"))


def commit_privacy(commits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Whether each commit's repository was private when the commit was made.

    The last listing before the commit decides (``basis`` is ``listed``).  Commits from
    before the first listing take that one (``first_listing``); repositories that no
    listing has keep a null privacy (``unlisted``).
    """
    periods = privacy_periods(payloads)
    made = F.col("committed_at")
    inside = ((F.col("c.repo") == F.col("p.repo")) & (F.col("first") | (made >= F.col("since")))
              & (F.col("until").isNull() | (made < F.col("until"))))
    return commits.alias("c").join(periods.alias("p"), inside, "left").select(
        "sha", "c.repo", "author_login", "committed_at", "privacy",
        F.when(F.col("p.repo").isNull(), "unlisted").when(made < F.col("since"), "first_listing")
        .otherwise("listed").alias("basis"))
