"""Reference SQL (DuckDB dialect) for the jobs over landed API responses.

Bodies are read with DuckDB's JSON functions (``json_valid``, ``json_type``,
``json_extract``) instead of schema-driven parsing, as an independent
statement of what the repository and report jobs return.  Daily jobs use the
default day of the jobs, the latest UTC date of portal traffic; snapshots use
the pulls of the following day.
"""

from __future__ import annotations

from footfall.plans.oracles import AUDIENCE_FROM_HITS_SQL, RUN_DAY

PULL_DAY = f"({RUN_DAY} + 1)"


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def _valid(endpoint: str) -> str:
    """Usable responses of one endpoint, with their UTC pull date."""
    if endpoint in ("clones", "views"):
        shape = (f"json_type(body) = 'OBJECT' "
                 f"AND coalesce(json_type(body, '$.{endpoint}') = 'ARRAY', false)")
    else:
        shape = "json_type(body) = 'ARRAY'"
    return (f"(SELECT *, CAST({_utc('pulled_at')} AS DATE) AS pulled_date FROM repo_payloads "
            f"WHERE endpoint = '{endpoint}' AND http_status = 200 AND json_valid(body) "
            f"AND {shape})")


def _latest(rows: str) -> str:
    return (f"(SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY entity "
            f"ORDER BY pulled_at DESC, payload_id DESC) AS n FROM {rows}) WHERE n = 1)")


def _latest_day(rows: str, upto: str) -> str:
    return (f"(SELECT * FROM {rows} r WHERE pulled_date = (SELECT max(pulled_date) FROM {rows} q "
            f"WHERE q.entity = r.entity AND q.pulled_date <= {upto}))")


def _ts(text: str) -> str:
    return _utc(f"TRY_CAST({text} AS TIMESTAMPTZ)")


def _daily(endpoint: str, count_col: str, uniques_col: str) -> str:
    return f"""
WITH l AS {_latest(f"(SELECT * FROM {_valid(endpoint)} WHERE pulled_date = {PULL_DAY})")},
e AS (SELECT entity, pulled_at, unnest(json_extract(body, '$.{endpoint}[*]')) AS x FROM l)
SELECT entity AS repo, {_ts("x->>'timestamp'")} AS "timestamp",
       CAST(x->>'count' AS BIGINT) AS {count_col}, CAST(x->>'uniques' AS BIGINT) AS {uniques_col},
       {_utc('pulled_at')} AS timestamp_data_pulled
FROM e WHERE CAST({_ts("x->>'timestamp'")} AS DATE) = {RUN_DAY}
"""


def _history(endpoint: str, count_col: str, uniques_col: str) -> str:
    return f"""
WITH e AS (SELECT entity, pulled_at, pulled_date,
                  unnest(json_extract(body, '$.{endpoint}[*]')) AS x FROM {_valid(endpoint)}),
c AS (SELECT entity, pulled_at, CAST({_ts("x->>'timestamp'")} AS DATE) AS day,
             CAST(x->>'count' AS BIGINT) AS n, CAST(x->>'uniques' AS BIGINT) AS u
      FROM e WHERE CAST({_ts("x->>'timestamp'")} AS DATE) < pulled_date),
b AS (SELECT *, row_number() OVER (PARTITION BY entity, day ORDER BY pulled_at DESC) AS k FROM c)
SELECT entity AS repo, CAST(day AS TIMESTAMP) AS "timestamp", n AS {count_col},
       u AS {uniques_col}, {_utc('pulled_at')} AS timestamp_data_pulled
FROM b WHERE k = 1
"""


REPO_CLONES_SQL = _daily("clones", "clone_count", "unique_clone_count")
REPO_VIEWS_SQL = _daily("views", "views_count", "unique_view_count")
REPO_CLONES_BACKFILL_SQL = _history("clones", "clone_count", "unique_clone_count")
REPO_VIEWS_BACKFILL_SQL = _history("views", "views_count", "unique_view_count")


def _snapshot(endpoint: str, fields: str) -> str:
    return f"""
WITH l AS {_latest(f"(SELECT * FROM {_valid(endpoint)} WHERE pulled_date = {PULL_DAY})")},
e AS (SELECT entity, pulled_at, unnest(json_extract(body, '$[*]')) AS x FROM l)
SELECT entity AS repo, {fields}, {_utc('pulled_at')} AS timestamp_data_pulled FROM e
"""


REPO_TOP_REFERRERS_SQL = _snapshot(
    "referrers", "x->>'referrer' AS referrer, CAST(x->>'count' AS BIGINT) AS referrer_count_all, "
                 "CAST(x->>'uniques' AS BIGINT) AS referrer_count_unique")
REPO_TOP_PATHS_SQL = _snapshot(
    "paths", "x->>'path' AS path, x->>'title' AS title, "
             "CAST(x->>'count' AS BIGINT) AS paths_count_all, "
             "CAST(x->>'uniques' AS BIGINT) AS paths_count_unique")

REPO_CONTRIBUTOR_WEEKS_SQL = f"""
WITH l AS {_latest(f"(SELECT * FROM {_valid('contributors')} WHERE pulled_date <= {PULL_DAY})")},
e AS (SELECT entity, pulled_at, unnest(json_extract(body, '$[*]')) AS x FROM l),
k AS (SELECT entity, pulled_at, x,
             unnest(CASE WHEN coalesce(json_array_length(x, '$.weeks'), 0) = 0
                         THEN [NULL::JSON] ELSE json_extract(x, '$.weeks[*]') END) AS wk
      FROM e)
SELECT entity AS repo, {_utc("to_timestamp(CAST(wk->>'w' AS BIGINT))")} AS w,
       CAST(wk->>'a' AS BIGINT) AS a, CAST(wk->>'d' AS BIGINT) AS d, CAST(wk->>'c' AS BIGINT) AS c,
       x->'author'->>'login' AS login, x->'author'->>'html_url' AS html_url,
       x->'author'->>'type' AS type, CAST(x->'author'->>'site_admin' AS BOOLEAN) AS site_admin,
       {_utc('pulled_at')} AS timestamp_data_pulled
FROM k
"""

REPO_STARGAZERS_SQL = f"""
WITH p AS {_latest_day(_valid('stargazers'), PULL_DAY)},
e AS (SELECT entity, pulled_at, unnest(json_extract(body, '$[*]')) AS x FROM p)
SELECT entity AS repo, x->>'starred_at' AS starred_at, x->'user'->>'login' AS user_login,
       arg_max(x->'user'->>'html_url', pulled_at) AS user_html_url,
       arg_max(x->'user'->>'type', pulled_at) AS user_type,
       arg_max(CAST(x->'user'->>'site_admin' AS BOOLEAN), pulled_at) AS user_site_admin,
       {_utc('max(pulled_at)')} AS timestamp_data_pulled
FROM e GROUP BY entity, x->>'starred_at', x->'user'->>'login'
"""

REPO_FORKS_SQL = f"""
WITH p AS {_latest_day(_valid('forks'), PULL_DAY)},
e AS (SELECT entity, pulled_at, unnest(json_extract(body, '$[*]')) AS x FROM p)
SELECT entity AS repo, x->>'full_name' AS full_name,
       arg_max(CAST(x->>'private' AS BOOLEAN), (pulled_at, x->>'created_at')) AS private,
       arg_max(x->>'html_url', (pulled_at, x->>'created_at')) AS html_url,
       arg_max(CAST(x->>'fork' AS BOOLEAN), (pulled_at, x->>'created_at')) AS fork,
       arg_max(x->>'created_at', (pulled_at, x->>'created_at')) AS created_at,
       arg_max(x->'owner'->>'login', (pulled_at, x->>'created_at')) AS owner_login,
       arg_max(x->'owner'->>'html_url', (pulled_at, x->>'created_at')) AS owner_html_url,
       {_utc('max(pulled_at)')} AS timestamp_data_pulled
FROM e GROUP BY entity, x->>'full_name'
"""

REPOSITORIES_SQL = f"""
WITH p AS {_latest_day(_valid('repositories'), PULL_DAY)},
e AS (SELECT entity, pulled_at, unnest(json_extract(body, '$[*]')) AS x FROM p)
SELECT x->>'full_name' AS repo, arg_max(entity, pulled_at) AS organization,
       CASE WHEN arg_max(CAST(x->>'private' AS BOOLEAN), pulled_at) THEN 'private'
            ELSE 'public' END AS privacy,
       {_utc('max(pulled_at)')} AS timestamp_data_pulled
FROM e WHERE x->>'full_name' IS NOT NULL GROUP BY x->>'full_name'
"""

REPO_REFERRER_TREND_SQL = f"""
WITH d AS (SELECT * EXCLUDE (n) FROM (
             SELECT *, row_number() OVER (PARTITION BY entity, pulled_date
                                          ORDER BY pulled_at DESC, payload_id DESC) AS n
             FROM {_valid('referrers')}) WHERE n = 1),
e AS (SELECT entity AS repo, pulled_date AS pull_date, x->>'referrer' AS referrer,
             CAST(x->>'count' AS BIGINT) AS c
      FROM (SELECT entity, pulled_date, unnest(json_extract(body, '$[*]')) AS x FROM d)),
p AS (SELECT entity AS repo, pulled_date AS pull_date,
             lag(pulled_date) OVER (PARTITION BY entity ORDER BY pulled_date) AS prev FROM d)
SELECT e.repo, e.pull_date, e.referrer, e.c AS referrer_count_all, p.prev AS previous_pull_date,
       CASE WHEN p.prev IS NOT NULL THEN coalesce(b.c, 0) END AS previous_count_all,
       e.c - CASE WHEN p.prev IS NOT NULL THEN coalesce(b.c, 0) END AS change
FROM e JOIN p ON e.repo = p.repo AND e.pull_date = p.pull_date
LEFT JOIN e b ON b.repo = e.repo AND b.pull_date = p.prev AND b.referrer = e.referrer
"""

REPO_TRAFFIC_WEEKLY_SQL = f"""
WITH c AS ({REPO_CLONES_BACKFILL_SQL}), v AS ({REPO_VIEWS_BACKFILL_SQL}),
u AS (SELECT repo, CAST("timestamp" AS DATE) AS d, clone_count AS c1, unique_clone_count AS c2,
             0 AS v1, 0 AS v2 FROM c
      UNION ALL
      SELECT repo, CAST("timestamp" AS DATE), 0, 0, views_count, unique_view_count FROM v)
SELECT repo, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week,
       CAST(sum(c1) AS BIGINT) AS clones, CAST(sum(c2) AS BIGINT) AS unique_clones,
       CAST(sum(v1) AS BIGINT) AS views, CAST(sum(v2) AS BIGINT) AS unique_views
FROM u GROUP BY ALL
"""

REPO_STAR_HISTORY_SQL = f"""
WITH s AS (SELECT repo, CAST({_ts('starred_at')} AS DATE) AS day FROM ({REPO_STARGAZERS_SQL})),
d AS (SELECT repo, day, count(*) AS new_stars FROM s WHERE day IS NOT NULL GROUP BY ALL)
SELECT repo, day, new_stars,
       CAST(sum(new_stars) OVER (PARTITION BY repo ORDER BY day) AS BIGINT) AS cumulative_stars
FROM d
"""

CONTRIBUTOR_LEADERBOARD_SQL = f"""
WITH w AS ({REPO_CONTRIBUTOR_WEEKS_SQL}),
t AS (SELECT repo, login, CAST(sum(c) AS BIGINT) AS commits, CAST(sum(a) AS BIGINT) AS additions,
             CAST(sum(d) AS BIGINT) AS deletions
      FROM w WHERE login IS NOT NULL
        AND w >= CAST({PULL_DAY} - 84 AS TIMESTAMP) AND w < CAST({PULL_DAY} AS TIMESTAMP)
      GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY repo ORDER BY commits DESC, login)
                     AS INTEGER) AS rank FROM t)
SELECT repo, rank, login, commits, additions, deletions FROM r WHERE rank <= 5
"""

# ----------------------------------------------------------------- reports


def _ga4_rows(report: str, dims: list[str], mets: list[str], integers: set[str],
              where: str) -> str:
    dim_cols = ", ".join(
        f"json_extract_string(r, '$.dimension_values[{i}].value') AS {d}"
        for i, d in enumerate(dims))
    met_cols = ", ".join(
        f"TRY_CAST(json_extract_string(r, '$.metric_values[{i}].value') AS DOUBLE) AS {m}"
        for i, m in enumerate(mets))
    typed = ", ".join(
        (f"CASE WHEN {m} = floor({m}) THEN CAST({m} AS BIGINT) END AS {m}" if m in integers
         else m) for m in mets)
    return f"""
l AS (SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, start_date
             ORDER BY pulled_at DESC, payload_id DESC) AS n
      FROM report_payloads WHERE api = 'ga4' AND report = '{report}' AND {where}) WHERE n = 1),
e AS (SELECT website, property_id,
             unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.rows[*]') END) AS r
      FROM l),
x AS (SELECT website, property_id, {dim_cols}, {met_cols} FROM e),
g AS (SELECT website, property_id, try_strptime(date, '%Y%m%d') AS date,
             {", ".join(d for d in dims if d != "date")}, {typed},
             averageSessionDuration * sessions AS totalSessionDuration
      FROM (SELECT * EXCLUDE (sessions), CASE WHEN sessions = floor(sessions)
                   THEN CAST(sessions AS BIGINT) END AS sessions FROM x))"""


_GA4_COUNTS = {"totalUsers", "newUsers", "engagedSessions", "screenPageViews"}
_AUD = ["totalUsers", "newUsers", "sessions", "engagedSessions", "screenPageViews",
        "averageSessionDuration"]
_DAY = f"start_date = {RUN_DAY}"

GA4_AUDIENCE_SQL = f"""
WITH {_ga4_rows('audience', ['date', 'country'], _AUD, _GA4_COUNTS, _DAY)}
SELECT website, property_id, date, country, totalUsers, newUsers, sessions, engagedSessions,
       screenPageViews, averageSessionDuration, totalSessionDuration FROM g
"""


def _long(source: str, keys: list[str], labels: list[tuple[str, str]], value: str,
          kpi: dict[str, str] | None = None) -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    sums = ", ".join(f"coalesce(sum(CAST({m} AS DOUBLE)), 0) AS {m}" for m, _ in labels)
    parts = []
    for m, label in labels:
        extra = f", '{kpi.get(label, 'unknown')}' AS kpi" if kpi is not None else ""
        parts.append(f"SELECT {', '.join(keys)}, '{label}' AS metric_name{extra}, "
                     f"{m} AS {value} FROM s")
    return (f"WITH s AS (SELECT {', '.join(keys)}, {sums} FROM ({source}) WHERE {present} "
            f"GROUP BY ALL) " + " UNION ALL ".join(parts))


GA4_AUDIENCE_SUMMARY_SQL = _long(
    GA4_AUDIENCE_SQL, ["website", "date"],
    [("totalUsers", "Total Users"), ("newUsers", "New Users"), ("sessions", "Sessions"),
     ("engagedSessions", "engagedSessions"), ("screenPageViews", "Screen Page Views"),
     ("totalSessionDuration", "totalSessionDuration")], "aggregate")

_GA4_ACQ_ROWS = f"""
WITH {_ga4_rows('acquisition', ['date', 'channelGrouping', 'sessionSource'], _AUD, _GA4_COUNTS,
                _DAY)}
SELECT * FROM g
"""
GA4_ACQUISITION_SUMMARY_SQL = _long(
    _GA4_ACQ_ROWS, ["website", "date", "channelGrouping", "sessionSource"],
    [("totalUsers", "Total Users"), ("newUsers", "New Users"), ("sessions", "Sessions"),
     ("engagedSessions", "Engaged Sessions"), ("screenPageViews", "Screen Page Views"),
     ("totalSessionDuration", "Total Session Duration")], "aggregates",
    {"Total Users": "acquisition", "New Users": "acquisition", "Sessions": "acquisition",
     "Engaged Sessions": "acquisition", "Screen Page Views": "behavior",
     "Total Session Duration": "behavior"})

_GA4_BEH_ROWS = f"""
WITH {_ga4_rows('behavior', ['date', 'pagePath', 'pageTitle'],
                ['screenPageViews', 'averageSessionDuration', 'sessions', 'engagedSessions'],
                _GA4_COUNTS, _DAY)}
SELECT * FROM g
"""
GA4_BEHAVIOR_SUMMARY_SQL = _long(
    _GA4_BEH_ROWS, ["website", "date", "pagePath", "pageTitle"],
    [("screenPageViews", "Screen Page Views"), ("totalSessionDuration", "Total Session Duration"),
     ("sessions", "Sessions"), ("engagedSessions", "Engaged Sessions")], "aggregates")


def _ua_rows(report: str, dims: list[str], mets: list[str]) -> str:
    dim_cols = ", ".join(f"json_extract_string(r, '$.dimensions[{i}]') AS {d}"
                         for i, d in enumerate(dims))
    met_cols = ", ".join(
        f"TRY_CAST(json_extract_string(r, '$.metrics[0].values[{i}]') AS DOUBLE) AS {m}"
        for i, m in enumerate(mets))
    rest = ", ".join(d for d in dims if d != "date")
    return f"""
WITH p AS (SELECT * FROM report_payloads q WHERE api = 'ua' AND report = '{report}'
           AND pulled_at = (SELECT max(pulled_at) FROM report_payloads z WHERE z.api = 'ua'
                            AND z.report = '{report}' AND z.property_id = q.property_id)),
o AS (SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, page
                                 ORDER BY payload_id) AS n FROM p) WHERE n = 1),
e AS (SELECT website, property_id,
             unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.reports[0].data.rows[*]')
                    END) AS r FROM o),
x AS (SELECT website, property_id AS viewId, {dim_cols}, {met_cols} FROM e)
SELECT website, viewId, try_strptime(date, '%Y%m%d') AS date, {rest}, {", ".join(mets)} FROM x
"""


UA_AUDIENCE_SQL = _ua_rows("audience", ["date", "country"],
                           ["sessions", "users", "newUsers", "pageviews", "session_Duration",
                            "bounces"])
UA_ACQUISITION_SQL = _ua_rows("acquisition",
                              ["date", "channelGrouping", "source_Medium", "source", "medium"],
                              ["users", "newUsers", "sessions", "bounces", "pageViews",
                               "sessionDuration"])
UA_BEHAVIOR_SQL = _ua_rows("behavior", ["date", "pagePath", "pageTitle"],
                           ["pageviews", "uniquePageviews", "exits", "bounces", "entrances",
                            "TimeOnPage", "sessions"])

UA_AUDIENCE_SUMMARY_SQL = _long(
    UA_AUDIENCE_SQL, ["website", "date"],
    [("sessions", "Sessions"), ("users", "Users"), ("newUsers", "New Users"),
     ("pageviews", "Pageviews"), ("session_Duration", "Session Duration"),
     ("bounces", "Bounces")], "aggregate")
UA_ACQUISITION_SUMMARY_SQL = _long(
    UA_ACQUISITION_SQL, ["website", "date", "channelGrouping", "source_Medium", "source", "medium"],
    [("sessions", "Sessions"), ("users", "Users"), ("newUsers", "New Users"),
     ("bounces", "Bounces"), ("pageViews", "Pageviews"), ("sessionDuration", "Session Duration")],
    "aggregates",
    {"Sessions": "acquisition", "Users": "acquisition", "New Users": "acquisition",
     "Bounces": "behavior", "Pageviews": "behavior", "Session Duration": "behavior"})
UA_BEHAVIOR_SUMMARY_SQL = _long(
    UA_BEHAVIOR_SQL, ["website", "date", "pagePath", "pageTitle"],
    [("pageviews", "Pageviews"), ("uniquePageviews", "Unique Pageviews"), ("exits", "Exits"),
     ("bounces", "Bounces"), ("entrances", "Entrances"), ("TimeOnPage", "Time on Page"),
     ("sessions", "Sessions")], "aggregates")

UA_ENGAGEMENT_RATIOS_SQL = f"""
WITH s AS (SELECT website, date, pagePath, pageTitle,
                  coalesce(sum(bounces), 0) AS b, coalesce(sum(sessions), 0) AS se,
                  coalesce(sum(exits), 0) AS ex, coalesce(sum(pageviews), 0) AS pv,
                  coalesce(sum(TimeOnPage), 0) AS top
           FROM ({UA_BEHAVIOR_SQL})
           WHERE website IS NOT NULL AND date IS NOT NULL AND pagePath IS NOT NULL
             AND pageTitle IS NOT NULL GROUP BY ALL)
SELECT website, date, pagePath, pageTitle,
       CASE WHEN se <> 0 THEN 100 * b / se END AS bounce_rate,
       CASE WHEN pv <> 0 THEN 100 * ex / pv END AS exit_rate,
       CASE WHEN pv - ex <> 0 THEN top / (pv - ex) END AS avg_time_on_page
FROM s
"""

_GA4_ALL_DAYS = f"""
WITH {_ga4_rows('audience', ['date', 'country'], _AUD, _GA4_COUNTS, 'true')}
SELECT * FROM g
"""
_GA4_SUMMARY_ALL_DAYS = _long(
    _GA4_ALL_DAYS, ["website", "date"],
    [("totalUsers", "Total Users"), ("newUsers", "New Users"), ("sessions", "Sessions"),
     ("screenPageViews", "Screen Page Views")], "aggregate")

AUDIENCE_CONTINUITY_SQL = f"""
SELECT website, date, 'ua' AS source,
       CASE metric_name WHEN 'Sessions' THEN 'sessions' WHEN 'Users' THEN 'users'
                        WHEN 'New Users' THEN 'new_users' WHEN 'Pageviews' THEN 'page_views' END
         AS metric, aggregate AS value
FROM ({UA_AUDIENCE_SUMMARY_SQL}) WHERE metric_name IN ('Sessions', 'Users', 'New Users', 'Pageviews')
UNION ALL
SELECT website, date, 'ga4',
       CASE metric_name WHEN 'Sessions' THEN 'sessions' WHEN 'Total Users' THEN 'users'
                        WHEN 'New Users' THEN 'new_users' WHEN 'Screen Page Views' THEN 'page_views'
       END, aggregate
FROM ({_GA4_SUMMARY_ALL_DAYS})
"""

GA4_VS_HITS_RECONCILIATION_SQL = f"""
WITH g AS (SELECT property_id, CAST(date AS DATE) AS day,
                  sum(totalUsers) AS users, sum(newUsers) AS new_users, sum(sessions) AS sessions,
                  sum(engagedSessions) AS engaged_sessions, sum(screenPageViews) AS page_views
           FROM ({_GA4_ALL_DAYS}) GROUP BY ALL),
h AS (SELECT property_id, session_date AS day,
             sum(totalUsers) AS users, sum(newUsers) AS new_users, sum(sessions) AS sessions,
             sum(engagedSessions) AS engaged_sessions, sum(screenPageViews) AS page_views
      FROM ({AUDIENCE_FROM_HITS_SQL}) GROUP BY ALL),
gl AS (UNPIVOT g ON users, new_users, sessions, engaged_sessions, page_views
       INTO NAME metric VALUE v),
hl AS (UNPIVOT h ON users, new_users, sessions, engaged_sessions, page_views
       INTO NAME metric VALUE v)
SELECT coalesce(gl.property_id, hl.property_id) AS property_id, coalesce(gl.day, hl.day) AS day,
       coalesce(gl.metric, hl.metric) AS metric, CAST(gl.v AS DOUBLE) AS ga4_value,
       CAST(hl.v AS DOUBLE) AS hits_value, CAST(hl.v AS DOUBLE) - CAST(gl.v AS DOUBLE) AS difference
FROM gl FULL OUTER JOIN hl
  ON gl.property_id = hl.property_id AND gl.day = hl.day AND gl.metric = hl.metric
"""

REPORT_PAYLOAD_REJECTS_SQL = """
WITH r AS (
  SELECT payload_id, api, property_id, report, start_date, pulled_at,
    CASE WHEN NOT json_valid(body) THEN 'unparsable'
         WHEN NOT coalesce(
                CASE api WHEN 'ga4' THEN json_type(body, '$.rows') = 'ARRAY'
                                         AND json_array_length(body, '$.rows') > 0
                         WHEN 'ua' THEN json_type(body, '$.reports[0].data.rows') = 'ARRAY'
                                        AND json_array_length(body, '$.reports[0].data.rows') > 0
                END, false) THEN 'no_rows'
         WHEN pulled_at < max(pulled_at) OVER (PARTITION BY api, property_id, report, start_date,
                                                            end_date, page) THEN 'superseded'
    END AS reason
  FROM report_payloads)
SELECT payload_id, api, property_id, report, start_date, timezone('UTC', pulled_at) AS pulled_at,
       reason
FROM r WHERE reason IS NOT NULL
"""

PAYLOAD_ORACLES = {
    "repositories": REPOSITORIES_SQL,
    "repo_clones": REPO_CLONES_SQL,
    "repo_views": REPO_VIEWS_SQL,
    "repo_clones_backfill": REPO_CLONES_BACKFILL_SQL,
    "repo_views_backfill": REPO_VIEWS_BACKFILL_SQL,
    "repo_top_referrers": REPO_TOP_REFERRERS_SQL,
    "repo_top_paths": REPO_TOP_PATHS_SQL,
    "repo_contributor_weeks": REPO_CONTRIBUTOR_WEEKS_SQL,
    "repo_stargazers": REPO_STARGAZERS_SQL,
    "repo_forks": REPO_FORKS_SQL,
    "repo_traffic_weekly": REPO_TRAFFIC_WEEKLY_SQL,
    "repo_referrer_trend": REPO_REFERRER_TREND_SQL,
    "repo_star_history": REPO_STAR_HISTORY_SQL,
    "contributor_leaderboard": CONTRIBUTOR_LEADERBOARD_SQL,
    "ga4_audience": GA4_AUDIENCE_SQL,
    "ga4_audience_summary": GA4_AUDIENCE_SUMMARY_SQL,
    "ga4_acquisition_summary": GA4_ACQUISITION_SUMMARY_SQL,
    "ga4_behavior_summary": GA4_BEHAVIOR_SUMMARY_SQL,
    "ua_audience": UA_AUDIENCE_SQL,
    "ua_acquisition": UA_ACQUISITION_SQL,
    "ua_behavior": UA_BEHAVIOR_SQL,
    "ua_audience_summary": UA_AUDIENCE_SUMMARY_SQL,
    "ua_acquisition_summary": UA_ACQUISITION_SUMMARY_SQL,
    "ua_behavior_summary": UA_BEHAVIOR_SUMMARY_SQL,
    "ua_engagement_ratios": UA_ENGAGEMENT_RATIOS_SQL,
    "audience_continuity": AUDIENCE_CONTINUITY_SQL,
    "report_payload_rejects": REPORT_PAYLOAD_REJECTS_SQL,
    "ga4_vs_hits_reconciliation": GA4_VS_HITS_RECONCILIATION_SQL,
}
