"""Reference SQL (DuckDB) for the reports on service load and for commit privacy."""

from __future__ import annotations

from footfall.plans.oracles import _is_ipv4


def _log(service: str) -> str:
    return f"""SELECT DISTINCT '{service}' AS service, insertId AS id, timezone('UTC', "timestamp") AS t,
       httpRequest.remoteIp AS ip, httpRequest.userAgent AS agent FROM {service}_log"""


#: Requests of the request logs, and of all five services.
_LOGS = " UNION ALL ".join(_log(service) for service in ("portal", "viewer", "api"))
_REQUESTS = f"""q AS ({_LOGS} UNION ALL
  SELECT DISTINCT 'gcs', s_request_id, timezone('UTC', "time"), c_ip, cs_user_agent FROM storage_log UNION ALL
  SELECT DISTINCT 's3', request_id, timezone('UTC', "time"), remote_ip, user_agent FROM s3_log)"""

PEAK_VISITS_HOURLY_SQL = f"""
WITH q AS ({_LOGS}),
g AS (SELECT service, ip, t, coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTE, true) AS starts FROM q
      WHERE trim(ip, ' ') <> '' WINDOW w AS (PARTITION BY service, ip ORDER BY t, id)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY service, ip ORDER BY t ROWS UNBOUNDED PRECEDING)
             AS visit FROM g),
v AS (SELECT service, min(t) AS a, max(t) AS b FROM n GROUP BY service, ip, visit),
h AS (SELECT service, unnest(generate_series(date_trunc('hour', min(a)), date_trunc('hour', max(b)),
                                             INTERVAL 1 HOUR)) AS hour FROM v GROUP BY service),
i AS (SELECT service, hour, hour AS moment FROM h UNION SELECT service, date_trunc('hour', a), a FROM v),
o AS (SELECT i.service, hour, moment, count(a) AS n FROM i LEFT JOIN v ON i.service = v.service AND moment BETWEEN a AND b
      GROUP BY ALL),
p AS (SELECT service, hour, max(n) AS peak_visits, arg_min(moment, (-n, moment)) AS moment FROM o GROUP BY ALL),
s AS (SELECT service, date_trunc('hour', a) AS hour, count(*) AS visits_started FROM v GROUP BY ALL)
SELECT service, hour, coalesce(visits_started, 0) AS visits_started, peak_visits,
       CASE WHEN peak_visits > 0 THEN moment END AS peak_at
FROM p LEFT JOIN s USING (service, hour)
"""

ROBOT_TRAFFIC_DAILY_SQL = f"""
WITH {_REQUESTS},
d AS (SELECT *, CAST(t AS DATE) AS day, nullif(trim(ip, ' '), '') IS NOT NULL AS known FROM q),
r AS (SELECT day, ip, agent FROM d WHERE known GROUP BY ALL HAVING count(DISTINCT hour(t)) >= 20),
m AS (SELECT d.*, r.day IS NOT NULL OR coalesce(regexp_matches(d.agent, 'bot|crawl|spider|monitor', 'i'), false)
             AS robot
      FROM d LEFT JOIN r ON d.day = r.day AND d.ip = r.ip AND d.agent IS NOT DISTINCT FROM r.agent)
SELECT day, service, count(*) AS requests,
       count(DISTINCT (ip, agent)) FILTER (known) AS clients, count(*) FILTER (robot) AS robot_requests,
       count(DISTINCT (ip, agent)) FILTER (known AND robot) AS robot_clients
FROM m GROUP BY ALL
"""

UNUSUAL_DAYS_SQL = f"""
WITH {_REQUESTS},
c AS (SELECT service, CAST(t AS DATE) AS day, count(*) AS n FROM q GROUP BY ALL),
s AS (SELECT service, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM c GROUP BY service),
f AS (SELECT service, day, coalesce(n, 0) AS requests FROM s LEFT JOIN c USING (service, day)),
t AS (SELECT *, (SELECT median(g.requests) FROM f g WHERE g.service = f.service
                 AND g.day BETWEEN f.day - 3 AND f.day + 3) AS trend FROM f),
w AS (SELECT service, dayofweek(day) AS weekday, median(requests - trend) AS effect FROM t GROUP BY ALL),
e AS (SELECT t.*, trend + effect AS expected FROM t JOIN w ON t.service = w.service AND dayofweek(day) = weekday),
p AS (SELECT service, median(abs(requests - expected)) AS spread FROM e GROUP BY ALL)
SELECT service, day, requests, expected, spread, abs(requests - expected) > 5 * spread AS unusual
FROM e JOIN p USING (service)
"""

COMMIT_PRIVACY_SQL = """
WITH l AS (SELECT timezone('UTC', pulled_at) AS t, unnest(json_extract(body, '$[*]')) AS x FROM repo_payloads
           WHERE endpoint = 'repositories' AND http_status = 200 AND json_valid(body)),
p AS (SELECT x->>'full_name' AS repo, t,
             max(CASE WHEN CAST(x->>'private' AS BOOLEAN) THEN 'private' ELSE 'public' END) AS privacy
      FROM l GROUP BY ALL),
f AS (SELECT repo, arg_min(privacy, t) AS privacy FROM p GROUP BY ALL),
c AS (SELECT *, timezone('UTC', committed_at) AS made FROM repo_commits)
SELECT sha, c.repo, author_login, made AS committed_at, coalesce(p.privacy, f.privacy) AS privacy,
       CASE WHEN p.repo IS NOT NULL THEN 'listed' WHEN f.repo IS NOT NULL THEN 'first_listing'
            ELSE 'unlisted' END AS basis
FROM c ASOF LEFT JOIN p ON c.repo = p.repo AND made >= p.t LEFT JOIN f ON c.repo = f.repo
"""

_ON_TIME = 'receiveTimestamp <= "timestamp" + INTERVAL 1 HOUR'
API_USE_AFTER_LOGIN_SQL = f"""
WITH l AS (SELECT DISTINCT insertId, timezone('UTC', "timestamp") AS t, httpRequest.remoteIp AS ip FROM portal_log
           WHERE {_ON_TIME} AND {_is_ipv4('httpRequest.remoteIp')}
             AND (httpRequest.requestMethod = 'POST' AND httpRequest.requestUrl = '/accounts/login/'
                  OR httpRequest.requestMethod = 'GET'
                     AND starts_with(httpRequest.requestUrl, '/accounts/google/login/callback/'))),
a AS (SELECT DISTINCT insertId AS id, timezone('UTC', "timestamp") AS c, httpRequest.remoteIp AS ip,
             regexp_extract(httpRequest.requestUrl, '^/v[0-9]+/([a-zA-Z_]+)', 1) AS route FROM api_log
      WHERE {_ON_TIME} AND httpRequest.status = 200 AND regexp_matches(httpRequest.requestUrl,
        '^/v[0-9]+/(about|versions|collections|analysis_results|attributes|cohorts|dicomMetadata|users)')),
k AS (SELECT *, CASE WHEN starts_with(route, 'about') THEN 'about' WHEN starts_with(route, 'cohorts') THEN 'cohorts'
                WHEN starts_with(route, 'dicomMetadata') THEN 'queries' WHEN starts_with(route, 'users') THEN 'users'
                ELSE 'dataModel' END AS category FROM a)
SELECT insertId, t AS "timestamp", l.ip AS remoteIp, count(*) AS api_calls, min(c) AS first_call_at,
       arg_min(category, (c, id)) AS first_category
FROM l JOIN k ON l.ip = k.ip AND c BETWEEN t AND t + INTERVAL 1 DAY GROUP BY ALL
"""

MANIFEST_DOWNLOADS_SQL = """
WITH m AS (SELECT DISTINCT insertId, timezone('UTC', "timestamp") AS t, httpRequest.remoteIp AS ip,
                  httpRequest.requestUrl AS url FROM portal_log
           WHERE receiveTimestamp <= "timestamp" + INTERVAL 1 DAY AND trim(httpRequest.remoteIp, ' ') <> ''
             AND regexp_matches(httpRequest.requestUrl, '^[^/]*/[^/]*/download_manifest/', 's')
             AND contains(httpRequest.requestUrl, '/cohorts/')),
f AS (SELECT DISTINCT 'gcs' AS cloud, s_request_id AS id, timezone('UTC', "time") AS f, c_ip AS ip, sc_bytes AS bytes
      FROM storage_log WHERE cs_method = 'GET' AND sc_status IN (200, 206) UNION ALL
      SELECT DISTINCT 's3', request_id, timezone('UTC', "time"), remote_ip, bytes_sent
      FROM s3_log WHERE operation = 'REST.GET.OBJECT' AND http_status IN ('200', '206'))
SELECT insertId, t AS "timestamp", m.ip AS remoteIp,
       coalesce(nullif(regexp_extract(url, '(?s)^.+?ids=([0-9]+)', 1), ''),
                nullif(regexp_extract(url, '(?s)^[^/]*/[^/]*/.*?/([0-9]+)', 1), '')) AS cohort_id,
       count(f) AS files, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS served_bytes, min(f) AS first_file_at
FROM m LEFT JOIN f ON m.ip = f.ip AND f BETWEEN t AND t + INTERVAL 24 HOUR GROUP BY ALL
"""

TRAFFIC_ORACLES = {
    "manifest_downloads_stream": MANIFEST_DOWNLOADS_SQL,
    "api_use_after_login_stream": API_USE_AFTER_LOGIN_SQL,
    "peak_visits_hourly": PEAK_VISITS_HOURLY_SQL,
    "robot_traffic_daily": ROBOT_TRAFFIC_DAILY_SQL,
    "unusual_days": UNUSUAL_DAYS_SQL,
    "commit_privacy": COMMIT_PRIVACY_SQL,
}
