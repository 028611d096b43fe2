"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant computes one query's result over the input tables registered as
views under their own names.  The SQL is written independently of the Spark
plans -- address blocks are matched with integer division instead of shifts,
successors with SQL window functions, JSON with DuckDB's JSON functions -- so
that comparing the two catches mistakes in either.  Daily queries use the same
default day as the jobs: the latest UTC date of portal traffic.  Timestamps are
returned as UTC wall-clock values.
"""

from __future__ import annotations

# ------------------------------------------------------------------ fragments

RUN_DAY = "(SELECT max(CAST(timezone('UTC', \"timestamp\") AS DATE)) FROM portal_log)"


def _h(field: str, table: str = "") -> str:
    """A field of the ``httpRequest`` struct."""
    prefix = f"{table}." if table else ""
    return f"struct_extract({prefix}httpRequest, '{field}')"


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"


def _is_ipv4(e: str) -> str:
    return f"coalesce(regexp_full_match({e}, '{_IPV4}'), false)"


def _ip_long(e: str) -> str:
    parts = " + ".join(f"CAST(split_part({e}, '.', {i + 1}) AS BIGINT) * {256 ** (3 - i)}"
                       for i in range(4))
    return f"CASE WHEN {_is_ipv4(e)} THEN {parts} END"


def _block_match(ip_long: str, g: str = "g") -> str:
    """Block ``g`` matches the address: mask 9-32, prefix equal by integer division."""
    size = f"CAST(pow(2, 32 - {g}.mask) AS BIGINT)"
    return (f"{g}.mask BETWEEN 9 AND 32 AND {g}.network >= 0 "
            f"AND ({ip_long} // {size}) * {size} = {g}.network")


def _collapsed(rows: str, ip: str, names: dict[str, str] | None = None) -> str:
    """CTE text: ``geo_min(ip, <names>)`` over the distinct valid addresses of ``rows``."""
    names = names or {"country": "country_name", "state": "subdivision_1_name",
                      "city": "city_name"}
    mins = ", ".join(f"min(g.{src}) AS {out}" for out, src in names.items())
    return (f"geo_addr AS (SELECT DISTINCT {ip} AS ip, {_ip_long(ip)} AS ip_long FROM {rows} "
            f"WHERE {_is_ipv4(ip)}), "
            f"geo_min AS (SELECT a.ip, {mins} FROM geo_addr a JOIN geoip_blocks g "
            f"ON {_block_match('a.ip_long')} GROUP BY a.ip)")


def _per_block(rows: str, ip: str) -> str:
    """CTE text: ``geo_all(ip, country_name, city_name, postal_code)``, one row per match."""
    return (f"geo_addr AS (SELECT DISTINCT {ip} AS ip, {_ip_long(ip)} AS ip_long FROM {rows} "
            f"WHERE {_is_ipv4(ip)}), "
            f"geo_all AS (SELECT a.ip, g.country_name, g.city_name, g.postal_code "
            f"FROM geo_addr a JOIN geoip_blocks g ON {_block_match('a.ip_long')})")


# ----------------------------------------------------------------- access logs

LANDING_PAGE_VIEWS_SQL = f"""
WITH v AS (
  SELECT DISTINCT date_trunc('minute', {_utc('"timestamp"')}) AS rounded_to_minute,
         {_h('remoteIp')} AS remoteIp, {_h('requestUrl')} AS requestUrl
  FROM portal_log
  WHERE log_date = {RUN_DAY} AND {_h('requestUrl')} = '/' AND {_h('requestMethod')} = 'GET'
    AND {_is_ipv4(_h('remoteIp'))}),
{_collapsed('v', 'remoteIp')}
SELECT v.rounded_to_minute, v.remoteIp, v.requestUrl, m.country, m.state, m.city
FROM v LEFT JOIN geo_min m ON v.remoteIp = m.ip
"""

COHORTS_CREATED_SQL = f"""
WITH r AS (
  SELECT {_utc('"timestamp"')} AS ts, {_h('remoteIp')} AS remoteIp,
         {_h('requestUrl')} AS requestUrl, split_part({_h('requestUrl')}, '/', 3) AS seg
  FROM portal_log
  WHERE log_date = {RUN_DAY} AND contains({_h('requestUrl')}, '/cohorts/')
    AND length({_h('requestUrl')}) - length(replace({_h('requestUrl')}, '/', '')) = 3),
v AS (
  SELECT min(ts) AS firsttimestamp, remoteIp, requestUrl, seg AS cohort_id FROM r
  WHERE regexp_full_match(seg, '[+-]?[0-9]+') AND TRY_CAST(seg AS BIGINT) IS NOT NULL
    AND {_is_ipv4('remoteIp')}
  GROUP BY remoteIp, requestUrl, seg),
{_collapsed('v', 'remoteIp')}
SELECT v.firsttimestamp, v.remoteIp, v.requestUrl, v.cohort_id, m.country, m.state, m.city
FROM v LEFT JOIN geo_min m ON v.remoteIp = m.ip
"""

COHORTS_DOWNLOADED_SQL = f"""
WITH v AS (
  SELECT DISTINCT {_utc('"timestamp"')} AS "timestamp", {_h('remoteIp')} AS remoteIp,
         {_h('requestUrl')} AS requestUrl, {_h('responseSize')} AS responseSize
  FROM portal_log
  WHERE log_date = {RUN_DAY} AND contains({_h('requestUrl')}, '/cohorts/')
    AND length({_h('requestUrl')}) - length(replace({_h('requestUrl')}, '/', '')) >= 3
    AND split_part({_h('requestUrl')}, '/', 3) = 'download_manifest'
    AND {_is_ipv4(_h('remoteIp'))}),
w AS (
  SELECT *, coalesce(nullif(regexp_extract(requestUrl, '(?s)^.+?ids=([0-9]+)', 1), ''),
                     nullif(regexp_extract(requestUrl, '(?s)^[^/]*/[^/]*/.*?/([0-9]+)', 1), ''))
            AS cohort_id
  FROM v),
{_collapsed('w', 'remoteIp')}
SELECT w."timestamp", w.remoteIp, w.requestUrl, w.responseSize, w.cohort_id,
       m.country, m.state, m.city
FROM w LEFT JOIN geo_min m ON w.remoteIp = m.ip
"""

SEARCH_FILTERS_SQL = f"""
WITH u AS (
  SELECT {_utc('"timestamp"')} AS ts, {_h('requestUrl')} AS requestUrl,
         {_h('requestMethod')} AS requestMethod, {_h('remoteIp')} AS remoteIp,
         regexp_extract_all({_h('requestUrl')}, '([a-zA-Z_]+)=', 1) AS ks,
         regexp_extract_all({_h('requestUrl')}, '=([a-zA-Z0-9_\\-]+)', 1) AS vs
  FROM portal_log
  WHERE log_date = {RUN_DAY} AND starts_with({_h('requestUrl')}, '/explore/filters/?')
    AND {_is_ipv4(_h('remoteIp'))}),
p AS (
  SELECT DISTINCT ts, requestUrl, requestMethod, ks[i] AS filter_type, vs[i] AS filter_value,
         remoteIp
  FROM u, range(1, len(ks) + 1) AS t(i)),
{_collapsed('p', 'remoteIp')}
SELECT p.ts AS "timestamp", p.requestUrl, p.requestMethod, p.filter_type, p.filter_value,
       p.remoteIp, m.country, m.state, m.city
FROM p LEFT JOIN geo_min m ON p.remoteIp = m.ip
"""


def _logins(partition: str) -> str:
    return f"""
WITH c AS (
  SELECT {_utc('"timestamp"')} AS ts, {_h('remoteIp')} AS remoteIp,
         {_h('requestMethod')} AS requestMethod, {_h('requestUrl')} AS requestUrl
  FROM portal_log
  WHERE log_date = {RUN_DAY} AND {_is_ipv4(_h('remoteIp'))} AND (
        ({_h('requestMethod')} = 'GET' AND ({_h('requestUrl')} = '/explore/'
          OR starts_with({_h('requestUrl')}, '/cohorts/') OR starts_with({_h('requestUrl')}, '/users/')
          OR starts_with({_h('requestUrl')}, '/accounts/google/login/callback/')))
     OR ({_h('requestMethod')} = 'POST' AND {_h('requestUrl')} = '/accounts/login/'))),
n AS (
  SELECT *,
    lead(requestMethod) OVER w AS nm, lead(ts) OVER w AS nts, lead(requestUrl) OVER w AS nu
  FROM c WINDOW w AS (PARTITION BY {partition} ORDER BY ts, requestUrl, requestMethod)),
l AS (
  SELECT DISTINCT ts, remoteIp, requestMethod, nm, nts, requestUrl, nu,
    CAST(floor(epoch(nts)) AS BIGINT) - CAST(floor(epoch(ts)) AS BIGINT) AS latency
  FROM n
  WHERE ((requestMethod = 'POST' AND requestUrl = '/accounts/login/')
         OR (requestMethod = 'GET' AND starts_with(requestUrl, '/accounts/google/login/callback/')))
    AND nm = 'GET' AND (nu = '/explore/' OR starts_with(nu, '/cohorts/') OR starts_with(nu, '/users/'))
    AND CAST(floor(epoch(nts)) AS BIGINT) - CAST(floor(epoch(ts)) AS BIGINT) <= 3),
{_collapsed('l', 'remoteIp')}
SELECT l.ts AS "timestamp", l.remoteIp, m.country, m.state, m.city, l.requestMethod,
       l.nm AS leadingRowRequestMethod, l.nts AS leadingRowtimestamp, l.requestUrl,
       l.nu AS leadingRowrequestUrl, l.latency
FROM l LEFT JOIN geo_min m ON l.remoteIp = m.ip
"""


PORTAL_LOGINS_SQL = _logins("remoteIp, date_trunc('minute', ts)")
PORTAL_LOGINS_UNBUCKETED_SQL = _logins("remoteIp")

_HOST = "https://viewer.imaging.example.org"
VIEWER_HITS_SQL = f"""
WITH h AS (
  SELECT date_trunc('minute', {_utc('"timestamp"')}) AS rounded_to_minute,
         {_h('requestUrl')} AS requestUrl, {_h('status')} AS status,
         {_h('remoteIp')} AS remoteIp, {_h('referer')} AS referer,
         nullif(regexp_extract({_h('requestUrl')}, '([^=a-z/]+[0-9.])', 1), '') AS extracted_url,
         regexp_extract({_h('requestUrl')}, '([a-z]{{4,6}}/)', 1) AS kind,
         nullif(regexp_extract({_h('requestUrl')}, '/v([0-9]+)/', 1), '') AS ver
  FROM viewer_log
  WHERE log_date = {RUN_DAY} AND (starts_with({_h('requestUrl')}, '{_HOST}/viewer/')
     OR starts_with({_h('requestUrl')}, '{_HOST}/v3/viewer/')
     OR starts_with({_h('requestUrl')}, '{_HOST}/slim/studies/'))),
s AS (SELECT DISTINCT StudyInstanceUID, collection_name, submitter_case_id FROM study_meta),
d AS (
  SELECT DISTINCT h.rounded_to_minute,
    CASE h.kind WHEN 'slim/' THEN 'slim' WHEN 'viewer/' THEN 'ohif' END AS viewer_type,
    h.requestUrl, h.extracted_url,
    CASE h.kind WHEN 'slim/' THEN '{_HOST}/slim/studies/' || h.extracted_url
                WHEN 'viewer/' THEN '{_HOST}/v3/viewer/?StudyInstanceUIDs=' || h.extracted_url
    END AS generated_study_url,
    h.status, s.collection_name, s.StudyInstanceUID, s.submitter_case_id, h.remoteIp,
    CASE h.kind WHEN 'slim/' THEN 'slim'
                WHEN 'viewer/' THEN CASE WHEN h.ver IS NULL THEN 'ohif' ELSE 'ohif_v' || h.ver END
    END AS viewer_with_version,
    h.referer
  FROM h JOIN s ON h.extracted_url = s.StudyInstanceUID
  WHERE {_is_ipv4('h.remoteIp')}),
{_per_block('d', 'remoteIp')}
SELECT d.rounded_to_minute, d.viewer_type, d.requestUrl, d.extracted_url,
       d.generated_study_url, d.status, d.collection_name, d.StudyInstanceUID,
       d.submitter_case_id, d.remoteIp, g.country_name, g.city_name, g.postal_code,
       d.viewer_with_version
FROM d JOIN geo_all g ON d.remoteIp = g.ip
"""


def _api_rows(where: str) -> str:
    return f"""
a AS (
  SELECT {_utc('"timestamp"')} AS "timestamp", {_h('requestMethod')} AS requestMethod,
         {_h('status')} AS status, {_h('requestUrl')} AS requestUrl, {_h('remoteIp')} AS remoteIp,
    CASE WHEN regexp_matches({_h('requestUrl')}, '^/v[0-9]+/about') THEN 'about'
         WHEN regexp_matches({_h('requestUrl')},
              '^/v[0-9]+/(versions|collections|analysis_results|attributes)') THEN 'dataModel'
         WHEN regexp_matches({_h('requestUrl')}, '^/v[0-9]+/cohorts') THEN 'cohorts'
         WHEN regexp_matches({_h('requestUrl')}, '^/v[0-9]+/dicomMetadata') THEN 'queries'
         WHEN regexp_matches({_h('requestUrl')}, '^/v[0-9]+/users') THEN 'users' END
      AS apiRequestCategory,
    CASE WHEN contains({_h('requestUrl')}, 'nextPage') THEN 'paginatedResult'
         ELSE 'notApplicable' END AS isPaginatedResult
  FROM api_log
  WHERE {where} {_h('status')} = 200 AND regexp_matches({_h('requestUrl')}, '^/v[0-9]+/')
    AND NOT regexp_matches({_h('requestUrl')}, '^/v[0-9]+/swagger')),
k AS (SELECT * FROM a WHERE apiRequestCategory IS NOT NULL)"""


API_CALLS_SQL = f"""
WITH {_api_rows(f"CAST({_utc(chr(34) + 'timestamp' + chr(34))} AS DATE) = {RUN_DAY} AND")},
{_per_block('k', 'remoteIp')}
SELECT k."timestamp", k.requestMethod, k.status, k.requestUrl, k.remoteIp,
       k.apiRequestCategory, k.isPaginatedResult, g.country_name, g.city_name, g.postal_code
FROM k LEFT JOIN geo_all g ON k.remoteIp = g.ip
"""

API_USAGE_DAILY_SQL = f"""
WITH {_api_rows("")}
SELECT CAST("timestamp" AS DATE) AS day, apiRequestCategory, count(*) AS calls,
       count(DISTINCT remoteIp) AS distinct_ips,
       count(*) FILTER (WHERE isPaginatedResult = 'paginatedResult') AS paginated
FROM k GROUP BY ALL
"""

BUCKET_ACCESS_SQL = f"""
WITH s AS (
  SELECT DISTINCT {_utc('"time"')} AS "time", sc_status, cs_method, sc_bytes, cs_bucket, cs_object,
         nullif(regexp_extract(cs_object, '(?s)^[^/]*/(.*)\\.dcm', 1), '') AS extracted_uri
  FROM storage_log
  WHERE CAST({_utc('"time"')} AS DATE) = {RUN_DAY} AND cs_object IS NOT NULL AND cs_object <> '')
SELECT DISTINCT s.*, f.collection_id, f.StudyDescription, f.StudyInstanceUID,
       f.SeriesInstanceUID, f.SOPInstanceUID, f.crdc_instance_uuid
FROM s JOIN dicom_files f
  ON f.collection_id IS NOT NULL
 AND (f.SOPInstanceUID = s.extracted_uri OR f.crdc_instance_uuid = s.extracted_uri)
"""

S3_MATCHES_CTE = f"""
d AS (
  SELECT *, nullif(regexp_extract(request_uri, '(?:^|/)([^/]*\\.dcm)(?:[^0-9A-Za-z_]|$)', 1), '')
            AS dicom_file_name
  FROM s3_log WHERE operation = 'REST.GET.OBJECT' AND http_status IN ('200', '206')),
f AS (SELECT *, regexp_extract(aws_url, '[^/]*$') AS file_name FROM dicom_files),
m AS (
  SELECT {_utc('d."time"')} AS "time", f.collection_id, f.StudyDescription, f.StudyInstanceUID,
         f.SeriesInstanceUID, f.SOPInstanceUID, f.Modality, d.bucket, d.remote_ip,
         d.http_status, d.operation, d.object_size, d.bytes_sent, d.dicom_file_name,
         d.request_uri
  FROM d JOIN f ON d.dicom_file_name = f.file_name)"""

S3_DOWNLOADS_SQL = f"""
WITH {S3_MATCHES_CTE},
{_per_block('m', 'remote_ip')}
SELECT m.*, g.country_name, g.city_name, g.postal_code
FROM m LEFT JOIN geo_all g ON m.remote_ip = g.ip
"""

COLLECTION_DOWNLOADS_DAILY_SQL = f"""
WITH {S3_MATCHES_CTE}
SELECT CAST("time" AS DATE) AS day, collection_id, count(*) AS downloads,
       CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes,
       count(DISTINCT remote_ip) AS distinct_ips, count(DISTINCT SeriesInstanceUID) AS series
FROM m GROUP BY ALL
"""

DOWNLOAD_GEO_SUMMARY_SQL = f"""
WITH {S3_MATCHES_CTE},
{_collapsed('m', 'remote_ip', {'country': 'country_name'})}
SELECT CAST(m."time" AS DATE) AS day, g.country, count(*) AS downloads,
       CAST(coalesce(sum(m.bytes_sent), 0) AS BIGINT) AS bytes
FROM m LEFT JOIN geo_min g ON m.remote_ip = g.ip GROUP BY ALL
"""


# ------------------------------------------------------------------- rollups

def _entries(log: str, name: str) -> str:
    return (f"SELECT '{name}' AS log_name, insertId, \"timestamp\", "
            f"any_value(log_date) AS log_date, any_value({_h('status')}) AS status, "
            f"any_value({_h('responseSize')}) AS responseSize, "
            f"any_value({_h('remoteIp')}) AS remoteIp "
            f"FROM {log} GROUP BY insertId, \"timestamp\"")


_ENTRIES = ("e AS (" + _entries("portal_log", "portal") + " UNION ALL "
            + _entries("viewer_log", "viewer") + " UNION ALL " + _entries("api_log", "api") + ")")

HTTP_STATUS_SUMMARY_SQL = f"""
WITH {_ENTRIES}
SELECT log_name, log_date,
  CASE WHEN status IS NULL THEN 'missing'
       WHEN status >= 100 AND status <= 599 THEN CAST(status // 100 AS VARCHAR) || 'xx'
       ELSE 'other' END AS status_class,
  count(*) AS requests, CAST(coalesce(sum(responseSize), 0) AS BIGINT) AS bytes
FROM e GROUP BY ALL
"""

TOP_CLIENT_IPS_SQL = f"""
WITH {_ENTRIES},
c AS (SELECT log_name, log_date, remoteIp, count(*) AS requests FROM e
      WHERE remoteIp IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY log_name, log_date
                     ORDER BY requests DESC, remoteIp) AS INTEGER) AS rank,
             sum(requests) OVER (PARTITION BY log_name, log_date) AS total FROM c)
SELECT log_name, log_date, rank, remoteIp, requests, requests / total AS share
FROM r WHERE rank <= 10
"""

EGRESS_BY_BUCKET_SQL = f"""
WITH g AS (
  SELECT 'gcs' AS cloud, cs_bucket AS bucket, {_utc('"time"')} AS t, sc_bytes AS bytes, c_ip AS ip
  FROM (SELECT *, row_number() OVER (PARTITION BY s_request_id) AS n FROM storage_log)
  WHERE n = 1 AND cs_method = 'GET' AND sc_status IN (200, 206)),
a AS (
  SELECT 's3' AS cloud, bucket, {_utc('"time"')} AS t, bytes_sent AS bytes, remote_ip AS ip
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id, "time") AS n FROM s3_log)
  WHERE n = 1 AND operation = 'REST.GET.OBJECT' AND http_status IN ('200', '206'))
SELECT cloud, bucket, CAST(t AS DATE) AS day, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, count(DISTINCT ip) AS distinct_ips
FROM (SELECT * FROM g UNION ALL SELECT * FROM a) GROUP BY ALL
"""

EGRESS_BY_COUNTRY_SQL = f"""
WITH g AS (
  SELECT 'gcs' AS cloud, {_utc('"time"')} AS t, sc_bytes AS bytes, c_ip AS ip
  FROM (SELECT DISTINCT * FROM storage_log)
  WHERE cs_method = 'GET' AND sc_status IN (200, 206)),
a AS (
  SELECT 's3' AS cloud, {_utc('"time"')} AS t, bytes_sent AS bytes, remote_ip AS ip
  FROM (SELECT DISTINCT * FROM s3_log)
  WHERE operation = 'REST.GET.OBJECT' AND http_status IN ('200', '206')),
u AS (SELECT * FROM g UNION ALL SELECT * FROM a),
{_collapsed('u', 'ip', {'country': 'country_name'})}
SELECT CAST(u.t AS DATE) AS day, u.cloud, m.country, count(*) AS requests,
       CAST(coalesce(sum(u.bytes), 0) AS BIGINT) AS bytes
FROM u LEFT JOIN geo_min m ON u.ip = m.ip GROUP BY ALL
"""

COLLECTION_DOWNLOADS_BY_COUNTRY_SQL = f"""
WITH g AS (
  SELECT {_utc('s."time"')} AS t, s.c_ip AS ip, s.sc_bytes AS bytes, f.collection_id
  FROM (SELECT *, nullif(regexp_extract(cs_object, '(?s)^[^/]*/(.*)\\.dcm', 1), '') AS k
        FROM (SELECT DISTINCT * FROM storage_log)
        WHERE cs_method = 'GET' AND sc_status IN (200, 206)) s
  JOIN dicom_files f ON f.SOPInstanceUID = s.k OR f.crdc_instance_uuid = s.k),
a AS (
  SELECT {_utc('d."time"')} AS t, d.remote_ip AS ip, d.bytes_sent AS bytes, f.collection_id
  FROM (SELECT *, nullif(regexp_extract(request_uri,
                  '(?:^|/)([^/]*\\.dcm)(?:[^0-9A-Za-z_]|$)', 1), '') AS n
        FROM (SELECT DISTINCT * FROM s3_log)
        WHERE operation = 'REST.GET.OBJECT' AND http_status IN ('200', '206')) d
  JOIN dicom_files f ON d.n = regexp_extract(f.aws_url, '[^/]*$')),
u AS (SELECT * FROM g UNION ALL SELECT * FROM a),
{_collapsed('u', 'ip', {'country': 'country_name'})}
SELECT CAST(u.t AS DATE) AS day, u.collection_id, m.country, count(*) AS downloads,
       CAST(coalesce(sum(u.bytes), 0) AS BIGINT) AS bytes
FROM u LEFT JOIN geo_min m ON u.ip = m.ip GROUP BY ALL
"""

API_ERRORS_DAILY_SQL = f"""
WITH a AS (
  SELECT CAST({_utc('"timestamp"')} AS DATE) AS day, {_h('status')} AS status,
         {_h('remoteIp')} AS remoteIp,
    CASE WHEN regexp_matches({_h('requestUrl')}, '^/v[0-9]+/about') THEN 'about'
         WHEN regexp_matches({_h('requestUrl')},
              '^/v[0-9]+/(versions|collections|analysis_results|attributes)') THEN 'dataModel'
         WHEN regexp_matches({_h('requestUrl')}, '^/v[0-9]+/cohorts') THEN 'cohorts'
         WHEN regexp_matches({_h('requestUrl')}, '^/v[0-9]+/dicomMetadata') THEN 'queries'
         WHEN regexp_matches({_h('requestUrl')}, '^/v[0-9]+/users') THEN 'users'
         ELSE 'other' END AS apiRequestCategory
  FROM api_log
  WHERE {_h('status')} BETWEEN 400 AND 599)
SELECT day, apiRequestCategory, status, count(*) AS requests,
       count(DISTINCT remoteIp) AS distinct_ips
FROM a GROUP BY ALL
"""

COHORTS_FIRST_SEEN_SQL = f"""
WITH r AS (
  SELECT {_utc('"timestamp"')} AS ts, {_h('remoteIp')} AS remoteIp,
         split_part({_h('requestUrl')}, '/', 3) AS seg
  FROM portal_log
  WHERE contains({_h('requestUrl')}, '/cohorts/')
    AND length({_h('requestUrl')}) - length(replace({_h('requestUrl')}, '/', '')) = 3)
SELECT seg AS cohort_id, min(ts) AS first_seen, count(*) AS hits,
       count(DISTINCT remoteIp) AS distinct_ips
FROM r WHERE regexp_full_match(seg, '[+-]?[0-9]+') AND TRY_CAST(seg AS BIGINT) IS NOT NULL
GROUP BY seg
"""

REQUEST_LOG_DEDUP_SQL = f"""
SELECT insertId, {_utc('"timestamp"')} AS "timestamp", any_value(log_date) AS log_date,
       any_value({_h('requestMethod')}) AS requestMethod,
       any_value({_h('requestUrl')}) AS requestUrl, any_value({_h('status')}) AS status,
       any_value({_h('remoteIp')}) AS remoteIp, count(*) AS copies
FROM portal_log GROUP BY insertId, "timestamp"
"""

_ADDRESSES = (f"ad AS (SELECT DISTINCT ip FROM ("
              f"SELECT {_h('remoteIp')} AS ip FROM portal_log UNION ALL "
              f"SELECT {_h('remoteIp')} FROM viewer_log UNION ALL "
              f"SELECT {_h('remoteIp')} FROM api_log) WHERE ip IS NOT NULL), "
              f"al AS (SELECT ip, {_ip_long('ip')} AS ip_long FROM ad)")

IP_GEOLOCATION_SQL = f"""
WITH {_ADDRESSES}
SELECT al.ip AS remoteIp, al.ip_long, g.network, g.mask, g.country_name, g.subdivision_1_name,
       g.city_name, g.postal_code
FROM al LEFT JOIN geoip_blocks g ON al.ip_long IS NOT NULL AND {_block_match('al.ip_long')}
"""

LONGEST_PREFIX_GEOLOCATION_SQL = f"""
WITH {_ADDRESSES},
m AS (SELECT al.ip, g.*, row_number() OVER (PARTITION BY al.ip ORDER BY g.mask DESC) AS n
      FROM al JOIN geoip_blocks g ON {_block_match('al.ip_long')})
SELECT al.ip AS remoteIp, m.network, m.mask, m.country_name, m.subdivision_1_name,
       m.city_name, m.postal_code
FROM al LEFT JOIN m ON al.ip = m.ip AND m.n = 1
WHERE al.ip_long IS NOT NULL
"""

GEO_BLOCKS_CHECK_SQL = """
WITH b AS (SELECT DISTINCT network, mask FROM geoip_blocks),
ok AS (
  SELECT network, mask,
         (network // CAST(pow(2, 32 - mask) AS BIGINT)) * CAST(pow(2, 32 - mask) AS BIGINT) AS lo,
         (network // CAST(pow(2, 32 - mask) AS BIGINT)) * CAST(pow(2, 32 - mask) AS BIGINT)
           + CAST(pow(2, 32 - mask) AS BIGINT) - 1 AS hi
  FROM b WHERE network BETWEEN 0 AND 4294967295 AND mask BETWEEN 0 AND 32)
SELECT network, mask, 'range' AS problem FROM b
 WHERE NOT (network BETWEEN 0 AND 4294967295 AND mask BETWEEN 0 AND 32)
UNION ALL SELECT network, mask, 'unreachable' FROM ok WHERE mask NOT BETWEEN 9 AND 32
UNION ALL SELECT network, mask, 'misaligned' FROM ok WHERE lo <> network
UNION ALL SELECT DISTINCT x.network, x.mask, 'overlap' FROM ok x JOIN ok y
  ON (x.network, x.mask) <> (y.network, y.mask) AND x.lo <= y.hi AND y.lo <= x.hi
"""

COHORT_ACTIVITY_DAILY_SQL = f"""
WITH o AS (SELECT cohort_id, remoteIp FROM ({COHORTS_CREATED_SQL})),
d AS (SELECT cohort_id, remoteIp FROM ({COHORTS_DOWNLOADED_SQL}) WHERE cohort_id IS NOT NULL),
ids AS (SELECT cohort_id FROM o UNION SELECT cohort_id FROM d)
SELECT ids.cohort_id,
  (SELECT count(DISTINCT remoteIp) FROM o WHERE o.cohort_id = ids.cohort_id) AS opened_ips,
  (SELECT count(*) FROM d WHERE d.cohort_id = ids.cohort_id) AS downloads,
  (SELECT count(DISTINCT remoteIp) FROM d WHERE d.cohort_id = ids.cohort_id) AS download_ips
FROM ids
"""

LOGIN_COUNTS_DAILY_SQL = f"""
SELECT CASE WHEN requestMethod = 'POST' AND requestUrl = '/accounts/login/' THEN 'password'
            ELSE 'google' END AS login_method,
       country, count(*) AS logins, count(DISTINCT remoteIp) AS distinct_ips
FROM ({PORTAL_LOGINS_SQL}) GROUP BY ALL
"""

SEARCH_FILTER_POPULARITY_SQL = f"""
SELECT filter_type, filter_value, count(*) AS uses, count(DISTINCT remoteIp) AS distinct_ips,
       count(DISTINCT requestUrl) AS distinct_urls
FROM ({SEARCH_FILTERS_SQL}) GROUP BY ALL
"""

VIEWER_TOP_STUDIES_SQL = f"""
WITH h AS (SELECT collection_name, StudyInstanceUID, count(*) AS hits FROM (
             SELECT DISTINCT collection_name, StudyInstanceUID, rounded_to_minute, remoteIp,
                    requestUrl FROM ({VIEWER_HITS_SQL})) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY collection_name
                     ORDER BY hits DESC, StudyInstanceUID) AS INTEGER) AS rank FROM h)
SELECT collection_name, rank, StudyInstanceUID, hits FROM r WHERE rank <= 10
"""

BUCKET_COLLECTION_DAILY_SQL = f"""
SELECT collection_id, count(*) AS accesses, CAST(coalesce(sum(sc_bytes), 0) AS BIGINT) AS bytes,
       count(DISTINCT cs_object) AS objects, count(DISTINCT StudyInstanceUID) AS studies
FROM ({BUCKET_ACCESS_SQL}) GROUP BY ALL
"""

SEARCH_FILTERS_PAIRS_SQL = f"""
WITH u AS (
  SELECT insertId, {_utc('"timestamp"')} AS "timestamp", {_h('remoteIp')} AS remoteIp,
         {_h('requestUrl')} AS requestUrl,
         string_split(substr({_h('requestUrl')}, strpos({_h('requestUrl')}, '?') + 1), '&') AS parts
  FROM portal_log
  WHERE log_date = {RUN_DAY} AND starts_with({_h('requestUrl')}, '/explore/filters/?')),
p AS (SELECT u.*, CAST(i AS INTEGER) AS position, parts[i] AS piece
      FROM u, range(1, len(parts) + 1) AS t(i))
SELECT insertId, "timestamp", remoteIp, requestUrl, position,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1)
            ELSE piece END AS filter_type,
       CASE WHEN strpos(piece, '=') > 0 AND length(piece) > strpos(piece, '=')
            THEN substr(piece, strpos(piece, '=') + 1) END AS filter_value
FROM p WHERE length(piece) > 0
"""

VIEWER_SESSIONS_SQL = f"""
WITH h AS (
  SELECT DISTINCT insertId, "timestamp", {_h('remoteIp')} AS remoteIp,
         nullif(regexp_extract({_h('requestUrl')}, '([^=a-z/]+[0-9.])', 1), '') AS study
  FROM viewer_log
  WHERE {_h('remoteIp')} IS NOT NULL AND (starts_with({_h('requestUrl')}, '{_HOST}/viewer/')
     OR starts_with({_h('requestUrl')}, '{_HOST}/v3/viewer/')
     OR starts_with({_h('requestUrl')}, '{_HOST}/slim/studies/'))),
g AS (SELECT *, CASE WHEN epoch("timestamp") - epoch(lag("timestamp") OVER w) <= 1800
                     THEN 0 ELSE 1 END AS s
      FROM h WINDOW w AS (PARTITION BY remoteIp ORDER BY "timestamp", insertId)),
n AS (SELECT *, sum(s) OVER (PARTITION BY remoteIp ORDER BY "timestamp", insertId
                             ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT remoteIp, {_utc('min("timestamp")')} AS session_start,
       {_utc('max("timestamp")')} AS session_end,
       CAST({_utc('min("timestamp")')} AS DATE) AS session_date, count(*) AS hits,
       count(DISTINCT study) AS studies,
       epoch(max("timestamp")) - epoch(min("timestamp")) AS duration_seconds
FROM n GROUP BY remoteIp, k
"""

# -------------------------------------------------------------------- hits

_UNIQUE_HITS = """uh AS (SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY hit_id) AS n FROM page_hits) WHERE n = 1)"""

DAILY_PAGE_TRAFFIC_SQL = f"""
WITH {_UNIQUE_HITS}
SELECT property_id, page_path, CAST({_utc('hit_time')} AS DATE) AS day, count(*) AS views,
       count(DISTINCT client_id) AS unique_visitors
FROM uh WHERE event_name = 'page_view' GROUP BY ALL
"""


def _top_14d(item: str) -> str:
    return f"""
WITH {_UNIQUE_HITS},
c AS (SELECT property_id, {item}, count(*) AS count, count(DISTINCT client_id) AS uniques
      FROM uh
      WHERE event_name = 'page_view' AND {item} IS NOT NULL
        AND CAST({_utc('hit_time')} AS DATE) BETWEEN {RUN_DAY} - 13 AND {RUN_DAY}
      GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY property_id
                     ORDER BY count DESC, {item}) AS INTEGER) AS rank FROM c)
SELECT property_id, rank, {item}, count, uniques FROM r WHERE rank <= 10
"""


TOP_REFERRERS_14D_SQL = _top_14d("page_referrer")
TOP_PAGES_14D_SQL = _top_14d("page_path")

_SESSION_HITS = f"""{_UNIQUE_HITS},
g AS (SELECT *, {_utc('hit_time')} AS t,
        CASE WHEN lag(hit_time) OVER (PARTITION BY property_id, client_id ORDER BY hit_time, hit_id)
                  IS NULL
               OR epoch(hit_time) - epoch(lag(hit_time) OVER (PARTITION BY property_id, client_id
                                                ORDER BY hit_time, hit_id)) > 1800
             THEN 1 ELSE 0 END AS is_start
      FROM uh),
sh AS (SELECT *, sum(is_start) OVER (PARTITION BY property_id, client_id ORDER BY hit_time, hit_id
                                     ROWS UNBOUNDED PRECEDING) AS sn FROM g)"""

SESSIONS_SQL = f"""
WITH {_SESSION_HITS},
s AS (
  SELECT property_id, client_id, sn, min(t) AS session_start, max(t) AS session_end,
         count(*) AS hits, count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
         arg_min_null(page_path, (hit_time, hit_id)) AS landing_page,
         arg_min_null(traffic_source, (hit_time, hit_id)) AS source,
         arg_min_null(traffic_medium, (hit_time, hit_id)) AS medium,
         arg_min_null(country, (hit_time, hit_id)) AS country
  FROM sh GROUP BY property_id, client_id, sn)
SELECT property_id, client_id, session_start, session_end,
       CAST(session_start AS DATE) AS session_date, hits, page_views,
       epoch(session_end) - epoch(session_start) AS duration_seconds,
       (epoch(session_end) - epoch(session_start) > 10 OR page_views >= 2) AS engaged,
       page_views = 1 AS bounce, landing_page, source, medium, country, sn = 1 AS is_new_user
FROM s
"""

AUDIENCE_FROM_HITS_SQL = f"""
SELECT property_id, session_date, country, count(DISTINCT client_id) AS totalUsers,
       count(DISTINCT client_id) FILTER (WHERE is_new_user) AS newUsers, count(*) AS sessions,
       count(*) FILTER (WHERE engaged) AS engagedSessions,
       count(*) FILTER (WHERE bounce) AS bounces,
       CAST(sum(page_views) AS BIGINT) AS screenPageViews,
       avg(duration_seconds) AS averageSessionDuration,
       sum(duration_seconds) AS totalSessionDuration
FROM ({SESSIONS_SQL}) GROUP BY ALL
"""

ACQUISITION_FROM_HITS_SQL = f"""
SELECT property_id, session_date,
       CASE WHEN medium = 'organic' THEN 'Organic Search'
            WHEN source = '(direct)' OR medium = '(none)' THEN 'Direct'
            WHEN medium = 'referral' THEN 'Referral'
            WHEN medium = 'email' THEN 'Email'
            ELSE 'Unassigned' END AS channelGrouping,
       source, medium, count(DISTINCT client_id) AS totalUsers,
       count(DISTINCT client_id) FILTER (WHERE is_new_user) AS newUsers, count(*) AS sessions,
       count(*) FILTER (WHERE engaged) AS engagedSessions,
       count(*) FILTER (WHERE bounce) AS bounces,
       CAST(sum(page_views) AS BIGINT) AS screenPageViews,
       avg(duration_seconds) AS averageSessionDuration,
       sum(duration_seconds) AS totalSessionDuration
FROM ({SESSIONS_SQL}) GROUP BY ALL
"""

BEHAVIOR_FROM_HITS_SQL = f"""
WITH {_SESSION_HITS},
st AS (SELECT property_id, client_id, sn, CAST(min(t) AS DATE) AS session_date
       FROM sh GROUP BY ALL),
v AS (SELECT sh.property_id, sh.client_id, sh.sn, st.session_date, page_path, page_title,
        hit_time, hit_id,
        lead(hit_time) OVER w AS next_time, lag(hit_id) OVER w AS prev_id,
        lead(hit_id) OVER w AS next_id
      FROM sh JOIN st USING (property_id, client_id, sn)
      WHERE event_name = 'page_view'
      WINDOW w AS (PARTITION BY sh.property_id, sh.client_id, sh.sn ORDER BY hit_time, hit_id))
SELECT property_id, session_date, page_path, page_title, count(*) AS pageviews,
       count(DISTINCT (client_id, sn)) AS uniquePageviews,
       count(*) FILTER (WHERE prev_id IS NULL) AS entrances,
       count(*) FILTER (WHERE next_id IS NULL) AS exits,
       count(*) FILTER (WHERE prev_id IS NULL AND next_id IS NULL) AS bounces,
       sum(coalesce(epoch(next_time) - epoch(hit_time), 0)) AS timeOnPage,
       count(DISTINCT (client_id, sn)) AS sessions
FROM v GROUP BY ALL
"""

# --------------------------------------------------------------- repositories

WEEKLY_COMMIT_ACTIVITY_SQL = f"""
WITH c AS (SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY sha) AS n FROM repo_commits) WHERE n = 1),
d AS (SELECT *, CAST({_utc('committed_at')} AS DATE) AS dd FROM c)
SELECT repo, author_login, CAST(dd - CAST(dayofweek(dd) AS INTEGER) AS DATE) AS week,
       CAST(sum(additions) AS BIGINT) AS additions, CAST(sum(deletions) AS BIGINT) AS deletions,
       count(*) AS commits
FROM d GROUP BY ALL
"""

REPO_PAYLOAD_REJECTS_SQL = """
SELECT payload_id, entity, endpoint, timezone('UTC', pulled_at) AS pulled_at, http_status,
  CASE WHEN http_status <> 200 THEN 'status'
       WHEN NOT json_valid(body) THEN 'unparsable'
       ELSE 'shape' END AS reason
FROM repo_payloads
WHERE http_status <> 200 OR NOT json_valid(body) OR NOT (
  CASE WHEN endpoint IN ('clones', 'views')
         THEN json_type(body) = 'OBJECT'
              AND coalesce(json_type(json_extract(body, '$.' || endpoint)) = 'ARRAY', false)
       WHEN endpoint IN ('repositories', 'referrers', 'paths', 'contributors', 'stargazers',
                         'forks')
         THEN json_type(body) = 'ARRAY'
       ELSE false END)
"""


_ORACLES = {
    "landing_page_views": LANDING_PAGE_VIEWS_SQL,
    "cohorts_created": COHORTS_CREATED_SQL,
    "cohorts_downloaded": COHORTS_DOWNLOADED_SQL,
    "search_filters": SEARCH_FILTERS_SQL,
    "portal_logins": PORTAL_LOGINS_SQL,
    "portal_logins_unbucketed": PORTAL_LOGINS_UNBUCKETED_SQL,
    "viewer_hits": VIEWER_HITS_SQL,
    "api_calls": API_CALLS_SQL,
    "api_usage_daily": API_USAGE_DAILY_SQL,
    "bucket_access": BUCKET_ACCESS_SQL,
    "s3_downloads": S3_DOWNLOADS_SQL,
    "collection_downloads_daily": COLLECTION_DOWNLOADS_DAILY_SQL,
    "download_geo_summary": DOWNLOAD_GEO_SUMMARY_SQL,
    "http_status_summary": HTTP_STATUS_SUMMARY_SQL,
    "top_client_ips": TOP_CLIENT_IPS_SQL,
    "egress_by_bucket": EGRESS_BY_BUCKET_SQL,
    "cohorts_first_seen": COHORTS_FIRST_SEEN_SQL,
    "request_log_dedup": REQUEST_LOG_DEDUP_SQL,
    "ip_geolocation": IP_GEOLOCATION_SQL,
    "longest_prefix_geolocation": LONGEST_PREFIX_GEOLOCATION_SQL,
    "geo_blocks_check": GEO_BLOCKS_CHECK_SQL,
    "egress_by_country": EGRESS_BY_COUNTRY_SQL,
    "api_errors_daily": API_ERRORS_DAILY_SQL,
    "collection_downloads_by_country": COLLECTION_DOWNLOADS_BY_COUNTRY_SQL,
    "viewer_sessions": VIEWER_SESSIONS_SQL,
    "cohort_activity_daily": COHORT_ACTIVITY_DAILY_SQL,
    "login_counts_daily": LOGIN_COUNTS_DAILY_SQL,
    "search_filter_popularity": SEARCH_FILTER_POPULARITY_SQL,
    "viewer_top_studies": VIEWER_TOP_STUDIES_SQL,
    "bucket_collection_daily": BUCKET_COLLECTION_DAILY_SQL,
    "search_filters_pairs": SEARCH_FILTERS_PAIRS_SQL,
    "daily_page_traffic": DAILY_PAGE_TRAFFIC_SQL,
    "daily_traffic_stream": DAILY_PAGE_TRAFFIC_SQL,
    "top_referrers_14d": TOP_REFERRERS_14D_SQL,
    "top_pages_14d": TOP_PAGES_14D_SQL,
    "sessions": SESSIONS_SQL,
    "audience_from_hits": AUDIENCE_FROM_HITS_SQL,
    "acquisition_from_hits": ACQUISITION_FROM_HITS_SQL,
    "behavior_from_hits": BEHAVIOR_FROM_HITS_SQL,
    "weekly_commit_activity": WEEKLY_COMMIT_ACTIVITY_SQL,
    "repo_payload_rejects": REPO_PAYLOAD_REJECTS_SQL,
    "api_calls_incremental": None,
    "s3_downloads_incremental": S3_DOWNLOADS_SQL,
}


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL, for the queries SQL can state."""
    from footfall.plans.payload_oracles import PAYLOAD_ORACLES
    from footfall.plans.traffic_oracles import TRAFFIC_ORACLES
    from footfall.plans.usage_oracles import USAGE_ORACLES
    out = {name: sql for name, sql in _ORACLES.items() if sql}
    out["api_calls_incremental"] = API_CALLS_ALL_DAYS_SQL
    out.update(PAYLOAD_ORACLES)
    out.update(USAGE_ORACLES)
    out.update(TRAFFIC_ORACLES)
    return out


API_CALLS_ALL_DAYS_SQL = f"""
WITH {_api_rows("")},
{_per_block('k', 'remoteIp')}
SELECT k."timestamp", k.requestMethod, k.status, k.requestUrl, k.remoteIp,
       k.apiRequestCategory, k.isPaginatedResult, g.country_name, g.city_name, g.postal_code
FROM k LEFT JOIN geo_all g ON k.remoteIp = g.ip
"""
