"""Reference SQL (DuckDB) for the usage reports."""

from __future__ import annotations

_VIEWER = "https://viewer.imaging.example.org"

#: Study named by each viewer request, every log entry once.
_OPENINGS = f"""o AS (
  SELECT DISTINCT insertId, timezone('UTC', "timestamp") AS t, httpRequest.remoteIp AS ip,
         httpRequest.userAgent AS agent,
         regexp_extract(httpRequest.requestUrl, '([^=a-z/]+[0-9.])', 1) AS study
  FROM viewer_log
  WHERE starts_with(httpRequest.requestUrl, '{_VIEWER}/viewer/')
     OR starts_with(httpRequest.requestUrl, '{_VIEWER}/v3/viewer/')
     OR starts_with(httpRequest.requestUrl, '{_VIEWER}/slim/studies/'))"""

#: A row for each successful download and catalog instance it names.
_DOWNLOADS = """a AS (
  SELECT DISTINCT 's3' AS cloud, request_id AS id, timezone('UTC', "time") AS t, remote_ip AS ip,
         user_agent AS agent, bytes_sent AS bytes,
         regexp_extract(request_uri, '(?:^|/)([^/]*\\.dcm)(?:[^0-9A-Za-z_]|$)', 1) AS k
  FROM s3_log WHERE operation = 'REST.GET.OBJECT' AND http_status IN ('200', '206')),
g AS (
  SELECT DISTINCT 'gcs' AS cloud, s_request_id AS id, timezone('UTC', "time") AS t, c_ip AS ip,
         cs_user_agent AS agent, sc_bytes AS bytes,
         regexp_extract(cs_object, '(?s)^[^/]*/(.*)\\.dcm', 1) AS k
  FROM storage_log WHERE cs_method = 'GET' AND sc_status IN (200, 206)),
m AS (
  SELECT a.*, f.* FROM a JOIN dicom_files f ON k <> '' AND regexp_extract(aws_url, '[^/]*$') = k
  UNION ALL (
  SELECT g.*, f.* FROM g JOIN dicom_files f ON k <> '' AND f.SOPInstanceUID = k
  UNION
  SELECT g.*, f.* FROM g JOIN dicom_files f ON k <> '' AND f.crdc_instance_uuid = k))"""

COLLECTION_USAGE_SQL = f"""
WITH {_DOWNLOADS}, {_OPENINGS},
c AS (SELECT collection_id, count(*) AS instances, CAST(sum(instance_size) AS BIGINT) AS stored_bytes
      FROM dicom_files GROUP BY ALL),
r AS (SELECT DISTINCT collection_id, cloud, id, t, bytes FROM m),
d AS (SELECT collection_id, count(*) AS downloads, sum(bytes) AS served_bytes, max(t) AS last_download
      FROM r GROUP BY ALL),
i AS (SELECT collection_id, count(DISTINCT crdc_instance_uuid) AS n FROM m GROUP BY ALL),
v AS (SELECT collection_id, count(DISTINCT (insertId, t)) AS n
      FROM o JOIN dicom_files ON StudyInstanceUID = study GROUP BY ALL)
SELECT c.collection_id, instances, stored_bytes, coalesce(downloads, 0) AS downloads,
       CAST(coalesce(served_bytes, 0) AS BIGINT) AS served_bytes,
       coalesce(i.n, 0) AS downloaded_instances, last_download, coalesce(v.n, 0) AS study_views
FROM c LEFT JOIN d ON d.collection_id IS NOT DISTINCT FROM c.collection_id
LEFT JOIN i ON i.collection_id IS NOT DISTINCT FROM c.collection_id
LEFT JOIN v ON v.collection_id IS NOT DISTINCT FROM c.collection_id
"""

RELATED_COLLECTIONS_SQL = f"""
WITH {_DOWNLOADS},
u AS (SELECT DISTINCT ip, collection_id AS c FROM m WHERE trim(ip) <> '' AND collection_id IS NOT NULL),
n AS (SELECT c, count(*) AS n FROM u GROUP BY ALL),
p AS (SELECT x.c AS a, y.c AS b, count(*) AS both_use FROM u x JOIN u y ON x.ip = y.ip AND x.c <> y.c
      GROUP BY ALL),
s AS (SELECT a, b, both_use, both_use / (na.n + nb.n - both_use) AS similarity
      FROM p JOIN n na ON na.c = a JOIN n nb ON nb.c = b),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank FROM s)
SELECT a AS collection_id, rank, b AS related_collection_id, both_use AS shared_addresses, similarity
FROM k WHERE rank <= 10
"""

DATASET_USAGE_REPORT_SQL = f"""
WITH {_DOWNLOADS}, {_OPENINGS},
e AS (SELECT true AS got, ip, agent, t, crdc_instance_uuid AS target, SeriesInstanceUID AS series FROM m
      UNION ALL SELECT false, ip, agent, t, study, NULL FROM o),
l AS (SELECT *, min(t) OVER (PARTITION BY got, ip, agent, target ORDER BY t
                             RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING
                                       AND INTERVAL 30 SECOND FOLLOWING) AS again FROM e),
x AS (SELECT l.*, source_doi FROM l JOIN study_meta ON got AND SeriesInstanceUID = series
      UNION ALL
      SELECT l.*, source_doi FROM l JOIN (SELECT DISTINCT StudyInstanceUID, source_doi FROM study_meta)
        ON NOT got AND StudyInstanceUID = target)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, source_doi,
       count(*) FILTER (got) AS total_requests,
       count(DISTINCT (ip, agent, date_trunc('hour', t))) FILTER (got) AS unique_requests,
       count(*) AS total_investigations,
       count(DISTINCT (ip, agent, date_trunc('hour', t))) AS unique_investigations
FROM x WHERE again IS NULL AND source_doi IS NOT NULL GROUP BY ALL
"""

SEARCH_FILTER_ASSOCIATIONS_SQL = """
WITH s AS (SELECT DISTINCT insertId, "timestamp" AS t, httpRequest.requestUrl AS url FROM portal_log
           WHERE httpRequest.status = 200 AND starts_with(httpRequest.requestUrl, '/explore/filters/?')),
q AS (SELECT insertId, t, unnest(string_split(substr(url, instr(url, '?') + 1), '&')) AS piece FROM s),
p AS (SELECT DISTINCT insertId, t, string_split(piece, '=')[1] AS f FROM q WHERE piece <> ''),
n AS (SELECT f, count(*) AS n FROM p GROUP BY ALL),
b AS (SELECT x.f AS filter_a, y.f AS filter_b, count(*) AS searches_together
      FROM p x JOIN p y ON x.insertId = y.insertId AND x.t = y.t AND x.f <> y.f GROUP BY ALL),
w AS (SELECT count(*) AS searches FROM s)
SELECT filter_a, filter_b, searches_together, searches_together / na.n AS confidence,
       searches_together * searches / (na.n * nb.n) AS lift
FROM b JOIN n na ON na.f = filter_a JOIN n nb ON nb.f = filter_b CROSS JOIN w
WHERE searches_together * 50 >= searches
"""

VIEWER_STUDY_PATHS_SQL = f"""
WITH {_OPENINGS},
k AS (SELECT StudyInstanceUID AS study, min(collection_id) AS c FROM study_meta GROUP BY ALL),
h AS (SELECT DISTINCT ip, t, study, c FROM o JOIN k USING (study) WHERE trim(ip) <> ''),
s AS (SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTE, true) AS starts FROM h
      WINDOW w AS (PARTITION BY ip ORDER BY t, study)),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY ip ORDER BY t, study) AS visit FROM s),
n AS (SELECT *, lead(study) OVER w AS next_study, lead(c) OVER w AS next_c FROM v
      WINDOW w AS (PARTITION BY ip, visit ORDER BY t, study))
SELECT c AS from_collection, next_c AS to_collection, count(*) AS steps,
       count(DISTINCT (ip, visit)) AS visits, count(DISTINCT (study, next_study)) AS study_pairs
FROM n WHERE next_study <> study GROUP BY ALL
"""

VISITOR_RETENTION_WEEKLY_SQL = """
WITH d AS (SELECT property_id, client_id, CAST(timezone('UTC', hit_time) AS DATE) AS day FROM page_hits),
w AS (SELECT DISTINCT property_id, client_id, day - CAST(dayofweek(day) AS INTEGER) AS week FROM d),
f AS (SELECT property_id, client_id, min(week) AS first_week FROM w GROUP BY ALL),
l AS (SELECT property_id, max(week) AS last_week FROM w GROUP BY ALL),
c AS (SELECT property_id, first_week, count(*) AS visitors FROM f GROUP BY ALL),
g AS (SELECT c.*, CAST(unnest(range(0, (last_week - first_week) // 7 + 1)) AS INTEGER) AS weeks_later
      FROM c JOIN l USING (property_id)),
r AS (SELECT property_id, first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later,
             count(*) AS returned FROM f JOIN w USING (property_id, client_id) GROUP BY ALL)
SELECT property_id, first_week, weeks_later, visitors, coalesce(returned, 0) AS returned,
       coalesce(returned, 0) / visitors AS retention
FROM g LEFT JOIN r USING (property_id, first_week, weeks_later)
"""

UNMATCHED_DOWNLOADS_SQL = f"""
WITH {_DOWNLOADS},
b AS (SELECT DISTINCT request_id AS id, timezone('UTC', "time") AS t, bucket, key AS object FROM s3_log),
c AS (SELECT DISTINCT s_request_id AS id, cs_bucket AS bucket, cs_object AS object FROM storage_log),
r AS (SELECT a.*, bucket, object FROM a JOIN b USING (id, t) UNION ALL
      SELECT g.*, bucket, object FROM g JOIN c USING (id)),
h AS (SELECT cloud, id, t, max(collection_id) AS held, count(*) AS n FROM m GROUP BY ALL)
SELECT cloud, bucket, CASE WHEN coalesce(k, '') = '' THEN 'no_name' WHEN n IS NULL THEN 'unknown'
                           WHEN held IS NULL THEN 'no_collection' ELSE 'matched' END AS outcome,
       count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, count(DISTINCT object) AS objects,
       max(t) AS last_request
FROM r LEFT JOIN h USING (cloud, id, t) GROUP BY ALL
"""

SEARCH_TO_DOWNLOAD_SQL = f"""
WITH {_DOWNLOADS},
s AS (SELECT DISTINCT insertId, timezone('UTC', "timestamp") AS s, httpRequest.remoteIp AS ip,
             httpRequest.requestUrl AS url
      FROM portal_log WHERE httpRequest.status = 200 AND trim(httpRequest.remoteIp, ' ') <> ''
        AND starts_with(httpRequest.requestUrl, '/explore/filters/?')),
d AS (SELECT DISTINCT cloud, id, t, ip, bytes FROM m),
l AS (SELECT cloud, id, t, any_value(bytes) AS bytes, max((s, insertId)) AS last
      FROM d JOIN s ON d.ip = s.ip AND s <= t AND t <= s + INTERVAL 24 HOUR GROUP BY ALL),
c AS (SELECT last, count(*) AS downloads, coalesce(sum(bytes), 0) AS served_bytes FROM l GROUP BY ALL),
p AS (SELECT insertId, s, unnest(string_split(substr(url, instr(url, '?') + 1), '&')) AS piece FROM s),
f AS (SELECT DISTINCT insertId, s, split_part(piece, '=', 1) AS filter_type,
             CASE WHEN contains(piece, '=') THEN nullif(substr(piece, instr(piece, '=') + 1), '') END AS filter_value
      FROM p WHERE piece <> '')
SELECT filter_type, filter_value, count(*) AS searches, count(downloads) AS leading_searches,
       CAST(coalesce(sum(downloads), 0) AS BIGINT) AS downloads,
       CAST(coalesce(sum(served_bytes), 0) AS BIGINT) AS served_bytes
FROM f LEFT JOIN c ON last = (s, insertId) GROUP BY ALL
"""

USAGE_ORACLES = {
    "unmatched_downloads": UNMATCHED_DOWNLOADS_SQL,
    "search_to_download": SEARCH_TO_DOWNLOAD_SQL,
    "collection_usage": COLLECTION_USAGE_SQL,
    "related_collections": RELATED_COLLECTIONS_SQL,
    "dataset_usage_report": DATASET_USAGE_REPORT_SQL,
    "search_filter_associations": SEARCH_FILTER_ASSOCIATIONS_SQL,
    "viewer_study_paths": VIEWER_STUDY_PATHS_SQL,
    "visitor_retention_weekly": VISITOR_RETENTION_WEEKLY_SQL,
}
