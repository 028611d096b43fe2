"""Decoding of landed API responses.

A fetcher lands one row per response page -- the entity it asked about, the
endpoint, the pull time, the HTTP status and the raw body -- and these helpers
turn bodies into typed rows with ``from_json``.  The entity travels with its
own payload, so a failed fetch can never be attributed to another entity.

A response is usable only when it has the shape its endpoint promises.  Under
an array schema ``from_json`` turns an error object or ``{}`` into one all-NULL
element, so the shape is tested on the text (is it an array, does the object
carry the expected array) rather than on the parsed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPO_BODY_SCHEMAS = {
    "repositories": "array<struct<name:string,full_name:string,private:boolean>>",
    "clones": "struct<count:bigint,uniques:bigint,"
              "clones:array<struct<timestamp:string,count:bigint,uniques:bigint>>>",
    "views": "struct<count:bigint,uniques:bigint,"
             "views:array<struct<timestamp:string,count:bigint,uniques:bigint>>>",
    "referrers": "array<struct<referrer:string,count:bigint,uniques:bigint>>",
    "paths": "array<struct<path:string,title:string,count:bigint,uniques:bigint>>",
    "contributors": "array<struct<total:bigint,"
                    "weeks:array<struct<w:bigint,a:bigint,d:bigint,c:bigint>>,"
                    "author:struct<login:string,html_url:string,type:string,"
                    "site_admin:boolean>>>",
    "stargazers": "array<struct<starred_at:string,"
                  "user:struct<login:string,html_url:string,type:string,"
                  "site_admin:boolean>>>",
    "forks": "array<struct<full_name:string,private:boolean,html_url:string,fork:boolean,"
             "created_at:string,owner:struct<login:string,html_url:string>>>",
}

#: Endpoints whose body is an object holding an array under the endpoint's name.
OBJECT_ENDPOINTS = ("clones", "views")


def is_json(body: Column) -> Column:
    """The body parses as JSON."""
    return F.get_json_object(body, "$").isNotNull()


def is_json_array(body: Column) -> Column:
    return is_json(body) & body.rlike(r"^\s*\[")


def has_array_field(body: Column, field: str) -> Column:
    """The body is a JSON object with an array under ``field``."""
    value = F.get_json_object(body, f"$.{field}")
    return body.rlike(r"^\s*\{") & value.isNotNull() & value.rlike(r"^\s*\[")


def repo_shape_ok(endpoint: Column, body: Column) -> Column:
    """The body has the shape its endpoint promises (unknown endpoints never do)."""
    expr = None
    for name in REPO_BODY_SCHEMAS:
        ok = has_array_field(body, name) if name in OBJECT_ENDPOINTS else is_json_array(body)
        expr = F.when(endpoint == name, ok) if expr is None else expr.when(endpoint == name, ok)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def repo_payload_valid(endpoint: Column, status: Column, body: Column) -> Column:
    return F.coalesce((status == 200) & is_json(body) & repo_shape_ok(endpoint, body),
                      F.lit(False))


def decode_repo_body(endpoint: str, body: Column) -> Column:
    return F.from_json(body, REPO_BODY_SCHEMAS[endpoint])


# ------------------------------------------------------------------ report pages

#: GA4 bodies: positional ``dimension_values`` and ``metric_values``, all text.
GA4_BODY = ("struct<rows:array<struct<"
            "dimension_values:array<struct<value:string>>,"
            "metric_values:array<struct<value:string>>>>>")
#: UA bodies: ``reports[0].data.rows[]`` with ``dimensions`` and ``metrics[0].values``.
UA_BODY = ("struct<reports:array<struct<data:struct<rows:array<struct<"
           "dimensions:array<string>,metrics:array<struct<values:array<string>>>>>>>>>")


def ga4_rows_text(body: Column) -> Column:
    return F.get_json_object(body, "$.rows")


def ua_rows_text(body: Column) -> Column:
    return F.get_json_object(body, "$.reports[0].data.rows")


def has_rows(api: Column, body: Column) -> Column:
    """The page carries a non-empty rows array at the place its API puts it."""
    rows = F.when(api == "ga4", ga4_rows_text(body)).when(api == "ua", ua_rows_text(body))
    return F.coalesce(rows.rlike(r"^\s*\[\s*[^\s\]]"), F.lit(False))
