"""How collections, data sets, services and pages are used, across all logs and days.

Requests are reduced to the columns a report needs before copies are removed, and
to counts per user before they are compared.  Where items are paired (filters of a
search, collections of an address), equal sets are counted first, so a pair costs
one row per different set and not one per search or address.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.ipv4 import is_ipv4
from footfall.functions.text import extract_or_null, starts_with_any
from footfall.functions.timefn import week_start_sunday
from footfall.operators.catalog import join_on_any
from footfall.operators.geo import longest_prefix
from footfall.operators.ranking import distinct_near, top_k
from footfall.operators.sequences import next_across_buckets
from footfall.plans import access_logs as al
from footfall.plans.hits import assign_sessions, with_slot
from footfall.session import stage


def not_blank(text: Column) -> Column:
    return F.coalesce(F.trim(text) != "", F.lit(False))


def pairs_in_sets(sets: DataFrame, items: str) -> DataFrame:
    """Ordered pairs of different items that stand in one set.

    ``items`` is an array column without repeats.  Returns ``item``, ``other``,
    ``both`` (sets with both), ``with_item`` and ``with_other`` (sets with each).
    """
    kinds = sets.groupBy(F.array_sort(items).alias("items")).agg(F.count(F.lit(1)).alias("n"))
    each = kinds.select("items", "n", F.explode("items").alias("item"))
    single = each.groupBy("item").agg(F.sum("n").alias("with_item"))
    both = (each.select("item", "n", F.explode("items").alias("other"))
            .where(F.col("item") != F.col("other"))
            .groupBy("item", "other").agg(F.sum("n").alias("both")))
    return both.join(single, "item").join(
        single.withColumnsRenamed({"item": "other", "with_item": "with_other"}), "other")


# ------------------------------------------------------------------------- downloads


def instance_downloads(s3: DataFrame, storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Successful downloads in both clouds, a row for each request and catalog instance it names.

    Columns: ``request`` (cloud, id and time), ``time``, ``ip``, ``agent``,
    ``bytes``, ``instance``, ``series`` and ``collection_id``.
    """
    files = catalog.select(F.col("crdc_instance_uuid").alias("instance"), "SOPInstanceUID",
                           F.col("SeriesInstanceUID").alias("series"), "collection_id",
                           F.substring_index("aws_url", "/", -1).alias("key"))
    a = (al.s3_download_requests(s3).where(F.col("dicom_file_name").isNotNull())
         .select(F.struct(F.lit("s3").alias("cloud"), F.col("request_id").alias("id"), "time")
                 .alias("request"), "time", F.col("remote_ip").alias("ip"),
                 F.col("user_agent").alias("agent"), F.col("bytes_sent").alias("bytes"),
                 F.col("dicom_file_name").alias("key"))
         .distinct().join(files.drop("SOPInstanceUID"), "key").drop("key"))
    g = (storage.where((F.col("cs_method") == "GET") & F.col("sc_status").isin(200, 206))
         .select(F.struct(F.lit("gcs").alias("cloud"), F.col("s_request_id").alias("id"), "time")
                 .alias("request"), "time", F.col("c_ip").alias("ip"),
                 F.col("cs_user_agent").alias("agent"), F.col("sc_bytes").alias("bytes"),
                 extract_or_null(F.col("cs_object"), al.STORAGE_OBJECT_KEY).alias("name"))
         .where(F.col("name").isNotNull()).distinct())
    g = join_on_any(g, "name", files.drop("key"), ["SOPInstanceUID", "instance"])
    return a.unionByName(g.drop("name", "SOPInstanceUID"))


def unmatched_downloads(s3: DataFrame, storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Successful downloads per bucket, object and the name they are looked up by, with the outcome.

    ``no_name``: the request holds no instance's name; ``unknown``: the catalog has no
    such name; ``no_collection``: no instance of that name is in a collection; else
    ``matched``.  Requests are counted per object before the catalog is joined.
    """
    a = al.s3_download_requests(s3).select(
        F.lit("s3").alias("cloud"), F.col("request_id").alias("id"), "time", "bucket",
        F.col("key").alias("object"), F.col("dicom_file_name").alias("name"), F.col("bytes_sent").alias("bytes"))
    g = storage.where((F.col("cs_method") == "GET") & F.col("sc_status").isin(200, 206)).select(
        F.lit("gcs").alias("cloud"), F.col("s_request_id").alias("id"), "time", F.col("cs_bucket").alias("bucket"),
        F.col("cs_object").alias("object"), extract_or_null(F.col("cs_object"), al.STORAGE_OBJECT_KEY).alias("name"),
        F.col("sc_bytes").alias("bytes"))
    used = a.unionByName(g).distinct().groupBy("cloud", "bucket", "object", "name").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        F.max("time").alias("last_request"))
    names = F.array(*[F.struct(F.lit(cloud).alias("cloud"), name.alias("name")) for cloud, name in (
        ("s3", F.substring_index("aws_url", "/", -1)), ("gcs", F.col("SOPInstanceUID")),
        ("gcs", F.col("crdc_instance_uuid")))])
    known = catalog.select("collection_id", F.inline(names)).groupBy("cloud", "name").agg(
        F.max(F.col("collection_id").isNotNull()).alias("_held"))
    return used.join(known, ["cloud", "name"], "left").withColumn(
        "outcome", F.when(F.col("name").isNull(), "no_name").when(F.col("_held").isNull(), "unknown")
        .when(~F.col("_held"), "no_collection").otherwise("matched")).drop("_held")


def unmatched_report(downloads: DataFrame) -> DataFrame:
    """Requests, bytes and objects per cloud, bucket and outcome of the catalog lookup."""
    return downloads.groupBy("cloud", "bucket", "outcome").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
        F.count_distinct("object").alias("objects"), F.max("last_request").alias("last_request"))


def search_to_download(portal: DataFrame, downloads: DataFrame) -> DataFrame:
    """Search filters with the downloads that follow within a day.

    A download is credited to the last search of its address in the 24 hours before.
    Searches are shown to their own day and the next, so the ordered scan that finds
    the last one never holds more than a day of an address.
    """
    r = F.col("httpRequest")
    found = portal.where((r.status == 200) & r.requestUrl.startswith(al.SEARCH_PREFIX) & not_blank(r.remoteIp))
    search = F.struct("timestamp", "insertId")
    searches = found.select("insertId", "timestamp", r.remoteIp.alias("ip")).distinct().select(
        "ip", F.col("timestamp").alias("time"), search.alias("search"), F.lit(None).cast("bigint").alias("bytes"),
        F.explode(F.array(F.to_date("timestamp"), F.date_add(F.to_date("timestamp"), 1))).alias("day"))
    requests = downloads.where(not_blank(F.col("ip"))).select("request", "time", "ip", "bytes").distinct().select(
        "ip", "time", F.lit(None).cast(searches.schema["search"].dataType).alias("search"),
        F.coalesce("bytes", F.lit(0)).alias("bytes"), F.to_date("time").alias("day"))
    # A search at the very time of a download counts as before it.
    order = Window.partitionBy("ip", "day").orderBy("time", F.col("search").isNull(), "search.insertId")
    credited = (searches.unionByName(requests).withColumn("_last", F.last("search", ignorenulls=True).over(order))
                .where(F.col("search").isNull()
                       & (F.col("time") <= F.col("_last.timestamp") + F.expr("INTERVAL 24 HOURS")))
                .groupBy("_last.timestamp", "_last.insertId")
                .agg(F.count(F.lit(1)).alias("downloads"), F.sum("bytes").alias("served_bytes")))
    filters = al.search_filter_pairs(found).select("insertId", "timestamp", "filter_type", "filter_value").distinct()
    return filters.join(credited, ["timestamp", "insertId"], "left").groupBy("filter_type", "filter_value").agg(
        F.count(F.lit(1)).alias("searches"), F.count("downloads").alias("leading_searches"),
        F.coalesce(F.sum("downloads"), F.lit(0)).alias("downloads"),
        F.coalesce(F.sum("served_bytes"), F.lit(0)).alias("served_bytes"))


def viewer_openings(viewer: DataFrame, host: str = al.VIEWER_HOST, copies: bool = False) -> DataFrame:
    """Image-viewer requests that name a study, each log entry once unless ``copies`` may stay."""
    r = F.col("httpRequest")
    openings = (viewer.where(starts_with_any(r.requestUrl, [host + p for p in al.VIEWER_ROUTES]))
            .select("insertId", "timestamp", r.remoteIp.alias("ip"), r.userAgent.alias("agent"),
                    extract_or_null(r.requestUrl, al.STUDY_ID).alias("study"))
            .where(F.col("study").isNotNull()))
    return openings if copies else openings.distinct()


def collection_usage(downloads: DataFrame, viewer: DataFrame, catalog: DataFrame) -> DataFrame:
    """Size, downloads and viewer openings of every catalog collection, used or not.

    A request counts once for a collection however many of its instances it
    names.  Instances without a collection form a group of their own.
    """
    held = catalog.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("instances"), F.sum("instance_size").alias("stored_bytes"))
    requests = (downloads.groupBy("collection_id", "request").agg(F.max("bytes").alias("bytes"))
                .groupBy("collection_id")
                .agg(F.count(F.lit(1)).alias("downloads"), F.sum("bytes").alias("served_bytes"),
                     F.max("request.time").alias("last_download")))
    fetched = (downloads.select("collection_id", "instance").distinct().groupBy("collection_id")
               .agg(F.count(F.lit(1)).alias("downloaded_instances")))
    studies = catalog.select(F.col("StudyInstanceUID").alias("study"), "collection_id").distinct()
    views = (viewer_openings(viewer).join(studies, "study").groupBy("collection_id")
             .agg(F.count(F.lit(1)).alias("study_views")))
    # A union keeps the group without a collection, which a join would lose.
    parts = held
    for part in (requests, fetched, views):
        parts = parts.unionByName(part, allowMissingColumns=True)
    counts = ("instances", "stored_bytes", "downloads", "served_bytes", "downloaded_instances",
              "study_views")
    return parts.groupBy("collection_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        F.max("last_download").alias("last_download"))


def related_collections(downloads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` collections most used by the same addresses as each collection."""
    sets = (downloads.where(F.col("collection_id").isNotNull() & not_blank(F.col("ip")))
            .groupBy("ip").agg(F.collect_set("collection_id").alias("collections")))
    pairs = pairs_in_sets(sets, "collections").select(
        F.col("item").alias("collection_id"), F.col("other").alias("related_collection_id"),
        F.col("both").alias("shared_addresses"),
        (F.col("both") / (F.col("with_item") + F.col("with_other") - F.col("both")))
        .alias("similarity"))
    return top_k(pairs, ["collection_id"],
                 [F.col("similarity").desc(), F.col("related_collection_id").asc()], k)


def dataset_usage(downloads: DataFrame, viewer: DataFrame, studies: DataFrame,
                  double_click: int = 30) -> DataFrame:
    """Requests and investigations per month and published data set (DOI).

    Of accesses by one user (address and agent) to one instance or study, one that
    is followed by another within ``double_click`` seconds is left out.
    """
    # JSON text tells users apart also where the address or agent is missing.
    user = F.to_json(F.struct("ip", "agent")).alias("user")
    got = downloads.select(F.lit(True).alias("download"), user, F.col("instance").alias("target"),
                           "series", "time")
    seen = viewer_openings(viewer).select(
        F.lit(False).alias("download"), user, F.col("study").alias("target"),
        F.lit("").alias("series"), F.col("timestamp").alias("time"))
    key = ["download", "user", "target", "series"]
    times = (got.unionByName(seen).groupBy(*key, "time").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("_hour", F.date_trunc("hour", "time")))
    late = F.unix_micros("next_time") - F.unix_micros("time") <= double_click * 1_000_000
    kept = next_across_buckets(times, key, "_hour", ["time"], ["time"]).where(
        ~F.coalesce(late, F.lit(False)))
    dois = studies.where(F.col("source_doi").isNotNull())
    by_series = dois.select(F.col("SeriesInstanceUID").alias("series"), "source_doi").distinct()
    by_study = dois.select(F.col("StudyInstanceUID").alias("target"), "source_doi").distinct()
    columns = ["download", "user", "_hour", "n", "source_doi"]
    accesses = (kept.where("download").join(by_series, "series").select(*columns)
                .unionByName(kept.where("not download").join(by_study, "target").select(*columns)))
    requests = F.coalesce(F.sum(F.when(F.col("download"), F.col("n"))), F.lit(0))
    return (accesses.groupBy("source_doi", "user", "_hour")
            .agg(requests.alias("requests"), F.sum("n").alias("all"))
            .groupBy(F.trunc("_hour", "month").alias("month"), "source_doi")
            .agg(F.sum("requests").alias("total_requests"),
                 F.count_if(F.col("requests") > 0).alias("unique_requests"),
                 F.sum("all").alias("total_investigations"),
                 F.count(F.lit(1)).alias("unique_investigations")))


# ------------------------------------------------------------------ portal and viewer


def filter_associations(portal: DataFrame, one_in: int = 50) -> DataFrame:
    """Search filters that visitors combine in at least one of ``one_in`` searches.

    Adds how often ``filter_b`` comes with ``filter_a`` (confidence) and how much
    more often than by chance (lift).
    """
    r = F.col("httpRequest")
    searches = (portal.where((r.status == 200) & r.requestUrl.startswith(al.SEARCH_PREFIX))
                .select("insertId", "timestamp", r.requestUrl.alias("url")).distinct())
    query = F.substring(F.col("url"), len(al.SEARCH_PREFIX) + 1, 1 << 30)
    pieces = F.filter(F.split(query, "&"), lambda piece: piece != "")
    filters = F.array_distinct(F.transform(pieces, lambda piece: F.substring_index(piece, "=", 1)))
    total = searches.count()
    both, single, other = (F.col(c).cast("double") for c in ("both", "with_item", "with_other"))
    return (pairs_in_sets(searches.select(filters.alias("filters")), "filters")
            .where(F.col("both") * one_in >= total)
            .select(F.col("item").alias("filter_a"), F.col("other").alias("filter_b"),
                    F.col("both").alias("searches_together"), (both / single).alias("confidence"),
                    (both * total / (single * other)).alias("lift")))


def cohort_funnel(portal: DataFrame) -> DataFrame:
    """Addresses per landing day that opened a cohort, downloaded one and logged in."""
    r = F.col("httpRequest")
    valid = is_ipv4(r.remoteIp)
    opened = valid & F.coalesce(al.cohort_page_id(r.requestUrl).isNotNull(), F.lit(False))
    downloaded = valid & F.coalesce(al.is_manifest_download(r.requestUrl), F.lit(False))
    # Requests that are no step keep their day in the result, under no address.
    steps = portal.select(F.col("log_date").alias("day"),
                          F.when(opened | downloaded, r.remoteIp).alias("remoteIp"),
                          opened.alias("opened"), downloaded.alias("downloaded"),
                          F.lit(False).alias("logged_in"))
    logins = al.unlocated_logins(al.login_candidates(portal, ["log_date"]), keys=["log_date", "remoteIp"])
    no = F.lit(False)
    steps = steps.unionByName(logins.select(
        F.col("log_date").alias("day"), "remoteIp", no.alias("opened"), no.alias("downloaded"),
        F.lit(True).alias("logged_in")))
    taken = steps.groupBy("day", "remoteIp").agg(
        *[F.max(c).alias(c) for c in ("opened", "downloaded", "logged_in")])
    return taken.groupBy("day").agg(
        F.count_if("opened").alias("opened_ips"),
        F.count_if(F.col("opened") & F.col("downloaded")).alias("opened_downloaded_ips"),
        F.count_if(F.col("opened") & F.col("downloaded") & F.col("logged_in"))
        .alias("opened_downloaded_logged_in_ips"),
        F.count_if("downloaded").alias("downloaded_ips"),
        F.count_if("logged_in").alias("logged_in_ips"))


def study_paths(viewer: DataFrame, studies: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Steps from one study to the next within viewer visits, per pair of collections."""
    known = studies.groupBy(F.col("StudyInstanceUID").alias("study")).agg(
        F.min("collection_id").alias("collection"))
    hits = with_slot(viewer_openings(viewer, copies=True).where(not_blank(F.col("ip"))).join(known, "study"),
                     gap_minutes, "timestamp")
    order = ["timestamp", "study"]
    hits = distinct_near(hits.select("ip", "_slot", *order, "collection"), ["ip", "_slot"])
    # A visit goes on until the next hit is more than a gap away.
    goes_on = F.col("next_timestamp") <= F.col("timestamp") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    steps = next_across_buckets(hits, ["ip"], "_slot", order, [*order, "collection"])
    steps = assign_sessions(steps, gap_minutes, keys=["ip"], time="timestamp", tie="study").where(
        goes_on & (F.col("next_study") != F.col("study")))
    visit = ["ip", "session_start"]
    # Steps are few beside hits; counted in tasks of their own, they need no memory next to the sorted hits.
    return (steps.repartition(*visit)
            .groupBy(F.col("collection").alias("from_collection"), F.col("next_collection").alias("to_collection"))
            .agg(F.count(F.lit(1)).alias("steps"), F.count_distinct(*visit).alias("visits"),
                 F.count_distinct("study", "next_study").alias("study_pairs")))


# --------------------------------------------------------------------- weekly reports


def visitor_retention(hits: DataFrame) -> DataFrame:
    """Visitors by the week they were first seen, and how many come back in each later week."""
    week = week_start_sunday(F.to_date("hit_time"))
    visitors = hits.groupBy("property_id", "client_id").agg(
        F.min(week).alias("first_week"), F.collect_set(week).alias("weeks"))
    returned = (visitors.select("property_id", "first_week", F.explode("weeks").alias("week"))
                .groupBy("property_id", "first_week", "week").agg(F.count(F.lit(1)).alias("returned")))
    last = returned.groupBy("property_id").agg(F.max("week").alias("last"))
    weeks = (returned.where(F.col("week") == F.col("first_week")).join(last, "property_id")
             .select("property_id", "first_week", F.col("returned").alias("visitors"),
                     F.posexplode(F.expr("sequence(first_week, last, interval 7 days)"))
                     .alias("weeks_later", "week")))
    back = F.coalesce("returned", F.lit(0))
    return weeks.join(returned, ["property_id", "first_week", "week"], "left").select(
        "property_id", "first_week", "weeks_later", "visitors", back.alias("returned"),
        (back / F.col("visitors")).alias("retention"))


def service_reach(logs: Mapping[str, DataFrame], storage: DataFrame, s3: DataFrame,
                  geo: DataFrame) -> DataFrame:
    """Requests, addresses, first-time addresses and countries per week and service.

    Service ``all`` stands for all services together.  Addresses are valid IPv4
    addresses; requests count with any address.
    """
    r = F.col("httpRequest")
    parts = [log.select(F.lit(name).alias("service"), F.col("insertId").alias("id"),
                        F.col("timestamp").alias("time"), r.remoteIp.alias("ip"))
             for name, log in logs.items()]
    parts += [storage.select(F.lit("gcs").alias("service"), F.col("s_request_id").alias("id"), "time",
                             F.col("c_ip").alias("ip")),
              s3.select(F.lit("s3").alias("service"), F.col("request_id").alias("id"), "time",
                        F.col("remote_ip").alias("ip"))]
    used = None
    for part in parts:
        part = part.distinct().groupBy(
            "service", week_start_sunday(F.to_date("time")).alias("week"),
            F.when(is_ipv4(F.col("ip")), F.col("ip")).alias("ip")).agg(F.count(F.lit(1)).alias("n"))
        used = part if used is None else used.unionByName(part)
    used = stage(used, "service-use")
    total = used.groupBy(F.lit("all").alias("service"), "week", "ip").agg(F.sum("n").alias("n"))
    first = F.min("week").over(Window.partitionBy("service", "ip"))
    countries = longest_prefix(used, "ip", geo).select("ip", "country_name")
    located = used.unionByName(total).withColumn("first", first).join(countries, "ip", "left")
    return located.groupBy("week", "service").agg(
        F.sum("n").alias("requests"), F.count("ip").alias("addresses"),
        F.count_if(F.col("ip").isNotNull() & (F.col("week") == F.col("first"))).alias("new_addresses"),
        F.count_distinct("country_name").alias("countries"))
