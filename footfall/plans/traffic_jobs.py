"""Reports on the load of the services, as ``(spark, root)`` entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import traffic
from footfall.session import stage, staging_scope
from footfall.sources.sinks import conform, replace_table
from footfall.sources.tables import read_table
from footfall.sources.typing import ddl_schema

PEAK_VISITS_HOURLY = ddl_schema(
    "service string, hour timestamp, visits_started bigint, peak_visits bigint, peak_at timestamp")
ROBOT_TRAFFIC_DAILY = ddl_schema(
    "day date, service string, requests bigint, clients bigint, robot_requests bigint, robot_clients bigint")
ROBOTS = ddl_schema("day date, ip string, agent string, reason string")
UNUSUAL_DAYS = ddl_schema(
    "service string, day date, requests bigint, expected double, spread double, unusual boolean")


def _logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, f"{name}_log") for name in ("portal", "viewer", "api")}


def _requests(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return traffic.service_requests(_logs(spark, root), read_table(spark, root, "storage_log"),
                                    read_table(spark, root, "s3_log"), *columns)


def peak_visits_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Most visits open at the same time, per hour and service."""
    with staging_scope(spark):
        return replace_table(conform(traffic.peak_visits(_logs(spark, root)), PEAK_VISITS_HOURLY), root,
                             "peak_visits_hourly")


def robot_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests and clients per day and service with the share of robots.

    The robots of every day are written to the table ``robots`` with the reason.
    """
    with staging_scope(spark):
        clients = stage(traffic.daily_clients(_requests(spark, root, "ip", "agent")), "clients")
        robots = clients.where("reason is not null and ip is not null")
        replace_table(conform(robots.select(*ROBOTS.fieldNames()).distinct(), ROBOTS), root, "robots")
        return replace_table(conform(traffic.robot_traffic(clients), ROBOT_TRAFFIC_DAILY), root,
                             "robot_traffic_daily")


def unusual_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with unusually many or few requests per service."""
    return conform(traffic.unusual_days(_requests(spark, root)), UNUSUAL_DAYS)
