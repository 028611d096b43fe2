"""Load and oddities of the archive's services: open visits, robots, unusual days.

Services are the three request logs and the two storage logs.  Requests are counted
per client or instant first, so that ordered scans only see those small counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.hits import assign_sessions
from footfall.plans.usage import not_blank
from footfall.session import stage


def service_requests(logs: Mapping[str, DataFrame], storage: DataFrame, s3: DataFrame,
                     *columns: str) -> DataFrame:
    """Requests of all services, each once: ``service``, ``id``, ``time`` and ``columns``.

    ``ip`` and ``agent`` can be added; only the columns named are read and shuffled.
    """
    r = F.col("httpRequest")
    parts = [log.select(F.lit(name).alias("service"), F.col("insertId").alias("id"),
                        F.col("timestamp").alias("time"), r.remoteIp.alias("ip"), r.userAgent.alias("agent"))
             for name, log in logs.items()]
    parts += [storage.select(F.lit("gcs").alias("service"), F.col("s_request_id").alias("id"), "time",
                             F.col("c_ip").alias("ip"), F.col("cs_user_agent").alias("agent")),
              s3.select(F.lit("s3").alias("service"), F.col("request_id").alias("id"), "time",
                        F.col("remote_ip").alias("ip"), F.col("user_agent").alias("agent"))]
    return reduce(DataFrame.unionByName, [part.select("service", "id", "time", *columns) for part in parts]).distinct()


def peak_visits(logs: Mapping[str, DataFrame], gap_minutes: int = 30) -> DataFrame:
    """Most visits open at one instant, per service and hour.

    A visit is a run of one address's requests without a gap over ``gap_minutes``;
    it is open from its first to its last request.  The number of open visits only
    rises where one starts, so starts and ends are summed up in order of time: over
    the minutes of a service first, then inside every minute from what it began with.
    """
    r = F.col("httpRequest")
    requests = reduce(DataFrame.unionByName, [
        log.select(F.lit(name).alias("service"), "insertId", "timestamp", r.remoteIp.alias("ip"))
        for name, log in logs.items()]).where(not_blank(F.col("ip"))).distinct()
    visits = assign_sessions(requests, gap_minutes, keys=["service", "ip"], time="timestamp", tie="insertId").groupBy(
        "service", "ip", "session_start").agg(F.max("timestamp").alias("session_end"))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    instants = stage(
        visits.select("service", F.inline(F.array(
            F.struct(F.col("session_start").alias("at"), one.alias("starts"), none.alias("ends")),
            F.struct(F.col("session_end").alias("at"), none.alias("starts"), one.alias("ends")))))
        .groupBy("service", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")), "instants")

    minute = F.date_trunc("minute", "at")
    earlier = Window.partitionBy("service").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("service", minute.alias("minute")).agg(
        F.sum("starts").alias("starts"), F.sum(F.col("starts") - F.col("ends")).alias("change")).select(
        "service", "minute", "starts", "change", F.coalesce(F.sum("change").over(earlier), none).alias("before"))
    inside = Window.partitionBy("service", "minute").orderBy("at")
    still_open = (F.col("before") + F.sum("starts").over(inside.rowsBetween(Window.unboundedPreceding, 0))
                  - F.coalesce(F.sum("ends").over(inside.rowsBetween(Window.unboundedPreceding, -1)), none))
    busiest = instants.withColumn("minute", minute).join(
        minutes.select("service", "minute", "before"), ["service", "minute"]).select(
        "service", F.date_trunc("hour", "at").alias("hour"), still_open.alias("open"), "at").groupBy(
        "service", "hour").agg(F.max(F.struct("open", (-F.unix_micros("at")).alias("at"))).alias("top"))

    by_hour = minutes.groupBy("service", F.date_trunc("hour", "minute").alias("hour")).agg(
        F.sum("starts").alias("starts"), F.sum("change").alias("change"))
    hours = by_hour.groupBy("service").agg(F.min("hour").alias("low"), F.max("hour").alias("high")).select(
        "service", F.explode(F.expr("sequence(low, high, interval 1 hour)")).alias("hour"))
    earlier = Window.partitionBy("service").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.struct(F.coalesce(F.sum("change").over(earlier), none).alias("open"),
                       (-F.unix_micros("hour")).alias("at"))
    return (hours.join(by_hour, ["service", "hour"], "left").withColumn("carried", carried)
            .join(busiest, ["service", "hour"], "left")
            .withColumn("top", F.greatest("carried", F.coalesce("top", "carried")))
            .select("service", "hour", F.coalesce("starts", none).alias("visits_started"),
                    F.col("top.open").alias("peak_visits"),
                    F.when(F.col("top.open") > 0, F.timestamp_micros(-F.col("top.at"))).alias("peak_at")))


#: Words in user agents of programs that visit by themselves.
ROBOT_WORDS = ("bot", "crawl", "spider", "monitor")


def daily_clients(requests: DataFrame, busy_hours: int = 20) -> DataFrame:
    """Requests per day, service and client, with the reason why a client is a robot.

    A client is an address with a user agent; it is a robot by the name in its agent
    (``agent``) or by requests in at least ``busy_hours`` clock hours of the day over
    all services (``hours``).  Requests without an address are kept under a null ``ip``.
    """
    used = requests.groupBy(
        F.to_date("time").alias("day"), "service", F.when(not_blank(F.col("ip")), F.col("ip")).alias("ip"),
        "agent").agg(F.count(F.lit(1)).alias("requests"),
                     F.bit_or(F.expr("shiftleft(1, hour(time))")).alias("hours"))
    all_hours = F.bit_count(F.bit_or("hours").over(Window.partitionBy("day", "ip", "agent")))
    named = reduce(lambda a, b: a | b, [F.contains(F.lower("agent"), F.lit(word)) for word in ROBOT_WORDS])
    return used.withColumn("reason", F.when(named, "agent").when(
        F.col("ip").isNotNull() & (all_hours >= busy_hours), "hours")).drop("hours")


def robot_traffic(clients: DataFrame) -> DataFrame:
    """Requests and clients per day and service, and how many of them are robots'."""
    robot = F.col("reason").isNotNull()
    return clients.groupBy("day", "service").agg(
        F.sum("requests").alias("requests"), F.count("ip").alias("clients"),
        F.coalesce(F.sum(F.when(robot, F.col("requests"))), F.lit(0)).alias("robot_requests"),
        F.count(F.when(robot, F.col("ip"))).alias("robot_clients"))


def unusual_days(requests: DataFrame, times_spread: float = 5) -> DataFrame:
    """Requests per service and day beside what the weekly rhythm lets expect.

    The trend is the median of the week around a day, and a weekday's effect the
    median distance of its days from the trend.  A day is unusual if it is further
    from their sum than ``times_spread`` times the service's median distance.
    """
    counts = requests.groupBy("service", F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("requests"))
    days = counts.groupBy("service").agg(F.min("day").alias("low"), F.max("day").alias("high")).select(
        "service", F.explode(F.expr("sequence(low, high, interval 1 day)")).alias("day"))
    service = Window.partitionBy("service")
    week = service.orderBy("day").rowsBetween(-3, 3)
    apart = F.abs(F.col("requests") - F.col("expected"))
    return (days.join(counts, ["service", "day"], "left").withColumn("requests", F.coalesce("requests", F.lit(0)))
            .withColumn("trend", F.percentile("requests", 0.5).over(week))
            .withColumn("expected", F.col("trend") + F.percentile(F.col("requests") - F.col("trend"), 0.5).over(
                Window.partitionBy("service", F.dayofweek("day"))))
            .withColumn("spread", F.percentile(apart, 0.5).over(service))
            .select("service", "day", "requests", "expected", "spread",
                    (apart > times_spread * F.col("spread")).alias("unusual")))
