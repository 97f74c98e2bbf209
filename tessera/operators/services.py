"""Health of services from their log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Time, level and service without white space, then the request's milliseconds.
REQUEST = r"^\S+ (\S+) \S+ handled request in (\d{1,18}) ms\z"
HOUR_SECONDS = 3600


def hourly_health(messages: DataFrame) -> DataFrame:
    """``hour, requests, errors, other, p50_ms, p99_ms`` per UTC hour of the
    log ``messages`` (``partition``, ``timestamp``, ``key``, ``value``).

    Messages of a partition that are equal in all of these were sent again and
    count once.  A percentile is the least time that so many requests don't
    exceed.  Requests are counted by hour, level and time first, so that only
    one row for each different time is ordered.
    """
    is_request = F.regexp_like("value", F.lit(REQUEST))
    level, took = (F.when(is_request, F.regexp_extract("value", REQUEST, i)) for i in (1, 2))
    digest = F.sha2(F.to_json(F.struct("key", "value"), {"ignoreNullFields": "false"}), 256)
    once = messages.select(
        "partition", "timestamp", digest.alias("digest"), (level == "ERROR").alias("error"), took.cast("bigint").alias("ms")
    ).distinct()
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / HOUR_SECONDS) * HOUR_SECONDS)
    counted = once.groupBy(hour.alias("hour"), "ms").agg(F.count(F.lit(1)).alias("n"), F.count_if("error").alias("errors"))
    requests = F.when(F.col("ms").isNotNull(), F.col("n"))
    by_time = Window.partitionBy("hour").orderBy(F.col("ms").asc_nulls_first())
    counted = counted.withColumns({
        "upto": F.sum(requests).over(by_time), "all": F.sum(requests).over(Window.partitionBy("hour")),
    })
    reached = {p: F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("ms"))) for p in (50, 99)}
    return counted.groupBy("hour").agg(
        F.coalesce(F.sum(requests), F.lit(0)).alias("requests"), F.sum("errors").alias("errors"),
        F.coalesce(F.sum(F.when(F.col("ms").isNull(), F.col("n"))), F.lit(0)).alias("other"),
        reached[50].alias("p50_ms"), reached[99].alias("p99_ms"),
    )
