"""Small-then-large fraud rule over a table of past transactions.

Per account, in event order ``(ts_ms, txn_id)``: a small amount arms the
account and (re)starts a timer; a large amount while armed and younger
than ``ttl`` raises an alert and disarms; a timer reaching ``ttl`` disarms.
Middling and null amounts change nothing.

Since a large amount always leaves the account disarmed and a small one
always re-arms it, a large transaction alerts exactly when the latest
earlier small-or-large transaction of its account is small and less than
``ttl`` older.  Only predecessors younger than ``ttl`` matter, so rows are
partitioned by ``(account, floor(ts / ttl))`` and each row is also copied
into the next time bucket: every bucket then holds all candidates its rows
need, and a hot account is spread over many buckets instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SMALL = 2
LARGE = 5
TTL_MS = 60_000


def in_time_buckets(df: DataFrame, ts: str, width: int, step: int) -> DataFrame:
    """Each row in its own bucket (``__home`` true) and a copy in the bucket
    ``step`` away (``__home`` false)."""
    bucket = F.floor(F.col(ts) / F.lit(width))
    return df.withColumn(
        "__copy", F.explode(F.array(F.lit(0), F.lit(step)))
    ).withColumn("__bucket", bucket + F.col("__copy")).withColumn("__home", F.col("__copy") == 0).drop(
        "__copy"
    )


def armed_gaps(txns: DataFrame, small: int, large: int, ttl_ms: int, key: str) -> DataFrame:
    """Large transactions that follow a small one by less than ``ttl_ms``,
    with ``gap_ms``, the time between them."""
    amount = F.col("amount")
    relevant = txns.where((amount < small) | (amount > large)).select(key, "txn_id", "ts_ms", "amount")
    spread = in_time_buckets(relevant, "ts_ms", ttl_ms, 1)
    w = Window.partitionBy(key, "__bucket").orderBy("ts_ms", "txn_id")
    prev = F.lag(F.struct("ts_ms", "amount")).over(w)
    gap = F.col("ts_ms") - F.col("__prev.ts_ms")
    return (
        spread.withColumn("__prev", prev)
        .where(F.col("__home") & (amount > large) & (F.col("__prev.amount") < small) & (gap < ttl_ms))
        .select(key, "txn_id", "ts_ms", "amount", gap.alias("gap_ms"))
    )


def fraud_alerts(
    txns: DataFrame,
    small: int = SMALL,
    large: int = LARGE,
    ttl_ms: int = TTL_MS,
    key: str = "account_id",
) -> DataFrame:
    """Alerts ``account_id, txn_id, ts_ms, amount, detail`` over de-duplicated
    transactions (``txn_id, account_id, ts_ms, amount``)."""
    return armed_gaps(txns, small, large, ttl_ms, key).select(
        key, "txn_id", "ts_ms", "amount",
        F.concat(F.lit("amount: "), F.col("amount").cast("string")).alias("detail"),
    )


def settled_frauds(reports: DataFrame) -> DataFrame:
    """``txn_id`` of every transaction whose last settled report says fraud."""
    return (
        reports.where(F.col("outcome").isNotNull())
        .groupBy("txn_id").agg(F.max_by("outcome", "report_id").alias("outcome"))
        .where(F.col("outcome") == "fraud").select("txn_id")
    )


def precision_by_ttl(txns: DataFrame, reports: DataFrame, limits_ms: Sequence[int], small: int = SMALL,
                     large: int = LARGE, key: str = "account_id") -> DataFrame:
    """``ttl_ms, alerts, confirmed, precision`` for every time limit.

    The gap that decides about an alert doesn't depend on the limit, so one
    pass at the longest limit answers for all of them."""
    gaps = armed_gaps(txns, small, large, max(limits_ms), key)
    known = settled_frauds(reports).withColumn("fraud", F.lit(True))
    judged = gaps.join(known, "txn_id", "left")
    counts = judged.agg(*[
        F.struct(
            F.lit(ttl).cast("bigint").alias("ttl_ms"), F.count_if(F.col("gap_ms") < ttl).alias("alerts"),
            F.count_if((F.col("gap_ms") < ttl) & F.col("fraud")).alias("confirmed"),
        ).alias(f"of_{ttl}") for ttl in limits_ms
    ])
    rows = counts.select(F.inline(F.array(*[f"of_{ttl}" for ttl in limits_ms])))
    return rows.withColumn("precision", F.try_divide(F.col("confirmed").cast("double"), F.col("alerts").cast("double")))


def alerts_per_day(alerts: DataFrame, key: str = "account_id") -> DataFrame:
    """Per account and UTC day of ``ts_ms``: count, first and last alert time
    and the total alerted amount."""
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(86_400_000)).cast("int"))
    return alerts.withColumn("day", day).groupBy(key, "day").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.sum(F.col("amount").cast("bigint")).alias("total_amount"),
    )
