"""Card transactions: de-duplication and keyed aggregates.

A transaction may be delivered more than once (same ``txn_id``).  The
first delivery wins: the smallest ``received_at``, then the smaller amount
(a known amount before an unknown one), then ``ts_ms`` and ``account_id``
so that the choice never depends on input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TXN_COLUMNS = ("txn_id", "account_id", "ts_ms", "amount", "received_at")


def first_delivery() -> Column:
    """Aggregate over the deliveries of one transaction: the one that counts,
    as a struct of all columns but ``txn_id``."""
    order = F.struct(
        F.col("received_at"),
        F.col("amount").isNull(),
        F.col("amount"),
        F.col("ts_ms"),
        F.col("account_id"),
    )
    return F.min_by(F.struct(*[F.col(c) for c in TXN_COLUMNS if c != "txn_id"]), order)


def dedupe_transactions(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id``: ``txn_id, account_id, ts_ms, amount, received_at``.

    ``min_by`` is a partial aggregate, so duplicates collapse map-side before
    the shuffle on ``txn_id``.
    """
    return txns.groupBy("txn_id").agg(first_delivery().alias("__w")).select("txn_id", "__w.*")


def hit_ratio(df: DataFrame, predicate, scale: float = 1.0) -> DataFrame:
    """One row: ``hits`` (rows where ``predicate`` is true; null is a miss),
    ``n`` (all rows) and ``ratio = scale * hits / n`` (null when ``n`` is 0)."""
    out = df.agg(
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits"),
        F.count(F.lit(1)).alias("n"),
    )
    ratio = F.try_divide(F.col("hits").cast("double"), F.col("n").cast("double"))
    if scale != 1.0:
        ratio = ratio * F.lit(float(scale))
    return out.select(
        F.col("hits").cast("bigint").alias("hits"),
        F.col("n").cast("bigint").alias("n"),
        ratio.alias("ratio"),
    )


def checked_sum(col: str):
    """64-bit sum of the non-null values that raises instead of wrapping.

    Null when there are no values.  Independent of the session's ANSI
    setting: ``try_sum`` yields null on overflow and that is turned into an
    error.
    """
    total = F.try_sum(F.col(col).cast("bigint"))
    return (
        F.when(F.count(col) == 0, F.lit(None).cast("bigint"))
        .when(total.isNull(), F.raise_error(F.lit(f"64-bit overflow in sum of {col}")).cast("bigint"))
        .otherwise(total)
    )


def sum_by_key(df: DataFrame, key: str, value: str, total: str = "total") -> DataFrame:
    """Per key: the checked 64-bit sum of ``value`` and the row count."""
    return df.groupBy(key).agg(
        checked_sum(value).alias(total), F.count(F.lit(1)).alias("n")
    )


def concat_by_key(
    df: DataFrame,
    key: str,
    value: str,
    order: list[str],
    chunk_col: str,
    chunk_size: int,
    sep: str = "_",
    out: str = "text",
) -> DataFrame:
    """Each key's non-null values as text, in ``order``, joined by ``sep``.

    Ordering happens in two levels so no single task sorts a whole hot key:
    values are first joined per ``(key, chunk)`` where the chunk is
    ``floor(chunk_col / chunk_size)`` (``chunk_col`` must be the leading
    ``order`` column), then the chunk texts are joined in chunk order.  A key
    whose values are all null gives an empty text.
    """
    vals = F.col(value).cast("string")
    item = F.struct(*[F.col(c) for c in order], vals.alias("__v"))
    parts = (
        df.withColumn("__chunk", F.floor(F.col(chunk_col) / F.lit(chunk_size)))
        .groupBy(key, "__chunk")
        .agg(F.array_sort(F.collect_list(item)).alias("__items"))
        .select(
            key,
            "__chunk",
            F.array_join(
                F.filter(F.transform("__items", lambda x: x["__v"]), lambda v: v.isNotNull()), sep
            ).alias("__part"),
        )
    )
    return parts.groupBy(key).agg(
        F.array_join(
            F.filter(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("__chunk", "__part"))), lambda x: x["__part"]
                ),
                lambda p: p != F.lit(""),
            ),
            sep,
        ).alias(out)
    )


def arrival_delays(txns: DataFrame) -> DataFrame:
    """Per UTC day of the event time: deliveries and how late they arrived.

    Every delivery counts (redeliveries included).  The delay is
    ``received_at`` minus the event time; deliveries are banded into under a
    minute, under an hour, under a day and later, beside the longest delay.
    """
    delay = F.unix_millis("received_at") - F.col("ts_ms")
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(86_400_000)).cast("int"))
    return (
        txns.select(day.alias("day"), delay.alias("__d"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("__d") < 60_000).alias("under_minute"),
            F.count_if((F.col("__d") >= 60_000) & (F.col("__d") < 3_600_000)).alias("under_hour"),
            F.count_if((F.col("__d") >= 3_600_000) & (F.col("__d") < 86_400_000)).alias("under_day"),
            F.count_if(F.col("__d") >= 86_400_000).alias("over_day"),
            F.max("__d").alias("max_delay_ms"),
        )
    )
