"""Three-step sequence pattern over transactions in event order.

A match is ``(s, m, e)``: ``s`` is any transaction, ``m`` the one right
after it with ``amount < middle_below``, ``e`` the first transaction after
``m`` with ``amount > end_above``, and ``e.ts - s.ts < within``.  Each
``s`` starts at most one match; matches may overlap.

All three events of a match lie in ``[s.ts, s.ts + within)``, so the
sequence is cut into time buckets of width ``within`` and every row is
also copied into the previous bucket.  A bucket then sees every event its
own starts can reach, and matching runs per bucket instead of over one
global order in a single task.  In each bucket rows are scanned newest
first: ``lag`` gives the next event, and the last qualifying event in the
growing frame ending two rows back gives the first qualifying event after
it, both computed in one incremental pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .fraud import in_time_buckets

WITHIN_MS = 10_000
MIDDLE_BELOW = 10
END_ABOVE = 1


def pattern_matches(
    txns: DataFrame,
    keys: Sequence[str] = (),
    within_ms: int = WITHIN_MS,
    middle_below: int = MIDDLE_BELOW,
    end_above: int = END_ABOVE,
) -> DataFrame:
    """Matches ``start_txn, middle_txn, end_txn, account_id, start_ts_ms,
    end_ts_ms`` (plus ``keys``) over de-duplicated transactions.

    With empty ``keys`` the order is global across accounts; otherwise the
    pattern is matched separately within each key.
    """
    keys = list(keys)
    rows = txns.select(*dict.fromkeys([*keys, "account_id"]), "txn_id", "ts_ms", "amount")
    spread = in_time_buckets(rows, "ts_ms", within_ms, -1)
    newest_first = Window.partitionBy(*keys, "__bucket").orderBy(F.desc("ts_ms"), F.desc("txn_id"))
    nxt = F.lag(F.struct("txn_id", "amount")).over(newest_first)
    end = F.last(
        F.when(F.col("amount") > end_above, F.struct("txn_id", "ts_ms")), ignorenulls=True
    ).over(newest_first.rowsBetween(Window.unboundedPreceding, -2))
    found = (
        spread.withColumn("__m", nxt)
        .withColumn("__e", end)
        .where(
            F.col("__home")
            & (F.col("__m.amount") < middle_below)
            & F.col("__e").isNotNull()
            & ((F.col("__e.ts_ms") - F.col("ts_ms")) < within_ms)
        )
    )
    return found.select(
        *[k for k in keys if k != "account_id"],
        F.col("txn_id").alias("start_txn"),
        F.col("__m.txn_id").alias("middle_txn"),
        F.col("__e.txn_id").alias("end_txn"),
        "account_id",
        F.col("ts_ms").alias("start_ts_ms"),
        F.col("__e.ts_ms").alias("end_ts_ms"),
    )
