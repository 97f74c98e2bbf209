"""Jobs over the card transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fraud, patterns, risk
from ..operators import txns as ops
from ..sources.tables import read_table

# Width of the time chunks used to order one account's amounts in parallel.
CONCAT_CHUNK_MS = 86_400_000
# Disputes before this time are learnt from: 2025-03-21 00:00 UTC.
SCORE_CUT_MS = 1_742_515_200_000
ALERT_LIMITS_MS = (10_000, 30_000, 60_000, 120_000, 300_000)


def _txns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txns")


def _deduped(spark: SparkSession, base: str) -> DataFrame:
    return ops.dedupe_transactions(_txns(spark, base))


def fraud_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Small-then-large alerts within a minute, per account."""
    return fraud.fraud_alerts(_deduped(spark, base))


def alerts_per_account_daily(spark: SparkSession, base: str) -> DataFrame:
    """Alert count, first and last alert time and amount per account and day."""
    return fraud.alerts_per_day(fraud_alerts(spark, base))


def pattern_matches(spark: SparkSession, base: str) -> DataFrame:
    """Three-step pattern within ten seconds across all accounts."""
    return patterns.pattern_matches(_deduped(spark, base))


def pattern_matches_per_account(spark: SparkSession, base: str) -> DataFrame:
    """Three-step pattern within ten seconds inside each account."""
    return patterns.pattern_matches(_deduped(spark, base), keys=["account_id"]).select(
        "account_id", "start_txn", "middle_txn", "end_txn", "start_ts_ms", "end_ts_ms"
    )


def small_txn_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Share of transaction rows with an amount below 2."""
    return ops.hit_ratio(_txns(spark, base), F.col("amount") < 2, 1.0)


def sum_amount_by_account(spark: SparkSession, base: str) -> DataFrame:
    """Checked 64-bit amount total and row count per account."""
    return ops.sum_by_key(_txns(spark, base), "account_id", "amount")


def concat_amounts_by_account(spark: SparkSession, base: str) -> DataFrame:
    """Each account's amounts in event order joined by underscores."""
    return ops.concat_by_key(
        _deduped(spark, base), "account_id", "amount", ["ts_ms", "txn_id"],
        "ts_ms", CONCAT_CHUNK_MS, "_", "amounts",
    )


def txn_arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per event day: deliveries banded by how late they arrived."""
    return ops.arrival_delays(_txns(spark, base))


def alert_precision_by_ttl(spark: SparkSession, base: str) -> DataFrame:
    """Fraud alerts, and those later confirmed as fraud, under several time
    limits, to choose the limit of the alert stream."""
    return fraud.precision_by_ttl(_deduped(spark, base), read_table(spark, base, "fraud_reports"), ALERT_LIMITS_MS)


def fraud_scores(spark: SparkSession, base: str, cut_ms: int = SCORE_CUT_MS) -> DataFrame:
    """How likely each transaction since ``cut_ms`` is a fraud, learnt from the
    disputes settled before."""
    return risk.score_new(_deduped(spark, base), read_table(spark, base, "fraud_reports"), cut_ms)
