"""Streaming jobs run over stored tables as replayable sources.

Each job streams its table with an explicit schema, processes every
available micro-batch, and returns the job's result table.  Checkpoints
and result tables lie under ``root``.  A later run with the same ``root``
goes on where the last one stopped; without one, the job starts anew in a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import logs as log_ops
from ..sources.streams import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    STAY_LINE_SCHEMA,
    TXN_SCHEMA,
    stream_table,
)
from ..streaming import alerts, words
from ..streaming.logs import STORED_SCHEMA, GroupConsumer
from ..streaming.payments import PaymentTotals
from ..streaming.runner import BATCH, read_batches, run_stream
from ..streaming.stays import LogStayMerger, StayMerger, merged_stays
from ..workspace import cut_lineage, fresh_dir
from .logs import CHECKINS, LEDGER_GROUP, MERGE_GROUP, PAYMENTS, commit_history

def fraud_alert_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Fraud alerts from the transaction stream, each written once with
    its emission time."""
    root = root or fresh_dir(spark, "fraud-stream")
    found = alerts.fraud_stream(spark, root)
    found.run(stream_table(spark, base, "txns", TXN_SCHEMA), f"{root}/checkpoint")
    return found.alerts()


def pattern_alert_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One alert per three-step pattern match found on the transaction stream."""
    root = root or fresh_dir(spark, "pattern-stream")
    found = alerts.pattern_stream(spark, root)
    found.run(stream_table(spark, base, "txns", TXN_SCHEMA), f"{root}/checkpoint")
    return found.alerts().withColumn("detail", F.lit(None).cast("string")).drop("emitted_at")


def stream_word_count_batches(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Word counts per one-second batch of received lines."""
    root = root or fresh_dir(spark, "word-count-stream")
    words.run_word_count(stream_table(spark, base, "socket_lines", LINE_SCHEMA), f"{root}/counts",
                         f"{root}/checkpoint")
    return words.current_counts(spark, f"{root}/counts")


def stream_merge_stays(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merged stays kept current from the stream of stay lines."""
    root = root or fresh_dir(spark, "stay-stream")
    merger = StayMerger(spark, f"{root}/islands", f"{root}/rejects")
    run_stream(stream_table(spark, base, "stay_lines", STAY_LINE_SCHEMA), merger.process, f"{root}/checkpoint")
    return merged_stays(spark, f"{root}/islands")


def stream_merge_stays_from_log(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merged stays kept current from the checkins topic, committing the
    offsets it processed."""
    root = root or fresh_dir(spark, "log-stay-stream")
    merger = LogStayMerger(spark, f"{root}/islands", f"{root}/rejects", f"{root}/commits",
                           MERGE_GROUP, CHECKINS)
    run_stream(stream_table(spark, base, "log_messages", MESSAGE_SCHEMA), merger.process,
               f"{root}/checkpoint")
    return merged_stays(spark, f"{root}/islands")


def log_consume_group(spark: SparkSession, base: str, root: str | None = None, history: str | None = None) -> DataFrame:
    """The stay-merger group reading checkins from its committed positions.

    Its commits go to the commit history in folder ``history`` (default:
    one under ``root``), where the group's next consumer finds them.
    """
    root = root or fresh_dir(spark, "group-consumer")
    history = history or f"{root}/commits"
    run = uuid.uuid5(uuid.NAMESPACE_URL, root).hex
    # What this consumer has read itself is known from its checkpoint.
    commits = commit_history(spark, base, history, without=run)
    positions = cut_lineage(log_ops.group_positions(commits, MERGE_GROUP, CHECKINS))
    consumer = GroupConsumer(spark, positions, f"{root}/messages", f"{history}/run={run}", MERGE_GROUP, CHECKINS)
    run_stream(stream_table(spark, base, "log_messages", MESSAGE_SCHEMA), consumer.process,
               f"{root}/checkpoint")
    return read_batches(spark, f"{root}/messages", STORED_SCHEMA).drop(BATCH)


def stream_payment_totals(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Payments, their total and latest time per account, kept current from the
    payments topic; a payment that was sent again counts once."""
    root = root or fresh_dir(spark, "payment-totals")
    ledger = PaymentTotals(spark, root, LEDGER_GROUP, PAYMENTS)
    run_stream(stream_table(spark, base, "log_messages", MESSAGE_SCHEMA), ledger.process, f"{root}/checkpoint")
    return ledger.totals()
