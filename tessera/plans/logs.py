"""Jobs over the partitioned message log and consumer commit history.

The tables ``log_messages`` and ``offset_commits`` are never changed.  What
jobs add lies in two folders, ``store`` for messages and ``history`` for
commits; a job that is given them reads the table and the additions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_fields
from ..operators import logs as ops
from ..operators import services
from ..operators import stays as stay_ops
from ..sources.streams import MESSAGE_SCHEMA
from ..sources.tables import read_table
from ..streaming.runner import read_batches, write_batch
from ..workspace import fresh_dir

CHECKINS = "checkins"
PAYMENTS = "payments"
APP_LOGS = "app-logs"
MERGE_GROUP = "stay-merger"
ARCHIVE_GROUP = "archiver"
LEDGER_GROUP = "ledger"
COMMIT_SCHEMA = (
    "group_id string, topic string, partition int, committed bigint, metadata string, commit_ts timestamp, "
    "run string, batch_id bigint"
)


def _log(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    log = read_table(spark, base, "log_messages")
    if store is None:
        return log
    return log.unionByName(read_batches(spark, store, MESSAGE_SCHEMA).select(log.columns))


def commit_history(spark: SparkSession, base: str, history: str | None = None, without: str | None = None) -> DataFrame:
    """The table ``offset_commits`` and the commits that jobs added in folder
    ``history``, except those of run ``without``."""
    commits = read_table(spark, base, "offset_commits")
    if history is None:
        return commits
    added = read_batches(spark, history, COMMIT_SCHEMA)
    if without is not None:
        added = added.where(F.col("run") != without)
    return commits.unionByName(added.select(commits.columns))


def log_replay(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Every retained message of the even partitions of ``payments``,
    read from offset 0 without committing."""
    return ops.replay(_log(spark, base, store), PAYMENTS, partitions=F.col("partition") % 2 == 0)


def log_merge_by_time(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """All ``app-logs`` partitions merged into one timestamp-ordered sequence."""
    return ops.merge_by_time(_log(spark, base, store), APP_LOGS)


def log_progress(spark: SparkSession, base: str, history: str | None = None, store: str | None = None) -> DataFrame:
    """End position and the archiver group's committed offset per partition."""
    return ops.progress(_log(spark, base, store), commit_history(spark, base, history), ARCHIVE_GROUP)


def consumer_lag(spark: SparkSession, base: str, history: str | None = None, store: str | None = None) -> DataFrame:
    """Offsets between the log end and each group's latest commit."""
    return ops.consumer_lag(_log(spark, base, store), commit_history(spark, base, history))


def log_latest_per_key(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Current value per key of the keyed topics; null values delete."""
    return ops.latest_per_key(_log(spark, base, store), [CHECKINS, PAYMENTS])


def log_commit_offsets(spark: SparkSession, base: str, history: str | None = None, store: str | None = None) -> DataFrame:
    """New commits for what the stay-merger group has not read yet.

    They are added to the commit history in folder ``history`` (default: a
    fresh one), so the next run with it starts behind them.
    """
    history = history or fresh_dir(spark, "offset-commits")
    positions = ops.group_positions(commit_history(spark, base, history), MERGE_GROUP, CHECKINS)
    commits = ops.commit_offsets(ops.read_from(_log(spark, base, store), positions, CHECKINS), MERGE_GROUP, CHECKINS)
    run = uuid.uuid4().hex
    write_batch(commits, f"{history}/run={run}", 0)
    return read_batches(spark, history, COMMIT_SCHEMA).where(F.col("run") == run).select(*ops.COMMIT_COLUMNS)


def log_produce(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Well-formed stay lines published to ``checkins`` keyed by user.

    The messages are added as a new segment to the log store in folder
    ``store`` (default: a fresh one) and reported from what was written.
    Jobs that are given the same store read them after the log's own.
    """
    store = store or fresh_dir(spark, "log-store")
    log = _log(spark, base, store)
    lines = stay_ops.keep_well_formed(read_table(spark, base, "stay_lines"))
    messages = lines.select(
        "file_name", "line_no",
        F.get(split_fields("line", ",", 2), 0).alias("key"),
        F.col("line").alias("value"),
    )
    partitions = ops.topic_partitions(log, CHECKINS)
    if not partitions and messages.isEmpty():
        return spark.createDataFrame([], "topic string, partition int, offset bigint, key string, value string")
    placed = ops.assign_partitions(messages, partitions)
    numbered = ops.append_offsets(placed, log, CHECKINS, ["file_name", "line_no", "value"])
    segment = numbered.select(
        F.lit(CHECKINS).alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"), "key", "value"
    )
    path = f"{store}/segment={uuid.uuid4().hex}"
    segment.write.mode("errorifexists").partitionBy("topic", "partition").parquet(path)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).select("topic", "partition", "offset", "key", "value")


def merge_stays_from_log(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Merged stays (sum of minutes) from the stay lines in ``checkins``."""
    values = _log(spark, base, store).where((F.col("topic") == CHECKINS) & F.col("value").isNotNull())
    stays = stay_ops.parse_stay_lines(values.select(F.col("value").alias("line")), keep=())
    return stay_ops.merge_stays(stays, "sum")


def service_health_hourly(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Requests, errors and response times per hour, from the service log lines."""
    return services.hourly_health(_log(spark, base, store).where(F.col("topic") == APP_LOGS))
