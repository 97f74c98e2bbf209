"""Partitioned message logs: appends, positions, replays and offsets.

A log is any DataFrame with the columns of Spark's Kafka source:
``topic, partition, offset, timestamp, key, value``.  ``(topic, partition,
offset)`` identifies a message.  Commit history is a table
``group_id, topic, partition, committed, metadata, commit_ts`` where
``committed`` is the next offset to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .relational import dense_positions

MESSAGE_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")
COMMIT_COLUMNS = ("group_id", "topic", "partition", "committed", "metadata", "commit_ts")


def latest_commits(commits: DataFrame, group: str | None = None) -> DataFrame:
    """``group_id, topic, partition, committed`` of each group's latest commit
    per topic and partition (greatest ``commit_ts``, then ``committed``)."""
    c = commits if group is None else commits.where(F.col("group_id") == group)
    return c.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed", F.struct("commit_ts", "committed")).alias("committed")
    )


def log_ends(log: DataFrame) -> DataFrame:
    """``topic, partition, position``: the next offset to be written."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("position"))


def progress(log: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Per topic and partition of the log: end position beside the group's
    latest committed offset (null when it never committed)."""
    latest = latest_commits(commits, group).drop("group_id")
    return log_ends(log).join(latest, ["topic", "partition"], "left").select(
        "topic", "partition", "position", "committed"
    )


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group, topic and partition with a commit and present in the log:
    end position, latest committed offset and their difference."""
    return (
        latest_commits(commits)
        .join(log_ends(log), ["topic", "partition"], "inner")
        .select(
            "group_id", "topic", "partition", "position", "committed",
            (F.col("position") - F.col("committed")).alias("lag"),
        )
    )


def group_positions(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """``partition, start``: the group's latest commit per partition of ``topic``."""
    latest = latest_commits(commits.where(F.col("topic") == topic), group)
    return latest.select("partition", F.col("committed").alias("start"))


def read_from(log: DataFrame, positions: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` at or after each partition's position; a
    partition without one is read from its first retained message."""
    msgs = log.where(F.col("topic") == topic)
    return msgs.join(positions, "partition", "left").where(
        F.col("start").isNull() | (F.col("offset") >= F.col("start"))
    ).select("partition", "offset", "timestamp", "key", "value")


def replay(log: DataFrame, topic: str, from_offsets: dict[int, int] | None = None,
           partitions=None) -> DataFrame:
    """Messages of ``topic`` from given offsets, without touching commits.

    ``from_offsets`` maps a partition to its first offset (default 0);
    ``partitions`` is either a list of partitions or a column predicate on
    ``partition``.  An offset below the first retained one simply starts at
    the first retained message.
    """
    msgs = log.where(F.col("topic") == topic)
    if partitions is not None:
        pred = partitions if not isinstance(partitions, (list, tuple, set)) else F.col("partition").isin(
            *partitions
        )
        msgs = msgs.where(pred)
    if from_offsets:
        start = F.lit(0)
        for p, o in from_offsets.items():
            start = F.when(F.col("partition") == p, F.lit(o)).otherwise(start)
        msgs = msgs.where(F.col("offset") >= start)
    return msgs.select("partition", "offset", "timestamp", "key", "value")


def merge_by_time(log: DataFrame, topic: str) -> DataFrame:
    """All messages of ``topic`` in one sequence by timestamp, partition,
    offset, with their 1-based position ``pos``; rows in ``pos`` order."""
    msgs = log.where(F.col("topic") == topic).select("partition", "offset", "timestamp", "key", "value")
    return dense_positions(msgs, [F.col("timestamp"), F.col("partition"), F.col("offset")], "pos").select(
        "pos", "partition", "offset", "timestamp", "key", "value"
    )


def latest_per_key(log: DataFrame, topics: list[str]) -> DataFrame:
    """Current value of each (topic, key): the latest message by timestamp,
    partition, offset; keys whose latest value is null are deleted."""
    latest = (
        log.where(F.col("topic").isin(*topics) & F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.max_by(F.struct("value", "partition", "offset", "timestamp"),
                      F.struct("timestamp", "partition", "offset")).alias("__m"))
    )
    return latest.where(F.col("__m.value").isNotNull()).select(
        "topic", "key", "__m.value", "__m.partition", "__m.offset", "__m.timestamp"
    )


def commit_offsets(processed: DataFrame, group: str, topic: str) -> DataFrame:
    """Commits for what was processed: per partition, the greatest processed
    offset plus one, stamped with the commit instant (also as ISO text in
    ``metadata``)."""
    now = F.current_timestamp()
    return processed.groupBy("partition").agg((F.max("offset") + 1).alias("committed")).select(
        F.lit(group).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        "committed",
        F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("metadata"),
        now.alias("commit_ts"),
    )


def topic_partitions(log: DataFrame, topic: str) -> list[int]:
    """The sorted partition numbers of ``topic`` - log metadata, as small as
    the topic's partition count, fetched once like a producer does."""
    rows = log.where(F.col("topic") == topic).select("partition").distinct().collect()
    return sorted(r[0] for r in rows)


def assign_partitions(messages: DataFrame, partitions: list[int], key: str = "key") -> DataFrame:
    """Add ``partition``: each key maps to one of ``partitions`` by hash, so
    all messages of a key share a partition."""
    if not partitions:
        raise ValueError("the topic has no partitions to append to")
    choice = F.pmod(F.xxhash64(key), F.lit(len(partitions))) + 1
    return messages.withColumn(
        "partition", F.element_at(F.array(*[F.lit(p) for p in partitions]), choice.cast("int"))
    )


def append_offsets(messages: DataFrame, log: DataFrame, topic: str, order: list[str]) -> DataFrame:
    """Add ``offset``: per partition, new offsets continue without gaps after
    the partition's greatest existing offset, in ``order``.

    Positions within a partition come from ``dense_positions`` so a hot
    partition is numbered by many tasks.
    """
    ends = log.where(F.col("topic") == topic).groupBy("partition").agg(F.max("offset").alias("__end"))
    numbered = dense_positions(messages, [F.col(c) for c in order], "__pos", groups=["partition"],
                               ordered_output=False)
    return numbered.join(F.broadcast(ends), "partition").withColumn(
        "offset", F.col("__end") + F.col("__pos")
    ).drop("__end", "__pos")
