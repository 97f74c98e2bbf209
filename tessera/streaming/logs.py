"""A consumer group reading a topic continuously.

The group's positions come from its commit history: each partition
resumes at the latest committed offset (or the first retained one).  Each
micro-batch writes the messages it read and appends the group's new
commits, both keyed by batch id, so a replayed batch rewrites its own
rows and the next run of the job resumes after the last commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import logs as ops
from .runner import BATCH, read_batches, write_batch

STORED_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, key string, value string, batch_id bigint"
)


class GroupConsumer:
    """foreachBatch body: keep messages at or after the group's positions,
    store them and commit what was processed."""

    def __init__(self, spark: SparkSession, starts: DataFrame, output_path: str, commits_path: str,
                 group: str, topic: str):
        self.spark = spark
        self.starts = starts
        self.output_path = output_path
        self.commits_path = commits_path
        self.group = group
        self.topic = topic

    def process(self, batch: DataFrame, batch_id: int) -> None:
        read = ops.read_from(batch, self.starts, self.topic)
        write_batch(read, self.output_path, batch_id)
        stored = read_batches(self.spark, self.output_path, STORED_SCHEMA).where(F.col(BATCH) == batch_id)
        write_batch(ops.commit_offsets(stored, self.group, self.topic), self.commits_path, batch_id)
