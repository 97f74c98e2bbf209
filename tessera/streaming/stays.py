"""Merged stays kept current as stay lines stream in.

State is the table of merged islands itself, in parts by the local day on
which an island starts.  A micro-batch parses its lines (setting rejects
aside) and merges them with the islands of those days that hold anything
they could touch: an island is itself an interval with a minute total, so a
late stay can extend, join or bridge islands.  Only these days are written
again, and readers never see a replaced island.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.localtime import format_local_time
from ..operators import logs as log_ops
from ..operators import stays as ops
from ..operators.intervals import merge_intervals
from ..sources.parted import Parted, PartedTables
from ..sources.tables import spread_small_input
from .runner import write_batch

ISLAND_SCHEMA = "user string, location string, start_s bigint, end_s bigint, minutes bigint"
ISLANDS = "islands"
DAY_SECONDS = 86_400


def _tables(spark: SparkSession, state_path: str) -> PartedTables:
    day = F.floor((F.col("start_s") + ops.LOCAL_OFFSET_SECONDS) / DAY_SECONDS)
    return PartedTables(spark, state_path, {ISLANDS: Parted(ISLAND_SCHEMA, day, F.col("start_s"), F.col("end_s"))})


def merged_stays(spark: SparkSession, state_path: str) -> DataFrame:
    """The result table: one row per island with the summed minutes."""
    return _tables(spark, state_path).read(ISLANDS).select(
        "user", "location", "start_s", "minutes",
        format_local_time("start_s", ops.LOCAL_OFFSET_SECONDS).alias("start_text"),
    )


def _near(parts: Iterable[Row], added: Iterable[Row]) -> list[Row]:
    """The parts that get a row, and those that hold something between ``low``
    and ``high`` of an added one."""
    apart: list[list[int]] = []
    for r in sorted(added, key=lambda r: r.low):
        if apart and r.low <= apart[-1][1]:
            apart[-1][1] = max(apart[-1][1], r.high)
        else:
            apart.append([r.low, r.high])
    own = {r.part for r in added}
    return [p for p in parts if p.part in own or any(p.low <= high and p.high >= low for low, high in apart)]


class StayMerger:
    """foreachBatch body that folds new stay lines into the islands table."""

    def __init__(self, spark: SparkSession, state_path: str, rejects_path: str,
                 keep: tuple[str, ...] = ("file_name", "line_no")):
        self.tables = _tables(spark, state_path)
        self.rejects_path = rejects_path
        self.keep = keep

    def merge_lines(self, lines: DataFrame, batch_id: int) -> None:
        if self.tables.has(batch_id):
            return
        # The micro-batch is used by several actions; keep its parse for
        # their duration only.
        classified = ops.classify_stay_lines(spread_small_input(lines)).persist()
        try:
            self._merge_classified(classified, batch_id)
        finally:
            classified.unpersist()

    def _merge_classified(self, classified: DataFrame, batch_id: int) -> None:
        rejects = classified.where(F.col("reason").isNotNull()).select(*self.keep, "line", "reason")
        write_batch(rejects, self.rejects_path, batch_id)
        stays = ops.stay_end(classified.where(F.col("reason").isNull()).select("user", "location", "start_s", "minutes"))
        # One short row for each day on which a stay starts.
        added = stays.groupBy(self.tables.tables[ISLANDS].part.alias("part")).agg(F.min("start_s").alias("low"), F.max("end_s").alias("high"))
        near = _near(self.tables.parts(ISLANDS, batch_id - 1), added.collect())
        both = self.tables.rows_of(ISLANDS, near).unionByName(stays)
        merged = merge_intervals(both, ops.STAY_KEYS, "start_s", "end_s", ["minutes"])
        self.tables.commit(batch_id, {ISLANDS: merged.select("user", "location", "start_s", "end_s", "minutes")},
                           {ISLANDS: [p.part for p in near]})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.merge_lines(batch, batch_id)


class LogStayMerger(StayMerger):
    """Stay merging fed by a partitioned log; commits what it processed."""

    def __init__(self, spark: SparkSession, state_path: str, rejects_path: str, commits_path: str,
                 group: str, topic: str):
        super().__init__(spark, state_path, rejects_path, keep=("partition", "offset"))
        self.commits_path = commits_path
        self.group = group
        self.topic = topic

    def process(self, batch: DataFrame, batch_id: int) -> None:
        msgs = batch.where((F.col("topic") == self.topic))
        values = msgs.where(F.col("value").isNotNull()).select(
            "partition", "offset", F.col("value").alias("line")
        )
        self.merge_lines(values, batch_id)
        commits = log_ops.commit_offsets(msgs.select("partition", "offset"), self.group, self.topic)
        write_batch(commits, self.commits_path, batch_id)
