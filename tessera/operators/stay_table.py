"""A lasting table that holds every stay once and counts its copies.

Stay files arrive again and again, and so do their lines.  The table knows
which files it has taken in, and each stay knows how often it was delivered,
so a repeated load changes nothing and the order of loads doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.localtime import local_date
from ..sources.parted import Parted, PartedTables
from ..workspace import cut_lineage
from . import stays as ops

TASK_ROWS = 1_000_000  # sorted by one task
STAY = ("user", "location", "start_s", "minutes")
SCHEMA = "user string, location string, start_s bigint, minutes bigint, day date, copies bigint, first_file string"


def _spread(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` over so many tasks that each gets a bounded number: the first
    file of a stay is text, and Spark sorts a task's rows to find the least."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, count // TASK_ROWS + 1), *rows.columns)


class StayTable:
    """The stay table in folder ``path``, in parts by local day.  It is made by
    the first load and never replaced."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = PartedTables(spark, path, {
            "stays": Parted(SCHEMA, F.unix_date("day")),
            "files": Parted("file_name string", F.lit(0)),
        })

    def read(self) -> DataFrame:
        return self.tables.read("stays")

    def load(self, lines: DataFrame, rejects: str) -> None:
        """Take in the stay lines (``file_name``, ``line_no``, ``line``) of all
        files that no earlier load has taken in.  Unreadable lines go to the new
        folder ``rejects`` with the reason.

        Stays and file names are committed together, so a load that breaks off
        can simply be repeated.  Only the days that get a stay are rewritten."""
        last = self.tables.newest()
        known = self.tables.read("files", last)
        new = lines.join(known, "file_name", "left_anti")
        names = cut_lineage(new.select("file_name").distinct())
        stays, rejected = ops.split_stay_lines(new)
        rejected.write.parquet(rejects)
        if names.isEmpty():
            return
        day = local_date("start_s", ops.LOCAL_OFFSET_SECONDS)
        days = {r[0]: r[1] for r in stays.groupBy(F.unix_date(day)).count().collect()}  # one short row a day
        held = self.tables.rows_of("stays", [r for r in self.tables.parts("stays", last) if r.part in days])
        added = _spread(stays, sum(days.values())).select(
            *STAY, day.alias("day"), F.lit(1).cast("bigint").alias("copies"), F.col("file_name").alias("first_file")
        )
        both = _spread(held, held.count()).unionByName(added)
        merged = both.groupBy(*STAY, "day").agg(F.sum("copies").alias("copies"), F.min("first_file").alias("first_file"))
        self.tables.commit(last + 1, {"stays": merged.select(held.columns), "files": known.union(names)})
