"""Lasting tables in parts, of which a commit replaces only those it touches.

A part is named by a whole number, such as a day.  A commit writes the new
rows of its parts to new folders, and then a short list of where every part
lies now.  Readers follow the newest list, so they see all of a commit or
nothing of it, and read no replaced files; the work of a commit depends on
its parts and not on how many commits came before.  Several tables can share
their commits, such as totals and the offsets they include.

Commits are numbered from 0 without gaps.  A micro-batch uses its own number
and does nothing if an earlier attempt has completed it.  There is one writer
at a time.  Nothing is ever deleted: replaced folders stay until the owner of
the tables removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_PART = "__part"
_LIST = "name string, part bigint, folder string, low bigint, high bigint"


@dataclass
class Parted:
    """A table's columns (DDL) and the part of a row.  ``low`` and ``high`` are
    whole numbers of a row; their least and greatest are kept for each part,
    so that readers can choose."""

    schema: str
    part: Column
    low: Column | None = None
    high: Column | None = None


class PartedTables:
    """The ``tables``, by name, in folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, Parted]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = tables

    def _listed(self, commit: int) -> list[Row]:
        """The list of ``commit``; empty if that isn't complete."""
        try:
            return self.spark.read.schema(_LIST).parquet(f"{self.path}/commits/{commit}").collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return []

    def has(self, commit: int) -> bool:
        return commit >= 0 and bool(self._listed(commit))

    def newest(self) -> int:
        """The number of the last commit, -1 before the first one."""
        step = 1
        while self.has(step - 1):
            step *= 2
        low, high = step // 2 - 1, step - 1  # complete, and not
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.has(middle) else (low, middle)
        return low

    def parts(self, name: str, commit: int | None = None) -> list[Row]:
        """One row (``part``, ``folder``, ``low``, ``high``) for each part of a
        table after ``commit`` (default: the newest)."""
        commit = self.newest() if commit is None else commit
        return [r for r in self._listed(commit) if r.name == name] if commit >= 0 else []

    def rows_of(self, name: str, parts: Iterable[Row]) -> DataFrame:
        """The rows in some ``parts`` of a table."""
        paths, schema = [f"{r.folder}/{_PART}={r.part}" for r in parts], self.tables[name].schema
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str, commit: int | None = None) -> DataFrame:
        """All rows of a table after ``commit`` (default: the newest)."""
        return self.rows_of(name, self.parts(name, commit))

    def commit(self, commit: int, rows: dict[str, DataFrame], replaced: dict[str, Iterable[int]] | None = None) -> None:
        """Let the ``rows`` of each table take the place of the parts that they
        fall into, and of those named in ``replaced``."""
        listed = []
        for name, table in self.tables.items():
            gone = set((replaced or {}).get(name, ()))
            if name in rows:
                new = self._written(name, table, rows[name])
                gone |= {r.part for r in new}
                listed += new
            listed += [r for r in self.parts(name, commit - 1) if r.part not in gone]
        # A list is never empty, even if no part is left.
        listed.append(Row(name=None, part=None, folder=None, low=None, high=None))
        self.spark.createDataFrame(listed, _LIST).coalesce(1).write.mode("append").parquet(f"{self.path}/commits/{commit}")

    def _written(self, name: str, table: Parted, rows: DataFrame) -> list[Row]:
        folder = f"{self.path}/{name}/{uuid.uuid4().hex}"
        # Small parts share a task, and a large one is cut into several files.
        placed = rows.withColumn(_PART, table.part.cast("bigint")).hint("rebalance", _PART)
        placed.write.partitionBy(_PART).parquet(folder)
        written = self.spark.read.schema(f"{table.schema}, {_PART} bigint").parquet(folder)
        low, high = (F.lit(None) if c is None else c for c in (table.low, table.high))
        return written.groupBy(F.col(_PART).alias("part")).agg(F.min(low).cast("bigint").alias("low"), F.max(high).cast("bigint").alias("high")).select(
            F.lit(name).alias("name"), "part", F.lit(folder).alias("folder"), "low", "high"
        ).collect()
