"""A wide-column store's mutation log applied in bulk.

Cells are ``row_key, family, qualifier, version, op, value`` rows with
``op`` one of ``Put``, ``DeleteColumn`` (masks the column's Puts at or
below its version) and ``DeleteFamily`` (masks the whole family of the row
at or below its version; its qualifier is null).

If a column's newest Put is masked, every older Put of that column is
masked too, so the visible cell is simply the newest Put (ties broken by
the greater value, bytes compared unsigned) when it is newer than both the
column's and the family's latest delete.  That needs two partial
aggregates and one join, never a per-column sort of all versions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PUT = "Put"
DELETE_COLUMN = "DeleteColumn"
DELETE_FAMILY = "DeleteFamily"
CELL_COLUMNS = ("row_key", "family", "qualifier", "version", "value")


def family_deletes(cells: DataFrame) -> DataFrame:
    """``row_key, family, __family_deleted``: the latest DeleteFamily version."""
    return (
        cells.where(F.col("op") == DELETE_FAMILY)
        .groupBy("row_key", "family")
        .agg(F.max("version").alias("__family_deleted"))
    )


def visible_cells(cells: DataFrame) -> DataFrame:
    """One row per visible cell: ``row_key, family, qualifier, version, value``.
    A null qualifier names a column like any other."""
    columns = (
        cells.where(F.col("op").isin(PUT, DELETE_COLUMN))
        .groupBy("row_key", "family", "qualifier")
        .agg(
            F.max(F.when(F.col("op") == PUT, F.struct("version", "value"))).alias("__newest"),
            F.max(F.when(F.col("op") == DELETE_COLUMN, F.col("version"))).alias("__column_deleted"),
        )
        .where(F.col("__newest").isNotNull())
    )
    masked_at = F.greatest(F.col("__column_deleted"), F.col("__family_deleted"))
    return (
        columns.join(family_deletes(cells), ["row_key", "family"], "left")
        .where(masked_at.isNull() | (F.col("__newest.version") > masked_at))
        .select("row_key", "family", "qualifier", "__newest.version", "__newest.value")
    )


def get_column(cells: DataFrame, row_keys: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``row_key, value`` for each requested row key: the visible value of
    ``family:qualifier``, or null when the row lacks it."""
    col = visible_cells(cells).where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return row_keys.select("row_key").join(col.select("row_key", "value"), "row_key", "left")


def scan_rows(cells: DataFrame) -> DataFrame:
    """``row_key, cells``: every row with a map family -> (qualifier -> value)
    of its visible cells, in row-key order.  Maps are built per family
    first, then per row.  Cells with a null qualifier are left out of them,
    since a map has no null key, but their rows and families stay."""
    named = F.when(F.col("qualifier").isNotNull(), F.struct("qualifier", "value"))
    families = visible_cells(cells).groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(named)).alias("__q")
    )
    rows = families.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "__q"))).alias("cells")
    )
    return rows.orderBy("row_key")


def text_value(value: Column) -> Column:
    """The bytes as UTF-8 text; null where they aren't valid."""
    return F.try_validate_utf8(value.cast("string"))


def counter_value(value: Column) -> Column:
    """Eight bytes, the least significant one first, as a signed number; null
    for any other length."""
    digits = F.hex(value)
    turned = F.concat(*[F.substring(digits, i, 2) for i in range(15, 0, -2)])
    return F.when(F.length(value) == 8, F.conv(turned, 16, -10).cast("bigint"))


def profiles(cells: DataFrame, columns: dict[str, dict[str, Callable[[Column], Column]]]) -> DataFrame:
    """One flat row per row key: ``row_key``, a typed column for each qualifier
    and ``updated_ms``, the newest version among its cells.

    ``columns`` maps a family to its qualifiers and how their bytes are read.
    Other cells aren't looked at, and rows without one of these are left out.
    """
    family, qualifier = F.col("family"), F.col("qualifier")
    named = {(f, q): read for f, qualifiers in columns.items() for q, read in qualifiers.items()}
    wanted = family.isin(*columns) & (qualifier.isin(*[q for _, q in named]) | (F.col("op") == DELETE_FAMILY))
    here = {(f, q): (family == f) & (qualifier == q) for f, q in named}
    shown = visible_cells(cells.where(wanted)).where(reduce(or_, here.values()))
    return shown.groupBy("row_key").agg(
        *[F.max(F.when(here[f, q], F.col("value"))).alias(q) for f, q in named], F.max("version").alias("updated_ms")
    ).select("row_key", *[read(F.col(q)).alias(q) for (_, q), read in named.items()], "updated_ms")


def delete_families(cells: DataFrame, deletions: DataFrame) -> DataFrame:
    """Puts left after removing whole families: ``deletions`` holds
    ``row_key, family, version`` and masks that row's family at or below the
    version.  Every version of other Puts stays; repeats collapse."""
    latest = deletions.groupBy("row_key", "family").agg(F.max("version").alias("__family_deleted"))
    puts = cells.where(F.col("op") == PUT).select(*CELL_COLUMNS)
    return (
        puts.join(latest, ["row_key", "family"], "left")
        .where(F.col("__family_deleted").isNull() | (F.col("version") > F.col("__family_deleted")))
        .select(*CELL_COLUMNS)
        .distinct()
    )


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """The mutation log with new Puts appended (``row_key, family,
    qualifier, version, value``); reads through ``visible_cells`` see the
    newest version of each cell."""
    new = puts.select(*CELL_COLUMNS).withColumn("op", F.lit(PUT))
    return cells.unionByName(new.select(*cells.columns))
