"""Jobs applying change batches to the primary-key table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import keyed as ops
from ..sources.catalog import create_keyed_table, scan_table, table_in_folder
from ..sources.sinks import write_new_parquet
from ..sources.tables import read_table
from ..workspace import fresh_dir

KEY = "pk"
COLUMNS = ["col"]
TABLE = "keyed_table"


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "keyed_changes")


def _base(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "keyed_base").select(KEY, *COLUMNS)


def _write_version(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    """Write a new table version once, to a new location, and read it back."""
    path = fresh_dir(spark, purpose)
    write_new_parquet(ops.require_keys(table, KEY), path)
    return spark.read.parquet(path)


def apply_changes_to_table(spark: SparkSession, name: str, changes: DataFrame) -> DataFrame:
    """Apply a change batch to catalog table ``name`` in one commit.

    The new version is written once to a new location; the commit is the
    switch of the table's location to it, so readers see either the old or
    the new version and the old files stay untouched.
    """
    current = scan_table(spark, name).select(KEY, *COLUMNS)
    result = ops.apply_changes(current, changes, KEY, COLUMNS)
    path = fresh_dir(spark, "keyed-version")
    write_new_parquet(ops.require_keys(result, KEY), path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.read.parquet(path)


def keyed_apply_changes(spark: SparkSession, base: str, rejects: str | None = None, table: str | None = None) -> DataFrame:
    """The keyed table after the whole change batch, committed once.

    The catalog table ``table`` starts from the input table, whose files are
    never modified, and keeps what earlier runs and other writers committed.
    Without a name, a new table is made from the input as it is now.  Changes
    that cannot be applied are written to the new folder ``rejects`` (default:
    a fresh one) with the reason.
    """
    write_new_parquet(keyed_change_rejects(spark, base), rejects or fresh_dir(spark, "rejected-changes"))
    name = table or f"{table_in_folder(spark, base, TABLE)}_{uuid.uuid4().hex}"
    create_keyed_table(spark, name, f"{base.rstrip('/')}/keyed_base.parquet", KEY, {KEY: "string", "col": "string"})
    return apply_changes_to_table(spark, name, _changes(spark, base))


def keyed_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The keyed table after the valid upserts alone."""
    result = ops.upsert(_base(spark, base), _changes(spark, base), KEY, COLUMNS)
    return _write_version(spark, result, "keyed-upserted")


def keyed_delete(spark: SparkSession, base: str) -> DataFrame:
    """The keyed table without every key a valid delete names."""
    result = ops.delete_where_named(_base(spark, base), _changes(spark, base), KEY)
    return _write_version(spark, result, "keyed-deleted")


def keyed_change_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Change rows that cannot be applied, with the reason."""
    return ops.rejected_changes(_changes(spark, base), KEY)


def keyed_history(spark: SparkSession, base: str) -> DataFrame:
    """Every value that a key ever had, with the changes between which it held."""
    return ops.history(_base(spark, base), _changes(spark, base), KEY, COLUMNS)
