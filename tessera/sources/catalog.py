"""Catalog tables: naming stored data so that SQL can resolve it."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession


def table_in_folder(spark: SparkSession, base: str, name: str) -> str:
    """The catalog name of table ``name`` of the folder ``base``: each folder
    has a database of its own, so that tables of other folders and users'
    tables of the same name are never touched."""
    database = f"tables_{zlib.crc32(base.rstrip('/').encode()):08x}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return f"{database}.{name}"


def register_parquet_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table ``name`` over the Parquet data under ``path``.  An
    existing table of that name stays as it is, but files added to it since
    it was last read are seen."""
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table in full by name."""
    return spark.table(name)


def create_keyed_table(spark: SparkSession, name: str, path: str, key: str, columns: dict[str, str]) -> None:
    """Create a Parquet catalog table at ``path`` unless ``name`` exists.

    ``key`` is declared ``NOT NULL``; writers enforce its uniqueness (see
    ``tessera.operators.keyed``).
    """
    cols = ", ".join(
        f"{c} {t}{' NOT NULL' if c == key else ''}" for c, t in columns.items()
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{path}'")


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run
    ``statement`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
