"""Jobs over the wide-column mutation log (``cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cells as ops
from ..sources.sinks import write_new_parquet
from ..sources.tables import read_table
from ..workspace import fresh_dir

GET_FAMILY = "info"
GET_QUALIFIER = "city"
PROFILE = {
    "info": dict.fromkeys(("name", "email_hash", "tier", "city"), ops.text_value),
    "stats": dict.fromkeys(("visits", "minutes", "last_seen"), ops.counter_value),
}


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cells")


def cells_apply_mutations(spark: SparkSession, base: str) -> DataFrame:
    """Visible cells after the whole mutation log, written to a new table."""
    path = fresh_dir(spark, "cells-visible")
    write_new_parquet(ops.visible_cells(_cells(spark, base)), path)
    return spark.read.parquet(path)


def cells_get(spark: SparkSession, base: str) -> DataFrame:
    """``info:city`` of every row key, null where absent or masked."""
    cells = _cells(spark, base)
    keys = cells.select("row_key").distinct()
    return ops.get_column(cells, keys, GET_FAMILY, GET_QUALIFIER)


def cells_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every row with its visible cells as nested maps, in row-key order."""
    return ops.scan_rows(_cells(spark, base))


def cells_delete_family(spark: SparkSession, base: str) -> DataFrame:
    """Puts left after the log's family deletions, written to a new table."""
    cells = _cells(spark, base)
    deletions = cells.where(F.col("op") == ops.DELETE_FAMILY).select("row_key", "family", "version")
    path = fresh_dir(spark, "cells-remaining")
    write_new_parquet(ops.delete_families(cells, deletions), path)
    return spark.read.parquet(path)


def cells_to_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The wide-column table as flat rows with typed columns."""
    return ops.profiles(_cells(spark, base), PROFILE)
