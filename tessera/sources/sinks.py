"""Text sinks: tab-separated key/value lines in a new folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_lines(df: DataFrame, *columns: Column | str, sep: str = "\t") -> DataFrame:
    """One ``value`` string per row: the columns joined by ``sep``, nulls
    written as empty fields."""
    cols = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return df.select(F.concat_ws(sep, *cols).alias("value"))


def write_new_text(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text files under ``path``.

    Fails if ``path`` already exists, so an earlier result is never
    overwritten.
    """
    lines.write.mode("errorifexists").text(path)


def write_new_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a new folder; fails if it exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
