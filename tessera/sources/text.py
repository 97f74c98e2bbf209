"""Reading text files as lines that know where they come from."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _below(folder: str, url: Column) -> Column:
    """The part of a file's URL that lies below ``folder``, as plain text."""
    path = F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    top = re.sub("^[a-z0-9]+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    at = F.locate(top, path)
    return F.when(at > 0, F.substring(path, at + len(top), F.length(path))).otherwise(path)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of all files below ``folder``.

    ``file_name`` is the path below the folder and ``line_no`` counts from 1.
    Only a line feed ends a line; one at the end of a file adds no empty line.

    Large files are read in pieces by many tasks.  A piece numbers its own
    lines, and the number of lines in the pieces before it is added, so the
    text is never shuffled; one short row per piece goes to every task.
    """
    pieces = ["__file", "__from"]
    lines = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__from"),
        F.monotonically_increasing_id().alias("__at"), F.col("value").alias("line"),
    )
    # Both reads are cut in the same way, as they are part of one query.
    before = Window.partitionBy("__file").orderBy("__from").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(*pieces).agg(F.count(F.lit(1)).alias("__n"), F.min("__at").alias("__first")).select(
        *pieces, (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first") + 1).alias("__add")
    )
    return lines.join(F.broadcast(starts), pieces).select(
        _below(folder, F.col("__file")).alias("file_name"), (F.col("__at") + F.col("__add")).alias("line_no"), "line"
    )
