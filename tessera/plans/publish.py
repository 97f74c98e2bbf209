"""Publishing a job's result as text files next to returning it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.sinks import write_new_text
from ..workspace import cut_lineage, fresh_dir


def publish_text(spark: SparkSession, result: DataFrame, to_lines: Callable[[DataFrame], DataFrame],
                 purpose: str, path: str | None = None) -> DataFrame:
    """Materialise ``result`` once, write its text form to a new folder
    (failing if the folder exists) and return the materialised result, so
    the text and the returned rows come from one computation."""
    fixed = cut_lineage(result, spark)
    write_new_text(to_lines(fixed), path or fresh_dir(spark, purpose))
    return fixed
