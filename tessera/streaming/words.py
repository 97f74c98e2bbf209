"""Word counts per one-second batch of received lines.

The second of a line is its ``received_at`` truncated to the whole second;
counts belong to that second only.  Each micro-batch writes the counts of
its own lines under its batch id, and readers add up the parts of a second.
So a line counts however late it is, and no state has to be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.words import tokens
from .runner import read_batches, run_stream, write_batch

RESULT_SCHEMA = "batch_start timestamp, word string, n long, batch_id long"


def per_second_counts(lines: DataFrame) -> DataFrame:
    """``batch_start, word, n`` over ``received_at, line``."""
    seconds = lines.select(F.date_trunc("second", "received_at").alias("batch_start"), "line")
    return (
        tokens(seconds, "line", "space", keep=("batch_start",))
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def run_word_count(lines: DataFrame, result_path: str, checkpoint: str, **kw):
    """Keep the per-second counts table at ``result_path`` current."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(per_second_counts(batch), result_path, batch_id)

    return run_stream(lines, store, checkpoint, **kw)


def current_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The result table: the count of every (second, word) so far."""
    rows = read_batches(spark, result_path, RESULT_SCHEMA)
    return rows.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))
