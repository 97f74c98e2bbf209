"""Replayable streaming sources over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TXN_SCHEMA = "txn_id bigint, account_id bigint, ts_ms bigint, amount int, received_at timestamp"
LINE_SCHEMA = "received_at timestamp, line string"
STAY_LINE_SCHEMA = "file_name string, line_no bigint, line string"
MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
)


def stream_table(spark: SparkSession, base: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``base`` with an
    explicit schema, whether it is one file or a folder of part files.  New
    files are picked up as they appear; ``max_files_per_trigger`` bounds a
    micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a file or a folder.
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")


def stream_folder(spark: SparkSession, path: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file arriving in folder ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
