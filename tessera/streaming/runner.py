"""Starting foreachBatch streams and reading their batch-keyed outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"


def run_stream(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
    output_mode: str = "append",
):
    """Run ``process(batch_df, batch_id)`` for each micro-batch.

    With ``available_now`` the query processes what is available, then
    stops; otherwise it keeps running on the ``processing_time`` trigger and
    the started query is returned to the caller.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of a batch-keyed Parquet table.

    Only the partitions this batch writes are replaced, so a replayed batch
    replaces its own rows and leaves every other batch untouched.
    """
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | StructType | None = None,
                 before: int | None = None) -> DataFrame:
    """Read a batch-keyed table; with ``before`` only batches below it.

    With a ``schema``, a table that has not been written yet reads as empty.
    """
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
    except AnalysisException as exc:
        if schema is None or "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df
