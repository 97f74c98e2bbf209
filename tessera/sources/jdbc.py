"""Reading a relational table over JDBC in parallel partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` with ``partitions`` concurrent queries split on the
    numeric ``column``.

    The bounds only decide the split points: the first partition also
    takes rows below ``lower`` and rows whose column is null, the last takes
    rows above ``upper``, so every row is read exactly once whatever the
    bounds and partition count.
    """
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties or {},
    )
