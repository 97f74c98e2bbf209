"""Loading the named Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Parquet keeps filters and column selections of later steps at the scan
    (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has
    cores (a single small file) over all cores before CPU-heavy work.

    Large inputs already arrive in many splits and are left untouched.
    Hashing the row is deterministic on retry and, unlike round-robin,
    needs no local sort first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *df.columns)
    return df


def spread_by_size(df: DataFrame, column: str, size: int) -> DataFrame:
    """Spread rows over as many tasks as leave each about ``size`` bytes of a
    text column."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return df.repartition(total // size + 1, *df.columns)
