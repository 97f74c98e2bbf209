"""Jobs over customers, suppliers and nations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table


def _parties(spark: SparkSession, base: str, with_kind: bool) -> DataFrame:
    c = read_table(spark, base, "customer").select(
        F.col("c_custkey").alias("party_key"), F.col("c_name").alias("name"),
        F.col("c_nationkey").alias("nationkey"), *([F.lit("customer").alias("kind")] if with_kind else []),
    )
    s = read_table(spark, base, "supplier").select(
        F.col("s_suppkey").alias("party_key"), F.col("s_name").alias("name"),
        F.col("s_nationkey").alias("nationkey"), *([F.lit("supplier").alias("kind")] if with_kind else []),
    )
    return c.unionByName(s)


def union_parties(spark: SparkSession, base: str) -> DataFrame:
    """Customers and suppliers as one table, duplicates kept."""
    return _parties(spark, base, with_kind=False)


def join_union_parties(spark: SparkSession, base: str) -> DataFrame:
    """Nations joined with every customer and supplier of that nation.

    The union feeds one join; the nation table is a small dimension that
    Catalyst broadcasts after checking its size.
    """
    nation = read_table(spark, base, "nation").select("n_nationkey", "n_name")
    parties = _parties(spark, base, with_kind=True)
    return parties.join(nation, parties["nationkey"] == nation["n_nationkey"], "inner").select(
        "n_nationkey", "n_name", "kind", "party_key", F.col("name").alias("party_name")
    )
