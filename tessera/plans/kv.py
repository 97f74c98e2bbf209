"""Jobs over the warehouse key-value table ``kv_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..sources.catalog import register_parquet_table, scan_table, table_in_folder
from ..sources.tables import read_table

KV_TABLE = "kv_pairs"

# The warehouse query: pairs with a key below 10, as text, in key order.  The
# hash only spreads a frequent key over several range partitions of the sort.
SMALL_KEYS_SQL = """
SELECT key, value, concat('Key: ', CAST(key AS STRING), ', Value :', value) AS line
FROM {table}
WHERE key < 10
ORDER BY key, xxhash64(value, payload)
"""


def _kv(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, KV_TABLE)


def _catalog_kv(spark: SparkSession, base: str) -> str:
    name = table_in_folder(spark, base, KV_TABLE)
    register_parquet_table(spark, name, f"{base.rstrip('/')}/{KV_TABLE}.parquet")
    return name


def collect_set_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values of each key, sorted."""
    return agg.collect_set_by_key(_kv(spark, base), "key", "value", "values")


def group_payloads_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Row count and sorted non-null payloads of each key."""
    return agg.collect_list_by_key(_kv(spark, base), "key", "payload", "payloads", count="n")


def count_groups(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct keys, null counting once."""
    return agg.count_groups(_kv(spark, base), "key")


def count_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Rows per key, null being a group."""
    return agg.count_by_key(_kv(spark, base), "key")


def sort_by_key(spark: SparkSession, base: str) -> DataFrame:
    """All rows in ascending key order, null keys first.

    Rows of equal keys are ordered by a hash of the row so the range
    partitioning of the sort can split a very frequent key.
    """
    return _kv(spark, base).orderBy(F.col("key").asc_nulls_first(), F.xxhash64("value", "payload"))


def kv_count_rows(spark: SparkSession, base: str) -> DataFrame:
    """Row count of the key-value table, resolved by name in the catalog."""
    return agg.count_rows(scan_table(spark, _catalog_kv(spark, base)))


def kv_small_keys_report(spark: SparkSession, base: str) -> DataFrame:
    """Pairs with key below 10 as ``Key: k, Value :v`` lines, in key order."""
    return spark.sql(SMALL_KEYS_SQL.format(table=_catalog_kv(spark, base)))
