"""Keyed and global aggregates.

All of them are native aggregate functions, so Spark combines partial
results map-side before the shuffle; a hot key costs one partial buffer
per task rather than one task holding all its rows.  The collecting
aggregates (``collect_*``) are the exception in that their *result* for a
key is as large as the key's distinct or total values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, out: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def count_by_key(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Rows per key; a null key is its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def count_groups(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Exact number of distinct keys, a null key counting as one group."""
    has_null = F.max(F.col(key).isNull().cast("int"))
    return df.agg((F.count_distinct(key) + F.coalesce(has_null, F.lit(0))).cast("bigint").alias(out))


def collect_set_by_key(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """Distinct non-null values per key, sorted ascending (code-point order)."""
    return df.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias(out))


def collect_list_by_key(df: DataFrame, key: str, value: str, out: str = "values",
                        count: str | None = None) -> DataFrame:
    """All non-null values per key, duplicates kept, sorted ascending; with
    ``count`` also the number of rows of the key (null values included)."""
    aggs = []
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    aggs.append(F.array_sort(F.collect_list(value)).alias(out))
    return df.groupBy(key).agg(*aggs)


def total_length(df: DataFrame, text: str, out: str = "total") -> DataFrame:
    """Sum of text lengths in code points; 0 for an empty table."""
    return df.agg(F.coalesce(F.sum(F.char_length(text)), F.lit(0)).cast("bigint").alias(out))


def count_matching(df: DataFrame, text: str, needles: list[str]) -> DataFrame:
    """One row per needle with the number of rows whose text contains it,
    all counted in a single pass over the input."""
    counts = df.agg(*[
        F.count_if(F.coalesce(F.instr(text, n) > 0, F.lit(False))).alias(f"__n{i}")
        for i, n in enumerate(needles)
    ])
    pairs = F.array(*[
        F.struct(F.lit(n).alias("needle"), F.col(f"__n{i}").cast("bigint").alias("n"))
        for i, n in enumerate(needles)
    ])
    return counts.select(F.inline(pairs))


def null_skipping_mean(value: Column | str) -> Column:
    """Mean of the non-null values; NaN (not null) when there are none.

    A (sum, count) pair that Spark merges partially, like any native
    aggregate.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double")),
        F.lit(float("nan")),
    )
