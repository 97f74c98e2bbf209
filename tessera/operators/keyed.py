"""Bulk upserts and deletes on a primary-key table.

A change batch has ``seq`` (apply order), ``op``, the key and the new
column values.  A change is valid when its key is not null and its
``op``, trimmed and ignoring case, is ``UPSERT`` or ``DELETE``; other rows
are rejected with a reason.  Rows sharing ``seq`` are the same change.
Per key only the valid change with the greatest ``seq`` matters, found
with a partial ``max_by`` aggregate so a key changed very often costs one
buffer per task.  The new table version is the base table minus every
changed key, plus the keys whose last change is an upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .relational import next_in_order

UPSERT = "UPSERT"
DELETE = "DELETE"
NULL_KEY = "null_pk"
BAD_OP = "bad_op"


def normalized_op(op: str = "op"):
    return F.upper(F.trim(F.col(op)))


def classify_changes(changes: DataFrame, key: str = "pk") -> DataFrame:
    """Add ``reason``: null for a valid change, else ``null_pk`` or ``bad_op``."""
    return changes.withColumn(
        "reason",
        F.when(F.col(key).isNull(), F.lit(NULL_KEY))
        .when(~normalized_op().isin(UPSERT, DELETE) | normalized_op().isNull(), F.lit(BAD_OP)),
    )


def rejected_changes(changes: DataFrame, key: str = "pk") -> DataFrame:
    """``seq, op, pk, reason`` of every invalid change row, repeats kept."""
    return classify_changes(changes, key).where(F.col("reason").isNotNull()).select("seq", "op", key, "reason")


def valid_changes(changes: DataFrame, key: str = "pk") -> DataFrame:
    """Valid changes with ``op`` normalized; repeats are kept, since taking
    any of them gives the same table."""
    return (
        classify_changes(changes, key)
        .where(F.col("reason").isNull())
        .withColumn("op", normalized_op())
        .drop("reason")
    )


def last_change(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: ``op`` and ``columns`` of the change with the greatest seq."""
    winner = F.max_by(F.struct("op", *columns), F.col("seq"))
    return changes.groupBy(key).agg(winner.alias("__w")).select(
        key, F.col("__w.op").alias("op"), *[F.col(f"__w.{c}").alias(c) for c in columns]
    )


def apply_changes(base: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The table after the batch: untouched base rows plus the keys whose
    last valid change is an upsert."""
    last = last_change(valid_changes(changes, key), key, columns)
    kept = base.join(last.select(key), key, "left_anti")
    upserted = last.where(F.col("op") == UPSERT).select(key, *columns)
    return kept.select(key, *columns).unionByName(upserted)


def upsert(base: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The table after applying only the valid upserts (deletes ignored)."""
    ups = valid_changes(changes, key).where(F.col("op") == UPSERT)
    last = last_change(ups, key, columns)
    kept = base.join(last.select(key), key, "left_anti")
    return kept.select(key, *columns).unionByName(last.select(key, *columns))


def delete_where_named(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Base rows whose key no valid delete names, unchanged.

    The predicate "key equals some deleted key" is a left anti-join, so the
    set of deleted keys is never collected.
    """
    dels = valid_changes(changes, key).where(F.col("op") == DELETE).select(key).distinct()
    return base.join(dels, key, "left_anti")


def history(base: DataFrame, changes: DataFrame, key: str, columns: list[str], chunk_size: int = 4096) -> DataFrame:
    """``key``, ``columns``, ``from_seq`` and ``to_seq``: every value a key had
    and the changes that set it and ended it.

    ``from_seq`` is null for a value of the base table, ``to_seq`` for one that
    still holds.  After all changes up to ``s`` the table is made of the rows
    with ``from_seq`` null or at most ``s`` and ``to_seq`` null or above it.
    Keys that change very often are ordered in chunks of ``chunk_size`` seqs.
    """
    steps = valid_changes(changes, key).select(key, "seq", "op", *columns).dropDuplicates(["seq"])
    # The base's values come before every change.
    first = base.select(key, F.lit(None).cast("bigint").alias("seq"), F.lit(UPSERT).alias("op"), *columns)
    lowest = F.lit(-(1 << 63)).cast("bigint")
    both = steps.unionByName(first).withColumn("__at", F.coalesce("seq", lowest))
    chunk = F.floor(F.col("__at") / chunk_size)
    return (
        next_in_order(both, [key], chunk, ["__at"]).where(F.col("op") == UPSERT)
        .select(key, *columns, F.col("seq").alias("from_seq"), F.col("next.__at").alias("to_seq"))
    )


def require_keys(df: DataFrame, key: str) -> DataFrame:
    """Fail the write if a key is null; keys are the table's identity."""
    return df.withColumn(
        key, F.when(F.col(key).isNull(), F.raise_error(F.lit(f"null primary key {key}"))).otherwise(F.col(key))
    )


def delete_where(table: DataFrame, predicate) -> DataFrame:
    """Rows for which ``predicate`` is not true; a null outcome deletes
    nothing."""
    return table.where(~F.coalesce(predicate, F.lit(False)))
