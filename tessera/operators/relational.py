"""Joins, unions, sorts and positions.

Equi-joins are written as plain joins: Catalyst checks the estimated size
of each side against ``spark.sql.autoBroadcastJoinThreshold`` and
broadcasts only a side below it, otherwise it plans a sort-merge join;
adaptive execution re-checks with runtime sizes and splits skewed join
partitions (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def union_tagged(parts: dict[str, DataFrame], key: Column | str, payload: dict[str, Column]) -> DataFrame:
    """Differently shaped inputs as one ``(key, tag, payload)`` table.

    ``parts`` maps a tag to its DataFrame; ``payload`` maps the same tag to
    the column expression that becomes its payload.  The key column must
    exist under the same name in every part.
    """
    key_name = key if isinstance(key, str) else None
    out = None
    for tag, df in parts.items():
        k = F.col(key_name) if key_name else key
        piece = df.select(k.alias(key_name or "key"), F.lit(tag).alias("tag"), payload[tag].alias("payload"))
        out = piece if out is None else out.unionByName(piece)
    return out


def dense_positions(
    df: DataFrame,
    order: Sequence[Column],
    pos: str = "pos",
    groups: Sequence[str] = (),
    ordered_output: bool = True,
) -> DataFrame:
    """Add ``pos``: the 1-based position of each row in a total ``order``,
    counted separately within each combination of ``groups`` if given.

    Positions are distinct and consecutive.  No window spans a whole group
    or the whole table, so no task ever holds all rows of a hot group:

    1. a global sort by ``(*groups, *order)`` range-partitions the rows, and
       ``monotonically_increasing_id`` encodes (partition, index in it);
    2. the sorted rows are checkpointed so every later step sees the same
       partitioning;
    3. row counts per (partition, group) - at most one row per partition
       plus one per group - give each slice its offset, which is joined back.

    With ``ordered_output`` the rows are returned in ``(*groups, pos)``
    order.  ``order`` must be total within a group for deterministic
    positions.
    """
    groups = list(groups)
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    sorted_rows = df.orderBy(*sort_cols).withColumn("__mid", F.monotonically_increasing_id())
    fixed = cut_lineage(sorted_rows).withColumn(
        "__part", F.shiftright(F.col("__mid"), _ROW_BITS)
    ).withColumn("__local", F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))

    # One row per (partition, group) slice: its size and first local index.
    slices = fixed.groupBy(
        F.col("__part").alias("__spart"), *[F.col(g).alias(f"__s_{g}") for g in groups]
    ).agg(F.count(F.lit(1)).alias("__size"), F.min("__local").alias("__first"))
    earlier = Window.partitionBy(*[f"__s_{g}" for g in groups]).orderBy("__spart").rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not groups:
        earlier = Window.orderBy("__spart").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__offset", F.coalesce(F.sum("__size").over(earlier), F.lit(0))).drop(
        "__size"
    )
    if not groups:
        slices = F.broadcast(slices)  # one row per partition of the sort
    cond = [F.col("__part") == F.col("__spart")] + [
        F.col(g).eqNullSafe(F.col(f"__s_{g}")) for g in groups
    ]
    result = (
        fixed.join(slices, cond, "inner")
        .withColumn(pos, (F.col("__offset") + F.col("__local") - F.col("__first") + 1).cast("bigint"))
        .drop("__mid", "__part", "__local", "__spart", "__first", "__offset",
              *[f"__s_{g}" for g in groups])
    )
    if ordered_output:
        result = result.orderBy(*[F.col(g).asc_nulls_first() for g in groups], pos)
    return result


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total ``order`` with their 1-based rank.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, never a full sort.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank", spread_by: Sequence[str] = (), buckets: int = 16) -> DataFrame:
    """The first ``k`` rows of each group in a total ``order``, ranked 1..k.

    A group's rows are first split into ``buckets`` by a hash of the
    ``spread_by`` columns and each bucket keeps only its own top ``k``; the
    group's overall top ``k`` is among those, so the final ranking window
    sees at most ``k * buckets`` rows per group however large the group is.
    """
    groups = list(groups)
    candidates = df
    if spread_by:
        bucket = F.pmod(F.xxhash64(*spread_by), F.lit(buckets))
        local = Window.partitionBy(*groups, bucket).orderBy(*order)
        candidates = df.withColumn("__local", F.row_number().over(local)).where(F.col("__local") <= k).drop(
            "__local"
        )
    final = Window.partitionBy(*groups).orderBy(*order)
    return candidates.withColumn(rank, F.row_number().over(final).cast("int")).where(F.col(rank) <= k)


def next_in_order(df: DataFrame, groups: Sequence[str], chunk: Column, order: Sequence[str]) -> DataFrame:
    """Add ``next``: the ``order`` columns of the row that follows in its
    group, null for the last one.

    ``chunk`` is a number that never falls along the order.  Each chunk of a
    group is ordered on its own; where it ends, the first row of the group's
    next chunk follows.  So a window holds one chunk, or one row per chunk.
    ``groups`` and ``order`` must not be null.
    """
    groups = list(groups)
    row = F.struct(*order)
    rows = df.withColumn("__chunk", chunk)
    firsts = rows.groupBy(*groups, "__chunk").agg(F.min(row).alias("__first"))
    after = F.lead("__first").over(Window.partitionBy(*groups).orderBy("__chunk"))
    firsts = firsts.select(*groups, "__chunk", after.alias("__after"))
    inside = F.lead(row).over(Window.partitionBy(*groups, "__chunk").orderBy(*order))
    return (
        rows.withColumn("next", inside).join(firsts, [*groups, "__chunk"])
        .withColumn("next", F.coalesce("next", "__after")).drop("__chunk", "__after")
    )


def secondary_sort(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int) -> DataFrame:
    """Bring each key's rows into one partition, ordered by ``order`` within
    the key (the shuffle-then-sort a reducer sees)."""
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys, *order)
