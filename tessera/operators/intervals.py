"""Merging closed intervals that touch or overlap into islands.

Within one key, intervals ``[start, end]`` belong to the same island when
they overlap or touch, directly or through a chain.  The classic window
recipe (a running maximum of ``end`` over all earlier rows of the key)
needs every row of a key in one task, which breaks on a hot key.  Here the
running maximum is computed as a two-level prefix scan instead:

1. rows are split into ``(key, time chunk)`` partitions and merged locally
   into pieces (one per local island), a partial aggregate;
2. the pieces are checkpointed, so the input is scanned and shuffled once
   although two later steps read the pieces;
3. a per-chunk summary of the pieces (greatest end, last piece start) is
   scanned per key to carry state from earlier chunks - one row per chunk;
4. the carried state is joined back to the pieces, each piece learns its
   island start, and pieces are aggregated into islands.

A key that holds a large share of all rows is therefore spread over as
many tasks as it has chunks, and no step holds a whole key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

DEFAULT_CHUNK_SECONDS = 3600

_CHUNK = "__chunk"
_LOCAL_PREV_END = "__local_prev_end"
_LAST_OPEN = "__last_open"
_CARRY_END = "__carry_end"
_CARRY_OPEN = "__carry_open"
_TRUE_OPEN = "__chunk_open"


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    sums: Sequence[str] = (),
    chunk_size: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per island: ``keys``, ``start`` (earliest), ``end`` (greatest)
    and the sum of each column in ``sums``.

    ``start`` and ``end`` are integer columns with ``start <= end``; rows
    with equal keys (compared null-safely) and touching or overlapping
    ``[start, end]`` share an island.  ``chunk_size`` is the width of the
    time chunks used to spread one key over several tasks.
    """
    keys = list(keys)
    sums = list(sums)
    s, e = F.col(start), F.col(end)
    rows = df.select(*keys, start, end, *sums).withColumn(
        _CHUNK, F.floor(s / F.lit(chunk_size)).cast("long")
    )

    local = Window.partitionBy(*keys, _CHUNK).orderBy(start)
    rows = rows.withColumn(
        _LOCAL_PREV_END, F.max(e).over(local.rowsBetween(Window.unboundedPreceding, -1))
    )
    opens_locally = F.col(_LOCAL_PREV_END).isNull() | (s > F.col(_LOCAL_PREV_END))
    rows = rows.withColumn(
        _LAST_OPEN,
        F.max(F.when(opens_locally, s)).over(local.rowsBetween(Window.unboundedPreceding, 0)),
    )
    pieces = cut_lineage(
        rows.groupBy(*keys, _CHUNK, _LAST_OPEN).agg(
            F.max(e).alias(end), *[F.sum(c).alias(c) for c in sums]
        )
    )

    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        pieces.groupBy(*keys, _CHUNK)
        .agg(F.max(end).alias("__chunk_end"), F.max(_LAST_OPEN).alias("__chunk_last_open"))
        .withColumn(_CARRY_END, F.max("__chunk_end").over(earlier))
    )
    summary = summary.withColumn(
        _TRUE_OPEN,
        F.when(
            F.col(_CARRY_END).isNull() | (F.col("__chunk_last_open") > F.col(_CARRY_END)),
            F.col("__chunk_last_open"),
        ),
    ).withColumn(_CARRY_OPEN, F.max(_TRUE_OPEN).over(earlier))
    summary = summary.select(
        *[F.col(k).alias(f"__s_{k}") for k in keys],
        F.col(_CHUNK).alias("__s_chunk"),
        _CARRY_END,
        _CARRY_OPEN,
    )

    cond = [F.col(k).eqNullSafe(F.col(f"__s_{k}")) for k in keys]
    cond.append(F.col(_CHUNK).eqNullSafe(F.col("__s_chunk")))
    opened_here = F.col(_CARRY_END).isNull() | (F.col(_LAST_OPEN) > F.col(_CARRY_END))
    island = F.when(opened_here, F.col(_LAST_OPEN)).otherwise(F.col(_CARRY_OPEN))
    return (
        pieces.join(summary, cond, "inner")
        .groupBy(*keys, island.alias(start))
        .agg(F.max(e).alias(end), *[F.sum(c).alias(c) for c in sums])
    )
