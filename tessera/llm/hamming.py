"""Exact nearest neighbours of 64-bit binary codes by multi-index hashing.

A code is cut into four 16-bit segments.  If every segment of two codes
differs in more than ``r`` bits, the codes differ in at least ``4 (r + 1)``.
So a search that has looked up all segment values within ``r`` bits of the
query's knows every code nearer than that, and it stops at the first radius
where the k-th best distance found is below the bound.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .vectors import matrices, usable

SEGMENTS, SEGMENT_BITS = 4, 16
INDEX_ROWS = 16_384  # codes that one call indexes, on average
QUERY_ROWS = 512  # queries that one call answers, on average
_AT_ONCE = 1 << 20


def sign_code(vector: Column) -> Column:
    """The signs of a vector's projections on 64 fixed random directions, as
    a bigint; null for a vector without a direction."""

    @F.arrow_udf(LongType())
    def code(vectors: pa.Array) -> pa.Array:
        out = np.zeros(len(vectors), np.int64)
        for rows, x in matrices(vectors):
            planes = np.random.default_rng(5).standard_normal((x.shape[1], 64))
            out[rows] = np.packbits(x @ planes >= 0, axis=1).view(np.int64).ravel()
        return pa.array(out)

    zero = F.array().cast("array<double>")
    return F.when(usable(vector), code(F.when(usable(vector), vector.cast("array<double>")).otherwise(zero)))


@cache
def _masks(radius: int) -> np.ndarray:
    every = np.arange(1 << SEGMENT_BITS, dtype=np.uint64)
    return every[np.bitwise_count(every) == radius]


def search(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``codes`` for each of ``queries`` (both unsigned):
    (query number, id, distance), nearest first, smaller ids first in ties."""
    lanes = np.uint64(SEGMENT_BITS) * np.arange(SEGMENTS, dtype=np.uint64)
    low = np.uint64((1 << SEGMENT_BITS) - 1)
    orders, offsets = [], []
    for lane in lanes:
        part = (codes >> lane & low).astype(np.int64)
        orders.append(np.argsort(part, kind="stable"))
        offsets.append(np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << SEGMENT_BITS))]))
    best = np.zeros((3, 0), np.int64)  # query, distance, id
    seen = np.zeros(len(queries), np.int64)
    active = np.arange(len(queries))
    for radius in range(SEGMENT_BITS + 1):
        masks, found = _masks(radius), [best]
        step = max(1, _AT_ONCE // len(masks))
        for at in range(0, len(active), step):
            asked = active[at : at + step]
            for s, lane in enumerate(lanes):
                values = ((queries[asked] >> lane & low)[:, None] ^ masks).astype(np.int64).ravel()
                start, size = offsets[s][values], offsets[s][values + 1] - offsets[s][values]
                hit = np.flatnonzero(size)
                start, size = start[hit], size[hit]
                rows = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                rows = orders[s][rows]
                who = np.repeat(asked[hit // len(masks)], size)
                differ = codes[rows] ^ queries[who]
                apart = np.bitwise_count(differ[:, None] >> lanes & low)
                # A code counts where its nearest segment finds it, and only there.
                first = (apart.min(axis=1) == radius) & (apart.argmin(axis=1) == s)
                who, rows = who[first], rows[first]
                seen += np.bincount(who, minlength=len(queries))
                found.append(np.stack([who, apart[first].sum(axis=1, dtype=np.int64), ids[rows]]))
        best = np.concatenate(found, axis=1)
        best = best[:, np.lexsort(best[::-1])]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        worst = np.full(len(queries), 64 + SEGMENTS)
        worst[best[0][rank == k - 1]] = best[1][rank == k - 1]
        best = best[:, rank < k]
        active = active[(worst[active] >= SEGMENTS * (radius + 1)) & (seen[active] < len(codes))]
        if not len(active):
            break
    return best[0], best[2], best[1]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` by the
    number of differing bits; both have ``id`` and ``code`` (bigint).

    Returns ``query_id``, ``rank`` (1 to ``k``), ``id`` and ``distance``.
    Ties go to the smaller id.  A row of both tables finds itself.  Rows
    without an id or code neither ask nor answer; with fewer than ``k``
    codes all of them are returned.

    The codes are cut into blocks and so are the queries; every block of
    queries is answered over every block of codes, and each query's best
    answers are merged.
    """
    codes, queries = (t.select("id", "code").dropna() for t in (codes, queries))
    blocks, chunks = 1 + codes.count() // INDEX_ROWS, 1 + queries.count() // QUERY_ROWS

    def part(rows: DataFrame, own: str, count: int, other: str, others: int, asks: bool) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(count))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint")))
        ).select("block", "chunk", "id", "code", F.lit(asks).alias("asks"))

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        code, ids = group["code"].to_numpy().view(np.uint64), group["id"].to_numpy()
        who, found, distance = search(code[~asks], ids[~asks], code[asks], k)
        return pd.DataFrame({"query_id": ids[asks][who], "id": found, "distance": distance.astype(np.int32)})

    answers = (
        part(codes, "block", blocks, "chunk", chunks, False)
        .unionByName(part(queries, "chunk", chunks, "block", blocks, True))
        .groupBy("block", "chunk").applyInPandas(answer, "query_id bigint, id bigint, distance int")
    )
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "distance"
    )
