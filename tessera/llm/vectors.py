"""Near-duplicate vectors by binary codes with correction factors.

Each unit vector is turned by a random rotation and stored as the signs of
its coordinates, with one number: the inner product of the vector and its
sign code.  Dividing a code's inner product with another rotated vector by
that number estimates the two vectors' cosine without bias, and the error
has a known spread.  Only pairs whose upper confidence bound reaches the
threshold get their cosine computed exactly.

Which pairs are estimated at all: vectors of one label are put into groups
by the signs of random projections, in several independent tables.  Vectors
above the threshold share a group in at least one table with the
probability ``recall``, which sets the number of tables.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .links import components, pairs_within, split_groups, star

ERROR_SPREADS = 4.0  # width of the confidence bound, in standard errors
BUCKET_ROWS = 128  # aimed-at rows of a group before labels divide it
GROUP_ROWS = 10_000  # rows that one call compares, on average
BLOCK_ROWS = 500  # rows of one group before it is cut into blocks


@lru_cache(8)
def rotation(dims: int, seed: int = 1) -> np.ndarray:
    """A random rotation of ``dims`` dimensions, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


@lru_cache(8)
def _planes(dims: int, tables: int, bits: int) -> np.ndarray:
    return np.random.default_rng(2).standard_normal((dims, tables * bits))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, every component finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrices(vectors: pa.Array):
    """The list array's rows as matrices of doubles, one for each length:
    (row numbers, matrix)."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    for dims in np.unique(lengths):
        rows = np.flatnonzero(lengths == dims)
        yield rows, flat[starts[rows][:, None] + np.arange(dims)]


def table_shape(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """(bits per table, tables) for so many vectors.  Two vectors at the
    threshold agree in one projection's sign with the probability
    1 - angle / pi."""
    bits = max(2, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS))) if rows > BUCKET_ROWS else 2
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))


def _index(label: Column, vector: Column, bits: int, tables: int) -> Column:
    """Struct of the sign code, its correction factor and the group keys."""

    @F.arrow_udf("code binary, factor double, groups array<bigint>")
    def index(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        space = spaces.to_numpy(zero_copy_only=False)
        codes: list = [None] * len(vectors)
        factor, groups = np.zeros(len(vectors)), np.zeros((len(vectors), tables), np.int64)
        weights = 1 << np.arange(bits)
        for rows, x in matrices(vectors):
            dims = x.shape[1]
            x = _unit(x)
            turned = x @ rotation(dims).T
            factor[rows] = np.abs(turned).sum(axis=1) / math.sqrt(dims)
            for row, code in zip(rows, np.packbits(turned >= 0, axis=1)):
                codes[row] = code.tobytes()
            signs = (x @ _planes(dims, tables, bits) >= 0).reshape(len(x), tables, bits)
            groups[rows] = _mixed(space[rows, None], (signs @ weights) * tables + np.arange(tables))
        keys = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * tables, groups.ravel())
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(factor), keys], ["code", "factor", "groups"])

    return index(F.xxhash64(label, F.size(vector)), vector)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _mixed(space: np.ndarray, value: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (space ^ value * np.int64(0x9E3779B97F4A7C1)) * np.int64(0x2545F4914F6CDD1D)
    return h ^ h >> 29


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.998) -> DataFrame:
    """One row per vector of ``vectors`` (``vec_id``, ``label``,
    ``embedding``): ``vec_id``, ``n_links`` (other vectors of the same label
    at a cosine of at least ``threshold``), ``component_id`` (the smallest
    ``vec_id`` reachable over links) and ``kept`` (it is its own component's
    id).

    Cosines are computed in double precision; no pair below the threshold
    is linked.  Equal vectors of a label are searched once, as one.  Vectors
    that are null, zero or hold null or non-finite components, and those
    without a label, have no links.  Vectors of different lengths are never
    compared.
    """
    good = vectors.where(F.col("label").isNotNull() & usable(F.col("embedding")))
    distinct = cut_lineage(
        good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    rows = distinct.count()
    bits, tables = table_shape(rows, threshold, recall)
    indexed = distinct.withColumn("i", _index(F.col("label"), F.col("embedding"), bits, tables)).select(
        "first_id", "copies", "embedding", "i.code", "i.factor", "i.groups", F.posexplode("i.groups").alias("table", "key")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        x = _unit(np.stack(group["embedding"].to_numpy()).astype(np.float64))
        dims = x.shape[1]
        turned = x @ rotation(dims).T
        signs = np.stack([np.frombuffer(c, np.uint8) for c in group["code"]])
        signs = (np.unpackbits(signs, axis=1, count=dims) * 2.0 - 1) / math.sqrt(dims)
        factor = group["factor"].to_numpy()
        error = ERROR_SPREADS * np.sqrt(np.maximum(1 - factor**2, 0) / max(dims - 1, 1)) / factor
        keys = np.stack(group["groups"].to_numpy())
        table, ids, copies = (group[c].to_numpy() for c in ("table", "first_id", "copies"))
        found, a, b = np.zeros(len(x), np.int64), [], []
        for i, j in pairs_within([group[c].to_numpy() for c in ("key", "low", "high")], group["own"].to_numpy(), 1 << 15):
            estimate = np.einsum("ij,ij->i", signs[i], turned[j]) / factor[i]
            maybe = estimate + error[i] >= threshold
            i, j = i[maybe], j[maybe]
            near = np.einsum("ij,ij->i", x[i], x[j]) >= threshold
            i, j = i[near], j[near]
            u, v = star(ids[i], ids[j])
            a.append(u)
            b.append(v)
            # A pair that meets in several tables counts in the first of them.
            first = (keys[i] == keys[j]).argmax(axis=1) == table[i]
            np.add.at(found, i[first], copies[j[first]])
            np.add.at(found, j[first], copies[i[first]])
        counted = np.flatnonzero(found)
        links = pd.DataFrame({"vec_id": ids[counted], "found": found[counted], "root": None})
        if a:
            u, v = star(np.concatenate(a), np.concatenate(b))
            links = pd.concat([links, pd.DataFrame({"vec_id": u, "found": 0, "root": v})])
        return links.astype({"vec_id": "int64", "found": "int64", "root": "Int64"})

    parts = 1 + rows * tables // GROUP_ROWS
    links = cut_lineage(
        split_groups(indexed, "key", "first_id", BLOCK_ROWS)
        .groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(parts)).alias("part"), F.size("embedding").alias("dims"))
        .applyInPandas(compare, "vec_id bigint, found bigint, root bigint")
    )
    counts = links.groupBy("vec_id").agg(F.sum("found").alias("found"))
    roots = components(links.where("root is not null").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    known = (
        distinct.join(counts, F.col("first_id") == F.col("vec_id"), "left")
        .join(roots, F.col("first_id") == F.col("node"), "left")
        .select(
            "label", "embedding",
            (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
            F.coalesce("root", "first_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )
