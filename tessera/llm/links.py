"""Linking alike rows: candidate groups, pairs inside them, components.

Near-duplicate search puts rows that may be alike under a common key.  The
functions here compare the rows of such a group inside a task and give back
links that grow with the number of rows, never with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage


def split_groups(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Cut the rows of each ``key`` into blocks of about ``most`` members and
    copy each row to every pair of blocks that its own block is part of.

    Any two rows of a key meet in at least one pair of blocks, and no pair
    of blocks holds more than about ``2 * most`` rows, however many rows
    share the key.  A key with at most ``most`` rows stays as it is.  Added
    columns: ``own`` (the row's block), ``low`` and ``high`` (the pair).
    """
    large = (
        rows.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > most)
        .select("__key", F.ceil(F.col("__n") / most).alias("__blocks"))
    )
    blocks = F.coalesce(F.col("__blocks"), F.lit(1))
    return (
        rows.join(large, F.col(key) == F.col("__key"), "left")
        .withColumn("own", F.pmod(F.xxhash64(F.lit(7), F.col(member)), blocks))
        .withColumn("__other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .withColumn("low", F.least("own", "__other"))
        .withColumn("high", F.greatest("own", "__other"))
        .drop("__key", "__blocks", "__other")
    )


def pairs_within(keys: list[np.ndarray], own: np.ndarray, chunk: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with equal ``keys`` (key, low, high), a bounded
    number at a time, as two index arrays into the unsorted rows.

    In a pair of two different blocks only rows of different blocks are
    compared, so every pair of rows comes up once over all block pairs.
    """
    order = np.lexsort(keys[::-1])
    n = len(order)
    if n < 2:
        return
    new = np.zeros(n, bool)
    for k in keys:
        s = k[order]
        new[1:] |= s[1:] != s[:-1]
    starts = np.flatnonzero(new)
    run = np.searchsorted(starts, np.arange(n), side="right")
    end = np.append(starts, n)[run]
    low, high = keys[1][order], keys[2][order]
    mixed = low != high
    block = own[order]
    i = np.arange(n)
    held, size, step = [], 0, 1
    while len(i := i[i + step < end[i]]):
        j = i + step
        use = ~mixed[i] | (block[i] != block[j])
        held.append((order[i[use]], order[j[use]]))
        size += len(held[-1][0])
        step += 1
        if size >= chunk:
            yield np.concatenate([a for a, _ in held]), np.concatenate([b for _, b in held])
            held, size = [], 0
    if size:
        yield np.concatenate([a for a, _ in held]), np.concatenate([b for _, b in held])


def star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links ``a[i] - b[i]`` by one link from each node to the
    smallest node it is connected with; nodes that are smallest are left out."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[u], root[v]), np.maximum(root[u], root[v])
        if np.array_equal(low, high):
            break
        np.minimum.at(root, high, low)
        while not np.array_equal(root, nearer := root[root]):
            root = nearer
    apart = root != np.arange(len(nodes))
    return nodes[apart], nodes[root[apart]]


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (``a``, ``b``: bigint nodes).

    Returns one row ``(node, root)`` for each linked node that is not the
    smallest of its component; ``root`` is that smallest node.

    Each round joins every node to the smallest of its neighbours, first for
    the larger neighbours and then for the smaller ones; after a few rounds
    (their number grows with the logarithm of the nodes) only stars are
    left.  Each round's links are written to shared storage.
    """
    now = cut_lineage(_oriented(links))
    mark = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("__n")).agg(F.min("b").alias("__m"))
        # Larger neighbours of a node move to its smallest neighbour.
        large = _oriented(
            now.join(least, F.col("b") == F.col("__n"))
            .select("a", F.least("b", "__m").alias("b"))
        )
        # Then a node's smaller neighbours, and the node, move to the smallest of them.
        least = large.groupBy(F.col("a").alias("__n")).agg(F.min("b").alias("__m"))
        small = large.join(least, F.col("a") == F.col("__n"))
        now = cut_lineage(_oriented(
            small.select(F.explode(F.array(
                F.struct(F.col("a").alias("a"), F.col("__m").alias("b")),
                F.struct(F.col("b").alias("a"), F.col("__m").alias("b")),
            )).alias("l")).select("l.a", "l.b")
        ))
        seen = now.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if seen == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
