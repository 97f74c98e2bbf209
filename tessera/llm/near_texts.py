"""Groups of texts that share most of their runs of five words.

Texts are compared if their fingerprints (see ``minhash``) agree in at least
one of 25 bands of five places, which a pair at a similarity of 0.8 misses
once in 20,000 times.  Tasks estimate the similarity of such pairs from the
whole fingerprints, and the pairs that may reach the limit are checked on the
texts' own runs of words.

A large group of alike texts has far more pairs than links are needed to hold
it together.  So the strongest pairs that connect a group are checked first;
of the others only those between texts that are then still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .links import components, pairs_within, split_groups, star
from .minhash import PLACES, shingle_hashes, with_fingerprints

BANDS, BAND_PLACES = 25, 5
LEAST = 0.8
MARGIN = 0.11  # three standard errors of an estimate at the limit
GROUP_ROWS = 10_000  # rows that one call compares, on average
BLOCK_ROWS = 500  # rows of one key before it is cut into blocks
_PAIRS_AT_ONCE = 1 << 16


def strongest(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Which of the links ``a[i] - b[i]`` connect all that the links connect,
    with the largest weights: indices, fewer than there are nodes."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = np.argsort(-weight, kind="stable")
    u, v = at[: len(a)][order], at[len(a):][order]
    part, kept = np.arange(len(nodes)), np.zeros(len(a), bool)
    while len(live := np.flatnonzero(part[u] != part[v])):
        first = np.full(len(nodes), len(a))
        np.minimum.at(first, part[u[live]], live)
        np.minimum.at(first, part[v[live]], live)
        chosen = np.unique(first[first < len(a)])
        kept[order[chosen]] = True
        joined, root = star(part[u[chosen]], part[v[chosen]])
        now = np.arange(len(nodes))
        now[joined] = root
        part = now[part]
    return np.flatnonzero(kept)


def _proposed(rows: DataFrame, groups: int, least: float, fewest: bool) -> DataFrame:
    """Distinct pairs ``a < b`` of ``rows`` (``key``, ``node``, ``root``, ``minhash``)
    with a common key and different roots that may reach the limit; if
    ``fewest``, only the strongest that connect the others."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        node, root = group["node"].to_numpy(), group["root"].to_numpy()
        places = np.frombuffer(b"".join(group["minhash"]), np.uint16).reshape(-1, PLACES)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        keys = [group[c].to_numpy() for c in ("key", "low", "high")]
        for i, j in pairs_within(keys, group["own"].to_numpy(), _PAIRS_AT_ONCE):
            apart = root[i] != root[j]
            i, j = i[apart], j[apart]
            for at in range(0, len(i), _PAIRS_AT_ONCE):
                x, y = i[at : at + _PAIRS_AT_ONCE], j[at : at + _PAIRS_AT_ONCE]
                same = (places[x] == places[y]).mean(axis=1)
                near = same >= least - MARGIN
                found.append((np.minimum(node[x], node[y])[near], np.maximum(node[x], node[y])[near], same[near]))
            if fewest:
                a, b, same = (np.concatenate(c) for c in zip(*found))
                use = strongest(a, b, same)
                found = [(a[use], b[use], same[use])]
        a, b, _ = (np.concatenate(c) for c in zip(*found))
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    return (
        split_groups(rows, "key", "node", BLOCK_ROWS)
        .groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(groups)).alias("part"))
        .applyInPandas(compare, "a bigint, b bigint").distinct()
    )


def _word_runs(texts: DataFrame) -> DataFrame:
    """``node`` and ``runs``, the distinct hashes of the text's runs of words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                runs = np.unique(shingle_hashes([text.as_buffer().to_pybytes()])[1]).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([runs], pa.list_(pa.int64()))], ["node", "runs"])

    return texts.select("node", "text").mapInArrow(hashed, "node bigint, runs array<bigint>")


def _checked(pairs: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts have at least ``least`` of their runs in common."""
    left, right = (runs.select(F.col("node").alias(c), F.col("runs").alias(f"{c}_runs")) for c in ("a", "b"))
    common = F.size(F.array_intersect("a_runs", "b_runs"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("n"), (F.size("a_runs") + F.size("b_runs")).alias("sizes"))
    return both.where(F.col("n") >= least * (F.col("sizes") - F.col("n"))).select("a", "b")


def near_texts(docs: DataFrame, least: float = LEAST) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``component_id``, the
    smallest ``doc_id`` reachable over texts whose runs of five words have a
    Jaccard similarity of ``least`` or more (the document's own included).

    Equal texts, told by a 64-bit hash, are one node of the search.  Null,
    empty and blank texts are alike; a text of fewer than five words is one
    run.  Rows without a ``doc_id`` take part but never name a group, unless
    all its rows lack one; then ``component_id`` is null.  Other columns are
    not read.

    Pairs that are nearly alike but below the limit are all checked where
    nothing else connects their texts, so many such texts cost more.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    marked = cut_lineage(with_fingerprints(docs).select("doc_id", "node", "minhash"))
    nodes = marked.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("minhash").alias("minhash"))
    width = 2 * BAND_PLACES
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("minhash", 1 + width * i, width)) for i in range(BANDS)])
    keyed = nodes.select("node", F.explode(bands).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = cut_lineage(keyed.join(shared, "key", "left_semi"))
    groups = 1 + keyed.count() // GROUP_ROWS
    prints = marked.select("node", "minhash").dropDuplicates(["node"])
    asked = keyed.select("node").distinct()
    runs = cut_lineage(_word_runs(docs.join(asked, "node", "left_semi").dropDuplicates(["node"])))

    rows = keyed.join(prints, "node")
    links = cut_lineage(_checked(_proposed(rows.withColumn("root", F.col("node")), groups, least, True), runs, least))
    rooted = components(links).withColumnRenamed("root", "__root")
    apart = rows.join(rooted, "node", "left").withColumn("root", F.coalesce("__root", "node"))
    # A key whose texts are all connected has nothing left to compare.
    open_keys = apart.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    more = _checked(_proposed(apart.join(open_keys.select("key"), "key", "left_semi"), groups, least, False), runs, least)

    found = nodes.select("node", "first_id").join(components(links.union(more)), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.select("doc_id", "node").join(found.join(named, "root").select("node", "component_id"), "node").select("doc_id", "component_id")
