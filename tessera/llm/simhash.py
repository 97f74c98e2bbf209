"""Near-duplicate documents by 64-bit similarity fingerprints.

Each document gets a fingerprint whose bits are majority votes of its word
shingles' hashes.  Fingerprints that differ in at most three bits link their
documents, and linked documents form a group.

Finding the pairs: of the four 16-bit quarters of two linked fingerprints at
least one is equal.  The other 48 bits are read as a 23-bit and a 25-bit
word.  Either the 23-bit words differ in at most two bits, and then they
share a Golay key (see ``golay``), or all three differing bits are in them,
and then the 25-bit words are equal.  So each fingerprint gets up to seven
keys per quarter, linked fingerprints always share one, and the true
distance is checked among rows with a common key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..workspace import cut_lineage
from . import golay
from .links import components, pairs_within, split_groups, star

SEED = 42
MOST_BITS = 3
GROUP_ROWS = 20_000  # rows that one call compares, on average
BLOCK_ROWS = 1_000  # rows of one key before it is cut into blocks
_VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The unsigned fingerprint of a UTF-8 text.

    A-Z are lower-cased, words are separated by ASCII white space, and a
    shingle is ``shingle`` words joined by single spaces (all words if there
    are fewer).  A text without words, or null, has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), _VOTES_AT_ONCE):
        part = slice(at, at + _VOTES_AT_ONCE)
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], "<u8"
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(ends), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with the column ``simhash``, the fingerprint as a signed bigint."""

    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle) for t in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return docs.withColumn("simhash", simhash(F.col(text).cast("string")))


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The search keys of unsigned fingerprints: (row, key) arrays."""
    rows, found = [], []
    for quarter in range(4):
        shift = np.uint64(16 * quarter)
        same = (prints >> shift & np.uint64(0xFFFF)).astype(np.int64)
        below = prints & (np.uint64(1) << shift) - np.uint64(1)
        above = prints >> shift >> np.uint64(16) << shift
        rest = (above | below).astype(np.int64)  # the 48 other bits
        near = golay.keys(rest & (1 << golay.BITS) - 1)
        row, _ = np.nonzero(near >= 0)
        head = same << 3 | quarter << 1
        rows += [row, np.arange(len(prints))]
        found += [head[row] << 25 | near[near >= 0], (head | 1) << 25 | rest >> golay.BITS]
    return np.concatenate(rows), np.concatenate(found)


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Groups among distinct fingerprints (column ``simhash``): one row
    ``(node, root)`` per fingerprint that is not its group's representative."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            row, key = candidate_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(values[row]), pa.array(key)], ["simhash", "key"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        value = group["simhash"].to_numpy()
        a, b = [], []
        keys = [group[c].to_numpy() for c in ("key", "low", "high")]
        for i, j in pairs_within(keys, group["own"].to_numpy()):
            near = np.bitwise_count((value[i] ^ value[j]).view(np.uint64)) <= MOST_BITS
            x, y = star(value[i[near]], value[j[near]])
            a.append(x)
            b.append(y)
        if not a:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        x, y = star(np.concatenate(a), np.concatenate(b))
        return pd.DataFrame({"a": x, "b": y})

    keyed = prints.select("simhash").mapInArrow(spread, "simhash bigint, key bigint")
    groups = 1 + prints.count() * 25 // GROUP_ROWS
    links = (
        split_groups(keyed, "key", "simhash", BLOCK_ROWS)
        .groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(groups)).alias("part"))
        .applyInPandas(compare, "a bigint, b bigint")
    )
    return components(links)


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` and ``component_id``,
    the smallest ``doc_id`` reachable over fingerprints that differ in at
    most three bits (the document's own included).

    Documents with equal fingerprints are one node of the search, so large
    groups of copies cost no more than single documents.  Null and empty
    texts have fingerprint 0 and are linked like any other.  Rows without a
    ``doc_id`` take part but never name a group, unless all its rows lack
    one; then ``component_id`` is null.
    """
    marked = cut_lineage(with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "simhash"))
    prints = cut_lineage(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    rooted = prints.join(linked_fingerprints(prints), F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("simhash", "component_id")
    return marked.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest
    ``doc_id``.  Repeated rows with its id and text are kept once, different
    texts with one id all stay, and so do rows without an id, which cannot be
    named as copies."""
    first = near_duplicates(docs, shingle).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    kept = docs.join(first.distinct(), "doc_id", "left_semi").withColumn("__text", F.xxhash64("text"))
    kept = kept.dropDuplicates(["doc_id", "__text"]).drop("__text")
    return kept.unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)
