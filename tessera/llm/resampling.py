"""Drawing documents that resemble a target set of texts.

Words and pairs of neighbouring words are counted in hashed buckets, in the
documents and in the target.  A bucket's gain is the logarithm of how much
more of the target than of the documents falls into it; a document weighs
the mean gain of its features.  Weights plus Gumbel noise, taken from a hash
of the document's id, order the documents; the first ones are a draw without
replacement in proportion to the weights' exponentials.

A bucket is a feature's CRC-32.  Each text is scanned once: the CRC of the
text up to the end of every word is kept, and since CRCs are linear, that of
any words in a row follows from the two prefixes around them, after the
earlier one has been shifted by their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.relational import dense_positions
from ..workspace import cut_lineage

BUCKETS = 10_000
MOST_WORDS = 2  # in a feature
LEAST_WORDS = 20  # in a document that may be drawn
PERCENT = 25  # of these that are drawn
SEED = 7
SCALE = 1_000  # gains and noise are whole thousandths
_BYTES_AT_ONCE = 1 << 21
_HASHES = 1 << 32
#: Letters and digits in lower case; UTF-8 beyond ASCII stays, all else separates words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


#: One step of the checksum, by the byte that leaves the register.
_STEP = np.array([~zlib.crc32(bytes([i]), 0xFFFFFFFF) & 0xFFFFFFFF for i in range(256)], np.uint32)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][crc >> 8 & 0xFF] ^ table[2][crc >> 16 & 0xFF] ^ table[3][crc >> 24]


def _shift_tables() -> tuple[np.ndarray, np.ndarray]:
    """What becomes of each value of a CRC's four bytes behind 0 to 255 more
    zero bytes, and behind 2^8, 2^9, ... of them."""
    now = np.array([[i << 8 * k for i in range(256)] for k in range(4)], np.uint32)
    near = []
    for _ in range(256):
        near.append(now)
        now = _STEP[now & 0xFF] ^ now >> 8
    far = [now]
    for _ in range(8, 40):
        far.append(_through(far[-1], far[-1]))
    return np.array(near), np.array(far)


_NEAR, _FAR = _shift_tables()


def shifted(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRCs (uint32) as ``size`` zero bytes behind their texts change them."""
    low = size & 0xFF
    crc = np.bitwise_xor.reduce([_NEAR[low, k, crc >> 8 * k & 0xFF] for k in range(4)])
    for bit in range(int(size.max(initial=0)).bit_length() - 8):
        more = np.flatnonzero(size >> 8 + bit & 1)
        crc[more] = _through(_FAR[bit], crc[more])
    return crc


def feature_hashes(texts: list[bytes], most: int = MOST_WORDS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The words of each text, and for 1 to ``most`` words in a row the texts
    they are in and their CRC-32, joined by single spaces."""
    words = [t.translate(_WORD_BYTES).split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    flat = [b" " + w for own in words for w in own]
    # The texts are one long text here; prefixes of it serve for all of them.
    upto = np.fromiter(accumulate(flat, lambda crc, word: zlib.crc32(word, crc), initial=0), np.uint32, len(flat) + 1)
    ends = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)))
    before = np.append(0, ends[:-1])[: len(flat)] + 1
    register = ~upto[:-1]
    opened = ~(_STEP[(register ^ 0x20) & 0xFF] ^ register >> 8)  # after the space before a word
    text = np.repeat(np.arange(len(texts)), sizes)
    found = []
    for n in range(1, most + 1):
        first = np.arange(max(0, len(flat) - n + 1))
        first = first[text[first] == text[first + n - 1]]
        last = first + n - 1
        found.append((text[first], upto[last + 1] ^ shifted(opened[first], ends[last] - before[first])))
    return sizes, found


def _features(batch: pa.RecordBatch, column: int, most: int) -> Iterator[tuple[int, np.ndarray, list]]:
    """``feature_hashes`` of a column's texts (null: none), a bounded length at
    a time, with the number of the first text."""
    held, size, first = [], 0, 0
    texts = batch.column(column)
    for i, value in enumerate(texts):
        held.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
        size += len(held[-1])
        if size >= _BYTES_AT_ONCE or i == len(texts) - 1:
            yield first, *feature_hashes(held, most)
            held, size, first = [], 0, i + 1


def bucket_counts(texts: DataFrame, most: int = MOST_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket.

    Every task adds up its texts before anything is shuffled; one number for
    each bucket comes back."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in _features(batch, 0, most):
                for _, crc in found:
                    total += np.bincount(crc % buckets, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(here: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The gain of each bucket in whole thousandths, each count smoothed by one."""
    share = (wanted + 1.0) * (here.sum() + len(here)) / ((here + 1.0) * (wanted.sum() + len(here)))
    return np.floor(SCALE * np.log(share)).astype(np.int64)


def with_weights(docs: DataFrame, target: DataFrame, most: int = MOST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the floored
    mean gain of the features in ``text`` (0 if there are none)."""
    gain = gains(bucket_counts(docs, most, buckets), bucket_counts(target, most, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gain)  # one number a bucket

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        n_words, n_features, sums = (np.zeros(len(texts), np.int64) for _ in range(3))
        for first, sizes, found in _features(pa.RecordBatch.from_arrays([texts], ["text"]), 0, most):
            part = slice(first, first + len(sizes))
            n_words[part] = sizes
            for text, crc in found:
                n_features[part] += np.bincount(text, minlength=len(sizes))
                sums[part] += np.bincount(text, shared.value[crc % buckets], len(sizes)).astype(np.int64)
        weight = sums // np.maximum(n_features, 1)
        return pa.StructArray.from_arrays([pa.array(x) for x in (n_words, n_features, weight)], ["n_words", "n_features", "weight"])

    return docs.withColumn("__w", weigh(F.col("text").cast("string"))).withColumns(
        {c: F.col(f"__w.{c}") for c in ("n_words", "n_features", "weight")}
    ).drop("__w")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, from a hash of the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / _HASHES
    return F.floor(-SCALE * F.log(-F.log(uniform))).cast("bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred
    are drawn: those with the highest scores, and of equal scores those with
    the smaller ids.  ``rank`` counts them from 1 and is null for the others.
    Null and empty texts have no features, weigh 0 and are never drawn.  Rows
    without an id have no score and come last.  Without target texts every
    bucket's gain only reflects how common it is in the documents.

    Ranks come from a distributed sort of the scores; texts aren't shuffled.
    """
    scored = cut_lineage(
        with_weights(docs.select("doc_id", "text"), target).drop("text").withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    )
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = dense_positions(scored.where(eligible), [F.desc_nulls_last("score"), F.asc_nulls_last("doc_id")], "rank", ordered_output=False)
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    others = scored.where(~eligible).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    return ranked.select(*columns, rank).unionByName(others)
