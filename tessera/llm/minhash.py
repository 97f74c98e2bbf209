"""Document fingerprints whose agreement measures how alike two texts are.

A text is the set of its runs of five words.  Each of 128 universal hash
functions orders all such runs at random, and the fingerprint keeps 16 bits
of the first one of the set under each.  Two texts agree in one place with
the probability of their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

SHINGLE = 5
PLACES = 128
_BYTES_AT_ONCE = 1 << 18  # what the processor's cache holds along with the hashes
_CHANCE = 2.0**-16  # that different runs agree in 16 bits
_rng = np.random.default_rng(20)
#: The hash functions x -> (a x + b) mod 2^64, of which the upper bits count.
_FACTORS = _rng.integers(0, 1 << 64, PLACES, np.uint64) | np.uint64(1)
_OFFSETS = _rng.integers(0, 1 << 64, PLACES, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Hashes of the words asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(texts: list[bytes], shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(how many runs of ``shingle`` words each text has, their hashes in order).

    A-Z are lower-cased; words lie between ASCII white space.  A shorter text
    is one run; one without words has one run too, which all of them share."""
    known, words = _Hashes(), [t.lower().split() for t in texts]
    # Missing words of short texts are filled up with an empty one.
    flat = [w for own in words for w in (own if len(own) >= shingle else own + [b""] * (shingle - len(own)))]
    value = np.fromiter(map(known.__getitem__, flat), np.uint64, len(flat))
    sizes = np.array([max(len(own), shingle) for own in words], np.int64)
    ends = np.cumsum(sizes)
    mixed = np.zeros(max(0, len(value) - shingle + 1), np.uint64)
    for i in range(shingle):
        mixed = mixed * _MIX + value[i : i + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    whole = np.ones(len(value), bool)
    for i in range(1, shingle):
        whole[ends - i] = False
    return sizes - shingle + 1, mixed[whole[: len(mixed)]]


def fingerprints(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """One row of ``PLACES`` 16-bit numbers for each text."""
    sizes, hashes = shingle_hashes(texts, shingle)
    starts = np.cumsum(sizes) - sizes
    found = np.empty((len(texts), PLACES), np.uint16)
    for i in range(PLACES):
        first = np.minimum.reduceat(hashes * _FACTORS[i] + _OFFSETS[i], starts)
        found[:, i] = first * _MIX >> np.uint64(48)
    return found


def _batches(texts: pa.Array) -> Iterator[list[bytes]]:
    held, size = [], 0
    for value in texts:
        held.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
        size += len(held[-1])
        if size >= _BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def with_fingerprints(docs: DataFrame, text: str = "text", into: str = "minhash", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with the binary column ``into``, the fingerprint of ``text``.

    Equal texts have equal fingerprints.  Null, empty and blank texts share
    one.  A column named like ``into`` is replaced."""

    @F.arrow_udf("binary")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for held in _batches(texts) for row in fingerprints(held, shingle)], pa.binary())

    return docs.withColumn(into, found(F.col(text).cast("string")))


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    both = a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False)
    left, right = (np.frombuffer(b"".join(x.filter(pa.array(both)).to_pylist()), np.uint16).reshape(-1, PLACES) for x in (a, b))
    found = np.full(len(a), np.nan)
    found[both] = np.maximum(((left == right).mean(axis=1) - _CHANCE) / (1 - _CHANCE), 0.0)
    return pa.array(found, mask=~both)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The estimated Jaccard similarity (0 to 1) of two texts by their
    fingerprints; null if one is missing.  Its standard error is 0.044 at most."""
    return _likeness(a, b)
