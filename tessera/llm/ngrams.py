"""Scoring texts with a word-pair model held in a log-frequency Bloom filter.

The filter stores how often words and word pairs occur in the training
texts, as the whole logarithm of the count: an entry seen about ``2^q``
times the least count kept is put in ``q + 1`` times, each time with the next
level's number.  Reading a count means asking for level after level until
one is missing.  A task holds the whole filter.

All words and pairs that were seen at least twice are kept, whatever the
size of the corpus, so the filter grows with it.  Its segments are filled by
separate tasks.  If it would outgrow what a task may hold, only words stay
in it, and the pairs of each text are looked up by a join instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage

MOST_COMMON = 1 << 18  # words whose exact counts every task knows, at most
LEAST = 2  # times that a word or pair in the filter was seen
MOST_FILTER_BYTES = 1 << 28  # of a filter that also holds the pairs
BITS_PER_LEVEL = 12
SEGMENT_BITS = 19  # an entry's bits all lie in one segment of 64 KB
PAIR_SHARE = 0.7  # weight of the pair's share beside the word's
END = 1  # the token after a text's last word
_BYTES_AT_ONCE = 1 << 20  # of texts that are handled together
_BASE = 0x5851F42D4C957F2D
_MIX = np.int64(0x2545F4914F6CDD1D)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ x >> 31) * _MIX
        return (x ^ x >> 29) * _MIX ^ x >> 32


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    def row(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(tokens of each text, hashes of all tokens in order).  Tokens are the
    words between ASCII white space with A-Z in lower case, and ``END``."""
    joined = np.frombuffer((b"\n".join(texts) + b"\n").lower(), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    blank = _BLANK[joined]
    before = np.append(True, blank[:-1])
    starts, stops = np.flatnonzero(~blank & before), np.flatnonzero(blank & ~before)
    power, inverse = _powers(1 << int(len(joined)).bit_length())
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum((joined + np.uint64(1)) * power[: len(joined)])])
    words = _mixed(((upto[stops] - upto[starts]) * inverse[starts]).view(np.int64))
    at = np.searchsorted(starts, ends)
    return np.diff(at, prepend=0) + 1, np.insert(words, at, END)


def _chunks(texts: pa.Array):
    """Lists of texts (null: empty) of bounded length, as UTF-8."""
    held, size = [], 0
    for value in texts:
        held.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
        size += len(held[-1])
        if size >= _BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before; a text's first word follows ``END``."""
    with np.errstate(over="ignore"):
        return _mixed(np.append(END, tokens[:-1]) * np.int64(0x5DEECE66D) + tokens)


def _lookup(known: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The counts of tokens in a sorted table, 0 where they are missing."""
    if not len(known):
        return np.zeros(len(tokens), np.int64)
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    return np.where(known[at] == tokens, counts[at], 0)


def _counted(texts: DataFrame, keys) -> DataFrame:
    """How often each of the hashes that ``keys`` makes of a chunk's tokens
    occurs in all texts; each chunk is counted before anything is shuffled."""
    def count(batches):
        for batch in batches:
            for held in _chunks(batch.column(0)):
                key, n = np.unique(keys(token_hashes(held)[1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    return texts.select(F.col("text").cast("string")).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Filter:
    """Log-frequency Bloom filter over 64-bit hashes."""

    segments: int
    bits: np.ndarray  # bytes, segment after segment

    @staticmethod
    def places(keys: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
        with np.errstate(over="ignore"):
            x = _mixed(keys + np.int64(level) * np.int64(0x1E3779B97F4A7C15))
        return tuple(x >> s & (1 << SEGMENT_BITS) - 1 for s in (0, 19, 38))

    @staticmethod
    def segment(keys: np.ndarray, segments: int) -> np.ndarray:
        return (keys >> 20 & 0xFFFFFFFF) % segments

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The stored counts of ``keys``, as doubles; 0 where there is none."""
        start = self.segment(keys, self.segments) << SEGMENT_BITS
        levels, left, level = np.zeros(len(keys)), np.arange(len(keys)), 1
        while len(left):
            has = np.ones(len(left), bool)
            for place in self.places(keys[left], level):
                at = start[left] + place
                has &= self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0
            left = left[has]
            levels[left] = level
            level += 1
        return np.where(levels > 0, LEAST * 2.0 ** (levels - 0.5), 0.0)


def _levels(counts: DataFrame, pair: bool) -> DataFrame:
    """The entries of the filter: words or pairs with the logarithm of their counts."""
    levels = F.floor(F.log2(F.col("n") / LEAST)).cast("int") + 1
    return counts.where(F.col("n") >= LEAST).select("key", levels.alias("levels"), F.lit(pair).alias("pair"))


def _filter(entries: DataFrame, levels: int) -> Filter:
    """Put ``entries`` (``key``, ``levels``; ``levels`` in all) into a filter;
    every task fills whole segments."""
    segments = 1 + (levels * BITS_PER_LEVEL >> SEGMENT_BITS)

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << SEGMENT_BITS, bool)
        keys, levels = group["key"].to_numpy(), group["levels"].to_numpy()
        for level in range(1, levels.max() + 1):
            for place in Filter.places(keys[levels >= level], level):
                bits[place] = True
        return pd.DataFrame({"segment": group["segment"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    segment = F.pmod(F.shiftright("key", 20).bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(segments))
    filled = entries.withColumn("segment", segment).groupBy("segment").applyInPandas(fill, "segment bigint, bits binary")
    bits = np.zeros((segments, 1 << SEGMENT_BITS - 3), np.uint8)
    for row in filled.toLocalIterator():
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return Filter(segments, bits.ravel())


@dataclass
class Model:
    """What a corpus taught: exact counts of common words, the table of all
    words' counts, and the filter."""

    counts: DataFrame
    tokens: int
    distinct: int
    common: np.ndarray
    common_counts: np.ndarray
    filter: Filter
    pairs: DataFrame | None  # entries of the pairs that the filter has no room for
    rare: float  # mean count of the words that the filter lacks


def learn(docs: DataFrame, most_bytes: int = MOST_FILTER_BYTES) -> Model:
    """Count all words and word pairs of ``docs`` (``text``).  A filter of more
    than ``most_bytes`` leaves the pairs to a join."""
    counts = cut_lineage(_counted(docs, lambda tokens: tokens))
    tokens, distinct, kept, kinds = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
        F.coalesce(F.sum(F.when(F.col("n") >= LEAST, F.col("n"))), F.lit(0)), F.count_if(F.col("n") >= LEAST),
    ).first()
    # At most so many words can each make up such a share of the tokens.
    common = counts.where(F.col("n") >= tokens / MOST_COMMON).orderBy("key").toPandas()
    entries = cut_lineage(_levels(counts, False).union(_levels(_counted(docs, _pairs), True)))
    levels = dict(entries.groupBy("pair").agg(F.sum("levels")).collect())
    fits = sum(levels.values()) * BITS_PER_LEVEL <= 8 * most_bytes
    held = _filter(entries if fits else entries.where("not pair"), sum(levels.values()) if fits else levels.get(False, 0))
    return Model(
        counts, tokens, distinct, common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64), held,
        None if fits else entries.where("pair").select("key", "levels"), (tokens - kept + 0.5) / (distinct - kinds + 1),
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and the scores of each row's ``text`` (null: empty):

    ``n_tokens``; ``n_known``, tokens that the training texts hold;
    ``train_tokens``; ``base_score``, the log10 probability by single words
    with half a count added to each; ``score``, by the word-pair model, which
    mixes the pair's share after the word before with the word's own share.

    Common words' exact counts are at hand in every task.  The others are
    looked up by a join, in which no key is frequent.  So are the pairs if the
    filter has no room for them; Spark splits frequent ones.
    """
    apart = model.pairs is not None
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.common, model.common_counts, model.filter, max(1, model.tokens), model.rare)
    )
    total = model.tokens + 0.5 * (model.distinct + 1)

    def scored(batches):
        common, counts, held_filter, tokens, rare = shared.value
        for batch in batches:
            parts = []
            for held in _chunks(batch.column(2)):
                sizes, stream = token_hashes(held)
                ends = np.cumsum(sizes)
                each, which = np.unique(stream, return_inverse=True)
                single = held_filter.counts(each)[which]
                before = np.append(held_filter.counts(np.array([END])), single[:-1])
                pairs, after = _pairs(stream), before > 0
                share = np.minimum(held_filter.counts(pairs) / np.maximum(before, 1), 1) if not apart else 0.0
                own = np.where(single > 0, single, rare) / tokens
                p = np.where(after, PAIR_SHARE * share + (1 - PAIR_SHARE) * own, own)
                if apart:  # these are added by the join
                    p = np.where(after, 1.0, p)
                count = _lookup(common, counts, each)[which]
                near = count > 0
                sums = [np.add.reduceat(x, ends - sizes) for x in (
                    np.log10(np.minimum(p, 1)), np.where(near, np.log10((count + 0.5) / total), 0.0), near.astype(np.int64)
                )]
                cuts = np.concatenate([[0], np.cumsum(~near)])[np.append(0, ends)]
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(stream[~near]))
                asked = after & apart
                cuts = np.concatenate([[0], np.cumsum(asked)])[np.append(0, ends)]
                each = pa.StructArray.from_arrays([pa.array(x[asked]) for x in (pairs, own, before)], ["key", "own", "before"])
                parts.append([pa.array(sizes), *map(pa.array, sums), lists, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), each)])
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], *(pa.concat_arrays(c) for c in zip(*parts))],
                    ["row", "doc_id", "n_tokens", "score", "near_score", "near", "others", "pairs"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = cut_lineage(rows.mapInArrow(
        scored, "row bigint, doc_id bigint, n_tokens bigint, score double, near_score double, near bigint, others array<bigint>, "
        "pairs array<struct<key: bigint, own: double, before: double>>"
    ))
    n = F.coalesce("n", F.lit(0))
    others = (
        found.select(F.col("row").alias("of"), F.explode("others").alias("key"))
        .join(model.counts, "key", "left").groupBy("of")
        .agg(F.sum(F.log10((n + 0.5) / total)).alias("far_score"), F.sum((n > 0).cast("bigint")).alias("far"))
    )
    score = F.col("score")
    if apart:
        stored = F.coalesce(LEAST * F.pow(F.lit(2.0), F.col("levels") - 0.5), F.lit(0.0))
        share = F.least(stored / F.greatest("before", F.lit(1.0)), F.lit(1.0))
        p = F.least(PAIR_SHARE * share + (1 - PAIR_SHARE) * F.col("own"), F.lit(1.0))
        paired = (
            found.select(F.col("row").alias("in"), F.inline("pairs")).join(model.pairs, "key", "left")
            .groupBy("in").agg(F.sum(F.log10(p)).alias("pair_score"))
        )
        found = found.join(paired, F.col("row") == F.col("in"), "left")
        score = score + F.coalesce("pair_score", F.lit(0.0))
    return found.drop("others", "pairs").join(others, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_tokens", (F.col("near") + F.coalesce("far", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("near_score") + F.coalesce("far_score", F.lit(0.0))).alias("base_score"), score.alias("score"),
    )
