"""Stretches in which a text repeats itself word for word.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart
are identical) that holds the period at least four times and cannot be made
longer.  The words of a text are compressed into a grammar first: pairs of
neighbours that repeat become symbols, again and again (Re-Pair), and what
is left is paired evenly, so that one tree of pairs covers the text.

Every run crosses the middle of the smallest pair that holds it.  So each
symbol's middle is searched once, and what is found there holds at every
place where the symbol stands.  Only what a pair cuts off must then be
merged: of stretches with the same period the longest ones stay.

Texts are handled in batches of bounded length; the search takes about
``n log n`` steps for ``n`` words, whatever the text looks like.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6  # of a run
LEAST_PERIODS = 4  # of a run
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_BYTES_AT_ONCE = 1 << 21
_TESTS_AT_ONCE = 1 << 20
_PRIMES = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_220_703_125))  # moduli and bases of the prefix sums


@lru_cache(4)
def _powers(base: int, prime: int, bits: int) -> np.ndarray:
    """The first ``2^bits`` powers of ``base``."""
    found = np.ones(1, np.int64)
    for _ in range(bits):
        found = np.concatenate([found, found * pow(base, len(found), prime) % prime])
    return found


class _Words:
    """Word numbers of several texts, with sums that compare any two stretches."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = [_powers(base, prime, len(words).bit_length()) for prime, base in _PRIMES]
        self.sums = [
            np.concatenate([[0], np.cumsum((words + 1) % prime * power[: len(words)] % prime)]) % prime
            for (prime, _), power in zip(_PRIMES, self.powers)
        ]

    def same(self, at: np.ndarray, shift: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``at`` equal those ``shift`` further on."""
        equal = np.ones(len(at), bool)
        for (prime, _), power, upto in zip(_PRIMES, self.powers, self.sums):
            left = (upto[at + size] - upto[at]) % prime * power[shift] % prime
            equal &= left == (upto[at + shift + size] - upto[at + shift]) % prime
        return equal

    def agreeing(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words, ``most`` or fewer, equal those ``shift`` further on:
        from ``at`` onwards, or the ones before ``at``."""
        low, high = np.zeros_like(at), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.same(at - middle if back else at, shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _grammar(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs that make up a tree over each text, as (first word, first word of
    the right half, end, symbol).  Pairs of one symbol hold the same words.
    ``words`` of different ``text`` numbers must differ."""
    symbol, start = words, np.arange(len(words) + 1)
    inside = text[1:] == text[:-1]
    repeats, fresh = inside.copy(), int(words.max(initial=0)) + 1
    for _ in range(4 * len(words).bit_length()):
        at = np.flatnonzero(repeats)
        key, which, times = np.unique(symbol[at] << 32 | symbol[at + 1], return_inverse=True, return_counts=True)
        again = times[which] > 1
        repeats[at[~again]] = False
        at, which = at[again], which[again]
        if not len(at):
            break
        # Where pairs overlap, the more frequent one is replaced; in a row of
        # equal symbols, every second pair.
        rank = times[which] * len(key) + which
        opens = np.append(True, (np.diff(at) > 1) | (np.diff(which) != 0))
        row = np.flatnonzero(opens)
        ends = np.append(row[1:], len(at)) - 1
        beside = np.append(at[row[1:]] == at[ends[:-1]] + 1, False)
        after = np.where(beside, np.append(rank[row[1:]], 0), -1)
        before = np.where(np.append(False, beside[:-1]), np.append(0, rank[row[:-1]]), -1)
        best = (rank[row] > after) & (rank[row] > before)
        place = np.cumsum(opens) - 1
        chosen = best[place] & ((np.arange(len(at)) - row[place]) % 2 == 0)
        at, which = at[chosen], which[chosen]
        yield start[at], start[at + 1], start[at + 2], which
        symbol = symbol.copy()
        symbol[at] = fresh + which
        fresh += len(key)
        symbol, start, inside, repeats = _joined(at, symbol, start, inside, repeats)
    while inside.any():
        first = np.append(True, ~inside)
        place = np.arange(len(symbol))
        place -= np.maximum.accumulate(np.where(first, place, 0))
        at = np.flatnonzero(inside & (place[:-1] % 2 == 0))
        yield start[at], start[at + 1], start[at + 2], np.arange(len(at))
        symbol, start, inside, repeats = _joined(at, symbol, start, inside, repeats)


def _joined(at: np.ndarray, symbol: np.ndarray, start: np.ndarray, *between: np.ndarray) -> tuple[np.ndarray, ...]:
    """The row of symbols after those at ``at`` have taken in their right neighbours."""
    stays = np.ones(len(start), bool)
    stays[at + 1] = False
    inner = np.ones(len(symbol) - 1, bool)
    inner[at] = False
    return symbol[stays[:-1]], start[stays], *(b[inner] for b in between)


def _crossing(held: _Words, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs inside the pairs that reach their middle: (pair, start, end, period).

    On one side of the middle such a run holds its period twice, so it is
    enough to look for periods that repeat right there."""
    words = held.words
    for back in (False, True):
        most = np.minimum((middle - low if back else high - middle) // 2, (high - low) // LEAST_PERIODS)
        most[high - low < LEAST_WORDS] = 0
        upto = np.cumsum(most)
        cuts = np.unique(np.append(np.searchsorted(upto, np.arange(0, upto[-1] if len(upto) else 0, _TESTS_AT_ONCE)), len(most)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            pair = np.repeat(np.arange(a, b), most[a:b])
            period = np.arange(len(pair)) - np.repeat(upto[a:b] - most[a:b] - (upto[a - 1] if a else 0), most[a:b]) + 1
            at = middle[pair] - 1 - period if back else middle[pair]
            like = words[at] == words[at + period]
            pair, period, at = pair[like], period[like], at[like]
            like = held.same(at - period + 1 if back else at, period, period)
            pair, period, at = pair[like], period[like], at[like]
            end = at + held.agreeing(at, period, high[pair] - period - at, back=False) + period
            start = at - held.agreeing(at, period, at - low[pair], back=True)
            long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            yield pair[long], start[long], end[long], period[long]


def _longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which stretches are runs: no other one with the same period holds them,
    and they have no smaller period.  Ordered by start and period."""
    order = np.lexsort((-end, start, period))
    reach = period[order] * (end.max(initial=0) + 1) + end[order]
    order = order[reach > np.append(-1, np.maximum.accumulate(reach)[:-1])]
    order = order[np.lexsort((period[order], end[order], start[order]))]
    s, e = start[order], end[order]
    order = order[np.append(True, (s[1:] != s[:-1]) | (e[1:] != e[:-1]))[: len(order)]]
    return order[np.lexsort((period[order], start[order]))]


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs (start, end, period) in the word numbers of several texts, by
    start and period.  ``text`` rises; words of different texts differ."""
    held, found = _Words(words), []
    for low, middle, high, symbol in _grammar(words, text):
        order = np.argsort(symbol, kind="stable")
        kinds, first, times = np.unique(symbol[order], return_index=True, return_counts=True)
        once = order[first]
        for pair, start, end, period in _crossing(held, low[once], middle[once], high[once]):
            each = np.repeat(np.arange(len(pair)), times[pair])
            nth = np.arange(len(each)) - np.repeat(np.cumsum(times[pair]) - times[pair], times[pair])
            moved = low[order[first[pair][each] + nth]] - low[once][pair][each]
            found.append((start[each] + moved, end[each] + moved, period[each]))
    start, end, period = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    runs = _longest(start, end, period)
    return start[runs], end[runs], period[runs]


def _collapsed(texts: list[bytes]) -> Iterator[tuple[list[dict], bytes]]:
    """Each text's runs, and its words without the repetitions."""
    number, words, numbers, sizes = count(), [], [], []
    for text in texts:
        known = defaultdict(number.__next__)  # anew for every text
        words.append(text.split())
        sizes.append(len(words[-1]))
        numbers.append(np.fromiter(map(known.__getitem__, words[-1]), np.int64, sizes[-1]))
    start, end, period = find_runs(np.concatenate(numbers), np.repeat(np.arange(len(texts)), sizes))
    begins = np.cumsum([0, *sizes])
    change = np.bincount(start + period, minlength=begins[-1] + 1) - np.bincount(end, minlength=begins[-1] + 1)
    kept = np.cumsum(change) == 0
    cuts = np.searchsorted(start, begins)
    for i, own in enumerate(words):
        a, b, at = cuts[i], cuts[i + 1], begins[i]
        runs = [{"start": s - at, "length": e - s, "period": p} for s, e, p in zip(start[a:b], end[a:b], period[a:b])]
        yield runs, b" ".join(compress(own, kept[at : begins[i + 1]].tolist()) if runs else own)


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the runs in ``text`` by start and period, and
    ``collapsed``, its words joined by single spaces where every run keeps
    only its first period.

    Words lie between ASCII white space and count from 0; they are equal only
    if all their bytes are.  Null and empty texts have no runs and collapse
    to an empty text.  Input columns named ``runs`` or ``collapsed`` are
    replaced.
    """

    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed, held, size = [], [], [], 0
        for i, value in enumerate(texts):
            held.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
            size += len(held[-1])
            if size >= _BYTES_AT_ONCE or i == len(texts) - 1:
                for r, c in _collapsed(held):
                    runs.append(r)
                    collapsed.append(c)
                held, size = [], 0
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return docs.withColumn("__r", found(F.col(text).cast("string"))).withColumns(
        {"runs": F.col("__r.runs"), "collapsed": F.col("__r.collapsed")}
    ).drop("__r")
