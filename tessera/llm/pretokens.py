"""Splitting text into the pieces that a byte-level BPE encodes separately.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found without a regular expression.  Every character becomes a symbol (its
class, and for white space and apostrophes what follows), and a small
automaton says at each symbol whether a piece starts there.  A symbol acts
on the automaton as a function from states to states.  Functions compose
associatively and only a few dozen different ones arise, so they are
numbered, composed by table lookup, and all prefixes of a long text are
computed as a scan over many blocks at once.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

# States: the kind of piece that the characters so far have left open.
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, SPACE, TWO_LEFT, ONE_LEFT = range(8)
# Symbols.  LAST_* is white space right before something else; SHORT and LONG
# are apostrophes before one or two letters that make a contraction.
LETTER, NUMBER, OTHER, BLANK, LAST_SPACE, LAST_BLANK, SHORT, LONG, END = range(9)

# For each symbol: the state it leads to, and the states that it continues
# (with another resulting state where one is given) without a new piece.
_RULES = {
    LETTER: (LETTERS, {LETTERS: LETTERS, SPACE: LETTERS, TWO_LEFT: ONE_LEFT, ONE_LEFT: CLOSED}),
    NUMBER: (NUMBERS, {NUMBERS: NUMBERS, SPACE: NUMBERS}),
    OTHER: (OTHERS, {OTHERS: OTHERS, SPACE: OTHERS}),
    BLANK: (BLANKS, {BLANKS: BLANKS}),
    LAST_SPACE: (SPACE, {}),
    LAST_BLANK: (CLOSED, {}),
    SHORT: (ONE_LEFT, {OTHERS: OTHERS, SPACE: OTHERS}),
    LONG: (TWO_LEFT, {OTHERS: OTHERS, SPACE: OTHERS}),
    END: (CLOSED, {}),
}
# White space by Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _classes() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        first = unicodedata.category(chr(point))[0]
        if first == "L":
            kinds[point] = LETTER
        elif first == "N":
            kinds[point] = NUMBER
    kinds[WHITE_SPACE] = BLANK
    return kinds


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts[state, symbol], number of each symbol's function,
    compose[first, then], apply[function, state])."""
    starts = np.ones((8, 9), bool)
    steps = []
    for symbol, (opened, goes_on) in _RULES.items():
        steps.append(tuple(goes_on.get(state, opened) for state in range(8)))
        starts[list(goes_on), symbol] = False
    known = {tuple(range(8)): 0}
    for f in steps:
        known.setdefault(f, len(known))
    done = 0
    while done < len(known):  # close under composition with single symbols
        f = list(known)[done]
        for g in steps:
            known.setdefault(tuple(g[s] for s in f), len(known))
        done += 1
    functions = np.array(list(known), np.uint8)
    compose = np.array([[known[tuple(g[f])] for g in functions] for f in functions], np.uint16)
    return starts, np.array([known[f] for f in steps], np.uint16), compose, functions


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each symbol."""
    _, number, compose, apply = _automaton()
    n = len(symbols)
    length = max(16, int(n**0.5))
    blocks = -(-n // length)
    steps = np.zeros(blocks * length, np.uint16)  # 0 is the identity
    steps[:n] = number[symbols]
    steps = np.ascontiguousarray(steps.reshape(blocks, length).T)
    before = np.zeros((length, blocks), np.uint16)
    total = np.zeros(blocks, np.uint16)
    for at in range(length):
        before[at] = total
        total = compose[total, steps[at]]
    first = np.zeros(blocks, np.uint8)
    state = CLOSED
    for block, function in enumerate(total.tolist()):
        first[block] = state
        state = apply[function, state]
    return np.ascontiguousarray(apply[before, first].T).ravel()[:n]


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces start in several texts' code points, written one after
    the other with one arbitrary code point after each.  ``ends`` are the
    positions of those; each counts as a piece of its own."""
    symbols = _classes()[points]
    symbols[ends] = END
    following = np.append(symbols[1:], END)
    last = (symbols == BLANK) & (following != BLANK) & (following != END)
    symbols[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero((points == ord("'")) & (symbols == OTHER))
    padded = np.append(points, [0, 0])
    padded[ends] = 0
    one, two = padded[quotes + 1], padded[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = (one << 8) | np.minimum(two, 255)
    symbols[quotes[np.isin(pair, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return np.flatnonzero(_automaton()[0][_states_before(symbols), symbols])
