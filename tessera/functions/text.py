"""Tokenizers and text helpers as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a token in the "tokens" mode: space, tab, LF, CR, FF.
TOKEN_BREAKS = " \t\n\r\f"
# White space of the "whitespace" mode: space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\x0b\f\r"

TOKEN_MODES = ("tokens", "space", "whitespace")


def _cls(chars: str) -> str:
    """A regex character class body for the given literal characters."""
    return "".join({"\t": r"\t", "\n": r"\n", "\r": r"\r", "\f": r"\f", "\x0b": r"\x0B"}.get(c, c) for c in chars)


def _split_dropping_trailing(line: Column, sep_regex: str, separators: str) -> Column:
    """Split ``line`` at every match of ``sep_regex`` (a run or one of the
    characters ``separators``) and drop trailing empty
    strings, as a JVM ``String.split`` does.

    An empty line gives one empty token; a line made only of separators gives
    none; leading and inner empty tokens stay.
    """
    stripped = F.rtrim(line, F.lit(separators))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_regex))
    )


def tokenize(line: Column | str, mode: str = "tokens") -> Column:
    """Array of tokens of ``line`` under one of three tokenizers.

    * ``tokens``: maximal runs of characters other than space, tab, LF, CR, FF.
    * ``space``: split at every single space; trailing empty strings removed.
    * ``whitespace``: split at runs of white space; trailing empties removed.

    Tokens keep case, punctuation and every other character.  A null line
    gives a null array.
    """
    col = F.col(line) if isinstance(line, str) else line
    if mode == "tokens":
        return F.regexp_extract_all(col, F.lit(f"[^{_cls(TOKEN_BREAKS)}]+"), 0)
    if mode == "space":
        return _split_dropping_trailing(col, " ", " ")
    if mode == "whitespace":
        return _split_dropping_trailing(col, f"[{_cls(WHITESPACE)}]+", WHITESPACE)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {TOKEN_MODES}")


def split_fields(line: Column | str, sep: str = ",", limit: int = -1) -> Column:
    """Positional fields of a delimited line, without quoting rules.

    Trailing separators are removed first, then the line is split at every
    separator; leading and inner empty fields are kept, so ``a,,b`` has three
    fields and ``a,b,c,`` has three.  An empty line has one empty field.
    With a positive ``limit`` the last element holds the unsplit rest, so
    long trailing fields that are never used are not split.
    """
    col = F.col(line) if isinstance(line, str) else line
    esc = "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep
    return F.split(F.rtrim(col, F.lit(sep)), esc, limit)


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points (a character outside the Basic
    Multilingual Plane counts once)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.char_length(col)


def contains_literal(text: Column | str, needle: str) -> Column:
    """True when ``text`` holds ``needle`` as a case-sensitive substring."""
    col = F.col(text) if isinstance(text, str) else text
    return col.contains(needle)
