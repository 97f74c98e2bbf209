"""Word counting over text lines.

Counting is a native ``groupBy().count()``: each task pre-aggregates its
tokens before the shuffle, so frequent (Zipf-hot) words cost one partial
count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import TOKEN_MODES, tokenize
from ..sources.tables import spread_by_size
from .relational import dense_positions, top_k

LINE_BYTES = 1 << 19  # of lines in a task; a Parquet dictionary holds 1 MiB


def tokens(lines: DataFrame, line: str = "line", mode: str = "tokens",
           keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per token of every line, with the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokenize(line, mode)).alias("word"))


def word_count(lines: DataFrame, line: str = "line", mode: str = "tokens") -> DataFrame:
    """``word, n``: occurrences of every distinct token."""
    return tokens(lines, line, mode).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def tokenize_all_modes(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``mode, *keep, line, pos, token`` for all three tokenizers at once.

    Every token's row repeats its line.  A task gets few enough lines for a
    Parquet file's dictionary, so a written result holds each line once and
    not once per token.
    """
    lines = spread_by_size(lines.select(*keep, F.col(line).alias("line")), "line", LINE_BYTES)
    per_mode = F.array(*[
        F.struct(F.lit(m).alias("mode"), tokenize("line", m).alias("toks")) for m in TOKEN_MODES
    ])
    return (
        lines.select(*keep, "line", F.inline(per_mode))
        .select("mode", *keep, "line", F.posexplode("toks").alias("__p", "token"))
        .select("mode", *keep, "line", (F.col("__p") + 1).cast("int").alias("pos"), "token")
    )


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """``rank, word, n`` of the ``k`` most frequent words, ties by word."""
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")


def words_by_count(counts: DataFrame) -> DataFrame:
    """``word, n, pos``: every word positioned by count descending, then word."""
    return dense_positions(counts, [F.desc("n"), F.asc("word")], "pos").select("word", "n", "pos")
