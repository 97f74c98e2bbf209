"""Jobs over received text lines (``socket_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import char_length, contains_literal
from ..operators import aggregates as agg
from ..operators import words
from ..sources.sinks import text_lines
from ..sources.tables import read_table
from .publish import publish_text

NEEDLES = ["a", "b"]
FILTER_NEEDLE = "kato"
TOP_K = 2


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "socket_lines")


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every token (runs of non-blank characters), lazy."""
    return words.word_count(_lines(spark, base), "line", "tokens")


def word_count_tokens(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The word count job: token counts, also written as ``word`` TAB ``n``
    lines to a new folder."""
    return publish_text(spark, token_counts(spark, base), lambda df: text_lines(df, "word", "n"),
                        "word-counts", out)


def word_count_space(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Counts of single-space-separated tokens, also written as word and
    count pairs to a new folder."""
    counts = words.word_count(_lines(spark, base), "line", "space")
    return publish_text(spark, counts, lambda df: text_lines(df, "word", "n"), "space-word-counts", out)


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The two most frequent white-space-separated tokens."""
    return words.top_words(words.word_count(_lines(spark, base), "line", "whitespace"), TOP_K)


def sort_words_by_count(spark: SparkSession, base: str) -> DataFrame:
    """All tokens ranked by frequency with consecutive positions."""
    return words.words_by_count(token_counts(spark, base))


def count_lines_containing(spark: SparkSession, base: str) -> DataFrame:
    """Lines containing each needle, counted in one pass."""
    return agg.count_matching(_lines(spark, base), "line", NEEDLES)


def filter_lines_containing(spark: SparkSession, base: str) -> DataFrame:
    """Lines containing the literal needle, case-sensitive."""
    return _lines(spark, base).where(contains_literal("line", FILTER_NEEDLE)).select("received_at", "line")


def total_line_length(spark: SparkSession, base: str) -> DataFrame:
    """Sum of line lengths in code points."""
    return agg.total_length(_lines(spark, base), "line")


def line_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Every line with its length in code points."""
    return _lines(spark, base).select("received_at", "line", char_length("line").cast("int").alias("n_chars"))


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every token of every line under each of the three tokenizers."""
    return words.tokenize_all_modes(_lines(spark, base), "line", keep=("received_at",)).select(
        "mode", "received_at", "line", "pos", "token"
    )
