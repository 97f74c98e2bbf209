"""Tokenizers, word counts and positions."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import tokenize
from tessera.operators import aggregates as agg
from tessera.operators import words
from tessera.operators.relational import dense_positions


@pytest.mark.parametrize("mode,want", [
    ("tokens", ["a", "b"]),
    ("space", ["", "a", "", "b"]),
    ("whitespace", ["", "a", "b"]),
])
def test_tokenizers_on_spaced_line(spark, mode, want):
    df = spark.createDataFrame([(" a  b ",)], "line string")
    assert df.select(tokenize("line", mode).alias("t")).first().t == want


def test_empty_and_blank_lines(spark):
    df = spark.createDataFrame([("",), ("   ",), ("\t",)], "line string")
    got = {m: [r.t for r in df.select(tokenize("line", m).alias("t")).collect()] for m in ["tokens", "space", "whitespace"]}
    assert got["tokens"] == [[], [], []]
    assert got["space"] == [[""], [], ["\t"]]
    assert got["whitespace"] == [[""], [], []]


def test_word_count_sample(spark):
    lines = spark.createDataFrame(
        [("hello world bye world",), ("hello hadoop bye hadoop",), ("hi alice hi bob",)], "line string"
    )
    counts = {r.word: r.n for r in words.word_count(lines).collect()}
    assert counts["hello"] == 2 and counts["hi"] == 2 and counts["bob"] == 1
    top = words.top_words(words.word_count(lines, mode="whitespace"), 2).collect()
    assert [(r.rank, r.word) for r in top] == [(1, "bye"), (2, "hadoop")]
    assert agg.total_length(lines, "line").first().total == sum(len(x) for x in [
        "hello world bye world", "hello hadoop bye hadoop", "hi alice hi bob"])


def test_lengths_count_code_points(spark):
    # An emoji outside the Basic Multilingual Plane counts once.
    df = spark.createDataFrame([("a\U0001F600b",), ("",)], "line string")
    assert [r.n for r in df.select(F.char_length("line").alias("n")).collect()] == [3, 0]


def test_count_matching_counts_lines_once(spark):
    df = spark.createDataFrame([("aaa",), ("bab",), ("A",), (None,)], "line string")
    got = {r.needle: r.n for r in agg.count_matching(df, "line", ["a", "b"]).collect()}
    assert got == {"a": 2, "b": 1}


@pytest.mark.parametrize("groups", [(), ("g",)])
def test_dense_positions_match_a_sort(spark, groups):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", "hot", "hot", "hot"]), rnd.randint(0, 50), i) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, n int, id int").repartition(6)
    out = dense_positions(df, [F.desc("n"), F.asc("id")], "pos", groups=list(groups)).collect()
    want = {}
    keyf = (lambda r: r[0]) if groups else (lambda r: None)
    for k in {keyf(r) for r in rows}:
        part = sorted((r for r in rows if keyf(r) == k), key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(part):
            want[r[2]] = i + 1
    assert {r.id: r.pos for r in out} == want
    if not groups:
        assert [r.pos for r in out] == list(range(1, len(rows) + 1))


def test_written_tokens_hold_each_line_once(spark, tmp_path):
    """The rows of a line's tokens repeat the line, but their files don't."""
    rng = random.Random(1)
    lines = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(150)) for _ in range(2500)]
    out = tmp_path / "tokens"
    words.tokenize_all_modes(spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1), "line").write.parquet(str(out))
    assert spark.read.parquet(str(out)).count() == 3 * 150 * len(lines)
    assert sum(f.stat().st_size for f in out.glob("*.parquet")) < 5 * sum(map(len, lines))
