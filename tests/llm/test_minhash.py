"""Fingerprints, against the exact similarity of word runs.  All texts are made up."""

import random

from tessera.llm import minhash


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_is_near_the_exact_similarity(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    pairs = [(None, ""), ("", " \n"), ("One two", "one TWO"), ("one two", "two one"), ("a b c d e", "a b c d e f"), ("w " * 20_000, "w w w w w")]
    for _ in range(200):
        left = rng.choices(words, k=rng.randint(1, 300))
        kept = rng.randint(0, len(left))
        pairs.append((" ".join(left), " ".join(left[:kept] + rng.choices(words, k=len(left) - kept))))
    rows = spark.createDataFrame([(i, *p, "clash") for i, p in enumerate(pairs)], "id int, text string, other string, minhash string")
    both = minhash.with_fingerprints(minhash.with_fingerprints(rows), "other", "b")
    errors = []
    for r in both.select("id", "minhash", "b", minhash.likeness("minhash", "b").alias("near")).collect():
        a, b = map(runs, pairs[r.id])
        errors.append(r.near - len(a & b) / len(a | b))
        assert 0 <= r.near <= 1 and (a != b or r.minhash == r.b)
        assert a & b or r.near < 0.05
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors)) / len(errors) < 0.01


def test_missing_fingerprints_and_no_rows(spark):
    rows = minhash.with_fingerprints(spark.createDataFrame([("a",)], "text string")).selectExpr("minhash", "binary(null) as b")
    assert rows.select(minhash.likeness("minhash", "b")).first()[0] is None
    assert minhash.with_fingerprints(spark.createDataFrame([], "text string")).count() == 0
