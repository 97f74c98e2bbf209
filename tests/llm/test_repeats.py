"""Runs of repeated words, against a search that tries every period.

All texts are made up for the tests.
"""

import random

from tessera.llm import repeats


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        first = 0
        while first < len(words) - period:
            last = first
            while last < len(words) - period and words[last] == words[last + period]:
                last += 1
            if last > first and last + period - first >= max(6, 4 * period):
                found.setdefault((first, last + period), period)
            first = max(last, first + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_a_plain_search(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "word " * 3000, "é É é É é É é É é É", "a b a b a b a", "a b " * 6]
    for _ in range(300):
        words = []
        while rng.random() < 0.85:
            words += rng.choices(rng.choice(["ab", "abc", "abcdef"]), k=rng.randint(1, 6)) * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    docs = spark.createDataFrame([(i, t, 5, "kept") for i, t in enumerate(texts)], "doc_id int, text string, runs int, start string")
    found = repeats.with_runs(docs).collect()
    assert len(found) == len(texts) and {r.start for r in found} == {"kept"}
    for r in found:
        # Only ASCII white space separates words.
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        want = every_run(words)
        assert sorted(tuple(x) for x in r.runs) == want
        assert [(x["start"], x["period"]) for x in r.runs] == sorted((a, p) for a, _, p in want)
        assert r.collapsed == collapsed(words, want)


def test_long_periods_and_shared_words(spark):
    rng = random.Random(2)
    block = [f"w{rng.randint(0, 200)}" for _ in range(700)]
    words = ["start"] + block * 4 + block[:5] + ["end"]
    docs = spark.createDataFrame([(i, " ".join(words)) for i in range(3)], "doc_id int, text string")
    for r in repeats.with_runs(docs).collect():
        assert [tuple(x) for x in r.runs] == [(1, 2805, 700)]
        assert r.collapsed == " ".join(["start", *block, "end"])


def test_no_rows(spark):
    assert repeats.with_runs(spark.createDataFrame([], "text string")).collect() == []
