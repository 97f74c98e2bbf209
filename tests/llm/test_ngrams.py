"""The word-pair model against plain counts.  All texts are made up."""

import math
import random
from collections import Counter

import pytest

from tessera.llm import ngrams


def tokens(text):
    return [*(text or "").lower().encode().split(), None]


@pytest.mark.parametrize("most_bytes", [ngrams.MOST_FILTER_BYTES, 0])
def test_scores_match_plain_counts(spark, most_bytes):
    rng = random.Random(7)
    words = [f"W{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(40)], k=rng.randint(0, 80))) for _ in range(150)] + [None, "", "once twice twice", "w0 " * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    model = ngrams.learn(docs.where("doc_id < 151"), most_bytes)
    learnt = [tokens(t) for t in texts[:151]]
    single = Counter(w for t in learnt for w in t)
    # A text's first word follows the end of another one.
    pairs = Counter(p for t in learnt for p in zip([None, *t], t))
    kept = [k for k, n in pairs.items() if n >= 2]
    assert model.tokens == single.total() and model.distinct == len(single)
    if most_bytes == 0:
        assert model.pairs.count() == len(kept)
    level = lambda n: 2 * 2 ** (math.floor(math.log2(n / 2)) + 0.5) if n >= 2 else 0.0
    seen_once = [n for n in single.values() if n < 2]
    rare = (sum(seen_once) + 0.5) / (len(seen_once) + 1)
    for r in ngrams.score(docs, model).collect():
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((single[w] + 0.5) / (single.total() + 0.5 * (len(single) + 1))) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(single[w] > 0 for w in own))
        assert r.base_score == pytest.approx(base)
        want = 0.0
        for a, b in zip([None, *own], own):
            before, share = level(single[a]), (level(single[b]) or rare) / single.total()
            want += math.log10(min(1, 0.7 * min(1, level(pairs[a, b]) / before) + 0.3 * share if before else share))
        # The filter may take a few pairs for seen ones.
        assert r.score == pytest.approx(want, rel=0.02)
