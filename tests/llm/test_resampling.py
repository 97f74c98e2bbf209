"""Features, weights and the draw, against plain loops.  All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tessera.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_checksums_from_prefixes():
    rng = random.Random(2)
    parts = ["Ab", "z9", "é", " ", "-", "\x00", "日本", "x" * 300, "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(200)] + ["q" * 70_000 + " b " + "é" * 200_000]
    sizes, found = resampling.feature_hashes([t.encode() for t in texts], 3)
    words = [words_of(t) for t in texts]
    assert sizes.tolist() == [len(w) for w in words]
    for n, (text, crc) in enumerate(found, 1):
        want = [(i, zlib.crc32(" ".join(w[k:k + n]).encode())) for i, w in enumerate(words) for k in range(len(w) - n + 1)]
        assert list(zip(text.tolist(), crc.tolist())) == want


def test_draw_matches_plain_loops(spark):
    rng = random.Random(3)
    names = ["river", "Stone", "cloud", "lamp", "green", "école", "x1"]
    rows = [(i, " ".join(rng.choices(names[: 3 + i % 5], k=rng.randint(0, 60)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "river " * 5000), (203, rows[7][1])]
    wanted = ["river river stone", None, "", "lamp-lamp"]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id bigint, text string, weight string, rank int")
    found = {r.doc_id: r for r in resampling.resample(docs, spark.createDataFrame([(t,) for t in wanted], "text string")).collect()}

    def buckets(text):
        w = words_of(text)
        return [zlib.crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    here, there = (Counter(b for t in texts for b in buckets(t)) for texts in ([t for _, t in rows], wanted))
    scores = {}
    for doc_id, text in rows:
        own = buckets(text)
        gain = [math.floor(1000 * math.log((there[b] + 1) * (here.total() + 10_000) / ((here[b] + 1) * (there.total() + 10_000)))) for b in own]
        weight = sum(gain) // len(gain) if gain else 0
        uniform = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scores[doc_id] = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        assert (found[doc_id].n_features, found[doc_id].weight, found[doc_id].score) == (len(own), weight, scores[doc_id])
    order = sorted((d for d, t in rows if len(words_of(t)) >= 20), key=lambda d: (-scores[d], d))
    drawn = order[: len(order) // 4]
    assert [d for d, r in sorted(found.items(), key=lambda x: x[1]["rank"] or 10**9) if r["rank"]] == drawn
    assert sorted(r["rank"] for r in found.values() if r["rank"]) == list(range(1, len(drawn) + 1))


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30), (1, "word " * 30), (2, "a b")], none.schema)
    assert resampling.resample(none, some).count() == 0
    found = resampling.resample(some, none, percent=50).collect()
    assert len(found) == 4 and [r.doc_id for r in found if r["rank"]] == [1]
