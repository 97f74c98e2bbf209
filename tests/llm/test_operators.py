"""The corpus operators on small rows, against brute force or exact answers.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import bpe, hamming, language, licenses, mixing, ngrams, pii, simhash, toxicity, vectors

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, size string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source); ``size`` is an extra column whose name clashes."""
    return spark.createDataFrame([(*r, 0, "extra") for r in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(4)
    words = ["river", "stone", "cloud", "lamp", "green", "walks", "under", "seven"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(4, 60))), "en", f"s{i % 3}") for i in range(60)]
    rows += [(100, None, None, None), (101, "", "en", "s0"), (102, "word " * 30_000, "en", "s1"), (None, "no id here", "en", "s0")]
    rows += [(103, rows[5][1], "en", "s2"), (104, rows[5][1] + " end", "en", None), (5, rows[5][1], "en", "s2")]
    return documents(spark, rows)


def test_near_duplicates_match_brute_force(odd):
    found = simhash.near_duplicates(odd).collect()
    prints = [r.simhash & (1 << 64) - 1 for r in found]
    group = list(range(len(found)))
    for _ in found:
        group = [min(group[j] for j in range(len(found)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(found))]
    least = {g: min((r.doc_id for r, h in zip(found, group) if h == g and r.doc_id is not None), default=None) for g in set(group)}
    assert [r.component_id for r in found] == [least[g] for g in group]
    assert {r.simhash for r in found if r.doc_id in (100, 101)} == {0}


def test_one_document_of_a_group_stays(odd):
    kept = [r.doc_id for r in simhash.drop_near_duplicates(odd).collect()]
    assert kept.count(5) == 1 and 103 not in kept and None in kept


def test_different_texts_with_one_id_stay(spark):
    docs = documents(spark, [(1, t, "en", "s0") for t in ("red green blue grey", "seven lamps burn here", "red green blue grey")])
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == ["red green blue grey", "seven lamps burn here"]


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((150, 16))
    x[50:100] = x[:50] + 0.1 * rng.standard_normal((50, 16))
    x[100:110] = x[0]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, x[0].tolist(), None), (204, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(150)[:, None] % 2 == np.arange(150) % 2)
    assert [found[i].n_links for i in range(150)] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 205))


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(2)
    codes = [rng.getrandbits(64) - (1 << 63) for _ in range(300)] + [7] * 20
    table = spark.createDataFrame([*enumerate(codes), (None, 3), (999, None)], "id bigint, code bigint")
    found = hamming.nearest_codes(table, table.where("id % 20 = 0"), 5).collect()
    for asked in range(0, 320, 20):
        want = sorted((((codes[asked] ^ c) & (1 << 64) - 1).bit_count(), i) for i, c in enumerate(codes))[:5]
        assert [(r.distance, r.id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == asked] == want


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs a tokenizer file in TOKENIZER_DIR")
def test_tokens_match_the_tokenizer_library(spark):
    with open(RANKS, "rb") as lines:
        ranks = bpe._ranks(lines.read())
    wanted = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["'", "'s", "'re", "l", " ", "  ", "\n", "\t", " ", "word", "1²", "中", "!", "\U0001f642", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)] + [None, "", "a" * 5000]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    for r in bpe.Codec(spark, RANKS).encode(docs, decode=True).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == wanted.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_mix_reaches_its_targets(odd):
    plan = mixing.mixing_plan(odd).collect()
    assert len(plan) == odd.count()
    total = sum(r["size"] for r in plan)
    targets = {r.source_size: r.target for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(r.taken in (0, r["size"], 2 * r["size"]) and r.target <= 2 * r.source_size for r in plan)
    due = [r.due[0] for r in plan if r.due]
    assert due == sorted(due) and all(0 <= t <= 1 for t in due)
    assert mixing.mixed(odd).columns == odd.columns


def test_strict_personal_data_matches_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["a@b.co", "x_y@d.e.f", "@", ".", "10.0.0.255", "1.2.3.400", "4111 1111 1111 1111", "4111111111111112", " ", "-", "7", "+1 (555) 010-9999", "+12", "word", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(400)] + [None, "9" * 20_000]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    digits = lambda v: re.sub("[^0-9]", "", v)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    for r in docs.select("doc_id", pii.strict_spans(F.coalesce("text", F.lit(""))).alias("s")).collect():
        want = sorted(
            (m.start(), rank, m.end(), kind) for rank, (kind, (pattern, good)) in enumerate(rules.items())
            for m in re.finditer(pattern, texts[r.doc_id] or "") if good(m.group())
        )
        assert [tuple(s) for s in r.s] == want


def test_masking_keeps_the_rest(spark):
    docs = documents(spark, [(1, "mail me@here.org now", "en", "a"), (2, "nothing", "en", "a"), (3, None, None, None)])
    assert {r.doc_id: r.text for r in pii.mask(docs).collect()} == {1: "mail [EMAIL] now", 2: "nothing", 3: None}


def test_held_out_accuracy(spark, data_root):
    """Languages and toxicity of documents that were not learnt from."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    known = language.dictionaries(docs.where("doc_id % 4 <> 0"))
    right = language.identify(docs.where("doc_id % 4 = 0"), known).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    scored = toxicity.score(docs.where("doc_id % 4 = 0"), toxicity.learn(docs, labels.where("doc_id % 4 <> 0"))).join(labels, "doc_id")
    flagged = scored.where("toxicity >= 0.7").agg(F.avg("toxic"), F.count("*")).first()
    assert flagged[0] > 0.95 and flagged[1] > 50
    recall = scored.where("toxic = 1").groupBy("lang").agg(F.avg((F.col("toxicity") >= 0.7).cast("int")))
    assert min(r[1] for r in recall.collect()) > 0.7


def test_repeated_word_tells_toxic_texts(spark):
    """Invented texts: toxic ones repeat a word that many clean ones hold once."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    texts = [rng.choices(words, k=60) + ["zmoruk"] * (6 if i % 3 == 0 else i % 3 == 1) for i in range(240)]
    docs = documents(spark, [(i, " ".join(rng.sample(t, len(t))), "en", "s0") for i, t in enumerate(texts)])
    labels = docs.where("doc_id < 180").selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic")
    found = toxicity.score(docs.where("doc_id >= 180"), toxicity.learn(docs, labels)).collect()
    assert all((r.toxicity >= 0.7) == (r.doc_id % 3 == 0) for r in found)


def test_every_labelled_text_counts(spark):
    """Invented texts with more labels than the index has entries."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    bad = ["zmoruk", "qwopvy", "xulrtz", "yvvwnk", "tuxqos", "wzyrrp"]
    texts = [" ".join(rng.choices(words, k=40) + [bad[i % 6]] * (6 if i < 90 else 0)) for i in range(300)]
    docs = documents(spark, [(i, t, "en", "s0") for i, t in enumerate(texts)])
    index = toxicity.learn(docs, docs.selectExpr("doc_id", "int(doc_id < 90) as toxic"), examples=12)
    assert all(np.isin(toxicity.terms([word])[1], index.vocabulary).all() for word in bad)
    assert len(index.ids) < 60 and index.stands @ index.toxic == pytest.approx(90)


def test_labels_are_sent_to_the_texts(spark, monkeypatch, capsys):
    """Texts get their labels as by a join, without being moved to them; some ids come twice, with several labels or without any."""
    ids = [i for i in range(300) if i % 3] + [7, 8, None]
    docs = documents(spark, [(i, f"text {n}", "en", "s0") for n, i in enumerate(ids)])
    labels = spark.createDataFrame([(i, i % 5 // 4) for i in range(0, 400, 2)] + [(8, 1), (10, 0), (14, 1), (16, None)], "doc_id bigint, toxic int")
    seen, vocabulary, threshold = [], toxicity._vocabulary, "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(toxicity, "_vocabulary", lambda texts: seen.append(texts) or vocabulary(texts))
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        for places in (1 << 26, 1 << 10, 4):
            monkeypatch.setattr(toxicity, "_PLACES", places, raising=False)
            toxicity.learn(docs, labels)
            seen[-1].explain()
            assert "hashpartitioning" not in capsys.readouterr().out
    finally:
        spark.conf.set(threshold, before)
    joined = sorted(docs.join(labels.where("toxic is not null"), "doc_id").select("doc_id", F.col("toxic").cast("double"), "text").collect())
    assert all(sorted(texts.collect()) == joined for texts in seen)


def test_counting_terms_takes_little_memory():
    """Texts of three million characters, which a task may get at once."""
    texts = pa.array(["a river runs under the green stone " * 30] * 3_000)
    tracemalloc.start()
    try:
        for held in toxicity._batches(texts):
            toxicity.terms(held)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_word_model_knows_its_words(odd):
    found = {r.doc_id: r for r in ngrams.score(odd, ngrams.learn(odd.where("doc_id <> 102"))).collect()}
    assert (found[100].n_tokens, found[101].n_tokens, found[102].n_tokens) == (1, 1, 30_001)
    assert found[102].n_known == 1 and found[3].n_known == found[3].n_tokens
    assert all(r.score <= 0 and r.base_score < 0 for r in found.values())


def test_nearest_licence_file_decides(spark):
    notice = "Released under the MIT License."
    rows = [("a/LICENSE", notice), ("a/b/c/x.txt", "text"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("z/y.txt", None), ("a/own.txt", "intro. " + notice + " more"), (None, "")]
    found = {r.path: (r.licence, r.inherited_from) for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/c/x.txt": ("Apache-2.0", "a/b"), "a/b/COPYING": ("Apache-2.0", None),
                     "z/y.txt": (None, None), "a/own.txt": ("MIT", None), None: (None, None)}


def test_unrecognised_licence_file_stops_inheritance(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE", "All rights reserved."), ("a/x.txt", "text"), ("y.txt", "text")]
    found = {r.path: r.licence for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"LICENSE": "MIT", "a/LICENSE": None, "a/x.txt": None, "y.txt": "MIT"}


def test_licence_versions_differ():
    matcher = licenses.Matcher({w: 0.0 for texts in licenses.NOTICES.values() for t in texts for w in licenses._words(t)}, licenses.NOTICES)
    names = {"General": "GPL", "Lesser General": "LGPL", "Affero General": "AGPL"}
    for name, version, licence in [("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Lesser General", "2.1", "LGPL-2.1"),
                                   ("Lesser General", "3", "LGPL-3.0"), ("Affero General", "3", "AGPL-3.0"), ("General", "7", None)]:
        assert matcher.best(f"licensed under the GNU {name} Public License, version {version}")[0] == licence
        assert licence is None or matcher.best(f"SPDX-License-Identifier: {names[name]}-{float(version)}")[0] == licence
    assert all(matcher.best(t)[0] == name for name, texts in licenses.NOTICES.items() for t in texts)


def test_empty_tables(spark, odd):
    none = odd.where("false")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    results = [
        simhash.near_duplicates(none), mixing.mixing_plan(none), pii.mask(none), language.identify(none, language.dictionaries(none)),
        toxicity.score(odd, toxicity.learn(none, labels)).where("false"), ngrams.score(none, ngrams.learn(none)),
        licenses.scan(spark.createDataFrame([], "path string, text string")),
        vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_keep_the_columns(odd, spark, data_root):
    for name, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, odd, data_root).columns == odd.columns, name
