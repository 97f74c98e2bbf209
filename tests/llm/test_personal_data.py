"""Personal data beyond the strict rules.  All names, addresses and numbers are made up."""

import random

from pyspark.sql import functions as F

from tessera.llm import pii

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def test_rewritten_forms_are_found(spark):
    """Forms that the strict rules miss, in surroundings where these find others."""
    rng = random.Random(1)
    rows = []
    for i in range(450):
        number, order = rng.randint(10**9, 10**10 - 1), rng.randint(10**11, 10**12 - 1)
        mail, phone = (f"user{i}@mail.org", f"+{number}") if i < 400 else (f"user{i} (at) mail.org", str(number))
        rows.append((i, f"Order {order} is paid. Please write to {mail} or call {phone} for help."))
    docs = spark.createDataFrame([*rows, (450, None), (451, "")], "doc_id bigint, text string")
    found = pii.with_spans(docs, pii.train(docs)).collect()
    for r in found:
        spans = [(s.kind, r.text[s.start:s.end]) for s in r.found]
        assert [tuple(s) for s in r.strict] == [tuple(s) for s in r.found if s in r.strict]
        assert len(spans) == (2 if r.text else 0), r
        if r.doc_id in range(400, 450):
            assert spans == [("email", f"user{r.doc_id} (at) mail.org"), ("phone", r.text.split("call ")[1].split(" ")[0])]


def test_nothing_is_added_without_true_examples(spark):
    docs = spark.createDataFrame([(i, f"order {10**11 + i}") for i in range(50)], "doc_id bigint, text string")
    assert pii.with_spans(docs, pii.train(docs)).where("size(found) > 0").count() == 0


def test_many_matches_in_one_text(spark):
    """More matches than one block holds, at the right places."""
    rng = random.Random(2)
    text, want = "", []
    for i in range(3 * pii.BLOCK + 1):
        text += rng.choice(["é ", "word ", "\U0001f642 "])
        want.append((len(text), len(text) + len(f"u{i}@x.org"), f"u{i}@x.org"))
        text += f"u{i}@x.org "
    row = spark.createDataFrame([(text,)], "text string").select(pii.spans(F.col("text"), pii.EMAIL).alias("s")).first()
    assert [(s.start, s.end, s.value) for s in row.s] == want


def test_masking_matches_a_plain_loop(spark):
    """Overlapping, nested and repeated spans, over several blocks."""
    rng = random.Random(3)
    rows = []
    for n in (0, 1, 5, 3 * pii.BLOCK):
        text = "".join(rng.choices("abc é", k=5 * n + 10))
        starts = sorted(rng.randint(0, len(text) - 1) for _ in range(n))
        rows.append((text, [(a, 0, min(len(text), a + rng.randint(1, 9)), "ip") for a in starts]))
    table = spark.createDataFrame(rows, f"text string, found {SPAN}")
    for r in table.select("*", pii.masked(F.col("text"), F.col("found")).alias("masked")).collect():
        want, at = "", 0
        for s in r.found:
            if s.start >= at:
                want += r.text[at:s.start] + "[IP]"
            at = max(at, s.end)
        assert r.masked == want + r.text[at:]


def test_every_candidate_counts_for_the_threshold(spark):
    """Bare numbers are phone numbers too rarely, however many other numbers there are."""
    rng = random.Random(5)
    texts = [f"call {'+' if i < 1000 else ''}{rng.randint(10**9, 10**10 - 1)} now" for i in range(1400)]
    texts += [" and ".join(f"order {rng.randint(10**11, 10**12 - 1)}" for _ in range(100)) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert pii.with_spans(docs, pii.train(docs)).where("size(found) > size(strict)").count() == 0
