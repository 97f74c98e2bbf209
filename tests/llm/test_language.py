"""Languages of made-up texts in several scripts, and odd inputs."""

import random

from tessera.llm import language

LETTERS = {"la": "abcdefgh", "el": "αβγδεζηθ", "hi": "कखगघचछजझ", "zh": "山水火木金土日月"}


def vocabulary(lang):
    rng, signs = random.Random(lang), ["ि", "ी", "े", "ा"] if lang == "hi" else [""]
    return ["".join(rng.choice(LETTERS[lang]) + rng.choice(signs) for _ in range(rng.randint(2, 7))) for _ in range(80)]


VOCABULARIES = {lang: vocabulary(lang) for lang in LETTERS}


def words(lang, n, rng):
    return " ".join(rng.choices(VOCABULARIES[lang], k=n))


def test_passages_have_equal_shares_in_every_script(spark):
    rng = random.Random(1)
    rows = [(i, words(lang, 900, rng), lang) for i, lang in enumerate(sorted(LETTERS) * 20)]
    known = language.dictionaries(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), texts=100)
    for lang, content in known.items():
        parts = [language._plain(t).encode() for _, t, of in rows if of == lang]
        held = [any(p[at:at + 60] in content for at in range(0, len(p) - 60, 60)) for p in parts]
        assert all(held) and len(content) <= language.DICTIONARY_BYTES


def test_marks_stay_with_their_letters():
    assert language._plain("हिन्दी, 12_भाषा! Éa") == "हिन्दी भाषा éa"


def test_held_out_and_odd_texts(spark):
    rng = random.Random(2)
    docs = [(i, words(lang, rng.randint(30, 200), rng), lang, 9.0) for i, lang in enumerate(sorted(LETTERS) * 25)]
    odd = [(900, None, "la", 1.0), (901, "", None, 1.0), (902, " 12 -- ", "la", 1.0), (903, words("el", 60_000, rng), "el", 1.0), (None, words("zh", 50, rng), None, 1.0)]
    table = spark.createDataFrame(docs + odd, "doc_id bigint, text string, lang string, score double")
    known = language.dictionaries(table.where("doc_id % 8 < 4"))
    found = language.identify(table, known).collect()
    assert len(found) == len(docs) + len(odd)
    answered = [r for r in found if r.doc_id not in (900, 901, 902)]
    wrong = [r for r in answered if r.lang_pred != (r.lang or "zh")]
    assert len(wrong) <= 0.03 * len(answered)
    assert all(0 <= r.score <= 1 for r in answered)
    assert {(r.lang_pred, r.score, r.sure) for r in found if r.doc_id in (900, 901, 902)} == {("und", 0.0, False)}
