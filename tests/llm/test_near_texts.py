"""Groups of alike texts, against a comparison of all pairs.  All texts are made up."""

import random

import numpy as np

from tessera.llm import near_texts


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def groups(rows):
    """The smallest id of each row's group, by comparing all pairs."""
    sets, root = [runs(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and len(a & b) >= 0.8 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {g: min((r[0] for r, h in zip(rows, root) if h == g and r[0] is not None), default=None) for g in set(root)}
    return [least[g] for g in root]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "BLOCK_ROWS", 20)  # so that large groups are cut
    rng = random.Random(7)
    words = [f"w{i}" for i in range(900)]

    def edited(text, changes):
        text = list(text)
        for _ in range(changes):
            text[rng.randrange(len(text))] = rng.choice(words)
        return text

    texts = [rng.choices(words, k=rng.randint(5, 200)) for _ in range(60)]
    base = rng.choices(words, k=200)
    texts += [edited(base, rng.randint(0, 6)) for _ in range(120)]  # alike by way of each other
    texts += [edited(texts[i], 1) for i in range(60)]
    shared = rng.choices(words, k=100)
    texts += [shared + rng.choices(words, k=60) for _ in range(60)]  # a common passage is not enough
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE  two"), (905, "two one"), (None, "nothing like it"),
             (906, "long " * 30_000), (907, "long " * 9), (5, rows[0][1]), (None, rows[3][1])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, node int, root string")
    order = lambda pairs: sorted(pairs, key=str)
    found = order((r.doc_id, r.component_id) for r in near_texts.near_texts(docs).collect())
    assert found == order(zip([r[0] for r in rows], groups(rows)))
    assert near_texts.near_texts(docs.where("false")).count() == 0


def test_strongest_links_connect_the_same():
    a, b = np.array([1, 2, 1, 5, 3]), np.array([2, 3, 3, 6, 1])
    kept = near_texts.strongest(a, b, np.array([0.9, 0.7, 0.8, 0.7, 0.8]))
    assert kept.tolist() == [0, 2, 3]
    assert len(near_texts.strongest(a[:0], b[:0], np.zeros(0))) == 0
