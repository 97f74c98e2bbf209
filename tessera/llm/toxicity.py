"""Toxicity by nearest labelled examples.

Texts are compared by the cosine of their weighted character sequences.  Only
sequences that make up a much larger part of toxic than of clean examples
carry weight, since the others say nothing about toxicity and would let chance
resemblances decide.  The text's length is one more coordinate, so a sequence
that a long text holds once by chance differs from one that a text repeats.
The examples lie in an inverted index of bounded size, whose entries also
count the labelled texts nearest to them; a text's nearest entries are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .sampling import unit_hash

EXAMPLES = 4_000  # entries of the index from each class
MOST_TERMS = 4_096
LIFT = 8.0  # how much more often a term occurs in toxic examples, by their length
LEAST_TEXTS = 3  # toxic examples that hold it
LEAST_GAIN = 15.0  # its occurrences there times the logarithm of its lift
LENGTHS = (4, 5, 6)  # characters of a term
PLAIN = 100  # characters of text that count as much as a term of weight 1
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.5  # what the share of toxic texts counts beside the neighbours
FIRST_PART = 0.25  # of the clean examples; rules out most terms before the rest is counted
_TABLE = 1 << 20
_FILTER = 1 << 24
_PLACES = 1 << 26
_POINTS_AT_ONCE = 1 << 19


def terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term hash) of all character sequences; letters are
    lower-cased and everything else counts as a blank."""
    joined = "\n".join(texts).lower() if len(texts) > 1 else (texts[0].lower() if texts else "")
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.cumsum(points == 10) if len(texts) > 1 else np.zeros(len(points), np.int64)
    points = np.where((points > 127) | (points >= 97) & (points <= 122), points, 32)
    found = []
    for length in LENGTHS:
        n = max(0, len(points) - length + 1)
        value = np.full(n, length, np.int64)
        for i in range(length):
            value = value * 0x100000001B3 + points[i : i + n]
        value ^= value >> 29
        whole = owner[:n] == owner[length - 1 : length - 1 + n]
        found.append((owner[:n][whole], value[whole]))
    owner, value = (np.concatenate(x) for x in zip(*found))
    return owner, value


def _batches(texts: pa.Array):
    """The texts (null: empty) in lists of bounded length; line ends become blanks."""
    held, points = [], 0
    for value in texts:
        held.append((value.as_py() or "").replace("\n", " "))
        points += len(held[-1])
        if points >= _POINTS_AT_ONCE:
            yield held
            held, points = [], 0
    if held:
        yield held


@dataclass
class Examples:
    """Inverted index over unit vectors of weighted terms and the length."""

    vocabulary: np.ndarray  # sorted term hashes
    weights: np.ndarray  # of the terms
    ids: np.ndarray  # the examples
    toxic: np.ndarray  # share of toxic texts among those that an example stands for
    stands: np.ndarray  # how many labelled texts an example stands for
    plain: np.ndarray  # the length's coordinate
    starts: np.ndarray  # where each term's entries start
    rows: np.ndarray  # entries: example and coordinate
    values: np.ndarray
    prior: float

    def __post_init__(self):
        self.maybe = np.zeros(_TABLE, bool)
        self.maybe[self.vocabulary & _TABLE - 1] = True

    def known(self, owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text number, term number) of the terms in the vocabulary."""
        likely = self.maybe[value & _TABLE - 1]
        owner, value = owner[likely], value[likely]
        at = np.searchsorted(self.vocabulary, value)
        at[at == len(self.vocabulary)] = 0
        same = self.vocabulary[at] == value if len(self.vocabulary) else np.zeros(len(at), bool)
        return owner[same], at[same]

    def vector(self, term: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, float]:
        """The terms, their coordinates and the length's, as a unit vector."""
        term, count = np.unique(term, return_counts=True)
        value, plain = count * self.weights[term], size / PLAIN
        norm = np.sqrt(value @ value + plain * plain)
        return term, value / norm, plain / norm

    def nearest(self, term: np.ndarray, value: np.ndarray, plain: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine with a unit vector, and the cosines."""
        start = self.starts[term]
        size = self.starts[term + 1] - start
        entry = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        cosines = np.bincount(self.rows[entry], np.repeat(value, size) * self.values[entry], len(self.ids)) + plain * self.plain
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0
        rows = np.flatnonzero(cosines >= least)
        rows = rows[np.lexsort((self.ids[rows], -cosines[rows]))[:k]]
        return rows, cosines[rows]

    def score(self, term: np.ndarray, size: int) -> tuple[float, list[int]]:
        """(score, ids of the nearest examples) of a text of ``size`` characters with these terms."""
        if not len(term):
            return self.prior, []
        rows, cosines = self.nearest(*self.vector(term, size), NEIGHBOURS)
        votes = cosines**2 * self.stands[rows]
        score = (votes @ self.toxic[rows] + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)
        return float(score), self.ids[rows[:3]].tolist()


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Examples:
    """Build the index from ``docs`` and ``labels`` (``doc_id``, ``toxic``).

    Every labelled text counts for the terms and for the votes.  About
    ``examples`` texts of each class, chosen by hash, are the index's entries,
    which bounds its size; each other text is counted by the entry nearest to
    it.  Labels that are null or name no document are left out.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).where("toxic in (0, 1)")
    texts = _labelled(docs.select("doc_id", "text"), labels)
    empty = _vocabulary(texts)

    def vectors(batches):
        for batch in batches:
            lists = []
            for held in _batches(batch.column(3)):
                owner, term = empty.known(*terms(held))
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(1, len(held)))
                lists += [np.sort(t).tolist() for t in np.split(term[order], cuts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(lists, pa.list_(pa.int64()))], ["doc_id", "toxic", "size", "terms"])

    rows = cut_lineage(texts.select("doc_id", "toxic", F.length("text").alias("size"), "text").mapInArrow(
        vectors, "doc_id bigint, toxic double, size int, terms array<bigint>"
    ))
    telling = F.size("terms") > 0
    count = {(r[0], r[1]): r[2] for r in rows.groupBy("toxic", telling).count().collect()}  # at most four rows
    bad, good = count.get((1.0, False), 0), count.get((0.0, False), 0)
    share = [examples / max(1, count.get((label, True), 0)) for label in (0.0, 1.0)]
    entry = unit_hash("doc_id", seed=11) < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    index = _indexed(empty, rows.where(telling & entry).orderBy("doc_id", "toxic").collect(), (bad + 0.1) / (bad + good + 2))
    return index if min(share) >= 1 else _counted(index, rows.where(telling & ~entry))


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, toxic, text`` of the inner join of ``docs`` and ``labels``.

    Texts are far larger than labels, so the labels are sent to them: ids are
    hashed to places, and a table of bounded size, which every task gets, holds
    the label that all documents of a place share.  Only texts from places
    whose documents differ, or have several labels, are joined by id.
    """
    one = F.when(F.count(F.lit(1)) == 1, F.first("toxic").cast("int") + 1).otherwise(3)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES))
    codes = docs.select("doc_id").join(labels.groupBy("doc_id").agg(one.alias("code")), "doc_id", "left").fillna(0, ["code"])
    codes = codes.groupBy(place.alias("place")).agg(F.min("code").alias("least"), F.max("code").alias("code"))
    codes = codes.where("code > 0").select("place", F.when(F.col("least") == F.col("code"), F.col("code")).otherwise(3).alias("code"))
    table = cut_lineage(_packed(codes))
    found = docs.withColumn("place", place).join(F.broadcast(table), F.shiftright("place", 5) == F.col("at"))
    found = found.withColumn("code", F.expr("shiftrightunsigned(codes, cast(2 * (place & 31) AS int)) & 3"))
    others = cut_lineage(found.where("code = 3").select("doc_id", "text").join(labels, "doc_id").select("doc_id", "toxic", "text"))
    return found.where("code in (1, 2)").select("doc_id", (F.col("code") - 1).cast("double").alias("toxic"), "text").union(others)


def _packed(codes: DataFrame) -> DataFrame:
    """``at, codes``: the ``code`` (1 to 3) of each ``place``, 32 places to a number."""
    return codes.groupBy(F.shiftright("place", 5).alias("at")).agg(
        F.expr("bit_or(shiftleft(cast(code AS bigint), cast(2 * (place & 31) AS int)))").alias("codes")
    )


def _vocabulary(texts: DataFrame) -> Examples:
    """An index without entries, with the most telling terms of all ``texts``."""
    length = {r[0]: max(1, r[1] or 0) for r in texts.groupBy("toxic").agg(F.sum(F.length("text"))).collect()}

    def occurrences(rows: DataFrame, wanted=None) -> DataFrame:
        """``term, n, texts``: its occurrences, and the texts that hold it."""

        def counted(batches):
            for batch in batches:
                for held in _batches(batch.column(0)):
                    owner, value = terms(held)
                    if wanted is not None:
                        place = value & _FILTER - 1
                        likely = wanted.value[place >> 5] >> 2 * (place & 31) & 3 > 0
                        owner, value = owner[likely], value[likely]
                    order = np.lexsort((owner, value))
                    owner, value = owner[order], value[order]
                    new = np.append(True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1]))[: len(owner)]
                    term, which, n = np.unique(value, return_inverse=True, return_counts=True)
                    held_by = np.bincount(which, new, len(term)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (term, n, held_by)], ["term", "n", "texts"])

        return rows.select("text").mapInArrow(counted, "term bigint, n bigint, texts bigint").groupBy("term").agg(
            F.sum("n").alias("n"), F.sum("texts").alias("texts")
        )

    def telling(rows: DataFrame) -> DataFrame:
        lift = (F.col("bad") + 0.5) / length.get(1.0, 1) / ((F.col("good") + 0.5) / length.get(0.0, 1))
        rows = rows.withColumn("lift", lift).withColumn("gain", F.col("bad") * F.log("lift"))
        return rows.where((F.col("lift") >= LIFT) & (F.col("gain") >= LEAST_GAIN))

    found = occurrences(texts.where("toxic = 1")).where(F.col("texts") >= LEAST_TEXTS).select("term", F.col("n").alias("bad"))
    found = cut_lineage(telling(found.withColumn("good", F.lit(0).cast("bigint"))).select("term", "bad", "good"))
    # More clean texts only make a term less telling, so those ruled out by a part of them needn't be counted in the rest.
    first = unit_hash("doc_id", seed=12) < FIRST_PART
    for part in (first, ~first):
        places = _packed(found.select(F.col("term").bitwiseAND(F.lit(_FILTER - 1)).alias("place"), F.lit(1).alias("code"))).toArrow()
        wanted = np.zeros(_FILTER >> 5, np.int64)
        wanted[places.column("at").to_numpy()] = places.column("codes").to_numpy()
        clean = occurrences(texts.where("toxic = 0").where(part), texts.sparkSession.sparkContext.broadcast(wanted))
        both = found.join(clean.select("term", "n"), "term", "left").fillna(0, ["n"])
        found = cut_lineage(telling(both.withColumn("good", F.col("good") + F.col("n"))).select("term", "bad", "good"))
    picked = telling(found).orderBy(F.desc("gain"), "term").limit(MOST_TERMS).select("term", "lift").collect()
    picked.sort()
    vocabulary = np.array([r["term"] for r in picked], np.int64)
    return Examples(vocabulary, np.log([r["lift"] for r in picked]), *[np.zeros(0)] * 7, 0.0)


def _indexed(empty: Examples, rows: list, prior: float) -> Examples:
    found = [empty.vector(np.array(r["terms"]), r["size"]) for r in rows]
    term, value = (np.concatenate([f[i] for f in found]) if rows else np.zeros(0, np.int64) for i in (0, 1))
    example = np.repeat(np.arange(len(rows)), [len(f[0]) for f in found])
    order = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[order], np.arange(len(empty.vocabulary) + 1))
    toxic = np.array([r["toxic"] for r in rows])
    ids = np.array([r["doc_id"] for r in rows], np.int64)
    plain = np.array([f[2] for f in found])
    return Examples(empty.vocabulary, empty.weights, ids, toxic, np.ones(len(rows)), plain, starts, example[order], value[order], prior)


def _counted(index: Examples, others: DataFrame) -> Examples:
    """``index`` with each of the ``others`` counted by its nearest entry."""
    shared = others.sparkSession.sparkContext.broadcast(index)

    def nearest(batches):
        for batch in batches:
            at = [int(shared.value.nearest(*shared.value.vector(np.array(t), n), 1)[0][0])
                  for t, n in zip(batch.column(2).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), batch.column(0)], ["at", "toxic"])

    found = others.select("toxic", "size", "terms").mapInArrow(nearest, "at bigint, toxic double").groupBy("at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")
    ).collect()  # at most one row for each entry
    toxic, stands = index.toxic.copy(), index.stands.copy()
    for r in found:
        toxic[r["at"]], stands[r["at"]] = (toxic[r["at"]] + r["bad"]) / (1 + r["n"]), 1 + r["n"]
    return replace(index, toxic=toxic, stands=stands)


def score(docs: DataFrame, examples: Examples) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1, the neighbours' weighted share of
    toxic ones) and ``evidence`` (the ids of the three nearest examples).
    Null and empty texts, and texts without a telling term, get the share of
    toxic texts among such examples."""
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    @F.arrow_udf("toxicity double, evidence array<bigint>")
    def scored(texts: pa.Array) -> pa.Array:
        index, found = shared.value, []
        for held in _batches(texts):
            owner, term = index.known(*terms(held))
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(1, len(held)))
            found += [index.score(t, len(text)) for t, text in zip(np.split(term[order], cuts), held)]
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
            ["toxicity", "evidence"],
        )

    return docs.withColumn("__t", scored(F.col("text").cast("string"))).withColumns(
        {"toxicity": F.col("__t.toxicity"), "evidence": F.col("__t.evidence")}
    ).drop("__t")
