"""Finding and masking personal data.

Strict rules find e-mail addresses, IP addresses, payment card numbers and
phone numbers; what they find is always reported.  Beside them, generous
patterns propose further spans, which may overlap, and boosted trees score
each from its form and its surroundings.  The trees learn from the corpus
itself: what the strict rules find is rewritten in ways that these rules miss
("name (at) host", numbers without a plus sign or with other separators) and
must be told from everything else that the patterns propose.  A threshold is
set where the scores are precise enough.

Everything runs as DataFrame operations: a text's spans are arrays in its
row, and the trained trees are a column expression over them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .sampling import unit_hash

KINDS = ("email", "ip", "card", "phone")
# Share of rewritten spans among the examples above the threshold.  The others
# may hold personal data in just these forms, so it must not be near 1.
PRECISION = 0.85
BLOCK = 200  # matches handled at once, so that long texts take little more than linear time
BLANK, MARK = "\x01", "\x02"  # stand for a known span, and before a rewritten one
# The strict rules.  Repetitions never give characters back and a match only
# starts where the leftmost one can, so that long runs cost linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# The generous patterns.
NEAR_EMAIL = r"(?<![^\s<>()\[\],;:@\x01\x02])[^\s<>()\[\],;:@\x01\x02]++(?:@|\s?[(\[]at[)\]]\s?)[^\s<>()\[\],;:@\x01\x02]*[^\s<>()\[\],;:@\x01\x02.]"
NEAR_NUMBER = r"(?<![0-9])\+?[0-9](?:[ ()./-]{0,2}[0-9]){8,}+"
HINTS = r"(?i)mail|contact|phone|tel|call|fax|mobile|card|visa|pay|account|ssn|passport|address|server|host"
FEATURES = ("length", "digits", "first_digit", "groups", "dots", "plus", "at", "after_letter", "before_letter", "hints", "busy")


def _bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _blocks(values: Column) -> Column:
    """An array as an array of arrays of at most ``BLOCK`` elements."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda at: F.slice(values, at, F.lit(BLOCK)))


def _sums(values: Column) -> Column:
    """0 and the running sums of an array of numbers."""
    return F.aggregate(values, F.array(F.lit(0)), lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))


def spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern as an array of (start, end, value, before,
    after), counted in characters from 0, end exclusive; ``before`` and
    ``after`` are the nearest characters up to the neighbouring matches."""

    def ends(sums: Column) -> Column:
        before = _sums(F.transform(sums, lambda s: F.element_at(s, -1)))
        return F.flatten(F.zip_with(sums, F.slice(before, F.lit(1), F.size(sums)), lambda s, b: F.transform(
            F.slice(s, F.lit(2), F.lit(BLOCK)), lambda e: e + b)))

    def placed(m: Column) -> Column:
        return F.transform(m["found"], lambda value, i: F.struct(
            (m["ends"][i] - F.length(value)).alias("start"), m["ends"][i].alias("end"), value.alias("value"),
            F.right(m["gaps"][i], F.lit(30)).alias("before"), F.left(m["gaps"][i + 1], F.lit(10)).alias("after"),
        ))

    def measured(m: Column) -> Column:
        steps = F.zip_with(F.slice(m["gaps"], F.lit(1), F.size(m["found"])), m["found"], lambda g, f: F.length(g) + F.length(f))
        sums = _bound(steps, lambda s: F.transform(_blocks(s), _sums))
        return _bound(F.struct(m["found"].alias("found"), m["gaps"].alias("gaps"), _bound(sums, ends).alias("ends")), placed)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _bound(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("gaps")), measured)


def _where(text: Column, sign: str) -> Column:
    """The text if it holds a match of ``sign``, else an empty one."""
    return F.when(text.rlike(sign), text).otherwise("")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def strict_spans(text: Column) -> Column:
    """The strict rules' spans as an array of (start, rank, end, kind), in
    order; ``rank`` is the kind's place in ``KINDS``.  Matches that fail
    their rule's check are dropped."""

    def small(part: Column) -> Column:  # at most 255, leading zeros allowed
        bare = F.regexp_replace(part, "^0+(?=.)", "")
        return (F.length(bare) <= 3) & (F.substring(bare, 1, 3).cast("int") <= 255)

    def number(low: int, high: int, value: Column) -> Column:
        return F.length(_digits(value)).between(low, high)

    found = {
        "email": spans(_where(text, "@"), EMAIL),
        "ip": F.filter(spans(text, IP), lambda s: F.forall(F.split(s["value"], r"\."), small)),
        "card": F.filter(spans(text, CARD), lambda s: number(14, 19, s["value"]) & F.call_function("luhn_check", _digits(s["value"]))),
        "phone": F.filter(spans(_where(text, r"\+"), PHONE), lambda s: number(10, 15, s["value"])),
    }
    return F.array_sort(F.flatten(F.array(*[_ranked(found[kind], kind) for kind in KINDS])))


def _ranked(found: Column, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def candidates(text: Column) -> Column:
    """Spans proposed by the generous patterns, with their features: an
    array of (start, end, kind, marked, features...).  ``marked`` tells whether
    ``MARK`` stands before the span."""

    def described(found: Column, kind) -> Column:
        def describe(s: Column) -> Column:
            value, digits, after = s["value"], _digits(s["value"]), s["after"]
            before = F.translate(s["before"], MARK, "")
            numbers = {
                "length": F.length(value), "digits": F.length(digits),
                "first_digit": F.coalesce(F.substring(digits, 1, 1).try_cast("int"), F.lit(-1)),
                "groups": F.size(F.split(value, "[^0-9]+")), "dots": F.size(F.split(value, r"\.")) - 1,
                "plus": value.startswith("+").cast("int"), "at": value.contains("@").cast("int"),
                "after_letter": before.rlike(r"\p{L}$").cast("int"), "before_letter": after.rlike(r"^\p{L}").cast("int"),
                "hints": before.rlike(HINTS).cast("int"), "busy": F.length(_digits(F.concat(before, after))),
            }
            return F.struct(s["start"].alias("start"), s["end"].alias("end"), kind(s).alias("kind"),
                            s["before"].endswith(MARK).alias("marked"),
                            *[numbers[f].cast("double").alias(f) for f in FEATURES])
        return F.transform(found, describe)

    def number_kind(s: Column) -> Column:
        dotted = s["value"].rlike(r"^[0-9]+(\.[0-9]+){3}$")
        return F.when(dotted, "ip").when((F.length(_digits(s["value"])) >= 14) & ~s["value"].startswith("+"), "card").otherwise("phone")

    mails = spans(_where(text, r"@|[(\[]at[)\]]"), NEAR_EMAIL)
    return F.concat(described(mails, lambda s: F.lit("email")), described(spans(text, NEAR_NUMBER), number_kind))


def replaced(text: Column, found: Column, by, more=lambda size: F.lit("")) -> Column:
    """``text`` with each span of ``found`` (in order of start) replaced by
    ``by(span, value)``.  A span that overlaps an earlier one only adds
    ``more(size)`` for the characters by which it is longer."""
    none = F.array().cast("array<string>")

    def block(row: Column, done: Column, held: Column) -> Column:
        """A block's spans, in the part of the text from the last span before to its own last."""
        last = F.greatest(done["at"], F.coalesce(F.array_max(F.transform(held, lambda s: s["end"])), F.lit(0)))
        part = F.substring(row["text"], done["at"] + 1, last - done["at"])

        def step(now: Column, s: Column, part: Column) -> Column:
            gap = F.substring(part, now["at"] - done["at"] + 1, s["start"] - now["at"])
            value = F.substring(part, s["start"] - done["at"] + 1, s["end"] - s["start"])
            new = F.when(s["start"] >= now["at"], F.concat(gap, by(s, value))).otherwise(more(F.greatest(s["end"] - now["at"], F.lit(0))))
            return F.struct(F.greatest(now["at"], s["end"]).alias("at"), F.concat(now["parts"], F.array(new)).alias("parts"))

        return _bound(part, lambda p: F.aggregate(
            held, F.struct(done["at"].alias("at"), none.alias("parts")), lambda now, s: step(now, s, p),
            lambda now: F.struct(now["at"].alias("at"), F.concat(done["parts"], F.array(F.array_join(now["parts"], ""))).alias("parts")),
        ))

    def whole(row: Column) -> Column:
        return F.aggregate(
            _blocks(row["found"]), F.struct(F.lit(0).alias("at"), none.alias("parts")), lambda done, held: block(row, done, held),
            lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(row["text"], done["at"] + 1, F.length(row["text"]))),
        )

    row = F.struct(text.alias("text"), found.alias("found"))
    return F.when(F.size(found) > 0, _bound(row, whole)).otherwise(text)


def _rewritten(span: Column, value: Column) -> Column:
    """A strict span after ``MARK``, in one of several forms that the strict rules miss."""
    form, digits = F.pmod(F.xxhash64(value), F.lit(3)), _digits(value)

    def one_of(a: Column, b: Column, c: Column) -> Column:
        return F.when(form == 0, a).when(form == 1, b).otherwise(c)

    fours = [F.regexp_replace(digits, "(.{4})(?=.)", f"$1{sign}") for sign in (".", "/", "  ")]
    mail = F.replace(value, F.lit("@"), one_of(F.lit(" (at) "), F.lit("(at)"), F.lit(" [at] ")))
    phone = one_of(F.substring(value, 2, 40), digits, F.regexp_replace(F.substring(value, 2, 40), "[ ().-]+", "."))
    return F.concat(F.lit(MARK), F.when(span["kind"] == "email", mail).when(span["kind"] == "phone", phone)
                    .when(span["kind"] == "card", one_of(*fours)).otherwise(value))


def _plain(text: Column) -> Column:
    """The text with blanks for the characters that have a meaning here."""
    return F.translate(text, BLANK + MARK, "  ")


@dataclass(frozen=True)
class Scorer:
    """Boosted trees as an expression over a candidate's features."""

    trees: tuple[tuple[float, str], ...]
    threshold: float

    def score(self, candidate: Column) -> Column:
        total = F.lit(0.0)
        for weight, text in self.trees:
            total = total + weight * _tree(text.splitlines(), candidate)
        return 1 / (1 + F.exp(-2 * total))


def _tree(lines: list[str], candidate: Column) -> Column:
    """A tree printed as nested If / Else / Predict lines, as a column."""
    first = lines[0].strip()
    if first.startswith("Predict"):
        return F.lit(float(first.split(":")[1]))
    feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", first).groups()
    depth = len(lines[0]) - len(lines[0].lstrip())
    other = next(i for i, x in enumerate(lines) if i and x.startswith(" " * depth + "Else"))
    return F.when(candidate[FEATURES[int(feature)]] <= float(bound), _tree(lines[1:other], candidate)).otherwise(
        _tree(lines[other + 1:], candidate)
    )


def train(docs: DataFrame, precision: float = PRECISION) -> Scorer:
    """Learn to score candidates from all texts of ``docs``.

    True examples are the strict rules' spans, rewritten so that these rules
    miss them; every other candidate is a false one.  All of them are used: a
    third, chosen by hash, sets the threshold, and the trees learn from the
    others.  The threshold is the lowest score from which on at least
    ``precision`` of the examples are true.  If no score is precise enough,
    or nothing is true, nothing is added to the strict rules' spans; if
    nothing is false, all candidates are.
    """
    text = F.coalesce("text", F.lit(""))
    seen = docs.select("doc_id", _plain(text).alias("text"), strict_spans(text).alias("strict"))
    near = candidates(replaced(F.col("text"), F.col("strict"), _rewritten))
    examples = cut_lineage(seen.select("doc_id", F.inline(near)).withColumn("label", F.col("marked").cast("double")).where(
        ~F.col("marked") | (F.col("kind") != "ip")
    ))
    held = unit_hash("doc_id", "start", seed=5) < 1 / 3
    learn = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples.where(~held))
    labels = {r[0] for r in learn.select("label").distinct().collect()}
    if len(labels) < 2:
        return Scorer((), 0.0 if labels == {1.0} else 2.0)
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(learn)
    texts = re.split(r"\n\s*Tree \d+ \(weight [^)]*\):\n", model.toDebugString)[1:]
    trees = tuple(zip(model.treeWeights, texts))
    scored = examples.where(held).withColumn("c", F.struct(*FEATURES))
    steps = scored.groupBy(F.floor(Scorer(trees, 0).score(F.col("c")) * 100).alias("step")).agg(
        F.sum("label").alias("true"), F.count(F.lit(1)).alias("all")
    ).orderBy(F.desc("step")).collect()  # at most 101 rows
    threshold, true, every = 2.0, 0.0, 0
    for row in steps:
        true, every = true + row["true"], every + row["all"]
        if true / every >= precision:
            threshold = row["step"] / 100
    return Scorer(trees, threshold)


def with_spans(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``docs`` with ``strict`` (the strict rules' spans) and ``found`` (those
    and the candidates that score above the threshold and overlap none of
    them), both in order of start and kind.  Null texts have no spans."""
    text = F.coalesce("text", F.lit(""))
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    docs = docs.withColumn("strict", strict_spans(text))
    if scorer.threshold > 1:
        return docs.withColumn("found", F.col("strict"))

    def blank(size: Column) -> Column:
        return F.repeat(F.lit(BLANK), size)

    rest = replaced(_plain(text), F.col("strict"), lambda s, value: blank(s["end"] - s["start"]), blank)
    more = F.transform(F.filter(candidates(rest), lambda c: scorer.score(c) >= scorer.threshold), lambda c: F.struct(
        c["start"].alias("start"), rank[c["kind"]].alias("rank"), c["end"].alias("end"), c["kind"].alias("kind")
    ))
    return docs.withColumn("found", F.array_sort(F.concat("strict", more)))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, found: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; spans that
    overlap an earlier one extend it."""
    return replaced(text, found, lambda s, value: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; other columns as they are."""
    marked = with_spans(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"), train(docs))
    return marked.withColumn("text", masked(F.col("text"), F.col("found"))).select(
        *[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    )
