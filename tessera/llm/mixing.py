"""Mixing sources to target weights along a training curriculum.

Every source gets a target number of words.  How fast a source is used
changes over the training: its weight schedule is a straight line over the
training time t in [0, 1], and the integral of the schedule says how many
words it has given by t.  Inverting that integral at a document's place in
its source gives the time at which the document is due, and sorting by that
time gives the training order.

Everything is built from DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.relational import dense_positions
from ..workspace import cut_lineage
from .sampling import unit_hash

WEIGHTS = (5, 2, 1)  # by the source's place in code point order, repeating
TILTS = (-0.5, 0.0, 0.5)  # slope of each weight's schedule: used up early, evenly, late
SHARE = 1.5  # words to take, as a share of all words
MOST_REPEATS = 2
BUCKET_ROWS = 2_000  # documents whose places are counted together


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(
    sized: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """One row per ``source`` of ``sized`` (``source``, ``size``): its number
    ``source_no`` in code point order (null last), ``documents``,
    ``source_size`` and ``target``.

    ``share`` of all words is divided by weight.  No source gives more than
    ``most_repeats`` times its words; what is left over goes to the others
    by weight again, until no target is above its limit.
    """
    sizes = sized.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    placed = dense_positions(sizes, [F.col("source").asc_nulls_last()], pos="source_no", ordered_output=False)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    sources = cut_lineage(placed.withColumn("weight", weight))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    limit = F.col("source_size") * most_repeats
    level, before = 0.0, -1.0  # words per unit of weight
    while level > before:
        full = limit <= F.col("weight") * level
        given, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before = level
        if open_weight:
            level = max(level, (wanted - (given or 0)) / open_weight)
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))


def due(share: Column, tilt: Column) -> Column:
    """The time by which a source with a schedule of this tilt has given
    ``share`` of its target: the inverse of (1 - tilt) t + tilt t^2."""
    flat = 1 - tilt
    return 2 * share / (flat + F.sqrt(flat * flat + 4 * tilt * share))


def mix(
    sized: DataFrame, sources: DataFrame, tilts: Sequence[float] = TILTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """``sized`` (``doc_id``, ``source``, ``size`` and any other columns) with
    ``source_size``, ``target``, ``copies`` (how often the mix takes the
    document), ``taken`` (its words times copies) and ``due`` (an array with
    the training time of every copy).

    A source's documents stand in an order given by a hash of their ids and
    are taken from the start, again from the start when all are used, up to
    the target; so a source gives its target within one document's size.
    Places are counted within buckets of that order and the buckets' sums
    are added up, so no task holds a source.  Documents without words are
    never taken.
    """
    place = unit_hash("doc_id", seed=29)
    placed = sized.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop(
        "__source"
    ).withColumn("__place", place).withColumn(
        "__bucket", F.floor(F.col("__place") * (1 + F.floor(F.col("documents") / BUCKET_ROWS)))
    )
    sums = placed.groupBy("source_no", "__bucket").agg(F.sum("size").alias("__sum"))
    earlier = Window.partitionBy("source_no").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("__before", F.coalesce(F.sum("__sum").over(earlier), F.lit(0))).drop("__sum")
    inside = Window.partitionBy("source_no", "__bucket").orderBy("__place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.col("__before") + F.coalesce("__inside", F.lit(0))
    rounds = F.floor((F.col("target") - F.col("__start") - F.col("size") / 2) / F.col("source_size")) + 1
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(most_repeats), rounds))).otherwise(0)
    tilt = F.element_at(F.array(*map(F.lit, tilts)), ((F.col("source_no") - 1) % len(tilts) + 1).cast("int"))
    times = F.transform(
        F.slice(F.array(*map(F.lit, range(most_repeats))), 1, F.col("copies").cast("int")),
        lambda again: due((F.col("__start") + again * F.col("source_size")) / F.col("target"), tilt),
    )
    return (
        placed.withColumn("__inside", F.sum("size").over(inside))
        .join(sums, ["source_no", "__bucket"])
        .withColumn("__start", start)
        .withColumn("copies", copies.cast("bigint"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .withColumn("due", times)
        .drop("__place", "__bucket", "__inside", "__before", "__start", "source_no", "documents", "weight")
    )


def mixing_plan(docs: DataFrame) -> DataFrame:
    """One row per document, in the order of first use (documents that are
    not taken come first): ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken``, ``copies`` and ``due``.  A null text has size 0; rows without
    a source form a source of their own."""
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    plan = mix(sized, source_targets(sized))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies", "due").orderBy(F.get("due", F.lit(0)), "doc_id")


def mixed(docs: DataFrame) -> DataFrame:
    """The training set: every document as often as the mix takes it, in
    training order, with the columns of ``docs``."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), whole)
    sources = source_targets(cut_lineage(sized.select("source", "size")))
    return mix(sized, sources).select("row", F.explode("due").alias("at")).orderBy("at").select("row.*")
