"""Reports over merged visits: who is where at once, and who goes where next.

A busy place or a restless user may hold a large share of all visits, so no
window here spans a whole place or user.  Time is cut into chunks; each
chunk is ordered on its own, and what earlier or later chunks contribute is
found from one short row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .intervals import DEFAULT_CHUNK_SECONDS, merge_intervals
from .relational import next_in_order
from .stays import LOCAL_OFFSET_SECONDS, STAY_KEYS, stay_end

DAY_SECONDS = 86_400


def visits(stays: DataFrame) -> DataFrame:
    """``user, location, start_s, end_s`` of every merged visit, written once
    since the reports read it twice."""
    return cut_lineage(merge_intervals(stay_end(stays), STAY_KEYS, "start_s", "end_s").select(*STAY_KEYS, "start_s", "end_s"))


def peak_occupancy(visited: DataFrame, chunk_size: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``location, day, peak, peak_s``: the most users present in one second
    of each local day on which a visit starts, and the first such second.

    A sweep over time: a visit adds one at its start and takes one away after
    its end, both seconds being part of it.  Visits of one user at one place
    never overlap, so visits present are users present.  ``chunk_size``
    seconds must divide a day and the offset of local time.
    """
    midnight = F.col("start_s") - F.pmod(F.col("start_s") + LOCAL_OFFSET_SECONDS, F.lit(DAY_SECONDS))
    steps = visited.select("location", F.inline(F.array(
        F.struct(F.col("start_s").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct((F.col("end_s") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
        # Whoever stayed over night is there at midnight.
        F.struct(midnight.alias("at"), F.lit(0).alias("change"), F.lit(0).alias("starts")),
    )))
    chunk = F.floor(F.col("at") / chunk_size)
    seconds = steps.groupBy("location", "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")).withColumn("chunk", chunk)
    before = Window.partitionBy("location").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        steps.groupBy("location", chunk.alias("chunk")).agg(F.sum("change").alias("change"))
        .select("location", "chunk", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    )
    upto = Window.partitionBy("location", "chunk").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    present = seconds.withColumn("present", F.sum("change").over(upto)).join(carried, ["location", "chunk"])
    most = F.max(F.struct((F.col("present") + F.col("carried")).alias("peak"), (-F.col("at")).alias("back")))
    day = F.floor((F.col("at") + LOCAL_OFFSET_SECONDS) / DAY_SECONDS).cast("int")
    return (
        present.groupBy("location", day.alias("day")).agg(most.alias("most"), F.sum("starts").alias("starts"))
        .where("starts > 0")
        .select("location", F.date_from_unix_date("day").alias("day"), F.col("most.peak").alias("peak"), (-F.col("most.back")).alias("peak_s"))
    )


def moves(visited: DataFrame, chunk_size: int = DAY_SECONDS) -> DataFrame:
    """``from_location, to_location, moves, users, avg_gap_s``: how often users
    went from one place to another, and the mean time between the visits.

    A user's visits at all places are ordered by start, then by place."""
    chunk = F.floor(F.col("start_s") / chunk_size)
    following = next_in_order(visited, ["user"], chunk, ["start_s", "location"])
    moved = following.where(F.col("next.location") != F.col("location"))
    return moved.groupBy(F.col("location").alias("from_location"), F.col("next.location").alias("to_location")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("user").alias("users"),
        F.avg(F.col("next.start_s") - F.col("end_s")).alias("avg_gap_s"),
    )
