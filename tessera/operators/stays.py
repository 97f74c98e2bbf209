"""Stay records: from raw comma-separated lines to merged visits.

A stay line reads ``user,location,start,minutes``.  ``start`` is local
wall-clock text at UTC+08:00; ``minutes`` a non-negative 32-bit integer.
Lines with fewer than four fields (after trailing commas are removed) are
dropped as malformed; lines whose start or minutes cannot be read are set
aside with a reason instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.localtime import format_local_time, local_date, parse_local_time
from ..functions.text import split_fields
from ..sources.tables import spread_small_input
from ..workspace import cut_lineage
from .intervals import DEFAULT_CHUNK_SECONDS, merge_intervals
from .relational import dense_positions, top_k_per_group

LOCAL_OFFSET_SECONDS = 8 * 3600
MIN_FIELDS = 4

# Reasons a stay line is left out of the typed stays.
TOO_FEW_FIELDS = "too_few_fields"
BAD_START = "bad_start"
BAD_MINUTES = "bad_minutes"

_MINUTES_PATTERN = r"^[+-]?\d+\z"
STAY_KEYS = ("user", "location")


def field_count(line_col: str = "line"):
    """Number of comma-separated fields after trailing commas are removed."""
    return F.size(split_fields(line_col, ","))


def keep_well_formed(lines: DataFrame, line_col: str = "line", min_fields: int = MIN_FIELDS) -> DataFrame:
    """Rows whose line has at least ``min_fields`` fields; columns unchanged."""
    return lines.where(F.size(split_fields(line_col, ",", min_fields + 1)) >= min_fields)


def classify_stay_lines(lines: DataFrame, line_col: str = "line",
                        offset_seconds: int = LOCAL_OFFSET_SECONDS) -> DataFrame:
    """Add ``user``, ``location``, ``start_s``, ``minutes`` and ``reason``.

    ``reason`` is null for a line that yields a typed stay, otherwise one of
    ``too_few_fields``, ``bad_start`` or ``bad_minutes`` (checked in that
    order).  Fields are used untrimmed and fields after the fourth ignored.

    The parse is one generated row per line, so a later filter on
    ``reason`` is applied to the parsed values rather than re-running the
    parse inside the filter.
    """
    fields = split_fields(line_col, ",", MIN_FIELDS + 1)
    parsed = F.struct(
        F.get(fields, 0).alias("user"),
        F.get(fields, 1).alias("location"),
        parse_local_time(F.get(fields, 2), offset_seconds).alias("start_s"),
        F.when(
            F.regexp_like(F.get(fields, 3), F.lit(_MINUTES_PATTERN)), F.get(fields, 3).try_cast("int")
        ).cast("bigint").alias("minutes"),
        F.size(fields).alias("__n"),
    )
    out = lines.select("*", F.inline(F.array(parsed)))
    reason = (
        F.when(F.col("__n") < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(F.col("start_s").isNull(), F.lit(BAD_START))
        .when(F.col("minutes").isNull() | (F.col("minutes") < 0), F.lit(BAD_MINUTES))
    )
    return out.withColumn("reason", reason).drop("__n")


def parse_stay_lines(lines: DataFrame, line_col: str = "line",
                     keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed stays: ``*keep, user, location, start_s, minutes``; repeats kept.

    Only the first four fields can make a typed stay, so each line is cut to
    them (plain string functions, in the scan task) before any shuffle; a
    line whose cut loses a field was invalid either way.
    """
    first_four = F.substring_index(F.rtrim(F.col(line_col), F.lit(",")), ",", MIN_FIELDS)
    narrowed = lines.select(*keep, first_four.alias(line_col))
    return (
        classify_stay_lines(spread_small_input(narrowed), line_col)
        .where(F.col("reason").isNull())
        .select(*keep, "user", "location", "start_s", "minutes")
    )


def quarantine_stay_lines(lines: DataFrame, line_col: str = "line",
                          keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Lines typed parsing leaves out: ``*keep, line, reason``."""
    return (
        classify_stay_lines(spread_small_input(lines), line_col)
        .where(F.col("reason").isNotNull())
        .select(*keep, F.col(line_col).alias("line"), "reason")
    )


def split_stay_lines(lines: DataFrame, line_col: str = "line",
                     keep: tuple[str, ...] = ("file_name", "line_no")) -> tuple[DataFrame, DataFrame]:
    """The results of ``parse_stay_lines`` and ``quarantine_stay_lines`` from
    one parse, which is written once, as it comes and without a sort."""
    good = F.col("reason").isNull()
    parsed = classify_stay_lines(spread_small_input(lines), line_col).select(
        *keep, *[F.when(good, F.col(c)).alias(c) for c in ("user", "location", "start_s", "minutes")],
        F.when(~good, F.col(line_col)).alias("line"), "reason",
    )
    stage = cut_lineage(parsed)
    return (
        stage.where(good).select(*keep, "user", "location", "start_s", "minutes"),
        stage.where(~good).select(*keep, "line", "reason"),
    )


def stay_end(stays: DataFrame) -> DataFrame:
    """Add ``end_s``: the stay's closed interval is ``[start_s, end_s]``."""
    return stays.withColumn("end_s", F.col("start_s") + F.col("minutes") * 60)


def merge_stays(stays: DataFrame, measure: str = "sum",
                chunk_size: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Merge touching or overlapping stays of one user and location.

    One row per island: ``user, location, start_s, minutes, start_text``.
    ``measure='sum'`` adds the members' minutes; ``measure='span'`` reports
    ``(greatest end - earliest start) div 60``, so nested stays do not
    shorten the result.  A visit elsewhere does not break an island.
    """
    if measure not in ("sum", "span"):
        raise ValueError("measure must be 'sum' or 'span'")
    islands = merge_intervals(stay_end(stays), STAY_KEYS, "start_s", "end_s", ["minutes"], chunk_size)
    minutes = (
        F.col("minutes") if measure == "sum"
        else F.floor((F.col("end_s") - F.col("start_s")) / 60)
    ).cast("bigint")
    return islands.select(
        "user", "location", "start_s",
        minutes.alias("minutes"),
        format_local_time("start_s", LOCAL_OFFSET_SECONDS).alias("start_text"),
    )


def merged_stay_lines(merged: DataFrame, measure: str = "sum") -> DataFrame:
    """Text lines of merged stays.

    ``sum``: ``user,location,start_text`` TAB ``minutes`` (key, tab, value);
    ``span``: ``user,location,start_text,minutes``.
    """
    key = F.concat_ws(",", "user", "location", "start_text")
    if measure == "sum":
        return merged.select(F.concat_ws("\t", key, F.col("minutes").cast("string")).alias("value"))
    return merged.select(F.concat_ws(",", key, F.col("minutes").cast("string")).alias("value"))


def daily_dwell(islands: DataFrame) -> DataFrame:
    """Per location and local start day: islands, distinct users, minutes."""
    return (
        islands.withColumn("day", local_date("start_s", LOCAL_OFFSET_SECONDS))
        .groupBy("location", "day")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("user").alias("users"),
            F.sum("minutes").cast("bigint").alias("minutes"),
        )
    )


def top_locations(islands: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` locations with the most merged minutes, ties by
    location.

    Totals are aggregated per (user, location) first; the ranking then keeps
    per-bucket candidates so a user with very many locations is not ranked
    in one task.
    """
    totals = islands.groupBy("user", "location").agg(F.sum("minutes").cast("bigint").alias("total"))
    ranked = top_k_per_group(totals, ["user"], [F.desc("total"), F.asc("location")], k,
                             spread_by=["location"])
    return ranked.select("user", "rank", "location", "total")


def sequence_stays(stays: DataFrame) -> DataFrame:
    """Each stay with ``seq``, its 1-based position within (user, location)
    by start, then minutes; rows come clustered by key in ``seq`` order.

    Positions come from ``dense_positions``, so a user and location holding
    a large share of all stays is numbered by many tasks, not one window.
    """
    rows = stays.select("user", "location", "start_s", "minutes")
    return dense_positions(
        rows, [F.col("start_s"), F.col("minutes")], "seq", groups=["user", "location"]
    ).select("user", "location", "start_s", "minutes", "seq")


def range_partition_stays(stays: DataFrame, partitions: int | None = None) -> DataFrame:
    """Split stays into ranges of (user, location, start_s) and sort within
    each, so every partition holds a contiguous key range in start order.

    Ranges are sampled from the data, so a hot key spills over several
    partitions rather than overloading one.  Their number follows the data
    unless ``partitions`` fixes it."""
    order = ["user", "location", "start_s"]
    split = stays.repartitionByRange(*order) if partitions is None else stays.repartitionByRange(partitions, *order)
    return split.sortWithinPartitions(*order)


def stay_gaps(stays: DataFrame, chunk_size: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per user and location: merged islands, the gaps between consecutive
    islands, their total and longest length in seconds (null without gaps).

    Islands are numbered per key with ``dense_positions`` and each is joined
    to its successor by (key, position + 1), an equi-join that spreads a hot
    key over many tasks instead of one ordered window.
    """
    islands = merge_intervals(stay_end(stays), STAY_KEYS, "start_s", "end_s", ["minutes"], chunk_size)
    numbered = dense_positions(islands.select("user", "location", "start_s", "end_s"),
                               [F.col("start_s")], "pos", groups=list(STAY_KEYS), ordered_output=False)
    nxt = numbered.select("user", "location", (F.col("pos") - 1).alias("pos"),
                          F.col("start_s").alias("__next_start"))
    gaps = numbered.join(nxt, ["user", "location", "pos"], "left").withColumn(
        "__gap", F.col("__next_start") - F.col("end_s")
    )
    return gaps.groupBy("user", "location").agg(
        F.count(F.lit(1)).alias("islands"),
        F.count("__gap").alias("gaps"),
        F.coalesce(F.sum("__gap"), F.lit(0)).cast("bigint").alias("total_gap_s"),
        F.max("__gap").alias("max_gap_s"),
    )


def file_delays(stays: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per daily folder (``dt=yyyy-MM-dd`` in the file path): parsed stays,
    how many started on an earlier local day than the folder's, and the
    largest such lag in days."""
    folder_day = F.try_to_date(F.regexp_extract(F.col(file_col), r"dt=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    lag = F.datediff(folder_day, local_date("start_s", LOCAL_OFFSET_SECONDS))
    return (
        stays.select(folder_day.alias("file_day"), lag.alias("__lag"))
        .groupBy("file_day")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.count_if(F.col("__lag") > 0).alias("late_stays"),
            F.max("__lag").alias("max_days_late"),
        )
    )
