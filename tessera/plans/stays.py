"""Jobs over the raw stay lines: parsing, quarantine, merging, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import localtime
from ..functions.text import split_fields
from ..operators import stays as ops
from ..operators import visits
from ..operators.stay_table import StayTable
from ..sources.sinks import write_new_parquet
from ..sources.tables import read_table
from ..sources.text import read_numbered_lines
from ..workspace import fresh_dir
from .publish import publish_text


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stay_lines")


def _stays(spark: SparkSession, base: str) -> DataFrame:
    return ops.parse_stay_lines(_lines(spark, base))


def _set_aside(spark: SparkSession, lines: DataFrame, rejects: str | None) -> DataFrame:
    """Typed stays of ``lines``; rejected lines go to the new folder
    ``rejects`` (default: a fresh one) with their reason."""
    stays, rejected = ops.split_stay_lines(lines)
    write_new_parquet(rejected, rejects or fresh_dir(spark, "rejected-stay-lines"))
    return stays


def parse_stay_lines(spark: SparkSession, base: str, rejects: str | None = None) -> DataFrame:
    """Typed stays (file_name, line_no, user, location, start_s, minutes);
    lines that cannot be read are written to ``rejects`` with the reason."""
    return _set_aside(spark, _lines(spark, base), rejects)


def stay_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Stay lines left out of the typed stays, with the reason."""
    return ops.quarantine_stay_lines(_lines(spark, base))


def keep_well_formed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Stay lines with at least four fields, columns unchanged."""
    return ops.keep_well_formed(_lines(spark, base)).select("file_name", "line_no", "line")


def count_rows(spark: SparkSession, base: str) -> DataFrame:
    """Number of raw stay lines, malformed and repeated ones included."""
    return _lines(spark, base).agg(F.count(F.lit(1)).alias("n"))


def parse_local_time(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct start text of well-formed lines with its epoch second."""
    start_text = F.get(split_fields("line", ",", ops.MIN_FIELDS + 1), 2)
    return (
        ops.keep_well_formed(_lines(spark, base))
        .select(start_text.alias("start_text"))
        .distinct()
        .withColumn("start_s", localtime.parse_local_time("start_text", ops.LOCAL_OFFSET_SECONDS))
    )


def format_local_time(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct parsed start instant with its local ISO text."""
    return (
        _stays(spark, base)
        .select("start_s")
        .distinct()
        .withColumn("text", localtime.format_local_time(F.col("start_s"), ops.LOCAL_OFFSET_SECONDS))
    )


def merged_stays_sum(spark: SparkSession, base: str) -> DataFrame:
    """Merged stays whose minutes are the sum of their members (lazy)."""
    return ops.merge_stays(_stays(spark, base), "sum")


def merge_stays_sum(spark: SparkSession, base: str, out: str | None = None, rejects: str | None = None) -> DataFrame:
    """The merge job: merged stays (sum of minutes), also written as
    ``user,location,start_text`` TAB ``minutes`` lines to a new folder.
    Lines that cannot be read are written to ``rejects``."""
    merged = ops.merge_stays(parse_stay_lines(spark, base, rejects), "sum")
    return publish_text(spark, merged, lambda df: ops.merged_stay_lines(df, "sum"), "merged-stays", out)


def merge_stays_span(spark: SparkSession, base: str, out: str | None = None, rejects: str | None = None) -> DataFrame:
    """Merged stays whose minutes are the elapsed span, also written as
    ``user,location,start_text,minutes`` lines to a new folder.
    Lines that cannot be read are written to ``rejects``."""
    merged = ops.merge_stays(parse_stay_lines(spark, base, rejects), "span")
    return publish_text(spark, merged, lambda df: ops.merged_stay_lines(df, "span"), "merged-spans", out)


def location_daily_dwell(spark: SparkSession, base: str) -> DataFrame:
    """Visits, distinct visitors and minutes per location and local day."""
    return ops.daily_dwell(merged_stays_sum(spark, base))


def user_top_locations(spark: SparkSession, base: str) -> DataFrame:
    """Each user's three locations with the most merged minutes."""
    return ops.top_locations(merged_stays_sum(spark, base), 3)


def stay_gaps_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Per user and location: merged stays, and how often and how long the
    user was away between them."""
    return ops.stay_gaps(_stays(spark, base))


def stay_file_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per daily stay folder: stays, stays filed after their own day, and
    the largest lag in days."""
    return ops.file_delays(_stays(spark, base))


def sequence_stays_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Stays clustered by (user, location) with their start-order position."""
    return ops.sequence_stays(_stays(spark, base))


def range_partition_stays(spark: SparkSession, base: str) -> DataFrame:
    """Stays split into sampled key ranges and sorted within each range."""
    stays = _stays(spark, base).select("user", "location", "start_s", "minutes")
    return ops.range_partition_stays(stays)


def merge_stay_files(spark: SparkSession, folder: str, out: str, measure: str = "sum",
                     rejects: str | None = None) -> DataFrame:
    """The merge job over raw stay files: every CSV file under ``folder``
    is read as numbered text lines, parsed (rejected lines go to the new
    folder ``rejects``), merged and written to the new folder ``out`` as
    text lines."""
    lines = read_numbered_lines(spark, folder)
    merged = ops.merge_stays(_set_aside(spark, lines, rejects), measure)
    return publish_text(spark, merged, lambda df: ops.merged_stay_lines(df, measure), "merged-stays", out)


def load_stay_table(spark: SparkSession, base: str, table: str | None = None, rejects: str | None = None) -> DataFrame:
    """The lasting stay table after loading every stay file it doesn't hold yet.

    Each stay is there once, with the number of its ``copies`` and the first
    file that delivered it.  Runs with the same folder ``table`` add to one
    table; without one, a new table is made.  Rejected lines go to the new
    folder ``rejects``."""
    held = StayTable(spark, table or fresh_dir(spark, "stay-table"))
    held.load(_lines(spark, base), rejects or fresh_dir(spark, "rejected-stay-lines"))
    return held.read()


def location_peak_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Per location and local day: the most users present at once, and when."""
    return visits.peak_occupancy(visits.visits(_stays(spark, base)))


def location_moves(spark: SparkSession, base: str) -> DataFrame:
    """How often and how fast users move from one location to another."""
    return visits.moves(visits.visits(_stays(spark, base)))
