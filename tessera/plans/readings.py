"""Jobs over weather readings and the station lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import union_tagged
from ..sources.sinks import text_lines
from ..sources.tables import read_table
from .publish import publish_text


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "readings").select("station_id", "day", "reading")


def _stations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stations").select("station_id", "name")


def reading_record(readings: DataFrame):
    """``station_id,day,reading`` with a null reading written as empty."""
    return F.concat_ws(
        ",", F.col("station_id"), F.col("day"), F.coalesce(F.col("reading").cast("string"), F.lit(""))
    )


def readings_with_stations(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with the name of its station (inner join, exact ids).

    A station listed twice yields two rows per reading.  Readings are
    skewed towards one station; the lookup side is small and broadcast
    after Catalyst's size check, otherwise adaptive skew-join splitting
    spreads the hot station over several tasks.
    """
    r = _readings(spark, base)
    s = _stations(spark, base)
    return r.join(s, "station_id", "inner").select(
        "station_id", "name", "day", "reading", reading_record(r).alias("record")
    )


def join_readings_stations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The station join job: joined readings, also written as
    ``station_id`` TAB ``name`` TAB ``record`` lines to a new folder."""
    pairs = readings_with_stations(spark, base)
    return publish_text(spark, pairs, lambda df: text_lines(df, "station_id", "name", "record"),
                        "station-join", out)


def union_tagged_readings(spark: SparkSession, base: str) -> DataFrame:
    """Stations and readings in one table keyed by station, tagged by kind."""
    r = _readings(spark, base)
    return union_tagged(
        {"station": _stations(spark, base), "reading": r},
        "station_id",
        {"station": F.col("name"), "reading": reading_record(r)},
    )


def station_monthly_stats(spark: SparkSession, base: str) -> DataFrame:
    """Reading statistics per station, name and month of the joined pairs.

    The day text is unpadded year-month-day; ``y-M-d`` reads padded and
    unpadded forms alike.
    """
    pairs = readings_with_stations(spark, base)
    month = F.date_format(F.try_to_date(F.col("day"), "y-M-d"), "yyyy-MM")
    return pairs.withColumn("month", month).groupBy("station_id", "name", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("reading").alias("n_valid"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.avg(F.col("reading").cast("double")).alias("avg_reading"),
    )
