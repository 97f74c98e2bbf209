"""Jobs over the JSON-lines staff records (``person_json``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import people as ops
from ..operators.aggregates import null_skipping_mean
from ..sources.tables import read_table

PEOPLE_VIEW = "tessera_staff_records"


def _people(spark: SparkSession, base: str) -> DataFrame:
    return ops.valid_people(read_table(spark, base, "person_json"))


def json_names(spark: SparkSession, base: str) -> DataFrame:
    """The name of every parsed record (null when missing or not a string)."""
    return _people(spark, base).select("name")


def json_corrupt_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not one valid JSON object."""
    return ops.corrupt_lines(read_table(spark, base, "person_json"))


def json_age_over_21(spark: SparkSession, base: str) -> DataFrame:
    """Records whose integer age is above 21; a missing age fails."""
    return _people(spark, base).where(F.col("age") > 21).select("name", "age")


def json_count_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Records per age, unknown ages as one group."""
    return _people(spark, base).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def average_salary(spark: SparkSession, base: str) -> DataFrame:
    """Mean salary through the registered aggregate, called from SQL."""
    return ops.average_by_sql(spark, _people(spark, base), PEOPLE_VIEW)


def average_salary_by_dept(spark: SparkSession, base: str) -> DataFrame:
    """Head count and null-skipping mean salary per department."""
    return _people(spark, base).groupBy("dept").agg(
        F.count(F.lit(1)).alias("n"), null_skipping_mean("salary").alias("average")
    )
