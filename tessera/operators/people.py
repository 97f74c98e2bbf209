"""Staff records from JSON lines, and a registered mean aggregate.

``null_skipping_mean`` is the mergeable (sum, count) mean: it skips nulls
and gives NaN, not null, when there is no value.  As a column expression
it is a native partial aggregate.  For SQL callers it is also registered
as a named aggregate that merges (sum, count) buffers: the query fills the
buffer with native partial aggregation, so the Python aggregate only ever
sees buffers, never the rows themselves.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.json_lines import json_integer, json_string, parse_json_lines

PERSON_FIELDS = ["emp_id", "name", "age", "salary", "dept", "address"]
MEAN_FUNCTION = "null_skipping_mean"

# Mean salary through the registered aggregate.  The (sum, count) buffer is
# filled by native partial aggregation in every task; the registered
# aggregate merges buffers and evaluates the mean, so it never sees rows.
AVERAGE_SALARY_SQL = """
WITH buffers AS (
  SELECT sum(salary) AS s, count(salary) AS c FROM {view}
)
SELECT {fn}(s, c) AS average FROM buffers
"""


def parse_people(lines: DataFrame, line: str = "line") -> DataFrame:
    """``line, blank, corrupt, emp_id, name, age, salary, dept``.

    ``name`` and ``dept`` are the JSON string values (else null); ``age``,
    ``salary`` and ``emp_id`` the JSON integer values (else null).
    """
    p = parse_json_lines(lines, PERSON_FIELDS, line)
    return p.select(
        line, "blank", "corrupt",
        json_integer("emp_id").alias("emp_id"),
        json_string("name").alias("name"),
        json_integer("age").alias("age"),
        json_integer("salary").alias("salary"),
        json_string("dept").alias("dept"),
    )


def valid_people(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parsed records: neither blank nor corrupt lines; repeats kept."""
    return parse_people(lines, line).where(~F.col("blank") & ~F.col("corrupt"))


def corrupt_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines that are neither blank nor one valid JSON object, unchanged."""
    return parse_people(lines, line).where(F.col("corrupt")).select(line)


def register_mean(spark: SparkSession, name: str = MEAN_FUNCTION) -> str:
    """Register the (sum, count) merging mean as SQL aggregate ``name``."""

    def merge_mean(s: pa.Array, c: pa.Array) -> float:
        total = pc.sum(s).as_py() or 0
        count = pc.sum(c).as_py() or 0
        return float(total) / float(count) if count else float("nan")

    # An Arrow aggregate keeps NaN as a value (a pandas one would turn it
    # into null on the way back).
    fn = F.arrow_udf(merge_mean, "double")
    spark.udf.register(name, fn)
    return name


def average_by_sql(spark: SparkSession, people: DataFrame, view: str) -> DataFrame:
    """One row ``average``: the registered mean of ``salary`` called from SQL."""
    people.createOrReplaceTempView(view)
    fn = register_mean(spark)
    return spark.sql(AVERAGE_SALARY_SQL.format(view=view, fn=fn))
