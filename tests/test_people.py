"""JSON staff records and the registered mean."""

import math

from tessera.operators import people
from tessera.operators.aggregates import null_skipping_mean


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_types_are_checked_and_corrupt_lines_set_aside(spark):
    # Made-up records, one cut off midway.
    rows = ['{"name":"Michael"}', '{"name":"Andy", "age":30}', '{"name":"Justin", "age":19}',
            '{"name":" Ann","age":"31"}', '{"name":5,"age":40}', '{"emp_id":3,"name":"D"', "", "  "]
    parsed = people.valid_people(_lines(spark, rows)).collect()
    assert [(r.name, r.age) for r in parsed] == [
        ("Michael", None), ("Andy", 30), ("Justin", 19), (" Ann", None), (None, 40)]
    assert [r.line for r in people.corrupt_lines(_lines(spark, rows)).collect()] == ['{"emp_id":3,"name":"D"']


def test_registered_mean(spark):
    rows = [f'{{"name":"e{i}","salary":{s}}}' for i, s in enumerate([3000, 4500, 3500, 4000])]
    got = people.average_by_sql(spark, people.valid_people(_lines(spark, rows)), "staff_a").first().average
    assert got == 3750.0
    rows = ['{"salary":1}', '{"salary":null}', '{"salary":2}']
    assert people.average_by_sql(spark, people.valid_people(_lines(spark, rows)), "staff_b").first().average == 1.5
    none = people.average_by_sql(spark, people.valid_people(_lines(spark, ['{"salary":null}'])), "staff_c")
    assert math.isnan(none.first().average)
    empty = people.average_by_sql(spark, people.valid_people(_lines(spark, ["{}"])).limit(0), "staff_d")
    assert math.isnan(empty.first().average)


def test_native_mean_gives_nan_without_values(spark):
    df = spark.createDataFrame([(1, None), (2, 4)], "k int, v long")
    got = {r.k: r.m for r in df.groupBy("k").agg(null_skipping_mean("v").alias("m")).collect()}
    assert math.isnan(got[1]) and got[2] == 4.0
