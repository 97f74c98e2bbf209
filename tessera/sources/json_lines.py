"""JSON-lines records read with an explicit, type-tolerant schema.

Every declared field is read as ``VARIANT``: the parser never fails on an
unexpected value type, and the JSON type of each value stays available
(``schema_of_variant``) so a job can decide that, say, an age written as a
quoted string is not an age.  A line that is not one JSON object lands in
the corrupt-record column instead of silently becoming a row of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
_BLANK = r"^[ \t\n\x0B\f\r]*\z"
# JSON's own grammar; names may repeat in it.
_STRICT = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def variant_schema(fields: list[str]) -> str:
    """A DDL schema reading each field as ``VARIANT`` plus the corrupt column."""
    return ", ".join([f"`{f}` VARIANT" for f in fields] + [f"{CORRUPT} STRING"])


def parse_json_lines(lines: DataFrame, fields: list[str], line: str = "line") -> DataFrame:
    """Add ``blank``, ``corrupt`` and one ``VARIANT`` column per field.

    ``blank`` marks empty or white-space-only lines; ``corrupt`` marks other
    lines that are not a single JSON object (for example cut off midway).
    """
    parsed = F.from_json(
        F.col(line), variant_schema(fields),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT},
    )
    blank = F.regexp_like(F.col(line), F.lit(_BLANK))
    out = lines.withColumn("__j", parsed).withColumn("blank", blank)
    # One object fits both into an array and after a name; text beyond it fits
    # into at most one of them, or makes a second element.
    inside = F.from_json(F.concat(F.lit('{"r":['), line, F.lit("]}")), f"r array<struct<`{CORRUPT}`: string>>, {CORRUPT} string", _STRICT)
    after = F.from_json(F.concat(F.lit('{"r":{"s":'), line, F.lit("}}")), f"r struct<s: struct<`{CORRUPT}`: string>>, {CORRUPT} string", _STRICT)
    whole = inside[CORRUPT].isNull() & after[CORRUPT].isNull() & (F.size(inside["r"]) == 1)
    broken = ~F.coalesce(whole, F.lit(False))
    out = out.withColumn("corrupt", ~F.col("blank") & broken)
    for f in fields:
        out = out.withColumn(f, F.col(f"__j.`{f}`"))
    return out.drop("__j")


def json_string(value: Column | str) -> Column:
    """The value when it is a JSON string, else null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def json_integer(value: Column | str) -> Column:
    """The value as BIGINT when it is a JSON integer, else null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.schema_of_variant(v).isin(*_INTEGER_TYPES), F.variant_get(v, "$", "bigint"))
