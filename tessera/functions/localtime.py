"""Local wall-clock text at a fixed UTC offset, to and from epoch seconds.

The expressions do not depend on the session time zone: parsing pins the
offset inside the text, formatting works on ``TIMESTAMP_NTZ`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITESPACE, _cls

# A local start: date yyyy-MM-dd, one or more white-space characters, then
# HH:mm, HH:mm:ss or HH:mm:ss.fraction.  The fraction is dropped.
LOCAL_START_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[" + _cls(WHITESPACE) + r"]+(\d{2}:\d{2})(?:(:\d{2})(?:\.\d+)?)?\z"
)


def _offset_text(offset_seconds: int) -> str:
    sign = "+" if offset_seconds >= 0 else "-"
    h, m = divmod(abs(offset_seconds) // 60, 60)
    return f"{sign}{h:02d}:{m:02d}"


def parse_local_time(text: Column | str, offset_seconds: int = 8 * 3600) -> Column:
    """Epoch seconds of a local date-time text at a fixed UTC offset.

    Null when the text does not have the expected shape or names an
    impossible date or time.  One pattern check and one rewrite to the
    canonical ``yyyy-MM-dd HH:mm:ss`` form feed a strict parse that also
    rejects impossible dates.
    """
    col = F.col(text) if isinstance(text, str) else text
    canonical = F.regexp_replace(col, LOCAL_START_PATTERN, "$1 $2$3")
    padded = F.when(F.length(canonical) == 16, F.concat(canonical, F.lit(":00"))).otherwise(canonical)
    ts = F.try_to_timestamp(
        F.concat(padded, F.lit(_offset_text(offset_seconds))), F.lit("yyyy-MM-dd HH:mm:ssXXX")
    )
    return F.when(F.regexp_like(col, F.lit(LOCAL_START_PATTERN)), F.unix_seconds(ts))


def local_wall_clock(epoch_seconds: Column | str, offset_seconds: int = 8 * 3600) -> Column:
    """The local ``TIMESTAMP_NTZ`` of an epoch second at a fixed offset."""
    col = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", col + F.lit(offset_seconds), origin)


def local_date(epoch_seconds: Column | str, offset_seconds: int = 8 * 3600) -> Column:
    """Local calendar date of an epoch second at a fixed offset."""
    return F.to_date(local_wall_clock(epoch_seconds, offset_seconds))


def format_local_time(epoch_seconds: Column | str, offset_seconds: int = 8 * 3600) -> Column:
    """``yyyy-MM-ddTHH:mm`` at the offset, with ``:ss`` only when seconds
    are not zero, and no zone suffix."""
    col = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    wall = local_wall_clock(col, offset_seconds)
    secs = F.pmod(col + F.lit(offset_seconds), F.lit(60))
    return F.concat(
        F.date_format(wall, "yyyy-MM-dd'T'HH:mm"),
        F.when(secs != 0, F.format_string(":%02d", secs)).otherwise(F.lit("")),
    )
