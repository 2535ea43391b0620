"""Time, motion and text expressions over epoch-millisecond sensor columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: 0001-01-01 and 9999-12-31 in days since 1970-01-01.
FIRST_DAY, LAST_DAY = -719162, 2932896


def named(column: str) -> Column:
    """The column of exactly this name, also where the name holds a dot."""
    return F.col("`" + column.replace("`", "``") + "`")


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant.

    It does not depend on the session time zone.  Null stays null, and so does
    the day of an instant outside the years 1 to 9999, such as one in nanoseconds.
    """
    day = F.floor(ms / F.lit(86400000))
    return F.date_add(F.lit("1970-01-01").cast("date"), F.when(day.between(FIRST_DAY, LAST_DAY), day).try_cast("int"))


def floor_to(ms: Column, step: int) -> Column:
    """Start of the `step`-millisecond bucket holding `ms` (floor, also below 0)."""
    return ms - F.pmod(ms, F.lit(step).cast("bigint"))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(ts.cast("timestamp"))


def magnitude(x: Column, y: Column, z: Column) -> Column:
    """Euclidean norm of the three axes in double; null if any axis is null."""
    xd, yd, zd = x.cast("double"), y.cast("double"), z.cast("double")
    return F.sqrt(xd * xd + yd * yd + zd * zd)


def norm_text(c: Column) -> Column:
    """Form used to find near matches of keys: surrounding white space
    (spaces, tabs, line breaks) removed, then lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(c, 256)
