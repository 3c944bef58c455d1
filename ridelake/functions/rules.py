"""Column rules shared by the batch layers, the stream and the reports.

Every rule is a Spark built-in expression, so it stays inside whole-stage
code generation and runs the same way in batch and streaming plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures are plain unsigned decimals: ASCII digits with an optional dot and
# digits.  Signs, exponents, thousands separators, '.5' and '5.' do not qualify.
UNSIGNED_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
# Dates are day first with two-digit day and month and a four-digit year.
DATE_TEXT = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DATE_FORMAT = "dd-MM-yyyy"
# Times are HH:mm:ss on a 24-hour clock.
TIME_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

COMPLETED = "Completed"
# Hours at which Afternoon, Evening and Night begin; earlier hours are Morning.
DAY_PART_CUTS = (12, 16, 20)
DAY_PARTS = ("Morning", "Afternoon", "Evening", "Night")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unsigned_number(c: str | Column) -> Column:
    """DOUBLE when the text is an unsigned decimal, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(UNSIGNED_NUMBER), c.cast("double"))


def is_unparseable_number(c: str | Column) -> Column:
    """True for present text that ``unsigned_number`` turns into NULL."""
    c = col_of(c)
    return c.isNotNull() & ~c.rlike(UNSIGNED_NUMBER)


def strict_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """DATE from day-first text naming a real calendar day, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, fmt))


def strict_time(c: str | Column) -> Column:
    """The text itself when it is a valid HH:mm:ss time, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(TIME_TEXT), c)


def ride_moment(date: str | Column, time: str | Column) -> Column:
    """The instant of a DATE plus a validated HH:mm:ss text read as UTC, NULL if either is.

    Built from epoch arithmetic, so the result does not depend on the
    session time zone.
    """
    t = strict_time(time)
    secs = (
        F.unix_date(col_of(date)).cast("long") * 86400
        + F.substring(t, 1, 2).cast("long") * 3600
        + F.substring(t, 4, 2).cast("long") * 60
        + F.substring(t, 7, 2).cast("long")
    )
    return F.timestamp_seconds(secs)


def hour_of(time: str | Column) -> Column:
    """Hour 0-23 of a validated HH:mm:ss text."""
    t = strict_time(time)
    return F.substring(t, 1, 2).cast("int")


def time_of_day(time: str | Column, cuts: Sequence[int] = DAY_PART_CUTS) -> Column:
    """Morning, Afternoon, Evening or Night from the hour; a NULL time is Night."""
    h = hour_of(time)
    return (
        F.when(h < cuts[0], DAY_PARTS[0])
        .when(h < cuts[1], DAY_PARTS[1])
        .when(h < cuts[2], DAY_PARTS[2])
        .otherwise(DAY_PARTS[3])
    )


def fare_per_distance(status: str | Column, value: str | Column, distance: str | Column) -> Column:
    """Fare over distance for completed rides with a positive distance, else NULL."""
    d = col_of(distance)
    return F.when((col_of(status) == COMPLETED) & (d > 0), col_of(value) / d)


def surrogate_key(c: str | Column, wide: bool = False) -> Column:
    """Hashed dimension key: |Murmur3-32, seed 42| as BIGINT (NULL hashes to 42).

    ``wide=True`` uses the 64-bit xxHash instead, for dimensions large enough
    for 31-bit keys to collide often.
    """
    c = col_of(c)
    if wide:
        return F.abs(F.xxhash64(c))
    return F.abs(F.hash(c).cast("long"))


def member_key(c: str | Column, wide: bool = False) -> Column:
    """The key a fact row carries for a dimension member: NULL text, NULL key."""
    c = col_of(c)
    return F.when(c.isNotNull(), surrogate_key(c, wide))


def two_decimals(c: str | Column) -> Column:
    """Half-even rounding to two decimals, printed with two."""
    return F.format_string("%.2f", F.bround(col_of(c), 2))
