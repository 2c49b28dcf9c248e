"""Checks and parsers for the unit's text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional decimal point and digits.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]*)?\z"

# Fix-time pattern of the on-board units, English month names, 12-hour clock;
# one- or two-digit day and hour are both accepted.
SEND_DATE_PATTERN = "MMM d, yyyy h:mm:ss a"


def is_plain_decimal(c: Column) -> Column:
    return c.isNotNull() & c.rlike(PLAIN_DECIMAL)


def plain_decimal(c: Column) -> Column:
    """The value of a plain decimal text as a double, null for anything else."""
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def wall_time_ms(c: Column, tz: str) -> Column:
    """Epoch milliseconds of a fix-time text read as wall-clock time in zone `tz`.

    Null when the text is not a real date-time in the units' pattern. The zone is
    part of the parsed text, so the result does not depend on the session zone.
    """
    stamped = F.concat(c, F.lit(" " + tz))
    ts = F.try_to_timestamp(stamped, F.lit(SEND_DATE_PATTERN + " VV"))
    return F.unix_millis(ts)
