"""Calendar fields of epoch-millisecond columns in an explicit zone.

Reports are dated and bucketed by hour in the job's zone, whatever zone the
Spark session uses; the conversion goes through TIMESTAMP_NTZ arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_wall(ms: Column, tz: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) in zone `tz` of an epoch-ms instant."""
    utc = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=(ms.cast("decimal(20,0)") / 1000).cast("decimal(18,6)"))
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def report_date(ms: Column, tz: str) -> Column:
    """'yyyy/MM/dd' of an epoch-ms instant in zone tz."""
    return F.date_format(local_wall(ms, tz), "yyyy/MM/dd")


def service_date(ms: Column, tz: str) -> Column:
    return F.to_date(local_wall(ms, tz))


def hour_of_day(ms: Column, tz: str) -> Column:
    return F.hour(local_wall(ms, tz)).cast("int")
