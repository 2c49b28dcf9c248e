"""From raw GPS messages to typed pings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.functions.computed import with_computed
from busgrid.functions.text import plain_decimal, wall_time_ms

PING_COLUMNS = ["ping_id", "device_id", "lon", "lat", "ts_ms"]


def _checked(raw: DataFrame, tz: str) -> DataFrame:
    """raw with __lon, __lat and __ts, null where their texts don't parse, and the __reason to reject a message."""
    dev = F.col("gpsMonitorId")
    d = with_computed(raw, plain_decimal(F.col("lon")).alias("__lon"), plain_decimal(F.col("lat")).alias("__lat"),
                      wall_time_ms(F.col("gpsSendDate"), tz).alias("__ts"))
    reason = (F.when(dev.isNull() | (dev == ""), F.lit("missing_device"))
              .when(F.col("__lon").isNull(), F.lit("bad_lon"))
              .when(F.col("__lat").isNull(), F.lit("bad_lat"))
              .when(F.col("__ts").isNull(), F.lit("bad_time")))
    return d.select("*", reason.alias("__reason"))


def normalize_pings(raw: DataFrame, tz: str = "UTC", also: tuple[str, ...] = ()) -> DataFrame:
    """Typed pings (ping_id, device_id, lon, lat, ts_ms) of the messages whose used fields parse.

    Only the unit id, the two coordinates and the fix time are used. Coordinates
    must be plain decimal numbers; the fix time must be a real date-time in the
    units' English 12-hour pattern, read as wall time in `tz`. Every accepted
    message gives one row, repeats included. `also` names columns of raw to keep.
    """
    c = _checked(raw, tz)
    return c.filter(F.col("__reason").isNull()).select(
        F.col("id").try_cast("bigint").alias("ping_id"),
        F.col("gpsMonitorId").alias("device_id"),
        F.col("__lon").alias("lon"),
        F.col("__lat").alias("lat"),
        F.col("__ts").alias("ts_ms"),
        *also,
    )


def rejected_pings(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Messages that normalize_pings drops, each with the first reason it fails.

    Reasons in test order: missing_device, bad_lon, bad_lat, bad_time.
    """
    c = _checked(raw, tz)
    received = F.col("received_at") if "received_at" in raw.columns else F.lit(None).cast("timestamp")
    return c.filter(F.col("__reason").isNotNull()).select(
        "id", received.alias("received_at"), "gpsMonitorId", F.col("__reason").alias("reason"))
