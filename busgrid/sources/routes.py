"""The route table (stops) and the vehicle table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOP_COLUMNS = ["stop_row_id", "line_id", "direction", "seq", "stop_name", "lon", "lat"]


def read_stops(bus_stops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed stops, one per (line_id, direction, seq); returns (stops, rejected).

    Stops without coordinates are rejected with reason 'missing_coordinates'.
    Where a route position is entered more than once, the row with the lowest
    stop_row_id is kept. Names are kept exactly as stored.
    """
    has_xy = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    located = bus_stops.filter(has_xy)
    first = F.min(F.struct("stop_row_id", "stop_name", "lon", "lat")).alias("s")
    stops = (located.groupBy("line_id", "direction", "seq").agg(first)
             .select(F.col("s.stop_row_id").alias("stop_row_id"), "line_id",
                     F.col("direction").cast("int").alias("direction"), F.col("seq").cast("int").alias("seq"),
                     F.col("s.stop_name").alias("stop_name"), F.col("s.lon").alias("lon"),
                     F.col("s.lat").alias("lat")))
    rejected = bus_stops.filter(~has_xy).select(
        "stop_row_id", "line_id", "direction", "seq", "stop_name", F.lit("missing_coordinates").alias("reason"))
    return stops, rejected


def read_vehicles(bus_vehicles: DataFrame) -> DataFrame:
    """One line per on-board device: the greatest non-null line_id of its rows.

    Device ids are compared as exact text; '-1' is kept here and dropped when
    sessions get their line.
    """
    return (bus_vehicles.filter(F.col("line_id").isNotNull())
            .groupBy("device_id").agg(F.max("line_id").alias("line_id")))
