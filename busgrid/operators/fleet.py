"""What the fleet does by its own tracks: the line each device drives, and where it is now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.operators.lookup import bounded_broadcast
from busgrid.operators.spatial import assign_cells, assign_tiles
from busgrid.params import DEFAULT, Params


def infer_lines(sessions: DataFrame, stop_cells: DataFrame, vehicles: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The line each device really drives, beside the one it is registered on.

    A device's score for a line is the number of the line's stop cells in which it was
    seen. The best line wins; of equals the registered one, then the least line_id. A device
    that met no stop has no driven line. Pings are reduced to distinct cells of a device
    before they meet the lines, so a busy cell or device is no large group.
    """
    seen = assign_cells(sessions.select("device_id", "lon", "lat"), p.cell_m).select("device_id", "cell_id").distinct()
    registered = vehicles.select("device_id", F.col("line_id").alias("registered_line"))
    scores = (seen.join(bounded_broadcast(stop_cells), "cell_id").groupBy("device_id", "line_id").agg(F.count("*").alias("cells"))
              .join(registered, "device_id", "left"))
    own = F.col("line_id") == F.col("registered_line")
    best = scores.groupBy("device_id").agg(
        F.min(F.struct((-F.col("cells")).alias("minus"), F.when(own, 0).otherwise(1).alias("other"), "line_id")).alias("best"),
        F.max(F.when(own, F.col("cells"))).alias("own_cells"))
    driven = F.col("best.line_id")
    return seen.select("device_id").distinct().join(registered, "device_id", "left").join(best, "device_id", "left").select(
        "device_id", "registered_line", F.coalesce("own_cells", F.lit(0)).cast("bigint").alias("registered_cells"),
        driven.alias("driven_line"), F.coalesce(-F.col("best.minus"), F.lit(0)).cast("bigint").alias("driven_cells"),
        F.coalesce(driven == F.col("registered_line"), F.lit(False)).alias("agrees"))


LATEST = ["ts_ms", "ping_id", "lon", "lat"]


def latest_positions(pings: DataFrame) -> DataFrame:
    """Each device's newest ping on the map: the greatest (ts_ms, ping_id, lon, lat). Repeats change nothing."""
    on_map = assign_tiles(pings).where(F.col("tile_id").isNotNull())
    return on_map.groupBy("device_id").agg(F.max(F.struct(*LATEST)).alias("newest")).select(
        "device_id", *[F.col(f"newest.{c}").alias(c) for c in LATEST])
