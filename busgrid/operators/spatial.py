"""Spatial jobs: tiles, cells, distance to the terminus and snapping to route links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.functions.geodesy import with_geodesic_m
from busgrid.functions.grid import tile_bounds, with_cell, with_tile
from busgrid.operators.lookup import bounded_broadcast


def assign_tiles(points: DataFrame) -> DataFrame:
    """Add tile_id, the 7.5' x 5' map tile of each point (null outside the grid)."""
    return with_tile(points)


def tile_extents(tiled: DataFrame) -> DataFrame:
    """Bounding box and row count of every tile that rows fall in."""
    g = tiled.filter(F.col("tile_id").isNotNull()).groupBy("tile_id").agg(F.count("*").alias("n_pings"))
    b = tile_bounds(F.col("tile_id"))
    return g.select("tile_id", b["west"].alias("west"), b["south"].alias("south"),
                    b["east"].alias("east"), b["north"].alias("north"), "n_pings")


def assign_cells(points: DataFrame, cell_m: int = 100) -> DataFrame:
    """Add tile_id and cell_id, the metric grid cell that stop matching joins on."""
    return with_cell(points, cell_m)


def terminus_distance(session_pings: DataFrame, terminus: DataFrame) -> DataFrame:
    """Add dist_m, the ellipsoidal distance to the terminus of the ping's line.

    Rows of lines without a terminus are dropped (inner join).
    """
    t = bounded_broadcast(terminus.select("line_id", F.col("last_lon").alias("__tlon"),
                                          F.col("last_lat").alias("__tlat")))
    d = session_pings.join(t, "line_id", "inner")
    d = with_geodesic_m(d, "dist_m", F.col("lon"), F.col("lat"), F.col("__tlon"), F.col("__tlat"))
    return d.drop("__tlon", "__tlat")


def line_segments(stops: DataFrame) -> DataFrame:
    """Per line, its segments between list-adjacent stops of every route, as one array.

    The array is bounded by the line's route length, so a ping can be compared
    with every segment of its line inside one row. It falls by (direction, seq). Each segment
    has its start, its extent and the square of its length (1 for two stops at one place).
    """
    from pyspark.sql import Window
    w = Window.partitionBy("line_id", "direction").orderBy("seq")
    seg = stops.select(
        "line_id", "direction", "seq", F.col("stop_name").alias("from_stop"),
        F.col("lon").alias("ax"), F.col("lat").alias("ay"),
        F.lead("stop_name").over(w).alias("to_stop"), F.lead("lon").over(w).alias("bx"),
        F.lead("lat").over(w).alias("by"))
    seg = seg.filter(F.col("to_stop").isNotNull()).select(
        "*", (F.col("bx") - F.col("ax")).alias("dx"), (F.col("by") - F.col("ay")).alias("dy"))
    len2 = F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")
    seg = seg.withColumn("len2", F.when(len2 == 0, F.lit(1.0)).otherwise(len2))
    return seg.groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct(
        "direction", "seq", "from_stop", "to_stop", "ax", "ay", "dx", "dy", "len2")), asc=False).alias("segments"))


def snap_to_links(session_pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Snap each ping to the closest point of the nearest segment of its line.

    Planar in degrees (lon as x, lat as y). Ties go to the segment of greatest
    (direction, from seq), the first in the array. Only the distances are found for every
    segment; what depends on the line alone comes with the segment, and the point is
    made for the nearest one.
    """
    segs = bounded_broadcast(line_segments(stops))
    d = session_pings.join(segs, "line_id", "inner")
    px, py = F.col("lon"), F.col("lat")

    def share(s):
        """How far along the segment its closest point lies, from 0 to 1."""
        t = ((px - s["ax"]) * s["dx"] + (py - s["ay"]) * s["dy"]) / s["len2"]
        return F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))

    def distance2(s, t):
        ex, ey = s["ax"] + t * s["dx"] - px, s["ay"] + t * s["dy"] - py
        return ex * ex + ey * ey

    own = session_pings.columns
    d = d.select(*own, "segments", F.zip_with("segments", F.transform("segments", share), distance2).alias("__d2"))
    d = d.select(*own, F.element_at("segments", F.array_position("__d2", F.array_min("__d2")).cast("int")).alias("__s"))
    best = F.col("__s")
    d = d.select(*own, "__s", share(best).alias("__t"))
    return d.select(
        *own, best["from_stop"].alias("from_stop"), best["to_stop"].alias("to_stop"),
        (best["ax"] + F.col("__t") * best["dx"]).alias("snap_lon"),
        (best["ay"] + F.col("__t") * best["dy"]).alias("snap_lat"))
