"""The route network: ordered routes, terminals, stop-to-stop links and stop cells.

All inputs here are the stop table (a few thousand rows per city), so these
jobs are small; their outputs are the lookups that the GPS jobs join against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busgrid.functions.grid import with_cell


def route_stops(stops: DataFrame) -> DataFrame:
    """One row per (line_id, direction): its stops as (seq, stop_name, lon, lat) in seq order."""
    return (stops.groupBy("line_id", "direction")
            .agg(F.array_sort(F.collect_list(F.struct("seq", "stop_name", "lon", "lat"))).alias("stops"))
            .select("line_id", "direction", F.size("stops").alias("n_stops"), "stops"))


def route_terminals(stops: DataFrame) -> DataFrame:
    """First and last stop coordinates of each route."""
    return (stops.groupBy("line_id", "direction")
            .agg(F.min_by(F.struct("lon", "lat"), "seq").alias("f"),
                 F.max_by(F.struct("lon", "lat"), "seq").alias("l"))
            .select("line_id", "direction",
                    F.col("f.lon").alias("first_lon"), F.col("f.lat").alias("first_lat"),
                    F.col("l.lon").alias("last_lon"), F.col("l.lat").alias("last_lat")))


def line_terminus(terminals: DataFrame) -> DataFrame:
    """Per line, the route whose last stop is the terminus: direction 0, else direction 2."""
    t = terminals.filter(F.col("direction") != 1)
    pick = F.min_by(F.struct(*[c for c in t.columns if c != "line_id"]), "direction").alias("t")
    return t.groupBy("line_id").agg(pick).select("line_id", "t.*")


def stops_with_cells(stops: DataFrame, cell_m: int = 100) -> DataFrame:
    return with_cell(stops, cell_m, tile_out=None)


def stop_links(stops: DataFrame, cell_m: int = 100) -> DataFrame:
    """Links between list-adjacent stops of every route, keyed by their cells.

    Directions of a line are merged; where pairs share (from_cell, to_cell) the
    pair of greatest (direction, from seq) names the link.
    """
    cells = stops_with_cells(stops, cell_m)
    w = Window.partitionBy("line_id", "direction").orderBy("seq")
    pairs = cells.select(
        "line_id", "direction", "seq", "cell_id", "stop_name",
        F.lead("cell_id").over(w).alias("to_cell"), F.lead("stop_name").over(w).alias("to_stop"),
        F.lead("seq").over(w).alias("to_seq"))
    pairs = pairs.filter(F.col("to_seq").isNotNull() & F.col("cell_id").isNotNull() & F.col("to_cell").isNotNull())
    pick = F.max_by(F.struct(F.col("stop_name").alias("from_stop"), "to_stop"),
                    F.struct("direction", "seq")).alias("p")
    return (pairs.groupBy("line_id", F.col("cell_id").alias("from_cell"), "to_cell").agg(pick)
            .select("line_id", "from_cell", "to_cell", "p.from_stop", "p.to_stop"))


def line_stop_cells(links: DataFrame) -> DataFrame:
    """Distinct (line_id, cell_id) at either end of a line's links."""
    return (links.select("line_id", F.explode(F.array("from_cell", "to_cell")).alias("cell_id"))
            .distinct())


def route_stop_cells(stops: DataFrame, cell_m: int = 100) -> DataFrame:
    """The stop that stands for each cell of each route: the greatest seq in the cell."""
    cells = stops_with_cells(stops, cell_m).filter(F.col("cell_id").isNotNull())
    return (cells.groupBy("line_id", "direction", "cell_id")
            .agg(F.max_by(F.struct("seq", "stop_name"), "seq").alias("s"))
            .select("line_id", F.col("direction").alias("route_direction"), "cell_id",
                    F.col("s.seq").alias("seq"), F.col("s.stop_name").alias("stop_name")))


def stop_cell_collisions(stops: DataFrame, cell_m: int = 100) -> DataFrame:
    """Cells of one route holding two or more of its stops, and which stop matching keeps."""
    cells = stops_with_cells(stops, cell_m).filter(F.col("cell_id").isNotNull())
    g = (cells.groupBy("line_id", "direction", "cell_id")
         .agg(F.count("*").cast("int").alias("n_stops"), F.max("seq").alias("kept_seq"),
              F.array_sort(F.collect_list(F.struct("seq", "stop_name"))).alias("all"))
         .filter(F.col("n_stops") >= 2))
    dropped = F.transform(F.filter("all", lambda s: s["seq"] != F.col("kept_seq")), lambda s: s["stop_name"])
    return g.select("line_id", "direction", "cell_id", "n_stops", "kept_seq", dropped.alias("dropped_names"))


def vehicle_line_conflicts(bus_vehicles: DataFrame) -> DataFrame:
    """Devices registered on two or more lines, with the line the jobs use (the greatest)."""
    return (bus_vehicles.filter(F.col("line_id").isNotNull())
            .groupBy("device_id").agg(F.array_sort(F.collect_set("line_id")).alias("lines"))
            .filter(F.size("lines") >= 2)
            .select("device_id", "lines", F.element_at("lines", -1).alias("chosen_line")))


def route_integrity_report(bus_stops: DataFrame, bus_vehicles: DataFrame) -> DataFrame:
    """Defects of the route and vehicle tables that make trips fail or vanish.

    One row per (line_id, issue) with the number of rows concerned.
    """
    s = bus_stops
    missing = (s.filter(F.col("lat").isNull() | F.col("lon").isNull())
               .groupBy("line_id").agg(F.count("*").alias("count"))
               .select("line_id", F.lit("missing_coordinates").alias("issue"), "count",
                       F.lit("stop rows without lat or lon").alias("detail")))
    repeated = (s.groupBy("line_id", "direction", "seq").agg(F.count("*").alias("n"))
                .filter(F.col("n") > 1)
                .groupBy("line_id").agg(F.sum("n").alias("count"),
                                        F.array_sort(F.collect_list(F.struct("direction", "seq"))).alias("pos"))
                .select("line_id", F.lit("repeated_position").alias("issue"), "count",
                        F.concat(F.lit("rows at (direction, seq) "),
                                 F.array_join(F.transform("pos", lambda p: F.concat(
                                     F.lit("("), p["direction"].cast("string"), F.lit(","),
                                     p["seq"].cast("string"), F.lit(")"))), " ")).alias("detail")))
    routes = (s.groupBy("line_id", "direction")
              .agg(F.count_distinct("seq").alias("n_seq"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                   F.count("*").alias("n_rows")))
    holes = (routes.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n_seq")))
             .groupBy("line_id").agg(F.count("*").alias("count"),
                                     F.array_sort(F.collect_list("direction")).alias("dirs"))
             .select("line_id", F.lit("seq_hole").alias("issue"), "count",
                     F.concat(F.lit("seq not 1..n in direction "),
                              F.array_join(F.transform("dirs", lambda d: d.cast("string")), ",")).alias("detail")))
    dirs = s.groupBy("line_id").agg(F.collect_set("direction").alias("dirs"), F.count("*").alias("n_rows"))
    no_dir = (dirs.filter(~F.array_contains("dirs", 0) & ~F.array_contains("dirs", 2))
              .select("line_id", F.lit("no_direction_0_or_2").alias("issue"), F.col("n_rows").alias("count"),
                      F.lit("no route to measure headings against").alias("detail")))
    single = (routes.filter(F.col("n_seq") == 1)
              .groupBy("line_id").agg(F.count("*").alias("count"))
              .select("line_id", F.lit("single_stop_route").alias("issue"), "count",
                      F.lit("routes with one stop give no link").alias("detail")))
    named = bus_vehicles.filter(F.col("line_id").isNotNull() & (F.col("line_id") != "-1"))
    no_stops = (named.join(s.select("line_id").distinct(), "line_id", "left_anti")
                .groupBy("line_id").agg(F.count("*").alias("count"))
                .select("line_id", F.lit("no_stops").alias("issue"), "count",
                        F.lit("vehicle rows on a line without stops").alias("detail")))
    no_opp = (dirs.filter(F.array_contains("dirs", 0) & ~F.array_contains("dirs", 1))
              .select("line_id", F.lit("missing_opposite").alias("issue"), F.lit(1).cast("bigint").alias("count"),
                      F.lit("direction 0 without direction 1: no fallback route").alias("detail")))
    parts = [missing, repeated, holes, no_dir, single, no_stops, no_opp]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("line_id", "issue", F.col("count").cast("bigint").alias("count"), "detail")
