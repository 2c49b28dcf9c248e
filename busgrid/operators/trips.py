"""From sessions to one-way trips.

Pings in a stop cell of their line are tagged; the first ping of each run in
one stop cell is an anchor. Three successive anchors give a heading: moving
toward the line's terminus, away from it, or turning. A small automaton over
the headings cuts the session into trips at turns; it runs as a blocked
finite-state scan (busgrid.operators.ordered), so a session of any length is
split across tasks, and the trips are mapped back onto the pings by counting
trip boundaries in ping order per time bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busgrid.functions.grid import with_cell
from busgrid.operators.lookup import bounded_broadcast
from busgrid.operators.ordered import UNBOUNDED, fsm_entry_states
from busgrid.operators.spatial import terminus_distance
from busgrid.operators.tracks import TB
from busgrid.params import DEFAULT, Params

SESSION = ["device_id", "session_no"]
TRIP = ["device_id", "session_no", "trip_no"]

TOWARD, AWAY, TURN = 0, 1, 2
HEADING_NAMES = {TOWARD: "toward", AWAY: "away", TURN: "turn"}


def tag_stop_cells(session_pings: DataFrame, stop_cells: DataFrame,
                   p: Params = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Tag pings lying in a stop cell of their line; returns (tagged, rejected sessions).

    Every ping gets cell_id; stop_cell is cell_id when that cell holds a stop of
    the ping's line (any direction), else null. Sessions of lines without stop
    cells are rejected with reason 'line_without_stop_cells'.
    """
    cells = bounded_broadcast(stop_cells.select("line_id", "cell_id", F.col("cell_id").alias("stop_cell")))
    lines = bounded_broadcast(stop_cells.select("line_id").distinct())
    d = with_cell(session_pings, p.cell_m, tile_out=None)
    kept = d.join(lines, "line_id", "left_semi")
    tagged = kept.join(cells, ["line_id", "cell_id"], "left")
    rejected = (d.join(lines, "line_id", "left_anti")
                .groupBy("device_id", "session_no", "line_id").agg(F.count("*").alias("n_pings"))
                .withColumn("reason", F.lit("line_without_stop_cells")))
    return tagged, rejected


def mark_anchors(tagged: DataFrame) -> DataFrame:
    """Add is_anchor and anchor_seen (anchors at or before the ping) to every tagged ping.

    Within a session in ping_no order only tagged pings count; an anchor is a
    tagged ping whose stop cell differs from the previous tagged ping's.
    """
    keys = [*SESSION, TB]
    w = Window.partitionBy(*keys).orderBy("ping_no")
    counted = F.col("stop_cell").isNotNull()
    d = tagged.select("*", F.last("stop_cell", ignorenulls=True).over(w.rowsBetween(UNBOUNDED, -1)).alias("__wp"))
    local = counted & F.col("__wp").isNotNull() & (F.col("stop_cell") != F.col("__wp"))
    d = d.withColumn("__local", local.cast("int")).withColumn("__first", (counted & F.col("__wp").isNull()))
    d = d.withColumn("__runl", F.sum("__local").over(w.rowsBetween(UNBOUNDED, 0))) \
         .withColumn("__runc", F.sum(counted.cast("int")).over(w.rowsBetween(UNBOUNDED, 0)))
    # only pings in stop cells are sorted for the summary; the other buckets add no anchors
    at_stops = tagged.filter(counted).select(*keys, "ping_no", "stop_cell", F.lag("stop_cell").over(w).alias("__wp"))
    s = at_stops.groupBy(*keys).agg(F.min_by("stop_cell", "ping_no").alias("__fc"),
                                    F.max_by("stop_cell", "ping_no").alias("__lc"),
                                    F.count_if(F.col("stop_cell") != F.col("__wp")).alias("__found"))
    s = tagged.select(*keys).distinct().join(s, keys, "left").withColumn("__ls", F.coalesce("__found", F.lit(0)))
    cw = Window.partitionBy(*SESSION).orderBy(TB).rowsBetween(UNBOUNDED, -1)
    prev_last = F.last("__lc", ignorenulls=True).over(cw)
    s = s.withColumn("__edge", (F.col("__fc").isNotNull()
                                & (prev_last.isNull() | (F.col("__fc") != prev_last))).cast("int"))
    s = s.select(*keys, "__edge",
                 F.coalesce(F.sum(F.col("__edge") + F.col("__ls")).over(cw), F.lit(0)).alias("__before"))
    d = d.join(s, keys, "inner")
    is_anchor = (F.col("__local") == 1) | (F.col("__first") & (F.col("__edge") == 1))
    seen = F.col("__before") + F.col("__runl") + F.when((F.col("__edge") == 1) & (F.col("__runc") >= 1), 1)\
        .otherwise(0)
    return d.withColumn("is_anchor", is_anchor).withColumn("anchor_seen", seen.cast("int")) \
        .drop("__wp", "__local", "__first", "__runl", "__runc", "__edge", "__before")


def stop_anchors(marked: DataFrame) -> DataFrame:
    """The anchors of each session, numbered anchor_no 1, 2, ... in ping order."""
    return marked.filter("is_anchor").select(
        "device_id", "session_no", F.col("anchor_seen").alias("anchor_no"), "ping_no", "line_id",
        "stop_cell", "lon", "lat", "ts_ms", TB)


def classify_headings(anchors: DataFrame, terminus: DataFrame) -> DataFrame:
    """Heading of each anchor triple (j, j+1, j+2) relative to the line's terminus.

    'toward' when the distance strictly falls twice, 'away' when it strictly
    rises twice, else 'turn'. The triples are formed by joining anchors on
    anchor_no + 1 and + 2 (anchor numbers are dense), which keeps every session,
    however long, spread over many tasks.
    """
    a = terminus_distance(anchors, terminus).select(*SESSION, "anchor_no", "dist_m")
    n1 = a.select(*SESSION, (F.col("anchor_no") - 1).alias("anchor_no"), F.col("dist_m").alias("__d1"))
    n2 = a.select(*SESSION, (F.col("anchor_no") - 2).alias("anchor_no"), F.col("dist_m").alias("__d2"))
    t = a.join(n1, [*SESSION, "anchor_no"]).join(n2, [*SESSION, "anchor_no"])
    d0, d1, d2 = F.col("dist_m"), F.col("__d1"), F.col("__d2")
    code = F.when((d0 > d1) & (d1 > d2), TOWARD).when((d0 < d1) & (d1 < d2), AWAY).otherwise(TURN)
    return t.select(*SESSION, "anchor_no", "dist_m", code.alias("heading_code"))


def sessions_without_terminus(tagged: DataFrame, terminus: DataFrame) -> DataFrame:
    """Sessions whose line has no terminus: no heading can be measured, so they give no trips."""
    lines = bounded_broadcast(terminus.select("line_id"))
    return (tagged.join(lines, "line_id", "left_anti")
            .groupBy("device_id", "session_no", "line_id").agg(F.count("*").alias("n_pings"))
            .withColumn("reason", F.lit("line_without_terminus")))


def heading_names(headings: DataFrame) -> DataFrame:
    name = F.when(F.col("heading_code") == TOWARD, "toward").when(F.col("heading_code") == AWAY, "away")\
        .otherwise("turn")
    return headings.select(*SESSION, "anchor_no", "dist_m", name.alias("heading"))


# Automaton states: dir * 2 + skip, with dir 0 = none, 1 = toward (direction 0), 2 = away (direction 1).
N_STATES = 6


def _step(sliding: bool):
    def step(s, h):
        d = (s / 2).cast("int")
        skip = s % 2
        hd = h + 1
        turn_next = d * 2 if sliding else d * 2 + 1
        return (F.when(skip == 1, d * 2)
                .when(h == TURN, turn_next)
                .when((d == 0) | (d == hd), hd * 2)
                .otherwise(hd * 2 + 1))
    return step


def split_trips(marked: DataFrame, headings: DataFrame, mode: str = "precise",
                flush_tail: bool = False, p: Params = DEFAULT, stage=None) -> DataFrame:
    """Cut sessions into one-way trips at turns.

    From the first directed triple j on, the trip starts at anchor j+1; a turn
    at triple j ends the current trip at anchor j+2, where the next one starts.
    A turn skips the next triple ('precise') or not ('sliding'); a heading
    against the current direction flips it and skips the next triple. The trip
    still open when a session ends is dropped unless flush_tail. Consecutive
    trips share their boundary anchor; every other ping is in at most one trip.
    `stage(df, name)`, when given, stores the scan states and the per-ping
    boundary counts, which several branches read.
    """
    sliding = mode == "sliding"
    step = _step(sliding)
    h = headings.select(*SESSION, "anchor_no", "heading_code")
    st = fsm_entry_states(h, SESSION, "anchor_no", "heading_code", step, N_STATES, block=p.scan_block)
    if stage is not None:
        st = stage(st, "trip_scan")
    evaluated = (F.col("state_in") % 2) == 0
    dir_in = (F.col("state_in") / 2).cast("int")
    code = F.col("heading_code")
    first = evaluated & (dir_in == 0) & (code != TURN)
    end = evaluated & (dir_in != 0) & (code == TURN)
    bounds = st.select(
        *SESSION,
        F.when(first, F.col("anchor_no") + 1).when(end, F.col("anchor_no") + 2).alias("b"),
        F.when(end, dir_in - 1).alias("trip_dir"))
    bounds = bounds.filter(F.col("b").isNotNull())
    final = (st.groupBy(*SESSION).agg(F.max_by(F.struct("state_in", "heading_code"), "anchor_no").alias("l"))
             .select(*SESSION, (step(F.col("l.state_in"), F.col("l.heading_code")) / 2).cast("int").alias("__fdir")))
    anchors = marked.filter("is_anchor").select(*SESSION, F.col("anchor_seen").alias("b"), TB)
    marks = bounds.join(anchors, [*SESSION, "b"]).select(
        *SESSION, TB, F.col("b").alias("anchor_seen"), F.lit(True).alias("is_anchor"),
        F.lit(1).alias("__mark"), F.col("trip_dir").alias("__mark_dir"))

    keys = [*SESSION, TB]
    d = marked.join(marks, [*keys, "anchor_seen", "is_anchor"], "left")
    d = d.withColumn("__mark", F.coalesce("__mark", F.lit(0)))
    w = Window.partitionBy(*keys).orderBy("ping_no")
    d = d.withColumn("__runm", F.sum("__mark").over(w.rowsBetween(UNBOUNDED, 0)))
    s = marked.select(*keys).distinct().join(marks.groupBy(*keys).agg(F.count("*").alias("__m")), keys, "left")
    cw = Window.partitionBy(*SESSION).orderBy(TB).rowsBetween(UNBOUNDED, -1)
    s = s.select(*keys, F.coalesce(F.sum("__m").over(cw), F.lit(0)).alias("__mb"))

    per_session = bounds.groupBy(*SESSION).agg(F.count("trip_dir").alias("__ntrips"))
    last_anchor = marked.filter("is_anchor").groupBy(*SESSION).agg(F.max("ping_no").alias("__last_ap"))
    per_session = per_session.join(final, SESSION, "left").join(last_anchor, SESSION, "left")
    # the session's totals come with the summary of each time bucket, so no join brings a whole session together
    d = d.join(s.join(per_session, SESSION), keys).withColumn("__k", F.col("__mb") + F.col("__runm"))

    if stage is not None:
        # every ping with its boundary count: read twice below (trip table, assignment)
        d = stage(d, "trip_marks")
    k, m = F.col("__k"), F.col("__ntrips")
    primary = F.when((k >= 1) & (k <= m), k)
    if flush_tail:
        flushed = (k == m + 1) & (F.col("__fdir") != 0) & (F.col("ping_no") <= F.col("__last_ap"))
        primary = F.when((k >= 1) & (k <= m), k).when(flushed, k)
    secondary = F.when(F.col("__mark_dir").isNotNull(), k - 1)
    trips = (d.filter(F.col("__mark_dir").isNotNull())
             .select(*SESSION, (F.col("__k") - 1).cast("int").alias("trip_no"), F.col("__mark_dir").alias("direction")))
    d = d.withColumn("trip_no", F.explode(F.array_compact(F.array(primary, secondary))))
    if flush_tail:
        tails = per_session.filter(F.col("__fdir") != 0).select(
            *SESSION, (F.col("__ntrips") + 1).cast("int").alias("trip_no"), (F.col("__fdir") - 1).alias("direction"))
        trips = trips.unionByName(tails)
    out = d.drop("__mark_dir").join(trips, TRIP, "inner")
    return out.select("device_id", "session_no", F.col("trip_no").cast("int").alias("trip_no"), "ping_no",
                      F.col("direction").cast("int").alias("direction"), "line_id", "ping_id", "lon", "lat",
                      "ts_ms", "stop_cell", "cell_id", TB)


def filter_trips(trips: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Keep trips with at least min_stop_pings pings in stop cells."""
    n = trips.groupBy(*TRIP).agg(F.count("stop_cell").alias("__ns")).filter(F.col("__ns") >= p.min_stop_pings)
    return trips.join(n.select(*TRIP), TRIP, "left_semi")


def trip_summary(trips: DataFrame) -> DataFrame:
    """One row per trip: line, direction, size, stop-cell pings and time extent."""
    return trips.groupBy(*TRIP).agg(
        F.first("line_id").alias("line_id"), F.first("direction").alias("direction"),
        F.count("*").alias("n_pings"), F.count("stop_cell").alias("n_stop_pings"),
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"))
