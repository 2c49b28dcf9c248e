"""Matching trips to the stops of their route, and the stop timeline.

A trip is tried against its own route (line, direction) and, when that gives
no valid match, the opposite direction; a line without its own route uses its
loop route (direction 2) only. All candidates are matched in one pass and the
first valid one by rank is kept. Pings hit a stop when they lie in the stop's
grid cell; runs of hits at one stop collapse to their last hit (the visit), the
visit order is validated, and skipped stops are filled in by time.

Accepted visit lists rise in seq, so timelines are bounded by route length;
windows per trip over them stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busgrid.operators.lookup import bounded_broadcast
from busgrid.operators.network import route_stop_cells
from busgrid.params import DEFAULT, Params

TRIP = ["device_id", "session_no", "trip_no"]
CAND = [*TRIP, "route_direction"]


def route_directions(stops: DataFrame) -> DataFrame:
    """Per line, which route directions exist."""
    return stops.groupBy("line_id").agg(
        F.max(F.when(F.col("direction") == 0, 1).otherwise(0)).alias("has0"),
        F.max(F.when(F.col("direction") == 1, 1).otherwise(0)).alias("has1"),
        F.max(F.when(F.col("direction") == 2, 1).otherwise(0)).alias("has2"))


def _candidates(direction: Column) -> Column:
    """Candidate (route_direction, rank) pairs of a trip, given which routes its line has."""
    own_exists = F.when(direction == 0, F.col("has0") == 1).otherwise(F.col("has1") == 1)
    opp_exists = F.when(direction == 0, F.col("has1") == 1).otherwise(F.col("has0") == 1)

    def pair(d, r):
        return F.struct(d.cast("int").alias("route_direction"), F.lit(r).alias("rank"))

    own = F.array(pair(direction, 1))
    opp = F.when(opp_exists, F.array(pair(1 - direction, 2))).otherwise(F.array())
    loop = F.when(F.col("has2") == 1, F.array(pair(F.lit(2), 1))).otherwise(F.array())
    return F.when(own_exists, F.concat(own, opp)).otherwise(loop)


def match_hits(trips: DataFrame, stops: DataFrame, p: Params = DEFAULT, own_only: bool = False) -> DataFrame:
    """Trip pings lying in the cell of a stop of a candidate route, with that stop.

    own_only keeps only the first candidate of each trip (the route match_stops uses).
    """
    dirs = bounded_broadcast(route_directions(stops))
    cells = bounded_broadcast(route_stop_cells(stops, p.cell_m))
    d = trips.select(*TRIP, "ping_no", "direction", "line_id", "ts_ms", "cell_id").join(dirs, "line_id", "inner")
    d = d.select("*", F.inline(_candidates(F.col("direction"))))
    if own_only:
        d = d.filter(F.col("rank") == 1)
    return d.join(cells, ["line_id", "route_direction", "cell_id"], "inner").select(
        *TRIP, "ping_no", "line_id", "direction", "route_direction", "rank", "seq", "stop_name", "ts_ms")


def stop_visits(hits: DataFrame) -> DataFrame:
    """Collapse each run of successive hits at one stop name to its last hit; number the visits."""
    w = Window.partitionBy(*CAND).orderBy("ping_no")
    v = hits.withColumn("__next", F.lead("stop_name").over(w))
    v = v.filter(F.col("__next").isNull() | (F.col("__next") != F.col("stop_name"))).drop("__next")
    return v.withColumn("visit_no", F.row_number().over(w).cast("int"))


def validate_order(visits: DataFrame, trim_overshoot: bool = False) -> DataFrame:
    """Flag the visits of each candidate match: rejected matches and the removed visit.

    A match is rejected when seq fails to rise at any step but the last. When the
    last step fails to rise, the visit before it is removed (or, with
    trim_overshoot, the last visit itself). Adds `rejected` and `removed`.
    """
    w = Window.partitionBy(*CAND).orderBy("visit_no")
    v = visits.select("*", F.lag("seq").over(w).alias("__pseq"), F.lead("seq").over(w).alias("__nseq"),
                      F.lead("seq", 2).over(w).alias("__nnseq"))
    is_last = F.col("__nseq").isNull()
    back = F.col("__pseq").isNotNull() & (F.col("seq") <= F.col("__pseq"))
    bad = back & ~is_last
    v = v.withColumn("rejected", F.max(bad.cast("int")).over(Window.partitionBy(*CAND)) == 1)
    last_back_here = back & is_last
    next_is_last_back = (F.col("__nseq").isNotNull() & F.col("__nnseq").isNull()
                         & (F.col("__nseq") <= F.col("seq")))
    removed = last_back_here if trim_overshoot else next_is_last_back
    return v.withColumn("removed", removed).drop("__pseq", "__nseq", "__nnseq")


def choose_routes(checked: DataFrame) -> DataFrame:
    """Keep the visits of each trip's first valid candidate by rank."""
    ok = F.when(~F.col("rejected"), F.col("rank"))
    best = F.min(ok).over(Window.partitionBy(*TRIP))
    return checked.withColumn("__best", best).filter(F.col("rank") == F.col("__best")).drop("__best")


def _route_tables(stops: DataFrame):
    names = bounded_broadcast(stops.select("line_id", F.col("direction").alias("route_direction"), "seq",
                                           F.col("stop_name").alias("__name")))
    last = bounded_broadcast(stops.groupBy("line_id", F.col("direction").alias("route_direction"))
                             .agg(F.max("seq").alias("__max_seq")))
    return names, last


def build_timelines(chosen: DataFrame, stops: DataFrame, p: Params = DEFAULT,
                    head: bool = True, tail: bool = True) -> DataFrame:
    """Timeline of each matched trip: kept visits plus filled-in stops, numbered by pos.

    Between successive visits a, b with k = seq(b) - seq(a) > 1 the skipped stops
    are placed every (ts(b) - ts(a)) div k ms when that step is under max_step_s.
    Then the head repeats the timeline's first gap back to seq 1, and the tail its
    last gap forward to the route's last stop, under the same limit. Seqs missing
    from the route are left out. Each visit row yields its own filled rows in one
    explode, and the first and last rows yield the head and tail in a second one.
    """
    names, last = _route_tables(stops)
    lim = p.max_step_s
    w = Window.partitionBy(*CAND).orderBy("visit_no")
    v = chosen.select("*", F.lead("seq").over(w).alias("__bseq"), F.lead("ts_ms").over(w).alias("__bts"))
    k = F.col("__bseq") - F.col("seq")
    step = F.floor((F.col("__bts") - F.col("ts_ms")) / k)
    can_fill = k.isNotNull() & (k > 1) & (F.floor(step / 1000) < lim) & ~F.col("removed")
    v = v.filter(~F.col("removed")).select(
        *TRIP, "line_id", "route_direction", "visit_no", "seq", "stop_name", "ts_ms",
        F.when(can_fill, k - 1).otherwise(0).cast("int").alias("__nfill"),
        F.when(can_fill, step).otherwise(0).alias("__step"))

    def rng(lo: Column, hi: Column) -> Column:
        return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))

    def row(part, idx, seq, ts, origin):
        return F.struct(F.lit(part).alias("part"), idx.cast("int").alias("idx"), seq.cast("int").alias("seq"),
                        ts.cast("bigint").alias("ts"), F.lit(origin).alias("origin"))

    seq0, ts0 = F.col("seq"), F.col("ts_ms")
    own = F.array(row(1, F.lit(0), seq0, ts0, "observed"))
    fills = F.transform(rng(F.lit(1), F.col("__nfill")),
                        lambda j: row(2, j, seq0 + j, ts0 + j * F.col("__step"), "interpolated"))
    r = v.select(*TRIP, "line_id", "route_direction", "visit_no", F.col("stop_name").alias("__own_name"),
                 F.inline(F.concat(own, fills)))
    r = _named(r, names)

    tw = Window.partitionBy(*TRIP).orderBy("visit_no", "part", "idx")
    r = r.select("*", F.row_number().over(tw).alias("__rn"),
                 F.count("*").over(Window.partitionBy(*TRIP)).alias("__cnt"),
                 F.lead("ts").over(tw).alias("__nts"), F.lag("ts").over(tw).alias("__pts"))
    r = r.join(last, ["line_id", "route_direction"], "left")
    g_head = F.col("__nts") - F.col("ts")
    g_tail = F.col("ts") - F.col("__pts")
    ok_head = (F.col("__rn") == 1) & (F.col("__cnt") >= 2) & (F.floor(g_head / 1000) < lim) & F.lit(head)
    ok_tail = (F.col("__rn") == F.col("__cnt")) & (F.col("__cnt") >= 2) & (F.floor(g_tail / 1000) < lim) & F.lit(tail)
    seq0, ts0 = F.col("seq"), F.col("ts")
    keep = F.array(F.struct(F.col("part"), F.col("idx"), seq0.alias("seq"), ts0.alias("ts"),
                            F.col("origin")))
    heads = F.when(ok_head, F.transform(rng(F.lit(1), seq0 - 1),
                                        lambda s: row(0, s, s, ts0 - (seq0 - s) * g_head, "extrapolated"))) \
        .otherwise(F.array())
    tails = F.when(ok_tail, F.transform(rng(seq0 + 1, F.col("__max_seq")),
                                        lambda s: row(3, s, s, ts0 + (s - seq0) * g_tail, "extrapolated"))) \
        .otherwise(F.array())
    t = r.select(*TRIP, "line_id", "route_direction", "visit_no",
                 F.when(F.col("origin") == "observed", F.col("stop_name")).alias("__own_name"),
                 F.inline(F.concat(heads, keep, tails)))
    t = _named(t, names)
    pw = Window.partitionBy(*TRIP).orderBy("visit_no", "part", "idx")
    return t.select(*TRIP, "line_id", "route_direction", F.row_number().over(pw).cast("int").alias("pos"),
                    "seq", "stop_name", F.col("ts").alias("ts_ms"), "origin")


def _named(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Give generated rows the route's stop name of their seq; drop those whose seq is missing.

    Observed rows keep the visit's own name (carried in __own_name).
    """
    d = rows.join(names, ["line_id", "route_direction", "seq"], "left")
    observed = F.col("origin") == "observed"
    d = d.filter(observed | F.col("__name").isNotNull())
    return d.withColumn("stop_name", F.when(observed, F.col("__own_name")).otherwise(F.col("__name"))) \
        .drop("__name", "__own_name")


def checked_visits(trips: DataFrame, stops: DataFrame, p: Params = DEFAULT,
                   trim_overshoot: bool = False) -> DataFrame:
    """The visits of every trip on each route tried, with the flags of validate_order."""
    # Hash by trip once: every later window (per candidate or per trip) reuses it.
    hits = match_hits(trips, stops, p).repartition(*TRIP)
    return validate_order(stop_visits(hits), trim_overshoot)


def match_trips(trips: DataFrame, stops: DataFrame, p: Params = DEFAULT,
                trim_overshoot: bool = False) -> DataFrame:
    """Stop timeline of every trip that matches a route of its line (see module doc)."""
    return build_timelines(choose_routes(checked_visits(trips, stops, p, trim_overshoot)), stops, p)


def match_outcomes(trips: DataFrame, checked: DataFrame) -> DataFrame:
    """Per trip: line, direction, and the rank of the chosen candidate (null when no match), by the trips' checked visits."""
    best = (checked.filter(~F.col("rejected")).groupBy(*TRIP)
            .agg(F.min("rank").alias("chosen_rank")))
    t = trips.select(*TRIP, "line_id", "direction").distinct()
    return t.join(best, TRIP, "left")


def rejected_trips(trips: DataFrame, checked: DataFrame, stops: DataFrame) -> DataFrame:
    """Trips that get no timeline, with the reason, by the trips' checked visits.

    'route_missing': the line has neither the trip's own route nor a loop route;
    'opposite_route_missing': the own route gave no valid match and the line has
    no opposite route to fall back to; 'no_valid_match': every route tried gave
    no visit or a rejected visit order.
    """
    outcomes = match_outcomes(trips, checked).filter(F.col("chosen_rank").isNull())
    d = outcomes.join(bounded_broadcast(route_directions(stops)), "line_id", "left")
    own = F.when(F.col("direction") == 0, F.col("has0") == 1).otherwise(F.col("has1") == 1)
    opp = F.when(F.col("direction") == 0, F.col("has1") == 1).otherwise(F.col("has0") == 1)
    loop = F.col("has2") == 1
    reason = (F.when(~F.coalesce(own, F.lit(False)) & ~F.coalesce(loop, F.lit(False)), "route_missing")
              .when(F.coalesce(own, F.lit(False)) & ~F.coalesce(opp, F.lit(False)), "opposite_route_missing")
              .otherwise("no_valid_match"))
    return d.select(*TRIP, "line_id", "direction", reason.alias("reason"))


def link_runs(timelines: DataFrame, observed_only: bool = False) -> DataFrame:
    """Runs over stop-to-stop links: successive timeline rows whose seq rises by exactly 1. seq is that of from_stop.

    observed_only leaves out runs with a filled-in time at either end.
    """
    w = Window.partitionBy(*TRIP).orderBy("pos")
    t = timelines.select("*", F.lead(F.struct("seq", "stop_name", "ts_ms", "origin")).over(w).alias("__n"))
    t = t.filter(F.col("__n.seq") == F.col("seq") + 1)
    if observed_only:
        t = t.filter((F.col("origin") == "observed") & (F.col("__n.origin") == "observed"))
    return t.select(*TRIP, "pos", "line_id", "route_direction", "seq", F.col("stop_name").alias("from_stop"),
                    F.col("ts_ms").alias("from_ms"), F.col("__n.stop_name").alias("to_stop"),
                    F.col("__n.ts_ms").alias("to_ms"),
                    (F.col("__n.ts_ms") - F.col("ts_ms")).alias("travel_ms"))
