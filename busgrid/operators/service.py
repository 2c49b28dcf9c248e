"""Reports on service quality: late messages, dwell at stops, speeds, full rides, mileage and bunched buses.

Hours are hours of the day in the job's zone `tz`, over all days of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busgrid.functions.geodesy import with_geodesic_m
from busgrid.functions.timecols import hour_of_day, service_date
from busgrid.operators.lookup import bounded_broadcast
from busgrid.operators.matching import CAND, TRIP
from busgrid.operators.ordered import join_summary
from busgrid.operators.reports import LINK, PERCENTILE_ACCURACY
from busgrid.operators.spatial import assign_tiles
from busgrid.operators.tracks import TB, with_time_bucket
from busgrid.params import DEFAULT, Params


def late_arrivals(pings: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Messages per date of their fix and device, and how many came more than late_s after it.

    pings are typed pings with received_at. Copies of a message count once, at their
    first arrival; one whose arrival is unknown is not late.
    """
    once = pings.groupBy("ping_id", "device_id", "lon", "lat", "ts_ms").agg(F.min("received_at").alias("received_at"))
    late = F.unix_micros("received_at") - F.col("ts_ms") * 1000 > p.late_s * 1_000_000
    return once.groupBy(service_date(F.col("ts_ms"), p.tz).alias("service_date"), "device_id").agg(
        F.count("*").alias("n_messages"), F.count_if(late).alias("n_late"))


def stop_dwells(hits: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Every stop visit with its hour and dwell: the time from its first to its last hit."""
    w = Window.partitionBy(*CAND).orderBy("ping_no")
    before, after = F.lag("stop_name").over(w), F.lead("stop_name").over(w)
    ends = hits.select("*", (before.isNull() | (before != F.col("stop_name"))).alias("__first"),
                       (after.isNull() | (after != F.col("stop_name"))).alias("__last"))
    begun = F.last(F.when(F.col("__first"), F.col("ts_ms")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return ends.withColumn("__begun", begun).filter("__last").select(
        *TRIP, "line_id", "route_direction", "seq", "stop_name", "ts_ms", hour_of_day(F.col("ts_ms"), p.tz).alias("hour"),
        (F.col("ts_ms") - F.col("__begun")).alias("dwell_ms"))


def dwell_times(dwells: DataFrame) -> DataFrame:
    """Number of visits, mean and longest dwell per line and hour."""
    return dwells.groupBy("line_id", "hour").agg(
        F.count("*").alias("n_visits"), F.avg("dwell_ms").alias("mean_ms"), F.max("dwell_ms").alias("max_ms"))


def link_speeds(runs: DataFrame, stops: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Speed over each stop link per hour of arrival: mean and approximate quantiles, in km/h.

    The distance is the geodesic one between the link's two stops. The mean is all
    distance over all time; runs that took no time are left out.
    """
    route = ["line_id", F.col("direction").alias("route_direction")]
    start = stops.select(*route, "seq", F.col("lon").alias("lon1"), F.col("lat").alias("lat1"))
    end = stops.select(*route, (F.col("seq") - 1).alias("seq"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    keys = ["line_id", "route_direction", "seq"]
    lengths = with_geodesic_m(start.join(end, keys), "metres", *map(F.col, ("lon1", "lat1", "lon2", "lat2"))).select(*keys, "metres")
    timed = runs.filter("travel_ms != 0").join(bounded_broadcast(lengths), keys)
    kmh = 3600 * F.col("metres") / F.col("travel_ms")
    return timed.groupBy(*LINK, hour_of_day(F.col("to_ms"), p.tz).alias("hour")).agg(
        F.count("*").alias("n_runs"), (3600 * F.sum("metres") / F.sum("travel_ms")).alias("mean_kmh"),
        F.percentile_approx(kmh, [0.1, 0.5, 0.9], PERCENTILE_ACCURACY).alias("q")).select(
        *LINK, "hour", "n_runs", "mean_kmh", *(F.col("q")[i].alias(f"p{n}_kmh") for i, n in enumerate((10, 50, 90))))


def running_times(timelines: DataFrame, stops: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Duration of full rides per route and hour of departure: shortest, median and 90th percentile.

    A full ride goes from a trip's first row at the first stop of its route to its last
    row at the last stop. n_measured counts rides whose two ends were observed. The
    percentiles are exact: rides are counted by duration before they are ranked.
    """
    route = ["line_id", "route_direction"]
    ends = stops.groupBy("line_id", F.col("direction").alias("route_direction")).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    row = F.struct("pos", "ts_ms", "origin")
    rides = (timelines.join(bounded_broadcast(ends), route).groupBy(*TRIP, *route)
             .agg(F.min(F.when(F.col("seq") == F.col("first_seq"), row)).alias("a"),
                  F.max(F.when(F.col("seq") == F.col("last_seq"), row)).alias("b"))
             .filter("b.pos > a.pos"))
    keys = [*route, "hour"]
    counts = (rides.select(*route, hour_of_day(F.col("a.ts_ms"), p.tz).alias("hour"), F.expr("b.ts_ms - a.ts_ms").alias("ms"),
                           F.expr("a.origin = 'observed' and b.origin = 'observed'").alias("measured"))
              .groupBy(*keys, "ms").agg(F.count("*").alias("n"), F.count_if("measured").alias("measured")))
    w = Window.partitionBy(*keys)
    ranked = counts.select("*", F.sum("n").over(w.orderBy("ms")).alias("upto"), F.sum("n").over(w).alias("rides"))
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n_rides"), F.sum("measured").alias("n_measured"), F.min("ms").alias("min_ms"),
        F.min(F.when(F.expr("2 * upto >= rides"), F.col("ms"))).alias("median_ms"),
        F.min(F.when(F.expr("10 * upto >= 9 * rides"), F.col("ms"))).alias("p90_ms"))


def vehicle_mileage(sessions: DataFrame, trips: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Kilometres driven per date and device, and how many of them on one-way trips.

    sessions has the pings of sessions, trips a row for each trip with its start_ms and
    end_ms. A session's positions are its pings on the map grid, one for each time (that
    of the least ping_id). The way between two successive ones counts for the date of the
    first, unless the bus would have had to go faster than max_kmh: such a jump of the GPS
    is only counted. A date with positions but no way has 0 km.
    """
    session = ["device_id", "session_no"]
    placed = assign_tiles(sessions).where("tile_id is not null").groupBy(*session, TB, "ts_ms").agg(
        F.min(F.struct("ping_id", "lon", "lat")).alias("at")).select(*session, TB, "ts_ms", "at.lon", "at.lat")
    spot = F.struct("ts_ms", "lon", "lat")
    firsts = placed.groupBy(*session, TB).agg(F.min(spot).alias("first")).select(
        *session, TB, F.lead("first").over(Window.partitionBy(*session).orderBy(TB)).alias("carry"))
    legs = join_summary(placed.withColumn("next", F.lead(spot).over(Window.partitionBy(*session, TB).orderBy("ts_ms"))), firsts, session, TB)
    legs = legs.withColumn("next", F.coalesce("next", "carry")).drop("carry")
    legs = with_geodesic_m(legs, "metres", F.col("lon"), F.col("lat"), F.col("next.lon"), F.col("next.lat"))
    # trips of a session follow each other, so a way lies in one of them at most
    bucket_ms = p.bucket_s * 1000
    rides = trips.select(*session, "start_ms", "end_ms", F.explode(F.sequence(
        F.floor(F.col("start_ms") / bucket_ms), F.floor(F.col("end_ms") / bucket_ms))).alias(TB))
    of = rides.withColumnsRenamed({c: f"of_{c}" for c in (*session, TB)})
    inside = (F.col("ts_ms") >= F.col("start_ms")) & (F.col("next.ts_ms") <= F.col("end_ms"))
    for c in (*session, TB):
        inside = inside & (F.col(c) == F.col(f"of_{c}"))
    jump = F.col("metres") * 3600 > p.max_kmh * (F.col("next.ts_ms") - F.col("ts_ms"))
    km = lambda counts: F.coalesce(F.sum(F.when(counts, F.col("metres"))) / 1000, F.lit(0.0))
    return legs.join(of, inside, "left").groupBy(service_date(F.col("ts_ms"), p.tz).alias("service_date"), "device_id").agg(
        km(~jump).alias("total_km"), km(~jump & F.col("start_ms").isNotNull()).alias("service_km"), F.count_if(jump).alias("n_jumps"))


def bunched_trips(timelines: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Pairs of trips of two vehicles on one route that serve stops within bunch_s of each other.

    A trip's time at a stop is its last one there. The pair's leader is the trip that comes
    first at the first such stop (of two at once, that of the lesser device_id). Times are
    compared only within a stop and neighbouring stretches of bunch_s.
    """
    route, limit = ["line_id", "route_direction"], p.bunch_s * 1000
    times = with_time_bucket(timelines.groupBy(*TRIP, *route, "seq").agg(F.max("ts_ms").alias("ts_ms")), p.bunch_s)
    trip = F.struct(*TRIP)
    early = times.select(*route, "seq", trip.alias("lead"), F.col("ts_ms").alias("start_ms"), F.explode(F.array(TB, F.col(TB) + 1)).alias(TB))
    late = times.select(*route, "seq", trip.alias("follow"), "ts_ms", TB)
    gap = F.col("ts_ms") - F.col("start_ms")
    pairs = early.join(late, [*route, "seq", TB]).where(
        (F.col("lead.device_id") != F.col("follow.device_id")) & (gap <= limit)
        & ((gap > 0) | ((gap == 0) & (F.col("lead.device_id") < F.col("follow.device_id")))))
    met = pairs.groupBy(*route, F.least("lead", "follow").alias("one"), F.greatest("lead", "follow").alias("other")).agg(
        F.min_by(F.struct("lead", "follow", "start_ms"), "seq").alias("first"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count("*").cast("int").alias("n_stops"), F.min(gap).alias("min_gap_ms"))
    return met.select(*route, *(F.col(f"first.{who}.{c}").alias(f"{who}_{c}") for who in ("lead", "follow") for c in TRIP),
                      "first_seq", "last_seq", "n_stops", "first.start_ms", "min_gap_ms")
