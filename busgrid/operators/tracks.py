"""Vehicle tracks: ordering, sessions, the registered line, and the densifier.

A device's pings are processed in time buckets (see busgrid.operators.ordered):
windows run per (device, bucket) and a per-bucket summary carries counts and
the last fix time across bucket edges, so one chatty device never becomes one
task. Every output row keeps its `time_bucket`, which later steps reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busgrid.functions.timecols import service_date
from busgrid.operators.lookup import bounded_broadcast
from busgrid.operators.ordered import UNBOUNDED
from busgrid.params import DEFAULT, Params

TB = "time_bucket"
#: Most points of a gap that are made as one array.
POINTS_AT_ONCE = 4096


def with_time_bucket(df: DataFrame, bucket_s: int) -> DataFrame:
    return df.withColumn(TB, F.floor(F.col("ts_ms") / F.lit(bucket_s * 1000)).cast("long"))


def _cut(later: F.Column, earlier: F.Column, p: Params) -> F.Column:
    """1 where two successive fixes are more than max_gap_s whole seconds apart, or on two dates if these are cut."""
    apart = F.floor((later - earlier) / 1000) > p.max_gap_s
    if p.cut_by_date:
        apart = apart | (service_date(later, p.tz) != service_date(earlier, p.tz))
    return F.when(apart, 1).otherwise(0)


def _ordered_tracks(pings: DataFrame, p: Params) -> DataFrame:
    """Pings with track ping_no, session number, ping_no in the session, and the ping counts of device and session.

    A piece is what a session has in one time bucket. Only the pieces (a row each) are
    numbered and added up over a whole device.
    """
    d = pings if TB in pings.columns else with_time_bucket(pings, p.bucket_s)
    w = Window.partitionBy("device_id", TB).orderBy("ts_ms", "ping_id")
    d = d.select("*", F.row_number().over(w).alias("__rn"), F.lag("ts_ms").over(w).alias("__prev"))
    d = d.withColumn("__cut", F.when(F.col("__prev").isNull(), 0)
                     .otherwise(_cut(F.col("ts_ms"), F.col("__prev"), p)))
    d = d.withColumn("__piece", F.sum("__cut").over(w.rowsBetween(UNBOUNDED, 0))).drop("__prev", "__cut")
    s = d.groupBy("device_id", TB, "__piece").agg(
        F.count("*").alias("__n"), F.min("ts_ms").alias("__lo"), F.max("ts_ms").alias("__hi"))
    cw = Window.partitionBy("device_id").orderBy(TB, "__piece")
    prev_hi = F.lag("__hi").over(cw)
    starts = F.when(prev_hi.isNull() | (F.col("__piece") > 0), 1).otherwise(_cut(F.col("__lo"), prev_hi, p))
    s = s.withColumn("__starts", starts).select(
        "device_id", TB, "__piece", "__n",
        F.sum("__starts").over(cw.rowsBetween(UNBOUNDED, 0)).alias("__session"),
        (F.sum("__n").over(cw.rowsBetween(UNBOUNDED, 0)) - F.col("__n")).alias("__before"),
        F.sum("__n").over(Window.partitionBy("device_id")).alias("__total"))
    in_bucket = Window.partitionBy("device_id", TB)
    in_session = Window.partitionBy("device_id", "__session")
    s = s.select("device_id", TB, "__piece", "__session", "__total",
                 F.min("__before").over(in_bucket).alias("__offset"),
                 F.min("__before").over(in_session).alias("__start"),
                 F.sum("__n").over(in_session).alias("__size"))
    d = d.join(s, ["device_id", TB, "__piece"])
    ping_no = F.col("__offset") + F.col("__rn")
    return d.select(
        "device_id", ping_no.cast("int").alias("ping_no"), "ping_id", "lon", "lat", "ts_ms", TB,
        F.col("__session").cast("int").alias("__session"), (ping_no - F.col("__start")).cast("int").alias("__session_ping"),
        "__total", "__size")


def order_tracks(pings: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Each device's pings numbered 1..n by (ts_ms, ping_id); devices with < min_pings dropped."""
    t = _ordered_tracks(pings, p)
    return t.filter(F.col("__total") >= p.min_pings).drop("__session", "__session_ping", "__total", "__size")


def sessionize(pings: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Cut tracks where successive fixes are more than max_gap_s apart (whole seconds), or by date.

    session_no counts a device's pieces 1, 2, ... in time order; pieces with
    fewer than min_pings pings are then dropped without renumbering. ping_no
    restarts at 1 in each session.
    """
    return _ordered_tracks(pings, p).filter(F.col("__size") >= p.min_pings).select(
        "device_id", F.col("__session").alias("session_no"), F.col("__session_ping").alias("ping_no"),
        "ping_id", "lon", "lat", "ts_ms", TB)


def attach_line(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Give each session ping its vehicle's line; unknown devices and line '-1' are dropped."""
    v = bounded_broadcast(vehicles.filter(F.col("line_id") != "-1").select("device_id", "line_id"))
    return sessions.join(v, "device_id", "inner")


def session_summary(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per kept session: size, time extent and the device's registered line (or null)."""
    g = sessions.groupBy("device_id", "session_no").agg(
        F.count("*").alias("n_pings"), F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"))
    v = bounded_broadcast(vehicles.select("device_id", "line_id"))
    return g.join(v, "device_id", "left")


def resample_tracks(tracks: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Densify tracks: evenly spaced points in every gap of resample_s seconds or more.

    Original pings have k = 0. A gap of g whole seconds gets n = g div resample_s
    points k = 1..n at ts + k * (g div (n+1)) s, placed at fraction k/(n+1) of the
    way to the next ping; inserted points have no ping_id.
    """
    t = tracks if TB in tracks.columns else with_time_bucket(tracks, p.bucket_s)
    w = Window.partitionBy("device_id", TB).orderBy("ping_no")
    d = t.select("*", F.lead("ts_ms").over(w).alias("__nts"), F.lead("lon").over(w).alias("__nlon"),
                 F.lead("lat").over(w).alias("__nlat"), F.row_number().over(
                     Window.partitionBy("device_id", TB).orderBy(F.desc("ping_no"))).alias("__rl"))
    # The last ping of a bucket takes its successor from the first ping of the next bucket.
    firsts = (t.groupBy("device_id", TB).agg(F.min_by(F.struct("ts_ms", "lon", "lat"), "ping_no").alias("__f"))
              .select("device_id", F.col(TB).alias("__ntb"), "__f"))
    cw = Window.partitionBy("device_id").orderBy("__ntb")
    nexts = firsts.select("device_id", F.lag("__ntb").over(cw).alias(TB), F.col("__f").alias("__nf")) \
        .filter(F.col(TB).isNotNull())
    d = d.join(nexts, ["device_id", TB], "left")
    last_in_bucket = F.col("__rl") == 1
    nts = F.when(last_in_bucket, F.col("__nf.ts_ms")).otherwise(F.col("__nts"))
    nlon = F.when(last_in_bucket, F.col("__nf.lon")).otherwise(F.col("__nlon"))
    nlat = F.when(last_in_bucket, F.col("__nf.lat")).otherwise(F.col("__nlat"))
    d = d.select("device_id", "ping_no", "ping_id", "lon", "lat", "ts_ms",
                 nts.alias("__nts"), nlon.alias("__nlon"), nlat.alias("__nlat"))
    g = F.floor((F.col("__nts") - F.col("ts_ms")) / 1000)
    n = F.when(F.col("__nts").isNotNull() & (g >= p.resample_s), F.floor(g / p.resample_s)).otherwise(0)
    d = d.withColumn("__g", g).withColumn("__n", n.cast("long"))
    # a unit whose clock fell back leaves a gap of years: its points are made some at a time, never as one array
    d = d.withColumn("__from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__n"), F.lit(POINTS_AT_ONCE).cast("long"))))
    d = d.withColumn("k", F.explode(F.sequence("__from", F.least("__n", F.col("__from") + POINTS_AT_ONCE - 1))))
    frac = F.col("k") / (F.col("__n") + 1)
    step_s = F.floor(F.col("__g") / (F.col("__n") + 1))
    ins = F.col("k") > 0
    return d.select(
        "device_id", "ping_no", F.col("k").cast("int").alias("k"),
        F.when(ins, F.lit(None).cast("bigint")).otherwise(F.col("ping_id")).alias("ping_id"),
        F.when(ins, F.col("lon") + frac * (F.col("__nlon") - F.col("lon"))).otherwise(F.col("lon")).alias("lon"),
        F.when(ins, F.col("lat") + frac * (F.col("__nlat") - F.col("lat"))).otherwise(F.col("lat")).alias("lat"),
        F.when(ins, F.col("ts_ms") + F.col("k") * step_s * 1000).otherwise(F.col("ts_ms")).cast("bigint")
        .alias("ts_ms"))
