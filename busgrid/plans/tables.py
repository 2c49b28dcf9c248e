"""Entry points over a folder of stored tables.

Each function takes a SparkSession and the folder that holds the stored tables
(bus_gps, gps_feed_lines, bus_stops, bus_vehicles, delay_history as Parquet) and
returns the DataFrame of one job. Jobs whose purpose is to store a table write it
under the session's checkpoint folder and return what was written.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busgrid.functions.timecols import report_date, service_date
from busgrid.operators import fleet, forecast, journeys, matching, network, quality, reports, service, spatial, tracks, trips
from busgrid.params import DEFAULT, Params
from busgrid.plans.chain import GpsChain, RouteLookups, match_success_summary as _match_summary
from busgrid.plans.chain import unknown_devices as _unknown
from busgrid.plans.storage import new_run_id, stage, table_path
from busgrid.sources import sinks
from busgrid.sources.feed import number_lines, parse_feed_lines, read_feed_files
from busgrid.sources.pings import normalize_pings as _normalize
from busgrid.sources.pings import rejected_pings as _rejected


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def lookups(spark: SparkSession, folder: str, p: Params = DEFAULT) -> RouteLookups:
    return RouteLookups(table(spark, folder, "bus_stops"), table(spark, folder, "bus_vehicles"), p)


def typed_pings(spark: SparkSession, folder: str, p: Params = DEFAULT) -> DataFrame:
    return _normalize(table(spark, folder, "bus_gps"), p.tz)


def chain(spark: SparkSession, folder: str, p: Params = DEFAULT, **kw) -> GpsChain:
    return GpsChain(typed_pings(spark, folder, p), lookups(spark, folder, p), p, **kw)


def _written(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None, columns: list[str],
             schema: T.StructType | None = None) -> DataFrame:
    """Replace a whole table by df and return what was written."""
    path = table_path(spark, name)
    sinks.write_table(df, path, partition_by=(partition_by,) if partition_by else ())
    return spark.read.schema(schema or df.schema).parquet(path).select(*columns)


# --- sources --------------------------------------------------------------------

def read_pings(spark, folder):
    messages, rejected = parse_feed_lines(table(spark, folder, "gps_feed_lines"))
    _written(spark, rejected, "rejected_feed_lines", None, rejected.columns)
    return messages


def feed_messages(spark, feed_folder):
    """GPS messages of a folder of raw JSON-lines files, with the file and line that each stands in.

    Lines that are no JSON object are stored as rejected_feed_file_lines with the reason.
    """
    lines = number_lines(stage(read_feed_files(spark, feed_folder), "feed_lines", new_run_id()))
    messages, rejected = parse_feed_lines(lines)
    _written(spark, rejected, "rejected_feed_file_lines", None, rejected.columns)
    return messages


def normalize_pings(spark, folder):
    _written(spark, _rejected(table(spark, folder, "bus_gps"), DEFAULT.tz), "normalize_pings/rejected_pings", None,
             ["id", "received_at", "gpsMonitorId", "reason"])
    return typed_pings(spark, folder)


def rejected_pings(spark, folder):
    return _rejected(table(spark, folder, "bus_gps"), DEFAULT.tz)


def read_stops(spark, folder):
    lk = lookups(spark, folder)
    _written(spark, lk.rejected_stops, "read_stops/rejected_stops", None, lk.rejected_stops.columns)
    return lk.stops


def read_vehicles(spark, folder):
    return lookups(spark, folder).vehicles


def message_copies(spark, folder):
    return quality.message_copies(table(spark, folder, "bus_gps"))


def store_pings_by_day(spark, folder):
    p = DEFAULT
    raw = table(spark, folder, "bus_gps")
    pings = _normalize(raw, p.tz).withColumn("service_date", service_date(F.col("ts_ms"), p.tz))
    dates = [day for (day,) in pings.select("service_date").distinct().collect()]
    _written(spark, _rejected(raw, p.tz), "rejected_pings", None, ["id", "received_at", "gpsMonitorId", "reason"])
    path = table_path(spark, "pings_by_day")
    sinks.write_partitioned(pings.dropDuplicates(["ping_id", "device_id", "lon", "lat", "ts_ms"]), path, "service_date")
    # the store may hold other dates; a join on the date would bring each day's pings to one task
    return (spark.read.schema(pings.schema).parquet(path).where(F.col("service_date").isin(dates))
            .select("ping_id", "device_id", "lon", "lat", "ts_ms", "service_date"))


def upsert_delay_history(spark, folder):
    existing = table(spark, folder, "delay_history")
    new = chain(spark, folder).delay_rates(by_date=True)
    merged = sinks.replace_dates(existing, new, "curdate")
    return _written(spark, merged, "delay_history", "curdate", existing.columns)


# --- route network ----------------------------------------------------------------

def route_stops(spark, folder):
    return lookups(spark, folder).routes


def route_terminals(spark, folder):
    return lookups(spark, folder).terminals


def line_terminus(spark, folder):
    return lookups(spark, folder).terminus


def stop_links(spark, folder):
    return lookups(spark, folder).links


def line_stop_cells(spark, folder):
    return lookups(spark, folder).stop_cells


def stop_cell_collisions(spark, folder):
    return network.stop_cell_collisions(lookups(spark, folder).stops)


def vehicle_line_conflicts(spark, folder):
    return network.vehicle_line_conflicts(table(spark, folder, "bus_vehicles"))


def route_integrity_report(spark, folder):
    report = network.route_integrity_report(table(spark, folder, "bus_stops"), table(spark, folder, "bus_vehicles"))
    return _written(spark, report, "route_integrity", None, report.columns)


def build_route_lookups(spark, folder):
    lk = lookups(spark, folder)
    _written(spark, lk.rejected_stops, "lookups/rejected_stops", None, lk.rejected_stops.columns)
    _written(spark, lk.stops, "lookups/stops", None, lk.stops.columns)
    _written(spark, lk.routes, "lookups/route_stops", None, lk.routes.columns)
    _written(spark, lk.terminus, "lookups/line_terminus", None, lk.terminus.columns)
    _written(spark, lk.stop_cells, "lookups/line_stop_cells", None, lk.stop_cells.columns)
    _written(spark, lk.vehicles, "lookups/vehicles", None, lk.vehicles.columns)
    return _written(spark, lk.links, "lookups/stop_links", None, lk.links.columns)


# --- spatial ----------------------------------------------------------------------

def assign_tiles(spark, folder):
    return spatial.assign_tiles(typed_pings(spark, folder))


def tile_extents(spark, folder):
    return spatial.tile_extents(spatial.assign_tiles(typed_pings(spark, folder)))


def assign_cells(spark, folder):
    return spatial.assign_cells(typed_pings(spark, folder), DEFAULT.cell_m).select(
        "ping_id", "device_id", "lon", "lat", "ts_ms", "tile_id", "cell_id")


def terminus_distance(spark, folder):
    return chain(spark, folder).terminus_distance.select(
        "device_id", "session_no", "ping_no", "line_id", "dist_m")


def snap_to_links(spark, folder):
    c = chain(spark, folder)
    return spatial.snap_to_links(c.line_sessions, c.lookups.stops).select(
        "device_id", "session_no", "ping_no", "line_id", "from_stop", "to_stop", "snap_lon", "snap_lat")


# --- tracks and trips -------------------------------------------------------------

SESSION_COLS = ["device_id", "session_no", "ping_no", "ping_id", "lon", "lat", "ts_ms"]
TRIP_COLS = ["device_id", "session_no", "trip_no", "ping_no", "direction", "line_id", "ping_id", "lon", "lat",
             "ts_ms", "stop_cell"]


def order_tracks(spark, folder):
    return chain(spark, folder).tracks.select("device_id", "ping_no", "ping_id", "lon", "lat", "ts_ms")


def sessionize(spark, folder):
    return chain(spark, folder).sessions.select(*SESSION_COLS)


def attach_line(spark, folder):
    return chain(spark, folder).line_sessions.select(*SESSION_COLS, "line_id")


def tag_stop_cells(spark, folder):
    c = chain(spark, folder)
    rejected = c.sessions_without_stop_cells
    _written(spark, rejected, "tag_stop_cells/rejected_sessions", None, rejected.columns)
    return c.tagged.select(*SESSION_COLS, "line_id", "cell_id", "stop_cell")


def stop_anchors(spark, folder):
    return chain(spark, folder).anchors.select(
        "device_id", "session_no", "anchor_no", "ping_no", "line_id", "stop_cell", "lon", "lat", "ts_ms")


def classify_headings(spark, folder):
    c = chain(spark, folder)
    rejected = trips.sessions_without_terminus(c.tagged, c.lookups.terminus)
    _written(spark, rejected, "classify_headings/rejected_sessions", None, rejected.columns)
    return trips.heading_names(c.headings)


def split_trips(spark, folder):
    return chain(spark, folder).trips.select(*TRIP_COLS)


def split_trips_sliding(spark, folder):
    return chain(spark, folder, split_mode="sliding").trips.select(*TRIP_COLS)


def split_trips_flush_tail(spark, folder):
    return chain(spark, folder, flush_tail=True).trips.select(*TRIP_COLS)


def filter_trips(spark, folder):
    return chain(spark, folder).kept_trips.select(*TRIP_COLS)


def resample_tracks(spark, folder):
    return tracks.resample_tracks(chain(spark, folder).tracks)


def session_summary(spark, folder):
    c = chain(spark, folder)
    return tracks.session_summary(c.sessions, c.lookups.vehicles).select(
        "device_id", "session_no", "n_pings", "start_ms", "end_ms", "line_id")


def trip_summary(spark, folder):
    return trips.trip_summary(chain(spark, folder).kept_trips).select(
        "device_id", "session_no", "trip_no", "line_id", "direction", "n_pings", "n_stop_pings", "start_ms",
        "end_ms")


def unknown_devices(spark, folder):
    return _unknown(chain(spark, folder)).select("device_id", "reason", "line_id", "n_sessions", "n_pings")


# --- matching ---------------------------------------------------------------------

def match_stops(spark, folder):
    c = chain(spark, folder)
    return matching.match_hits(c.kept_trips, c.lookups.stops, DEFAULT, own_only=True).select(
        "device_id", "session_no", "trip_no", "ping_no", "route_direction", "seq", "stop_name", "ts_ms")


VISIT_COLS = ["device_id", "session_no", "trip_no", "visit_no", "route_direction", "seq", "stop_name", "ts_ms"]


def _own_visits(spark, folder):
    c = chain(spark, folder)
    return c, matching.stop_visits(matching.match_hits(c.kept_trips, c.lookups.stops, DEFAULT, own_only=True))


def stop_visits(spark, folder):
    return _own_visits(spark, folder)[1].select(*VISIT_COLS)


def validate_order(spark, folder):
    checked = matching.validate_order(_own_visits(spark, folder)[1])
    return checked.filter(~F.col("rejected") & ~F.col("removed")).select(*VISIT_COLS)


TIMELINE_COLS = ["device_id", "session_no", "trip_no", "pos", "route_direction", "seq", "stop_name", "ts_ms",
                 "origin"]


def _own_timelines(spark, folder, head: bool, tail: bool):
    c, visits = _own_visits(spark, folder)
    checked = matching.validate_order(visits).filter(~F.col("rejected"))
    return matching.build_timelines(checked, c.lookups.stops, DEFAULT, head=head, tail=tail)


def interpolate_stops(spark, folder):
    return _own_timelines(spark, folder, False, False).select(*TIMELINE_COLS)


def extrapolate_head(spark, folder):
    return _own_timelines(spark, folder, True, False).select(*TIMELINE_COLS)


def extrapolate_tail(spark, folder):
    return _own_timelines(spark, folder, True, True).select(*TIMELINE_COLS)


MATCH_COLS = ["device_id", "session_no", "trip_no", "line_id", "route_direction", "pos", "seq", "stop_name",
              "ts_ms", "origin"]


def match_trips(spark, folder):
    c = chain(spark, folder)
    rejected = matching.rejected_trips(c.kept_trips, c.visits, c.lookups.stops)
    _written(spark, rejected, "match_trips/rejected_trips", None, rejected.columns)
    return c.timelines.select(*MATCH_COLS)


def match_trips_trim_overshoot(spark, folder):
    return chain(spark, folder, trim_overshoot=True).timelines.select(*MATCH_COLS)


def link_runs(spark, folder):
    return chain(spark, folder).runs.select(
        "device_id", "session_no", "trip_no", "pos", "line_id", "from_stop", "from_ms", "to_stop", "to_ms",
        "travel_ms")


def match_success_summary(spark, folder):
    return _match_summary(chain(spark, folder)).select(
        "line_id", "n_trips", "n_own", "n_fallback", "n_failed", "n_with_links")


# --- reports ----------------------------------------------------------------------

def stop_arrivals(spark, folder):
    return chain(spark, folder).arrivals.select(
        "device_id", "session_no", "trip_no", "arrival_no", "line_id", "startstop", "endstop", "arr_ms")


def headways(spark, folder):
    return chain(spark, folder).headways().select(*reports.HEADWAY_COLUMNS)


def headways_by_day(spark, folder):
    return chain(spark, folder).headways(by_day=True).select(*reports.HEADWAY_COLUMNS)


def link_baselines(spark, folder):
    return reports.link_baselines(chain(spark, folder).runs)


def delay_rates(spark, folder):
    return chain(spark, folder).delay_rates().select(*reports.DELAY_COLUMNS)


def delay_rates_by_date(spark, folder):
    return chain(spark, folder).delay_rates(by_date=True).select(*reports.DELAY_COLUMNS)


def flag_delayed_runs(spark, folder):
    return reports.flag_delayed_runs(chain(spark, folder).runs)


def headway_summary(spark, folder):
    return reports.headway_summary(chain(spark, folder).headways())


def headway_quantiles_approx(spark, folder):
    return reports.headway_quantiles_approx(chain(spark, folder).headways())


def link_travel_quantiles_approx(spark, folder):
    return reports.link_travel_quantiles_approx(chain(spark, folder).runs)


def approx_devices_per_line_hour(spark, folder):
    return reports.approx_devices_per_line_hour(chain(spark, folder).line_sessions)


def late_arrival_report(spark, folder):
    """Per date and device, the messages that reached the server late."""
    return service.late_arrivals(_normalize(table(spark, folder, "bus_gps"), DEFAULT.tz, also=("received_at",)))


def stop_dwell_times(spark, folder):
    """Stores every stop visit with its dwell, and returns the times per line and hour."""
    c = chain(spark, folder)
    dwells = service.stop_dwells(matching.match_hits(c.kept_trips, c.lookups.stops, DEFAULT, own_only=True))
    return service.dwell_times(_written(spark, dwells, "stop_dwells", None, dwells.columns))


def link_speed_profile(spark, folder):
    """Speed of the buses between two stops, by hour."""
    c = chain(spark, folder)
    return service.link_speeds(c.runs, c.lookups.stops)


def line_running_times(spark, folder):
    """Duration of full rides per line, direction and hour."""
    c = chain(spark, folder)
    return service.running_times(c.timelines, c.lookups.stops)


def vehicle_mileage_report(spark, folder):
    """Kilometres per date and vehicle, in all and on one-way trips."""
    c = chain(spark, folder)
    return service.vehicle_mileage(c.sessions, trips.trip_summary(c.kept_trips))


def bus_bunching_report(spark, folder):
    """Pairs of trips that run bunched, and where on the route that begins and ends."""
    return service.bunched_trips(chain(spark, folder).timelines)


def fastest_connections(spark, folder):
    """Fewest changes and fastest ride between all stops, by the fastest observed run of each link."""
    c = chain(spark, folder)
    return journeys.fastest_connections(reports.link_baselines(c.runs), lambda df, name: stage(df, name, c.run_id))


def infer_vehicle_lines(spark, folder):
    """The line that each device drives by the stops it passes, and whether the vehicle table agrees."""
    c = chain(spark, folder)
    return fleet.infer_lines(c.sessions, c.lookups.stop_cells, c.lookups.vehicles)


def predict_link_times(spark, folder):
    """Forecasts for the last day's runs between stops, from a model of the days before."""
    c = chain(spark, folder)
    return forecast.forecast_last_day(stage(matching.link_runs(c.timelines, observed_only=True), "observed_runs", c.run_id))


def delay_trend_report(spark, folder):
    """Merges the new days into the delay history, then compares each date with all before it."""
    return reports.delay_trend(upsert_delay_history(spark, folder))


# --- whole jobs -------------------------------------------------------------------

WAITTIME_SCHEMA = T.StructType([
    T.StructField("buslineno", T.StringType()), T.StructField("startstop", T.StringType()),
    T.StructField("endstop", T.StringType()), T.StructField("arrtime", T.StringType()),
    T.StructField("wtime", T.LongType()), T.StructField("curdate", T.StringType())])
MISSRATE_SCHEMA = T.StructType([
    T.StructField("buslineno", T.StringType()), T.StructField("startstop", T.StringType()),
    T.StructField("endstop", T.StringType()), T.StructField("stdtime", T.LongType()),
    T.StructField("avgtime", T.LongType()), T.StructField("curtime", T.IntegerType()),
    T.StructField("curdate", T.StringType()), T.StructField("count", T.IntegerType()),
    T.StructField("rate", T.DoubleType())])


def headway_report(spark, folder):
    """GPS messages to the waittime report, which replaces the stored one; returns the written rows."""
    raw = table(spark, folder, "bus_gps")
    c = GpsChain(_normalize(raw, DEFAULT.tz), lookups(spark, folder))
    _written(spark, _rejected(raw, DEFAULT.tz), "headway_report/rejected_pings", None,
             ["id", "received_at", "gpsMonitorId", "reason"])
    return _written(spark, c.headways(), "headway_report/waittime", "curdate", reports.HEADWAY_COLUMNS,
                    WAITTIME_SCHEMA)


def delay_rate_report(spark, folder):
    """GPS messages to the missrate report, which replaces the stored one; returns the written rows."""
    raw = table(spark, folder, "bus_gps")
    c = GpsChain(_normalize(raw, DEFAULT.tz), lookups(spark, folder))
    _written(spark, _rejected(raw, DEFAULT.tz), "delay_rate_report/rejected_pings", None,
             ["id", "received_at", "gpsMonitorId", "reason"])
    return _written(spark, c.delay_rates(), "delay_rate_report/missrate", "curdate", reports.DELAY_COLUMNS,
                    MISSRATE_SCHEMA)


def transit_day_report(spark, folder):
    """One day's raw feed folder to both reports; returns the written delay-rate rows.

    Unparsable lines and rejected messages are quarantined, never fatal. Both
    reports come from one set of link runs. They are stored by the feed's day, as its
    file names give it: a rerun replaces that day's reports and no others, although late
    fixes can give them rows of earlier dates.
    """
    lines = table(spark, folder, "gps_feed_lines")
    day = lines.agg(F.max(F.regexp_extract("file_name", r"(?<![0-9])(20[0-9]{2}-?[0-9]{2}-?[0-9]{2})(?![0-9])", 1))).first()[0] or "unknown"
    messages, bad_lines = parse_feed_lines(lines)
    messages = stage(messages, "messages", new_run_id())  # each line is parsed once for the chain and the rejected pings
    root = table_path(spark, "transit_day_report")
    sinks.write_part(bad_lines, f"{root}/rejected_lines", "feed_day", day)
    c = GpsChain(_normalize(messages, DEFAULT.tz), lookups(spark, folder))
    sinks.write_part(_rejected(messages, DEFAULT.tz), f"{root}/rejected_pings", "feed_day", day)
    sinks.write_part(c.headways().select(*reports.HEADWAY_COLUMNS), f"{root}/waittime", "feed_day", day)
    part = sinks.write_part(c.delay_rates().select(*reports.DELAY_COLUMNS), f"{root}/missrate", "feed_day", day)
    return spark.read.schema(MISSRATE_SCHEMA).parquet(part)


def multi_day_reports(spark, folder):
    """The daily job for every service date of a multi-day message table, in one run of the chain.

    Pings count for the date of their fix. Tracks are cut where the date changes and
    reports are grouped by date, so no session, trip or baseline spans two dates. Both
    reports are stored by date, and a rerun replaces the dates it has and no others.
    """
    p = replace(DEFAULT, cut_by_date=True)
    raw, root = table(spark, folder, "bus_gps"), table_path(spark, "multi_day_reports")
    _written(spark, _rejected(raw, p.tz), "multi_day_reports/rejected_pings", None,
             ["id", "received_at", "gpsMonitorId", "reason"])
    c = GpsChain(_normalize(raw, p.tz), lookups(spark, folder, p), p)
    dates = [day for (day,) in c.bucketed_pings.select(report_date(F.col("ts_ms"), p.tz)).distinct().collect()]
    waits = stage(c.headways(by_day=True).select(*reports.HEADWAY_COLUMNS), "waittime", c.run_id)
    rates = stage(c.delay_rates(by_date=True).select(*reports.DELAY_COLUMNS), "missrate", c.run_id)
    sinks.write_dates(waits, f"{root}/waittime", dates)
    sinks.write_dates(rates, f"{root}/missrate", dates)
    return rates
