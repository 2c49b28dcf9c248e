"""The operator chain of the GPS jobs, built step by step when first asked for.

    pings -> sessions -> line -> cells and anchors -> headings -> trips
          -> stop timelines -> link runs -> headways and delay rates

Each property is one DataFrame; asking for a late step runs those before it once, as
most of them write a stage table. Both reports read the same link runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.functions.timecols import report_date
from busgrid.operators import matching, network, reports, spatial, tracks, trips
from busgrid.params import DEFAULT, Params
from busgrid.plans.storage import new_run_id, stage
from busgrid.sources.routes import read_stops, read_vehicles


@dataclass
class RouteLookups:
    """Lookups built from the route and vehicle tables.

    Each lookup is built once per job and cached: they are small, and their
    lineage is short (the route table), so a lost copy is cheap to rebuild. The
    many joins against them then read memory instead of rebuilding them.
    """

    bus_stops: DataFrame
    bus_vehicles: DataFrame
    params: Params = DEFAULT
    run_id: str = field(default_factory=new_run_id)

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return df.cache()

    @cached_property
    def _stops_and_rejected(self):
        return read_stops(self.bus_stops)

    @cached_property
    def stops(self) -> DataFrame:
        return self._stage(self._stops_and_rejected[0], "stops")

    @property
    def rejected_stops(self) -> DataFrame:
        return self._stops_and_rejected[1]

    @cached_property
    def routes(self) -> DataFrame:
        return network.route_stops(self.stops)

    @cached_property
    def terminals(self) -> DataFrame:
        return network.route_terminals(self.stops)

    @cached_property
    def terminus(self) -> DataFrame:
        return self._stage(network.line_terminus(self.terminals), "terminus")

    @cached_property
    def links(self) -> DataFrame:
        return self._stage(network.stop_links(self.stops, self.params.cell_m), "links")

    @cached_property
    def stop_cells(self) -> DataFrame:
        return self._stage(network.line_stop_cells(self.links), "stop_cells")

    @cached_property
    def vehicles(self) -> DataFrame:
        return self._stage(read_vehicles(self.bus_vehicles), "vehicles")


@dataclass
class GpsChain:
    """The GPS job over one set of typed pings."""

    pings: DataFrame
    lookups: RouteLookups
    params: Params = DEFAULT
    split_mode: str = "precise"
    flush_tail: bool = False
    trim_overshoot: bool = False
    run_id: str = field(default_factory=new_run_id)

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return stage(df, name, self.run_id)

    @cached_property
    def bucketed_pings(self) -> DataFrame:
        """The typed pings with their time bucket, parsed once and stored for every later step."""
        return self._stage(tracks.with_time_bucket(self.pings, self.params.bucket_s), "pings")

    @cached_property
    def tracks(self) -> DataFrame:
        return tracks.order_tracks(self.bucketed_pings, self.params)

    @cached_property
    def sessions(self) -> DataFrame:
        return self._stage(tracks.sessionize(self.bucketed_pings, self.params), "sessions")

    @cached_property
    def line_sessions(self) -> DataFrame:
        return tracks.attach_line(self.sessions, self.lookups.vehicles)

    @cached_property
    def _tagged(self):
        return trips.tag_stop_cells(self.line_sessions, self.lookups.stop_cells, self.params)

    @cached_property
    def tagged(self) -> DataFrame:
        """The session pings with their cells, stored because the search for anchors reads them several times."""
        return self._stage(self._tagged[0], "tagged")

    @property
    def sessions_without_stop_cells(self) -> DataFrame:
        return self._tagged[1]

    @cached_property
    def marked(self) -> DataFrame:
        return self._stage(trips.mark_anchors(self.tagged), "marked")

    @cached_property
    def anchors(self) -> DataFrame:
        return trips.stop_anchors(self.marked)

    @cached_property
    def headings(self) -> DataFrame:
        return self._stage(trips.classify_headings(self.anchors, self.lookups.terminus), "headings")

    @cached_property
    def trips(self) -> DataFrame:
        return self._stage(trips.split_trips(self.marked, self.headings, self.split_mode, self.flush_tail,
                                             self.params, stage=self._stage), "trips")

    @cached_property
    def kept_trips(self) -> DataFrame:
        return trips.filter_trips(self.trips, self.params)

    @cached_property
    def visits(self) -> DataFrame:
        """The visits on each route tried: timelines, outcomes and rejected trips come from one match."""
        return self._stage(matching.checked_visits(self.kept_trips, self.lookups.stops, self.params,
                                                   self.trim_overshoot), "visits")

    @cached_property
    def timelines(self) -> DataFrame:
        return self._stage(matching.build_timelines(matching.choose_routes(self.visits), self.lookups.stops,
                                                    self.params), "timelines")

    @cached_property
    def runs(self) -> DataFrame:
        return self._stage(matching.link_runs(self.timelines), "runs")

    @cached_property
    def arrivals(self) -> DataFrame:
        return reports.stop_arrivals(self.runs)

    @cached_property
    def session_dates(self) -> DataFrame:
        """The date on which each session starts."""
        return self.sessions.groupBy("device_id", "session_no").agg(report_date(F.min("ts_ms"), self.params.tz).alias("curdate"))

    def _dated(self, rows: DataFrame) -> DataFrame:
        """Where tracks are cut by date, rows count for their session's date, even if a stop's estimated time is past midnight."""
        return rows.join(self.session_dates, ["device_id", "session_no"]) if self.params.cut_by_date else rows

    def headways(self, by_day: bool = False) -> DataFrame:
        return reports.headways(self._dated(self.arrivals), self.params, by_day)

    def delay_rates(self, by_date: bool = False) -> DataFrame:
        return reports.delay_rates(self._dated(self.runs), self.params, by_date)

    @cached_property
    def terminus_distance(self) -> DataFrame:
        return spatial.terminus_distance(self.line_sessions, self.lookups.terminus)


def unknown_devices(chain: GpsChain) -> DataFrame:
    """Devices whose kept sessions the job drops for want of a usable line, and why."""
    lk = chain.lookups
    sess = chain.sessions.groupBy("device_id", "session_no").agg(F.count("*").alias("n"))
    v = lk.vehicles.select("device_id", "line_id")
    cells = lk.stop_cells.select("line_id").distinct().withColumn("__has_cells", F.lit(True))
    term = lk.terminus.select("line_id").withColumn("__has_term", F.lit(True))
    d = (sess.join(v, "device_id", "left").join(cells, "line_id", "left").join(term, "line_id", "left"))
    reason = (F.when(F.col("line_id").isNull(), "unregistered")
              .when(F.col("line_id") == "-1", "no_line")
              .when(F.col("__has_cells").isNull(), "line_without_stop_cells")
              .when(F.col("__has_term").isNull(), "line_without_terminus"))
    d = d.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return d.groupBy("device_id", "reason", "line_id").agg(
        F.count("*").alias("n_sessions"), F.sum("n").alias("n_pings"))


def match_success_summary(chain: GpsChain) -> DataFrame:
    """Per line: trips split, matched on the first route tried, matched by fallback, failed."""
    outcomes = matching.match_outcomes(chain.kept_trips, chain.visits)
    with_links = chain.runs.select(*matching.TRIP).distinct().withColumn("__links", F.lit(1))
    o = outcomes.join(with_links, matching.TRIP, "left")
    return o.groupBy("line_id").agg(
        F.count("*").alias("n_trips"),
        F.count(F.when(F.col("chosen_rank") == 1, 1)).alias("n_own"),
        F.count(F.when(F.col("chosen_rank") == 2, 1)).alias("n_fallback"),
        F.count(F.when(F.col("chosen_rank").isNull(), 1)).alias("n_failed"),
        F.count(F.when(F.col("chosen_rank").isNotNull() & F.col("__links").isNotNull(), 1)).alias("n_with_links"))
