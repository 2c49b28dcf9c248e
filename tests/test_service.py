"""Service reports on small tables. All rows are made up for the tests."""

import datetime as dt

import pytest

from busgrid.operators import service

HOUR = 3_600_000
TRIP = "device_id string, session_no int, trip_no int, line_id string, route_direction int, "


def stops(spark):
    # 0.01 degrees of latitude at the equator are 1105.743 m
    rows = [("L", 0, i + 1, f"S{i + 1}", 120.0, 0.01 * i) for i in range(3)]
    return spark.createDataFrame(rows, "line_id string, direction int, seq int, stop_name string, lon double, lat double")


def test_late_messages_count_once_at_their_first_arrival(spark):
    fix = dt.datetime(2025, 3, 4, 23, 59, tzinfo=dt.UTC)

    def after(**kw):
        return fix + dt.timedelta(**kw)

    ms = int(fix.timestamp() * 1000)
    rows = [(1, "a", ms, after(seconds=300)), (2, "a", ms, after(seconds=300, microseconds=1)),
            (3, "a", ms, after(hours=2)), (3, "a", ms, after(seconds=1)), (3, "a", ms, None),
            (4, "b", ms, after(seconds=-9)), (5, "b", ms, None), (6, "b", ms + 60_000, after(hours=1))]
    pings = spark.createDataFrame([(i, d, 1.0, 2.0, t, r) for i, d, t, r in rows],
                                  "ping_id long, device_id string, lon double, lat double, ts_ms long, received_at timestamp")
    day = fix.date()
    assert {tuple(r) for r in service.late_arrivals(pings).collect()} == {
        (day, "a", 3, 1), (day, "b", 2, 0), (day + dt.timedelta(days=1), "b", 1, 1)}
    assert service.late_arrivals(pings.limit(0)).collect() == []


def test_dwell_spans_all_hits_of_a_visit(spark):
    seen = [("A", 0), ("A", 20), ("A", 50), ("B", 60), ("A", 70), ("A", 75)]
    hits = spark.createDataFrame([("d", 1, 1, "L", 0, 1, 1, n, s, 1000 * t) for n, (s, t) in enumerate(seen)],
                                 TRIP + "rank int, seq int, ping_no int, stop_name string, ts_ms long")
    dwells = service.stop_dwells(hits)
    assert [(r.stop_name, r.dwell_ms) for r in dwells.orderBy("ts_ms").collect()] == [("A", 50_000), ("B", 0), ("A", 5000)]
    assert [tuple(r) for r in service.dwell_times(dwells).collect()] == [("L", 0, 3, pytest.approx(55_000 / 3), 50_000)]


def test_mean_speed_is_distance_over_time(spark):
    rows = [("d", 1, 1, "L", 0, 1, "S1", "S2", HOUR, t) for t in (60_000, 120_000, 0)]
    runs = spark.createDataFrame(rows, TRIP + "seq int, from_stop string, to_stop string, to_ms long, travel_ms long")
    (r,) = service.link_speeds(runs, stops(spark)).collect()
    assert (r.from_stop, r.to_stop, r.hour, r.n_runs) == ("S1", "S2", 1, 2)
    km = 1.105743
    assert r.mean_kmh == pytest.approx(2 * km / 0.05, rel=1e-5)
    assert (r.p10_kmh, r.p90_kmh) == (pytest.approx(km * 30, rel=1e-5), pytest.approx(km * 60, rel=1e-5))


def test_full_rides_by_exact_rank(spark):
    rows = []
    for trip, minutes in enumerate((10, 20, 30, 40)):
        last = "observed" if trip else "extrapolated"
        rows += [("d", 1, trip, "L", 0, 1, 1, HOUR, "observed"), ("d", 1, trip, "L", 0, 2, 3, HOUR + minutes * 60_000, last)]
    rows += [("d", 1, 9, "L", 0, 1, 1, HOUR, "observed"), ("d", 1, 9, "L", 0, 2, 2, 2 * HOUR, "observed")]  # ends early
    timelines = spark.createDataFrame(rows, TRIP + "pos int, seq int, ts_ms long, origin string")
    assert [tuple(r) for r in service.running_times(timelines, stops(spark)).collect()] == [
        ("L", 0, 1, 4, 3, 600_000, 1_200_000, 2_400_000)]
