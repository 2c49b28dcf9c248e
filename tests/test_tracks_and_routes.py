"""Ordered tracks, resampled tracks, routes and links on whole small tables, against plain Python."""

import os
from collections import defaultdict
from itertools import pairwise

import pytest

from busgrid.operators import tracks
from busgrid.plans import tables
from tests import brute


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def resampled(track):
    """The pings (ping_id, lon, lat, ts_ms) of a track in order, with the points between them."""
    for no, (ping, after) in enumerate(pairwise([*track, None]), 1):
        yield (no, 0, *ping)
        gap = (after[3] - ping[3]) // 1000 if after else 0
        n = gap // 5 if gap >= 5 else 0
        for k in range(1, n + 1):
            lon, lat = (ping[i] + k / (n + 1) * (after[i] - ping[i]) for i in (1, 2))
            yield (no, k, None, lon, lat, ping[3] + k * (gap // (n + 1)) * 1000)


def test_order_tracks(spark, folder):
    by_device, want = defaultdict(list), []
    for ping_id, device, lon, lat, ts in brute.normalize(r.asDict() for r in tables.table(spark, folder, "bus_gps").collect()):
        by_device[device].append((ts, ping_id, lon, lat))
    for device, pings in by_device.items():
        if len(pings) >= 4:
            want += [(device, no, i, lon, lat, ts) for no, (ts, i, lon, lat) in enumerate(sorted(pings), 1)]
    rows = list(map(tuple, tables.order_tracks(spark, folder).collect()))
    # pings equal in time and id may stand either way round
    assert sorted(r[:3] + r[5:] for r in rows) == sorted(r[:3] + r[5:] for r in want) and len(rows) > 100
    assert sorted(r[:1] + r[2:] for r in rows) == sorted(r[:1] + r[2:] for r in want)


def test_resample_fills_gaps_of_any_length(spark):
    times = (0, 4000, 9000, 21_999, 21_999, 86_400_000, 90_000_500)  # made up for the test
    track = [(i, 120.0 + i / 100, 30.0 - i / 200, t) for i, t in enumerate(times)]
    rows = [("a", no, *ping) for no, ping in enumerate(track, 1)] + [("b", 1, 7, 1.0, 2.0, 5)]
    pings = spark.createDataFrame(rows, "device_id string, ping_no int, ping_id long, lon double, lat double, ts_ms long")
    got = {tuple(r) for r in tracks.resample_tracks(pings).collect()}
    want = list(resampled(track))
    assert len(want) > 3 * tracks.POINTS_AT_ONCE and len(got) == len(want) + 1 and ("b", 1, 0, 7, 1.0, 2.0, 5) in got
    by_key = {(no, k): rest for device, no, k, *rest in got if device == "a"}
    for no, k, ping_id, lon, lat, ts in want:
        assert by_key[no, k] == [ping_id, pytest.approx(lon), pytest.approx(lat), ts]


def test_routes_and_links(spark, folder):
    routes = brute.routes(brute.stops_table([r.asDict() for r in tables.table(spark, folder, "bus_stops").collect()]))
    got = {(r.line_id, r.direction): (r.n_stops, [tuple(s) for s in r.stops]) for r in tables.route_stops(spark, folder).collect()}
    assert got == {k: (len(stops), [(s["seq"], s["stop_name"], s["lon"], s["lat"]) for s in stops]) for k, stops in routes.items()}
    links = {}
    for (line, _), stops in sorted(routes.items(), key=lambda r: r[0][1]):  # the greatest direction, then seq, names a link
        for a, b in pairwise(stops):
            ends = [brute.cell(s["lon"], s["lat"]) for s in (a, b)]
            if None not in ends:
                links[line, *ends] = a["stop_name"], b["stop_name"]
    rows = tables.stop_links(spark, folder).collect()
    assert {(r.line_id, r.from_cell, r.to_cell): (r.from_stop, r.to_stop) for r in rows} == links and len(rows) == len(links) > 10
