"""Mileage, bunched buses and connections on whole small tables, against plain Python."""

import heapq
import os
from collections import defaultdict
from datetime import UTC, datetime
from itertools import combinations, pairwise

import pytest

from busgrid.operators import journeys, reports, service
from busgrid.operators.trips import trip_summary
from busgrid.plans import tables
from busgrid.plans.storage import new_run_id, stage
from tests import brute


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def chain(request, spark, data_root):
    return tables.chain(spark, os.path.join(data_root, request.param))


def test_mileage(chain):
    trips, tracks, want = defaultdict(list), defaultdict(dict), defaultdict(lambda: [0.0, 0.0, 0])
    for t in trip_summary(chain.kept_trips).collect():
        trips[t.device_id, t.session_no].append((t.start_ms, t.end_ms))
    for r in chain.sessions.collect():
        if brute.cell(r.lon, r.lat) is not None:
            track = tracks[r.device_id, r.session_no]
            track[r.ts_ms] = min(track.get(r.ts_ms, (1 << 62,)), (r.ping_id, r.lon, r.lat))
    for session, track in tracks.items():
        times = sorted(track)
        for a, b in pairwise([*times, None]):
            day = want[datetime.fromtimestamp(a / 1000, UTC).date(), session[0]]
            if b is None:
                continue
            km = brute.vincenty(*track[a][1:], *track[b][1:]) / 1000
            if km > 120 * (b - a) / 3_600_000:
                day[2] += 1
            else:
                day[0] += km
                day[1] += km * any(s <= a and b <= e for s, e in trips[session])
    got = {(r.service_date, r.device_id): [r.total_km, r.service_km, r.n_jumps]
           for r in service.vehicle_mileage(chain.sessions, trip_summary(chain.kept_trips)).collect()}
    assert got.keys() == want.keys() and any(0 < s < t for t, s, _ in got.values())
    for key, row in got.items():
        assert row == pytest.approx(want[key], abs=1e-5)


def bunched(rows):
    """(route, leader, follower, first and last stop, number of stops, start, least gap) of every pair of trips."""
    times = defaultdict(lambda: defaultdict(int))
    for r in rows:
        trip = times[r.line_id, r.route_direction, (r.device_id, r.session_no, r.trip_no)]
        trip[r.seq] = max(trip[r.seq], r.ts_ms)
    for (line, way, a), (line2, way2, b) in combinations(times, 2):
        one, other = times[line, way, a], times[line2, way2, b]
        near = sorted(s for s in one.keys() & other.keys() if abs(one[s] - other[s]) <= 120_000)
        if (line, way) == (line2, way2) and a[0] != b[0] and near:
            (start, lead), (_, follow) = sorted([(one[near[0]], a), (other[near[0]], b)])
            yield (line, way, *lead, *follow, near[0], near[-1], len(near), start, min(abs(one[s] - other[s]) for s in near))


def test_bunched_trips(chain):
    got = list(map(tuple, service.bunched_trips(chain.timelines).collect()))
    assert sorted(got) == sorted(bunched(chain.timelines.collect()))


def test_a_bunch_that_begins_after_the_first_stop(spark):
    times = {"a": (0, 300, 500), "b": (200, 390, 560), "c": (200, 1390, 1560)}  # made up for the test
    rows = [(d, 1, 1, "L", 0, seq, 1000 * t) for d, ts in times.items() for seq, t in enumerate(ts, 1)]
    timelines = spark.createDataFrame(rows, "device_id string, session_no int, trip_no int, line_id string, route_direction int, seq int, ts_ms long")
    got = {tuple(r) for r in service.bunched_trips(timelines).collect()}
    assert got == {("L", 0, "a", 1, 1, "b", 1, 1, 2, 3, 2, 300_000, 60_000), ("L", 0, "b", 1, 1, "c", 1, 1, 1, 1, 1, 200_000, 0)}
    assert got == set(bunched(timelines.collect()))


def shortest(links):
    """Least (changes, ride) from each stop to each other, by a search over (stop, line)."""
    out = defaultdict(list)
    for line, a, b, ms in links:
        out[a].append((line, b, ms))
    found = {}
    for start in list(out):
        heap, done = [(0, 0, start, "")], set()
        while heap:
            changes, ride, stop, line = heapq.heappop(heap)
            if (stop, line) in done:
                continue
            done.add((stop, line))
            if stop != start:
                found.setdefault((start, stop), (changes, ride))
            for other, to, ms in out[stop]:
                heapq.heappush(heap, (changes + (line not in ("", other)), ride + ms, to, other))
    return found


def connections(links):
    run_id = new_run_id()
    rows = journeys.fastest_connections(links, lambda df, name: stage(df, name, run_id)).collect()
    got = {(r.from_stop, r.to_stop): (r.n_changes, r.ride_ms) for r in rows}
    assert len(got) == len(rows)
    return got


def test_fastest_connections(chain):
    links = reports.link_baselines(chain.runs).select(*reports.LINK, "stdtime")
    assert connections(links) == shortest(links.collect())


def test_connections_with_changes(spark):
    # made up for the test: fewer changes go before a faster ride, lines may run in circles
    links = [("1", "A", "B", 60), ("1", "B", "C", 300), ("2", "B", "C", 100), ("2", "C", "D", 5), ("3", "D", "A", 7), ("3", "A", "D", 9),
             ("4", "D", "E", 1), ("4", "E", "E", 1), ("4", "E", "D", 1), ("5", "X", "Y", 1)]
    schema = "line_id string, from_stop string, to_stop string, stdtime long"
    got = connections(spark.createDataFrame(links, schema))
    assert got == shortest(links) and got["A", "C"] == (0, 360) and max(got.values())[0] == 2
    assert connections(spark.createDataFrame([], schema)) == {}
