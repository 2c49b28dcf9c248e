"""Snapping and terminus distance on whole small tables, against plain Python."""

import os
from collections import defaultdict

from busgrid.operators import spatial
from busgrid.plans import tables
from tests import brute


def test_snap_to_links_matches_a_direct_search(spark, data_root):
    c = tables.chain(spark, os.path.join(data_root, "sf0.001"))
    got = spatial.snap_to_links(c.line_sessions, c.lookups.stops).collect()
    by_route = defaultdict(list)
    for s in c.lookups.stops.collect():
        by_route[(s.line_id, s.direction)].append(s)
    segs = defaultdict(list)
    for (line, d), lst in by_route.items():
        lst.sort(key=lambda s: s.seq)
        segs[line] += [(d, a.seq, a.stop_name, b.stop_name, a.lon, a.lat, b.lon, b.lat) for a, b in zip(lst, lst[1:])]
    pings = {(r.device_id, r.session_no, r.ping_no): (r.line_id, r.lon, r.lat) for r in c.line_sessions.collect()}
    assert got
    for r in got:
        line, px, py = pings[(r.device_id, r.session_no, r.ping_no)]
        best = None
        for d, seq, f, t, ax, ay, bx, by in segs[line]:
            dx, dy = bx - ax, by - ay
            l2 = dx * dx + dy * dy
            u = 0.0 if l2 == 0 else min(max(((px - ax) * dx + (py - ay) * dy) / l2, 0.0), 1.0)
            x, y = ax + u * dx, ay + u * dy
            key = ((x - px) ** 2 + (y - py) ** 2, -d, -seq)
            if best is None or key < best[0]:
                best = (key, f, t, x, y)
        assert (r.from_stop, r.to_stop, r.snap_lon, r.snap_lat) == best[1:]


def test_terminus_distance_matches_vincenty(spark, data_root):
    c = tables.chain(spark, os.path.join(data_root, "sf0.001"))
    term = {r.line_id: (r.last_lon, r.last_lat) for r in c.lookups.terminus.collect()}
    rows = c.terminus_distance.collect()
    assert rows
    for r in rows:
        tl, ta = term[r.line_id]
        assert abs(r.dist_m - brute.vincenty(r.lon, r.lat, tl, ta)) < 1e-3
