"""A plain-Python version of the GPS chain, written from the rules, for comparison.

It loops over each device's pings the simple way: sort, cut, walk the anchors
with the trip automaton, match stops, fill times. Only for small tables.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import datetime, timezone

PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]*)?$")


def vincenty(lon1, lat1, lon2, lat2):
    a = 6378137.0
    f = 1 / 298.257223563
    b = (1 - f) * a
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(100):
        sl, cl = math.sin(lam), math.cos(lam)
        sS = math.sqrt((cU2 * sl) ** 2 + (cU1 * sU2 - sU1 * cU2 * cl) ** 2)
        if sS == 0:
            return 0.0
        cS = sU1 * sU2 + cU1 * cU2 * cl
        sig = math.atan2(sS, cS)
        sA = cU1 * cU2 * sl / sS
        c2a = 1 - sA * sA
        c2m = cS - 2 * sU1 * sU2 / c2a if c2a != 0 else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sA * (sig + C * sS * (c2m + C * cS * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * sS * (c2m + B / 4 * (cS * (-1 + 2 * c2m * c2m) - B / 6 * c2m * (-3 + 4 * sS * sS) * (-3 + 4 * c2m * c2m)))
    return b * A * (sig - ds)


def cell(lon, lat, cell_m=100):
    if not (60 <= lon < 160 and 0 <= lat <= 90):
        return None
    X = int(lon - 60)
    Y = int(lat * 60 / 40)
    x = int((lon - int(lon)) / 0.125)
    y = int((lat * 60 / 40 - Y) / 0.125)
    tile = Y * 10000 + X * 100 + y * 10 + x
    south = Y * 40.0 / 60 + y * 5.0 / 60
    north = Y * 40.0 / 60 + (y + 1) * 5.0 / 60
    west = X + 60 + x * 7.5 / 60
    east = X + 60 + (x + 1) * 7.5 / 60
    nx = math.floor(vincenty(west, south, east, south) / cell_m)
    ny = math.floor(vincenty(west, south, west, north) / cell_m)
    col = int((lon - west) / ((east - west) / nx))
    row = int((lat - south) / ((north - south) / ny))
    return f"{tile}_{col}_{row}"


def parse_time(s):
    if s is None:
        return None
    try:
        t = datetime.strptime(s, "%b %d, %Y %I:%M:%S %p")
    except ValueError:
        return None
    return int(t.replace(tzinfo=timezone.utc).timestamp() * 1000)


def normalize(rows):
    out = []
    for r in rows:
        dev, lon, lat = r["gpsMonitorId"], r["lon"], r["lat"]
        if not dev or lon is None or lat is None or not PLAIN.match(lon) or not PLAIN.match(lat):
            continue
        ts = parse_time(r["gpsSendDate"])
        if ts is None:
            continue
        out.append((int(r["id"]), dev, float(lon), float(lat), ts))
    return out


def stops_table(rows):
    best = {}
    for r in rows:
        if r["lat"] is None or r["lon"] is None:
            continue
        k = (r["line_id"], r["direction"], r["seq"])
        if k not in best or r["stop_row_id"] < best[k]["stop_row_id"]:
            best[k] = r
    return list(best.values())


def vehicles_table(rows):
    v = {}
    for r in rows:
        if r["line_id"] is None:
            continue
        v[r["device_id"]] = max(v.get(r["device_id"], r["line_id"]), r["line_id"])
    return v


def routes(stops):
    r = defaultdict(list)
    for s in stops:
        r[(s["line_id"], s["direction"])].append(s)
    return {k: sorted(v, key=lambda s: s["seq"]) for k, v in r.items()}


def sessions(pings, gap_s=3600, min_pings=4):
    by_dev = defaultdict(list)
    for p in pings:
        by_dev[p[1]].append(p)
    out = {}
    for dev, ps in by_dev.items():
        if len(ps) < min_pings:
            continue
        ps.sort(key=lambda p: (p[4], p[0]))
        pieces = [[ps[0]]]
        for a, b in zip(ps, ps[1:]):
            if (b[4] - a[4]) // 1000 > gap_s:
                pieces.append([])
            pieces[-1].append(b)
        for i, piece in enumerate(pieces, 1):
            if len(piece) >= min_pings:
                out[(dev, i)] = piece
    return out


def run_chain(gps_rows, stop_rows, vehicle_rows, mode="precise", flush=False, trim=False):
    stops = stops_table(stop_rows)
    rts = routes(stops)
    veh = vehicles_table(vehicle_rows)
    # links and stop cells
    links = {}
    for (line, d), lst in rts.items():
        for a, b in zip(lst, lst[1:]):
            ca, cb = cell(a["lon"], a["lat"]), cell(b["lon"], b["lat"])
            if ca is None or cb is None:
                continue
            links.setdefault(line, set()).update([ca, cb])
    term = {}
    for (line, d), lst in rts.items():
        if d == 1:
            continue
        if line not in term or d < term[line][0]:
            term[line] = (d, lst[-1]["lon"], lst[-1]["lat"])
    sess = sessions(normalize(gps_rows))
    trips = []
    for (dev, sno), ps in sess.items():
        line = veh.get(dev)
        if line is None or line == "-1" or line not in links:
            continue
        tagged = []
        for i, p in enumerate(ps, 1):
            c = cell(p[2], p[3])
            tagged.append((i, p, c if c in links[line] else None))
        anchors = []
        prev = None
        for i, p, sc in tagged:
            if sc is None:
                continue
            if sc != prev:
                anchors.append((i, p))
            prev = sc
        if line not in term:
            continue
        tl, tlat = term[line][1], term[line][2]
        dist = [vincenty(p[2], p[3], tl, tlat) for _, p in anchors]
        n = len(anchors)

        def heading(j):  # 1-based
            d0, d1, d2 = dist[j - 1], dist[j], dist[j + 1]
            if d0 > d1 > d2:
                return 0
            if d0 < d1 < d2:
                return 1
            return 2
        j, start, direction = 1, 1, None
        emitted = []
        while j + 2 <= n:
            h = heading(j)
            if h in (0, 1):
                if direction is None:
                    direction, start, j = h, j + 1, j + 1
                elif h == direction:
                    j += 1
                else:
                    direction, j = h, j + 2
            else:
                if direction is not None:
                    emitted.append((direction, start, j + 2))
                    start = j + 2
                    j = j + 1 if mode == "sliding" else j + 2
                else:
                    if mode == "sliding":
                        j += 1
                    else:
                        start, j = j + 2, j + 2
        if flush and direction is not None and start <= n:
            emitted.append((direction, start, n))
        for tno, (d, a, b) in enumerate(emitted, 1):
            lo, hi = anchors[a - 1][0], anchors[b - 1][0]
            rows = [(i, p, sc) for i, p, sc in tagged if lo <= i <= hi]
            trips.append(dict(dev=dev, sess=sno, trip=tno, line=line, direction=d, rows=rows))
    kept = [t for t in trips if sum(1 for r in t["rows"] if r[2] is not None) >= 2]

    def match(t, rd, trim):
        lst = rts[(t["line"], rd)]
        cellmap = {}
        for s in lst:
            c = cell(s["lon"], s["lat"])
            if c is not None and (c not in cellmap or s["seq"] > cellmap[c]["seq"]):
                cellmap[c] = s
        names = {s["seq"]: s["stop_name"] for s in lst}
        hits = [(p[4], cellmap[cell(p[2], p[3])]) for i, p, sc in t["rows"] if cell(p[2], p[3]) in cellmap]
        visits = []
        for ts, s in hits:
            if visits and visits[-1][1]["stop_name"] == s["stop_name"]:
                visits[-1] = (ts, s)
            else:
                visits.append((ts, s))
        m = len(visits)
        if m == 0:
            return None
        for i in range(1, m - 1):
            if visits[i][1]["seq"] <= visits[i - 1][1]["seq"]:
                return None
        removed = None
        if m >= 2 and visits[-1][1]["seq"] <= visits[-2][1]["seq"]:
            removed = m - 1 if trim else m - 2
        tl = []
        for i, (ts, s) in enumerate(visits):
            if i == removed:
                continue
            tl.append((s["seq"], s["stop_name"], ts, "observed"))
            if i + 1 < m:
                k = visits[i + 1][1]["seq"] - s["seq"]
                if k > 1:
                    step = (visits[i + 1][0] - ts) // k
                    if step // 1000 < 600:
                        for jj in range(1, k):
                            if s["seq"] + jj in names:
                                tl.append((s["seq"] + jj, names[s["seq"] + jj], ts + jj * step, "interpolated"))
        if len(tl) >= 2:
            g = tl[1][2] - tl[0][2]
            if g // 1000 < 600:
                head = [(q, names[q], tl[0][2] - (tl[0][0] - q) * g, "extrapolated")
                        for q in range(1, tl[0][0]) if q in names]
                gt = tl[-1][2] - tl[-2][2]
                tl = head + tl
            else:
                gt = tl[-1][2] - tl[-2][2]
            if gt // 1000 < 600:
                last = tl[-1]
                tl = tl + [(q, names[q], last[2] + (q - last[0]) * gt, "extrapolated")
                           for q in range(last[0] + 1, lst[-1]["seq"] + 1) if q in names]
        return tl

    timelines = {}
    outcomes = {}
    for t in kept:
        own = (t["line"], t["direction"]) in rts
        key = (t["dev"], t["sess"], t["trip"])
        rank = None
        if own:
            res = match(t, t["direction"], trim)
            rank = 1 if res is not None else None
            if res is None and (t["line"], 1 - t["direction"]) in rts:
                res = match(t, 1 - t["direction"], trim)
                rank = 2 if res is not None else None
        elif (t["line"], 2) in rts:
            res = match(t, 2, trim)
            rank = 1 if res is not None else None
        else:
            res = None
        outcomes[key] = (t["line"], rank)
        if res is not None:
            timelines[key] = (t["line"], res)
    runs = []
    for key, (line, tl) in timelines.items():
        for pos, (a, b) in enumerate(zip(tl, tl[1:]), 1):
            if b[0] == a[0] + 1:
                runs.append(dict(key=key, pos=pos, line=line, f=a[1], fms=a[2], t=b[1], tms=b[2]))
    return dict(trips=trips, kept=kept, timelines=timelines, runs=runs, outcomes=outcomes)


def date_of(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).strftime("%Y/%m/%d")


def hour_of(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).hour


def arrivals(runs):
    by_trip = defaultdict(list)
    for r in runs:
        by_trip[r["key"]].append(r)
    out = []
    for key, rs in by_trip.items():
        rs.sort(key=lambda r: (r["tms"], r["pos"]))
        prev = None
        for r in rs:
            if prev is None or prev["t"] != r["f"]:
                out.append((r["line"], prev["f"] if prev else "", r["f"], r["fms"]))
            out.append((r["line"], r["f"], r["t"], r["tms"]))
            prev = r
    return out


def headways(arr, by_day=False):
    g = defaultdict(list)
    for line, s, e, ms in arr:
        g[(line, s, e) + ((date_of(ms),) if by_day else ())].append(ms)
    out = []
    for k, ts in g.items():
        if len(ts) < 3:
            continue
        ts.sort()
        for a, b in zip(ts, ts[1:]):
            out.append((k[0], k[1], k[2], str(a), b - a, date_of(a)))
    return out


def delay_rates(runs, factor=1.5):
    base = {}
    for r in runs:
        k = (r["line"], r["f"], r["t"])
        base[k] = min(base.get(k, r["tms"] - r["fms"]), r["tms"] - r["fms"])
    g = defaultdict(list)
    for r in runs:
        g[(r["line"], r["f"], r["t"], hour_of(r["tms"]))].append(r)
    out = []
    for (line, f, t, h), rs in g.items():
        b = base[(line, f, t)]
        travel = [r["tms"] - r["fms"] for r in rs]
        late = sum(1 for x in travel if x > b * factor)
        out.append((line, f, t, b, sum(travel) // len(rs), h, date_of(max(r["tms"] for r in rs)), len(rs),
                    late / len(rs)))
    return out
