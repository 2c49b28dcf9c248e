"""The Spark chain against the plain-Python version on whole small tables."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from busgrid.operators import reports
from busgrid.plans import tables
from busgrid.plans.storage import table_path
from tests import brute


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    expected = brute.run_chain(_rows(folder, "bus_gps"), _rows(folder, "bus_stops"), _rows(folder, "bus_vehicles"))
    return spark, folder, expected


def _round(rows):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_trips(case):
    spark, folder, exp = case
    got = tables.split_trips(spark, folder).select("device_id", "session_no", "trip_no", "ping_no", "direction")
    want = [(t["dev"], t["sess"], t["trip"], i, t["direction"]) for t in exp["trips"] for i, _, _ in t["rows"]]
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)


def test_timelines(case):
    spark, folder, exp = case
    got = tables.match_trips(spark, folder).select("device_id", "session_no", "trip_no", "pos", "seq",
                                                   "stop_name", "ts_ms", "origin")
    want = [(k[0], k[1], k[2], pos, s, n, ts, o) for k, (_, tl) in exp["timelines"].items()
            for pos, (s, n, ts, o) in enumerate(tl, 1)]
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)


def test_headways(case):
    spark, folder, exp = case
    got = tables.headways(spark, folder).select(*reports.HEADWAY_COLUMNS).collect()
    want = brute.headways(brute.arrivals(exp["runs"]))
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_headways_by_day(case):
    spark, folder, exp = case
    got = tables.headways_by_day(spark, folder).collect()
    want = brute.headways(brute.arrivals(exp["runs"]), by_day=True)
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_delay_rates(case):
    spark, folder, exp = case
    got = tables.delay_rates(spark, folder).select(*reports.DELAY_COLUMNS).collect()
    assert _round(got) == _round(brute.delay_rates(exp["runs"]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_date_equals_a_run_of_its_own(spark, data_root, scale):
    folder, by_date = os.path.join(data_root, scale), defaultdict(list)
    for message in _rows(folder, "bus_gps"):
        for ping in brute.normalize([message]):
            by_date[brute.date_of(ping[4])].append(message)
    rates, waits = [], []
    for day, messages in by_date.items():
        runs = brute.run_chain(messages, _rows(folder, "bus_stops"), _rows(folder, "bus_vehicles"))["runs"]
        rates += [(*r[:6], day, *r[7:]) for r in brute.delay_rates(runs)]
        waits += [(*r[:5], day) for r in brute.headways(brute.arrivals(runs))]
    got = tables.multi_day_reports(spark, folder).select(*reports.DELAY_COLUMNS).collect()
    assert rates and _round(got) == _round(rates)
    stored = spark.read.schema(tables.WAITTIME_SCHEMA).parquet(table_path(spark, "multi_day_reports", "waittime"))
    assert _round(stored.where(F.col("curdate").isin(*by_date)).select(*reports.HEADWAY_COLUMNS).collect()) == _round(waits)


@pytest.mark.parametrize("variant", [dict(mode="sliding"), dict(flush=True), dict(trim=True)])
def test_variants(spark, data_root, variant):
    folder = os.path.join(data_root, "sf0.001")
    exp = brute.run_chain(_rows(folder, "bus_gps"), _rows(folder, "bus_stops"), _rows(folder, "bus_vehicles"),
                          **variant)
    kw = {"sliding": dict(split_mode="sliding"), "flush": dict(flush_tail=True), "trim": dict(trim_overshoot=True)}
    key = next(iter(variant)) if "mode" not in variant else "sliding"
    c = tables.chain(spark, folder, **kw[key])
    got = c.trips.select("device_id", "session_no", "trip_no", "ping_no", "direction")
    want = [(t["dev"], t["sess"], t["trip"], i, t["direction"]) for t in exp["trips"] for i, _, _ in t["rows"]]
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)
    got_t = c.timelines.select("device_id", "session_no", "trip_no", "pos", "seq", "stop_name", "ts_ms", "origin")
    want_t = [(k[0], k[1], k[2], pos, s, n, ts, o) for k, (_, tl) in exp["timelines"].items()
              for pos, (s, n, ts, o) in enumerate(tl, 1)]
    assert Counter(tuple(r) for r in got_t.collect()) == Counter(want_t)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_session_summary_and_unknown_devices(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    gps, stops_rows, veh_rows = _rows(folder, "bus_gps"), _rows(folder, "bus_stops"), _rows(folder, "bus_vehicles")
    sess = brute.sessions(brute.normalize(gps))
    veh = brute.vehicles_table(veh_rows)
    want = [(d, s, len(ps), min(p[4] for p in ps), max(p[4] for p in ps), veh.get(d)) for (d, s), ps in sess.items()]
    got = tables.session_summary(spark, folder).collect()
    assert Counter(tuple(r) for r in got) == Counter(want)

    rts = brute.routes(brute.stops_table(stops_rows))
    cells, term = set(), set()
    for (line, d), lst in rts.items():
        if any(brute.cell(a["lon"], a["lat"]) and brute.cell(b["lon"], b["lat"]) for a, b in zip(lst, lst[1:])):
            cells.add(line)
        if d != 1:
            term.add(line)
    per_dev = {}
    for (dev, _), ps in sess.items():
        line = veh.get(dev)
        reason = ("unregistered" if line is None else "no_line" if line == "-1"
                  else "line_without_stop_cells" if line not in cells
                  else "line_without_terminus" if line not in term else None)
        if reason:
            n_s, n_p = per_dev.get(dev, (reason, line, 0, 0))[2:]
            per_dev[dev] = (reason, line, n_s + 1, n_p + len(ps))
    want_u = [(d, r, line, n_s, n_p) for d, (r, line, n_s, n_p) in per_dev.items()]
    got_u = tables.unknown_devices(spark, folder).collect()
    assert Counter(tuple(r) for r in got_u) == Counter(want_u)


def test_match_success_summary(case):
    spark, folder, exp = case
    with_links = {r["key"] for r in exp["runs"]}
    per_line = {}
    for key, (line, rank) in exp["outcomes"].items():
        n = per_line.setdefault(line, [0, 0, 0, 0, 0])
        n[0] += 1
        n[1 if rank == 1 else 2 if rank == 2 else 3] += 1
        n[4] += 1 if rank is not None and key in with_links else 0
    want = [(line, *n) for line, n in per_line.items()]
    got = tables.match_success_summary(spark, folder).collect()
    assert Counter(tuple(r) for r in got) == Counter(want)
