"""Driven lines, the delay trend and live positions against plain Python."""

import os
from collections import defaultdict

import pytest

from busgrid.operators import reports
from busgrid.plans import tables
from tests import brute


def table(spark, data_root, folder, name):
    return spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_driven_lines(spark, data_root, folder):
    path, seen = os.path.join(data_root, folder), defaultdict(set)
    for r in tables.sessionize(spark, path).select("device_id", "lon", "lat").distinct().collect():
        seen[r.device_id].add(brute.cell(r.lon, r.lat))
    cells, want = defaultdict(set), set()
    for r in tables.line_stop_cells(spark, path).collect():
        cells[r.line_id].add(r.cell_id)
    registered = {r.device_id: r.line_id for r in tables.read_vehicles(spark, path).collect()}
    for device, where in seen.items():
        own = registered.get(device)
        scores = {line: len(where & c) for line, c in cells.items() if where & c}
        line = min(scores, key=lambda x: (-scores[x], x != own, x), default=None)
        want.add((device, own, scores.get(own, 0), line, scores.get(line, 0), line is not None and line == own))
    rows = tables.infer_vehicle_lines(spark, path).select("device_id", "registered_line", "registered_cells", "driven_line", "driven_cells", "agrees").collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want and any(r.agrees for r in rows)


def test_delay_trend_looks_back_only(spark):
    schema = "buslineno string, startstop string, endstop string, stdtime long, avgtime long, curtime int, curdate string, count int, rate double"
    rows = [("1", "A", "B", 1, 1, 7, "2026/03/01", 2, 0.5), ("1", "A", "B", 1, 1, 8, "2026/03/01", 6, 0.0), ("1", "A", "B", 1, 1, 8, "2026/03/01", 6, 0.0),
            ("1", "A", "B", 1, 1, 7, "2026/03/02", 1, 1.0), ("1", "A", "b", 1, 1, 7, "2026/03/02", 0, 0.0)]
    trend = lambda rows: {tuple(r) for r in reports.delay_trend(spark.createDataFrame(rows, schema)).drop("buslineno", "startstop").collect()}
    want = {("B", "2026/03/01", 8, 0.125, 0, None), ("B", "2026/03/02", 1, 1.0, 8, 0.125), ("b", "2026/03/02", 0, None, 0, None)}
    assert trend(rows) == want
    assert trend([*rows, ("1", "A", "B", 1, 1, 7, "2026/03/03", 9, 0.25)]) == want | {("B", "2026/03/03", 9, 0.25, 9, 2 / 9)}


def run_with_restarts(spark, gps, job, folder):
    """Feeds gps to a streaming job that ends and starts again several times, and runs its last batch twice."""
    gps.write.parquet(str(folder / "all"))
    files = sorted(f for f in os.listdir(folder / "all") if f.endswith(".parquet"))
    (folder / "landing").mkdir()
    live, checkpoint = str(folder / "live"), str(folder / "checkpoint")
    for some in (files[:2], files[2:3], [], files[3:]):
        for name in some:
            os.link(folder / "all" / name, folder / "landing" / name)
        stream = spark.readStream.schema(gps.schema).option("maxFilesPerTrigger", 1).parquet(str(folder / "landing"))
        job(stream, live, checkpoint).awaitTermination()
    # a last batch that failed before its end was noted runs again
    last = max(os.listdir(folder / "checkpoint" / "commits"), key=lambda f: int(f) if f.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        os.remove(folder / "checkpoint" / "commits" / name)
    job(stream, live, checkpoint).awaitTermination()
    return live
