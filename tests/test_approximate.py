"""The approximate reports stay within their stated error."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from busgrid.plans import tables


def test_devices_per_line_hour_within_ten_percent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = tables.approx_devices_per_line_hour(spark, folder)
    c = tables.chain(spark, folder)
    from busgrid.functions.timecols import hour_of_day, service_date
    exact = (c.line_sessions.select("line_id", "device_id", service_date(F.col("ts_ms"), "UTC").alias("service_date"),
                                    hour_of_day(F.col("ts_ms"), "UTC").alias("hour"))
             .groupBy("line_id", "service_date", "hour")
             .agg(F.count("*").alias("n"), F.countDistinct("device_id").alias("d")))
    rows = got.join(exact, ["line_id", "service_date", "hour"], "full").collect()
    assert rows
    for r in rows:
        assert r.n_pings == r.n
        assert abs(r.approx_devices - r.d) <= max(1, math.ceil(0.1 * r.d))


def test_headway_quantile_ranks(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    waits = defaultdict(list)
    for r in tables.headways(spark, folder).collect():
        waits[(r.buslineno, r.startstop, r.endstop)].append(r.wtime)
    got = tables.headway_quantiles_approx(spark, folder).collect()
    assert got
    for r in got:
        vals = sorted(waits[(r.buslineno, r.startstop, r.endstop)])
        n = len(vals)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
