"""Forecasts of link times: what they may depend on, and that they beat the link's mean."""

import os
from statistics import fmean

from pyspark.sql import functions as F

from busgrid.operators import forecast, matching
from busgrid.plans import tables

DAY = 86_400_000
SCHEMA = "device_id string, session_no int, trip_no int, pos int, line_id string, from_stop string, to_stop string, from_ms long, to_ms long, travel_ms long"


def made_up_runs(slow=1):
    """Two days of invented runs; the evening takes twice as long, and the last day has a new link and a new line."""
    rows = []
    for day in (0, 1):
        for hour in (9, 12, 18):
            for i in range(40):
                start, time = day * DAY + hour * 3_600_000 + i * 60_000, (100_000 + i % 5 * 1000) * (2 if hour == 18 else 1) * (slow if day else 1)
                rows.append((f"d{i}", day, hour, i, "1", "A", "B", start, start + time, time))
    for line, stop in (("1", "new"), ("9", "A")):
        rows.append(("x", 1, 1, 1, line, stop, "B", DAY + 12 * 3_600_000, DAY + 12 * 3_600_000 + 5000 * slow, 5000 * slow))
    return rows


def test_forecasts_follow_from_earlier_days(spark):
    found = lambda rows: {tuple(r)[:8]: r.predicted_ms for r in forecast.forecast_last_day(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = found(made_up_runs())
    assert len(first) == 122 and first == found(made_up_runs(slow=3))
    assert {k[2] for k, v in first.items() if 150_000 < v < 210_000} == {18}
    assert all(90_000 < v < 130_000 for k, v in first.items() if k[2] != 18)
    assert not found([r for r in made_up_runs() if r[7] >= DAY]) and not found([])


def test_forecasts_beat_the_link_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = tables.predict_link_times(spark, folder).collect()
    assert len(rows) > 1000 and all(0 < r.predicted_ms < float("inf") for r in rows)
    first_ms = min(r.from_ms for r in rows) // DAY * DAY
    link = ["line_id", "from_stop", "to_stop"]
    earlier = matching.link_runs(tables.chain(spark, folder).timelines, observed_only=True).where(F.col("to_ms") < first_ms)
    means = {tuple(r)[:3]: r.m for r in earlier.groupBy(*link).agg(F.avg("travel_ms").alias("m")).collect()}
    overall = earlier.agg(F.avg("travel_ms")).first()[0]
    error = lambda guess: fmean(abs(guess(r) - r.travel_ms) for r in rows)
    ours, plain = error(lambda r: r.predicted_ms), error(lambda r: means.get((r.line_id, r.from_stop, r.to_stop), overall))
    print(ours, plain)
    assert ours < 0.97 * plain
