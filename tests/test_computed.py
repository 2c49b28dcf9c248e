"""Costly texts are parsed once a row, though rows are filtered by what comes out."""

from busgrid.operators.fleet import latest_positions
from busgrid.sources.feed import parse_feed_lines
from busgrid.sources.pings import normalize_pings


def times_in_plan(df, function: str) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count(function + "(")


def test_feed_lines_are_decoded_once(spark):
    # made up for the test
    lines = [('{"id":"1","lat":"28.5"}', "28.5"), ('{"id":"2","lat" : -1.50}', "-1.50"), ('{"id":"3","lat":[1, 2.0]}', '["1","2.0"]'),
             (' {"id":"4","lat":"at \\": 5"}\t', 'at ": 5'), ('{"id":"5"}{"id":"6"}', None)]
    table = spark.createDataFrame([("a", i, line) for i, (line, _) in enumerate(lines)], "file_name string, line_no long, line string").repartition(2)
    good, bad = parse_feed_lines(table)
    assert {r.line_no: r.lat for r in good.collect()} == {i: lat for i, (_, lat) in enumerate(lines) if lat}
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(4, "not_json_object")]
    # as it stands, with numbers as text, and as one member of an object
    assert times_in_plan(good, "from_json") <= 3 and times_in_plan(bad, "from_json") <= 3


def test_fix_times_are_parsed_once(spark):
    # made up for the test
    rows = [("7", "bus", "112.5", "28.5", "Mar 2, 2026 12:00:03 AM"), ("8", "bus", "0.0", "0.0", "Mar 2, 2026 12:00:04 AM"),
            ("9", "bus", "112.5", "28.5", "Mar 32, 2026 12:00:05 AM"), ("6", "bus", "1e2", "28.5", "Mar 2, 2026 12:00:06 AM")]
    messages = spark.createDataFrame(rows, "id string, gpsMonitorId string, lon string, lat string, gpsSendDate string").repartition(2)
    newest = latest_positions(normalize_pings(messages))
    assert times_in_plan(newest, "gettimestamp") == 1
    assert [tuple(r) for r in newest.collect()] == [("bus", 1772409603000, 7, 112.5, 28.5)]
