"""Feed files read in splits: every line keeps its file and its number."""

import json

import pytest

from busgrid.plans import tables
from busgrid.plans.storage import table_path


@pytest.fixture
def feed(tmp_path):
    """Made-up feed files with all line ends, byte-order marks, blank lines and odd names."""
    row = lambda i: json.dumps({"id": str(i), "lat": "28.2", "location": "é中" * (i % 40)}, ensure_ascii=False)
    files = {
        "day/20260304/a b+c%20.json": ("".join(row(i) + "\n" for i in range(3000)), "\n"),
        "day/20260304/crlf.json": ("\r\n".join([row(1), "", "no json", row(2), *map(row, range(3, 2000))]), "\r\n"),
        "cr.json": ("\r".join([row(1), row(2), "", row(3)]) + "\r", "\r"),
        "mark.json": ("﻿" + row(7) + "\n﻿" + row(8) + "\n" + row(9), "\n"),
        "empty.json": ("", "\n"),
    }
    for name, (text, _) in files.items():
        path = tmp_path / "feed" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "feed"), files


@pytest.mark.parametrize("split", ["128m", "3000"])
def test_lines_keep_their_numbers(spark, feed, split):
    folder, files = feed
    good, bad = set(), set()
    for name, (text, end) in files.items():
        for i, line in enumerate(text.removeprefix("﻿").split(end), 1):
            if line.startswith("{"):
                good.add((name, i, json.loads(line)["id"], json.loads(line)["location"]))
            elif line or i < len(text.split(end)):
                bad.add((name, i, "byte_order_mark" if line[:1] == "﻿" else "not_json_object" if line else "blank"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = tables.feed_messages(spark, folder).select("file_name", "line_no", "id", "location").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(good) and set(map(tuple, rows)) == good
    assert {tuple(r) for r in spark.read.parquet(table_path(spark, "rejected_feed_file_lines")).collect()} == bad
