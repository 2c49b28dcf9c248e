"""Stored tables: each run replaces exactly what it recomputes and returns its own rows."""

import os
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from busgrid.plans import tables
from busgrid.plans.storage import table_path
from busgrid.sources import sinks
from busgrid.sources.pings import normalize_pings


def rows(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def copy_with(spark, data_root, folder, **changed):
    """A table folder with some tables replaced."""
    for name in ("bus_gps", "gps_feed_lines", "bus_stops", "bus_vehicles"):
        df = changed.get(name, spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")))
        df.write.parquet(os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)


def test_ping_store_returns_the_dates_it_wrote(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    first = tables.store_pings_by_day(spark, folder).count()
    second = tables.store_pings_by_day(spark, folder).count()
    distinct = normalize_pings(tables.table(spark, folder, "bus_gps")).distinct().count()
    assert first == second == distinct
    one_day = tables.table(spark, folder, "bus_gps").where("gpsSendDate like 'Mar 3,%'")
    small = copy_with(spark, data_root, tmp_path / "day", bus_gps=one_day)
    assert tables.store_pings_by_day(spark, small).count() == normalize_pings(one_day).distinct().count() < first


def test_ping_store_is_read_without_bringing_a_date_together(spark, data_root):
    stored = tables.store_pings_by_day(spark, os.path.join(data_root, "sf0.001"))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Join" not in plan and "Exchange" not in plan


def test_reports_hold_only_the_rows_of_the_last_run(spark, data_root, tmp_path):
    gps = tables.table(spark, os.path.join(data_root, "sf0.001"), "bus_gps")
    small = copy_with(spark, data_root, tmp_path / "day", bus_gps=gps.where("gpsSendDate like 'Mar 3,%'"))
    for report, name in ((tables.headway_report, "headways"), (tables.delay_rate_report, "delay_rates")):
        assert report(spark, os.path.join(data_root, "sf0.001")).count() > 0
        assert rows(report(spark, small)) == rows(getattr(tables, name)(spark, small))


def test_a_feed_day_replaces_itself_alone(spark, data_root, tmp_path):
    lines = tables.table(spark, os.path.join(data_root, "sf0.001"), "gps_feed_lines")
    day = copy_with(spark, data_root, tmp_path / "a")
    # the same feed as if delivered a day before, and an empty delivery of the later day
    before = copy_with(spark, data_root, tmp_path / "b", gps_feed_lines=lines.withColumn("file_name", F.replace("file_name", F.lit("20260304"), F.lit("20260303"))))
    empty = copy_with(spark, data_root, tmp_path / "c", gps_feed_lines=lines.withColumn("line", F.lit("")))
    stored = lambda: spark.read.schema(T.StructType([*tables.MISSRATE_SCHEMA, T.StructField("feed_day", T.StringType())])).parquet(table_path(spark, "transit_day_report", "missrate")).groupBy("feed_day").count().collect()
    first = rows(tables.transit_day_report(spark, before))
    assert first and rows(tables.transit_day_report(spark, day)) == first == rows(tables.transit_day_report(spark, day))
    assert {r.feed_day: r["count"] for r in stored()} == dict.fromkeys(("20260303", "20260304"), sum(first.values()))
    assert tables.transit_day_report(spark, empty).count() == 0
    assert {r.feed_day: r["count"] for r in stored()} == {"20260303": sum(first.values())}


def test_multi_day_rerun_replaces_its_dates(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = rows(tables.multi_day_reports(spark, folder))
    assert first and first == rows(tables.multi_day_reports(spark, folder))
    assert len({r[3] for r in first}) >= 2


def test_given_dates_are_replaced_even_by_nothing(spark, tmp_path):
    path, rates = str(tmp_path / "rates"), lambda *rows: spark.createDataFrame(list(rows), "n int, curdate string")
    sinks.write_dates(rates((1, "2026/03/01"), (2, "2026/03/02"), (3, "2026/03/03")), path, ["2026/03/01", "2026/03/02", "2026/03/03"])
    sinks.write_dates(rates((4, "2026/03/02")), path, ["2026/03/02", "2026/03/03"])
    assert rows(spark.read.schema("n int, curdate string").parquet(path)) == Counter([("2026/03/01", 1), ("2026/03/02", 4)])


def test_history_and_integrity_tables_are_stored(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    merged = rows(tables.upsert_delay_history(spark, folder))
    copy = copy_with(spark, data_root, tmp_path / "again")
    spark.read.parquet(table_path(spark, "delay_history")).withColumn("curdate", F.date_format("curdate", "yyyy/MM/dd") if dict(
        spark.read.parquet(table_path(spark, "delay_history")).dtypes)["curdate"] == "date" else F.col("curdate")).write.parquet(os.path.join(copy, "delay_history.parquet"))
    assert merged and rows(tables.upsert_delay_history(spark, copy)) == merged
    report = tables.route_integrity_report(spark, folder)
    assert rows(report) and rows(report) == rows(spark.read.parquet(table_path(spark, "route_integrity")))


def test_tile_extents_follow_the_digits_of_the_code(spark, data_root):
    got = tables.tile_extents(spark, os.path.join(data_root, "odd")).collect()
    assert got
    for r in got:
        big_x, big_y, x, y = r.tile_id // 100 % 100, r.tile_id // 10_000, r.tile_id % 10, r.tile_id // 10 % 10
        assert (r.west, r.east) == (big_x + 60 + x * 7.5 / 60, big_x + 60 + (x + 1) * 7.5 / 60)
        assert (r.south, r.north) == (big_y * 40 / 60 + y * 5 / 60, big_y * 40 / 60 + (y + 1) * 5 / 60)
