"""Report and ping tables: idempotent writes by date, and a JDBC writer.

Reruns replace what they recompute: a report over the whole input replaces its whole
table, a report over one day that day's part, and the ping store the dates it writes.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: str | list[str],
                      fmt: str = "parquet") -> None:
    """Write df, replacing exactly the partitions it holds."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).format(fmt).save(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write df as the whole content of a table: no row of an earlier run stays, whatever its date."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(*partition_by).format(fmt).save(path))


def write_part(df: DataFrame, path: str, key: str, value: str) -> str:
    """Write df as the one part `key` = `value` of a table, also if it has no rows; returns the part's folder.

    All other parts stay as they are. Whoever reads the table sees `key` as a column.
    """
    folder = f"{path}/{key}={quote(value, safe='')}"
    write_table(df, folder)
    return folder


def write_dates(df: DataFrame, path: str, dates: list[str], key: str = "curdate") -> None:
    """Replace the given dates of a table by df, a stored table; dates without rows in df end up empty, others stay."""
    write_partitioned(df, path, key)
    held = {day for (day,) in df.select(key).distinct().collect()}
    for day in set(dates) - held:
        write_part(df.drop(key).limit(0), path, key, day)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batchsize: int = 1000) -> None:
    """Write a report into a database table through Spark's JDBC writer.

    Errors are raised, not swallowed. To replace a day, delete its rows first
    or write it to a staging table; plain appends duplicate a rerun.
    """
    opts = {"batchsize": str(batchsize)} | dict(properties or {})
    df.write.mode(mode).jdbc(url, table, properties=opts)


def replace_dates(existing: DataFrame, new: DataFrame, date_col: str = "curdate") -> DataFrame:
    """New content of a by-date table: every date present in `new` replaced by its new rows.

    Rows of other dates are kept exactly, repeats included; rerunning with the
    same `new` gives the same content. The set of dates is broadcast when its
    estimated size allows.
    """
    from busgrid.operators.lookup import bounded_broadcast
    dates = bounded_broadcast(new.select(date_col).distinct())
    kept = existing.join(dates, date_col, "left_anti").select(*existing.columns)
    return kept.unionByName(new.select(*existing.columns))
