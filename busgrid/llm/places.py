"""Places of rows within large groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, groups: list[str], cells: list[str], order: list[str], name: str) -> DataFrame:
    """rows with a further column `name`: each row's place in its group, gapless from 0.

    `cells` cut a group, coarse to fine, into small parts; rows are sorted by cells, then
    by `order`. Only the rows of one cell meet in one task: a row's place in its cell is
    added to the sizes of the cells before, which are summed level by level. Cells must
    not be null.
    """
    keys = groups + cells
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    offset = F.lit(0)
    total, before = sizes, sizes
    for depth in range(len(cells), 0, -1):
        level = groups + cells[:depth]
        total = sizes.groupBy(*level).agg(F.sum("n").alias("n"))
        start = F.coalesce(F.sum("n").over(Window.partitionBy(*level[:-1]).orderBy(level[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        before = before.join(total.select(*level, start.alias(f"before_{depth}")), level)
        offset = offset + F.col(f"before_{depth}")
    before = before.select(*keys, offset.alias("before"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return rows.withColumn("own", own).join(before, keys).withColumn(name, F.col("own") + F.col("before")).drop("own", "before")
