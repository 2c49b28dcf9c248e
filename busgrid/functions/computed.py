"""Costly columns that are worked out once a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, *columns: Column) -> DataFrame:
    """df with further named columns, each worked out once a row even if rows are filtered by them.

    Spark moves a filter below the select that makes its columns, and so works them out
    for the filter and again for the result, each as often as the filter names it. Filters
    stay above a generator, so the columns come from one that gives one row for each.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))
