"""Data-quality views of the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def message_copies(bus_gps: DataFrame) -> DataFrame:
    """Per message id: copies received, exact repeats among them, first and last arrival.

    Whole rows are compared with nulls equal (grouping semantics); the rows are
    first reduced to distinct rows with their multiplicity, so the id-level
    aggregation sees each distinct row once.
    """
    cols = bus_gps.columns
    per_row = bus_gps.groupBy(*cols).agg(F.count("*").alias("__n"))
    return per_row.groupBy("id").agg(
        F.sum("__n").alias("copies"),
        (F.sum("__n") - F.count("*")).alias("exact_repeats"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
