"""Forecasts of the time a bus takes to its next stop, learned from earlier days.

A run takes its link's usual time, multiplied by a factor for the hour of day. Both are
medians of logarithms, so a few stuck buses move neither, and both come from mergeable
summaries: no link's runs meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.functions.timecols import hour_of_day, service_date
from busgrid.operators.lookup import bounded_broadcast
from busgrid.operators.reports import PERCENTILE_ACCURACY
from busgrid.params import DEFAULT, Params

LINK = ["line_id", "from_stop", "to_stop"]
#: Runs at which an hour's own factor counts half; with fewer it stays closer to 1.
STEADY_RUNS = 20


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, PERCENTILE_ACCURACY)


def link_time_model(runs: DataFrame, p: Params = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Usual times by link and by line, and factors by hour, all as logarithms; the line null stands for all lines."""
    known = runs.select(*LINK, hour_of_day(F.col("from_ms"), p.tz).alias("hour"), F.ln(F.greatest("travel_ms", F.lit(1))).alias("time"))
    rough = known.groupBy(*LINK).agg(_median(F.col("time")).alias("usual"))
    hours = (known.join(bounded_broadcast(rough), LINK).groupBy("hour")
             .agg((_median(F.col("time") - F.col("usual")) * F.count("*") / (F.count("*") + STEADY_RUNS)).alias("factor")))
    level = known.join(F.broadcast(hours), "hour").withColumn("time", F.col("time") - F.col("factor"))  # 24 rows at most
    links = level.groupBy(*LINK).agg(_median(F.col("time")).alias("link_time"))
    lines = level.rollup("line_id").agg(_median(F.col("time")).alias("line_time"), F.grouping("line_id").alias("all_lines"))
    return links, lines, hours


def forecast_last_day(runs: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The runs of the latest date with predicted_ms, learned from runs that ended before it began.

    A forecast follows from the link and from_ms alone. A link that no earlier day has takes
    its line's usual time, a new line that of all lines. Without earlier runs there are no
    rows.
    """
    last = runs.agg(F.max(service_date(F.col("from_ms"), p.tz))).first()[0]
    links, lines, hours = link_time_model(runs.where(service_date(F.col("to_ms"), p.tz) < F.lit(last)), p)
    of_line = lines.where("all_lines = 0 and line_id is not null").select("line_id", "line_time")
    overall = lines.where("all_lines = 1 and line_time is not null").select(F.col("line_time").alias("any_time"))
    day = runs.where(service_date(F.col("from_ms"), p.tz) == F.lit(last)).withColumn("hour", hour_of_day(F.col("from_ms"), p.tz))
    time = F.coalesce("link_time", "line_time", "any_time") + F.coalesce("factor", F.lit(0.0))
    return (day.join(bounded_broadcast(links), LINK, "left").join(bounded_broadcast(of_line), "line_id", "left").join(F.broadcast(hours), "hour", "left")
            .join(F.broadcast(overall))  # one row
            .select("device_id", "session_no", "trip_no", "pos", *LINK, "from_ms", "travel_ms", F.exp(time).alias("predicted_ms")))
