"""The headway (waittime) and delay-rate (missrate) reports and their drill-downs.

Report dates and hours are taken in the job's zone `tz`. Keys that collect
many arrivals (a busy stop over many days) are processed in time buckets with
a per-bucket carry, so no key is sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busgrid.functions.timecols import hour_of_day, report_date

from busgrid.params import DEFAULT, Params

TRIP = ["device_id", "session_no", "trip_no"]
LINK = ["line_id", "from_stop", "to_stop"]
HEADWAY_COLUMNS = ["buslineno", "startstop", "endstop", "arrtime", "wtime", "curdate"]
DELAY_COLUMNS = ["buslineno", "startstop", "endstop", "stdtime", "avgtime", "curtime", "curdate", "count", "rate"]


def stop_arrivals(runs: DataFrame) -> DataFrame:
    """Arrivals keyed (line, previous stop, stop) from each trip's link runs.

    Runs are taken in order of to_ms (ties by pos). Where a chain of runs starts
    (the trip's first run, or a run not starting where the previous one ended) a
    chain-start arrival at the run's from stop is emitted first; its previous
    stop is the previous run's from stop, or '' for the trip's first run.
    """
    w = Window.partitionBy(*TRIP).orderBy("to_ms", "pos")
    r = runs.select("*", F.lag(F.struct("from_stop", "to_stop")).over(w).alias("__p"),
                    F.row_number().over(w).alias("__rn"))
    starts_chain = F.col("__p").isNull() | (F.col("__p.to_stop") != F.col("from_stop"))
    chain = F.struct(F.lit(0).alias("k"), F.coalesce(F.col("__p.from_stop"), F.lit("")).alias("startstop"),
                     F.col("from_stop").alias("endstop"), F.col("from_ms").alias("arr_ms"))
    own = F.struct(F.lit(1).alias("k"), F.col("from_stop").alias("startstop"), F.col("to_stop").alias("endstop"),
                   F.col("to_ms").alias("arr_ms"))
    arr = F.when(starts_chain, F.array(chain, own)).otherwise(F.array(own))
    a = r.select(*TRIP, "line_id", "__rn", F.inline(arr))
    aw = Window.partitionBy(*TRIP).orderBy("__rn", "k")
    return a.select(*TRIP, F.row_number().over(aw).cast("int").alias("arrival_no"), "line_id",
                    "startstop", "endstop", "arr_ms")


def _date(rows: DataFrame, ms: str, p: Params) -> F.Column:
    """The date that each row counts for: its curdate if it has one, else that of the time in `ms`."""
    return F.col("curdate") if "curdate" in rows.columns else report_date(F.col(ms), p.tz)


def headways(arrivals: DataFrame, p: Params = DEFAULT, by_day: bool = False) -> DataFrame:
    """Time until the next arrival at the same key: the waittime report.

    Keys are (line, previous stop, stop), and also the date when by_day. Keys with
    fewer than min_arrivals arrivals give nothing; every other arrival but the
    last of its key gives one row. Equal times stay separate (wait 0). Arrivals that
    have a curdate keep it.
    """
    a = arrivals.select("line_id", "startstop", "endstop", "arr_ms",
                        _date(arrivals, "arr_ms", p).alias("curdate"))
    keys = ["line_id", "startstop", "endstop"] + (["curdate"] if by_day else [])
    bucket_ms = p.bucket_s * 1000
    a = a.withColumn("__tb", F.floor(F.col("arr_ms") / F.lit(bucket_ms)).cast("long"))
    w = Window.partitionBy(*keys, "__tb").orderBy("arr_ms")
    a = a.withColumn("__next", F.lead("arr_ms").over(w))
    s = a.groupBy(*keys, "__tb").agg(F.min("arr_ms").alias("__lo"), F.count("*").alias("__n"))
    kw = Window.partitionBy(*keys).orderBy("__tb")
    s = s.select(*keys, "__tb", F.lead("__lo").over(kw).alias("__carry"),
                 F.sum("__n").over(Window.partitionBy(*keys)).alias("__total"))
    a = a.join(s, [*keys, "__tb"], "inner").filter(F.col("__total") >= p.min_arrivals)
    nxt = F.coalesce(F.col("__next"), F.col("__carry"))
    a = a.filter(nxt.isNotNull())
    return a.select(F.col("line_id").alias("buslineno"), "startstop", "endstop",
                    F.col("arr_ms").cast("string").alias("arrtime"),
                    (nxt - F.col("arr_ms")).alias("wtime"), "curdate")


def link_baselines(runs: DataFrame) -> DataFrame:
    """Fastest travel time and run count of every link over the whole input."""
    return runs.groupBy(*LINK).agg(F.min("travel_ms").alias("stdtime"), F.count("*").alias("n_runs"))


def _with_baseline(runs: DataFrame, extra_keys: list[str]) -> DataFrame:
    base = runs.groupBy(*LINK, *extra_keys).agg(F.min("travel_ms").alias("stdtime"))
    return runs.join(base, [*LINK, *extra_keys], "inner")


def flag_delayed_runs(runs: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Every link run with its link's baseline, its hour and whether it is delayed."""
    r = _with_baseline(runs, [])
    return r.select(*TRIP, "pos", *LINK, "to_ms", "travel_ms", "stdtime",
                    hour_of_day(F.col("to_ms"), p.tz).alias("hour"),
                    (F.col("travel_ms") > F.col("stdtime") * p.delay_factor).alias("delayed"))


def delay_rates(runs: DataFrame, p: Params = DEFAULT, by_date: bool = False) -> DataFrame:
    """Per link and hour of day: baseline, mean run, count and share of delayed runs.

    The baseline is the link's fastest run over the whole input, or over the
    run's date when by_date: its curdate if it has one, else the date of its arrival.
    Otherwise curdate is the date of the group's latest arrival.
    """
    r = runs.withColumn("curtime", hour_of_day(F.col("to_ms"), p.tz))
    extra = []
    if by_date:
        r = r.withColumn("curdate", _date(runs, "to_ms", p))
        extra = ["curdate"]
    r = _with_baseline(r, extra)
    delayed = (F.col("travel_ms") > F.col("stdtime") * p.delay_factor).cast("int")
    g = r.groupBy(*LINK, *extra, "curtime").agg(
        F.first("stdtime").alias("stdtime"), F.sum("travel_ms").alias("__sum"), F.count("*").alias("__n"),
        F.sum(delayed).alias("__late"), F.max("to_ms").alias("__last"))
    curdate = F.col("curdate") if by_date else report_date(F.col("__last"), p.tz)
    return g.select(
        F.col("line_id").alias("buslineno"), F.col("from_stop").alias("startstop"),
        F.col("to_stop").alias("endstop"), F.col("stdtime").cast("bigint").alias("stdtime"),
        F.expr("__sum div __n").cast("bigint").alias("avgtime"), F.col("curtime").cast("int").alias("curtime"),
        curdate.alias("curdate"), F.col("__n").cast("int").alias("count"),
        (F.col("__late") / F.col("__n")).cast("double").alias("rate"))


def headway_summary(waits: DataFrame) -> DataFrame:
    """Exact count, least, greatest and mean wait per stop key."""
    return waits.groupBy("buslineno", "startstop", "endstop").agg(
        F.count("*").alias("n"), F.min("wtime").alias("min_ms"), F.max("wtime").alias("max_ms"),
        F.avg("wtime").alias("mean_ms"))


# Relative rank accuracy of the approximate percentiles: 1 / 10000 of the group size.
PERCENTILE_ACCURACY = 10000


def headway_quantiles_approx(waits: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile wait per stop key (values are observed waits)."""
    return waits.groupBy("buslineno", "startstop", "endstop").agg(
        F.count("*").alias("n"),
        F.percentile_approx("wtime", [0.5, 0.9], PERCENTILE_ACCURACY).alias("__q")).select(
        "buslineno", "startstop", "endstop", "n",
        F.col("__q")[0].cast("bigint").alias("p50_ms"), F.col("__q")[1].cast("bigint").alias("p90_ms"))


def link_travel_quantiles_approx(runs: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile travel time per link."""
    return runs.groupBy(*LINK).agg(
        F.count("*").alias("n_runs"),
        F.percentile_approx("travel_ms", [0.5, 0.9], PERCENTILE_ACCURACY).alias("__q")).select(
        *LINK, "n_runs", F.col("__q")[0].cast("bigint").alias("p50_ms"),
        F.col("__q")[1].cast("bigint").alias("p90_ms"))


def approx_devices_per_line_hour(line_pings: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Pings and approximate distinct devices per line, service date and hour."""
    from busgrid.functions.timecols import service_date
    d = line_pings.select("line_id", "device_id", service_date(F.col("ts_ms"), p.tz).alias("service_date"),
                          hour_of_day(F.col("ts_ms"), p.tz).alias("hour"))
    return d.groupBy("line_id", "service_date", "hour").agg(
        F.count("*").alias("n_pings"), F.approx_count_distinct("device_id", 0.01).alias("approx_devices"))




def delay_trend(history: DataFrame) -> DataFrame:
    """Per link and date, the share of delayed runs, beside that of all earlier dates.

    history has the columns of the delay report; rows that are equal throughout count
    once. Hours weigh by their runs. A share over no runs is null. Only rows of earlier
    dates enter earlier_runs and earlier_rate, so a later date changes none of them.
    """
    link = ["buslineno", "startstop", "endstop"]
    days = (history.select(*DELAY_COLUMNS).distinct().groupBy(*link, "curdate")
            .agg(F.sum("count").cast("bigint").alias("n_runs"), F.sum(F.col("rate") * F.col("count")).alias("delayed")))
    earlier = Window.partitionBy(*link).orderBy("curdate").rowsBetween(Window.unboundedPreceding, -1)
    share = lambda delayed, runs: F.when(F.col(runs) > 0, F.col(delayed) / F.col(runs))
    return (days.select("*", F.coalesce(F.sum("n_runs").over(earlier), F.lit(0)).alias("earlier_runs"), F.sum("delayed").over(earlier).alias("earlier_delayed"))
            .select(*link, "curdate", "n_runs", share("delayed", "n_runs").alias("rate"), "earlier_runs", share("earlier_delayed", "earlier_runs").alias("earlier_rate")))
