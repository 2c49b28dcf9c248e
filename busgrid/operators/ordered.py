"""Exact ordered computations over long keyed sequences, without one task per key.

A device's track, a session or a stop key can hold a large share of all rows.
Window functions partitioned by such a key alone would give one task the whole
group. Here every sequence is cut into time buckets that are monotone in the
sequence order. Windows run per (key, bucket); what a row needs from earlier
buckets (a running count, the previous value, the state of a scan) comes from a
small table with one row per (key, bucket), windowed per key and joined back on
(key, bucket). Results are exactly those of a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """Join a per-(key, bucket) summary back to its rows.

    The summary has one row per (key, bucket) present in df, so this never
    multiplies rows; it is small, and adaptive execution broadcasts it when its
    measured size allows.
    """
    return df.join(summary, [*keys, bucket], "inner")


# --- finite-state scans ---------------------------------------------------------
#
# A scan folds a transition function over a sequence of symbols; each row needs
# the state before its own symbol. The state space is small, so the effect of a
# run of symbols is a map from entry state to exit state, and maps compose.
# Blocks of at most `block` rows are folded into maps (a bounded collect), the
# maps of a key are composed level by level, and the entry state of each block
# is pushed back down. With the depth chosen from the data (the default), no
# collected group holds more than `block` items; short sequences are folded
# directly per key.


def fsm_levels(df: DataFrame, keys: Sequence[str], idx: str, block: int) -> int:
    """Fewest block levels for which no collected group exceeds `block` items.

    One small aggregate over df: the longest sequence among all keys.
    """
    longest = df.groupBy(*keys).agg(F.max(idx).alias("n")).agg(F.max("n")).first()[0] or 0
    levels = 0
    while block ** (levels + 1) < longest:
        levels += 1
    return levels


def fsm_entry_states(df: DataFrame, keys: Sequence[str], idx: str, symbol: str,
                     step, n_states: int, init_state: int = 0,
                     block: int = 1024, levels: int | None = None) -> DataFrame:
    """Add `state_in`: the scan state before each row's symbol.

    df has one row per (keys, idx) with idx dense from 1 in sequence order.
    step(state, symbol) -> state is a function on integer columns. With levels
    None the depth is chosen from the data: sequences of at most `block` items
    are folded directly per key.
    """
    if levels is None:
        levels = fsm_levels(df, keys, idx, block)
    if levels == 0:
        return _fold_per_key(df, keys, idx, symbol, step, init_state)
    def compose(maps_sorted: Column) -> Column:
        ident = F.array(*[F.lit(i) for i in range(n_states)])
        # apply each map in order: m_new[s] = next_map[m[s]]
        return F.aggregate(maps_sorted, ident,
                           lambda acc, it: F.transform(acc, lambda s: F.element_at(it["m"], s + 1)))

    # Level 0: fold symbols of each block of `block` rows into a map.
    rows = df.withColumn("__b0", ((F.col(idx) - 1) / block).cast("long"))
    ident = F.array(*[F.lit(i) for i in range(n_states)])
    maps = [rows.groupBy(*keys, "__b0").agg(
        F.aggregate(F.array_sort(F.collect_list(F.struct(F.col(idx).alias("i"), F.col(symbol).alias("sym")))),
                    ident, lambda acc, it: F.transform(acc, lambda s: step(s, it["sym"]))).alias("m"))]
    # Higher levels: fold the maps of each block of `block` lower blocks.
    for lv in range(1, levels):
        lower = maps[-1]
        maps.append(lower.withColumn(f"__b{lv}", (F.col(f"__b{lv-1}") / block).cast("long"))
                    .groupBy(*keys, f"__b{lv}")
                    .agg(compose(F.array_sort(F.collect_list(
                        F.struct(F.col(f"__b{lv-1}").alias("i"), F.col("m").alias("m"))))).alias("m")))
    # Top: entry state of each top block, from all top maps of the key.
    top = levels - 1
    entries = (maps[top].groupBy(*keys)
               .agg(F.array_sort(F.collect_list(F.struct(F.col(f"__b{top}").alias("i"),
                                                         F.col("m").alias("m")))).alias("ms"))
               .select(*keys, F.inline(_entries_of(F.col("ms"), F.lit(init_state), f"__b{top}"))))
    # Push entry states down the levels.
    for lv in range(top, 0, -1):
        child = maps[lv - 1].withColumn(f"__b{lv}", (F.col(f"__b{lv-1}") / block).cast("long"))
        entries = (child.join(entries, [*keys, f"__b{lv}"])
                   .groupBy(*keys, f"__b{lv}")
                   .agg(F.first("state_in").alias("s0"),
                        F.array_sort(F.collect_list(F.struct(F.col(f"__b{lv-1}").alias("i"),
                                                             F.col("m").alias("m")))).alias("ms"))
                   .select(*keys, F.inline(_entries_of(F.col("ms"), F.col("s0"), f"__b{lv-1}"))))
    # Rows: fold symbols from the block's entry state.
    per_row = (rows.join(entries, [*keys, "__b0"])
               .groupBy(*keys, "__b0")
               .agg(F.first("state_in").alias("s0"),
                    F.array_sort(F.collect_list(F.struct(F.col(idx).alias("i"),
                                                         F.col(symbol).alias("sym")))).alias("items")))
    states = F.aggregate(
        F.col("items"),
        F.struct(F.col("s0").alias("s"), F.array().cast("array<struct<i:bigint,state_in:int>>").alias("out")),
        lambda acc, it: F.struct(
            step(acc["s"], it["sym"]).alias("s"),
            F.array_append(acc["out"], F.struct(it["i"].cast("bigint").alias("i"),
                                                acc["s"].cast("int").alias("state_in"))).alias("out")),
        lambda acc: acc["out"])
    per_row = per_row.select(*keys, F.inline(states)).withColumnRenamed("i", idx)
    per_row = per_row.withColumn(idx, F.col(idx).cast(df.schema[idx].dataType))
    return df.join(per_row, [*keys, idx])


def _entries_of(ms: Column, s0: Column, name: str) -> Column:
    """[(block id, entry state)] for sorted (i, map) items, starting in state s0."""
    return F.aggregate(
        ms,
        F.struct(s0.cast("int").alias("s"),
                 F.array().cast(f"array<struct<{name}:bigint,state_in:int>>").alias("out")),
        lambda acc, it: F.struct(
            F.element_at(it["m"], acc["s"] + 1).cast("int").alias("s"),
            F.array_append(acc["out"], F.struct(it["i"].cast("bigint").alias(name),
                                                acc["s"].alias("state_in"))).alias("out")),
        lambda acc: acc["out"])


def _fold_per_key(df: DataFrame, keys: Sequence[str], idx: str, symbol: str, step, init_state: int) -> DataFrame:
    """Scan each key's whole sequence in one fold (used when every sequence fits in one block)."""
    items = F.array_sort(F.collect_list(F.struct(F.col(idx).alias("i"), F.col(symbol).alias("sym"))))
    states = F.aggregate(
        items,
        F.struct(F.lit(init_state).alias("s"), F.array().cast("array<struct<i:bigint,state_in:int>>").alias("out")),
        lambda acc, it: F.struct(
            step(acc["s"], it["sym"]).alias("s"),
            F.array_append(acc["out"], F.struct(it["i"].cast("bigint").alias("i"),
                                                acc["s"].cast("int").alias("state_in"))).alias("out")),
        lambda acc: acc["out"])
    per_row = df.groupBy(*keys).agg(states.alias("__st")).select(*keys, F.inline("__st"))
    per_row = per_row.withColumnRenamed("i", idx).withColumn(idx, F.col(idx).cast(df.schema[idx].dataType))
    return df.join(per_row, [*keys, idx])
