"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words; target / size is the number of copies
expected of each of its documents. The running sum of expected copies, plus one random
offset in [0, 1) for the source, crosses an integer as often as the document is taken.
So a source's copies differ from their expected number by less than one, and so do
those of any run of neighbours. As documents are sorted by size, the words taken come
near the target too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busgrid.llm.places import numbered
from busgrid.plans.storage import new_run_id, stage

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 256


def words_in(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """sizes (source, source_size) with each source's target.

    Sources, in code point order and null last, have the given weights in turn, and
    share `share` times all words by weight. No target exceeds `most` times its source's
    size; what is cut there is shared again by weight among the rest. The level at which
    this ends is found in one pass: sources reach their cap in order of size / weight.
    The table has a row for each source, so its ordering windows stay small.
    """
    ranked = sizes.withColumn("nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ranked.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("nth") % len(weights) + 1).cast("int")))
    cap = weighted.withColumn("cap", F.col("source_size") * most)
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "nth").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("cap").over(filling), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    # the level if all sources before this one are at their cap and the others share the rest: it rises up to
    # the first source that stays below its cap, and falls after it
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    return (cap.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target, copies and taken (copies * size, in words) for each row of docs.

    docs has doc_id, text and source; further columns are ignored. Null and empty texts
    have size 0 and add no words, whatever their copies; sources without words have
    target 0 and no copies. A repeated row is a document of its own. The same rows give
    the same copies in any order and partitioning; only rows equal in doc_id, size and
    source can swap theirs.
    """
    # sizes within a tenth of each other share a band; a hash cuts large bands
    band = F.floor(F.log2(F.col("size") + 1) * 7).cast("int")
    sized = (docs.select("doc_id", "source", words_in(F.col("text")).alias("size"))
             .select("*", F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"),
                     band.alias("band"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKETS)).cast("int").alias("bucket")))
    sized = stage(sized, "sizes", new_run_id())  # texts are read once
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    placed = numbered(sized, ["name", "unnamed"], ["band", "bucket"], ["size", "doc_id"], "place")
    joined = placed.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("name", "unnamed", F.lit(seed + 1)), F.lit(1 << 30)) / (1 << 30)
    crossed = lambda place: F.floor(place * rate + offset)
    copies = (crossed(F.col("place") + 1) - crossed(F.col("place"))).cast("int")
    return (joined.withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The rows of docs, with their columns, each as often as the mix takes it.

    Rows that repeat a doc_id are all taken as often as the first of them.
    """
    copies = (mix_copies(docs.select("doc_id", "text", "source"), weights, share, most, seed)
              .groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0").select(F.col("doc_id").alias("taken_id"), "copies"))
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
