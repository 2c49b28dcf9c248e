"""Documents turned into fill-in-the-middle examples.

A text is cut into whole lines: some first ones, some in the middle and the rest. A model
then learns to write the middle from what surrounds it. How many lines a text has is
counted first; one match of a pattern made for the row then captures all three parts, each
by its number of lines, and puts them in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: One line with its line feed, or the last one without. Nothing is given back, so long texts need no stack.
LINE = r"(?:[^\n]*+\n|[^\n]++)"


def _draws(doc_id: Column, seed: str) -> list[Column]:
    """Four numbers below 2**32 that follow from the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def to_infill(docs: DataFrame, seed: str = "7", percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """doc_id, n, form and output for each row of docs.

    n is the text's number of lines. Form `psm` writes prefix, suffix and middle, each
    behind its mark, `spm` the suffix first; `plain` leaves the text as it is. Texts are
    plain if they are empty or null or hold a mark themselves, and so are those beyond
    `percent` of all. Cuts and forms follow from the seed and doc_id, so repeated rows, and
    texts without a doc_id, are cut alike. Further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    cut_a, cut_b, chance, order = _draws(F.col("doc_id"), seed)
    counted = docs.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(LINE)).cast("long").alias("n"))
    a, b = cut_a % (F.col("n") + 1), cut_b % (F.col("n") + 1)
    plain = (F.col("text") == "") | F.col("text").rlike("<[PSM]>") | (chance % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = counted.select("*", F.least(a, b).alias("first"), F.abs(a - b).alias("inner"), form.alias("form"))
    pattern = F.format_string(rf"(?s)\A({LINE}{{%d}}+)({LINE}{{%d}}+)(.*+)\z", "first", "inner")
    moved = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    return cut.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, moved)).alias("output"))


def parts(examples: DataFrame) -> DataFrame:
    """examples with the prefix, middle and suffix read back from form and output; a plain text is all prefix."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index("output", end, 1), start, -1)

    moved = F.col("form") != "plain"
    psm = F.col("form") == "psm"
    return examples.select(
        "*", F.when(psm, between(PREFIX, SUFFIX)).when(moved, between(PREFIX, MIDDLE)).otherwise(F.col("output")).alias("prefix"),
        F.when(moved, F.substring_index("output", MIDDLE, -1)).otherwise("").alias("middle"),
        F.when(psm, between(SUFFIX, MIDDLE)).when(moved, between(SUFFIX, PREFIX)).otherwise("").alias("suffix"))


def infill_digests(examples: DataFrame) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars, output_sha256 and restored_sha256.

    Lengths are in code points and null for plain texts; the last is that of the text put
    together again from what `parts` reads.
    """
    size = lambda part: F.when(F.col("form") != "plain", F.length(part).cast("long"))
    return parts(examples).select("doc_id", "n", "form", size("prefix").alias("prefix_chars"), size("middle").alias("middle_chars"),
                                  F.sha2("output", 256).alias("output_sha256"), F.sha2(F.concat("prefix", "middle", "suffix"), 256).alias("restored_sha256"))
