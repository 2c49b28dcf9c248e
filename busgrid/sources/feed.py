"""The raw JSON-lines feed of the on-board units.

The feed comes as a folder of text files or as a table of their lines (file_name,
line_no, line). Each line should hold one JSON object with the 21 text fields of a GPS message; lines that
do not are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busgrid.functions.computed import with_computed
from busgrid.operators.lookup import bounded_broadcast

# The 21 fields of a GPS message, in the units' order.
MESSAGE_FIELDS = [
    "id", "gpsDate", "gpsMonitorId", "gpsDataSequence", "gpsCmd", "gpsHHMMSS", "validateFlag",
    "lat", "lon", "speed", "direction", "gpsDDMMYY", "altitude", "vehicleStatus", "oilScale",
    "temp", "humidity", "course", "location", "gpsSendDate", "sendTimeStamp",
]

# Everything up to the next number outside of strings, and that number.
_NUMBER = r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)"""
# What every object with a number outside of strings and arrays has.
_NUMBER_AFTER_KEY = r'"\s*:\s*-?[0-9]'


def message_schema() -> T.StructType:
    """All 21 fields as strings: nothing is typed before it is checked."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in MESSAGE_FIELDS])


def read_feed_lines(spark, path: str) -> DataFrame:
    """A stored feed-line table (file_name, line_no, line)."""
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files below a folder: file_name, block, place and line.

    file_name is the path below the folder. Lines end at LF, CR LF or CR alone, and a
    byte-order mark that opens a file is left out. Large files are read in blocks by several
    tasks; place rises line by line within a block. It can change from one read to the
    next, so store the result before its lines are numbered. As everywhere in Spark, files
    and folders whose names begin with a dot or an underscore are passed over.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = files.makeQualified(hadoop).toUri().getPath().rstrip("/")
    path = F.regexp_replace("_metadata.file_path", "^[^/:]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.substr(path, F.lit(len(root) + 2)).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no and line of stored feed lines: each block goes on where those before it end.

    Only the blocks' sizes are added up, one row for each; no file is read by one task.
    """
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    shift = blocks.select("file_name", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(bounded_broadcast(shift), ["file_name", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def _objects(text: Column) -> Column:
    """The messages in a text that lists JSON objects; null if it isn't such a list."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(message_schema()), {"allowSingleQuotes": "false"})


def parse_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode feed lines into the 21 message fields; returns (messages, rejected).

    A line is accepted when, without surrounding white space, it is exactly one
    JSON object. Keys are matched exactly; a JSON string gives its decoded text,
    a number its text as written, null or a missing key null. Rejected lines keep file_name
    and line_no with a reason: 'blank', 'byte_order_mark' or 'not_json_object'.
    """
    line, t = F.col("line"), F.col("__text")
    text = F.when(line.startswith("{") & line.endswith("}"), line).otherwise(F.regexp_replace(line, r"\A\s+|\s+\z", ""))
    # with numbers as strings, a number's value is its text; whether the line is JSON shows without that
    has_numbers = t.contains("[") | t.rlike(_NUMBER_AFTER_KEY)
    as_text = F.when(has_numbers, _objects(F.regexp_replace(t, _NUMBER, '$1"$2"'))).otherwise(F.col("__found"))
    parsed = (lines.select("file_name", "line_no", text.alias("__text"))
              .select("*", _objects(t).alias("__found"))
              .select("*", as_text.alias("__msg")))
    whole = F.from_json(F.concat(F.lit('{"a":'), t, F.lit("}")), "a struct<id string>", {"allowSingleQuotes": "false"})
    reason = (F.when(t.isNull() | (t == ""), F.lit("blank"))
              .when(t.startswith("\ufeff"), F.lit("byte_order_mark"))
              .when(~(t.startswith("{") & t.endswith("}")) | F.col("__found").isNull() | (F.size("__found") != 1)
                    | whole["a"].isNull() | F.get("__msg", F.lit(0)).isNull(), F.lit("not_json_object")))
    checked = with_computed(parsed, reason.alias("reason"), F.get("__msg", F.lit(0)).alias("__message"))
    messages = checked.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", *[F.col("__message")[c].alias(c) for c in MESSAGE_FIELDS])
    rejected = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return messages, rejected
