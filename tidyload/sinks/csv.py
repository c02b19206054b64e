"""CSV snapshots: ordered, pandas-compatible text, and their read-back with line numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.sinks.folders import materialize

# Quotes are doubled (not backslash-escaped), values keep their white space, empty text
# is written empty and dates as yyyy-MM-dd.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_snapshot(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Replace the snapshot at ``path`` with ``df`` sorted by ``order_by``.

    The output is a folder of part files, each with the header line; reading the parts
    in name order gives the rows in sort order. The sort is distributed (range
    partitioning), so no task holds more than its share of the table.
    """
    df.orderBy(*order_by).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_lines(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The data lines of a snapshot as text, numbered from 1 in file order (parts in order).

    One task reads a part from its first line to its last, so the lines of a part have
    consecutive tags. The sizes of the parts before it make these line numbers; the lines
    themselves are not sorted again.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    raw = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    tagged = materialize(
        raw.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_seq")), "csv-lines"
    )
    parts = tagged.groupBy("_file").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select("_file", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return tagged.join(F.broadcast(shifts), "_file").select((F.col("_seq") + F.col("_shift")).alias("line"), *columns)
