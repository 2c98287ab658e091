"""File sources and sinks: report folders, posting CSV datasets, taxonomy JSON.

All CSV is UTF-8 with a header, comma-separated, double quotes around fields
that need them and doubled inside; leading and trailing spaces are never
trimmed. Nulls are written as empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.schema import INDEXED_POSTING_SCHEMA, POSTING_COLUMNS, TAXONOMY_SCHEMA

_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: Text that stands for null when reading: it can't occur, so quoted empty fields stay empty and only unquoted ones are null.
_NO_VALUE = "\x00null\x00"

#: Rows per part file of a posting dataset.
POSTINGS_PER_FILE = 500_000

_CSV_READ = {
    "nullValue": _NO_VALUE,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def write_report(report: DataFrame, folder: str) -> None:
    """Replaces ``folder`` with one headered CSV file holding the report in row order.

    Reports are small aggregates, so gathering them into one file is cheap;
    never use this for posting-sized data.
    """
    report.coalesce(1).write.mode("overwrite").options(**_CSV_WRITE).csv(folder)


def read_report(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Reads every CSV part file of a report folder with its declared schema.

    A folder without CSV files reads as an empty table. Row order is not
    kept across files; sort again where it matters.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_READ)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "false")
        .csv(folder)
    )


def write_postings(postings: DataFrame, folder: str, index_col: str = "idx") -> None:
    """Replaces ``folder`` with a multi-part headered CSV dataset of postings.

    Each task writes its own part files of bounded length.

    The row index goes first, under an empty header name, then the fourteen
    posting columns. Fields holding commas, quotes or line breaks are quoted.
    """
    out = postings.select(F.col(index_col).alias(""), *POSTING_COLUMNS)
    out.write.mode("overwrite").options(**_CSV_WRITE).option("maxRecordsPerFile", POSTINGS_PER_FILE).csv(folder)


def read_postings(spark: SparkSession, folder: str, multi_line: bool = True) -> DataFrame:
    """Reads a posting CSV dataset; the unnamed first column becomes ``idx``.

    ``multi_line`` allows quoted line breaks; it makes each file one split.
    """
    return (
        spark.read.schema(INDEXED_POSTING_SCHEMA)
        .options(**_CSV_READ)
        .option("multiLine", "true" if multi_line else "false")
        .csv(folder)
    )


def read_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Loads the taxonomy JSON file: one multi-line array of ``{name, url, type}``."""
    return spark.read.schema(TAXONOMY_SCHEMA).option("multiLine", "true").json(path).select("url", "name", "type")


# A field is quoted only if it begins with a quote; a quote further on is a character like any other.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|)'
#: A line that ends outside quotes if it begins outside them, and one that does if it begins inside.
_CLOSED = rf'\A{_FIELD}(?:,{_FIELD})*+\z'
_CLOSING = rf'\A[^"]*+(?:""[^"]*+)*+"[^,]*+(?:,{_FIELD})*+\z'


def read_batch_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of headered CSV files: ``batch_id`` (the file), ``line_no`` (0 is the header) and ``line``.

    ``paths`` names files or folders, which are searched through. A record ends
    at a line break outside quotes. A byte-order mark and the carriage return
    before a record's line break aren't part of it. Files are read line by line
    and may be larger than a task's memory; no record may.
    """
    place = ["_metadata.file_path", "_metadata.file_block_start"]
    lines = (
        spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
        .select(F.col(place[0]).alias("batch_id"), F.col(place[1]).alias("block"), F.monotonically_increasing_id().alias("at"), "value")
    )
    in_file = Window.partitionBy("batch_id").orderBy("block", "at")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("no", F.row_number().over(in_file))
    lines = lines.withColumn("value", F.when(F.col("no") == 1, F.regexp_replace("value", "\\A\uFEFF", "")).otherwise(F.col("value")))
    # A line leaves the state "inside quotes" as it is, turns it over, or sets it. So the state before a line is the
    # one that was set last, turned over as often as lines did so since.
    lines = lines.withColumn("opens", ~F.col("value").rlike(_CLOSED)).withColumn("stays", ~F.col("value").rlike(_CLOSING))
    lines = lines.withColumn("turns", F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(in_file))
    settled = F.max(F.when(F.col("opens") == F.col("stays"), F.struct("no", "opens", "turns"))).over(before)
    turns = F.coalesce(F.lag("turns").over(in_file), F.lit(0)) - F.coalesce(settled["turns"], F.lit(0))
    inside = (F.coalesce(settled["opens"], F.lit(False)).cast("int") + turns) % 2 == 1
    numbered = lines.withColumn("line_no", F.sum((~inside).cast("int")).over(in_file) - 1)
    record = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("no", "value"))), lambda x: x["value"]), "\n")
    records = numbered.groupBy("batch_id", "line_no").agg(record.alias("line"))
    return records.select("batch_id", F.col("line_no").cast("int").alias("line_no"), F.regexp_replace("line", r"\r\z", "").alias("line"))
