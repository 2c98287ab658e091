"""Intermediate tables and shared column expressions of the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.plans.workspace import run_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    It cuts the lineage: later stages, and retries after a lost executor,
    read the files instead of computing ``df`` again.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A never-null join key for a nullable name: null and the empty string differ."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
