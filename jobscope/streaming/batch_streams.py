"""Streaming jobs over arriving CSV batch files (stored one record per row).

Batch files arrive whole: a micro-batch holds every line of the batches it
contains, so records meet their header inside the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import batches, merge
from jobscope.schema import POSTING_COLUMNS
from jobscope.streaming import sinks


def category_counts(batch_lines: DataFrame) -> DataFrame:
    """Well-formed records per batch and job category in a set of whole batches."""
    rows = batches.union_batches(batches.batch_records(batch_lines))
    return rows.groupBy("batch_id", "job_category").agg(F.count(F.lit(1)).alias("count"))


def run_category_demand(spark: SparkSession, lines_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Counts postings per category as batches arrive; returns the running totals.

    The log keeps one row per batch and category, so a replayed micro-batch
    or a batch that arrives again replaces its own counts.
    """
    keys = ["batch_id", "job_category"]

    def log_counts(batch: DataFrame, epoch_id: int) -> None:
        sinks.append_latest(category_counts(batch).withColumn("epoch", F.lit(epoch_id).cast("long")), out, epoch_id, keys, "epoch")

    sinks.run_batches(lines_stream, log_counts, checkpoint)
    counts = sinks.read_updates(spark, out, "batch_id BIGINT, job_category STRING, count BIGINT", keys)
    return counts.groupBy("job_category").agg(F.sum("count").cast("long").alias("count"))


MERGED_SCHEMA = "row_index BIGINT, batch_id BIGINT, " + ", ".join(
    f"{c} {'INT' if c in ('min_salary', 'max_salary') else 'STRING'}" for c in POSTING_COLUMNS
)


APPLIED_SCHEMA = "batch_id BIGINT, rows BIGINT, epoch BIGINT"


def append_batches(spark: SparkSession, lines: DataFrame, out: str, epoch_id: int) -> None:
    """Appends the batches of one micro-batch to the merged dataset.

    Batches already applied in an earlier epoch are skipped. New rows are
    numbered after all rows applied before, in batch and line order, so
    ``row_index`` stays gapless and later batches number higher. The log of
    applied batches is written last: a replay of an unfinished epoch computes
    the same numbers and overwrites its own rows, one of a finished epoch
    changes nothing. A micro-batch reads that log and its own rows only.
    """
    if sinks.epochs_done(spark, f"{out}/applied") > epoch_id:
        return
    applied = sinks.read_latest(spark, f"{out}/applied", APPLIED_SCHEMA, ["batch_id"], "epoch")
    offset = applied.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    fresh = lines.join(applied.select("batch_id"), "batch_id", "left_anti")
    rows = batches.read_batches(fresh)
    numbered = merge.with_ordered_index(rows, ["batch_id", "line_no"], name="_local")
    merged = numbered.select((F.col("_local") + F.lit(int(offset))).alias("row_index"), "batch_id", *POSTING_COLUMNS)
    own = f"{out}/merged/epoch={epoch_id}"
    merged.write.mode("overwrite").parquet(own)
    counts = spark.read.schema(MERGED_SCHEMA).parquet(own).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    applied_now = fresh.select("batch_id").distinct().join(counts, "batch_id", "left").select(
        "batch_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.lit(epoch_id).cast("long").alias("epoch")
    )
    sinks.append_latest(applied_now, f"{out}/applied", epoch_id, ["batch_id"], "epoch")


def read_merged(spark: SparkSession, out: str) -> DataFrame:
    """The merged dataset: rows of every finished epoch."""
    merged = sinks.read_log(spark, f"{out}/merged", MERGED_SCHEMA)
    return merged.filter(F.col("epoch") < sinks.epochs_done(spark, f"{out}/applied")).drop("epoch")


def run_merge_incremental(spark: SparkSession, lines_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Applies every available batch exactly once; returns the merged dataset."""
    sinks.run_batches(lines_stream, lambda b, e: append_batches(spark, b, out, e), checkpoint)
    return read_merged(spark, out)
