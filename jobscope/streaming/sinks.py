"""Restart-safe streaming sinks built on Parquet logs.

Structured Streaming replays the last unfinished micro-batch after a restart,
with the same epoch id and the same input. There are two kinds of log:

* ``write_epoch`` puts a micro-batch into its own ``epoch=<id>`` partition
  with dynamic partition overwrite, so a replay rewrites exactly what the
  failed attempt wrote and nothing is lost or doubled.
* ``append_latest`` keeps the newest row of every key. Its files cover spans of
  epochs: eight spans of a size are merged into one of the next size. A
  micro-batch so costs its own rows plus now and then a merge, not the whole
  store, and readers open few spans however long the job has run. Superseded
  spans are left on disk; nothing reads them any more.

Progress (offsets, aggregation state) lives in the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    """Writes ``df`` as partition ``epoch=<epoch_id>`` of ``folder``, replacing only it."""
    (
        df.withColumn("epoch", F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(folder)
    )


def read_log(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All epochs of a log folder (``epoch`` column included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", epoch BIGINT")
    return reader.parquet(folder)


#: So many spans of epochs are merged into one.
SPANS_PER_MERGE = 8


def live_spans(epochs: int) -> list[tuple[int, int]]:
    """First and end of the spans that hold the first ``epochs`` epochs, oldest first."""
    spans, size = [], 1
    while epochs:
        while epochs % (size * SPANS_PER_MERGE) == 0:
            size *= SPANS_PER_MERGE
        spans.append((epochs - size, epochs))
        epochs -= size
    return spans[::-1]


def latest_by(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the highest ``order`` for every key (null keys form their own key)."""
    values = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v")).select(*keys, "_v.*").select(*df.columns)


def epochs_done(spark: SparkSession, folder: str) -> int:
    """How many epochs a log of latest rows holds. Two marks take turns, so one is whole at any time."""
    done = 0
    for turn in (0, 1):
        try:
            mark = spark.read.schema("epochs BIGINT").parquet(f"{folder}/done-{turn}").agg(F.max("epochs")).first()[0]
        except AnalysisException as error:  # not written yet
            if not is_missing(error):
                raise
            continue
        done = max(done, mark or 0)
    return done


def _read_spans(spark: SparkSession, folder: str, schema: StructType, spans: list[tuple[int, int]]) -> DataFrame:
    paths = [f"{folder}/rows/span={first}-{end}" for first, end in spans]
    if not paths:
        return spark.createDataFrame([], schema)
    with_span = StructType([*schema, StructField("span", StringType())])
    return spark.read.schema(with_span).option("basePath", f"{folder}/rows").parquet(*paths).drop("span").select(*schema.names)


def append_latest(df: DataFrame, folder: str, epoch_id: int, keys: list[str], order: str, bucket: str | None = None) -> None:
    """Adds the rows of one epoch to a log of the latest row per key.

    ``order`` tells which row of a key is the latest. ``bucket`` may name a
    column of few values, the same for all rows of a key, whose values readers
    filter by. An epoch that the log already holds is skipped.
    """
    spark = df.sparkSession
    if epochs_done(spark, folder) > epoch_id:
        return
    first, end = live_spans(epoch_id + 1)[-1]
    merged = [span for span in live_spans(epoch_id) if span[0] >= first]
    if merged:
        df = df.unionByName(_read_spans(spark, folder, df.schema, merged))
    rows = latest_by(df, keys, order)
    writer = rows.repartition(bucket).write.partitionBy(bucket) if bucket else rows.write
    writer.mode("overwrite").parquet(f"{folder}/rows/span={first}-{end}")
    spark.range(epoch_id + 1, epoch_id + 2, 1, 1).toDF("epochs").write.mode("overwrite").parquet(f"{folder}/done-{epoch_id % 2}")


def read_latest(
    spark: SparkSession, folder: str, schema: str, keys: list[str], order: str, where: Column | None = None
) -> DataFrame:
    """The latest row of every key; ``where`` may pick buckets before the rows are read."""
    rows = _read_spans(spark, folder, StructType.fromDDL(schema), live_spans(epochs_done(spark, folder)))
    return latest_by(rows if where is None else rows.filter(where), keys, order)


def run_update_log(
    updates: DataFrame,
    folder: str,
    checkpoint: str,
    keys: list[str],
    available_now: bool = True,
) -> StreamingQuery:
    """Runs an ``update``-mode streaming aggregation by ``keys`` into a log of latest rows.

    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running and the caller owns the handle.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        append_latest(batch.withColumn("epoch", F.lit(epoch_id).cast("long")), folder, epoch_id, keys, "epoch")

    writer = updates.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_updates(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> DataFrame:
    """Current values of an aggregation that ``run_update_log`` wrote."""
    return read_latest(spark, folder, schema + ", epoch BIGINT", keys, "epoch").drop("epoch")


def run_batches(
    source: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Runs ``handle(micro_batch, epoch_id)`` for every micro-batch of ``source``."""
    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def is_missing(error: AnalysisException) -> bool:
    """True if a read failed only because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table that is one file or a folder of part files.

    New files that appear in a folder are picked up as new input; each file
    is read once (the checkpoint records which).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern, the path may name a file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
