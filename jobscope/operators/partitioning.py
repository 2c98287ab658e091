"""Partitioning helpers for CPU-heavy stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task of a CPU-heavy stage takes on average, and most that one holds in memory.
ROWS_PER_TASK = 1_000
#: Tasks for each core that a micro-batch is dealt over.
STREAM_TASKS_PER_CORE = 4


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deals stored rows out by ``key`` before a CPU-heavy stage, ``ROWS_PER_TASK`` to a task.

    Parsing a page costs far more than moving it. Pages are so alike that a
    file of little size holds very many, so their number and not their size
    decides: more pages make more tasks, not longer ones. Few rows are dealt
    over the session's shuffle partitions, or stay where they are if they lie
    in at least as many files as there are cores. The rows of a micro-batch
    can't be counted beforehand; they are dealt over a few tasks for each core,
    since a single file may hold most of them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    # A join by the key itself would pass for this step, and its tasks are as few as the size of their rows allows.
    dealt_by = F.xxhash64(key)
    if df.isStreaming:
        return df.repartition(cores * STREAM_TASKS_PER_CORE, dealt_by)
    rows = df.select(key).count()
    if rows <= cores * ROWS_PER_TASK and len(df.inputFiles()) >= cores:
        return df
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, dealt_by)
