"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the mix by its weight. Within a source each
document has the same expected number of copies (target words over source
words). The documents stand in one fixed order, the expected copies are summed
along it from a random offset, and a document is taken once for every whole
number that its own step crosses. The order is by size, so the words taken
stay close to the target although documents differ in length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.storage import source_key, stored, word_count

#: A source's documents are ordered in buckets of about this many rows, each sorted by its own task.
ROWS_PER_BUCKET = 200_000
#: Parts into which a source's documents are dealt while they look up its target.
SALTS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes``: source_key, source, source_size. Sources in code point order,
    null last, take the weights in turn. Together they get as many words as
    all sources hold; none gets more than ``max_repeat`` times its own words,
    and what it can't take goes to the others by weight. The table has one row
    per source, so ordering it in one task is cheap.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("cap").over(by_room) - F.col("cap"))
    weight_left = F.sum("weight").over(everything) - (F.sum("weight").over(by_room) - F.col("weight"))
    return (
        sizes.withColumn("place", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_repeat))
        # The level rises while sources fill up and falls after the last full one: its maximum is the common level.
        .withColumn("level", left / weight_left)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source_key", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeat: int = 3,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Copies of every document in the mix: id, source, size, source_size, target, copies.

    Sizes are words. A null text has size 0; a null source is a source of its
    own. Sources without words have target 0 and their documents 0 copies.
    Repeated rows count each for itself. An empty table gives an empty result.
    Other columns of ``docs`` are ignored. The same rows and seed give the same copies.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            source_key(F.col(source_col)).alias("source_key"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "mix",
    )
    sources = sized.groupBy("source_key").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")
    )
    rates = source_targets(sources, weights, max_repeat).join(sources.select("source_key", "rows"), "source_key")
    split = F.ceil(F.col("rows") / ROWS_PER_BUCKET)
    # A source's line is copied for every salt, so the documents of a large source meet it in many tasks.
    rates = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    placed = (
        sized.withColumn("salt", F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS)).cast("int")).join(rates, ["source_key", "salt"])
        .withColumn("size_class", F.floor(8 * F.log2(F.col("size") + 1.0)))
        .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), split))
    )
    bucket = ["source_key", "size_class", "bucket"]
    # Dealt out anew by bucket: a source that holds much of the data isn't counted or ordered by one task.
    placed = placed.repartition(*bucket)
    before = Window.partitionBy("source_key").orderBy("size_class", "bucket")
    starts = (
        placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).select(*bucket, (F.sum("n").over(before) - F.col("n")).alias("start"))
    )
    within = Window.partitionBy(*bucket).orderBy("size", "doc_id")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(1 << 20)) / float(1 << 20)
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, bucket)
        .withColumn("place", F.col("place") + F.col("start"))
        .withColumn("copies", F.floor(rate * (F.col("place") + 1) + offset) - F.floor(rate * F.col("place") + offset))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )
