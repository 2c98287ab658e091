"""Finding the few rows of a wide table that a list of ids may name, without moving the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. More ids than that let more rows through, which only costs time.
FILTER_BITS = 1 << 26
#: Bits of one bitmap, as ``bitmap_construct_agg`` builds it.
BITMAP_BITS = 1 << 15


def split_by_ids(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Rows that may have one of the ids, and rows that surely have none.

    A join shuffles whole rows even if it keeps few of them. Here the hashes of
    all ids fill one bit each of bitmaps that take 8 MB at most and are
    broadcast, so only the first part is left to join. Rows without an id may
    be in either part.
    """
    cell = F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(FILTER_BITS))
    bitmaps = (
        ids.select(cell.alias("_cell"))
        .groupBy(F.floor(F.col("_cell") / BITMAP_BITS).alias("_bitmap_no"))
        .agg(F.bitmap_construct_agg(F.col("_cell") % BITMAP_BITS).alias("_bitmap"))
    )
    byte = F.expr("substring(_bitmap, cast(_bit div 8 as int) + 1, 1)")
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("_bit") % 8).cast("int")) == 1
    marked = (
        rows.withColumn("_bitmap_no", F.floor(cell / BITMAP_BITS)).withColumn("_bit", cell % BITMAP_BITS)
        .join(F.broadcast(bitmaps), "_bitmap_no", "left")
        .withColumn("_listed", F.coalesce(is_set, F.lit(False)))
    )
    return marked.filter("_listed").select(*rows.columns), marked.filter("not _listed").select(*rows.columns)
