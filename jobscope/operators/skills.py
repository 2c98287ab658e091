"""Skills that employers ask for in threes and more."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sets(keyword_lists: DataFrame, min_share: Fraction) -> tuple[DataFrame, int]:
    """Sets of keywords (``skills``, sorted) in at least ``min_share`` of the lists, with ``postings``; and the number of lists.

    ``keyword_lists`` has one list of distinct ``keywords`` per posting; empty
    lists don't count. Only keywords that are frequent by themselves reach the
    driver: at most a list's mean length over ``min_share``.
    """
    lists = keyword_lists.filter(F.size("keywords") > 0)
    total = lists.count()
    least = max(1, -(-min_share.numerator * total // min_share.denominator))
    # Half a row less, so that rounding can't raise the smallest count that is enough.
    growth = FPGrowth(itemsCol="keywords", minSupport=(least - 0.5) / max(total, 1))
    sets = growth.fit(lists).freqItemsets
    return sets.select(F.sort_array("items").alias("skills"), F.col("freq").alias("postings")), total


def skill_rules(sets: DataFrame, total: int) -> DataFrame:
    """For each frequent set of three or more skills and each skill in it: how often it comes with the others.

    ``sets`` holds all frequent sets and is read three times, so pass a stored
    table. ``confidence`` is the share of postings with all of ``given`` that
    ask for ``also`` as well; ``lift`` is that over the share of all postings.
    """
    rules = sets.filter(F.size("skills") > 2).select("skills", "postings", F.explode("skills").alias("also"))
    rules = rules.select(F.array_remove("skills", F.col("also")).alias("given"), "also", "postings")
    # Every part of a frequent set is frequent too, so both joins find their row.
    given = sets.select(F.col("skills").alias("given"), F.col("postings").alias("given_postings"))
    single = sets.filter(F.size("skills") == 1).select(F.get("skills", F.lit(0)).alias("also"), F.col("postings").alias("also_postings"))
    confidence = F.col("postings") / F.col("given_postings")
    return rules.join(given, "given").join(single, "also").select(
        "given", "also", "postings", confidence.alias("confidence"), (confidence / (F.col("also_postings") / F.lit(total))).alias("lift")
    )
