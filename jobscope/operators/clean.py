"""One row per distinct posting, with one spelling for what differs only in form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.schema import AREA_DOT, INT_COLUMNS, POSTING_COLUMNS

#: Labels from fixed sets; white space inside them means nothing.
LABEL_COLUMNS = ("experience_requirement", "education_requirement", "company_scale")

_SPACE = r"\p{IsWhite_Space}+"
_OUTER_SPACE = rf"\A{_SPACE}|{_SPACE}\z"


@F.pandas_udf(T.ArrayType(T.StringType()))
def _compatible_form(pieces: pd.Series) -> pd.Series:
    """Unicode form NFKC, which Spark has no function for."""
    plain = lambda piece: None if piece is None else unicodedata.normalize("NFKC", piece)
    return pieces.map(lambda row: None if row is None else [plain(piece) for piece in row])


def _lower(text: Column) -> Column:
    """A-Z as a-z, nothing else."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def plain_form(text: Column) -> Column:
    """The text without differences in width, the case of A-Z and white space."""
    return F.regexp_replace(_lower(F.get(_compatible_form(F.array(text)), 0)), _SPACE, "")


def clean_keywords(keywords: Column) -> Column:
    """Distinct keywords in order of first appearance; case, width and outer spaces don't count.

    Null gives an empty list.
    """
    pieces = _compatible_form(F.split(F.coalesce(keywords, F.lit("")), "#", -1))
    plain = F.transform(pieces, lambda k: _lower(F.regexp_replace(k, _OUTER_SPACE, "")))
    return F.array_distinct(F.filter(plain, lambda k: k != F.lit("")))


def clean_postings(postings: DataFrame) -> DataFrame:
    """Distinct cleaned postings: ``idx`` (the smallest), the posting columns and ``copies``.

    Text loses white space at both ends, and text left empty becomes null;
    labels lose inner white space too; areas use one kind of dot; ``keywords``
    becomes a list. Unknown labels stay. Copies are combined before the
    shuffle, so a posting repeated very often fills no task.
    """

    def cleaned(name: str) -> Column:
        value = F.col(name)
        if name in INT_COLUMNS:
            return value
        if name == "keywords":
            return clean_keywords(value)
        if name == "job_area":
            value = F.translate(value, "・", AREA_DOT)
        return F.nullif(F.regexp_replace(value, _SPACE if name in LABEL_COLUMNS else _OUTER_SPACE, ""), F.lit(""))

    rows = postings.select("idx", *[cleaned(c).alias(c) for c in POSTING_COLUMNS])
    counted = rows.groupBy(*POSTING_COLUMNS).agg(F.min("idx").alias("idx"), F.count(F.lit(1)).alias("copies"))
    return counted.select("idx", *POSTING_COLUMNS, "copies")


def keyword_pairs(keyword_lists: DataFrame) -> DataFrame:
    """Pairs of keywords that occur together, with their lift.

    ``keyword_lists`` has one list of distinct ``keywords`` per posting. It is
    read three times, so pass a stored table. Lift is the number of postings
    with both, over the number expected if the two were independent. Ordered
    by postings, most first.
    """
    lists = keyword_lists.filter(F.size("keywords") > 0).select(F.sort_array("keywords").alias("keywords"))
    single = lists.select(F.explode("keywords").alias("keyword")).groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    # The second keyword comes from the rest of the list, so that no row holds all its pairs at once.
    first = lists.select(F.posexplode("keywords").alias("at", "keyword_a"), "keywords")
    rest = F.slice("keywords", F.col("at") + 2, F.size("keywords"))
    pairs = first.select("keyword_a", F.explode(rest).alias("keyword_b")).groupBy("keyword_a", "keyword_b")
    total = lists.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (
        pairs.agg(F.count(F.lit(1)).alias("postings"))
        .join(single.select(F.col("keyword").alias("keyword_a"), F.col("n").alias("_a")), "keyword_a")
        .join(single.select(F.col("keyword").alias("keyword_b"), F.col("n").alias("_b")), "keyword_b")
        .select(
            "keyword_a",
            "keyword_b",
            "postings",
            (F.col("postings").cast("double") * total / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
        )
        .orderBy(F.col("postings").desc(), "keyword_a", "keyword_b")
    )
