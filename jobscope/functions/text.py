"""String expressions on postings: location paths and keyword strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.schema import AREA_DOT


def area_segments(job_area: Column) -> Column:
    """Location path split on ``·`` after removing any trailing run of dots.

    Segments are kept exactly, inner empty segments included; another dot
    character (such as ``・``) does not split. Null stays null.
    """
    return F.split(F.regexp_replace(job_area, AREA_DOT + r"+\z", ""), AREA_DOT, -1)


def city_of(job_area: Column) -> Column:
    """First path segment."""
    return F.get(area_segments(job_area), 0)


def district_of(job_area: Column) -> Column:
    """Second path segment when the path reaches zone level, else null."""
    seg = area_segments(job_area)
    return F.when(F.size(seg) >= 3, F.get(seg, 1))


def zone_of(job_area: Column) -> Column:
    """Third path segment when the path reaches zone level, else null."""
    seg = area_segments(job_area)
    return F.when(F.size(seg) >= 3, F.get(seg, 2))


def keyword_list(keywords: Column) -> Column:
    """Non-empty ``#``-separated pieces, untrimmed and case-sensitive.

    Repeats stay. ``C#`` reads as ``C`` followed by the next tag because the
    stored form does not escape ``#``. Null gives null, so an ``explode`` of it
    yields no rows.
    """
    return F.filter(F.split(keywords, "#", -1), lambda k: k != F.lit(""))
