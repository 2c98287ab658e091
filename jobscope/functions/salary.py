"""Salary expressions: card salary text, months paid, annual pay and midpoint.

Salaries are monthly, in thousand CNY. Annual pay is reported in ten-thousand
CNY: ``months * (min + max) / 2 / 10``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.functions.rounding import EXACT_TYPE
from jobscope.schema import AREA_DOT

# Months paid per year when no bonus label is given.
DEFAULT_MONTHS = 12

_ASCII_INT = r"\A[0-9]+\z"


def _strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def months_paid(annual_bonus: Column) -> Column:
    """Months paid per year as an exact decimal.

    A null bonus means twelve. Otherwise the label loses its last character,
    whatever it is, and the rest is read as a decimal number with surrounding
    spaces ignored: ``13薪`` is 13, ``13`` is 1, ``十三薪`` and ``薪`` are null.
    """
    rest = F.left(annual_bonus, F.char_length(annual_bonus) - 1)
    number = _strip_space(rest).try_cast("decimal(16,6)")
    return F.when(annual_bonus.isNull(), F.lit(DEFAULT_MONTHS).cast("decimal(16,6)")).otherwise(number)


def annual_total(min_salary: Column, max_salary: Column, annual_bonus: Column) -> Column:
    """``months * (min + max)`` as an exact decimal; divide by 20 for annual pay."""
    bounds = midpoint_total(min_salary, max_salary).cast("decimal(20,0)")
    return (months_paid(annual_bonus) * bounds).cast(EXACT_TYPE)


def annual_salary(min_salary: Column, max_salary: Column, annual_bonus: Column) -> Column:
    """Yearly pay in ten-thousand CNY, unrounded, as a double."""
    return annual_total(min_salary, max_salary, annual_bonus).cast("double") / F.lit(20.0)


def midpoint_total(min_salary: Column, max_salary: Column) -> Column:
    """``min + max`` as a long; null when either bound is null."""
    return min_salary.cast("long") + max_salary.cast("long")


def monthly_midpoint(min_salary: Column, max_salary: Column) -> Column:
    """``(min + max) / 2`` as a double; null when either bound is null."""
    return midpoint_total(min_salary, max_salary).cast("double") / F.lit(2.0)


def salary_text_parts(salary_text: Column) -> dict[str, Column]:
    """Split card salary text such as ``10-15K·13薪`` into its parts.

    Every upper-case ``K`` is removed. The range is the piece before the first
    ``·`` and the bonus label the piece after it (up to any next ``·``; null
    when there is none). The range splits on ``-``; its first two pieces are
    the bounds, each a base-10 integer of ASCII digits, else null.
    """
    text = F.replace(salary_text, F.lit("K"), F.lit(""))
    dot_parts = F.split(text, AREA_DOT, -1)
    salary_range = F.get(dot_parts, 0)
    bonus = F.get(dot_parts, 1)
    bounds = F.split(salary_range, "-", -1)

    def bound(i: int) -> Column:
        piece = F.get(bounds, i)
        return F.when(piece.rlike(_ASCII_INT), piece.try_cast("int"))

    return {"min_salary": bound(0), "max_salary": bound(1), "annual_bonus": bonus}
