"""Column expressions over whole texts, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    An array that a lambda refers to would otherwise be rebuilt for each of its elements.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of ``text`` between white space, in order; no words for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def total(values: Column) -> Column:
    """The sum of an array of integers, 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)


def below(limits: list[float], value: Column) -> Column:
    """How many of the ascending ``limits`` lie below ``value``: the number of its bin."""
    return F.size(F.filter(F.lit(limits).cast("array<double>"), lambda limit: limit < value))
