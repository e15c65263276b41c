"""Words and word runs of a text as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | Column) -> Column:
    """Lower-cased words of digits, letters and characters beyond ASCII; null gives none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once. Spark copies an expression into every
    place that uses it, and a lambda would compute it again for every element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def runs(of: Column, width: int, make) -> Column:
    """``make(slice)`` for every run of ``width`` consecutive elements. A shorter,
    non-empty array is its own only run; an empty one has none."""

    def every(bound: Column) -> Column:
        last = F.greatest(F.size(bound) - (width - 1), F.least(F.size(bound), F.lit(1)))
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: make(F.slice(bound, i, width)))

    return let(of, every)
