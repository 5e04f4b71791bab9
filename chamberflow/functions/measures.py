"""Column expressions over the two redundant measurement sets."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from chamberflow.schema import MEASURES

COMBINE_METHODS = ("mean", "median", "s1", "s2", "min", "max")


def clean(value: Column) -> Column:
    """NaN becomes NULL, so it neither propagates nor wins ``greatest``."""
    return F.nanvl(value, F.lit(None).cast("double"))


def set_value(set_no: int, measure: str) -> Column:
    return clean(F.col(f"s{set_no}.{measure}"))


def combine(a: Column, b: Column, method: str = "mean") -> Column:
    """Merge two readings of one measure.

    ``mean`` and ``median`` agree for two values and are NULL when either is missing;
    ``min``/``max`` skip a missing value; ``s1``/``s2`` pick a set.
    """
    if method in ("mean", "median"):
        return (a + b) / 2
    if method == "s1":
        return a
    if method == "s2":
        return b
    if method == "min":
        return F.least(a, b)
    if method == "max":
        return F.greatest(a, b)
    raise ValueError(f"unknown combine method {method!r}; expected one of {COMBINE_METHODS}")


def combined_measures(method: str = "mean") -> list[Column]:
    """One column per measure, named plainly, from the ``s1``/``s2`` structs."""
    return [combine(set_value(1, m), set_value(2, m), method).alias(m) for m in MEASURES]


def flat_sets() -> list[Column]:
    """Both sets as ``s1_<measure>`` and ``s2_<measure>`` columns, NaN as NULL."""
    return [set_value(s, m).alias(f"s{s}_{m}") for s in (1, 2) for m in MEASURES]


def relative_delta(a: Column, b: Column) -> Column:
    """``(a - b) / mean(a, b)``; NULL when a value is missing or the mean is zero."""
    return F.try_divide(a - b, (a + b) / 2)


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)
