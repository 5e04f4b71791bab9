"""Relative time on a per-series axis.

Minutes are fractional and measured from each series' first row, or from an origin the
caller gives (the same instant for every series, or a column such as a meal onset), so
rows before the origin get negative minutes. The series minimum is a window partitioned
by the series key, so on input already partitioned by that key no shuffle is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from chamberflow.functions.measures import minutes_between

KEY = ("session_id", "room")


def relative_time(df: DataFrame, origin: str | Column | None = None, key: Sequence[str] = KEY,
                  time: str = "ts", out: str = "relative_time_min") -> DataFrame:
    """Adds ``out``: minutes from the origin to ``time``."""
    if origin is None:
        start = F.min(time).over(Window.partitionBy(*key))
    elif isinstance(origin, str):
        start = F.lit(origin).cast("timestamp_ntz")
    else:
        start = origin
    return df.withColumn(out, minutes_between(start, F.col(time)))
