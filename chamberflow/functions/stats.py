"""Student's t distribution for paired tests, as Arrow-batched pandas UDFs.

Spark has no t distribution. The tail probability is the regularized incomplete beta
function ``I_x(df/2, 1/2)`` with ``x = df / (df + t^2)``, evaluated by its continued
fraction (modified Lentz); the critical value inverts it by bisection. Both run once per
tested series, never per sample.
"""

from __future__ import annotations

import math
import sys
from itertools import count

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.types import DoubleType
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

# Ship this module's functions to Python workers by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-14
_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in count(1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if not abs(step - 1.0) >= _EPS:  # converged, or not a number
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """``I_x(a, b)`` for ``0 <= x <= 1``."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """``P(|T| >= |t|)`` for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def t_critical(df: float, level: float = 0.95) -> float:
    """The ``t`` with two-sided tail probability ``1 - level``."""
    if df is None or df <= 0:
        return float("nan")
    alpha = 1.0 - level
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > alpha:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) > alpha:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return (lo + hi) / 2.0


@pandas_udf(DoubleType())
def _p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if (pd.isna(a) or pd.isna(b)) else t_two_sided_p(float(a), float(b))
                      for a, b in zip(t, df)], dtype="float64")


@pandas_udf(DoubleType())
def _crit_udf(df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(b) else t_critical(float(b)) for b in df], dtype="float64")


def two_sided_p(t: Column, df: Column) -> Column:
    return _p_udf(t.cast("double"), df.cast("double"))


def critical_value_95(df: Column) -> Column:
    return _crit_udf(df.cast("double"))
