"""Rounding and bounding rules for scores.

Two roundings coexist on the platform: SQL ``ROUND`` (half away from zero, used
for report averages) and the application's ``floor(x + 0.5)`` on doubles (used
for quiz scores and risk scores). Both are kept distinct on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(c: Column, scale: int = 0) -> Column:
    """SQL ROUND: halves away from zero. Never banker's rounding."""
    return F.round(c, scale)


def whole(c: Column) -> Column:
    """Average rounded to a whole number, halves away from zero, as INT."""
    return F.round(c, 0).cast("int")


def app_round(c: Column) -> Column:
    """The application's rounding, ``floor(x + 0.5)`` on a double, as a BIGINT."""
    return F.floor(c.cast("double") + F.lit(0.5))


def clamp(c: Column, low: int = 0, high: int = 100) -> Column:
    """Limit to ``[low, high]``; NULL stays NULL (``greatest`` would turn it into ``low``)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def weighted_mean(score: Column, weight: Column) -> tuple[Column, Column]:
    """Numerator and denominator aggregates of a weighted mean over non-NULL scores."""
    has = score.isNotNull()
    num = F.sum(F.when(has, score.cast("double") * weight))
    den = F.sum(F.when(has, weight))
    return num, den
