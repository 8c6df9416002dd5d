"""Rounding that matches decimal arithmetic rather than binary doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, scale: int) -> Column:
    """Round half away from zero at ``scale`` decimals."""
    return F.round(col, scale)


def exact_mean_rounded(col: Column, scale: int) -> Column:
    """Mean of values with few decimals, rounded half away from zero.

    The mean is taken over ``decimal(24,8)`` so that a true tie such as
    12.345 is not lost to binary rounding before ``round`` sees it.
    """
    return F.round(F.avg(col.cast("decimal(24,8)")), scale).cast("double")
