"""Predicates, masks, rounding and percentages on numeric columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_RULES


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double half away from zero by scaling first.

    ``F.round(x, d)`` rounds the decimal text of the double, which differs from
    rounding the scaled binary value on about one ratio in two thousand;
    scaling first rounds the same way as the usual ``round(x * 10^d) / 10^d``.
    """
    scale = float(10 ** digits)
    return F.round(x * scale) / scale


def percent(n: Column, d: Column) -> Column:
    """n * 100 / d as a double, multiplying first; NULL when d is 0 or NULL."""
    return F.try_divide(n.cast("double") * 100.0, d)


def out_of_range(c: Column, lo: int = DEFAULT_RULES.duration_min, hi: int = DEFAULT_RULES.duration_max) -> Column:
    """True below lo or above hi; both bounds valid; NULL stays NULL."""
    return (c < lo) | (c > hi)


def null_outside(c: Column, lo: int = DEFAULT_RULES.duration_min, hi: int = DEFAULT_RULES.duration_max) -> Column:
    """Mask a value outside [lo, hi] to NULL, keeping the row."""
    return F.when(c.between(lo, hi), c)


def flag_below(c: Column, threshold: int = DEFAULT_RULES.bot_threshold) -> Column:
    """True when the value is below the threshold (negatives included); NULL stays NULL."""
    return c < threshold


def load_stamp(at: _dt.datetime | None = None) -> Column:
    """One audit time for every row of a load.

    Pass the time fixed once per run; without it the query's start time is used,
    which changes on every action of a lazy DataFrame.
    """
    if at is None:
        return F.current_timestamp()
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return F.lit(at).cast("timestamp")
