"""Conversion rates shrunk towards what all devices have in common, so that few sessions prove little.

Each device's true rate is taken as drawn from one Beta distribution, fitted to all
devices by maximum likelihood. It is written here by its mean m and its spread s: a
device with n sessions and x conversions then has the likelihood

    prod(m + j*s, j < x) * prod(1 - m + j*s, j < n - x) / prod(1 + j*s, j < n)

Spread 0 means that all devices convert alike, and a spread without bound that each
always or never converts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WIDEST, NARROWEST = np.log(1e9), np.log(1e-12)  # logarithms of the spreads tried
SERIES_FROM = 64.0  # where a series replaces single terms


def _log_rising(base: float, s: float, counts: np.ndarray) -> np.ndarray:
    """Sum of ln(base + j*s) over j < count, for each count.

    The first terms are added one by one and the rest by Stirling's series, written so that large parts do not cancel.
    """
    if base == 0:
        return np.where(counts > 0, -np.inf, 0.0)
    lead = int(max(0.0, np.ceil(SERIES_FROM - base / s))) if s > 0 else 0
    steps = np.concatenate([[0.0], np.cumsum(np.log(base + s * np.arange(lead)))])
    out = steps[np.minimum(counts, lead).astype(int)]
    rest = np.maximum(counts - lead, 0.0)
    start = base + lead * s  # the rest is ln(start) + ln(start + s) + ...
    grown = rest * s / start
    z = start / s if s > 0 else np.inf
    series = rest * (np.log(start) - 1) + ((z + rest - 0.5) * np.log1p(grown) if s > 0 else rest)
    return out + series + (1 / (12 * (z + rest)) - 1 / (12 * z) if s > 0 else 0.0)


def _best(f: Callable[[float], float], low: float, high: float, steps: int = 60) -> float:
    """The argument at which a function with one peak is highest, by golden section."""
    ratio = (np.sqrt(5) - 1) / 2
    a, b = high - ratio * (high - low), low + ratio * (high - low)
    fa, fb = f(a), f(b)
    for _ in range(steps):
        if fa >= fb:
            high, b, fb = b, a, fa
            a = high - ratio * (high - low)
            fa = f(a)
        else:
            low, a, fa = a, b, fb
            b = low + ratio * (high - low)
            fb = f(b)
    return (low + high) / 2


def fit_beta(n: np.ndarray, x: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Mean and spread of the Beta distribution that makes the counts likeliest; the spread may be 0 or infinite."""
    pooled = float(weight @ x / (weight @ n)) if len(n) else 0.0
    if pooled in (0.0, 1.0):
        return pooled, 0.0  # all devices are alike
    if np.all((x == 0) | (x == n)) and np.any(n > 1):
        return pooled, np.inf

    def likelihood(m: float, s: float) -> float:
        return float(weight @ (_log_rising(m, s, x) + _log_rising(1 - m, s, n - x) - _log_rising(1.0, s, n)))

    def mean_at(s: float) -> float:
        logit = _best(lambda v: likelihood(1 / (1 + np.exp(-v)), s), -25.0, 25.0)
        return 1 / (1 + np.exp(-logit))

    def profile(log_s: float) -> float:
        return likelihood(mean_at(np.exp(log_s)), np.exp(log_s))

    tried = np.linspace(NARROWEST, WIDEST, 50)
    top = int(np.argmax([profile(t) for t in tried]))
    log_s = _best(profile, tried[max(top - 1, 0)], tried[min(top + 1, len(tried) - 1)])
    if profile(log_s) <= likelihood(pooled, 0.0) + 1e-9 * abs(likelihood(pooled, 0.0)) + 1e-9:
        return pooled, 0.0
    return mean_at(np.exp(log_s)), float(np.exp(log_s))


def device_ranking_shrunk(silver: DataFrame) -> DataFrame:
    """Devices by shrunk conversion rate, (x + a) / (n + a + b) for the fitted Beta(a, b), highest first.

    The fit sees how many devices share each pair of counts, which stays short even where
    senders make up device names: those have few sessions each.
    """
    devices = silver.where("converted IS NOT NULL").groupBy("device") \
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("conversions"))
    pairs = np.array(devices.groupBy("sessions", "conversions").agg(F.count(F.lit(1))).collect(), np.float64).reshape(-1, 3)
    mean, spread = fit_beta(pairs[:, 0], pairs[:, 1], pairs[:, 2])
    raw = F.col("conversions") / F.col("sessions")
    if spread == 0:
        shrunk = F.lit(mean)
    elif spread == np.inf:
        shrunk = raw
    else:
        shrunk = (F.col("conversions") * spread + mean) / (F.col("sessions") * spread + 1)
    rated = devices.select("device", "sessions", "conversions", raw.alias("raw_rate"), shrunk.alias("shrunk_rate"))
    return rated.withColumn("conversion_rank", F.row_number().over(Window.orderBy(F.desc("shrunk_rate"), F.desc("sessions"), "device")))
