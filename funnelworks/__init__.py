"""funnelworks: conversion-funnel analytics on Spark.

Raw tracker sessions and a page dimension go through bronze (typed copy),
silver (cleaned rows) and gold (small aggregates) layers, plus data-quality
reports, funnel analyses, incremental refreshes and streaming jobs. Every
operator is a lazy DataFrame -> DataFrame (or Column -> Column) function built
from Spark's own expressions, so the same logic serves batch, incremental and
streaming runs.
"""

from funnelworks.config import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
