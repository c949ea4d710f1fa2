"""Text normalisation of device, country and label columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.config import SPACES, DEFAULT_RULES


def trim_spaces(c: Column) -> Column:
    """Strip the Unicode space characters in ``SPACES`` from both ends.

    Tabs and newlines are kept, so a tab-padded value stays distinct.
    """
    return F.btrim(c, F.lit(SPACES))


def normalize_device(c: Column) -> Column:
    """Device class as reported on: trimmed of spaces, then lower-cased. NULL stays NULL."""
    return F.lower(trim_spaces(c))


def normalize_code(c: Column) -> Column:
    """Upper-case a code without trimming or validating it."""
    return F.upper(c)


def fill_missing(c: Column, default: str = DEFAULT_RULES.unknown_country) -> Column:
    """Replace NULL (only NULL; an empty string stays empty) with a default."""
    return F.coalesce(c, F.lit(default))


def normalize_country(c: Column, default: str = DEFAULT_RULES.unknown_country) -> Column:
    """Silver country: upper-cased, untrimmed, NULL becomes the default code."""
    return fill_missing(normalize_code(c), default)
