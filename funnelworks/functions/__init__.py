"""Column -> Column building blocks shared by every layer."""

from funnelworks.functions.text import trim_spaces, normalize_device, normalize_code, normalize_country, fill_missing
from funnelworks.functions.time import parse_event_ts, utc_instant, wall_clock, event_date, monday_of
from funnelworks.functions.numeric import (
    round_half_away, percent, out_of_range, null_outside, flag_below, load_stamp,
)
from funnelworks.functions.aggregates import sum_true

__all__ = [
    "trim_spaces", "normalize_device", "normalize_code", "normalize_country", "fill_missing",
    "parse_event_ts", "utc_instant", "wall_clock", "event_date", "monday_of",
    "round_half_away", "percent", "out_of_range", "null_outside", "flag_below", "load_stamp",
    "sum_true",
]
