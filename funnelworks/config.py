"""Constants of the cleaning rules, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass

# Space characters stripped from both ends of device and step labels: U+0020,
# U+00A0, U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000. Tabs and
# newlines are not among them.
SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class Rules:
    """Thresholds and defaults of the silver cleaning rules.

    duration_min / duration_max: valid session length in seconds, both bounds
    included; anything outside is masked to NULL in silver.
    bot_threshold: a raw duration below this flags the session as suspicious.
    unknown_country: stands in for a missing country code.
    """

    duration_min: int = 0
    duration_max: int = 7200
    bot_threshold: int = 5
    unknown_country: str = "UNKNOWN"
    # Largest dimension (in rows) that a join may broadcast to every task.
    broadcast_rows: int = 100_000


DEFAULT_RULES = Rules()
