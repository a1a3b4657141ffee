"""Column-level building blocks shared by the operators."""

from leadfunnel.functions.dates import parse_landed_timestamp
from leadfunnel.functions.numeric import (
    flag,
    is_numeral,
    numeral_to_double,
    percent,
    round_half_even,
    safe_ratio,
    wilson_bounds,
    z_for_confidence,
)
from leadfunnel.functions.text import strip_or_label, strip_unicode

__all__ = [
    "flag",
    "is_numeral",
    "numeral_to_double",
    "parse_landed_timestamp",
    "percent",
    "round_half_even",
    "safe_ratio",
    "strip_or_label",
    "strip_unicode",
    "wilson_bounds",
    "z_for_confidence",
]
