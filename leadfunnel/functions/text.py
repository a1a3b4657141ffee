"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace, tabs included (Java regex, Unicode classes on).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def strip_or_label(c: Column | str, label: str) -> Column:
    """Strip Unicode whitespace and label nulls, so that missing values form one group."""
    return F.coalesce(strip_unicode(c), F.lit(label))
