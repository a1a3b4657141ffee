"""Lenient timestamp parsing of landed date text.

Accepted forms, all giving an absolute instant independent of the session time zone:

* ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd``, read as UTC;
* browser style ``EEE MMM dd yyyy HH:mm:ss GMT+hhmm (zone name)``, converted to UTC.

Anything else (``32/13/2026``, blank tokens) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BROWSER = r"^[A-Za-z]{3} ([A-Za-z]{3} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) GMT([+-][0-9]{4})( \(.*\))?$"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_landed_timestamp(c: Column | str) -> Column:
    """Parse one of the accepted date forms to a timestamp, else null."""
    text = F.col(c) if isinstance(c, str) else c
    browser = F.concat_ws(" ", F.regexp_extract(text, _BROWSER, 1), F.regexp_extract(text, _BROWSER, 2))
    return (
        F.when(text.rlike(_ISO_TIME), F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))
        .when(text.rlike(_ISO_DATE), F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd Z")))
        .when(text.rlike(_BROWSER), F.try_to_timestamp(browser, F.lit("MMM dd yyyy HH:mm:ss Z")))
    )
