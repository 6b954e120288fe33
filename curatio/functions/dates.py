"""Release-date parsing for dates given at day, month or year precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curatio.functions.text import strip

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_release_date(c: Column | str) -> Column:
    """Strip, pad ``YYYY`` with ``-01-01`` and ``YYYY-MM`` with ``-01``, then parse ``YYYY-MM-DD``.

    Anything that is then not a valid proleptic Gregorian calendar date (``n/a``,
    February 30th, empty text) or has year 0000 becomes null.
    """
    s = strip(F.col(c) if isinstance(c, str) else c)
    padded = (
        F.when(F.length(s) == 4, F.concat(s, F.lit("-01-01")))
        .when(F.length(s) == 7, F.concat(s, F.lit("-01")))
        .otherwise(s)
    )
    return F.when(
        padded.rlike(ISO_DATE_PATTERN) & (F.substring(padded, 1, 4) != "0000"),
        F.try_to_date(padded, "yyyy-MM-dd"),
    )
