"""Text expressions: blank detection, Unicode strip, title case and name keys.

Spark's ``trim`` removes only ASCII spaces, so whitespace handling here uses
Java regular expressions in Unicode mode (``(?U)``), where ``\\s`` is the Unicode
White_Space property (tabs, no-break spaces, line separators ...).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BLANK_PATTERN = r"(?U)^\s*$"
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"
# A run of letters or a run of non-letters; title case capitalises letter runs.
LETTER_RUNS_PATTERN = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for empty or whitespace-only text, null for null."""
    return _col(c).rlike(BLANK_PATTERN)


def blank_as_null(c: Column | str) -> Column:
    """The value, or null when it is empty or whitespace-only."""
    c = _col(c)
    return F.when(~c.rlike(BLANK_PATTERN), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (like Python's str.strip)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter, lower-case the rest.

    ``initcap`` only capitalises after spaces; here ``o'neil-ade`` becomes
    ``O'Neil-Ade`` and ``2baba`` becomes ``2Baba``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(LETTER_RUNS_PATTERN), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def name_key(c: Column | str) -> Column:
    """Case- and trailing-space-insensitive key: lower-cased, trailing spaces removed.

    This is how names compare in the model (artists, nationalities, owners).
    """
    return F.lower(F.rtrim(_col(c)))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every string column with empty or whitespace-only cells turned into null.

    Other values, including surrounding spaces of non-blank text, are kept exactly;
    non-string columns pass through unchanged.
    """
    cols = [
        blank_as_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)
