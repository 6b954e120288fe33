"""Writers of flat extracts (files with a header row)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_extract(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> None:
    """Write ``df`` as a splittable extract with a header row and no index column.

    CSV keeps text exactly: leading and trailing spaces are not trimmed, quotes are
    escaped, and values may span lines (read back with ``multiLine``).
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    writer.save(path)
