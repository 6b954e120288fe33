"""Cleaning of the flat extracts: blanks, dates, single flags, names and token lists.

All operators are narrow (no shuffle): one output row per input row, or one row
per token for the explode operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.functions.dates import parse_release_date
from curatio.functions.text import blank_as_null, blank_to_null, strip, title_case

__all__ = [
    "blank_to_null",
    "normalize_release_date",
    "flag_singles",
    "valid_album_rows",
    "normalize_artist_names",
    "explode_nationalities",
    "explode_genres",
    "clean_artist_name",
    "single_flag",
    "genre_tokens",
    "nationality_tokens",
]


def normalize_release_date(raw_tracks: DataFrame) -> DataFrame:
    """(src_pos, release_date as a date); bad or year-0000 dates become null."""
    return raw_tracks.select("src_pos", parse_release_date("release_date").alias("release_date"))


def single_flag(track_name: Column, album_name: Column) -> Column:
    """True when track and album names match after strip and lower-case; false if either is null."""
    return F.coalesce(F.lower(strip(track_name)) == F.lower(strip(album_name)), F.lit(False))


def flag_singles(raw_tracks: DataFrame) -> DataFrame:
    """(src_pos, is_single) over the rows after blank_to_null."""
    clean = blank_to_null(raw_tracks)
    return clean.select("src_pos", single_flag(F.col("track_name"), F.col("album_name")).alias("is_single"))


def valid_album_rows(raw_tracks: DataFrame) -> DataFrame:
    """Rows naming an album by both name and id (neither null nor blank), values kept exactly."""
    clean = blank_to_null(raw_tracks)
    return clean.filter(F.col("album_name").isNotNull() & F.col("spotify_album_id").isNotNull()).select(
        "src_pos", "spotify_album_id", "album_name"
    )


def clean_artist_name(c: Column) -> Column:
    """Stripped, title-cased artist name; null for null or blank input."""
    return title_case(blank_as_null(strip(c)))


def normalize_artist_names(raw_artist_nationalities: DataFrame) -> DataFrame:
    """(src_pos, artist_name) with names stripped and title-cased."""
    return raw_artist_nationalities.select("src_pos", clean_artist_name(F.col("artist_name")).alias("artist_name"))


def _tokens(c: Column, delimiter_regex: str, lower: bool) -> Column:
    parts = F.transform(F.split(c, delimiter_regex), lambda t: F.lower(strip(t)) if lower else strip(t))
    return F.filter(parts, lambda t: t != "")


def nationality_tokens(c: Column) -> Column:
    """The non-empty, stripped tokens of a '/'-separated list of nationalities."""
    return _tokens(c, "/", lower=False)


def explode_nationalities(raw_artist_nationalities: DataFrame) -> DataFrame:
    """One row per non-empty stripped '/'-separated nationality token, token_no counting kept tokens."""
    return raw_artist_nationalities.select(
        "src_pos",
        clean_artist_name(F.col("artist_name")).alias("artist_name"),
        F.posexplode(nationality_tokens(F.col("nationality"))).alias("token_no", "nationality"),
    ).select("src_pos", "token_no", "artist_name", "nationality")


def genre_tokens(c: Column) -> Column:
    """The non-empty, stripped, lower-cased tokens of a comma-separated genre list (repeats kept)."""
    return _tokens(c, ",", lower=True)


def explode_genres(raw_tracks: DataFrame) -> DataFrame:
    """One row per genre token of each raw track row: (src_pos, token_no, genre_name)."""
    return raw_tracks.select(
        "src_pos", F.posexplode(genre_tokens(F.col("genre_name"))).alias("token_no", "genre_name")
    )
