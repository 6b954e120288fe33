"""Declared schemas of the crawl inputs and flat extracts.

Reading with a declared schema skips inference, keeps nested types stable when
a batch lacks a field, and lets Parquet prune nested columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_TRACKS = _s(
    ("src_pos", LongType()),
    ("spotify_track_id", StringType()),
    ("track_name", StringType()),
    ("artist_name", StringType()),
    ("album_name", StringType()),
    ("spotify_album_id", StringType()),
    ("release_date", StringType()),
    ("genre_name", StringType()),
    ("playlist_name", StringType()),
    ("playlist_id_1", StringType()),
    ("batch_no", IntegerType()),
    ("fetched_at", TimestampType()),
)

RAW_PLAYLISTS = _s(
    ("src_pos", LongType()),
    ("spotify_playlist_id", StringType()),
    ("playlist_name", StringType()),
    ("playlist_owner", StringType()),
    ("number_of_tracks", LongType()),
    ("number_of_followers", LongType()),
    ("spotify_playlist_url", StringType()),
    ("is_public", BooleanType()),
)

RAW_ARTIST_NATIONALITIES = _s(
    ("src_pos", LongType()),
    ("artist_name", StringType()),
    ("nationality", StringType()),
)

COUNTRIES = _s(
    ("src_pos", LongType()),
    ("country_name", StringType()),
    ("nationality", StringType()),
    ("country_code", StringType()),
)

SEARCH_HIT = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("public", BooleanType()),
    ("owner", _s(("display_name", StringType()))),
    ("tracks", _s(("total", LongType()))),
    ("followers", _s(("total", LongType()))),
    ("external_urls", _s(("spotify", StringType()))),
)

PLAYLIST_SEARCH_PAGES = _s(
    ("batch_no", LongType()),
    ("page_no", IntegerType()),
    ("keyword", StringType()),
    ("fetched_at", TimestampType()),
    ("playlists", _s(("items", ArrayType(SEARCH_HIT, True)))),
)

ITEM_TRACK = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("uri", StringType()),
    ("artists", ArrayType(_s(("id", StringType()), ("name", StringType())), True)),
    ("album", _s(("id", StringType()), ("name", StringType()), ("release_date", StringType()))),
    ("external_urls", _s(("spotify", StringType()))),
)

PLAYLIST_ITEM_PAGES = _s(
    ("batch_no", LongType()),
    ("page_no", IntegerType()),
    ("playlist_id", StringType()),
    ("playlist_name", StringType()),
    ("next", StringType()),
    ("fetched_at", TimestampType()),
    ("items", ArrayType(_s(("track", ITEM_TRACK)), True)),
)

ARTIST_LOOKUPS = _s(
    ("request_id", LongType()),
    ("fetched_at", TimestampType()),
    ("artists", ArrayType(_s(("id", StringType()), ("genres", ArrayType(StringType(), True))), True)),
)

SOURCE_SCHEMAS = {
    "raw_tracks": RAW_TRACKS,
    "raw_playlists": RAW_PLAYLISTS,
    "raw_artist_nationalities": RAW_ARTIST_NATIONALITIES,
    "countries": COUNTRIES,
    "playlist_search_pages": PLAYLIST_SEARCH_PAGES,
    "playlist_item_pages": PLAYLIST_ITEM_PAGES,
    "artist_lookups": ARTIST_LOOKUPS,
}

# Flat extracts written by the crawl jobs.
SEARCH_EXTRACT = _s(
    ("url", StringType()),
    ("playlist_id", StringType()),
    ("name", StringType()),
    ("owner", StringType()),
    ("tracks_count", LongType()),
    ("saves_count", LongType()),
    ("is_public", BooleanType()),
)

SEARCH_EXTRACT_SHORT = _s(
    ("url", StringType()),
    ("name", StringType()),
    ("owner", StringType()),
    ("tracks_count", LongType()),
)

TRACK_EXTRACT = _s(
    ("playlist_id", StringType()),
    ("page_no", IntegerType()),
    ("position", IntegerType()),
    ("track_id", StringType()),
    ("track_name", StringType()),
    ("track_uri", StringType()),
    ("spotify_url", StringType()),
    ("artist_ids", StringType()),
    ("artist_names", StringType()),
    ("album_id", StringType()),
    ("album_name", StringType()),
    ("release_date", StringType()),
    ("playlist_name", StringType()),
    ("genres", StringType()),
)
