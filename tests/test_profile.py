"""Overview figures and constraint checks against answers worked out by hand on a small made-up model."""

import datetime as dt

import pytest

from curatio.operators import profile as P
from curatio.operators.model import MAX_NAME_LENGTH, Model, constraint_rejects

TABLES = {
    "artists": ("artist_id long, artist_name string", [(1, "Ada"), (2, "Ben"), (3, "Cleo"), (4, "Dot"), (5, " ")]),
    "tracks": (
        "track_id long, canonical_track_id string, track_name string, release_date date",
        [(1, "t1", "One", dt.date(2001, 5, 1)), (2, "t2", "Two", dt.date(2001, 1, 1)), (3, "t3", "Three", dt.date(1950, 1, 1)), (4, "t4", None, None)],
    ),
    "playlists": (
        "playlist_id long, spotify_playlist_id string, playlist_name string, playlist_owner string",
        [(1, "p1", "Mine", "ann"), (2, "p2", "Mix", "Spotify"), (3, "p3", "Lost", None)],
    ),
    "albums": ("album_id long, album_name string", [(1, "A"), (2, "A"), (3, "B")]),
    "genres": ("genre_id long, genre_name string", [(1, "afrobeats"), (2, "highlife"), (3, "unknown")]),
    "nationalities": (
        "nationality_id long, nationality string, country_name string, country_code string",
        [(1, "Nigerian", "Nigeria", "NG"), (2, "British", "United Kingdom", "GB"), (3, "Stateless", None, None)],
    ),
    "artist_tracks": ("artist_id long, track_id long, canonical_track_id string", [(1, 1, "t1"), (2, 1, "t1"), (2, 2, "t2"), (3, 3, "t3"), (4, 4, "t4")]),
    "playlist_tracks": ("playlist_id long, track_id long", [(1, 1), (1, 3), (2, 1), (2, 2), (3, 4)]),
    "track_genres": (
        "track_id long, canonical_track_id string, genre_name string",
        [(1, "t1", "afrobeats"), (1, "t1", "highlife"), (2, "t2", "afrobeats"), (3, "t3", "unknown"), (3, "t3", "highlife")],
    ),
    "album_playlist": ("album_id long, playlist_id long", []),
    "artist_nationalities": (
        "artist_id long, nationality_id long, nationality string",
        [(1, 1, "Nigerian"), (2, 1, "Nigerian"), (2, 2, "British"), (3, 2, "British"), (5, 3, "Stateless")],
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return Model({name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()})


def dated(model):
    return model.tracks.join(model.track_genres, "track_id").select("release_date", "genre_name")


FIGURES = {
    "entity counts": (P.entity_counts, [(5, 4, 3, 2, 3, 3)]),
    "averages": (P.relationship_averages, [(1.0, 1.25, pytest.approx(5 / 3))]),
    "missing names": (P.missing_name_counts, [(1, 1, 0)]),
    "unknown genre": (P.unknown_genre_tracks, [(1,)]),
    "no nationality": (P.artists_without_nationality, [(1,)]),
    # Ada; Ben; Cleo; Ada and Ben (the fifth artist's country is unknown)
    "region split": (P.artist_region_split, [(1, 1, 1, 2)]),
    "region tracks": (P.region_tracks, [("t1",), ("t2",)]),
    "region presence": (P.playlist_region_presence, [(3, 2, 1, pytest.approx(200 / 3))]),
    # only the first playlist is a user's: track one has artists of two nationalities, track three of one
    "cross-national": (P.cross_nationality_tracks, [("Cross-national", 1), ("Single-national", 1)]),
    "tracks by year": (P.tracks_by_year, [(1950, 1), (2001, 2)]),
    "region by year": (P.region_tracks_by_year, [(2001, 2)]),
    "comparison": (lambda m: P.release_year_comparison(P.tracks_by_year(m), P.region_tracks_by_year(m)), [(2001, 2, 2)]),
    "comparison of all years": (
        lambda m: P.release_year_long(P.release_year_comparison(P.tracks_by_year(m), P.region_tracks_by_year(m), 1900)).filter("tracks > 0"),
        [(1950, "all_tracks", 1), (2001, "african_tracks", 2), (2001, "all_tracks", 2)],
    ),
    "genres per track": (P.genres_per_track_histogram, [(0, 1), (1, 1), (2, 2)]),
    "modal genre count": (lambda m: P.modal_genre_count(P.genres_per_track_histogram(m)), [(2, 2)]),
    "genres by year": (lambda m: P.unique_genres_by_year(dated(m)), [(1950, 2), (2001, 2)]),
    "latest year": (lambda m: P.latest_year_top_genres(dated(m)), [(1, 2001, "afrobeats", 2), (2, 2001, "highlife", 1)]),
    "top countries": (P.top_countries, [(1, "Nigeria", "NG", "Nigerian", 2)]),
    "top artists": (
        lambda m: P.top_artists_by_presence(m, 5),
        [(1, "Ada", "Nigerian", 2), (2, "Ben", "British", 2), (3, "Ben", "Nigerian", 2), (4, "Cleo", "British", 1), (5, "Dot", None, 1)],
    ),
    "top genres": (lambda m: P.top_genres(m, ("afrobeats", "highlife")), [(1, "afrobeats", 2), (2, "highlife", 2)]),
}


@pytest.mark.parametrize("figure", FIGURES)
def test_overview_figure(model, figure):
    compute, want = FIGURES[figure]
    assert sorted(map(tuple, compute(model).collect())) == want


def test_constraint_rejects_name_every_broken_rule(spark, model):
    long = "x" * (MAX_NAME_LENGTH + 1)
    rows = [
        (1, "t1", "p1", "Ada", "One", "A"),
        (2, None, "p1", "Ada", "One", None),
        (3, "t1", "nowhere", "Nobody", long[1:], long),
        (4, "t1", None, None, long, "A"),
    ]
    staged = spark.createDataFrame(rows, "src_pos int, canonical_track_id string, playlist_id_1 string, artist_name string, track_name string, album_name string")
    assert sorted(map(tuple, constraint_rejects(staged, model.playlists, model.artists).collect())) == [
        (2, "null_track_key"),
        (3, "album_name_too_long"), (3, "unknown_artist"), (3, "unknown_playlist"),
        (4, "name_too_long"), (4, "unknown_artist"), (4, "unknown_playlist"),
    ]
