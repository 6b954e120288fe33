"""One small invented study, from its raw rows to the model, its views and its reports, with every answer worked out by hand."""

import datetime as dt
from collections import Counter

import pytest

from curatio.operators import model as M
from curatio.plans import jobs
from curatio.plans import warehouse as W
from curatio.sources.schemas import SOURCE_SCHEMAS
from curatio.sources.tables import read_source

DAY = dt.datetime(2024, 3, 1)
PLAYLISTS = [
    (0, "P1", "Lagos Nights", "ada", 4, 10, "u1", True),
    (1, "P2", "Fresh Finds", "Spotify ", 3, None, "u2", True),
    (2, "P1", "Lagos renamed", "ada", 5, 11, "u1", True),
    (3, "P3", "Quiet", None, 1, 0, None, None),
]
COUNTRIES = [(0, "Nigeria", "Nigerian", "NG"), (1, "Ghana", "Ghanaian", "GH"), (2, "France", "French", "FR"), (3, "Ghana", "ghanaian ", "GH"), (4, "Unknown", None, None)]
ENTRIES = [(0, "  burna ", "Nigerian/French"), (1, "KOFI", "Ghanaian /"), (2, "Zed", "Martian"), (3, "Nobody", "French")]
TRACKS = [
    ("T1", "Sun", "Burna", "Sun", "A1", "2020", "Afrobeats, Rap", "Lagos Nights", "P1"),
    ("T1", "Sun", "Kofi", "Sun", "A1", "2020", "Afrobeats, Rap", "Lagos Nights", "P1"),
    ("T9", "Sun", "Burna", "Hits", "A2", "2022-05", "afrobeats", "Fresh Finds", "P2"),  # a re-release
    ("T2", "Rain", "kofi ", "Rain ", "A3", "2021-02-30", "Unknown", "Fresh Finds", "P2"),  # another spelling, no such day
    (None, "Moon", "Zed", None, "A4", "2019", None, "Lagos Nights", "P1"),  # its id comes with the next row
    ("T3", "Moon", "Zed", "Night", "A5", "2019-07-01", "jazz", None, "P3"),
    ("T4", "Lost", None, None, None, None, "jazz", "Lagos Nights", "P1"),
    ("T5", "Far", "Burna", "Far", "A6", "2018", "", "Gone", "P404"),
]


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("study"))
    tables = {
        "raw_playlists": PLAYLISTS,
        "countries": COUNTRIES,
        "raw_artist_nationalities": ENTRIES,
        "raw_tracks": [(i, *t, 0, DAY) for i, t in enumerate(TRACKS)],
    }
    for name, rows in tables.items():
        columns = {
            "raw_playlists": "src_pos spotify_playlist_id playlist_name playlist_owner number_of_tracks number_of_followers spotify_playlist_url is_public",
            "countries": "src_pos country_name nationality country_code",
            "raw_artist_nationalities": "src_pos artist_name nationality",
            "raw_tracks": "src_pos spotify_track_id track_name artist_name album_name spotify_album_id release_date genre_name playlist_name playlist_id_1 batch_no fetched_at",
        }[name].split()
        schema = SOURCE_SCHEMAS[name]
        given = [tuple(dict(zip(columns, r, strict=True))[f.name] for f in schema) for r in rows]
        spark.createDataFrame(given, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    "build_playlists": [("P1", "Lagos Nights", "ada", 4, 10, "u1", True), ("P2", "Fresh Finds", "Spotify ", 3, None, "u2", True), ("P3", "Quiet", None, 1, 0, None, None)],
    "build_tracks": [
        ("T1", "Sun", dt.date(2020, 1, 1), True),
        ("T2", "Rain", None, True),
        ("T3", "Moon", dt.date(2019, 1, 1), False),
        ("T5", "Far", dt.date(2018, 1, 1), True),
    ],
    "build_albums": [
        ("A1", "Sun", dt.date(2020, 1, 1)), ("A2", "Hits", dt.date(2022, 5, 1)), ("A3", "Rain ", None),
        ("A5", "Night", dt.date(2019, 7, 1)), ("A6", "Far", dt.date(2018, 1, 1)),
    ],
    "build_artists": [("burna", "Burna"), ("kofi", "Kofi"), ("zed", "Zed")],
    "build_nationalities": [("Nigerian", "Nigeria", "NG"), ("Ghanaian", "Ghana", "GH"), ("French", "France", "FR")],
    "build_genres": [("afrobeats",), ("rap",), ("unknown",), ("jazz",)],
    "track_artist_pairs": [("T1", "Burna"), ("T1", "Kofi"), ("T2", "kofi "), ("T3", "Zed"), ("T5", "Burna")],
    "bridge_artist_tracks": [("T1", "Burna"), ("T1", "Kofi"), ("T3", "Zed"), ("T5", "Burna")],
    "bridge_playlist_tracks": [("P1", "T1"), ("P1", "T3"), ("P2", "T1"), ("P2", "T2"), ("P3", "T3")],
    "bridge_track_genres": [("T1", "afrobeats"), ("T1", "rap"), ("T2", "unknown"), ("T3", "jazz")],
    "bridge_album_playlist": [("A1", "P1"), ("A2", "P2"), ("A3", "P2"), ("A5", "P3")],
    "bridge_artist_nationalities": [("Burna", "Nigerian"), ("Burna", "French"), ("Kofi", "Ghanaian")],
    "match_playlists_by_name": [("T1", "P1"), ("T3", "P1"), ("T1", "P2"), ("T2", "P2")],
    "valid_album_rows": [(0, "A1", "Sun"), (1, "A1", "Sun"), (2, "A2", "Hits"), (3, "A3", "Rain "), (5, "A5", "Night"), (7, "A6", "Far")],
    "classify_playlists": [("P1", "Lagos Nights", "ada", "User"), ("P2", "Fresh Finds", "Spotify ", "Algorithmic"), ("P3", "Quiet", None, "User")],
    "user_curated_playlists": [("P1", "Lagos Nights", "ada")],
    "allowed_genres": [("afrobeats",), ("rap",), ("jazz",)],
    "load_reconciliation": [
        ("raw_tracks", "loaded", 5), ("raw_tracks", "other_artist_spelling", 1), ("raw_tracks", "no_track_key", 1), ("raw_tracks", "unknown_playlist", 1),
        ("raw_playlists", "loaded", 3), ("raw_playlists", "repeated", 1),
        ("countries", "loaded", 3), ("countries", "repeated", 1), ("countries", "no_nationality", 1),
        ("raw_artist_nationalities", "loaded", 2), ("raw_artist_nationalities", "unknown_nationality", 1), ("raw_artist_nationalities", "unknown_artist", 1),
    ],
    "artists_to_research": [("Zed", "unknown_nationality", 1, 2)],
    # one playlist of a user is all there is
    "playlist_influence": [(d, "P1", 0.0, 0.0) for d in ("nationality", "genre", "artist")],
    # within 2020 every track has both; over all years 1 of 3 user entries and 1 of 2 platform entries has
    "cohort_nationality_odds": [("Nigerian", 1, 1, 0.5, None), ("Ghanaian", 1, 1, 0.5, None)],
    "split_songs": [],
    # one artist alone is both French and Nigerian
    "nationality_collaborations": [("French", "Ghanaian", 1, 1), ("French", "Nigerian", 1, 0), ("Ghanaian", "Nigerian", 1, 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_result_is_the_one_worked_out_by_hand(spark, study, name):
    assert Counter(map(tuple, getattr(jobs, name)(spark, study).collect())) == Counter(EXPECTED[name])


def picked(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_views_of_the_study(spark, study):
    flags = picked(jobs.flag_region(spark, study), "nationality", "is_african_nationality")
    assert flags == Counter([("Nigerian", "African"), ("Ghanaian", "African"), ("French", "non_African")])
    # a row per artist nationality and genre: T1 has three nationalities and two genres, T3 neither and one
    assert picked(jobs.cohort_track_facts(spark, study), "playlist_type", "spotify_playlist_id", "canonical_track_id") == Counter(
        {("User", "P1", "T1"): 6, ("User", "P1", "T3"): 1, ("Algorithmic", "P2", "T1"): 6, ("User", "P3", "T3"): 1}
    )
    assert picked(jobs.cohort_nationality_distribution(spark, study), "spotify_playlist_id", "nationality", "track_count") == Counter(
        [(p, n, 2) for p in ("P1", "P2") for n in ("Nigerian", "Ghanaian")]
    )
    assert {(r.spotify_playlist_id, r.genre_name): r.track_count for r in jobs.cohort_genre_distribution(spark, study).collect()} == {
        ("P1", "afrobeats"): 1, ("P1", "rap"): 1, ("P1", "jazz"): 1, ("P2", "afrobeats"): 1, ("P2", "rap"): 1, ("P3", "jazz"): 1
    }
    exposure = {(r.spotify_playlist_id, r.artist_name): r for r in jobs.cohort_artist_exposure(spark, study).collect()}
    assert {k: r.track_count for k, r in exposure.items()} == {("P1", "Burna"): 1, ("P1", "Kofi"): 1, ("P1", "Zed"): 1, ("P2", "Burna"): 1, ("P2", "Kofi"): 1, ("P3", "Zed"): 1}
    dated = picked(jobs.genre_distribution_by_date(spark, study), "genre_name", "release_date", "track_count")
    assert dated == Counter([("afrobeats", dt.date(2020, 1, 1), 1), ("rap", dt.date(2020, 1, 1), 1), ("jazz", dt.date(2019, 1, 1), 1)])


# ---------------------------------------------------------------- the same from a stored crawl


def item(track_id, name, artists, album=("A1", "Album", "2020")):
    listed = None if artists is None else [dict(id=i, name=n) for i, n in artists]
    return dict(track=dict(id=track_id, name=name, uri=None, artists=listed, album=dict(zip(("id", "name", "release_date"), album, strict=True)), external_urls=None))


def page(playlist, no, items, more=False, hours=0):
    return dict(batch_no=0, page_no=no, playlist_id=playlist, playlist_name=f"name of {playlist}", next="url" if more else None, fetched_at=DAY + dt.timedelta(hours=hours), items=items)


def hit(playlist, name="found", url=None):
    return dict(id=playlist, name=name, public=None, owner=dict(display_name="ada"), tracks=None, followers=None, external_urls=dict(spotify=url or playlist))


def write_crawl(spark, folder, items, hits, lookups):
    tables = {
        "playlist_item_pages": items,
        "playlist_search_pages": [dict(batch_no=0, page_no=0, keyword="k", fetched_at=DAY, playlists=dict(items=hits)), dict(batch_no=0, page_no=1, keyword="k", fetched_at=DAY, playlists=None)],
        "artist_lookups": [dict(request_id=0, fetched_at=DAY, artists=[dict(id=i, genres=g) for i, g in lookups] + [None])],
        "raw_artist_nationalities": [dict(src_pos=0, artist_name="earth, wind", nationality="French")],
        "countries": [dict(src_pos=0, country_name="France", nationality="French", country_code="FR")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_model_from_a_stored_crawl(spark, tmp_path):
    fetched_first = [item("T1", "Song", [("a", "Earth, Wind"), ("b", "Fire")]), dict(track=None), item(None, "Local", None)]
    pages = [
        page("P1", 0, fetched_first, more=True),
        page("P1", 0, fetched_first, more=True, hours=1),  # fetched again after a restart
        page("P1", 1, [item("T2", "Song", [("a", "Earth, Wind")], ("A2", "Later", "2021"))]),
        page("P9", 0, [item("T3", "Other", [("c", None), ("b", "FIRE")])], hours=2),  # found by no search
    ]
    write_crawl(spark, tmp_path, pages, [hit("P1"), hit("P1", "found again", "other url"), None, hit(None), hit("P2"), hit("P3", None)], [("a", ["Soul", "funk"]), ("b", None)])
    ms = W.load_warehouse_from_crawl(spark, str(tmp_path), f"{tmp_path}/model")
    tables = {t: picked(ms.read(t), *(M.ENTITY_KEYS | M.BRIDGE_KEYS)[t]) for t in M.MODEL_TABLES}
    # page 1 was fetched before the kept fetch of page 0, so its id of the song is the first
    assert tables["tracks"] == Counter([("T1",), ("T2",), ("T3",)])
    assert tables["artist_tracks"] == Counter([("T2", "Earth, Wind"), ("T1", "Fire")])
    assert picked(ms.read("playlists"), "spotify_playlist_id", "playlist_name") == Counter([("P1", "found"), ("P2", "found")])
    assert tables["playlist_tracks"] == Counter([("P1", "T1"), ("P1", "T2")])
    assert tables["track_genres"] == Counter([("T1", "soul"), ("T1", "funk"), ("T2", "soul"), ("T2", "funk"), ("T3", "unknown")])
    assert tables["albums"] == Counter([("A1",), ("A2",)]) and tables["album_playlist"] == Counter([("A1", "P1"), ("A2", "P1")])
    assert tables["artist_nationalities"] == Counter([("Earth, Wind", "French")])
    assert picked(ms.read("rejects"), "playlist_id_1", "position", "artist_no", "reason")[("P9", 0, 1, "unknown_playlist")] == 1
    W.load_warehouse_from_crawl(spark, str(tmp_path), ms.root)
    assert {t: picked(ms.read(t), *(M.ENTITY_KEYS | M.BRIDGE_KEYS)[t]) for t in M.MODEL_TABLES} == tables


def test_worklist_names_the_lowest_missing_page(spark, tmp_path):
    known = item("T", "n", [("a", "A"), (None, "B"), ("z", "Z")])
    pages = [
        page("whole", 0, [known], more=True), page("whole", 1, []),
        page("cut", 0, [], more=True), page("cut", 1, [], more=True),
        page("gap", 0, [], more=True), page("gap", 2, []), page("gap", 900_000_000, []),
        page("tail", 5, []),
        page("shrunk", 0, [item("T", "n", [("old", "O")])], more=True), page("shrunk", 0, [], hours=1),
    ]
    write_crawl(spark, tmp_path, pages, [hit("whole"), hit("new"), hit("new"), hit("nameless", None)], [("a", None)])
    assert picked(jobs.crawl_worklist(spark, str(tmp_path)), "kind", "id", "next_page") == Counter(
        [("playlist", "cut", 2), ("playlist", "gap", 1), ("playlist", "tail", 0), ("playlist", "new", 0), ("artist", "z", None)]
    )
