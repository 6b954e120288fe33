"""How often, and how wide, rows are moved between tasks; the tables are made up for these tests."""

import re

import pytest

from curatio.operators import contingency as X
from curatio.operators import influence as I
from curatio.operators import model as M
from curatio.operators import views as V
from curatio.sources.schemas import SOURCE_SCHEMAS

LONG = "dimension string, spotify_playlist_id string, playlist_name string, category string, track_count long"


@pytest.fixture
def unbroadcast(spark):
    """Joins as they are between large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def moves(df):
    """The keys by which the plan moves rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_contingency_table_moves_cells_once(spark, unbroadcast):
    long = spark.createDataFrame([("genre", "p1", "Mix", "jazz", 4), ("genre", "p1", "Mix", "jazz", 1), ("genre", "p2", "Mix", "pop", 4)], LONG)
    table = X.contingency_table(long)
    assert [tuple(r) for r in table.collect()] == [("genre", "p1", "jazz", 5)]
    assert not [keys for keys in moves(table) if "spotify_playlist_id" in keys]


def test_residuals_need_one_join_of_the_cells_for_each_margin(spark, unbroadcast):
    cells = spark.createDataFrame([("genre", p, c, 1) for p in "ab" for c in "xy"], "dimension string, spotify_playlist_id string, category string, n long")
    plan = X.Margins(cells, "spotify_playlist_id", "category").rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert {r.residual for r in X.stored_cell_residuals(cells, "spotify_playlist_id").collect()} == {0.0}


def test_audience_exposure_moves_cells_once(spark, unbroadcast):
    long = spark.createDataFrame([("genre", "p1", "Mix", "jazz", 2), ("genre", "p1", "Mix", "jazz", 1), ("genre", "p1", "Mix", "pop", 1)], LONG)
    shares = I.audience_exposure(long, spark.createDataFrame([("p1", 10)], "spotify_playlist_id string, number_of_followers long"))
    assert sorted(map(tuple, shares.collect())) == [("genre", "jazz", 1, 0.75, 0.75), ("genre", "pop", 1, 0.25, 0.25)]
    assert not [keys for keys in moves(shares) if "spotify_playlist_id" in keys and "category" in keys]


def test_exposure_is_counted_without_playlist_names(spark, unbroadcast):
    tables = {
        "playlists": ("playlist_id long, spotify_playlist_id string, playlist_name string, playlist_owner string", [(1, "p1", "Mine", "ann")]),
        "tracks": ("track_id long", [(1,)]),
        "artists": ("artist_id long, artist_name string", [(1, "Ada")]),
        "nationalities": ("nationality_id long, nationality string, country_code string", [(1, "Nigerian", "NG")]),
        "playlist_tracks": ("playlist_id long, track_id long", [(1, 1)]),
        "artist_tracks": ("artist_id long, track_id long", [(1, 1)]),
        "track_genres": ("track_id long, genre_name string", [(1, "afrobeats")]),
        "artist_nationalities": ("artist_id long, nationality_id long", [(1, 1)]),
        "albums": ("album_id long", []),
        "genres": ("genre_id long", []),
        "album_playlist": ("album_id long", []),
    }
    long = V.exposure_long(M.Model({t: spark.createDataFrame(rows, schema) for t, (schema, rows) in tables.items()}))
    assert sorted(map(tuple, long.collect())) == [
        ("artist", "p1", "Mine", "Ada", 1), ("genre", "p1", "Mine", "afrobeats", 1), ("nationality", "p1", "Mine", "Nigerian", 1),
    ]
    plan = long._jdf.queryExecution().optimizedPlan().toString()
    counted = [line for line in plan.splitlines() if "Aggregate [playlist_id" in line]
    assert counted and not [line for line in counted if "playlist_name" in line]


def test_load_links_only_needed_columns(spark):
    raw = spark.createDataFrame([], SOURCE_SCHEMAS["raw_tracks"])
    linked = M.link_columns(M.clean_tracks(raw))
    assert set(linked.columns) == {"src_pos", "track_name", "artist_name", "playlist_id_1", "genre_name", "release_day", "is_single", "album_name"}
