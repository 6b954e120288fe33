"""The exposure model: first-row rules, inserts, keys, and distributions against fact counts."""

import pytest
from pyspark.sql import functions as F

from curatio.operators import model as M
from curatio.operators import views as V
from curatio.plans import warehouse as W
from curatio.sources.schemas import RAW_TRACKS

RAW_COLS = [f.name for f in RAW_TRACKS.fields]


def raw(spark, rows):
    """Raw track rows from dicts; missing fields are null."""
    full = [tuple(r.get(c) for c in RAW_COLS) for r in rows]
    return spark.createDataFrame(full, RAW_TRACKS)


def test_canonical_id_is_first_known_id(spark):
    df = raw(spark, [
        {"src_pos": 0, "track_name": "Rain", "artist_name": "Ayo", "spotify_track_id": None},
        {"src_pos": 1, "track_name": "Rain", "artist_name": "Ayo", "spotify_track_id": "t9"},
        {"src_pos": 2, "track_name": "Rain", "artist_name": "Ayo", "spotify_track_id": "t1"},
        {"src_pos": 3, "track_name": "Rain", "artist_name": "Ayo ", "spotify_track_id": "t5"},
        {"src_pos": 4, "track_name": " ", "artist_name": "Ayo", "spotify_track_id": "t7"},
    ])
    got = {r.src_pos: r.canonical_track_id for r in M.canonical_track_ids(M.stage_tracks(df)).collect()}
    assert got == {0: "t9", 1: "t9", 2: "t9", 3: "t5", 4: None}


def test_tracks_take_first_row_even_with_nulls(spark):
    df = raw(spark, [
        {"src_pos": 5, "track_name": "Rain", "artist_name": "Ayo", "spotify_track_id": "t9", "release_date": "2019", "album_name": "rain "},
        {"src_pos": 2, "track_name": "Rain", "artist_name": "Ayo", "spotify_track_id": None, "release_date": "n/a"},
    ])
    t = M.build_tracks(M.stage_tracks(df)).collect()
    assert len(t) == 1 and t[0].release_date is None and t[0].is_single is False


def test_artists_unique_by_key_keep_first_spelling(spark):
    df = raw(spark, [
        {"src_pos": 3, "artist_name": "BURNA "}, {"src_pos": 1, "artist_name": "Burna"}, {"src_pos": 2, "artist_name": " burna"},
    ])
    got = {r.name_key: r.artist_name for r in M.build_artists(M.stage_tracks(df)).collect()}
    assert got == {"burna": "Burna", " burna": " burna"}


def test_insert_if_absent_twice_adds_nothing(spark):
    existing = spark.createDataFrame([("a1", "A", 0)], "spotify_album_id string, album_name string, src_pos long").drop("src_pos")
    incoming = spark.createDataFrame([("a1", "A2", 5), ("a2", "B2", 9), ("a2", "B1", 7)], "spotify_album_id string, album_name string, src_pos long")
    added = M.insert_if_absent(existing, incoming, ["spotify_album_id"], ["src_pos"])
    assert [(r.spotify_album_id, r.album_name) for r in added.collect()] == [("a2", "B1")]
    again = M.insert_if_absent(existing.unionByName(added), incoming, ["spotify_album_id"], ["src_pos"])
    assert again.count() == 0


def test_dense_surrogate_keys(spark):
    names = [f"g{i:03d}" for i in range(200)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "genre_name string").repartition(7)
    got = M.assign_surrogate_keys(df, ["genre_name"], "genre_id", partitions=5).orderBy("genre_id").collect()
    assert [r.genre_name for r in got] == names
    assert [r.genre_id for r in got] == list(range(1, 201))


def small_model(spark):
    """One user playlist, one track by one artist with two nationalities and three genres."""
    t = lambda rows, schema: spark.createDataFrame(rows, schema)
    return M.Model({
        "playlists": t([(1, "p", "P", "owner")], "playlist_id long, spotify_playlist_id string, playlist_name string, playlist_owner string"),
        "tracks": t([(1, "t", "T", None)], "track_id long, canonical_track_id string, track_name string, release_date date"),
        "albums": t([], "album_id long, spotify_album_id string"),
        "artists": t([(1, "a", "A")], "artist_id long, name_key string, artist_name string"),
        "nationalities": t([(1, "x", "Ghanaian", "GH"), (2, "y", "British", "GB")], "nationality_id long, nationality_key string, nationality string, country_code string"),
        "genres": t([(1, "gqom"), (2, "afropop"), (3, "rap")], "genre_id long, genre_name string"),
        "artist_tracks": t([(1, 1, "t", "A")], "artist_id long, track_id long, canonical_track_id string, artist_name string"),
        "playlist_tracks": t([(1, 1, "p", "t")], "playlist_id long, track_id long, spotify_playlist_id string, canonical_track_id string"),
        "track_genres": t([(1, 1, "t", "gqom"), (1, 2, "t", "afropop"), (1, 3, "t", "rap")], "track_id long, genre_id long, canonical_track_id string, genre_name string"),
        "album_playlist": t([], "album_id long, playlist_id long"),
        "artist_nationalities": t([(1, 1, "A", "Ghanaian"), (1, 2, "A", "British")], "artist_id long, nationality_id long, artist_name string, nationality string"),
    })


def test_fan_out_counts(spark):
    m = small_model(spark)
    assert V.user_track_facts(m).count() == 6
    nat = {r.nationality: r.track_count for r in V.nationality_distribution(m).collect()}
    assert nat == {"Ghanaian": 3, "British": 3}
    art = V.artist_exposure(m).collect()
    assert len(art) == 1 and art[0].track_count == 1 and art[0].proportion == 1.0
    gen = {r.genre_name: (r.track_count, r.proportion) for r in V.genre_distribution(m).collect()}
    assert gen == {"gqom": (1, pytest.approx(1 / 3)), "afropop": (1, pytest.approx(1 / 3)), "rap": (1, pytest.approx(1 / 3))}


@pytest.fixture(scope="module")
def model(spark, sf0001):
    return W.warehouse_model(spark, sf0001)


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_distributions_equal_fact_counts(model):
    facts = V.user_track_facts(model)
    cohort = V.cohort_track_facts(model)
    allowed = F.col("genre_name").isin(list(V.ALLOWED_GENRES))

    nat = facts.groupBy("spotify_playlist_id", "nationality").agg(F.count(F.lit(1)).alias("track_count"))
    assert rows_of(V.nationality_distribution(model), ["spotify_playlist_id", "nationality", "track_count"]) == rows_of(
        nat, ["spotify_playlist_id", "nationality", "track_count"])

    cn = cohort.filter(F.col("is_african_nationality") == "African").groupBy("playlist_type", "spotify_playlist_id", "nationality").agg(
        F.count(F.lit(1)).alias("track_count"))
    cols = ["playlist_type", "spotify_playlist_id", "nationality", "track_count"]
    assert rows_of(V.cohort_nationality_distribution(model), cols) == rows_of(cn, cols)

    g = facts.filter(allowed).groupBy("spotify_playlist_id", "genre_name").agg(
        F.count_distinct("canonical_track_id").alias("track_count"), F.count(F.lit(1)).alias("rows"))
    tot = facts.filter(allowed).groupBy("spotify_playlist_id").agg(F.count(F.lit(1)).alias("all"))
    g = g.join(tot, "spotify_playlist_id").withColumn("proportion", F.round(F.col("rows") / F.col("all"), 12))
    mine = V.genre_distribution(model).withColumn("proportion", F.round("proportion", 12))
    cols = ["spotify_playlist_id", "genre_name", "track_count", "proportion"]
    assert rows_of(mine, cols) == rows_of(g, cols)

    a = facts.groupBy("spotify_playlist_id", "artist_name").agg(
        F.count_distinct("canonical_track_id").alias("track_count"), F.count(F.lit(1)).alias("rows"))
    tot = facts.groupBy("spotify_playlist_id").agg(F.count(F.lit(1)).alias("all"))
    a = a.join(tot, "spotify_playlist_id").withColumn("proportion", F.round(F.col("rows") / F.col("all"), 12))
    mine = V.artist_exposure(model).withColumn("proportion", F.round("proportion", 12))
    cols = ["spotify_playlist_id", "artist_name", "track_count", "proportion"]
    assert rows_of(mine, cols) == rows_of(a, cols)


def test_model_keys_unique_and_bridges_resolved(model):
    for table, key in {**M.ENTITY_KEYS, **M.BRIDGE_KEYS}.items():
        df = getattr(model, table)
        assert df.count() == df.select(*key).distinct().count(), table
    for table, id_col in W.ENTITY_IDS.items():
        df = getattr(model, table)
        assert df.filter(F.col(id_col) <= 0).count() == 0
        assert df.select(id_col).distinct().count() == df.count()
