"""Batch-by-batch loading against one load ordered by (batch_no, src_pos), including a stop and resume."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from curatio.operators import model as M
from curatio.plans import jobs
from curatio.plans import warehouse as W
from curatio.sources.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2024, 1, 1)

# src_pos, track id, track, artist, album, album id, release date, genres, playlist name, playlist id, batch
RAW = [
    (10, None, "Song A", "Ada", "Alb", "al1", "2001", "afrobeats, Pop", "Mix", "p1", 0),  # no id yet
    (11, "t2", "Song B", "Ben ", "Song B", "al2", "2002-05", "jazz", "Mix", "p1", 0),
    (12, "t3", "Song C", "Ada", None, None, "n/a", None, "Mix", "p9", 0),  # unknown playlist
    (3, "t1", "Song A", "Ada", "Alb", "al1", "2001-02-03", "pop,,", "Chill", "p2", 1),  # first id of Song A
    (4, "t2b", "Song B", "ben", "Song B", "al2", "2002", "Jazz", "Chill", "p2", 1),  # artist in other case
    (20, "t4", "Song D", "Cy", "Alb D", "al3", "1999-02-30", "highlife", "Mix", "p1", 2),
    (21, None, "Song E", "Cy", None, None, None, "unknown", "Mix", "p1", 2),  # never gets an id
    (1, "t1x", "Song A", "Ada", "Alb", "al1", "2001", "pop", "Mix", "p1", 2),  # lower src_pos, later batch
]
PLAYLISTS = [(1, "p1", "Mix", "ann", 3, 10, "u1", True), (2, "p2", "Chill", "Spotify", 2, 5, "u2", False)]
NATIONALITY_INPUT = [(1, "ada", "Nigerian/"), (2, "CY", "ghanaian")]
COUNTRY_ROWS = [(1, "Nigeria", "Nigerian", "NG"), (2, "Ghana", "Ghanaian", "GH")]


@pytest.fixture(scope="module")
def source_dir(spark):
    folder = tempfile.mkdtemp(prefix="curatio-incremental-src-")
    raw = [(p, tid, tn, an, al, aid, rd, g, pn, pid, b, T0 + dt.timedelta(days=b)) for p, tid, tn, an, al, aid, rd, g, pn, pid, b in RAW]
    tables = {
        "raw_tracks": raw,
        "raw_playlists": PLAYLISTS,
        "raw_artist_nationalities": NATIONALITY_INPUT,
        "countries": COUNTRY_ROWS,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def natural(ms_or_tables, table):
    df = ms_or_tables.read(table) if hasattr(ms_or_tables, "read") else ms_or_tables[table]
    cols = [c for c in df.columns if not c.endswith("_id") or c in ("canonical_track_id", "spotify_playlist_id", "spotify_album_id")]
    return sorted((tuple(r) for r in df.select(*sorted(cols)).collect()), key=repr)


def expected_tables(spark, source_dir):
    read = lambda n: spark.read.schema(SOURCE_SCHEMAS[n]).parquet(f"{source_dir}/{n}.parquet")
    staged = M.stage_tracks(read("raw_tracks"), M.BATCH_ORDER)
    playlists = M.build_playlists(read("raw_playlists"))
    artists = M.build_artists(staged, M.BATCH_ORDER)
    nationalities = M.build_nationalities(read("countries"))
    return {
        "playlists": playlists,
        "tracks": M.build_tracks(staged, M.BATCH_ORDER),
        "albums": M.build_albums(staged, M.BATCH_ORDER),
        "artists": artists,
        "nationalities": nationalities,
        "genres": M.build_genres(staged),
        "artist_tracks": M.bridge_artist_tracks(M.track_artist_pairs(staged), artists),
        "playlist_tracks": M.bridge_playlist_tracks(staged, playlists),
        "track_genres": M.bridge_track_genres(staged),
        "album_playlist": M.bridge_album_playlist(staged, playlists),
        "artist_nationalities": M.bridge_artist_nationalities(read("raw_artist_nationalities"), artists, nationalities),
    }


def test_stop_and_resume_equals_one_ordered_load(spark, source_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="curatio-incremental-model-"), "model")
    W.load_batches_incremental(spark, source_dir, root, max_batches=1)
    assert W.ModelStore(spark, root).committed_batches() == {0}
    ms = W.load_batches_incremental(spark, source_dir, root)
    assert ms.committed_batches() == {0, 1, 2}
    want = expected_tables(spark, source_dir)
    for table in M.MODEL_TABLES:
        assert natural(ms, table) == natural(want, table), table
    # the null-id row of batch 0 is linked once batch 1 brings the pair's first id
    tracks = {r.canonical_track_id: r for r in ms.read("tracks").collect()}
    assert set(tracks) == {"t1", "t2", "t2b", "t3", "t4"}
    assert tracks["t1"].release_date == dt.date(2001, 1, 1)
    assert ("p1", "t1") in {(r.spotify_playlist_id, r.canonical_track_id) for r in ms.read("playlist_tracks").collect()}
    sizes = {r.table_name: r.rows for r in W.table_sizes(ms).collect()}
    # running again adds nothing
    again = W.load_batches_incremental(spark, source_dir, root)
    assert {r.table_name: r.rows for r in W.table_sizes(again).collect()} == sizes
    for table, id_col in W.ENTITY_IDS.items():
        ids = [r[0] for r in ms.read(table).select(id_col).collect()]
        assert len(ids) == len(set(ids)) and min(ids) > 0


def test_a_batch_that_stopped_half_way_is_finished(spark, source_dir, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(prefix="curatio-incremental-stopped-"), "model")
    append = W.PendingModel.append

    def stop(pending, table, batch_no):
        if (table, batch_no) == ("playlist_tracks", 1):
            raise RuntimeError("stopped")
        append(pending, table, batch_no)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(W.PendingModel, "append", stop)
        W.load_batches_incremental(spark, source_dir, root)
    ms = W.load_batches_incremental(spark, source_dir, root)
    assert ms.committed_batches() == {0, 1, 2}
    want = expected_tables(spark, source_dir)
    for table in M.MODEL_TABLES:
        assert natural(ms, table) == natural(want, table), table


def test_stored_links_are_looked_through_once_for_all_pending_batches(spark, source_dir, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(prefix="curatio-incremental-reads-"), "model")
    W.load_batches_incremental(spark, source_dir, root, max_batches=1)
    reads, read = [], W.ModelStore.read
    monkeypatch.setattr(W.ModelStore, "read", lambda ms, table: reads.append(table) or read(ms, table))
    W.load_batches_incremental(spark, source_dir, root)
    assert [reads.count(t) for t in ("artist_tracks", "playlist_tracks", "track_genres", "album_playlist")] == [1] * 4


def test_batches_that_arrive_later_are_loaded(spark, source_dir):
    folder = tempfile.mkdtemp(prefix="curatio-incremental-growing-")
    for name in SOURCE_SCHEMAS:
        if os.path.exists(f"{source_dir}/{name}.parquet") and name != "raw_tracks":
            os.symlink(f"{source_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    raw = spark.read.parquet(f"{source_dir}/raw_tracks.parquet")
    raw.filter("batch_no < 2").write.parquet(f"{folder}/raw_tracks.parquet")
    jobs.load_batches_incremental(spark, folder).collect()
    ms = W.ModelStore(spark, W.batch_model_root(spark, folder))
    assert ms.committed_batches() == {0, 1}
    raw.filter("batch_no = 2").write.mode("append").parquet(f"{folder}/raw_tracks.parquet")
    jobs.load_batches_incremental(spark, folder).collect()
    assert ms.committed_batches() == {0, 1, 2}
    want = expected_tables(spark, source_dir)
    for table in M.MODEL_TABLES:
        assert natural(ms, table) == natural(want, table), table
    raw.filter("src_pos = 20").withColumn("src_pos", F.lit(99).cast("long")).write.mode("append").parquet(f"{folder}/raw_tracks.parquet")
    with pytest.warns(UserWarning, match=r"\[2\]"):
        jobs.load_batches_incremental(spark, folder)
