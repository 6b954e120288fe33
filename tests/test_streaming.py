"""Keyed upserts and the streaming jobs: order-independent, idempotent under replay, equal to their batch results."""

import datetime as dt
import os
import tempfile
from collections import Counter
from functools import reduce

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.operators import crawl as R
from curatio.operators.model import MODEL_TABLES
from curatio.plans import warehouse as W
from curatio.sources.tables import read_source
from curatio.streaming import extracts as SX
from curatio.streaming import model as SM
from curatio.streaming.landing import Keyed, compact, land, read_landed

FIRST_HIT = Keyed(("url",), ("batch_no", "page_no", "position"), "first")


def table_rows(spark, table, keyed, cols):
    return sorted((tuple(r) for r in read_landed(spark, table, keyed).select(*cols).collect()), key=repr)


def test_first_rule_ignores_arrival_order_and_replays(spark):
    schema = "url string, batch_no long, page_no int, position int, name string"
    early = spark.createDataFrame([("u1", 2, 0, 0, "late page"), (None, 2, 0, 1, "null url b")], schema)
    late = spark.createDataFrame([("u1", 1, 3, 5, "early page"), ("u2", 1, 0, 0, "two"), (None, 1, 0, 0, "null url a")], schema)
    a, b = (os.path.join(tempfile.mkdtemp(prefix="curatio-upsert-"), t) for t in "ab")
    land(early, a, FIRST_HIT, 0)
    land(late, a, FIRST_HIT, 1)
    land(late, a, FIRST_HIT, 1)  # a replayed micro-batch
    land(late, b, FIRST_HIT, 0)
    land(early, b, FIRST_HIT, 1)
    cols = ["url", "name"]
    want = [(None, "null url a"), ("u1", "early page"), ("u2", "two")]
    assert sorted(table_rows(spark, a, FIRST_HIT, cols), key=repr) == sorted(want, key=repr)
    assert sorted(table_rows(spark, b, FIRST_HIT, cols), key=repr) == sorted(want, key=repr)


def test_a_new_checkpoint_on_an_existing_table_loses_nothing(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="curatio-upsert-"), "t")
    keyed = Keyed(("url",), ("v",), "latest")
    for query, key in (("one", "a"), ("two", "b"), ("two", "b")):
        land(spark.createDataFrame([(key, 1)], "url string, v int"), table, keyed, 0, query=query)
    assert table_rows(spark, table, keyed, ["url"]) == [("a",), ("b",)]


def test_a_compacted_table_takes_further_batches(spark):
    base = tempfile.mkdtemp(prefix="curatio-landing-")
    keyed = Keyed(("k",), ("v",), "latest")
    for batch in range(5):
        land(spark.createDataFrame([(batch % 3, batch), (100 + batch, 0)], "k int, v int"), f"{base}/t", keyed, batch)
    compact(spark, f"{base}/t", keyed, f"{base}/small")
    for batch in (4, 5):  # the last micro-batch is replayed after the restart
        land(spark.createDataFrame([(batch % 3, batch), (100 + batch, 0)], "k int, v int"), f"{base}/small", keyed, batch)
    assert table_rows(spark, f"{base}/small", keyed, ["k", "v"]) == sorted([(0, 3), (1, 4), (2, 5), *((100 + i, 0) for i in range(6))], key=repr)


def test_latest_rule_replaces_whole_page(spark):
    t0 = dt.datetime(2024, 1, 1)
    schema = "playlist_id string, page_no int, fetched_at timestamp, position int, track_id string"
    first = spark.createDataFrame([("p", 0, t0, 0, "a"), ("p", 0, t0, 1, "b"), ("q", 0, t0, 0, "c")], schema)
    # the restart's fetch of page p/0 holds one item only; a marker row (null position) stands for an empty fetch
    refetch = spark.createDataFrame(
        [("p", 0, t0 + dt.timedelta(hours=1), 0, "z"), ("q", 0, t0 + dt.timedelta(hours=1), None, None)], schema
    )
    table = os.path.join(tempfile.mkdtemp(prefix="curatio-upsert-"), "t")
    land(refetch, table, SX.ITEMS, 0)
    land(first, table, SX.ITEMS, 1)
    got = read_landed(spark, table, SX.ITEMS).filter(F.col("position").isNotNull()).select("playlist_id", "position", "track_id")
    assert sorted(tuple(r) for r in got.collect()) == [("p", 0, "z")]


def run_in_two_waves(spark, source_dir, table, make_query):
    """Cut a page table into files of two arrival waves; run the stream after each wave with one checkpoint.

    Rows go to the waves by a hash, so pages arrive out of order, and the second run is a restart that must pick up only the new files.
    """
    folder = tempfile.mkdtemp(prefix="curatio-stream-in-")
    df = read_source(spark, source_dir, table)
    df = df.withColumn("_w", F.pmod(F.xxhash64(*df.columns), F.lit(2)))
    for wave in (0, 1):
        df.filter(F.col("_w") == wave).drop("_w").repartition(3).write.parquet(f"{folder}/w{wave}")
        make_query(f"{folder}/w*").awaitTermination()


def test_search_hits_stream_equals_batch_extract(spark, sf0001):
    base = tempfile.mkdtemp(prefix="curatio-stream-search-")

    def start(pattern):
        pages = SX.read_file_stream(spark, pattern, "playlist_search_pages", files_per_trigger=1)
        return SX.maintain_search_hits(pages, f"{base}/table", f"{base}/checkpoint")

    run_in_two_waves(spark, sf0001, "playlist_search_pages", start)
    want = R.search_extract(R.flatten_playlist_search(read_source(spark, sf0001, "playlist_search_pages")))
    got = SX.search_hits_table(spark, f"{base}/table")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_playlist_items_stream_equals_batch_extract(spark, sf0001):
    base = tempfile.mkdtemp(prefix="curatio-stream-items-")
    lookups = read_source(spark, sf0001, "artist_lookups")

    def start(pattern):
        pages = SX.read_file_stream(spark, pattern, "playlist_item_pages", files_per_trigger=2)
        return SX.maintain_playlist_items(pages, lookups, f"{base}/table", f"{base}/checkpoint")

    run_in_two_waves(spark, sf0001, "playlist_item_pages", start)
    want = R.track_extract(read_source(spark, sf0001, "playlist_item_pages"), lookups)
    got = SX.playlist_items_table(spark, f"{base}/table")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_upsert_of_shuffled_batches_equals_one_grouped_pass(spark):
    import random

    rng = random.Random(11)
    # keys repeat across batches, one key is hot, and some keys are null
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "b", "c", None]), rng.randrange(3), rng.randrange(4), i, f"v{i}")
        for i in range(60)
    ]
    schema = "url string, batch_no long, page_no int, position int, value string"
    want = {(r.url, r.value) for r in R.dedup_playlist_hits(spark.createDataFrame(rows, schema)).collect()}
    for trial in range(2):
        rng.shuffle(rows)
        cuts = sorted(rng.sample(range(1, len(rows)), 3))
        batches = [rows[i:j] for i, j in zip([0, *cuts], [*cuts, len(rows)])]
        table = os.path.join(tempfile.mkdtemp(prefix="curatio-upsert-"), "t")
        for batch_id, batch in enumerate(batches):
            land(spark.createDataFrame(batch, schema), table, FIRST_HIT, batch_id)
        got = {(r.url, r.value) for r in read_landed(spark, table, FIRST_HIT).collect()}
        assert got == want, trial


def natural(ms, table):
    ids = [c for c in ms.read(table).columns if c in W.ENTITY_IDS.values()]
    return Counter(map(tuple, ms.read(table).drop(*ids).select(*sorted(set(ms.read(table).columns) - set(ids))).collect()))


def assert_same_model(streamed, full):
    for table in MODEL_TABLES:
        assert natural(streamed, table) == natural(full, table), table
        if table in W.ENTITY_IDS:
            ids = [r[0] for r in streamed.read(table).select(W.ENTITY_IDS[table]).collect()]
            assert len(set(ids)) == len(ids) and min(ids) > 0


def test_model_stream_equals_full_load(spark, sf0001):
    statics = tuple(read_source(spark, sf0001, n) for n in ("raw_playlists", "raw_artist_nationalities", "countries"))
    base = tempfile.mkdtemp(prefix="curatio-stream-model-")

    def start(pattern, checkpoint="checkpoint"):
        rows = SX.read_file_stream(spark, pattern, "raw_tracks", files_per_trigger=2)
        return SM.maintain_model(rows, *statics, f"{base}/model", f"{base}/{checkpoint}")

    run_in_two_waves(spark, sf0001, "raw_tracks", start)
    assert_same_model(SM.StreamedModel(spark, f"{base}/model"), W.load_warehouse(spark, sf0001, f"{base}/full"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        read_source(spark, sf0001, "raw_tracks").limit(1).write.parquet(f"{base}/more")
        start(f"{base}/more", "new checkpoint").awaitTermination()


def test_late_rows_revise_what_follows_from_them_and_nothing_else(spark, sf0001):
    """A late row gives a pair an earlier id, another an earlier spelling; rows of other tracks aren't written again."""
    columns = "src_pos spotify_track_id track_name artist_name album_name spotify_album_id release_date genre_name playlist_name playlist_id_1".split()
    schema = read_source(spark, sf0001, "raw_tracks").schema
    given = [
        [(10, "T9", "Sun", "Burna", "Sun", "A1", "2020", "rap", None, "P1"), (11, "T9", "Sun", "Kofi", "Sun", "A1", "2020", "rap", None, "P1"), (12, "T3", "Moon", "Zed", "M", "A2", "2021", "jazz", None, "P1")],
        [(5, "T1", "Sun", "Burna", "Older", "A0", "1999", "pop", None, "P2"), (6, None, "Sun", "KOFI", None, None, None, None, None, "P2")],
        [(20, "T4", "Rain", "Zed", "M", "A2", "2021", None, None, "P2")],
        [(4, "T1", "Sun", "Kofi", None, None, None, None, None, "P404")],
    ]
    statics = [
        spark.createDataFrame(rows, read_source(spark, sf0001, name).schema)
        for name, rows in (("raw_playlists", []), ("raw_artist_nationalities", []), ("countries", []))
    ]
    playlists = spark.createDataFrame([(i, f"P{i}", f"list {i}") for i in (1, 2)], "src_pos long, spotify_playlist_id string, playlist_name string")
    statics[0] = statics[0].unionByName(playlists, allowMissingColumns=True)
    statics[1] = statics[1].unionByName(spark.createDataFrame([(0, "kofi", "Ghanaian")], "src_pos long, artist_name string, nationality string"))
    statics[2] = statics[2].unionByName(spark.createDataFrame([(0, "Ghana", "Ghanaian", "GH")], "src_pos long, country_name string, nationality string, country_code string"))
    base, seen = tempfile.mkdtemp(prefix="curatio-stream-late-"), []
    for batch, rows in enumerate(given):
        tracks = spark.createDataFrame([tuple(dict(zip(columns, r, strict=True)).get(f.name) for f in schema) for r in rows], schema)
        for _ in range(2):  # each micro-batch is replayed once
            SM.apply_batch(SM.StreamedModel(spark, f"{base}/model", batch), tracks, *statics)
        seen.append(tracks)
        full = W.load_full(W.ModelStore(spark, f"{base}/full{batch}"), dict(zip(W.MODEL_SOURCES, (reduce(DataFrame.union, seen), *statics), strict=True)))
        assert_same_model(SM.StreamedModel(spark, f"{base}/model"), full)
    for table in ("tracks", "playlist_tracks", "track_genres", "artist_tracks"):
        written = spark.read.parquet(f"{base}/model/{table}")
        assert {r.batch for r in written.filter("canonical_track_id = 'T3'").collect()} == {0}
