"""Flattening of crawled pages, with made-up pages built here."""

from pyspark.sql import Row

from curatio.operators import crawl as R
from curatio.sources.schemas import ARTIST_LOOKUPS, PLAYLIST_ITEM_PAGES, PLAYLIST_SEARCH_PAGES


def hit(i, name, url, followers=None, public=None):
    return {"id": i, "name": name, "public": public, "owner": {"display_name": "o"}, "tracks": {"total": 3},
            "followers": None if followers is None else {"total": followers}, "external_urls": {"spotify": url}}


def test_search_hits_defaults_and_dedup(spark):
    pages = spark.createDataFrame(
        [
            (1, 0, "k", None, {"items": [hit("a", "A", "u1"), None, hit("b", None, "u2"), hit("c", "C", None, 5, True)]}),
            (0, 1, "k", None, {"items": [hit("a2", "A2", "u1", 9)]}),
            (2, 0, "k", None, None),
        ],
        PLAYLIST_SEARCH_PAGES,
    )
    flat = R.flatten_playlist_search(pages)
    rows = {(r.batch_no, r.position): r for r in flat.collect()}
    assert set(rows) == {(1, 0), (1, 3), (0, 0)}
    assert rows[(1, 0)].saves_count == 0 and rows[(1, 0)].is_public is False
    kept = {r.url: r.playlist_id for r in R.dedup_playlist_hits(flat).collect()}
    assert kept == {"u1": "a2", None: "c"}


def track(tid, artists, name="t"):
    return {"track": None if tid == "null" else {"id": tid, "name": name, "uri": None, "artists": artists,
            "album": {"id": "al", "name": "Al", "release_date": "2019"}, "external_urls": {"spotify": None}}}


def test_items_latest_fetch_and_genres(spark):
    arts = [{"id": "x", "name": "X"}, {"id": None, "name": "Local"}, {"id": "y", "name": None}]
    pages = spark.createDataFrame(
        [
            (0, 0, "p", "P", None, __import__("datetime").datetime(2026, 1, 1), [track("t1", arts), track("null", None)]),
            (0, 0, "p", "P", None, __import__("datetime").datetime(2026, 1, 2), [track("t1", arts), track("t2", [])]),
        ],
        PLAYLIST_ITEM_PAGES,
    )
    lookups = spark.createDataFrame(
        [(1, None, [{"id": "x", "genres": ["gqom", "afropop"]}, None]), (2, None, [{"id": "y", "genres": ["afropop"]}, {"id": "x", "genres": None}])],
        ARTIST_LOOKUPS,
    )
    flat = R.flatten_playlist_items(pages).collect()
    assert len(flat) == 3
    first = [r for r in flat if r.track_id == "t1"][0]
    assert first.artist_ids == "x, y" and first.artist_names == "X, Local" and first.artist_id_list == ["x", "y"]
    extract = {r.track_id: r for r in R.track_extract(pages, lookups).collect()}
    assert set(extract) == {"t1", "t2"} and extract["t1"].position == 0 and extract["t2"].position == 1
    assert extract["t1"].genres == "afropop, gqom" and extract["t2"].genres == "Unknown"
    enriched = {r.track_id: r.genres for r in R.enrich_track_genres(R.flatten_playlist_items(pages), lookups).collect()}
    assert enriched == {"t1": "afropop, gqom", "t2": "Unknown"}
