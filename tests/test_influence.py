"""Leave-one-out figures, audience shares, playlist versions and split songs against plain Python or answers worked out by hand."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from curatio.operators import crawl, influence, songs
from curatio.sources.schemas import SOURCE_SCHEMAS
from curatio.sources.store import checkpoint_dir

LONG = "dimension string, spotify_playlist_id string, playlist_name string, category string, track_count long"


def exposure(seed):
    """Made-up exposure: one playlist with every category, one with the largest only, small ones, ties and unknown categories."""
    draw = random.Random(seed)
    cells = [("all", c, draw.randint(1, 50)) for c in range(40)] + [("large", c, 200) for c in range(14)]
    cells += [(f"p{p}", c, draw.randint(1, 4)) for p in range(12) for c in draw.sample(range(60), draw.randint(1, 9))]
    cells += [("own", 99, 7), ("own", None, 5), ("unknown", None, 3)]
    return [("genre", p, "same name", None if c is None else f"c{c}", n) for p, c, n in cells] + [("artist", "alone", None, "x", 3)]


def figures(values, k):
    x, total = sorted(values), sum(values)
    spread = sum(abs(a - b) for a in x for b in x) / 2
    return (sum(x[-k:]) / total, spread / (len(x) * total)) if total else (0.0, 0.0)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_each_playlist_left_out(spark, k):
    checkpoint_dir(spark)
    rows = exposure(k)
    got = {(r.dimension, r.spotify_playlist_id): (r.cr_without, r.gini_without) for r in influence.playlist_influence(spark.createDataFrame(rows, LONG), k).collect()}
    known = [r for r in rows if r[3] is not None]
    assert got.keys() == {(r[0], r[1]) for r in known}
    for dimension, playlist in got:
        rest = Counter()
        for d, p, _, c, n in known:
            if d == dimension and p != playlist:
                rest[c] += n
        assert got[dimension, playlist] == pytest.approx(figures(list(rest.values()), k))


def test_running_totals_over_many_blocks(spark):
    values = sorted(random.Random(1).sample(range(10**12), 300)) + [0]
    df = spark.createDataFrame([("g", v, 1, v) for v in values], "g string, x long, n long, s long")
    got = {r.x: (r.n, r.s) for r in influence.running_totals(df, ["g"], "x", ["n", "s"]).collect()}
    assert got == {v: (sum(u <= v for u in values), sum(u for u in values if u <= v)) for v in values}


def test_followers_are_split_by_exposure(spark):
    long = spark.createDataFrame([("genre", "a", "n", "x", 3), ("genre", "a", "n", "y", 1), ("genre", "b", "n", "y", 4), ("genre", "b", "n", None, 9), ("artist", "c", "n", "z", 1)], LONG)
    playlists = spark.createDataFrame([("a", 100), ("b", 300), ("c", None)], "spotify_playlist_id string, number_of_followers long")
    got = {r.category: r[2:] for r in influence.audience_exposure(long, playlists).collect()}
    assert got == {"x": (1, 0.375, 75 / 400), "y": (2, 0.625, 325 / 400), "z": (1, 1.0, None)}


def test_versions_of_a_playlist(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 8)]

    def hit(name, owner=None, total=None, public=None, playlist="P"):
        return dict(id=playlist, name=name, public=public, owner=dict(display_name=owner), tracks=dict(total=total), followers=None, external_urls=None)

    def page(when, *hits, keyword="k"):
        return dict(batch_no=0, page_no=0, keyword=keyword, fetched_at=when, playlists=dict(items=list(hits)))

    pages = [
        page(day[0], hit("One"), None, hit(None)),
        page(day[1], hit("One", "ada", 5)),
        page(day[2], hit("One")),  # says nothing new
        page(day[3], hit("Two"), hit("Other", playlist="Q"), keyword="a"), page(day[3], hit("one"), keyword="b"),  # the later keyword counts
        page(day[4], hit("One", total=5)),  # back to an earlier state
        page(day[5], hit("One", public=False)),
    ]
    history = crawl.playlist_history(spark.createDataFrame(pages, SOURCE_SCHEMAS["playlist_search_pages"])).collect()
    assert sorted(tuple(r) for r in history if r.playlist_id == "P") == [
        ("P", day[0], day[1], "One", None, None, None, None),
        ("P", day[1], day[3], "One", "ada", 5, None, None),
        ("P", day[3], day[4], "one", "ada", 5, None, None),
        ("P", day[4], day[5], "One", "ada", 5, None, None),
        ("P", day[5], None, "One", "ada", 5, None, False),
    ]
    assert [tuple(r)[:4] for r in history if r.playlist_id == "Q"] == [("Q", day[3], None, "Other")]


def test_songs_are_joined_through_chains(spark):
    checkpoint_dir(spark)
    chain = [(f"t{i + d:02}", f"t{i:02}") for i in range(20, 50) for d in (0, 1)]
    rows = [*chain, ("a", "a"), ("b", "b"), ("s", "b"), ("s", "s"), (None, "a"), ("u", None), *chain[:3]]
    got = songs.split_songs(spark.createDataFrame(rows, "spotify_track_id string, canonical_track_id string")).collect()
    songs_of = defaultdict(set)
    for r in got:
        songs_of[r.song_id, r.song_tracks].add(r.canonical_track_id)
    assert dict(songs_of) == {("t20", 30): {f"t{i}" for i in range(20, 50)}, ("b", 2): {"b", "s"}}
    assert len(got) == 32
