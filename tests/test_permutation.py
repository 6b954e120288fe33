"""The permutation test of the cohort divergence against every relabelling of a small case."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from curatio.operators import permutation

SCHEMA = "playlist_type string, dimension string, spotify_playlist_id string, playlist_name string, category string, track_count long"


def exposure(seed, playlists=9, algorithmic=3, bias=6):
    draw = random.Random(seed)
    rows = []
    for i in range(playlists):
        kind = "Algorithmic" if i < algorithmic else "User"
        for c in "abcdef":
            if n := draw.choice([0, 0, 1, 3]) + (bias if (c == "a") == (i < algorithmic) and draw.random() < 0.5 else 0):
                rows.append((kind, "genre", f"p{i}", "name", c, n))
    return [*rows, ("User", "genre", "only rare", "name", "rare", 1), ("User", "genre", "p5", "name", None, 50), ("User", "artist", "p1", "name", "z", 40)]


def divergence(smaller, larger):
    out = 0
    for c in smaller | larger:
        p, q = smaller[c] / smaller.total(), larger[c] / larger.total()
        out += sum(x * math.log2(2 * x / (p + q)) / 2 for x in (p, q) if x)
    return out


@pytest.mark.parametrize("seed, bias, cells_per_task", [(1, 6, 1 << 17), (2, 0, 1 << 17), (3, 3, 2)])
def test_equals_all_relabellings(spark, monkeypatch, seed, bias, cells_per_task):
    monkeypatch.setattr(permutation, "CELLS_PER_TASK", cells_per_task)
    rows = exposure(seed, bias=bias)
    got = {r.dimension: r for r in permutation.cohort_permutation_test(spark.createDataFrame(rows, SCHEMA), dimensions=["genre", "artist", "nationality"]).collect()}
    held = {}
    for _, dimension, playlist, _, category, n in rows:
        if dimension == "genre" and category and category != "rare":
            held.setdefault(playlist, Counter())[category] += n
    algorithmic = {r[2] for r in rows if r[0] == "Algorithmic"} & held.keys()

    def js(smaller):
        return round(divergence(*(sum((held[p] for p in held if (p in smaller) == side), Counter()) for side in (True, False))), 9)

    every = [js(set(s)) for s in combinations(held, len(algorithmic))]
    r = got["genre"]
    assert (r.n_playlists, r.status, round(r.js, 9)) == (len(held), "ok", js(algorithmic))
    assert r.expected_js == pytest.approx(sum(every) / len(every), rel=0.1)
    assert r.p_value == pytest.approx(sum(x >= js(algorithmic) for x in every) / len(every), abs=0.05)
    assert tuple(got["artist"])[1:] == (None, None, None, 1, "insufficient_data")
    assert tuple(got["nationality"])[1:] == (None, None, None, 0, "insufficient_data")


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_each_relabelling_is_a_permutation(size):
    moved = permutation.permuted(np.arange(size), np.arange(300), size)
    assert (np.sort(moved, axis=0) == np.arange(size)[:, None]).all()
    if size == 7:  # any two places are equally likely to be dealt together
        pairs = Counter(tuple(sorted(np.flatnonzero(d < 2))) for d in permutation.permuted(np.arange(7), np.arange(21_000), 7).T)
        assert len(pairs) == 21 and max(abs(n - 1000) for n in pairs.values()) < 160


def test_packed_lists_are_short_and_come_back():
    lists = [np.array([0, 1, 255, 256, 1999]), np.array([], int), np.array([510]), np.arange(2000)]
    short = [permutation.packed(x) for x in lists]
    assert [len(x) for x in short] == [11, 0, 3, 2000]
    at, flat = permutation.unpacked(short)
    assert [flat[a:b].tolist() for a, b in zip(at, at[1:])] == [x.tolist() for x in lists]
    assert [x.tolist() for x in permutation.unpacked([])] == [[0], []]
