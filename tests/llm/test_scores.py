"""Scores of the language profiles and of the toxicity machine against the textbook sums, in plain Python."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curatio.llm import languages, toxicity


def ranked(text, length):
    """The most frequent runs of one to three bytes, as numbers, the smaller first among equally frequent ones."""
    folded = re.sub(rb"[\x00-\x40\x5b-\x60\x7b-\x7f]+", b" ", b" " + text.encode() + b" ").lower()
    counts = Counter(int.from_bytes(folded[i : i + n], "big") for n in (1, 2, 3) for i in range(len(folded) - n + 1))
    return sorted(counts, key=lambda g: (-counts[g], g))[:length]


@pytest.mark.parametrize("length", [5, 40, 300])
def test_out_of_place_distance(length):
    samples = {"one": "the cat, the hat and the other thing", "two": "der Hut und die Katze über der Tür", "three": "кот и шляпа"}
    profiles = {lang: ranked(text, length) for lang, text in samples.items()}
    known = sorted({g for p in profiles.values() for g in p})
    ranks = [[p.index(g) if g in p else length for p in profiles.values()] for g in known]
    learned = languages.Profiles(list(samples), np.array(known, np.int32), np.array(ranks), length)
    texts = ["The thing!", "über  die\nTür", "и кот", "x", "zebra 12 quiz", "der the der the", *samples.values()]
    for text, grams in zip(texts, languages.grams(pa.array(texts)), strict=True):
        own = ranked(text, length)
        away = {lang: sum(abs(p.index(g) - i) if g in p else length for i, g in enumerate(own)) for lang, p in profiles.items()}
        best = min(away, key=away.get)
        assert learned.nearest(grams) == (best, pytest.approx(1 - away[best] / (length * len(own))))


def test_machine_sums_the_products_of_all_pairs():
    draw = np.random.default_rng(3)
    words = ["red", "green", "blue", "yellowish", "ultramarine"]
    of_word = {w: set(toxicity.hashed_terms(pa.array([w]))[0].tolist()) for w in words}
    terms = np.array(sorted(set.union(*of_word.values())), np.int64)
    weights, vectors = draw.normal(0, 0.3, len(terms)), draw.normal(0, 0.3, (len(terms), 4))
    machine = toxicity.FactorizationMachine(terms, -0.4, weights, vectors)
    texts = ["", None, "RED", "red red green", "blue, unknown yellowish", " ".join(words)]
    for text, score in zip(texts, machine.score(pa.array(texts, pa.string())), strict=True):
        held = [terms.tolist().index(t) for t in set().union(*(of_word[w] for w in words if w in (text or "").lower().split() or f"{w}," in (text or "")))]
        total = -0.4 + sum(weights[i] for i in held) + sum(float(vectors[i] @ vectors[j]) for i, j in itertools.combinations(held, 2))
        assert score == pytest.approx(1 / (1 + math.exp(-total)), abs=1e-5)


def test_machine_learns_terms_that_count_only_together():
    draw = random.Random(4)
    x = np.array([[draw.random() < 0.5 for _ in range(6)] for _ in range(800)], np.float32)
    # made-up rule: exactly both or neither of two terms, which no sum of single weights can tell
    y = (x[:, 0] == x[:, 1]).astype(np.float32)
    machine = toxicity.fit(np.arange(6), x[:600], y[:600])
    assert ((machine.probability(x[600:]) >= 0.5) == (y[600:] == 1)).mean() > 0.98
