"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p`` apart are equal)
that holds at least two periods and that no neighbouring word extends.  On the diagonal of lag
``p``, which pairs each word with the one ``p`` places on, a run is a stretch of equal pairs, at
least as long as the lag.  So the word sequences (seeds) of a length that this guarantees are
indexed for each range of lags, and their occurrences in the same document are paired.

Inside a stretch that repeats a short period, a seed occurs again and again and would extend the
same diagonals each time.  Only its first and last occurrence there are paired with others: every
stretch of a diagonal begins and ends with such a pair.  Per lag a table of these ends then gives
each stretch once, and the work stays near the length of the text however much it repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curatio.llm.frames import map_texts
from curatio.llm.substrings import kept_text
from curatio.llm.words import find_words, joined, mix, sliding, text_bytes, word_hashes


def seed_pairs(at: np.ndarray, seeds: np.ndarray, length: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal seeds between ``least`` and under ``2 * length`` places apart, of which one begins or ends a series.

    A series is a row of occurrences at most half a seed apart.  ``at`` has the places of the seeds in ascending order.
    """
    order = np.argsort(seeds, kind="stable")
    place, value = at[order], seeds[order]
    again = value[1:] == value[:-1]
    close = again & (place[1:] - place[:-1] <= length // 2)
    edge = np.flatnonzero(~(np.append(close, False) & np.insert(close, 0, False)) & (np.append(again, False) | np.insert(again, 0, False)))
    # places that grow along the whole order, with wide gaps between different seeds
    grown = place + np.insert(np.cumsum(~again), 0, 0) * (int(at[-1]) + 2 * length + 1)
    pairs = []
    for low, high in ((least, 2 * length - 1), (1 - 2 * length, -least)):
        begin, end = np.searchsorted(grown, grown[edge] + low), np.searchsorted(grown, grown[edge] + high, "right")
        other = np.repeat(end - np.cumsum(end - begin), end - begin) + np.arange((end - begin).sum())
        one = np.repeat(edge, end - begin)
        pairs.append((place[np.minimum(one, other)], place[np.maximum(one, other)]))
    return tuple(np.concatenate(x) for x in zip(*pairs, strict=True))


def stretches(words: np.ndarray, own: np.ndarray, first: np.ndarray, second: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, end and lag of the stretches of equal pairs to which the pairs of seeds belong."""
    wide = len(words) + 1
    lag = second - first
    before = np.maximum(first - 1, 0)
    opens = (first == 0) | (own[before] != own[first]) | (words[before] != words[second - 1])
    after = np.minimum(second + length, len(words) - 1)
    closes = (second + length == len(words)) | (own[after] != own[second]) | (words[after] != words[first + length])
    # stretches of a lag do not meet, so its nth start and its nth end belong together
    starts = np.unique(lag[opens] * wide + first[opens])
    ends = np.unique(lag[closes] * wide + first[closes] + length)
    return starts % wide, ends % wide, starts // wide


def find_runs(words: np.ndarray, of: np.ndarray, least: int = 12) -> tuple[np.ndarray, ...]:
    """Text, first word, length and period of every run of at least ``least`` words, by text, first word and period.

    ``words`` has the hashes of all texts' words, ``of`` each text's first word (one more than texts).
    """
    own = np.repeat(np.arange(len(of) - 1), np.diff(of))
    length = (least + 1) // 2
    found = [np.zeros((3, 0), np.int64)]
    # seeds of different texts are different
    grams = sliding(words, length, joined)
    grams = joined(grams, mix(own[: len(grams)].astype(np.uint64)))
    at = np.flatnonzero(own[: len(grams)] == own[length - 1 :][: len(grams)])
    nearest = 1
    while len(at):
        ordered = np.sort(grams[at])
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            break
        at = at[twice[np.minimum(np.searchsorted(twice, grams[at]), len(twice) - 1)] == grams[at]]
        start, end, lag = stretches(words, own, *seed_pairs(at, grams[at], length, nearest), length)
        enough = end - start >= np.maximum(least - lag, lag)
        found.append(np.stack([start, end + lag, lag])[:, enough])
        # a longer seed occurs again only where both of its halves do
        repeated = np.zeros(len(grams) + length, bool)
        repeated[at] = True
        at = at[repeated[at + length]]
        at = at[own[at] == own[at + length]]
        longer = np.zeros_like(grams)
        longer[at] = joined(grams[at], grams[at + length])
        grams, length = longer, 2 * length
        nearest = length
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # the same stretch is also found at multiples of its smallest period
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    return own[start] if len(own) else start, start - of[own[start]] if len(own) else start, end - start, period


def collapse_runs(docs: DataFrame, least: int = 12, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The documents with ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by start and period) and
    ``collapsed``, the text without what repeats: its words, joined by single spaces, except those that follow the first
    period of a run.

    A null, empty or blank text has no words and no runs.  Each row is judged by itself, so repeated rows get equal results;
    columns with the names of the new ones are replaced.
    """

    def compute(texts: pa.Array) -> list:
        data, at = text_bytes(texts)
        starts, ends, of = find_words(data, at)
        own, start, length, period = find_runs(word_hashes(data, starts, ends), of, least)
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, of[own] + start + period, 1)
        np.add.at(change, of[own] + start + length, -1)
        kept = np.cumsum(change[:-1]) == 0
        left = kept_text(data, starts[kept], ends[kept], np.concatenate([[0], np.cumsum(kept)])[of])
        runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
        offsets = pa.array(np.searchsorted(own, np.arange(len(texts) + 1)).astype(np.int32))
        return [np.diff(of), pa.ListArray.from_arrays(offsets, runs), pa.array([str(x, "utf-8") for x in left], pa.string())]

    return map_texts(docs, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string", compute, text, carry)
