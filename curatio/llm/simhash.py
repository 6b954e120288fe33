"""Near-duplicates by SimHash fingerprints and pivot distance tables.

A fingerprint has the majority bits of the hashes of a text's word shingles.  To link
fingerprints at a small Hamming distance, they are first dealt into buckets that any close pair
must share: if at most ``r`` bits differ, one of ``r + 1`` bands of bits is equal.  Overfull
buckets are dealt again by bands of the remaining bits.  Inside a bucket each fingerprint gets
a table row of its distances to many fixed pivots; by the triangle inequality a pair can be
close only if no two of these differ by more than ``r``, and the pairs left are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.frames import map_texts, name, numbered, set_aside, stored
from curatio.llm.links import components
from curatio.llm.words import LOWER, SPACES, find_words, text_bytes

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
#: A bucket with more fingerprints is dealt out again.
BUCKET_LIMIT = 8192
_LANES = np.uint64(0x0101010101010101)
_ALL = (1 << 64) - 1


def shingle_hashes(data: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every shingle of every text, and each text's first shingle (one more than texts)."""
    starts, ends, first = find_words(data, at)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    space = SPACES[data]
    keep = ~space
    keep[1:] |= space[1:] & ~space[:-1]
    place = np.cumsum(keep)
    joined = LOWER[data[keep]]
    joined[SPACES[joined]] = 0x20
    starts, ends = place[starts] - 1, place[ends - 1]
    count = np.diff(first)
    # a text of fewer words than a shingle has one shingle, the whole of it
    length = np.minimum(count, words)
    shingles = np.where(count > 0, count - length + 1, 0)
    of = np.concatenate([[0], np.cumsum(shingles)])
    i = np.arange(of[-1]) + np.repeat(first[:-1] - of[:-1], shingles)
    last = i + np.repeat(length, shingles) - 1
    text, h = joined.tobytes(), xxhash.xxh64_intdigest
    return np.array([h(text[a:b], 42) for a, b in zip(starts[i].tolist(), ends[last].tolist(), strict=True)], np.uint64), of


def majority(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Per text the bits set in more than half of its hashes; zero for a text without any."""
    n = np.diff(of)
    full = n > 0
    out = np.zeros(len(n), np.uint64)
    if not full.any():
        return out
    # eight counters of a byte each fit in a word, so sums are taken over at most 255 hashes
    parts = -(-n[full] // 255)
    of_part = np.concatenate([[0], np.cumsum(parts)])
    cuts = np.repeat(of[:-1][full] - of_part[:-1] * 255, parts) + np.arange(of_part[-1]) * 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), of_part[:-1], axis=0, dtype=np.int64)
        for lane in range(8):
            out[full] |= (2 * counts[:, lane] > n[full]).astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 4, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The documents with ``fp``, their 64-bit fingerprint as a signed long; zero for a text without words (null included)."""

    def compute(texts: pa.Array) -> list:
        return [majority(*shingle_hashes(*text_bytes(texts), shingle_words)).view(np.int64)]

    return map_texts(docs, "fp long", compute, text, carry)


def close_pairs(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of fingerprints at most ``distance`` bits apart, by way of the pivot table."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    values, table = values[order], table[order]
    end = np.searchsorted(table[:, 0], table[:, 0] + distance, "right")
    found = []
    i = 0
    while i < len(values):
        j = max(i + 1, int(np.searchsorted(np.cumsum(end[i:] - np.arange(i, len(values))), 1 << 20)) + i)
        many = end[i:j] - np.arange(i, j) - 1
        a = np.repeat(np.arange(i, j), many)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many)
        for pivot in range(1, len(PIVOTS)):
            near = np.abs(table[a, pivot] - table[b, pivot]) <= distance
            a, b = a[near], b[near]
        near = np.bitwise_count(values[a] ^ values[b]) <= distance
        found.append((order[a[near]], order[b[near]]))
        i = j
    return np.concatenate([x for x, _ in found] or [order[:0]]), np.concatenate([x for _, x in found] or [order[:0]])


def _stars(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the close pairs connect: each fingerprint to the first of its group."""
    a, b = close_pairs(values, distance)
    root = np.arange(len(values))
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def _bands(mask: int, distance: int) -> list[int]:
    """``mask`` with each of ``distance + 1`` bands of its unset bits added."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[k :: distance + 1]) for k in range(distance + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def buckets(fps: DataFrame, distance: int, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Arrays of distinct fingerprints (``fps``), so that any two within ``distance`` share an array."""
    masks, dealt, out = [0], fps.select("fp", F.lit(0).cast("long").alias("mask")), None
    for _ in range(4):
        finer = {m: [_signed(x) for x in _bands(m, distance)] for m in masks}
        options = F.lit(None).cast("array<bigint>")
        for m, some in finer.items():
            options = F.when(F.col("mask") == _signed(m), F.array(*map(F.lit, some))).otherwise(options)
        dealt = dealt.select("fp", F.explode(options).alias("mask")).withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
        held = stored(dealt.groupBy("mask", "value").count().filter("count > 1"))
        crowded = held.filter(F.col("count") > limit)
        over = not crowded.isEmpty()
        small = dealt.join(crowded, ["mask", "value"], "left_anti") if over else dealt
        full = small.groupBy("mask", "value").agg(F.collect_list("fp").alias("fps")).filter("size(fps) > 1").select("fps")
        out = full if out is None else out.unionAll(full)
        if not over:
            return out
        dealt = stored(dealt.join(crowded, ["mask", "value"], "left_semi").select("fp", "mask").distinct())
        masks = sorted({x for some in finer.values() for x in map(_ALL.__and__, some)})
    # these agree in more than half of their bits; buckets that still crowd are compared as they are
    last = dealt.withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
    return out.unionAll(last.groupBy("mask", "value").agg(F.collect_list("fp").alias("fps")).select("fps"))


def link_fingerprints(fps: DataFrame, distance: int = 4, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints of ``fps`` within ``distance`` bits, directly or in steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            at, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
            found = [_stars(values[i:j], distance) for i, j in zip(at[:-1], at[1:], strict=True)]
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return buckets(fps, distance, limit).mapInArrow(run, "a long, b long")


def group_near_copies(docs: DataFrame, shingle_words: int, distance: int, doc_id: str, text: str, carry: list[str]) -> DataFrame:
    """The columns ``carry`` of each row, its fingerprint ``fp``, ``root``, which names its group, and ``component_id``, the group's smallest id."""
    marked = stored(fingerprints(docs, shingle_words, text, carry))
    distinct = stored(marked.groupBy("fp").agg(F.min(name(doc_id)).alias("least")))
    roots = components(link_fingerprints(distinct.select("fp"), distance)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("fp", "root", "component_id"), "fp")


def find_near_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id it is linked to.

    Texts without words share the fingerprint zero and are linked like any others.
    """
    grouped = group_near_copies(docs, shingle_words, distance, doc_id, text, [doc_id])
    return grouped.select(name(doc_id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, that of the smallest id; ids may be null or repeated."""
    rows, back = set_aside(docs, "_row")
    rows = numbered(rows)
    grouped = group_near_copies(rows, shingle_words, distance, doc_id, text, [doc_id, "_row"])
    stay = grouped.filter(name(doc_id).eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min("_row").alias("_row"))
    return back(rows.join(stay.select("_row"), "_row", "left_semi"))
