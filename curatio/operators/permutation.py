"""Permutation test of the cohort divergence, with whole playlists as units.

The tracks of a playlist are chosen together, so a test that takes them as independent finds
differences everywhere.  Here the playlists' cohort labels are dealt out anew many times, and the
observed divergence is compared with those that such relabellings give.

All relabellings are scored in one pass.  A playlist carries the numbers of the relabellings that
put it into the smaller cohort; per category these give the cohort's counts in every relabelling
from the stored cells alone.  Each relabelling is a permutation of the playlist numbers, computed
from its own number, so it keeps the size of both cohorts without any playlists being gathered.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.functions.stats import every_dimension
from curatio.functions.vocab import ALGORITHMIC, USER
from curatio.operators.cohorts import INDEPENDENCE_MIN_TOTALS, js_divergence
from curatio.operators.contingency import DIM, INSUFFICIENT, OK, prune_columns
from curatio.operators.model import assign_surrogate_keys

#: With so many relabellings an estimated probability is off by more than 0.05 about once in 100,000 runs.
RELABELLINGS = 2000
#: Cells of one category that a task takes; larger categories are dealt to several.
CELLS_PER_TASK = 1 << 17
_ROUNDS = 10
_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def permuted(places: np.ndarray, deals: np.ndarray, size: int) -> np.ndarray:
    """Where each deal moves each place: for every deal a permutation of ``0 .. size - 1``.

    Two halves of a number are mixed into each other in turn (which can be undone, so no two numbers meet); a result
    beyond ``size`` is moved on until it falls below.
    """
    half = _U(max(1, (int(size - 1).bit_length() + 1) // 2))
    low = (_U(1) << half) - _U(1)
    places, deals = np.broadcast_arrays(places.astype(_U)[:, None], deals.astype(_U)[None, :])
    out, seeds = places.flatten(), _mixed(deals.flatten() + _U(0x9E3779B97F4A7C15))
    left = np.arange(len(out))
    while len(left):
        a, b, seed = out[left] >> half, out[left] & low, seeds[left]
        for turn in range(_ROUNDS):
            a, b = b, a ^ (_mixed(b + seed + _U(turn << 40)) & low)
        out[left] = (a << half) | b
        left = left[out[left] >= size]
    return out.reshape(places.shape)


def packed(deals: np.ndarray) -> bytes:
    """Ascending numbers from 0 on as their distances, a byte each; a zero byte moves on by 255 and names no number."""
    gaps = np.diff(deals, prepend=-1)
    skips = (gaps - 1) // 255
    out = np.zeros(len(gaps) + skips.sum(), np.uint8)
    out[np.cumsum(skips + 1) - 1] = gaps - 255 * skips
    return out.tobytes()


def unpacked(lists: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all packed lists in one array, and where each list starts and the last one ends."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    ends = np.concatenate([[0], np.cumsum(lengths)])
    steps = np.frombuffer(b"".join(lists), np.uint8)
    reached = np.concatenate([[0], np.cumsum(np.where(steps, steps, 255), dtype=np.int64)])
    numbers = reached[1:] - np.repeat(reached[ends[:-1]], lengths) - 1
    return np.concatenate([[0], np.cumsum(steps > 0)])[ends], numbers[steps > 0]


def _deal(playlists: DataFrame, sizes: Mapping[str, tuple[int, int]], deals: int) -> DataFrame:
    """(dimension, place, ...) with ``dealt``: the relabellings that put the playlist into the smaller cohort; ``packed`` holds the same in fewer bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 64):
                batch = whole.slice(start, 64)
                places, named = batch.column("place").to_numpy(), np.array(batch.column(DIM).to_pylist())
                smaller = np.zeros((len(places), deals), bool)
                for dimension in set(named):
                    size, cohort = sizes[dimension]
                    smaller[named == dimension] = permuted(places[named == dimension], np.arange(deals), size) < cohort
                at = np.concatenate([[0], np.cumsum(smaller.sum(axis=1))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(np.nonzero(smaller)[1].astype(np.int32)))
                short = pa.array([packed(np.flatnonzero(row)) for row in smaller], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, short], names=[*batch.schema.names, "dealt", "packed"])

    return playlists.mapInArrow(run, f"{DIM} string, spotify_playlist_id string, total double, place long, dealt array<int>, packed binary")


def _terms(part: np.ndarray, whole: float, sums: np.ndarray, total: float) -> np.ndarray:
    """A category's share of the divergence in every relabelling, from the smaller cohort's counts and the sums of all."""
    p, q = part / sums, (whole - part) / (total - sums)
    with np.errstate(divide="ignore", invalid="ignore"):
        return 0.5 * sum(np.where(x > 0, x * np.log2(2 * x / (p + q)), 0.0) for x in (p, q))


def cohort_permutation_test(
    cohort_long: DataFrame,
    min_totals: Mapping[str, int] = INDEPENDENCE_MIN_TOTALS,
    dimensions: Sequence[str] | None = None,
    deals: int = RELABELLINGS,
) -> DataFrame:
    """Per dimension the observed divergence ``js``, its mean over relabellings ``expected_js``, and ``p_value``, the
    share of relabellings that reach it; ``n_playlists`` counts the playlists with exposure in a kept category.

    A dimension in which a cohort has no exposure gets nulls and the status for insufficient data.
    """
    observed = js_divergence(cohort_long, min_totals, dimensions=dimensions).select(DIM, "js", "status")
    stated = cohort_long.filter(F.col("category").isNotNull()).select(DIM, "playlist_type", "spotify_playlist_id", "category", "track_count")
    # pruning brings the rows of a category together, so summing them to cells moves none again
    kept = prune_columns(stated, "category", min_totals, "track_count").groupBy(DIM, "playlist_type", "spotify_playlist_id", "category")
    cells = kept.agg(F.sum("track_count").cast("double").alias("n")).filter("n > 0").checkpoint()
    units = cells.groupBy(DIM, "playlist_type", "spotify_playlist_id").agg(F.sum("n").alias("total"))
    counted = units.groupBy(DIM).agg(
        F.count("*").alias("n_playlists"), F.count_if(F.col("playlist_type") == USER).alias(USER), F.count_if(F.col("playlist_type") == ALGORITHMIC).alias(ALGORITHMIC),
        F.sum("total").alias("total"),
    ).checkpoint()
    # one row for each dimension
    known = {r[DIM]: r for r in counted.collect() if r[USER] and r[ALGORITHMIC]}
    sizes = {d: (r.n_playlists, min(r[USER], r[ALGORITHMIC])) for d, r in known.items()}

    placed = assign_surrogate_keys(units.filter(F.col(DIM).isin(list(sizes))).select(DIM, "spotify_playlist_id", "total"), [DIM, "spotify_playlist_id"], "place")
    first = F.broadcast(placed.groupBy(DIM).agg(F.min("place").alias("first")))  # one row for each dimension
    numbered = placed.join(first, DIM).select(DIM, "spotify_playlist_id", "total", (F.col("place") - F.col("first")).alias("place"))
    dealt = _deal(numbered, sizes, deals).checkpoint()

    # the smaller cohort's exposure in each relabelling: a fixed number of values for each dimension
    sums = {d: np.zeros(deals) for d in sizes}
    for r in dealt.select(DIM, "total", F.explode("dealt").alias("deal")).groupBy(DIM, "deal").agg(F.sum("total").alias("total")).collect():
        sums[r[DIM]][r.deal] = r.total
    totals = {d: r.total for d, r in known.items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Categories come whole or, if large, in pieces; of pieces the counts are handed on, of the rest only the divergence."""
        scores = {d: np.zeros(deals) for d in sizes}
        made: list[tuple] = []

        def finish(key: tuple, part: np.ndarray) -> None:
            dimension, category, pieces, whole = key
            if pieces > 1:
                made.append((dimension, category, whole, part))
            else:
                scores[dimension] += _terms(part, whole, sums[dimension], totals[dimension])

        current, part = None, np.zeros(deals)
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in (DIM, "category", "pieces", "whole")), strict=True)
            at, flat = unpacked(batch.column("packed").to_pylist())
            for i, (key, n) in enumerate(zip(keys, batch.column("n").to_numpy(), strict=True)):
                if key != current:
                    if current:
                        finish(current, part)
                    current, part = key, np.zeros(deals)
                part[flat[at[i] : at[i + 1]]] += n
            yield from _rows(made)
            made.clear()
        if current:
            finish(current, part)
        yield from _rows([*made, *((d, None, None, s) for d, s in scores.items())])

    counts = cells.groupBy(DIM, "category").agg(F.sum("n").alias("whole"), F.ceil(F.count("*") / CELLS_PER_TASK).cast("int").alias("pieces"))
    spread = cells.join(counts, [DIM, "category"]).join(dealt.select(DIM, "spotify_playlist_id", "packed"), [DIM, "spotify_playlist_id"])
    spread = spread.withColumn("piece", F.pmod(F.xxhash64("spotify_playlist_id"), F.col("pieces")))
    ordered = spread.repartition(DIM, "category", "piece").sortWithinPartitions(DIM, "category", "piece")
    scored = ordered.select(DIM, "category", "pieces", "whole", "n", "packed").mapInArrow(score, f"{DIM} string, category string, whole double, deal int, value double").checkpoint()

    part = scored.filter("category is not null").groupBy(DIM, "category", "whole", "deal").agg(F.sum("value").alias("part"))
    cohort = cells.sparkSession.createDataFrame([(d, i, float(s), float(totals[d])) for d, x in sums.items() for i, s in enumerate(x)], f"{DIM} string, deal int, smaller double, total double")
    p, q = F.col("part") / F.col("smaller"), (F.col("whole") - F.col("part")) / (F.col("total") - F.col("smaller"))
    terms = sum(F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)) / 2
    split = part.join(F.broadcast(cohort), [DIM, "deal"]).select(DIM, "deal", terms.alias("value"))
    js = scored.filter("category is null").select(DIM, "deal", "value").unionByName(split).groupBy(DIM, "deal").agg(F.sum("value").alias("dealt_js"))

    reached = F.round("dealt_js", 9) >= F.round("js", 9)
    tested = js.join(observed.select(DIM, "js"), DIM).groupBy(DIM).agg(F.avg("dealt_js").alias("expected_js"), F.avg(reached.cast("double")).alias("p_value"))
    out = observed.join(tested, DIM, "left").join(counted.select(DIM, "n_playlists"), DIM, "left")
    return out.select(DIM, "js", "expected_js", "p_value", F.coalesce("n_playlists", F.lit(0)).alias("n_playlists"), "status")


def _rows(vectors: list[tuple]) -> Iterator[pa.RecordBatch]:
    for dimension, category, whole, values in vectors:
        same = [pa.array([x] * len(values), t) for x, t in ((dimension, pa.string()), (category, pa.string()), (whole, pa.float64()))]
        yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], names=[DIM, "category", "whole", "deal", "value"])
