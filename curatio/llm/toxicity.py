"""Toxicity scores by a factorization machine over hashed terms.

Terms are lower-cased runs of letters and digits, and their first four and six bytes, which
inflected forms share.  The labelled sample decides which hashed
terms tell toxic from other texts; the machine learns a weight for each and a short vector
whose products weigh pairs of terms, so that two terms can count together as they don't alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.frames import map_texts, name, stored
from curatio.llm.words import LOWER, NOT_TERMS, find_words, hash_words, text_bytes

#: Labelled rows to learn from, at most (about; drawn by a hash of the id).
SAMPLE_ROWS = 20_000
#: Hashed terms in the machine, at most.
TERMS = 512
#: Bytes of the word beginnings that are terms too.
PREFIXES = (4, 6)
#: The log-likelihood ratio from which a term counts as telling; chance finds among 100,000 terms stay below.
TELLING = 28.0


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the terms of every text, three to a word, and each text's first (one more than texts)."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = find_words(data, at, NOT_TERMS)
    hashes = np.empty((len(starts), 1 + len(PREFIXES)), np.uint64)
    hashes[:, 0] = hash_words(data, starts, ends)
    for i, length in enumerate(PREFIXES, 1):
        hashes[:, i] = hash_words(data, starts, np.minimum(ends, starts + length)) ^ np.uint64(i)
    return hashes.ravel().view(np.int64), first * hashes.shape[1]


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + products of vectors of each pair of terms``, as a probability."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Scores of rows of term indicators."""
        pairs = (x @ self.vectors) ** 2 - x @ self.vectors**2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs.sum(1) / 2, -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        hashes, first = hashed_terms(texts)
        x = np.zeros((len(texts), len(self.terms)), np.float32)
        if len(self.terms):
            place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            known = self.terms[place] == hashes
            x[np.repeat(np.arange(len(texts)), np.diff(first))[known], place[known]] = 1
        return self.probability(x).astype(np.float64)


def fit(terms: np.ndarray, x: np.ndarray, y: np.ndarray, factors: int = 4, steps: int = 400, decay: float = 1e-5) -> FactorizationMachine:
    """Logistic loss with weight decay, minimised over all rows at once (Adam)."""
    share = (y.sum() + 1) / (len(y) + 2)
    vectors = np.random.default_rng(9).normal(0, 0.01, (x.shape[1], factors)).astype(np.float32)
    machine = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(x.shape[1], np.float32), vectors)
    moments = [[0.0, 0.0] for _ in range(3)]
    for step in range(1, steps + 1 if len(y) and x.shape[1] else 0):
        error = ((machine.probability(x) - y) / len(y)).astype(np.float32)
        inner = x @ machine.vectors
        slopes = (
            error.sum(),
            x.T @ error + decay * machine.weights,
            x.T @ (error[:, None] * inner) - (x.T @ error)[:, None] * machine.vectors + decay * machine.vectors,
        )
        moves = []
        for slope, m in zip(slopes, moments, strict=True):
            m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.99 * m[1] + 0.01 * slope**2
            moves.append(0.05 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8))
        machine.bias -= float(moves[0])
        machine.weights = machine.weights - moves[1]
        machine.vectors = machine.vectors - moves[2]
    return machine


def train(labelled: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS, terms: int = TERMS) -> FactorizationMachine:
    """Learn from rows with a 0/1 label, from about ``sample_rows`` of them where there are more.

    Without labelled rows every text scores one half less a little, so nothing is predicted toxic.
    """
    known = labelled.filter(name(label).isin(0, 1))
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(name(doc_id), F.lit(5)), F.lit(1 << 30)) < int(share * (1 << 30))

    def compute(texts: pa.Array) -> list:
        hashes, first = hashed_terms(texts)
        lists = [np.unique(hashes[i:j]) for i, j in zip(first[:-1], first[1:], strict=True)]
        at = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate([*lists, np.zeros(0, np.int64)])))]

    sample = known.filter(drawn).select(name(label).cast("int").alias("y"), name(text).cast("string").alias("text"))
    rows = stored(map_texts(sample, "terms array<bigint>", compute, carry=["y"]).withColumn("row", F.monotonically_increasing_id()))
    ones, total = rows.agg(F.coalesce(F.sum("y"), F.lit(0)), F.count("*")).first()
    if not 0 < ones < total:
        return FactorizationMachine(np.zeros(0, np.int64), float(np.log((ones + 0.5) / (total + 1.5 - ones))), np.zeros(0, np.float32), np.zeros((0, 1), np.float32))
    each = rows.select("y", F.explode("terms").alias("term"))
    # twice the log-likelihood ratio of the term's toxic share against the sample's
    p, n, k = ones / total, F.col("n"), F.col("k")
    counts = each.groupBy("term").agg(F.count("*").alias("n"), F.sum("y").alias("k"))

    def part(hits: Column, share: float) -> Column:
        return F.when(hits > 0, hits * F.log(hits / (n * share))).otherwise(0.0)

    telling = counts.withColumn("ratio", 2 * (part(k, p) + part(n - k, 1 - p)))
    best = telling.filter(F.col("ratio") >= TELLING).orderBy(F.desc("ratio"), "term").limit(terms).select("term")
    known_terms = np.sort(np.array([r.term for r in best.collect()], np.int64))
    # the sample's rows with their telling terms: at most ``sample_rows`` times ``terms`` values
    telling_terms = F.array(*map(F.lit, known_terms.tolist())).cast("array<bigint>")
    sampled = rows.select("row", "y", F.array_intersect("terms", telling_terms).alias("marks")).toPandas().sort_values("row")
    marks = np.concatenate([np.asarray(m, np.int64) for m in sampled["marks"]])
    x = np.zeros((len(sampled), len(known_terms)), np.float32)
    x[np.repeat(np.arange(len(sampled)), sampled["marks"].str.len()), np.searchsorted(known_terms, marks)] = 1
    return fit(known_terms, x, sampled["y"].to_numpy(np.float32))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The documents with ``score``, the probability that the whole text is toxic; null and empty texts get the base rate."""
    return map_texts(docs, "score double", lambda texts: [machine.score(texts)], text, carry)
