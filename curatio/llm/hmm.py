"""Language-model scores by a hidden Markov model.

Words fall into classes by a hash.  Hidden states, which settle on languages and styles, emit
classes, and a class emits its words in proportion to their counts plus one, with one share for
all unknown words.  States are trained by Baum-Welch: every task sums the expected counts of
its documents and Spark adds them up.  A text's score is its exact likelihood, by the forward
recursion scaled at each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.frames import map_texts, name, stored
from curatio.llm.words import LOWER, find_words, hash_words, slices, text_bytes

CLASSES = 2048
STATES = 4
#: The most frequent words, whose counts every task gets (16 bytes each); all others are looked up by a join.
FREQUENT = 1 << 18
#: The end of a text is a token of a class of its own.
END = 1


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every text's lower-cased words and of its end, and each text's first token (one more than texts)."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = find_words(data, at)
    out = np.full(len(starts) + len(texts), END, np.int64)
    of = first + np.arange(len(first))
    words = np.ones(len(out), bool)
    words[of[1:] - 1] = False
    hashes = hash_words(data, starts, ends).view(np.int64)
    out[words] = np.where(hashes == END, END + 1, hashes)
    return out, of


def classes(hashes: np.ndarray) -> np.ndarray:
    return np.where(hashes == END, CLASSES, hashes & (CLASSES - 1))


@dataclass
class Chain:
    """Probabilities of the first state, of the next state, and of each class in a state."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def start(cls, states: int = STATES) -> Chain:
        emit = np.random.default_rng(7).uniform(0.5, 1.5, (states, CLASSES + 1))
        return cls(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(1, keepdims=True))

    def forward(self, seen: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scaled forward probabilities (a row for each state) and scales, one place after the other for all texts at once.

        Texts are ordered by length, so those still going on are the first ones.  ``at`` has
        where each place begins and ``index`` the token behind each column.
        """
        length = np.diff(of)
        order = np.argsort(-length, kind="stable")
        going = len(length) - np.searchsorted(np.sort(length), np.arange(length.max(initial=0)), "right")
        at = np.concatenate([[0], np.cumsum(going)])
        rank = np.arange(at[-1]) - np.repeat(at[:-1], going)
        index = of[order[rank]] + np.repeat(np.arange(len(going)), going)
        alpha, scale = self.emit.take(seen[index], 1), np.empty(at[-1])
        before, move = None, np.ascontiguousarray(self.move.T)
        for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            now = alpha[:, i:j]
            now *= self.first[:, None] if before is None else move @ before[:, : j - i]
            now /= np.add.reduce(now, 0, out=scale[i:j])
            before = now
        return alpha, scale, at, index

    def log10_likelihood(self, seen: np.ndarray, of: np.ndarray) -> np.ndarray:
        _, scale, _, index = self.forward(seen, of)
        logs = np.empty(len(seen))
        logs[index] = np.log10(scale)
        return np.add.reduceat(logs, of[:-1]) if len(of) > 1 else np.zeros(0)

    def expected_counts(self, seen: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Expected first states, moves and emissions, as one flat array."""
        state, scale, at, index = self.forward(seen, of)
        seen, places = seen[index], at.tolist()
        beta, moves = np.ones((len(self.first), places[-1] - places[-2] if len(places) > 1 else 0)), np.zeros_like(self.move)
        # from the last place on, forward probabilities turn into those of the states
        for before, i, j in zip(places[-3::-1], places[-2::-1], places[:0:-1], strict=False):
            ahead = self.emit.take(seen[i:j], 1)
            ahead *= beta
            ahead /= scale[i:j]
            moves += state[:, before : before + j - i] @ ahead.T
            state[:, i:j] *= beta
            beta = np.ones((len(self.first), i - before))
            np.matmul(self.move, ahead, out=beta[:, : j - i])
        state[:, : beta.shape[1]] *= beta
        emissions = [np.bincount(seen, row, CLASSES + 1) for row in state]
        return np.concatenate([state[:, : beta.shape[1]].sum(1), (moves * self.move).ravel(), *emissions])

    def updated(self, counts: np.ndarray) -> Chain:
        """The chain that expected counts give, with a little added so that nothing becomes impossible."""
        k = len(self.first)
        first, move, emit = counts[:k] + 0.1, counts[k : k + k * k].reshape(k, k) + 0.1, counts[k + k * k :].reshape(k, -1) + 0.1
        return Chain(first / first.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def class_lists(texts: DataFrame) -> DataFrame:
    """For each row of ``texts`` (one column) the classes of its tokens (``seen``), two bytes each.

    Texts of like length stand together, as a step takes as many turns for a slice as its longest text has tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            hashes, of = tokens(batch.column("body"))
            data = pa.py_buffer(classes(hashes).astype(np.int16))
            yield pa.RecordBatch.from_arrays([pa.BinaryArray.from_buffers(pa.binary(), len(of) - 1, [None, pa.py_buffer((of * 2).astype(np.int32)), data])], names=["seen"])

    return texts.toDF("body").mapInArrow(run, "seen binary").sortWithinPartitions(F.length("seen"))


def train_step(lists: DataFrame, chain: Chain) -> Chain:
    """One Baum-Welch step over all rows of ``lists``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in slices(batches, "seen"):
            data, at = text_bytes(batch.column("seen"))
            total = total + chain.expected_counts(data.view(np.int16), at // 2)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "n"])

    counts = np.zeros(len(chain.first) * (1 + len(chain.first) + CLASSES + 1))
    # as many rows as the chain has numbers
    for row in lists.mapInArrow(run, "i long, n double").groupBy("i").agg(F.sum("n").alias("n")).collect():
        counts[row.i] = row.n
    return chain.updated(counts)


def train(texts: DataFrame, steps: int = 10) -> Chain:
    """Baum-Welch, each step over all rows of ``texts`` (one column)."""
    chain, lists = Chain.start(), stored(class_lists(texts))
    for _ in range(steps):
        chain = train_step(lists, chain)
    return chain


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token (``token``, ``n``) occurs in all rows of ``texts`` (one column)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", 16 << 20):
            found, n = np.unique(tokens(batch.column("body"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["token", "n"])

    return texts.toDF("body").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs`` its id, ``n_tokens``, ``n_known`` (tokens that occur in ``training``), ``train_tokens``,
    ``base_score`` (a smoothed unigram model) and ``score`` (the hidden Markov model), both as log10 probabilities.

    A null text is an empty one, which is only its end.  Repeated rows are scored each.
    """
    learned = training.select(name(text).cast("string").alias("body"))
    counts = stored(count_tokens(learned))
    size = (F.log2("n") * 8).cast("int")
    n_all, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # the least count (in steps of an eighth of a doubling) above which the frequent words are few enough
    bands = sorted(((r.band, r.n) for r in counts.groupBy(size.alias("band")).agg(F.count("*").alias("n")).collect()), reverse=True)
    fits = [b for (b, _), total in zip(bands, np.cumsum([n for _, n in bands]), strict=True) if total <= FREQUENT]
    least = fits[-1] if fits else 1 << 20
    frequent = counts.filter(size >= least).orderBy("token").toPandas()
    known, logs = frequent["token"].to_numpy(np.int64), np.log10(frequent["n"].to_numpy(np.float64) + 1)
    shares = np.ones(CLASSES + 1)
    in_class = F.when(F.col("token") == END, CLASSES).otherwise(F.col("token").bitwiseAND(F.lit(CLASSES - 1)))
    for row in counts.groupBy(in_class.alias("c")).agg((F.sum("n") + F.count("*") + 1).alias("n")).collect():
        shares[row.c] = row.n
    # an end is never unknown, so its class gives it probability one
    shares[CLASSES] = max(1, shares[CLASSES] - 1)
    shares = np.log10(shares)
    chain = train(learned)

    def compute(texts: pa.Array) -> list:
        hashes, of = tokens(texts)
        seen = classes(hashes)
        common = np.zeros(len(hashes), bool)
        gained = np.zeros(len(hashes))
        if len(known):
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            common = known[place] == hashes
            gained[common] = logs[place[common]]
        model = chain.log10_likelihood(seen, of) - np.add.reduceat(shares[seen], of[:-1])
        rest = np.concatenate([[0], np.cumsum(~common)])[of].astype(np.int32)
        rare = pa.ListArray.from_arrays(pa.array(rest), pa.array(hashes[~common]))
        return [np.diff(of), np.add.reduceat(common.astype(np.int64), of[:-1]), np.add.reduceat(gained, of[:-1]), model, rare]

    scored = map_texts(docs.withColumn("_row", F.monotonically_increasing_id()), "n_tokens long, n_known long, gained double, model double, rare array<bigint>", compute, text, [doc_id, "_row"])
    scored = stored(scored)
    # what frequent words leave open: counts of rare ones, brought back to their documents
    rare = scored.select("_row", F.explode("rare").alias("token")).groupBy("_row", "token").agg(F.count("*").alias("times"))
    found = rare.join(counts.filter(size < least), "token").groupBy("_row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain"))
    total = F.col("gained") + F.coalesce("gain", F.lit(0.0))
    return scored.join(found, "_row", "left").select(
        name(doc_id),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(n_all)).cast("long").alias("train_tokens"),
        (total - F.col("n_tokens") * float(np.log10(n_all + vocabulary + 1))).alias("base_score"),
        (total + F.col("model")).alias("score"),
    )
