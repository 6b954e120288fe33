"""Documents that share most of their word shingles, found by prefixes under several token orders.

If two sets are similar enough, then under any common order of all tokens they share one of their
first few.  The first order has rare tokens in front: documents that share a token of their prefix
under it are candidates.  Those that share no prefix token under the second or the third order are
struck off, and so are those that differ in too many parity bits, one or two for each token.  Only
the rest have their whole sets compared.

Groups of many similar documents are not compared pair by pair.  Under each token every document
is compared with a few others first; after that only documents not yet connected are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.llm.frames import map_texts, name, stored
from curatio.llm.links import components
from curatio.llm.words import LOWER, find_words, joined, mix, slices, sliding, text_bytes, word_hashes

#: Tokens are counted over the whole corpus in so many cells, so a token in a larger share of documents than one in
#: this many tokens stands out however large the corpus is.
CELLS = 1 << 16
ORDERS = 3
FURTHER = [f"order_{i}" for i in range(1, ORDERS)]
#: So many neighbours under a token are compared before all those not connected yet.
NEIGHBOURS = 3


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of ``words`` words (A-Z in lower case); a shorter text is one run, one without words none."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = find_words(data, at)
    values = word_hashes(data, starts, ends)
    runs = sliding(values, words, joined)
    cut = [runs[i : max(i, j - words + 1)] if j - i >= words else sliding(values[i:j], j - i, joined)[: j - i] for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
    return [np.unique(x) for x in cut]


def token_counts(docs: DataFrame, words: int, text: str = "text") -> np.ndarray:
    """How many document tokens fall into each of the cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(CELLS, np.int64)
        for batch in slices(batches, "body"):
            held += np.bincount(np.concatenate(shingle_sets(batch.column(0), words)) % np.uint64(CELLS), minlength=CELLS)
        filled = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(held[filled])], names=["cell", "n"])

    counted = docs.select(name(text).cast("string").alias("body")).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(CELLS, np.int64)
    for r in counted.collect():  # one row for each cell
        out[r.cell] = r.n
    return out


def prefix(tokens: np.ndarray, order: int, levels: np.ndarray, percent: int) -> np.ndarray:
    """The tokens of which a set shares at least one with every set whose similarity is ``percent`` or more: its first few in an order."""
    n = len(tokens)
    rank = levels[tokens % np.uint64(CELLS)] << np.uint64(58) | mix(tokens + np.uint64(order)) >> np.uint64(6)
    return tokens[np.argsort(rank)[: n - -(-percent * n // 100) + 1]]


def _lists(arrays: list[np.ndarray], kind: type = np.int64) -> pa.Array:
    at = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).astype(kind)))


def _set_hash(tokens: np.ndarray) -> np.uint64:
    return mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0]


def _hashes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([_set_hash(x) for x in sets], np.uint64).view(np.int64)


def parities(tokens: np.ndarray) -> bytes:
    """A bit for each of so many cells as the set has tokens (rounded up to a power of two): whether it holds an odd number of them."""
    cells = 1 << max(6, (len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens % np.uint64(cells)).astype(np.int64), minlength=cells) & 1).tobytes()


def fewest_different(a: bytes, b: bytes) -> int:
    """How many tokens at least are in only one of two sets, by their parities: each such token changes one bit."""
    while len(a) != len(b):
        a, b = sorted((a, b), key=len)
        half = len(b) // 2
        b = (int.from_bytes(b[:half]) ^ int.from_bytes(b[half:])).to_bytes(half)
    return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()


def _beside(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) with columns of both sets."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def promising_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` of sets that share prefix tokens in all further orders and may differ little enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b = (batch.column(c).to_pylist() for c in ("sizes", "parities_a", "parities_b"))
            near = [(100 + percent) * fewest_different(x, y) <= (100 - percent) * n for n, x, y in zip(sizes, a, b, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    near = _beside(pairs, sets, ["n", "parities", *FURTHER])
    for c in FURTHER:
        near = near.filter(F.arrays_overlap(f"{c}_a", f"{c}_b"))
    return stored(near.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), "parities_a", "parities_b").mapInArrow(check, "a long, b long"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` of sets that are similar, by their whole ``tokens``."""
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    whole = _beside(pairs, sets, ["tokens"])
    return stored(whole.filter(100 * common >= percent * (F.size("tokens_a") + F.size("tokens_b") - common)).select("a", "b"))


def _possible(percent: int) -> Column:
    """Whether two sets that share a token can be similar, by their sizes ``n`` and the token's places ``at`` in their orders.

    What they share from their first common token on is at most what follows it in either.
    """
    rest = 1 + F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return (100 + percent) * rest >= percent * (F.col("n_a") + F.col("n_b"))


def link_similar(docs: DataFrame, words: int = 4, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its id, ``n_shingles`` (distinct runs of ``words`` words) and ``component_id``, the smallest id reachable by links.

    Two documents are linked when their sets have at least ``percent`` hundredths of their union in common.  Texts that are
    null or have no words are linked with nothing.  Repeated rows are linked with each other; a null id is never the smallest
    unless all are null.
    """
    cells = token_counts(docs, words, text)
    levels = np.floor(np.log2(1 + cells / max(1.0, cells.mean()))).astype(np.uint64)

    def mark(texts: pa.Array) -> list:
        sets = shingle_sets(texts, words)
        # half of a token's bits suffice for the further orders, which only strike pairs off
        further = (_lists([prefix(x, i, levels, percent) for x in sets], np.int32) for i in range(1, ORDERS))
        return [np.array([len(x) for x in sets], np.int64), _hashes(sets), _lists([prefix(x, 0, levels, percent) for x in sets]), *further, pa.array(map(parities, sets))]

    fields = ["n_shingles long", "set long", "first array<long>", *(f"{c} array<int>" for c in FURTHER), "parities binary"]
    marked = stored(map_texts(docs, ", ".join(fields), mark, text, [doc_id]))
    # documents with equal sets are one from here on
    alike = stored(marked.filter("n_shingles > 0").groupBy("set").agg(F.min(name(doc_id)).alias("least"), F.first(F.struct(F.col("n_shingles").alias("n"), "first", *FURTHER, "parities")).alias("f")).select("set", "least", "f.*"))

    posted = alike.select("set", "n", F.posexplode("first").alias("at", "token"))
    by_size = Window.partitionBy("token").orderBy("n", "set")
    near_size = (100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size))
    held = F.count("*").over(Window.partitionBy("token"))
    shared = stored(posted.withColumn("near_size", near_size).filter("near_size").drop("near_size").withColumn("held", held))
    # a text of which many others are altered copies shares more tokens with them than they do with each other
    shared = stored(shared.join(shared.groupBy("set").agg(F.sum("held").alias("central")), "set").drop("held"))

    def sided(rows: DataFrame, side: str) -> DataFrame:
        return rows.select("token", *(F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "token"))

    def compare(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter(_possible(percent)).select(F.least("set_a", "set_b").alias("a"), F.greatest("set_a", "set_b").alias("b")).distinct()
        pairs = promising_pairs(stored(pairs), alike, percent)
        return similar_pairs(pairs, whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()), percent)

    def whole_sets(sets: DataFrame) -> DataFrame:
        wanted = stored(alike.select("set", "least").join(sets, "set", "left_semi"))
        chosen = docs.select(name(doc_id).alias("id"), name(text).alias("body"))
        chosen = chosen.join(wanted.select("least").distinct(), F.col("id").eqNullSafe(F.col("least")), "left_semi")

        def whole(texts: pa.Array) -> list:
            sets = shingle_sets(texts, words)
            return [_hashes(sets), _lists(sets)]

        return stored(map_texts(chosen, "set long, tokens array<long>", whole, "body", []).join(wanted, "set", "left_semi").dropDuplicates(["set"]))

    along = Window.partitionBy("token").orderBy(F.desc("central"), "set")
    row = F.struct("set", "n", "at")
    others = F.array(F.first(row).over(along), *(F.lead(row, i).over(along) for i in range(1, NEIGHBOURS + 1)))
    beside = shared.select(row.alias("a"), others.alias("others")).select("a", F.explode("others").alias("b"))
    links = compare(beside.filter("a.set != b.set").select(*(F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("set", "n", "at"))))

    grouped = components(links).select(F.col("node").alias("set"), "root")
    rooted = stored(shared.join(grouped, "set", "left").withColumn("root", F.coalesce("root", "set")))
    mixed = rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("token")
    apart = rooted.join(mixed, "token", "left_semi")
    links = links.unionAll(compare(sided(apart, "a").join(sided(apart, "b"), "token").filter("set_a < set_b and root_a != root_b")))

    grouped = alike.join(components(links).select(F.col("node").alias("set"), "root"), "set", "left").select("set", "least", F.coalesce("root", "set").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component"))
    found = marked.join(grouped.join(smallest, "root").select("set", "component"), "set", "left")
    return found.select(name(doc_id), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(name(doc_id)).alias("component_id"))
