"""Remove word sequences that repeat anywhere in the corpus, found by doubling their length.

Sequences of half the wanted length come first.  Every window of the wanted length is filed under
the least hash of the shorter ones inside it, so that equal windows are filed together and
neighbours mostly share a file entry.  Where that shorter sequence occurs only once in the corpus,
no window around it can repeat.  Only the others are extended to twice the length and compared,
and those that repeat mark their words for removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from curatio.llm.frames import name, row_key, stored, whole_groups
from curatio.llm.words import find_words, joined, mix, sliding, slices, text_bytes, word_hashes

#: Runs of windows under one shorter sequence above which its windows are dealt out one by one.
CROWDED = 1000
#: Runs of windows compared at once.
_COMPARED = 1 << 17
#: Bytes kept of a window's hash; the hash it is filed under adds eight.
_HASH_BYTES = 6
#: Windows in a row of the file at most, as they are answered by a bit each.
_RUN = 63


def windows(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Each window's text, first word, hash and least inner hash, and where the runs filed together begin."""
    data, at = text_bytes(texts)
    starts, ends, first = find_words(data, at)
    half = (length + 1) // 2
    values = word_hashes(data, starts, ends)
    own = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = sliding(values, length, joined)
    inside = np.flatnonzero(own[: len(whole)] == own[length - 1 :][: len(whole)])
    least = sliding(sliding(values, half, joined), length - half + 1)[inside] if len(inside) else whole[:0]
    own, place = own[inside], inside - first[own[inside]]
    new = np.ones(len(inside), bool)
    new[1:] = (least[1:] != least[:-1]) | (own[1:] != own[:-1])
    begun = np.flatnonzero(new)
    new[(np.arange(len(inside)) - np.repeat(begun, np.diff([*begun, len(inside)]))) % _RUN == 0] = True
    return own, place, whole[inside], least, np.flatnonzero(new)


def _binary(hashes: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The hashes, cut to ``_HASH_BYTES``, as one binary value for each run."""
    data = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES])
    offsets = (np.append(runs, len(hashes)) * _HASH_BYTES).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _repeating(whole: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which runs hold the same window twice."""
    of = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(whole))))
    hashes = joined(whole, mix(of.astype(np.uint64)))
    order = np.argsort(hashes)
    again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    return np.bincount(of[again], minlength=len(runs)) > 0


def repeated_windows(docs: DataFrame, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Windows of ``length`` words that start more than once: the row (``id``), a first word's place (``start``) and
    a bit for each of the windows from there on (``repeated``)."""
    source = docs.select(row_key(doc_id, text).alias("id"), name(text).cast("string").alias("body"))
    shorter = StructType([source.schema["id"], *StructType.fromDDL("start int, key long, twice boolean").fields])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            own, place, whole, least, runs = windows(batch.column("body"), length)
            columns = (place[runs].astype(np.int32), least[runs].view(np.int64), _repeating(whole, runs))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(own[runs])), *map(pa.array, columns)], names=shorter.names)

    filed = stored(source.mapInArrow(file, shorter))
    again = filed.groupBy("key").agg(F.count("*").alias("runs"), F.max("twice").alias("twice")).filter("runs > 1 or twice")
    candidates = filed.join(again.select("key", (F.col("runs") > CROWDED).alias("crowded")), "key")
    candidates = candidates.groupBy("id").agg(F.collect_list("start").alias("start"), F.collect_list("crowded").alias("crowded"))
    extended = StructType([*StructType.fromDDL("key long, start int, repeated long, hashes binary").fields, source.schema["id"]])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in slices(batches, "body"):
            own, place, whole, least, runs = windows(batch.column("body"), length)
            wide = int(place.max(initial=0)) + 1
            wanted = np.repeat(np.arange(len(batch)), batch.column("start").value_lengths().to_numpy()) * wide + batch.column("start").flatten().to_numpy()
            crowded = wanted[batch.column("crowded").flatten().to_numpy(zero_copy_only=False)]
            of = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(whole))))
            begun = own[runs] * wide + place[runs]
            kept = np.isin(begun, wanted)[of]
            own, place, whole, least, of = (x[kept] for x in (own, place, whole, least, of))
            if not len(own):
                continue
            # windows of a crowded entry go by their own hash; each task sends two of a kind and knows the others repeat
            at = np.flatnonzero(np.isin(begun, crowded)[of])
            known = np.zeros(len(whole), np.int64)
            key = least.copy()
            key[at] = mix(whole[at])
            for i, h in zip(at.tolist(), key[at].tolist(), strict=True):
                seen[h] = n = seen.get(h, 0) + 1
                if n > 2:
                    known[i] = 1
            whole[at] = mix(least[at])
            new = np.ones(len(whole) + 1, bool)
            new[1:-1] = of[1:] != of[:-1]
            new[at] = new[at + 1] = True
            runs = np.flatnonzero(new[:-1])
            key[known > 0] = mix(own[known > 0].astype(np.uint64))
            columns = [key[runs].view(np.int64), place[runs].astype(np.int32), known[runs]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), _binary(whole, runs), batch.column("id").take(pa.array(own[runs]))], names=extended.names)

    answer = StructType([source.schema["id"], StructField("start", extended["start"].dataType), StructField("repeated", extended["repeated"].dataType)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "key", _COMPARED):
            key, start, known = (batch.column(i).to_numpy() for i in range(3))
            data, offsets = text_bytes(batch.column(3))
            lengths = np.diff(offsets) // _HASH_BYTES
            runs = np.cumsum(lengths) - lengths
            hashes = np.zeros((lengths.sum(), 8), np.uint8)
            hashes[:, :_HASH_BYTES] = data.reshape(-1, _HASH_BYTES)
            hashes = mix(hashes.view(np.uint64).ravel() ^ np.repeat(mix(key.view(np.uint64)), lengths))
            repeated = np.repeat(known > 0, lengths)
            ordered = np.sort(hashes[~repeated])
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            if len(twice):
                repeated |= twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes
            bits = np.bitwise_or.reduceat(repeated.astype(np.int64) << (np.arange(len(hashes)) - np.repeat(runs, lengths)), runs)
            found = np.flatnonzero(bits)
            yield pa.RecordBatch.from_arrays([batch.column(4).take(pa.array(found)), pa.array(start[found]), pa.array(bits[found])], names=answer.names)

    return source.join(candidates, "id").mapInArrow(extend, extended).repartition("key").sortWithinPartitions("key").mapInArrow(compare, answer)


def kept_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, of: np.ndarray) -> list[memoryview]:
    """For each text the bytes of its words, joined by single spaces; ``of`` has each text's first word (one more than texts)."""
    size = ends - starts
    at = np.concatenate([[0], np.cumsum(size + 1)])
    out = np.full(at[-1], 0x20, np.uint8)
    taken = np.zeros(len(data) + 1, np.int8)
    taken[starts] += 1
    taken[ends] -= 1
    letters = np.ones(len(out), bool)
    letters[at[1:] - 1] = False
    out[letters] = data[np.cumsum(taken[:-1], dtype=np.int8).view(bool)]
    view = memoryview(out)
    return [view[at[i] : max(at[i], at[j] - 1)] for i, j in zip(of[:-1], of[1:], strict=True)]


def remove_repeats(docs: DataFrame, length: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its id, ``n_words``, ``n_removed`` and ``kept_text``, its words that no repeated window covers, joined by single spaces.

    A window repeats if its ``length`` words also start anywhere else, in the same document or
    another.  Null texts have no words.  Each row is cut by its own text, whether or not its id is null or shared.
    """
    marks = stored(repeated_windows(docs, length, doc_id, text))
    by_document = marks.groupBy("id").agg(F.collect_list("start").alias("start"), F.collect_list("repeated").alias("repeated"))
    source = docs.select(row_key(doc_id, text).alias("id"), name(text).cast("string").alias("body")).join(by_document, "id", "left")
    out = StructType([source.schema["id"], *StructType.fromDDL("n_words long, n_removed long, kept_text string").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            data, at = text_bytes(batch.column("body"))
            starts, ends, first = find_words(data, at)
            start, repeated = batch.column("start"), batch.column("repeated")
            marked = np.repeat(first[:-1], start.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            bits = repeated.flatten().to_numpy()
            change = np.zeros(len(starts) + length + 1, np.int32)
            for bit in range(_RUN):
                on = (bits >> bit & 1).astype(bool)
                place = (marked + start.flatten().to_numpy())[on] + bit
                np.add.at(change, place, 1)
                np.add.at(change, place + length, -1)
            kept = np.cumsum(change[: len(starts)]) == 0
            of = np.concatenate([[0], np.cumsum(kept)])[first]
            texts = pa.array([str(x, "utf-8") for x in kept_text(data, starts[kept], ends[kept], of)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (np.diff(first), np.diff(first) - np.diff(of))), texts], names=out.names)

    return source.mapInArrow(cut, out).select(F.col("id.doc").alias(doc_id), *out.names[1:])
