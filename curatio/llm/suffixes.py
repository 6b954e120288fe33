"""Remove byte sequences that repeat anywhere in the corpus, found with suffix arrays.

Every window of the wanted length is filed under the least hash of the short strings inside
it, so equal windows are filed together.  Where an entry occurs more than once, the passages
under it are brought together and their suffixes sorted.  A scan of the suffix array with its
common-prefix lengths, keeping open intervals on a stack, yields the groups of suffixes that
share a prefix; a group whose members are preceded by different bytes is a maximal repeat, and
all its occurrences are returned.

A short string found in very many places would bring them all into one task.  The passages filed
under it are filed again by longer strings, which tell most of them apart.  Where even one of these
is found in very many places, windows are told apart by the whole string they span, and dealt out
by its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curatio.llm.frames import name, row_key, stored
from curatio.llm.words import _BYTE_VALUES, hash_words, joined, mix, run_hashes, slices, sliding, text_bytes

#: Bytes of the short strings that file a window (less for short windows).
GRAM = 64
#: Text bytes filed or cut at once, which takes about 100 times as much memory, and more where crowded passages overlap.
CUT_BYTES = 1 << 18
#: Passage bytes sorted at once; all passages of an entry are always sorted together.
SORTED_BYTES = 1 << 16
#: Passages under one entry above which they are filed again by longer strings, and then dealt out window by window.
CROWDED = 1000


def short_gram(length: int) -> int:
    return max(1, min(GRAM, length // 4))


def long_gram(length: int) -> int:
    return max(1, 7 * length // 8)


def passages(data: np.ndarray, at: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows filed together by their strings of ``gram`` bytes: the text, the first window's byte, the number of
    windows, the entry, and whether the entry's string occurs more than once in the run, so that the run can repeat itself."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none.astype(bool)
    width = length - gram + 1
    grams = run_hashes(_BYTE_VALUES[data], gram)
    least = sliding(grams, width)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(at) >= length
    inside[at[:-1][long]] += 1
    inside[at[1:][long] - length + 1] -= 1
    inside = np.cumsum(inside[: len(least)], dtype=np.int8).astype(bool)
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[at[:-1][long]] = True
    first = np.flatnonzero(new)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    own = np.searchsorted(at, first, "right") - 1
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(grams == sliding(np.concatenate([edge, np.where(inside, least, 0), edge]), width, np.maximum))
    begin, end = np.searchsorted(chosen, first), np.searchsorted(chosen, last + width)
    run = np.repeat(np.arange(len(first)), end - begin)
    at_gram = chosen[np.arange(len(run)) + np.repeat(begin - np.cumsum(end - begin) + end - begin, end - begin)]
    twice = np.bincount(run, grams[at_gram] == least[first[run]], len(first)) > 1
    return own, first - at[own], last - first + 1, least[first].view(np.int64), twice


def file_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, tuple[np.ndarray, ...]]]:
    """The ids of some texts at a time, and their passages."""
    for batch in slices(batches, "body", CUT_BYTES):
        yield batch.column("id"), passages(*text_bytes(batch.column("body")), length, short_gram(length))


def suffix_array(text: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts``, and the length of the prefix each shares with the one before.

    A suffix ends at its place in ``ends`` (one for each byte), and an end sorts before any byte.
    Ranks by the first 7 bytes are doubled to 14, 28 and so on until they span every suffix; the
    same ranks then give the common prefixes.
    """
    n = len(text)
    place = np.arange(n)
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key = key << np.uint64(9) | np.where(place + i < ends, padded[i : i + n], np.uint64(0))
    width, ranks = 7, [(7, np.unique(key, return_inverse=True)[1].astype(np.int32))]
    while width < (ends - place).max(initial=0):
        rank = ranks[-1][1].astype(np.int64)
        ahead = np.where(place + width < ends, np.append(rank[width:] + 1, np.zeros(min(width, n), np.int64)), 0)
        width *= 2
        ranks.append((width, np.unique(rank * (n + 1) + ahead, return_inverse=True)[1].astype(np.int32)))
    order = np.argsort(ranks[-1][1][starts], kind="stable")
    a, b = starts[order[:-1]], starts[order[1:]]
    most = np.minimum(ends[a] - a, ends[b] - b)
    shared = np.zeros(len(a), np.int64)
    for width, rank in reversed(ranks):
        i = np.flatnonzero(shared < most)
        same = i[rank[a[i] + shared[i]] == rank[b[i] + shared[i]]]
        shared[same] += width
    for _ in range(6):
        i = np.flatnonzero(shared < most)
        same = i[text[a[i] + shared[i]] == text[b[i] + shared[i]]]
        shared[same] += 1
    return order, np.append(0, np.minimum(shared, most))


def intervals(shared: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """Intervals ``(first, last, prefix)`` of a suffix array whose members share ``length`` bytes or more, inner ones first."""
    stack: list[tuple[int, int]] = []
    for i, prefix in enumerate([*shared[1:], 0], 1):
        first = i - 1
        while stack and stack[-1][1] > prefix:
            first, held = stack.pop()
            yield first, i - 1, held
        if prefix >= length and (not stack or stack[-1][1] < prefix):
            stack.append((first, prefix))


def maximal_repeats(text: np.ndarray, first: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Occurrences of maximal repeats in passages that begin at ``first``: start, length and number of occurrences of the repeat.

    Each start is returned once, with the longest repeat there.  What precedes a passage counts
    as different from anything else.
    """
    starts = np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    passage = windows + length - 1
    order, shared = suffix_array(text, np.repeat(first + passage, passage), starts)
    before = np.where(np.isin(starts, first), -1 - np.arange(len(starts)), text[starts - 1].astype(np.int64))[order]
    # next to a suffix preceded by the same byte, a longer repeat begins one byte earlier
    differs = (shared[1:] >= length) & (before[1:] != before[:-1])
    kept = np.flatnonzero(np.append(differs, False) | np.insert(differs, 0, False))
    if not len(kept):
        return kept, kept, kept
    # the prefix shared with the last one kept is the shortest on the way
    between = np.append(0, np.minimum.reduceat(np.append(shared, 0), kept + 1)[:-1])
    lengths, sizes, left = np.zeros(len(kept), np.int64), np.zeros(len(kept), np.int64), before[kept]
    for i, j, prefix in intervals(between.tolist(), length):
        if len(set(left[i : j + 1].tolist())) > 1:
            new = i + np.flatnonzero(lengths[i : j + 1] == 0)
            lengths[new], sizes[new] = prefix, kept[j] - kept[i] + 1
    found = lengths > 0
    return starts[order[kept[found]]], lengths[found], sizes[found]


def passage_texts(data: np.ndarray, start: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the passages from byte ``start`` on, joined, and their offsets."""
    size = windows + length - 1
    at = np.append(0, np.cumsum(size))
    return data[np.repeat(start - at[:-1], size) + np.arange(at[-1])], at


class Dealer:
    """Deals out the windows of crowded entries by their own hash.

    Of equal windows a task sends two; it knows that all further ones repeat and returns them in runs.
    """

    def __init__(self, length: int):
        self.length = length
        self.seen: dict[int, int] = {}

    def deal(self, data: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the passages from byte ``start`` on: passage, window and number of windows of each row (0 for a window of
        its own, negative for a run that is known to repeat), and two hashes of the first window."""
        text, at = passage_texts(data, start, windows, self.length)
        begun = np.cumsum(windows) - windows
        own, place = np.repeat(np.arange(len(windows)), windows), np.arange(windows.sum()) - np.repeat(begun, windows)
        one, other = (sliding(v[text], self.length, joined)[at[own] + place] for v in (_BYTE_VALUES, mix(_BYTE_VALUES)))
        values, kind, counts = np.unique(one, return_inverse=True, return_counts=True)
        before = np.array([self.seen.get(v, 0) for v in values.tolist()], np.int64)
        self.seen.update(zip(values.tolist(), (before + counts).tolist(), strict=True))
        order = np.argsort(kind, kind="stable")
        nth = np.empty(len(kind), np.int64)
        nth[order] = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts)
        known = before[kind] + nth >= 2
        follows = known & np.insert(known[:-1], 0, False) & (place > 0)
        rows = np.flatnonzero(~follows)
        return own[rows], place[rows], np.where(known[rows], -np.diff(np.append(rows, len(known))), 0), one[rows], other[rows]


def passage_bytes(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all passages, joined, and their offsets."""
    return text_bytes(rows.column("passage").cast(pa.large_binary()).view(pa.large_string()))


def cut_passages(source: DataFrame, length: int) -> DataFrame:
    """The passages of ``source`` (``id``, ``body``) that may hold a repeat, with the ``entry`` under which they are compared.

    Windows of crowded entries come one by one instead, with their hashes (see :class:`Dealer`).
    """
    filed = StructType([source.schema["id"], *StructType.fromDDL("first int, windows int, entry long, twice boolean").fields])

    def filed_rows(ids: pa.Array, own: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        columns = [x.astype(kind) for x, kind in zip(columns, (np.int32, np.int32, np.int64, np.bool_), strict=True)]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(own)), *map(pa.array, columns)], names=filed.names)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, columns in file_texts(batches, length):
            yield filed_rows(ids, *columns)

    def file_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", CUT_BYTES):
            data, at = text_bytes(batch.column("body"))
            first, windows = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("first", "windows"))
            row = np.repeat(np.arange(len(batch)), batch.column("first").value_lengths().to_numpy())
            own, place, *columns = passages(*passage_texts(data, at[row] + first, windows, length), length, long_gram(length))
            yield filed_rows(batch.column("id"), row[own], first[own] + place, *columns)

    def repeated(entries: DataFrame) -> DataFrame:
        """The passages whose entry occurs more than once, and whether it is crowded."""
        found = entries.groupBy("entry").agg(F.count("*").alias("runs"), F.max("twice").alias("twice")).filter("runs > 1 or twice")
        return entries.join(found.select("entry", (F.col("runs") > CROWDED).alias("crowded")), "entry").drop("twice")

    def by_text(entries: DataFrame, *columns: str) -> DataFrame:
        return entries.groupBy("id").agg(*(F.collect_list(c).alias(c) for c in columns))

    short = repeated(stored(source.mapInArrow(file, filed)))
    crowded = by_text(short.filter("crowded"), "first", "windows")
    long = repeated(stored(source.join(crowded, "id").mapInArrow(file_again, filed)))
    wanted = by_text(short.filter("not crowded").unionByName(long), "first", "windows", "entry", "crowded")
    cut_out = StructType([source.schema["id"], *StructType.fromDDL("first int, windows int, entry long, passage binary").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = Dealer(length)
        for batch in slices(batches, "body", CUT_BYTES):
            data, at = text_bytes(batch.column("body"))
            first, windows, entry, crowded = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("first", "windows", "entry", "crowded"))
            row = np.repeat(np.arange(len(batch)), batch.column("first").value_lengths().to_numpy())
            start = at[row] + first
            few, many = np.flatnonzero(~crowded), np.flatnonzero(crowded)
            raw = data.tobytes()
            texts = [raw[i:j] for i, j in zip(start[few].tolist(), (start + windows + length - 1)[few].tolist(), strict=True)]
            rows = [(row[few], first[few], windows[few], entry[few], pa.array(texts, pa.binary()))]
            if len(many):
                own, place, count, one, other = dealer.deal(data, start[many], windows[many].astype(np.int64))
                hashes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8), len(other), [None, pa.py_buffer(other)]).cast(pa.binary())
                rows.append((row[many][own], (first[many][own] + place).astype(np.int32), count.astype(np.int32), one.view(np.int64), hashes))
            for of, *columns in rows:
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(of)), *map(pa.array, columns[:3]), columns[3]], names=cut_out.names)

    return source.join(wanted, "id").mapInArrow(cut, cut_out)


def find_repeats(docs: DataFrame, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Occurrences of maximal repeats of ``length`` bytes or more: row (``id``), first byte, length and number of occurrences.

    Repeats are cut where their passages end, so a long one comes in overlapping parts.  For those of crowded entries
    the number is the least that is known.
    """
    source = docs.select(row_key(doc_id, text).alias("id"), name(text).cast("string").alias("body"))
    found = StructType([source.schema["id"], *StructType.fromDDL("first long, length long, occurrences long").fields])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def sort_held() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            # with offsets of 64 bits the passages stay in one piece, however many there are
            table = table.set_column(4, "passage", table.column("passage").cast(pa.large_binary()))
            rows = table.combine_chunks().to_batches()[0]
            windows = rows.column("windows").to_numpy()
            dealt = rows.filter(pa.array(windows <= 0))
            yield from filter(len, (equal_windows(dealt), repeats(rows.filter(pa.array(windows > 0)))))

        def equal_windows(rows: pa.RecordBatch) -> pa.RecordBatch:
            """Windows that were dealt out by their hashes and met an equal one, and the runs known to repeat."""
            data, _ = passage_bytes(rows)
            windows = rows.column("windows").to_numpy().astype(np.int64)
            both = np.stack([rows.column("entry").to_numpy().view(np.uint64), np.frombuffer(data.tobytes(), np.uint64)], axis=1)
            single = np.flatnonzero(windows == 0)
            copies = np.full(len(rows), 3)
            if len(single):
                _, which, counts = np.unique(both[single], axis=0, return_inverse=True, return_counts=True)
                copies[single] = counts[which.ravel()]
            row = np.flatnonzero(copies > 1)
            lengths = np.maximum(-windows[row], 1) + length - 1
            return pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(row)), *map(pa.array, (rows.column("first").to_numpy()[row].astype(np.int64), lengths, copies[row]))], names=found.names)

        def repeats(rows: pa.RecordBatch) -> pa.RecordBatch:
            data, at = passage_bytes(rows)
            entry = rows.column("entry").to_numpy().view(np.uint64)
            # equal passages form one group as they are; one of each goes into the suffix array, next to the different ones
            _, one, which, copies = np.unique(mix(hash_words(data, at[:-1], at[1:]) ^ mix(entry)), return_index=True, return_inverse=True, return_counts=True)
            equal = np.flatnonzero(copies[which] > 1)
            _, place, different = np.unique(entry[one], return_inverse=True, return_counts=True)
            one = one[(different[place] > 1) | (copies == 1)]
            row, first, lengths, sizes = equal, np.zeros(len(equal), np.int64), np.diff(at)[equal], copies[which[equal]]
            if len(one):
                some = rows.take(pa.array(one))
                data, starts = passage_bytes(some)
                start, length_there, size_there = maximal_repeats(data, starts[:-1], some.column("windows").to_numpy().astype(np.int64), length)
                within = np.searchsorted(starts, start, "right") - 1
                row, first = np.append(row, one[within]), np.append(first, start - starts[within])
                lengths, sizes = np.append(lengths, length_there), np.append(sizes, size_there)
            first = rows.column("first").to_numpy()[row] + first
            return pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(row)), *map(pa.array, (first, lengths, sizes))], names=found.names)

        last = None
        for batch in batches:
            entry = batch.column("entry").to_numpy()
            cuts = [0, *(np.flatnonzero(entry[1:] != entry[:-1]) + 1).tolist(), len(entry)]
            weight = np.concatenate([[0], np.cumsum(batch.column("windows").to_numpy().astype(np.int64) + length)])
            begun = 0
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if size + weight[i] - weight[begun] >= SORTED_BYTES and (i > 0 or entry[0] != last):
                    if i > begun:
                        held.append(batch.slice(begun, i - begun))
                    yield from sort_held()
                    held, size, begun = [], 0, i
            if begun < len(entry):
                held.append(batch.slice(begun))
                size += weight[-1] - weight[begun]
                last = entry[-1]
        if held:
            yield from sort_held()

    return cut_passages(source, length).repartition("entry").sortWithinPartitions("entry").mapInArrow(scan, found)


def remove_repeats(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the UTF-8 bytes that
    no repeated string of ``length`` bytes covers.

    A null text is empty.  Each row is cut by its own text, whether or not its id is null or shared.
    """
    marks = stored(find_repeats(docs, length, doc_id, text)).groupBy("id").agg(F.collect_list("first").alias("first"), F.collect_list("length").alias("length"))
    source = docs.select(row_key(doc_id, text).alias("id"), name(text).cast("string").alias("body")).join(marks, "id", "left")
    out = StructType([source.schema["id"], *StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", CUT_BYTES):
            data, at = text_bytes(batch.column("body"))
            counts = batch.column("first").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            start = np.repeat(at[:-1], counts) + batch.column("first").flatten().to_numpy()
            end = np.minimum(start + batch.column("length").flatten().to_numpy(), np.repeat(at[1:], counts))
            change = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[at[:-1][at[:-1] < len(data)]] = gone[at[:-1][at[:-1] < len(data)]]
            kept = np.concatenate([[0], np.cumsum(~gone)])[at]
            raw = data[~gone].tobytes()
            spans = np.diff(np.searchsorted(np.flatnonzero(begins), at))
            texts = pa.array([raw[i:j] for i, j in zip(kept[:-1].tolist(), kept[1:].tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (np.diff(at), np.diff(at) - np.diff(kept), spans)), texts], names=out.names)

    return source.mapInArrow(cut, out).select(F.col("id.doc").alias(doc_id), *out.names[1:])
