"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer is compiled from a model file.  Its normaliser arcs add the leading space and
write spaces as the model does; each piece is an arc from its characters to its id, weighted by
its score; any other character has an arc to the ids of its bytes.  A text's encoding is the
path of least total weight through the transducer composed with the text.

In a byte-pair model a piece may follow another only if merging the characters of both by
score leaves exactly these two.  With arcs restricted so, one path remains for every text, and it is
what merging the whole text gives.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache, lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from curatio.llm.frames import map_texts

SPACE = "▁"
#: Encoded words remembered by a worker; the memory is emptied when it is full.
REMEMBERED = 600_000
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_BPE = 2
_UNKNOWN_PENALTY = 10.0


class Transducer:
    """Encodes texts to piece ids and back; built from the bytes of a model file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep texts as they are, but for the space sign, are supported")
        self.model = model
        self.lead = " " if rules.add_dummy_prefix else ""
        self.merges = proto.trainer_spec.model_type == _BPE
        self.pieces = [p.piece.replace(SPACE, " ") for p in proto.pieces]
        self.arcs = {self.pieces[i]: (i, -p.score) for i, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER_DEFINED)}
        self.weights = {piece: weight for piece, (_, weight) in self.arcs.items()}
        self.longest = max(map(len, self.arcs))
        # states are reached letter by letter; the empty key holds the arcs on the way, longest first: length, id and piece
        self.start: dict = {}
        for piece, (i, _) in self.arcs.items():
            state = self.start
            for letter in piece:
                state = state.setdefault(letter, {})
            state[""] = (len(piece), i, piece)
        states: list[tuple[dict, tuple]] = [(self.start, ((1, -1, ""),))]
        while states:
            state, shorter = states.pop()
            if own := state.get(""):
                shorter = (own, *shorter) if own[0] > 1 else (own,)
            states += [(further, shorter) for letter, further in state.items() if letter]
            state[""] = shorter
        byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self.byte_ids = [byte_ids.get(b, unknown) for b in range(256)]
        self.output = [x.encode() if x in self.arcs else b"" for x in self.pieces]
        for b, i in byte_ids.items():
            self.output[i] = bytes([b])
        # where no piece spans a place in any text, what stands before and after it is encoded on its own
        letters = set("".join(self.arcs))
        breaks = "".join(c for c in "\n\r\t" if c not in letters) or "\n"
        spanning = "\n" in letters or any(" " in piece.lstrip(" ") for piece in self.arcs)
        self.words = re.compile("(?s:.+)" if spanning else rf" *[^ {breaks}]+|[{breaks}]| +")
        joined = "".join(sorted({a for piece in self.arcs for a in re.findall(r"(\w)(?=[^\w ])", piece)}))
        goes_on = rf"(?:\w++(?<=[{re.escape(joined)}])[^\w ]+)*" if joined else ""
        self.parts = re.compile("(?s:.+)" if spanning else rf" *(?=[^ ])[^\w ]*{goes_on}\w*| +")
        self.follows = lru_cache(1 << 18)(self._follows)
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return _compiled, (self.model,)

    def _follows(self, before: str, piece: str) -> bool:
        """Whether a path may take ``piece`` after ``before`` (empty: at the start or after bytes).

        In a byte-pair model the characters of both are merged, neighbours of best score and leftmost
        first, as long as any merge; no merge may cross from one into the other.
        """
        weight, parts, border = self.weights.get, [*before, *piece], len(before)
        pairs = [weight(a + b, inf) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := min(pairs)) < inf:
            i = pairs.index(best)
            if i + 1 == border:
                return False
            border -= i + 1 < border
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = weight(parts[i - 1] + parts[i], inf)
            if i < len(pairs):
                pairs[i] = weight(parts[i] + parts[i + 1], inf)
        return parts == ([before, piece] if before else [piece])

    def _arcs(self, text: str, start: int) -> tuple[tuple[int, int, str], ...]:
        """The arcs from a place, longest first: length, id and piece (-1 and empty for the bytes of an unknown character)."""
        state = self.start
        for letter in text[start : start + self.longest]:
            if letter not in state:
                break
            state = state[letter]
        return state[""]

    def _lightest(self, text: str) -> list[tuple[int, int, str]]:
        """The path of least weight when any arc may follow any other; an unknown character weighs more than any piece."""
        unknown = max(self.weights.values()) + _UNKNOWN_PENALTY
        weights = [0.0] + [inf] * len(text)
        steps = [(0, -1, "")] * (len(text) + 1)
        for start in range(len(text)):
            for length, i, piece in self._arcs(text, start):
                weight = weights[start] + self.weights.get(piece, unknown)
                if weight < weights[start + length]:
                    weights[start + length], steps[start + length] = weight, (start, i, piece)
        path, end = [], len(text)
        while end:
            start, i, piece = steps[end]
            path.append((end, i, piece))
            end = start
        return path[::-1]

    def _merged(self, text: str) -> list[tuple[int, int, str]]:
        """The only path of a byte-pair model, searched depth first with long pieces first.

        Only one piece can end at each place, so a place found to lead nowhere is never entered again.
        """
        follows, arcs = self.follows, self._arcs
        path, untried, closed = [(0, -1, "")], [iter(arcs(text, 0))], set()
        while path[-1][0] < len(text):
            start, _, before = path[-1]
            for length, i, piece in untried[-1]:
                end = start + length
                if end not in closed and (not piece or follows(before, piece)):
                    path.append((end, i, piece))
                    untried.append(iter(arcs(text, end)))
                    break
            else:
                closed.add(start)
                path.pop()
                untried.pop()
        return path[1:]

    def shortest_path(self, text: str) -> list[int]:
        """The ids along the path of least weight."""
        ids: list[int] = []
        for end, piece, _ in self._merged(text) if self.merges else self._lightest(text):
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in text[end - 1].encode()]
        return ids

    def _part(self, part: str) -> bytes:
        return self._remember(part, np.array(self.shortest_path(part), np.int32).tobytes())

    def _word(self, word: str) -> bytes:
        return self._remember(word, b"".join([self.known.get(p) or self._part(p) for p in self.parts.findall(word) if p]))

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(word) <= 40:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if not text:
            return np.zeros(0, np.int32)
        known, new = self.known.get, self._word
        return np.frombuffer(b"".join([known(w) or new(w) for w in self.words.findall(self.lead + text.replace(SPACE, " "))]), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(self.lead)


@cache
def _compiled(model: bytes) -> Transducer:
    """One transducer for all tasks of a worker."""
    return Transducer(model)


def load(path: str) -> Transducer:
    """Compile the transducer of a model file."""
    with open(path, "rb") as f:
        return _compiled(f.read())


def encode_texts(docs: DataFrame, transducer: Transducer, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The documents with ``token_ids``, ``n_tokens`` and ``round_trip``, whether decoding the ids gives the text again.

    Null and empty texts have no tokens.  Only a text that holds the model's own space sign
    (U+2581) fails the round trip: the sign becomes a space.
    """

    def compute(texts: pa.Array) -> list:
        values = [x or "" for x in texts.to_pylist()]
        ids = [transducer.encode(x) for x in values]
        at = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        same = [transducer.decode(i.tolist()) == x for i, x in zip(ids, values, strict=True)]
        return [pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))), np.diff(at).astype(np.int64), pa.array(same, pa.bool_())]

    return map_texts(docs, "token_ids array<int>, n_tokens long, round_trip boolean", compute, text, carry)


def decode_ids(encoded: DataFrame, transducer: Transducer, ids: str = "token_ids") -> DataFrame:
    """The rows with ``text``, decoded from their ids; null for null."""
    @F.pandas_udf("string")
    def decode(column):
        return column.map(lambda x: None if x is None else transducer.decode(x.tolist()))

    return encoded.withColumn("text", decode(ids))
