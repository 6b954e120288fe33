"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent n-grams (one to three UTF-8 bytes, words padded by spaces) in
order.  A text's profile is compared with each language's by the out-of-place distance: the sum
over its n-grams of how far their ranks are apart, or of the longest distance where the
language lacks one.  The nearest language wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.llm.frames import map_texts, name, stored
from curatio.llm.words import text_bytes

#: N-grams in a profile.
PROFILE = 300
#: Labelled texts to learn each language from, at most (about; drawn by a hash of the id).
TEXTS_PER_LANGUAGE = 4_000
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters that aren't letters count as spaces; letters are lower-cased.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[i for i in range(128) if not chr(i).isalpha()]] = 0x20
_FOLD[65:91] += 32


def grams(texts: pa.Array) -> list[np.ndarray]:
    """For each text its n-grams as numbers: up to three bytes of lower-case text, runs of other characters as one space."""
    data, at = text_bytes(texts)
    data = _FOLD[data].astype(np.int32)
    out = []
    for i, j in zip(at[:-1], at[1:], strict=True):
        x = np.concatenate([[0x20], data[i:j], [0x20]])
        x = x[np.concatenate([[True], (x[1:] != 0x20) | (x[:-1] != 0x20)])]
        out.append(np.concatenate([x, x[:-1] << 8 | x[1:], x[:-2] << 16 | x[1:-1] << 8 | x[2:]]).astype(np.int32))
    return out


def profile(values: np.ndarray, length: int = PROFILE) -> np.ndarray:
    """The most frequent values, the smaller first among equally frequent ones."""
    found, counts = np.unique(values, return_counts=True)
    return found[np.lexsort((found, -counts))[:length]]


@dataclass
class Profiles:
    """The learned languages and, for each known n-gram, its rank in every language."""

    languages: list[str]
    known: np.ndarray
    ranks: np.ndarray
    length: int

    def nearest(self, values: np.ndarray) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for the same profile, 0 for nothing in common."""
        own = profile(values, self.length)
        place = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        ranks = np.where((self.known[place] == own)[:, None], self.ranks[place], self.length)
        away = np.where(ranks < self.length, np.abs(ranks - np.arange(len(own))[:, None]), self.length).sum(0)
        best = int(away.argmin())
        return self.languages[best], 1 - float(away[best]) / (self.length * len(own))


def learn(labelled: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text", each: int = TEXTS_PER_LANGUAGE, length: int = PROFILE) -> Profiles:
    """Profiles of all languages of the labelled texts, from about ``each`` texts of a language where there are more."""
    known = labelled.filter(name(lang).isNotNull() & name(text).isNotNull())
    shares = known.groupBy(name(lang).cast("string").alias("_lang")).agg((F.lit(each) / F.count("*")).alias("_share"))
    drawn = F.pmod(F.xxhash64(name(doc_id), F.lit(3)), F.lit(1 << 30)) / (1 << 30) < F.col("_share")
    sample = known.join(F.broadcast(shares), name(lang) == F.col("_lang")).filter(drawn).select(F.col("_lang").alias("lang"), name(text).alias("text"))

    def compute(texts: pa.Array) -> list:
        found = [np.unique(x, return_counts=True) for x in grams(texts)]
        at = pa.array(np.cumsum([0, *(len(x) for x, _ in found)]).astype(np.int32))
        return [pa.ListArray.from_arrays(at, pa.array(np.concatenate([x[k] for x in found]).astype(kind))) for k, kind in ((0, np.int32), (1, np.int64))]

    counted = map_texts(sample, "gram array<int>, n array<bigint>", compute, carry=["lang"])
    each_gram = counted.select("lang", F.explode(F.arrays_zip("gram", "n")).alias("x")).groupBy("lang", "x.gram").agg(F.sum("x.n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    rows = stored(each_gram.withColumn("rank", rank).filter(F.col("rank") < length).select("lang", "gram", "rank")).collect()
    languages = sorted({r.lang for r in rows})
    grams_known = np.array(sorted({r.gram for r in rows}), np.int32)
    ranks = np.full((len(grams_known), len(languages)), length)
    for r in rows:
        ranks[np.searchsorted(grams_known, r.gram), languages.index(r.lang)] = r.rank
    return Profiles(languages, grams_known, ranks, length)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` (0 to 1).

    A null text, one without a letter, and any text where no language was learned get ``und`` and 0.
    """

    def compute(texts: pa.Array) -> list:
        has = [bool(t and profiles.languages and _LETTER.search(t)) for t in texts.to_pylist()]
        found = [profiles.nearest(x) if ok else (UNKNOWN, 0.0) for ok, x in zip(has, grams(texts), strict=True)]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]

    return map_texts(docs, "lang_pred string, score double", compute, text, carry)
