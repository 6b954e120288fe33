"""Quality rules whose cutoffs keep the false rejection of good documents under control.

Each rule rejects documents that measure above a cutoff.  Cutoffs are chosen on labelled
documents, separately in each stratum: the lowest one for which an exact binomial test shows,
at a level divided by the number of tests made, that at most the allowed share of good
documents is rejected.  A stratum with too few labels for that keeps the rule off.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.frames import map_texts, name
from curatio.llm.words import find_words, hash_words, run_hashes, text_bytes

SYMBOLS = b"#*$%&|<>"
#: Cutoffs tried for every rule; each measure is a share between 0 and 1 (or capped at 1).
CUTOFFS = tuple(round(0.05 * i, 2) for i in range(1, 20))
#: What the rules measure, from the counts of ``measure``.
RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"


def _count(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many marks are set in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), at))


def measures(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    data, at = text_bytes(texts)
    starts, ends, first = find_words(data, at)
    words = np.diff(first)
    own = np.repeat(np.arange(len(texts)), words)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    characters = np.cumsum(inside[:-1], dtype=np.int8).astype(bool) & (data & 0xC0 != 0x80)
    # words in three-word windows that occur twice or more in their text
    repeated = np.zeros(len(starts), bool)
    windows = run_hashes(hash_words(data, starts, ends), 3)
    same = np.flatnonzero(own[: len(windows)] == own[2:][: len(windows)])
    if len(same):
        keys = windows[same] + own[same].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        at_least_two = same[counts[which] > 1]
        for k in range(3):
            repeated[at_least_two + k] = True
    lines, duplicates = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    raw = data.tobytes()
    for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        found = [x for x in raw[a:b].split(b"\n") if x and not x.isspace()]
        lines[i], duplicates[i] = len(found), len(found) - len(set(found))
    capitals = (data >= 65) & (data <= 90)
    return [words, _count(characters, at), _count(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), at), duplicates, _count(repeated, first), lines, _count(capitals, at)]


def measure(docs: DataFrame, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """The documents with the counts that the rules use; a null text has no words."""
    return map_texts(docs, MEASURES, measures, text, carry)


def binomial_tail(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` hits in ``n`` tries of probability ``p``."""
    i = np.arange(k + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])
    return float(np.exp(logs[n] - logs[i] - logs[n - i] + i * np.log(p) + (n - i) * np.log1p(-p)).sum())


def choose_cutoffs(measured: DataFrame, good: Column, stratum: Column, allowed: float = 0.02, level: float = 0.05) -> DataFrame:
    """For each stratum of labelled documents and each rule with a safe one, the lowest safe ``cutoff``.

    All rules together falsely reject at most ``allowed`` of a stratum's good documents, with
    probability ``1 - level`` for all strata at once.
    """
    counted = measured.filter(good).groupBy(stratum.alias("stratum")).agg(
        F.count("*").alias("n"), *(F.count_if(F.expr(rule) > c).alias(f"{key}_{i}") for key, rule in RULES.items() for i, c in enumerate(CUTOFFS))
    )
    strata = max(1, counted.count())
    share, tests = allowed / len(RULES), strata * len(RULES) * len(CUTOFFS)

    def test(frames):
        for frame in frames:
            rows = []
            for row in frame.to_dict("records"):
                for key in RULES:
                    safe = [c for i, c in enumerate(CUTOFFS) if binomial_tail(row[f"{key}_{i}"], row["n"], share) <= level / tests]
                    # cutoffs are nested, so those above a safe one are safe too
                    rows += [(row["stratum"], key, min(safe))] if safe else []
            yield pd.DataFrame(rows, columns=["stratum", "rule", "cutoff"])

    return counted.mapInPandas(test, "stratum string, rule string, cutoff double")


def apply_rules(measured: DataFrame, cutoffs: DataFrame, stratum: Column) -> DataFrame:
    """The measured documents with ``base_failed`` (under 50 words, or over half of them in repeated windows) and ``kept``."""
    wide = cutoffs.groupBy("stratum").agg(*(F.max(F.when(F.col("rule") == key, F.col("cutoff"))).alias(f"_{key}") for key in RULES))
    rejected = reduce(Column.__or__, (F.coalesce(F.expr(rule) > F.col(f"_{key}"), F.lit(False)) for key, rule in RULES.items()))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("_stratum", stratum).join(wide.withColumnRenamed("stratum", "_stratum"), "_stratum", "left")
    return judged.withColumns({"base_failed": base, "kept": ~base & ~rejected}).drop("_stratum", *(f"_{key}" for key in RULES))


def length_band(words: str = "n_words") -> Column:
    """Strata by length: a rule safe on long documents need not be so on short ones."""
    return F.when(F.col(words) < 200, "short").when(F.col(words) < 1000, "medium").otherwise("long")
