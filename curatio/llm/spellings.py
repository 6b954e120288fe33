"""Spelling variants: words one edit apart, and the form that each rare one most likely stands for.

Seen as a set of letters with their repeats, a word changes by at most two members when a letter
is inserted, deleted or replaced.  So if the alphabet is dealt into four parts, two words one edit
apart have the same letters in at least two of them.  Each word gets a signature for every pair
of parts; a signature also holds the first or the last half of the word, one of which an edit
leaves alone.  Words that share a signature meet in an equi-join and are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.frames import name, stored

#: Runs of letters (Latin ones, accents included) that count as words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Parts of the alphabet; an edit changes two of them at most.
PARTS = 4
EDITED_PARTS = 2


def count_words(docs: DataFrame, shortest: int = 7, fewest: int = 2, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n``, its occurrences: runs of letters in lower case (A-Z only), at least ``shortest`` letters long and found ``fewest`` times."""
    runs = F.regexp_extract_all(F.translate(name(text).cast("string"), UPPER, LOWER), F.lit(letters), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).filter(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest)


def letter_parts(word: Column) -> Column:
    """The word's letters in each part of the alphabet, sorted."""
    letters = F.array_sort(F.transform(F.filter(F.split(word, ""), lambda c: c != ""), lambda c: F.concat(F.pmod(F.xxhash64(c), F.lit(PARTS)).cast("string"), c)))
    dealt = F.array_join(letters, "")
    return F.array(*(F.regexp_replace(dealt, f"{part}(.)|..", "$1") for part in range(PARTS)))


def signatures(word: Column, parts: Column) -> Column:
    """Hashes of which any two words one edit apart share at least one.

    The halves are as long as the shorter word of a pair guarantees, which may be this word or one letter shorter.
    """
    made = []
    for shorter in (0, 1):
        half = F.floor((F.length(word) - shorter) / 2).cast("int")
        for side, kept in enumerate((F.left(word, half), F.right(word, half))):
            for same in combinations(range(PARTS), PARTS - EDITED_PARTS):
                made.append(F.xxhash64(F.lit(side), kept, *(x for i in same for x in (F.lit(i), parts[i]))))
    return F.array_distinct(F.array(*made))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``word`` and ``near`` that are one inserted, deleted or replaced letter apart, both ways round, with ``near_n``."""
    parted = stored(words.select("word", "n", letter_parts(F.col("word")).alias("parts")))
    signed = stored(parted.select("word", "n", F.explode(signatures(F.col("word"), F.col("parts"))).alias("signature")))
    one, other = (signed.select("signature", F.col("word").alias(f"word_{i}"), F.col("n").alias(f"n_{i}")) for i in "ab")
    pairs = one.join(other, "signature").filter("word_a < word_b").filter(F.levenshtein("word_a", "word_b", 1) == 1)
    pairs = stored(pairs.select("word_a", "n_a", "word_b", "n_b").distinct())
    return pairs.select(F.col("word_a").alias("word"), F.col("word_b").alias("near"), F.col("n_b").alias("near_n")).unionAll(
        pairs.select("word_b", "word_a", "n_a")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where the chain of forms that begins at the word ends.

    Each step doubles the links that a row has followed.  Forms grow in frequency, so chains are short and never closed.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = followed.select("word", "root")
        if followed.filter("moved").isEmpty():
            return links


def group_spellings(docs: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10, text: str = "text") -> DataFrame:
    """Every distinct word with ``n``, ``n_near`` (words one edit apart), ``form``, ``form_n`` and ``root``.

    ``form`` is the most frequent word one edit apart (ties: the first by code point) if it occurs at least ``ratio``
    times as often, else null; ``root`` follows forms to the last one, and is the word itself where there is no form.
    Words that share a root are one group.  Null and empty texts have no words; a repeated row counts each time.
    """
    words = stored(count_words(docs, shortest, fewest, text))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    usual = F.col("form_n") >= ratio * F.col("n")
    judged = stored(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n"))
    )
    roots = last_forms(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
