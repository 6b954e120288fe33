"""Mix sources to target weights by repeating or thinning out their documents.

Sources share the corpus's total size by weight.  A source never gets more than ``most``
times its own size; what it cannot take is shared among the others by weight.  Each document
is then emitted ``floor(rate)`` times, rate being its source's target over its size, plus once
more with the rate's fraction as probability, drawn from a hash of its id, so that runs agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.llm.frames import WORD, name, set_aside, stored, without

#: Up to so many sources (about 10 MB) the table of targets is sent to every task; beyond, it is joined by shuffling.
MOST_SENT = 100_000


def count_words(text: Column) -> Column:
    """Number of words; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Targets of sources from their sizes (``source``, ``source_size``), one row each.

    Weights repeat over the sources in code-point order, null last.  With sources ordered by
    how soon they are full, those full at the common level keep ``most`` times their size and
    the rest share what is left by weight.
    """
    everything = Window.partitionBy()
    before = everything.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("level", left / open_weight)
        .withColumn("common", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
        .select("source", "source_size", F.when(F.col("full_at") <= F.col("level"), limit).otherwise(F.col("common") * F.col("weight")).alias("target"))
    )


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 17, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``copies``, the number of times the mix takes each.

    These replace columns of the same names.  A null text has size 0, a null source is a source
    of its own, repeated rows share one decision, and an empty table gives no rows.
    """
    source_name = name(source).cast("string")
    sizes = docs.groupBy(source_name.alias("source")).agg(F.sum(count_words(name(text))).alias("source_size"))
    targets = stored(source_targets(sizes, weights, most)).select(F.struct("source", "source_size", "target").alias("_of"))
    if targets.count() <= MOST_SENT:
        targets = F.broadcast(targets)
    rate = F.when(F.col("_of.source_size") > 0, F.col("_of.target") / F.col("_of.source_size")).otherwise(0.0)
    drawn = F.pmod(F.xxhash64(name(doc_id), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return docs.join(targets, source_name.eqNullSafe(F.col("_of.source"))).select(
        *(name(c) for c in without(docs, "size", "source_size", "target", "copies")),
        count_words(name(text)).alias("size"),
        F.col("_of.source_size").alias("source_size"),
        F.col("_of.target").alias("target"),
        (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")).alias("copies"),
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as ``plan_mix`` takes it, with the columns of ``docs``."""
    rows, back = set_aside(docs, "size", "source_size", "target", "copies", "_of", "_copy")
    planned = plan_mix(rows, **options).filter("copies > 0")
    return back(planned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
