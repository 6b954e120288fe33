"""The corpus pipeline: from raw documents to a filtered, deduplicated, mixed and tokenised training set."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from curatio.llm import exact, jobs, mixing, pieces, simhash, toxicity
from curatio.llm.frames import set_aside, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the machine learned from the labelled ones does not call toxic."""
    rows, back = set_aside(docs, "score")
    return back(toxicity.score_toxicity(rows, jobs.toxicity_machine(spark, sf_dir)).filter("score < 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set with equal texts."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: four-word shingles, at most four differing bits."""
    return simhash.drop_near_copies(docs, shingle_words=4, distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that sources have their target shares."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their piece ids, which decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(docs, pieces.load(model)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
