"""Corpus jobs of ``(spark, source_dir)`` over the tables ``documents`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.llm import exact, hmm, languages, mixing, pieces, quality, resemblance, simhash, substrings, suffixes, toxicity
from curatio.llm.frames import held_out, stored


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet")


def mix_to_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the weighted mix takes of each document, and its source's size and target."""
    planned = mixing.plan_mix(_documents(spark, source_dir))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document the one that stays of those with equal text."""
    return exact.find_copies(_documents(spark, source_dir))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document its fingerprint and its group of near-duplicates."""
    return simhash.find_near_copies(_documents(spark, source_dir))


def similar_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document its number of shingles and its group of documents with mostly the same ones."""
    return resemblance.link_similar(_documents(spark, source_dir))


def toxicity_machine(spark: SparkSession, source_dir: str) -> toxicity.FactorizationMachine:
    """A machine learned from the labelled documents outside the held-out fifth."""
    labels = _labels(spark, source_dir).select("doc_id", "toxic")
    learned = _documents(spark, source_dir).select("doc_id", "text").join(labels, "doc_id")
    return toxicity.train(learned.filter(~held_out("doc_id", 5, 0)))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    scored = toxicity.score_toxicity(_documents(spark, source_dir), toxicity_machine(spark, source_dir), carry=["doc_id"])
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without word sequences that occur elsewhere."""
    cut = substrings.remove_repeats(_documents(spark, source_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def languages_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones outside the held-out fifth."""
    docs = _documents(spark, source_dir)
    profiles = languages.learn(docs.filter(~held_out("doc_id", 5, 0)))
    return languages.identify(docs, profiles, carry=["doc_id"]).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs chosen on the labelled ones."""
    measured = stored(quality.measure(_documents(spark, source_dir), carry=["doc_id"]))
    labels = _labels(spark, source_dir).select("doc_id", "quality")
    cutoffs = stored(quality.choose_cutoffs(measured.join(labels, "doc_id"), F.col("quality") == 1, quality.length_band()))
    judged = quality.apply_rules(measured, cutoffs, quality.length_band())
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def encoded_texts(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of each document, and whether they decode to its text; the model defaults to the one in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(_documents(spark, source_dir), pieces.load(model_file), carry=["doc_id"])


def model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely a language model learned from six sevenths of the documents finds each of them."""
    docs = _documents(spark, source_dir)
    scored = hmm.score_texts(docs, docs.filter(~held_out("doc_id", 7, 2)))
    return scored.withColumn("held_out", held_out("doc_id", 7, 2))


def without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without long byte sequences that occur elsewhere."""
    cut = suffixes.remove_repeats(_documents(spark, source_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
