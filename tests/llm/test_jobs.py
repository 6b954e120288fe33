"""The corpus jobs and pipeline stages over a small folder of made-up documents: folds, digests, counts and column names."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from curatio.llm import jobs

_DRAW = random.Random(21)
MILD = ["".join(_DRAW.choices("aeioulmnrst", k=_DRAW.randint(3, 8))) for _ in range(200)]
#: Stand-ins for insults, made up for the test.
HARSH = ["grobbel", "snarfwit", "dunkelt", "mopfish"]


def texts():
    draw = random.Random(22)
    out = [None, "", " \n ", "one two # three\nFour\n\nFour\nFour  \n", "a b c " * 40, "ä " * 60, "é b\x0bc\x1fd"]
    for i in range(240):
        words = draw.choices(MILD, k=draw.randint(40, 90))
        if i % 4 == 0:
            words[5:5] = draw.choices(HARSH, k=6)
        out.append(" ".join(words))
    return [*out, out[10], out[10]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "one" if i % 2 else None, f"s{i % 3}", i, "kept", 1.5, 7, "c", True) for i, t in enumerate(texts())]
    schema = "doc_id long, text string, lang string, source string, _row int, size string, _score double, Target int, score string, copies boolean"
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/documents.parquet")
    labels = [(i, i % 2, int(any(w in (t or "") for w in HARSH))) for i, t in enumerate(texts()) if i % 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_folds_and_predictions(spark, folder):
    for job, folds, held in ((jobs.languages_of, 5, 0), (jobs.toxicity_scores, 5, 0), (jobs.model_scores, 7, 2)):
        rows = job(spark, folder).collect()
        assert Counter(r.doc_id for r in rows) == Counter(range(len(texts())))
        assert all(r.held_out == (fold(r.doc_id, folds) == held) for r in rows)
    scored = jobs.toxicity_scores(spark, folder).collect()
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == any(w in (texts()[r.doc_id] or "") for w in HARSH) for r in scored if r.held_out)


def test_quality_counts_equal_plain_python(spark, folder):
    for r in jobs.quality_verdicts(spark, folder).collect():
        text = texts()[r.doc_id] or ""
        w = split(text)
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if seen[g] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if split(x)]
        assert tuple(r)[1:6] == (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and not (r.base_failed and r.kept)


def test_digests_of_what_is_left(spark, folder):
    whole = {r.doc_id: r for r in jobs.without_repeats(spark, folder).collect()}
    in_bytes = {r.doc_id: r for r in jobs.without_repeated_bytes(spark, folder).collect()}
    copies = {10, len(texts()) - 2, len(texts()) - 1}
    for i, text in enumerate(texts()):
        if i not in copies and i != 4 and i != 5:
            assert (whole[i].n_removed, whole[i].kept_sha256) == (0, hashlib.sha256(" ".join(split(text)).encode()).hexdigest())
            assert (in_bytes[i].n_removed, in_bytes[i].kept_sha256) == (0, hashlib.sha256((text or "").encode()).hexdigest())
    assert all(whole[i].n_removed == whole[i].n_words == len(split(texts()[i])) for i in copies)


def test_stages_keep_every_column_whatever_its_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == list(next(iter(given.values())).asDict()), name
        rows = docs.collect()
        assert rows and all(r == given[r.doc_id] for r in rows), name
        docs = spark.createDataFrame(rows, docs.schema)
    assert not any(w in (r.text or "") for r in rows for w in HARSH)
