"""The corpus operators against plain Python on small made-up documents, odd rows included."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from curatio.llm import exact, hmm, languages, links, mixing, pieces, quality, simhash, substrings, suffixes, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string, Kept int"
_DRAW = random.Random(4)
VOCABULARY = ["".join(_DRAW.choices("abcdefgh", k=_DRAW.randint(2, 7))) for _ in range(300)]


def prose(words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def rows():
    """Copies, near copies, a shared passage, text that repeats itself, and null, empty, blank, long and non-ASCII texts."""
    shared = prose(60, 1)
    texts = [None, "", " \n\t ", "x", prose(5000, 2), "be " * 200, "é ü 日本 😀", "A b\vc\fd", *[prose(80, i) for i in range(10, 20)]]
    texts += [prose(90, 30)] * 7 + [prose(90, 30) + " end", prose(40, 31) + " " + shared + " " + prose(40, 32), shared + "\n" + prose(50, 33), prose(30, 34) + " " + shared]
    return [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", "clash", 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_mix_shares_targets_and_repeats_documents(docs, empty):
    got = by_id(mixing.plan_mix(docs))
    sizes = Counter()
    for doc_id, text, _, source, *_ in rows():
        assert got[doc_id]["size"] == len(words(text))
        sizes[source] += len(words(text))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else level * weight[s] for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for r in got.values():
        assert r.target == pytest.approx(target[r.source])
        rate = r.target / r.source_size if r.source_size else 0
        assert int(rate) <= r.copies <= min(3, int(rate) + 1)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: r.copies for i, r in got.items() if r.copies})
    assert mixing.plan_mix(empty).count() == 0


@pytest.mark.parametrize("bucket_entries", [1 << 14, 2])
def test_exact_copies(docs, empty, bucket_entries):
    groups = {}
    for doc_id, text, *_ in rows():
        groups.setdefault(text or "", []).append(doc_id)
    got = by_id(exact.find_copies(docs, bucket_entries=bucket_entries))
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    assert sorted(r.doc_id for r in exact.drop_copies(docs).collect()) == sorted(map(max, groups.values()))
    assert exact.drop_copies(empty).count() == 0


@pytest.mark.parametrize("drop", [exact.drop_copies, simhash.drop_near_copies])
def test_null_and_repeated_ids_cost_no_text(spark, drop):
    a, b, c, d, e = (prose(80, i) for i in range(40, 45))
    given = [(None, a), (1, a), (None, b), (None, c), (None, c), (2, d), (3, d), (2, e), (3, e), (3, e)]
    left = drop(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert sorted(r.text for r in left) == sorted([a, b, c, d, e])
    keep = 3 if drop is exact.drop_copies else 2
    assert {r.text: r.doc_id for r in left} == {a: 1, b: None, c: None, d: keep, e: keep}


def test_directory_splits_only_overfull_buckets(spark):
    entries = spark.createDataFrame([(k << 56,) for k in range(64)] + [(-(1 << 63),)], "key long")
    slots, bits = exact.directory(entries, 8)
    depth = {r.slot: r.depth for r in slots.collect()}
    held = Counter((depth[s], s >> (bits - depth[s])) for s in ((k % (1 << 64)) >> (64 - bits) for k in [*(k << 56 for k in range(64)), 1 << 63]))
    assert max(held.values()) <= 8 and len({d for d, _ in held}) > 1


def test_copies_are_found_through_the_index_alone(spark, monkeypatch):
    texts = spark.createDataFrame([(i, f"text {i % 40}", 7 if i % 40 < 3 else i % 40 << 57) for i in range(200)], "id long, body string, key long")
    slots, _ = exact.directory(texts, 4)
    index = exact.build_index(texts, slots).collect()
    assert {(r.keep_id, r.group_size) for r in index} == {(160 + i, 5) for i in range(40)}
    assert sorted(r.chain for r in index if r.key == 7) == [1, 2, 3]  # different texts under one hash
    assert len({r.bucket for r in index}) > 4
    lost = spark.createDataFrame([], "slot long, depth int")
    monkeypatch.setattr(exact, "directory", lambda *_: (lost, exact.SLOT_BITS))
    assert exact.find_copies(texts, "id", "body").count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 7), (200, 201), (5, 5)]
    got = {r.node: r.root for r in links.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 100: 1, 201: 200}


@pytest.mark.parametrize("limit", [simhash.BUCKET_LIMIT, 5])
def test_close_fingerprints_are_linked_whatever_the_bucket_size(spark, limit):
    draw = random.Random(8)
    values = {draw.getrandbits(64) for _ in range(60)}
    for v in list(values)[:30]:
        for _ in range(3):
            v ^= sum(1 << b for b in draw.sample(range(64), 4))
            values.add(v)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    found = simhash.link_fingerprints(spark.createDataFrame([(s,) for s in signed.values()], "fp long"), 4, limit)
    root = {v: v for v in signed.values()} | {r.node: r.root for r in links.components(found).collect()}
    want = dict(zip(signed.values(), signed.values(), strict=True))
    changed = True
    while changed:
        changed = False
        for a, x in signed.items():
            for b, y in signed.items():
                if (a ^ b).bit_count() <= 4 and want[x] < want[y]:
                    want[y], changed = want[x], True
    assert root == want


def test_fingerprints(docs, empty):
    got = by_id(simhash.find_near_copies(docs))
    for doc_id, text, *_ in rows():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[doc_id].fingerprint == f"{bits:016x}", text
    assert got[1].component_id == got[2].component_id == 0
    assert simhash.drop_near_copies(empty).count() == 0


@pytest.mark.parametrize("crowded, compared", [(substrings.CROWDED, substrings._COMPARED), (1, 1), (4, 3)])
def test_repeated_word_windows_are_removed(docs, empty, crowded, compared, monkeypatch):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    monkeypatch.setattr(substrings, "_COMPARED", compared)
    length = 9
    split = {r[0]: words(r[1]) for r in rows()}
    seen = Counter(tuple(w[i : i + length]) for w in split.values() for i in range(len(w) - length + 1))
    got = by_id(substrings.remove_repeats(docs, length))
    for i, w in split.items():
        gone = {k for s in range(len(w) - length + 1) if seen[tuple(w[s : s + length])] > 1 for k in range(s, s + length)}
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert substrings.remove_repeats(empty, length).count() == 0


@pytest.mark.parametrize("length, crowded", [(40, suffixes.CROWDED), (150, suffixes.CROWDED), (40, 1), (150, 4)])
def test_repeated_bytes_are_removed(docs, empty, length, crowded, monkeypatch):
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    raw = {r[0]: (r[1] or "").encode() for r in rows()}
    seen = Counter(b[i : i + length] for b in raw.values() for i in range(len(b) - length + 1))
    got = by_id(suffixes.remove_repeats(docs, length))
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - length + 1):
            if seen[b[s : s + length]] > 1:
                gone[s : s + length] = True
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(b), int(gone.sum()), spans)
        assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone, strict=False) if not g)
    assert suffixes.remove_repeats(empty, length).count() == 0


def test_filing_a_large_batch_of_texts_takes_little_memory():
    texts = [prose(600, i) for i in range(20)] * 100
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "body": texts})
    tracemalloc.start()
    try:
        filed = sum(int(windows.sum()) for _, (_, _, windows, _, _) in suffixes.file_texts(iter([batch]), 400))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert filed == sum(len(t.encode()) - 399 for t in texts)
    assert batch.nbytes > 4 << 20 and peak < 100 << 20


def test_texts_that_share_a_phrase_only_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "CROWDED", 4)
    phrase = prose(30, 70)[:120]
    source = spark.createDataFrame([(i, f"{prose(90, 100 + i)} {phrase} {prose(90, 200 + i)}") for i in range(30)], "id long, body string")
    assert suffixes.cut_passages(source, 400).count() == 0


@pytest.mark.parametrize("remove, kept", [(lambda d: substrings.remove_repeats(d, 9), "kept_text"), (lambda d: suffixes.remove_repeats(d, 40), "kept")])
def test_null_and_shared_ids_are_cut_by_their_own_text(spark, remove, kept):
    a, b, c = (prose(60, i) for i in range(50, 53))
    given = [(None, a), (None, b), (1, a), (2, c), (2, "short"), (2, c), (None, None)]
    left = remove(spark.createDataFrame(given, "doc_id long, text string")).collect()
    texts = Counter((r.doc_id, r[kept] if isinstance(r[kept], str) else bytes(r[kept]).decode()) for r in left)
    assert texts == Counter({(None, ""): 2, (None, b): 1, (1, ""): 1, (2, ""): 2, (2, "short"): 1})


def test_patterned_words_do_not_pass_for_equal(spark):
    """Words in the pattern of Thue and Morse, of which polynomial hashes modulo a power of two are all alike."""
    pattern = "a"
    while len(pattern) < 2048:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    around = prose(34, 60)
    data = [(0, f"{pattern} {around}"), (1, f"{pattern.translate(str.maketrans('ab', 'ba'))} {around}")]
    assert {r.n_removed for r in substrings.remove_repeats(spark.createDataFrame(data, "doc_id long, text string"), 35).collect()} == {0}


def test_languages_are_told_apart(spark, docs, empty):
    # made-up languages of different letters
    def text(letters, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(60))

    data = [(i, text("aeiourst" if i % 2 else "lmnopqéx", i), "one" if i % 2 else "two") for i in range(80)]
    labelled = spark.createDataFrame(data, "doc_id long, text string, lang string")
    profiles = languages.learn(labelled.filter("doc_id < 40"))
    held = languages.identify(labelled.filter("doc_id >= 40"), profiles).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in held)
    odd = by_id(languages.identify(docs, profiles))
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3
    assert {r.lang_pred for r in languages.identify(docs, languages.learn(empty)).collect()} == {"und"}


def test_quality_cutoffs_spare_good_documents(spark, docs, empty):
    # made-up junk: every word carries symbols
    data = [(i, prose(100, i) if i % 4 else prose(100, i).replace(" ", "&&& "), int(i % 4 > 0)) for i in range(4000)]
    measured = quality.measure(spark.createDataFrame(data, "doc_id long, text string, quality int"))
    cutoffs = quality.choose_cutoffs(measured.filter("doc_id < 3000"), F.col("quality") == 1, quality.length_band())
    judged = quality.apply_rules(measured, cutoffs, quality.length_band()).filter("doc_id >= 3000 and not base_failed")
    assert {(r.quality, r.kept) for r in judged.collect()} == {(1, True), (0, False)}
    none = quality.choose_cutoffs(quality.measure(empty), F.lit(True), quality.length_band())
    assert by_id(quality.apply_rules(quality.measure(docs), none, quality.length_band()))[0].base_failed
    assert quality.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)


def test_hidden_states_give_the_exact_likelihood():
    chain = hmm.Chain.start(3)
    seen, of = np.array([5, 9, 5, 7, 1, 2, 3]), np.array([0, 4, 5, 7])
    for got, i, j in zip(chain.log10_likelihood(seen, of), of[:-1], of[1:], strict=True):
        state = chain.first * chain.emit[:, seen[i]]
        for c in seen[i + 1 : j]:
            state = state @ chain.move * chain.emit[:, c]
        assert got == pytest.approx(np.log10(state.sum()))
    after = chain.updated(chain.expected_counts(seen, of))
    assert after.log10_likelihood(seen, of).sum() > chain.log10_likelihood(seen, of).sum()


def test_model_scores(docs, empty, monkeypatch):
    monkeypatch.setattr(hmm, "FREQUENT", 40)  # so that most words are looked up by the join
    training = docs.filter("doc_id % 3 > 0")
    tokens = {r[0]: [*words(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for r in rows()}
    counts = Counter(t for i, ts in tokens.items() if i % 3 for t in ts)
    total = sum(counts.values())
    for i, r in by_id(hmm.score_texts(docs, training)).items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(t in counts for t in tokens[i]), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[i]))
        assert r.score < 1e-9
    assert hmm.score_texts(docs, empty).count() == docs.count()


def test_every_training_step_reads_all_texts(spark, monkeypatch):
    texts = [" ".join(random.Random(i).choices("abcdefgh"[i % 2 * 4 :][:4], k=1 + i % 5)) for i in range(4_000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trained, train = [], hmm.train
    monkeypatch.setattr(hmm, "train", lambda *a: trained.append(train(*a)) or trained[-1])
    hmm.score_texts(frame, frame)
    hashes, of = hmm.tokens(pa.array(texts))
    chain = hmm.Chain.start()
    for _ in range(10):
        chain = chain.updated(chain.expected_counts(hmm.classes(hashes), of))
    for got, expected in [(trained[0].first, chain.first), (trained[0].move, chain.move), (trained[0].emit, chain.emit)]:
        np.testing.assert_allclose(got, expected, rtol=1e-6)


def test_toxicity(spark, docs, empty):
    # made-up labels: a text is toxic if it holds one of two made-up insults
    data = [(i, prose(60, i) + (" zorkfool" if i % 8 == 0 else " quaxhead." if i % 8 == 1 else ""), int(i % 8 < 2)) for i in range(800)]
    labelled = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    machine = toxicity.train(labelled.filter("doc_id < 600"))
    held = toxicity.score_toxicity(labelled.filter("doc_id >= 600"), machine).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in held)
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, machine).collect())
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, toxicity.train(empty.withColumn("toxic", F.lit(1)))).collect())


def test_piece_ids_equal_the_model_librarys_and_decode(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    transducer, library = pieces.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(2)
    texts = ["  two  spaces ", "tab\tand\n\nlines", "日本語 😀 ß", "a" * 60, "<s> x_1.com, U.S.A.!", *("".join(draw.choices("abcdeth inos.,\n ßé<>_1", k=40)) for _ in range(500))]
    for text in texts:
        ids = transducer.encode(text).tolist()
        assert ids == library.encode(text) and transducer.decode(ids) == text
    encoded = pieces.encode_texts(docs, transducer)
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in encoded.collect())
    assert all(r.text == (dict((x[0], x[1]) for x in rows())[r.doc_id] or "") for r in pieces.decode_ids(encoded.drop("text"), transducer).collect())


def test_unigram_model_takes_the_lightest_path():
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.remove_extra_whitespaces = False
    kinds = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", 0, 6) for b in range(256))]
    scored = {"▁": -3.1, "a": -4.3, "b": -4.7, "ab": -6.2, "▁a": -5.9, "ba": -8.1, "aba": -10.3, "▁ab": -9.4, "bé": -7.7}
    for piece, score, kind in [*kinds, *((p, s, 1) for p, s in scored.items())]:
        model.pieces.add(piece=piece, score=score, type=kind)
    transducer = pieces.Transducer(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    draw = random.Random(5)
    for text in ["a", "é", "x ab", *("".join(draw.choices("aab bé!", k=12)) for _ in range(300))]:
        assert transducer.encode(text).tolist() == library.encode(text)
        assert transducer.decode(transducer.encode(text).tolist()) == text
