"""Spelling variants, shingle-set links and periodic runs against plain Python on small made-up documents."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from curatio.llm import periods, resemblance, spellings

SCHEMA = "doc_id long, text string, n_words string, Set int"
_DRAW = random.Random(11)
STEMS = ["".join(_DRAW.choices("abcdefgé", k=_DRAW.randint(6, 12))) for _ in range(40)]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edited(word, draw):
    at, letter = draw.randrange(len(word)), draw.choice("abcdefgé")
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spelling_texts():
    draw = random.Random(5)
    out = [None, "", " 12 ", "Aaaaaaa aaaaaaa aaaaaaaa AAAAAAAA", "x" * 3000 + " " + "x" * 2999]
    for stem in STEMS:
        variants = [edited(stem, draw) for _ in range(4)]
        variants.append(edited(variants[0], draw))
        out += [" ".join([stem.capitalize()] * draw.choice([3, 30, 300])), ", ".join(v for v in variants for _ in range(draw.choice([1, 2, 5]))), (variants[0] + "\n") * draw.choice([0, 25])]
    return [*out, out[-1], out[-1]]


def test_spellings_equal_comparison_of_all_words(spark):
    texts = spelling_texts()
    upper = {c: c + 32 for c in range(65, 91)}
    n = Counter(w for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", (t or "").translate(upper)) if len(w) >= 7)
    n = {w: c for w, c in n.items() if c >= 2}
    near = defaultdict(list)
    for a, b in combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = {r.word: r for r in spellings.group_spellings(docs_of(spark, texts)).collect()}
    assert got.keys() == n.keys() and any(form.values()) and any(form[w] and form[form[w]] for w in n)
    for w, r in got.items():
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (n[w], len(near[w]), form[w], n[form[w]] if form[w] else None, root(w))


def test_spellings_of_no_documents(spark):
    assert spellings.group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0


def similar_texts():
    """Groups of copies that drift apart, one text inside another, and short, blank and null ones."""
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)]
    out = [None, "", "\t ", "a b", "A B", "a b c d", "a b c d e"]
    for size in (12, 40, 41, 150):
        text = draw.choices(vocabulary, k=size)
        for _ in range(25):
            out.append(" ".join(text))
            text = list(text)
            for _ in range(draw.choice([0, 1, 1, 2])):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
        out += [" ".join(text[: size * k // 20]) for k in range(15, 20)]
    return [*out, "same words here again " * 40, "Same words here again " * 90]


def shingles(text):
    w = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} - {()}


@pytest.mark.parametrize("percent", [85, 60])
def test_similar_texts_equal_comparison_of_all_pairs(spark, percent):
    texts = similar_texts()
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    got = {r.doc_id: r for r in resemblance.link_similar(docs_of(spark, texts), percent=percent).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == component
    assert len(set(component)) < len(texts) - 50


def test_similar_texts_with_null_and_repeated_ids(spark):
    given = [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "f g h i"), (3, "")]
    got = resemblance.link_similar(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter({(None, 7): 1, (7, 7): 2, (None, None): 1, (3, 3): 1})
    assert resemblance.link_similar(spark.createDataFrame([], SCHEMA)).count() == 0


def runs_of(w, least=12):
    found = {}
    for p in range(1, len(w) // 2 + 1):
        i = 0
        while i < len(w) - p:
            j = i
            while j < len(w) - p and w[j] == w[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def repetitive_texts():
    draw = random.Random(7)
    out = [None, "", "\n", "a", "a " * 11, "a " * 12, "a b " * 6, "a b " * 500, "Ab ab " * 9]
    for _ in range(150):
        text = []
        while len(text) < draw.choice([20, 80, 400]):
            piece = draw.choices("abcd", k=draw.choice([1, 2, 3, 5, 8, 13, 40]))
            text += (piece * draw.choice([1, 1, 2, 3, 9]))[: draw.choice([7, 30, 200])]
        out.append(" ".join(text))
    a, b = "a", "a b"
    while len(b) < 1500:  # Fibonacci words hold as many runs as a text can
        a, b = b, f"{b} {a}"
    return [*out, b, out[-1], out[-1]]


def test_runs_equal_search_of_every_lag(spark):
    texts = repetitive_texts()
    got = {r.doc_id: r for r in periods.collapse_runs(docs_of(spark, texts)).collect()}
    assert len(got) == len(texts) and sum(len(r.runs) for r in got.values()) > 300
    for i, text in enumerate(texts):
        w = words(text)
        runs = runs_of(w)
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {j for start, length, p in runs for j in range(start + p, start + length)}
        assert (got[i].n_words, got[i].collapsed) == (len(w), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert periods.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
