"""Spelling variants against every pair of words compared."""

import re
from collections import Counter

import numpy as np

from feedlens.llm.spelling import neighbours, spelling_variants, word_counts


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def words(spark, counts):
    return spark.createDataFrame([(w, n, "x", "y") for w, n in counts.items()], "word string, n long, root string, edit string").repartition(3)


def random_words(n):
    rng = np.random.default_rng(3)
    found = {"".join(rng.choice(list("abéÿ÷"), int(k))) for k in rng.integers(1, 8, n)}
    return {w: int(rng.integers(1, 60)) for w in sorted(found)}


def test_variants_equal_comparing_all_pairs(spark):
    long = "ab" * 700
    counts = random_words(500) | {long: 3, long[1:]: 9, "c" + long[1:]: 40, "a" * 90: 5, "a" * 91: 10, "a" * 92: 20}
    assert set(map(tuple, spelling_variants(words(spark, counts)).collect())) == brute(counts)


def test_a_filter_in_parts_finds_the_same_pairs(spark):
    counts = random_words(400)
    pairs = {(r.word, r.other) for r in neighbours(words(spark, counts).select("word", "n"), filter_bytes=64).collect()}
    assert pairs == {(a, b) for a in counts for b in counts if one_edit(a, b)}


def test_word_counts(spark, documents):
    texts = ["Straße STRASSE straße, ÉTÉ été été", None, "", "naïve-naïve naïve x2naïve 日本naïve", "a" * 30_000, "a" * 30_000]
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [re.sub("[A-Z]", lambda m: m[0].lower(), w)])
    got = {r.word: r.n for r in word_counts(documents(dict(enumerate(texts))), min_length=3, min_count=2).collect()}
    assert got == {w: n for w, n in found.items() if len(w) >= 3 and n >= 2}


def test_empty_and_null_rows(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(none).collect() == []
    odd = spark.createDataFrame([(None, 3), ("", 4), ("hello", None), ("hallo", 2)], "word string, n long")
    assert [tuple(r) for r in spelling_variants(odd).collect()] == [("hallo", None, "hallo", 2, 0, None)]
