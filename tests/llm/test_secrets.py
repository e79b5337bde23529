"""Secret scans against Python's own matching and entropies computed anew for each window. All keys are made up for the tests."""

import math
import re
import string
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm.secrets import ALPHABETS, RULES, WINDOW, entropic_windows, secret_spans, without_secrets

KEY = "9fQ2xLz7RtB4vKp1WmYc8HsJ3nDg6Ae0"


def spans_of(spark, texts, **options):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("s", secret_spans(F.col("text"), **options))
    rows = df.withColumn("clean", without_secrets(F.col("text"), F.col("s"))).orderBy("i").collect()
    return [[(s.kind, s.start, s.end) for s in r.s] for r in rows], [r.clean for r in rows]


def known(text):
    found = []
    for rank, pattern in enumerate([r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                                    r"(AKIA[A-Z0-9]+)", "([0-9a-f]+)"]):
        for m in re.finditer(pattern, text or "", re.IGNORECASE if rank == 0 else 0):
            if len(m[1]) >= (12, 18, 16)[rank]:
                found.append((m.start(), rank, m.end()))
    return [(RULES[rank].kind, start, end) for start, rank, end in sorted(found)]


def test_known_shapes_equal_plain_matching(spark):
    rng = np.random.default_rng(5)
    parts = ["token", "Secret", "API_key", "apikey", "=", ":", " ", '"', "AKIA", "AKIAAKIA", "0123456789abcdef", "abcdefabcdef", "ZZZZ", "é", "𝄞",
             "\n", "x.y-z/w", "==", "ABCDEFGHIJKLMNOP", "password"]
    texts = ["".join(rng.choice(parts, int(n))) for n in rng.integers(0, 40, 400)] + [None, "", "token=token:abcdefghijklmnop"]
    got, _ = spans_of(spark, texts, allowed=(".*",))
    assert got == [known(t) for t in texts]
    assert sum(map(len, got)) > 100


def hot(text, bits):
    spans = []
    for i in range(len(text) - WINDOW + 1):
        counts = Counter(text[i:i + WINDOW]).values()
        if -sum(n / WINDOW * math.log2(n / WINDOW) for n in counts) >= bits:
            if spans and spans[-1][1] >= i:
                spans[-1][1] = i + WINDOW
            else:
                spans.append([i, i + WINDOW])
    return spans


def test_sliding_entropy_equals_each_window_computed_anew(spark):
    rng = np.random.default_rng(6)
    for alphabet in ALPHABETS:
        letters = list(alphabet.characters)
        texts = ["".join(np.concatenate([rng.choice(letters[:int(k)], int(n)) for k, n in zip(rng.integers(1, len(letters) + 1, 4), rng.integers(1, 60, 4))]))
                 for _ in range(80)]
        df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").orderBy("i")
        got = [[[s.start, s.end] for s in r[0]] for r in df.select(entropic_windows(F.col("text"), alphabet)).collect()]
        assert got == [hot(t, alphabet.bits) for t in texts]
        assert any(got) and not all(got)


def test_unknown_keys_are_found_and_ordinary_strings_are_not(spark):
    texts = [f"é𝄞 the key {KEY} ends", f"{KEY[:24]}EXAMPLE{KEY}", "Internationalization-of-everything/and_more-besides",
             "1234-5678-9012-3456-7890-1234", "6f9619ff-8b86-d011-b42d-00cf4fc964ff", f"token={KEY}", KEY * 400, "Ab-cdefghijklm/nopqrstu_" * 3000]
    got, clean = spans_of(spark, texts)
    assert got == [[("entropy", 11, 11 + len(KEY))], [], [], [], [], [("assign", 0, 6 + len(KEY))], [("entropy", 0, 400 * len(KEY))], []]
    assert clean[0] == "é𝄞 the key [entropy] ends" and clean[5] == "[assign]" and clean[1] == texts[1]


def test_overlapping_spans_are_masked_once(spark):
    text = "token=0123456789abcdef0123 " + string.ascii_lowercase
    got, clean = spans_of(spark, [text])
    assert got == [[("assign", 0, 26), ("hex", 6, 26)]]
    assert clean == ["[assign] " + string.ascii_lowercase]


def test_no_rows(spark):
    df = spark.createDataFrame([], "text string")
    assert df.select(secret_spans(F.col("text"))).collect() == []
