"""Near duplicates, repeated passages and components against brute force on invented texts."""

import random
import re

from feedlens.llm.components import components
from feedlens.llm.passages import drop_repeated_spans
from feedlens.llm.similar import similar_documents

WORDS = [f"w{i}" for i in range(400)]


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


def test_similar_documents_equal_brute_force(spark, documents):
    draw = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE  two"), (5, "one")]
    for base in range(12):
        words = draw.choices(WORDS, k=draw.choice([6, 40, 90]))
        for _ in range(6):
            changed = list(words)
            for at in draw.sample(range(len(words)), k=draw.choice([0, 0, 1, 2, 3])):
                changed[at] = draw.choice(WORDS)
            rows.append((len(rows), " ".join(changed)))
    rows.append((len(rows), " ".join(draw.choices(WORDS, k=5000))))
    for size, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows), size, percent).collect()}
        assert got == brute_force(rows, size, percent)


def test_similar_documents_of_empty_and_repeated_rows(spark, documents):
    assert similar_documents(documents({0: "a"}).where("false")).count() == 0
    twice = similar_documents(documents([(7, "a b c d e f"), (7, "a b c d e f"), (9, "A b c d e f")])).collect()
    assert sorted(r.component_id for r in twice) == [7, 7, 7]


def test_components_of_chain_star_and_pair(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(300, 200), (5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(20)}, 200: 200, 300: 200}


def test_repeated_passage_stays_only_in_the_first_document(spark, documents):
    passage = "The quick fox ran over the hill today. It met a slow dog near the river. They talked until the sun went down."
    rows = {1: f"Opening words of one. {passage} Closing words of one.", 2: f"{passage}\nSomething else entirely here.",
            3: passage, 4: "Nothing here is said twice. Not even this sentence of several words.", 5: None, 6: "", 7: "Short. Short. Short."}
    got = {r.doc_id: (r.text, r.removed) for r in drop_repeated_spans(documents(rows)).collect()}
    assert got[1] == (rows[1], 0)
    assert got[2] == ("Something else entirely here.", 3)
    assert got[3] == ("", 3)
    assert {i: got[i] for i in (4, 5, 6, 7)} == {i: (rows[i], 0) for i in (4, 5, 6, 7)}
    assert drop_repeated_spans(documents(rows).where("false")).count() == 0


def test_long_sentence_counts_as_several(spark, documents):
    sentence = " ".join(f"word{i}" for i in range(60))
    got = {r.doc_id: r.text for r in drop_repeated_spans(documents({1: sentence, 2: f"{sentence}\nNew."})).collect()}
    assert got == {1: sentence, 2: "New."}


def test_passage_of_short_lines_and_short_copies(spark, documents):
    lines = "\n".join(f"item {i} sold" for i in range(9))
    rows = {1: f"First list here.\n{lines}", 2: f"Another.\n{lines}\nThe end.", 3: lines, 4: "Thank you.", 5: "thank  YOU.",
            6: "Thank you. Bye.", 7: "A long sentence of more than a dozen words comes first in this text. Then two.\nOne.",
            8: "A long sentence of more than a dozen words comes first in this text. Then two.\nOne."}
    got = {r.doc_id: (r.text, r.removed) for r in drop_repeated_spans(documents(rows)).collect()}
    assert got == {**{i: (rows[i], 0) for i in (1, 4, 6, 7)}, 2: ("Another.\nThe end.", 9), 3: ("", 9), 5: ("", 1), 8: ("", 3)}


def test_passage_inside_long_sentences_is_found_behind_any_words(spark, documents):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = {i: " ".join([*(f"lead{i}x{j}" for j in range(i)), passage, f"tail{i}"]) for i in range(1, 27)}
    got = {r.doc_id: r.text for r in drop_repeated_spans(documents(rows)).collect()}
    assert got[1] == rows[1]
    assert all(text.count("word") < 30 and f"lead{i}x0 " in text and f"tail{i}" in text for i, text in got.items() if i > 1)
