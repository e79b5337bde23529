"""Mixing, packing, sharding, fingerprints, neighbours, URL rules and language ID on small made-up rows."""

import os
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.fingerprints import add_fingerprint, lexicon, likeness
from feedlens.llm.language import identify, train
from feedlens.llm.mixing import mix_sources
from feedlens.llm.neighbours import nearest
from feedlens.llm.packing import WordTokenizer, pack_documents, pack_histogram
from feedlens.llm.sharding import assign_shards, first_map, rebalance
from feedlens.llm.urls import fixed_rule, judge_urls, url_parts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_shortage_goes_to_siblings_first(spark, documents):
    ten = "a b c d e f g h i j"
    docs = (documents({i: ten for i in range(4)}, "en", "small").union(documents({i: ten for i in range(100, 200)}, "en", "large"))
            .union(documents({i: ten for i in range(200, 300)}, "de", "other")).union(documents({300: None}, None, None)))
    mixed = mix_sources(docs, [F.col("lang"), F.col("source")], {("en",): 1.0, ("de",): 1.0, ("en", "small"): 9.0},
                        budget_share=0.5, max_epochs=2)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == 8  # every document twice, far below its share
    assert abs(counts["large"] - 43) <= 1 and abs(counts["other"] - 51) <= 1
    assert mix_sources(docs.where("false"), [F.col("lang")], {}).count() == 0


def test_packing_patterns_hold_every_length():
    counts = {4096: 3, 4000: 5, 96: 2, 10: 400, 1: 7}
    held = {}
    for n, lengths in pack_histogram(counts, 4096):
        assert sum(lengths) <= 4096
        for length in lengths:
            held[length] = held.get(length, 0) + n
    assert held == counts


def test_the_tokenizer_remembers_a_bounded_number_of_runs():
    """Frequent runs stay known while rare ones are forgotten, and ids don't change."""
    small, large = WordTokenizer(TOKENIZER, keep=50), WordTokenizer(TOKENIZER)
    for i in range(100):
        text = " ".join(["often", *(f"word{j}" for j in range(10 * i, 10 * i + 10))])
        assert small.encode([text]) == large.encode([text])
        assert "often" in small.known and len(small.known) + len(small.older) <= 100


def test_a_word_is_encoded_once_whatever_sign_follows_it():
    """Ids stay those of the whole text, also with apostrophes, odd blanks, capitals and names of special tokens."""
    tokenizer = WordTokenizer(TOKENIZER)
    texts = ["Word, word. word! WORD; word's word,' (word) word-word", "grün, Grün. é\u0301, 字, \u00a0a,\u0085b. 1,2 x2.", "a,<|endoftext|>,b <|x|>, C.", "", " , "]
    want = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert tokenizer.encode(texts) == [np.array(ids, "<u4").tobytes() for ids in want]
    assert "word" in tokenizer.known and not {"word,", "word.", "word!", "word;"} & set(tokenizer.known)


def test_pieces_tile_documents_and_sequences(spark, documents):
    texts = {1: "Hello, world! It's   42\n\tdegrees", 2: None, 3: "", 4: "word " * 150, 5: "Été <|endoftext|> ñ"}
    tokenizer = WordTokenizer(TOKENIZER)
    whole = {i: tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert tokenizer.encode([t or "" for t in texts.values()]) == [np.array(w, "<u4").tobytes() for w in whole.values()]
    rows = pack_documents(documents(texts), TOKENIZER, max_length=64).collect()
    for key, start in (("doc_id", "start"), ("sequence_id", "offset")):
        ends = {}
        for r in sorted(rows, key=lambda r: (r[key], r[start])):
            assert r[start] == ends.get(r[key], 0)
            ends[r[key]] = r[start] + r.length
        assert key == "sequence_id" or ends == {i: len(w) + 1 for i, w in whole.items()}


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, 100 + i % 7, i // 3, "x") for i in range(3000)] + [(i, 50, -1, "x") for i in range(5000, 8000)]
    out, map_path = assign_shards(spark.createDataFrame(rows, "id long, size long, group long, shard string"), 5)
    out = out.toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == 6000 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert (out[out.group >= 0].groupby("group")["shard"].nunique() == 1).all()
    assert all(sorted(p) == list(range(len(p))) for _, p in out.groupby("shard")["position"])
    assert spark.read.parquet(map_path).groupBy("version").count().count() == 2


def test_rebalancing_for_a_new_shard_moves_slots_only_there():
    sizes = dict.fromkeys(range(400), 10)
    old = first_map(4, 400)
    new = rebalance(old, sizes, 5)
    assert {b for a, b in zip(old, new) if a != b} == {4} and sorted(map(new.count, range(5))) == [80] * 5


def test_fingerprints_tell_edits_from_other_texts(spark, documents):
    draw = np.random.default_rng(1)
    texts = [" ".join(f"t{i}" for i in draw.integers(0, 600, 60)) for _ in range(100)]
    docs = documents({**dict(enumerate(texts)), 100: texts[0].upper(), 101: None, 102: ""})
    edited = docs.withColumn("edited", F.regexp_replace("text", r"t1\b", "zz")).withColumn("other", F.lit(texts[1]))
    words = lexicon(docs, least=0.02, most=0.5)
    for column in ("text", "edited", "other"):
        edited = add_fingerprint(edited, column, f"{column}_print", words)
    got = {r.doc_id: r for r in edited.withColumn("near", likeness(F.col("text_print"), F.col("edited_print")))
           .withColumn("far", likeness(F.col("text_print"), F.col("other_print"))).collect()}
    assert got[0].text_print == got[100].text_print and got[101].text_print == got[102].text_print
    assert np.mean([got[i].near for i in range(100)]) > 0.9 and got[1].far == 1.0
    assert np.mean([got[i].far for i in range(2, 100)]) < 0.2


def test_nearest_neighbours_recall_and_ties(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 16)) + np.repeat(draw.normal(size=(6, 16)), 100, axis=0)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for i in range(0, 600, 20):
        scores = (vectors * vectors[i]).sum(axis=1)
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:10]) & set(got[got.query_id == i].vec_id))
    assert hits / 300 >= 0.9 and len(got) == 300
    ties = got[got.query_id == 60].sort_values("rank")
    assert list(ties[ties.vec_id.between(50, 89)].vec_id) == sorted(ties[ties.vec_id.between(50, 89)].vec_id)
    assert nearest(table, table.where("false")).count() == 0


def test_url_rules_and_mined_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = {"http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"), "x://org": ("org", "", None, None),
            "example.org/es/": ("", "", None, None), None: ("", "", None, None), "s://notcom/de/": ("notcom", "/de/", None, None)}
    host, path = url_parts(F.col("url"))
    rule, verdict = fixed_rule(host, path, rules)
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host, path, rule, verdict).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == urls

    pages = [(i, f"http://{'spam' if i % 2 else 'fine'}.example.net/p/{i}") for i in range(200)] + [(200, None)]
    pages = spark.createDataFrame(pages, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(100)], "page_id long, unwanted boolean")
    got = {r.page_id: r.verdict for r in judge_urls(pages, labels, rules).collect()}
    assert got == {i: "block" if i % 2 and i < 200 else "allow" for i in range(201)}
    assert judge_urls(pages, labels.where("false"), rules).where("verdict = 'allow'").count() == 201


def test_language_of_held_out_texts(spark, documents):
    draw = np.random.default_rng(4)
    stems = {"xx": ["tion", "ther", "ing", "wh"], "yy": ["ung", "sch", "über", "keit"]}

    def text(lang, n):
        return " ".join("".join(draw.choice(stems[lang], 2)) for _ in range(n)) + "."

    learnt = documents({i: text("xx", 30) for i in range(60)}, "xx").union(documents({i: text("yy", 30) for i in range(60, 120)}, "yy"))
    texts = {0: text("xx", 5), 1: text("yy", 200), 2: None, 3: "42 ... !", 4: "", 5: text("yy", 40) + " " + text("xx", 15)}
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(documents(texts), train(learnt)).collect()}
    assert {i: p for i, (p, _) in got.items()} == {0: "xx", 1: "yy", 2: "und", 3: "und", 4: "und", 5: "yy"}
    assert 0.6 < got[5][1] < 0.85 and got[2][1] == 0
    assert {r.lang_pred for r in identify(documents(texts), train(learnt.where("false"))).collect()} == {"und"}


def test_url_rule_needs_the_same_pages_in_a_large_corpus(spark):
    host = F.when(F.col("id") < 25, "spam").otherwise("fine")
    pages = spark.range(30000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://"), host, F.lit(".example.net/p")).alias("url"))
    labels = spark.range(30000).select(F.col("id").alias("page_id"), (F.col("id") < 25).alias("unwanted"))
    blocked = judge_urls(pages, labels, {}).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in blocked) == list(range(25))


def test_pages_sharing_many_url_parts_are_judged_alike(spark):
    # Thirty unwanted and thirty other pages of one host: every part of the deep path is on the same pages.
    deep = "/".join(f"part{chr(97 + i)}" for i in range(25))
    urls = {i: f"http://a.net/{deep if i < 30 else 'fine'}/{i}" for i in range(60)} | {60: "http://b.net/partc/1", 61: "http://b.net/x/1"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    labels = spark.createDataFrame([(i, i < 30) for i in range(60)], "page_id long, unwanted boolean")
    got = {r.page_id: r.verdict for r in judge_urls(pages.union(pages), labels, {}).collect()}
    assert got == {i: "block" if i < 30 or i == 60 else "allow" for i in range(62)}
    assert judge_urls(pages.where("false"), labels, {}).collect() == []


def test_url_rules_equal_a_search_of_all_combinations(spark):
    draw = np.random.default_rng(8)
    parts = [[p for p in "abcdef" if draw.random() < 0.4] for _ in range(400)]
    unwanted = [({"a", "b"} <= set(p) or "e" in p) and draw.random() < 0.9 for p in parts]
    pages = spark.createDataFrame([(i, "x://h/" + "/".join(p)) for i, p in enumerate(parts)], "page_id long, url string")
    labels = spark.createDataFrame([(i, bool(u)) for i, u in enumerate(unwanted)], "page_id long, unwanted boolean")
    rules, base = [], sum(unwanted) / len(parts)
    for size in range(1, 7):
        for needs in map(set, combinations("abcdef", size)):
            hits = [u for p, u in zip(parts, unwanted) if needs <= set(p)]
            if sum(hits) >= 20 and sum(hits) / len(hits) >= max(0.5, 1.5 * base):
                rules.append(needs)
    expected = {i for i, p in enumerate(parts) if any(needs <= set(p) for needs in rules)}
    assert 0 < len(expected) < 400
    assert {r.page_id for r in judge_urls(pages, labels, {}).where("verdict = 'block'").collect()} == expected


def test_budget_of_a_branch_left_out_stays_in_its_domain(spark, documents):
    docs = reduce(DataFrame.union, (documents({first + i: "w " * 9 + "w" for i in range(n)}, lang, source) for first, n, lang, source in
                                    ((0, 300, "web", "spam"), (1000, 100, "web", "news"), (2000, 400, "books", "novels"))))
    mixed = mix_sources(docs, [F.col("lang"), F.col("source")], {("web", "spam"): 0}, max_epochs=2)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 800 documents' worth: the web can give 200 at most, so the books give the remaining 600.
    assert set(counts) == {"news", "novels"} and counts["news"] == 200 and abs(counts["novels"] - 600) <= 1
