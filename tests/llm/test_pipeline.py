import os
from types import SimpleNamespace

from corpus_pipeline import STAGES, keep_known_languages, run


def test_pipeline_packs_kept_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    packed = run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    known = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert len(STAGES) == 5 and ids and ids <= known


def test_unlabelled_texts_with_a_letter_stay(spark, documents):
    docs = documents({1: "Some words.", 2: "42 ... !", 3: None, 4: "ü"}, lang=None)
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_a_task_gives_back_the_memory_that_arrow_keeps(monkeypatch):
    from feedlens.llm import common
    freed = []
    monkeypatch.setattr(common.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: freed.append(True)))
    results = common.releasing(lambda batches: (b + 1 for b in batches))(iter([1, 2]))
    assert next(results) == 2 and not freed
    assert list(results) == [3] and freed == [True]
