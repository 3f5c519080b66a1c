"""Every stage of the corpus pipeline on made-up documents with odd rows and clashing column names."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickmart.llm import language
from tickmart.session import shared_root

DOCS = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " language_id string, _id string, _secrets string, row string, number long, text_ string"
)


def documents(spark, rows, lang="en"):
    return spark.createDataFrame(
        [(i, t, lang, "s1", len(t or ""), "l", "i", "s", "r", 7, None) for i, t in rows], DOCS
    )


def prose(rng, n):
    words = "the of and with house street from that which there were under about through".split()
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "ing"]) for _ in range(n))


def stage(spark, name, docs):
    left = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    if name != "packing":
        assert left.columns == docs.columns
        others = ["language_id", "_id", "_secrets", "row", "number", "text_"]
        assert left.select(others).distinct().collect() == ([tuple("lisr") + (7, None)] if left.count() else [])
    return left.collect()


@pytest.fixture
def rng():
    return random.Random(31)


def test_documents_without_a_language_go(spark, rng):
    rows = [(i, prose(rng, 40)) for i in range(50)] + [(50, None), (51, ""), (52, "12 34"), (None, prose(rng, 40))]
    left = stage(spark, "language", documents(spark, rows))
    assert sorted(r.doc_id if r.doc_id is not None else 99 for r in left) == [*range(50), 99]
    assert {r.lang for r in left} == {"en"}


def test_later_copies_of_passages_go(spark, rng):
    shared, own = prose(rng, 60), prose(rng, 60)
    rows = [(1, f"a\n{shared}"), (2, f"b\n{shared}\nc"), (3, shared), (4, own), (5, None), (6, "")]
    left = stage(spark, "repeated passages", documents(spark, rows))
    assert {r.doc_id: r.text for r in left} == {1: f"a\n{shared}", 2: "b\nc", 4: own}
    assert all(r.n_chars == len(r.text) for r in left)


def test_one_row_of_similar_documents_stays(spark, rng):
    a, b, c, d = (prose(rng, 40) for _ in range(4))
    rows = [(4, b), (3, b + " end"), (5, c), (6, d), (7, None), (8, "")]
    left = stage(spark, "near-duplicates", documents(spark, rows))
    assert {r.doc_id: r.text for r in left} == {3: b + " end", 5: c, 6: d, 7: None, 8: ""}
    rows = [(2, a), (5, a), (5, b)]  # two texts under one id, one of them a copy
    left = stage(spark, "near-duplicates", documents(spark, rows))
    assert sorted((r.doc_id, r.text) for r in left) == [(2, a), (5, b)]
    rows = [(1, a), (1, a), (2, b), (3, b), (3, b), (None, a), (None, c), (None, c), (None, c.upper()), (4, d)]
    left = stage(spark, "near-duplicates", documents(spark, rows))
    assert sorted((r.doc_id or 9, r.text.lower()) for r in left) == [(1, a), (2, b), (4, d), (9, c)]


def test_secrets_are_masked_and_documents_stay(spark):
    # The credential is made up for the test.
    rows = [(1, "password = hunter2hunter2 ok"), (2, "nothing"), (3, None), (None, "")]
    left = stage(spark, "secrets", documents(spark, rows))
    assert {r.doc_id: (r.text, r.n_chars) for r in left} == {
        1: ("[secret] ok", 11), 2: ("nothing", 7), 3: (None, None), None: ("", 0)
    }


def test_packing_places_every_document(spark, rng):
    left = stage(spark, "packing", documents(spark, [(1, prose(rng, 3000)), (2, "a"), (3, None)]))
    assert {r.doc_id for r in left} == {1, 2, 3} and all(r.offset + r.length <= 2048 for r in left)


def test_each_text_goes_through_one_python_worker_at_a_time(spark, rng):
    # Workers stay with all they keep, so further ones would add to the memory of every later stage.
    docs = documents(spark, [(i, prose(rng, 60)) for i in range(20)])
    steps = lambda df: df._jdf.queryExecution().executedPlan().toString().count("+- ArrowEvalPython")
    found = language._text_evidence(spark, F.col("text"), np.zeros((1 << 16, 2), np.float32))
    assert steps(docs.withColumn("found", found).where("found is not null")) == 1
    assert steps(corpus_pipeline.delete_repeated_passages(spark, docs, "")) == 1
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert "ExistingRDD" not in packed._jdf.queryExecution().executedPlan().toString()


def test_stages_take_empty_tables(spark):
    for name, _ in corpus_pipeline.STAGES:
        assert stage(spark, name, documents(spark, [])) == []


def test_a_run_leaves_nothing_staged_but_its_result(spark, rng, tmp_path):
    rows = [(i, prose(rng, 200)) for i in range(20)] + [(20 + i, prose(random.Random(1), 200)) for i in range(5)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(f"{shared_root(spark)}/tickmart/*/run-*/*")
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = len(files.globStatus(root) or [])
    placed = corpus_pipeline.run(spark, str(tmp_path))
    assert placed.select("doc_id").distinct().count() == 21
    assert len(files.globStatus(root)) == before + 1
