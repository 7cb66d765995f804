"""The stages that turn raw documents into token ids, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline

WORDS = [f"{a}{b}{c}{d}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst" for d in "aio"]
LINE = "This line stands at the end of several documents of the corpus"


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents that each stage has something to do with."""
    rows = [(i, prose(i), "en", "books") for i in range(200)]
    rows += [(i, "buy now !!! $$$ " * 20 + prose(i, 9), "en", "spam") for i in range(1000, 1150)]
    near = prose(7).split()
    near[40] = "changed"
    passage = prose(5000, 30)
    rows += [
        (300, f"{prose(300)}\n{LINE}", "en", "books"),
        (301, f"{prose(301)}\n{LINE}", "en", "books"),
        (302, " ".join(near), "en", "books"),
        (303, f"{prose(303)} {passage} {prose(304)}", "en", "books"),
        (304, f"{passage} {prose(305, 5)}", "en", "books"),
        (305, "two  spaces\n\nand naïve 漢字 🙂 " + prose(306), "en", "books"),
    ]
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.selectExpr("*", "cast(length(text) AS int) AS n_chars").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i, *_ in rows if i % 2 and not 300 <= i < 1000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, prose(5001, 20))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_removes_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    raw, lost, changed = before, {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).persist()
        assert docs.columns == columns
        after = {r.doc_id: r.text for r in docs.collect()}
        lost[name] = before.keys() - after.keys()
        changed[name] = {i: text for i, text in after.items() if text != before[i]}
        before = after
    assert lost == {
        "quality_classifier": set(range(1000, 1150)),
        "line_dedup": set(),
        "near_duplicates": {302},
        "decontamination": {304},
    }
    assert {name: set(found) for name, found in changed.items() if found} == {"line_dedup": {301}, "decontamination": {303}}
    assert LINE not in changed["line_dedup"][301]
    assert changed["decontamination"][303].split() == f"{prose(303)} {prose(304)}".split()

    found = corpus_pipeline.run(spark, corpus)
    assert found.columns == ["doc_id", "ids", "text_sha256"]
    digests = {r.doc_id: r.text_sha256 for r in found.where("size(ids) > 0").collect()}
    assert digests == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in before.items()}
    assert digests[305] == hashlib.sha256(raw[305].encode()).hexdigest()


def test_last_stage_shows_that_ids_restore_the_texts(spark, corpus):
    texts = {1: "two  spaces\n\nand naïve 漢字 🙂", 2: "", 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text_sha256 for r in corpus_pipeline.encode(spark, docs, corpus).collect()}
    assert found == {i: None if t is None else hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
