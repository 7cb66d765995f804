"""Ranked search against a plain version that scores every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from earshot.llm import ranked_search
from earshot.llm.ranked_search import benchmark_matches, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def ranking(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in queries:
        asked, scores = set(terms(text)), []
        for (i, c), size in zip(counted, sizes):
            m = 10 + 90 * size * n // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in asked & c.keys()
            )
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "RUN", 16)
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    share = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(draw.choices(words, share, k=draw.randint(1, 80)))) for i in range(900)]
    # Many copies with equal scores, odd texts, and one that is long and repetitive.
    docs += [(i, docs[5][1]) for i in range(900, 1100)]
    docs += [(2000, None), (2001, ""), (2002, " .,;"), (2003, "W1-Über_w7/漢字 W1"), (2004, "w250 " * 50_000), (5, docs[5][1])]
    queries = [(i, " ".join(draw.choices(words, share, k=draw.randint(1, 30)))) for i in range(40)]
    queries += [(50, None), (51, ""), (52, "unknown"), (53, "über 漢字"), (54, docs[5][1]), (None, "w299 w1"), (0, "w7"), (0, "w7")]
    table = spark.createDataFrame([(i, t, "x") for i, t in [*docs, (None, "w1 w2")]], "doc_id long, text string, terms string").repartition(5)
    found = rank_documents(table, spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id int, text string, score int"), 10)
    expected = ranking(docs, queries[:-1], 10)
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_many_queries_take_several_scans(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 20)
    docs = [(i, f"a{i % 7} b{i % 3} c") for i in range(50)]
    queries = [(f"q{i}", f"a{i} b1 c") for i in range(7)]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id string, text string"), 3)
    assert sorted(map(tuple, found.collect()), key=str) == ranking(docs, queries, 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert [rank_documents(a, b, 3).count() for a, b in ((none, none), (some, none), (none, some))] == [0, 0, 0]
    assert rank_documents(some, none, 3).columns == ["item_id", "rank", "doc_id", "score"]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_all_benchmark_items(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    queries = {(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect() if r.text is not None}
    found = sorted(map(tuple, benchmark_matches(spark, root).collect()), key=str)
    assert found == ranking(docs, sorted(queries, key=str), 10)
