"""Language-model scores on small tables made up for the tests, against plain counting."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from earshot.llm import language_model

SCHEMA = "doc_id long, text string, source string, version string"
# Invented words that always follow one another in pairs.
PAIRS = [(f"left{i}", f"right{i}") for i in range(60)]


def paired(seed: int, n: int) -> str:
    return " ".join(word for pair in random.Random(seed).choices(PAIRS, k=n) for word in pair)


TEXTS = [
    *((i, paired(i, 60)) for i in range(100)),
    (200, None),
    (201, ""),
    (202, " \n\t "),
    (203, "Grüße GRÜßE Left1"),
    (204, "ha " * 30_000),
    (205, paired(1, 60)),
    # A row that stands three times.
    *[(206, "left1 right1 unheard")] * 3,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "web", "x") for i, text in TEXTS], SCHEMA)


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def test_base_scores_equal_plain_counting(docs):
    training = docs.where("doc_id % 5 != 1")
    counts = Counter(t for i, text in TEXTS if i % 5 != 1 for t in tokens(text))
    total = sum(counts.values())
    wanted = sorted(
        (i, len(said), sum(counts[t] > 0 for t in said), total,
         sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in said))
        for i, said in ((i, tokens(text)) for i, text in TEXTS)
    )
    found = language_model.text_scores(docs, training).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in found] == [w[:4] for w in wanted]
    assert [r.base_score for r in found] == pytest.approx([w[4] for w in wanted])


def test_scores_do_not_depend_on_partitions(docs, monkeypatch):
    monkeypatch.setattr(language_model, "GROUPING", 500)
    one, many = (
        [r.score for r in language_model.text_scores(docs.repartition(n), docs.repartition(n)).orderBy("doc_id").collect()]
        for n in (1, 7)
    )
    assert one == pytest.approx(many, rel=1e-4)


def test_order_of_words_counts(spark, docs):
    words = paired(999, 200).split()
    mixed = random.Random(1).sample(words, len(words))
    new = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(mixed))], "doc_id long, text string")
    training = spark.createDataFrame([(i, paired(i, 100)) for i in range(1_000)], "doc_id long, text string")
    ordered, shuffled = language_model.text_scores(new, training).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > shuffled.score + 20
    assert ordered.score > ordered.base_score + 20


def test_probabilities_add_up_to_one():
    totals = np.sort(np.random.default_rng(1).integers(1, 500, 90).astype(float))[::-1]
    model = language_model.Bilinear(totals)
    items = np.array([[3, 50, i] for i in range(90)]).ravel()
    model.learn(items, np.arange(0, 271, 3), np.full(model.table.shape, 1e-8, np.float32), np.random.default_rng(2))
    odds = model.log_probabilities(items, np.arange(0, 271, 3))[2::3]
    assert np.exp(odds).sum() == pytest.approx(1, abs=1e-4)


def test_no_training_texts_and_no_texts(docs):
    none = docs.limit(0)
    found = language_model.text_scores(docs, none).collect()
    assert len(found) == len(TEXTS)
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in found)
    assert language_model.text_scores(none, none).count() == 0
