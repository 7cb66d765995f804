"""Fill-in-the-middle texts against a plain Python version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from earshot.llm.infilling import MarkedBytes, byte_words, character_starts, fill_in_middle, infilling_digests, line_ends, original_text

TEXTS = ["", None, "\n", "one line", "one line\n", "a\nb", "\n\n\n", "é\n漢字\n🙂 end", "x <P> y\nz", "a\n<S", "<\nS>\nP>\n" * 3]
TEXTS += ["".join(f"line {i} ü\n" * (i % 3) for i in range(n)) + "tail" * (n % 2) for n in range(1, 40)]
TEXTS += ["long\n" * 100_000, "no line feed " * 50_000]


def expected(doc_id: int | None, text: str | None, seed: int = 7) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_restores_every_text(spark):
    rows = list(enumerate(TEXTS)) + [(3, "one line"), (None, "a\nb\nc\nd")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, one int")
    made = fill_in_middle(docs)
    found = made.select("*", original_text(made["output"], made["form"]).alias("restored")).collect()
    assert sorted((tuple(r)[:-1] for r in found), key=str) == sorted((expected(i, t) for i, t in rows), key=str)
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_shares_and_marks_can_be_chosen(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    made = fill_in_middle(docs, seed=1, cut_percent=30, spm_percent=0, marks=("[p]", "[s|", "(m)"))
    forms = [r.form for r in made.collect()]
    assert 70 < forms.count("psm") < 170 and "spm" not in forms
    assert made.where(original_text(made["output"], made["form"], ("[p]", "[s|", "(m)")) != "a\nb\nc").count() == 0


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_marked_bytes_are_counted_and_found():
    data = np.random.default_rng(1).choice(np.array([0x0A, 0x0B, 0x8A, 0x00, 0xC3, 0xFF], np.uint8), 1003)
    ends = MarkedBytes(line_ends(byte_words(data)))
    places = np.flatnonzero(data == 0x0A)
    assert (ends.select(np.arange(len(places))) == places).all()
    assert (ends.rank(np.arange(1004)) == np.append(0, np.cumsum(data == 0x0A))).all()
    starts = MarkedBytes(character_starts(byte_words(data)))
    assert (starts.rank(np.arange(1004)) == np.append(0, np.cumsum(data >> 6 != 2))).all()


def test_all_documents_are_restored(spark, sf0001):
    found = infilling_digests(spark, sf0001).alias("made").join(
        spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS whole"), "doc_id"
    )
    assert found.count() > 0
    assert found.where("restored_sha256 != whole").count() == 0
