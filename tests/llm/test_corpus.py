"""Corpus operators on small tables made up for the tests, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot.llm import (
    decontamination,
    licences,
    line_dedup,
    near_duplicates,
    passage_dedup,
    pieces,
    quality_classifier,
    quality_rules,
    toxicity,
)
from earshot.llm.components import connected_components

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
SCHEMA = "doc_id long, text string, lang string, source string, n_words int, score double"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, a shared passage, and empty, null and long ones."""
    base, passage = prose(1, 200), prose(2, 60)
    near = base.split()
    near[100] = "changed"
    return {
        1: base,
        2: base,
        3: " ".join(near),
        4: prose(3, 80) + "\n" + passage,
        5: prose(4, 80) + "\n" + passage + "\n" + prose(5, 30),
        6: None,
        7: "",
        8: " \n\t ",
        9: "word",
        10: "ha " * 3000,
        11: "ha " * 2000,
        12: prose(6, 20_000),
        13: "Grüße, naïve façade ▁ 漢字 🙂\n\n  two  spaces",
    }


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 2 else "en", "web", 7, 0.5) for i, t in odd_texts().items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("group", [2_000, 2])
def test_passages_match_brute_force(docs, monkeypatch, group):
    monkeypatch.setattr(passage_dedup, "GROUP_SLICES", group)
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in odd_texts().items()}
    first: dict[tuple, int] = {}
    for i, words in texts.items():
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    expected = {}
    for i, words in texts.items():
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = passage_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_lines_within_one_edit_of_an_earlier_line_go(spark):
    line = "A line that is long enough to be compared."
    rows = [
        (1, line + "\nshort\n\nown line of one"),
        (2, line.replace("long", "lung") + "\nshort\n\nshirt"),
        (3, line.replace("enough", "enoughh") + "\n" + line.replace("compared", "compred")),
        (4, line.replace("long", "wide")),
        (5, None),
        (None, line),
    ]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.doc_id: r.text for r in found}
    assert texts == {1: rows[0][1], 2: "\nshirt", 3: "", 4: rows[3][1], 5: None, None: line}


def test_one_document_with_many_similar_lines_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", 4)
    for lines, hinted in ((4, True), (5, False)):
        near = spark.range(1).select("id", F.sequence(F.lit(1), F.lit(lines)).alias("ways"))
        plan = line_dedup._broadcast_if_small(near)._jdf.queryExecution().logical().toString()
        assert ("broadcast" in plan) == hinted


@pytest.mark.parametrize("block", [500, 2])
def test_near_duplicates_of_odd_texts(spark, docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert set(found) == set(odd_texts()) - {6, 7, 8}
    assert [found[i].class_id for i in (1, 2, 3, 4, 5)] == [1, 1, 1, 4, 5]
    assert [found[i].n_links for i in (1, 2, 3, 4)] == [1, 1, 1, 0]
    # Both repeat one shingle, so their sets are equal though their texts differ.
    assert (found[11].class_id, found[11].copy_of) == (10, 11)
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(odd_texts()) - {2, 3, 11}


@pytest.mark.parametrize("block", [500, 3])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw, texts = random.Random(8), {}
    for family in range(6):
        words = prose(100 + family, 150).split()
        for _ in range(8):
            # Each text differs from the one before, so that first and last may be too far apart.
            for _ in range(draw.choice([0, 1, 2, 6])):
                words[draw.randrange(150)] = draw.choice(WORDS)
            texts[len(texts)] = " ".join(words)
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    group, links = {i: i for i in texts}, {i: set() for i in texts}
    for i in texts:
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                if texts[i] != texts[j]:
                    links[i].add(texts[j])
                    links[j].add(texts[i])
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(rows).collect()}
    assert found == {i: (group[i], len(links[i])) for i in texts}
    assert len(set(group.values())) > 6 and max(map(len, links.values())) > 2


def test_unlikely_pairs_are_dropped_early():
    assert near_duplicates.fewest_matches(32) < near_duplicates.fewest_matches(192) * 32 / 192
    assert near_duplicates.fewest_matches(192) < 0.8 * 192


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (7, 7), (8, 9)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(3, 2), (4, 2), (5, 2), (9, 8)}


def test_benchmark_passages_are_cut_out(spark, docs, monkeypatch):
    passage = prose(2, 60)
    items = [(1, passage[: len(passage) // 2]), (2, "GRÜßE naïve"), (3, None), (4, ""), (5, prose(99, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert {i for i, r in found.items() if r.contamination_words} == {4, 5}
    assert found[4].contamination_items == ["1"]
    cut = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, benchmark).collect()}
    assert set(cut) == set(odd_texts())
    assert cut[4].split() == prose(3, 80).split() + passage.split()[found[4].contamination_words :]
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    blocks = decontamination.find_contamination(docs, benchmark)
    assert {r.doc_id: r.contamination_words for r in blocks.collect()} == {i: r.contamination_words for i, r in found.items()}
    named = docs.select("doc_id", "text", F.lit("own").alias("contamination_words"), F.lit(None).cast("int").alias("others"))
    left = decontamination.remove_contamination(named, benchmark)
    assert left.columns == named.columns
    assert {r.doc_id: (r.text, r.contamination_words, r.others) for r in left.collect()} == {i: (t, "own", None) for i, t in cut.items()}


def test_benchmark_hits_match_brute_force(spark):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    shared = prose(70, 25).split()
    items = {"a": " ".join(shared[:14]), "b": " ".join(shared[8:]), "c": "Naïve, façade", "d": None, "e": "...", "f": "ha " * 12}
    texts = odd_texts() | {
        20: f"{prose(71, 30)} {'; '.join(shared).upper()} {prose(72, 9)}",
        21: " ".join(shared[5:16]) + "\n" + " ".join(shared[5:16]),
        22: " ".join(shared[:9]),
    }
    expected = {}
    for i, text in texts.items():
        mine, hit, found = words(text), set(), set()
        for item, said in items.items():
            said = words(said)
            size = min(len(said), 10)
            windows = {tuple(said[k : k + size]) for k in range(len(said) - size + 1)} if size else set()
            for k in range(len(mine) - size + 1):
                if tuple(mine[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(item)
        expected[i] = (len(mine), len(hit), sorted(found))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    rows = decontamination.find_contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.contamination_of, r.contamination_words, sorted(r.contamination_items)) for r in rows} == expected


def test_pieces_decode_to_the_text(docs):
    back = pieces.decode_documents(pieces.encode_documents(docs)).collect()
    assert {r.doc_id: r.text for r in back} == odd_texts()


def test_streamed_segmentation_equals_the_whole_one():
    vocabulary = pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    text, longest = "internationalisation" * 20, max(map(len, vocabulary.scores))
    parts = list(vocabulary.stream(iter(text)))
    best = [(0.0, ())]
    for end in range(1, len(text) + 1):
        ways = []
        for start in range(max(0, end - longest), end):
            if text[start:end] in vocabulary.scores:
                score, i = vocabulary.scores[text[start:end]]
                ways.append((best[start][0] + score, (*best[start][1], i)))
        best.append(max(ways, key=lambda w: w[0]))
    assert len(parts) > 1
    assert sum(vocabulary_score(vocabulary, p) for p in parts) == pytest.approx(best[-1][0])


def vocabulary_score(vocabulary, ids):
    return sum(vocabulary.scores[vocabulary.texts[i].decode()][0] for i in ids)


def test_licences_follow_their_rules(spark):
    said = licences.SENTENCES
    rows = [
        (1, "Intro. " + said["bsd-grant"] + "\n* " + said["bsd-source"] + "\n* " + said["bsd-binary"] + "\n* " + said["bsd-endorse"]),
        (2, said["bsd-grant"] + "\n" + said["bsd-source"] + "\n" + said["bsd-binary"].replace(" ", "\n")),
        (3, said["mit-notice"]),
        (4, "text\nreleased under the mit license\n" + said["apache-2-short"]),
        (5, None),
    ]
    found = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: [], 4: ["MIT", "Apache-2.0"], 5: []}


@pytest.mark.parametrize(
    "text, licence",
    [
        (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
        (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse"), "BSD-4-Clause"),
        (("apache-2-grant", "apache-2-use", "apache-2-copy", "apache-2-as-is"), "Apache-2.0"),
        (("gpl-grant-2-only", "gpl-hope"), "GPL-2.0-only"),
        (("lgpl-grant-2.1-later", "gpl-hope"), "LGPL-2.1-or-later"),
        (("agpl-grant-3-later", "gpl-hope"), "AGPL-3.0-or-later"),
        (("gpl-3-title", "gpl-grant-3-later", "gpl-hope"), "GPL-3.0-only"),
        (("cc0-waiver",), "CC0-1.0"),
        (("unlicense-domain",), "Unlicense"),
        (("epl-2-terms",), "EPL-2.0"),
    ],
)
def test_licences_with_names_filled_in(text, licence):
    # The organisation is made up for the test.
    said = "\n".join(re.sub(r"\{.*?\}", "the Example Works Inc.", licences.SENTENCES[name]) for name in text)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [said.replace("http:", "https:")]})
    (found,) = licences._recognise([batch])
    assert found.to_pydict() == {"doc_id": [1], "sentences": [list(text)], "licences": [[licence]]}


def test_named_organisation_in_the_endorsement_clause():
    said = licences.SENTENCES
    clause = (
        "Neither the name of Example Works, Inc. nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    )
    text = "\n".join([said["bsd-grant"], said["bsd-source"], said["bsd-binary"], clause])
    (found,) = licences._recognise([pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})])
    assert found.column("licences").to_pylist() == [["BSD-3-Clause"]]


def test_texts_without_common_words_are_unlike_their_language(spark):
    common = quality_rules.COMMON_WORDS[:6]
    usual = [" ".join(w for pair in zip(prose(i, 120).split(), common * 20) for w in pair) for i in range(20)]
    rows = [(i, text, "en") for i, text in enumerate([*usual, prose(50, 240)])]
    found = quality_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {20}


def test_references_leave_out_the_judged_text_and_failed_ones(spark):
    common = quality_rules.COMMON_WORDS[:6]
    usual = [" ".join(w for pair in zip(prose(i, 120).split(), common * 20) for w in pair) for i in range(20)]
    odd = prose(50, 2_000)
    rows = [(i, text, "en") for i, text in enumerate(usual)]
    # Long texts that repeat themselves fail and must not shape the reference of their language.
    rows += [(i, "spam and eggs " * 20_000, "en") for i in (30, 31)]
    # The odd text outweighs all others of "en", and has nothing to be compared with in "xx" and null.
    rows += [(40, odd, "en"), (41, odd, "xx"), (42, odd, None), (43, None, "en"), (44, "", None)]
    found = {r.doc_id: r for r in quality_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(found) == len(rows)
    assert not found[40].kept and found[40].word_distance > quality_rules.MOST_WORD_DISTANCE
    assert [(found[i].kept, found[i].word_distance, found[i].character_distance) for i in (41, 42)] == [(True, None, None)] * 2
    assert all(found[i].base_failed and not found[i].kept for i in (30, 31, 43, 44))

    texts = {i: text for i, text, lang in rows if lang == "en" and i < 20 or i == 40}

    def shares(mine):
        words = [w for i in mine for w in texts[i].split()]
        counts = [words.count(w) for w in quality_rules.COMMON_WORDS]
        return np.array([*counts, len(words) - sum(counts)]) / len(words)

    p, q = shares([40]), shares(range(20))
    middle = (p + q) / 2
    expected = sum((x[x > 0] * np.log2(x[x > 0] / middle[x > 0])).sum() for x in (p, q)) / 2
    assert found[40].word_distance == pytest.approx(expected**0.5)


def test_rules_count_repeats(docs):
    found = {r.doc_id: r for r in quality_rules.judge_texts(docs).collect()}
    assert (found[10].n_words, found[10].n_repeat_words, found[10].base_failed) == (3000, 3000, True)
    assert (found[12].n_words, found[9].n_words, found[6].n_words, found[6].n_repeat_words) == (20_000, 1, 0, 0)
    assert found[12].kept and not found[9].kept


@pytest.mark.parametrize("job, column", [(toxicity.document_toxicity, "toxic"), (quality_classifier.document_quality, "quality")])
def test_classifiers_on_labelled_documents(spark, sf001, job, column):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col(column).alias("label"))
    scores = job(spark, sf001).join(labels, "doc_id").toPandas()
    assert scores["score"].between(0, 1).all()
    assert scores.loc[scores["label"] == 1, "score"].mean() > scores.loc[scores["label"] == 0, "score"].mean() + 0.3


def test_all_unlabelled_documents_teach(spark):
    # Made-up pages whose source tells their quality.  New words stand only in unlabelled pages
    # that come last by the hash of their ids.
    ids = [r.id for r in spark.range(3_000).orderBy(F.xxhash64("id")).collect()]
    old, new = (WORDS[:30], WORDS[30:60]), (WORDS[-60:-30], WORDS[-30:])
    rows = []
    for place, i in enumerate(ids):
        words = random.Random(i).choices((new if place >= 2_600 else old)[i % 2], k=30)
        rows.append((i, " ".join(words), "en", ("spam", "books")[i % 2]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in ids[:300]], "doc_id long, quality int")
    scores = {r.doc_id: r.content_score for r in quality_classifier.quality_scores(docs, labels).collect()}
    bad, good = (np.mean([scores[i] for i in ids[2_600:] if i % 2 == label]) for label in (0, 1))
    assert good > bad + 0.2


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert passage_dedup.remove_repeated_passages(empty).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert near_duplicates.one_of_each_group(empty).count() == 0
    assert decontamination.remove_contamination(empty, benchmark).count() == 0
    assert quality_classifier.good_documents(empty, labels).count() == 0
    assert quality_rules.judge_texts(empty).count() == 0
    assert toxicity.toxicity_scores(empty, empty.select("text", F.lit(1).alias("label"))).count() == 0


def test_digest_of_kept_words(spark, sf0001):
    found = passage_dedup.documents_without_repeats(spark, sf0001).where("n_removed = 0").limit(5).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in found:
        assert row.kept_sha256 == hashlib.sha256(" ".join((texts[row.doc_id] or "").split()).encode()).hexdigest()


def test_toxicity_without_one_class_is_constant():
    weights, offset = toxicity.train(pa.array(["a", "b"]), np.zeros(2))
    assert not weights.any() and offset < 0


def test_lines_are_removed_beside_columns_of_any_name(spark):
    rows = [(1, "a line of some length\nb", "x", 1, 2), (2, "a line of some length\nc", "y", 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, version int, repeated_lines int")
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_repeated_lines"]
    assert sorted(map(tuple, found.collect())) == [(*rows[0], 0), (2, "c", "y", 3, 4, 1)]
