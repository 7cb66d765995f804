"""Removal of passages that repeat across documents, found by sorting groups of suffixes.

A suffix is the text from one word on; two documents share a passage of ``min_words`` words
where two of their suffixes begin with the same ``min_words`` words.  These are the suffixes
below one suffix-tree node of that depth; the tree itself is not built.  The suffixes are
split into groups by the phrase of lowest hash among those in their first ``min_words`` words.
Equal beginnings have equal phrases and meet in one group; neighbouring suffixes mostly have
the same phrase and travel together as one slice of text.

1. Texts that are word-for-word copies are settled by their first document.
2. Phrases are counted over all documents; only suffixes whose phrase occurs in two documents
   or more can share a passage.
3. Each group of suffixes is sorted, which puts equal beginnings side by side.  The first
   document with a beginning keeps the passage, the others lose it.
4. A phrase with very many suffixes is dealt over several groups.  What no group settles is
   settled by comparing the whole beginnings that are left, one per group and beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import Words, lists, mix, run_hashes, text_blocks, whole_groups
from earshot.sources.storage import ensure_checkpoint_dir
from earshot.sources.tables import read_table

PASSAGE_WORDS = 50
PHRASE_WORDS = 8
# Slices of text in one group of suffixes; each has at most two passages' words.
GROUP_SLICES = 2_000


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the first lowest of the next ``width`` values stands."""
    at, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        have += step
    return at


def _groups(words: Words, size: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First suffix, last suffix and phrase of each run of suffixes with a common phrase."""
    if len(words) < size:
        none = np.zeros(0, np.int64)
        return none, none, none
    starts = np.arange(len(words) - phrase + 1)
    phrases = run_hashes(words.hash, starts, starts + phrase)
    suffix = words.windows(size)[0]
    lowest = _lowest(phrases, size - phrase + 1)[suffix]
    begins = np.flatnonzero(np.diff(lowest, prepend=-1))
    ends = np.append(begins[1:], len(suffix))[: len(begins)] - 1
    return suffix[begins], suffix[ends], phrases[lowest[begins]].view(np.int64)


def _survey(size: int, phrase: int) -> Callable:
    """Per document: number of words, digest of the words, and the phrases of its suffixes."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            first, _, phrases = _groups(words, size, phrase)
            counts = np.bincount(words.text[first], minlength=block.num_rows)
            raw, edges = words.data.tobytes(), words.text_bounds.tolist()
            digests = [hashlib.md5(b" ".join(raw[a:b].split())).digest() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("version"), pa.array(words.counts), pa.array(digests, pa.binary()),
                 lists(phrases, counts)],
                names=["doc_id", "version", "n_words", "digest", "phrases"],
            )

    return survey


def _slicer(size: int, phrase: int) -> Callable:
    """The words of each run of suffixes whose phrase is among the document's ``shared`` ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            first, last, phrases = _groups(words, size, phrase)
            row = words.text[first]
            parts = np.zeros(len(first), np.int64)
            edges = np.searchsorted(row, np.arange(block.num_rows + 1))
            for i, shared in enumerate(block.column("shared")):
                known = np.array([(x["phrase"], x["parts"]) for x in shared.as_py()], np.int64).reshape(-1, 2)
                known = known[np.argsort(known[:, 0])]
                mine = phrases[edges[i] : edges[i + 1]]
                at = np.minimum(np.searchsorted(known[:, 0], mine), len(known) - 1)
                parts[edges[i] : edges[i + 1]] = np.where(known[at, 0] == mine, known[at, 1], 0)
            keep = np.flatnonzero(parts)
            first, last, row = first[keep], last[keep], row[keep]
            docs = block.column("doc_id").to_numpy(zero_copy_only=False)[row]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(phrases[keep]),
                    pa.array((mix((docs + first).astype(np.uint64)) % parts[keep].astype(np.uint64)).astype(np.int64)),
                    pa.array(parts[keep] > 1),
                    pa.array(docs),
                    block.column("version").take(pa.array(row)),
                    pa.array((first - words.bounds[row]).astype(np.int32)),
                    pa.array([words.hash[a : b + size].tobytes() for a, b in zip(first.tolist(), last.tolist())], pa.binary()),
                ],
                names=["phrase", "part", "split", "doc_id", "version", "first", "words"],
            )

    return cut


def _subtrees(size: int) -> Callable:
    """Finds equal beginnings in each group of suffixes and who loses the passage.

    Rows without ``label`` are word ranges to remove.  Rows with one are beginnings whose
    phrase was dealt over several groups and which no earlier document in their group has.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "phrase", "part"):
            table = table.take(np.argsort(table["doc_id"].to_numpy(), kind="stable")).combine_chunks()
            column = table["words"].combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] // 8
            flat = np.frombuffer(column.buffers()[2], np.uint64)[: offsets[-1]]
            held = np.diff(offsets) - size + 1
            of = np.repeat(np.arange(len(table)), held)
            shift = np.arange(len(of)) - np.repeat(np.cumsum(held) - held, held)
            suffixes = np.lib.stride_tricks.sliding_window_view(flat, size)[offsets[of] + shift]
            leaves = np.argsort(suffixes.view(f"V{8 * size}").ravel(), kind="stable")
            order = suffixes[leaves]
            new = np.append(True, (order[1:] != order[:-1]).any(axis=1))
            docs = table["doc_id"].to_numpy()[of[leaves]]
            lost = np.empty(len(of), bool)
            lost[leaves] = docs > docs[np.flatnonzero(new)][np.cumsum(new) - 1]
            first = table["first"].to_numpy()[of] + shift
            # Neighbouring suffixes of one slice merge into one range of words.
            gone = np.flatnonzero(lost)
            begin = np.flatnonzero((np.diff(gone, prepend=-2) != 1) | (np.diff(of[gone], prepend=-1) != 0))
            end = np.append(begin[1:], len(gone))[: len(begin)] - 1
            open_ = np.flatnonzero(~lost & table["split"].to_numpy(zero_copy_only=False)[of])
            labels = [None] * len(begin) + [hashlib.md5(suffixes[i].tobytes()).digest() for i in open_.tolist()]
            source = pa.array(np.append(of[gone[begin]], of[open_]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    table["doc_id"].combine_chunks().take(source),
                    table["version"].combine_chunks().take(source),
                    pa.array(np.append(first[gone[begin]], first[open_]).astype(np.int32)),
                    pa.array((np.append(first[gone[end]], first[open_]) + size).astype(np.int32)),
                    pa.array(labels, pa.binary()),
                ],
                names=["doc_id", "version", "first", "last", "label"],
            )

    return build


def repeated_passages(docs: DataFrame, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """Word ranges of ``docs`` that an earlier document has too.

    ``docs`` has an integer ``doc_id`` and ``text``.  Returns ``doc_id``, ``version`` (hash of
    the text, which tells rows with one id apart) and ``spans``, a list of word ranges; every
    run of ``min_words`` words in them also starts in a document with a smaller id.
    Documents without such a range have no row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    phrase = min(PHRASE_WORDS, min_words)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    texts = texts.where("doc_id is not null and text is not null")
    survey = texts.mapInArrow(
        _survey(min_words, phrase), "doc_id long, version long, n_words long, digest binary, phrases array<long>"
    )
    survey = survey.where(F.col("n_words") >= min_words).checkpoint()

    owner = survey.groupBy("digest").agg(F.min("doc_id").alias("owner"))
    owned = survey.join(owner, "digest")
    copies = owned.where("doc_id > owner").select(
        "doc_id", "version", F.lit(0).alias("first"), F.col("n_words").cast("int").alias("last")
    )

    owned = owned.where("doc_id = owner")
    single = owned.select("doc_id", "version", F.explode(F.array_distinct("phrases")).alias("phrase"))
    # A repetitive text has many suffixes with one phrase, so groups are sized by suffixes.
    common = (
        owned.select("doc_id", F.explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
        .where("low < high")
        .select("phrase", F.ceil(F.col("n") / GROUP_SLICES).alias("parts"))
    )
    shared = single.join(common, "phrase").groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("phrase", "parts")).alias("shared")
    )
    slices = texts.join(shared, ["doc_id", "version"]).mapInArrow(
        _slicer(min_words, phrase),
        "phrase long, part long, split boolean, doc_id long, version long, first int, words binary",
    )
    found = (
        slices.repartition("phrase", "part")
        .sortWithinPartitions("phrase", "part")
        .mapInArrow(_subtrees(min_words), "doc_id long, version long, first int, last int, label binary")
        .checkpoint()
    )
    open_ = found.where("label is not null")
    first = open_.groupBy("label").agg(F.min("doc_id").alias("owner"))
    late = open_.join(first, "label").where("doc_id > owner")
    ranges = ["doc_id", "version", "first", "last"]
    spans = copies.select(*ranges).union(found.where("label is null").select(*ranges)).union(late.select(*ranges))
    return spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the words outside the spans."""
    for block in text_blocks(batches):
        words = Words(block.column("text"))
        raw, edges = words.data.tobytes(), words.text_bounds.tolist()
        kept, removed = [], np.zeros(block.num_rows, np.int64)
        for row, spans in enumerate(block.column("spans").to_pylist()):
            mine = raw[edges[row] : edges[row + 1]].split()
            if spans:
                gone = np.zeros(len(mine), bool)
                for span in spans:
                    gone[span["first"] : span["last"]] = True
                removed[row] = gone.sum()
                mine = [w for w, x in zip(mine, gone.tolist()) if not x]
            kept.append(b" ".join(mine).decode())
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(words.counts), pa.array(removed), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """The words of each document without passages that an earlier document has too.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the kept words joined by one space.  White space separates words.  A null
    or empty text has no words; a row without an id keeps all its words and costs no other
    document any; rows with equal ids never shorten each other.
    """
    spans = repeated_passages(docs, min_words)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    return texts.join(spans, ["doc_id", "version"], "left").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and a digest of the kept text for every document."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
