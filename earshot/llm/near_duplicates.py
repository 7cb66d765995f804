"""Near-duplicate documents by Jaccard similarity of their five-word shingles.

Documents with the same words form one class, so copies are never paired.  Classes that share
a band of MinHash values are candidates.  A candidate pair's MinHash values are compared a
few at a time; the pair is dropped as soon as, given the matches so far, it is all but certain
to lie below the threshold.  What is left connects classes into families, and within a family
every pair is verified on whole sets of shingles.

Pairs exist only inside a task, as arrays; what leaves it grows with the number of classes.  A
band or family with many classes is cut into blocks, and each pair of blocks is a task's work.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.components import connected_components
from earshot.llm.words import Words, lists, mix, run_hashes, text_blocks, whole_groups
from earshot.sources.storage import ensure_checkpoint_dir, materialize
from earshot.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares no band with a probability of (1 - 0.8^6)^32 = 0.00006.
BAND_VALUES, BANDS = 6, 32
# Pairs go once the probability that they reach the threshold is below this.
TOLERANCE = 1e-6
# MinHash values compared before each decision.
STEP = 32
# Classes of one band or family in a block; tasks compare two blocks at a time.
BLOCK = 500

_FACTORS = mix(np.arange(1, BAND_VALUES * BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and their texts' numbers; a shorter text is one shingle."""
    first, hashes = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = run_hashes(words.hash, words.bounds[short], words.bounds[short + 1])
    of = np.append(words.text[first], short)
    order = np.argsort(of, kind="stable")
    return np.append(hashes, whole)[order], of[order]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the words, keys of the bands and last bytes of the MinHash values of each text."""
    for block in text_blocks(batches):
        words = Words(block.column("text"))
        hashes, of = _shingles(words)
        rows, begins = np.unique(of, return_index=True)
        values = np.empty((len(rows), len(_FACTORS)), np.uint64)
        if len(rows):
            for k, factor in enumerate(_FACTORS):
                values[:, k] = np.minimum.reduceat(hashes * factor, begins)
        values = mix(values)
        starts = np.arange(0, values.size, BAND_VALUES)
        bands = mix(run_hashes(values.ravel(), starts, starts + BAND_VALUES) + (starts // BAND_VALUES % BANDS).astype(np.uint64))
        digest = run_hashes(words.hash, words.bounds[rows], words.bounds[rows + 1]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id").take(pa.array(rows)),
                block.column("version").take(pa.array(rows)),
                pa.array(digest),
                lists(bands.view(np.int64), np.full(len(rows), BANDS)),
                pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary()),
            ],
            names=["doc_id", "version", "digest", "bands", "values"],
        )


def in_blocks(members: DataFrame, group: str, most: int) -> DataFrame:
    """``members`` once for every pair of blocks that their group is cut into.

    Adds ``block``, ``left`` and ``right``: the rows of one ``group``, ``left`` and ``right``
    hold two blocks of at most about ``most`` rows each, or a single one where they are equal.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    cut = members.join(sizes, group).withColumn("blocks", F.ceil(F.col("n") / most).cast("int"))
    cut = cut.withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return cut.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("n", "blocks", "other")


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[tuple[int, np.ndarray]]]]:
    """The rows of each pair of blocks, and which later rows each row has to be compared with.

    Two blocks are compared across, a single one within itself.
    """
    for table in whole_groups(batches, key, "left", "right"):
        keys = np.stack([table[c].to_numpy() for c in (key, "left", "right")])
        edges = np.append(np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))), len(table))
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                group, rows = table.slice(a, b - a), np.arange(b - a)
                # The rows of the first block stand in front.
                first = int((group["block"].to_numpy() == keys[1, a]).sum())
                within = keys[1, a] == keys[2, a]
                pairs = [(row, rows[row + 1 if within else first :]) for row in range(first)]
                yield group, [pair for pair in pairs if len(pair[1])]


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *parts])


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the lowest one that it is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def fewest_matches(compared: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """Matches among ``compared`` values below which a pair is dropped.

    With all similarities equally likely beforehand, the chance that a pair with m matches
    reaches ``similarity`` is that of at most m successes in ``compared + 1`` trials.
    """
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
        if chance >= tolerance:
            return matches
    return compared


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connects the classes of each band that stay likely to reach the similarity."""
    needed = {n: fewest_matches(n) for n in range(STEP, len(_FACTORS) + 1, STEP)}
    for group, pairs in _groups(batches, "band"):
        values = np.frombuffer(b"".join(group["values"].to_pylist()), np.uint8).reshape(-1, len(_FACTORS))
        left, right = [], []
        for row, others in pairs:
            matches = np.zeros(len(others), np.int64)
            for n, least in needed.items():
                matches = matches + (values[others, n - STEP : n] == values[row, n - STEP : n]).sum(axis=1)
                others, matches = others[matches >= least], matches[matches >= least]
            left.append(np.full(len(others), row))
            right.append(others)
        root = _forest(len(group), _joined(left), _joined(right))
        digest, linked = group["digest"].to_numpy(), np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(digest[linked]), pa.array(digest[root[linked]])], names=["a", "b"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text."""
    for block in text_blocks(batches):
        hashes, of = _shingles(Words(block.column("text")))
        edges = np.searchsorted(of, np.arange(block.num_rows + 1)).tolist()
        sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_arrays([block.column("digest"), pa.array(sets, pa.binary())], names=["digest", "shingles"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each class within two blocks of a family, and the lowest class it is connected to."""
    for group, pairs in _groups(batches, "family"):
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        shingles, places = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        mark, left, right = np.zeros(len(shingles), np.int64), [], []
        for row, others in pairs:
            mine = places[starts[row] : starts[row] + sizes[row]]
            mark[mine] = 1
            begin = starts[others[0]]
            common = np.add.reduceat(mark[places[begin:]], starts[others[0] :] - begin)[others - others[0]]
            mark[mine] = 0
            close = others[common >= SIMILARITY * (sizes[row] + sizes[others] - common)]
            left.append(np.full(len(close), row))
            right.append(close)
        left, right = _joined(left), _joined(right)
        links = np.bincount(left, minlength=len(group)) + np.bincount(right, minlength=len(group))
        digest, linked = group["digest"].to_numpy(), np.flatnonzero(links)
        root = _forest(len(group), left, right)[linked]
        yield pa.RecordBatch.from_arrays(
            [pa.array(digest[linked]), pa.array(digest[root]), pa.array(links[linked])], names=["a", "b", "links"]
        )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document with words.

    ``docs`` has an integer ``doc_id`` and ``text``.  Returns one row per row of ``docs`` that
    has words: ``doc_id``, ``version`` (hash of the text), ``class_id`` (lowest id among the
    documents connected to it by links), ``copy_of`` (lowest id among those with the same
    words) and ``n_links`` (how many different texts are similar enough).  Upper and lower
    case differ; white space separates words; a text of fewer than five words is one shingle.
    Null and empty texts are like nothing and have no row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    sketches = texts.where("text is not null").mapInArrow(
        _sketch, "doc_id long, version long, digest long, bands array<long>, values binary"
    )
    sketches = materialize(sketches)
    owners = sketches.groupBy("digest").agg(F.min("doc_id").alias("copy_of"))

    # Copies fall together here: a band lists each class once.
    bands = sketches.select("digest", F.explode("bands").alias("band")).distinct()
    likely = in_blocks(bands, "band", BLOCK).join(sketches.select("digest", "values").dropDuplicates(["digest"]), "digest")
    likely = likely.repartition("band", "left", "right").sortWithinPartitions("band", "left", "right", F.col("block") != F.col("left"))
    families = connected_components(likely.mapInArrow(_prune, "a long, b long"))

    families = families.select(F.col("node").alias("digest"), F.col("root").alias("family"))
    families = families.union(families.select(F.col("family").alias("digest"), "family").distinct())
    chosen = sketches.where("doc_id is not null").join(families.select("digest"), "digest").groupBy("digest")
    chosen = chosen.agg(F.min(F.struct("doc_id", "version")).alias("one")).select("digest", "one.*")
    chosen = texts.join(chosen, ["doc_id", "version"]).dropDuplicates(["digest"]).select("digest", "text")
    # Each text is read once, however many blocks its family is cut into.
    sets = materialize(chosen.mapInArrow(_shingle_sets, "digest long, shingles binary"))
    sets = sets.join(in_blocks(families, "family", BLOCK), "digest")
    sets = sets.repartition("family", "left", "right").sortWithinPartitions("family", "left", "right", F.col("block") != F.col("left"))
    links = materialize(sets.mapInArrow(_verify, "a long, b long, links long"))

    roots = connected_components(links)
    degree = links.groupBy(F.col("a").alias("digest")).agg(F.sum("links").alias("n_links"))
    known = (
        owners.join(roots.withColumnRenamed("node", "digest"), "digest", "left")
        .join(degree, "digest", "left")
        .withColumn("root", F.coalesce("root", "digest"))
    )
    lowest = known.groupBy("root").agg(F.min("copy_of").alias("class_id"))
    known = known.join(lowest, "root").select("digest", "class_id", "copy_of", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return sketches.select("doc_id", "version", "digest").join(known, "digest").drop("digest")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are near-duplicates of one with a lower id.

    Keeps the columns of ``docs``.  Documents without words or without an id stay, and so do
    rows that repeat both id and text of the document that is kept.
    """
    found = near_duplicates(docs.select("doc_id", "text")).where("doc_id != class_id")
    late = found.select(F.col("doc_id").alias("late_id"), F.col("version").alias("late_version")).distinct()
    same = (docs["doc_id"].cast("long") == late["late_id"]) & (F.xxhash64(docs["text"]) == late["late_version"])
    return docs.join(late, same, "left_anti")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group and number of links for every document.

    A document without words is a group of its own.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = near_duplicates(docs).drop("version")
    wordless = docs.where(F.coalesce("text", F.lit("")).rlike(r"^[\x20\x09-\x0D]*$"))
    own = F.col("doc_id").cast("long")
    return found.unionByName(
        wordless.select(own.alias("doc_id"), own.alias("class_id"), own.alias("copy_of"), F.lit(0).cast("long").alias("n_links"))
    )
