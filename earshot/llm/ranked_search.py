"""Ranks documents for queries by the words they share.

Every task turns its documents into small inverted indexes, which are written once.  Word
frequencies over all documents then give every posting its score.  A query treats its words in
two ways: the short posting lists are added up at once into one list of partial scores, and
that list joins the long ones in a walk along the documents.  The walk skips documents that the
bounds of the lists rule out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.words import ALPHANUMERIC, LOWER, Words, lists, text_blocks
from earshot.sources.storage import materialize
from earshot.sources.tables import read_table

# Query texts whose words are looked for in one scan of the documents; more take one scan each.
BLOCK_BYTES = 2_000_000
# A posting list is short if it holds at most this share of an index's documents.
SHORT = 1 / 16
# Documents of the walk that are scored between two updates of the bound.
RUN = 1 << 10

_INDEX = (
    "n_documents long, n_words long, ids array<long>, lengths array<int>, "
    "terms array<int>, sizes array<int>, places array<int>, counts array<int>"
)


def _indexer(shared) -> Callable:
    """One inverted index per batch of documents, with the words of the queries only."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found, lengths, first = [], [], 0
            for block in text_blocks([batch]):
                words = Words(block.column("text"), ALPHANUMERIC, LOWER)
                term = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
                asked = known[term] == words.hash
                # Word and document in one number, so that counting equal numbers gives frequencies.
                found.append(term[asked] << 32 | words.text[asked] + first)
                lengths.append(words.counts)
                first += len(block)
            if not lengths:
                continue
            postings, counts = np.unique(np.concatenate(found), return_counts=True)
            terms, sizes = np.unique(postings >> 32, return_counts=True)
            lengths = np.concatenate(lengths)
            columns = [batch.column("doc_id").to_numpy(), lengths, terms, sizes, postings & 0xFFFFFFFF, counts]
            types = [pa.int64()] + [pa.int32()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array([(lengths > 0).sum()], pa.int64()), pa.array([lengths.sum()], pa.int64())]
                + [lists(pa.array(c, t), np.array([len(c)])) for c, t in zip(columns, types)],
                names=["n_documents", "n_words", "ids", "lengths", "terms", "sizes", "places", "counts"],
            )

    return index


class Postings:
    """An index whose postings have scores: ``places`` of documents and what a word adds there."""

    def __init__(self, index: dict[str, np.ndarray], weights: np.ndarray, n_documents: int, n_words: int):
        terms, sizes, places = index["terms"], index["sizes"], index["places"]
        long_text = 10 + 90 * index["lengths"].astype(np.int64) * n_documents // max(1, n_words)
        counts = index["counts"].astype(np.int64)
        added = np.repeat(weights[terms], sizes) * (1_000_000_000 * counts // (1000 * counts + 8 * long_text[places]))
        ends = np.cumsum(sizes)
        self.n, self.ids = len(index["lengths"]), index["ids"]
        most = np.maximum.reduceat(added, ends - sizes) if len(terms) else []
        self.lists = {t: (places[a:b], added[a:b], int(m)) for t, a, b, m in zip(terms.tolist(), ends - sizes, ends, most)}


class Best:
    """The ``k`` best documents so far: highest score first, then lowest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def bound(self) -> int:
        """The score that a document needs to get in; an equal one may do by its id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        top = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[top], ids[top]


def search(postings: Postings, terms: list[int], best: Best) -> None:
    """Adds the documents of one index to the ``best`` ones for a query."""
    found = sorted((postings.lists[t] for t in terms if t in postings.lists), key=lambda p: len(p[0]))
    n_short = sum(len(places) <= SHORT * postings.n for places, _, _ in found)
    # Short lists are added up term by term.
    summed = np.zeros(postings.n, np.int64)
    for places, added, _ in found[:n_short]:
        summed[places] += added
    touched = np.flatnonzero(summed)
    # From here on they are one more list; all are walked along together, highest bound first.
    walk = [(touched, summed[touched], int(summed.max(initial=0)))] + found[n_short:]
    walk.sort(key=lambda p: -p[2])
    rest = np.append(np.cumsum([most for _, _, most in walk][::-1])[::-1], 0).tolist()
    # Documents that are only in the last lists can't reach the bound.
    leading = next(i for i, bound in enumerate(rest) if bound < best.bound)
    if not leading:
        return
    waiting = np.zeros(postings.n, bool)
    for places, _, _ in walk[:leading]:
        waiting[places] = True
    waiting = np.flatnonzero(waiting)
    for at in range(0, len(waiting), RUN):
        run = waiting[at : at + RUN]
        scores = np.zeros(len(run), np.int64)
        for (places, added, _), bound in zip(walk, rest):
            able = scores + bound >= best.bound
            if not able.all():
                run, scores = run[able], scores[able]
            if not len(run):
                break
            place = np.minimum(np.searchsorted(places, run), len(places) - 1) if len(places) else None
            if place is not None:
                scores = scores + np.where(places[place] == run, added[place], 0)
        able = scores >= best.bound
        best.add(postings.ids[run[able]], scores[able])


def _searcher(shared, k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_documents, n_words = shared.value
        best = [Best(k) for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                index = {name: batch.column(name)[row].values.to_numpy(zero_copy_only=False) for name in batch.schema.names}
                postings = Postings(index, weights, n_documents, n_words)
                for terms, found in zip(queries, best):
                    search(postings, terms, found)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int32()),
                pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
                pa.array(np.concatenate([b.scores for b in best]), pa.int64()),
            ],
            names=["query", "doc_id", "score"],
        )

    return run


def _rank_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best documents for a block of queries that is small enough for every task."""
    spark = docs.sparkSession
    asked = queries.select("item_id", "text").toArrow()
    words = Words(asked["text"].combine_chunks(), ALPHANUMERIC, LOWER)
    known, term = np.unique(words.hash, return_inverse=True)
    if not len(known):
        return None
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    indexes = materialize(texts.mapInArrow(_indexer(spark.sparkContext.broadcast(known)), _INDEX))
    totals = indexes.agg(F.sum("n_documents"), F.sum("n_words")).first()
    n_documents, n_words = totals[0] or 0, totals[1] or 0
    frequencies = indexes.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes"))
    weights = np.zeros(len(known), np.int64)
    # One row for each word of this block of queries.
    for number, frequency in frequencies.collect():
        weights[number] = floor(1000 * log((2 * n_documents + 2) / (2 * frequency + 1)))
    terms = [np.unique(term[a:b]).tolist() for a, b in zip(words.bounds, words.bounds[1:])]
    shared = spark.sparkContext.broadcast((terms, weights, n_documents, n_words))
    found = indexes.select("ids", "lengths", "terms", "sizes", "places", "counts").mapInArrow(_searcher(shared, k), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    numbered = spark.createDataFrame(asked.select(["item_id"]).append_column("query", pa.array(range(len(asked)), pa.int32())))
    return ranked.join(F.broadcast(numbered), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents that match each query best.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are
    ignored.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by
    id, and documents that score 0 are left out.

    Words are runs of ASCII letters, digits and non-ASCII characters with A-Z lower-cased.  A word
    weighs more the fewer documents have it; each further occurrence in a document adds less, and
    long documents need more occurrences.  All scores are whole numbers, so they don't depend on
    how the documents are partitioned.

    Null and empty texts match nothing, and rows of ``docs`` without an id are left out.  Every other
    row is a document, repeated ids included.
    Equal rows of ``queries`` are one query; an id with several texts is ranked once for each.
    """
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    ranked = [_rank_block(docs, queries.where(part == block), k) for block in range(blocks)]
    ranked = [found for found in ranked if found is not None]
    if not ranked:
        schema = [queries.schema["item_id"], T.StructField("rank", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in ("doc_id", "score"))]
        return docs.sparkSession.createDataFrame([], T.StructType(schema))
    return reduce(DataFrame.unionByName, ranked)


def benchmark_matches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k)
