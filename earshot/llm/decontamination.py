"""Removal of benchmark passages from training texts.

Every run of ten normalised words of a benchmark item is a window; the windows go to all
tasks as a hash set, and each task slides over its texts and looks its own runs up.  A hash
that matches is verified word by word.  A large benchmark is dealt over several sets, which
are used one after another.  No document is ever shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.words import ALPHANUMERIC, LOWER, Words, text_blocks
from earshot.sources.storage import materialize
from earshot.sources.tables import read_table

WINDOW_WORDS = 10
# Benchmark text held in one broadcast hash set; a larger benchmark takes one scan per such block.
BLOCK_BYTES = 2_000_000

_SPANS = "array<struct<first:int,last:int>>"
_FILTER_BITS = 22


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[dict[int, dict[bytes, set[str]]]]:
    """Windows by their length in words, with the items that hold them, block by block.

    An empty benchmark is one block without windows.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    for block in range(blocks):
        windows: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect():
            words = Words(pa.array([text]), ALPHANUMERIC, LOWER)
            length = min(len(words), WINDOW_WORDS)
            for first in range(len(words) - length + 1 if length else 0):
                windows[length][words.joined(first, first + length)].add(item)
        yield {length: {k: v - {None} for k, v in found.items()} for length, found in windows.items()}


def _scanner(known) -> Callable:
    """A function that adds what the texts share with one block of benchmark windows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = []
        for length, windows in known.value.items():
            joined = Words(pa.array([k.decode() for k in windows]), ALPHANUMERIC, LOWER)
            hashes = joined.windows(length)[1]
            near = np.zeros(1 << _FILTER_BITS, bool)
            near[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            sets.append((length, windows, near, hashes))
        for block in text_blocks(batches):
            words = Words(block.column("text"), ALPHANUMERIC, LOWER)
            spans, items = block.column("contamination_spans").to_pylist(), block.column("contamination_items").to_pylist()
            of = words.text
            for length, windows, near, hashes in sets:
                first, found = words.windows(length)
                maybe = near[found >> np.uint64(64 - _FILTER_BITS)]
                first, found = first[maybe], found[maybe]
                for at in first[np.isin(found, hashes)].tolist():
                    holders = windows.get(words.joined(at, at + length))
                    if holders is None:
                        continue
                    row = int(of[at])
                    begin = at - int(words.bounds[row])
                    if spans[row] and spans[row][-1]["first"] <= begin <= spans[row][-1]["last"]:
                        spans[row][-1]["last"] = max(begin + length, spans[row][-1]["last"])
                    else:
                        spans[row].append({"first": begin, "last": begin + length})
                    items[row] = list(holders.union(items[row]))
            columns = dict(zip(block.schema.names, block.columns))
            columns["contamination_of"] = pa.array(words.counts, pa.int64())
            columns["contamination_spans"] = pa.array(spans, block.schema.field("contamination_spans").type)
            columns["contamination_items"] = pa.array(items, block.schema.field("contamination_items").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return scan


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the spans."""
    start = F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n"))

    def add(sofar: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["last"] - F.greatest(span["first"], sofar["to"]))
        return F.struct(F.greatest(span["last"], sofar["to"]).alias("to"), (sofar["n"] + new).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda sofar: sofar["n"])


def _marked(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, Callable]:
    """``docs`` marked with all blocks of the benchmark but the last, and the scan for that one."""
    marked = docs.withColumns(
        {
            "contamination_of": F.lit(0).cast("long"),
            "contamination_spans": F.array().cast(_SPANS),
            "contamination_items": F.array().cast("array<string>"),
        }
    )
    known = None
    for windows in _benchmark_blocks(benchmark):
        if known:
            # Once the marks are written, no task needs this block again: executors hold one at a time.
            marked = materialize(marked.mapInArrow(_scanner(known), _schema(marked)))
            known.destroy()
        known = docs.sparkSession.sparkContext.broadcast(windows)
    return marked, _scanner(known)


def _schema(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the passages that each text shares with the benchmark.

    Adds ``contamination_of`` (words of the text), ``contamination_spans`` (word ranges inside benchmark
    windows), ``contamination_words`` (words in them) and ``contamination_items`` (ids of the items hit), replacing
    columns of those names.  Words are runs of ASCII letters, digits and non-ASCII characters
    with A-Z lower-cased.  An item with fewer than ten words is one window.  A null or empty
    text has no words and no hits; an empty benchmark hits nothing; an item without an id hits
    words but is not listed.
    """
    marked, scan = _marked(docs, benchmark)
    return marked.mapInArrow(scan, _schema(marked)).withColumn("contamination_words", _covered(F.col("contamination_spans")))


def _cutter(most_hit: float) -> Callable:
    """Takes the marked word ranges, with the characters between their words, out of the texts.

    Drops the rows of which more than ``most_hit`` of the words are marked.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batches:
            words = Words(block.column("text"), ALPHANUMERIC, LOWER)
            texts, stays = block.column("text").to_pylist(), np.ones(block.num_rows, bool)
            for row, spans in enumerate(block.column("contamination_spans").to_pylist()):
                if spans:
                    raw, base = texts[row].encode(), int(words.bounds[row])
                    offset, kept, at, done, hit = int(words.text_bounds[row]), [], 0, 0, 0
                    for span in sorted(spans, key=lambda s: s["first"]):
                        begin = int(words.start[base + span["first"]]) - offset
                        kept.append(raw[at : max(at, begin)])
                        at = max(at, int(words.end[base + span["last"] - 1]) - offset)
                        hit += max(0, span["last"] - max(span["first"], done))
                        done = max(done, span["last"])
                    texts[row] = (b"".join(kept) + raw[at:]).decode()
                    stays[row] = hit <= most_hit * int(words.counts[row])
            texts = pa.array(texts, block.schema.field("text").type)
            yield pa.RecordBatch.from_arrays([texts, block.column("others")], names=["text", "others"]).filter(pa.array(stays))

    return cut


def remove_contamination(docs: DataFrame, benchmark: DataFrame, most_hit: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Shared passages are cut out of the texts; a document goes as a whole when more than
    ``most_hit`` of its words lie in them.  All other documents, null and empty ones
    included, stay as they are, with the columns of ``docs``, whatever their names.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("text", F.struct(*(docs[f"`{c}`"] for c in others)).alias("others"))
    marked, scan = _marked(rows, benchmark)
    cut = _cutter(most_hit)
    # One worker scans and cuts, so texts go to Python once.
    left = marked.mapInArrow(lambda batches: cut(scan(batches)), _schema(rows))
    return left.select(*(F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its words, the words inside benchmark windows and the items hit."""
    found = find_contamination(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark")
    )
    items = F.array_sort("contamination_items")
    return found.select(
        "doc_id",
        F.col("contamination_of").alias("n_words"),
        F.col("contamination_words").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("contamination_words") > 0).alias("contaminated"),
    )
