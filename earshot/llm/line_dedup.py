"""Removal of lines that repeat, exactly or with one character changed.

Two lines lie within one edit of each other if they agree once one character, or the place
where one is missing, is blanked out.  Each line therefore emits one hashed key for each of
its characters and for each gap between them; all lines with a common key are within one
edit, and the earliest of them is kept.  An edit leaves the first or the last half of a line
intact, so only lines that share their beginning or end with another line emit keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import BYTE_VALUES, NOT_SPACE, byte_runs, mix, run_hashes, text_blocks, utf8
from earshot.sources.storage import ensure_checkpoint_dir, materialize
from earshot.sources.tables import read_table

# Shorter lines, such as numbers and single words, repeat only when they are equal.
MIN_CHARS = 20

# Numbers of lines to compare that are sent to all tasks; beyond it, texts are shuffled.
BROADCAST_LINES = 500_000

_HALVES = ["half_1", "half_2", "half_3", "half_4"]
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def _characters(data: np.ndarray) -> np.ndarray:
    """Places where characters begin, and the end of the data."""
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def _half(length: np.ndarray) -> np.ndarray:
    """How many characters at one end an edit leaves alone, rounded down to three binary digits."""
    half = np.maximum(length - 1, 2) // 2
    step = 2 ** np.maximum(np.log2(half).astype(np.int64) - 2, 0)
    return half // step * step


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every line that is not blank, and hashes of its beginning and end.

    These are about half as long as the line, rounded down to three binary digits.  A line of
    a pair may be one character longer than the other, so a line for which that makes a
    difference has them in both lengths.
    """
    for block in text_blocks(batches):
        data, bounds = utf8(block.column("text"))
        start, end = byte_runs(data, bounds, data != 0x0A)
        inked = np.append(0, np.cumsum(NOT_SPACE[data]))
        kept = inked[end] > inked[start]
        start, end = start[kept], end[kept]
        row = np.searchsorted(bounds, start, "right") - 1
        breaks = np.append(0, np.cumsum(data == 0x0A))
        values = BYTE_VALUES[data]
        chars = _characters(data)
        low, high = np.searchsorted(chars, start), np.searchsorted(chars, end)
        length = high - low
        halves, sizes = [], []
        for longer in (length, length + 1):
            half = np.minimum(_half(longer), length)
            sizes.append(half)
            for begin, to, side in ((start, chars[low + half], 0), (chars[high - half], end, 1)):
                halves.append(mix(run_hashes(values, begin, np.maximum(begin, to)) + (2 * half + side).astype(np.uint64)).view(np.int64))
        short = length < MIN_CHARS
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id").take(pa.array(row)),
                block.column("version").take(pa.array(row)),
                pa.array((breaks[start] - breaks[bounds[row]]).astype(np.int32)),
                pa.array(run_hashes(values, start, end).view(np.int64)),
                pa.array(run_hashes(values ^ _SECOND, start, end).view(np.int64)),
                pa.array(length),
                *(pa.array(half, mask=short) for half in halves[:2]),
                *(pa.array(half, mask=short | (sizes[0] == sizes[1])) for half in halves[2:]),
            ],
            names=["doc_id", "version", "line_no", "hash_1", "hash_2", "chars", *_HALVES],
        )


def _neighbourhood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each line outside the end that it shares with another one.

    If ``gap``, the other line has one more character, and each gap gets a blank; if not, each
    character is blanked out.
    """
    for batch in batches:
        keys, rows, size = [], [], 0
        ends, gaps = batch.column("at_end").to_pylist(), batch.column("gap").to_pylist()
        for row, line in enumerate([*batch.column("line").to_pylist(), None]):
            if line is None or size > 1_000_000:
                if keys:
                    places = batch.column("place").take(pa.array(np.repeat(rows, [len(k) for k in keys])))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), places], names=["key", "place"])
                keys, rows, size = [], [], 0
            if line is not None:
                data = np.frombuffer(line.encode(), np.uint8)
                chars, values, zero = _characters(data), BYTE_VALUES[data], np.zeros(1, np.int64)
                before = run_hashes(values, np.broadcast_to(zero, len(chars)), chars)
                after = run_hashes(values, chars, np.broadcast_to(zero + len(data), len(chars)))
                found = mix(before * _SECOND + after) if gaps[row] else mix(before[:-1] * _SECOND + after[1:])
                same = int(_half(np.array(len(chars) - 1)))
                keys.append(found[:-same] if ends[row] else found[same:])
                rows.append(row)
                size += len(keys[-1])


def _broadcast_if_small(near: DataFrame) -> DataFrame:
    """Marks a table of documents and their ``ways`` for broadcast if few lines are listed in all."""
    listed = near.agg(F.coalesce(F.sum(F.size("ways")), F.lit(0))).first()[0]
    return F.broadcast(near) if listed <= BROADCAST_LINES else near


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` that repeat an earlier line.

    ``docs`` has an integer ``doc_id`` and ``text``; lines are ordered by id, then by place in
    the text.  Returns ``doc_id``, ``version`` (hash of the text) and ``lines``, the numbers of
    the lines that equal an earlier one or, with at least 20 characters, lie within one
    inserted, deleted or replaced character of an earlier one.  Blank lines never count.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    texts = texts.where("doc_id is not null and text is not null")
    fields = ", ".join(f"{c} long" for c in ("hash_1", "hash_2", "chars", *_HALVES))
    lines = texts.mapInArrow(_index, f"doc_id long, version long, line_no int, {fields}")
    place = F.struct("doc_id", "line_no", "version").alias("place")

    # Copies of a line: its first place is enough for all further steps.
    first = lines.groupBy("hash_1", "hash_2").agg(F.min(place).alias("first"), *(F.min(c).alias(c) for c in ("chars", *_HALVES)))
    first = materialize(first)
    copies = lines.select("hash_1", "hash_2", place).join(first.select("hash_1", "hash_2", "first"), ["hash_1", "hash_2"])
    copies = copies.where(F.struct("place.doc_id", "place.line_no") > F.struct("first.doc_id", "first.line_no"))

    halves = first.select("first.*", "chars", F.posexplode(F.array(*_HALVES)).alias("which", "half")).where("half is not null")
    common = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    # Of the lines with a common half, only those whose lengths differ by one at most matter.
    halves = halves.join(common, "half").withColumn("longer", F.explode(F.array("chars", F.col("chars") + 1)))
    common = halves.groupBy("half", "longer").agg(F.count("*").alias("n"), F.max("chars").alias("most"))
    common = common.where("n > 1 and most = longer").select("half", "longer")
    way = F.struct("line_no", (F.col("which") % 2 == 1).alias("at_end"), (F.col("chars") < F.col("longer")).alias("gap"))
    near = halves.join(common, ["half", "longer"]).groupBy("doc_id", "version").agg(F.collect_set(way).alias("ways"))
    near = _broadcast_if_small(near.checkpoint())

    def pick(lines: Column) -> Column:
        return F.transform("ways", lambda w: F.struct(w["line_no"], w["at_end"], w["gap"], F.get(lines, w["line_no"]).alias("line")))

    # A list of one binds the lines of a text, which is thus split once and copied for none of its lines.
    picked = F.flatten(F.transform(F.array(F.split("text", "\n")), pick))
    near = texts.join(near, ["doc_id", "version"]).select("doc_id", "version", F.inline(picked))
    near = materialize(near.select(place, "at_end", "gap", "line"))
    keys = near.mapInArrow(_neighbourhood, "key long, place struct<doc_id:long,line_no:int,version:long>")
    # Distinct lines with one key differ in one character, so there are no more than characters.
    same = keys.groupBy("key").agg(F.collect_set("place").alias("places")).where(F.size("places") > 1)
    edits = same.select(F.array_min("places").alias("first"), F.explode("places").alias("place")).where("first < place").distinct()
    lines_of = near.select("place", "line").distinct()
    edits = edits.join(lines_of, "place").join(lines_of.select(F.col("place").alias("first"), F.col("line").alias("kept")), "first")
    edits = edits.where(F.levenshtein("line", "kept", 1) >= 0)

    gone = copies.select("place.*").union(edits.select("place.*"))
    return gone.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("lines"))


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the lines listed in the last column out of the texts and puts their number there."""
    for block in text_blocks(batches):
        listed = block.column(block.num_columns - 1)
        texts = block.column("text")
        if listed.null_count < len(block):
            texts = texts.to_pylist()
            for row, numbers in enumerate(listed.to_pylist()):
                if numbers:
                    gone = set(numbers)
                    texts[row] = "\n".join([x for i, x in enumerate(texts[row].split("\n")) if i not in gone])
            texts = pa.array(texts, block.schema.field("text").type)
        columns = dict(zip(block.schema.names, block.columns[:-1]))
        columns["text"] = texts
        columns["n_repeated_lines"] = pc.fill_null(pc.list_value_length(listed), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated line left only where it comes first.

    Adds ``n_repeated_lines``, the lines taken out of the text, replacing a column of that name; all
    other columns stay.  Null and empty texts and rows without an id stay as they are; rows with
    equal id and text are one document.  A text whose lines all go becomes empty.
    """
    docs, found = docs.drop("n_repeated_lines"), repeated_lines(docs)
    same = (docs["doc_id"].cast("long") == found["doc_id"]) & (F.xxhash64(docs["text"]) == found["version"])
    joined = docs.join(found, same, "left").select(docs["*"], found["lines"].alias("n_repeated_lines"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return joined.mapInArrow(_drop_lines, ", ".join([*fields, "n_repeated_lines bigint"]))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that an earlier line repeats."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
