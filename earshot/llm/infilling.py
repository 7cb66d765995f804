"""Turns documents into fill-in-the-middle training texts, cut between lines.

A text is cut at two random line ends into prefix, middle and suffix, which are put in another
order behind marks, so that a model learns to write the middle from both sides.  Line ends are
found eight bytes at a time: the bytes of a block of texts are viewed as 64-bit words,
arithmetic on a word marks its line feeds, and running totals of the marks lead to the word
that holds the line end looked for.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import text_blocks, utf8
from earshot.sources.tables import read_table

# Marks in front of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
SEED = 7

_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH_BIT = np.uint64(0x8080808080808080)
_LINE_FEEDS = np.uint64(0x0A0A0A0A0A0A0A0A)
_ONE = np.uint64(1)


def byte_words(data: np.ndarray) -> np.ndarray:
    """``data`` as little-endian 64-bit words, with zero bytes behind its end."""
    padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
    padded[: len(data)] = data
    return padded.view("<u8")


def line_ends(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed."""
    other = words ^ _LINE_FEEDS
    return ~(((other & _LOW_BITS) + _LOW_BITS) | other | _LOW_BITS)


def character_starts(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that begins a UTF-8 character."""
    return ~(words & ~(words << _ONE)) & _HIGH_BIT


class MarkedBytes:
    """Counts and finds marked bytes, given the marks of each word of eight bytes."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.append(0, np.cumsum(np.bitwise_count(marks), dtype=np.int64))

    def rank(self, place: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before byte ``place``."""
        below = (_ONE << (place % 8 * 8).astype(np.uint64)) - _ONE
        return self.before[place // 8] + np.bitwise_count(self.marks[place // 8] & below)

    def select(self, number: np.ndarray) -> np.ndarray:
        """Place of the marked byte that has ``number`` marked ones before it."""
        word = np.searchsorted(self.before, number, "right") - 1
        marks, skip = self.marks[word], number - self.before[word]
        for passed in range(7):
            marks = np.where(skip > passed, marks & (marks - _ONE), marks)
        lowest = marks & (~marks + _ONE)
        return word * 8 + np.bitwise_count(lowest - _ONE) // 8


def _cutter(marks: tuple[bytes, bytes, bytes]) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            data, bounds = utf8(block.column("text"))
            begin, end = bounds[:-1], bounds[1:]
            words = byte_words(data)
            lines, characters = MarkedBytes(line_ends(words)), MarkedBytes(character_starts(words))
            before = lines.rank(begin)
            whole = lines.rank(end) - before
            # Behind the last line feed of a text there may be one more line.
            n = whole + ((end > begin) & (data[np.maximum(end, 1) - 1] != 0x0A) if len(data) else 0)
            draws = np.sort([block.column(c).to_numpy() % (n + 1) for c in ("one", "other")], axis=0)
            cuts = []
            for line in draws:
                place = np.where(line == n, end, begin)
                inside = (line > 0) & (line < n)
                place[inside] = lines.select((before + line - 1)[inside]) + 1
                cuts.append(place)
            forms, raw, texts = block.column("form").to_pylist(), data.tobytes(), []
            for form, a, b, c, d in zip(forms, begin.tolist(), *(x.tolist() for x in cuts), end.tolist()):
                prefix, middle, suffix = raw[a:b], raw[b:c], raw[c:d]
                if form == "psm":
                    texts.append(b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle)))
                elif form == "spm":
                    texts.append(b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle)))
                else:
                    texts.append(raw[a:d])
            plain = np.array([form == "plain" for form in forms])
            ranks = [characters.rank(place) for place in (begin, *cuts)]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(n, pa.int64()),
                    block.column("form"),
                    pa.array(ranks[1] - ranks[0], pa.int64(), mask=plain),
                    pa.array(ranks[2] - ranks[1], pa.int64(), mask=plain),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return cut


def fill_in_middle(docs: DataFrame, seed: int = SEED, cut_percent: int = 100, spm_percent: int = 50, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """The fill-in-the-middle form of every row of ``docs``.

    Returns ``doc_id``, ``n`` (lines of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (characters of these parts) and ``output``.  ``form`` says in which order the
    parts stand: ``psm`` prefix, suffix, middle; ``spm`` suffix, prefix, middle; ``plain`` is an
    uncut text without part lengths.  ``cut_percent`` of the documents are cut, and
    ``spm_percent`` of those are ``spm``.  Empty texts and texts that contain one of the ``marks``
    stay plain; a null text counts as an empty one.

    All draws come from a hash of ``seed`` and ``doc_id``, so a repeated run gives the same
    texts, and rows with the same id and text the same output.  A null id is drawn like an empty
    one.  Other columns of ``docs`` are neither used nor returned.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    uncut = (text == "") | (draws[2] % 100 >= cut_percent)
    for mark in marks:
        uncut |= F.contains(text, F.lit(mark))
    drawn = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", digest.alias("digest")).select(
        "doc_id",
        "text",
        draws[0].alias("one"),
        draws[1].alias("other"),
        F.when(uncut, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm").alias("form"),
    )
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return drawn.mapInArrow(_cutter(tuple(m.encode() for m in marks)), schema)


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    # No text that was cut contains a mark, so there are always three parts, behind an empty one.
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = F.when(form == "plain", output)
    for name, places in in_order.items():
        text = text.when(form == name, F.concat(*(F.get(parts, F.lit(place)) for place in places)))
    return text


def infilling_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    made = fill_in_middle(read_table(spark, root, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
