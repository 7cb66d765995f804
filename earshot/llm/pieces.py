"""Encoding texts to the ids of a SentencePiece vocabulary, and back.

The segmentation is the one with the highest sum of piece scores.  It is found from left to
right: the best way to reach a character depends only on the last few characters, as far as
the longest piece goes.  As soon as all ways that are still open pass through one boundary,
the ids before it are final and are given out, so the state stays small however long the
text.  Where no piece reaches over the beginning of a word, every word is a closed stretch, and
frequent ones are segmented once per task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import text_blocks
from earshot.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
# Words whose ids a task remembers.
REMEMBERED_WORDS = 200_000
# Ways to cut a text into stretches, finest first: at words and punctuation, at spaces, not at
# all.  The first one that cuts through no piece of the vocabulary leaves the ids unchanged.
STRETCHES = [re.compile(p, re.DOTALL) for p in (r" *[A-Za-zÀ-ɏ]+| *[^ A-Za-zÀ-ɏ]+| +", r" *[^ ]+| +", r".+")]
# Characters after which finished ids are looked for.
WINDOW = 32
UNFINISHED = (-inf, -1)


class Vocabulary:
    """Pieces with their scores, read from a SentencePiece model file on the driver.

    Spaces stand for the model's word marks, so the mark itself, met in a text, is an ordinary
    character.  Characters without a piece are spelt in byte pieces.  A vocabulary ranked by
    merges has no probabilities; a piece of rank r then scores -log(r), as frequencies of ranked
    words fall.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.texts: list[bytes] = []
        self.scores: dict[str, tuple[float, int]] = {}
        self.bytes = [-1] * 256
        ids = range(model.vocab_size())
        ranked = all(model.get_score(i) == int(model.get_score(i)) for i in ids)
        for i in ids:
            piece = model.id_to_piece(i)
            text = "" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ")
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece[1:-1], 16)]))
                continue
            self.texts.append(text.encode())
            if text and not model.is_unused(i):
                self.scores[text] = (-log(2 + abs(model.get_score(i))) if ranked else model.get_score(i), i)
        self.worst = min(score for score, _ in self.scores.values()) - 10
        self.stretches = next(cut for cut in STRETCHES if all(cut.fullmatch(piece) for piece in self.scores))
        self.single = {text: (score, (i,)) for text, (score, i) in self.scores.items() if len(text) == 1}
        # What a piece may begin with counts as unfinished, so that a search ends where no piece goes on.
        for piece in list(self.scores):
            for end in range(2, len(piece)):
                self.scores.setdefault(piece[:end], UNFINISHED)
        self.openings = {piece[0] for piece in self.scores if len(piece) > 1}

    def _spell(self, character: str) -> tuple[float, tuple]:
        """Score and ids of a character that has no piece."""
        ids = tuple(self.bytes[b] for b in character.encode())
        return self.worst * len(ids), ids

    def stream(self, characters: Iterable[str]) -> Iterator[list[int]]:
        """Ids of the best segmentation, given out as soon as they are final."""
        scores, single, openings = self.scores.get, self.single.get, self.openings
        window, best, back, end = "", [0.0], [(0, ())], 0
        # Boundaries from which a piece may still reach over the next character.
        open_: list[int] = []
        for character in characters:
            window += character
            score, ids = single(character) or self._spell(character)
            top, way, going = best[end] + score, (end, ids), []
            for start in reversed(open_):
                known = scores(window[start:])
                if known:
                    going.append(start)
                    if best[start] + known[0] >= top:
                        top, way = best[start] + known[0], (start, (known[1],))
            going.reverse()
            if character in openings:
                going.append(end)
            open_ = going
            end += 1
            best.append(top)
            back.append(way)
            if end >= WINDOW:
                common = self._common(back, {*open_, end})
                if common:
                    yield self._path(back, common)
                    window, best, end = window[common:], best[common:], end - common
                    back = [(0, ())] + [(start - common, ids) for start, ids in back[common + 1 :]]
                    open_ = [start - common for start in open_]
        yield self._path(back, end)

    @staticmethod
    def _common(back: list, places: set[int]) -> int:
        """The last boundary that the best ways to all ``places`` pass through."""
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(back[last][0])
        return places.pop()

    @staticmethod
    def _path(back: list, end: int) -> list[int]:
        parts = []
        while end:
            end, ids = back[end]
            parts.append(ids)
        return [i for ids in reversed(parts) for i in ids]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        return [i for ids in self.stream(text) for i in ids]


def _encoder(shared) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        cut = vocabulary.stretches.findall

        @lru_cache(REMEMBERED_WORDS)
        def ids_of(word: str) -> bytes:
            return array("i", vocabulary.encode(word)).tobytes()

        for block in text_blocks(batches):
            # Every text gets a space in front, which decoding removes.
            ids = [None if t is None else b"".join(map(ids_of, cut(" " + t))) if t else b"" for t in block.column("text").to_pylist()]
            counts = np.array([len(x or b"") // 4 for x in ids], np.int64)
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join([x or b"" for x in ids]), np.int32))
            column = pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([x is None for x in ids]))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), column], names=["doc_id", "ids"])

    return encode


def _decoder(shared) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.texts.__getitem__
        for batch in batches:
            texts = []
            for ids in batch.column("ids"):
                known = ids.values
                texts.append(None if known is None else b"".join(map(pieces, known.to_numpy().tolist()))[1:].decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return decode


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of the whole text, for every row of ``docs``.

    ``model_path`` defaults to the 32,000-piece model in the folder that TOKENIZER_DIR names.
    A null text has null ids, an empty one none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encoder(shared), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids spell; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(shared), "doc_id long, ids array<int>, text string")


def restored_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids spell, for every row of ``docs``.

    Encodes and decodes in one pass, so that a task needs one worker and one copy of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))
    encode, decode = _encoder(shared), _decoder(shared)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, with the digest of the text that they decode to."""
    restored = restored_documents(read_table(spark, root, "documents"))
    return restored.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
