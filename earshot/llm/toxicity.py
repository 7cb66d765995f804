"""Toxicity scores from averaged subword vectors.

Each word is the average of vectors for its n-grams of three to five bytes, so a misspelt
word shares part of its vector with the word it stands for.  The words of a short passage
are averaged into a linear softmax, and vectors and softmax are trained together.
A text is as toxic as its most toxic passage; training follows the same rule, so an insult
in a long text is not averaged away.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.training_rows import labelled_sample
from earshot.llm.words import ALPHANUMERIC, BYTE_VALUES, LOWER, Words, run_hashes, text_blocks
from earshot.sources.tables import read_table

# Labelled documents that the model is fitted on.
TRAINING_DOCUMENTS = 4_000
PASSAGE_WORDS = 32
NGRAM_BYTES = (3, 4, 5)
BUCKET_BITS = 17
DIMENSIONS = 8
# Passes over the sample: first every passage has its text's label, then only the most toxic one.
WARM_PASSES, PASSES = 40, 160
RATE, PENALTY = 0.05, 1e-5


def _subwords(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the chosen words' n-grams, word by word, and how many each word has."""
    size = words.end[chosen] - words.start[chosen]
    begins = np.cumsum(size + 2) - (size + 2)
    of = np.repeat(np.arange(len(chosen)), size + 2)
    at = np.arange(len(of)) - begins[of]
    # Byte values 0 and 1 stand for a word's beginning and end.
    inner = (at > 0) & (at <= size[of])
    data = np.where(at == 0, 0, 1).astype(np.uint8)
    data[inner] = words.data[(words.start[chosen][of] + at - 1)[inner]]
    values, left = BYTE_VALUES[data], size[of] + 2 - at
    starts = [np.flatnonzero(left >= n) for n in NGRAM_BYTES]
    ends = [s + n for s, n in zip(starts, NGRAM_BYTES)]
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(of[starts], kind="stable")
    buckets = run_hashes(values, starts, ends) >> np.uint64(64 - BUCKET_BITS)
    return buckets[order].astype(np.int64), np.bincount(of[starts], minlength=len(chosen))


class Passages:
    """Texts as passages of words, and words as buckets of subwords."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, ALPHANUMERIC, LOWER)
        _, chosen, self.word = np.unique(words.hash, return_index=True, return_inverse=True)
        self.subword, self.subwords = _subwords(words, chosen)
        # A text without words is one passage without words.
        counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
        self.first = np.cumsum(counts) - counts
        self.text = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(words)) - words.bounds[:-1][words.text]
        self.passage = self.first[words.text] + place // PASSAGE_WORDS
        self.words = np.maximum(1, np.bincount(self.passage, minlength=len(self.text)))

    def spread(self, weights: np.ndarray) -> np.ndarray:
        """Each passage's average over its words of the average weight of their subwords."""
        edges = np.cumsum(self.subwords) - self.subwords
        word = np.add.reduceat(weights[self.subword], edges) / self.subwords if len(edges) else np.zeros(0)
        return np.bincount(self.passage, word[self.word], len(self.text)) / self.words

    def gather(self, errors: np.ndarray) -> np.ndarray:
        """The reverse of ``spread``: what each bucket has contributed to the passages' errors."""
        word = np.bincount(self.word, (errors / self.words)[self.passage], len(self.subwords)) / self.subwords
        return np.bincount(self.subword, np.repeat(word, self.subwords), 1 << BUCKET_BITS)


def _adam(value: np.ndarray, gradient: np.ndarray, memory: list, step: int) -> None:
    """One step of gradient descent with running means of the gradient and its square."""
    mean, square = memory
    mean += 0.1 * (gradient - mean)
    square += 0.01 * (gradient**2 - square)
    value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fits vectors and softmax; returns each bucket's log-odds of class 1 and their offset.

    The softmax over two classes is linear in the averaged vectors, so vectors and softmax
    combine into one number per bucket for scoring.
    """
    random = np.random.default_rng(seed)
    rate = (labels.sum() + 0.5) / (len(labels) + 10)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.array([0.0, np.log(rate / (1 - rate))])
    if len(set(labels.tolist())) < 2:
        return np.zeros(1 << BUCKET_BITS), float(bias[1])
    passages, memory = Passages(texts), [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, bias)]
    target = labels[passages.text]
    for step in range(1, WARM_PASSES + PASSES + 1):
        odds = passages.spread(vectors @ (softmax[:, 1] - softmax[:, 0])) + bias[1] - bias[0]
        errors = 1 / (1 + np.exp(-odds)) - target
        if step > WARM_PASSES:
            most = np.maximum.reduceat(odds, passages.first)[passages.text]
            errors[odds < most] = 0
        errors /= len(labels)
        share = passages.gather(errors)
        toward = vectors.T @ share
        total = errors.sum()
        _adam(vectors, np.outer(share, softmax[:, 1] - softmax[:, 0]) + PENALTY * vectors, memory[0], step)
        _adam(softmax, np.stack([-toward, toward], axis=1), memory[1], step)
        _adam(bias, np.array([-total, total]), memory[2], step)
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def _scorer(model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for block in text_blocks(batches):
            passages = Passages(block.column("text"))
            odds = np.maximum.reduceat(passages.spread(weights) + bias, passages.first)
            scores = pa.array(1 / (1 + np.exp(-odds)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), scores], names=["doc_id", "score"])

    return score


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic, for every row of ``docs``.

    ``labelled`` holds ``text`` and ``label`` (0 or 1) of a bounded sample; it is collected.
    A null or empty text scores as a text without any telling word.  If the sample lacks one
    of the classes, all texts get the same score.
    """
    sample = labelled.select("text", "label").toPandas()
    model = train(pa.array(sample["text"], pa.string()), sample["label"].to_numpy(float))
    model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scorer(model), "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ids."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = labelled_sample(docs, read_table(spark, root, "labels"), "toxic", TRAINING_DOCUMENTS, ~held_out)
    return toxicity_scores(docs, labelled).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
