"""Document quality from two co-trained classifiers.

One classifier sees the content of a text (its byte trigrams), the other what is known about
the page (language, source, length and layout).  Both start from labelled documents.  Over a
few rounds each labels all the unlabelled documents that it is sure of, and the other learns
from the sums of their features, which are added up where the documents are.  Each view is then calibrated on labelled documents kept aside, and a document's score
combines both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.training_rows import labelled_sample
from earshot.llm.words import NOT_SPACE, Words, mix, text_blocks, utf8
from earshot.sources.tables import read_table

# Labelled documents that the classifiers are fitted on; all others count as unlabelled.
LABELLED_DOCUMENTS = 3_000
ROUNDS = 3
# Unlabelled documents are summed up by class and by kind, a hash of language and source.
KINDS = 8
# Sums are sent in slices of so many features.
SLICE = 1 << 12
# A view passes on the documents that it gives at least this probability of one class.
CONFIDENT = 0.95
# Documents with a lower probability of being good are rejected.
THRESHOLD = 0.5

_TRIGRAM_BITS = 15
_PLACES = 64
_LAYOUT = 9
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]=_~^\\"))
_FACTORS = np.array([1, 2_654_435, 40_503_121], np.int64)


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at every byte, and the texts' bounds; a text's last two look around."""
    data, bounds = utf8(column)
    wide = np.append(data, np.zeros(2, np.uint8)).astype(np.int64) + 1
    mixed = wide[:-2] * _FACTORS[0] + wide[1:-1] * _FACTORS[1] + wide[2:] * _FACTORS[2]
    return (mixed * 0x9E3779B1 >> 20) & ((1 << _TRIGRAM_BITS) - 1), bounds


def _page(block: pa.RecordBatch) -> np.ndarray:
    """Numbers that describe each page: length and layout, then its language and source as marks."""
    words = Words(block.column("text"))
    data, bounds = words.data, words.text_bounds

    def share(inside: np.ndarray) -> np.ndarray:
        total = np.zeros(len(inside) + 1, np.int64)
        np.cumsum(inside, out=total[1:])
        return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(1, np.diff(bounds))

    text = words.text
    # A word's hash mixed with its text's number: equal only for repeats inside one text.
    _, first = np.unique(words.hash ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    distinct = np.bincount(text[first], minlength=len(block))
    counts = np.maximum(1, words.counts)
    columns = [
        np.ones(len(block)),
        np.log1p(words.counts) / 5,
        distinct / counts,
        share(data == 0x0A) * 20,
        share((data >= 0x41) & (data <= 0x5A)) * 3,
        share((data >= 0x30) & (data <= 0x39)) * 3,
        share(_SYMBOLS[data]) * 5,
        share(data == 0x21) * 5,
        share(NOT_SPACE[data]) * np.diff(bounds) / counts / 10,
    ]
    marks = np.zeros((len(block), 2 * _PLACES))
    for i, name in enumerate(("lang", "source")):
        code = block.column(name).to_numpy(zero_copy_only=False)
        marks[np.arange(len(block)), i * _PLACES + code] = 0.3
    return np.column_stack([*columns, marks])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both views of the labelled documents, small enough to be gathered."""
    for block in text_blocks(batches):
        buckets, bounds = _trigrams(block.column("text"))
        found = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id"),
                block.column("label"),
                pa.array([ids.astype(np.int32) for ids, _ in found], pa.list_(pa.int32())),
                pa.array([(n / max(1, n.sum())).astype(np.float32) for _, n in found], pa.list_(pa.float32())),
                pa.array(list(_page(block)), pa.list_(pa.float64())),
            ],
            names=["doc_id", "label", "trigrams", "shares", "page"],
        )


class _View:
    """Logistic regression on sparse rows."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], width: int):
        self.width, self.size = width, len(rows)
        self.row = np.repeat(np.arange(len(rows)), [len(ids) for ids, _ in rows])
        self.column = np.concatenate([ids for ids, _ in rows]).astype(np.int64)
        self.value = np.concatenate([values for _, values in rows])
        self.weights, self.offset = np.zeros(width), 0.0

    def odds(self) -> np.ndarray:
        return np.bincount(self.row, self.weights[self.column] * self.value, self.size) + self.offset

    def fit(self, labels: np.ndarray, counted: np.ndarray, steps: int = 150, rate: float = 0.3, penalty: float = 1e-6) -> None:
        """Descends with a step size per weight; ``counted`` tells which rows have a label."""
        square, bias_square = np.full(self.width, 1e-10), 1e-10
        for _ in range(steps):
            error = (1 / (1 + np.exp(-self.odds())) - labels) * counted / counted.sum()
            gradient = np.bincount(self.column, error[self.row] * self.value, self.width) + penalty * self.weights
            square += gradient**2
            bias_square += error.sum() ** 2
            self.weights -= rate * gradient / np.sqrt(square)
            self.offset -= rate * error.sum() / np.sqrt(bias_square)


def _calibrate(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make the log-odds fit how often the label is 1."""
    view = _View([(np.zeros(1), np.array([x])) for x in odds / 10], 1)
    view.fit(labels, np.ones(len(labels)), steps=300)
    return float(view.weights[0]) / 10, view.offset


def _odds(block: pa.RecordBatch, content: tuple, page: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Trigram buckets, the texts' bounds and lengths, page data, and the log-odds of both views."""
    buckets, bounds = _trigrams(block.column("text"))
    total = np.append(0, np.cumsum(content[0][buckets]))
    lengths, data = np.maximum(1, np.diff(bounds)), _page(block)
    return buckets, bounds, lengths, data, [(total[bounds[1:]] - total[bounds[:-1]]) / lengths + content[1], data @ page[0] + page[1]]


def _teacher(shared) -> Callable:
    """Sums the features of the unlabelled documents that the other view is sure of."""

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, page, fitted = shared.value
        width, groups = 1 << _TRIGRAM_BITS, 2 * KINDS
        sums = [np.zeros((groups, width)), np.zeros((groups, _LAYOUT + 2 * _PLACES))]
        counts = np.zeros((2, groups), np.int64)
        for block in text_blocks(batches):
            buckets, bounds, lengths, data, odds = _odds(block, content, page)
            free = ~pc.fill_null(pc.is_in(block.column("doc_id"), fitted), False).to_numpy(zero_copy_only=False)
            kind = (block.column("lang").to_numpy() * 31 + block.column("source").to_numpy()) % KINDS
            for view, other in enumerate(reversed(odds)):
                sure = free & (np.abs(other) >= np.log(CONFIDENT / (1 - CONFIDENT)))
                group = kind + KINDS * (other > 0)
                counts[view] += np.bincount(group[sure], minlength=groups)
                if view:
                    np.add.at(sums[1], group[sure], data[sure])
                else:
                    sizes = np.diff(bounds)
                    inside = np.repeat(sure, sizes)
                    cells = np.repeat(group * width, sizes)[inside] + buckets[inside]
                    sums[0] += np.bincount(cells, np.repeat(1 / lengths, sizes)[inside], groups * width).reshape(groups, width)
        for view, group in zip(*np.nonzero(counts)):
            values = sums[view][group].astype(np.float32)
            parts = [values[at : at + SLICE] for at in range(0, len(values), SLICE)]
            yield pa.RecordBatch.from_pydict(
                {
                    "view": pa.array([view] * len(parts), pa.int32()),
                    "group": pa.array([group] * len(parts), pa.int32()),
                    "slice": pa.array(range(len(parts)), pa.int32()),
                    "n": pa.array([counts[view, group]] * len(parts), pa.int64()),
                    "total": pa.array(parts, pa.list_(pa.float32())),
                }
            )

    return teach


def _add_up(rows: pa.Table) -> pa.Table:
    """One row with the sums of rows of equal ``view``, ``group`` and ``slice``."""
    totals = rows["total"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).sum(axis=0, dtype=float)
    first = rows.select(["view", "group", "slice"]).slice(0, 1)
    first = first.append_column("n", pa.array([pc.sum(rows["n"]).as_py()], pa.int64()))
    return first.append_column("total", pa.array([totals.astype(np.float32)], pa.list_(pa.float32())))


def _exchange(texts: DataFrame, views: list[_View], fitted: pa.Array) -> list[list[tuple[int, int, np.ndarray]]]:
    """For each view the classes, numbers and mean features of what the other one is sure of."""
    shared = texts.sparkSession.sparkContext.broadcast((*((v.weights, v.offset) for v in views), fitted))
    schema = "view int, group int, slice int, n long, total array<float>"
    sums = texts.mapInArrow(_teacher(shared), schema).groupBy("view", "group", "slice").applyInArrow(_add_up, schema)
    sums = sums.toArrow().to_pandas().sort_values(["view", "group", "slice"])
    found: list[list[tuple[int, int, np.ndarray]]] = [[], []]
    for (view, group), rows in sums.groupby(["view", "group"]):
        n = int(rows["n"].iloc[0])
        found[view].append((int(group >= KINDS), n, np.concatenate(rows["total"].tolist()).astype(float) / n))
    return found


def co_train(labels: np.ndarray, content: list, page: np.ndarray, exchange: Callable) -> list[tuple[np.ndarray, float, float, float]]:
    """Fits both views on labelled rows and on what ``exchange`` makes of the unlabelled ones.

    ``exchange`` takes both views and returns for each the classes, numbers and mean features of
    groups of documents.  All groups together weigh as much as that many labelled rows, but no
    more than all labelled rows do, so that guesses never outweigh what is known.  Returns for
    each view its weights and offset and the slope and offset of its calibration.
    """
    rows = [content, [(np.arange(page.shape[1]), x) for x in page]]
    views = [_View(rows[0], 1 << _TRIGRAM_BITS), _View(rows[1], page.shape[1])]
    taught = np.arange(len(labels)) % 5 != 0
    for view in views:
        view.fit(labels, taught.astype(float))
    for _ in range(ROUNDS):
        for i, groups in enumerate(exchange(views)):
            means = [(np.flatnonzero(mean), mean[np.flatnonzero(mean)]) for _, _, mean in groups]
            sizes = np.array([n for _, n, _ in groups], float)
            sizes *= min(1, taught.sum() / max(1, sizes.sum()))
            view = _View([*rows[i], *means], views[i].width)
            view.weights, view.offset = views[i].weights, views[i].offset
            view.fit(np.append(labels, [label for label, _, _ in groups]), np.append(taught, sizes))
            views[i] = view
    aside = np.flatnonzero(~taught)
    return [(v.weights, v.offset, *_calibrate(v.odds()[aside], labels[aside])) for v in views]


def _chances(block: pa.RecordBatch, model: list) -> list[np.ndarray]:
    """Probability of being good by content, by page data and by both."""
    content, page = model
    *_, odds = _odds(block, content, page)
    odds = [x * slope + offset for x, (*_, slope, offset) in zip(odds, (content, page))]
    return [1 / (1 + np.exp(-x)) for x in (*odds, (odds[0] + odds[1]) / 2)]


def _scorer(shared) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *map(pa.array, _chances(block, shared.value))],
                names=["doc_id", "content_score", "page_score", "score"],
            )

    return score


def _sieve(shared) -> Callable:
    """Passes on the rows that are not more likely bad than good."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("row")
                scored = pa.RecordBatch.from_arrays(
                    [rows.field("text"), batch.column("lang"), batch.column("source")], names=["text", "lang", "source"]
                )
                scores = np.concatenate([_chances(block, shared.value)[-1] for block in text_blocks([scored])])
                yield pa.RecordBatch.from_struct_array(rows).filter(pa.array(scores >= THRESHOLD))

    return keep


def _marks() -> list:
    """Codes of the two columns that tell where a page comes from."""
    return [F.pmod(F.xxhash64(c), F.lit(_PLACES)).cast("int").alias(c) for c in ("lang", "source")]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *_marks())


def _trained(texts: DataFrame, labels: DataFrame) -> list | None:
    """Both calibrated classifiers, or none when labels of a class are missing."""
    labelled = labelled_sample(texts, labels, "quality", LABELLED_DOCUMENTS)
    schema = "doc_id long, label int, trigrams array<int>, shares array<float>, page array<double>"
    rows = labelled.mapInArrow(_features, schema).toArrow()
    fitted, rows = rows["doc_id"].combine_chunks(), rows.to_pandas()
    marks = rows["label"].to_numpy(float)
    if len(set(marks)) < 2:
        return None
    content = list(zip(rows["trigrams"], rows["shares"]))
    return co_train(marks, content, np.stack(rows["page"].to_numpy()), lambda views: _exchange(texts, views, fitted))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is good.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and
    ``quality`` (1: good).  Returns ``doc_id``, the score of either view and the combined
    ``score``, one row per row of ``docs``.  Null fields count as a language or source of their
    own, a null text as an empty one.  Without labels of both classes nothing can be learnt and
    all scores are 1.
    """
    texts = _texts(docs)
    model = _trained(texts, labels)
    if model is None:
        return texts.select("doc_id", *(F.lit(1.0).alias(c) for c in ("content_score", "page_score", "score")))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_scorer(shared), "doc_id long, content_score double, page_score double, score double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_scores`` doesn't find more likely bad than good.

    Documents are scored and sorted out in the same pass; all their columns stay as they are.
    """
    model = _trained(_texts(docs), labels)
    if model is None:
        return docs
    rows = docs.select(F.struct("*").alias("row"), *_marks())
    return rows.mapInArrow(_sieve(docs.sparkSession.sparkContext.broadcast(model)), docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of every document and whether it is kept."""
    scores = quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scores.withColumn("kept", F.col("score") >= THRESHOLD)
