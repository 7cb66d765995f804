"""Log-probabilities of texts under a log-bilinear language model.

A token is an ASCII-lower-cased word or the end of a text.  Frequent tokens are items of their
own, and more of them the larger the corpus is; all others share 64 items by their last two
bytes.  Items, ordered by frequency, fall into equal classes, about as many as each has
members.  The vectors of the last tokens, weighted by position, add up to a prediction; its
products with the classes' vectors give the odds of the next class, those with its members'
vectors the odds within it.  A token's probability is that of its item times its smoothed share
of the item's tokens.

Training texts are dealt into groups by a hash, and each group trains a model from the same
start with noise-contrastive estimation, taking its texts in the order of their hashes, so the
result does not depend on how Spark partitions them.  The models are averaged by token count.
Scoring normalises both odds with one matrix product each.  Counts of tokens above a
millionth of the corpus go to all tasks; those of the others are joined to the tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import LOWER, NOT_SPACE, Words, text_blocks
from earshot.sources.storage import ensure_checkpoint_dir
from earshot.sources.tables import read_table

ENDINGS = 64
# A token has vectors of its own if its share of all N tokens is at least 1 / (OWN_VECTORS *
# cube root of N), so at most that many do.
OWN_VECTORS = 300
# Tokens with at least this share of the corpus have their counts sent to all tasks.
SHARED = 1e-6
# Training groups: N^(2/3) / GROUPING, so that all their models take a steady share of the input.
GROUPING = 20_000
# Each vector's last number is its bias: that of a prediction is always 1.
DIMENSIONS, CONTEXT, REACH = 16, 4, 32
WIDTH = DIMENSIONS + 1
CLASS_NOISE, ITEM_NOISE, BATCH, RATE = 24, 8, 2_048, 0.1
# Tokens that a group learns from between two looks at its contexts.
LEARNT = 1 << 16
# Multiplications in one matrix product.  Larger ones would start threads that wait for each other,
# as Spark's tasks already keep all cores busy.
PRODUCT = 1 << 18

# Hash that stands for the end of a text.
END = 1


def _tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all tokens, and the places where texts begin."""
    words = Words(block.column("text"), NOT_SPACE, LOWER)
    ends = words.bounds[1:]
    last = words.data[words.end - 1].astype(np.int64)
    before = np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0)
    endings = (last * 31 + before) % ENDINGS
    return (
        np.insert(words.hash.view(np.int64), ends, END),
        np.insert(endings, ends, 0),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        hashes, endings, _ = _tokens(block)
        token, first, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(endings[first]), pa.array(n)], names=["token", "ending", "n"])


@dataclass
class Counts:
    """Counts of the frequent tokens, sorted by hash, and the items of all tokens.

    ``own`` is a token's own item or -1; ``shared`` has the items of all other tokens by ending.
    ``totals`` has the smoothed count of each item, highest first, and ``inside`` the logarithm
    of what a token's own smoothed count is divided by (0 for tokens with an item of their own).
    """

    token: np.ndarray
    count: np.ndarray
    own: np.ndarray
    shared: np.ndarray
    totals: np.ndarray
    inside: np.ndarray

    @classmethod
    def of(cls, token: np.ndarray, count: np.ndarray, frequent: np.ndarray, rest: np.ndarray) -> Counts:
        """``frequent`` marks tokens with an own item; ``rest`` has the totals of the shared items."""
        order = np.argsort(token)
        token, count, frequent = token[order], count[order], frequent[order]
        mine = np.flatnonzero(frequent)
        totals = np.append(count[mine] + 0.0, rest)
        # Equal totals keep the order of the hashes.
        ranked = np.argsort(-totals, kind="stable")
        item = np.empty(len(totals), np.int64)
        item[ranked] = np.arange(len(totals))
        own = np.full(len(token), -1)
        own[mine] = item[: len(mine)]
        inside = np.zeros(len(totals))
        inside[item[len(mine) :]] = np.log10(rest)
        return cls(token, count, own, item[len(mine) :], totals[ranked], inside)

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item of each token, and its count, or -1 where only the full table has it."""
        if not len(self.token):
            return self.shared[endings], np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.token, hashes), len(self.token) - 1)
        known = self.token[at] == hashes
        own = np.where(known, self.own[at], -1)
        return np.where(own >= 0, own, self.shared[endings]), np.where(known, self.count[at], -1)


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Adds each row of ``values`` to its row of ``table``; rows may repeat."""
    cells = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), cells.ravel(), values.astype(table.dtype, copy=False).ravel())


def _matrix_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    rows = max(1, PRODUCT // right.size)
    return np.concatenate([left[at : at + rows] @ right for at in range(0, len(left), rows)])


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner product of each row with the other table's same row."""
    return np.einsum("ij,ij->i", left, right)


class Bilinear:
    """One table of vectors: items as context, items and classes as predictions, position weights."""

    def __init__(self, totals: np.ndarray):
        self.size = int(np.ceil(np.sqrt(len(totals))))
        classes = -(-len(totals) // self.size)
        items = classes * self.size
        # The last class is filled up with items that never occur.
        mass = np.full(items, 1e-9)
        mass[: len(totals)] = totals
        mass = mass.reshape(classes, self.size)
        self.share = mass.sum(axis=1) / mass.sum()
        random = np.random.default_rng(11)
        self.table = np.concatenate(
            [
                # The last input stands for the places before a text.
                random.normal(0, 0.3, (items + 1, WIDTH)),
                random.normal(0, 0.1, (items + classes, WIDTH)),
                np.full((CONTEXT + 1, WIDTH), 0.5),
            ]
        ).astype(np.float32)
        self.edges = np.cumsum([items + 1, items, classes])
        _, outputs, tops, _ = self.split(self.table)
        outputs[:, -1] = np.log(mass / mass.sum(axis=1, keepdims=True)).ravel()
        tops[:, -1] = np.log(self.share)

    def split(self, table: np.ndarray) -> list[np.ndarray]:
        """Views of the inputs, the items' and classes' outputs, and the position weights."""
        return np.split(table, self.edges)

    def context(self, items: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs for the tokens before each one, nearest first, and the mean vector further back."""
        inputs = self.split(self.table)[0]
        place = np.arange(len(items)) - np.repeat(starts[:-1], np.diff(starts))
        before = np.stack([np.where(place > j, np.roll(items, j + 1), len(inputs) - 1) for j in range(CONTEXT)])
        total = np.zeros((len(items) + 1, WIDTH))
        np.cumsum(inputs.take(items, axis=0), axis=0, out=total[1:])
        reach = np.minimum(place, REACH)
        further = total[:-1] - total.take(np.arange(len(items)) - reach, axis=0)
        further /= np.maximum(1, reach)[:, None]
        return before, further.astype(np.float32)

    def predict(self, before: np.ndarray, further: np.ndarray) -> np.ndarray:
        inputs, _, _, weights = self.split(self.table)
        guess = further * weights[CONTEXT]
        for items, weight in zip(before, weights):
            guess += inputs.take(items, axis=0) * weight
        guess[:, -1] = 1
        return guess

    def learn(self, items: np.ndarray, starts: np.ndarray, squares: np.ndarray, random: np.random.Generator) -> None:
        """One pass of noise-contrastive estimation over some texts.

        ``squares`` sums up squared gradients; steps shrink as it grows.
        """
        before, further = self.context(items, starts)
        inputs, outputs, tops, weights = self.split(self.table)
        expected = np.log(CLASS_NOISE * self.share).astype(np.float32)
        even = np.float32(np.log(ITEM_NOISE / self.size))
        gradient = np.zeros_like(self.table)
        to_inputs, to_outputs, to_tops, to_weights = self.split(gradient)
        for at in range(0, len(items), BATCH):
            # Tokens in the order of their classes, whose members are compared with each other.
            mine = at + np.argsort(items[at : at + BATCH] // self.size, kind="stable")
            seen, near, far = items[mine], before[:, mine], further.take(mine, axis=0)
            group = seen // self.size
            guess = self.predict(near, far)
            first = np.flatnonzero(np.diff(group, prepend=-1))
            times = np.diff(np.append(first, len(group)))

            # The class against classes drawn by their share.
            noise = random.choice(len(self.share), CLASS_NOISE, p=self.share)
            vectors = tops.take(group, axis=0)
            right = 1 / (1 + np.exp(_products(guess, vectors) - expected[group]))[:, None]
            wrong = -1 / (1 + np.exp(expected[noise] - _matrix_product(guess, tops[noise].T)))
            toward = right * vectors + _matrix_product(wrong, tops[noise])
            to_tops[group[first]] = np.add.reduceat(right * guess, first)
            _add_rows(to_tops, noise, _matrix_product(wrong.T, guess))

            # The item against evenly drawn members of its class.
            vectors = outputs.take(seen, axis=0)
            right = 1 / (1 + np.exp(_products(guess, vectors) - even))[:, None]
            toward += right * vectors
            _add_rows(to_outputs, seen, right * guess)
            for member in random.integers(0, self.size, ITEM_NOISE):
                others = group[first] * self.size + member
                vectors = np.repeat(outputs[others], times, axis=0)
                wrong = -1 / (1 + np.exp(even - _products(guess, vectors)))[:, None]
                toward += wrong * vectors
                to_outputs[others] += np.add.reduceat(wrong * guess, first)

            toward[:, -1] = 0
            for j, nearby in enumerate(near):
                _add_rows(to_inputs, nearby, toward * weights[j])
                to_weights[j] = np.einsum("ij,ij->j", toward, inputs.take(nearby, axis=0))
            to_weights[CONTEXT] = np.einsum("ij,ij->j", toward, far)
            moved = np.flatnonzero(gradient.any(axis=1))
            step = gradient.take(moved, axis=0) / len(seen)
            size = squares.take(moved, axis=0) + step**2
            squares[moved] = size
            self.table[moved] += RATE * step / np.sqrt(size)
            gradient[moved] = 0

    def log_probabilities(self, items: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural logarithm of each item's probability, normalised over all classes and members."""
        guess, group = self.predict(*self.context(items, starts)), items // self.size
        _, outputs, tops, _ = self.split(self.table)
        found = _log_shares(guess, tops, group)
        order = np.argsort(group, kind="stable")
        first = np.flatnonzero(np.diff(group[order], prepend=-1))
        for mine in np.split(order, first[1:]):
            start = group[mine[0]] * self.size
            found[mine] += _log_shares(guess.take(mine, axis=0), outputs[start : start + self.size], items[mine] - start)
        return found


def _log_shares(guess: np.ndarray, outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of the chosen output's share among all ``outputs`` for each prediction."""
    found = np.empty(len(chosen))
    rows = max(1, PRODUCT // outputs.size)
    for at in range(0, len(chosen), rows):
        mine = chosen[at : at + rows]
        odds = guess[at : at + rows] @ outputs.T
        odds -= odds.max(axis=1, keepdims=True)
        picked = odds[np.arange(len(mine)), mine]
        found[at : at + rows] = picked - np.log(np.exp(odds, out=odds).sum(axis=1))
    return found


def _coder(shared) -> Callable:
    """The items of each text, as 32-bit numbers."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, endings, starts = _tokens(block)
            items = shared.value.look_up(hashes, endings)[0].astype(np.int32)
            texts = [items[a:b].tobytes() for a, b in zip(starts.tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [block.column("part"), block.column("place"), pa.array(texts, pa.binary())], names=["part", "place", "items"]
            )

    return code


def _training_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Runs of texts of one group with ``LEARNT`` tokens or more, cut alike in batches of any size."""
    group, texts, size = None, [], 0
    for batch in batches:
        for part, items in zip(batch.column("part").to_pylist(), batch.column("items")):
            if texts and (part != group or size >= LEARNT):
                yield group, texts
                texts, size = [], 0
            group = part
            texts.append(np.frombuffer(items.as_buffer(), np.int32))
            size += len(texts[-1])
    if texts:
        yield group, texts


def _trainer(shared) -> Callable:
    def rows(model: Bilinear, seen: int) -> pa.RecordBatch:
        places = np.arange(len(model.table))
        values = [pa.array(column.astype(float) * seen) for column in model.table.T]
        return pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(np.full(len(places), seen)), *values],
            names=["place", "weight", *(f"v{i}" for i in range(WIDTH))],
        )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, model, seen = None, None, 0
        for part, texts in _training_runs(batches):
            if part != group:
                if model is not None:
                    yield rows(model, seen)
                group, model, seen = part, Bilinear(shared.value.totals), 0
                squares, random = np.full(model.table.shape, 1e-8, np.float32), np.random.default_rng(part)
            starts = np.append(0, np.cumsum([len(text) for text in texts]))
            model.learn(np.concatenate(texts).astype(np.int64), starts, squares, random)
            seen += int(starts[-1])
        if model is not None:
            yield rows(model, seen)

    return train


def _scorer(shared) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = shared.value
        for block in text_blocks(batches):
            hashes, endings, starts = _tokens(block)
            items, known = counts.look_up(hashes, endings)
            shares = np.where(known >= 0, np.log10(np.maximum(known, 0) + 0.5), 0)
            tokens = model.log_probabilities(items, starts) / np.log(10) - counts.inside[items]
            tokens += np.where(np.isin(items, counts.shared), shares, 0)
            text = np.repeat(np.arange(block.num_rows), np.diff(starts))
            # Tokens that need the full table, once per text, follow the texts' own rows.
            rest = np.flatnonzero(known < 0)
            order = rest[np.lexsort((hashes[rest], text[rest]))]
            new = np.flatnonzero((np.diff(hashes[order], prepend=0) != 0) | (np.diff(text[order], prepend=-1) != 0))
            times = np.diff(np.append(new, len(order)))
            rows = pa.array(np.append(np.arange(block.num_rows), text[order[new]]))
            pad = np.zeros(len(new))
            version = block.column("version")
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").take(rows),
                    version.take(rows),
                    pa.array(np.append(version.to_numpy(), hashes[order[new]])),
                    pa.array(np.append(np.zeros(block.num_rows, np.int64), times)),
                    pa.array(np.append(np.diff(starts), pad.astype(np.int64))),
                    pa.array(np.append(np.add.reduceat((known > 0).astype(np.int64), starts[:-1]), pad.astype(np.int64))),
                    pa.array(np.append(np.add.reduceat(shares, starts[:-1]), pad)),
                    pa.array(np.append(np.add.reduceat(tokens, starts[:-1]), pad)),
                ],
                names=["doc_id", "version", "token", "times", "n_tokens", "n_known", "shares", "model"],
            )

    return score


def _train(training: DataFrame, known: Counts, total: int) -> Bilinear:
    """The average of the models of all groups of ``training`` texts."""
    spark = training.sparkSession
    groups = int(total ** (2 / 3) / GROUPING) + 1
    place = F.xxhash64(*training.columns)
    dealt = training.select("text", place.alias("place"), F.pmod(place, F.lit(groups)).cast("int").alias("part"))
    coded = dealt.mapInArrow(_coder(spark.sparkContext.broadcast(known)), "part int, place long, items binary")
    values = [f"v{i}" for i in range(WIDTH)]
    models = (
        coded.repartitionById(groups, "part")
        .sortWithinPartitions("part", "place")
        .mapInArrow(
            _trainer(spark.sparkContext.broadcast(known)),
            "place long, weight long, " + ", ".join(f"{v} double" for v in values),
        )
    )
    mean = models.groupBy("place").agg(*((F.sum(v) / F.sum("weight")).alias(v) for v in values)).toArrow()
    model = Bilinear(known.totals)
    if len(mean):
        model.table[mean["place"].to_numpy()] = np.stack([mean[v].to_numpy() for v in values], axis=1)
    return model


def text_scores(docs: DataFrame, training: DataFrame, own_vectors: int = OWN_VECTORS) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` under models learnt from ``training``.

    Returns one row per row of ``docs``: ``doc_id``, ``version`` (hash of the text),
    ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``, ``base_score``
    (smoothed single-token frequencies) and ``score`` (the log-bilinear model).  White space
    separates words; a null text counts as empty and has the end token alone.  ``training`` has
    ``text`` and may have ``doc_id``, which deals copies of a text over all training groups.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    version = F.coalesce(F.xxhash64("text"), F.lit(0)).alias("version")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), version, F.coalesce("text", F.lit("")).alias("text"))
    ids = [c for c in training.columns if c == "doc_id"]
    learnt = training.select(*ids, F.coalesce("text", F.lit("")).alias("text"))

    counts = learnt.select("text").mapInArrow(_count, "token long, ending long, n long")
    counts = counts.groupBy("token", "ending").agg(F.sum("n").alias("n")).checkpoint()
    types, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    least = total ** (2 / 3) / own_vectors
    # At most 1 / SHARED tokens, or own_vectors * cube root of all tokens, can be so frequent.
    top = counts.where(F.col("n") >= min(least, SHARED * total)).select("token", "n").toArrow()
    # Each shared item keeps half a count for every token in it and for one that training lacks.
    rest = np.full(ENDINGS, 0.5)
    for ending, n, kinds in counts.where(F.col("n") < least).groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        rest[ending] = n + 0.5 * (kinds + 1)
    token, n = (top[c].to_numpy().astype(np.int64) for c in ("token", "n"))
    known = Counts.of(token, n, n >= least, rest)
    model = _train(learnt, known, total)

    scored = texts.mapInArrow(
        _scorer(spark.sparkContext.broadcast((known, model))),
        "doc_id long, version long, token long, times long, n_tokens long, n_known long, shares double, model double",
    )
    more = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    sums = scored.join(counts.select("token", "n"), "token", "left").groupBy("doc_id", "version").agg(
        F.sum(F.when(F.col("n_tokens") > 0, 1)).alias("rows"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("shares") + more).alias("shares"),
        F.sum(F.col("model") + more).alias("model"),
    )
    # Rows with equal id and text were added up; each gets its part back.
    sums = sums.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return sums.select(
        "doc_id",
        "version",
        (F.col("n_tokens") / F.col("rows")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("rows")).cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        ((F.col("shares") - F.col("n_tokens") * float(np.log10(total + 0.5 * (types + 1)))) / F.col("rows")).alias("base_score"),
        (F.col("model") / F.col("rows")).alias("score"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learnt from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = text_scores(docs, docs.where(~held_out)).drop("version")
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
