"""Rules that reject texts whose make-up is unlike that of their language.

Every text has two histograms: classes of characters, and occurrences of the most common
words of several languages beside all other words.  Summed over the other texts of a
language that are long enough and not repetitive, they are its reference.  A text is rejected
when its Jensen-Shannon distance to the reference is too large, provided that both are long
enough for the histogram to mean something.  Everything is a DataFrame expression; texts are
read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.sources.storage import ensure_checkpoint_dir
from earshot.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
DIGITS = "0123456789"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Common words of English, French, German and Spanish prose.
COMMON_WORDS = "the of and to in le la les et des der die und das von el y los se que".split()

# Greatest distance, from 0 (same shares) to 1 (nothing in common), and the least number of
# characters or words to judge by.
MOST_CHARACTER_DISTANCE, LEAST_CHARACTERS = 0.25, 200
MOST_WORD_DISTANCE, LEAST_JUDGED_WORDS = 0.17, 75

# A language with less other text than this, in characters or words, has no reference.
LEAST_REFERENCE_CHARACTERS, LEAST_REFERENCE_WORDS = 5_000, 1_000

# Texts with fewer words, or with a larger share of words in repeated three-word runs, fail.
LEAST_WORDS, MOST_REPEATED = 50, 0.5


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _covered(places: Column) -> Column:
    """How many words the three-word runs that begin at these places cover."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(sofar: Column, at: Column) -> Column:
        new = at + 3 - F.greatest(at, sofar["end"])
        return F.struct((at + 3).alias("end"), (sofar["n"] + new).alias("n"))

    return F.aggregate(F.sort_array(places), start, add, lambda sofar: sofar["n"])


def _distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms, with logarithms to base 2."""

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda a, b: a + b)

    def shares(x: Column) -> Column:
        return F.transform(x, lambda n: n / total(x))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares(counts), shares(reference), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), total(terms) / 2))


def text_profiles(docs: DataFrame) -> DataFrame:
    """Counts and histograms of each text.

    Returns ``doc_id``, ``lang``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    three-word runs that occur twice or more), and the histograms ``characters`` and ``common``
    (the common words in order, then all other words).  A null text counts as empty; texts whose
    language is null or empty count as one language.
    """
    text, words, runs = F.col("text"), F.col("words"), F.col("runs")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != "")
    profiles = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )
    # What is left of the text after taking out one class of characters after another.
    for name, before, characters in (("inked", "text", SPACES), ("plain", "inked", SYMBOLS), ("rest", "plain", DIGITS + CAPITALS)):
        profiles = profiles.withColumn(name, _without(F.col(before), characters))
    profiles = profiles.select(
        "doc_id",
        "lang",
        F.length("inked").cast("long").alias("word_chars"),
        (F.length("inked") - F.length("plain")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.array(
            F.length("text") - F.length("inked"),
            F.length("inked") - F.length("plain"),
            F.length("plain") - F.length("rest"),
            F.length("rest"),
        ).alias("characters"),
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
    )
    every_run = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    known = F.array(*map(F.lit, COMMON_WORDS))
    longest = max(map(len, COMMON_WORDS))
    profiles = profiles.withColumns(
        {
            "runs": F.when(F.size(words) >= 3, every_run),
            "hits": F.filter(words, lambda w: (F.length(w) <= longest) & F.array_contains(known, w)),
        }
    )
    # Only texts with a repeated run need to know where it stands.
    placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
    profiles = profiles.withColumn("sorted", F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(placed)))

    def repeated(x: Column, i: Column) -> Column:
        before, after = F.get("sorted", i - 1)["run"], F.get("sorted", i + 1)["run"]
        return before.eqNullSafe(x["run"]) | after.eqNullSafe(x["run"])

    places = F.transform(F.filter("sorted", repeated), lambda x: x["at"])
    return profiles.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.coalesce(_covered(places), F.lit(0)).alias("n_repeat_words"),
        "characters",
        F.array(
            *(F.size("hits") - F.size(F.array_remove("hits", word)) for word in COMMON_WORDS),
            F.size("words") - F.size("hits"),
        ).alias("common"),
    )


def judge_texts(docs: DataFrame) -> DataFrame:
    """The counts of ``text_profiles`` with the verdict on each text.

    Adds ``base_failed`` (too few words or too much repetition), ``character_distance`` and
    ``word_distance`` and ``kept``.  A distance is null, and rejects nothing, where the text is
    too short to tell or the rest of its language too small to be a reference.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    profiles = text_profiles(docs).withColumn("base_failed", failed).checkpoint()
    sums = {"characters": 4, "common": len(COMMON_WORDS) + 1}
    totals = profiles.groupBy("lang").agg(
        *(F.sum(F.when(~F.col("base_failed"), F.col(c)[i]).otherwise(0)).alias(f"{c}_{i}") for c, n in sums.items() for i in range(n))
    )
    # One language may hold most documents, so each reference stands for many join keys.
    reference = totals.select(
        "lang",
        *(F.array(*(f"{c}_{i}" for i in range(n))).alias(f"usual_{c}") for c, n in sums.items()),
        F.explode(F.sequence(F.lit(0), F.lit(999))).alias("slot"),
    )
    judged = profiles.withColumn("slot", F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(1000)).cast("int")).join(reference, ["lang", "slot"])

    def size(histogram: Column) -> Column:
        return F.aggregate(histogram, F.lit(0).cast("long"), lambda a, b: a + b)

    def distance(name: str, least: int, least_reference: int) -> Column:
        # No text is part of what it is compared with.
        others = F.zip_with(f"usual_{name}", name, lambda all_, own: all_ - F.when(F.col("base_failed"), 0).otherwise(own))
        enough = (size(F.col(name)) >= least) & (size(others) >= least_reference)
        return F.when(enough, _distance(F.col(name), others))

    judged = judged.withColumns(
        {
            "character_distance": distance("characters", LEAST_CHARACTERS, LEAST_REFERENCE_CHARACTERS),
            "word_distance": distance("common", LEAST_JUDGED_WORDS, LEAST_REFERENCE_WORDS),
        }
    )
    unlike = (F.col("character_distance") > MOST_CHARACTER_DISTANCE) | (F.col("word_distance") > MOST_WORD_DISTANCE)
    kept = ~F.col("base_failed") & ~F.coalesce(unlike, F.lit(False))
    return judged.withColumn("kept", kept).drop("slot", "usual_characters", "usual_common")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances and verdict for every document."""
    return judge_texts(read_table(spark, root, "documents")).drop("lang", "characters", "common").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"
    )
