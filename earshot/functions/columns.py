"""Native column expressions.

Everything here builds Catalyst expressions, so it stays inside whole-stage
code generation; none of it runs Python per row.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_draw(seed, *keys) -> Column:
    """A repeatable value in [0, 1) per row, derived from the row's key.

    The first eight hex digits of ``md5("<seed>:<k1>:<k2>...")`` read as an
    integer and divided by 2^32.  Rows with equal keys get equal draws, and the
    value does not depend on partitioning or row order, unlike ``rand()``.
    Each operator passes its own ``seed`` (often ``"<seed>:<purpose>"``) so
    draws of different steps are independent.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def row_fingerprint(cols) -> Column:
    """A string key for a whole row, used to draw per row when no id is unique.

    Nulls and NaN render distinctly, so equal rows (null equal to null) share it.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("␀")) for c in cols]
    return F.concat_ws("␟", *parts)


def strip_quotes(c) -> Column:
    """Removes every single quote, as in ``'TR...'`` track references."""
    return F.regexp_replace(_col(c), "'", "")


def trim_trailing_space(c) -> Column:
    """Removes trailing white space, carriage returns included."""
    return F.regexp_replace(_col(c), r"\s+$", "")


def ratio(num, den) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ranked_ids(pairs, id_field: str = "id", score_field: str = "score") -> Column:
    """Ids of an ``array<struct<id, score>>`` by descending score, ties by id."""
    keyed = F.transform(
        _col(pairs),
        lambda p: F.struct((-p[score_field]).alias("neg"), p[id_field].alias("id")),
    )
    return F.transform(F.array_sort(keyed), lambda p: p["id"])


def top_k_ids(pairs, k: int = 10, id_field: str = "id", score_field: str = "score") -> Column:
    """The first ``k`` ids of :func:`ranked_ids`."""
    return F.slice(ranked_ids(pairs, id_field, score_field), 1, k)


def positive_probability(probability_col="probability") -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return F.get(vector_to_array(_col(probability_col)), 1)


def predict_at(probability, threshold: float) -> Column:
    """1 when the positive-class probability is strictly above ``threshold``."""
    return (_col(probability) > F.lit(threshold)).cast("int")


def ideal_dcg(n, k: int) -> Column:
    """``sum(1 / log2(i + 1))`` for ``i = 1 .. min(n, k)``; 0 when ``n`` is 0."""
    top = F.least(_col(n).cast("int"), F.lit(k))
    return F.when(top <= 0, F.lit(0.0)).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), top),
            F.lit(0.0),
            lambda acc, i: acc + F.lit(1.0) / F.log2(i + F.lit(1)),
        )
    )
