"""Column expressions shared by the operators."""

from earshot.functions.columns import (
    keyed_draw,
    strip_quotes,
    trim_trailing_space,
    ratio,
    ranked_ids,
    top_k_ids,
    predict_at,
    positive_probability,
    ideal_dcg,
    row_fingerprint,
)

__all__ = [
    "keyed_draw",
    "strip_quotes",
    "trim_trailing_space",
    "ratio",
    "ranked_ids",
    "top_k_ids",
    "predict_at",
    "positive_probability",
    "ideal_dcg",
    "row_fingerprint",
]
