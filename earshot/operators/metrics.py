"""Classification, regression and ranking metrics over prediction columns.

They take plain columns, not models, so the same code scores MLlib output and
deterministic stand-in scores.  Each report is one aggregate (or a few small
ones); nothing is collected row by row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import ideal_dcg, ratio
from earshot.operators.ordering import running_totals


def binary_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts of the confusion matrix with precision, recall and accuracy, in one aggregate.

    Undefined ratios (nothing predicted positive, no positives, no rows) are null.
    """
    y, p = F.col(label) == 1, F.col(prediction) == 1
    counts = pred.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(y).alias("actual_pos"),
        F.count_if(~y).alias("actual_neg"),
        F.count_if(p).alias("pred_pos"),
        F.count_if(~p).alias("pred_neg"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )
    return counts.select(
        *[F.col(c).cast("bigint") for c in counts.columns],
        ratio("tp", "pred_pos").alias("precision"),
        ratio("tp", "actual_pos").alias("recall"),
        ratio(F.col("tp") + F.col("tn"), "total").alias("accuracy"),
    )


def auroc(pred: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve, ties counting half, with the class counts.

    Rows are reduced to (score, positives, negatives); cumulative negatives
    below each score come from ``running_totals``, which spreads the ordered
    scores over many tasks.  The score groups are persisted while the few
    small jobs run, and the one-row result is returned.  Null when either
    class is empty.
    """
    by_score = (
        pred.groupBy(F.col(score).alias("_s"))
        .agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        cum = running_totals(by_score, "_s", ["_neg"])
        below = F.col("_neg_cum") - F.col("_neg")
        r = cum.agg(
            F.sum("_pos").alias("positives"),
            F.sum("_neg").alias("negatives"),
            F.sum(F.col("_pos") * (below + F.col("_neg") / 2.0)).alias("_area"),
        ).first()
    finally:
        by_score.unpersist()
    pos, neg = int(r["positives"] or 0), int(r["negatives"] or 0)
    value = r["_area"] / (float(pos) * float(neg)) if pos and neg else None
    return pred.sparkSession.createDataFrame(
        [(pos, neg, value)], "positives bigint, negatives bigint, auroc double"
    )


def confusion_matrix(pred: DataFrame, classes: int, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts for every (actual, predicted) pair of codes 0..classes-1, zeros included.

    Counting is one aggregate; the class grid is a generated range of
    ``classes ** 2`` rows, bounded by the number of classes.
    """
    spark = pred.sparkSession
    counts = pred.groupBy(
        F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("row_count"))
    grid = spark.range(classes * classes).select(
        (F.col("id") / classes).cast("int").alias("actual"), (F.col("id") % classes).cast("int").alias("predicted")
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def per_class(confusion: DataFrame) -> DataFrame:
    """Per class: support, predicted count, correct count, precision, recall, F1 and FP.

    Works on the classes x classes confusion table only.
    """
    support = confusion.groupBy(F.col("actual").alias("class_code")).agg(F.sum("row_count").alias("support"))
    predicted = confusion.groupBy(F.col("predicted").alias("class_code")).agg(F.sum("row_count").alias("predicted"))
    correct = confusion.where(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("class_code"), F.col("row_count").alias("correct")
    )
    j = support.join(predicted, "class_code", "full").join(correct, "class_code", "full").fillna(
        0, ["support", "predicted", "correct"]
    )
    precision = F.coalesce(ratio("correct", "predicted"), F.lit(0.0))
    recall = F.coalesce(ratio("correct", "support"), F.lit(0.0))
    f1 = F.coalesce(ratio(2 * precision * recall, precision + recall), F.lit(0.0))
    return j.select(
        F.col("class_code").cast("int"),
        F.col("support").cast("bigint"),
        F.col("predicted").cast("bigint"),
        F.col("correct").cast("bigint"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        (F.col("predicted") - F.col("correct")).cast("bigint").alias("fp"),
    )


def multiclass_metrics(confusion: DataFrame) -> DataFrame:
    """Rows, accuracy and support-weighted precision, recall, F1 and false-positive rate."""
    pc = per_class(confusion)
    total = F.sum("support")
    w = F.col("support").cast("double")
    agg = pc.agg(
        total.cast("bigint").alias("rows"),
        F.sum("correct").alias("_correct"),
        F.sum(w * F.col("precision")).alias("_wp"),
        F.sum(w * F.col("recall")).alias("_wr"),
        F.sum(w * F.col("f1")).alias("_wf"),
    )
    rows = F.col("rows").cast("double")
    fpr_terms = pc.withColumn("_tot", F.sum("support").over(Window.partitionBy())).agg(
        F.sum(
            F.when(
                F.col("_tot") > F.col("support"),
                (F.col("support") / F.col("_tot")) * F.col("fp") / (F.col("_tot") - F.col("support")),
            ).otherwise(0.0)
        ).alias("weighted_fpr")
    )
    base = agg.select(
        "rows",
        ratio("_correct", rows).alias("accuracy"),
        ratio("_wp", rows).alias("weighted_precision"),
        ratio("_wr", rows).alias("weighted_recall"),
        ratio("_wf", rows).alias("weighted_f1"),
    )
    # Two one-row aggregates over the classes x classes table; collecting them is bounded.
    b, f = base.first(), fpr_terms.first()
    return confusion.sparkSession.createDataFrame(
        [(b["rows"], b["accuracy"], b["weighted_precision"], b["weighted_recall"], b["weighted_f1"], f["weighted_fpr"])],
        "rows bigint, accuracy double, weighted_precision double, weighted_recall double, weighted_f1 double, "
        "weighted_fpr double",
    )


def classification_report(confusion: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support plus a support-weighted total row.

    ``names`` maps ``class_code`` to ``genre_name`` when given.
    """
    pc = per_class(confusion)
    if names is not None:
        pc = pc.join(names.select("class_code", "genre_name"), "class_code", "left")
    else:
        pc = pc.withColumn("genre_name", F.col("class_code").cast("string"))
    rows = pc.select("class_code", "genre_name", "precision", "recall", "f1", "support")
    m = multiclass_metrics(confusion)
    total = m.select(
        F.lit(None).cast("int").alias("class_code"),
        F.lit("weighted").alias("genre_name"),
        F.col("weighted_precision").alias("precision"),
        F.col("weighted_recall").alias("recall"),
        F.col("weighted_f1").alias("f1"),
        F.col("rows").alias("support"),
    )
    return rows.unionByName(total)


def rmse(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows used, rows without a prediction, and the root mean squared error.

    A row is used when both values are non-null and the prediction is not NaN.
    """
    has_pred = F.col(prediction).isNotNull() & ~F.isnan(F.col(prediction))
    used = has_pred & F.col(label).isNotNull()
    err = F.when(used, F.pow(F.col(label).cast("double") - F.col(prediction).cast("double"), 2))
    return pred.agg(
        F.count_if(used).alias("rows_used"),
        F.count_if(~has_pred).alias("rows_unscored"),
        F.sqrt(F.avg(err)).alias("rmse"),
    )


def ranking_hits(
    users: DataFrame,
    recommended: DataFrame,
    relevant: DataFrame,
    k: int = 10,
    user: str = "user_id",
    item: str = "song_id",
    ap_at_k: bool = False,
) -> DataFrame:
    """Per user: relevant count, hits in the top k, precision@k, NDCG@k and average precision.

    Average precision divides by all relevant items; with ``ap_at_k`` it only
    counts hits within the top k and divides by ``min(n, k)``.

    ``recommended`` has ``(user, rank, item)`` with ranks from 1; ``relevant``
    has ``(user, item)``.  Hits come from an equi-join on (user, item), so no
    list is materialised per user, and the ordinal of each hit is a window over
    at most the recommended-list length.  A user with no relevant items scores 0.
    """
    rel = relevant.select(user, item).distinct()
    rel_n = rel.groupBy(user).agg(F.count(F.lit(1)).alias("relevant_count"))
    hits = recommended.select(user, F.col("rank").cast("int").alias("p"), item).join(rel, [user, item])
    ordinal = F.row_number().over(Window.partitionBy(user).orderBy("p"))
    per_user = hits.withColumn("_j", ordinal).groupBy(user).agg(
        F.count_if(F.col("p") <= k).alias("hits"),
        F.sum(F.when(F.col("p") <= k, 1.0 / F.log2(F.col("p") + 1.0)).otherwise(0.0)).alias("_dcg"),
        F.sum(F.when(F.col("p") <= k, F.col("_j") / F.col("p")) if ap_at_k else F.col("_j") / F.col("p")).alias("_ap"),
    )
    j = users.select(user).distinct().join(rel_n, user, "left").join(per_user, user, "left")
    n = F.coalesce(F.col("relevant_count"), F.lit(0))
    return j.select(
        user,
        n.cast("int").alias("relevant_count"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("int").alias("hits"),
        (F.coalesce(F.col("hits"), F.lit(0)) / F.lit(float(k))).alias("precision_at_k"),
        F.coalesce(ratio(F.coalesce(F.col("_dcg"), F.lit(0.0)), ideal_dcg(n, k)), F.lit(0.0)).alias("ndcg_at_k"),
        F.coalesce(
            ratio(F.coalesce(F.col("_ap"), F.lit(0.0)), F.least(n, F.lit(k)) if ap_at_k else n), F.lit(0.0)
        ).alias("average_precision"),
    )


def ranking_summary(hits: DataFrame, k: int = 10) -> DataFrame:
    """Mean precision@k, NDCG@k and average precision over users, with the user count."""
    return hits.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("precision_at_k").alias(f"precision_at_{k}"),
        F.avg("ndcg_at_k").alias(f"ndcg_at_{k}"),
        F.avg("average_precision").alias("mean_average_precision"),
    )
