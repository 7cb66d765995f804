"""Splits, resampling and evaluation jobs.

The classification metrics here score a deterministic stand-in (a ratio of two
moment features) so that they can be checked exactly; the classifier jobs
reuse the same operators on model output.  The recommendation metrics score the
popularity baseline, the yardstick any recommender has to beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.columns import keyed_draw
from earshot.operators import labels, metrics, sampling
from earshot.operators.activity import top_n
from earshot.operators.ordering import dense_index
from earshot.plans import common, features
from earshot.plans.common import CLEAN_CTES
from earshot.plans.common import sql_not_nan
from earshot.plans.features import LABEL_CTES
from earshot.plans.listens import SUPPORT_CTES, support_pruned
from earshot.sources.storage import table_path, write_table
from earshot.sources.tables import MOMENT_FEATURES

LABELLED_KEYS = ["track_id", *MOMENT_FEATURES, "genre_name"]
HOLDOUT_SEED = 1000

# ------------------------------------------------------------ stand-in scores


def stand_in_scores(labelled: DataFrame) -> DataFrame:
    """Labelled rows with a positive, finite first moment pair, scored by sd / (sd + avg)."""
    sd, avg = F.col("moment_sd_1"), F.col("moment_avg_1")
    usable = sd.isNotNull() & avg.isNotNull() & ~F.isnan(sd) & ~F.isnan(avg) & (sd > 0) & (avg > 0)
    return labelled.where(usable).withColumn("score", sd / (sd + avg))


def _genre_predictions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    lab = features.labelled(spark, root)
    index = labels.genre_index(lab)
    k = index.count()
    scored = stand_in_scores(lab).join(index.select("genre_name", "class_code"), "genre_name")
    pred = scored.select(
        F.col("class_code").alias("actual"),
        F.least(F.floor(F.col("score") * 10), F.lit(k - 1)).cast("int").alias("predicted"),
    )
    return pred, index, k


STAND_IN_CTES = f"""{LABEL_CTES},
scored AS (
  SELECT *, moment_sd_1 / (moment_sd_1 + moment_avg_1) AS score FROM labelled
  WHERE moment_sd_1 IS NOT NULL AND moment_avg_1 IS NOT NULL AND {sql_not_nan('moment_sd_1')} AND {sql_not_nan('moment_avg_1')}
    AND moment_sd_1 > 0 AND moment_avg_1 > 0
),
gi AS (SELECT genre_name, (row_number() OVER (ORDER BY count(*) DESC, genre_name) - 1)::INT AS class_code
       FROM labelled GROUP BY genre_name),
mc AS (SELECT gi.class_code AS actual,
              least(floor(10 * s.score), (SELECT count(*) FROM gi) - 1)::INT AS predicted
       FROM scored s JOIN gi ON gi.genre_name = s.genre_name),
cm AS (SELECT a.i::INT AS actual, p.i::INT AS predicted,
              (SELECT count(*) FROM mc WHERE mc.actual = a.i AND mc.predicted = p.i)::BIGINT AS row_count
       FROM range((SELECT count(*) FROM gi)) a(i), range((SELECT count(*) FROM gi)) p(i)),
pc AS (
  SELECT c.i AS class_code,
         (SELECT sum(row_count) FROM cm WHERE actual = c.i) AS support,
         (SELECT sum(row_count) FROM cm WHERE predicted = c.i) AS npred,
         (SELECT sum(row_count) FROM cm WHERE actual = c.i AND predicted = c.i) AS correct
  FROM range((SELECT count(*) FROM gi)) c(i)
),
pcm AS (
  SELECT *, CASE WHEN npred > 0 THEN correct / npred ELSE 0 END AS precision,
            CASE WHEN support > 0 THEN correct / support ELSE 0 END AS recall FROM pc
),
pcf AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
        FROM pcm)"""


def binary_metrics_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and accuracy of the stand-in score at 0.5."""
    scored = stand_in_scores(features.labelled(spark, root))
    pred = scored.withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int"))
    return metrics.binary_metrics(pred, "label", "prediction")


BINARY_METRICS_REPORT_SQL = f"""WITH {STAND_IN_CTES},
p AS (SELECT label, (score > 0.5)::INT AS prediction FROM scored),
c AS (SELECT count(*) AS total, count(*) FILTER (WHERE label = 1) AS actual_pos,
             count(*) FILTER (WHERE label <> 1) AS actual_neg, count(*) FILTER (WHERE prediction = 1) AS pred_pos,
             count(*) FILTER (WHERE prediction <> 1) AS pred_neg,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
             count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn FROM p)
SELECT total::BIGINT AS total, actual_pos::BIGINT AS actual_pos, actual_neg::BIGINT AS actual_neg,
       pred_pos::BIGINT AS pred_pos, pred_neg::BIGINT AS pred_neg, tp::BIGINT AS tp, fp::BIGINT AS fp,
       fn::BIGINT AS fn, tn::BIGINT AS tn,
       CASE WHEN pred_pos > 0 THEN tp::DOUBLE / pred_pos END AS precision,
       CASE WHEN actual_pos > 0 THEN tp::DOUBLE / actual_pos END AS recall,
       CASE WHEN total > 0 THEN (tp + tn)::DOUBLE / total END AS accuracy
FROM c
"""


def exact_auroc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUROC of the stand-in score against the Electronic label."""
    return metrics.auroc(stand_in_scores(features.labelled(spark, root)), "label", "score")


EXACT_AUROC_SQL = f"""WITH {STAND_IN_CTES},
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM scored GROUP BY score),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auroc
FROM c
"""


def genre_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts per actual and stand-in predicted genre code, zeros included."""
    pred, _, k = _genre_predictions(spark, root)
    return metrics.confusion_matrix(pred, k)


GENRE_CONFUSION_MATRIX_SQL = f"WITH {STAND_IN_CTES} SELECT * FROM cm"


def multiclass_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of the stand-in genre prediction."""
    pred, _, k = _genre_predictions(spark, root)
    return metrics.multiclass_metrics(metrics.confusion_matrix(pred, k)).drop("weighted_fpr")


MULTICLASS_METRICS_REPORT_SQL = f"""WITH {STAND_IN_CTES}
SELECT sum(support)::BIGINT AS rows, sum(correct)::DOUBLE / sum(support) AS accuracy,
       sum(support * precision)::DOUBLE / sum(support) AS weighted_precision,
       sum(support * recall)::DOUBLE / sum(support) AS weighted_recall,
       sum(support * f1)::DOUBLE / sum(support) AS weighted_f1
FROM pcf
"""


def genre_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-genre precision, recall, F1 and support, plus the weighted total row."""
    pred, index, k = _genre_predictions(spark, root)
    return metrics.classification_report(metrics.confusion_matrix(pred, k), index)


GENRE_CLASSIFICATION_REPORT_SQL = f"""WITH {STAND_IN_CTES}
SELECT pcf.class_code::INT AS class_code, gi.genre_name, precision::DOUBLE AS precision, recall::DOUBLE AS recall,
       f1::DOUBLE AS f1, support::BIGINT AS support
FROM pcf JOIN gi ON gi.class_code = pcf.class_code
UNION ALL
SELECT NULL, 'weighted', sum(support * precision)::DOUBLE / sum(support), sum(support * recall)::DOUBLE / sum(support),
       sum(support * f1)::DOUBLE / sum(support), sum(support)::BIGINT FROM pcf
"""

# ----------------------------------------------------- labelled-row sampling


def genre_stratified_split(spark: SparkSession, root: str, fractions=None, seed=HOLDOUT_SEED) -> DataFrame:
    """Labelled tracks split by sampling each Electronic class at its own rate."""
    fractions = fractions or {0: 0.8, 1: 0.8}
    lab = features.labelled(spark, root)
    return sampling.stratified_split(lab, "label", fractions, LABELLED_KEYS, seed).select(
        "track_id", "genre_name", "label", "split"
    )


def electronic_exact_stratified_split(spark: SparkSession, root: str, train: float = 0.8, seed=HOLDOUT_SEED) -> DataFrame:
    """Labelled tracks split so each Electronic class sends ceil(0.8 n) - 1 rows to training."""
    lab = features.labelled(spark, root)
    return sampling.exact_stratified_split(lab, "label", LABELLED_KEYS, train, seed).select(
        "track_id", "genre_name", "label", "split"
    )


def electronic_downsampled_training(spark: SparkSession, root: str, ratio: float = 2.0, seed=HOLDOUT_SEED) -> DataFrame:
    """Every Electronic row and about twice as many others, drawn at random."""
    lab = features.labelled(spark, root)
    return sampling.downsample_to_ratio(lab, "label", LABELLED_KEYS, ratio, seed).select(
        "track_id", "genre_name", "label"
    )


def genre_downsampled_training(spark: SparkSession, root: str, fractions=None, seed=HOLDOUT_SEED) -> DataFrame:
    """Labelled tracks with the dominant genre (code 0) thinned to a fifth."""
    fractions = fractions or {0: 0.2}
    lab = features.labelled(spark, root)
    coded = lab.join(labels.genre_index(lab).select("genre_name", "class_code"), "genre_name")
    return sampling.downsample_classes(coded, "class_code", fractions, LABELLED_KEYS, seed).select(
        "track_id", "genre_name", "class_code"
    )

# -------------------------------------------------------- listens splitting


def listens_random_split(spark: SparkSession, root: str, train: float = 0.7, seed=HOLDOUT_SEED) -> DataFrame:
    """Support-pruned listens split 70/30 by (listener, song) key."""
    return sampling.random_split(support_pruned(spark, root), ["user_id", "song_id"], train, seed)


def covering_split(spark: SparkSession, root: str, train: float = 0.7, seed=HOLDOUT_SEED) -> DataFrame:
    """The repaired split of support-pruned listens (not written)."""
    return sampling.user_covering_split(support_pruned(spark, root), train, seed)


def user_covering_listens_split(spark: SparkSession, root: str, train: float = 0.7, seed=HOLDOUT_SEED) -> DataFrame:
    """70/30 split repaired so every test listener trains; written partitioned by split."""
    out = covering_split(spark, root, train, seed)
    written = write_table(out, table_path(spark, "listens_split", root), partition_by=["split"])
    return written.select("user_id", "song_id", "plays", "split")


def _holdout(spark: SparkSession, root: str) -> DataFrame:
    return sampling.random_split(support_pruned(spark, root), ["user_id", "song_id"], 0.7, HOLDOUT_SEED)


HOLDOUT_CTES = f"""{CLEAN_CTES}, {SUPPORT_CTES},
ho AS (SELECT *, ('0x' || substr(md5('1000:' || user_id || ':' || song_id), 1, 8))::BIGINT / 4294967296.0 AS d
       FROM support),
train AS (SELECT user_id, song_id, plays FROM ho WHERE d < 0.7),
test AS (SELECT user_id, song_id, plays FROM ho WHERE d >= 0.7)"""


def cold_start_test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows whose listener has no training row under the keyed holdout."""
    split = _holdout(spark, root)
    train = split.where(F.col("split") == sampling.TRAIN).select("user_id")
    test = split.where(F.col("split") == sampling.TEST).select("user_id", "song_id", "plays")
    return test.join(train.distinct(), "user_id", "left_anti").select("user_id", "song_id", "plays")


COLD_START_TEST_ROWS_SQL = f"""WITH {HOLDOUT_CTES}
SELECT * FROM test t WHERE NOT EXISTS (SELECT 1 FROM train r WHERE r.user_id = t.user_id)
"""


def random_user_sample(spark: SparkSession, root: str, n: int = 5, seed=HOLDOUT_SEED) -> DataFrame:
    """A repeatable random subset of distinct cleaned listeners (smallest keyed draws)."""
    users = common.clean_listens(spark, root).select("user_id").distinct()
    draw = keyed_draw(f"{seed}:sample", "user_id")
    return users.orderBy(draw, F.col("user_id")).limit(n)


def listen_id_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Dense integer codes for listeners and songs, most frequent first, for matrix factorisation."""
    return encode_ids(support_pruned(spark, root))


def encode_ids(listens: DataFrame) -> DataFrame:
    """``(kind, id, code, row_count)`` for every distinct listener and song.

    Codes number ids from 0 by row count descending, ties by id; the global
    numbering uses ``dense_index``, so no single task sees every id.
    """
    out = None
    for kind, col in (("user", "user_id"), ("song", "song_id")):
        counts = listens.groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("row_count"))
        coded = dense_index(counts, [F.col("row_count").desc(), F.col("id").asc()], "code").select(
            F.lit(kind).alias("kind"), "id", F.col("code").cast("int"), "row_count"
        )
        out = coded if out is None else out.unionByName(coded)
    return out


LISTEN_ID_ENCODING_SQL = f"""WITH {CLEAN_CTES}, {SUPPORT_CTES}
SELECT 'user' AS kind, user_id AS id, (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INT AS code,
       count(*)::BIGINT AS row_count FROM support GROUP BY user_id
UNION ALL
SELECT 'song', song_id, (row_number() OVER (ORDER BY count(*) DESC, song_id) - 1)::INT, count(*)::BIGINT
FROM support GROUP BY song_id
"""

# -------------------------------------------------------- popularity baseline


def play_prediction_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of held-out plays against each song's mean training plays."""
    split = _holdout(spark, root)
    train = split.where(F.col("split") == sampling.TRAIN)
    test = split.where(F.col("split") == sampling.TEST)
    means = train.groupBy("song_id").agg(F.avg("plays").alias("prediction"))
    scored = test.join(means, "song_id", "left")
    return metrics.rmse(scored, "plays", "prediction").select(
        F.col("rows_used").cast("bigint"), F.col("rows_unscored").cast("bigint"), "rmse"
    )


PLAY_PREDICTION_RMSE_SQL = f"""WITH {HOLDOUT_CTES},
m AS (SELECT song_id, avg(plays) AS prediction FROM train GROUP BY song_id),
s AS (SELECT t.plays, m.prediction FROM test t LEFT JOIN m ON m.song_id = t.song_id)
SELECT count(*) FILTER (WHERE prediction IS NOT NULL AND plays IS NOT NULL)::BIGINT AS rows_used,
       count(*) FILTER (WHERE prediction IS NULL)::BIGINT AS rows_unscored,
       sqrt(avg(CASE WHEN prediction IS NOT NULL AND plays IS NOT NULL THEN (plays - prediction) ^ 2 END)) AS rmse
FROM s
"""


def relevant_songs(test: DataFrame) -> DataFrame:
    """Per listener: distinct held-out songs by total test plays descending, ties by song id.

    Rows are first summed per (listener, song), so a listener's array holds
    distinct songs only, bounded by the catalogue rather than by rows.
    """
    per_song = test.groupBy("user_id", "song_id").agg(F.sum(F.coalesce(F.col("plays"), F.lit(0))).alias("_p"))
    lists = per_song.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("_p")).alias("neg"), F.col("song_id").alias("id")))).alias("_l")
    )
    return lists.select(
        "user_id",
        F.transform("_l", lambda x: x["id"]).alias("relevant"),
        F.size("_l").cast("int").alias("relevant_count"),
    )


def held_out_relevant_songs(spark: SparkSession, root: str) -> DataFrame:
    """Per listener, the held-out songs in order of plays (the relevant set)."""
    test = _holdout(spark, root).where(F.col("split") == sampling.TEST)
    return relevant_songs(test)


HELD_OUT_RELEVANT_SONGS_SQL = f"""WITH {HOLDOUT_CTES}
SELECT user_id, list(song_id ORDER BY p DESC, song_id) AS relevant, count(*)::INT AS relevant_count
FROM (SELECT user_id, song_id, sum(coalesce(plays, 0)) AS p FROM test GROUP BY user_id, song_id)
GROUP BY user_id
"""


def popular_songs(train: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` songs with the most training plays, ranked from 1."""
    per_song = train.groupBy("song_id").agg(F.sum("plays").cast("bigint").alias("train_plays"))
    return top_n(per_song, [F.col("train_plays").desc_nulls_last(), F.col("song_id").asc()], n)


def popularity_top10_baseline(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten most played training songs, recommended to everyone."""
    return popular_songs(_holdout(spark, root).where(F.col("split") == sampling.TRAIN), n)


POPULARITY_TOP10_BASELINE_SQL = f"""WITH {HOLDOUT_CTES}
SELECT row_number() OVER (ORDER BY train_plays DESC NULLS LAST, song_id)::INT AS rank, song_id, train_plays
FROM (SELECT song_id, sum(plays)::BIGINT AS train_plays FROM train GROUP BY song_id)
ORDER BY rank LIMIT 10
"""


def popularity_hits(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    split = _holdout(spark, root)
    test = split.where(F.col("split") == sampling.TEST)
    top = popular_songs(split.where(F.col("split") == sampling.TRAIN), k)
    users = test.select("user_id").distinct()
    # The same k songs are recommended to every listener: joining the k-row list
    # (a proven bound) to the relevant pairs finds the hits without a row per
    # listener and recommended song.
    relevant = test.select("user_id", "song_id").distinct()
    hits_rows = relevant.join(F.broadcast(top.select("rank", "song_id")), "song_id").select(
        "user_id", "rank", "song_id"
    )
    return metrics.ranking_hits(users, hits_rows, relevant, k)


def popularity_recommendation_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per-listener precision@10, NDCG@10 and average precision of the popularity baseline."""
    return popularity_hits(spark, root, 10)


POPULARITY_HITS_CTES = f"""{HOLDOUT_CTES},
top AS (SELECT row_number() OVER (ORDER BY train_plays DESC NULLS LAST, song_id) AS rank, song_id
        FROM (SELECT song_id, sum(plays) AS train_plays FROM train GROUP BY song_id)
        ORDER BY rank LIMIT 10),
rel AS (SELECT DISTINCT user_id, song_id FROM test),
n AS (SELECT user_id, count(*) AS n FROM rel GROUP BY user_id),
h AS (SELECT r.user_id, t.rank AS p, row_number() OVER (PARTITION BY r.user_id ORDER BY t.rank) AS j
      FROM rel r JOIN top t ON t.song_id = r.song_id),
a AS (SELECT user_id, count(*) FILTER (WHERE p <= 10) AS hits,
             sum(CASE WHEN p <= 10 THEN 1.0 / log2(p + 1) ELSE 0 END) AS dcg, sum(j::DOUBLE / p) AS ap
      FROM h GROUP BY user_id),
hits AS (
  SELECT n.user_id, n.n::INT AS relevant_count, coalesce(a.hits, 0)::INT AS hits,
         coalesce(a.hits, 0) / 10.0 AS precision_at_k,
         coalesce(a.dcg, 0) / (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(n.n, 10) + 1) g(i)) AS ndcg_at_k,
         coalesce(a.ap, 0) / n.n AS average_precision
  FROM n LEFT JOIN a ON a.user_id = n.user_id
)"""

POPULARITY_RECOMMENDATION_HITS_SQL = f"WITH {POPULARITY_HITS_CTES} SELECT * FROM hits"


def popularity_ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean precision@10, NDCG@10 and MAP of the popularity baseline over held-out listeners."""
    return metrics.ranking_summary(popularity_hits(spark, root, 10), 10).select(
        F.col("users").cast("bigint"), "precision_at_10", "ndcg_at_10", "mean_average_precision"
    )


POPULARITY_RANKING_METRICS_SQL = f"""WITH {POPULARITY_HITS_CTES}
SELECT count(*)::BIGINT AS users, avg(precision_at_k) AS precision_at_10, avg(ndcg_at_k) AS ndcg_at_10,
       avg(average_precision) AS mean_average_precision FROM hits
"""
