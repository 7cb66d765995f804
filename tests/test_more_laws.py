"""Laws of jobs whose result is not fixed exactly: rank bounds, sampling bounds, report shape."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from earshot.operators import activity
from earshot.plans import evaluation, features
from earshot.plans import listens as jobs
from earshot.plans.common import clean_listens


def test_approx_quantiles_within_rank_bound(spark, sf001):
    out = jobs.activity_quantiles_approx(spark, sf001).collect()
    clean = clean_listens(spark, sf001)
    series = {
        ("user", "song_count"): activity.user_stats(clean).select("song_count"),
        ("user", "play_count"): activity.user_stats(clean).select("play_count"),
        ("song", "user_count"): activity.song_stats(clean).select("user_count"),
        ("song", "play_count"): activity.song_stats(clean).select("play_count"),
    }
    values = {k: sorted(float(r[0]) for r in df.collect() if r[0] is not None) for k, df in series.items()}
    assert len(out) == 20
    for r in out:
        xs = values[(r.entity, r.measure)]
        n = len(xs)
        assert r.value in xs
        lo_rank = bisect.bisect_left(xs, r.value) + 1
        hi_rank = bisect.bisect_right(xs, r.value)
        target = r.p * n
        assert lo_rank - 0.05 * n - 1 <= target <= hi_rank + 0.05 * n + 1


def test_genre_thinning_bound(spark, sf001):
    out = evaluation.genre_downsampled_training(spark, sf001)
    lab = features.labelled(spark, sf001)
    n0 = lab.groupBy("genre_name").count().orderBy(F.col("count").desc(), F.col("genre_name")).first()["count"]
    kept0 = out.where("class_code = 0").count()
    assert abs(kept0 - 0.2 * n0) <= 3 * math.sqrt(n0 * 0.2 * 0.8) + 1
    others = lab.count() - n0
    assert out.where("class_code <> 0").count() == others
