"""Plan shape: no Python UDF, Cartesian product or Expand in the reports, no
single-partition window over per-user rows, and bucketed tables joined without
being shuffled."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snapmetrics import jobs
from snapmetrics.plans.skew import join_by_output
from tests.conftest import data_root

REPORTS = ["creator_engagement_rank", "creator_engagement_dense_rank", "engagement_per_post",
           "user_value_tiers", "activity_distribution", "user_segments", "low_activity_users",
           "user_engagement_profile", "influencer_scores", "brand_ambassadors", "follow_degrees",
           "follow_backs", "tag_total_engagement", "tag_avg_engagement", "hourly_engagement",
           "interaction_type_summary", "orphan_references", "self_engagement_audit",
           "top_posts_per_creator", "monthly_creator_dense_rank", "campaign_performance",
           "reciprocal_follow_pairs", "daily_activity_trend", "signup_cohort_activity"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_slow_operators(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin", "Expand"):
        assert banned not in plan, banned


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = jobs.users_never_liked(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint>" in plan or "struct<user_id:bigint>" in plan
    assert "IsNotNull(user_id)" in plan


def test_global_rank_windows_only_the_score_histogram(spark):
    df = jobs.creator_engagement_rank(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    window_part = plan[plan.index("Window"):]
    assert "_rows" in window_part.split("\n")[0]


def test_hot_photo_join_is_split_at_run_time(spark):
    from datetime import datetime

    from snapmetrics.operators import measures as M
    from snapmetrics.schemas import SCHEMAS
    # Made-up likes where one photo holds a third of all rows; thresholds are
    # lowered so that adaptive execution treats this small input as skewed.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        t = datetime(2024, 1, 1)
        photos = spark.createDataFrame([(p, "u", p % 50, t, None) for p in range(1000)],
                                       SCHEMAS["photos"])
        likes = spark.createDataFrame([(u, 7 if u % 3 == 0 else u % 1000, t) for u in range(30000)],
                                      SCHEMAS["likes"])
        df = M.likers_received(photos, likes)
        rows = {r.uid: r.likers_received for r in df.collect()}
        assert rows[7] == len({u for u in range(30000) if u % 3 == 0 or u % 1000 in range(7, 1000, 50)})
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_pairs_of_a_heavy_key_are_dealt_over_blocks(spark):
    left = spark.range(600).select((F.col("id") % 3).alias("k"), F.col("id").alias("a")).where("k < 2 OR a < 10")
    right = spark.range(60).select(F.when(F.col("id") < 50, 0).otherwise(F.col("id") % 4).alias("k"), F.col("id").alias("b"))
    for one, other in ((left, right), (right, left)):
        joined = join_by_output(one, other, "k", pairs_per_block=1000)
        found = sorted(map(tuple, joined.select("k", "a", "b").collect()))
        assert found == sorted(map(tuple, one.join(other, "k").select("k", "a", "b").collect()))
        sizes = {r.block: r["count"] for r in joined.where("k = 0").groupBy("block").count().collect()}
        assert len(sizes) > 5 and max(sizes.values()) < 3000


def test_like_sessions_shuffle_the_likes_once(spark):
    df = jobs.like_sessions(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final
