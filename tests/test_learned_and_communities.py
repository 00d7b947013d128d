"""Reports without a fixed answer: communities, spam scores, clusters and the forecast."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from snapmetrics.operators import graph_algorithms as GA
from snapmetrics.operators import moderation as MO
from snapmetrics.schemas import SCHEMAS
from snapmetrics.sources.tables import load_dataset
from tests.conftest import data_root

T0 = datetime(2024, 5, 1, 12)


def _with_broadcast_limit(spark, limit, run):
    """Run ``run()`` with the session's broadcast join limit set to ``limit`` (None: as is)."""
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if limit:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        return run()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


@pytest.mark.parametrize("broadcast_limit", [None, "-1"])
def test_communities_split_at_one_way_follows(spark, broadcast_limit):
    # Two groups of mutual followers joined by one mutual pair, and a celebrity
    # (id 100) whom everyone follows without being followed back.
    groups = [[1, 2, 3, 4], [5, 6, 7, 8]]
    rows = [(a, b, T0) for g in groups for a in g for b in g if a != b]
    rows += [(4, 5, T0)] + [(a, 100, T0) for g in groups for a in g]
    ids = [1, 2, 3, 4, 5, 6, 7, 8, 100, 200]
    users = spark.createDataFrame([(i, f"u{i}", T0) for i in ids], SCHEMAS["users"])
    follows = spark.createDataFrame(rows, SCHEMAS["follows"])
    got = {r.id: (r.community_id, r.community_size) for r in _with_broadcast_limit(
        spark, broadcast_limit, lambda: GA.follower_community_labels(users, follows).collect())}
    assert len({got[i][0] for i in groups[0]}) == 1 and len({got[i][0] for i in groups[1]}) == 1
    assert got[1][0] != got[5][0]
    assert got[1][1] == 4 and got[5][1] == 4
    assert got[100] == (100, 1) and got[200] == (200, 1)


def test_communities_same_with_and_without_broadcast(spark):
    t = load_dataset(spark, os.path.join(data_root(), "sf0.001"))
    run = lambda: sorted(tuple(r) for r in GA.follower_community_labels(t.users, t.follows).collect())
    assert _with_broadcast_limit(spark, None, run) == _with_broadcast_limit(spark, "-1", run)


def test_spam_scores_flag_repeats_and_bursts(spark):
    # Made-up comments: one author posts the same text five times in a minute.
    spam = [(i, "BUY NOW", 9, 50, T0 + timedelta(seconds=i)) for i in range(5)]
    normal = [(10, "lovely light", 1, 51, T0), (11, "", 2, 52, T0 + timedelta(hours=1)),
              (12, None, None, 53, None)]
    comments = spark.createDataFrame(spam + normal, SCHEMAS["comments"])
    users = spark.createDataFrame([(1, "a", T0), (2, "b", T0), (9, "s", T0)], SCHEMAS["users"])
    got = {r.id: r for r in MO.spam_comment_scores(comments, users).collect()}
    assert len(got) == 8
    assert all(got[i].copies == 5 and got[i].burst == 5 and got[i].is_spam for i in range(5))
    assert not got[10].is_spam and got[10].spam_score == 0.0
    assert got[11].spam_score > 0 and got[12].unknown_author
    assert all(0.0 <= r.spam_score <= 1.0 for r in got.values())


def test_spam_copies_agree_with_duplicate_audit(spark):
    t = load_dataset(spark, os.path.join(data_root(), "odd"))
    scores = MO.spam_comment_scores(t.comments, t.users)
    assert scores.count() == t.comments.count()
    repeated = scores.where(F.col("copies") > 1).count()
    from snapmetrics.operators.quality import duplicate_comments
    expected = duplicate_comments(t.comments).agg(F.sum("duplicate_count")).first()[0]
    assert repeated == expected


def test_recommendations_skip_liked_photos_beyond_the_first_k(spark):
    from snapmetrics.operators.recommend import like_recommendations
    # Made-up likes: creator 1 posts photos 100-129; user 2 likes the twelve most popular
    # ones, so recommendations must reach past the creator's first k photos.
    photos = spark.createDataFrame([(p, "u", 1, T0, None) for p in range(100, 130)]
                                   + [(200, "u", 2, T0, None)], SCHEMAS["photos"])
    fans = [(u, p, T0) for p in range(100, 130) for u in range(10, 10 + (130 - p) // 3)]
    own = [(2, p, T0) for p in range(100, 112)] + [(1, 200, T0)]
    likes = spark.createDataFrame(fans + own, SCHEMAS["likes"])
    got = [r for r in like_recommendations(likes, photos, k=5).collect() if r.user_id == 2]
    assert [r.rec_rank for r in sorted(got, key=lambda r: r.rec_rank)] == [1, 2, 3, 4, 5]
    chosen = [r.photo_id for r in sorted(got, key=lambda r: r.rec_rank)]
    popularity = {p: (130 - p) // 3 for p in range(100, 130)}
    unliked = sorted(range(112, 130), key=lambda p: (-popularity[p], p))
    assert chosen == unliked[:5]
    assert all(r.affinity == 12 and r.creator_id == 1 for r in got)
    own_creator = [r for r in like_recommendations(likes, photos, k=5).collect() if r.user_id == 1]
    assert all(r.creator_id != 1 for r in own_creator)
