"""Every report on a five-user network whose answers were worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from snapmetrics.operators import content as T
from snapmetrics.operators import engagement as E
from snapmetrics.operators import graph as G
from snapmetrics.operators import quality as Q
from snapmetrics.operators import updates as U
from snapmetrics.schemas import SCHEMAS


def at(hour: int, minute: int = 0, day: int = 1) -> datetime:
    return datetime(2024, 3, day, hour, minute)


@pytest.fixture(scope="module")
def net(spark):
    rows = {
        "users": [(1, "ana", at(8)), (2, "bo", at(8)), (3, "cy", at(8)), (4, "di", at(8)),
                  (5, "ed", at(8))],
        "photos": [(10, "u10", 1, at(8), None), (11, "u11", 1, at(8), None),
                   (12, "u12", 2, at(8), None), (14, "u14", 2, at(8), "Video"),
                   (15, "u15", 3, at(8), None)],
        "likes": [(2, 10, at(9)), (2, 11, at(9, 30)), (3, 10, at(10)), (1, 12, at(10, 15)),
                  (1, 14, at(10, 30))],
        "comments": [(100, "hi", 2, 10, at(23)), (101, "hi", 2, 10, at(23)),
                     (102, "ok", 4, 12, at(23)), (103, "wow", 4, 15, at(23)),
                     (104, "nice", 3, 12, at(23)), (105, "yes", 1, 12, at(23))],
        "follows": [(1, 2, at(8, day=1)), (2, 1, at(8, day=2)), (1, 3, at(8, day=3)),
                    (3, 1, at(8, day=3)), (4, 1, at(8, day=4))],
        "tags": [(1, "sun", at(8)), (2, "sea", at(8)), (3, "sun", at(8)), (4, "fog", at(8))],
        "photo_tags": [(10, 1), (10, 3), (11, 1), (12, 2)],
    }
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}


def collect(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_backfill_content_type(net):
    out = U.backfill_content_type(net["photos"])
    assert collect(out, "id", "content_type") == [
        (10, "Video"), (11, "Reel"), (12, "Photo"), (14, "Video"), (15, "Photo")]


def test_duplicate_comments(net):
    assert collect(Q.duplicate_comments(net["comments"]), "comment_text", "user_id", "photo_id",
                   "duplicate_count") == [("hi", 2, 10, 2)]


def test_creator_ranks(net):
    u, p, l, c = net["users"], net["photos"], net["likes"], net["comments"]
    ranked = E.creator_engagement_rank(u, p, l, c)
    assert collect(ranked, "id", "total_likes", "total_comments", "total_engagement",
                   "engagement_rank") == [(1, 2, 2, 4, 1), (2, 1, 3, 4, 1), (3, 0, 1, 1, 3)]
    dense = E.creator_engagement_dense_rank(u, p, l, c)
    assert collect(dense, "id", "engagement_rank") == [(1, 1), (2, 1), (3, 2)]
    per_post = E.engagement_per_post(u, p, l, c)
    assert collect(per_post, "id", "avg_engagement_per_post") == [(1, 2.0), (2, 2.0), (3, 1.0)]
    tiers = E.user_value_tiers(u, p, l, c)
    assert collect(tiers, "id", "user_category") == [
        (1, "Low Activity User"), (2, "Low Activity User"), (3, "Low Activity User"),
        (4, "Inactive User"), (5, "Inactive User")]


def test_follow_reports(net):
    u, f = net["users"], net["follows"]
    assert collect(G.follow_degrees(u, f), "id", "total_followers", "total_following") == [
        (1, 3, 2), (2, 1, 1), (3, 1, 1), (4, 0, 1), (5, 0, 0)]
    backs = G.follow_backs(u, f).collect()
    assert [(r.user_id, r.user_name, r.followed_user_id, r.followed_user_name, r.followed_at,
             r.followed_back_at) for r in backs] == [(2, "bo", 1, "ana", at(8, day=2), at(8, day=1))]
    rates = G.influencer_scores(u, net["photos"], net["likes"], net["comments"], f)
    assert collect(rates, "id", "engagement_rate") == [
        (1, 1.33), (2, 4.0), (3, 1.0), (4, None), (5, None)]


def test_tag_reports(net):
    t, pt, p, l, c = net["tags"], net["photo_tags"], net["photos"], net["likes"], net["comments"]
    assert T.avg_tags_per_post(p, pt).first()[0] == 0.8
    assert collect(T.tag_usage(t, pt), "tag_name", "tag_usage_count") == [
        ("sea", 1), ("sun", 1), ("sun", 2)]
    assert collect(T.tag_avg_engagement(t, pt, p, l, c), "tag_name", "avg_likes", "avg_comments",
                   "avg_engagement") == [("sea", 1.0, 3.0, 4.0), ("sun", 1.5, 1.0, 2.5)]
    assert collect(T.tag_total_engagement(t, pt, p, l, c), "tag_name", "total_likes",
                   "total_comments", "total_engagement") == [("sea", 1, 3, 4), ("sun", 2, 2, 4)]


def test_content_reports(net):
    p, l, c = net["photos"], net["likes"], net["comments"]
    assert sorted(T.content_types(p).collect(), key=lambda r: str(r[0])) == [
        (None,), ("Video",)]
    report = T.content_type_report(U.backfill_content_type(p), l, c)
    assert collect(report, "content_type", "total_posts", "avg_likes", "avg_comments",
                   "avg_engagement", "avg_creator_posts") == [
        ("Photo", 2, 1.0, 2.0, 4.0, 1.5), ("Reel", 1, 1.0, None, None, 2.0),
        ("Video", 2, 1.5, 2.0, 4.0, 2.0)]


def test_hourly_engagement(net):
    out = T.hourly_engagement(net["likes"], net["comments"])
    assert collect(out, "engagement_hour", "total_likes", "total_comments", "total_engagement") == [
        (9, 1, 2, 3), (10, 2, 5, 7)]
