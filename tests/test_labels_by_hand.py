"""Every missing-value audit and every label, on rows made for the purpose with answers worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from snapmetrics.operators import content as T
from snapmetrics.operators import engagement as E
from snapmetrics.operators import graph as G
from snapmetrics.operators import quality as Q
from snapmetrics.schemas import SCHEMAS

NOON = datetime(2024, 5, 1, 12)


@pytest.mark.parametrize("table,full,optional", [
    ("photos", (1, "u", 2, NOON, "Reel"), 4), ("comments", (1, "hi", 2, 3, NOON), None), ("likes", (1, 2, NOON), None),
    ("follows", (1, 2, NOON), None), ("tags", (1, "sea", NOON), None), ("photo_tags", (1, 2), None)])
def test_null_audits_list_a_row_for_every_audited_column(spark, table, full, optional):
    gaps = [full[:i] + (None,) + full[i + 1:] for i in range(len(full))]
    found = getattr(Q, f"null_{table}")(spark.createDataFrame([full, *gaps, gaps[0]], SCHEMAS[table]))
    wanted = [gap for i, gap in enumerate(gaps) if i != optional] + [gaps[0]]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, wanted))


def test_null_users_counts_rows_once(spark):
    rows = [(1, "a", NOON), (None, "b", NOON), (3, None, NOON), (4, "d", None), (None, None, None), (6, "", NOON)]
    assert Q.null_users(spark.createDataFrame(rows, SCHEMAS["users"])).collect() == [(4,)]


def network(spark, users: dict[int, dict[str, int]]) -> dict:
    """Tables in which each user has the given numbers of posts, likes and comments given and received, and followers."""
    tables = {name: [] for name in ("users", "photos", "likes", "comments", "follows")}
    for user, wanted in users.items():
        tables["users"].append((user, f"u{user}", NOON))
        photos = [user * 1000 + i for i in range(wanted.get("posts", 0))]
        tables["photos"] += [(photo, "url", user, NOON, None) for photo in photos]
        # Photos and people outside the network take the other end of likes, comments and follows.
        tables["likes"] += [(user, -user * 1000 - i, NOON) for i in range(wanted.get("likes", 0))]
        tables["likes"] += [(-1 - i, photos[i % len(photos)], NOON) for i in range(wanted.get("likers", 0))]
        n = len(tables["comments"])
        tables["comments"] += [(n + i, "x", user, -7, NOON) for i in range(wanted.get("comments", 0))]
        n = len(tables["comments"])
        tables["comments"] += [(n + i, "x", -5, photos[0], NOON) for i in range(wanted.get("received", 0))]
        tables["follows"] += [(-1 - i, user, NOON) for i in range(wanted.get("followers", 0))]
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}


def labels(df, column):
    return {row.id: row[column] for row in df.collect()}


def test_brand_ambassadors(spark):
    net = network(spark, {1: {"followers": 70, "posts": 5}, 2: {"followers": 70, "posts": 4}, 3: {"followers": 70},
                          4: {"followers": 69, "posts": 9}, 5: {"followers": 90, "posts": 1}, 6: {}})
    assert labels(G.brand_ambassadors(net["users"], net["follows"], net["photos"]), "ambassador_category") == {
        1: "Potential Brand Ambassador", 2: "Potential Advocate", 3: "Regular User", 4: "Regular User",
        5: "Potential Advocate", 6: "Regular User"}


def test_user_value_tiers(spark):
    net = network(spark, {1: {"posts": 5, "likers": 100, "received": 50}, 2: {"posts": 5, "likers": 100, "received": 49},
                          3: {"posts": 4, "likers": 20, "received": 30}, 4: {"posts": 2, "likers": 49},
                          5: {"posts": 1, "likers": 200}, 6: {"comments": 80}})
    assert labels(E.user_value_tiers(net["users"], net["photos"], net["likes"], net["comments"]), "user_category") == {
        1: "Highly Valuable User", 2: "Low Activity User", 3: "Moderately Valuable User", 4: "Low Activity User",
        5: "Low Activity User", 6: "Inactive User"}


def test_influencer_labels(spark):
    net = network(spark, {1: {"posts": 1, "followers": 10, "likers": 100, "received": 200},
                          2: {"posts": 1, "followers": 10, "likers": 100, "received": 199},
                          3: {"posts": 1, "followers": 5, "received": 150}, 4: {"posts": 1, "followers": 4, "received": 400},
                          5: {"posts": 1, "followers": 9, "received": 149}})
    scored = G.influencer_scores(net["users"], net["photos"], net["likes"], net["comments"], net["follows"])
    assert labels(scored, "influencer_category") == {
        1: "Ideal Influencer", 2: "Potential Influencer", 3: "Potential Influencer", 4: "Low Influence", 5: "Low Influence"}


def test_hours_by_engagement(spark):
    at = lambda hour: datetime(2024, 5, 1, hour, 30)
    likes = [(user, photo, at(hour)) for hour, photo, users in [(1, 10, 100), (2, 11, 50), (3, 12, 1)] for user in range(users)]
    comments = [(i, "x", 1, photo, NOON) for i, photo in enumerate([10] * 200 + [11] * 100 + [12] * 148)]
    out = T.hourly_engagement(spark.createDataFrame(likes, SCHEMAS["likes"]), spark.createDataFrame(comments, SCHEMAS["comments"]))
    assert [(r.engagement_hour, r.total_engagement, r.engagement_level) for r in out.collect()] == [
        (1, 300, "High Engagement Period"), (2, 150, "Medium Engagement Period"), (3, 149, "Low Engagement Period")]
