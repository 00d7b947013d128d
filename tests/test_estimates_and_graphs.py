"""Approximate reports against exact counts; graph algorithms against brute force."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest

from snapmetrics import jobs
from snapmetrics.operators import graph_algorithms as GA
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_approx_creator_likers_within_error(spark, odd):
    exact = duck(odd).execute("""
        SELECT p.user_id, count(DISTINCT l.user_id) AS likers
        FROM photos p LEFT JOIN likes l ON l.photo_id = p.id
        WHERE p.user_id IS NOT NULL GROUP BY 1""").fetchall()
    got = {r.user_id: r.approx_likers for r in jobs.approx_creator_likers(spark, odd).collect()}
    assert set(got) == {u for u, _ in exact}
    close = sum(1 for u, n in exact if (n == 0 and got[u] == 0) or (n > 0 and abs(got[u] - n) <= 0.05 * n))
    assert close >= 0.95 * len(exact)
    assert all(got[u] == 0 for u, n in exact if n == 0)


def test_approx_creator_comments_within_error(spark, odd):
    exact = dict(duck(odd).execute("""
        SELECT p.user_id, count(DISTINCT c.id) FROM photos p LEFT JOIN comments c ON c.photo_id = p.id
        WHERE p.user_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.user_id: r.approx_comments for r in jobs.approx_creator_likers(spark, odd).collect()}
    assert set(got) == set(exact)
    assert sum(abs(got[u] - n) <= 0.05 * n for u, n in exact.items()) >= 0.95 * len(exact)


def test_approx_hourly_likers_within_error(spark, odd):
    exact = {h: counts for h, *counts in duck(odd).execute("""
        SELECT hour(created_at), count(*), count(DISTINCT user_id), count(DISTINCT photo_id)
        FROM likes GROUP BY 1""").fetchall()}
    for r in jobs.approx_hourly_likers(spark, odd).collect():
        rows, likers, photos = exact[r.like_hour]
        assert r.like_rows == rows
        assert abs(r.approx_likers - likers) <= 0.05 * likers
        assert abs(r.approx_photos - photos) <= 0.05 * photos


def test_engagement_quantiles_within_rank_error(spark, odd):
    con = duck(odd)
    per_type = defaultdict(list)
    for t, n in con.execute("""
            SELECT p.content_type, count(DISTINCT l.user_id) FROM photos p
            LEFT JOIN likes l ON l.photo_id = p.id GROUP BY p.id, p.content_type""").fetchall():
        per_type[t].append(n)
    for r in jobs.engagement_quantiles(spark, odd).collect():
        values = np.array(sorted(per_type[r.content_type]))
        assert r.photos == len(values) and r.max_likers == values.max()
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = (values <= v).mean()
            strictly = (values < v).mean()
            assert strictly - 0.01 <= q <= below + 0.01


def _edges(location):
    con = duckdb.connect()
    users = f"read_parquet('{location}/users.parquet')"
    return con.execute(f"""
        SELECT DISTINCT follower_id, followee_id FROM read_parquet('{location}/follows.parquet')
        WHERE follower_id <> followee_id AND follower_id IN (SELECT id FROM {users})
          AND followee_id IN (SELECT id FROM {users})""").fetchall(), \
        [r[0] for r in con.execute(f"SELECT id FROM {users}").fetchall()]


def test_pagerank_matches_power_iteration(spark):
    location = os.path.join(data_root(), "sf0.001")
    edges, ids = _edges(location)
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for a, _ in edges:
        out[index[a]] += 1
    rank = np.full(n, 1 / n)
    for _ in range(1000):
        incoming = np.zeros(n)
        for a, b in edges:
            incoming[index[b]] += rank[index[a]] / out[index[a]]
        new = 0.15 / n + 0.85 * (incoming + rank[out == 0].sum() / n)
        done = np.abs(new - rank).sum() < 1e-14
        rank = new
        if done:
            break
    got = {r.id: (r.rank, r.followers) for r in jobs.follower_pagerank(spark, location).collect()}
    assert abs(sum(v for v, _ in got.values()) - 1) < 1e-9
    for v in ids:
        assert abs(got[v][0] - rank[index[v]]) <= 1e-6 * rank[index[v]]
    followers = defaultdict(int)
    for _, b in edges:
        followers[b] += 1
    assert all(got[v][1] == followers[v] for v in ids)


def _solve_pagerank(ids, edges, damping=0.85):
    """PageRank by a dense linear solve, the dangling mass spread evenly."""
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    p = np.zeros((n, n))
    for a, b in edges:
        p[index[a], index[b]] = 1.0
    out = p.sum(axis=1)
    p[out > 0] /= out[out > 0][:, None]
    p[out == 0] = 1.0 / n
    rank = np.linalg.solve(np.eye(n) - damping * p.T, np.full(n, (1 - damping) / n))
    return {v: rank[index[v]] / rank.sum() for v in ids}


@pytest.mark.parametrize("rounds_per_checkpoint, broadcast_limit", [(5, None), (10, "-1")])
def test_pagerank_on_closed_cycles(spark, rounds_per_checkpoint, broadcast_limit):
    # Closed 2-, 3- and 4-cycles whose error only rotates, a chain into a
    # dangling user, a user outside the graph and a self-follow: the rounds
    # must still converge to the exact ranks however often they extrapolate.
    ids = list(range(1, 16))
    edges = [(1, 2), (2, 1), (3, 4), (4, 5), (5, 3), (6, 7), (7, 8), (8, 9), (9, 6),
             (10, 1), (10, 3), (11, 10), (12, 11), (12, 13), (13, 14), (14, 6), (11, 11)]
    users = spark.createDataFrame([(i,) for i in ids], "id bigint")
    follows = spark.createDataFrame(edges + [(1, 2), (99, 1)], "follower_id bigint, followee_id bigint")
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if broadcast_limit:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        got = {r.id: r.rank for r in GA.follower_pagerank(
            users, follows, rounds_per_checkpoint=rounds_per_checkpoint).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    expected = _solve_pagerank(ids, [(a, b) for a, b in edges if a != b])
    assert set(got) == set(ids)
    for v in ids:
        assert abs(got[v] - expected[v]) <= 1e-8 * expected[v]


def test_similar_creators_against_brute_force(spark):
    location = os.path.join(data_root(), "sf0.001")
    con = duckdb.connect()
    ids = {r[0] for r in con.execute(f"SELECT id FROM read_parquet('{location}/users.parquet')").fetchall()}
    follower_sets = defaultdict(set)
    for f, a in con.execute(f"""SELECT follower_id, followee_id FROM read_parquet('{location}/follows.parquet')
                                WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL""").fetchall():
        if a in ids:
            follower_sets[a].add(f)
    exact = {}
    for a, b in combinations(sorted(follower_sets), 2):
        j = len(follower_sets[a] & follower_sets[b]) / len(follower_sets[a] | follower_sets[b])
        exact[(a, b)] = j
    qualifying = {p: j for p, j in exact.items() if j >= 0.5}
    got = {(r.user_a, r.user_b): r.similarity for r in jobs.similar_creators(spark, location).collect()}
    assert set(got) == set(qualifying)
    assert all(abs(got[p] - qualifying[p]) < 1e-12 for p in got)


def test_similar_creators_with_a_prolific_follower(spark):
    from datetime import datetime

    from snapmetrics.schemas import SCHEMAS
    # Made-up graph: account 999 follows every creator 1..60, and each creator has
    # one other follower of its own; creator 61 is followed by 999 alone.
    t = datetime(2024, 1, 1)
    ids = list(range(1, 62)) + [999] + list(range(1001, 1061))
    users = spark.createDataFrame([(i, f"u{i}", t) for i in ids], SCHEMAS["users"])
    rows = [(999, c, t) for c in range(1, 62)] + [(1000 + c, c, t) for c in range(1, 61)]
    got = {(r.user_a, r.user_b): r.similarity
           for r in GA.similar_creators(users, spark.createDataFrame(rows, SCHEMAS["follows"])).collect()}
    assert got == {(c, 61): 0.5 for c in range(1, 61)}


def test_components_on_a_chain(spark):
    from datetime import datetime

    from snapmetrics.schemas import SCHEMAS
    # A long path plus an isolated user: components must not depend on the diameter.
    n = 40
    users = spark.createDataFrame([(i, f"u{i}", datetime(2024, 1, 1)) for i in range(n + 1)],
                                  SCHEMAS["users"])
    follows = spark.createDataFrame([(i + 1, i, datetime(2024, 1, 1)) for i in range(n - 1)],
                                    SCHEMAS["follows"])
    got = {r.id: (r.component_id, r.component_size)
           for r in GA.follow_components(users, follows).collect()}
    assert all(got[i] == (0, n) for i in range(n))
    assert got[n] == (n, 1)


def test_links_that_are_stars_need_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(GA, "reliable_checkpoint", lambda df: written.append(1) or df.localCheckpoint())
    links = spark.createDataFrame([(1, 5), (9, 1), (1, 1), (1, 5), (2, 3), (None, 4)], "u long, v long")
    found = sorted((r.id, r.component_id) for r in GA.connected_components(links).collect())
    assert found == [(1, 1), (2, 2), (3, 2), (5, 1), (9, 1)]
    assert len(written) == 1


def test_unsettled_ranks_are_an_error(spark):
    users = spark.createDataFrame([(i,) for i in range(1, 5)], "id bigint")
    follows = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "follower_id bigint, followee_id bigint")
    with pytest.raises(RuntimeError):
        GA.follower_pagerank(users, follows, max_rounds=3, rounds_per_checkpoint=3)


def test_communities_of_a_link_between_two_settle(spark):
    # Two users who only follow each other would swap labels for ever if both changed at once.
    users = spark.createDataFrame([(i, "u") for i in (1, 2, 3, 4)], "id bigint, username string")
    follows = spark.createDataFrame([(1, 2), (2, 1), (3, 4), (4, 3)], "follower_id bigint, followee_id bigint")
    got = {r.id: r.community_id for r in GA.follower_community_labels(users, follows).collect()}
    assert got[1] == got[2] != got[3] == got[4]
