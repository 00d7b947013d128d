"""Winning and keeping an audience: attribution, cleaning, win-back, hashtag pairs and partner choice.

Where no SQL states the answer, results are compared with plain Python over
the same tables.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from snapmetrics import jobs
from snapmetrics.functions.text import fold_value
from snapmetrics.operators import attribution, cleaning, hashtag_pairs, winback
from snapmetrics.plans.storage import fresh_location
from snapmetrics.schemas import SCHEMAS
from snapmetrics.sources.tables import load_dataset
from tests.conftest import data_root, duck


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=day, hours=hour)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def rows_in(folder: str, name: str) -> list[tuple]:
    return duck(os.path.join(data_root(), folder)).execute(f"SELECT * FROM {name}").fetchall()


# Attribution -------------------------------------------------------------------------------

def test_follow_is_credited_to_the_post_liked_last(spark):
    users = table(spark, "users", [(i, f"u{i}", at(0)) for i in range(1, 7)])
    photos = table(spark, "photos", [(10, "a", 1, at(0), None), (11, "b", 1, at(0), None), (20, "c", 2, at(0), None)])
    likes = table(spark, "likes", [
        (2, 10, at(1)), (2, 11, at(2)), (2, 10, at(9)),           # last like before the follow on day 3: photo 11
        (3, 11, at(3)), (3, 10, at(3)), (3, 10, at(3)),           # same instant as the follow: the smaller id
        (4, 10, None), (4, 20, at(1)),                            # no time; another creator's photo
        (5, 10, at(1)), (1, 10, at(1))])
    follows = table(spark, "follows", [
        (2, 1, at(3)), (2, 1, at(12)), (3, 1, at(3)), (4, 1, at(5)), (5, 1, None), (1, 1, at(5)), (99, 1, at(5)), (6, 2, at(5))])
    out = attribution.follow_attribution(users, photos, likes, follows)
    assert {tuple(r) for r in out.collect()} == {(1, 11, 1), (1, 10, 1), (1, None, 1), (2, None, 1)}


# Cleaning ------------------------------------------------------------------------------------

def test_cleaning_cascades_and_keeps_every_rejected_row(spark):
    tables = {
        "users": [(1, "a", at(0)), (2, None, at(0)), (3, "c", at(0))],
        "tags": [(1, "sea", at(0)), (2, None, at(0))],
        "photos": [(10, "u", 1, at(0), None), (11, "u", 2, at(0), "Reel"), (12, None, 1, at(0), None)],
        "comments": [(5, "hi", 1, 10, at(2)), (4, "hi", 1, 10, at(3)), (6, "hi ", 1, 10, at(2)), (7, "hi", 1, 11, at(2))],
        "likes": [(1, 10, at(1))] * 3 + [(1, 10, at(2)), (1, 11, at(1)), (1, 11, at(1)), (2, 10, at(1)), (None, 11, at(1))],
        "follows": [(1, 3, at(1)), (1, 3, at(1)), (1, 2, at(1))],
        "photo_tags": [(10, 1), (10, 1), (10, 2), (11, 1), (None, 1)],
    }
    output = fresh_location(spark, "clean-by-hand")
    summary = cleaning.clean_social_tables(spark, {n: table(spark, n, rows) for n, rows in tables.items()}, output)
    assert {r[0]: tuple(r[1:]) for r in summary.collect()} == {
        "users": (3, 1, 0, 0, 2), "tags": (2, 1, 0, 0, 1), "photos": (3, 1, 1, 0, 1), "comments": (4, 0, 1, 1, 2),
        "likes": (8, 1, 3, 2, 2), "follows": (3, 0, 1, 1, 1), "photo_tags": (5, 1, 2, 1, 1)}
    clean = load_dataset(spark, f"{output}/clean")
    assert {r.id for r in clean.comments.collect()} == {4, 6}
    rejected = Counter()
    for row in cleaning.read_rejected(spark, output).collect():
        rejected[row.table_name, row.reason] += row.copies
    assert rejected["likes", "orphan_rows"] == 3 and rejected["likes", "repeated_rows"] == 2
    assert sum(rejected.values()) == sum(len(rows) for rows in tables.values()) - summary.groupBy().sum("clean_rows").first()[0]


def test_clean_tables_have_nothing_left_to_reject(spark):
    output = fresh_location(spark, "clean-twice")
    first = cleaning.clean_social_tables(spark, load_dataset(spark, os.path.join(data_root(), "odd")), output)
    again = jobs.clean_social_tables(spark, f"{output}/clean")
    assert {(r.table_name, r.clean_rows) for r in first.collect()} == {(r.table_name, r.input_rows) for r in again.collect()}
    assert all(r.input_rows == r.clean_rows for r in again.collect())
    assert jobs.like_state(spark, f"{output}/clean").count() > 0


# Win-back ------------------------------------------------------------------------------------

def hashtags_of_photos(tags, photo_tags) -> tuple[dict, dict]:
    """Canonical id per tag id, and the canonical hashtags of each photo."""
    smallest: dict = {}
    for tag, name, _ in sorted(tags, key=lambda r: r[0]):
        smallest.setdefault(tag if name is None else fold_value(name, True), tag)
    canonical = {tag: smallest[tag if name is None else fold_value(name, True)] for tag, name, _ in tags}
    of_photo = defaultdict(set)
    for photo, tag in photo_tags:
        if photo is not None and tag in canonical:
            of_photo[photo].add(canonical[tag])
    return canonical, of_photo


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_reengagement_audience_matches_plain_python(spark, folder):
    users, photos, likes, comments, tags, photo_tags = (
        rows_in(folder, n) for n in ("users", "photos", "likes", "comments", "tags", "photo_tags"))
    _, hashtags = hashtags_of_photos(tags, photo_tags)
    owner, known = {p[0]: p[2] for p in photos}, {u[0] for u in users}
    liked = defaultdict(set)
    for user, photo in [(r[0], r[1]) for r in likes] + [(r[2], r[3]) for r in comments]:
        if photo in owner and owner[photo] != user:
            liked[user].add(photo)

    def favourite(values):
        counts = Counter(values)
        return min(((-n, v) for v, n in counts.items()), default=(0, None))

    location = os.path.join(data_root(), folder)
    quiet = {r.id: r.username for r in jobs.low_activity_users(spark, location).collect()}
    wanted = set()
    for user, name in quiet.items():
        n_tag, tag = favourite(t for p in liked[user] for t in hashtags[p])
        n_creator, creator = favourite(owner[p] for p in liked[user] if owner[p] in known)
        wanted.add((user, name, tag, -n_tag, creator, -n_creator))
    got = jobs.reengagement_audience(spark, location).collect()
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_churn_risk_ranks_users_who_fell_silent_higher(spark):
    """Scores from all but the last 90 days are held against what happened in them."""
    t = load_dataset(spark, os.path.join(data_root(), "sf0.1"))
    times = {"photos": "created_dat", "likes": "created_at", "comments": "created_at"}
    end = max(t[n].agg({c: "max"}).first()[0] for n, c in times.items())
    cut = end - timedelta(days=90)
    past = {n: t[n].where(t[n][c] <= cut) for n, c in times.items()}
    scores = winback.churn_risk_scores(t.users, past["photos"], past["likes"], past["comments"]).collect()
    later = set()
    for name, column in times.items():
        later |= {r[0] for r in t[name].where(t[name][column] > cut).select("user_id").distinct().collect()}
    silent = np.sort([r.churn_risk for r in scores if r.id not in later])
    active = np.array([r.churn_risk for r in scores if r.id in later])
    assert min(len(silent), len(active)) >= 500 and 0 <= silent.min() and silent.max() <= 1
    below = np.searchsorted(silent, active, "left") + np.searchsorted(silent, active, "right")
    assert 1 - below.mean() / (2 * len(silent)) > 0.6


def test_churn_cases_only_know_their_past(spark):
    users = table(spark, "users", [(1, "a", at(0)), (2, "b", at(0))])
    likes = [(1, 1, at(400)), (1, 1, at(350)), (1, 1, at(220)), (2, 1, at(210)), (2, 1, at(209))]
    none = {n: table(spark, n, []) for n in ("photos", "comments")}
    cases = lambda rows: {(r.id, r.last_active): r.asDict() for r in winback.activity_periods(
        users, none["photos"], table(spark, "likes", rows), none["comments"]).collect()}
    found = cases(likes)
    assert {(k[0], r["period"], r["events"], r["previous_events"], r["past_events"], r["silent_after"])
            for k, r in found.items()} == {(1, 0, 2, 0, 1, 1.0), (1, 2, 1, 0, 0, 1.0), (2, 2, 2, 0, 0, 1.0)}
    more = cases(likes + [(2, 1, at(300))])  # user 2 comes back: only the label of the past case changes
    old, new = found[2, at(210)], more[2, at(210)]
    assert (old.pop("silent_after"), new.pop("silent_after")) == (1.0, 0.0) and old == new


def test_churn_risk_without_a_past(spark):
    users, likes = table(spark, "users", [(1, "a", at(0))]), table(spark, "likes", [(1, 1, at(3))])
    photos, comments = table(spark, "photos", []), table(spark, "comments", [])
    assert [tuple(r) for r in winback.churn_risk_scores(users, photos, likes, comments).collect()] == [(1, at(3), 1, 0.5)]
    assert winback.churn_risk_scores(users, photos, likes.limit(0), comments).collect() == []


# Hashtag pairs -------------------------------------------------------------------------------

@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_hashtag_pairs_match_plain_python(spark, folder):
    photos, tags, photo_tags = (rows_in(folder, n) for n in ("photos", "tags", "photo_tags"))
    _, hashtags = hashtags_of_photos(tags, photo_tags)
    names = {tag: None if name is None else fold_value(name, True) for tag, name, _ in tags}
    n, uses, pairs = Counter(), Counter(), Counter()
    for photo, _, _, posted, _ in photos:
        if posted is not None:
            month = posted.date().replace(day=1)
            n[month] += 1
            uses.update((month, tag) for tag in hashtags[photo])
            pairs.update((month, *pair) for pair in combinations(sorted(hashtags[photo]), 2))
    wanted = set()
    for (month, a, b), together in pairs.items():
        lift = Fraction(together * n[month], uses[month, a] * uses[month, b])
        if lift > 1:
            wanted.add((month, a, b, names[a], names[b], together, together / n[month], float(lift)))
    got = jobs.tag_cooccurrence_lift(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == len(wanted) > 0 and {tuple(r) for r in got} == wanted


def test_spellings_of_one_name_never_pair(spark):
    photos = table(spark, "photos", [(i, "u", 1, at(i % 2), None) for i in range(4)])
    tags = table(spark, "tags", [(1, "Sea", at(0)), (2, "#sea ", at(0)), (3, "sun", at(0)), (4, None, at(0))])
    links = table(spark, "photo_tags", [(0, 1), (0, 2), (0, 3), (0, 3), (1, 4), (2, 4), (2, 99), (None, 1)])
    out = hashtag_pairs.tag_cooccurrence_lift(photos, tags, links).collect()
    assert [tuple(r)[1:] for r in out] == [(1, 3, "sea", "sun", 1, 0.25, 4.0)]


# Partners for campaigns ------------------------------------------------------------------------

def plain_greedy(users, photos, follows, k=10):
    ids, owners = {u[0] for u in users}, {p[2] for p in photos}
    fans = defaultdict(set)
    for fan, creator, _ in follows:
        if fan != creator and fan in ids and creator in ids & owners:
            fans[creator].add(fan)
    covered, picks = set(), []
    while len(picks) < k:
        gain, minus_id = max(((len(f - covered), -c) for c, f in fans.items()), default=(0, 0))
        if not gain:
            break
        covered |= fans[-minus_id]
        picks.append((len(picks) + 1, -minus_id, len(fans[-minus_id]), gain, len(covered)))
    return picks


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_creator_selection_equals_a_plain_greedy_loop(spark, folder):
    wanted = plain_greedy(*(rows_in(folder, n) for n in ("users", "photos", "follows")))
    out = jobs.campaign_creator_selection(spark, os.path.join(data_root(), folder)).collect()
    assert [(r.pick, r.id, r.followers, r.added_followers, r.total_reach) for r in out] == wanted


def solved_ranks(users, follows, accounts, d=0.85):
    """Audience and exact ranks of each campaign, from one dense linear system."""
    ids = sorted({u[0] for u in users})
    place = {user: i for i, user in enumerate(ids)}
    edges = {(place[a], place[b]) for a, b, _ in follows if a != b and a in place and b in place}
    out = Counter(a for a, _ in edges)
    move = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        move[b, a] = 1 / out[a]
    dangling = np.array([out[i] == 0 for i in range(len(ids))], float)
    found = {}
    for campaign in {c for c, _ in accounts if c is not None}:
        own = {place[u] for c, u in accounts if c == campaign and u in place}
        audience = {a for a, b in edges if b in own}
        if audience:
            s = np.array([i in audience for i in range(len(ids))]) / len(audience)
            rank = np.linalg.solve(np.eye(len(ids)) - d * (move + np.outer(s, dangling)), (1 - d) * s)
            found[campaign] = ids, own, audience, edges, rank
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_hashtags_of_an_audience_match_plain_python(spark, folder):
    users, photos, likes, comments, follows, tags, photo_tags, accounts = (rows_in(folder, n) for n in (
        "users", "photos", "likes", "comments", "follows", "tags", "photo_tags", "campaign_accounts"))
    _, hashtags = hashtags_of_photos(tags, photo_tags)
    names = {tag: None if name is None else fold_value(name, True) for tag, name, _ in tags}
    ids, owner, taste = {u[0] for u in users}, {p[0]: p[2] for p in photos}, defaultdict(set)
    for user, photo in [(r[0], r[1]) for r in likes] + [(r[2], r[3]) for r in comments]:
        if user in ids and photo in owner and owner[photo] != user:
            for tag in hashtags[photo]:
                taste[tag].add(user)
    wanted = set()
    for campaign in {c for c, _ in accounts if c is not None}:
        own = {u for c, u in accounts if c == campaign} & ids
        audience = {a for a, b, _ in follows if b in own and a != b and a in ids}
        for tag, fond in taste.items():
            both = len(fond & audience)
            if both and (lift := Fraction(both * len(users), len(audience) * len(fond))) > 1:
                wanted.add((campaign, tag, names[tag], both, len(fond), float(lift)))
    got = jobs.campaign_hashtag_fit(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == len(wanted) > 0 and {tuple(r) for r in got} == wanted
