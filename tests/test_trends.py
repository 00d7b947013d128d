"""Posting hours against plain least squares, and bursts against a search over all runs of days."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from snapmetrics import jobs
from snapmetrics.operators import trends
from snapmetrics.schemas import SCHEMAS
from tests.conftest import data_root
from tests.test_audience_jobs import hashtags_of_photos, rows_in


def least_squares(users, photos, likes, comments) -> dict[int, tuple]:
    """Effects of the smallest size among all that fit best, by regression on one column per hour after centring."""
    known, likers, written = {u[0] for u in users}, defaultdict(set), defaultdict(set)
    for user, photo, _ in likes:
        if user is not None:
            likers[photo].add(user)
    for comment, _, _, photo, _ in comments:
        written[photo].add(comment)
    posts = [(p[2], p[3].hour, math.log(1 + len(likers[p[0]]) + len(written[p[0]]))) for p in photos
             if p[3] is not None and p[2] in known]
    hours = sorted({hour for _, hour, _ in posts})
    x = np.array([[hour == h for h in hours] for _, hour, _ in posts], float)
    y = np.array([value for *_, value in posts])
    for owner in {o for o, *_ in posts}:
        own = np.array([o == owner for o, *_ in posts])
        x[own] -= x[own].mean(axis=0)
        y[own] -= y[own].mean()
    effects = np.linalg.lstsq(x, y, rcond=1e-9)[0]
    return {h: (sum(p[1] == h for p in posts), len({p[0] for p in posts if p[1] == h}), e) for h, e in zip(hours, effects)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_posting_hours_match_plain_least_squares(spark, folder):
    wanted = least_squares(*(rows_in(folder, n) for n in ("users", "photos", "likes", "comments")))
    got = {r.posting_hour: tuple(r)[1:] for r in jobs.posting_hour_effect(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(wanted) and wanted
    for hour, (photos, creators, effect) in wanted.items():
        assert got[hour][:2] == (photos, creators) and abs(got[hour][2] - effect) < 1e-6


def test_posting_hours_ignore_how_well_a_creator_usually_does(spark):
    """A star posts at 9 and 10, a beginner at 10 and 11; every hour later gets one more ln-step of likes."""
    at = lambda hour: datetime(2024, 1, 1, hour)
    photos = [(1, "u", 1, at(9), None), (2, "u", 1, at(10), None), (3, "u", 2, at(10), None), (4, "u", 2, at(11), None),
              (5, "u", 3, at(20), None), (6, "u", None, at(9), None), (7, "u", 1, None, None)]
    likes = [(fan, photo, None) for photo, n in {1: 63, 2: 127, 3: 1, 4: 3, 5: 40}.items() for fan in range(n)]
    table = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    users = table("users", [(i, "u", at(0)) for i in (1, 2, 3)])
    out = trends.posting_hour_effect(users, table("photos", photos), table("likes", likes), table("comments", []))
    step = math.log(2)
    assert {r.posting_hour: round(r.effect, 9) for r in out.collect()} == {
        9: round(-step, 9), 10: 0.0, 11: round(step, 9), 20: 0.0}
    assert trends.posting_hour_effect(users, table("photos", []), table("likes", []), table("comments", [])).collect() == []


def searched_bursts(folder) -> set[tuple]:
    photos, likes, comments, tags, photo_tags = (rows_in(folder, n) for n in ("photos", "likes", "comments", "tags", "photo_tags"))
    canonical, hashtags = hashtags_of_photos(tags, photo_tags)
    existing, first = {p[0] for p in photos}, {}
    for user, photo, at in likes:
        if user is not None and at is not None and photo in existing:
            first[user, photo] = min(at, first.get((user, photo), at))
    events = [(photo, at.date()) for (_, photo), at in first.items()]
    events += [(photo, at.date()) for _, _, _, photo, at in comments if at is not None and photo in existing]
    total, own = Counter(day for _, day in events), defaultdict(Counter)
    for photo, day in events:
        for tag in hashtags[photo]:
            own[tag][day] += 1
    n = (max(total) - min(total)).days + 1
    until, seen = {}, 0
    for i in range(n):
        day = min(total) + timedelta(days=i)
        seen += total[day]
        until[day] = seen
    found = set()
    for tag, days in own.items():
        active, rate = sorted(days), sum(days.values()) / seen
        best = [(0.0, ())]  # best total weight and runs within the first so many active days
        for last in range(len(active)):
            options, r = [best[-1]], 0
            for start in range(last, -1, -1):
                r += days[active[start]]
                d = until[active[last]] - until[active[start]] + total[active[start]]
                weight = r * math.log(2) - d * math.log1p(rate) - math.log(n)
                options.append((best[start][0] + weight, (*best[start][1], (tag, active[start], active[last], r))))
            best.append(max(options, key=lambda o: o[0]))
        found.update(best[-1][1])
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_bursts_are_the_best_of_all_runs(spark, folder):
    wanted = searched_bursts(folder)
    got = jobs.tag_burst_periods(spark, os.path.join(data_root(), folder)).collect()
    assert {(r.canonical_id, r.burst_start, r.burst_end, r.interactions) for r in got} == wanted
    assert all(r.weight > 0 for r in got)


def test_planted_burst_is_found_and_steady_tag_is_not(spark):
    """Two made-up hashtags with the same number of likes: one has 30 of its 40 within three days."""
    day = lambda i: datetime(2024, 1, 1) + timedelta(days=i)
    steady = [(1000 + i, 1, day(5 * i)) for i in range(40)]
    bursting = [(i, 2, day(100 + i % 3)) for i in range(30)] + [(100 + i, 2, day(20 * i)) for i in range(10)]
    others = [(5000 + i, 3, day(i % 200)) for i in range(600)]
    table = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    out = trends.tag_burst_periods(
        table("photos", [(i, "u", 1, day(0), None) for i in (1, 2, 3)]), table("likes", steady + bursting + others), table("comments", []),
        table("tags", [(1, "steady", day(0)), (2, "Rush", day(0))]), table("photo_tags", [(1, 1), (2, 2)])).collect()
    assert [(r.name_key, r.burst_start, r.burst_end) for r in out] == [("rush", day(100).date(), day(102).date())]
