"""Thresholds, half-way rounding, remainders of negative ids and relabel guards."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from snapmetrics.functions.numeric import rounded_ratio
from snapmetrics.operators import campaigns as C
from snapmetrics.operators import updates as U
from snapmetrics.schemas import SCHEMAS


@pytest.mark.parametrize("n,d,expected", [
    (201, 200, 1.01), (23, 40, 0.58), (1, 3, 0.33), (2, 3, 0.67), (0, 5, 0.0),
    (5, 0, None), (None, 5, None), (-201, 200, -1.01), (1, 8, 0.13), (7, 1, 7.0)])
def test_rounded_ratio_is_half_up(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(rounded_ratio("n", "d")).first()[0] == expected


def test_rounded_ratio_matches_exact_decimal_arithmetic(spark):
    pairs = [(n, d) for n in range(0, 120, 7) for d in range(1, 90, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.r for r in df.select("n", "d", rounded_ratio("n", "d").alias("r")).collect()}
    for n, d in pairs:
        want = float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[(n, d)] == want


def test_campaign_tiers_use_unrounded_rate(spark):
    # Made-up campaign rows testing each boundary of the conversion-rate tiers.
    rows = [(1, "a", 100, 10000, 499), (2, "b", 100, 10000, 500), (3, "c", 100, 10000, 999),
            (4, "d", 100, 20000, 1999), (5, "e", 100, 10000, 1000), (6, "f", 0, 0, 0),
            (7, "g", None, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["ad_campaigns"])
    out = {r.campaign_id: r for r in C.campaign_performance(df).collect()}
    assert out[1].campaign_performance_status == "Low Performing Campaign"
    assert out[2].campaign_performance_status == "Moderate Performing Campaign"
    assert out[3].campaign_performance_status == "Moderate Performing Campaign"
    assert out[4].campaign_performance_status == "Low Performing Campaign"
    assert out[4].conversion_rate == 10.0
    assert out[5].campaign_performance_status == "High Performing Campaign"
    assert out[6].conversion_rate is None and out[6].click_through_rate is None
    assert out[6].campaign_performance_status == "Low Performing Campaign"
    assert out[7].total_clicks is None


def test_campaign_report_is_ordered_by_conversion(spark):
    # Made-up campaigns with rates worked out by hand.
    rows = [(21, "rain boots", 16000, 400, 26), (22, "city maps", 12500, 500, 15),
            (23, "tea sampler", 20000, 1000, 125), (24, "desk lamps", 3000, 100, 7)]
    out = C.campaign_performance(spark.createDataFrame(rows, SCHEMAS["ad_campaigns"])).collect()
    assert [(r.campaign_id, r.click_through_rate, r.conversion_rate,
             r.campaign_performance_status.split()[0]) for r in out] == [
        (23, 5.0, 12.5, "High"), (24, 3.33, 7.0, "Moderate"), (21, 2.5, 6.5, "Moderate"),
        (22, 4.0, 3.0, "Low")]


def test_ratio_of_large_counts_is_rounded_once(spark):
    pairs = [(10_000, 200_000_001), (10_000, 200_000_000), (10_000, 199_999_999),
             *((n, d) for d in (1_000_001, 987_654_321, 10_000_000_019)
               for k in (1, 2, 777) for n in ((2 * k - 1) * d // 200, (2 * k - 1) * d // 200 + 1))]
    df = spark.createDataFrame(pairs, "n long, d long")
    for n, d, got in df.select("n", "d", rounded_ratio("n", "d")).collect():
        assert got == float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), (n, d)


def test_backfill_keeps_sign_of_remainder(spark):
    rows = [(-2, None), (-3, None), (-1, None), (None, None), (4, " photo")]
    df = spark.createDataFrame([(i, "u", 1, datetime(2024, 1, 1), t) for i, t in rows],
                               SCHEMAS["photos"])
    out = U.backfill_content_type(df)
    got = [r.content_type for r in out.collect()]
    assert got == ["Reel", "Photo", "Reel", "Reel", " photo"]
    again = U.backfill_content_type(out)
    assert [r.content_type for r in again.collect()] == got


def test_relabel_guards(spark):
    rows = [(-1, 1, 1, "Like"), (0, 1, 1, "Like"), (1, 1, 1, "Like"), (2, 1, 1, "like"),
            (3, 1, 1, None), (None, 1, 1, "Like"), (4, 1, 1, " Like")]
    df = spark.createDataFrame(rows, SCHEMAS["user_interactions"])
    got = [r.engagement_type for r in U.relabel_interactions(df).collect()]
    assert got == ["Like", "Like", "Heart", "like", None, "Like", " Like"]
    folded = [r.engagement_type for r in
              U.relabel_interactions(df, collation="UTF8_LCASE").collect()]
    assert folded[3] == "Heart"
    twice = U.relabel_interactions(U.relabel_interactions(df))
    assert [r.engagement_type for r in twice.collect()] == got


def _activity_users(spark, counts):
    """Users whose like counts give exactly the requested activity totals."""
    users = spark.createDataFrame([(i, f"u{i}", datetime(2024, 1, 1)) for i in range(len(counts))],
                                  SCHEMAS["users"])
    likes = spark.createDataFrame(
        [(i, 1000 + k, datetime(2024, 1, 1)) for i, n in enumerate(counts) for k in range(n)],
        SCHEMAS["likes"])
    photos = spark.createDataFrame([], SCHEMAS["photos"])
    comments = spark.createDataFrame([], SCHEMAS["comments"])
    return users, photos, likes, comments


def test_sessions_split_only_beyond_the_gap(spark):
    from datetime import timedelta
    from snapmetrics.operators.likes import like_sessions
    t0 = datetime(2024, 3, 1, 23, 50)
    gaps = [0, 30, 30, 31, 0, 5, 29, 61]
    times, t = [], t0
    for g in gaps:
        t = t + timedelta(minutes=g)
        times.append(t)
    rows = [(1, i % 3, ts) for i, ts in enumerate(times)] + [(1, 9, None), (None, 9, t0)]
    likes = spark.createDataFrame(rows, SCHEMAS["likes"])
    got = sorted((r.session_start, r.session_end, r.like_rows, r.photos)
                 for r in like_sessions(likes).collect())
    assert got == [(times[0], times[2], 3, 3), (times[3], times[6], 4, 3), (times[7], times[7], 1, 1)]
