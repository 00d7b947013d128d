"""Follow graph reports: degrees, follow-backs, influence and ambassadors.

``follows`` is a directed, timestamped edge list (follower -> followee). The
reports here are aggregates and keyed self-joins on it; iterative graph
algorithms live in :mod:`snapmetrics.operators.graph_algorithms`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.functions.numeric import rounded_ratio
from snapmetrics.operators import measures as M


def follow_degrees(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Distinct followers and distinct accounts followed, for every user."""
    out = M.attach(users, M.followers(follows), M.following(follows))
    return (out.select("id", "username", F.col("followers").alias("total_followers"),
                       F.col("following").alias("total_following"))
            .orderBy(F.col("total_followers").desc(), F.col("id")))


def follow_backs(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Follows f1 = A->B made after an earlier B->A follow f2.

    An equi-join on the swapped id pair with a strict time residual, so the
    join is keyed (never a nested loop); a repeated pair multiplies rows as
    its definition requires. ``followed_at`` is f1's (later) time and
    ``followed_back_at`` f2's (earlier) time.
    """
    f1 = follows.select(F.col("follower_id").alias("a"), F.col("followee_id").alias("b"),
                        F.col("created_at").alias("followed_at"))
    f2 = follows.select(F.col("followee_id").alias("a"), F.col("follower_id").alias("b"),
                        F.col("created_at").alias("followed_back_at"))
    pairs = f1.join(f2, ["a", "b"]).where(F.col("followed_back_at") < F.col("followed_at"))
    names_a = users.select(F.col("id").alias("a"), F.col("username").alias("user_name"))
    names_b = users.select(F.col("id").alias("b"), F.col("username").alias("followed_user_name"))
    return (pairs.join(names_a, "a").join(names_b, "b")
            .select(F.col("a").alias("user_id"), "user_name", F.col("b").alias("followed_user_id"),
                    "followed_user_name", "followed_at", "followed_back_at")
            .orderBy("user_id", "followed_user_id", "followed_at", "followed_back_at"))


def influencer_scores(users: DataFrame, photos: DataFrame, likes: DataFrame,
                      comments: DataFrame, follows: DataFrame, ideal: tuple[int, int] = (10, 300),
                      potential: tuple[int, int] = (5, 150)) -> DataFrame:
    """Engagement received per follower and an influence label, for every user.

    ``ideal`` and ``potential`` are (minimum followers, minimum engagement).
    The rate is not a percentage and is NULL without followers.
    """
    m = M.engagement(users, photos, likes, comments, posters_only=False, with_posts=False)
    m = m.join(M.followers(follows).withColumnRenamed("uid", "id"), "id", "left") \
        .withColumn("followers", F.coalesce(F.col("followers"), F.lit(0).cast(T.LongType())))
    f, e = F.col("followers"), F.col("engagement")
    category = (F.when((f >= ideal[0]) & (e >= ideal[1]), "Ideal Influencer")
                .when((f >= potential[0]) & (e >= potential[1]), "Potential Influencer")
                .otherwise("Low Influence"))
    return (m.select("id", "username", f.alias("follower_count"),
                     F.col("likers_received").alias("total_likes_received"),
                     F.col("comments_received").alias("total_comments_received"),
                     e.alias("total_engagement"), rounded_ratio(e, f).alias("engagement_rate"),
                     category.alias("influencer_category"))
            .orderBy(F.col("engagement_rate").desc_nulls_last(), F.col("id")))


def brand_ambassadors(users: DataFrame, follows: DataFrame, photos: DataFrame,
                      min_followers: int = 70, min_posts: int = 5) -> DataFrame:
    """Potential brand ambassadors and advocates from followers and posts."""
    m = M.attach(users, M.followers(follows), M.posts(photos))
    f, p = F.col("followers"), F.col("posts")
    category = (F.when((f >= min_followers) & (p >= min_posts), "Potential Brand Ambassador")
                .when((f >= min_followers) & p.between(1, min_posts - 1), "Potential Advocate")
                .otherwise("Regular User"))
    return (m.select("id", "username", f.alias("follower_count"), p.alias("total_posts"),
                     category.alias("ambassador_category"))
            .orderBy(F.col("follower_count").desc(), F.col("total_posts").desc(), F.col("id")))


def reciprocal_follow_pairs(follows: DataFrame) -> DataFrame:
    """Unordered pairs of distinct users who follow each other, at any times.

    One aggregation on the unordered pair replaces a self-join: each
    direction's earliest time is kept, and a pair qualifies when both
    directions occur.
    """
    edges = follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull()
                          & (F.col("follower_id") != F.col("followee_id")))
    lo = F.least("follower_id", "followee_id")
    hi = F.greatest("follower_id", "followee_id")
    forward = F.col("follower_id") < F.col("followee_id")
    pairs = edges.groupBy(lo.alias("user_a"), hi.alias("user_b")).agg(
        F.max(F.when(forward, 1).otherwise(0)).alias("has_ab"),
        F.max(F.when(~forward, 1).otherwise(0)).alias("has_ba"),
        F.min(F.when(forward, F.col("created_at"))).alias("first_ab"),
        F.min(F.when(~forward, F.col("created_at"))).alias("first_ba"))
    return (pairs.where((F.col("has_ab") == 1) & (F.col("has_ba") == 1))
            .select("user_a", "user_b",
                    F.when(F.col("first_ab").isNotNull() & F.col("first_ba").isNotNull(),
                           F.greatest("first_ab", "first_ba")).alias("first_mutual_at")))


def follower_growth_monthly(follows: DataFrame) -> DataFrame:
    """New distinct followers per followee and month, with the running total.

    The running total is a window per followee over its months, whose number
    is bounded by the time range of the data, not by the follower count.
    """
    first = (follows.where(F.col("followee_id").isNotNull() & F.col("follower_id").isNotNull()
                           & F.col("created_at").isNotNull())
             .groupBy("followee_id", "follower_id").agg(F.min("created_at").alias("first_at")))
    monthly = (first.groupBy("followee_id",
                             F.trunc(F.col("first_at").cast(T.DateType()), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("new_followers")))
    running = Window.partitionBy("followee_id").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("followee_id", "month", "new_followers",
                          F.sum("new_followers").over(running).alias("total_followers"))


# Equivalent SQL (DuckDB), run by the tests for the follow-graph reports.
FOLLOW_DEGREES_SQL = """
WITH fr AS (SELECT followee_id AS uid, count(DISTINCT follower_id) AS n FROM follows
            WHERE followee_id IS NOT NULL GROUP BY 1),
fg AS (SELECT follower_id AS uid, count(DISTINCT followee_id) AS n FROM follows
       WHERE follower_id IS NOT NULL GROUP BY 1)
SELECT u.id, u.username, coalesce(fr.n, 0) AS total_followers, coalesce(fg.n, 0) AS total_following
FROM users u LEFT JOIN fr ON u.id = fr.uid LEFT JOIN fg ON u.id = fg.uid
ORDER BY total_followers DESC, id"""

FOLLOW_BACKS_SQL = """
SELECT f1.follower_id AS user_id, u1.username AS user_name, f1.followee_id AS followed_user_id,
       u2.username AS followed_user_name, f1.created_at AS followed_at,
       f2.created_at AS followed_back_at
FROM follows f1
JOIN follows f2 ON f2.follower_id = f1.followee_id AND f2.followee_id = f1.follower_id
                AND f2.created_at < f1.created_at
JOIN users u1 ON u1.id = f1.follower_id
JOIN users u2 ON u2.id = f1.followee_id
ORDER BY user_id, followed_user_id, followed_at, followed_back_at"""

INFLUENCER_SCORES_SQL = """
WITH owners AS (SELECT id AS photo_id, user_id AS owner FROM photos WHERE user_id IS NOT NULL),
lk AS (SELECT o.owner AS uid, count(DISTINCT l.user_id) AS n FROM likes l
       JOIN owners o ON l.photo_id = o.photo_id GROUP BY 1),
cm AS (SELECT o.owner AS uid, count(DISTINCT c.id) AS n FROM comments c
       JOIN owners o ON c.photo_id = o.photo_id GROUP BY 1),
fr AS (SELECT followee_id AS uid, count(DISTINCT follower_id) AS n FROM follows
       WHERE followee_id IS NOT NULL GROUP BY 1),
m AS (SELECT u.id, u.username, coalesce(fr.n, 0) AS follower_count,
             coalesce(lk.n, 0) AS total_likes_received, coalesce(cm.n, 0) AS total_comments_received
      FROM users u LEFT JOIN fr ON u.id = fr.uid LEFT JOIN lk ON u.id = lk.uid
      LEFT JOIN cm ON u.id = cm.uid)
SELECT id, username, follower_count, total_likes_received, total_comments_received,
       total_likes_received + total_comments_received AS total_engagement,
       CAST((200 * (total_likes_received + total_comments_received) + follower_count)
            // (2 * nullif(follower_count, 0)) AS DOUBLE) / 100 AS engagement_rate,
       CASE WHEN follower_count >= 10 AND total_likes_received + total_comments_received >= 300
              THEN 'Ideal Influencer'
            WHEN follower_count >= 5 AND total_likes_received + total_comments_received >= 150
              THEN 'Potential Influencer'
            ELSE 'Low Influence' END AS influencer_category
FROM m ORDER BY engagement_rate DESC NULLS LAST, id"""

BRAND_AMBASSADORS_SQL = """
WITH fr AS (SELECT followee_id AS uid, count(DISTINCT follower_id) AS n FROM follows
            WHERE followee_id IS NOT NULL GROUP BY 1),
posts AS (SELECT user_id AS uid, count(DISTINCT id) AS n FROM photos WHERE user_id IS NOT NULL GROUP BY 1),
m AS (SELECT u.id, u.username, coalesce(fr.n, 0) AS follower_count, coalesce(posts.n, 0) AS total_posts
      FROM users u LEFT JOIN fr ON u.id = fr.uid LEFT JOIN posts ON u.id = posts.uid)
SELECT id, username, follower_count, total_posts,
       CASE WHEN follower_count >= 70 AND total_posts >= 5 THEN 'Potential Brand Ambassador'
            WHEN follower_count >= 70 AND total_posts BETWEEN 1 AND 4 THEN 'Potential Advocate'
            ELSE 'Regular User' END AS ambassador_category
FROM m ORDER BY follower_count DESC, total_posts DESC, id"""

RECIPROCAL_FOLLOW_PAIRS_SQL = """
WITH e AS (SELECT follower_id AS a, followee_id AS b, min(created_at) AS t FROM follows
           WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
           GROUP BY 1, 2)
SELECT x.a AS user_a, x.b AS user_b,
       CASE WHEN x.t IS NOT NULL AND y.t IS NOT NULL THEN greatest(x.t, y.t) END AS first_mutual_at
FROM e x JOIN e y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b"""

FOLLOWER_GROWTH_MONTHLY_SQL = """
WITH first AS (SELECT followee_id, follower_id, min(created_at) AS first_at FROM follows
               WHERE followee_id IS NOT NULL AND follower_id IS NOT NULL AND created_at IS NOT NULL
               GROUP BY 1, 2),
m AS (SELECT followee_id, CAST(date_trunc('month', first_at) AS DATE) AS month, count(*) AS new_followers
      FROM first GROUP BY 1, 2)
SELECT followee_id, month, new_followers,
       CAST(sum(new_followers) OVER (PARTITION BY followee_id ORDER BY month) AS BIGINT) AS total_followers
FROM m"""
