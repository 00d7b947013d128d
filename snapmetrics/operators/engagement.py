"""Creator engagement: what a user's photos receive.

Engagement of a creator is distinct likers plus distinct comments over all of
their photos. Ranks come from :mod:`snapmetrics.plans.ranking`, which ranks a
histogram of scores instead of sorting every creator in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.functions.numeric import rounded_ratio, zero_if_null
from snapmetrics.operators import measures as M
from snapmetrics.plans.ranking import with_rank


def _creators(users, photos, likes, comments) -> DataFrame:
    return (M.engagement(users, photos, likes, comments, posters_only=True)
            .select("id", "username", "posts",
                    F.col("likers_received").alias("total_likes"),
                    F.col("comments_received").alias("total_comments"),
                    F.col("engagement").alias("total_engagement")))


def creator_engagement_rank(users: DataFrame, photos: DataFrame, likes: DataFrame,
                            comments: DataFrame) -> DataFrame:
    """Posters ranked by distinct likers plus comments received, ties sharing a rank with gaps."""
    creators = _creators(users, photos, likes, comments)
    ranked = with_rank(creators, "total_engagement", "engagement_rank")
    return (ranked.select("id", "username", "total_likes", "total_comments",
                          "total_engagement", "engagement_rank")
            .orderBy(F.col("total_engagement").desc(), F.col("id")))


def creator_engagement_dense_rank(users: DataFrame, photos: DataFrame, likes: DataFrame,
                                  comments: DataFrame) -> DataFrame:
    """The same measures ranked without gaps after ties, over all time."""
    creators = _creators(users, photos, likes, comments)
    ranked = with_rank(creators, "total_engagement", "engagement_rank", dense=True)
    return ranked.select("id", "username", "total_likes", "total_comments",
                         "total_engagement", "engagement_rank")


def engagement_per_post(users: DataFrame, photos: DataFrame, likes: DataFrame,
                        comments: DataFrame) -> DataFrame:
    """Engagement divided by the number of posts, for every poster."""
    creators = _creators(users, photos, likes, comments)
    return (creators.select(
        "id", "username", F.col("posts").alias("total_posts"), "total_likes", "total_comments",
        rounded_ratio(F.col("total_engagement"), F.col("posts")).alias("avg_engagement_per_post"))
        .orderBy(F.col("avg_engagement_per_post").desc(), F.col("id")))


def user_value_tiers(users: DataFrame, photos: DataFrame, likes: DataFrame,
                     comments: DataFrame, high_posts: int = 5, high_engagement: int = 150,
                     mid_posts: tuple[int, int] = (2, 4), mid_engagement: int = 50) -> DataFrame:
    """Every user placed in a value tier from posts and engagement received (first match wins)."""
    m = M.engagement(users, photos, likes, comments, posters_only=False)
    p, e = F.col("posts"), F.col("engagement")
    category = (F.when((p >= high_posts) & (e >= high_engagement), "Highly Valuable User")
                .when(p.between(*mid_posts) & (e >= mid_engagement), "Moderately Valuable User")
                .when(p >= 1, "Low Activity User")
                .otherwise("Inactive User"))
    return (m.select("id", "username", F.col("posts").alias("total_posts"),
                     F.col("likers_received").alias("total_likes_received"),
                     F.col("comments_received").alias("total_comments_received"),
                     F.col("engagement").alias("total_engagement"),
                     category.alias("user_category"))
            .orderBy(F.col("total_engagement").desc(), F.col("id")))


def monthly_creator_dense_rank(users: DataFrame, photos: DataFrame, likes: DataFrame,
                               comments: DataFrame) -> DataFrame:
    """Creators ranked within each calendar month by that month's likers plus comments.

    Events are bucketed by their own time; NULL times are ignored. Only users
    rows that own photos and have engagement in the month appear.
    """
    owners = M.photo_owners(photos)
    month = lambda c: F.trunc(F.col(c).cast(T.DateType()), "month")
    likers = (likes.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
              .select("photo_id", F.col("user_id").alias("liker"), month("created_at").alias("month"))
              .join(owners, "photo_id")
              .groupBy("owner", "month").agg(F.countDistinct("liker").alias("likers")))
    commented = (comments.where(F.col("created_at").isNotNull())
                 .select("photo_id", F.col("id").alias("comment_id"), month("created_at").alias("month"))
                 .join(owners, "photo_id")
                 .groupBy("owner", "month").agg(F.countDistinct("comment_id").alias("comments")))
    per_month = (likers.join(commented, ["owner", "month"], "full")
                 .select(F.col("owner").alias("id"), "month", *zero_if_null("likers", "comments"))
                 .withColumn("engagement", F.col("likers") + F.col("comments"))
                 .where(F.col("engagement") > 0)
                 .join(users.select("id", "username"), "id"))
    ranked = with_rank(per_month, "engagement", "engagement_rank", partition_by=["month"], dense=True)
    return ranked.select("month", "id", "username", "likers", "comments", "engagement",
                         "engagement_rank")


def photo_likers(photos: DataFrame, likes: DataFrame) -> DataFrame:
    """Per photos row: id, user_id, content_type and distinct likers (0 when none)."""
    per_photo = (likes.where(F.col("photo_id").isNotNull())
                 .groupBy("photo_id").agg(F.countDistinct("user_id").alias("likers")))
    return (photos.select("id", "user_id", "content_type")
            .join(per_photo.withColumnRenamed("photo_id", "id"), "id", "left")
            .select("id", "user_id", "content_type", *zero_if_null("likers")))


def post_engagement(photos: DataFrame, likes: DataFrame, comments: DataFrame,
                    photo_tags: DataFrame) -> DataFrame:
    """Per photo: like rows, distinct likers, distinct comments and distinct tags."""
    like_stats = (likes.where(F.col("photo_id").isNotNull()).groupBy("photo_id")
                  .agg(F.count(F.lit(1)).alias("like_rows"),
                       F.countDistinct("user_id").alias("likers")))
    comment_stats = (comments.where(F.col("photo_id").isNotNull()).groupBy("photo_id")
                     .agg(F.countDistinct("id").alias("comments")))
    tag_stats = (photo_tags.where(F.col("photo_id").isNotNull()).groupBy("photo_id")
                 .agg(F.countDistinct("tag_id").alias("tags")))
    out = photos.select("id", "user_id", "created_dat")
    for stats in (like_stats, comment_stats, tag_stats):
        out = out.join(stats.withColumnRenamed("photo_id", "id"), "id", "left")
    return out.select("id", "user_id", "created_dat",
                      *zero_if_null("like_rows", "likers", "comments", "tags"))


def top_posts_per_creator(photos: DataFrame, likes: DataFrame, k: int = 3) -> DataFrame:
    """Each owner's photos ranked by distinct likers, keeping ranks up to ``k`` (ties kept)."""
    per_photo = photo_likers(photos.where(F.col("user_id").isNotNull()), likes)
    ranked = with_rank(per_photo, "likers", "post_rank", partition_by=["user_id"])
    return (ranked.where(F.col("post_rank") <= k)
            .select("user_id", F.col("id").alias("photo_id"), "likers", "post_rank"))


def hot_photos(likes: DataFrame, share: float = 0.01) -> DataFrame:
    """Photos that each receive at least ``share`` of all like rows.

    The total is a scalar subquery, evaluated once; the per-photo counts are
    partially aggregated, so the viral photo costs no more than any other.
    """
    total = likes.select(F.count(F.lit(1))).scalar()
    per_photo = (likes.where(F.col("photo_id").isNotNull()).groupBy("photo_id")
                 .agg(F.count(F.lit(1)).alias("like_rows"),
                      F.countDistinct("user_id").alias("likers")))
    return (per_photo.where(F.col("like_rows") >= F.lit(share) * total)
            .select("photo_id", "like_rows",
                    (F.col("like_rows") / total).cast(T.DoubleType()).alias("like_share"),
                    "likers"))


_OWNERS = "SELECT id AS photo_id, user_id AS owner FROM photos WHERE user_id IS NOT NULL"
_RECEIVED = f"""
owners AS ({_OWNERS}),
posters AS (SELECT user_id AS uid, count(DISTINCT id) AS posts FROM photos
            WHERE user_id IS NOT NULL GROUP BY 1),
lk AS (SELECT o.owner AS uid, count(DISTINCT l.user_id) AS n FROM likes l
       JOIN owners o ON l.photo_id = o.photo_id GROUP BY 1),
cm AS (SELECT o.owner AS uid, count(DISTINCT c.id) AS n FROM comments c
       JOIN owners o ON c.photo_id = o.photo_id GROUP BY 1)"""

# Equivalent SQL (DuckDB), run by the tests for the creator reports; each aggregates per branch first.
CREATOR_ENGAGEMENT_RANK_SQL = f"""
WITH {_RECEIVED},
m AS (SELECT u.id, u.username, coalesce(lk.n, 0) AS total_likes, coalesce(cm.n, 0) AS total_comments
      FROM users u JOIN posters p ON u.id = p.uid
      LEFT JOIN lk ON u.id = lk.uid LEFT JOIN cm ON u.id = cm.uid)
SELECT id, username, total_likes, total_comments, total_likes + total_comments AS total_engagement,
       CAST(rank() OVER (ORDER BY total_likes + total_comments DESC) AS INTEGER) AS engagement_rank
FROM m ORDER BY total_engagement DESC, id"""

CREATOR_ENGAGEMENT_DENSE_RANK_SQL = f"""
WITH {_RECEIVED},
m AS (SELECT u.id, u.username, coalesce(lk.n, 0) AS total_likes, coalesce(cm.n, 0) AS total_comments
      FROM users u JOIN posters p ON u.id = p.uid
      LEFT JOIN lk ON u.id = lk.uid LEFT JOIN cm ON u.id = cm.uid)
SELECT id, username, total_likes, total_comments, total_likes + total_comments AS total_engagement,
       CAST(dense_rank() OVER (ORDER BY total_likes + total_comments DESC) AS INTEGER) AS engagement_rank
FROM m"""

ENGAGEMENT_PER_POST_SQL = f"""
WITH {_RECEIVED}
SELECT u.id, u.username, p.posts AS total_posts, coalesce(lk.n, 0) AS total_likes,
       coalesce(cm.n, 0) AS total_comments,
       CAST((200 * (coalesce(lk.n, 0) + coalesce(cm.n, 0)) + p.posts) // (2 * p.posts) AS DOUBLE) / 100
         AS avg_engagement_per_post
FROM users u JOIN posters p ON u.id = p.uid
LEFT JOIN lk ON u.id = lk.uid LEFT JOIN cm ON u.id = cm.uid
ORDER BY avg_engagement_per_post DESC, id"""

USER_VALUE_TIERS_SQL = f"""
WITH {_RECEIVED},
m AS (SELECT u.id, u.username, coalesce(p.posts, 0) AS total_posts,
             coalesce(lk.n, 0) AS total_likes_received, coalesce(cm.n, 0) AS total_comments_received
      FROM users u LEFT JOIN posters p ON u.id = p.uid
      LEFT JOIN lk ON u.id = lk.uid LEFT JOIN cm ON u.id = cm.uid)
SELECT id, username, total_posts, total_likes_received, total_comments_received,
       total_likes_received + total_comments_received AS total_engagement,
       CASE WHEN total_posts >= 5 AND total_likes_received + total_comments_received >= 150
              THEN 'Highly Valuable User'
            WHEN total_posts BETWEEN 2 AND 4 AND total_likes_received + total_comments_received >= 50
              THEN 'Moderately Valuable User'
            WHEN total_posts >= 1 THEN 'Low Activity User'
            ELSE 'Inactive User' END AS user_category
FROM m ORDER BY total_engagement DESC, id"""

MONTHLY_CREATOR_DENSE_RANK_SQL = f"""
WITH owners AS ({_OWNERS}),
lk AS (SELECT o.owner, CAST(date_trunc('month', l.created_at) AS DATE) AS month,
              count(DISTINCT l.user_id) AS likers
       FROM likes l JOIN owners o ON l.photo_id = o.photo_id
       WHERE l.created_at IS NOT NULL AND l.user_id IS NOT NULL GROUP BY 1, 2),
cm AS (SELECT o.owner, CAST(date_trunc('month', c.created_at) AS DATE) AS month,
              count(DISTINCT c.id) AS comments
       FROM comments c JOIN owners o ON c.photo_id = o.photo_id
       WHERE c.created_at IS NOT NULL GROUP BY 1, 2),
m AS (SELECT coalesce(lk.owner, cm.owner) AS id, coalesce(lk.month, cm.month) AS month,
             coalesce(lk.likers, 0) AS likers, coalesce(cm.comments, 0) AS comments
      FROM lk FULL JOIN cm ON lk.owner = cm.owner AND lk.month = cm.month)
SELECT m.month, m.id, u.username, m.likers, m.comments, m.likers + m.comments AS engagement,
       CAST(dense_rank() OVER (PARTITION BY m.month ORDER BY m.likers + m.comments DESC) AS INTEGER)
         AS engagement_rank
FROM m JOIN users u ON u.id = m.id WHERE m.likers + m.comments > 0"""

POST_ENGAGEMENT_SQL = """
WITH lk AS (SELECT photo_id, count(*) AS like_rows, count(DISTINCT user_id) AS likers
            FROM likes WHERE photo_id IS NOT NULL GROUP BY 1),
cm AS (SELECT photo_id, count(DISTINCT id) AS comments FROM comments
       WHERE photo_id IS NOT NULL GROUP BY 1),
tg AS (SELECT photo_id, count(DISTINCT tag_id) AS tags FROM photo_tags
       WHERE photo_id IS NOT NULL GROUP BY 1)
SELECT p.id, p.user_id, p.created_dat, coalesce(lk.like_rows, 0) AS like_rows,
       coalesce(lk.likers, 0) AS likers, coalesce(cm.comments, 0) AS comments,
       coalesce(tg.tags, 0) AS tags
FROM photos p LEFT JOIN lk ON p.id = lk.photo_id LEFT JOIN cm ON p.id = cm.photo_id
LEFT JOIN tg ON p.id = tg.photo_id"""

TOP_POSTS_PER_CREATOR_SQL = """
WITH lk AS (SELECT photo_id, count(DISTINCT user_id) AS likers FROM likes
            WHERE photo_id IS NOT NULL GROUP BY 1),
p AS (SELECT ph.user_id, ph.id AS photo_id, coalesce(lk.likers, 0) AS likers
      FROM photos ph LEFT JOIN lk ON ph.id = lk.photo_id WHERE ph.user_id IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY user_id ORDER BY likers DESC) AS INTEGER) AS post_rank
      FROM p)
SELECT user_id, photo_id, likers, post_rank FROM r WHERE post_rank <= 3"""

HOT_PHOTOS_SQL = """
WITH t AS (SELECT count(*) AS total FROM likes),
p AS (SELECT photo_id, count(*) AS like_rows, count(DISTINCT user_id) AS likers
      FROM likes WHERE photo_id IS NOT NULL GROUP BY 1)
SELECT p.photo_id, p.like_rows, CAST(p.like_rows AS DOUBLE) / t.total AS like_share, p.likers
FROM p, t WHERE p.like_rows >= 0.01 * t.total"""
