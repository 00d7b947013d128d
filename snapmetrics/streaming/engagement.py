"""Streaming creator engagement, follow-backs and interaction de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapmetrics.operators import measures as M
from snapmetrics.streaming.core import (latest_counts, running_count,
                                        start_append, start_update_log)


def creator_engagement(likes: DataFrame, comments: DataFrame, photos: DataFrame,
                       table: str, checkpoint: str,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Running distinct likers and distinct comments per photo owner.

    Each stream is joined to the static photo owners (a stream-static join,
    re-planned per micro-batch), de-duplicated per (owner, liker) or
    (owner, comment) and counted per owner.
    """
    owners = M.photo_owners(photos)
    liked = (likes.where(F.col("photo_id").isNotNull()).join(owners, "photo_id")
             .select("owner", F.col("user_id").alias("liker")))
    commented = (comments.where(F.col("photo_id").isNotNull()).join(owners, "photo_id")
                 .select("owner", F.col("id").alias("comment_id")))
    return [
        start_update_log(running_count(liked, ["owner"], "total_likes", distinct="liker"),
                         f"{table}/likers", f"{checkpoint}/likers", "creator_likers", available_now),
        start_update_log(running_count(commented, ["owner"], "total_comments", distinct="comment_id"),
                         f"{table}/comments", f"{checkpoint}/comments", "creator_comments",
                         available_now),
    ]


def read_creator_engagement(spark: SparkSession, table: str, users: DataFrame,
                            photos: DataFrame) -> DataFrame:
    """Current measures for every users row owning a photo; 0 when nothing arrived yet."""
    likers = latest_counts(spark, f"{table}/likers", ["owner"], ["total_likes"])
    comments = latest_counts(spark, f"{table}/comments", ["owner"], ["total_comments"])
    posters = M.attach(users, M.posts(photos), how="inner").select("id", "username")
    zero = F.lit(0).cast(T.LongType())
    out = (posters.join(likers.withColumnRenamed("owner", "id"), "id", "left")
           .join(comments.withColumnRenamed("owner", "id"), "id", "left")
           .select("id", "username", F.coalesce("total_likes", zero).alias("total_likes"),
                   F.coalesce("total_comments", zero).alias("total_comments")))
    return out.withColumn("total_engagement", F.col("total_likes") + F.col("total_comments"))


def follow_backs(follows: DataFrame, earlier: DataFrame, users: DataFrame, table: str,
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append follow-backs as follows stream in: a stream-stream join on the swapped pair.

    ``follows`` and ``earlier`` are two streams over the same follow log. A
    pair is emitted whichever of its rows arrives first, because both sides
    keep every row in state (no watermark: late follows still pair). Names
    come from a stream-static join with ``users``.
    """
    f1 = follows.select(F.col("follower_id").alias("a"), F.col("followee_id").alias("b"),
                        F.col("created_at").alias("followed_at"))
    f2 = earlier.select(F.col("followee_id").alias("a2"), F.col("follower_id").alias("b2"),
                        F.col("created_at").alias("followed_back_at"))
    pairs = f1.join(f2, (f1["a"] == f2["a2"]) & (f1["b"] == f2["b2"])
                    & (f2["followed_back_at"] < f1["followed_at"]))
    names_a = users.select(F.col("id").alias("a"), F.col("username").alias("user_name"))
    names_b = users.select(F.col("id").alias("b"), F.col("username").alias("followed_user_name"))
    out = (pairs.join(names_a, "a").join(names_b, "b")
           .select(F.col("a").alias("user_id"), "user_name", F.col("b").alias("followed_user_id"),
                   "followed_user_name", "followed_at", "followed_back_at"))
    return start_append(out, table, checkpoint, "stream_follow_backs", available_now)


def interaction_dedup(interactions: DataFrame, table: str, counts: str, checkpoint: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Write each distinct interaction row once and keep running counts per engagement type."""
    columns = interactions.columns
    distinct_rows = interactions.dropDuplicates(columns)
    per_type = distinct_rows.groupBy("engagement_type").agg(F.count(F.lit(1)).alias("interactions"))
    return [start_append(distinct_rows, table, f"{checkpoint}/rows", "interaction_rows",
                         available_now),
            start_update_log(per_type, counts, f"{checkpoint}/counts", "interaction_counts",
                             available_now)]


def read_interaction_counts(spark: SparkSession, counts: str) -> DataFrame:
    return latest_counts(spark, counts, ["engagement_type"], ["interactions"])


STREAM_CREATOR_ENGAGEMENT_SQL = """
WITH owners AS (SELECT id AS photo_id, user_id AS owner FROM photos WHERE user_id IS NOT NULL),
posters AS (SELECT DISTINCT user_id AS uid FROM photos WHERE user_id IS NOT NULL),
lk AS (SELECT o.owner AS uid, count(DISTINCT l.user_id) AS n FROM likes l
       JOIN owners o ON l.photo_id = o.photo_id GROUP BY 1),
cm AS (SELECT o.owner AS uid, count(DISTINCT c.id) AS n FROM comments c
       JOIN owners o ON c.photo_id = o.photo_id GROUP BY 1)
SELECT u.id, u.username, coalesce(lk.n, 0) AS total_likes, coalesce(cm.n, 0) AS total_comments,
       coalesce(lk.n, 0) + coalesce(cm.n, 0) AS total_engagement
FROM users u JOIN posters p ON u.id = p.uid LEFT JOIN lk ON u.id = lk.uid LEFT JOIN cm ON u.id = cm.uid"""

STREAM_INTERACTION_DEDUP_SQL = """
SELECT engagement_type, count(*) AS interactions FROM (SELECT DISTINCT * FROM user_interactions)
GROUP BY engagement_type"""
