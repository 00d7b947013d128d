"""Which posts win followers: every new follow credited to the post liked last before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.operators.measures import photo_owners


def first_follows(users: DataFrame, follows: DataFrame) -> DataFrame:
    """(fan, creator_id, followed_at): the earliest known time of each follow between two users."""
    ids = users.where(F.col("id").isNotNull()).select("id").distinct()
    return (follows.where(F.col("created_at").isNotNull() & (F.col("follower_id") != F.col("followee_id")))
            .groupBy(F.col("follower_id").alias("fan"), F.col("followee_id").alias("creator_id"))
            .agg(F.min("created_at").alias("followed_at"))
            .join(ids.withColumnRenamed("id", "fan"), "fan", "left_semi")
            .join(ids.withColumnRenamed("id", "creator_id"), "creator_id", "left_semi"))


def follow_attribution(users: DataFrame, photos: DataFrame, likes: DataFrame, follows: DataFrame) -> DataFrame:
    """New followers per creator and credited photo; follows without an earlier like have no photo.

    A follow is credited to the creator's photo that the fan liked last, at the
    time of the follow at the latest; the smaller photo id wins a tie. The
    as-of match joins on the pair of fan and creator and keeps the greatest
    like of each pair, a partial aggregate, so the likes of a busy fan or of a
    famous creator are neither sorted nor gathered in one task.
    """
    liked = (likes.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
             .select(F.col("user_id").alias("fan"), "photo_id", F.col("created_at").alias("liked_at"))
             .join(photo_owners(photos).withColumnRenamed("owner", "creator_id"), "photo_id"))
    gained = first_follows(users, follows)
    earlier = ((gained["fan"] == liked["fan"]) & (gained["creator_id"] == liked["creator_id"])
               & (liked["liked_at"] <= gained["followed_at"]))
    last_like = F.max(F.when(F.col("liked_at").isNotNull(),
                             F.struct("liked_at", (-F.col("photo_id")).alias("minus_id"))))
    credited = (gained.join(liked, earlier, "left").groupBy(gained["fan"], gained["creator_id"])
                .agg(last_like.alias("last_like")))
    return (credited.groupBy("creator_id", (-F.col("last_like.minus_id")).alias("photo_id"))
            .agg(F.count(F.lit(1)).alias("new_followers")))


FOLLOW_ATTRIBUTION_SQL = """
WITH g AS (SELECT follower_id AS fan, followee_id AS creator_id, min(created_at) AS followed_at FROM follows
           WHERE created_at IS NOT NULL AND follower_id <> followee_id
             AND follower_id IN (SELECT id FROM users) AND followee_id IN (SELECT id FROM users) GROUP BY 1, 2),
r AS (SELECT g.fan, g.creator_id, l.photo_id,
             row_number() OVER (PARTITION BY g.fan, g.creator_id ORDER BY l.created_at DESC, l.photo_id) AS n
      FROM g JOIN likes l ON l.user_id = g.fan AND l.created_at <= g.followed_at
      JOIN photos p ON p.id = l.photo_id AND p.user_id = g.creator_id)
SELECT g.creator_id, r.photo_id, count(*) AS new_followers
FROM g LEFT JOIN r ON r.fan = g.fan AND r.creator_id = g.creator_id AND r.n = 1 GROUP BY 1, 2"""
