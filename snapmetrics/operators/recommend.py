"""Photo recommendations learned from the like history.

A user's affinity for a creator is the number of that creator's photos the
user has liked. Recommended are photos the user has not liked, by creators
the user has liked before (not the user's own), ordered by affinity, then by
popularity (distinct likers), then by photo id; the first ``k`` are kept.

The answer is exact and the work is linear in the likes: from each creator a
user needs at most the creator's first ``k + affinity`` photos in popularity
order, since at most ``affinity`` of them are already liked. Positions within
a creator come from one global sort (range partitioned, so a prolific
creator spans many tasks) and per-partition row offsets, never from a window
over a creator's photos. The "first n photos of creator c" condition is a
range join, done as an equi-join on (creator, position bucket) followed by a
filter, so each (user, creator) pair touches at most ``need + bucket`` photo
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.plans.positions import positions_within

def creator_positions(photos: DataFrame, popularity: DataFrame) -> DataFrame:
    """(photo_id, owner, likers, position): 1-based rank of each photo within its creator.

    Order is likers descending, then photo id; see
    :func:`snapmetrics.plans.positions.positions_within`.
    """
    listed = (photos.where(F.col("user_id").isNotNull() & F.col("id").isNotNull())
              .select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner")).distinct()
              .join(popularity, "photo_id", "left")
              .select("photo_id", "owner", F.coalesce("likers", F.lit(0).cast(T.LongType())).alias("likers")))
    return positions_within(listed, "owner", [F.col("likers").desc(), F.col("photo_id")])


def like_recommendations(likes: DataFrame, photos: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` unliked photos per user from creators the user already likes.

    Columns: user_id, photo_id, creator_id, affinity, likers, rec_rank.
    """
    owners = photos.where(F.col("user_id").isNotNull()) \
        .select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner"))
    liked = (likes.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull())
             .select("user_id", "photo_id").distinct().join(owners, "photo_id"))
    popularity = liked.groupBy("photo_id").agg(F.count(F.lit(1)).alias("likers"))
    positions = creator_positions(photos, popularity)
    affinity = (liked.where(F.col("user_id") != F.col("owner"))
                .groupBy("user_id", "owner").agg(F.count(F.lit(1)).alias("affinity")))
    bucket = k
    wanted = affinity.withColumn("need", F.col("affinity") + k).withColumn(
        "bucket", F.explode(F.sequence(F.lit(0).cast(T.LongType()),
                                       F.floor((F.col("need") - 1) / bucket).cast(T.LongType()))))
    listed = positions.withColumn("bucket", F.floor((F.col("position") - 1) / bucket).cast(T.LongType()))
    candidates = (wanted.join(listed, ["owner", "bucket"])
                  .where(F.col("position") <= F.col("need"))
                  .select("user_id", "photo_id", "owner", "affinity", "likers"))
    fresh = candidates.join(liked.select("user_id", "photo_id"), ["user_id", "photo_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("affinity").desc(), F.col("likers").desc(),
                                                  F.col("photo_id"))
    return (fresh.withColumn("rec_rank", F.row_number().over(order)).where(F.col("rec_rank") <= k)
            .select("user_id", "photo_id", F.col("owner").alias("creator_id"), "affinity", "likers",
                    F.col("rec_rank").cast(T.IntegerType())))


# Equivalent SQL (DuckDB), run by the tests: the same ranking over all candidates, without
# the per-creator bound the Spark job uses.
LIKE_RECOMMENDATIONS_SQL = """
WITH owners AS (SELECT id AS photo_id, user_id AS owner FROM photos WHERE user_id IS NOT NULL),
liked AS (SELECT DISTINCT l.user_id, l.photo_id, o.owner FROM likes l JOIN owners o ON o.photo_id = l.photo_id
          WHERE l.user_id IS NOT NULL),
pop AS (SELECT photo_id, count(*) AS likers FROM liked GROUP BY photo_id),
aff AS (SELECT user_id, owner, count(*) AS affinity FROM liked WHERE user_id <> owner GROUP BY 1, 2),
creator_photos AS (SELECT DISTINCT p.id AS photo_id, p.user_id AS owner FROM photos p
                   WHERE p.user_id IS NOT NULL AND p.id IS NOT NULL),
cand AS (SELECT a.user_id, c.photo_id, a.owner, a.affinity, coalesce(pop.likers, 0) AS likers
         FROM aff a JOIN creator_photos c ON c.owner = a.owner LEFT JOIN pop ON pop.photo_id = c.photo_id
         WHERE NOT EXISTS (SELECT 1 FROM liked l WHERE l.user_id = a.user_id AND l.photo_id = c.photo_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY affinity DESC, likers DESC, photo_id)
                AS rec_rank FROM cand)
SELECT user_id, photo_id, owner AS creator_id, affinity, likers, CAST(rec_rank AS INTEGER) AS rec_rank
FROM r WHERE rec_rank <= 10"""
