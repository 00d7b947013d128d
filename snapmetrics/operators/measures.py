"""Per-user measures shared by the reports.

Every measure is aggregated on its own branch down to one row per user and
only then joined to ``users``. Joining the raw one-to-many tables first and
undoing the blow-up with ``COUNT(DISTINCT)`` (posts x likes x comments per
user) grows quadratically with activity; aggregating first keeps every step
linear in its input. Each branch is a single distinct count, which Spark
plans as two partially aggregated shuffles (no ``Expand``), so a hot user or
photo never lands whole in one task.

Measures (all distinct counts, NULL ids never match):

- ``posts``: photos the user owns.
- ``likes_given``: photos the user liked, whether or not the photo exists.
- ``comments_written``: comments the user wrote.
- ``likers_received``: people who liked any of the user's photos; a fan who
  likes ten of them counts once, so per-photo counts cannot be summed.
- ``comments_received``: comments on the user's photos.
- ``followers`` / ``following``: distinct in- and out-neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.functions.numeric import zero_if_null


def photo_owners(photos: DataFrame) -> DataFrame:
    """(photo_id, owner) for photos with a known owner."""
    return (photos.where(F.col("user_id").isNotNull() & F.col("id").isNotNull())
            .select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner")))


def posts(photos: DataFrame) -> DataFrame:
    return (photos.where(F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").alias("uid"))
            .agg(F.countDistinct("id").alias("posts")))


def likes_given(likes: DataFrame) -> DataFrame:
    return (likes.where(F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").alias("uid"))
            .agg(F.countDistinct("photo_id").alias("likes_given")))


def comments_written(comments: DataFrame) -> DataFrame:
    return (comments.where(F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").alias("uid"))
            .agg(F.countDistinct("id").alias("comments_written")))


def likers_received(photos: DataFrame, likes: DataFrame) -> DataFrame:
    """Distinct likers over each owner's photos; likes of unknown photos count for nobody."""
    liked = likes.where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull()) \
        .select("photo_id", F.col("user_id").alias("liker"))
    return (liked.join(photo_owners(photos), "photo_id")
            .groupBy(F.col("owner").alias("uid"))
            .agg(F.countDistinct("liker").alias("likers_received")))


def comments_received(photos: DataFrame, comments: DataFrame) -> DataFrame:
    on_photo = comments.where(F.col("photo_id").isNotNull()) \
        .select("photo_id", F.col("id").alias("comment_id"))
    return (on_photo.join(photo_owners(photos), "photo_id")
            .groupBy(F.col("owner").alias("uid"))
            .agg(F.countDistinct("comment_id").alias("comments_received")))


def followers(follows: DataFrame) -> DataFrame:
    return (follows.where(F.col("followee_id").isNotNull())
            .groupBy(F.col("followee_id").alias("uid"))
            .agg(F.countDistinct("follower_id").alias("followers")))


def following(follows: DataFrame) -> DataFrame:
    return (follows.where(F.col("follower_id").isNotNull())
            .groupBy(F.col("follower_id").alias("uid"))
            .agg(F.countDistinct("followee_id").alias("following")))


def attach(users: DataFrame, *measures: DataFrame, how: str = "left") -> DataFrame:
    """Join per-user measures (keyed by ``uid``) onto (id, username), zero-filled.

    Each measure is already hash-partitioned by its key after aggregation, so
    the chain of joins shuffles ``users`` once and reuses that partitioning.
    """
    out = users.select("id", "username")
    names: list[str] = []
    for measure in measures:
        value_cols = [c for c in measure.columns if c != "uid"]
        names.extend(value_cols)
        out = out.join(measure.withColumnRenamed("uid", "id"), "id", how)
    kept = [c for c in out.columns if c not in names]
    return out.select(*kept, *zero_if_null(*names))


def activity(users: DataFrame, photos: DataFrame, likes: DataFrame,
             comments: DataFrame) -> DataFrame:
    """id, username, posts, likes_given, comments_written, activity for every user."""
    base = attach(users, posts(photos), likes_given(likes), comments_written(comments))
    return base.withColumn(
        "activity", F.col("posts") + F.col("likes_given") + F.col("comments_written"))


def engagement(users: DataFrame, photos: DataFrame, likes: DataFrame,
               comments: DataFrame, posters_only: bool, with_posts: bool = True) -> DataFrame:
    """id, username, [posts,] likers_received, comments_received, engagement.

    With ``posters_only`` only users owning a photo are kept (inner join on
    the posts branch); otherwise every user appears, zero-filled. The posts
    branch is skipped when neither the filter nor ``with_posts`` needs it.
    """
    if posters_only or with_posts:
        out = attach(users, posts(photos), how="inner" if posters_only else "left")
        kept = ["posts"]
    else:
        out = users.select("id", "username")
        kept = []
    for measure in (likers_received(photos, likes), comments_received(photos, comments)):
        out = out.join(measure.withColumnRenamed("uid", "id"), "id", "left")
    out = out.select("id", "username", *kept,
                     *zero_if_null("likers_received", "comments_received"))
    return out.withColumn("engagement", F.col("likers_received") + F.col("comments_received"))
