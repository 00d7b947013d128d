"""Content, hashtags and timing.

Per-photo counts are aggregated first and joined to (tag, photo) or
(hour, photo) pairs afterwards, so a photo with many tags or likes never
multiplies the rows of another table. Tag names are compared byte for byte
here; :mod:`snapmetrics.operators.canonical` merges spelling variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.functions.numeric import rounded_ratio, zero_if_null
from snapmetrics.operators.engagement import photo_likers


def avg_tags_per_post(photos: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Mean tag links per photos row, untagged photos counting as zero; NULL without photos."""
    links = (photo_tags.where(F.col("tag_id").isNotNull() & F.col("photo_id").isNotNull())
             .groupBy(F.col("photo_id").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    per_photo = photos.select("id").join(links, "id", "left")
    return per_photo.agg(rounded_ratio(F.sum(F.coalesce("n", F.lit(0))), F.count(F.lit(1)))
                         .alias("avg_tags_per_post"))


def tag_usage(tags: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Link rows per tag id, shown by name; unused and unknown tag ids give no row."""
    usage = (photo_tags.where(F.col("tag_id").isNotNull())
             .groupBy(F.col("tag_id").alias("id")).agg(F.count(F.lit(1)).alias("tag_usage_count")))
    return (tags.select("id", "tag_name").join(usage, "id")
            .select("tag_name", "tag_usage_count")
            .orderBy(F.col("tag_usage_count").desc(), F.col("tag_name")))


def tagged_photos(tags: DataFrame, photo_tags: DataFrame, photos: DataFrame) -> DataFrame:
    """Distinct (tag_name, photo_id) pairs over existing photos and known tags."""
    links = photo_tags.where(F.col("tag_id").isNotNull() & F.col("photo_id").isNotNull())
    named = links.join(tags.select(F.col("id").alias("tag_id"), "tag_name"), "tag_id")
    existing = photos.select(F.col("id").alias("photo_id")).distinct()
    return named.join(existing, "photo_id", "left_semi").select("tag_name", "photo_id").distinct()


def _photo_comments(comments: DataFrame) -> DataFrame:
    return (comments.where(F.col("photo_id").isNotNull())
            .groupBy("photo_id").agg(F.countDistinct("id").alias("comments")))


def tag_avg_engagement(tags: DataFrame, photo_tags: DataFrame, photos: DataFrame,
                       likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per tag name: mean distinct likers, comments and their sum over its distinct photos."""
    pairs = tagged_photos(tags, photo_tags, photos)
    likers = (likes.where(F.col("photo_id").isNotNull())
              .groupBy("photo_id").agg(F.countDistinct("user_id").alias("likers")))
    per_pair = (pairs.join(likers, "photo_id", "left").join(_photo_comments(comments), "photo_id", "left")
                .select("tag_name", *zero_if_null("likers", "comments")))
    n = F.count(F.lit(1))
    return (per_pair.groupBy("tag_name").agg(
        rounded_ratio(F.sum("likers"), n).alias("avg_likes"),
        rounded_ratio(F.sum("comments"), n).alias("avg_comments"),
        rounded_ratio(F.sum(F.col("likers") + F.col("comments")), n).alias("avg_engagement"))
        .orderBy(F.col("avg_engagement").desc(), F.col("tag_name")))


def tag_total_engagement(tags: DataFrame, photo_tags: DataFrame, photos: DataFrame,
                         likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per tag name: distinct likers and distinct comments across all of its photos.

    Likes are de-duplicated to (photo, liker) before meeting the tag pairs, so
    copies and repeats never multiply by the number of tags of a photo. The
    two distinct counts run on separate branches and meet on the name with a
    null-safe join (NULL names form one group).
    """
    pairs = tagged_photos(tags, photo_tags, photos)
    liked = (likes.where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull())
             .select("photo_id", "user_id").distinct())
    likers = (pairs.join(liked, "photo_id").groupBy("tag_name")
              .agg(F.countDistinct("user_id").alias("total_likes")))
    commented = comments.where(F.col("photo_id").isNotNull()).select("photo_id", F.col("id").alias("cid"))
    comment_counts = (pairs.join(commented, "photo_id").groupBy("tag_name")
                      .agg(F.countDistinct("cid").alias("total_comments")))
    names = pairs.select("tag_name").distinct()
    out = (names.join(likers, names["tag_name"].eqNullSafe(likers["tag_name"]), "left")
           .select(names["tag_name"], "total_likes"))
    out = (out.join(comment_counts, out["tag_name"].eqNullSafe(comment_counts["tag_name"]), "left")
           .select(out["tag_name"], *zero_if_null("total_likes", "total_comments")))
    return (out.withColumn("total_engagement", F.col("total_likes") + F.col("total_comments"))
            .orderBy(F.col("total_engagement").desc(), F.col("tag_name")))


def tag_monthly_trend(tags: DataFrame, photo_tags: DataFrame, photos: DataFrame) -> DataFrame:
    """Distinct photos and posters per tag name and posting month."""
    links = photo_tags.where(F.col("tag_id").isNotNull() & F.col("photo_id").isNotNull())
    named = links.join(tags.select(F.col("id").alias("tag_id"), "tag_name"), "tag_id")
    posted = (photos.where(F.col("created_dat").isNotNull())
              .select(F.col("id").alias("photo_id"), "user_id",
                      F.trunc(F.col("created_dat").cast(T.DateType()), "month").alias("month")))
    rows = named.join(posted, "photo_id").select("tag_name", "month", "photo_id", "user_id").distinct()
    photos_n = rows.groupBy("tag_name", "month").agg(F.countDistinct("photo_id").alias("photos"))
    posters_n = rows.groupBy("tag_name", "month").agg(F.countDistinct("user_id").alias("posters"))
    cond = photos_n["tag_name"].eqNullSafe(posters_n["tag_name"]) & (photos_n["month"] == posters_n["month"])
    return photos_n.join(posters_n, cond, "left").select(
        photos_n["tag_name"], photos_n["month"], "photos",
        F.coalesce(posters_n["posters"], F.lit(0).cast(T.LongType())).alias("posters"))


def content_types(photos: DataFrame) -> DataFrame:
    """Distinct stored content types, NULL included, before any backfill."""
    return photos.select("content_type").distinct()


def content_type_report(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per content type: posts and two-place means of per-photo and per-owner counts.

    ``photos`` should already be backfilled. Per-photo like and comment rows
    are NULL (not zero) for photos without any, and every mean skips NULLs,
    so ``avg_engagement`` covers only photos having both.
    """
    like_rows = (likes.where(F.col("photo_id").isNotNull())
                 .groupBy(F.col("photo_id").alias("id")).agg(F.count(F.lit(1)).alias("pl")))
    comment_rows = (comments.where(F.col("photo_id").isNotNull())
                    .groupBy(F.col("photo_id").alias("id")).agg(F.count(F.lit(1)).alias("pc")))
    owner_posts = (photos.where(F.col("user_id").isNotNull())
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("op")))
    per_photo = (photos.select("id", "user_id", "content_type")
                 .join(like_rows, "id", "left").join(comment_rows, "id", "left")
                 .join(owner_posts, "user_id", "left"))
    mean = lambda c: rounded_ratio(F.sum(c), F.count(c))
    both = F.col("pl") + F.col("pc")
    report = per_photo.groupBy("content_type").agg(
        F.countDistinct("id").alias("total_posts"), mean(F.col("pl")).alias("avg_likes"),
        mean(F.col("pc")).alias("avg_comments"), mean(both).alias("avg_engagement"),
        mean(F.col("op")).alias("avg_creator_posts"))
    return (report.select("content_type", "total_posts", "avg_likes", "avg_comments",
                          "avg_engagement", "avg_creator_posts",
                          F.col("avg_comments").alias("avg_creator_comments"),
                          F.col("avg_likes").alias("avg_creator_likes"))
            .orderBy(F.col("avg_engagement").desc_nulls_last(), F.col("content_type")))


def engagement_level(total, high: int = 300, medium: int = 150):
    return (F.when(total >= high, "High Engagement Period")
            .when(total.between(medium, high - 1), "Medium Engagement Period")
            .otherwise("Low Engagement Period"))


def hourly_engagement(likes: DataFrame, comments: DataFrame, high: int = 300,
                      medium: int = 150) -> DataFrame:
    """Per hour of day of the likes: distinct likers and distinct comments on photos liked then.

    A comment counts in every hour its photo was liked, whatever its own
    time. Comment ids are unique, so the distinct comments of an hour are the
    sum of per-photo distinct comments over the distinct photos liked in it.
    """
    hour = F.hour("created_at").alias("engagement_hour")
    likers = likes.groupBy(hour).agg(F.countDistinct("user_id").alias("total_likes"))
    hour_photos = likes.where(F.col("photo_id").isNotNull()).select(hour, "photo_id").distinct()
    comment_counts = (hour_photos.join(_photo_comments(comments), "photo_id")
                      .groupBy("engagement_hour").agg(F.sum("comments").alias("total_comments")))
    out = (likers.join(comment_counts,
                       likers["engagement_hour"].eqNullSafe(comment_counts["engagement_hour"]), "left")
           .select(likers["engagement_hour"], "total_likes",
                   F.coalesce("total_comments", F.lit(0)).cast(T.LongType()).alias("total_comments")))
    total = F.col("total_likes") + F.col("total_comments")
    return (out.select("engagement_hour", "total_likes", "total_comments",
                       total.alias("total_engagement"),
                       engagement_level(total, high, medium).alias("engagement_level"))
            .orderBy(F.col("total_engagement").desc(), F.col("engagement_hour")))


def engagement_quantiles(photos: DataFrame, likes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of distinct likers per photo for each stored content type.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    at most 1/``accuracy``; the maximum is exact.
    """
    per_photo = photo_likers(photos, likes)
    q = F.percentile_approx("likers", [0.5, 0.9, 0.99], accuracy)
    out = per_photo.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("photos"), q.alias("q"), F.max("likers").alias("max_likers"))
    return out.select("content_type", "photos",
                      F.col("q")[0].cast(T.LongType()).alias("p50"),
                      F.col("q")[1].cast(T.LongType()).alias("p90"),
                      F.col("q")[2].cast(T.LongType()).alias("p99"), "max_likers")


# Equivalent SQL (DuckDB), run by the tests for the content reports.
AVG_TAGS_PER_POST_SQL = """
WITH n AS (SELECT photo_id, count(*) AS n FROM photo_tags
           WHERE tag_id IS NOT NULL AND photo_id IS NOT NULL GROUP BY 1),
p AS (SELECT coalesce(n.n, 0) AS n FROM photos LEFT JOIN n ON photos.id = n.photo_id)
SELECT CAST((200 * sum(n) + count(*)) // (2 * nullif(count(*), 0)) AS DOUBLE) / 100 AS avg_tags_per_post
FROM p"""

TAG_USAGE_SQL = """
SELECT t.tag_name, count(*) AS tag_usage_count
FROM photo_tags pt JOIN tags t ON t.id = pt.tag_id
GROUP BY t.id, t.tag_name ORDER BY tag_usage_count DESC, tag_name"""

_TAG_PAIRS = """
pairs AS (SELECT DISTINCT t.tag_name, pt.photo_id FROM photo_tags pt
          JOIN tags t ON t.id = pt.tag_id
          WHERE pt.photo_id IN (SELECT id FROM photos)),
lk AS (SELECT photo_id, count(DISTINCT user_id) AS likers FROM likes WHERE photo_id IS NOT NULL GROUP BY 1),
cm AS (SELECT photo_id, count(DISTINCT id) AS comments FROM comments WHERE photo_id IS NOT NULL GROUP BY 1)"""

TAG_AVG_ENGAGEMENT_SQL = f"""
WITH {_TAG_PAIRS},
x AS (SELECT p.tag_name, coalesce(lk.likers, 0) AS likers, coalesce(cm.comments, 0) AS comments
      FROM pairs p LEFT JOIN lk ON p.photo_id = lk.photo_id LEFT JOIN cm ON p.photo_id = cm.photo_id)
SELECT tag_name,
       CAST((200 * sum(likers) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_likes,
       CAST((200 * sum(comments) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_comments,
       CAST((200 * sum(likers + comments) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_engagement
FROM x GROUP BY tag_name ORDER BY avg_engagement DESC, tag_name"""

TAG_TOTAL_ENGAGEMENT_SQL = f"""
WITH {_TAG_PAIRS},
tl AS (SELECT p.tag_name, count(DISTINCT l.user_id) AS n FROM pairs p
       JOIN likes l ON l.photo_id = p.photo_id GROUP BY 1),
tc AS (SELECT p.tag_name, count(DISTINCT c.id) AS n FROM pairs p
       JOIN comments c ON c.photo_id = p.photo_id GROUP BY 1),
names AS (SELECT DISTINCT tag_name FROM pairs)
SELECT n.tag_name, coalesce(tl.n, 0) AS total_likes, coalesce(tc.n, 0) AS total_comments,
       coalesce(tl.n, 0) + coalesce(tc.n, 0) AS total_engagement
FROM names n LEFT JOIN tl ON n.tag_name IS NOT DISTINCT FROM tl.tag_name
LEFT JOIN tc ON n.tag_name IS NOT DISTINCT FROM tc.tag_name
ORDER BY total_engagement DESC, tag_name"""

TAG_MONTHLY_TREND_SQL = """
SELECT t.tag_name, CAST(date_trunc('month', p.created_dat) AS DATE) AS month,
       count(DISTINCT p.id) AS photos, count(DISTINCT p.user_id) AS posters
FROM photo_tags pt JOIN tags t ON t.id = pt.tag_id JOIN photos p ON p.id = pt.photo_id
WHERE p.created_dat IS NOT NULL GROUP BY 1, 2"""

CONTENT_TYPES_SQL = "SELECT DISTINCT content_type FROM photos"

HOURLY_ENGAGEMENT_SQL = """
WITH lh AS (SELECT CAST(hour(created_at) AS INTEGER) AS engagement_hour, count(DISTINCT user_id) AS total_likes
            FROM likes GROUP BY 1),
hp AS (SELECT DISTINCT CAST(hour(created_at) AS INTEGER) AS engagement_hour, photo_id FROM likes
       WHERE photo_id IS NOT NULL),
cm AS (SELECT photo_id, count(DISTINCT id) AS n FROM comments WHERE photo_id IS NOT NULL GROUP BY 1),
hc AS (SELECT hp.engagement_hour, sum(cm.n) AS total_comments FROM hp JOIN cm ON hp.photo_id = cm.photo_id
       GROUP BY 1),
x AS (SELECT lh.engagement_hour, lh.total_likes, CAST(coalesce(hc.total_comments, 0) AS BIGINT) AS total_comments
      FROM lh LEFT JOIN hc ON lh.engagement_hour IS NOT DISTINCT FROM hc.engagement_hour)
SELECT engagement_hour, total_likes, total_comments, total_likes + total_comments AS total_engagement,
       CASE WHEN total_likes + total_comments >= 300 THEN 'High Engagement Period'
            WHEN total_likes + total_comments BETWEEN 150 AND 299 THEN 'Medium Engagement Period'
            ELSE 'Low Engagement Period' END AS engagement_level
FROM x ORDER BY total_engagement DESC, engagement_hour"""

CONTENT_TYPE_REPORT_SQL = """
WITH p AS (SELECT id, user_id,
                  coalesce(content_type, CASE WHEN id % 3 = 0 THEN 'Photo' WHEN id % 3 = 1 THEN 'Video'
                                              ELSE 'Reel' END) AS content_type
           FROM photos),
pl AS (SELECT photo_id, count(*) AS n FROM likes WHERE photo_id IS NOT NULL GROUP BY 1),
pc AS (SELECT photo_id, count(*) AS n FROM comments WHERE photo_id IS NOT NULL GROUP BY 1),
op AS (SELECT user_id, count(*) AS n FROM photos WHERE user_id IS NOT NULL GROUP BY 1),
x AS (SELECT p.content_type, p.id, pl.n AS pl, pc.n AS pc, pl.n + pc.n AS pe, op.n AS op
      FROM p LEFT JOIN pl ON p.id = pl.photo_id LEFT JOIN pc ON p.id = pc.photo_id
      LEFT JOIN op ON p.user_id = op.user_id),
r AS (SELECT content_type, count(DISTINCT id) AS total_posts,
             CAST((200 * sum(pl) + count(pl)) // (2 * nullif(count(pl), 0)) AS DOUBLE) / 100 AS avg_likes,
             CAST((200 * sum(pc) + count(pc)) // (2 * nullif(count(pc), 0)) AS DOUBLE) / 100 AS avg_comments,
             CAST((200 * sum(pe) + count(pe)) // (2 * nullif(count(pe), 0)) AS DOUBLE) / 100 AS avg_engagement,
             CAST((200 * sum(op) + count(op)) // (2 * nullif(count(op), 0)) AS DOUBLE) / 100
               AS avg_creator_posts
      FROM x GROUP BY content_type)
SELECT content_type, total_posts, avg_likes, avg_comments, avg_engagement, avg_creator_posts,
       avg_comments AS avg_creator_comments, avg_likes AS avg_creator_likes
FROM r ORDER BY avg_engagement DESC NULLS LAST, content_type"""
