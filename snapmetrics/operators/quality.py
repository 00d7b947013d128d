"""Data-quality audits: missing values, duplicates, dangling references.

The audits report and never repair. A NULL audit lists the rows with a NULL
in any audited column; a duplicate audit lists the value groups held by more
than one row (NULL values form one group). Both are single scans, the latter
a partially aggregated shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.schemas import KEYS
from snapmetrics.sources.tables import CAST_ON_READ

# Columns each NULL audit tests, per table.
NULL_AUDIT_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("id", "username", "created_at"),
    "photos": ("id", "image_url", "user_id", "created_dat"),
    "comments": ("id", "comment_text", "user_id", "photo_id", "created_at"),
    "likes": ("user_id", "photo_id", "created_at"),
    "follows": ("follower_id", "followee_id", "created_at"),
    "tags": ("id", "tag_name", "created_at"),
    "photo_tags": ("photo_id", "tag_id"),
}

# Value groups each duplicate audit tests, per table.
DUPLICATE_AUDIT_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("username",),
    "photos": ("image_url",),
    "comments": ("comment_text", "user_id", "photo_id"),
    "tags": ("tag_name",),
}


def any_null(columns: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with a NULL in any of ``columns``, unchanged, copies kept."""
    return df.where(any_null(columns))


def duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value groups of ``columns`` held by more than one row, with ``duplicate_count``."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def null_users(users: DataFrame) -> DataFrame:
    """One row: the number of users with a NULL id, username or sign-up time."""
    return null_rows(users, NULL_AUDIT_COLUMNS["users"]).agg(
        F.count(F.lit(1)).alias("null_usernames"))


def null_photos(photos: DataFrame) -> DataFrame:
    return null_rows(photos, NULL_AUDIT_COLUMNS["photos"])


def null_comments(comments: DataFrame) -> DataFrame:
    return null_rows(comments, NULL_AUDIT_COLUMNS["comments"])


def null_likes(likes: DataFrame) -> DataFrame:
    return null_rows(likes, NULL_AUDIT_COLUMNS["likes"])


def null_follows(follows: DataFrame) -> DataFrame:
    return null_rows(follows, NULL_AUDIT_COLUMNS["follows"])


def null_tags(tags: DataFrame) -> DataFrame:
    return null_rows(tags, NULL_AUDIT_COLUMNS["tags"])


def null_photo_tags(photo_tags: DataFrame) -> DataFrame:
    return null_rows(photo_tags, NULL_AUDIT_COLUMNS["photo_tags"])


def duplicate_usernames(users: DataFrame) -> DataFrame:
    return duplicate_keys(users, DUPLICATE_AUDIT_COLUMNS["users"])


def duplicate_image_urls(photos: DataFrame) -> DataFrame:
    return duplicate_keys(photos, DUPLICATE_AUDIT_COLUMNS["photos"])


def duplicate_comments(comments: DataFrame) -> DataFrame:
    return duplicate_keys(comments, DUPLICATE_AUDIT_COLUMNS["comments"])


def duplicate_tag_names(tags: DataFrame) -> DataFrame:
    return duplicate_keys(tags, DUPLICATE_AUDIT_COLUMNS["tags"])


def audit_summary(tables) -> DataFrame:
    """One row per audit: check_name, flagged_rows and flagged_groups (NULL for NULL audits).

    Each audit is a single aggregate over its table; the eleven one-row
    results are unioned.
    """
    parts = []
    for table, columns in NULL_AUDIT_COLUMNS.items():
        parts.append(null_rows(tables[table], columns).agg(
            F.lit(f"null_{table}").alias("check_name"),
            F.count(F.lit(1)).alias("flagged_rows"),
            F.lit(None).cast(T.LongType()).alias("flagged_groups")))
    names = {"users": "usernames", "photos": "image_urls", "comments": "comments",
             "tags": "tag_names"}
    for table, columns in DUPLICATE_AUDIT_COLUMNS.items():
        parts.append(duplicate_keys(tables[table], columns).agg(
            F.lit(f"duplicate_{names[table]}").alias("check_name"),
            F.coalesce(F.sum("duplicate_count"), F.lit(0)).cast(T.LongType()).alias("flagged_rows"),
            F.count(F.lit(1)).alias("flagged_groups")))
    return reduce(DataFrame.unionByName, parts)


# References checked by orphan_references: (child table, column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("photos", "user_id", "users", "id"),
    ("comments", "user_id", "users", "id"),
    ("comments", "photo_id", "photos", "id"),
    ("likes", "user_id", "users", "id"),
    ("likes", "photo_id", "photos", "id"),
    ("follows", "follower_id", "users", "id"),
    ("follows", "followee_id", "users", "id"),
    ("photo_tags", "photo_id", "photos", "id"),
    ("photo_tags", "tag_id", "tags", "id"),
    ("user_interactions", "user_id", "users", "id"),
    ("user_interactions", "photo_id", "photos", "id"),
)


def orphan_references(tables) -> DataFrame:
    """Per reference: rows pointing at no parent, rows with NULL, distinct dangling values.

    Child values are first counted per value (partial aggregation absorbs hot
    values), then left-joined to the distinct parent ids and summed once.
    """
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        values = tables[child].groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parents = (tables[parent].where(F.col(parent_column).isNotNull())
                   .select(F.col(parent_column).alias("v")).distinct()
                   .withColumn("known", F.lit(True)))
        marked = values.join(parents, "v", "left")
        dangling = F.col("v").isNotNull() & F.col("known").isNull()
        parts.append(marked.agg(
            F.lit(f"{child}.{column}").alias("reference"),
            F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).cast(T.LongType())
            .alias("orphan_rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast(T.LongType())
            .alias("null_rows"),
            F.count(F.when(dangling, 1)).alias("distinct_orphans")))
    return reduce(DataFrame.unionByName, parts)


def self_engagement_audit(photos: DataFrame, likes: DataFrame, comments: DataFrame,
                          follows: DataFrame) -> DataFrame:
    """Counts of self-likes, self-comments and self-follows; nothing is removed.

    The three kinds of self-directed rows are tagged, unioned and counted in
    one aggregate.
    """
    owners = photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner"))
    own = lambda df, kind: (df.join(owners, "photo_id").where(F.col("user_id") == F.col("owner"))
                            .select(F.lit(kind).alias("kind")))
    tagged = (own(likes, "like").unionByName(own(comments, "comment"))
              .unionByName(follows.where(F.col("follower_id") == F.col("followee_id"))
                           .select(F.lit("follow").alias("kind"))))
    count_of = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    return tagged.agg(count_of("like").alias("self_like_rows"),
                      count_of("comment").alias("self_comment_rows"),
                      count_of("follow").alias("self_follow_rows"))


def table_key_report(tables, names: Sequence[str]) -> DataFrame:
    """Per table: row count, rows with a NULL key column, and repeated non-NULL keys.

    ``repeated_key_rows`` = rows whose key has no NULL minus distinct such
    keys; a multi-column ``count(DISTINCT a, b)`` skips keys with a NULL.
    Columns that were cast on reading are read as well, so a value that
    cannot be cast fails the report.
    """
    parts = []
    for name in names:
        key = list(KEYS[name])
        df = tables[name]
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        cast = [f.name for f in df.schema if f.metadata.get(CAST_ON_READ)]
        # The digest is NULL for an empty table only; the filter keeps it, and so its columns, in the plan.
        report = df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(~complete, 1)).alias("null_key_rows"),
            (F.count(F.when(complete, 1)) - F.countDistinct(*key)).alias("repeated_key_rows"),
            *([F.bit_xor(F.xxhash64(*cast)).alias("digest")] if cast else []))
        parts.append(report.where("digest IS NOT NULL OR row_count = 0").drop("digest") if cast else report)
    return reduce(DataFrame.unionByName, parts)


# Equivalent SQL (DuckDB), run by the tests for the audits.
NULL_USERS_SQL = """
SELECT count(*) AS null_usernames FROM users
WHERE id IS NULL OR username IS NULL OR created_at IS NULL"""
NULL_PHOTOS_SQL = """
SELECT * FROM photos WHERE id IS NULL OR image_url IS NULL OR user_id IS NULL OR created_dat IS NULL"""
NULL_COMMENTS_SQL = """
SELECT * FROM comments WHERE id IS NULL OR comment_text IS NULL OR user_id IS NULL
   OR photo_id IS NULL OR created_at IS NULL"""
NULL_LIKES_SQL = "SELECT * FROM likes WHERE user_id IS NULL OR photo_id IS NULL OR created_at IS NULL"
NULL_FOLLOWS_SQL = """
SELECT * FROM follows WHERE follower_id IS NULL OR followee_id IS NULL OR created_at IS NULL"""
NULL_TAGS_SQL = "SELECT * FROM tags WHERE id IS NULL OR tag_name IS NULL OR created_at IS NULL"
NULL_PHOTO_TAGS_SQL = "SELECT * FROM photo_tags WHERE photo_id IS NULL OR tag_id IS NULL"
DUPLICATE_USERNAMES_SQL = """
SELECT username, count(*) AS duplicate_count FROM users GROUP BY username HAVING count(*) > 1"""
DUPLICATE_IMAGE_URLS_SQL = """
SELECT image_url, count(*) AS duplicate_count FROM photos GROUP BY image_url HAVING count(*) > 1"""
DUPLICATE_COMMENTS_SQL = """
SELECT comment_text, user_id, photo_id, count(*) AS duplicate_count FROM comments
GROUP BY comment_text, user_id, photo_id HAVING count(*) > 1"""
DUPLICATE_TAG_NAMES_SQL = """
SELECT tag_name, count(*) AS duplicate_count FROM tags GROUP BY tag_name HAVING count(*) > 1"""

AUDIT_REPORT_SQL = f"""
SELECT 'null_users' AS check_name, (SELECT null_usernames FROM ({NULL_USERS_SQL})) AS flagged_rows,
       CAST(NULL AS BIGINT) AS flagged_groups
UNION ALL SELECT 'null_photos', (SELECT count(*) FROM ({NULL_PHOTOS_SQL})), NULL
UNION ALL SELECT 'null_comments', (SELECT count(*) FROM ({NULL_COMMENTS_SQL})), NULL
UNION ALL SELECT 'null_likes', (SELECT count(*) FROM ({NULL_LIKES_SQL})), NULL
UNION ALL SELECT 'null_follows', (SELECT count(*) FROM ({NULL_FOLLOWS_SQL})), NULL
UNION ALL SELECT 'null_tags', (SELECT count(*) FROM ({NULL_TAGS_SQL})), NULL
UNION ALL SELECT 'null_photo_tags', (SELECT count(*) FROM ({NULL_PHOTO_TAGS_SQL})), NULL
UNION ALL SELECT 'duplicate_usernames', (SELECT CAST(coalesce(sum(duplicate_count), 0) AS BIGINT)
  FROM ({DUPLICATE_USERNAMES_SQL})), (SELECT count(*) FROM ({DUPLICATE_USERNAMES_SQL}))
UNION ALL SELECT 'duplicate_image_urls', (SELECT CAST(coalesce(sum(duplicate_count), 0) AS BIGINT)
  FROM ({DUPLICATE_IMAGE_URLS_SQL})), (SELECT count(*) FROM ({DUPLICATE_IMAGE_URLS_SQL}))
UNION ALL SELECT 'duplicate_comments', (SELECT CAST(coalesce(sum(duplicate_count), 0) AS BIGINT)
  FROM ({DUPLICATE_COMMENTS_SQL})), (SELECT count(*) FROM ({DUPLICATE_COMMENTS_SQL}))
UNION ALL SELECT 'duplicate_tag_names', (SELECT CAST(coalesce(sum(duplicate_count), 0) AS BIGINT)
  FROM ({DUPLICATE_TAG_NAMES_SQL})), (SELECT count(*) FROM ({DUPLICATE_TAG_NAMES_SQL}))"""


def _orphan_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"""SELECT '{child}.{column}' AS reference,
  (SELECT count(*) FROM {child} c WHERE c.{column} IS NOT NULL
     AND c.{column} NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL))
     AS orphan_rows,
  (SELECT count(*) FROM {child} WHERE {column} IS NULL) AS null_rows,
  (SELECT count(DISTINCT c.{column}) FROM {child} c WHERE c.{column} IS NOT NULL
     AND c.{column} NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL))
     AS distinct_orphans"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*ref) for ref in REFERENCES)

SELF_ENGAGEMENT_AUDIT_SQL = """
SELECT (SELECT count(*) FROM likes l JOIN photos p ON p.id = l.photo_id WHERE l.user_id = p.user_id)
         AS self_like_rows,
       (SELECT count(*) FROM comments c JOIN photos p ON p.id = c.photo_id WHERE c.user_id = p.user_id)
         AS self_comment_rows,
       (SELECT count(*) FROM follows WHERE follower_id = followee_id) AS self_follow_rows"""


def _key_report_sql(name: str) -> str:
    key = KEYS[name]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in key)
    return (f"SELECT '{name}' AS table_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE NOT ({complete})) AS null_key_rows, "
            f"count(*) FILTER (WHERE {complete}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {name} WHERE {complete}))"
            f" AS repeated_key_rows FROM {name}")


LOAD_SOCIAL_TABLES_SQL = "\nUNION ALL\n".join(_key_report_sql(name) for name in KEYS)
