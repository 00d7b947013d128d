"""Cleaning the social tables: what the audits find is rejected, with its reason.

Tables are cleaned in the order of their references, so rejecting a user also
rejects the user's photos, and then the likes of those photos. Each row gets
the first reason that applies:

- ``null_rows``: a column is NULL; a photo may lack its content type.
- ``orphan_rows``: a user, photo or tag id matches no clean row.
- ``repeated_rows``: another row already says the same. Of equal likes, follows
  and photo tags one row stays, and of comments with the same text, author and
  photo the one with the smallest id.

All other rows are stored unchanged in ``{output}/clean/{table}.parquet``, a
folder that every job of the library can run on. Rejected rows go to
``{output}/rejected``, with their table and reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmetrics.plans.storage import reliable_checkpoint, write_parquet
from snapmetrics.sources.tables import table_path

REASONS = ("null_rows", "orphan_rows", "repeated_rows")

#: Tables in the order of their references: (column, table it refers to).
REFERENCES_OF = {
    "users": (),
    "tags": (),
    "photos": (("user_id", "users"),),
    "comments": (("user_id", "users"), ("photo_id", "photos")),
    "likes": (("user_id", "users"), ("photo_id", "photos")),
    "follows": (("follower_id", "users"), ("followee_id", "users")),
    "photo_tags": (("photo_id", "photos"), ("tag_id", "tags")),
}
#: Tables without an id of their own, in which equal rows are copies.
EVENT_TABLES = ("likes", "follows", "photo_tags")


def sorted_out(name: str, rows: DataFrame, clean: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of table ``name`` with ``copies`` and ``reason``, NULL for clean rows.

    Rows of event tables are counted before anything is joined, so a row sent
    a million times is joined once.
    """
    columns = rows.columns
    if name in EVENT_TABLES:
        rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    else:
        rows = rows.withColumn("copies", F.lit(1).cast("long"))
    required = [F.col(c).isNull() for c in columns if c != "content_type"]
    incomplete, dangling = reduce(lambda a, b: a | b, required), F.lit(False)
    for column, parent in REFERENCES_OF[name]:
        found = clean[parent].select(F.col("id").alias(column), F.lit(True).alias(f"{column}_found")).distinct()
        rows = rows.join(found, column, "left")
        dangling = dangling | F.col(f"{column}_found").isNull()
    reason = F.when(incomplete, "null_rows").when(dangling, "orphan_rows")
    return rows.select(*columns, "copies", reason.alias("reason"))


def without_repeated_comments(comments: DataFrame) -> DataFrame:
    """Mark comments that repeat an earlier one of the same author on the same photo.

    Texts are compared by a SHA-256 digest. Each group is reduced to its
    smallest id, which is then looked up by id, so a text posted a million
    times is not gathered in one task.
    """
    first = (comments.where(F.col("reason").isNull())
             .groupBy(F.sha2("comment_text", 256).alias("digest"), "user_id", "photo_id")
             .agg(F.min("id").alias("id")).select("id", F.lit(True).alias("is_first")))
    return comments.join(first, "id", "left").select(
        *[c for c in comments.columns if c != "reason"],
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("is_first").isNull(), "repeated_rows").alias("reason"))


def clean_social_tables(spark: SparkSession, tables, output: str) -> DataFrame:
    """Write the clean tables and the rejected rows below ``output``; one summary row per table.

    A rejected row that occurs several times is stored once, with its number in
    ``copies``. Comment ids are taken to be unique.
    """
    clean: dict[str, DataFrame] = {}
    summaries = []
    for name in REFERENCES_OF:
        columns = tables[name].columns
        rows = sorted_out(name, tables[name], clean)
        if name == "comments":
            rows = without_repeated_comments(reliable_checkpoint(rows))
        rows = reliable_checkpoint(rows)
        valid = F.col("reason").isNull()
        clean[name] = write_parquet(rows.where(valid).select(*columns), table_path(f"{output}/clean", name))
        refused = rows.where(~valid).unionByName(
            rows.where(valid & (F.col("copies") > 1))
            .withColumn("reason", F.lit("repeated_rows")).withColumn("copies", F.col("copies") - 1))
        refused.write.mode("errorifexists").parquet(f"{output}/rejected/table_name={name}")
        # A clean row of an event table stands for one row; its other copies are repeated rows.
        per_reason = {r: F.sum(F.when(F.col("reason") == r, F.col("copies"))) for r in REASONS}
        spare = F.sum(F.when(valid, F.col("copies") - 1))
        zero = lambda value: F.coalesce(value, F.lit(0)).cast("long")
        summaries.append(rows.agg(
            F.lit(name).alias("table_name"), zero(F.sum("copies")).alias("input_rows"),
            zero(per_reason["null_rows"]).alias("null_rows"), zero(per_reason["orphan_rows"]).alias("orphan_rows"),
            (zero(per_reason["repeated_rows"]) + zero(spare)).alias("repeated_rows"),
            F.count(F.when(valid, 1)).alias("clean_rows")))
    return write_parquet(reduce(DataFrame.unionByName, summaries).coalesce(1), f"{output}/summary")


def read_rejected(spark: SparkSession, output: str) -> DataFrame:
    """All rejected rows in one table: ``table_name``, ``reason``, ``copies`` and the columns of every table."""
    return spark.read.option("mergeSchema", "true").parquet(f"{output}/rejected")


CLEAN_SOCIAL_TABLES_SQL = """
WITH u AS (SELECT * FROM users WHERE id IS NOT NULL AND username IS NOT NULL AND created_at IS NOT NULL),
t AS (SELECT * FROM tags WHERE id IS NOT NULL AND tag_name IS NOT NULL AND created_at IS NOT NULL),
p0 AS (SELECT *, id IS NULL OR image_url IS NULL OR user_id IS NULL OR created_dat IS NULL AS incomplete FROM photos),
p AS (SELECT * FROM p0 WHERE NOT incomplete AND user_id IN (SELECT id FROM u)),
c0 AS (SELECT *, id IS NULL OR comment_text IS NULL OR user_id IS NULL OR photo_id IS NULL OR created_at IS NULL
              AS incomplete FROM comments),
c AS (SELECT *, row_number() OVER (PARTITION BY comment_text, user_id, photo_id ORDER BY id) AS n FROM c0
      WHERE NOT incomplete AND user_id IN (SELECT id FROM u) AND photo_id IN (SELECT id FROM p)),
l0 AS (SELECT *, user_id IS NULL OR photo_id IS NULL OR created_at IS NULL AS incomplete FROM likes),
l AS (SELECT * FROM l0 WHERE NOT incomplete AND user_id IN (SELECT id FROM u) AND photo_id IN (SELECT id FROM p)),
f0 AS (SELECT *, follower_id IS NULL OR followee_id IS NULL OR created_at IS NULL AS incomplete FROM follows),
f AS (SELECT * FROM f0 WHERE NOT incomplete AND follower_id IN (SELECT id FROM u)
                         AND followee_id IN (SELECT id FROM u)),
x0 AS (SELECT *, photo_id IS NULL OR tag_id IS NULL AS incomplete FROM photo_tags),
x AS (SELECT * FROM x0 WHERE NOT incomplete AND photo_id IN (SELECT id FROM p) AND tag_id IN (SELECT id FROM t)),
n AS (SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS input_rows,
             (SELECT count(*) FROM users) - (SELECT count(*) FROM u) AS null_rows,
             (SELECT count(*) FROM u) AS referring, (SELECT count(*) FROM u) AS clean_rows
      UNION ALL SELECT 'tags', (SELECT count(*) FROM tags), (SELECT count(*) FROM tags) - (SELECT count(*) FROM t),
             (SELECT count(*) FROM t), (SELECT count(*) FROM t)
      UNION ALL SELECT 'photos', (SELECT count(*) FROM photos), (SELECT count(*) FROM p0 WHERE incomplete),
             (SELECT count(*) FROM p), (SELECT count(*) FROM p)
      UNION ALL SELECT 'comments', (SELECT count(*) FROM comments), (SELECT count(*) FROM c0 WHERE incomplete),
             (SELECT count(*) FROM c), (SELECT count(*) FROM c WHERE n = 1)
      UNION ALL SELECT 'likes', (SELECT count(*) FROM likes), (SELECT count(*) FROM l0 WHERE incomplete),
             (SELECT count(*) FROM l), (SELECT count(*) FROM (SELECT DISTINCT * FROM l))
      UNION ALL SELECT 'follows', (SELECT count(*) FROM follows), (SELECT count(*) FROM f0 WHERE incomplete),
             (SELECT count(*) FROM f), (SELECT count(*) FROM (SELECT DISTINCT * FROM f))
      UNION ALL SELECT 'photo_tags', (SELECT count(*) FROM photo_tags), (SELECT count(*) FROM x0 WHERE incomplete),
             (SELECT count(*) FROM x), (SELECT count(*) FROM (SELECT DISTINCT * FROM x)))
SELECT table_name, input_rows, null_rows, input_rows - null_rows - referring AS orphan_rows,
       referring - clean_rows AS repeated_rows, clean_rows FROM n"""
