"""Comment spam scoring from repetition, length and author behaviour.

Each signal is an aggregate joined back to the comments on its own key, so
the hot keys (a common short text, a prolific author) are partially
aggregated before any shuffle. The score is a transparent weighted sum of
capped signals in [0, 1]; weights and the flag threshold are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spam_comment_scores(comments: DataFrame, users: DataFrame, long_text: int = 1000,
                        threshold: float = 0.5) -> DataFrame:
    """Score every comment row for spam likelihood.

    Signals: ``copies`` (rows with the same text, author and photo),
    ``text_authors`` (distinct authors writing the same trimmed, lower-cased
    text), ``burst`` (the author's comments in the same minute), blank or
    very long text, and an author missing from ``users``.
    """
    text_key = F.lower(F.trim(F.coalesce(F.col("comment_text"), F.lit(""))))
    keyed = comments.withColumn("text_key", text_key) \
        .withColumn("minute", F.date_trunc("minute", F.col("created_at")))
    copies = keyed.groupBy("comment_text", "user_id", "photo_id").agg(F.count(F.lit(1)).alias("copies"))
    authors = keyed.groupBy("text_key").agg(F.countDistinct("user_id").alias("text_authors"))
    bursts = (keyed.where(F.col("user_id").isNotNull() & F.col("minute").isNotNull())
              .groupBy("user_id", "minute").agg(F.count(F.lit(1)).alias("burst")))
    known = users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct() \
        .withColumn("known_author", F.lit(True))
    same = lambda a, b, cols: F.expr(" AND ".join(f"a.{c} <=> b.{c}" for c in cols))
    joined = (keyed.alias("a")
              .join(copies.alias("b"), same("a", "b", ["comment_text", "user_id", "photo_id"]), "left")
              .select("a.*", "b.copies"))
    joined = joined.join(authors, "text_key", "left").join(bursts, ["user_id", "minute"], "left") \
        .join(known, "user_id", "left")
    length = F.coalesce(F.length("comment_text"), F.lit(0))
    capped = lambda c, scale: F.least(F.lit(1.0), (F.col(c) - 1).cast(T.DoubleType()) / scale)
    odd_length = ((F.length(F.trim(F.coalesce("comment_text", F.lit("")))) == 0) | (length > long_text))
    unknown = F.col("known_author").isNull()
    score = (F.lit(0.35) * capped("copies", 2.0) + F.lit(0.2) * capped("text_authors", 4.0)
             + F.lit(0.2) * F.coalesce(capped("burst", 4.0), F.lit(0.0))
             + F.lit(0.15) * odd_length.cast(T.DoubleType()) + F.lit(0.1) * unknown.cast(T.DoubleType()))
    return joined.select(
        "id", "user_id", "photo_id", "created_at", length.alias("text_length"), "copies",
        "text_authors", F.coalesce("burst", F.lit(0).cast(T.LongType())).alias("burst"),
        unknown.alias("unknown_author"), F.round(score, 4).alias("spam_score"),
        (score >= threshold).alias("is_spam"))
