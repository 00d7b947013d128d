"""Raw interaction log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.operators.updates import relabel_interactions


def interaction_type_summary(interactions: DataFrame, old: str = "Like",
                             new: str = "Heart") -> DataFrame:
    """Relabel ``old`` to ``new``, then count rows, interactions, users and photos per type.

    Types are compared byte for byte and NULL forms one group. Each distinct
    count runs on its own (type, value) de-duplicated branch; the branches
    meet with null-safe joins on the type, so no ``Expand`` multiplies the log.
    """
    relabelled = relabel_interactions(interactions, old, new)
    rows = relabelled.groupBy("engagement_type").agg(F.count(F.lit(1)).alias("interaction_rows"))
    out = rows
    for column, alias in (("interaction_id", "distinct_interactions"), ("user_id", "users"),
                          ("photo_id", "photos")):
        branch = (relabelled.select("engagement_type", column).distinct()
                  .groupBy("engagement_type").agg(F.count(column).alias(alias)))
        out = (out.join(branch, out["engagement_type"].eqNullSafe(branch["engagement_type"]))
               .select(out["*"], branch[alias]))
    return out


INTERACTION_TYPE_SUMMARY_SQL = """
WITH r AS (SELECT interaction_id, user_id, photo_id,
                  CASE WHEN engagement_type = 'Like' AND interaction_id > 0 THEN 'Heart'
                       ELSE engagement_type END AS engagement_type
           FROM user_interactions)
SELECT engagement_type, count(*) AS interaction_rows,
       count(DISTINCT interaction_id) AS distinct_interactions,
       count(DISTINCT user_id) AS users, count(DISTINCT photo_id) AS photos
FROM r GROUP BY engagement_type"""
