"""Updates and keyed tables.

Updates are pure projections written to a new location, never over the data
being read. Keyed tables are catalog tables over Parquet whose key and text
limits are recorded in table properties and enforced on every append by a
validation pass: a batch with a NULL key, a repeated key (within the batch or
against stored rows) or an over-long text is rejected whole, and nothing is
written. The check is safe for a single writer per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTENT_TYPES_BY_REMAINDER = ("Photo", "Video", "Reel")  # id % 3 of 0, 1, otherwise


def backfill_content_type(photos: DataFrame) -> DataFrame:
    """Fill NULL content types from the id: ``id % 3`` of 0 Photo, 1 Video, else Reel.

    The remainder keeps the sign of the id, so negative ids give Reel or
    Photo, and a NULL id gives Reel. Stored values are kept byte for byte;
    the update is idempotent and needs no shuffle.
    """
    r = F.col("id") % 3
    derived = (F.when(r == 0, CONTENT_TYPES_BY_REMAINDER[0])
               .when(r == 1, CONTENT_TYPES_BY_REMAINDER[1])
               .otherwise(CONTENT_TYPES_BY_REMAINDER[2]))
    return photos.withColumn("content_type", F.coalesce(F.col("content_type"), derived))


def relabel_interactions(interactions: DataFrame, old: str = "Like", new: str = "Heart",
                         collation: str | None = None) -> DataFrame:
    """Replace ``engagement_type`` equal to ``old`` by ``new`` where ``interaction_id > 0``.

    Comparison is binary (case, white space and accents matter) unless a
    collation such as ``UNICODE_CI_AI`` is given. Idempotent.
    """
    value = F.col("engagement_type")
    if collation:
        match = F.collate(value, collation) == F.collate(F.lit(old), collation)
    else:
        match = value == F.lit(old)
    return interactions.withColumn(
        "engagement_type", F.when(match & (F.col("interaction_id") > 0), F.lit(new)).otherwise(value))


def _ddl_type(dtype: T.DataType, limit: int | None) -> str:
    if limit is not None and isinstance(dtype, T.StringType):
        return f"VARCHAR({limit})"
    return dtype.simpleString().upper()


def create_table(spark: SparkSession, name: str, schema: T.StructType, key: str,
                 location: str, limits: Mapping[str, int] | None = None) -> DataFrame:
    """Create an empty keyed Parquet table; fails if ``name`` already exists.

    ``limits`` maps text columns to VARCHAR lengths, which Spark also
    enforces on insert.
    """
    limits = dict(limits or {})
    columns = ", ".join(f"`{f.name}` {_ddl_type(f.dataType, limits.get(f.name))}"
                        for f in schema.fields)
    props = [f"'primary_key' = '{key}'"] + [f"'max_length.{c}' = '{n}'" for c, n in limits.items()]
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}' "
              f"TBLPROPERTIES ({', '.join(props)})")
    return spark.table(name)


def batch_violations(batch: DataFrame, key: str, limits: Mapping[str, int]) -> DataFrame:
    """One row describing a batch: rows, NULL keys, repeated keys and over-long values.

    ``repeated_keys`` is the number of rows with a non-NULL key minus the
    number of distinct non-NULL keys. One distinct count, no ``Expand``.
    """
    too_long: Column = F.lit(False)
    for column, limit in limits.items():
        too_long = too_long | (F.coalesce(F.length(column), F.lit(0)) > limit)
    return batch.agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
        (F.count(key) - F.countDistinct(key)).alias("repeated_keys"),
        F.count(F.when(too_long, 1)).alias("long_values"))


def append_rows(spark: SparkSession, name: str, batch: DataFrame, key: str,
                limits: Mapping[str, int] | None = None) -> dict:
    """Append ``batch`` to keyed table ``name`` as one all-or-nothing batch.

    Returns the validation counts plus ``accepted`` and ``table_rows``.
    Batch rows whose key is already stored count as repeated keys too.
    Rejection is a result, not an error.
    """
    limits = dict(limits or {})
    table = spark.table(name)
    stats = batch_violations(batch, key, limits).first().asDict()
    stored = table.where(F.col(key).isNotNull()).select(key).distinct()
    stats["repeated_keys"] += batch.join(stored, key, "left_semi").count()
    stats["accepted"] = (stats["null_keys"] == 0 and stats["repeated_keys"] == 0
                         and stats["long_values"] == 0)
    if stats["accepted"]:
        batch.select(*table.columns).write.insertInto(name)
    stats["table_rows"] = spark.table(name).count()
    return stats


LOAD_RESULT_SCHEMA = T.StructType([
    T.StructField("batch_rows", T.LongType()), T.StructField("null_keys", T.LongType()),
    T.StructField("repeated_keys", T.LongType()), T.StructField("long_values", T.LongType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("table_rows", T.LongType())])


def load_keyed_table(spark: SparkSession, name: str, batch: DataFrame, key: str,
                     location: str, limits: Mapping[str, int] | None = None) -> DataFrame:
    """Create keyed table ``name`` at ``location`` and append ``batch`` to it all or nothing."""
    create_table(spark, name, batch.schema, key, location, limits)
    stats = append_rows(spark, name, batch, key, limits)
    fields: Sequence[str] = LOAD_RESULT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(stats[f] for f in fields)], LOAD_RESULT_SCHEMA)


# Equivalent SQL (DuckDB), run by the tests for the update jobs' outputs.
BACKFILL_CONTENT_TYPE_SQL = """
SELECT id, image_url, user_id, created_dat,
       coalesce(content_type, CASE WHEN id % 3 = 0 THEN 'Photo' WHEN id % 3 = 1 THEN 'Video'
                                   ELSE 'Reel' END) AS content_type
FROM photos"""

RELABEL_INTERACTIONS_SQL = """
SELECT interaction_id, user_id, photo_id,
       CASE WHEN engagement_type = 'Like' AND interaction_id > 0 THEN 'Heart'
            ELSE engagement_type END AS engagement_type
FROM user_interactions"""

LOAD_CAMPAIGN_TABLE_SQL = """
WITH s AS (SELECT count(*) AS batch_rows, count(*) FILTER (WHERE campaign_id IS NULL) AS null_keys,
                  count(campaign_id) - count(DISTINCT campaign_id) AS repeated_keys,
                  count(*) FILTER (WHERE length(campaign_name) > 100) AS long_values
           FROM ad_campaigns)
SELECT batch_rows, null_keys, repeated_keys, long_values,
       null_keys = 0 AND repeated_keys = 0 AND long_values = 0 AS accepted,
       CASE WHEN null_keys = 0 AND repeated_keys = 0 AND long_values = 0 THEN batch_rows ELSE 0 END
         AS table_rows
FROM s"""

LOAD_INTERACTION_TABLE_SQL = """
WITH s AS (SELECT count(*) AS batch_rows, count(*) FILTER (WHERE interaction_id IS NULL) AS null_keys,
                  count(interaction_id) - count(DISTINCT interaction_id) AS repeated_keys,
                  count(*) FILTER (WHERE length(engagement_type) > 20) AS long_values
           FROM user_interactions)
SELECT batch_rows, null_keys, repeated_keys, long_values,
       null_keys = 0 AND repeated_keys = 0 AND long_values = 0 AS accepted,
       CASE WHEN null_keys = 0 AND repeated_keys = 0 AND long_values = 0 THEN batch_rows ELSE 0 END
         AS table_rows
FROM s"""
