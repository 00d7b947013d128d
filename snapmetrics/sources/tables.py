"""Reading the social tables with their declared schemas.

Every job starts here. A table is read lazily from ``{location}/{name}.parquet``
(a file or a folder of part files) and projected onto its declared columns
with casts, so Catalyst still prunes unused columns and pushes filters into
the Parquet scan. A stored column that cannot be converted fails the job:
type mismatches that no cast can bridge fail at analysis, and values a cast
cannot represent fail at run time under ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.schemas import OPTIONAL_COLUMNS, SCHEMAS, TABLE_NAMES


#: Most bytes of neighbouring shuffle partitions that one task reads. Rows of a few ids and times are
#: compressed so well that sorts and aggregates take more than twenty times as much memory.
TASK_READS = "8m"
#: Most bytes of a table that one task reads. Its first aggregate can hold a row of its own for each row read.
TASK_SCANS = "16m"
#: Shuffle partitions before they are merged. Too few would each be larger than ``TASK_READS`` on large tables.
SHUFFLE_PARTS = "1000"

#: Metadata of columns whose stored type differs from the declared one.
CAST_ON_READ = "cast_on_read"


class SchemaError(ValueError):
    """A stored table lacks a declared column or holds an unconvertible one."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    atomic = (T.NumericType, T.StringType, T.BooleanType)
    if isinstance(target, T.LongType):
        return isinstance(source, atomic)
    if isinstance(target, T.StringType):
        return isinstance(source, atomic + (T.DateType, T.TimestampType, T.TimestampNTZType))
    if isinstance(target, T.TimestampNTZType):
        return isinstance(source, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType))
    return False


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    Column names match case-insensitively; missing optional columns become
    NULL; any other missing or unconvertible column raises SchemaError.
    """
    schema = SCHEMAS[name]
    stored = {field.name.lower(): field for field in df.schema.fields}
    columns: list[Column] = []
    for field in schema.fields:
        source = stored.get(field.name.lower())
        if source is None:
            if field.name in OPTIONAL_COLUMNS.get(name, ()):
                columns.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            raise SchemaError(f"table {name} has no column {field.name}")
        if not _castable(source.dataType, field.dataType):
            raise SchemaError(
                f"column {name}.{field.name} of type {source.dataType.simpleString()} "
                f"cannot be cast to {field.dataType.simpleString()}")
        column = F.col(f"`{source.name}`")
        if source.dataType == field.dataType:
            columns.append(column.alias(field.name))
            continue
        cast = column.try_cast(field.dataType)
        failed = F.raise_error(F.concat(F.lit(f"{name}.{field.name} cannot be cast: "), column.cast("string")))
        columns.append(F.when(column.isNotNull() & cast.isNull(), failed.cast(field.dataType)).otherwise(cast)
                       .alias(field.name, metadata={CAST_ON_READ: True}))
    return df.select(*columns)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one social table from ``location`` with its declared schema."""
    return conform(spark.read.parquet(table_path(location, name)), name)


@dataclass(frozen=True)
class SocialTables:
    """The nine social tables as lazily read DataFrames."""

    users: DataFrame
    photos: DataFrame
    comments: DataFrame
    likes: DataFrame
    follows: DataFrame
    tags: DataFrame
    photo_tags: DataFrame
    ad_campaigns: DataFrame
    user_interactions: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


class _LazyTables:
    """Reads a table on first access, so a job only touches what it uses."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, self._location, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def bound_tasks(spark: SparkSession) -> None:
    """Let a task read at most ``TASK_SCANS`` of a table and ``TASK_READS`` of merged shuffle partitions.

    Values that the session names are kept.
    """
    for name, value in (("spark.sql.files.maxPartitionBytes", TASK_SCANS),
                        ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", SHUFFLE_PARTS),
                        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_READS)):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def load_dataset(spark: SparkSession, location: str, eager: bool = False):
    """Bind the social tables stored under ``location``; tasks over them stay small at any size of table.

    With ``eager=False`` (the default) each table is read when a job first
    asks for it; ``eager=True`` reads and checks all nine schemas up front.
    """
    bound_tasks(spark)
    if eager:
        return SocialTables(**{name: read_table(spark, location, name) for name in TABLE_NAMES})
    return _LazyTables(spark, location)
