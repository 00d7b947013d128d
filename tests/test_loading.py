"""Loading: declared schemas, the optional content type column, and unconvertible columns."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapmetrics.operators.quality import table_key_report
from snapmetrics.sources.tables import SchemaError, load_dataset, read_table
from tests.conftest import data_root


def test_tables_have_declared_schemas(spark):
    tables = load_dataset(spark, os.path.join(data_root(), "sf0.001"), eager=True)
    assert tables.photos.schema.simpleString() == (
        "struct<id:bigint,image_url:string,user_id:bigint,created_dat:timestamp_ntz,"
        "content_type:string>")


def test_missing_content_type_is_added_as_null(spark):
    folder = tempfile.mkdtemp(prefix="load-test-")
    pq.write_table(pa.table({"id": [1, 2], "image_url": ["a", "b"], "user_id": [1, 1],
                             "created_dat": pa.array([0, 1], pa.timestamp("us"))}),
                   os.path.join(folder, "photos.parquet"))
    photos = read_table(spark, folder, "photos")
    assert [r.content_type for r in photos.collect()] == [None, None]


def test_unconvertible_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="load-test-")
    pq.write_table(pa.table({"id": [[1], [2]], "username": ["a", "b"],
                             "created_at": pa.array([0, 1], pa.timestamp("us"))}),
                   os.path.join(folder, "users.parquet"))
    with pytest.raises(SchemaError):
        read_table(spark, folder, "users")


def test_text_ids_that_do_not_parse_fail_at_run_time(spark):
    folder = tempfile.mkdtemp(prefix="load-test-")
    pq.write_table(pa.table({"id": ["1", "x"], "username": ["a", "b"],
                             "created_at": pa.array([0, 1], pa.timestamp("us"))}),
                   os.path.join(folder, "users.parquet"))
    with pytest.raises(Exception):
        read_table(spark, folder, "users").collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_report_fails_on_a_bad_value_outside_the_key(spark, ansi):
    folder = tempfile.mkdtemp(prefix="load-test-")
    pq.write_table(pa.table({"id": [1, 2], "username": ["a", "b"],
                             "created_at": ["2024-01-01 10:00:00", "not a time"]}),
                   os.path.join(folder, "users.parquet"))
    saved = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        users = read_table(spark, folder, "users")
        with pytest.raises(Exception, match="cannot be cast"):
            table_key_report({"users": users}, ["users"]).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", saved)


def test_tasks_over_loaded_tables_stay_small_unless_the_session_says_otherwise(spark):
    size, session = "spark.sql.adaptive.advisoryPartitionSizeInBytes", spark.newSession()
    load_dataset(session, "/nowhere")
    assert session.conf.get(size) == "8m"
    session.conf.set(size, "5m")
    load_dataset(session, "/nowhere")
    assert session.conf.get(size) == "5m"


def test_tasks_read_small_parts_of_tables_and_of_large_shuffles(spark):
    session = spark.newSession()
    load_dataset(session, "/nowhere")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "1000"
