"""Streaming jobs: final results equal the batch definitions, across stops and restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from snapmetrics import jobs
from snapmetrics.operators import graph as G
from snapmetrics.streaming import engagement as SE
from snapmetrics.streaming import likes as SL
from snapmetrics.streaming.core import run_available, stream_table
from snapmetrics.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, duck


def _split_likes(target: str, parts: int, first: int) -> list:
    """Write the first ``first`` of ``parts`` slices of the odd like log as separate files."""
    table = pq.read_table(os.path.join(data_root(), "odd", "likes.parquet"))
    size = -(-table.num_rows // parts)
    folder = os.path.join(target, "likes.parquet")
    os.makedirs(folder, exist_ok=True)
    slices = [table.slice(i * size, size) for i in range(parts)]
    for i in range(first):
        pq.write_table(slices[i], os.path.join(folder, f"part-{i:03d}.parquet"))
    return slices


def _add(target: str, slices: list, start: int) -> None:
    for i in range(start, len(slices)):
        pq.write_table(slices[i], os.path.join(target, "likes.parquet", f"part-{i:03d}.parquet"))


def _stop_after_first_batch(query) -> None:
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None):
        time.sleep(0.2)
    query.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_like_ingest_survives_stop_and_restart(spark, scratch):
    source = os.path.join(scratch, "source")
    slices = _split_likes(source, parts=4, first=2)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    first = SL.ingest_likes(stream_table(spark, source, "likes", max_files_per_trigger=1),
                            table, checkpoint, available_now=False)
    _stop_after_first_batch(first)
    _add(source, slices, 2)
    run_available(SL.ingest_likes(stream_table(spark, source, "likes", max_files_per_trigger=1),
                                  table, checkpoint))
    expected = duck(os.path.join(data_root(), "odd")).execute(SL.LIKE_INGEST_DEDUP_SQL).df()
    assert_same_rows(spark.read.parquet(table), expected)


def test_photo_like_counts_resume_from_checkpoint(spark, scratch):
    source = os.path.join(scratch, "source")
    slices = _split_likes(source, parts=3, first=1)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    for query in SL.photo_like_counts(stream_table(spark, source, "likes"), table, checkpoint):
        run_available(query)
    _add(source, slices, 1)
    for query in SL.photo_like_counts(stream_table(spark, source, "likes"), table, checkpoint):
        run_available(query)
    expected = duck(os.path.join(data_root(), "odd")).execute(SL.STREAM_PHOTO_LIKE_COUNTS_SQL).df()
    assert_same_rows(SL.read_photo_like_counts(spark, table), expected)


def test_hourly_windows_count_late_rows(spark, scratch):
    source = os.path.join(scratch, "source")
    slices = _split_likes(source, parts=4, first=4)
    del slices
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    for query in SL.hourly_like_windows(stream_table(spark, source, "likes", max_files_per_trigger=1),
                                        table, checkpoint):
        run_available(query)
    expected = duck(os.path.join(data_root(), "odd")).execute(SL.STREAM_HOURLY_LIKE_WINDOWS_SQL).df()
    assert_same_rows(SL.read_hourly_like_windows(spark, table), expected)


def test_hours_are_those_of_the_stored_time(spark):
    # 02:30 does not exist in New York on this day.
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS created_at")
        assert times.select(SL.hour_start().cast("string")).first()[0] == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_follow_backs_stream_matches_batch(spark, scratch):
    location = os.path.join(data_root(), "odd")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    users = read_table(spark, location, "users")
    run_available(SE.follow_backs(stream_table(spark, location, "follows"),
                                  stream_table(spark, location, "follows"), users, table, checkpoint))
    expected = duck(location).execute(G.FOLLOW_BACKS_SQL).df()
    assert_same_rows(spark.read.parquet(table), expected)


def test_interaction_dedup_stream(spark, scratch):
    location = os.path.join(data_root(), "odd")
    queries = SE.interaction_dedup(stream_table(spark, location, "user_interactions"),
                                   os.path.join(scratch, "rows"), os.path.join(scratch, "counts"),
                                   os.path.join(scratch, "checkpoint"))
    for query in queries:
        run_available(query)
    con = duck(location)
    assert_same_rows(SE.read_interaction_counts(spark, os.path.join(scratch, "counts")),
                     con.execute(SE.STREAM_INTERACTION_DEDUP_SQL).df())
    assert_same_rows(spark.read.parquet(os.path.join(scratch, "rows")),
                     con.execute("SELECT DISTINCT * FROM user_interactions").df())


def test_like_sessions_from_a_stream_in_any_order(spark, scratch):
    source = os.path.join(scratch, "source")
    table = pq.read_table(os.path.join(data_root(), "odd", "likes.parquet"))
    folder = os.path.join(source, "likes.parquet")
    os.makedirs(folder)
    # Files arrive newest slice first, so late rows come before early ones.
    parts = 4
    size = -(-table.num_rows // parts)
    for order, i in enumerate(reversed(range(parts))):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{order:03d}.parquet"))
    out, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    for query in SL.like_session_buckets(stream_table(spark, source, "likes", max_files_per_trigger=1),
                                         out, checkpoint):
        run_available(query)
    from snapmetrics.operators.likes import LIKE_SESSIONS_SQL
    expected = duck(os.path.join(data_root(), "odd")).execute(LIKE_SESSIONS_SQL).df()
    assert_same_rows(SL.read_like_sessions(spark, out), expected)


RESUMED = {
    "like_ingest_dedup": SL.LIKE_INGEST_DEDUP_SQL,
    "stream_photo_like_counts": SL.STREAM_PHOTO_LIKE_COUNTS_SQL,
    "stream_hourly_like_windows": SL.STREAM_HOURLY_LIKE_WINDOWS_SQL,
    "stream_creator_engagement": SE.STREAM_CREATOR_ENGAGEMENT_SQL,
    "stream_follow_backs": G.FOLLOW_BACKS_SQL,
    "stream_interaction_dedup": SE.STREAM_INTERACTION_DEDUP_SQL,
}


@pytest.mark.parametrize("name", sorted(RESUMED))
def test_job_resumes_in_its_state_folder(spark, scratch, name):
    """A second run reads only what arrived since the first, and ends with the counts of all rows."""
    location, source = os.path.join(data_root(), "odd"), os.path.join(scratch, "source")
    late = {}
    for table in ("users", "photos", "likes", "comments", "follows", "user_interactions"):
        rows = pq.read_table(os.path.join(location, f"{table}.parquet"))
        folder = os.path.join(source, f"{table}.parquet")
        os.makedirs(folder)
        half = rows.num_rows if table in ("users", "photos") else rows.num_rows // 2
        pq.write_table(rows.slice(0, half), os.path.join(folder, "part-0.parquet"))
        if half < rows.num_rows:
            late[os.path.join(folder, "part-1.parquet")] = rows.slice(half)
    job, state = getattr(jobs, name), os.path.join(scratch, "state")
    job(spark, source, state).count()
    for path, rows in late.items():
        pq.write_table(rows, path)
    assert_same_rows(job(spark, source, state), duck(location).execute(RESUMED[name]).df())
