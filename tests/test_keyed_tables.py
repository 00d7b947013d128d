"""Keyed tables: creation fails when the table exists; a batch is appended whole or not at all."""

from __future__ import annotations

import uuid

import pytest

from snapmetrics.operators import updates as U
from snapmetrics.plans.storage import fresh_location
from snapmetrics.schemas import SCHEMAS, VARCHAR_LIMITS

LIMITS = VARCHAR_LIMITS["user_interactions"]


def _new_table(spark):
    name = f"interactions_{uuid.uuid4().hex[:8]}"
    U.create_table(spark, name, SCHEMAS["user_interactions"], "interaction_id",
                   fresh_location(spark, name), LIMITS)
    return name


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["user_interactions"])


def test_create_fails_when_table_exists(spark):
    name = _new_table(spark)
    with pytest.raises(Exception):
        U.create_table(spark, name, SCHEMAS["user_interactions"], "interaction_id",
                       fresh_location(spark, name), LIMITS)


def test_loaded_interactions_are_relabelled(spark):
    name = _new_table(spark)
    # Made-up interactions.
    rows = [(31, 7, 900, "Share"), (32, 7, 901, "Like"), (33, 8, 900, "Comment"), (34, 9, 902, "Like")]
    stats = U.append_rows(spark, name, _batch(spark, rows), "interaction_id", LIMITS)
    assert stats["accepted"] and stats["table_rows"] == 4
    relabelled = U.relabel_interactions(spark.table(name)).orderBy("interaction_id").collect()
    assert [r.engagement_type for r in relabelled] == ["Share", "Heart", "Comment", "Heart"]


@pytest.mark.parametrize("rows,field", [
    ([(1, 1, 1, "Like"), (1, 1, 1, "Like")], "repeated_keys"),
    ([(None, 1, 1, "Like"), (2, 1, 1, "Like")], "null_keys"),
    ([(1, 1, 1, "x" * 21)], "long_values"),
])
def test_bad_batch_writes_nothing(spark, rows, field):
    name = _new_table(spark)
    stats = U.append_rows(spark, name, _batch(spark, rows), "interaction_id", LIMITS)
    assert not stats["accepted"] and stats[field] >= 1
    assert stats["table_rows"] == 0 and spark.table(name).count() == 0


def test_stored_key_rejects_batch(spark):
    name = _new_table(spark)
    assert U.append_rows(spark, name, _batch(spark, [(0, 1, 1, "Like"), (-7, 1, 1, "Like")]),
                         "interaction_id", LIMITS)["accepted"]
    stats = U.append_rows(spark, name, _batch(spark, [(0, 2, 2, "Share")]), "interaction_id", LIMITS)
    assert not stats["accepted"] and stats["table_rows"] == 2


def test_keyed_table_records_key(spark):
    name = _new_table(spark)
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props["primary_key"] == "interaction_id"
    assert props["max_length.engagement_type"] == "20"
