"""Spelling-insensitive keys: the fold's laws and the folded reports against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

from snapmetrics.functions.text import fold_value
from snapmetrics.operators import canonical as K
from snapmetrics.schemas import SCHEMAS
from snapmetrics.sources.tables import load_dataset
from tests.conftest import data_root


def test_fold_laws():
    assert fold_value(" Ana ") == fold_value("ana") == fold_value("ÁNA") == "ana"
    assert fold_value("Aná") == fold_value("Aná")
    assert fold_value("Straße") == fold_value("STRASSE")
    assert fold_value(None) is None
    assert fold_value(" #Sun ", strip_hash=True) == "sun"
    assert fold_value("##sun", strip_hash=True) == "#sun"


def _column(folder, table, column):
    return pq.read_table(os.path.join(data_root(), folder, f"{table}.parquet")).column(column).to_pylist()


def test_duplicate_usernames_folded_matches_python(spark):
    location = os.path.join(data_root(), "odd")
    got = {r.username_key: (r.duplicate_count, r.spellings)
           for r in K.duplicate_usernames_folded(load_dataset(spark, location).users).collect()}
    groups = defaultdict(list)
    for name in _column("odd", "users", "username"):
        if name is not None:
            groups[fold_value(name)].append(name)
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) > 1}
    assert got == want


def test_interaction_types_folded_matches_python(spark):
    location = os.path.join(data_root(), "odd")
    got = {r.type_key: (r.interaction_rows, r.distinct_rows, r.spellings) for r in
           K.interaction_types_folded(load_dataset(spark, location).user_interactions).collect()}
    table = pq.read_table(os.path.join(location, "user_interactions.parquet")).to_pylist()
    rows, distinct, spell = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in table:
        key = fold_value(r["engagement_type"])
        rows[key] += 1
        distinct[key].add(tuple(r.values()))
        if r["engagement_type"] is not None:
            spell[key].add(r["engagement_type"])
    assert got == {k: (rows[k], len(distinct[k]), len(spell[k])) for k in rows}


def test_tag_canonical_ids_matches_python(spark):
    location = os.path.join(data_root(), "odd")
    got = {r.id: (r.name_key, r.canonical_id, r.variants)
           for r in K.tag_canonical_ids(load_dataset(spark, location).tags).collect()}
    ids, names = _column("odd", "tags", "id"), _column("odd", "tags", "tag_name")
    members = defaultdict(list)
    for i, n in zip(ids, names):
        if n is not None:
            members[fold_value(n, strip_hash=True)].append(i)
    want = {}
    for i, n in zip(ids, names):
        if n is None:
            want[i] = (None, i, 1)
        else:
            key = fold_value(n, strip_hash=True)
            want[i] = (key, min(members[key]), len(members[key]))
    assert got == want


def test_tag_usage_counts_all_spellings_together(spark):
    table = lambda name, *rows: spark.createDataFrame(
        [dict(zip(SCHEMAS[name].fieldNames(), [None] * 9)) | row for row in rows], SCHEMAS[name])
    tags = table("tags", {"id": 1, "tag_name": "Sun"}, {"id": 2, "tag_name": " #sun"}, {"id": 3, "tag_name": "sea"},
                 {"id": 4, "tag_name": "unused"})
    photos = table("photos", {"id": 10, "user_id": 7}, {"id": 11, "user_id": 7}, {"id": 12, "user_id": 8})
    links = table("photo_tags", *({"photo_id": p, "tag_id": t} for p, t in (
        (10, 1), (10, 2), (11, 2), (12, 1), (12, 3), (99, 1), (None, 1), (10, None))))
    found = {tuple(row) for row in K.tag_usage_canonical(tags, links, photos).collect()}
    assert found == {(1, "sun", 3, 2, 4), (3, "sea", 1, 1, 1)}
