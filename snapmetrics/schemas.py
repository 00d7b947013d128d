"""Declared schemas and keys of the nine social tables, and of the optional list of campaign accounts.

Ids and counters are 64-bit integers, times are timestamps without a zone
(read as wall-clock time, so ``hour`` and ``trunc`` never shift with the
session zone), and text is a string. ``VARCHAR_LIMITS`` records the length
limits of the two keyed tables the library creates.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_TEXT = T.StringType()
_TIME = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(("id", _LONG), ("username", _TEXT), ("created_at", _TIME)),
    "photos": _struct(("id", _LONG), ("image_url", _TEXT), ("user_id", _LONG),
                      ("created_dat", _TIME), ("content_type", _TEXT)),
    "comments": _struct(("id", _LONG), ("comment_text", _TEXT), ("user_id", _LONG),
                        ("photo_id", _LONG), ("created_at", _TIME)),
    "likes": _struct(("user_id", _LONG), ("photo_id", _LONG), ("created_at", _TIME)),
    "follows": _struct(("follower_id", _LONG), ("followee_id", _LONG), ("created_at", _TIME)),
    "tags": _struct(("id", _LONG), ("tag_name", _TEXT), ("created_at", _TIME)),
    "photo_tags": _struct(("photo_id", _LONG), ("tag_id", _LONG)),
    "ad_campaigns": _struct(("campaign_id", _LONG), ("campaign_name", _TEXT),
                            ("impressions", _LONG), ("clicks", _LONG), ("conversions", _LONG)),
    "user_interactions": _struct(("interaction_id", _LONG), ("user_id", _LONG),
                                 ("photo_id", _LONG), ("engagement_type", _TEXT)),
    "campaign_accounts": _struct(("campaign_id", _LONG), ("user_id", _LONG)),
}

# Key columns of each table: the entity id, or the id pair of an edge table.
KEYS: dict[str, tuple[str, ...]] = {
    "users": ("id",),
    "photos": ("id",),
    "comments": ("id",),
    "tags": ("id",),
    "likes": ("user_id", "photo_id"),
    "follows": ("follower_id", "followee_id"),
    "photo_tags": ("photo_id", "tag_id"),
    "ad_campaigns": ("campaign_id",),
    "user_interactions": ("interaction_id",),
}

# Columns that may be missing from a stored file and are then added as NULL.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {"photos": ("content_type",)}

# Text length limits declared for the keyed tables (VARCHAR(n)).
VARCHAR_LIMITS: dict[str, dict[str, int]] = {
    "ad_campaigns": {"campaign_name": 100},
    "user_interactions": {"engagement_type": 20},
}

# Tables every network has; campaign_accounts exists only where campaigns are run with accounts.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "campaign_accounts")
