"""Text folding for spelling-insensitive grouping.

``fold`` removes surrounding white space, applies Unicode full case folding,
decomposes canonically (NFD) and drops combining marks, so ``Ana``, `` ana ``
and ``Ána`` share one key. Spark has no full case folding or normalisation
function (``lower`` leaves ``ß`` alone), so the fold is a vectorised pandas
UDF: a small per-value helper applied batch-wise through Arrow inside the
tasks that Spark already partitions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_value(text: str | None, strip_hash: bool = False) -> str | None:
    """Fold one string; ``strip_hash`` also removes one leading ``#`` after trimming."""
    if text is None:
        return None
    value = text.strip()
    if strip_hash and value.startswith("#"):
        value = value[1:]
    value = unicodedata.normalize("NFD", value.casefold())
    return "".join(ch for ch in value if not unicodedata.combining(ch))


def _fold_series(values: pd.Series, strip_hash: bool) -> pd.Series:
    cache: dict[str, str | None] = {}
    out = []
    for value in values:
        if value is None or (isinstance(value, float) and pd.isna(value)):
            out.append(None)
            continue
        if value not in cache:
            cache[value] = fold_value(value, strip_hash)
        out.append(cache[value])
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    return _fold_series(values, strip_hash=False)


@F.pandas_udf(T.StringType())
def _fold_tag(values: pd.Series) -> pd.Series:
    return _fold_series(values, strip_hash=True)


def fold(column) -> Column:
    """Case-, accent- and outer-space-insensitive key of a string column (NULL stays NULL)."""
    return _fold(F.col(column) if isinstance(column, str) else column)


def fold_tag(column) -> Column:
    """:func:`fold` after removing one leading ``#`` from the trimmed hashtag name."""
    return _fold_tag(F.col(column) if isinstance(column, str) else column)
