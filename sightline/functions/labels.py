"""Folding of item labels written in different ways into one key."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


# The Unicode White_Space characters (tab to carriage return, space, NEL,
# no-break space, Ogham space, the en quad to hair space block, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space).  Python's str.split() would also split on U+001C..U+001F.
_WHITE_SPACE = re.compile("[\u0009-\u000d\u0020\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def fold_label(label: str | None) -> str | None:
    """NFKC form, outer white space removed, inner runs of white space as one
    space, then the Unicode default lower-case mapping."""
    if label is None:
        return None
    text = unicodedata.normalize("NFKC", label)
    return _WHITE_SPACE.sub(" ", text).strip(" ").lower()


def _fold_series(labels: pd.Series) -> pd.Series:
    return labels.map(fold_label, na_action="ignore")


@lru_cache(maxsize=1)
def _fold_udf():
    return pandas_udf(_fold_series, "string")


def fold_label_column(col: Column) -> Column:
    """Arrow-batched `fold_label` as a column; Spark has no built-in Unicode normalisation."""
    return _fold_udf()(col)
