"""Text helpers: leading-character prefixes compared without case or accents."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_case_and_accents_value(text: str | None) -> str | None:
    """Lower case with combining accents removed: 'Čo' → 'co', 'É' → 'e'."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower())
    stripped = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    return unicodedata.normalize("NFC", stripped)


@F.pandas_udf(T.StringType())
def fold_case_and_accents(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_case_and_accents_value` for a string column.

    Spark has no accent-removal function, so this runs in Python; callers
    apply it to distinct values after an aggregation, not to every row.
    """
    return texts.map(fold_case_and_accents_value, na_action="ignore")


def prefix(col: str | Column, n: int) -> Column:
    """The first ``n`` characters as stored, leading blanks included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)
