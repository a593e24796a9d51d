"""Text expressions: tokenizing and name folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_words(text) -> Column:
    """Split on every single blank (U+0020) and nothing else.

    Case, punctuation, tabs and newlines stay inside tokens; adjacent, leading
    or trailing blanks produce empty tokens.  ``split`` with limit -1 keeps
    trailing empty strings.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, " ", -1)


def _fold(value):
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).casefold().split())


@F.pandas_udf(T.StringType())
def fold_name(values: pd.Series) -> pd.Series:
    """NFKC normalization, full case folding, trim and collapse of white space."""
    return values.map(_fold, na_action="ignore")
