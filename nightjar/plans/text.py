"""Token counting over document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import split_words


def word_count(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Occurrences of every blank-separated token across all texts.

    Texts are split at each U+0020 only; empty tokens count.  Tokens are
    counted with a map-side-combined aggregate, so frequent tokens (the empty
    token, common words) are pre-summed per task before the shuffle.
    """
    tokens = documents.where(F.col(text_column).isNotNull()).select(F.explode(split_words(text_column)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
