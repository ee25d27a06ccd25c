"""Stopword lists: their distinct union and the bounded set used by the cleaner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest stopword set inlined into the tokenizer as a literal hash set.
# Stopword lists are a few thousand words at most; a larger table is a
# mistake upstream, so it is refused instead of silently shipped to tasks.
MAX_INLINE_STOPWORDS = 100_000


def stopword_union(lists: DataFrame, list_col: str = "list_name",
                   word_col: str = "word") -> DataFrame:
    """One row per distinct word: ``word`` and ``lists``, the sorted list names holding it."""
    return (lists.groupBy(F.col(word_col).alias("word"))
            .agg(F.array_join(F.array_sort(F.collect_set(list_col)), ",").alias("lists")))


def stopword_set(lists: DataFrame, word_col: str = "word") -> list[str]:
    """Distinct stopwords as a Python list, refused above a size bound."""
    words = (lists.select(word_col).where(F.col(word_col).isNotNull()).distinct()
             .limit(MAX_INLINE_STOPWORDS + 1).collect())
    if len(words) > MAX_INLINE_STOPWORDS:
        raise ValueError(
            f"stopword table holds more than {MAX_INLINE_STOPWORDS} words")
    return sorted(r[0] for r in words)
