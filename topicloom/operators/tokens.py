"""Tokenized corpus: length filter, cleaner, token filters and the minimum-token rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.functions import text as tx
from topicloom.operators.corpus import distinct_revisions, length_filter
from topicloom.session import spread


def with_tokens(df: DataFrame, cols: Sequence, tokens_expr, out_col: str = "tokens") -> DataFrame:
    """Select ``cols`` plus a token column computed exactly once per row.

    A filter on a projected column is pushed below the projection with the
    expression copied into it, which would run the whole cleaner twice per
    row. The tokens are therefore produced by a one-element ``explode``:
    predicates on a generated column stay above the generator.
    """
    return df.select(*cols, F.explode(F.array(tokens_expr)).alias(out_col))


def tokenize(df: DataFrame, stopwords: Sequence[str], text_col: str = "text",
             out_col: str = "tokens", lo: int = tx.MIN_TOKEN_LENGTH,
             hi: int = tx.MAX_TOKEN_LENGTH) -> DataFrame:
    """Add the ordered token list of ``text_col`` (never null)."""
    return df.withColumn(out_col, tx.tokens(text_col, stopwords, lo, hi))


def revision_tokens(articles: DataFrame, stopwords: Sequence[str],
                    keep: Sequence[str] = (), lo: int = tx.MIN_TOKEN_LENGTH,
                    hi: int = tx.MAX_TOKEN_LENGTH) -> DataFrame:
    """Every distinct revision with ``doc_id``, ``tokens`` and ``n_tokens``, no filter."""
    toks = tx.tokens("text", stopwords, lo, hi)
    src = spread(articles.select("revision_id", "text", *keep))
    docs = src.select(F.col("revision_id").alias("doc_id"), *keep, toks.alias("tokens"))
    return distinct_revisions(docs).withColumn("n_tokens", F.size("tokens"))


def prepare_corpus(articles: DataFrame, stopwords: Sequence[str], cfg: RunConfig,
                   keep: Sequence[str] = ()) -> DataFrame:
    """The modelled corpus D: ``doc_id``, ``tokens``, ``n_tokens`` and ``keep`` columns.

    Every step before the deduplication is row-local and commutes with it
    (repeated rows are identical): the length filter (pushed to the scan as
    far as Parquet allows), the cleaner and the minimum-token rule. So the
    one shuffle that removes copies carries token arrays of kept documents,
    not raw text. The token count is taken before any vocabulary pruning.
    """
    src = articles
    if cfg.site_ids is not None:
        src = src.where(F.col("site_id").isin(list(cfg.site_ids)))
    src = spread(length_filter(src.select("revision_id", "text", *keep),
                               cfg.min_text_length, cfg.max_text_length))
    toks = tx.tokens("text", stopwords, cfg.min_token_length, cfg.max_token_length)
    docs = (with_tokens(src, [F.col("revision_id").alias("doc_id"), *keep], toks)
            .where(F.size("tokens") >= cfg.min_tokens))
    return distinct_revisions(docs).withColumn("n_tokens", F.size("tokens"))


def joined_tokens(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Replace the token array by its space-joined string."""
    return df.withColumn(tokens_col, F.array_join(tokens_col, " "))
