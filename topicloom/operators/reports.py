"""Topic reports on plain tables: ranked terms, word-cloud weights, dominance, samples.

These work on any (topic, term id, weight) description or mixture column,
so they can be tested without fitting a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.topics import dominant_topic


# Above this many rows per group, top-n first runs per (group, salt) bucket.
SALTED_TOP_N = 1000
TOP_N_SALT_BUCKETS = 32


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows per group by ``order`` with a 1-based ``rank``.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so every map task forwards at most ``n`` rows per group and a
    group holding a third of the rows never reaches one task whole. For a
    large ``n`` the rows are first cut to ``n`` per (group, salt) bucket, so
    the last step of a hot group sorts at most ``n`` x buckets rows. The
    salt is a hash of the whole row, and the result is exact: the top ``n``
    of a group are among the top ``n`` of its buckets.
    """
    if n > SALTED_TOP_N:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(TOP_N_SALT_BUCKETS))
        ws = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = (df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(ws))
              .where(F.col("_r") <= n).drop("_salt", "_r"))
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def resolve_terms(desc: DataFrame, vocab: DataFrame) -> DataFrame:
    """(topic_id, term_ids, weights) -> (topic_id, top_terms: [{term, weight}]).

    Ids are looked up in the (capped, broadcast) vocabulary; the pairs keep
    the order of the description.
    """
    z = desc.select("topic_id", F.posexplode(F.arrays_zip("term_ids", "weights")).alias("pos", "z"))
    flat = z.select("topic_id", "pos", F.col("z.term_ids").alias("term_id"),
                    F.col("z.weights").alias("weight"))
    named = flat.join(F.broadcast(vocab.select("term_id", "term")), "term_id")
    nested = named.groupBy("topic_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "term", "weight"))).alias("l"))
    return nested.select("topic_id", F.transform("l", lambda x: F.struct(
        x["term"].alias("term"), x["weight"].alias("weight"))).alias("top_terms"))


def ranked_terms(topics: DataFrame) -> DataFrame:
    """Nested topics -> one row per topic and term with a 1-based rank."""
    z = topics.select("topic_id", F.posexplode("top_terms").alias("pos", "tw"))
    return z.select("topic_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("tw.term").alias("term"), F.col("tw.weight").alias("weight"))


def wordcloud_weights(weights: DataFrame, max_words: int = 100) -> DataFrame:
    """(topic_id, term, weight) -> heaviest ``max_words`` per topic with rel_weight.

    rel_weight = weight / the topic's top weight, as a word cloud sizes words.
    Ties are broken by ``term_id`` when the input has it, else by term.
    """
    tie = F.asc("term_id") if "term_id" in weights.columns else F.asc("term")
    top = top_n(weights, ["topic_id"], [F.desc("weight"), tie], max_words)
    mx = F.max("weight").over(Window.partitionBy("topic_id"))
    return top.select("topic_id", "term", "weight", (F.col("weight") / mx).alias("rel_weight"))


def with_dominant_topic(df: DataFrame, mixture: str = "topic_distribution") -> DataFrame:
    return df.withColumn("dominant_topic", dominant_topic(mixture))


def topic_dominance(scored: DataFrame) -> DataFrame:
    """Documents per dominant topic; topics with no document are absent."""
    return (scored.groupBy("dominant_topic").agg(F.count(F.lit(1)).alias("n_docs"))
            .orderBy("dominant_topic"))


def doc_topic_sample(mixtures: DataFrame, k: int, n: int = 20,
                     mixture: str = "topic_distribution", doc_col: str = "doc_id") -> DataFrame:
    """Wide matrix (doc_id, T0..Tk-1) of the ``n`` documents with the smallest ids."""
    top = mixtures.orderBy(doc_col).limit(n)
    return top.select(doc_col, *[F.col(mixture)[i].alias(f"T{i}") for i in range(k)])


def approx_top_df(corpus: DataFrame, n: int, tokens_col: str = "tokens") -> DataFrame:
    """(term, df_estimate) for the ``n`` terms in most documents, ties by term.

    The counts are exact, however many distinct terms the documents hold. They
    are summed in each task first, so a term leaves a task once.
    """
    t = corpus.select(F.explode(F.array_distinct(tokens_col)).alias("term"))
    counts = t.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("df_estimate"))
    return counts.orderBy(F.desc("df_estimate"), "term").limit(n)
