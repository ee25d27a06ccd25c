"""Corpus shaping: one row per revision, length filter, snapshots and the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions import text as tx

SNAPSHOT_COLUMNS = ["article_id", "revision_id", "site_id", "title", "text", "lang",
                    "category", "revised_at"]
MERGED_COLUMNS = ["article_id", "revision_id", "site_id", "title", "text", "lang",
                  "category", "updated_at"]


def distinct_revisions(articles: DataFrame) -> DataFrame:
    """One row per revision; repeated fetches of a revision are identical rows.

    Because copies are identical, a plain ``distinct`` over the projected
    columns removes them. It runs as a hash aggregate with a map-side
    partial step (no sort of the text, unlike a keyed ``dropDuplicates``
    over string columns), so even a revision copied into a third of all
    rows leaves each map task as one row and never piles up in one reducer.
    Project only the needed columns first: they are what gets shuffled.
    """
    return articles.distinct()


def length_filter(df: DataFrame, lo: int, hi: int, text_col: str = "text") -> DataFrame:
    """Rows whose raw text is non-null and lo..hi code points long, inclusive."""
    return df.where(tx.text_length_ok(text_col, lo, hi))


def retention(df: DataFrame, lo: int, hi: int, text_col: str = "text") -> DataFrame:
    """Total, kept, dropped and percent kept by the length filter, in one pass."""
    kept = tx.text_length_ok(text_col, lo, hi)
    out = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(kept).alias("kept"))
    return out.select("total", "kept", (F.col("total") - F.col("kept")).alias("dropped"),
                      pct(F.col("kept"), F.col("total")).alias("pct_kept"))


def pct(part: Column, whole: Column) -> Column:
    """100 x part / whole, 0.0 when whole is 0."""
    return F.coalesce(F.try_divide(part * F.lit(100.0), whole), F.lit(0.0))


def snapshot_latest(articles: DataFrame) -> DataFrame:
    """Current revision of every article: greatest revised_at, then greatest revision_id.

    ``max_by`` is aggregated partially on the map side, so an article with a
    huge number of fetched rows costs one row per map task in the shuffle.
    """
    values = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS if c != "article_id"])
    order = F.struct("revised_at", "revision_id")
    return (articles.groupBy("article_id")
            .agg(F.max_by(values, order).alias("r"))
            .select("article_id", *[F.col(f"r.{c}").alias(c)
                                    for c in SNAPSHOT_COLUMNS if c != "article_id"]))


def normalized_op(op: Column | str) -> Column:
    return F.lower(F.trim(F.col(op) if isinstance(op, str) else op))


def reject_reason(op: str) -> Column:
    """Why an event's op can't be applied: null_op, unknown_op, or null if it can."""
    return (F.when(F.col(op).isNull(), F.lit("null_op"))
            .when(~normalized_op(op).isin("upsert", "delete"), F.lit("unknown_op")))


def classify_events(edits: DataFrame) -> DataFrame:
    """Distinct events with ``op_norm`` and ``reject_reason`` (null for a usable event)."""
    return (edits.dropDuplicates(["event_id"]).withColumn("op_norm", normalized_op("op"))
            .withColumn("reject_reason", reject_reason("op")))


def apply_edits(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Merge classified events into a snapshot; the newest change per article wins.

    Candidates per article are the snapshot row (time ``revised_at``) and each
    valid event (time ``event_time``). The winner has the greatest time; an
    event beats the snapshot row at equal time; then the greater event_id.
    A winning delete removes the article; a winning upsert takes the event's
    values and keeps the snapshot's category. One partial-aggregated
    ``max_by`` per article, so arrival order and repeats do not matter.
    """
    valid = events.where(F.col("reject_reason").isNull())
    snap = snapshot.select(
        "article_id",
        F.col("revised_at").alias("t"), F.lit(0).alias("src"),
        F.lit(None).cast("long").alias("event_id"), F.lit("keep").alias("op_norm"),
        "revision_id", "site_id", "title", "text", "lang", "category")
    evs = valid.select(
        "article_id",
        F.col("event_time").alias("t"), F.lit(1).alias("src"),
        "event_id", "op_norm",
        "revision_id", "site_id", "title", "text", "lang",
        F.lit(None).cast("string").alias("category"))
    cands = snap.unionByName(evs)
    payload = F.struct("t", "op_norm", "revision_id", "site_id", "title", "text", "lang")
    win = (cands.groupBy("article_id").agg(
        F.max_by(payload, F.struct("t", "src", "event_id")).alias("w"),
        F.max(F.when(F.col("src") == 0, F.col("category"))).alias("snap_category")))
    return (win.where(F.col("w.op_norm") != "delete")
            .select("article_id", "w.revision_id", "w.site_id", "w.title", "w.text", "w.lang",
                    F.col("snap_category").alias("category"),
                    F.col("w.t").alias("updated_at")))
