"""Near-duplicate classes of documents from weighted MinHash signatures (DartMinHash).

Every element of a weighted set owns a strip as wide as its weight, and darts fall on the
plane of strips and ranks at one per unit of area; where they fall depends on the element
alone. A signature keeps, for each coordinate, the dart of lowest rank, and needs only the
darts below a rank that shrinks with the set's total weight: a few hundred for a text of
any length. Documents that agree on a band of coordinates are compared exactly.

Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm import tables
from llm.columns import can_match, prefix_size
from llm.graph import components
from llm.hashing import U, Words, by_text, mix, text_codes, unit, word_runs, words

#: Words of a shingle, and the least Jaccard similarity of near duplicates.
SHINGLE, SIMILARITY = 5, 0.8
#: Coordinates are 20 bands of 4. A pair at similarity 0.8 shares a band with probability
#: 0.99997, one at 0.9 with probability 1 - 4e-10.
BANDS, BAND_ROWS = 20, 4
_EMPTY = U(2 ** 64 - 1)


def signatures(item: np.ndarray, weight: np.ndarray, owner: np.ndarray, n: int, k: int) -> np.ndarray:
    """DartMinHash signatures [n, k] of n weighted sets.

    ``item`` are 64-bit hashes of elements, each at most once for an ``owner`` (0 to n - 1).
    Two sets agree on a coordinate with the probability of their weighted Jaccard similarity.
    """
    out = np.full(n * k, _EMPTY, U)
    total = np.bincount(owner, weight, n)
    reach = np.where(total > 0, (k * np.log(k) + 2 * k) / np.maximum(total, 1e-300), 0)
    open_sets = total > 0
    while open_sets.any():
        use = open_sets[owner]
        _throw(out, item[use], weight[use], owner[use], reach, k)
        open_sets &= (out.reshape(n, k) == _EMPTY).any(1)
        reach[open_sets] *= 2
    return out.reshape(n, k)


def _throw(out: np.ndarray, item: np.ndarray, weight: np.ndarray, owner: np.ndarray,
           reach: np.ndarray, k: int) -> None:
    """Throw each element's darts of rank below ``reach`` and keep the lowest by coordinate.

    A strip is cut at weights 1, 2, 4, ..., and each piece has darts of its own, so a
    heavier strip keeps the darts of a lighter one and adds more.
    """
    low, high, piece = 0.0, 1.0, 1
    while len(item):
        seed = mix(item + U(piece))
        top, sets, rank, draw = weight, owner, np.zeros(len(item)), 0
        while len(seed):
            draw += 1
            dart = mix(seed + np.full(1, draw, U) * U(0x9E3779B97F4A7C15))
            rank = rank - np.log(unit(dart)) / (high - low)
            near = rank < reach[sets]
            seed, top, sets, rank, dart = seed[near], top[near], sets[near], rank[near], mix(dart[near])
            hit = low + unit(dart) * (high - low) <= top
            place = mix(dart[hit])
            # Positive floats order as their bits do; the lowest bits tell equal ranks apart.
            value = (rank[hit].view(U) & ~U(0xFFFF)) | (place >> U(48))
            np.minimum.at(out, sets[hit] * k + (place % U(k)).astype(np.int64), value)
        more = weight > high
        item, weight, owner = item[more], weight[more], owner[more]
        low, high, piece = high, high * 2, piece + 1


def shingles(w: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles: hashes, how often each occurs, and the text each belongs to.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    return by_text(*word_runs(w, codes, SHINGLE))


def sketch(docs: DataFrame, count_repeats: bool = False) -> DataFrame:
    """doc_id, text_key, node and bands of each row whose text has words.

    ``node`` is a hash of the lower-case word sequence, the same for copies. With
    ``count_repeats`` a shingle weighs as often as it occurs, else 1.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column("text")):
                codes = text_codes(w)
                item, often, text = shingles(w, codes)
                weight = often.astype(float) if count_repeats else np.ones(len(item))
                sig = signatures(item, weight, text, len(codes), BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
                band = np.tile(np.arange(1, BANDS + 1, dtype=U), (len(codes), 1))
                for j in range(BAND_ROWS):
                    band = mix(band + sig[:, :, j])
                has = np.flatnonzero(codes)
                ids = batch.slice(w.rows.start, len(codes)).take(pa.array(has))
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1, dtype=np.int32) * BANDS),
                                                 pa.array(band[has].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids.column("doc_id"), ids.column("text_key"), pa.array(codes[has].view(np.int64)), bands],
                    ["doc_id", "text_key", "node", "bands"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), tables.text_key(F.col("text")).alias("text_key"), "text")
            .mapInArrow(rows, "doc_id long, text_key long, node long, bands array<long>"))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """node and its distinct shingles (32-bit hashes) for rows of node and text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column("text")):
                item, _, text = shingles(w, text_codes(w))
                ends = np.searchsorted(text, np.arange(len(w.edges))).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array((item >> U(32)).astype(np.uint32).view(np.int32)))
                node = batch.column("node").slice(w.rows.start, len(w.edges) - 1)
                yield pa.RecordBatch.from_arrays([node, sets], ["node", "items"])

    return texts.select("node", "text").mapInArrow(rows, "node long, items array<int>")


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of at least ``least``."""
    a = sets.select(F.col("node").alias("a"), F.col("items").alias("one"))
    b = sets.select(F.col("node").alias("b"), F.col("items").alias("two"))
    both = F.size(F.array_intersect("one", "two"))
    x, y = F.size("one"), F.size("two")
    return (pairs.join(a, "a").join(b, "b").where(F.least(x, y) >= least * F.greatest(x, y))
            .where(both >= least * (x + y - both)).select("a", "b"))


def duplicate_labels(docs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """node and label for every text that has a near duplicate of other wording.

    Candidates are texts that share a band. Each is first compared with the smallest of
    its bands' smallest texts. Bands that still hold texts of several labels are settled by
    their rare shingles: similar texts share one among their rarest, and a text with few
    rarer ones before it is central to a group of variants. Each text meets the most central
    one for each of its rare shingles, and then all others of another label whose positions
    allow a link, so no link between candidates is lost.
    """
    bands = written_bands(sketches)
    lead = bands.where("node <> lead").groupBy("node").agg(F.min("lead").alias("lead"))
    first = (bands.select("node").distinct().join(sketches, "node").groupBy("node")
             .agg(F.min(F.struct("text_key", "doc_id")).alias("row"))
             .select("node", "row.text_key", F.col("row.doc_id").alias("first_id")))
    texts = (docs.select("doc_id", tables.text_key(F.col("text")).alias("text_key"), "text")
             .join(first, "text_key").where(F.equal_null("doc_id", "first_id")))
    sets = tables.written(shingle_sets(texts).dropDuplicates(["node"]), "near-dup-sets")
    links = tables.written(similar(lead.select(F.col("node").alias("a"), F.col("lead").alias("b")), sets, least),
                           "near-dup-links")
    labels = components(links)
    unsettled = mixed_groups(bands.select(F.col("band").alias("key"), "node"), labels).select("node").distinct()
    rare = tables.written(rare_shingles(sets.join(unsettled, "node"), least), "near-dup-rare")
    links = tables.written(links.union(similar(central_pairs(mixed_groups(rare, labels), least), sets, least)), "near-dup-links")
    rest = other_pairs(mixed_groups(rare, components(links)), least)
    return components(links.union(similar(rest, sets, least)))


def rare_shingles(sets: DataFrame, least: float) -> DataFrame:
    """key, node, size and at: each set's rarest shingles that another set has too, and their places.

    Sets are ordered by how many of ``sets`` have a shingle. Any two sets of similarity
    ``least`` share one of the shingles kept here.
    """
    items = sets.select("node", F.size("items").alias("size"), F.explode("items").alias("key"))
    ranked = (items.join(items.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("node", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("items")))
    return (ranked.select("node", "size", F.posexplode(F.slice("items", F.lit(1), prefix_size(F.col("size"), least))).alias("at", "item"))
            .where("item.n > 1").select("item.key", "node", "size", "at"))


def mixed_groups(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of the keys whose nodes have several labels, with label and main, the key's commonest label."""
    placed = tables.written(groups.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "near-dup-groups")
    main = (placed.groupBy("key", "label").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
            .where("labels > 1"))
    return placed.join(main.select("key", "main"), "key")


def central_pairs(rare: DataFrame, least: float) -> DataFrame:
    """Each text (a) with the text (b) of another label that has the fewest rarer shingles before a common one."""
    centre = rare.groupBy("key").agg(F.min(F.struct("at", "node", "size", "label")).alias("centre"))
    return (rare.join(centre, "key").where("label <> centre.label")
            .where(can_match(F.col("size"), F.col("at"), F.col("centre.size"), F.col("centre.at"), least))
            .select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct())


def other_pairs(rare: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of different labels that the places of a common rare shingle allow to be similar."""
    one = rare.where("label <> main").select("key", F.col("node").alias("a"), F.col("label").alias("own"), "main",
                                             F.col("size").alias("size1"), F.col("at").alias("at1"))
    two = rare.select("key", F.col("node").alias("b"), "label", "size", "at")
    return (one.join(two, "key").where("own <> label and (label = main or a < b)")
            .where(can_match(F.col("size1"), F.col("at1"), F.col("size"), F.col("at"), least)).select("a", "b").distinct())


def written_bands(sketches: DataFrame) -> DataFrame:
    """band, node and lead (the band's smallest node) for bands that several texts share."""
    bands = sketches.select(F.explode("bands").alias("band"), "node").distinct()
    shared = (bands.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last"))
              .where("lead <> last").select("band", "lead"))
    return tables.written(bands.join(shared, "band"), "near-dup-shared")


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, text_key, class_id and keep.

    Documents are linked if the sets of their five-word shingles have a Jaccard similarity
    of ``least`` or more; ``class_id`` is the smallest doc_id among all documents that
    links connect. ``keep`` marks one document of each class, the first by (doc_id,
    text_key); exact repeats of that row are all marked. Documents without words, null
    texts among them, are no duplicates: each is its own class and is kept. Columns other
    than doc_id and text play no part.
    """
    sketches = tables.written(sketch(docs), "near-dup-sketches").select("doc_id", "text_key", "node", "bands")
    labels = duplicate_labels(docs, sketches, least)
    members = sketches.select("doc_id", "text_key", "node").join(labels, "node", "left").select(
        "doc_id", "text_key", F.coalesce("label", "node").alias("label"))
    heads = members.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("head"))
    found = members.join(heads, "label").select(
        "doc_id", "text_key", F.col("head.doc_id").alias("class_id"),
        (F.equal_null("doc_id", "head.doc_id") & (F.col("text_key") == F.col("head.text_key"))).alias("keep"))
    wordless = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), tables.text_key(F.col("text")).alias("text_key"))
                .join(sketches.select("doc_id", "text_key").distinct().withColumn("known", F.lit(True)),
                      ["text_key", "doc_id"], "left").where("known is null"))
    return found.union(wordless.select("doc_id", "text_key", F.col("doc_id").alias("class_id"), F.lit(True)))


def distinct_documents(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with all their columns, but only one document of each near-duplicate class."""
    kept = duplicate_classes(docs, least).where("keep").select(
        F.col("doc_id").alias("_near_dedup_id"), F.col("text_key").alias("_near_dedup_key")).distinct()
    key = tables.text_key(docs["text"])
    same_row = Window.partitionBy("doc_id", tables.text_key(F.col("text"))).orderBy(F.lit(1))
    return (docs.join(kept, (key == kept["_near_dedup_key"]) & F.equal_null(docs["doc_id"].cast("long"), kept["_near_dedup_id"]), "left_semi")
            .withColumn("_near_dedup_row", F.row_number().over(same_row)).where("_near_dedup_row = 1").drop("_near_dedup_row"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id, class_id, keep."""
    return duplicate_classes(tables.read(spark, data_dir, "documents")).select("doc_id", "class_id", "keep")
