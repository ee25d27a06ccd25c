"""Cut long passages that occur more than once, exactly and across all documents.

The suffixes of a corpus, ordered only through their first 400 bytes, fall into groups of
equal windows; groups of two or more are the repeated passages. As in a radix sort by most
significant digits, each pass splits the groups further, and a suffix that is alone leaves:

1. by the least 200-byte gram of its window, which stands for a run of about a hundred
   neighbouring suffixes, so one row for each run is enough;
2. by the whole stretch of text that such a run covers: equal stretches settle all their
   suffixes at once;
3. by the window itself, for what stretches of the same gram but other surroundings leave.

Digits are 64-bit hashes of bytes, as only the groups matter and not their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import tables
from llm.hashing import U, RangeHash, mix

#: Bytes of a window that must not repeat.
LENGTH = 400
#: Positions within a part of a text fit into these bits; longer texts are cut into parts.
_PLACE_BITS = 24
_PART = 1 << 22


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours."""
    n = len(values) - size + 1
    blocks = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, U)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1: size - 1 + n])


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows whose least gram is the same one: gram, stretch, start and number.

    Equal windows have the same least gram at the same distance, wherever they stand.
    """
    half = length // 2
    out = []
    for at in range(0, max(1, len(data) - length + 1), _PART):
        part = data[at: at + _PART + length - 1]
        hashes = RangeHash(part)
        grams = hashes.windows(half)
        place = (U(1) << U(_PLACE_BITS)) - U(1)
        least = sliding_least((grams & ~place) | np.arange(len(grams), dtype=U), length - half + 1) & place
        start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        number = np.diff(np.r_[start, len(least)])
        anchor = least[start].astype(np.int64)
        stretch = mix(hashes.of(start, start + number + length - 1) + (anchor - start).astype(U))
        out.append((grams[anchor].view(np.int64), stretch.view(np.int64), start + at, number))
    return tuple(map(np.concatenate, zip(*out)))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for i, text in enumerate(batch.column("text")):
        yield i, np.frombuffer((text.as_py() or "").encode(), np.uint8)


def window_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of every text: doc_id, text_key, gram, stretch, start and number."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, runs(data, length)) for i, data in _texts(batch) if len(data) >= length]
            if found:
                doc = batch.select(["doc_id", "text_key"]).take(pa.array(np.repeat([i for i, _ in found], [len(r[0]) for _, r in found])))
                gram, stretch, start, number = map(np.concatenate, zip(*(r for _, r in found)))
                yield pa.RecordBatch.from_arrays([doc.column("doc_id"), doc.column("text_key"), *map(pa.array, (
                    gram, stretch, start.astype(np.int64), number.astype(np.int32)))],
                    ["doc_id", "text_key", "gram", "stretch", "start", "number"])

    return docs.mapInArrow(rows, "doc_id long, text_key long, gram long, stretch long, start long, number int")


def windows(texts: DataFrame, length: int) -> DataFrame:
    """Every window of the ``open`` runs (start, number, stretch, single) of each text.

    Gives window (a hash), stretch, single and at, the window's number within its run.
    """
    def one(own: list[dict], data: np.ndarray) -> pa.RecordBatch:
        number = np.array([run["number"] for run in own])
        found = [RangeHash(data[run["start"]: run["start"] + run["number"] + length - 1]).windows(length) for run in own]
        at = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat([run["stretch"] for run in own], number)),
             pa.array(np.repeat([run["single"] for run in own], number)), pa.array(at.astype(np.int32))],
            ["window", "stretch", "single", "at"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data in _texts(batch):
                yield one(batch.column("open")[i].as_py(), data)

    return texts.select("text", "open").mapInArrow(rows, "window long, stretch long, single boolean, at int")


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """Texts without the bytes of the windows in ``cuts`` (start, number), with digests."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, data in _texts(batch):
                edge = np.zeros(len(data) + 1, np.int64)
                for run in batch.column("cuts")[i].as_py() or ():
                    edge[run["start"]] += 1
                    edge[run["start"] + run["number"] + length - 1] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                out.append((len(data), int(gone.sum()), int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if len(data) else 0,
                            data[~gone].tobytes()))
            size, removed, spans, kept = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
                ["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.mapInArrow(rows, "doc_id long, text_key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without the bytes of any ``length``-byte string that occurs elsewhere too.

    One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept, the remaining bytes (null if nothing was removed: the text is
    whole). Texts are judged as given, overlapping windows count, and repeated rows are
    documents that repeat each other. Null counts as empty. A cut may fall within a
    character, so the rest need not be valid UTF-8.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tables.text_key(F.col("text")).alias("text_key"), "text")
    every = tables.written(window_runs(docs.where(F.octet_length("text") >= length), length), "repeat-runs")
    often = every.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    near = tables.written(every.join(often, "gram"), "repeat-near")
    stretches = near.groupBy("gram", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "start", "number")).alias("first"))
    mixed = stretches.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    heads = (stretches.join(mixed, "gram").select("first.*", "stretch", (F.col("n") == 1).alias("single")))
    whole = near.join(stretches.where("n > 1").select("gram", "stretch"), ["gram", "stretch"])

    of = lambda rows, name, *cols: rows.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(*cols)).alias(name))
    marks = tables.written(_outer(of(whole, "whole", "start", "number"), of(heads, "open", "start", "number", "stretch", "single")), "repeat-marks")
    texts = tables.written(_beside(docs, marks), "repeat-texts")

    found = windows(texts.where("open is not null"), length)  # made twice, as hashing costs less than storing
    again = found.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    part = (found.where("single").join(again, "window").join(heads.where("single"), "stretch")
            .select("doc_id", "text_key", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("number")))
    cuts = of(part, "part", "start", "number")
    cut = _cut(_beside(texts.drop("open"), cuts, "left").select(
        "doc_id", "text_key", "text", F.concat(F.coalesce("whole", F.array()), F.coalesce("part", F.array())).alias("cuts")), length)
    rest = docs.select("doc_id", "text_key", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                       F.lit(0).cast("long").alias("n_spans"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
                       F.lit(None).cast("binary").alias("kept"))
    return _beside(rest, marks.select("doc_id", "text_key"), "left_anti").union(cut).drop("text_key")


def _beside(rows: DataFrame, marks: DataFrame, how: str = "inner") -> DataFrame:
    """Join on doc_id and text_key; null ids are equal."""
    marks = marks.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
    return rows.join(marks, (rows["text_key"] == marks["_key"]) & F.equal_null(rows["doc_id"], marks["_doc"]), how).drop("_doc", "_key")


def _outer(a: DataFrame, b: DataFrame) -> DataFrame:
    both = a.unionByName(b, allowMissingColumns=True)
    return both.groupBy("doc_id", "text_key").agg(F.first("whole", True).alias("whole"), F.first("open", True).alias("open"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is cut from every document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return remove_repeats(tables.read(spark, data_dir, "documents")).drop("kept")
