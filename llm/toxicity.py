"""Toxicity scores that see through disguised spelling.

A writer's plain text is taken to have passed a noisy channel that swaps letters for
look-alikes ("1d10t"), repeats them ("stuuupid") or puts gaps between them ("s c u m").
Suspicious passages become lattices of the letters they may stand for; the Viterbi path
under a character trigram model of the whole corpus restores the likeliest spelling. The
restored words are then scored with terms learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import tables

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
              "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou"}
#: Natural log cost of a disguise step: look-alike, repeated letter, gap or stray sign.
SWAP, REPEAT, GAP = 2.0, 1.0, 1.0
#: Character classes: 0 for all but letters, 1-26 a-z, then the letters from U+00DF to
#: U+00FF, and 63 for every other letter.
CLASSES = 64
#: Labelled documents that the terms are learned from, at most.
LEARN_ROWS = 20_000
#: Share of toxic documents among those that hold a term, at least.
PRECISION = 0.9

_WORD = re.compile(r"[^\W\d_]+")
_SIGNS = "".join(map(re.escape, LOOKALIKES))
_DISGUISED = re.compile(rf"[^\W\d_][{_SIGNS}]+[^\W\d_]|(?<!\S)[{_SIGNS}]+[^\W\d_]|([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<![^\W\d_])(?:[^\W\d_][ .\-_*]{1,2}){3,}[^\W\d_](?![^\W\d_])")


def _class_table() -> np.ndarray:
    table = np.array([63 if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint8)
    table[97:123] = np.arange(1, 27)
    table[0xDF:0x100] = np.arange(27, 60)
    table[0xF7] = 0
    return table


_CLASS = _class_table()


def char_classes(text: str) -> np.ndarray:
    """Class of each character of a lower-case text."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return _CLASS[np.minimum(points, len(_CLASS) - 1)]


def char_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities P(c | a, b) of character classes over all texts, as [a, b, c].

    Each task counts into one array of CLASSES^3 cells, so what reaches the driver is
    bounded whatever the corpus holds.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                c = char_classes(f"  {text.lower()}  ").astype(np.int32)
                codes = (c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:]
                if len(codes) < len(total) // 16:
                    np.add.at(total, codes, 1)
                else:
                    total += np.bincount(codes, minlength=len(total))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"code": at, "n": total[at]})

    with tables.lean(docs.sparkSession):
        found = (docs.where("text is not null").select("text").mapInPandas(count, "code long, n long")
                 .groupBy("code").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(CLASSES ** 3)
    counts[found["code"]] = found["n"]
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    pair = counts.sum(0) + 0.1
    pair /= pair.sum(-1, keepdims=True)
    return np.log((counts + 5 * pair) / (counts.sum(-1, keepdims=True) + 5))


class Restorer:
    """Viterbi decoder of disguised passages under a character model."""

    def __init__(self, log_p: np.ndarray):
        self.log_p = log_p
        self.known: dict[str, str] = {}

    def decode(self, passage: str) -> str:
        """The likeliest plain spelling of one passage (lower case, no white space needed)."""
        if (got := self.known.get(passage)) is not None:
            return got
        paths = {(0, 0): (0.0, None)}
        for sign, own in zip(passage, char_classes(passage).tolist()):
            steps = [(sign, own, 0.0)] if own else [(x, ord(x) - 96, SWAP) for x in LOOKALIKES.get(sign, "")]
            ahead: dict = {}
            for (a, b), (cost, path) in paths.items():
                options = [((b, c), cost + more - self.log_p[a, b, c], (path, x)) for x, c, more in steps]
                if not own:
                    options.append(((a, b), cost + GAP + (2 * SWAP if sign.isdigit() else 0), path))
                elif own == b:
                    options.append(((a, b), cost + REPEAT, path))
                for state, total, way in options:
                    if state not in ahead or total < ahead[state][0]:
                        ahead[state] = (total, way)
            paths = ahead
        _, path = min(((cost - self.log_p[a, b, 0], way) for (a, b), (cost, way) in paths.items()),
                      key=lambda x: x[0])
        letters = []
        while path:
            path, x = path
            letters.append(x)
        if len(self.known) > 100_000:
            self.known.clear()
        self.known[passage] = out = "".join(reversed(letters))
        return out

    def words(self, text: str) -> set[str]:
        """The distinct words of a text, with those restored from disguised passages."""
        text = text.lower()
        found = set(_WORD.findall(text))
        done = -1
        for m in _DISGUISED.finditer(text):
            if m.start() < done:
                continue
            start, done = m.start(), m.end()
            while start and not text[start - 1].isspace():
                start -= 1
            while done < len(text) and not text[done].isspace():
                done += 1
            found.add(self.decode(text[start:done]))
        for m in _SPACED.finditer(text):
            found.add(self.decode(m[0]))
        return found


def terms_of(words: set[str]) -> set[str]:
    """Words and their first four and five letters, which also meet unseen endings."""
    return words | {w[:4] + "~" for w in words if len(w) > 4} | {w[:5] + "~" for w in words if len(w) > 5}


@dataclass
class Model:
    """Character model and, by term, the share of toxic documents among those that hold it."""

    log_p: np.ndarray
    terms: dict[str, float]
    base: float

    def scorer(self):
        restorer, terms = Restorer(self.log_p), self.terms

        def score(text: str | None) -> float:
            hits = terms_of(restorer.words(text)) & terms.keys() if text else ()
            return 1 - (1 - self.base) * math.prod(1 - terms[t] for t in sorted(hits))
        return score


def choose_terms(docs_of: dict[str, set[int]], share: dict[str, float], toxic: int) -> list[str]:
    """Few terms that together cover the toxic documents.

    Takes the term that covers most documents not covered so far, until a term would add
    less than 0.5 % of them (two at least). A group of copies shares many chance words,
    but is covered by its first one.
    """
    open_docs = set().union(*docs_of.values()) if docs_of else set()
    left, chosen = dict(docs_of), []
    while left and open_docs:
        best = max(left, key=lambda t: (len(left[t]), share[t], -len(t), t))
        if len(left[best]) < max(2, 0.005 * toxic):
            break
        chosen.append(best)
        new = left.pop(best)
        open_docs -= new
        left = {t: d for t, ds in left.items() if (d := ds - new)}
    return chosen


def fit(docs: DataFrame, labels: DataFrame, learn_rows: int = LEARN_ROWS) -> Model:
    """Character statistics of all ``docs``, and terms from at most ``learn_rows`` labels.

    ``labels`` has doc_id and toxic (0 or 1; other rows play no part); which rows are taken
    depends on a hash of their ids alone. Without a toxic row the model has no terms.
    """
    log_p = char_model(docs)
    picked = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(learn_rows))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(log_p)

    @F.pandas_udf("array<string>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(shared.value)
        for batch in batches:
            yield batch.map(lambda t: sorted(terms_of(restorer.words(t))))

    # At most learn_rows rows of two numbers, so the broadcast is bounded.
    rows = tables.written(docs.where("text is not null").select("doc_id", "text")
                          .join(F.broadcast(picked), "doc_id")
                          .select("toxic", tables.text_key(F.col("text")).alias("doc"), terms("text").alias("terms"))
                          .dropDuplicates(["doc"]), "toxic-terms")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return Model(log_p, {}, 0.0)
    long = rows.select("doc", "toxic", F.explode("terms").alias("term"))
    sharp = (long.groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
             .where((F.col("bad") >= F.lit(max(2, 0.001 * toxic))) & (F.col("bad") >= PRECISION * F.col("n"))))
    found = (long.where("toxic = 1").join(sharp, "term")
             .groupBy("term", "n", "bad").agg(F.collect_set("doc").alias("docs")).toPandas())
    share = {t: b / (n + 0.5) for t, n, b in zip(found["term"], found["n"], found["bad"])}
    docs_of = {t: set(map(int, d)) for t, d in zip(found["term"], found["docs"])}
    covered = choose_terms(docs_of, share, toxic)
    missed = toxic - len(set().union(*(docs_of[t] for t in covered)) if covered else ())
    return Model(log_p, {t: share[t] for t in covered}, min(0.4, (missed + 0.5) / (total + 1)))


def score(model: Model, text: Column) -> Column:
    """Probability that a text is toxic; null and empty texts get the base rate."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = shared.value.scorer()
        for batch in batches:
            yield pd.Series([one(t) for t in batch], dtype="float64")

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """Rows that labels are never learned from: crc32 of the id as text divides by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all their columns, without documents of score 0.5 or more."""
    return docs.where(score(fit(docs, labels.where(~held_out(F.col("doc_id")))), docs["text"]) < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and prediction for every document: doc_id, held_out, score, predicted."""
    docs = tables.read(spark, data_dir, "documents")
    labels = tables.read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = fit(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
