"""Byte-pair encoding and decoding of whole texts with a given vocabulary file.

The merge order comes from a segment tree over the ranks of adjacent pairs: its root
names the leftmost pair of the lowest rank, merging it changes three leaves, and the
updates climb a logarithmic number of levels. The trees of all new words of a batch
advance together as rows of one array, so a merge step costs a few array operations.

Tokenizer files are those of the ``tokenizers`` library with a word-level BPE model
(an end-of-word suffix, no decoder). Special tokens written out in a text are encoded as
such, as that library does.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import tables

#: Distinct space-separated pieces that a task remembers before it starts afresh.
REMEMBERED = 200_000
_NONE = np.iinfo(np.int64).max
_SEPARATOR = regex.compile(r"[\x1c-\x1f]")
_VISIBLE = regex.compile(r"\P{White_Space}+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file's content."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        self.tokens = {i: t for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        letters = byte_letters()
        self.inner = np.array([vocab.get(c, -1) for c in letters])
        self.last = np.array([vocab.get(c + self.suffix, -1) for c in letters])
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.known: dict[str, tuple[str, str]] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of token ids; _NONE where the pair never merges."""
        key = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word; words of similar length share one array."""
        raw = [w.encode() for w in words]
        out: list[list[int]] = [[] for _ in raw]
        by_width: dict[int, list[int]] = {}
        for i, b in enumerate(raw):
            by_width.setdefault(max(2, 1 << (len(b) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, (1 << 20) // width)
            for k in range(0, len(members), step):
                part = members[k: k + step]
                for i, ids in zip(part, self._merge([raw[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge(self, raw: list[bytes], width: int) -> list[list[int]]:
        n = len(raw)
        size = np.array([len(b) for b in raw])
        symbol = np.full((n, width + 2), -1, np.int64)  # the two last columns stand for "nothing"
        inside = np.arange(width) < size[:, None]
        symbol[:, :width][inside] = self.inner[np.frombuffer(b"".join(raw), np.uint8)]
        rows = np.arange(n)
        symbol[rows, size - 1] = self.last[[b[-1] for b in raw]]
        after = np.tile(np.minimum(np.arange(1, width + 3), width), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        before[:, 0] = width + 1
        tree = np.full((n, 2 * width), _NONE)
        rank = self.rank(symbol[:, :width - 1], symbol[:, 1:width])
        tree[:, width: 2 * width - 1] = np.where(rank < _NONE, rank * width + np.arange(width - 1), _NONE)
        level = width
        while level > 1:
            level //= 2
            tree[:, level: 2 * level] = np.minimum(tree[:, 2 * level: 4 * level: 2],
                                                   tree[:, 2 * level + 1: 4 * level: 2])
        while len(rows := rows[tree[rows, 1] < _NONE]):
            best, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            follow = after[rows, right]
            symbol[rows, left], symbol[rows, right] = self.merged[best], -1
            after[rows, left], before[rows, follow] = follow, left
            ahead = before[rows, left]
            for at, a, b in ((right, right, right), (left, left, follow), (ahead, ahead, left)):
                real = at < width
                r, p = rows[real], at[real]
                value = self.rank(symbol[r, a[real]], symbol[r, b[real]])
                node = p + width
                tree[r, node] = np.where(value < _NONE, value * width + p, _NONE)
                while len(node) and node[0] > 1:
                    node = node >> 1
                    tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
        kept = symbol[:, :width] >= 0
        ids, ends = symbol[:, :width][kept].tolist(), np.cumsum(kept.sum(1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def normalize(self, text: str) -> str:
        """Composed, lower-case text; the final sigma rule of Python's lower() doesn't apply."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def cut(self, text: str) -> list[str]:
        """The text's parts between white space; str.split() would also cut at U+001C to U+001F."""
        text = self.normalize(text)
        return _VISIBLE.findall(text) if _SEPARATOR.search(text) else text.split()

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that aren't known yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        split = [self.pieces.findall(p) for p in new]
        words = sorted({w for ws in split for w in ws})
        ids = dict(zip(words, self.encode_words(words)))
        for piece, ws in zip(new, split):
            own = [i for w in ws for i in ids[w]]
            self.known[piece] = (" ".join(map(str, own)), " ".join(self.tokens[i] for i in own))

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids, joined by one space, and the text that they decode to."""
        parts = [self.split_special.split(t) if self.split_special else [t] for t in texts]
        split = [[[p] if k % 2 else self.cut(p) for k, p in enumerate(ps)]
                 for ps in parts]
        self.learn({w for ps in split for k, p in enumerate(ps) if k % 2 == 0 for w in p})
        for ps in split:
            got = []
            for k, p in enumerate(ps):
                got += [(str(self.special[p[0]]), p[0])] if k % 2 else [self.known[w] for w in p]
            yield " ".join(i for i, _ in got if i), " ".join(t for i, t in got if i)


def encoder(tokenizer_json: str, digests: bool = False):
    """A column function text -> struct(n_tokens, ids, decoded), or the digests of both.

    ``ids`` holds decimal token ids joined by one space. Null counts as an empty text.
    """
    shared = SparkSession.active().sparkContext.broadcast(tokenizer_json)
    names = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")

    @F.pandas_udf(f"n_tokens long, {names[0]} string, {names[1]} string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = WordBpe(shared.value)
        shape = (lambda s: hashlib.sha256(s.encode()).hexdigest()) if digests else str
        for batch in batches:
            rows = []
            texts = batch.fillna("").tolist()
            for at in range(0, len(texts), 256):
                for ids, decoded in bpe.encode(texts[at: at + 256]):
                    rows.append((ids.count(" ") + 1 if ids else 0, shape(ids), shape(decoded)))
            yield pd.DataFrame(rows, columns=["n_tokens", *names])

    return encode


def encode_texts(docs: DataFrame, tokenizer_json: str, text: Column | None = None,
                 digests: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens and its ids and decoded text (or their digests).

    Empty and null texts have no tokens. Repeated rows each get their own row. Columns of
    ``docs`` other than doc_id and text play no part.
    """
    udf = encoder(tokenizer_json, digests)
    return docs.select("doc_id", udf(F.col("text") if text is None else text).alias("_bpe")).select(
        "doc_id", "_bpe.*")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encode_texts(tables.read(spark, data_dir, "documents"), tokenizer_file(), digests=True)
