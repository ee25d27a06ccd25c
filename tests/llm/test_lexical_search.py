"""Ranked search against scores of all pairs. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_all_pairs(docs, items, k=10):
    found = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    found = [(i, c) for i, c in found if c]
    n, total = len(found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = {}
    for item in {i for i, t in items if i is not None}:
        own = {t for i, text in items if i == item for t in TERM.findall((text or "").translate(LOWER))}
        scores = []
        for i, c in found:
            m = 100 - 90 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in own if c[t])
            scores.append((-score, i))
        out |= {(item, r + 1): (i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])}
    return out


def text(rng, n):
    return " ".join(f"{'wÉX'[rng.randrange(3)]}{int(rng.paretovariate(0.7)) % 400}" for _ in range(n))


@pytest.mark.parametrize("leaf,block", [(16, 500), (2, 7)])
def test_ranks_equal_scores_of_all_pairs(spark, docs, monkeypatch, leaf, block):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    rng = random.Random(8)
    rows = [(i, text(rng, rng.choice([1, 5, 40, 200]))) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, ".,-"), (None, "w1 w2"), (2003, "w1 " * 50_000), rows[7]]
    items = [(i, text(rng, 12)) for i in range(25)] + [(30, rows[3][1]), (31, None), (32, "unseen"), (None, "w1"), (33, "w1 W1"), (33, "É2")]
    frame = spark.createDataFrame([(*r, 1, "x") for r in items], "item_id long, text string, rank int, doc_id string")
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in lexical_search.ranked(docs(rows), frame).collect()}
    assert got == by_all_pairs(rows, items)


def test_search_leaves_out_nodes_that_cannot_match():
    rng = np.random.default_rng(3)
    counts = rng.poisson(0.05, (2000, 60)).astype(np.int32)
    tree = lexical_search.DocumentTree(counts, np.arange(2000), np.full(2000, 100))
    scored, plain = [], lexical_search.partial_scores
    try:
        lexical_search.partial_scores = lambda tf, m: scored.append(len(tf)) or plain(tf, m)
        best = []
        tree.search(np.arange(50, 60), np.full(10, 1000), 10, best)
    finally:
        lexical_search.partial_scores = plain
    assert len(best) == 10 and sum(scored[1:]) < 2000


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.ranked(docs([]), items).count() == 0
    assert lexical_search.ranked(docs([(1, "w1")]), items.limit(0)).count() == 0
