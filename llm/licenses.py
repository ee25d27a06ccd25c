"""Find licence notices in documents, also reworded ones, with their coverage and place.

Winnowed fingerprints of the notices form a small inverted index. Where a document has a
run of words with an indexed fingerprint, the notice is aligned with the words around,
within a band about the fingerprint's diagonal, and reported if enough of it matches.

Schleimer, Wilkerson, Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import tables
from llm.hashing import U, mix, words

#: Licence notices by SPDX identifier: short forms and the usual opening sentences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
#: Words of a fingerprint, and fingerprints among which the least is indexed.
GRAM, WINNOW = 3, 2
#: Share of a notice's words that must match, in order, and how far they may shift.
COVERAGE, BAND = 0.8, 4


def grams(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(max(0, len(codes) - GRAM + 1), U)
    for j in range(GRAM):
        out = mix(out + codes[j: j + len(out)])
    return out


class Index:
    """Inverted index from winnowed fingerprints to (notice, place)."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        self.codes, places = [], defaultdict(list)
        for i, (_, text) in enumerate(notices):
            w = next(words(pa.array([text])))
            self.codes.append(w.code)
            found = grams(w.code)
            for at in {a + int(np.argmin(found[a: a + WINNOW])) for a in range(max(1, len(found) - WINNOW + 1))} if len(found) else ():
                places[int(found[at])].append((i, at))
        self.keys = np.array(sorted(places), U)
        self.places = [places[int(k)] for k in self.keys]

    def hits(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(word, notice, place) wherever a run of words has an indexed fingerprint."""
        found = grams(codes)
        if len(found) and len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            for word in np.flatnonzero(self.keys[at] == found).tolist():
                for notice, place in self.places[at[word]]:
                    yield word, notice, place


def align(notice: np.ndarray, text: np.ndarray, start: int) -> tuple[int, int, int]:
    """Most words of ``notice`` that match ``text`` in order near the diagonal from ``start``.

    Returns how many match and the first and last matched word of the text; among equal
    numbers the shortest span wins.
    """
    none = (0, 0, 0, 0)  # matches, minus the span's length, first, last
    row = [none] * (2 * BAND + 2)
    for i, code in enumerate(notice):
        new = [none] * (2 * BAND + 2)
        for b in range(2 * BAND + 1):
            j = start + i + b - BAND
            best = max(row[b + 1], new[b - 1] if b else none)
            if 0 <= j < len(text) and text[j] == code:
                n, _, first, _ = row[b]
                first = first if n else j
                best = max(best, (n + 1, first - j, first, j))
            new[b] = best
        row = new
    n, _, first, last = max(row)
    return n, first, last


def notices_in(codes: np.ndarray, index: Index, least: float) -> list[tuple[str, float, int, int]]:
    """Notices in one text: name, coverage, first and last word; the best where they overlap."""
    found, tried = [], set()
    for word, notice, place in index.hits(codes):
        start = word - place
        if (notice, start) in tried:
            continue
        tried.add((notice, start))
        own = index.codes[notice]
        n, first, last = align(own, codes, start)
        if n >= least * len(own):
            found.append((n, n / len(own), -notice, first, last))
    kept: list[tuple[str, float, int, int]] = []
    taken: set[int] = set()
    for n, coverage, notice, first, last in sorted(found, key=lambda f: (f[1] * f[0], f[2], -f[3]), reverse=True):
        span = range(first, last + 1)
        if taken.isdisjoint(span):
            taken.update(span)
            kept.append((index.names[-notice], coverage, first, last))
    return sorted(kept, key=lambda k: k[2])


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = COVERAGE) -> DataFrame:
    """Every licence notice in every document: doc_id, license, coverage, first_word, last_word.

    ``coverage`` is the share of the notice's words that match in order. Words are counted
    from 0, in lower case and without signs. Where notices overlap, the one with the most
    matched words at the best coverage is reported. Texts without notices, null and empty
    ones among them, give no row; repeated rows give theirs each.
    """
    notices = NOTICES if notices is None else notices

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(notices)
        for batch in batches:
            found = []
            for w in words(batch.column("text")):
                near = np.fromiter((word for word, _, _ in index.hits(w.code)), np.int64)
                for text in np.unique(np.searchsorted(w.first, near, "right") - 1):
                    own = w.code[w.first[text]: w.first[text + 1]]
                    found += [(w.rows.start + int(text), *n) for n in notices_in(own, index, least)]
            row, name, coverage, first, last = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(coverage, pa.float64()),
                 pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["doc_id", "license", "coverage", "first_word", "last_word"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, license string, coverage double, first_word int, last_word int")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(tables.read(spark, data_dir, "documents"))
