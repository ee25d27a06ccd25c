"""Operators that prepare text corpora for training language models.

Each module holds one operator with its queries; `corpus_pipeline` at the top of the
repository chains five of them. Nothing else in the library imports this package.
"""
