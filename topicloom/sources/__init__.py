"""Readers of the corpus, the change feed, stopword lists, sites and run settings."""
