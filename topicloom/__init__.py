"""topicloom: a Spark-native topic-modelling engine for large text corpora.

The package turns raw article revisions into a tokenized corpus, builds a
capped vocabulary and TF-IDF features, fits online LDA with Spark MLlib and
reports topics, fit metrics and per-document topic mixtures as DataFrames.

Layout:
    functions/  Column -> Column expressions (text cleaning, argmax, ...)
    sources/    readers for the corpus, change feed, stopwords and settings
    sinks/      writers of the model, vocabulary and report files
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs, one function per job, taking (spark, data_dir)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["config"]
