"""End-to-end jobs. Each public job function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the service's Parquet tables (articles,
article_edits, sites, stopword_lists, run_configs).
"""
