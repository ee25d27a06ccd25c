"""DuckDB building blocks of the expected-result SQL that states what each job returns.

The expected-result SQL of a job sits beside the job as a top-level constant and
is built from these fragments; tests run it in DuckDB over the same tables
and compare. The patterns mean the same in DuckDB (RE2) as in Spark (Java).
"""

from __future__ import annotations

BLANK = r"\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}"
LINK = rf"(?:http|www)[^{BLANK}]+"
TAG = r"<[^>]+>"
PUNCT = rf"[^\p{{L}}\p{{N}}_{BLANK}]"
DIGITS = r"\p{Nd}+"
WORD = r"[\p{L}\p{N}_]+"


def clean(expr: str, upto: int = 7) -> str:
    """SQL of cleaner steps 1..upto applied to ``expr``."""
    steps = [
        lambda e: f"coalesce({e}, '')",
        lambda e: f"lower({e})",
        lambda e: f"regexp_replace({e}, '{LINK}', '', 'g')",
        lambda e: f"regexp_replace({e}, '{TAG}', '', 'g')",
        lambda e: f"regexp_replace({e}, '{PUNCT}', ' ', 'g')",
        lambda e: f"regexp_replace({e}, '{DIGITS}', '', 'g')",
        lambda e: (f"regexp_replace(regexp_replace({e}, '[{BLANK}]+', ' ', 'g'), "
                   f"'^ | $', '', 'g')"),
    ]
    for s in steps[:upto]:
        expr = s(expr)
    return expr


def split(expr: str) -> str:
    return f"CASE WHEN {expr} = '' THEN []::VARCHAR[] ELSE string_split({expr}, ' ') END"


def words(expr: str) -> str:
    return split(clean(expr))


def tokens(expr: str, stop_col: str = "sw.words") -> str:
    return (f"list_filter({words(expr)}, lambda x: length(x) BETWEEN 3 AND 20 "
            f"AND NOT list_contains({stop_col}, x))")


# distinct revisions; repeated rows are identical, so any value is the value
REVS = """revs AS (
  SELECT revision_id AS doc_id, any_value(text) AS text, any_value(lang) AS lang,
         any_value(site_id) AS site_id, any_value(revised_at) AS revised_at
  FROM articles GROUP BY revision_id)"""

STOP = "sw AS (SELECT coalesce(list(DISTINCT word), []::VARCHAR[]) AS words FROM stopword_lists)"

LANG_KEY = r"lower(regexp_replace(lang, '^[ \t\n\r\f\x{0B}]+|[ \t\n\r\f\x{0B}]+$', '', 'g'))"

# modelled corpus D: length filter, tokens, at least 15 of them
CORPUS = f"""{REVS},
{STOP},
tok AS (
  SELECT r.doc_id, r.lang, r.site_id, r.revised_at, {tokens('r.text')} AS tokens
  FROM revs r, sw
  WHERE r.text IS NOT NULL AND length(r.text) BETWEEN 100 AND 50000),
d AS (SELECT *, len(tokens) AS n_tokens FROM tok WHERE len(tokens) >= 15)"""

# capped vocabulary with idf over D
VOCAB = f"""{CORPUS},
occ AS (SELECT doc_id, unnest(tokens) AS term FROM d),
stats AS (SELECT term, count(*) AS tf, count(DISTINCT doc_id) AS df FROM occ GROUP BY term),
capped AS (SELECT * FROM stats WHERE df >= 5 ORDER BY tf DESC, term LIMIT 25000),
nd AS (SELECT count(*) AS n FROM d),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_id,
         term, tf, df, ln((nd.n + 1.0) / (df + 1.0)) AS idf
  FROM capped, nd),
counts AS (
  SELECT o.doc_id, v.term_id, CAST(count(*) AS INTEGER) AS tf
  FROM occ o JOIN vocab v ON o.term = v.term GROUP BY o.doc_id, v.term_id),
weights AS (
  SELECT c.doc_id, c.term_id, c.tf, c.tf * v.idf AS tfidf
  FROM counts c JOIN vocab v ON c.term_id = v.term_id)"""
