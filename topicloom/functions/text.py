"""Text cleaning and tokenizing as native Spark Column expressions.

The cleaner works in this order, and the order changes the result:

1. null guard       missing text becomes ''
2. lowercase        Unicode lower case
3. strip links      'http' or 'www' plus the following non-blank run, even mid-word
4. strip tags       '<' ... '>' including line breaks, nothing put in its place
5. blank punctuation every char that is not a letter, number, '_' or blank -> ' '
6. strip digits     decimal digits deleted, joining both sides
7. squeeze blanks   runs of blanks -> one space, then trim
8. split            split on the single spaces

Character classes follow Unicode: letters are \\p{L}, numbers \\p{N} (so '²'
is a word character), digits \\p{Nd}, and whitespace is every separator
(\\p{Z}) plus the C0/C1 blanks U+0009..U+000D, U+001C..U+001F and U+0085.
Java's default ``\\w``/``\\s`` are ASCII only, hence the explicit classes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Unicode defines it: separators plus the C0/C1 blank controls.
BLANK_CLASS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
# Regular expressions of the cleaner, in the order they are applied.
LINK_PATTERN = rf"(?:http|www)[^{BLANK_CLASS}]+"
TAG_PATTERN = r"<[^>]+>"
PUNCT_PATTERN = rf"[^\p{{L}}\p{{N}}_{BLANK_CLASS}]"
DIGIT_PATTERN = r"\p{Nd}+"
BLANK_RUN_PATTERN = rf"[{BLANK_CLASS}]+"
WORD_PATTERN = r"[\p{L}\p{N}_]+"
NON_WORD_RUN_PATTERN = r"[^\p{L}\p{N}_]+"
# Tags and digits deleted in one pass: a digit is never '<' or '>', so the
# tags found are the same as in a tag pass, and every digit outside them goes.
TAG_OR_DIGITS_PATTERN = rf"{TAG_PATTERN}|{DIGIT_PATTERN}"

# Default token length bounds, in code points, inclusive.
MIN_TOKEN_LENGTH = 3
MAX_TOKEN_LENGTH = 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_guard(text: Column | str) -> Column:
    """Missing text becomes the empty string."""
    return F.coalesce(_col(text), F.lit(""))


def lowercase(text: Column | str) -> Column:
    return F.lower(_col(text))


def strip_links(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), LINK_PATTERN, "")


def strip_tags(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), TAG_PATTERN, "")


def blank_punctuation(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), PUNCT_PATTERN, " ")


def strip_digits(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), DIGIT_PATTERN, "")


def squeeze_blanks(text: Column | str) -> Column:
    """Collapse every blank run to one space and drop blanks at both ends."""
    squeezed = F.regexp_replace(_col(text), BLANK_RUN_PATTERN, " ")
    return F.regexp_replace(squeezed, r"^ | $", "")


def split_words(text: Column | str) -> Column:
    """Split squeezed text on single spaces; '' gives an empty array."""
    t = _col(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " "))


def clean_text(text: Column | str) -> Column:
    """Steps 1 to 7: the cleaned, space-separated text."""
    t = lowercase(null_guard(text))
    t = strip_tags(strip_links(t))
    t = strip_digits(blank_punctuation(t))
    return squeeze_blanks(t)


def _pieces(text: Column | str) -> Column:
    """Split of the text at non-word runs after links, tags and digits are deleted.

    Fused form of steps 1 to 8: once links, tags and digits are gone, the
    words are exactly the maximal runs of word characters, so punctuation
    blanking, squeezing and splitting collapse into one split. Pieces may
    include '' at either end.
    """
    t = strip_links(lowercase(null_guard(text)))
    t = F.regexp_replace(t, TAG_OR_DIGITS_PATTERN, "")
    return F.split(t, NON_WORD_RUN_PATTERN)


def words(text: Column | str) -> Column:
    """All words of the cleaned text, in order, with repeats."""
    return F.filter(_pieces(text), lambda w: w != "")


def length_between(words_col: Column | str, lo: int = MIN_TOKEN_LENGTH,
                   hi: int = MAX_TOKEN_LENGTH) -> Column:
    """Keep array elements whose length in code points is within [lo, hi]."""
    return F.filter(_col(words_col), lambda w: F.length(w).between(lo, hi))


def drop_words(words_col: Column | str, stopwords: Iterable[str]) -> Column:
    """Drop exact matches of a (small, bounded) stopword set; order and repeats kept.

    The set is inlined as a literal; Catalyst turns the long ``isin`` into
    a hash-set lookup. Callers pass a set whose size they checked.
    """
    sw = sorted(set(stopwords))
    if not sw:
        return _col(words_col)
    return F.filter(_col(words_col), lambda w: ~w.isin(sw))


def tokens(text: Column | str, stopwords: Iterable[str],
           lo: int = MIN_TOKEN_LENGTH, hi: int = MAX_TOKEN_LENGTH) -> Column:
    """Full cleaner: the ordered token list of a raw text."""
    sw = sorted(set(stopwords))
    lo = max(lo, 1)
    keep = (lambda w: F.length(w).between(lo, hi) & ~w.isin(sw)) if sw else \
        (lambda w: F.length(w).between(lo, hi))
    return F.filter(_pieces(text), keep)


def text_length_ok(text: Column | str, lo: int, hi: int) -> Column:
    """Raw text is non-null and lo..hi code points long, both inclusive.

    Null for null text, which filters and ``count_if`` treat as false; kept
    as a plain conjunction so Catalyst derives ``IsNotNull`` for the scan.
    """
    t = _col(text)
    return t.isNotNull() & F.length(t).between(lo, hi)


def lang_key(lang: Column | str) -> Column:
    """Language tag with ASCII blanks trimmed and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(_col(lang), r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$", ""))

