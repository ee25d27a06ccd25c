"""Finds e-mail addresses, IP addresses, card numbers and phone numbers, also disguised ones.

Plain identifiers are found in the text as it stands. A chain of rewriting steps then undoes
disguises: look-alike characters ("ехample"), invisible characters, spelled digits ("five
five five"), and spelled signs ("jo [at] mail dot example dot com"). Every character of the
rewritten text remembers which part of the source it stands for, so that what is found there
is reported where it stands in the source.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm import tables

#: Kinds of identifier, in the order of reports.
KINDS = ("email", "ip", "card", "phone")

# Letters of other scripts that look like Latin ones, in the same order.
LOOKALIKE_LETTERS = "авеікмнорстухѕјԁԛԝһցոАВЕІКМНОРСТУХЅЈαικνορτυχϲΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
LATIN_LETTERS = "abeikmhopctyxsjdqwhgnABEIKMHOPCTYXSJaiknoptuxcABEZHIKMNOPTYX"
# Characters without width.
INVISIBLE = "­​‌‍‎‏⁠﻿"
# Words for the digits 0 to 9 in English, French, German and Spanish.
DIGIT_WORDS = ["zero zéro null cero", "one un eins uno", "two deux zwei dos", "three trois drei tres",
               "four quatre vier cuatro", "five cinq fünf cinco", "six sechs seis", "seven sept sieben siete",
               "eight huit acht ocho", "nine neuf neun nueve"]
# Words for signs.
SIGN_WORDS = {"+": "plus más", ".": "dot point punkt punto", "-": "dash hyphen minus"}

_LOCAL = "A-Za-z0-9._%+-"
_LOCAL_END = re.compile(rf"[{_LOCAL}]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Each local part is read back from its "@", so a long run without one costs nothing.
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_END.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for chain in _DOTTED.finditer(text):
        run = chain.group()
        parts = [m.span() for m in re.finditer("[0-9]+", run)]
        for k in range(0, len(parts) - 3, 4):
            numbers = [run[a:b].lstrip("0") for a, b in parts[k: k + 4]]
            if all(len(x) < 4 and int(x or 0) <= 255 for x in numbers):
                yield chain.start() + parts[k][0], chain.start() + parts[k + 3][1]


def luhn(digits: list[int]) -> bool:
    """Whether the last digit is the right check digit of the others."""
    return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = [int(d) for d in _DIGITS.findall(m.group())]
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGITS.findall(m.group())) <= 15:
            yield m.span()


_FINDERS = (_emails, _ips, _cards, _phones)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind's index, start, end) of all identifiers written openly, by kind and start."""
    return [(k, a, b) for k, find in enumerate(_FINDERS) for a, b in find(text)]


class Mapped:
    """A rewritten text with the source span that each of its characters stands for."""

    def __init__(self, text: str):
        self.text = text
        self.start: np.ndarray | None = None
        self.end: np.ndarray | None = None

    def rewrite(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> None:
        """Put ``new(match)`` in place of each match; its characters stand for the whole match."""
        parts, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b = m.span()
            value = new(m)
            if value == m.group():
                continue
            if self.start is None:
                self.start = np.arange(len(self.text))
                self.end = self.start + 1
            parts += [self.text[done:a], value]
            starts += [self.start[done:a], np.full(len(value), self.start[a])]
            ends += [self.end[done:a], np.full(len(value), self.end[b - 1])]
            done = b
        if parts:
            self.text = "".join(parts) + self.text[done:]
            self.start = np.concatenate([*starts, self.start[done:]])
            self.end = np.concatenate([*ends, self.end[done:]])

    def source(self, a: int, b: int) -> tuple[int, int]:
        return (a, b) if self.start is None else (int(self.start[a]), int(self.end[b - 1]))


def _folding() -> dict[int, str]:
    """Characters that stand for one ASCII character: compatibility forms, digits, look-alikes, dashes."""
    table = {}
    for code in range(128, sys.maxunicode + 1):
        c = chr(code)
        kind = unicodedata.category(c)
        if kind == "Nd":
            table[code] = str(unicodedata.digit(c))
        elif kind in ("Pd", "Zs") or c == "−":
            table[code] = " " if kind == "Zs" else "-"
        elif kind[0] not in "C" and unicodedata.decomposition(c).startswith("<"):
            plain = unicodedata.normalize("NFKC", c)
            if len(plain) == 1 and " " < plain < "\x7f":
                table[code] = plain
    return table | str.maketrans(LOOKALIKE_LETTERS, LATIN_LETTERS)


FOLDING = _folding()
_FOREIGN = re.compile("[^\x00-\x7fÀ-ɏ]")
_HIDDEN = re.compile(f"[{INVISIBLE}]+")

_WORD_VALUE = {w: str(d) for d, ws in enumerate(DIGIT_WORDS) for w in ws.split()}
_SIGN_VALUE = {w: s for s, ws in SIGN_WORDS.items() for w in ws.split()}
_DIGIT_WORD = "|".join(sorted(_WORD_VALUE, key=len, reverse=True))
_SIGN_WORD = "|".join(_SIGN_VALUE)
_ITEM = rf"(?:(?:{_DIGIT_WORD}|{_SIGN_WORD})(?!\w)|[0-9]++)"
_SPELLED = re.compile(rf"(?<!\w){_ITEM}(?:[ ,-]{{1,2}}{_ITEM}){{2,}}", re.I)
# Cheap sign that a lower-case text may hold such a run.
_SPELLED_START = re.compile(rf"(?<!\w)(?:{_DIGIT_WORD}|{_SIGN_WORD})[ ,-]{{1,2}}{_ITEM}")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[ ,-]+")
# O, I and l among digits.
_IN_NUMBER = re.compile(r"(?<![A-Za-z0-9])(?=[OIl]*+[0-9])[0-9OIl]++(?![A-Za-z])")
_BRACKETED = re.compile(r" {0,2}[\[({<] ?(?:(at|@)|(dot|point|punkt|punto|\.)) ?[\])}>] {0,2}", re.I)
_LABEL = r"[A-Za-z0-9-]+"
_DOT = r"(?: dot |\.)"
_SPELLED_EMAIL = re.compile(
    rf"(?<![{_LOCAL}])([A-Za-z0-9_%+-]{{1,64}}+(?:{_DOT}[A-Za-z0-9_%+-]{{1,64}}+){{0,8}})( at | ?@ ?)"
    rf"({_LABEL}{_DOT}(?:{_LABEL}{_DOT}){{0,8}}[A-Za-z]{{2,}})(?![\w-])", re.I)
_ACCOUNT = re.compile(r"[0-9_%+.]")
_TOP_LEVEL = re.compile(r"\.[A-Za-z]{2,}$")


def _digits(run: re.Match) -> str:
    """Digits and signs of a run of spelled ones; separators beside a spelled digit go."""
    tokens = _TOKEN.findall(run.group())
    values = [_WORD_VALUE.get(t.lower()) or _SIGN_VALUE.get(t.lower()) for t in tokens]
    if len(values) - values.count(None) < 3:  # "555-1373 un" is a number and an article
        return run.group()
    out = ""
    for k, (token, value) in enumerate(zip(tokens, values)):
        gap = token[0] in " ,-" and 0 < k < len(tokens) - 1
        out += "" if gap and (values[k - 1] or values[k + 1]) else value or token
    return out


def _email(m: re.Match) -> str:
    local, at, domain = m.groups()
    open_text = at == "@" and " " not in local + domain
    # "look at example.com" is prose; "jo.84 at example.com" and "jo at example dot com" are not.
    prose = at.strip() != "@" and " " not in domain and not _ACCOUNT.search(local)
    return m.group() if open_text or prose else re.sub(" dot ", ".", f"{local}@{domain}", flags=re.I)


def uncovered(text: str) -> Mapped:
    """The text with its disguises undone."""
    out = Mapped(text)
    if not text.isascii() and _FOREIGN.search(text):
        out.text = text.translate(FOLDING)  # one character for one
        out.rewrite(_HIDDEN, lambda m: "")
    out.rewrite(_IN_NUMBER, lambda m: m.group().replace("O", "0").replace("I", "1").replace("l", "1"))
    if _SPELLED_START.search(out.text.lower()):
        out.rewrite(_SPELLED, _digits)
    out.rewrite(_BRACKETED, lambda m: "@" if m.group(1) else ".")
    if "@" in out.text or " at " in out.text.lower():
        out.rewrite(_SPELLED_EMAIL, _email)
    return out


def spans(text: str) -> list[tuple[int, int, int, bool]]:
    """(kind's index, start, end, disguised) of all identifiers, by kind, start and end.

    A disguised identifier is left out where an open one covers it. If it reaches further
    than the open one, as when a look-alike stands in an address, both are listed.
    """
    found = [(*s, False) for s in plain_spans(text)]
    plain = list(found)
    clear = uncovered(text)
    if clear.text != text:
        for kind, a, b in plain_spans(clear.text):
            start, end = clear.source(a, b)
            if clear.text[a:b] == text[start:end] or kind == 0 and not _TOP_LEVEL.search(clear.text[a:b]):
                continue
            if not any(k == kind and s <= start and end <= e for k, s, e, _ in plain):
                found.append((kind, start, end, True))
    return sorted(found)


def identifiers(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``found``, its identifiers by kind and start.

    Each has ``kind``, ``start`` and ``end`` in characters (code points) of the text, ``end``
    being the first one after it, and ``disguised``. Null and empty texts hold none. Repeated
    rows each get their own row; columns other than doc_id and text play no part.
    """
    @F.pandas_udf("array<struct<kind: string, start: long, end: long, disguised: boolean>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in spans(text)]
                             if text else [] for text in batch], dtype=object)

    return docs.select("doc_id", find("text").alias("found"))


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with every identifier replaced by its kind in brackets, as in "[email]"."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def one(text):
            if not text:
                return text
            out, done = [], 0
            for a, b, k in sorted((a, -b, k) for k, a, b, _ in spans(text)):
                if -b > done:
                    out += [text[done:a], f"[{KINDS[k]}]" if a >= done else ""]
                    done = -b
            return "".join(out) + text[done:]
        return texts.map(one)

    return docs.withColumn("text", redact("text"))


def document_identifiers(spark, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the open ones, and all spans."""
    found = identifiers(tables.read(spark, data_dir, "documents"))
    listed = lambda c: F.array_join(F.transform(c, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS],
                        F.sha2(listed(F.filter("found", lambda x: ~x["disguised"])), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
