"""Personal data in texts. All names, addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import pytest

from llm import personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}",
            r"[0-9](?:[ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]


def checked(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == 1:
        return all(int(x) <= 255 for x in text.split("."))
    if kind == 2:
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 8 <= len(digits) <= 15


def test_open_identifiers_equal_plain_pattern_matches():
    rng, found = random.Random(1), 0
    for _ in range(20_000):
        text = "".join(rng.choice("aZ.@+-_ 0123 é()4") for _ in range(40))
        want = [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if checked(k, m.group())]
        assert personal_data.plain_spans(text) == want, text
        found += len(want)
    assert found > 500


@pytest.mark.parametrize("hidden,kind", [
    ("jоhn.doe@example.com", "email"),  # the first o is Cyrillic
    ("jo [at] mail dot example dot com", "email"),
    ("jo(at)example.com", "email"),
    ("jo dot doe at example dot com", "email"),
    ("97 dot 51 dot 17 dot 173", "ip"),
    ("97[.]51[.]17[.]173", "ip"),
    ("plus one four four three five five five five seven nine three", "phone"),
    ("+1 (Ol7) 555-77l3", "phone"),
    ("４１１１ 1111 1111 1111", "card"),
    ("four one one one 1111 1111 one one one one", "card"),
])
def test_disguised_identifiers_are_placed_in_the_source(hidden, kind):
    text = f"Été: write {hidden}, or not"
    start = text.index(hidden)
    found = [(personal_data.KINDS[k], a, b) for k, a, b, disguised in personal_data.spans(text) if disguised]
    assert found == [(kind, start, start + len(hidden))]


@pytest.mark.parametrize("text", ["look at example.com please", "We met at noon. Home at last.The end", "one, two, three, four",
                                  "see 3 dot 5 at once", "un deux trois", "O1 l0 IOI"])
def test_prose_is_left_alone(text):
    assert personal_data.spans(text) == []


def test_table_with_odd_rows(docs):
    frame = docs([(1, "a@b.example 1.2.3.4"), (1, "a@b.example 1.2.3.4"), (2, None), (3, ""), (None, "jo at b dot example"),
                  (4, "1" * 300_000 + "a." * 300_000)])
    got = sorted(((r["doc_id"], [tuple(x) for x in r["found"]]) for r in personal_data.identifiers(frame).collect()), key=str)
    plain = (1, [("email", 0, 11, False), ("ip", 12, 19, False)])
    assert got == [plain, plain, (2, []), (3, []), (4, []), (None, [("email", 0, 19, True)])]
    assert personal_data.identifiers(docs([])).count() == 0
    texts = {r["doc_id"]: r["text"] for r in personal_data.redacted(frame).collect()}
    assert (texts[1], texts[2], texts[3], texts[None]) == ("[email] [ip]", None, "", "[email]")


def test_report_columns(spark, docs, tmp_path):
    docs([(1, "a@b.example or c at d dot example"), (2, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in personal_data.document_identifiers(spark, str(tmp_path)).collect()}
    assert rows[1]["n_email"] == 2 and rows[1]["n_ip"] == rows[1]["n_card"] == rows[1]["n_phone"] == 0
    assert rows[1]["base_sha256"] == hashlib.sha256(b"email:0:11").hexdigest()
    assert rows[1]["spans"] == "email:0:11,email:15:33"
    assert (rows[2]["base_sha256"], rows[2]["spans"]) == (hashlib.sha256(b"").hexdigest(), "")
