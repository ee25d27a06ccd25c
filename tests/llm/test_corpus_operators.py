"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from llm import (bpe, decontamination, hashing, licenses, near_dedup, quality, repeats, shards, tables, toxicity,
                 vector_search)

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("sen", "tor", "vil") for c in ("a", "o", "um", "ix")]
ODD = [(None, "null id"), (90, None), (91, ""), (92, " \n "), (93, "same row"), (93, "same row")]


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(99)) * (rng.random() < 0.3) for _ in range(n))


def test_near_duplicates_are_classed_and_one_stays(docs):
    text = prose(1, 200)
    changed = text.replace(text.split()[100], "other", 1)
    frame = docs([(1, text), (2, changed), (3, text), (4, prose(2, 200)), *ODD])
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.duplicate_classes(frame).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, None: None, 90: 90, 91: 91, 92: 92, 93: 93}
    kept = near_dedup.distinct_documents(frame)
    assert kept.columns == frame.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [1, 4, None, 90, 91, 92, 93]))
    assert near_dedup.duplicate_classes(docs([])).count() == 0


def test_variants_with_few_and_many_changes_are_classed_as_by_all_comparisons(docs):
    rng, base = random.Random(20), prose(20, 150).split()
    texts = {}
    for i in range(80):
        words = list(base)
        for at in rng.sample(range(150), i % 12):
            words[at] = f"new{rng.randrange(10 ** 6)}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(w[j: j + 5]) for j in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    want = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((want[a], want[b]))
                want = {i: low if c == high else c for i, c in want.items()}
    assert 1 < len(set(want.values())) < 80
    assert {r["doc_id"]: r["class_id"] for r in near_dedup.duplicate_classes(docs(texts.items())).collect()} == want


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    item = np.arange(1, 301, dtype=np.uint64) * np.uint64(7919)
    one, two = np.ones(300), np.where(np.arange(300) < 100, 3.0, 1.0)
    sig = near_dedup.signatures(np.r_[item, item], np.r_[one, two], np.repeat([0, 1], 300), 2, 2000)
    assert abs((sig[0] == sig[1]).mean() - 300 / 500) < 0.05


def test_spaced_words_are_cut_at_all_white_space():
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    texts = ["".join(f"w{i}é\u3042{c}" for i, c in enumerate(spaces)), "", " one,two \u2003", "\u00a0", "\u2010 \u00c2\u3001", None, "\u3042\u2028"]
    got = [w.data[a:b].tobytes().decode() for w in hashing.spaced_words(pa.array(texts)) for a, b in zip(w.start, w.end)]
    assert got == [word for t in texts for word in (t or "").split()]


def test_written_tables_send_small_batches_to_python_workers(spark):
    @F.pandas_udf("long")
    def batch_size(ids: pd.Series) -> pd.Series:
        return pd.Series(len(ids), index=ids.index)

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    sizes = tables.written(spark.range(0, 5000, 1, 1).select(batch_size("id").alias("n")), "batches")
    assert sizes.agg(F.max("n"), F.count("*")).first() == (1000, 5000)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_repeated_passages_match_a_comparison_of_all_windows(docs):
    shared, size = prose(6, 30), 60
    texts = {1: "ab" * 80, 2: prose(7, 20) + shared + prose(8, 5), 3: shared[20:] + "é" + prose(9, 20), 4: prose(10, 20), 91: "", 90: None}
    raw = {i: (t or "").encode() for i, t in texts.items()}
    windows = [b[i: i + size] for b in raw.values() for i in range(len(b) - size + 1)]
    many = {w for w in set(windows) if windows.count(w) > 1}
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs(texts.items()), size).collect()}
    for i, b in raw.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - size + 1):
            gone[k: k + size] |= b[k: k + size] in many
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(b), gone.sum(), hashlib.sha256(kept).hexdigest())


def test_benchmark_items_are_found_with_other_values(docs, spark):
    item = "So Tom has 3 apples and gives 2 apples to his friend Anna before they walk home."
    other = item.replace("Tom", "Bill").replace("3", "12").replace("2 apples", "7 apples").replace("Anna", "Mary")
    frame = docs([(1, f"Before. {item} After."), (2, other), (3, prose(11)), *ODD])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(frame, benchmark).collect()} == {(1, 7), (2, 7)}
    assert decontamination.without_items(frame, benchmark).count() == frame.count() - 2
    assert decontamination.find_items(docs([]), benchmark).count() == 0


def test_short_and_numeric_benchmark_items_are_found_word_for_word(docs, spark):
    items = {1: "What is 12 + 45 * 3 - 7?", 2: "Who wrote Hamlet?", 3: "法国的首都是哪里?", 4: "Add 1 2 3 4 5 6 7 8 9 10 11 12 now"}
    frame = docs([*((i, f"Some text. {t} More text.") for i, t in items.items()), (5, "Some text. What is 13 + 45 * 3 - 7?"), *ODD])
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(frame, benchmark).collect()} == {(i, i) for i in items}


def test_benchmark_items_are_found_with_other_names_where_sentences_begin(docs, spark):
    item = "Tom has 12 apples. Mary has 5 apples. How many in total?"
    frame = docs([(1, "Bill has 7 apples. Anna has 9 apples. How many in total?"), (2, f"Before. {item} After."),
                  (3, "Bill has 7 apples. Anna has 9 pears. How many in total?"), (4, "so Grace has 1 apples. Will has 2 apples. How many in total?")])
    benchmark = spark.createDataFrame([(7, item), (8, "Say how many apples a farmer has who sells some of them.")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(frame, benchmark).collect()} == {(1, 7), (2, 7), (4, 7)}


def test_windows_of_long_texts_carry_only_words_near_them(docs, spark):
    item = "So Tom has 3 apples and gives 2 apples to his friend Anna before they walk home."
    texts = [f"{prose(13, n)} {item} {prose(14, 500)}" for n in range(50, 70)]  # the item lies across the ends of parts
    frame = docs(list(enumerate(texts)))
    words = frame.select("doc_id", decontamination.slot_words(frame["text"]).alias("words"))
    found = decontamination.windows(words, 10, [], True)
    assert found.selectExpr("max(size(readings.plain))").first()[0] < 100
    assert (found.where("reading = 0").groupBy("doc_id").count().join(words, "doc_id").where("count <> size(words) - 9").count()) == 0
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    rows = decontamination.find_items(frame, benchmark).collect()
    assert {(r["doc_id"], r["n_words"]) for r in rows} == {(i, 17) for i in range(len(texts))}


def test_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer
    spec = bpe.tokenizer_file()
    reference = Tokenizer.from_str(spec)
    texts = {1: "It's 19 Éclairs, İstanbul ΣΑΣ!!", 2: "a" * 500, 3: "x<|endoftext|>y \x1c z", 4: "", 5: None, 6: prose(12)}
    for r in bpe.encode_texts(docs(texts.items()), spec).collect():
        ids = reference.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids"]) == (len(ids), " ".join(map(str, ids)))
        assert r["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_toxic_words_are_seen_through_disguise(docs, spark):
    rows = [(i, prose(i) + (" grobnik" if i % 3 == 0 else "")) for i in range(100, 220)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit(docs(rows), labels)
    new = docs([(1, prose(1) + " gr0bnik"), (2, prose(2) + " g r o b n i k"), (3, prose(3)), (4, None), (5, "")])
    got = {r[0]: r[1] >= 0.5 for r in new.select("doc_id", toxicity.score(model, new["text"])).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False}


def test_quality_of_held_out_texts(docs, spark):
    text = lambda i: prose(i, 80).capitalize() + "." if i % 2 else "Buy Buy Buy $$$ " * 20 + prose(i, 5)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    model = quality.fit(docs([(i, text(i)) for i in range(100)]), labels)
    new = docs([*((i, text(i)) for i in range(200, 240)), (90, None), (91, "")])
    got = {r[0]: r[1] for r in new.select("doc_id", quality.score(model, new["text"])).collect()}
    assert all((got[i] >= 0.7) == bool(i % 2) for i in range(200, 240)) and got[90] == got[91]


def test_shards_are_contiguous_and_balanced(docs):
    frame = docs([(i, "é" * (i % 50)) for i in range(500)] + ODD)
    rows = sorted(shards.assign_shards(frame).collect(), key=lambda r: (r["shard"], r["slot"]))
    assert len(rows) == 506
    assert [r["doc_id"] or -1 for r in rows] == sorted(r["doc_id"] or -1 for r in rows)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * 99
    assert all([r["slot"] for r in rows if r["shard"] == s] == list(range(sum(r["shard"] == s for r in rows))) for s in range(8))


def test_vector_search_equals_all_products(spark):
    rng = np.random.default_rng(5)
    v = rng.integers(-3, 4, (900, 6)) / 2
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)] + [(1000, None), (1050, [float("nan")] * 6), (1001, [None] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in vector_search.top_matches(frame, frame.where("vec_id % 50 = 0")).collect())
    whole = np.floor(v * 256).astype(int)
    want = []
    for q in range(0, 900, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(900) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want


def test_license_notices_also_reworded(docs):
    text = f"{prose(13)} This work is licensed under the GNU Public License, version 3. {prose(14)}"
    got = licenses.find_notices(docs([(1, text), (2, prose(15)), *ODD])).collect()
    assert [(r["doc_id"], r["license"]) for r in got] == [(1, "GPL-3.0")] and 0.8 <= got[0]["coverage"] < 1
    n = len(re.findall(r"\w+", prose(13)))
    assert got[0]["first_word"] == n
