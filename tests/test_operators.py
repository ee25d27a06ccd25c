"""Report, corpus and sink operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from topicloom.functions.topics import dominant_topic, holds_terms
from topicloom.operators import corpus as cp
from topicloom.operators import reports as rep
from topicloom.sinks import reports as rp
from topicloom.sources.stopwords import stopword_union


def test_dominant_topic_ties_and_zeros(spark):
    df = spark.createDataFrame([(1, [.1, .7, .2]), (2, [.4, .4, .2]), (3, [0.0, 0.0, 0.0])],
                               "doc_id int, topic_distribution array<double>")
    got = {r.doc_id: r.d for r in df.select("doc_id", dominant_topic("topic_distribution").alias("d")).collect()}
    assert got == {1: 1, 2: 0, 3: 0}
    dom = rep.topic_dominance(rep.with_dominant_topic(df)).collect()
    assert [(r.dominant_topic, r.n_docs) for r in dom] == [(0, 2), (1, 1)]


def test_terms_of_weight_zero_count_as_terms(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(1, Vectors.sparse(3, [0], [0.0])), (2, Vectors.sparse(3, [], [])), (3, Vectors.sparse(3, [1, 2], [1.0, 2.0]))]
    df = spark.createDataFrame(rows, ["doc_id", "features"])
    assert {r[0]: r[1] for r in df.select("doc_id", holds_terms("features")).collect()} == {1: True, 2: False, 3: True}


def test_ranked_terms_and_wordcloud(spark):
    desc = spark.createDataFrame([(0, [2, 0], [.5, .3])],
                                 "topic_id int, term_ids array<int>, weights array<double>")
    vocab = spark.createDataFrame([(0, "z"), (1, "a"), (2, "b")], "term_id int, term string")
    nested = rep.resolve_terms(desc, vocab)
    flat = rep.ranked_terms(nested).orderBy("rank").collect()
    assert [(r.topic_id, r.rank, r.term, r.weight) for r in flat] == [(0, 1, "b", .5),
                                                                      (0, 2, "z", .3)]
    wc = rep.wordcloud_weights(rep.ranked_terms(nested).drop("rank"), 100).orderBy("term")
    assert [(r.term, round(r.rel_weight, 9)) for r in wc.collect()] == [("b", 1.0), ("z", 0.6)]


def test_doc_topic_sample_smallest_ids(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30, 0, -1)],
                               "doc_id int, topic_distribution array<double>")
    out = rep.doc_topic_sample(df, k=2, n=20).collect()
    assert [r.doc_id for r in out] == list(range(1, 21)) and out[0].T0 == 1.0


def test_top_n_with_hot_group(spark):
    rows = [(1, f"t{i}", i % 50) for i in range(3000)] + [(2, "x", 1)]
    df = spark.createDataFrame(rows, "g int, term string, df int")
    out = rep.top_n(df, ["g"], [F.desc("df"), F.asc("term")], 3).collect()
    want = sorted(f"t{i}" for i in range(3000) if i % 50 == 49)[:3]
    assert len(out) == 4 and sorted(r.term for r in out if r.g == 1) == want


def test_retention_counts_and_empty(spark):
    rows = [(None,), ("x" * 99,), ("x" * 100,), ("x" * 50000,), ("x" * 50001,)]
    df = spark.createDataFrame(rows, "text string")
    r = cp.retention(df, 100, 50000).first()
    assert (r.total, r.kept, r.dropped, r.pct_kept) == (5, 2, 3, 40.0)
    e = cp.retention(df.limit(0), 100, 50000).first()
    assert (e.total, e.kept, e.dropped, e.pct_kept) == (0, 0, 0, 0.0)


def test_stopword_union_lists(spark):
    df = spark.createDataFrame([("id", "dan"), ("id", "dan"), ("en", "dan"), ("en", "the")],
                               "list_name string, word string")
    got = {r.word: r.lists for r in stopword_union(df).collect()}
    assert got == {"dan": "en,id", "the": "en"}


def _ts(h):
    return dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc)


def test_apply_edits_newest_wins_and_tombstones(spark):
    snap = spark.createDataFrame(
        [(1, 10, 1, "t", "old", "id", "cat", _ts(5)), (2, 20, 1, "t", "keep", "id", "c2", _ts(5))],
        "article_id long, revision_id long, site_id long, title string, text string, "
        "lang string, category string, revised_at timestamp")
    edits = spark.createDataFrame(
        [(100, 1, "Delete", None, 1, "t", None, "id", _ts(7)),
         (101, 1, " upsert", 11, 1, "t", "late", "id", _ts(6)),
         (102, 3, "UPSERT", 30, 2, "n", None, "en", _ts(1)),
         (102, 3, "UPSERT", 30, 2, "n", None, "en", _ts(1)),
         (103, 2, "merge", 21, 1, "t", "x", "id", _ts(9)),
         (104, 2, None, 22, 1, "t", "y", "id", _ts(9)),
         (105, 2, "upsert", 23, 1, "t2", "same time", "id", _ts(5))],
        "event_id long, article_id long, op string, revision_id long, site_id long, "
        "title string, text string, lang string, event_time timestamp")
    ev = cp.classify_events(edits)
    reasons = {r.event_id: r.reject_reason for r in ev.collect()}
    assert reasons[103] == "unknown_op" and reasons[104] == "null_op" and reasons[100] is None
    out = {r.article_id: r for r in cp.apply_edits(snap, ev).collect()}
    assert set(out) == {2, 3}
    assert out[2].revision_id == 23 and out[2].category == "c2"
    assert out[3].text is None and out[3].category is None
    again = {r.article_id: r for r in cp.apply_edits(snap, cp.classify_events(
        edits.unionByName(edits))).collect()}
    assert again == out


def test_vocabulary_json_round_trip(spark):
    vocab = spark.createDataFrame([(1, "bé"), (0, "z"), (2, 'q"uote')],
                                  "term_id int, term string")
    path = os.path.join(tempfile.mkdtemp(), "vocab")
    rp.write_vocabulary_json(vocab, path)
    raw = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                  for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert raw.strip() == '["z","bé","q\\"uote"]'
    back = sorted(tuple(r) for r in rp.read_vocabulary_json(spark, path).collect())
    assert back == [(0, "z"), (1, "bé"), (2, 'q"uote')]


def test_topics_files_round_trip(spark):
    ranked = spark.createDataFrame(
        [(1, 1, "a", 0.5), (0, 2, "c", 0.1234567890123456789), (0, 1, "b", 0.25)],
        "topic_id int, rank int, term string, weight double")
    base = tempfile.mkdtemp()
    rp.write_topics_csv(ranked, os.path.join(base, "csv"))
    files = [f for f in os.listdir(os.path.join(base, "csv")) if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(os.path.join(base, "csv", files[0])).read().splitlines()
    assert lines[0] == "topic_id,rank,term,weight" and lines[1].startswith("0,1,b")
    back = sorted(tuple(r) for r in rp.read_topics_csv(spark, os.path.join(base, "csv")).collect())
    assert back == sorted(tuple(r) for r in ranked.collect())
    rp.write_topics_json(ranked, {"timestamp": None, "num_topics": 2}, os.path.join(base, "j"))
    back = sorted(tuple(r) for r in rp.read_topics_json(spark, os.path.join(base, "j")).collect())
    assert back == sorted(tuple(r) for r in ranked.collect())


def test_settings_rules_in_order(spark):
    from topicloom import config as cf
    base = dict(num_topics=20, max_iterations=25, terms_per_topic=15, min_text_length=100,
                max_text_length=50000, min_df=5, max_df=0.85, subsampling_rate=0.05,
                vocab_size=25000, min_tokens=15)
    cases = [({}, None), ({"num_topics": 1, "max_iterations": 0}, "num_topics"),
             ({"max_iterations": 0}, "max_iterations"), ({"terms_per_topic": 0}, "terms_per_topic"),
             ({"min_text_length": 500, "max_text_length": 400}, "text_length"),
             ({"min_df": 0}, "min_df"), ({"max_df": 1.5}, "max_df"), ({"max_df": None}, None),
             ({"subsampling_rate": 1.2}, "subsampling_rate"), ({"vocab_size": 0}, "vocab_size"),
             ({"vocab_size": None}, None), ({"min_tokens": -1}, "min_tokens")]
    rows = [dict(base, run_id=i, **over) for i, (over, _) in enumerate(cases)]
    schema = ("run_id long, num_topics int, max_iterations int, terms_per_topic int, "
              "min_text_length int, max_text_length int, min_df int, max_df double, "
              "subsampling_rate double, vocab_size int, min_tokens int")
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    got = {r.run_id: r.reason for r in df.select("run_id", cf.rejection_reason().alias(
        "reason")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
    for i, (over, want) in enumerate(cases):
        kw = {k: v for k, v in dict(base, **over).items()}
        assert cf.first_failed_rule(cf.RunConfig(**kw)) == want


def test_corpus_prepare_writes_table_and_counts(spark):
    import glob
    import json

    from table_checks import sf_dir
    from topicloom.plans import feature_jobs, text_jobs

    data = sf_dir("sf0.01")
    out = feature_jobs.corpus_prepare(spark, data)
    kept = out.count()
    paths = out.inputFiles()
    folder = os.path.dirname(paths[0].replace("file://", ""))
    report = "".join(open(f).read() for f in glob.glob(f"{folder}-report/part-*.json"))
    rec = json.loads(report)
    ret = text_jobs.retention_report(spark, data).first()
    assert (rec["total"], rec["kept"], rec["dropped"]) == (ret.total, ret.kept, ret.dropped)
    assert rec["kept_after_tokens"] == kept
