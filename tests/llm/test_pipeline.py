"""The corpus pipeline keeps clean documents and turns them into tokens that decode to their text."""

import os
from collections import Counter

import corpus_pipeline
from quarry.llm.mixing import mix_sources
from quarry.session import work_root
from tests.llm.rows import documents, texts


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    docs = documents(spark).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows, counts = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == docs.columns
        counts[name] = rows.count()
    kept = {r.doc_id: r for r in rows.collect()}
    letters = sum(any(c.isalpha() for c in text or "") for text in texts())
    assert counts["language"] == counts["lines"] == letters - 1  # the last text is in a script of its own
    assert len(texts()) - 1 not in kept
    assert 3 in kept and 4 not in kept  # two documents with one text
    assert all(r.n_chars == len(r.text) for r in kept.values())
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert tokens and all(r.round_trip for r in tokens)


def test_mix_takes_each_row_as_often_as_decided(spark):
    # Made-up documents: some without an id, and one row that occurs 30 times.
    rows = [(i if i % 3 else None, f"text{i} " * (1 + i % 7)) for i in range(120)] + [(500, "again and again")] * 30
    docs = documents(spark, [(i or 0, text) for i, text in rows]).selectExpr("nullif(doc_id, 0) doc_id", "text", "source")
    decided = Counter()
    for r in mix_sources(docs).collect():
        decided[r.doc_id] += r.copies
    got = Counter(r.doc_id for r in corpus_pipeline.with_mixed_sources(spark, docs, "").collect())
    assert got == +decided and got[None] and got[500]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # Made-up documents: repeated rows with the smallest id, copies without an id, and a group without any id.
    one, two = "the same words in all of these rows", "other words that nobody gave an id"
    docs = spark.createDataFrame([(1, one), (1, one), (None, one), (7, one), (None, two), (None, two)], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, one), (None, two)]


def test_texts_stay_if_no_document_names_its_language(spark):
    rows = [(1, "words", None), (2, "\u65e5\u672c", None), (3, None, None), (4, "42 !!", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.with_known_language(spark, docs, "").collect()} == {1, 2}


def test_languages_are_named_and_unknown_ones_dropped(spark):
    rows = [(i, f"the river and the old tree {i}", "en") for i in range(5)] + [(i, f"der Fluss und die alten Steine {i}", "de") for i in range(5, 9)]
    rows += [(10, "the tree and the river", None), (11, "\u65e5\u672c\u8a9e\u306e\u6587", None), (12, "42 !!", "en"), (13, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.with_known_language(spark, docs, "").collect()}
    assert kept == {i: "en" if i < 5 or i == 10 else "de" for i in [*range(9), 10]}


def test_only_the_result_stays_and_columns_may_have_any_name(spark, tmp_path):
    docs = documents(spark).selectExpr("doc_id", "text", "lang", "source", "n_chars", "'a' AS copies", "'b' AS score", "'c' AS n_lines", "'d' AS _row", "'e' AS row")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, rows, "").write.parquet(str(tmp_path / name))
        rows = spark.read.parquet(str(tmp_path / name))
        assert rows.columns == docs.columns
        assert [tuple(r) for r in rows.select("copies", "score", "n_lines", "_row", "row").distinct().collect()] == [tuple("abcde")], name
    folder = f"{work_root(spark)}/quarry".removeprefix("file:")
    before = {os.path.join(d, name) for d, names, _ in os.walk(folder) for name in names}
    result = corpus_pipeline.run(spark, str(tmp_path))
    left = {os.path.join(d, name) for d, names, _ in os.walk(folder) for name in names} - before
    tables = {path for path in left if os.path.exists(f"{path}/_SUCCESS")}
    assert len(tables) == 1 and result.inputFiles()[0].removeprefix("file://").startswith(tables.pop())
