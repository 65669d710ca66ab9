"""Operators on tables without rows, with repeated rows and with rows that lack an id."""

import pytest

from quarry.llm import chat, language, mixing, neighbours, quality, tokens, weighted_fingerprints
from quarry.llm.line_dedup import dedup_lines
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.llm.simhash import near_duplicates
from tests.llm.rows import documents, texts

ON_DOCUMENTS = {
    "lines": dedup_lines,
    "near duplicates": near_duplicates,
    "passages": remove_repeated_passages,
    "mix": mixing.mix_sources,
    "next": weighted_fingerprints.compare_with_next,
    "languages": lambda docs: language.predict_languages(docs, language.learn_profiles(docs)),
    "tokens": lambda docs: tokens.encode_texts(docs, tokens.multilingual_ranks()),
    "quality": lambda docs: quality.score_quality(docs, quality.learn_quality(docs, docs.selectExpr("doc_id", "1 AS quality"))),
}


@pytest.mark.parametrize("name", ON_DOCUMENTS)
def test_odd_tables(spark, name):
    apply = ON_DOCUMENTS[name]
    docs = documents(spark, list(enumerate(texts()))[-12:])
    assert apply(docs.limit(0)).count() == 0
    twice = docs.unionByName(docs).unionByName(docs.selectExpr("CAST(NULL AS LONG) AS doc_id", *docs.columns[1:]))
    assert apply(twice).count() == 36


def test_empty_vectors_and_conversations(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(vectors, vectors.vec_id % 20 == 0).count() == 0
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
