"""Turn a table of raw documents into training tokens, one stored stage after another.

Each stage takes the rows its predecessor kept, with the columns of ``documents``, and is
written as Parquet before the next one starts. A lost executor therefore repeats only its
own stage. Columns that a stage does not need pass through it unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Workspace, documents, stored_inside
from quarry.llm.language import learn_profiles, predict_languages
from quarry.llm.line_dedup import dedup_lines
from quarry.llm.mixing import mix_sources
from quarry.llm.simhash import near_duplicates
from quarry.llm.tokens import encode_texts, multilingual_ranks

#: A text scores 0 if none of its letter groups is common in any language, and above 0.45 in nearly every text of a known one.
LEAST_LANGUAGE_SCORE = 0.3


def apart(docs: DataFrame, *more) -> DataFrame:
    """Put ``in_`` before the names of all columns, so that those of an operator can't clash with them."""
    return docs.select(*[F.col(f"`{name}`").alias(f"in_{name}") for name in docs.columns], *more)


def together(rows: DataFrame, docs: DataFrame, **new) -> DataFrame:
    """Undo ``apart``: the columns of ``docs``, some with new values."""
    return rows.select(*[new.get(name, F.col(f"`in_{name}`")).alias(name) for name in docs.columns])


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` apart, and ``row``, which names a row by its file and its place there.

    It stays the same however often and by however many tasks the files are read. Rows that do
    not come from files are stored first.
    """
    key = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")).alias("row")
    try:
        return apart(docs, key)
    except AnalysisException:
        return apart(Workspace(spark, "rows").store(docs, "rows"), key)


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike all languages, and name the language of those that lack it.

    Profiles are learned from the documents that name their language. A null text, one without
    letters, and one in a script or language that no document names are dropped. If no document
    names its language, there is nothing to compare with, and every text that has a letter stays.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = predict_languages(apart(docs), profiles, "in_text").where(F.col("score") >= LEAST_LANGUAGE_SCORE)
    return together(predicted, docs, lang=F.coalesce("in_lang", "lang_pred"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that at least five documents share from all but one of them.

    Every row stays, with an empty text if it was null or lost all lines; ``n_chars`` follows the
    text. Rows without an id keep all lines.
    """
    rows = dedup_lines(apart(docs), "in_doc_id", "in_text")
    return together(rows, docs, n_chars=F.char_length("in_text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Repeated rows are near duplicates, and so are all texts without a word.
    """
    rows = with_row_key(spark, docs)
    place = F.struct(F.col("in_doc_id").isNull().alias("unnamed"), "in_doc_id", "row")
    groups = near_duplicates(rows.select(place.alias("place"), F.col("in_text").alias("text")), id_col="place", words=3)
    others = groups.where("place.row != component_id.row").select("place.row")
    return together(rows.join(others, "row", "left_anti"), docs)


def with_mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.

    Repeated rows are decided one by one. Rows without a source form a source of their own.
    """
    rows = with_row_key(spark, docs)
    sizes = rows.select(F.col("in_doc_id").alias("doc_id"), F.col("in_text").alias("text"), F.col("in_source").alias("source"), F.col("row").alias("key"))
    copies = mix_sources(sizes, carried=["key"]).where("copies > 0").select(F.col("key").alias("row"), "copies")
    repeated = rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return together(repeated, docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, a null one like an empty one; ``round_trip`` says whether its tokens decode to the same text."""
    decoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), multilingual_ranks(), decode=True)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", "token_positions", same.alias("round_trip"))


STAGES = [
    ("language", with_known_language),
    ("lines", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("mix", with_mixed_sources),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the stored tokens, the only table left after the run."""
    work = Workspace(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        with stored_inside() as opened:
            docs = work.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        for inner in opened:
            inner.remove(*inner.names)
        work.remove(*work.names[:-1])
        work.release_shuffles()
    return docs
