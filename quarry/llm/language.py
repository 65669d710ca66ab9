"""Tell the language of a text from the ranks of its most frequent letter groups.

A profile lists the most frequent groups of one to three letters of a language, in order.
A document gets a list of its own, and each of its groups counts how far out of place it is
in a profile; the profile with the smallest sum wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import documents, held_out, map_arrays, with_columns

#: Letter groups in a profile, and in a document's list.
PROFILE_SIZE = 400
UNKNOWN = "und"
#: Stands for the edge of a word within a group.
EDGE = 1
#: Distinct groups of one language gathered in a task before they are handed on.
GATHERED = 1 << 20


def letter_table() -> np.ndarray:
    """Each code point as itself if it is a letter, and as a word edge if not."""
    letters = (c if unicodedata.category(chr(c))[0] == "L" else EDGE for c in range(0x110000))
    return np.fromiter(letters, np.uint64, 0x110000)


def letter_groups(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups of one to three letters within words, as numbers of 21 bits a letter, and their counts.

    A word's edge is part of groups of two and three, so endings differ from beginnings.
    """
    codes = letters[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    edge = np.array([EDGE], np.uint64)
    codes = np.concatenate((edge, codes, edge))
    inside = codes != EDGE
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    keep[0] = True
    codes, inside = codes[keep], inside[keep]
    bits = np.uint64(21)
    pairs = codes[:-1] << bits | codes[1:]
    triples = pairs[:-1] << bits | codes[2:]
    return np.unique(np.concatenate((codes[inside], pairs, triples[inside[1:-1]])), return_counts=True)


def ranked(groups: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent groups, ties in order of their letters."""
    return groups[np.lexsort((groups, -counts))[:size]]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_SIZE) -> dict:
    """Count the letter groups of all rows that have a text and a language; return each language's list.

    Counts are summed in the tasks first. Only the lists, ``size`` groups for each language,
    come to the driver.
    """
    letters = docs.sparkSession.sparkContext.broadcast(letter_table())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def total(lang: str) -> pa.RecordBatch:
            groups, counts = (np.concatenate(x) for x in zip(*held.pop(lang)))
            distinct, place = np.unique(groups, return_inverse=True)
            sums = np.bincount(place, counts).astype(np.int64)
            return pa.RecordBatch.from_pydict({"lang": [lang] * len(distinct), "letters": distinct.view(np.int64), "n": sums})

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(lang, []).append(letter_groups(text, letters.value))
                if len(held[lang]) % 1024 == 0 and sum(len(g) for g, _ in held[lang]) > GATHERED:
                    yield total(lang)
        for lang in list(held):
            yield total(lang)

    known = docs.select(lang_col, text_col).where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = known.mapInArrow(count, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters"))
    profiles: dict[str, list] = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.letters)
    return profiles


class Profiles:
    """The rank lists of all languages, side by side."""

    def __init__(self, profiles: dict[str, list], size: int = PROFILE_SIZE):
        self.langs, self.size, self.letters = sorted(profiles), size, letter_table()
        self.groups = np.unique(np.array([g for lang in self.langs for g in profiles[lang]], np.uint64))
        self.ranks = np.full((len(self.langs), len(self.groups)), size)
        for i, lang in enumerate(self.langs):
            self.ranks[i, np.searchsorted(self.groups, np.array(profiles[lang], np.uint64))] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 less its distance as a share of the largest possible."""
        groups, counts = letter_groups(text or "", self.letters)
        if not len(groups) or groups[-1] < 1 << 42 or not self.langs:
            return UNKNOWN, 0.0
        groups = ranked(groups, counts, self.size)
        at = np.minimum(np.searchsorted(self.groups, groups), len(self.groups) - 1)
        known = self.groups[at] == groups
        apart = np.where(known, np.abs(self.ranks[:, at] - np.arange(len(groups))), self.size).sum(axis=1)
        best = int(apart.argmin())
        return self.langs[best], float(1 - apart[best] / (self.size * len(groups)))


def predict_languages(docs: DataFrame, profiles: dict, text_col: str = "text") -> DataFrame:
    """Return ``docs`` with ``lang_pred`` and ``score`` (0 to 1, from the distance to the profile).

    A null text and a text without letters get ``und`` and score 0, as does every text if
    there are no profiles. If two languages are equally near, the first by name wins. Input
    columns with the names of the two new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    model = docs.sparkSession.sparkContext.broadcast(Profiles(profiles))

    def per_batch(batch: pa.RecordBatch) -> dict:
        langs, scores = zip(*map(model.value.predict, batch.column(text_col).to_pylist()))
        return dict(zip(batch.schema.names, batch.columns)) | {"lang_pred": pa.array(langs), "score": pa.array(scores)}

    return map_arrays(docs, per_batch, with_columns(docs, {"lang_pred": "string", "score": "double"}))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = documents(spark, tables_dir)
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    predicted = predict_languages(docs.select("doc_id", "text"), profiles)
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
