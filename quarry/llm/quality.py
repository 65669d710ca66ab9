"""Score text quality with a classifier learned from good examples and unlabelled text.

Only some documents are known to be good; web text without a label is a mix of good and
bad. If the share of good text in that mix is known, the error on bad text can be estimated
as the error on all unlabelled text less the good share's part. That estimate is kept from
falling below zero, where the model would only learn the examples by heart.

Words are reduced to shapes (letters, capitals, digits and signs in order), and words that
repeat the one before are counted, so the model learns how a text is written and not what
it is about.
"""

from __future__ import annotations

import re
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents, held_out, map_arrays, with_columns
from quarry.sources.tables import load

#: Columns that word shapes are hashed to.
FEATURES = 1 << 12
#: Most examples, of each of the two kinds, that the model is fitted on.
MAX_EXAMPLES = 20_000
STEPS, RATE, DECAY = 400, 0.05, 1e-4
#: Bytes of UTF-8 text as x (letter), X (capital) or 0 (digit); white space and signs stay.
SHAPES = bytes(
    ord("X") if 65 <= b <= 90 else ord("x") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b for b in range(256)
)
RUNS = re.compile(rb"([xX0])\1+")


def shape_shares(text: str | None) -> tuple[list[int], list[float]]:
    """Hashed columns of a text's word shapes and the square root of each one's share of the words."""
    raw = (text or "").encode()
    words, spelled = RUNS.sub(rb"\1", raw.translate(SHAPES)).split(), raw.split()
    shapes = Counter(words)
    shapes[b"repeated"] = sum(map(eq, spelled, spelled[1:]))
    columns: Counter = Counter()
    for shape, n in shapes.items():
        if n:
            columns[xxhash.xxh32_intdigest(shape) % FEATURES] += n
    return list(columns), [(n / len(words)) ** 0.5 for n in columns.values()]


class Examples:
    """Word shape shares of a bounded sample of texts: one entry per text and shape."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, most: int):
        """Take at most about ``most`` rows of ``docs``, chosen by a hash of the id."""
        share = min(1.0, most / max(docs.count(), 1))
        chosen = F.pmod(F.xxhash64(id_col, F.lit("example")), F.lit(1 << 30)) < int((1 << 30) * share)

        def per_batch(batch: pa.RecordBatch) -> dict:
            columns, shares = zip(*map(shape_shares, batch.column(0).to_pylist()))
            return {"columns": pa.array(columns, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float64()))}

        rows = map_arrays(docs.where(chosen).select(text_col), per_batch, "columns array<int>, shares array<double>").toArrow()
        columns, shares = (rows[name].combine_chunks() for name in ("columns", "shares"))
        self.count = len(rows)
        self.texts = np.repeat(np.arange(self.count), columns.value_lengths().to_numpy())
        self.columns, self.shares = columns.flatten().to_numpy(), shares.flatten().to_numpy()

    def scores(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, w[self.columns] * self.shares, self.count) + w[-1]

    def slope(self, of_scores: np.ndarray) -> np.ndarray:
        """Mean slope of the weights, given the slope of each text's score."""
        weights = np.bincount(self.columns, of_scores[self.texts] * self.shares, FEATURES + 1)
        weights[-1] = of_scores.sum()
        return weights / self.count


def fit(good: Examples, unlabelled: Examples, prior: float) -> np.ndarray:
    """Weights (the last is the constant) with the least non-negative risk under the logistic loss.

    ``prior`` is the share of good text among the unlabelled.
    """
    w, mean, square = np.zeros((3, FEATURES + 1))
    for step in range(1, STEPS + 1):
        on_good, on_unlabelled = good.scores(w), unlabelled.scores(w)
        good_up, unlabelled_up = 1 / (1 + np.exp(-on_good)), 1 / (1 + np.exp(-on_unlabelled))
        # Loss of calling text bad: on the unlabelled, less what the good text among it adds.
        bad_risk = np.logaddexp(0, on_unlabelled).mean() - prior * np.logaddexp(0, on_good).mean()
        bad_slope = unlabelled.slope(unlabelled_up) - prior * good.slope(good_up)
        slope = bad_slope - prior * good.slope(1 - good_up) if bad_risk >= 0 else -bad_slope
        slope += DECAY * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_examples: int = MAX_EXAMPLES
) -> np.ndarray:
    """Fit the classifier on the texts whose label ``quality`` is 1 and on those without a label.

    The share of good text is estimated from the labels, over all labelled rows. At most
    about ``max_examples`` texts of each kind are used, chosen by a hash of their ids. If every
    text has a label, all of them together serve as the unlabelled mix. Without good texts,
    every text scores the estimated share (0.5 if there are no labels either).
    """
    labelled = docs.join(labels.select(id_col, "quality").where("quality IS NOT NULL").distinct(), id_col, "left")
    prior = labelled.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    prior = min(max(0.5 if prior is None else prior, 0.01), 0.99)
    good = Examples(labelled.where("quality = 1"), id_col, text_col, max_examples)
    unlabelled = labelled.where("quality IS NULL")
    unlabelled = Examples(docs if unlabelled.isEmpty() else unlabelled, id_col, text_col, max_examples)
    if not good.count or not unlabelled.count:
        return np.append(np.zeros(FEATURES), np.log(prior / (1 - prior)))
    return fit(good, unlabelled, prior)


def score_quality(docs: DataFrame, model: np.ndarray, text_col: str = "text") -> DataFrame:
    """Return ``docs`` with ``score``, from 0 (bad) to 1 (good).

    A null text and one without words get the score of the model's constant. An input
    column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    weights = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batch: pa.RecordBatch) -> dict:
        w, scores = weights.value, []
        for text in batch.column(text_col).to_pylist():
            columns, shares = shape_shares(text)
            scores.append(1 / (1 + np.exp(-(w[-1] + np.dot(w[columns], shares) if columns else w[-1]))))
        return dict(zip(batch.schema.names, batch.columns)) | {"score": pa.array(scores, pa.float64())}

    return map_arrays(docs, per_batch, with_columns(docs, {"score": "double"}))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = learn_quality(docs.where(~held_out(F.col("doc_id"))), load(spark, tables_dir, "labels"))
    scored = score_quality(docs, model)
    good = (F.col("score") >= 0.7).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", good.alias("predicted"))
