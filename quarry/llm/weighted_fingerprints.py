"""Fingerprint texts by consistent weighted sampling of their word shingles.

Every shingle of a text has a weight, the number of times it occurs. Each of the samples
draws one shingle: random gamma values, fixed by the shingle and the sample alone, give
every shingle a level that falls with its weight, and the lowest level wins. Two texts draw
the same sample with a probability equal to their generalised Jaccard similarity, the sum
of smaller weights over the sum of larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarry.llm.common import Words, documents, mix

SHINGLE_WORDS, SAMPLES = 5, 64
#: Random values are drawn once into tables; parts of a shingle's hash pick its row in each.
TABLE_BITS = 12
#: Shingles sampled at a time, so that the work stays in the processor's cache.
SHINGLE_BLOCK = 1 << 10


class WeightedSampler:
    """Draws signatures of ``samples`` 16-bit values."""

    def __init__(self, words: int = SHINGLE_WORDS, samples: int = SAMPLES, seed: int = 11):
        self.words, self.samples, self.seed = words, samples, seed
        random, shape = np.random.default_rng(seed), (1 << TABLE_BITS, samples)
        self.scale = random.gamma(2, 1, shape).astype(np.float32)
        self.log_level = np.log(random.gamma(2, 1, shape)).astype(np.float32)
        self.shift = random.random(shape, np.float32)

    def __reduce__(self):
        return WeightedSampler, (self.words, self.samples, self.seed)

    def signature(self, text: str) -> np.ndarray:
        """The drawn samples; a text without words has a signature of zeros."""
        parts = Words(text.encode())
        if not parts.count:
            return np.zeros(self.samples, np.uint16)
        shingles, weights = np.unique(parts.hashes(min(self.words, parts.count)), return_counts=True)
        log_weights = np.log(weights).astype(np.float32)
        low, drawn = np.full(self.samples, np.inf, np.float32), np.zeros(self.samples, np.uint64)
        columns, entry = np.arange(self.samples), np.uint64((1 << TABLE_BITS) - 1)
        for lo in range(0, len(shingles), SHINGLE_BLOCK):
            block = shingles[lo : lo + SHINGLE_BLOCK]
            scale, shift = self.scale[block & entry], self.shift[block >> np.uint64(TABLE_BITS) & entry]
            step = np.floor(log_weights[lo : lo + SHINGLE_BLOCK, None] / scale + shift)
            level = self.log_level[block >> np.uint64(2 * TABLE_BITS) & entry] - scale * (step - shift + 1)
            best = level.argmin(axis=0)
            lower = level[best, columns] < low
            low = np.where(lower, level[best, columns], low)
            drawn = np.where(lower, block[best] + step[best, columns].astype(np.uint64), drawn)
        return (mix(drawn) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples, an estimate of the generalised Jaccard similarity."""
    return float(np.mean(a == b))


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Sort documents by id within buckets of successive ids, each ended by the first document of the next bucket.

    The result has ``bucket``, ``ahead`` (true for the document that ends a bucket), ``id``
    and ``text``. After the last bucket comes the first. Each text is shuffled once; only the
    bounds, one per bucket, pass through the driver.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    rows = docs.select(place.alias("place"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    marks = rows.approxQuantile("place", [i / buckets for i in range(1, buckets)], 0.1 / buckets)
    bounds = F.array(*(F.lit(int(mark)) for mark in sorted(set(marks)))).cast("array<long>")
    rows = rows.withColumn("bucket", F.size(F.filter(bounds, lambda bound: bound <= F.col("place"))))
    firsts = sorted(rows.groupBy("bucket").agg(F.min("place")).collect())
    ends = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    rows = rows.join(F.broadcast(spark.createDataFrame(ends, "place long, previous int")), "place", "left")
    own = F.struct(F.col("bucket"), F.lit(False).alias("ahead"))
    end = F.struct(F.col("previous").alias("bucket"), F.lit(True).alias("ahead"))
    places = F.when(F.col("previous").isNull(), F.array(own)).otherwise(F.array(own, end))
    rows = rows.select(F.inline(places), "place", "id", "text").repartition(buckets, "bucket")
    return rows.sortWithinPartitions("bucket", "ahead", "place", "text").select("bucket", "ahead", "id", "text")


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, and the same document with its end overwritten by the next one.

    The last quarter of the characters is replaced by as many from the start of the next
    document in order of ids; the first follows the last. Returns ``id_col``, ``n_chars``,
    ``edited_text``, ``fingerprint`` and ``edited_fingerprint`` (hex digits), and the likeness
    of the fingerprint to that of the edited text (``near_edited``) and of the next document
    (``near_next``).

    A null text is empty. Rows without an id come first; rows with equal ids are ordered by
    their texts. Equal texts have equal fingerprints, and so do all texts without words.
    """
    sampler = docs.sparkSession.sparkContext.broadcast(WeightedSampler())
    schema = pa.schema(
        [("id", pa.int64()), ("n_chars", pa.int64()), ("edited_text", pa.string()), ("fingerprint", pa.string())]
        + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature, held = sampler.value.signature, None
        for batch in batches:
            out = []
            for bucket, ahead, doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                if ahead and held is None:
                    continue  # more rows with the id that ends the bucket
                current = signature(text)
                if held is not None:
                    before, own, own_text = held
                    cut = len(own_text) // 4
                    edited_text = own_text[: len(own_text) - cut] + text[:cut]
                    edited = signature(edited_text)
                    prints = own.astype(">u2").tobytes().hex(), edited.astype(">u2").tobytes().hex()
                    out.append((before, len(own_text), edited_text, *prints, likeness(own, edited), likeness(own, current)))
                held = None if ahead else (doc, current, text)
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*out))), schema)

    rows = with_next_text(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    rows = rows.mapInArrow(compare, from_arrow_schema(schema))
    return rows.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)


def text_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how near they are."""
    rows = compare_with_next(documents(spark, tables_dir))
    return rows.withColumn("edited_sha256", F.sha2("edited_text", 256)).drop("edited_text")
