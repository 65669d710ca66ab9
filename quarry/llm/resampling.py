"""Draw the documents of a corpus that look most like a target text, by importance resampling.

Texts are compared by hashed runs of one to three words. A run counts for a document as much
as it is more common in the target than in the corpus, and a random term for each document
turns the choice of the highest scores into a draw in proportion to these weights.

No run is ever built or hashed as text. One scan of a document stores the CRC-32 of the text
up to every border of a word. The CRC of a run follows from the two at its ends: what comes
before the run adds a known multiple in the arithmetic of CRCs, and an exclusive or removes it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Workspace, documents, map_arrays
from quarry.operators.numbering import global_row_number
from quarry.sources.sinks import remove_own
from quarry.sources.tables import load

#: Longest run of words, and buckets that runs are counted in.
LONGEST, BUCKETS = 3, 10_000
#: Bytes scanned at a time, which bounds the memory of a very long text.
SCAN_BLOCK = 1 << 20
#: Words consist of a-z, 0-9 and all characters beyond ASCII; A-Z are lower-cased and any other byte separates.
NORMALISED = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def shifted(operator: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply an operator, one table for each of the four bytes of a CRC, to many CRCs."""
    return (
        operator[0][crc & 255] ^ operator[1][crc >> np.uint32(8) & 255] ^ operator[2][crc >> np.uint32(16) & 255] ^ operator[3][crc >> np.uint32(24)]
    )


def zero_byte() -> np.ndarray:
    """What one more zero byte does to a CRC, which is linear over GF(2)."""
    each = np.arange(256, dtype=np.uint32)
    operator = np.stack([each << np.uint32(8 * i) for i in range(4)])
    for _ in range(8):
        operator = operator >> np.uint32(1) ^ np.where(operator & 1, np.uint32(0xEDB88320), np.uint32(0))
    return operator


#: Operators of 1, 2, 4, ... zero bytes, for texts of up to 2^40 bytes.
DOUBLED = [zero_byte()]
for _ in range(40):
    DOUBLED.append(shifted(DOUBLED[-1], DOUBLED[-1]))
#: Operators of 0 to 255 zero bytes, which cover nearly every run at once.
SHORT = np.empty((256, 4, 256), np.uint32)
SHORT[0] = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])
for _size in range(1, 256):
    SHORT[_size] = shifted(DOUBLED[0], SHORT[_size - 1])


def followed_by(crc: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The part that a text with this CRC has in the CRC of itself and ``sizes`` further bytes."""
    low = sizes & 255
    out = SHORT[low, 0, crc & 255]
    for i in range(1, 4):
        out ^= SHORT[low, i, crc >> np.uint32(8 * i) & 255]
    for bit in range(8, int(sizes.max(initial=0)).bit_length()):
        long = np.flatnonzero(sizes >> bit & 1)
        out[long] = shifted(DOUBLED[bit], out[long])
    return out


def run_crcs(text: str) -> Iterator[np.ndarray]:
    """CRC-32 of every run of 1 to ``LONGEST`` words of a text, the words of a run joined by one blank."""
    data = text.encode().translate(NORMALISED)
    crc, at, lo = 0, 0, 0
    begun, begins = np.empty(0, np.uint32), np.empty(0, np.int64)  # CRC and size of all text before the latest words
    while lo < len(data):
        hi = data.find(b" ", lo + SCAN_BLOCK)
        words = data[lo : hi if hi >= 0 else len(data)].split()
        lo = hi if hi >= 0 else len(data)
        before, after = [], []
        for word in words:
            crc = zlib.crc32(b" ", crc)
            before.append(crc)
            crc = zlib.crc32(word, crc)
            after.append(crc)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = at + np.cumsum(sizes + 1)
        at = int(ends[-1]) if len(ends) else at
        begun, begins = np.concatenate((begun, np.array(before, np.uint32))), np.concatenate((begins, ends - sizes))
        after = np.array(after, np.uint32)
        for more in range(LONGEST):
            # The runs that end in this block and start ``more`` words before their last one.
            first = len(begun) - len(after) - more
            skip = max(0, -first)
            start = slice(max(first, 0), len(begun) - more)
            yield after[skip:] ^ followed_by(begun[start], ends[skip:] - begins[start])
        begun, begins = begun[1 - LONGEST :], begins[1 - LONGEST :]


def with_runs(texts: DataFrame, text_col: str, kept: dict[str, str]) -> DataFrame:
    """The columns of ``kept`` (new name to old), ``n_words``, and ``runs``: the bucket of each run as 16-bit integers."""

    def scan(batch: pa.RecordBatch) -> dict:
        runs = [[crcs % BUCKETS for crcs in run_crcs(text or "")] for text in batch.column("_text").to_pylist()]
        words = [sum(map(len, blocks[::LONGEST])) for blocks in runs]
        packed = [np.concatenate(blocks).astype("<u2").tobytes() if blocks else b"" for blocks in runs]
        return {name: batch.column(name) for name in kept} | {"n_words": pa.array(words, pa.int64()), "runs": pa.array(packed, pa.binary())}

    rows = texts.select(*[F.col(old).alias(new) for new, old in kept.items()], F.col(text_col).alias("_text"))
    schema = [f"`{new}` {texts.schema[old].dataType.simpleString()}" for new, old in kept.items()]
    return map_arrays(rows, scan, ", ".join([*schema, "n_words long", "runs binary"]))


def bucket_counts(rows: DataFrame) -> np.ndarray:
    """Number of runs in each bucket over all rows; every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for runs in batch.column("runs"):
                counts += np.bincount(np.frombuffer(runs.as_buffer(), "<u2"), minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(held, pa.int64()), "n": pa.array(counts[held])})

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket is more likely in the target than in the corpus, rounded down."""
    target, corpus = target.astype(float), corpus.astype(float)
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def random_term(id_: Column, seed: int) -> Column:
    """A Gumbel variable in thousandths, fixed by the seed and the id: the highest sums with it are a draw by weight."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` counts from 1 in order of falling score, ties by id, for the drawn documents and is
    null for all others: ``percent`` of the documents with at least ``min_words`` words are drawn.
    The columns named in ``carried`` follow unchanged, such as the text of a document.

    ``target`` holds texts under the same column name. A null or empty text has no runs and
    weighs 0. Repeated rows get one score and successive ranks, in any order; rows without an id
    share one random term and come first among equal scores.
    """
    work = Workspace(docs.sparkSession, "resampled")
    kept = {"_id": id_col} | {f"_kept{i}": name for i, name in enumerate(carried)}
    rows = work.store(with_runs(docs, text_col, kept), "runs")
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(with_runs(target, text_col, {})), bucket_counts(rows)))

    def weigh(batch: pa.RecordBatch) -> dict:
        runs = [np.frombuffer(x.as_buffer(), "<u2") for x in batch.column("runs")]
        sums = {"n_features": [len(x) for x in runs], "weight": [int(gain.value[x].sum()) for x in runs]}
        return {n: batch.column(n) for n in [*kept, "n_words"]} | {n: pa.array(x, pa.int64()) for n, x in sums.items()}

    types = ", ".join(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in [*kept, "n_words"])
    scored = map_arrays(rows, weigh, f"{types}, n_features long, weight long")
    scored = scored.withColumn("score", F.col("weight") + random_term(F.col("_id"), seed))
    scored = scored.withColumn("_order", F.struct(F.col("n_words") < min_words, -F.col("score"), F.col("_id")))
    ordered = f"{work.root}/ordered"
    numbered = global_row_number(scored, "_order", ordered, "rank")
    drawn = rows.where(F.col("n_words") >= min_words).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    names = [F.col(new).alias(old) for new, old in kept.items()]
    result = work.finish(numbered.select(names[0], "n_features", "weight", "score", rank, *names[1:]))
    remove_own(docs.sparkSession, ordered)
    return result


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by its likeness to the benchmark texts, and draw one in twenty."""
    return resample(documents(spark, tables_dir), load(spark, tables_dir, "benchmark"))
