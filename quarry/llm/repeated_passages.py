"""Remove passages that occur earlier in the corpus, word by word.

Comparing every window of words would shuffle a hash per word. Instead, anchors (shorter
windows) are hashed only at positions that belong to a difference cover modulo a period:
for any two positions there is a shift below the period that takes both into the cover. So
two equal windows always share an anchor at the same place, and only windows around an
anchor that occurs twice are extended to full length and compared.

Tasks combine equal hashes before the shuffle. A passage that a third of all documents
share therefore meets in one task as one row per combined chunk, not per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Words, Workspace, documents, map_arrays, map_partition_arrays

#: Every difference modulo 13 is a difference of two of these positions.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Hashes combined at a time within a task.
CHUNK = 1 << 21


def anchors(parts: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text that has at least one full window."""
    size = window - PERIOD + 1
    at = np.arange(max(0, parts.count - size + 1) if parts.count >= window else 0)
    at = at[np.isin(at % PERIOD, COVER)]
    return at, parts.hashes(size)[at] if len(at) else np.empty(0, np.uint64)


def chunked(rows: Iterator[tuple[np.ndarray, ...]], combine: Callable[..., dict]) -> Iterator[pa.RecordBatch]:
    """Gather the arrays of successive documents and combine them ``CHUNK`` entries at a time."""
    held, size = [], 0
    for arrays in rows:
        held.append(arrays)
        size += len(arrays[0])
        if size >= CHUNK:
            yield pa.RecordBatch.from_pydict(combine(*map(np.concatenate, zip(*held))))
            held, size = [], 0
    if size:
        yield pa.RecordBatch.from_pydict(combine(*map(np.concatenate, zip(*held))))


def groups(*keys: np.ndarray) -> np.ndarray:
    """Number of the group of equal keys that each entry of sorted arrays belongs to."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def combine_anchors(hashes: np.ndarray, ids: np.ndarray) -> dict:
    """One row to compare for each hash, and a row of its own for each anchor already seen twice."""
    order = np.argsort(hashes)
    hashes, ids = hashes[order].view(np.int64), ids[order]
    group = groups(hashes)
    first = np.concatenate(([True], group[1:] != group[:-1]))
    twice = np.bincount(group)[group] > 1
    return {
        "hash": np.concatenate((hashes[first], hashes[twice])),
        "id": np.concatenate((ids[first], ids[twice])),
        "known": np.repeat([False, True], [np.count_nonzero(first), np.count_nonzero(twice)]),
    }


def repeated_anchors(hashes: np.ndarray, ids: np.ndarray, known: np.ndarray) -> dict:
    order = np.argsort(hashes[~known])
    open_hashes, open_ids = hashes[~known][order], ids[~known][order]
    group = groups(open_hashes) if len(order) else np.empty(0, np.int64)
    twice = np.bincount(group)[group] > 1
    return {"id": np.concatenate((ids[known], open_ids[twice])), "hash": np.concatenate((hashes[known], open_hashes[twice]))}


def later_windows(hashes: np.ndarray, tails: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by content and place; which windows come first, and which have an equal one before them.

    A tail holds 32 more bits of the window's hash above the 32 bits of its position.
    """
    extra, position = tails >> 32, tails & 0xFFFFFFFF
    order = np.lexsort((position, ids, extra, hashes))
    hashes, extra, position, ids = hashes[order], extra[order], position[order], ids[order]
    group = groups(hashes, extra) if len(order) else np.empty(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))[: len(order)])
    later = (ids != ids[first][group]) | (position != position[first][group])
    return order, first, later


def combine_windows(hashes: np.ndarray, tails: np.ndarray, ids: np.ndarray) -> dict:
    """One row to compare for each distinct window, and one for each window known to be a repeat."""
    order, first, later = later_windows(hashes, tails, ids)
    at = np.concatenate((order[first], order[later]))
    known = np.repeat([False, True], [len(first), np.count_nonzero(later)])
    return {"hash": hashes[at], "tail": tails[at], "id": ids[at], "known": known}


def repeated_windows(hashes: np.ndarray, tails: np.ndarray, ids: np.ndarray, known: np.ndarray) -> dict:
    new_tails, new_ids = tails[~known], ids[~known]
    order, _, later = later_windows(hashes[~known], new_tails, new_ids)
    starts = np.concatenate((tails[known], new_tails[order[later]])) & 0xFFFFFFFF
    return {"id": np.concatenate((ids[known], new_ids[order[later]])), "start": starts.astype(np.int32)}


def covered(marks: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie within ``length`` places from one of ``marks``."""
    steps = np.bincount(marks, minlength=total + 1)[: total + 1] - np.bincount(
        np.minimum(marks + length, total), minlength=total + 1
    )
    return np.cumsum(steps)[:total] > 0


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Return ``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` of every row.

    Every run of ``window`` words is compared with all runs that start earlier: in a document
    with a smaller id, or further up in the same one. Words covered by a run that repeats an
    earlier one are removed; the others are joined by single blanks. Runs are judged on the
    input, not on what is left of it. Ids are integers, and ``window`` exceeds the period.

    A null text has no words. A row without an id is neither compared nor changed. Rows
    repeated with the same id stand at the same place, so neither repeats the other.
    """
    if window <= PERIOD:
        raise ValueError(f"a window has more than {PERIOD} words")
    work = Workspace(docs.sparkSession, "repeated-passages")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    found = anchors(Words(text.encode()), window)[1]
                    yield found, np.full(len(found), doc, np.int64)

        return chunked(each(), combine_anchors)

    place = F.when(F.col("known"), F.col("id")).otherwise(F.col("hash"))
    seen = texts.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(anchor_rows, "hash long, id long, known boolean")
    seen = map_partition_arrays(seen.repartition(place), repeated_anchors, "id long, hash long")
    seen = work.store(seen.groupBy("id").agg(F.collect_set("hash").alias("anchors")), "anchors")
    work.release_shuffles()

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for batch in batches:
                for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    parts = Words(text.encode())
                    at, hashes = anchors(parts, window)
                    at = at[np.isin(hashes.view(np.int64), found.values.to_numpy())]
                    starts, ends = parts.windows(window)
                    near = np.flatnonzero(covered(np.maximum(at - PERIOD + 1, 0), PERIOD, len(starts) + PERIOD)[: len(starts)])
                    spans, digest = zip(starts[near].tolist(), ends[near].tolist()), xxhash.xxh3_128_digest
                    digests = np.frombuffer(b"".join([digest(parts.text[s:e]) for s, e in spans]), np.int64).reshape(-1, 2)
                    yield digests[:, 0], digests[:, 1] << 32 | near, np.full(len(near), doc, np.int64)

        return chunked(each(), combine_windows)

    near = texts.join(seen, "id").mapInArrow(window_rows, "hash long, tail long, id long, known boolean")
    repeats = map_partition_arrays(near.repartition(place), repeated_windows, "id long, start int")
    repeats = work.store(repeats.groupBy("id").agg(F.collect_list("start").alias("starts")), "repeats")
    work.release_shuffles()

    def without_repeats(batch: pa.RecordBatch) -> dict:
        n_words, n_removed, kept = [], [], []
        for text, starts in zip(batch.column(1).to_pylist(), batch.column(2)):
            words = (text or "").encode().split()
            gone = covered(starts.values.to_numpy(), window, len(words)) if starts.is_valid else np.zeros(len(words), bool)
            n_words.append(len(words))
            n_removed.append(int(np.count_nonzero(gone)))
            kept.append(b" ".join(compress(words, ~gone)).decode())
        return {"id": batch.column(0), "n_words": n_words, "n_removed": n_removed, "kept_text": pa.array(kept, pa.string())}

    rows = map_arrays(texts.join(repeats, "id", "left"), without_repeats, "id long, n_words long, n_removed long, kept_text string")
    return rows.select(F.col("id").cast(id_type).alias(id_col), "n_words", "n_removed", "kept_text")


def first_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document without repeated passages."""
    kept = remove_repeated_passages(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
