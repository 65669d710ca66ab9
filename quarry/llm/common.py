"""Helpers shared by the corpus operators: input tables, stored steps, words of a text."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_output_dir
from quarry.sources.sinks import remove_own, save_table
from quarry.sources.tables import load

#: A word is a run of bytes other than the blank and the control characters 0x09-0x0D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "documents")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that models are tested on and never learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


@contextmanager
def stored_inside() -> Iterator[list[Workspace]]:
    """List the workspaces that operators open within a ``with`` block, so that their tables can be removed after use."""
    Workspace.watched.append([])
    try:
        yield Workspace.watched[-1]
    finally:
        Workspace.watched.pop()


class Workspace:
    """Tables that one run of a job writes to the shared folder and reads again.

    A stored step cuts the lineage: after a lost executor, later steps read it again
    instead of repeating the work before it.
    """

    watched: list[list[Workspace]] = []

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_output_dir(spark, label)
        self.names: list[str] = []
        for opened in self.watched:
            opened.append(self)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        stored = save_table(df, f"{self.root}/{name}")
        self.names.append(name)
        return stored

    def remove(self, *names: str) -> None:
        for name in names:
            remove_own(self.spark, f"{self.root}/{name}")
            self.names.remove(name)

    def finish(self, df: DataFrame) -> DataFrame:
        """Store the result, remove every other table of the run, and return the stored rows."""
        steps = list(self.names)
        result = self.store(df, "result")
        self.remove(*steps)
        return result

    def release_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished steps.

        Spark frees them when the driver collects the objects that refer to them, which
        on a driver with a large heap can take longer than the whole job.
        """
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()


#: Rows of an Arrow batch worked on at a time: Spark sends thousands, which with long texts would fill a task's memory.
SLICE = 256


def map_arrays(df: DataFrame, per_slice: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``per_slice`` (some rows to column arrays) to all rows of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                yield pa.RecordBatch.from_pydict(per_slice(batch.slice(start, SLICE)))

    return df.mapInArrow(run, schema)


def with_columns(df: DataFrame, new: dict[str, str]) -> str:
    """The schema of ``df`` with more columns, as text."""
    old = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema.fields]
    return ", ".join([*old, *(f"{name} {kind}" for name, kind in new.items())])


def map_partition_arrays(df: DataFrame, per_partition: Callable[..., dict | None], schema: str) -> DataFrame:
    """Call ``per_partition`` with the NumPy columns of each whole partition of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if table:
            whole = pa.Table.from_batches(table)
            del table
            out = per_partition(*(np.asarray(c) for c in whole.columns))
            rows = pa.RecordBatch.from_pydict(out) if out else None
            for start in range(0, rows.num_rows if rows else 0, 1 << 20):
                yield rows.slice(start, 1 << 20)

    return df.mapInArrow(run, schema)


class Words:
    """The words of one text, joined by single blanks, with hashes of windows of words."""

    #: A random 64-bit value for each byte and an odd multiplier: hashes are sums of value * multiplier^position.
    VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, np.uint64)
    STEP = 0x9E3779B97F4A7C15
    INVERSE = pow(STEP, -1, 2**64)
    #: Windows hashed at a time, so that a very long text needs no more memory than a long one.
    BLOCK = 1 << 18

    def __init__(self, text: bytes):
        self.text = b" ".join(text.split())
        blanks = np.flatnonzero(np.frombuffer(self.text, np.uint8) == 32)
        self.count = len(blanks) + 1 if self.text else 0
        self.starts = np.concatenate(([0], blanks + 1))[: self.count]
        self.ends = np.concatenate((blanks, [len(self.text)]))[: self.count]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last byte position of every run of ``size`` words."""
        return self.starts[: max(0, self.count - size + 1)], self.ends[size - 1 :]

    def hashes(self, size: int) -> np.ndarray:
        """A 64-bit hash of every run of ``size`` words; equal runs have equal hashes in every text."""
        starts, ends = self.windows(size)
        out = np.empty(len(starts), np.uint64)
        for lo in range(0, len(starts), self.BLOCK):
            s, e = starts[lo : lo + self.BLOCK], ends[lo : lo + self.BLOCK]
            first = s[0]
            values = self.VALUES[np.frombuffer(self.text, np.uint8, e[-1] - first, first)]
            up, down = powers(len(values))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)))
            out[lo : lo + len(s)] = (sums[e - first] - sums[s - first]) * down[s - first]
        return mix(out)


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((Words.STEP, Words.INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a partition or a table entry."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
