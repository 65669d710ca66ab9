"""Drop lines that many documents share, such as menus, licence notes and cookie banners.

Lines are exploded and normalised, and a hash of each stands for its text from then on.
A hash found in enough documents marks boilerplate: its lines go everywhere except in the
document with the largest id. What is left of a document is put together again by line
position.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents, map_arrays, with_columns
from quarry.session import ensure_checkpoint_dir

SPACES = " \t\n\x0b\f\r"


def line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``id``, ``version``, ``pos`` and ``hash`` of every line whose key is long enough.

    ``version`` is a hash of the text and tells rows with one id apart. The key is the line without white space at its ends and with A-Z in lower case; its
    128-bit hash stands for it.
    """

    def per_slice(batch: pa.RecordBatch) -> dict:
        rows, positions, hashes = [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            for position, line in enumerate((text or "").split("\n")):
                bare = line.strip(SPACES)
                if len(bare) >= min_chars:
                    rows.append(row)
                    positions.append(position)
                    hashes.append(xxhash.xxh3_128_digest(bare.encode().lower()))
        held = pa.array(rows, pa.int64())
        return {"id": batch.column(0).take(held), "version": batch.column(2).take(held), "pos": pa.array(positions, pa.int32()), "hash": pa.array(hashes, pa.binary())}

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(id_col).isNotNull()).select(id_col, text_col, F.xxhash64(text_col))
    return map_arrays(texts, per_slice, f"id {kind}, version long, pos int, hash binary")


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``docs`` with repeated lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents is removed from all of them but the one with the largest id,
    which keeps all its copies. Other lines stay as they are.

    A null text counts as one empty line and becomes empty. A row without an id is
    returned whole and does not count towards any line. Rows with the same id count as one
    document, but each loses only lines of its own. Columns named ``n_lines`` or
    ``n_dropped`` in the input are replaced.
    """
    # Hashes are counted per (hash, document) before they are counted per hash, so a line
    # that every document holds is reduced before it meets in one task.
    keys = line_keys(docs, id_col, text_col, min_chars)
    shared = keys.groupBy("hash").agg(F.countDistinct("id").alias("n"), F.max("id").alias("keeper"))
    # Stored apart, the shared lines are broadcast if they are few; if not, the join can split the most common ones.
    ensure_checkpoint_dir(docs.sparkSession)
    shared = shared.where(F.col("n") >= min_docs).select("hash", "keeper").checkpoint()
    dropped = (
        keys.join(shared, "hash").where(F.col("id") != F.col("keeper")).groupBy("id", "version").agg(F.collect_set("pos").alias("dropped"))
    )

    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.struct(*names).alias("row"))
    rows = rows.join(dropped, ["id", "version"], "left")
    rows = rows.select(F.col("dropped"), *(F.col("row")[c].alias(c) for c in names))

    def put_together(batch: pa.RecordBatch) -> dict:
        kept, counts, gone = [], [], []
        for text, positions in zip(batch.column(1 + names.index(text_col)).to_pylist(), batch.column(0).to_pylist()):
            lines, away = (text or "").split("\n"), set(positions or ())
            kept.append("\n".join([line for i, line in enumerate(lines) if i not in away]) if away else text or "")
            counts.append(len(lines))
            gone.append(len(away))
        columns = dict(zip(names, batch.columns[1:])) | {text_col: pa.array(kept, pa.string())}
        return columns | {"n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(gone, pa.int64())}

    return map_arrays(rows, put_together, with_columns(docs.select(*names), {"n_lines": "long", "n_dropped": "long"}))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document."""
    kept = dedup_lines(documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
