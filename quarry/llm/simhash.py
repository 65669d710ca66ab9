"""Group near-duplicate documents whose 64-bit SimHash fingerprints differ in at most three bits.

Two fingerprints three bits apart meet in the middle: each emits all variants within half
that radius, and variants are shuffled so that equal ones land together. Half of three is one
flipped bit and half a bit. The flipped bit gives 49 variants; for the half, one 16-bit block
of the fingerprint is left out of the comparison at a time, so that the odd bit may lie there.
Links are then found by looking up the variant next to each variant, never by comparing
all members of a group, and only fingerprints that occur are compared, not documents.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Words, Workspace, documents, map_arrays, map_partition_arrays
from quarry.llm.components import connected_components, local_stars

MAX_BITS = 3
BLOCK_BITS = 16
BLOCKS = [((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * i) for i in range(64 // BLOCK_BITS)]
#: The variants of a fingerprint: for each block left out, no flip or one flip outside the block.
VARIANTS = [(i, flip) for i, block in enumerate(BLOCKS) for flip in (0, *(1 << bit for bit in range(64) if not block >> bit & 1))]
#: Shingles hashed at a time, which bounds the memory of a very long text.
SHINGLE_BLOCK = 1 << 18


def fingerprint(text: str | None, words: int, seed: int) -> int:
    """SimHash of the text's word shingles: a bit is set if more than half of their hashes set it."""
    parts = Words((text or "").encode().lower())
    starts, ends = parts.windows(min(words, max(1, parts.count)))
    ones, digest, joined = np.zeros(64, np.int64), xxhash.xxh64_digest, parts.text
    for lo in range(0, len(starts), SHINGLE_BLOCK):
        spans = zip(starts[lo : lo + SHINGLE_BLOCK].tolist(), ends[lo : lo + SHINGLE_BLOCK].tolist())
        hashes = b"".join([digest(joined[s:e], seed) for s, e in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int, seed: int = 42) -> DataFrame:
    def per_batch(batch: pa.RecordBatch) -> dict:
        prints = [fingerprint(text, words, seed) for text in batch.column(1).to_pylist()]
        return {"id": batch.column(0), "fingerprint": pa.array(prints, pa.int64())}

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_arrays(docs.select(id_col, text_col), per_batch, f"id {id_type}, fingerprint long")


def close_links(prints: np.ndarray, codes: np.ndarray) -> dict | None:
    """Links between the fingerprints of one partition of variants, as stars of local components."""
    prints, codes = prints.view(np.uint64), codes.astype(np.int64)
    flips = np.array([flip for _, flip in VARIANTS], np.uint64)
    blocks = np.array([block for block, _ in VARIANTS])
    found = [np.empty((2, 0), np.uint64)]
    for i, block in enumerate(BLOCKS):
        mine = blocks[codes] == i
        x, flip = prints[mine], flips[codes[mine]]
        key = (x ^ flip) & ~np.uint64(block)
        order = np.argsort(key)
        key, x, variant, plain = key[order], x[order], (x ^ flip)[order], (flip == 0)[order]
        same = np.concatenate(([False], key[1:] == key[:-1], [False]))
        meets = same[1:] | same[:-1]
        x, variant, plain = x[meets], variant[meets], plain[meets]

        # Fingerprints with a common variant are at most two bits apart: a chain links them all.
        order = np.argsort(variant)
        x, variant, plain = x[order], variant[order], plain[order]
        chained = variant[1:] == variant[:-1]
        found.append(np.stack((x[1:][chained], x[:-1][chained])))
        # Variants one bit apart within the block: whoever holds one is at most three bits from whoever holds the other.
        first = np.concatenate(([True], ~chained))[: len(x)]
        bits = [1 << bit for bit in range(64) if block >> bit & 1]
        found += neighbours(variant[first], x[first], bits)
        # All three differing bits may lie within the block.
        if np.count_nonzero(plain) > 1:
            alone = x[plain]
            found += neighbours(alone, alone, [a | b | c for a, b, c in combinations(bits, 3)])
    a, b = np.concatenate(found, axis=1)
    near = np.bitwise_count(a ^ b) <= MAX_BITS
    if not near.any():
        return None
    node, root = local_stars(a[near], b[near])
    return {"a": node.view(np.int64), "b": root.view(np.int64)}


def neighbours(values: np.ndarray, owners: np.ndarray, differences: list[int]) -> list[np.ndarray]:
    """Pairs of owners whose (sorted, distinct) values differ by exactly one of ``differences``."""
    pairs = []
    for difference in differences if len(values) > 1 else ():
        other = values ^ np.uint64(difference)
        at = np.minimum(np.searchsorted(values, other), len(values) - 1)
        hit = (values[at] == other) & (other > values)
        if hit.any():
            pairs.append(np.stack((owners[hit], owners[at[hit]])))
    return pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """Return ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most three bits;
    ``component_id`` is the smallest id reachable over such links, the row's own included.

    A text with fewer than ``words`` words has its whole word sequence as its one shingle;
    a null or blank text has fingerprint zero and is linked like any other. Repeated rows
    get equal results. A row without an id is grouped by its text, but never names a group:
    its component is null when no row of the group has an id.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    prints = work.store(fingerprints(docs, id_col, text_col, words), "fingerprints")
    firsts = work.store(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")

    code = F.explode(F.sequence(F.lit(0), F.lit(len(VARIANTS) - 1)))
    variants = firsts.select("fingerprint", code.alias("code"))
    signed = lambda v: F.lit(v - (1 << 64) if v >> 63 else v)
    kept = F.array(*(signed(~BLOCKS[block] & (1 << 64) - 1) for block, _ in VARIANTS))[F.col("code")]
    flip = F.array(*(signed(flip) for _, flip in VARIANTS))[F.col("code")]
    meeting = variants.repartition(F.col("fingerprint").bitwiseXOR(flip).bitwiseAND(kept))
    links = work.store(map_partition_arrays(meeting, close_links, "a long, b long"), "links")
    work.release_shuffles()

    groups = connected_components(links, work).withColumnRenamed("node", "fingerprint")
    groups = firsts.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    result = prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
    return work.finish(result)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables_dir))
