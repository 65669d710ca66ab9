"""Mix sources to target weights by repeating or leaving out whole documents.

A source that should fill a given share takes each of its documents a certain number of
times, usually not a whole number. Whole copies are taken as they are. The fractions left
are rounded in pairs: one document passes words to the other, in a random direction, until
one of the two is taken or not. Each step keeps the words of the pair. Pairs are formed
within small buckets; the document left over in each goes up a tree of further buckets until
one is left per source. That one is rounded, and smaller ones it met there make up for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import WORD_PATTERN, Workspace, documents

#: Documents rounded by one call, and leftovers that meet at each step up the tree.
BUCKET_ROWS, FAN_IN = 20_000, 1_000


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Words each source should give: ``source``, ``source_size`` and ``target``.

    ``sizes`` has one row per source, so its windows stay small. Sources in order of their
    names (null last) take the weights in turn and share the size of the whole corpus. A
    source stops at ``max_repeats`` times its own size; what it can't give goes to the
    others by their weights.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[turn])
    rows = rows.withColumn("most", F.col("source_size") * float(max_repeats))
    # In order of the level at which a source is full, it is full if all levels up to its own use up less than the total.
    level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = level.rowsBetween(Window.unboundedPreceding, -1), level.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    used = F.coalesce(F.sum("most").over(before), F.lit(0.0)) + F.col("most") / F.col("weight") * F.sum("weight").over(after)
    rows = rows.withColumn("total", total).withColumn("full", used <= total)
    every = Window.partitionBy()
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(every), F.lit(0.0))
    share = F.try_divide(rest * F.col("weight"), F.sum(F.when(~F.col("full"), F.col("weight"))).over(every))
    target = F.when(F.col("full"), F.col("most")).otherwise(share)
    return rows.select("source", "source_size", target.alias("target"))


def round_pairs(sizes: np.ndarray, parts: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Round fractions in pairs, keeping the sum of size times fraction; at most one stays a fraction."""
    parts = parts.tolist()
    sizes, draws, held = sizes.tolist(), random.random(len(parts)).tolist(), -1
    for i, part in enumerate(parts):
        if not 0 < part < 1:
            continue
        if held < 0:
            held = i
            continue
        # Words that may pass from the held document to this one, and the other way.
        give = min(parts[held] * sizes[held], (1 - part) * sizes[i])
        take = min((1 - parts[held]) * sizes[held], part * sizes[i])
        words = give if draws[i] * (give + take) < take else -take
        whole_held = words == (parts[held] * sizes[held] if words > 0 else -(1 - parts[held]) * sizes[held])
        if whole_held:
            parts[held] = 0.0 if words > 0 else 1.0
            parts[i] = min(max(part + words / sizes[i], 0.0), 1.0)
            held = i if 0 < parts[i] < 1 else -1
        else:
            parts[i] = 1.0 if words > 0 else 0.0
            parts[held] = min(max(parts[held] - words / sizes[held], 0.0), 1.0)
            held = held if 0 < parts[held] < 1 else -1
    return np.array(parts)


def round_last(sizes: np.ndarray, parts: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """Round the one fraction left and let smaller documents, largest first, make up for its words."""
    left = np.flatnonzero((parts > 0) & (parts < 1))
    if len(left):
        over = float(sizes[left[0]] * (np.round(parts[left[0]]) - parts[left[0]]))
        parts[left] = np.round(parts[left])
        open_[left] = False
        for i in np.argsort(-sizes, kind="stable").tolist():
            if open_[i] and sizes[i] <= abs(over) and parts[i] == (over > 0):
                parts[i] = 1 - parts[i]
                over -= float(np.copysign(sizes[i], over))
    return parts


def bucket_rounding(seed: int, step: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Round the fractions in one bucket of a source; on the last step, none may be left."""

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("size", "ascending")])
        name, bucket = table["source"][0].as_py(), table["bucket"][0].as_py()
        random = np.random.default_rng([seed, step, bucket, zlib.crc32(repr(name).encode())])
        sizes, before = table["size"].to_numpy(), table["part"].to_numpy()
        parts = round_pairs(sizes, before, random)
        if last:
            parts = round_last(sizes, parts, (before > 0) & (before < 1))
        return table.set_column(table.schema.get_field_index("part"), "part", pa.array(parts))

    return settle


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 7,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return ``id_col``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` of every row.

    The columns named in ``carried`` follow unchanged, such as a key that tells repeated rows apart.

    ``size`` counts the words of the text and ``copies`` says how often the mix takes the
    document, from 0 to ``max_repeats``; ``taken`` is their product. See ``source_targets``
    for the share of a source. Choices depend only on the rows and ``seed``, not on how
    they are spread over tasks.

    Rows without a source form a source of their own, the last. A null or blank text has
    size 0 and counts for nothing; it is taken as often as the whole part of its source's
    ratio. Repeated rows are rounded one by one.
    """
    work = Workspace(docs.sparkSession, "mix")
    kept = [F.col(name).alias(f"carried{i}") for i, name in enumerate(carried)]
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"), *kept)
    sized = work.store(sized.withColumn("row", F.monotonically_increasing_id()), "sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = work.store(source_targets(by_source, weights, max_repeats), "targets")

    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    buckets = sized.count() // BUCKET_ROWS + 1
    # Rows alike in id and size, such as those without an id, are interchangeable; if one bucket can't hold them, they are dealt out by row.
    crowded = sized.groupBy("id", "size").count().where(F.col("count") > BUCKET_ROWS)
    crowded = work.store(crowded.select(F.col("id").alias("like_id"), F.col("size").alias("like_size")), "crowded")
    rows = sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.join(crowded, F.col("id").eqNullSafe(F.col("like_id")) & (F.col("size") == F.col("like_size")), "left")
    deal = F.when(F.col("like_size").isNotNull(), F.xxhash64("row")).otherwise(F.lit(0).cast("long"))
    rows = rows.withColumns(
        {
            "copies": F.floor(ratio).cast("long"),
            "part": F.when(F.col("size") > 0, ratio - F.floor(ratio)).otherwise(0.0),
            "bucket": F.pmod(F.xxhash64("id", "size").bitwiseXOR(deal), F.lit(buckets)),
        }
    ).drop("like_id", "like_size", "row")
    done, step = [], 0
    while True:
        settle = bucket_rounding(seed, step, last=buckets == 1)
        rows = work.store(rows.groupBy("source", "bucket").applyInArrow(settle, rows.schema), f"settled-{step}")
        if buckets == 1:
            done.append(rows)
            break
        done.append(rows.where("part IN (0, 1)"))
        buckets, step = (buckets - 1) // FAN_IN + 1, step + 1
        rows = rows.where("part NOT IN (0, 1)").withColumn("bucket", F.pmod("bucket", F.lit(buckets)))

    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    copies = F.col("copies") + F.col("part").cast("long")
    return work.finish(
        result.select(
            F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"),
            *[F.col(f"carried{i}").alias(name) for i, name in enumerate(carried)],
        )
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_sources(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")
