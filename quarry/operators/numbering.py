"""Table-wide row numbering and interval lookup without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY k)`` with no partition makes Spark move every row
into one task. Here rows are range-partitioned and stored in order; counts per
partition then turn positions within partitions into table-wide ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.sinks import save_table

#: ``monotonically_increasing_id`` keeps the partition above this many bits of row position.
POSITION_BITS = 33


def running_counts(
    df: DataFrame, order: str, counted: dict[str, Column], path: str, partitions: int | None = None
) -> DataFrame:
    """Add, per name in ``counted``, how many rows up to this one in ``order`` order meet the condition.

    Rows equal in ``order`` follow each other in arbitrary order. They are spread by a random
    second key, so a key that holds most of the table fills several partitions. The ordered
    rows are stored at ``path``: every later count reads the same order, after failures too.
    """
    keys = [F.col(order).asc_nulls_first(), F.col("_tie")]
    tied = df.withColumn("_tie", F.rand(17))
    ranged = tied.repartitionByRange(partitions, *keys) if partitions else tied.repartitionByRange(*keys)
    placed = ranged.sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_at", POSITION_BITS)).drop("_tie")
    placed = save_table(placed, path)

    # One row per partition: small enough for a window over all of them.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(*[F.count_if(c).alias(f"_{name}") for name, c in counted.items()])
    offsets = sizes.select("_part", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in counted])
    so_far = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = placed.withColumns({name: F.count_if(c).over(so_far) for name, c in counted.items()})
    joined = within.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in counted])


def global_row_number(df: DataFrame, order: str, path: str, name: str = "rn", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` order over the whole table.

    Ties are in arbitrary order. The ordered rows are stored at ``path``.
    """
    return running_counts(df, order, {name: F.lit(True)}, path, partitions)


def interval_join(rows: DataFrame, number: Column, intervals: DataFrame, width: int) -> DataFrame:
    """Attach the row of ``intervals`` whose ``(lo, hi]`` holds ``number``; NULLs if there is none.

    Numbers and intervals meet in blocks of ``width`` numbers. With the average length of the
    (disjoint) intervals as width, all comparisons together are at most twice the numbers they
    cover, however many intervals there are and however uneven they are.
    """
    block = F.explode(F.sequence(F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width)))
    blocks = intervals.where("hi > lo").withColumn("_block", block)
    keyed = rows.withColumns({"_number": number, "_number_block": F.floor((number - 1) / width)})
    inside = (F.col("_number") > F.col("lo")) & (F.col("_number") <= F.col("hi"))
    joined = keyed.join(blocks, (F.col("_number_block") == F.col("_block")) & inside, "left")
    return joined.drop("_number", "_number_block", "_block", "lo", "hi")
