"""Which columns of a table determine which others, nearly without exception."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def near_dependencies(df: DataFrame, columns: list[str], largest: int = 3, exceptions_pct: int = 1) -> DataFrame:
    """Smallest sets of up to ``largest`` columns that determine another column in all but ``exceptions_pct`` percent of the rows.

    Returns ``determinants`` (names in order, joined by commas), ``dependent``, ``rows`` without a
    NULL in any of these columns, ``groups`` of equal determinants, and ``violations``: the rows to
    leave out so that the rest has no exception.

    The search goes level by level and skips sets of which a part is known to suffice. The table is
    read once and reduced to its distinct rows. A level counts the distinct values of all column
    sets it needs in one pass; the counts of one set serve each of its columns as the dependent one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    names = sorted(columns)
    combined = df.select(*[F.col(name).cast("string").alias(name) for name in names]).groupBy(*names)
    counts = combined.agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    known: dict[int, list[set[int]]] = {i: [] for i in range(len(names))}
    levels = []
    for size in range(1, largest + 1):
        open_ = {
            together: [y for y in together if not any(part <= set(together) - {y} for part in known[y])]
            for together in combinations(range(len(names)), size + 1)
        }
        open_ = {together: ys for together, ys in open_.items() if ys}
        if not open_:
            break
        # The grouping id has a bit for each column that a set leaves out, the first column's the highest.
        mask = lambda together: sum(1 << len(names) - 1 - i for i in range(len(names)) if i not in together)
        dependents = F.create_map(*[x for s, ys in open_.items() for x in (F.lit(mask(s)), F.array(*map(F.lit, ys)))])
        sets = counts.groupingSets([[F.col(names[i]) for i in together] for together in open_], *names)
        sets = sets.agg(F.grouping_id().cast("int").alias("left_out"), F.sum("_rows").alias("n"))
        sets = sets.select("left_out", "n", F.array(*names).alias("values"))
        sets = sets.where(F.size(F.filter("values", lambda v: v.isNotNull())) == size + 1)

        each = sets.select("left_out", "n", "values", F.explode(dependents[F.col("left_out")]).alias("y"))
        equal = F.transform("values", lambda value, i: F.when(i != F.col("y"), value)).alias("equal")
        groups = each.groupBy("left_out", "y", equal).agg(F.sum("n").alias("n"), F.max("n").alias("kept"))
        tried = groups.groupBy("left_out", "y").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") - F.col("kept")).alias("violations")
        )
        found = tried.where(F.col("violations") * 100 <= F.col("rows") * exceptions_pct).checkpoint()
        # At most one row for each set of columns and dependent column, whatever the table's size.
        for left_out, y in found.select("left_out", "y").collect():
            known[y].append({i for i in range(len(names)) if not left_out >> len(names) - 1 - i & 1} - {y})
        levels.append(found)

    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    used = [
        F.when((F.col("left_out").bitwiseAND(1 << len(names) - 1 - i) == 0) & (F.col("y") != i), name) for i, name in enumerate(names)
    ]
    dependent = F.array(*map(F.lit, names))[F.col("y")]
    return result.select(F.concat_ws(",", *used).alias("determinants"), dependent.alias("dependent"), "rows", "groups", "violations")
