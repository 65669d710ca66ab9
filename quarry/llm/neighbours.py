"""Find the nearest vectors of many queries through balanced posting lists.

The index is a set of lists, each around a centroid. Centroids come from a sample that is
halved again and again, so lists are of similar length. A vector near a boundary goes to
several lists. All centroids fit in memory and form a graph in which each is linked to its
neighbours; walking the graph finds the lists a vector belongs to. A query walks the same graph
and reads every list whose centroid is nearly as close as the closest one: a few where vectors
form groups, many where they are spread evenly and true neighbours lie in many lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import Workspace, map_arrays
from quarry.sources.tables import load

#: Vectors the centroids are learned from, at most about.
MAX_SAMPLE = 50_000
#: Vectors of a list before boundary vectors are added, and vectors compared in one group at most about.
LIST_SIZE, GROUP_SIZE = 400, 8_000
#: A vector joins up to ``COPIES`` lists whose centroids lie within this ratio of the nearest distance.
COPIES, COPY_RATIO = 4, 1.05
#: A query reads the lists whose centroids lie within this ratio of the nearest distance. For 500,000 vectors spread
#: evenly in 64 dimensions, the hardest to search, it finds over nine tenths of the true neighbours.
READ_RATIO = 1.13
#: Lists read first. What they hold sets the score that vectors of the other lists must reach to be reported.
FIRST_LISTS = 16
#: Centroids kept while walking the graph, links of each, and centroids extended at a time.
BEAM, LINKS, AT_ONCE = 48, 32, 6
#: Vectors looked up in the graph, or compared with a group, at a time; and queries whose lists are searched at a time.
BLOCK, SEARCH_BLOCK = 256, 64


def centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Halve the sample at the median along its longest direction until there are enough parts; return their means."""
    parts = [sample]
    while len(parts) < lists and len(parts[0]) > 1:
        halves = []
        for part in parts:
            middle = part - part.mean(axis=0)
            direction = middle[np.argmax(np.einsum("ij,ij->i", middle, middle))]
            for _ in range(5):
                direction = middle.T @ (middle @ direction)
                direction /= np.linalg.norm(direction) or 1.0
            order = np.argsort(middle @ direction, kind="stable")
            halves += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        parts = sorted((h for h in halves if len(h)), key=len, reverse=True)
    return np.array([part.mean(axis=0) for part in parts], np.float32)


class CentroidGraph:
    """Centroids linked to their neighbours, searched by walking towards a vector."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.squares = np.einsum("ij,ij->i", points, points)
        links = min(LINKS, len(points) - 1)
        self.links = np.empty((len(points), links + 1), np.int64)
        for lo in range(0, len(points), 1024):
            block = self.squares - 2 * points[lo : lo + 1024] @ points.T
            self.links[lo : lo + 1024, :links] = np.argsort(block, axis=1)[:, 1 : links + 1]
        # One far link for each centroid keeps separate groups of them within reach.
        self.links[:, links] = np.random.default_rng(5).permutation(len(points))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for each row, nearest first, and their distances; -1 and infinity fill up."""
        near, far = zip(*(self.walk(x[lo : lo + BLOCK]) for lo in range(0, len(x), BLOCK)))
        width = max(n.shape[1] for n in near)
        fill = lambda blocks, value: np.vstack([np.pad(b, ((0, 0), (0, width - b.shape[1])), constant_values=value) for b in blocks])
        return fill(near, -1), fill(far, np.inf)

    def within(self, x: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``x`` in order, each with the centroids found within ``ratio`` times the distance of its nearest one, nearest first."""
        blocks = [self.spread(x[lo : lo + SEARCH_BLOCK], ratio) for lo in range(0, len(x), SEARCH_BLOCK)]
        rows = [row + i * SEARCH_BLOCK for i, (row, _) in enumerate(blocks)]
        return np.concatenate(rows), np.concatenate([ids for _, ids in blocks])

    def spread(self, x: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Start where the walk ends, and follow links for as long as they lead to centroids within the distance."""
        near, far = self.walk(x)
        own, limit, count = np.einsum("ij,ij->i", x, x), (far[:, 0] * ratio) ** 2, len(self.points)
        row, place = np.nonzero(far**2 <= limit[:, None])
        ids, seen = near[row, place], np.zeros((len(x), count), bool)
        seen[row, ids] = True
        found = [(row, ids, far[row, place] ** 2)]
        while len(row):
            row, ids = np.divmod(np.unique((row[:, None] * count + self.links[ids]).ravel()), count)
            row, ids = row[~seen[row, ids]], ids[~seen[row, ids]]
            seen[row, ids] = True
            squared = own[row] + self.squares[ids] - 2 * np.einsum("ij,ij->i", self.points[ids], x[row])
            inside = squared <= limit[row]
            row, ids = row[inside], ids[inside]
            found.append((row, ids, squared[inside]))
        row, ids, squared = (np.concatenate(parts) for parts in zip(*found))
        order = np.lexsort((squared, row))
        return row[order], ids[order]

    def walk(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, own = len(x), np.einsum("ij,ij->i", x, x)[:, None]

        def distances(ids: np.ndarray) -> np.ndarray:
            return own + self.squares[ids] - 2 * np.einsum("ikj,ij->ik", self.points[ids], x)

        start = np.unique(np.linspace(0, len(self.points) - 1, BEAM // 2).astype(np.int64))
        ids = np.tile(start, (n, 1))
        far, fresh = distances(ids), np.ones(ids.shape, bool)
        while fresh.any():
            ahead = np.argsort(np.where(fresh, far, np.inf), axis=1)[:, :AT_ONCE]
            usable = np.take_along_axis(fresh, ahead, 1)
            np.put_along_axis(fresh, ahead, False, 1)
            more = self.links[np.take_along_axis(ids, ahead, 1)]
            new_far = np.where(usable[:, :, None], distances(more.reshape(n, -1)).reshape(more.shape), np.inf).reshape(n, -1)
            ids = np.concatenate((ids, more.reshape(n, -1)), axis=1)
            far = np.concatenate((far, new_far), axis=1)
            fresh = np.concatenate((fresh, np.isfinite(new_far)), axis=1)
            # Of equal centroids the first stays, which is the one already extended.
            ids = np.where(np.isfinite(far), ids, -1)
            order = np.argsort(ids, axis=1, kind="stable")
            in_order, again = np.take_along_axis(ids, order, 1), np.zeros(ids.shape, bool)
            again[:, 1:] = in_order[:, 1:] == in_order[:, :-1]
            np.put_along_axis(far, order, np.where(again, np.inf, np.take_along_axis(far, order, 1)), 1)
            keep = np.argsort(far, axis=1, kind="stable")[:, :BEAM]
            ids, far, fresh = (np.take_along_axis(a, keep, 1) for a in (ids, far, fresh))
            fresh &= np.isfinite(far)
        return np.where(np.isfinite(far), ids, -1), np.sqrt(np.maximum(far, 0))


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite component, and not all zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float32) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each row chosen by ``is_query``, its ``k`` nearest other rows by inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in
    double precision; of equally near rows the smaller id comes first. Every usable vector is
    indexed. The search is approximate: it reads the lists within ``READ_RATIO``. It returns all other
    rows if there are no more than ``k``.

    Vectors that are null, all zero or hold null or non-finite components take no part, nor do
    rows without an id or with another number of components than most rows have. Equal
    vectors are compared once, however many rows share them. Repeated rows with one id count once.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "neighbours")
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v"), is_query.alias("asks"))
    width = rows.agg(F.mode(F.size("v"), True)).first()[0]
    rows = work.store(rows.where(F.size("v") == F.lit(width)).dropDuplicates(["id"]), "vectors")

    # The nearest k of a query can hold no more than k + 1 rows with one vector, itself included.
    order = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    alike = rows.select("id", "v").withColumn("n", order).where(F.col("n") <= k + 1).groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    distinct = work.store(alike.select(F.col("ids")[0].alias("first"), "ids", "v", norm.alias("norm")), "distinct")
    asked = work.store(rows.where("asks").join(distinct, "v").select(F.col("id").alias("query_id"), "first"), "queries")

    total, longest = distinct.agg(F.count("*"), F.max("norm")).first()
    part = int((1 << 30) * min(1.0, MAX_SAMPLE / max(total, 1)))
    sample = distinct.where(F.pmod(F.xxhash64("first"), F.lit(1 << 30)) < part).select("v", "norm").toArrow()
    points = lifted(matrix(sample["v"]), longest, sample["norm"].to_numpy()) if len(sample) else np.zeros((1, 1), np.float32)
    graph = spark.sparkContext.broadcast(CentroidGraph(centroids(points, -(-total // LIST_SIZE))))

    def to_lists(batch: pa.RecordBatch) -> dict:
        near, far = graph.value.nearest(lifted(matrix(batch.column("v")), longest, batch.column("norm").to_numpy()))
        row, column = np.nonzero((near[:, :COPIES] >= 0) & (far[:, :COPIES] <= far[:, :1] * COPY_RATIO))
        return {"list": near[row, column], "ids": batch.column("ids").take(row), "v": batch.column("v").take(row)}

    postings = work.store(map_arrays(distinct, to_lists, "list long, ids array<long>, v array<float>"), "postings")
    sizes = postings.groupBy("list").count().withColumn("parts", F.ceil(F.col("count") / GROUP_SIZE).cast("int"))

    def to_queries(batch: pa.RecordBatch) -> dict:
        row, near = graph.value.within(lifted(matrix(batch.column("v")), longest), READ_RATIO)
        starts = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        return {"first": batch.column("first"), "v": batch.column("v"), "lists": pa.ListArray.from_arrays(starts, near)}

    asking = distinct.join(asked.select("first").distinct(), "first", "left_semi").select("first", "v")
    routes = work.store(map_arrays(asking, to_queries, "first long, v array<float>, lists array<long>"), "routes")
    parts = sizes.select("list", "parts")
    held = postings.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("ids"), "parts").cast("int"))

    def compare(lists: pa.Table, queries: pa.Table) -> pa.Table:
        if len(lists) and len(queries):
            base, ids = matrix(lists["v"], np.float64), lists["ids"].combine_chunks()
            counts, starts = np.diff(ids.offsets.to_numpy()), ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()
            flat = ids.flatten().to_numpy()
            return pa.concat_tables([best_of(block, base, counts, starts, flat, k + 1) for block in queries.to_batches(BLOCK)])
        return pa.table({"first": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    def best(pairs: DataFrame) -> DataFrame:
        order = F.row_number().over(Window.partitionBy("first").orderBy(F.desc("score"), "vec_id"))
        pairs = pairs.groupBy("first", "vec_id").agg(F.max("score").alias("score"))
        return pairs.withColumn("n", order).where(F.col("n") <= k + 1).drop("n")

    def search(queries: DataFrame) -> DataFrame:
        readers = queries.join(F.broadcast(parts), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        readers = readers.select("list", "part", "first", "v", "least").groupBy("list", "part")
        pairs = held.select("list", "part", "ids", "v").groupBy("list", "part").cogroup(readers)
        return best(pairs.applyInArrow(compare, "first long, vec_id long, score double"))

    lowest = F.lit(float("-inf"))
    near = routes.select("first", "v", lowest.alias("least"), F.explode(F.slice("lists", 1, FIRST_LISTS)).alias("list"))
    near = work.store(search(near), "near")
    least = near.groupBy("first").agg(F.when(F.count("*") > k, F.min("score")).alias("least"))
    others = F.explode(F.slice("lists", FIRST_LISTS + 1, F.greatest(F.size("lists"), F.lit(1)))).alias("list")
    further = routes.join(least, "first", "left").select("first", "v", F.coalesce("least", lowest).alias("least"), others)
    pairs = work.store(best(near.unionByName(search(further))), "pairs")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    answers = asked.join(pairs, "first").where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return work.finish(answers.select("query_id", "rank", "vec_id", "score"))


def lifted(x: np.ndarray, longest: float, norms: np.ndarray | None = None) -> np.ndarray:
    """Add a component that brings all vectors to one length, so that the nearest has the largest inner product.

    Without ``norms`` the rows are queries, which are stretched to that length instead.
    """
    if norms is None:
        x = x * (longest / np.linalg.norm(x, axis=1, keepdims=True))
        return np.hstack((x, np.zeros((len(x), 1)))).astype(np.float32)
    return np.hstack((x, np.sqrt(np.maximum(longest**2 - norms**2, 0))[:, None])).astype(np.float32)


def best_of(
    queries: pa.RecordBatch, base: np.ndarray, counts: np.ndarray, starts: np.ndarray, ids: np.ndarray, k: int
) -> pa.Table:
    """The ``k`` best rows of a group for each query, if they reach the query's ``least`` score.

    Each vector stands for ``counts`` ids from ``starts`` on.
    """
    scores = matrix(queries.column("v"), np.float64) @ base.T
    edge = np.partition(scores, -min(k, len(base)), axis=1)[:, -min(k, len(base))]
    # Equal products can differ in their last bits when they are computed in other groups.
    least = queries.column("least").to_numpy()
    edge = np.maximum(edge, np.where(np.isfinite(least), least - 1e-9 * np.abs(least), least))
    row, column = np.nonzero(scores >= edge[:, None])
    times = counts[column]
    score, row = np.repeat(scores[row, column], times), np.repeat(row, times)
    ids = ids[np.repeat(starts[column] - (np.cumsum(times) - times), times) + np.arange(times.sum())]
    order = np.lexsort((ids, -score, row))
    row, ids, score = row[order], ids[order], score[order]
    first = np.searchsorted(row, row)
    keep = np.arange(len(row)) - first < k
    return pa.table({"first": queries.column("first").take(row[keep]), "vec_id": ids[keep], "score": score[keep]})


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
