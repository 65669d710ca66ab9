"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Workspace


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest node of its local component."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        la, lb = label[a], label[b]
        low = np.minimum(la, lb)
        if (la == lb).all():
            break
        np.minimum.at(label, la, low)
        np.minimum.at(label, lb, low)
        while (label[label] != label).any():
            label = label[label]
    far = label != np.arange(len(nodes))
    return nodes[far], nodes[label[far]]


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns of one sortable type. The result has ``node`` and
    ``component`` for each node that is not itself the smallest of its component.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    neighbour, until only stars remain; the number of rounds grows with the logarithm of the
    component size. Neighbours are never gathered: a node with very many links is reduced to
    one minimum before the shuffle, and the join back to its links can be split.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    edges, before, rounds = work.store(edges, "edges-0"), None, 0
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = work.store(large, f"large-{rounds}")
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = low.select("u", F.col("low").alias("v")).unionByName(small).distinct()
        before, rounds = now, rounds + 1
        edges = work.store(small, f"edges-{rounds}")
        work.remove(f"large-{rounds - 1}", f"edges-{rounds - 1}")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
