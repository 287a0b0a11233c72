"""Connected components of large graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from geotally.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its component.

    ``edges`` has two long columns. Two steps alternate until nothing changes: every node
    passes the smallest node it sees to its larger neighbours, then to its smaller ones.
    Both keep components whole and end in stars around the smallest nodes.
    """
    a, b = edges.columns
    low, high = F.least(a, b), F.greatest(a, b)
    edges = saved(edges.where(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("to")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = (both.join(least, "node").where("to > node")
                  .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node")
        edges = saved(smaller.select("node", F.col("least").alias("to"))
                      .unionByName(smaller.where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to")))
                      .distinct(), "edges")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("component"))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index in the component of each of ``n`` nodes linked by pairs ``a, b``."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root
