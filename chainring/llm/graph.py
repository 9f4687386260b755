"""Connected components of a distributed edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainring.session import checkpoint_dir


def star_edges(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    label = np.arange(len(linked))
    seen = np.zeros(len(linked), bool)
    for root in np.flatnonzero(linked.any(axis=1)):
        reached = label[root:root + 1] if not seen[root] else label[:0]
        seen[root] = True
        while len(reached):
            near = linked[reached].any(axis=0) & ~seen
            seen |= near
            reached = np.flatnonzero(near)
            label[reached] = root
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); the smallest node names a component.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller neighbours do. Minima are
    pre-aggregated before the shuffle and joins on a node can be split, so a
    node with a huge number of edges loads no single task. Each pass cuts its
    lineage with a checkpoint in the shared folder. No edges give no rows.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        up = both.join(least, "a").where("b > a") \
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        pairs = up.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
