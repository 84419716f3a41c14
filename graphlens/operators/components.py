"""Connected components of an undirected graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )


def _star(pairs: DataFrame, smaller: bool) -> DataFrame:
    """Link neighbours to the smallest node around their centre ``x``.

    The minima are checkpointed, so that the join shuffles both of its sides anew and adaptive execution can
    split a hub's links over several tasks.
    """
    mins = pairs.groupBy("x").agg(F.min("y").alias("least"))
    mins = mins.select("x", F.least("x", "least").alias("least")).checkpoint()
    linked = pairs.join(mins, "x")
    if smaller:
        rest = linked.where(F.col("y") != F.col("least")).select(F.col("y").alias("u"), F.col("least").alias("v"))
        return rest.unionByName(mins.select(F.col("x").alias("u"), F.col("least").alias("v"))).distinct()
    return linked.where(F.col("y") > F.col("x")).select(F.col("y").alias("u"), F.col("least").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(u, v)``; a component is named by its smallest node.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn each component into a star in
    O(log n) rounds; they go on until nothing changes. Links may repeat, point either way or join a node to
    itself; a node with only such a link forms its own component. Links with a null end are left out. Each
    round is checkpointed to the shared folder, so a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    known = edges.where(F.col("u").isNotNull() & F.col("v").isNotNull())
    alone = known.where(F.col("u") == F.col("v")).select("u").distinct()
    links = known.where(F.col("u") != F.col("v"))
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = lambda df: df.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
    before = state(links)
    while before[0]:
        large = _star(_both_ways(links), smaller=False)
        links = _star(_both_ways(large).where(F.col("y") < F.col("x")), smaller=True).checkpoint()
        after = state(links)
        if after == before:
            break
        before = after
    ends = links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    )
    single = alone.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return ends.unionByName(single).groupBy("node").agg(F.min("component").alias("component"))
