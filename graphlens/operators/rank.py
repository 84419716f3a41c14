"""How centrally the resources of each dataset are linked."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.operators.frames import prepare_triples
from graphlens.session import checkpoint_root
from graphlens.vocab import KIND_OBJECT

DAMPING = 0.85
# Iteration stops when no rank changes by more than this share of itself.
TOLERANCE = 1e-4


def entity_rank(triples: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``dataset, term, rank``: PageRank over the links between IRIs, ``rdf:type`` left out.

    Repeated links and further predicates between the same two terms add nothing. What nodes without links hold is
    spread over all nodes of their dataset, so the ranks of a dataset sum to 1. Links are summed by target before
    the shuffle, so a much linked hub is one row for each task. Every round is checkpointed. Rounds move only
    numbers: terms are numbered first and come back at the end.
    """
    checkpoint_root(triples.sparkSession)
    named = prepare_triples(triples).where(F.col("kind") == KIND_OBJECT)
    named = named.select("dataset", F.col("subject").alias("term"), F.col("object").alias("to")).distinct().checkpoint()
    terms = named.select("dataset", "term").unionByName(named.select("dataset", F.col("to").alias("term"))).distinct()
    terms = terms.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    ends = terms.select("dataset", F.col("term").alias("to"), F.col("node").alias("target"))
    links = named.join(terms, ["dataset", "term"]).select("dataset", "node", "to").join(ends, ["dataset", "to"]).select("node", "target")
    out = links.groupBy("node").agg(F.count("*").alias("out"))
    sizes = terms.groupBy("dataset").agg(F.count("*").alias("size"), F.min("node").alias("home"))
    nodes = terms.join(sizes, "dataset").join(out, "node", "left")
    nodes = nodes.select("node", "home", "size", F.coalesce("out", F.lit(0)).alias("out"))
    # Dealt by node and kept there, so that a round moves only ranks and sums.
    parts = int(triples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = lambda df: df.repartition(parts, "node").persist(StorageLevel.MEMORY_AND_DISK)
    links, nodes = kept(links.join(out, "node")), kept(nodes)

    ranks = nodes.select("node", (1 / F.col("size")).alias("rank")).checkpoint()
    change = 1.0
    # Joined by merging: tables that just fit a broadcast would pass through the driver in every round.
    while change and change > tolerance:
        last = ranks.hint("merge")
        held = nodes.join(last, "node")
        # One row for each dataset, known by its first node: what its nodes without links hold.
        loose = held.groupBy("home").agg(F.sum(F.when(F.col("out") == 0, F.col("rank")).otherwise(0.0)).alias("loose"))
        got = links.join(last, "node").groupBy(F.col("target").alias("node")).agg(F.sum(F.col("rank") / F.col("out")).alias("got"))
        flow = F.coalesce("got", F.lit(0.0)) + F.col("loose") / F.col("size")
        step = held.join(got.hint("merge"), "node", "left").join(F.broadcast(loose), "home")
        step = step.select("node", F.col("rank").alias("last"), ((1 - damping) / F.col("size") + damping * flow).alias("rank")).checkpoint()
        change = step.agg(F.max(F.abs(F.col("rank") - F.col("last")) / F.col("rank"))).first()[0]
        ranks = step.drop("last")
    links.unpersist()
    nodes.unpersist()
    return terms.join(ranks, "node").select("dataset", "term", "rank")
