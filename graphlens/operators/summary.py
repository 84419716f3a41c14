"""A small graph that stands for a large one: nodes that look alike from their links become one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.functions.terms import digests
from graphlens.session import checkpoint_root
from graphlens.vocab import LITERAL

NODE = ("dataset", "node")


def structural_blocks(triples: DataFrame, depth: int | None = None) -> DataFrame:
    """``dataset, node, block``: subjects, IRIs and blank nodes; a block is named by its smallest node.

    Two nodes share a block if they have the same predicates, leading to the same blocks or to literals of the same
    datatype; how often doesn't matter (forward bisimulation). With ``depth`` given, nodes are told apart only by
    what lies within so many links; else rounds go on until no block splits. Each round is checkpointed.
    """
    checkpoint_root(triples.sparkSession)
    literal = F.col("object_kind") == "literal"
    kind = F.when(literal, F.coalesce("datatype", F.lit(LITERAL)))
    links = triples.select("dataset", F.col("subject").alias("node"), "predicate", F.when(~literal, F.col("object")).alias("to"), kind.alias("kind"))
    links = links.distinct().checkpoint()
    nodes = links.select(*NODE).unionByName(links.where("to IS NOT NULL").select("dataset", F.col("to").alias("node"))).distinct()
    colours = nodes.select(*NODE, F.lit(0).cast("bigint").alias("h1"), F.lit(0).cast("bigint").alias("h2")).checkpoint()
    known, before, rounds = 1, 0, 0
    while known > before and rounds != depth:
        ends = colours.withColumnRenamed("node", "to")
        forms = links.join(ends, ["dataset", "to"], "left").select(*NODE, "predicate", "kind", "h1", "h2").distinct()
        forms = forms.select(*NODE, *digests("predicate", "kind", "h1", "h2")).groupBy(*NODE)
        forms = forms.agg(F.bit_xor("h1").alias("f1"), F.bit_xor("h2").alias("f2"))
        colours = colours.join(forms, [*NODE], "left").select(*NODE, *digests("h1", "h2", "f1", "f2")).checkpoint()
        known, before, rounds = colours.select("dataset", "h1", "h2").distinct().count(), known if rounds else 0, rounds + 1
    names = colours.groupBy("dataset", "h1", "h2").agg(F.min("node").alias("block"))
    return colours.join(names, ["dataset", "h1", "h2"]).select(*NODE, "block")


def structural_summary(triples: DataFrame, depth: int = 1) -> DataFrame:
    """``dataset, block, predicate, target, nodes, links``: how the blocks of a dataset connect.

    ``target`` is a block, or the datatype of literals; ``nodes`` are those of ``block`` and ``links`` the distinct
    statements from them to the target. Nodes without statements appear only as targets.
    """
    blocks = structural_blocks(triples, depth).checkpoint()
    sizes = blocks.groupBy("dataset", "block").agg(F.count("*").alias("nodes"))
    literal = F.col("object_kind") == "literal"
    facts = triples.select("dataset", "subject", "predicate", "object", "object_kind", "datatype", "lang").distinct()
    facts = facts.join(blocks.withColumnRenamed("node", "subject"), ["dataset", "subject"])
    kinds = facts.where(literal).select("dataset", "block", "predicate", F.coalesce("datatype", F.lit(LITERAL)).alias("target"))
    ends = blocks.select("dataset", F.col("node").alias("object"), F.col("block").alias("target"))
    # Links are counted by object first, so a hub joins with one row for each block that names it.
    linked = facts.where(~literal).groupBy("dataset", "block", "predicate", "object").agg(F.count("*").alias("n")).join(ends, ["dataset", "object"])
    parts = kinds.withColumn("n", F.lit(1).cast("bigint")).unionByName(linked.select("dataset", "block", "predicate", "target", "n"))
    found = parts.groupBy("dataset", "block", "predicate", "target").agg(F.sum("n").alias("links"))
    return found.join(sizes, ["dataset", "block"]).select("dataset", "block", "predicate", "target", "nodes", "links")
