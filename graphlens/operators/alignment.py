"""Matching the blank nodes of two versions of a dataset by what is said about them.

Labels of blank nodes mean nothing outside their file, so a new export often renames them all. Colour refinement
tells them apart by content: nodes start alike and are parted by their statements, then again by the colours of the
blank nodes that they are linked to, until no colour splits any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.functions.terms import digests, is_blank
from graphlens.operators.shapes import STATEMENT
from graphlens.session import checkpoint_root

NODE = ("version", "node")


def _forms(rows: DataFrame, *form: str) -> DataFrame:
    """One digest for each node of how many statements it has of each form.

    Forms are counted before they are combined, so a node with very many statements is never gathered.
    """
    counted = rows.groupBy(*NODE, *form).agg(F.count("*").alias("n"))
    return counted.select(*NODE, *digests(*form, "n")).groupBy(*NODE).agg(F.bit_xor("h1").alias("f1"), F.bit_xor("h2").alias("f2"))


def blank_places(statements: DataFrame) -> DataFrame:
    """``version, node, place, predicate, term, other``: each statement from the view of its blank nodes.

    ``other`` is the blank node at the statement's other end, if it is one; else ``term`` stands for that end.
    """
    subject = F.struct(
        F.col("subject").alias("node"),
        F.lit("subject").alias("place"),
        F.when(F.col("object_kind") != "bnode", F.struct("object", "object_kind", "datatype", "lang")).alias("term"),
        F.when(F.col("object_kind") == "bnode", F.col("object")).alias("other"),
    )
    none = F.lit(None).cast("string")
    iri = F.struct(F.col("subject").alias("object"), F.lit("iri").alias("object_kind"), none.alias("datatype"), none.alias("lang"))
    obj = F.struct(
        F.col("object").alias("node"),
        F.lit("object").alias("place"),
        F.when(~is_blank("subject"), iri).alias("term"),
        F.when(is_blank("subject"), F.col("subject")).alias("other"),
    )
    views = F.array_compact(F.array(F.when(is_blank("subject"), subject), F.when(F.col("object_kind") == "bnode", obj)))
    return statements.select("version", "predicate", F.inline(views))


def blank_colours(statements: DataFrame) -> DataFrame:
    """``version, node, h1, h2`` of all blank nodes; two nodes are alike if both numbers are equal.

    Alike nodes have equally many statements of each form: predicate, the node's place and the other term, where
    alike blank nodes count as one term. Every round is checkpointed. The number of rounds grows with the
    longest chain of blank nodes that only its far end tells apart.
    """
    checkpoint_root(statements.sparkSession)
    places = blank_places(statements).checkpoint()
    own = _forms(places.where("other IS NULL"), "predicate", "place", "term")
    links = places.where("other IS NOT NULL").select(*NODE, "predicate", "place", "other").checkpoint()
    colours = places.select(*NODE).distinct().join(own, [*NODE], "left").select(*NODE, *digests("f1", "f2")).checkpoint()
    count = lambda: colours.select("h1", "h2").distinct().count()
    known, before = count(), 0
    while known > before:
        others = colours.withColumnRenamed("node", "other")
        seen = _forms(links.join(others, ["version", "other"]), "predicate", "place", "h1", "h2")
        colours = colours.join(seen, [*NODE], "left").select(*NODE, *digests("h1", "h2", "f1", "f2")).checkpoint()
        known, before = count(), known
    return colours


def align_blank_nodes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``version, node, old_alike, new_alike, match`` for every blank node of two versions' statements.

    The counts say how many nodes of each version are alike to it, itself included; ``match`` is the other
    version's node where both are 1. Repeated statements count once. Labels never decide, so renaming them
    changes only ``node`` and ``match``. Versions without blank nodes give no row.
    """
    side = lambda df, version: df.select(*STATEMENT).distinct().withColumn("version", F.lit(version))
    colours = blank_colours(side(old, "old").unionByName(side(new, "new")))
    is_old = F.col("version") == "old"
    groups = colours.groupBy("h1", "h2").agg(
        F.count_if(is_old).alias("old_alike"),
        F.count_if(~is_old).alias("new_alike"),
        F.min(F.when(is_old, F.col("node"))).alias("old_node"),
        F.min(F.when(~is_old, F.col("node"))).alias("new_node"),
    )
    alone = (F.col("old_alike") == 1) & (F.col("new_alike") == 1)
    match = F.when(alone, F.when(is_old, F.col("new_node")).otherwise(F.col("old_node")))
    return colours.join(groups, ["h1", "h2"]).select(*NODE, "old_alike", "new_alike", match.alias("match"))
