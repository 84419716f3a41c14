"""The smallest sets of predicates whose values tell the instances of a class apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.functions.terms import digests
from graphlens.operators.frames import prepare_triples
from graphlens.session import checkpoint_root
from graphlens.vocab import TYPE

CLASS = ("dataset", "class")
SET = (*CLASS, "predicates")


def _colliding(rows: DataFrame) -> DataFrame:
    """The rows whose values another instance has too, for the same set of predicates."""
    groups = rows.groupBy(*SET, "h1", "h2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(groups, [*SET, "h1", "h2"], "left_semi").checkpoint()


def _larger_sets(open_sets: DataFrame, size: int) -> DataFrame:
    """Sets of ``size + 1`` predicates, all of whose parts of ``size`` are in ``open_sets``, with ``part`` and ``added``."""
    start, last = F.slice("predicates", 1, size - 1), F.element_at("predicates", size)
    one = open_sets.select(*CLASS, F.col("predicates").alias("part"), start.alias("start"), last.alias("last"))
    two = open_sets.select(*CLASS, start.alias("start"), last.alias("added"))
    pairs = one.join(two, [*CLASS, "start"]).where("last < added")
    grown = pairs.select(*CLASS, F.concat("part", F.array("added")).alias("larger"), "part", "added")
    parts = F.transform("larger", lambda p: F.array_remove("larger", p))
    known = grown.select(*CLASS, "larger", F.explode(parts).alias("predicates")).join(open_sets, [*SET], "left_semi")
    whole = known.groupBy(*CLASS, "larger").agg(F.count("*").alias("n")).where(F.col("n") == size + 1).drop("n")
    return grown.join(whole, [*CLASS, "larger"]).withColumnRenamed("larger", "predicates").checkpoint()


def class_keys(triples: DataFrame) -> DataFrame:
    """``dataset, class, predicates, covered, instances``: every minimal key that at least two instances carry.

    An instance carries a set of predicates, ``rdf:type`` left out, if it has a value of each. The set is a key if
    no two of them have the same values of every predicate, and minimal if no part of it is one. Repeated triples
    change nothing. Sets grow level by level. An instance whose values are unique for a set stays unique for every
    larger one, so only instances that still collide go on, and most of the data is gone after the first levels.
    """
    checkpoint_root(triples.sparkSession)
    t = prepare_triples(triples)
    types = t.where(F.col("predicate") == TYPE).select("dataset", "subject", F.col("okey").alias("class")).distinct()
    values = t.where(F.col("predicate") != TYPE).select("dataset", "subject", "predicate", "okey").distinct()
    values = values.select("dataset", "subject", "predicate", *digests("okey")).groupBy("dataset", "subject", "predicate")
    values = values.agg(F.bit_xor("h1").alias("v1"), F.bit_xor("h2").alias("v2"), F.count("*").alias("n"))
    carried = values.join(types, ["dataset", "subject"]).checkpoint()

    rows = carried.select(*CLASS, F.array("predicate").alias("predicates"), "subject", *digests("v1", "v2", "n"))
    candidates, size, keys = rows.select(*SET).distinct(), 1, []
    while not candidates.isEmpty():
        rows = _colliding(rows)
        open_sets = rows.select(*SET).distinct().checkpoint()
        keys.append(candidates.select(*SET).join(open_sets, [*SET], "left_anti").checkpoint())
        candidates = _larger_sets(open_sets, size)
        added = carried.withColumnRenamed("predicate", "added")
        rows = rows.withColumnRenamed("predicates", "part").join(candidates, [*CLASS, "part"]).join(added, [*CLASS, "subject", "added"])
        rows = rows.select(*SET, "subject", *digests("h1", "h2", "v1", "v2", "n"))
        size += 1

    instances = types.groupBy(*CLASS).agg(F.count("*").alias("instances"))
    if not keys:
        return instances.select(*CLASS, F.array("class").alias("predicates"), F.col("instances").alias("covered"), "instances").limit(0)
    own = carried.groupBy(*CLASS, "subject").agg(F.array_sort(F.collect_list("predicate")).alias("own"))
    own = own.groupBy(*CLASS, "own").agg(F.count("*").alias("n"))
    found = reduce(DataFrame.unionByName, keys).join(own, [*CLASS]).where(F.size(F.array_except("predicates", "own")) == 0)
    covered = found.groupBy(*SET).agg(F.sum("n").alias("covered")).where("covered > 1")
    return covered.join(instances, [*CLASS]).select(*SET, "covered", "instances")
