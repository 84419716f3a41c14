"""Statements that follow from class and property hierarchies, domains and ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.session import checkpoint_root, sized_broadcast
from graphlens.vocab import TYPE

RDFS = "http://www.w3.org/2000/01/rdf-schema#"
DOMAIN, RANGE, SUB_CLASS, SUB_PROPERTY = (RDFS + name for name in ("domain", "range", "subClassOf", "subPropertyOf"))
OBJECT = ("object", "object_kind", "datatype", "lang")
STATEMENT = ("dataset_id", "subject", "predicate", *OBJECT)


def _follows(rules: DataFrame, facts: DataFrame) -> DataFrame:
    """What ``facts`` imply by ``rules``, both statements; may repeat and may be known already.

    A rule is one statement about a property or class, its subject ``on``. Rules are few beside the facts, so they
    are broadcast after a check of their number; beyond it the joins shuffle.
    """

    def rule(predicate: str) -> DataFrame:
        own = rules.where(F.col("predicate") == predicate)
        return sized_broadcast(own.select("dataset_id", F.col("subject").alias("on"), *[F.col(c).alias(f"to_{c}") for c in OBJECT]))

    def implied(facts: DataFrame, predicate: str, on: str, subject: str, new: Column, keep_object: bool = False) -> DataFrame:
        objects = [F.col(c if keep_object else f"to_{c}").alias(c) for c in OBJECT]
        found = facts.withColumn("on", F.col(on)).join(rule(predicate), ["dataset_id", "on"])
        found = found.where("to_object_kind = 'iri'") if keep_object else found
        return found.select("dataset_id", F.col(subject).alias("subject"), new.alias("predicate"), *objects)

    nodes = facts.where("object_kind != 'literal'")
    is_a = F.lit(TYPE)
    return reduce(DataFrame.unionByName, [
        implied(facts, DOMAIN, "predicate", "subject", is_a),
        implied(nodes, RANGE, "predicate", "object", is_a),
        implied(facts, SUB_PROPERTY, "predicate", "subject", F.col("to_object"), keep_object=True),
        implied(nodes.where(F.col("predicate") == TYPE), SUB_CLASS, "object", "subject", is_a),
        implied(nodes.where(F.col("predicate") == SUB_CLASS), SUB_CLASS, "object", "subject", F.lit(SUB_CLASS)),
        implied(nodes.where(F.col("predicate") == SUB_PROPERTY), SUB_PROPERTY, "object", "subject", F.lit(SUB_PROPERTY)),
    ])


def _new(found: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct rows of ``found`` that ``known`` lacks; nulls are equal."""
    same = reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in STATEMENT])
    return found.distinct().alias("a").join(known.alias("b"), same, "left_anti").checkpoint()


def _closure(stated: DataFrame) -> DataFrame:
    """All that follows from distinct statements and isn't among them.

    Each round joins only what is new: new facts with all rules, and all facts with new rules.
    """
    is_rule = F.col("predicate").isin(DOMAIN, RANGE, SUB_CLASS, SUB_PROPERTY)
    known, fresh, found = stated, _new(_follows(stated.where(is_rule), stated), stated), []
    while not fresh.isEmpty():
        found.append(fresh)
        known = known.unionByName(fresh)
        more = _follows(known.where(is_rule), fresh)
        rules = fresh.where(is_rule)
        if not rules.isEmpty():
            more = more.unionByName(_follows(rules, known))
        fresh = _new(more, known)
    return reduce(DataFrame.unionByName, found, stated.limit(0))


def inferred_statements(triples: DataFrame) -> DataFrame:
    """The statements that each dataset implies by its RDFS hierarchies, domains and ranges but doesn't state.

    Reads triples with ``dataset_id``; each dataset stands alone. Nothing is inferred that would have a literal as
    subject or anything but an IRI as predicate. Members of a cycle become subclasses or subproperties of themselves.
    Repeated statements change nothing. Hierarchies are closed first, on their own few statements, so that the
    facts need few rounds however deep they are. Every round is checkpointed.
    """
    checkpoint_root(triples.sparkSession)
    stated = triples.select(*STATEMENT).distinct().checkpoint()
    schema = stated.where(F.col("predicate").isin(DOMAIN, RANGE, SUB_CLASS, SUB_PROPERTY))
    hierarchy = _closure(schema)
    # What the rules alone imply may be stated elsewhere in the dataset.
    hierarchy = _new(hierarchy, stated)
    return hierarchy.unionByName(_closure(stated.unionByName(hierarchy)))
