"""What a dataset describes and how that changes: class shapes, schema patterns and version deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.operators.frames import prepare_triples
from graphlens.vocab import KIND_DATATYPE, KIND_OBJECT, KIND_TYPING, LITERAL, THING, TYPE

STATEMENT = ("subject", "predicate", "object", "object_kind", "datatype", "lang")


def class_shapes(triples: DataFrame) -> DataFrame:
    """Per class and predicate: all instances, those that have the predicate, and the fewest and most values on one.

    Values are distinct objects, so repeated triples change nothing. ``min_values`` is 0 as soon as one
    instance lacks the predicate. Subjects meet their classes only after their triples are counted.
    """
    t = prepare_triples(triples)
    types = t.where(F.col("predicate") == TYPE).select("dataset", "subject", F.col("okey").alias("class")).distinct()
    instances = types.groupBy("dataset", "class").agg(F.count("*").alias("instances"))
    values = t.where(F.col("predicate") != TYPE).groupBy("dataset", "subject", "predicate").agg(F.count_distinct("okey").alias("n"))
    used = values.join(types, ["dataset", "subject"]).groupBy("dataset", "class", "predicate")
    found = used.agg(F.count("*").alias("with_predicate"), F.min("n").alias("least"), F.max("n").alias("max_values"))
    fewest = F.when(F.col("with_predicate") < F.col("instances"), F.lit(0)).otherwise(F.col("least")).cast("bigint")
    return found.join(instances, ["dataset", "class"]).select(
        "dataset", "class", "predicate", "instances", "with_predicate", fewest.alias("min_values"), "max_values"
    )


def schema_patterns(triples: DataFrame) -> DataFrame:
    """``dataset_id, subject_type, predicate, object_type, triples`` of classified triples with ``dataset_id``.

    A triple counts once for every pair of its ends' types. IRIs without a type count as ``owl:Thing``,
    literals without a datatype as ``rdfs:Literal``. Triples are counted before each join, so a hub enters it
    with one row for each of its neighbours' kinds at most.
    """
    typing = triples.where(F.col("kind") == KIND_TYPING)
    types = typing.select("dataset_id", F.col("subject").alias("term"), F.col("object").alias("type")).distinct()
    typed = lambda df, end: df.join(types.withColumnRenamed("term", end), ["dataset_id", end], "left").withColumn(
        f"{end}_type", F.coalesce("type", F.lit(THING))
    )
    count = F.count("*").alias("n")
    literals = triples.where(F.col("kind") == KIND_DATATYPE)
    literals = literals.groupBy("dataset_id", "subject", "predicate", F.coalesce("datatype", F.lit(LITERAL)).alias("object_type")).agg(count)
    links = triples.where(F.col("kind") == KIND_OBJECT).groupBy("dataset_id", "subject", "predicate", "object").agg(count)
    links = typed(links, "object").groupBy("dataset_id", "subject", "predicate", "object_type").agg(F.sum("n").alias("n"))
    return (
        typed(literals.unionByName(links), "subject")
        .groupBy("dataset_id", "subject_type", "predicate", "object_type")
        .agg(F.sum("n").alias("triples"))
    )


def version_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """``change`` and the statement for every statement in exactly one of two versions, repeats ignored.

    One aggregation over both versions compares them; nulls are equal to each other.
    """
    side = lambda df, is_new: df.select(*STATEMENT, F.lit(is_new).alias("is_new"))
    sides = side(old, False).unionByName(side(new, True)).groupBy(*STATEMENT)
    found = sides.agg(F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_old"))
    change = F.when(F.col("in_new"), F.lit("added")).otherwise(F.lit("removed"))
    return found.where(F.col("in_new") != F.col("in_old")).select(change.alias("change"), *STATEMENT)
