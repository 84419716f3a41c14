"""Descriptions of datasets in the VoID vocabulary, for data catalogues to harvest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.functions.terms import is_blank
from graphlens.operators.graph import TRIPLE_KEY, home_entries, with_owners
from graphlens.session import materialized
from graphlens.vocab import KIND_OBJECT, TYPE

VOID = "http://rdfs.org/ns/void#"
INTEGER = "http://www.w3.org/2001/XMLSchema#integer"
SIZES = ("triples", "entities", "classes", "properties", "distinctSubjects", "distinctObjects")
# Of each part: the property that leads to it and the one that names its term.
PARTS = {
    "classPartition": ("classPartition", "class"),
    "propertyPartition": ("propertyPartition", "property"),
    "linkset": ("subset", "objectsTarget"),
}


def describe(triples: DataFrame, registry: DataFrame) -> DataFrame:
    """``dataset_id, part, term, measure, value``: the numbers of each dataset's VoID description.

    Reads classified triples with ``dataset_id``. Repeated statements count once. Every registered dataset with
    files is described, an empty one by zeros; the others appear as link targets only.
    """
    t = materialized(triples.select("dataset_id", *TRIPLE_KEY, "kind").distinct(), "void-statements")
    n = F.count("*").alias("n")
    subjects = t.groupBy("dataset_id", "subject").agg(n)
    predicates = t.groupBy("dataset_id", "predicate").agg(n)
    objects = t.groupBy("dataset_id", "object", "object_kind", "datatype", "lang").agg(F.lit(1))
    typed = t.where((F.col("predicate") == TYPE) & (F.col("object_kind") == "iri"))
    classes = typed.groupBy("dataset_id", "object").agg(F.count_if(~is_blank("subject")).alias("n"))
    links = t.where(F.col("kind") == KIND_OBJECT).groupBy("dataset_id", "object").agg(n)
    links = with_owners(links, home_entries(registry, "dataset_id"))
    links = links.where(~F.array_contains("owners", F.col("dataset_id"))).select("dataset_id", F.explode("owners").alias("target"), "n")
    links = links.groupBy("dataset_id", "target").agg(F.sum("n").alias("n"))

    def sizes(rows: DataFrame, **measures: Column) -> DataFrame:
        values = [F.struct(F.lit(m).alias("measure"), c.cast("bigint").alias("value")) for m, c in measures.items()]
        return rows.groupBy("dataset_id").agg(F.array(*values).alias("sizes")).select("dataset_id", F.inline("sizes"))

    whole = reduce(DataFrame.unionByName, [
        registry.where(F.col("paths").isNotNull()).select("dataset_id", F.explode(F.array(*map(F.lit, SIZES))).alias("measure"), F.lit(0).cast("bigint").alias("value")),
        sizes(subjects, triples=F.sum("n"), distinctSubjects=F.count("*"), entities=F.count_if(~is_blank("subject"))),
        sizes(predicates, properties=F.count("*")),
        sizes(objects, distinctObjects=F.count("*")),
        sizes(classes, classes=F.count("*")),
    ])
    whole = whole.groupBy("dataset_id", "measure").agg(F.sum("value").alias("n"))
    part = lambda rows, name, term, measure: rows.select("dataset_id", F.lit(name).alias("part"), term.alias("term"), measure.alias("measure"), F.col("n").alias("value"))
    return reduce(DataFrame.unionByName, [
        part(whole, "dataset", F.lit(""), F.col("measure")),
        part(classes.where("n > 0"), "classPartition", F.col("object"), F.lit("entities")),
        part(predicates, "propertyPartition", F.col("predicate"), F.lit("triples")),
        part(links, "linkset", F.col("target"), F.lit("triples")),
    ])


def void_lines(numbers: DataFrame, base: str = "urn:dataset:") -> DataFrame:
    """``dataset_id, value``: the numbers of ``describe`` as N-Triples lines.

    Datasets are named by ``base`` and their encoded id; partitions and linksets are blank nodes.
    """
    iri = lambda name: F.concat(F.lit("<"), name, F.lit(">"))
    void = lambda name: F.concat(F.lit(f"<{VOID}"), name, F.lit(">"))
    own = lambda name: iri(F.concat(F.lit(base), F.url_encode(name)))
    line = lambda *terms: F.concat_ws(" ", *terms, F.lit("."))
    data, part, term = own(F.col("dataset_id")), F.col("part"), F.col("term")
    node = F.when(part == "dataset", data).otherwise(F.concat(F.lit("_:n"), F.substring(F.sha2(F.concat_ws("\n", "dataset_id", part, term), 256), 1, 32)))
    count = F.concat(F.lit('"'), F.col("value").cast("string"), F.lit(f'"^^<{INTEGER}>'))
    lines = [F.when((part == "dataset") & (F.col("measure") == "triples"), line(data, F.lit(f"<{TYPE}>"), void(F.lit("Dataset"))))]
    for name, (leads, names) in PARTS.items():
        about = own(term) if name == "linkset" else iri(term)
        lines += [F.when(part == name, line(data, void(F.lit(leads)), node)), F.when(part == name, line(node, void(F.lit(names)), about))]
    is_link = part == "linkset"
    lines += [F.when(is_link, line(node, F.lit(f"<{TYPE}>"), void(F.lit("Linkset")))), F.when(is_link, line(node, void(F.lit("subjectsTarget")), data))]
    lines.append(line(node, void(F.col("measure")), count))
    return numbers.select("dataset_id", F.explode(F.array_compact(F.array(*lines))).alias("value"))


def write_descriptions(triples: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Write one VoID description per dataset under ``out``, a folder for each ``dataset_id``; return its numbers."""
    numbers = materialized(describe(triples, registry), "void-numbers")
    void_lines(numbers).write.partitionBy("dataset_id").text(out)
    return numbers
