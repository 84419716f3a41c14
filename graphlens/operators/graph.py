"""Graph-level operators beyond the 35 statistics: repetition, hubs, interlinks,
``owl:sameAs`` clusters, approximate distinct counts and type suggestions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphlens.operators.components import connected_components
from graphlens.operators.frames import prepare_triples
from graphlens.sources.registry import clean_home
from graphlens.vocab import KIND_OBJECT, SAME_AS, TYPE

TRIPLE_KEY = ("subject", "predicate", "object", "object_kind", "datatype", "lang")

# Relative standard deviation asked of the HyperLogLog++ sketches.
APPROX_RSD = 0.005


def distinct_triple_count(triples: DataFrame) -> DataFrame:
    """``dataset, triples, distinct_triples``: the bag size and the set size (nulls compare equal)."""
    per = triples.groupBy("dataset", *TRIPLE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("dataset").agg(
        F.sum("n").cast("bigint").alias("triples"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_triples"),
    )


def top_subjects(triples: DataFrame, k: int = 10) -> DataFrame:
    """Each dataset's ``k`` busiest subjects, ties by subject in code-point order.

    The rank filter lets Spark insert a per-partition group limit before the
    window shuffle, so only ``k`` candidates per dataset and partition move.
    """
    counts = triples.groupBy("dataset", "subject").agg(F.count(F.lit(1)).alias("n_triples"))
    w = Window.partitionBy("dataset").orderBy(F.col("n_triples").desc(), F.col("subject").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("dataset", "subject", "n_triples", F.col("rank").cast("int"))


def home_entries(registry: DataFrame, name: str) -> Column:
    """Every home namespace with its owner, ``array<struct<owner, ns>>``, as one value for all rows of a query.

    It grows with the registry only, and spares comparing terms with namespaces in a join.
    """
    rows = registry.where(F.col(name).isNotNull())
    entries = rows.select(F.col(name).alias("owner"), F.explode(clean_home(F.col("home"))).alias("ns"))
    return entries.agg(F.collect_set(F.struct("owner", "ns"))).scalar()


def with_owners(objects: DataFrame, entries: Column) -> DataFrame:
    """``objects`` with ``owners``: those of all namespaces that the column ``object`` contains, each once."""
    home = F.filter("entries", lambda e: F.col("object").contains(e["ns"]))
    owners = F.array_distinct(F.transform(home, lambda e: e["owner"]))
    return objects.withColumn("entries", entries).withColumn("owners", owners).drop("entries")


def interlink_counts(triples: DataFrame, registry: DataFrame) -> DataFrame:
    """``dataset, target, links``: object_relational triples of a dataset whose object is home
    for another registered name and not home for the dataset itself."""
    t = prepare_triples(triples).where(F.col("kind") == KIND_OBJECT)
    objects = t.groupBy("dataset", "object").agg(F.count(F.lit(1)).alias("n"))
    found = with_owners(objects, home_entries(registry, "dataset_name"))
    foreign = found.where(~F.array_contains("owners", F.col("dataset")))
    return (
        foreign.select("dataset", F.explode("owners").alias("target"), "n")
        .groupBy("dataset", "target")
        .agg(F.sum("n").cast("bigint").alias("links"))
    )


def dangling_links(triples: DataFrame, registry: DataFrame) -> DataFrame:
    """``dataset_id, target_id, object, links``: links to terms that the dataset they belong to never describes.

    Reads classified triples with ``dataset_id``. An object belongs to every file-based dataset that has it in
    a home namespace, the linking one included, and is described by a triple with it as subject. Links and
    subjects are both made distinct before they meet, so a hub on either side is one row.
    """
    links = triples.where(F.col("kind") == KIND_OBJECT).groupBy("dataset_id", "object").agg(F.count("*").alias("links"))
    targets = home_entries(registry.where(F.col("paths").isNotNull()), "dataset_id")
    wanted = with_owners(links, targets).select("dataset_id", F.explode("owners").alias("target_id"), "object", "links")
    described = triples.select(F.col("dataset_id").alias("target_id"), F.col("subject").alias("object")).distinct()
    missing = wanted.join(described, ["target_id", "object"], "left_anti")
    return missing.select("dataset_id", "target_id", "object", "links")


def same_as_clusters(triples: DataFrame) -> DataFrame:
    """``dataset, term, cluster, size``: connected components of the undirected ``owl:sameAs`` graph.

    A cluster is named by its smallest term. Terms are compared within their dataset only.
    """
    links = triples.where((F.col("predicate") == SAME_AS) & (F.col("subject") != F.col("object")))
    end = lambda term: F.struct("dataset", F.col(term).alias("term"))
    found = connected_components(links.select(end("subject").alias("u"), end("object").alias("v")))
    members = found.select("node.dataset", "node.term", F.col("component.term").alias("cluster"))
    sizes = members.groupBy("dataset", "cluster").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, ["dataset", "cluster"]).select(
        "dataset", "term", "cluster", F.col("size").cast("bigint")
    )


def entity_count_approx(triples: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``dataset, numEntities_approx`` from a HyperLogLog++ sketch of non-blank subjects."""
    subj = F.when(~F.col("subject").startswith("_:"), F.col("subject"))
    return triples.groupBy("dataset").agg(
        F.approx_count_distinct(subj, rsd).cast("bigint").alias("numEntities_approx")
    )


def predicate_subjects_approx(triples: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``dataset, predicate, nSubjects_approx`` from one sketch per predicate."""
    return triples.groupBy("dataset", "predicate").agg(
        F.approx_count_distinct("subject", rsd).cast("bigint").alias("nSubjects_approx")
    )


def predicate_objects_approx(triples: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``dataset, predicate, nObjects_approx`` over object keys, rdf:type left out."""
    t = prepare_triples(triples).where(F.col("predicate") != TYPE)
    return t.groupBy("dataset", "predicate").agg(
        F.approx_count_distinct("okey", rsd).cast("bigint").alias("nObjects_approx")
    )


def untyped_entity_type_guess(triples: DataFrame) -> DataFrame:
    """``dataset, subject, guessed_type, score, shared_predicates`` for entities without rdf:type.

    A type's profile is the share of its typed entities that use each
    predicate. An untyped entity scores each type by the mean of those shares
    over its own predicates; the best score wins, ties by the smaller type.
    Entities whose predicates no typed entity uses get no suggestion.

    The score depends only on an entity's set of predicates, so types are
    scored once per distinct predicate set (signature) and the winner is
    joined back to the entities. Entities sharing a signature, which is most
    of them in a regular dataset, cost one scoring instead of one each.
    """
    t = prepare_triples(triples)
    types = t.where(F.col("predicate") == TYPE).select("dataset", "subject", F.col("okey").alias("type")).distinct()
    preds = (
        t.where(~F.col("s_blank") & (F.col("predicate") != TYPE))
        .select("dataset", "subject", "predicate")
        .distinct()
    )
    typed_subjects = types.select("dataset", "subject").distinct()
    untyped = preds.join(typed_subjects, ["dataset", "subject"], "left_anti")
    type_size = types.groupBy("dataset", "type").agg(F.count(F.lit(1)).alias("n_type"))
    usage = (
        preds.join(types, ["dataset", "subject"])
        .groupBy("dataset", "predicate", "type")
        .agg(F.count(F.lit(1)).alias("n_use"))
        .join(type_size, ["dataset", "type"])
        .select("dataset", "predicate", "type", (F.col("n_use") / F.col("n_type")).alias("share"))
    )
    # One row per untyped entity: its distinct predicates, sorted, as the signature.
    signed = untyped.groupBy("dataset", "subject").agg(F.array_sort(F.collect_list("predicate")).alias("sig"))
    signatures = signed.select("dataset", "sig").distinct()
    sig_preds = signatures.select(
        "dataset", "sig", F.size("sig").alias("n_pred"), F.explode("sig").alias("predicate")
    )
    scored = (
        sig_preds.join(usage, ["dataset", "predicate"])
        .groupBy("dataset", "sig", "n_pred", "type")
        .agg(F.sum("share").alias("s"), F.count(F.lit(1)).alias("shared"))
        .select("dataset", "sig", "type", (F.col("s") / F.col("n_pred")).alias("score"), "shared")
    )
    # Scores are ranked rounded, so types whose shares sum to the same value in
    # a different order still tie and the smaller type wins.
    best = scored.groupBy("dataset", "sig").agg(
        F.min(F.struct((-F.round("score", 12)).alias("neg"), F.col("type"), F.col("shared"))).alias("b")
    )
    return signed.join(best, ["dataset", "sig"]).select(
        "dataset",
        "subject",
        F.col("b.type").alias("guessed_type"),
        (-F.col("b.neg")).cast("double").alias("score"),
        F.col("b.shared").cast("bigint").alias("shared_predicates"),
    )
