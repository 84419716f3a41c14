"""Entities of different datasets that probably are the same thing, by similar labels."""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.functions.terms import is_blank
from graphlens.session import checkpoint_root
from graphlens.vocab import LABEL

MIN_SIMILARITY = 0.7
# Every piece of three characters; the second part moves on by one.
PIECE = r"(?s)(?=(.{3}))."
# Labels of at most so many pieces meet by several pieces at once, with about so many keys for each size of partner.
SIZED_PIECES = 32
KEYS_PER_SIZE = 10


def _normal_form(labels: pa.Array) -> pa.Array:
    return pa.array([None if t is None else normalize("NFC", t) for t in labels.to_pylist()], pa.string())


def compared_label(label: Column) -> Column:
    """The label in Unicode form NFC, in lower case, with runs of white space as one space and none outside."""
    composed = F.arrow_udf(_normal_form, "string")(label)
    return F.trim(F.regexp_replace(F.lower(composed), r"(?U)\s+", " "))


def label_pieces(label: Column) -> Column:
    """The distinct pieces of three characters; a shorter label is its own only piece."""
    pieces = F.array_distinct(F.regexp_extract_all(label, F.lit(PIECE), F.lit(1)))
    return F.when(F.length(label) < 3, F.array(label)).otherwise(pieces)


def _shared(least: float, n: int, m: int) -> int:
    """How many pieces two labels with ``n`` and ``m`` of them share at least when they are similar enough."""
    return ceil(least / (1 + least) * (n + m) - 1e-9)


def _choices(least: float) -> list[tuple[int, int, int, int, list[int]]]:
    """``n, low, high, depth, places``: which pieces of a label with ``n`` make one key for partners of one size.

    Of two labels that share enough pieces, the ``depth`` rarest shared ones are among the rarest pieces of either:
    so many more than ``depth`` as it may have without the other.
    """
    found = []
    for low in range(1, SIZED_PIECES + 1):
        for high in range(low, min(SIZED_PIECES, int(low / least + 1e-9)) + 1):
            shared = _shared(least, low, high)
            depth = max(k for k in range(1, shared + 1) if k == 1 or comb(high - shared + k, k) <= KEYS_PER_SIZE)
            for n in {low, high}:
                found += [(n, low, high, depth, list(places)) for places in combinations(range(1, n - shared + depth + 1), depth)]
    return found


def similar_labels(labels: DataFrame, least: float) -> DataFrame:
    """``one, two, similarity`` of every two different ``labels(id, label)`` whose pieces overlap enough.

    Labels meet by several of their rarest pieces at once, among labels of fitting size, so that few meet in vain.
    Labels of many pieces meet by single ones. Each pair is measured where it meets and kept only at its rarest
    shared pieces, so only similar labels are ever written, each pair once.
    """
    spark = labels.sparkSession
    pieces = labels.select("id", F.explode(label_pieces(F.col("label"))).alias("piece"))
    # Numbers that grow with a piece's frequency.
    often = pieces.groupBy("piece").agg(F.count("*").alias("often")).orderBy("often", "piece")
    often = often.select("piece", F.monotonically_increasing_id().alias("number")).checkpoint()
    ordered = pieces.join(often, "piece").groupBy("id").agg(F.sort_array(F.collect_list("number")).alias("pieces"))
    ordered = ordered.withColumn("n", F.size("pieces")).checkpoint()

    choices = spark.createDataFrame(_choices(least), "n int, low int, high int, depth int, places array<int>")
    chosen = F.transform("places", lambda i: F.element_at("pieces", i))
    sized = ordered.join(F.broadcast(choices), "n").select("id", "pieces", "n", "low", "high", "depth", chosen.alias("key"))
    # The small number keeps a product that is whole from being rounded up.
    rare = F.slice("pieces", F.lit(1), F.col("n") - F.ceil(F.lit(least) * F.col("n") - 1e-9).cast("int") + 1)
    large = ordered.where(F.col("n") >= F.lit(least) * (SIZED_PIECES + 1) - 1e-9).select("id", "pieces", "n", F.explode(rare).alias("piece"))
    zero = F.lit(0)
    large = large.select("id", "pieces", "n", zero.alias("low"), zero.alias("high"), F.lit(1).alias("depth"), F.array("piece").alias("key"))
    keyed = sized.unionByName(large).withColumn("key", F.xxhash64("low", "high", "key"))

    one = keyed.where("low in (0, n)").select("key", "low", "high", "depth", F.struct("n", "id", "pieces").alias("x"))
    two = keyed.where("high in (0, n)").select("key", "low", "high", F.struct("n", "id", "pieces").alias("y"))
    both = F.array_intersect("x.pieces", "y.pieces")
    similarity = F.size(both) / (F.col("x.n") + F.col("y.n") - F.size(both))
    met = one.join(two, ["key", "low", "high"]).where(F.struct("x.n", "x.id") < F.struct("y.n", "y.id"))
    met = met.where((F.col("low") > 0) | (F.col("y.n") > SIZED_PIECES)).where(similarity >= least)
    met = met.where(F.xxhash64("low", "high", F.slice(both, F.lit(1), F.col("depth"))) == F.col("key"))
    return met.select(F.col("x.id").alias("one"), F.col("y.id").alias("two"), similarity.alias("similarity"))


def link_candidates(triples: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """``dataset_a, entity_a, dataset_b, entity_b, similarity`` from classified triples with ``dataset_id``.

    Labels are compared without regard to case, spacing, language and datatype. One that several entities of a
    dataset share identifies none of them and is left out there. An entity is never paired with itself. Each pair
    has the similarity of its most similar labels. Equal labels are compared once, however many datasets have them.
    """
    checkpoint_root(triples.sparkSession)
    named = triples.where((F.col("predicate") == LABEL) & (F.col("object_kind") == "literal") & ~is_blank("subject"))
    named = named.select("dataset_id", "subject", "object").distinct()
    named = named.select("dataset_id", "subject", compared_label(F.col("object")).alias("label")).where("label != ''")
    own = named.groupBy("dataset_id", "label").agg(F.min("subject").alias("entity"), F.max("subject").alias("last"))
    own = own.where("entity = last").select(F.md5("label").alias("id"), "label", "dataset_id", "entity").checkpoint()
    labels = own.select("id", "label").distinct()
    same = labels.select(F.col("id").alias("one"), F.col("id").alias("two"), F.lit(1.0).alias("similarity"))
    side = lambda name, end: own.select(F.col("id").alias(end), F.struct("dataset_id", "entity").alias(name))
    pairs = similar_labels(labels, least).unionByName(same).join(side("x", "one"), "one").join(side("y", "two"), "two")
    pairs = pairs.where((F.col("x.dataset_id") != F.col("y.dataset_id")) & (F.col("x.entity") != F.col("y.entity")))
    ends = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "similarity")
    return ends.groupBy("a", "b").agg(F.max("similarity").alias("similarity")).select(
        F.col("a.dataset_id").alias("dataset_a"),
        F.col("a.entity").alias("entity_a"),
        F.col("b.dataset_id").alias("dataset_b"),
        F.col("b.entity").alias("entity_b"),
        "similarity",
    )
