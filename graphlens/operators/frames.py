"""Shared aggregate frames that the 35 statistics are defined over.

Every frame is keyed by ``dataset`` first. Each one is built lazily and only
once per ``Frames`` object, so when several statistics are evaluated together
their plans share the same subtrees and Spark reuses the shuffles. Every
frame is a partial-then-final hash aggregation, so a hot key (a subject or
object that holds a large share of all triples) is collapsed on the map side
before it reaches the shuffle.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.functions.terms import (
    assertion_kind,
    is_blank,
    is_home,
    is_namespace_stub,
    is_relational,
    namespace_of,
    object_key,
    parent_namespace,
)
from graphlens.session import sized_broadcast
from graphlens.vocab import (
    EXCLUDED_PREFIX,
    KIND_DATATYPE,
    KIND_OBJECT,
    KIND_TYPING,
    LABEL,
    SAME_AS,
    TYPE,
)

TRIPLE_INPUT = ("dataset", "subject", "predicate", "object", "object_kind", "datatype", "lang")


def prepare_triples(triples: DataFrame) -> DataFrame:
    """Project the triple columns and add ``kind``, ``okey`` and ``s_blank``."""
    cols = [F.col(c) for c in TRIPLE_INPUT]
    kind = F.col("kind") if "kind" in triples.columns else assertion_kind()
    return triples.select(
        *cols,
        kind.alias("kind"),
        object_key().alias("okey"),
        is_blank("subject").alias("s_blank"),
    )


class Frames:
    """Lazily built aggregates over one triples table.

    ``triples`` has ``dataset, subject, predicate, object, object_kind,
    datatype, lang`` (``kind`` is derived when absent). ``namespaces`` has
    ``dataset, home`` and may be None, in which case nothing is home.
    ``excluded_prefix`` is the prefix whose terms take no subject role in the
    subject/predicate ratio and no object role in the predicate/object ratio.
    With ``persist``, use it in a ``with`` block, which releases the caches at its end.
    """

    def __init__(
        self,
        triples: DataFrame,
        namespaces: DataFrame | None = None,
        *,
        persist: bool = False,
        triples_cached: bool = False,
        excluded_prefix: str = EXCLUDED_PREFIX,
    ):
        t = prepare_triples(triples)
        self.persist = persist
        self.cached: list[DataFrame] = []
        # A caller that already cached the triples (with other rows beside
        # them) keeps that one copy; the derived columns are cheap to redo.
        if not triples_cached:
            t = self.shared(t)
        self.t = t
        self.spark = triples.sparkSession
        self._namespaces = namespaces
        self.excluded_prefix = excluded_prefix
        self._memo: dict[str, DataFrame] = {}

    def memo(self, key: str, build) -> DataFrame:
        """``build(self)`` once per key, so statistics that share an aggregate share one plan."""
        if key not in self._memo:
            self._memo[key] = build(self)
        return self._memo[key]

    def shared(self, df: DataFrame) -> DataFrame:
        """A frame that several statistics read. When the whole profile is computed it is
        persisted, so each consumer reads it regardless of which columns it prunes."""
        if not self.persist:
            return df
        self.cached.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def __enter__(self) -> Frames:
        return self

    def __exit__(self, *_: object) -> None:
        """Release everything that was persisted; results must be written by then."""
        for df in reversed(self.cached):
            df.unpersist()
        self.cached.clear()

    # -- keys and namespaces -------------------------------------------------

    @cached_property
    def datasets(self) -> DataFrame:
        return self.shared(self.t.select("dataset").distinct())

    @cached_property
    def namespaces(self) -> DataFrame:
        if self._namespaces is None:
            return self.spark.createDataFrame([], "dataset string, home array<string>")
        return sized_broadcast(self._namespaces.select("dataset", "home"))

    def with_home(self, df: DataFrame) -> DataFrame:
        """``df`` with its dataset's ``home`` array (null when it has none)."""
        return df.join(self.namespaces, "dataset", "left")

    # -- triple grain --------------------------------------------------------

    @cached_property
    def object_links(self) -> DataFrame:
        """``object_relational`` triples with home flags of subject and object."""
        rel = self.with_home(self.t.where(F.col("kind") == KIND_OBJECT).select("dataset", "subject", "object"))
        return rel.select(
            "dataset",
            is_home("subject").alias("s_home"),
            is_home("object").alias("o_home"),
        )

    # -- subject grain -------------------------------------------------------

    @cached_property
    def by_subject(self) -> DataFrame:
        """Per subject: entity flag, counts of all, relational, TYPE, LABEL, SAME_AS and non-TYPE triples, distinct predicates.

        Spark drops the counts that nobody reads, and with the distinct one its extra shuffle.
        """
        p = F.col("predicate")
        return self.shared(
            self.t.groupBy("dataset", "subject")
            .agg(
                F.count_distinct("predicate").alias("n_pred"),
                F.count(F.lit(1)).alias("n_all"),
                F.count_if(is_relational()).alias("n_rel"),
                F.count_if(p == TYPE).alias("n_type"),
                F.count_if(p == LABEL).alias("n_label"),
                F.count_if(p == SAME_AS).alias("n_same_as"),
            )
            .withColumn("entity", ~is_blank("subject"))
        )

    def subjects_of(self, predicate: str) -> DataFrame:
        """``dataset, subject, n, entity`` for subjects with triples of one predicate.

        A single statistic reads only that predicate's triples; a full profile has all subjects at hand.
        """
        if self.persist:
            count = {TYPE: "n_type", LABEL: "n_label", SAME_AS: "n_same_as"}[predicate]
            return self.by_subject.where(F.col(count) > 0).select("dataset", "subject", F.col(count).alias("n"), "entity")
        own = self.t.where(F.col("predicate") == predicate).groupBy("dataset", "subject")
        return own.agg(F.count(F.lit(1)).alias("n")).withColumn("entity", ~is_blank("subject"))

    # -- predicate grain -----------------------------------------------------

    @cached_property
    def by_predicate(self) -> DataFrame:
        """Per predicate: triples and distinct subjects."""
        return self.shared(
            self.t.groupBy("dataset", "predicate").agg(
                F.count(F.lit(1)).alias("nTriples"),
                F.count_distinct("subject").alias("nSubjects"),
            )
        )

    @cached_property
    def by_predicate_object(self) -> DataFrame:
        """Triples per (predicate, object key)."""
        return self.shared(self.t.groupBy("dataset", "predicate", "okey").agg(F.count(F.lit(1)).alias("n")))

    @cached_property
    def by_object(self) -> DataFrame:
        """Non-TYPE triples per object key."""
        if self.persist:
            po = self.by_predicate_object.where(F.col("predicate") != TYPE)
            return po.groupBy("dataset", "okey").agg(F.sum("n").alias("n"))
        return self.t.where(F.col("predicate") != TYPE).groupBy("dataset", "okey").agg(F.count(F.lit(1)).alias("n"))

    @cached_property
    def by_pair(self) -> DataFrame:
        """Distinct predicates per (subject, object key)."""
        distinct = self.t.groupBy("dataset", "subject", "okey", "predicate").agg(F.lit(1).alias("_one"))
        return distinct.groupBy("dataset", "subject", "okey").agg(F.count(F.lit(1)).alias("n"))

    @cached_property
    def literal_tags(self) -> DataFrame:
        """``dt_relational`` triples per (datatype, language tag)."""
        dt = self.t.where(F.col("kind") == KIND_DATATYPE)
        return self.shared(dt.groupBy("dataset", "datatype", "lang").agg(F.count(F.lit(1)).alias("n")))

    # -- term roles ----------------------------------------------------------

    def term_roles(self, *roles: str) -> DataFrame:
        """Per term how many triples it has each role in, for terms with any of the ``roles``.

        ``out``: subject of relational, ``inn``: object of object_relational, ``s``: subject of any,
        ``p``: predicate of any triple. Each role comes from an aggregate, so hot terms are small by then.
        """
        sources = {
            "out": lambda: self.by_subject.select("dataset", F.col("subject").alias("term"), F.col("n_rel").alias("n")),
            "s": lambda: self.by_subject.select("dataset", F.col("subject").alias("term"), F.col("n_all").alias("n")),
            "p": lambda: self.by_predicate.select("dataset", F.col("predicate").alias("term"), F.col("nTriples").alias("n")),
            "inn": lambda: self.t.where(F.col("kind") == KIND_OBJECT)
            .groupBy("dataset", F.col("object").alias("term"))
            .agg(F.count(F.lit(1)).alias("n")),
        }
        parts = [sources[role]().withColumn("role", F.lit(role)) for role in roles]
        counts = [F.sum(F.when(F.col("role") == role, F.col("n")).otherwise(F.lit(0))).alias(role) for role in roles]
        return reduce(DataFrame.unionByName, parts).groupBy("dataset", "term").agg(*counts)

    @cached_property
    def predicate_object_roles(self) -> DataFrame:
        """Per predicate term: ``p`` and ``o``, the triples whose object text equals it (any kind)."""
        preds = self.by_predicate.select("dataset", F.col("predicate").alias("term"), F.col("nTriples").alias("p"))
        keys = sized_broadcast(preds.select("dataset", "term"))
        hits = (
            self.t.select("dataset", F.col("object").alias("term"))
            .join(keys, ["dataset", "term"], "inner")
            .groupBy("dataset", "term")
            .agg(F.count(F.lit(1)).alias("o"))
        )
        return preds.join(hits, ["dataset", "term"], "left").select(
            "dataset",
            "term",
            "p",
            F.when(F.col("term").startswith(self.excluded_prefix), F.lit(0))
            .otherwise(F.coalesce(F.col("o"), F.lit(0)))
            .alias("o"),
        )

    # -- vocabularies --------------------------------------------------------

    @cached_property
    def namespace_counts(self) -> DataFrame:
        """Term occurrences per namespace, with the namespace's parent."""
        t = self.t
        kind = F.col("kind")
        terms = t.select(
            "dataset",
            F.explode(
                F.when(kind.isin(KIND_TYPING, KIND_OBJECT), F.array("subject", "predicate", "object"))
                .when(kind == KIND_DATATYPE, F.array("subject", "predicate"))
                .otherwise(F.array().cast("array<string>"))
            ).alias("term"),
        )
        ns = terms.select("dataset", namespace_of("term").alias("ns")).where(~is_namespace_stub("ns"))
        counts = ns.groupBy("dataset", "ns").agg(F.count(F.lit(1)).alias("c"))
        return self.shared(counts.withColumn("parent", parent_namespace("ns")))

    @cached_property
    def vocabularies(self) -> DataFrame:
        """Namespaces whose parent is not a namespace, each with its count plus its direct children's."""
        nc = self.namespace_counts
        children = (
            nc.where(F.col("parent") != F.col("ns"))
            .groupBy("dataset", F.col("parent").alias("ns"))
            .agg(F.sum("c").alias("child_c"))
        )
        known = nc.select("dataset", F.col("ns").alias("parent"))
        survivors = nc.join(known, ["dataset", "parent"], "left_anti")
        return survivors.join(children, ["dataset", "ns"], "left").select(
            "dataset",
            F.col("ns").alias("vocabulary"),
            (F.col("c") + F.coalesce(F.col("child_c"), F.lit(0))).alias("count"),
        )
