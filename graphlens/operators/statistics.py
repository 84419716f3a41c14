"""The 35 dataset statistics, each defined once over a shared frame.

A statistic is a function of ``Frames`` returning ``dataset`` plus its output
columns. Statistics over the same frame select from one grouped aggregate;
Catalyst prunes the aggregates a single statistic does not use, and the full
profile evaluates all of a frame's aggregates in one pass.

Summaries (``min, avg, max``) are doubles over the terms that have at least
one matching triple, so their ``min`` is at least 1; they are null when no
term qualifies. Histograms have one row per key and are ordered by count
descending, then key, only where they are written out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.functions.terms import is_home
from graphlens.operators.frames import Frames
from graphlens.vocab import (
    KIND_BNODE,
    KIND_DATATYPE,
    KIND_OBJECT,
    KIND_TYPING,
    LABEL,
    LANGUAGE_TAG_PATTERN,
    SAME_AS,
    TYPE,
    XSD_STRING,
)


def _mam(values: Column) -> list[Column]:
    return [
        F.min(values).cast("double").alias("min"),
        F.avg(values).cast("double").alias("avg"),
        F.max(values).cast("double").alias("max"),
    ]


# -- grouped aggregates shared by several statistics -------------------------


def triple_counts(f: Frames) -> DataFrame:
    return f.memo("triple_counts", lambda fr: fr.shared(_triple_counts(fr)))


def _triple_counts(f: Frames) -> DataFrame:
    t = f.t
    kind = F.col("kind")
    dt = kind == KIND_DATATYPE
    untyped_or_string = dt & (F.col("datatype").isNull() | (F.col("datatype") == XSD_STRING))
    return t.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_if(F.col("object_kind") == "bnode").alias("nBNodesObject"),
        F.count_if(F.col("s_blank")).alias("nBNodesSubject"),
        F.count_if(dt & F.col("datatype").isNotNull()).alias("nLiteralsWithType"),
        F.count_if(dt & F.col("datatype").isNull()).alias("nLiteralsWithoutType"),
        F.avg(F.when(untyped_or_string, F.length("object"))).cast("double").alias("AVGLengthLiterals"),
        F.count_if(kind == KIND_TYPING).alias("nTypingAssertions"),
        F.count_if(dt).alias("nDatatypeRelationalAssertions"),
        F.count_if(kind == KIND_OBJECT).alias("nObjectRelationalAssertions"),
        F.count_if(kind == KIND_BNODE).alias("nBlankNodesAssertions"),
    )


def link_counts(f: Frames) -> DataFrame:
    return f.memo("link_counts", lambda fr: fr.shared(_link_counts(fr)))


def _link_counts(f: Frames) -> DataFrame:
    links = f.object_links
    counts = links.groupBy("dataset").agg(
        F.count_if(F.col("s_home") & ~F.col("o_home")).alias("nOutgoingLinks"),
        F.count_if(F.col("o_home") & ~F.col("s_home")).alias("nIncomingLinks"),
    )
    return (
        f.datasets.join(counts, "dataset", "left")
        .select(
            "dataset",
            F.coalesce("nOutgoingLinks", F.lit(0)).alias("nOutgoingLinks"),
            F.coalesce("nIncomingLinks", F.lit(0)).alias("nIncomingLinks"),
        )
    )


def subject_summary(f: Frames) -> DataFrame:
    return f.memo("subject_summary", lambda fr: fr.shared(_subject_summary(fr)))


def _subject_summary(f: Frames) -> DataFrame:
    s = f.by_subject
    ent = F.col("entity")
    n_nontype = F.col("n_all") - F.col("n_type")
    return s.groupBy("dataset").agg(
        F.count_if(ent).alias("numEntities"),
        F.count_if(ent & (F.col("n_same_as") > 0)).alias("withOwlSemeas"),
        F.count_if(ent & (F.col("n_same_as") == 0)).alias("withoutOwlSemeas"),
        F.count_if(ent & (F.col("n_type") == 0)).alias("nUntypedSubject"),
        F.min(F.when(ent & (F.col("n_rel") > 0), F.col("n_rel"))).cast("double").alias("te_min"),
        F.avg(F.when(ent & (F.col("n_rel") > 0), F.col("n_rel"))).cast("double").alias("te_avg"),
        F.max(F.when(ent & (F.col("n_rel") > 0), F.col("n_rel"))).cast("double").alias("te_max"),
        F.min("n_pred").cast("double").alias("sp_min"),
        F.avg("n_pred").cast("double").alias("sp_avg"),
        F.max("n_pred").cast("double").alias("sp_max"),
        F.stddev_samp("n_pred").cast("double").alias("sp_sd"),
        F.min(F.when(n_nontype > 0, n_nontype)).cast("double").alias("sc_min"),
        F.avg(F.when(n_nontype > 0, n_nontype)).cast("double").alias("sc_avg"),
        F.max(F.when(n_nontype > 0, n_nontype)).cast("double").alias("sc_max"),
    )


def _of_predicate(f: Frames, predicate: str, *measures: Column) -> DataFrame:
    """Measures over the subjects with triples of one predicate; datasets without any have nulls."""
    return f.datasets.join(f.subjects_of(predicate).groupBy("dataset").agg(*measures), "dataset", "left")


def predicate_summary(f: Frames) -> DataFrame:
    return f.memo("predicate_summary", lambda fr: fr.shared(_predicate_summary(fr)))


def _predicate_summary(f: Frames) -> DataFrame:
    bp = f.with_home(f.by_predicate)
    home = is_home("predicate")
    return bp.groupBy("dataset").agg(
        F.count_if(home).alias("p_with"),
        F.count_if(~home).alias("p_without"),
        F.count_if(F.col("nTriples") == 1).alias("nRarePradicate"),
    )


def _select(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.select("dataset", *[F.col(src).alias(dst) for dst, src in mapping.items()])


# -- the statistics ------------------------------------------------------------


def concepts_by_namespace(f: Frames) -> DataFrame:
    concepts = f.with_home(
        f.by_predicate_object.where(F.col("predicate") == TYPE).select("dataset", "okey").distinct()
    )
    home = is_home("okey")
    counts = concepts.groupBy("dataset").agg(
        F.count_if(home).alias("withPLD"), F.count_if(~home).alias("withoutPLD")
    )
    return f.datasets.join(counts, "dataset", "left").select(
        "dataset",
        F.coalesce("withPLD", F.lit(0)).alias("withPLD"),
        F.coalesce("withoutPLD", F.lit(0)).alias("withoutPLD"),
    )


def properties_by_namespace(f: Frames) -> DataFrame:
    return _select(predicate_summary(f), {"withPLD": "p_with", "withoutPLD": "p_without"})


def entity_count(f: Frames) -> DataFrame:
    return _select(subject_summary(f), {"numEntities": "numEntities"})


def blank_object_count(f: Frames) -> DataFrame:
    return _select(triple_counts(f), {"nBNodesObject": "nBNodesObject"})


def blank_subject_count(f: Frames) -> DataFrame:
    return _select(triple_counts(f), {"nBNodesSubject": "nBNodesSubject"})


def datatype_histogram(f: Frames) -> DataFrame:
    lt = f.literal_tags.where(F.col("datatype").isNotNull())
    return lt.groupBy("dataset", "datatype").agg(F.sum("n").alias("nDatatype"))


def language_histogram(f: Frames, tag_pattern: str = LANGUAGE_TAG_PATTERN) -> DataFrame:
    lt = f.literal_tags.where(F.col("lang").rlike(tag_pattern))
    return lt.groupBy("dataset", F.concat(F.lit("@"), F.col("lang")).alias("language")).agg(
        F.sum("n").alias("nLanguage")
    )


def outgoing_links(f: Frames) -> DataFrame:
    return _select(link_counts(f), {"nOutgoingLinks": "nOutgoingLinks"})


def incoming_links(f: Frames) -> DataFrame:
    return _select(link_counts(f), {"nIncomingLinks": "nIncomingLinks"})


def labelled_entities(f: Frames) -> DataFrame:
    found = _of_predicate(f, LABEL, F.count_if("entity").alias("nRdfsLabel"))
    return found.fillna(0)


def typed_literals(f: Frames) -> DataFrame:
    return _select(triple_counts(f), {"nLiteralsWithType": "nLiteralsWithType"})


def untyped_literals(f: Frames) -> DataFrame:
    return _select(triple_counts(f), {"nLiteralsWithoutType": "nLiteralsWithoutType"})


def vocabulary_usage(f: Frames) -> DataFrame:
    return f.vocabularies


def same_as_links(f: Frames) -> DataFrame:
    entities = F.when(F.col("entity"), F.col("n"))
    return _of_predicate(f, SAME_AS, *_mam(entities), F.sum("n").cast("double").alias("triple")).fillna(0, ["triple"])


def same_as_coverage(f: Frames) -> DataFrame:
    return _select(subject_summary(f), {"withOwlSemeas": "withOwlSemeas", "withoutOwlSemeas": "withoutOwlSemeas"})


def literal_length(f: Frames) -> DataFrame:
    return _select(triple_counts(f), {"AVGLengthLiterals": "AVGLengthLiterals"})


def typed_entities(f: Frames) -> DataFrame:
    return _of_predicate(f, TYPE, F.count_if("entity").alias("nTypedSubject")).fillna(0)


def untyped_entities(f: Frames) -> DataFrame:
    return _select(subject_summary(f), {"nUntypedSubject": "nUntypedSubject"})


def triples_per_entity(f: Frames) -> DataFrame:
    return _select(subject_summary(f), {"min": "te_min", "avg": "te_avg", "max": "te_max"})


def predicates_per_subject(f: Frames) -> DataFrame:
    return _select(
        subject_summary(f), {"min": "sp_min", "avg": "sp_avg", "max": "sp_max", "standardDeviation": "sp_sd"}
    )


def predicates_per_pair(f: Frames) -> DataFrame:
    return f.by_pair.groupBy("dataset").agg(*_mam(F.col("n")))


def out_degree(f: Frames) -> DataFrame:
    return _select(subject_summary(f), {"min": "sc_min", "avg": "sc_avg", "max": "sc_max"})


def in_degree(f: Frames) -> DataFrame:
    agg = f.by_object.groupBy("dataset").agg(*_mam(F.col("n")))
    return f.datasets.join(agg, "dataset", "left")


def predicate_triples(f: Frames) -> DataFrame:
    return f.by_predicate.select("dataset", "predicate", "nTriples")


def predicate_subjects(f: Frames) -> DataFrame:
    return f.by_predicate.select("dataset", "predicate", "nSubjects")


def predicate_objects(f: Frames) -> DataFrame:
    po = f.by_predicate_object.where(F.col("predicate") != TYPE)
    return po.groupBy("dataset", "predicate").agg(F.count(F.lit(1)).alias("nObjects"))


def subject_object_ratio(f: Frames) -> DataFrame:
    r = f.term_roles("out", "inn").where((F.col("out") + F.col("inn")) > 0)
    ratio = F.col("out") / (F.col("out") + F.col("inn"))
    agg = r.groupBy("dataset").agg(*_mam(ratio))
    return f.datasets.join(agg, "dataset", "left")


def subject_predicate_ratio(f: Frames) -> DataFrame:
    s = F.when(F.col("term").startswith(f.excluded_prefix), F.lit(0)).otherwise(F.col("s"))
    r = f.term_roles("s", "p").select("dataset", s.alias("s"), "p").where((F.col("s") + F.col("p")) > 0)
    agg = r.groupBy("dataset").agg(*_mam(F.col("s") / (F.col("s") + F.col("p"))))
    return f.datasets.join(agg, "dataset", "left")


def predicate_object_ratio(f: Frames) -> DataFrame:
    r = f.predicate_object_roles
    return r.groupBy("dataset").agg(*_mam(F.col("p") / (F.col("p") + F.col("o"))))


def rare_predicates(f: Frames) -> DataFrame:
    return _select(predicate_summary(f), {"nRarePradicate": "nRarePradicate"})


def types_per_subject(f: Frames) -> DataFrame:
    return _of_predicate(f, TYPE, *_mam(F.col("n")))


def typing_assertion_count(f: Frames) -> DataFrame:
    return _select(triple_counts(f), {"nTypingAssertions": "nTypingAssertions"})


def datatype_assertion_count(f: Frames) -> DataFrame:
    return _select(triple_counts(f), {"nDatatypeRelationalAssertions": "nDatatypeRelationalAssertions"})


def object_assertion_count(f: Frames) -> DataFrame:
    return _select(triple_counts(f), {"nObjectRelationalAssertions": "nObjectRelationalAssertions"})


def blank_assertion_count(f: Frames) -> DataFrame:
    return _select(triple_counts(f), {"nBlankNodesAssertions": "nBlankNodesAssertions"})


# -- the catalogue -------------------------------------------------------------

SCALAR = "scalar"
PAIR = "pair"
SUMMARY = "summary"
HISTOGRAM = "histogram"


@dataclass(frozen=True)
class Statistic:
    """One statistic: its name, profile field, shape and output columns.

    ``columns`` are the output columns after ``dataset`` (for a histogram:
    key column, then count column). ``counts`` are the columns that are 0,
    not absent, for a dataset without triples.
    """

    name: str
    field: str
    shape: str
    columns: tuple[str, ...]
    compute: Callable[[Frames], DataFrame]
    counts: tuple[str, ...] = field(default=())

    @property
    def key(self) -> str | None:
        return self.columns[0] if self.shape == HISTOGRAM else None

    @property
    def measures(self) -> tuple[str, ...]:
        return self.columns[1:] if self.shape == HISTOGRAM else self.columns

    @property
    def types(self) -> dict[str, str]:
        """Spark SQL type of every output column."""
        out = {}
        for c in self.columns:
            if self.shape == HISTOGRAM:
                out[c] = "string" if c == self.key else "bigint"
            elif self.shape == SUMMARY or c == "AVGLengthLiterals":
                out[c] = "double"
            else:
                out[c] = "bigint"
        return out


def _scalar(name, fld, col, fn, is_count=True):
    return Statistic(name, fld, SCALAR, (col,), fn, (col,) if is_count else ())


_MAM = ("min", "avg", "max")

STATISTICS: tuple[Statistic, ...] = (
    Statistic("concepts_by_namespace", "countConceptsPLD", PAIR, ("withPLD", "withoutPLD"), concepts_by_namespace, ("withPLD", "withoutPLD")),
    Statistic("properties_by_namespace", "countPropertiesPLD", PAIR, ("withPLD", "withoutPLD"), properties_by_namespace, ("withPLD", "withoutPLD")),
    _scalar("entity_count", "numEntities", "numEntities", entity_count),
    _scalar("blank_object_count", "bNodesObject", "nBNodesObject", blank_object_count),
    _scalar("blank_subject_count", "bNodesSubject", "nBNodesSubject", blank_subject_count),
    Statistic("datatype_histogram", "datatypes", HISTOGRAM, ("datatype", "nDatatype"), datatype_histogram),
    Statistic("language_histogram", "languages", HISTOGRAM, ("language", "nLanguage"), language_histogram),
    _scalar("outgoing_links", "outgoingLinks", "nOutgoingLinks", outgoing_links),
    _scalar("incoming_links", "incomingLinks", "nIncomingLinks", incoming_links),
    _scalar("labelled_entities", "rdfsLabel", "nRdfsLabel", labelled_entities),
    _scalar("typed_literals", "literalsWithType", "nLiteralsWithType", typed_literals),
    _scalar("untyped_literals", "literalsWithoutType", "nLiteralsWithoutType", untyped_literals),
    Statistic("vocabulary_usage", "vocabularies", HISTOGRAM, ("vocabulary", "count"), vocabulary_usage),
    Statistic("same_as_links", "sameAsLink", SUMMARY, (*_MAM, "triple"), same_as_links, ("triple",)),
    Statistic("same_as_coverage", "owlSameas", PAIR, ("withOwlSemeas", "withoutOwlSemeas"), same_as_coverage, ("withOwlSemeas", "withoutOwlSemeas")),
    _scalar("literal_length", "avgLengthLiterals", "AVGLengthLiterals", literal_length, is_count=False),
    _scalar("typed_entities", "typedSubject", "nTypedSubject", typed_entities),
    _scalar("untyped_entities", "untypedSubject", "nUntypedSubject", untyped_entities),
    Statistic("triples_per_entity", "triplesEntity", SUMMARY, _MAM, triples_per_entity),
    Statistic("predicates_per_subject", "subjectPredicates", SUMMARY, (*_MAM, "standardDeviation"), predicates_per_subject),
    Statistic("predicates_per_pair", "subjectObject", SUMMARY, _MAM, predicates_per_pair),
    Statistic("out_degree", "subjectCount", SUMMARY, _MAM, out_degree),
    Statistic("in_degree", "objectCount", SUMMARY, _MAM, in_degree),
    Statistic("predicate_triples", "predicateTriples", HISTOGRAM, ("predicate", "nTriples"), predicate_triples),
    Statistic("predicate_subjects", "predicateSubjects", HISTOGRAM, ("predicate", "nSubjects"), predicate_subjects),
    Statistic("predicate_objects", "predicateObjects", HISTOGRAM, ("predicate", "nObjects"), predicate_objects),
    Statistic("subject_object_ratio", "subjectObjectRatio", SUMMARY, _MAM, subject_object_ratio),
    Statistic("subject_predicate_ratio", "subjectPredicateRatio", SUMMARY, _MAM, subject_predicate_ratio),
    Statistic("predicate_object_ratio", "predicateObjectRatio", SUMMARY, _MAM, predicate_object_ratio),
    _scalar("rare_predicates", "rarePredicate", "nRarePradicate", rare_predicates),
    Statistic("types_per_subject", "countTypedSubject", SUMMARY, _MAM, types_per_subject),
    _scalar("typing_assertion_count", "countTypingAssertions", "nTypingAssertions", typing_assertion_count),
    _scalar("datatype_assertion_count", "countDatatypeRelationalAssertions", "nDatatypeRelationalAssertions", datatype_assertion_count),
    _scalar("object_assertion_count", "countObjectRelationalAssertions", "nObjectRelationalAssertions", object_assertion_count),
    _scalar("blank_assertion_count", "countBlankNodesAssertions", "nBlankNodesAssertions", blank_assertion_count),
)

BY_NAME: dict[str, Statistic] = {s.name: s for s in STATISTICS}
BY_FIELD: dict[str, Statistic] = {s.field: s for s in STATISTICS}


def compute(name: str, triples: DataFrame, namespaces: DataFrame | None = None) -> DataFrame:
    """One statistic over a triples table, with ``dataset`` and the statistic's columns."""
    stat = BY_NAME[name]
    out = stat.compute(Frames(triples, namespaces))
    return out.select("dataset", *[F.col(c).cast(t).alias(c) for c, t in stat.types.items()])
