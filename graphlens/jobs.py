"""Jobs over one folder of input tables.

Every job takes a session and the folder that holds ``nt_lines``,
``datasets``, ``loaded_triples`` and ``saved_profiles`` as Parquet, reads the
tables it needs in full and returns a lazy DataFrame. Jobs that must write
(quarantines, CSV tables, JSON profiles, stores) write under a fresh folder
inside the session's shared checkpoint folder and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.operators import graph, inference, itemsets, keys, matching, rank, ranges, shapes, summary
from graphlens.operators.frames import Frames
from graphlens.operators.statistics import compute
from graphlens.plans import catalogue, export, ingest as ingest_plan, invariants, many, stored
from graphlens.plans.profile import profile_rows, profile_struct, statistic_results
from graphlens.session import materialized, work_folder
from graphlens.sources import ntriples as nt
from graphlens.sources import registry as reg
from graphlens.sources import tables
from graphlens.vocab import KIND_DATATYPE, KIND_OBJECT, KIND_TYPING

# The registry row profiled by ``profile_dataset`` when no paths are given.
DEFAULT_PROFILE_DATASET = "museum-objects"


# -- ingest ----------------------------------------------------------------------


def ntriples_scan(spark: SparkSession, folder: str) -> DataFrame:
    return reg.scan_registered(tables.lines(spark, folder), tables.registry(spark, folder))


def ntriples_parse(spark: SparkSession, folder: str) -> DataFrame:
    return nt.parse_triples(tables.lines(spark, folder))


def literal_split(spark: SparkSession, folder: str) -> DataFrame:
    return nt.literal_split(tables.lines(spark, folder))


def term_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return nt.escaped_literals(tables.lines(spark, folder))


def ntriples_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines, written to a quarantine table and read back."""
    out = work_folder(spark, "quarantine")
    nt.rejected_lines(tables.lines(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def triple_classify(spark: SparkSession, folder: str) -> DataFrame:
    return nt.classify(tables.lines(spark, folder))


def typing_assertions(spark: SparkSession, folder: str) -> DataFrame:
    return nt.select_kind(tables.lines(spark, folder), KIND_TYPING, ["subject", "object"])


def object_assertions(spark: SparkSession, folder: str) -> DataFrame:
    return nt.select_kind(tables.lines(spark, folder), KIND_OBJECT, ["subject", "predicate", "object"])


def datatype_assertions(spark: SparkSession, folder: str) -> DataFrame:
    return nt.select_kind(
        tables.lines(spark, folder), KIND_DATATYPE, ["subject", "predicate", "object", "datatype", "lang"]
    )


def ntriples_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return nt.file_report(tables.lines(spark, folder))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return reg.manifest(tables.lines(spark, folder), tables.registry(spark, folder))


def ntriples_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "ingest")
    result = ingest_plan.ingest(
        tables.lines(spark, folder), tables.registry(spark, folder), f"{out}/triples", f"{out}/quarantine"
    )
    return result.triples


# -- statistics over loaded triples ------------------------------------------------


def _stat(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return compute(name, tables.loaded_triples(spark, folder), reg.namespaces_by_name(tables.registry(spark, folder)))


def concepts_by_namespace(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "concepts_by_namespace")


def properties_by_namespace(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "properties_by_namespace")


def entity_count(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "entity_count")


def blank_object_count(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "blank_object_count")


def blank_subject_count(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "blank_subject_count")


def datatype_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "datatype_histogram")


def language_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "language_histogram")


def outgoing_links(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "outgoing_links")


def incoming_links(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "incoming_links")


def labelled_entities(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "labelled_entities")


def typed_literals(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "typed_literals")


def untyped_literals(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "untyped_literals")


def vocabulary_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "vocabulary_usage")


def same_as_links(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "same_as_links")


def same_as_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "same_as_coverage")


def literal_length(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "literal_length")


def typed_entities(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "typed_entities")


def untyped_entities(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "untyped_entities")


def triples_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "triples_per_entity")


def predicates_per_subject(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "predicates_per_subject")


def predicates_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "predicates_per_pair")


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "out_degree")


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "in_degree")


def predicate_triples(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "predicate_triples")


def predicate_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "predicate_subjects")


def predicate_objects(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "predicate_objects")


def subject_object_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "subject_object_ratio")


def subject_predicate_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "subject_predicate_ratio")


def predicate_object_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "predicate_object_ratio")


def rare_predicates(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "rare_predicates")


def types_per_subject(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "types_per_subject")


def typing_assertion_count(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "typing_assertion_count")


def datatype_assertion_count(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "datatype_assertion_count")


def object_assertion_count(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "object_assertion_count")


def blank_assertion_count(spark: SparkSession, folder: str) -> DataFrame:
    return _stat(spark, folder, "blank_assertion_count")


# -- graph operators ------------------------------------------------------------------


def distinct_triple_count(spark: SparkSession, folder: str) -> DataFrame:
    return graph.distinct_triple_count(tables.loaded_triples(spark, folder))


def top_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return graph.top_subjects(tables.loaded_triples(spark, folder), 10)


def interlink_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.interlink_counts(tables.loaded_triples(spark, folder), tables.registry(spark, folder))


def same_as_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return graph.same_as_clusters(tables.loaded_triples(spark, folder))


def entity_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    return graph.entity_count_approx(tables.loaded_triples(spark, folder))


def predicate_subjects_approx(spark: SparkSession, folder: str) -> DataFrame:
    return graph.predicate_subjects_approx(tables.loaded_triples(spark, folder))


def predicate_objects_approx(spark: SparkSession, folder: str) -> DataFrame:
    return graph.predicate_objects_approx(tables.loaded_triples(spark, folder))


def untyped_entity_type_guess(spark: SparkSession, folder: str) -> DataFrame:
    return graph.untyped_entity_type_guess(tables.loaded_triples(spark, folder))


# -- profiles of loaded triples ---------------------------------------------------------


def _loaded_frames(spark: SparkSession, folder: str) -> Frames:
    return Frames(
        tables.loaded_triples(spark, folder),
        reg.namespaces_by_name(tables.registry(spark, folder)),
        persist=True,
    )


def profile_from_triples(spark: SparkSession, folder: str) -> DataFrame:
    with _loaded_frames(spark, folder) as frames:
        return materialized(profile_rows(frames), "profile-rows")


def profile_invariant_check(spark: SparkSession, folder: str) -> DataFrame:
    with _loaded_frames(spark, folder) as frames:
        return materialized(invariants.check_invariants(profile_rows(frames), frames.t), "invariants")


def profile_json_export(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "profiles")
    with _loaded_frames(spark, folder) as frames:
        export.write_profiles_json(profile_struct(frames), out)
    return export.profiles_json_rows(spark, out)


def _statistics_written(spark: SparkSession, folder: str) -> str:
    """The new folder that holds all statistics of the loaded triples as CSV."""
    out = work_folder(spark, "statistics")
    with _loaded_frames(spark, folder) as frames:
        names = [row[0] for row in frames.datasets.select("dataset").collect()]
        export.write_statistics_csv(statistic_results(frames), out, names)
    return out


def statistic_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    out = _statistics_written(spark, folder)
    return export.statistics_csv_row_counts(spark, out, tables.loaded_triples(spark, folder).select("dataset").distinct())


def statistic_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Statistic CSVs written from the loaded triples, read back with typed columns."""
    return export.statistics_csv_rows(spark, _statistics_written(spark, folder))


# -- profiles of registered N-Triples datasets ---------------------------------------------


def profile_dataset(spark: SparkSession, folder: str, name: str = DEFAULT_PROFILE_DATASET) -> DataFrame:
    """The registry row named ``name`` profiled from its own paths and home namespaces."""
    row = (
        tables.registry(spark, folder)
        .where(F.col("dataset_name") == name)
        .orderBy("registered_at", "dataset_id")
        .select("paths", "home")
        .first()
    )
    if row is None:
        raise ValueError(f"no registered dataset named {name!r}")
    out = work_folder(spark, "profile-dataset")
    return many.profile_dataset(tables.lines(spark, folder), row["paths"] or [], row["home"], out)


def class_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Which predicates the instances of each class carry, how completely and how often."""
    return shapes.class_shapes(tables.loaded_triples(spark, folder))


def schema_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """How types connect in each registered dataset: subject type, predicate, object type and frequency."""
    return shapes.schema_patterns(ntriples_ingest(spark, folder))


def class_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of predicates that tell the instances of each class apart."""
    return keys.class_keys(tables.loaded_triples(spark, folder))


def frequent_predicate_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Which predicates often occur together on one subject."""
    return itemsets.frequent_predicate_sets(tables.loaded_triples(spark, folder))


def value_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Which properties, within and across datasets, share values."""
    return itemsets.value_overlaps(tables.loaded_triples(spark, folder))


def entity_rank(spark: SparkSession, folder: str) -> DataFrame:
    """How centrally each resource of a dataset is linked."""
    return rank.entity_rank(tables.loaded_triples(spark, folder))


def link_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Entities of different registered datasets whose labels are similar."""
    return matching.link_candidates(ntriples_ingest(spark, folder))


def structural_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The kinds of nodes that each dataset has, told apart by their links, and how they connect."""
    return summary.structural_summary(tables.loaded_triples(spark, folder))


def literal_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The range of each property's numbers and dates, and how many are malformed."""
    return ranges.literal_ranges(ntriples_ingest(spark, folder))


def inferred_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statements that each dataset implies by its hierarchies, domains and ranges."""
    return inference.inferred_statements(ntriples_ingest(spark, folder))


def void_description(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Describe every dataset in the VoID vocabulary, as N-Triples under ``out`` or a new work folder."""
    out = out or work_folder(spark, "void")
    return catalogue.write_descriptions(ntriples_ingest(spark, folder), tables.registry(spark, folder), out)


def dangling_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links into registered datasets whose targets those datasets never describe."""
    return graph.dangling_links(ntriples_ingest(spark, folder), tables.registry(spark, folder))


def dataset_delta(
    spark: SparkSession,
    folder: str,
    old: tuple[str, ...] = ("corpus/recipes-old/",),
    new: tuple[str, ...] = ("corpus/recipes/",),
) -> DataFrame:
    """Statements added and removed between two versions of a dataset, each given by its paths."""
    version = lambda paths: nt.parse_triples(reg.in_paths(tables.lines(spark, folder), list(paths)))
    return shapes.version_delta(version(old), version(new))


def profile_many(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "profile-many")
    return many.profile_many(tables.lines(spark, folder), tables.registry(spark, folder), out)


def profile_pending(spark: SparkSession, folder: str) -> DataFrame:
    out = work_folder(spark, "profile-pending")
    return many.profile_pending(
        tables.lines(spark, folder),
        tables.registry(spark, folder),
        tables.saved_profiles(spark, folder),
        f"{out}/store",
        f"{out}/datasets",
    )


def profile_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Saved profiles merged with this run's pending profiles; the merged store is written and read back."""
    out = work_folder(spark, "profile-store")
    saved = tables.saved_profiles(spark, folder)
    many.profile_pending(
        tables.lines(spark, folder), tables.registry(spark, folder), saved, f"{out}/new", f"{out}/datasets"
    )
    new = export.read_profiles_json(spark, f"{out}/new", key="dataset_id")
    new_docs = new.select("dataset_id", F.to_json(F.struct(*[c for c in new.columns if c != "dataset_id"])).alias("profile_json"))
    merged = stored.store_upsert(saved, new_docs)
    merged.write.mode("overwrite").parquet(f"{out}/store")
    return spark.read.parquet(f"{out}/store").select("dataset_id", "origin", "kept_profile_id")


def profile_scan(spark: SparkSession, folder: str) -> DataFrame:
    return stored.scan_profiles(tables.saved_profiles(spark, folder))


def profile_latest(spark: SparkSession, folder: str) -> DataFrame:
    return stored.latest_profiles(tables.registry(spark, folder), tables.saved_profiles(spark, folder))


def profile_diff(spark: SparkSession, folder: str) -> DataFrame:
    registry = tables.registry(spark, folder)
    current = many.profile_many(tables.lines(spark, folder), registry)
    return stored.profile_diff(current, registry, tables.saved_profiles(spark, folder))
