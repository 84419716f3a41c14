"""The dataset registry: names, home namespaces and the files each dataset covers.

A registry row lists paths: an entry ending in ``/`` covers every file whose
path starts with it, any other entry covers one exact file. Lines are assigned
to rows by exact lookups only: each line's file yields its own path and every
folder prefix of it (``a/``, ``a/b/``), and those candidates are looked up
among the registry entries. Entries of a row that another entry of the same row already
covers are dropped first, so no line is assigned twice to one row.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.session import sized_broadcast

# Registries with at most this many path entries are looked up as a literal map.
LOOKUP_ENTRY_LIMIT = 10_000


def default_name(paths: F.Column) -> F.Column:
    """The last ``/`` segment of the first path without its last ``.`` extension; null without paths."""
    seg = F.regexp_extract(F.try_element_at(paths, F.lit(1)), r"([^/]*)$", 1)
    return F.regexp_replace(seg, r"\.[^.]*$", "")


def dataset_names(registry: DataFrame) -> DataFrame:
    """``dataset_id, dataset``: the stored name, or the default from the first path when null."""
    return registry.select(
        "dataset_id",
        F.coalesce(F.col("dataset_name"), default_name(F.col("paths"))).alias("dataset"),
    )


def clean_home(home: F.Column) -> F.Column:
    """Home entries in order with nulls and later repeats removed; ``[]`` when null."""
    return F.array_distinct(F.filter(F.coalesce(home, F.array().cast("array<string>")), lambda h: h.isNotNull()))


def namespaces_by_name(registry: DataFrame) -> DataFrame:
    """``dataset, home`` keyed by the registered name: every row with that exact name contributes.

    Used for triples that carry a dataset name. Rows without a name match nothing.
    """
    return (
        registry.where(F.col("dataset_name").isNotNull())
        .select(F.col("dataset_name").alias("dataset"), F.explode(clean_home(F.col("home"))).alias("ns"))
        .groupBy("dataset")
        .agg(F.array_sort(F.collect_set("ns")).alias("home"))
    )


def namespaces_by_id(registry: DataFrame) -> DataFrame:
    """``dataset, home`` keyed by ``dataset_id``: each row with its own home list."""
    return registry.select(F.col("dataset_id").alias("dataset"), clean_home(F.col("home")).alias("home"))


def path_entries(registry: DataFrame) -> DataFrame:
    """``dataset_id, entry`` for every path entry that no other entry of the same row covers."""
    entries = (
        registry.where(F.col("paths").isNotNull())
        .select("dataset_id", F.explode("paths").alias("entry"))
        .where(F.col("entry").isNotNull())
        .distinct()
    )
    other = entries.select(F.col("dataset_id").alias("o_id"), F.col("entry").alias("o_entry"))
    covered = entries.join(
        other,
        (F.col("dataset_id") == F.col("o_id"))
        & (F.col("entry") != F.col("o_entry"))
        & F.col("o_entry").endswith("/")
        & F.col("entry").startswith(F.col("o_entry")),
        "left_semi",
    )
    return entries.join(covered, ["dataset_id", "entry"], "left_anti")


def in_paths(lines: DataFrame, paths: list[str]) -> DataFrame:
    """The lines of the files that any of the paths covers; the filter reaches the table's scan."""
    folders = [F.col("file").startswith(p) for p in paths if p is not None and p.endswith("/")]
    tests = [F.col("file").isin([p for p in paths if p is not None and not p.endswith("/")]), *folders]
    # Joined in pairs: a chain of very many conditions would be too deep to plan.
    while len(tests) > 1:
        tests = [reduce(or_, tests[i : i + 2]) for i in range(0, len(tests), 2)]
    return lines.where(tests[0])


def path_candidates(file: F.Column) -> F.Column:
    """The file itself and every folder prefix of it that ends in ``/``."""
    parts = F.split(file, "/")
    n = F.size(parts)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )
    return F.array_distinct(F.concat(F.array(file), F.when(n > 1, prefixes).otherwise(F.array().cast("array<string>"))))


def entry_lookup(registry: DataFrame, limit: int = LOOKUP_ENTRY_LIMIT) -> F.Column | None:
    """A literal ``map<entry, array<dataset_id>>`` of the registry's path entries.

    None when there are more than ``limit`` entries; only that many rows
    are ever fetched to the driver.
    """
    rows = path_entries(registry).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    ids: dict[str, list[str]] = defaultdict(list)
    for r in rows:
        ids[r["entry"]].append(r["dataset_id"])
    if not ids:
        return F.create_map().cast("map<string,array<string>>")
    return F.create_map(
        *[x for entry in sorted(ids) for x in (F.lit(entry), F.array(*[F.lit(i) for i in sorted(ids[entry])]))]
    )


def assign_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Each line once per registry row that covers its file, with ``dataset_id`` first.

    A registry of up to ``LOOKUP_ENTRY_LIMIT`` path entries becomes a literal
    map that each line's candidate paths are looked up in: no join, no
    shuffle, and a line is copied only when two rows cover its file. A larger
    registry is joined on the candidates instead, broadcast when small enough.
    Both work on streams as well as batches.
    """
    lookup = entry_lookup(registry)
    if lookup is None:
        entries = sized_broadcast(path_entries(registry))
        exploded = lines.select("*", F.explode(path_candidates(F.col("file"))).alias("entry"))
        joined = exploded.join(entries, "entry", "inner").drop("entry")
        return joined.select("dataset_id", *[c for c in lines.columns])
    none = F.array().cast("array<string>")
    ids = F.array_distinct(
        F.flatten(F.transform(path_candidates(F.col("file")), lambda c: F.coalesce(F.try_element_at(lookup, c), none)))
    )
    return lines.select(F.explode(ids).alias("dataset_id"), *[F.col(c) for c in lines.columns])


def scan_registered(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """``dataset_id, file, line_no, value`` for every line of a registered file, one CR removed."""
    from graphlens.sources.ntriples import strip_cr

    assigned = assign_lines(lines.select("file", "line_no", "value"), registry)
    return assigned.select("dataset_id", "file", "line_no", strip_cr(F.col("value")).alias("value"))


def manifest(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per registry row with paths: id, name, cleaned home list, files and lines covered."""
    rows = registry.where(F.col("paths").isNotNull())
    files = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    covered = (
        assign_lines(files, rows)
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_lines"))
    )
    return (
        rows.select(
            "dataset_id",
            F.coalesce(F.col("dataset_name"), default_name(F.col("paths"))).alias("dataset"),
            clean_home(F.col("home")).alias("home"),
        )
        .join(covered, "dataset_id", "left")
        .select(
            "dataset_id",
            "dataset",
            "home",
            F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        )
    )
