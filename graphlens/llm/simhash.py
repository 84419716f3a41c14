"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two documents are linked when their 64-bit fingerprints differ in few bits. Fingerprints are first dealt by
quarters: two that differ in at most three bits agree in at least one of four. Inside such a shard a
vantage-point tree splits the fingerprints by their distance to one of them; by the triangle inequality a
close pair can only straddle a split if both ends lie next to it, so all else is pruned. Shards too large
for a task are split the same way beforehand, by rings around a vantage point that overlap at their edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.operators.components import connected_components
from graphlens.session import work_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Distinct fingerprints that one task searches at once; larger shards are split first.
SHARD_ROWS = 50_000
RING = 8
LEAF = 24


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a whole text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = (xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in zip(*runs, strict=False))
    count, ones = len(runs[-1]), np.zeros(64, np.int64)
    for start in range(0, count, 65_536):
        part = np.fromiter(hashes, np.uint64, min(65_536, count - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(np.int64)[0])


def fingerprint_column(text: Column) -> Column:
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint, na_action=None).astype("int64")

    return prints(text)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smaller of their labels, until all linked rows agree."""
    while len(a):
        x, y = labels[a], labels[b]
        open_ = x != y
        a, b, low, high = a[open_], b[open_], np.minimum(x, y)[open_], np.maximum(x, y)[open_]
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _link(prints: np.ndarray, labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Link all close pairs between two lists of rows, in blocks of bounded size."""
    step = max(1, 1_000_000 // max(1, len(right)))
    for at in range(0, len(left), step):
        some = left[at : at + step]
        near = np.bitwise_count(prints[some][:, None] ^ prints[right][None, :]) <= MAX_DISTANCE
        a, b = np.nonzero(near)
        _merge(labels, some[a], right[b])


def link_tree(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint the row of the smallest-numbered one that a chain of close pairs leads to."""
    labels = np.arange(len(prints))
    nodes = [labels.copy()]
    while nodes:
        rows = nodes.pop()
        away = np.bitwise_count(prints[rows] ^ prints[rows[0]]).astype(np.int16)
        middle = np.median(away)
        inner, outer = away <= middle, away > middle
        if len(rows) <= LEAF or not outer.any():
            _link(prints, labels, rows, rows)
            continue
        nodes += [rows[inner], rows[outer]]
        _link(prints, labels, rows[inner & (away > middle - MAX_DISTANCE)], rows[outer & (away <= middle + MAX_DISTANCE)])
    return labels


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each shard; rows come sorted by shard, and a shard may span several batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch["shard"].iloc[-1]
        if rest and rest[0]["shard"].iloc[0] == last:
            rest.append(batch)
            continue
        whole = pd.concat([*rest, batch]) if rest else batch
        rest = [whole[whole["shard"] == last]]
        yield _links(whole[whole["shard"] != last])
    if rest:
        yield _links(pd.concat(rest))


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    shard, prints = rows["shard"].to_numpy(), rows["print"].to_numpy("int64").view(np.uint64)
    found_a, found_b = [prints[:0]], [prints[:0]]
    edges = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True]) if len(rows) else np.zeros(1, int)
    sizes = np.diff(edges)
    # Small shards are compared all at once: each row with the next one, the one after that, and so on.
    small = np.repeat(sizes <= LEAF, sizes)
    for step in range(1, min(LEAF, int(sizes.max(initial=0)))):
        near = small[:-step] & (shard[:-step] == shard[step:])
        near &= np.bitwise_count(prints[:-step] ^ prints[step:]) <= MAX_DISTANCE
        found_a.append(prints[:-step][near])
        found_b.append(prints[step:][near])
    for k in np.flatnonzero(sizes > LEAF):
        own = prints[edges[k] : edges[k + 1]]
        labels = link_tree(own)
        linked = labels != np.arange(len(own))
        found_a.append(own[linked])
        found_b.append(own[labels[linked]])
    return pd.DataFrame({"u": np.concatenate(found_a).view(np.int64), "v": np.concatenate(found_b).view(np.int64)})


def split_shards(shards: DataFrame, most: int = SHARD_ROWS) -> DataFrame:
    """Split shards with more than ``most`` rows by rings around a vantage point, as long as that helps.

    A row also joins the next ring if a close partner may lie there, so no close pair is parted.
    """
    before = None
    while True:
        large = shards.groupBy("shard").agg(F.count("print").alias("rows"), F.min_by("print", F.xxhash64("print", "shard")).alias("vantage"))
        large = large.where(F.col("rows") > most).checkpoint()
        size = large.agg(F.max("rows")).first()[0]
        if size is None or (before is not None and size > 0.9 * before):
            return shards
        before = size
        away = F.bit_count(F.col("print").bitwiseXOR(F.col("vantage")))
        ring = F.floor(away / RING)
        rings = F.when(away % RING >= RING - MAX_DISTANCE, F.array(ring, ring + 1)).otherwise(F.array(ring))
        parted = shards.join(large, "shard").select("print", "shard", F.explode(rings).alias("ring"))
        parted = parted.select("print", F.xxhash64("shard", "ring").alias("shard"))
        shards = shards.join(large, "shard", "left_anti").select("print", "shard").unionByName(parted).checkpoint()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    Fingerprints (16 hex digits) that differ in at most three bits are linked; ``component_id`` is the smallest
    document id that a chain of links reaches. Null, empty and blank texts have fingerprint zero and are
    linked like others. Rows without an id take part but never name a component; one that only they form has a
    null name. Repeated rows get equal results. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = work_folder(spark, "simhash")
    docs.select("doc_id", fingerprint_column(F.col("text")).alias("print")).write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    # Equal texts meet here; from now on only distinct fingerprints count.
    prints.groupBy("print").agg(F.min("doc_id").alias("first")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    quarter = lambda k: F.call_function("shiftrightunsigned", "print", F.lit(16 * k)).bitwiseAND(F.lit(65_535))
    shard = F.explode(F.array(*[quarter(k) + F.lit(65_536 * k) for k in range(4)])).alias("shard")
    shards = split_shards(distinct.select("print", shard))
    links = shards.repartition("shard").sortWithinPartitions("shard").mapInPandas(_search, "u long, v long")
    groups = connected_components(links).join(distinct, F.col("node") == F.col("print"))
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = groups.join(names, "component").select("print", "component_id")
    named = distinct.join(linked, "print", "left").select("print", F.coalesce("component_id", "first").alias("component_id"))
    # Written, so that the last join shuffles both sides and a fingerprint with very many documents can be split.
    named.write.parquet(f"{path}/named")
    text = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return prints.join(spark.read.parquet(f"{path}/named"), "print").select("doc_id", text, "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that name their group: one document of each, with all its columns.

    Rows that share an id are one document and stay together. Where no row of a group has an id, all stay.
    """
    found = near_duplicates(docs)
    kept = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    nameless = found.where(F.col("component_id").isNull()).limit(1).count()
    stay = docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
    if not nameless:
        return stay
    lone = found.where(F.col("component_id").isNull()).select("fingerprint").distinct()
    blank = docs.where(docs["doc_id"].isNull())
    own = F.lpad(F.lower(F.hex(fingerprint_column(blank["text"]))), 16, "0")
    return stay.unionByName(blank.join(lone, own == lone["fingerprint"], "left_semi").select(*docs.columns))
