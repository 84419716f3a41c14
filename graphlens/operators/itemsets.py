"""Which predicates occur together on subjects, and which properties share values."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.operators.frames import prepare_triples

MIN_SHARE = 0.05


def closed_sets(rows: list[tuple[int, int]], first: int, always: int, enough) -> Iterator[tuple[int, int]]:
    """The closed frequent sets that grow from item ``first``, each with its count.

    Items are bits; ``rows`` are the sets that hold ``first``, with how often each occurs. Every closed set grows
    from one smaller set only: adding an item may bring no item before it (Uno et al., 2004).
    """
    waiting = [(rows, first, always)]
    while waiting:
        held, item, before = waiting.pop()
        common = reduce(and_, (items for items, _ in held))
        below = (1 << item) - 1
        if common & below != before & below:
            continue
        yield common, sum(n for _, n in held)
        others = reduce(int.__or__, (items for items, _ in held)) & ~common
        for added in range(item + 1, others.bit_length()):
            if others >> added & 1:
                part = [row for row in held if row[0] >> added & 1]
                if enough(sum(n for _, n in part)):
                    waiting.append((part, added, common))


def _mine(min_share: float, group: pd.DataFrame) -> pd.DataFrame:
    """The closed frequent sets of one dataset that grow from one predicate."""
    dataset, first, total, always = group[["dataset", "first", "total", "always"]].iloc[0]
    names = sorted({p for own in group["own"] for p in own})
    bit = {name: i for i, name in enumerate(names)}
    mask = lambda items: sum(1 << bit[i] for i in items)
    if first in always:
        # What all subjects have is one set by itself; its first predicate reports it.
        found = [(mask(always), total)] if first == min(always) else []
    else:
        rows = [(mask(own), n) for own, n in zip(group["own"], group["n"], strict=True)]
        found = closed_sets(rows, bit[first], mask(always), lambda n: n / total >= min_share)
    sets = [([p for p in names if items >> bit[p] & 1], n) for items, n in found]
    return pd.DataFrame([(dataset, items, n, n / total) for items, n in sets], columns=["dataset", "predicates", "subjects", "share"])


def frequent_predicate_sets(triples: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``dataset, predicates, subjects, share``: sets that at least ``min_share`` of a dataset's subjects carry.

    Only closed sets are listed: no larger set is carried by the same subjects. Subjects that carry the same
    predicates are counted together first, without rare predicates. The distinct combinations, whose number depends
    on how varied a dataset is and not on its size, are dealt by predicate, and each group is mined by one task.
    """
    carried = triples.select("dataset", "subject", "predicate").distinct()
    totals = carried.groupBy("dataset").agg(F.count_distinct("subject").alias("total"))
    common = carried.groupBy("dataset", "predicate").agg(F.count("*").alias("n")).join(totals, "dataset")
    common = common.where(F.col("n") / F.col("total") >= min_share)
    per = common.groupBy("dataset").agg(
        F.first("total").alias("total"), F.collect_list(F.when(F.col("n") == F.col("total"), F.col("predicate"))).alias("always")
    )
    own = carried.join(common.select("dataset", "predicate"), ["dataset", "predicate"]).groupBy("dataset", "subject")
    sets = own.agg(F.array_sort(F.collect_list("predicate")).alias("own")).groupBy("dataset", "own").agg(F.count("*").alias("n"))
    dealt = sets.join(per, "dataset").select("*", F.explode("own").alias("first"))
    schema = "dataset string, predicates array<string>, subjects bigint, share double"

    def mine(group: pd.DataFrame) -> pd.DataFrame:
        return _mine(min_share, group)

    return dealt.groupBy("dataset", "first").applyInPandas(mine, schema)


def value_overlaps(triples: DataFrame) -> DataFrame:
    """Every two properties that share a value, with the numbers of values of each and of both.

    A property is a predicate within a dataset; the first of a pair is the smaller one. Blank nodes are no values,
    and repeated triples change nothing. Values that the same properties have are counted together before
    properties are paired, so a pair costs one row for each such combination, not for each value.
    """
    values = prepare_triples(triples).where(F.col("object_kind") != "bnode").select("dataset", "predicate", "okey").distinct()
    owner = F.struct("dataset", "predicate")
    shared = values.groupBy("okey").agg(F.array_sort(F.collect_list(owner)).alias("owners"))
    shared = shared.groupBy("owners").agg(F.count("*").alias("n"))
    one = shared.select("owners", "n", F.posexplode("owners").alias("at", "one"))
    two = one.select("one", "n", F.explode(F.slice("owners", F.col("at") + 2, F.size("owners"))).alias("two"))
    pairs = two.groupBy("one", "two").agg(F.sum("n").alias("shared"))
    sizes = values.groupBy(owner.alias("one")).agg(F.count("*").alias("n_values"))
    found = pairs.join(sizes, "one").join(sizes.select(F.col("one").alias("two"), F.col("n_values").alias("other_values")), "two")
    return found.select(
        "one.*",
        F.col("two.dataset").alias("other_dataset"),
        F.col("two.predicate").alias("other_predicate"),
        "n_values",
        "other_values",
        "shared",
    )
