"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes during training. The integral of its schedule sets how many words it
gives in all; inverting the running integral tells at which moment of training each of its words is due.
Laying a source's documents end to end in a random but repeatable order and reading off those moments puts
every document at its place, and one range sort by place yields the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Weights at the start, middle and end of training. Sources take the schedules in turn, by name. They
# average 3, 1 and 2 and add up to the same at any time.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.0, 2.5))
# Words in the mix, as a share of all words; how often a source's words may be used at most.
BUDGET, REPEATS = 1.5, 2

# Documents of one source are dealt over this many hash ranges, so no source is ordered by a single task.
RANGE_BITS = 10


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def due(share: Column, knots: Column) -> Column:
    """The moment (0 to 1) by which a source has given this share of its words.

    The weight runs straight between equally spaced ``knots``. The segment is found by its running integral,
    the moment inside it by solving the integral of a straight line.
    """
    steps = F.size(knots) - 1
    area = lambda upto: F.aggregate(
        F.sequence(F.lit(1), F.greatest(upto, F.lit(1))),
        F.lit(0.0),
        lambda total, i: total + F.when(i <= upto, (F.get(knots, i - 1) + F.get(knots, i)) / (2 * steps)).otherwise(0.0),
    )
    wanted = share * area(steps)
    before = F.array_max(F.filter(F.sequence(F.lit(0), steps - 1), lambda i: (i == 0) | (area(i) <= wanted)))
    left, low, high = wanted - area(before), F.get(knots, before), F.get(knots, before + 1)
    root = low + F.sqrt(F.greatest(low * low + 2 * (high - low) * steps * left, F.lit(0.0)))
    return F.least(before / steps + F.when(root > 0, 2 * left / root).otherwise(0.0), F.lit(1.0))


def source_targets(sizes: DataFrame, schedules: tuple[tuple[float, ...], ...] = SCHEDULES) -> DataFrame:
    """One row a source with its schedule and target, from ``sizes(unnamed, source, source_size)``.

    The budget is shared by average weight. A source stops at ``REPEATS`` times its size, and what it leaves
    is shared anew among the others. That fixed point is ``min(REPEATS * size, level * weight)``, where the
    level is the largest that results when sources are capped one by one, smallest size for its weight first.
    """
    rank = F.row_number().over(Window.orderBy("unnamed", "source")) - 1
    means = [sum((a + b) / 2 for a, b in zip(s, s[1:], strict=False)) / (len(s) - 1) for s in schedules]
    turn = (F.col("rank") % len(schedules)).cast("int")
    pick = lambda values: F.get(F.array(*values), turn)
    rows = sizes.withColumn("rank", rank).withColumn("weight", pick([F.lit(m) for m in means]))
    rows = rows.withColumn("knots", pick([F.array(*map(F.lit, s)) for s in schedules]))
    rows = rows.withColumn("most", F.lit(float(REPEATS)) * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    budget = F.lit(BUDGET) * F.sum("source_size").over(everything)
    rows = rows.withColumn("level", (budget - before) / weights)
    level = F.max("level").over(everything)
    return rows.withColumn("target", F.least("most", level * F.col("weight"))).select(
        "unnamed", "source", "source_size", "target", "knots"
    )


def mix(docs: DataFrame, carried: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row, size, source_size, target, taken, before, knots`` for every row of ``docs``.

    ``row`` holds the carried columns, so they can't clash with others; only they are shuffled. ``taken`` counts
    the words that the mix takes from it: its source is read from the start as often as the target asks. Documents
    are used whole; the one at which the target is reached is used once more if that comes nearer to the target.
    ``before`` counts the words of its source that come first. A null text has no words; rows without a source form a source of their own, the last by
    name. Repeated rows each count. An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct(*carried).alias("row"),
        F.col("source").isNull().alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("hash"),
        F.col("doc_id").alias("id"),
    ).withColumn("range", F.call_function("shiftrightunsigned", "hash", F.lit(64 - RANGE_BITS)))
    parts = rows.groupBy("unnamed", "source", "range").agg(F.sum("size").alias("part")).persist()
    targets = source_targets(parts.groupBy("unnamed", "source").agg(F.sum("part").alias("source_size")))
    earlier = Window.partitionBy("unnamed", "source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("offset", F.coalesce(F.sum("part").over(earlier), F.lit(0))).drop("part")
    parts = parts.join(targets, ["unnamed", "source"])
    inside = Window.partitionBy("unnamed", "source", "range").orderBy("hash", "id", "size")
    upto = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    laid = rows.join(parts, ["unnamed", "source", "range"]).withColumn("before", F.col("offset") + upto - F.col("size"))
    words, whole = F.floor("target"), F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = words - whole * F.col("source_size") - F.col("before")
    taken = F.when(2 * rest >= F.col("size"), whole + 1).otherwise(whole) * F.col("size")
    return laid.select(
        "row", "size", "source_size", "target", taken.cast("bigint").alias("taken"), "before", "knots"
    )


def moment(use: Column) -> Column:
    """When a row of ``mix`` is due for the first (0) or a later use."""
    return due((use * F.col("source_size") + F.col("before")) / F.col("target"), F.col("knots"))


def last_use() -> Column:
    """The number of the last use of a row of ``mix`` that is taken at all."""
    return (F.col("taken") / F.col("size")).cast("int") - 1


def training_plan(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, positions`` for every row of ``docs``, in training order.

    ``positions`` holds the moment of training (0 to 1) of each use of the document. Rows go by their first one,
    then by ``doc_id``; those that the mix doesn't take have none and come last.
    """
    moments = F.transform(F.sequence(F.lit(0), last_use()), moment)
    positions = F.when(F.col("taken") > 0, moments).otherwise(F.array().cast("array<double>"))
    plan = mix(docs, ("doc_id",)).select("row.doc_id", "size", "source_size", "target", "taken", positions.alias("positions"))
    order = [F.get("positions", F.lit(0)).asc_nulls_last(), F.col("doc_id").asc()]
    return plan.repartitionByRange(*order).sortWithinPartitions(*order)


def training_order(docs: DataFrame, position: str | None = None) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each use of a document, in training order.

    Files written from the result lose this order when they are read again. With ``position`` given, a column of
    that name holds each row's moment of training (0 to 1), in place of one that ``docs`` may have; sorting by it,
    then by ``doc_id``, restores the order. A document due twice appears twice, at the moments when its words are due.
    """
    use = F.explode(F.sequence(F.lit(0), last_use()))
    uses = mix(docs).where(F.col("taken") > 0).select("*", use.alias("use"))
    placed = uses.select("row", moment(F.col("use")).alias("place"))
    placed = placed.repartitionByRange("place", "row.doc_id").sortWithinPartitions("place", "row.doc_id")
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != (position or "").lower()]
    return placed.select(*columns, *([F.col("place").alias(position)] if position else []))
