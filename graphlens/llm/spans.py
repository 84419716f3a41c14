"""Positions of regular-expression matches as Spark columns.

Spark's regular-expression functions return the matched strings but not where they lie. Here each match
is taken together with the text skipped before it, so running lengths give code-point positions, and one
anchored pass reads every character about once, however long the text is.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphlens.llm.columns import let

CONTEXT = 40
FOUND = "array<struct<start:int,end:int,text:string,before:string>>"


def find_spans(text: Column, sign: str, skip: str, match: str) -> Column:
    """``array<struct<start, end, text, before>>`` of all non-overlapping matches, leftmost first.

    ``skip`` is one possessive step over text at which no match can start; ``match`` follows directly.
    Together they must behave like a plain leftmost search for ``match``. Texts without the cheap pattern
    ``sign`` are not searched. ``before`` holds up to 40 characters since the match before.
    """
    pattern = F.lit(rf"\G((?:{skip})*+)({match})")
    parts = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(1)),
        F.regexp_extract_all(text, pattern, F.lit(2)),
        lambda gap, word: F.struct(gap.alias("gap"), word.alias("text")),
    )

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["text"])), lambda a, b: a + b)
        return F.zip_with(
            parts,
            ends,
            lambda p, end: F.struct(
                (end - F.length(p["text"])).alias("start"),
                end.alias("end"),
                p["text"].alias("text"),
                F.substring(p["gap"], -CONTEXT, CONTEXT).alias("before"),
            ),
        )

    return F.when(text.rlike(sign), let(parts, placed)).otherwise(F.array().cast(FOUND))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each whole number combined with all before it, such as running totals for ``a + b``.

    Every pass combines values twice as far apart as the last, so n values take n log n steps. Appending to a list
    one by one would copy the list each time.
    """

    def widen(done: Column, power: Column) -> Column:
        far = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(done, lambda x, i: F.when(i >= far, combine(F.get(done, i - far), x)).otherwise(x))

    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    return F.aggregate(passes, values, widen)


def merge(spans: list[Column]) -> Column:
    """Lists of ``(start, order, kind, end)`` as one list, by start and then by the kind's place."""
    return F.sort_array(reduce(lambda a, b: F.concat(a, b), spans))


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
