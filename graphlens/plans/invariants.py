"""Identities the statistics of a profile must satisfy, checked per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATIO_FIELDS = ("subjectObjectRatio", "subjectPredicateRatio", "predicateObjectRatio")

INVARIANTS = (
    "kinds_sum",
    "literals_split",
    "datatypes_sum",
    "typed_split",
    "same_as_split",
    "predicate_sum",
    "properties_sum",
    "links_bound",
    "blank_bounds",
    "ratios_range",
)


def check_invariants(rows: DataFrame, triples: DataFrame) -> DataFrame:
    """``dataset, invariant, holds`` from a profile's long rows and the triples it came from.

    All numbers are read from the long rows with conditional aggregates in one
    pass; the triple count comes from one count per dataset.
    """

    def v(field: str, measure: str | None = None):
        cond = F.col("field") == field
        if measure is not None:
            cond = cond & (F.col("measure") == measure)
        return F.coalesce(F.sum(F.when(cond, F.col("value"))), F.lit(0.0))

    per = rows.groupBy("dataset").agg(
        v("countTypingAssertions").alias("typing"),
        v("countDatatypeRelationalAssertions").alias("dt"),
        v("countObjectRelationalAssertions").alias("obj"),
        v("countBlankNodesAssertions").alias("bn"),
        v("literalsWithType").alias("typed_lit"),
        v("literalsWithoutType").alias("untyped_lit"),
        v("datatypes").alias("dt_hist"),
        v("typedSubject").alias("typed"),
        v("untypedSubject").alias("untyped"),
        v("numEntities").alias("entities"),
        v("owlSameas", "withOwlSemeas").alias("with_sa"),
        v("owlSameas", "withoutOwlSemeas").alias("without_sa"),
        v("predicateTriples").alias("pred_sum"),
        F.count_if(F.col("field") == "predicateTriples").alias("pred_rows"),
        v("countPropertiesPLD").alias("props"),
        v("outgoingLinks").alias("out_links"),
        v("incomingLinks").alias("in_links"),
        v("bNodesSubject").alias("bs"),
        v("bNodesObject").alias("bo"),
        F.coalesce(
            F.bool_and(
                F.when(F.col("field").isin(*RATIO_FIELDS), F.col("value").between(0.0, 1.0))
            ),
            F.lit(True),
        ).alias("ratios_ok"),
    )
    n = triples.groupBy("dataset").agg(F.count(F.lit(1)).cast("double").alias("n"))
    j = per.join(n, "dataset", "left").fillna(0.0, subset=["n"])
    c = F.col
    checks = F.array(
        *[
            F.struct(F.lit(name).alias("invariant"), expr.alias("holds"))
            for name, expr in (
                ("kinds_sum", c("typing") + c("dt") + c("obj") + c("bn") == c("n")),
                ("literals_split", c("typed_lit") + c("untyped_lit") == c("dt")),
                ("datatypes_sum", c("dt_hist") == c("typed_lit")),
                ("typed_split", c("typed") + c("untyped") == c("entities")),
                ("same_as_split", c("with_sa") + c("without_sa") == c("entities")),
                ("predicate_sum", c("pred_sum") == c("n")),
                ("properties_sum", c("props") == c("pred_rows")),
                ("links_bound", c("out_links") + c("in_links") <= c("obj")),
                ("blank_bounds", (F.greatest(c("bs"), c("bo")) <= c("bn")) & (c("bn") <= c("bs") + c("bo"))),
                ("ratios_range", c("ratios_ok")),
            )
        ]
    )
    return j.select("dataset", F.inline(checks))
