"""Secrets in whole texts: sure ones by their form, weak ones by the company they keep.

An account name, a random-looking string or a server address alone is no secret. Where parts that complete
each other lie close together they are one credential written in several places. So weak parts are gathered
with their positions, joined by overlapping intervals, and reported only where such a join succeeds.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sure forms in the order in which they are listed: pattern, group that must be long enough, least length.
FORMS = {
    "assign": (
        r"(?ai:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 2, 6
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Weak parts: group 1 is the part itself.
PARTS = {
    "identifier": r"(?ai:\b(?:client_?id|access_?key_?id|account|username|login|user)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9_.@-]{3,}))",
    "secret": r"(?<![A-Za-z0-9+/_-])((?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,})",
    "endpoint": r"\b([A-Za-z][A-Za-z0-9+.]{1,15}://[A-Za-z0-9.-]+(?::[0-9]{1,5})?)",
}
KINDS = (*FORMS, *PARTS)
COMPLETES = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}
# Characters around a part in which its complement must begin or end.
SCOPE = 300

SPAN = "struct<kind:string,start:int,end:int>"
Span = tuple[int, int, str, int]

_FORMS = {kind: (re.compile(pattern), group, least) for kind, (pattern, group, least) in FORMS.items()}
_PARTS = {kind: re.compile(pattern) for kind, pattern in PARTS.items()}


def sure_spans(text: str) -> list[Span]:
    """Spans of the sure forms, as (start, place of the kind, kind, end)."""
    return [
        (m.start(), KINDS.index(kind), kind, m.end())
        for kind, (pattern, group, least) in _FORMS.items()
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]


def near(start: int, end: int, starts: list[int], ends: list[int]) -> bool:
    """Whether any interval of a sorted list without overlaps lies within the scope of this one."""
    return bisect_left(ends, start - SCOPE) < bisect_right(starts, end + SCOPE)


def linked_spans(text: str, sure: list[Span]) -> list[Span]:
    """Weak parts that have a complement in scope; what a sure span already covers is not repeated."""
    sure = sorted(sure)
    covered = [[s[0] for s in sure], []]
    for s in sure:
        covered[1].append(max(s[3], covered[1][-1] if covered[1] else 0))
    parts = {kind: [m.span(1) for m in pattern.finditer(text)] for kind, pattern in _PARTS.items()}
    # A sure secret completes identifiers and endpoints as well.
    merged = {k: sorted(v + [(s[0], s[3]) for s in sure] * (k == "secret")) for k, v in parts.items()}
    index = {}
    for kind, spans in merged.items():
        ends: list[int] = []
        for _, end in spans:
            ends.append(max(end, ends[-1] if ends else 0))
        index[kind] = [start for start, _ in spans], ends
    return [
        (start, KINDS.index(kind), kind, end)
        for kind, spans in parts.items()
        for start, end in spans
        if any(near(start, end, *index[other]) for other in COMPLETES[kind])
        and bisect_right(covered[1], start) >= bisect_left(covered[0], end)
    ]


def find_secrets(text: Column) -> Column:
    """``struct<sure, linked>`` of span lists for each text, by start and then kind; null texts have none."""

    @F.pandas_udf(f"struct<sure:array<{SPAN}>,linked:array<{SPAN}>>")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            sure = sorted(sure_spans(t or ""))
            rows.append([[(kind, a, b) for a, _, kind, b in spans] for spans in (sure, sorted(linked_spans(t or "", sure)))])
        return pd.DataFrame(rows, columns=["sure", "linked"])

    return found(text)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs(doc_id, text)``.

    Null and empty texts have no secrets; repeated rows are scanned alike; other columns are ignored.
    """
    return docs.select("doc_id", find_secrets(F.col("text")).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the sure forms, a digest of their spans, and all spans listed."""
    listing = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    order = F.array(*map(F.lit, KINDS))
    placed = F.transform(
        F.concat("secrets.sure", "secrets.linked"),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]), s["kind"].alias("kind"), s["end"].alias("end")),
    )
    count = lambda kind: F.size(F.filter("secrets.sure", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return scan(docs).select(
        "doc_id",
        *map(count, FORMS),
        F.sha2(listing(F.col("secrets.sure")), 256).alias("base_sha256"),
        listing(F.sort_array(placed)).alias("spans"),
    )


def blank_out(text: str) -> str:
    """The text with ``[SECRET]`` in place of every span found; overlapping spans are blanked as one."""
    sure = sure_spans(text)
    parts, at = [], 0
    for start, _, _, end in sorted(sure + linked_spans(text, sure)):
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` blanked out; ``n_chars``, where there is one, is counted anew."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(blank_out, na_action="ignore")

    rows = docs.withColumn("text", clean(F.col("text")))
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows
