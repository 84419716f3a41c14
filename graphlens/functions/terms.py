"""Column expressions over RDF terms.

Every function returns a Spark ``Column``; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphlens.vocab import (
    BLANK_PREFIX,
    KIND_BNODE,
    KIND_DATATYPE,
    KIND_OBJECT,
    KIND_TYPING,
    NAMESPACE_STUBS,
    TYPE,
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(term: Column | str) -> Column:
    """A blank node label: a literal ``_:`` prefix (``_`` is not a wildcard)."""
    return _c(term).startswith(BLANK_PREFIX)


def digests(*columns: Column | str) -> list[Column]:
    """``h1, h2``: 128 bits in two numbers, so that different contents don't meet by chance even among billions."""
    return [F.xxhash64(F.lit(seed), *columns).alias(f"h{seed}") for seed in (1, 2)]


def object_key(obj: Column | str = "object", lang: Column | str = "lang") -> Column:
    """The identity of an object: its text, then ``@`` and the tag when it has one.

    The datatype is not part of it, so ``"36"^^integer`` and ``"36"^^long`` are one object.
    """
    return F.concat_ws("@", _c(obj), _c(lang))


def assertion_kind(
    subject: Column | str = "subject",
    object_kind: Column | str = "object_kind",
    predicate: Column | str = "predicate",
) -> Column:
    """The assertion kind of a triple; the first matching rule decides."""
    return (
        F.when(is_blank(subject) | (_c(object_kind) == "bnode"), F.lit(KIND_BNODE))
        .when(_c(object_kind) == "literal", F.lit(KIND_DATATYPE))
        .when(_c(predicate) == TYPE, F.lit(KIND_TYPING))
        .otherwise(F.lit(KIND_OBJECT))
    )


def is_relational(kind: Column | str = "kind") -> Column:
    return _c(kind).isin(KIND_DATATYPE, KIND_OBJECT)


def is_home(term: Column | str, home: Column | str = "home") -> Column:
    """True when the term contains any home namespace as a literal, case-sensitive substring."""
    t = _c(term)
    return F.coalesce(F.exists(_c(home), lambda n: t.contains(n)), F.lit(False))


def namespace_of(term: Column | str) -> Column:
    """The term without its last ``#`` or ``/`` and everything after it."""
    return F.regexp_replace(_c(term), r"[#/][^/#]*$", "")


def parent_namespace(ns: Column | str) -> Column:
    """The namespace without its last ``/`` and what follows (itself if it has none)."""
    return F.regexp_replace(_c(ns), r"/[^/]*$", "")


def is_namespace_stub(ns: Column | str) -> Column:
    return _c(ns).isin(*NAMESPACE_STUBS)
