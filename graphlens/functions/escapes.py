"""Decoding of N-Triples literal escapes with built-in column expressions.

The literal text is cut into tokens (one escape sequence, or a run without a
backslash), each escape token is mapped to its character, and the tokens are
joined again. ``\\u`` and ``\\U`` escapes become their code point through a
UTF-32 decode of the zero-padded hex digits. A lone backslash token marks an
escape that is not allowed, and so does a surrogate or out-of-range code point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One escape sequence, a run of ordinary characters, or a lone backslash.
ESCAPE_TOKEN = r'\\(?:[tbnrf"\'\\]|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8})|[^\\]++|\\'

# The escapes with a fixed meaning, as (written form, character).
SIMPLE_ESCAPES = (
    ("\\t", "\t"),
    ("\\b", "\b"),
    ("\\n", "\n"),
    ("\\r", "\r"),
    ("\\f", "\f"),
    ('\\"', '"'),
    ("\\'", "'"),
    ("\\\\", "\\"),
)


def _is_code_escape(t: Column) -> Column:
    return t.startswith("\\u") | t.startswith("\\U")


def _code_point(t: Column) -> Column:
    return F.conv(t.substr(F.lit(3), F.lit(8)), 16, 10).cast("long")


def _bad_code_point(t: Column) -> Column:
    cp = _code_point(t)
    return _is_code_escape(t) & ((cp > 0x10FFFF) | cp.between(0xD800, 0xDFFF))


def _decode_token(t: Column) -> Column:
    expr = None
    for written, char in SIMPLE_ESCAPES:
        expr = F.when(t == written, F.lit(char)) if expr is None else expr.when(t == written, F.lit(char))
    # The decoder takes a leading U+FEFF for a byte-order mark, so it gets one of its own to take.
    cp_text = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(t.substr(F.lit(3), F.lit(8)), 8, "0"))), "UTF-32")
    return expr.when(_is_code_escape(t) & ~_bad_code_point(t), cp_text).otherwise(t)


def escape_tokens(raw: Column) -> Column:
    return F.regexp_extract_all(raw, F.lit(ESCAPE_TOKEN), F.lit(0))


def has_bad_escape(raw: Column) -> Column:
    """True when the raw literal text holds a backslash sequence that is not a valid escape."""
    return F.when(
        raw.contains("\\"),
        F.exists(escape_tokens(raw), lambda t: (t == "\\") | _bad_code_point(t)),
    ).otherwise(F.lit(False))


def decode_literal(raw: Column) -> Column:
    """The decoded text of a literal written between quotes; unescaped text is kept as it is."""
    return F.when(
        raw.contains("\\"),
        F.array_join(F.transform(escape_tokens(raw), _decode_token), ""),
    ).otherwise(raw)
