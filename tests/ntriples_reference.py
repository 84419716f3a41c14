"""A plain-Python, character-by-character N-Triples line parser used as the brute-force check of the Spark parser."""

from __future__ import annotations

TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
_IRI_STOP = set('<>"\x00 \t\n\x0b\f\r')
_ESC = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
_HEX = set("0123456789abcdefABCDEF")


class Bad(Exception):
    pass


def _iri(line: str, i: int) -> tuple[str, int]:
    if i >= len(line) or line[i] != "<":
        raise Bad
    j = i + 1
    while j < len(line) and line[j] not in _IRI_STOP:
        j += 1
    if j >= len(line) or line[j] != ">":
        raise Bad
    return line[i + 1 : j], j + 1


def _bnode(line: str, i: int) -> tuple[str, int]:
    if not line.startswith("_:", i):
        raise Bad
    j = i + 2
    while j < len(line) and line[j] not in " \t\x00":
        j += 1
    label = line[i:j]
    if len(label) <= 2 or label.endswith("."):
        raise Bad
    return label, j


def _ws(line: str, i: int, required: bool) -> int:
    j = i
    while j < len(line) and line[j] in " \t":
        j += 1
    if required and j == i:
        raise Bad
    return j


def decode(raw: str) -> str:
    out = []
    i = 0
    while i < len(raw):
        c = raw[i]
        if c != "\\":
            out.append(c)
            i += 1
            continue
        if i + 1 >= len(raw):
            raise Bad
        e = raw[i + 1]
        if e in _ESC:
            out.append(_ESC[e])
            i += 2
        elif e in "uU":
            k = 4 if e == "u" else 8
            digits = raw[i + 2 : i + 2 + k]
            if len(digits) != k or not set(digits) <= _HEX:
                raise Bad
            cp = int(digits, 16)
            if cp > 0x10FFFF or 0xD800 <= cp <= 0xDFFF:
                raise Bad
            out.append(chr(cp))
            i += 2 + k
        else:
            raise Bad
    return "".join(out)


def parse_line(value: str):
    """('skipped'|'rejected', None) or ('statement', (s, p, o, object_kind, datatype, lang, raw_literal))."""
    line = value[:-1] if value.endswith("\r") else value
    rest = line.lstrip(" \t")
    if rest == "" or rest.startswith("#"):
        return "skipped", None
    try:
        i = _ws(line, 0, False)
        if line.startswith("<", i):
            s, i = _iri(line, i)
        else:
            s, i = _bnode(line, i)
        i = _ws(line, i, True)
        p, i = _iri(line, i)
        i = _ws(line, i, True)
        dt = lang = raw = None
        if line.startswith("<", i):
            o, i = _iri(line, i)
            kind = "iri"
        elif line.startswith("_:", i):
            o, i = _bnode(line, i)
            kind = "bnode"
            if i >= len(line) or line[i] not in " \t":
                raise Bad
        elif line.startswith('"', i):
            j = i + 1
            while True:
                if j >= len(line):
                    raise Bad
                if line[j] == "\\":
                    if j + 1 >= len(line):
                        raise Bad
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    j += 1
            raw = line[i + 1 : j]
            i = j + 1
            if line.startswith("^^", i):
                dt, i = _iri(line, i + 2)
            elif line.startswith("@", i):
                k = i + 1
                while k < len(line) and line[k].isascii() and line[k].isalpha():
                    k += 1
                if k == i + 1:
                    raise Bad
                while k + 1 < len(line) and line[k] == "-" and line[k + 1].isascii() and line[k + 1].isalnum():
                    k += 1
                    while k < len(line) and line[k].isascii() and line[k].isalnum():
                        k += 1
                lang = line[i + 1 : k]
                i = k
            o = decode(raw)
            kind = "literal"
        else:
            raise Bad
        i = _ws(line, i, False)
        if i >= len(line) or line[i] != ".":
            raise Bad
        i = _ws(line, i + 1, False)
        if i < len(line) and line[i] != "#":
            raise Bad
    except Bad:
        return "rejected", None
    return "statement", (s, p, o, kind, dt, lang, raw)


def kind_of(s: str, p: str, object_kind: str) -> str:
    if s.startswith("_:") or object_kind == "bnode":
        return "bnode_triple"
    if object_kind == "literal":
        return "dt_relational"
    if p == TYPE:
        return "typing"
    return "object_relational"
