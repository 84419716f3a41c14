"""Remove passages that an earlier document already holds, byte by byte, with a depth-limited sort of suffixes.

Two places repeat each other when the strings of ``length`` bytes that start there are equal. Suffixes are sorted by
most significant digits, only that deep, and a suffix leaves the sort as soon as no other one is equal so far; the
groups that remain at full depth are exactly the repeats.

So that equal strings meet in one task, each string belongs to the least of the hashed pieces inside it. Neighbouring
strings mostly share that piece, so they travel together as one passage instead of one by one. Passages that are
equal within a block of texts are settled before the shuffle: a passage that a third of all documents share arrives
once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of a hashed piece.
PIECE = 12
# Bytes of text that are cut into passages together, and bytes of passages that one task sorts.
BLOCK_BYTES = 16_000_000
TASK_BYTES = 32_000_000
# Bytes that are hashed at once.
STEP_BYTES = 2_000_000
# Strings that are sorted one by one at once.
STRINGS = 500_000
# Strings that travel in one passage at most.
PASSAGE = 64
# One in so many documents shows which pieces are frequent. That decides only where strings are compared.
SAMPLE = 16
SLOTS = 1 << 20

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def equal_groups(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strings that have an equal one, group after group, and where each group begins.

    ``first`` is the most significant digit; strings that agree in it have the same size. ``letters`` ends in eight
    further bytes.
    """
    words = np.ndarray(len(letters) - 7, ">u8", letters, 0, (1,))
    members, key, depth = np.arange(len(starts)), first.astype(np.uint64), 0
    while True:
        order = np.argsort(key)
        members, key = members[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
        kept = ~(new & np.concatenate([new[1:], [True]])) if len(key) else new
        members, new = members[kept], new[kept]
        if not len(members) or depth >= sizes[members].max():
            return members, np.flatnonzero(new)
        group = np.cumsum(new) - 1
        # The digit takes the bits that the group's number leaves.
        width = (64 - int(group[-1]).bit_length()) // 8
        digit = words[np.minimum(starts[members] + depth, len(words) - 1)].astype(np.uint64)
        beyond = 8 * (8 - np.clip(sizes[members] - depth, 0, width)).astype(np.uint64)
        digit = np.where(beyond < 64, digit >> (beyond & np.uint64(63)) << (beyond & np.uint64(63)), np.uint64(0))
        key = digit if width == 8 else digit >> np.uint64(64 - 8 * width) | group.astype(np.uint64) << np.uint64(8 * width)
        depth += width


def later_ones(members: np.ndarray, begins: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The members whose group holds a smaller document."""
    if not len(members):
        return members
    own = docs[members]
    least = np.minimum.reduceat(own, begins)
    return members[own > np.repeat(least, np.diff(np.append(begins, len(members))))]


def merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """The spans of each document without overlaps, ordered by document and place; spans that touch become one."""
    known, rank = np.unique(docs, return_inverse=True)
    shift = rank.astype(np.int64) << 32
    order = np.argsort(starts + shift)
    starts, ends, docs = (starts + shift)[order], np.maximum.accumulate((ends + shift)[order]), docs[order]
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]])) if len(docs) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(docs))[: len(new)] - 1
    return docs[new], starts[new] & 0xFFFFFFFF, ends[last] & 0xFFFFFFFF


def hashes(letters: np.ndarray, frequent: np.ndarray | None) -> np.ndarray:
    """A number for the piece at each place; frequent pieces have the upper half of the numbers."""
    n = len(letters) - PIECE - 3
    a = np.ndarray(n, np.uint64, letters, 0, (1,))
    b = np.ndarray(n, np.uint64, letters, PIECE - 8, (1,))
    mixed = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xD6E8FEB86659FD93)
    found = (mixed >> np.uint64(33)).astype(np.uint32)
    if frequent is not None and frequent.any():
        found |= frequent[found >> np.uint32(11)].astype(np.uint32) << np.uint32(31)
    return found


def least_pieces(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def passages(letters: np.ndarray, ends: np.ndarray, length: int, frequent: np.ndarray | None, step: int = STEP_BYTES) -> tuple[np.ndarray, ...]:
    """Where runs of strings with the same least piece start, how many strings each has, its text and its piece.

    ``ends`` are the ends of the texts; strings never cross them. ``letters`` ends in 16 further bytes. Long rows of
    texts are read in steps, which may part a run.
    """
    total = len(letters) - 16
    found = []
    for low in range(0, max(total - length + 1, 0), step):
        high = min(low + step, total - length + 1)
        least = least_pieces(hashes(letters[low : high + length + 15], frequent), length - PIECE + 1)[: high - low]
        new = np.concatenate([[True], least[1:] != least[:-1]])
        edges = np.concatenate([ends, ends - length + 1]) - low
        new[edges[(edges > 0) & (edges < len(new))]] = True
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(new)))
        parts = -(-sizes // PASSAGE)
        ordinal = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + ordinal * PASSAGE
        sizes = np.minimum(np.repeat(sizes, parts) - ordinal * PASSAGE, PASSAGE)
        piece, starts = least[starts], starts + low
        text = np.searchsorted(ends, starts, side="right")
        whole = starts + length <= ends[text]
        found.append([x[whole] for x in (starts, sizes, text, piece)])
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on, which compresses better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


LAYOUT = (np.uint32, np.uint8, np.int64, np.uint32)
CODEC = pa.Codec("zstd", compression_level=5)


def packed(letters: np.ndarray, columns: tuple[np.ndarray, ...]) -> bytes:
    """Compressed passages: their letters, then piece, number of strings, document and place of each.

    Pieces come in ascending order and are stored as differences.
    """
    columns = (np.diff(columns[0], prepend=np.uint32(0)), *columns[1:])
    body = [letters.tobytes(), *(planes(c.astype(kind)) for c, kind in zip(columns, LAYOUT, strict=True))]
    return CODEC.compress(b"".join(body), asbytes=True)


def unpacked(body: bytes, n_letters: int, n: int) -> list[np.ndarray]:
    width = sum(np.dtype(kind).itemsize for kind in LAYOUT)
    raw = np.frombuffer(CODEC.decompress(body, n_letters + n * width, asbytes=True), np.uint8)
    found, at = [raw[:n_letters]], n_letters
    for kind in LAYOUT:
        size = np.dtype(kind).itemsize
        found.append(np.ascontiguousarray(raw[at : at + n * size].reshape(size, n).T).view(kind).reshape(n))
        at += n * size
    found[1] = np.cumsum(found[1], dtype=np.uint32)
    return found


def joined_texts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of about ``most`` bytes: the documents' ids, their texts in a row, and where each one ends."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids.append(doc)
            texts.append(text.as_buffer())
            size += texts[-1].size
            if size >= most:
                yield block(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield block(ids, texts)


def block(ids: list[int], texts: list[pa.Buffer]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([t.size for t in texts])
    return np.array(ids, np.int64), np.frombuffer(b"".join([*texts, bytes(16)]), np.uint8), ends


def frequent_pieces(texts: DataFrame, length: int, least_tasks: int) -> tuple[int, np.ndarray]:
    """How many tasks to sort in, and which slots of piece numbers hold more than half a task's share of strings.

    Such pieces stand for a string only if it has no rarer one, which spreads common lines with varying neighbours.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, letters, ends in joined_texts(batches, BLOCK_BYTES):
            _, _, _, piece = passages(letters, ends, length, None)
            slots, n = np.unique(piece.astype(np.int64) >> 11, return_counts=True)
            often = n > len(piece) // 20_000
            yield pa.record_batch({"slot": np.append(slots[often], -1), "n": np.append(n[often], len(piece)).astype(np.int64)})

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    counts = sample.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    # Shares of one in 10,000 or more, so at most as many rows; the total stands in slot -1.
    total = counts.where("slot < 0").first()
    total = total.n if total else 0
    tasks = max(least_tasks, total * SAMPLE * (length + 20) // TASK_BYTES)
    often = counts.where((F.col("slot") >= 0) & (F.col("n") > max(total / 10_000, total / tasks / 2))).collect()
    frequent = np.zeros(SLOTS, bool)
    frequent[[r.slot for r in often]] = True
    return tasks, frequent


def cut_passages(
    length: int, block_bytes: int, tasks: int, parties: int, frequent: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts and task that has passages of it, and one with the spans already settled."""
    for ids, letters, ends in joined_texts(batches, block_bytes):
        starts, sizes, text, piece = passages(letters, ends, length, frequent, min(block_bytes, STEP_BYTES))
        begins, docs = np.concatenate([[0], ends[:-1]]), ids[text]
        first = piece.astype(np.uint64) << np.uint64(8) | sizes.astype(np.uint64)
        settled = later_ones(*equal_groups(letters, starts, sizes + length - 1, first), docs)
        place = starts - begins[text]
        done = merged(docs[settled], place[settled], place[settled] + sizes[settled] + length - 1)
        yield from spans_rows(done, tasks, parties)

        left = np.ones(len(starts), bool)
        left[settled] = False
        # Minima are mostly small numbers; the product spreads them evenly.
        spread = piece * np.uint32(2654435761)
        order = np.flatnonzero(left)
        order = order[np.argsort(spread[order])]
        task = (spread[order].astype(np.uint64) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]])) if len(task) else []
        for low, high in zip(cuts, np.append(cuts[1:], len(order)), strict=True):
            own = order[low:high]
            size = sizes[own] + length - 1
            at = np.repeat(starts[own] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            body = packed(letters[at], (spread[own], sizes[own], docs[own], place[own]))
            yield pa.record_batch([pa.array([x], kind) for x, kind in ((task[low], pa.int32()), (None, pa.int64()), (len(at), pa.int32()), (len(own), pa.int32()), (body, pa.binary()))], names=COLUMNS)


COLUMNS = ["task", "party", "letters", "n", "body"]
ROWS = "task int, party bigint, letters int, n int, body binary"
SPAN = np.dtype([("doc", np.int64), ("start", np.uint32), ("end", np.uint32)])


def spans_rows(spans: Spans, tasks: int, parties: int) -> Iterator[pa.RecordBatch]:
    """The spans in one row for each party of documents, dealt evenly over the tasks."""
    docs, starts, ends = spans
    if not len(docs):
        return
    order = np.argsort(docs % parties, kind="stable")
    found = np.empty(len(docs), SPAN)
    found["doc"], found["start"], found["end"] = docs[order], starts[order], ends[order]
    party = docs[order] % parties
    first = np.flatnonzero(np.concatenate([[True], party[1:] != party[:-1]]))
    offsets = pa.py_buffer((np.append(first, len(docs)) * SPAN.itemsize).astype(np.int32))
    body = pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(found.tobytes())])
    none = pa.nulls(len(first), pa.int32())
    yield pa.record_batch([pa.array((party[first] % tasks).astype(np.int32)), pa.array(party[first]), none, none, body], names=COLUMNS)


def portions(order: np.ndarray, begins: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> Iterator[np.ndarray]:
    """The wanted groups of ``order``, some at a time with about ``STRINGS`` strings; a larger group comes alone."""
    if not len(order):
        return
    strings = np.where(wanted, np.add.reduceat(sizes, begins), 0)
    portion = (np.cumsum(strings) - strings) // STRINGS
    groups = np.repeat(np.where(wanted, portion, -1), np.diff(np.append(begins, len(order))))
    order, groups = order[groups >= 0], groups[groups >= 0]
    yield from np.split(order, np.flatnonzero(np.diff(groups)) + 1)


def sort_passages(length: int, parties: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the spans that repeat an earlier document; settled spans pass through."""
    held = []
    for batch in batches:
        passed = batch.filter(batch["party"].is_valid())
        if passed.num_rows:
            yield passed
        held += [unpacked(r["body"], r["letters"], r["n"]) for r in batch.filter(batch["party"].is_null()).to_pylist()]
    if not held:
        return
    letters, piece, sizes, docs, place = map(np.concatenate, zip(*held, strict=True))
    held.clear()
    letters, sizes, place = np.append(letters, np.zeros(8, np.uint8)), sizes.astype(np.int64), place.astype(np.int64)
    long = sizes + length - 1
    starts = np.cumsum(long) - long
    # Whole passages first: those that a smaller document has too need no closer look.
    first = piece.astype(np.uint64) << np.uint64(8) | sizes.astype(np.uint64)
    known = later_ones(*equal_groups(letters, starts, long, first), docs)
    left = np.ones(len(piece), bool)
    left[known] = False
    # Then the single strings of passages whose piece several documents have.
    order = np.flatnonzero(left)
    order = order[np.argsort(piece[order], kind="stable")]
    begins = np.flatnonzero(np.concatenate([[True], piece[order][1:] != piece[order][:-1]])) if len(order) else order
    own = docs[order]
    counts = np.diff(np.append(begins, len(order)))
    several = np.minimum.reduceat(own, begins) != np.maximum.reduceat(own, begins) if len(order) else np.zeros(0, bool)
    found = [(docs[known], place[known], place[known] + long[known])]
    for own in portions(order, begins, sizes[order], several):
        source = np.repeat(own, sizes[own])
        ordinal = np.arange(len(source)) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
        later = later_ones(*equal_groups(letters, starts[source] + ordinal, np.full(len(source), length), piece[source]), docs[source])
        at = place[source[later]] + ordinal[later]
        found.append(merged(docs[source[later]], at, at + length))
    spans = merged(*map(np.concatenate, zip(*found, strict=True)))
    yield from spans_rows(spans, 1, parties)


def compressed(texts: pa.Array) -> pa.Array:
    return pa.array([CODEC.compress(t.as_buffer(), asbytes=True) for t in texts], pa.binary())


def without_spans(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """A party's documents: how many bytes each compressed text loses, in how many gaps, and what stays."""
    found = np.frombuffer(b"".join(spans["body"].to_pylist()), SPAN)
    docs, starts, ends = merged(found["doc"], found["start"].astype(np.int64), found["end"].astype(np.int64))
    ids, sizes, bodies = (texts[c].to_pylist() for c in ("doc_id", "n_bytes", "text"))
    one_text: dict[int, bytes | None] = {}
    for doc, body in zip(ids, bodies, strict=True):
        if one_text.setdefault(doc, body) != body:
            one_text[doc] = None
    removed, gaps, kept = [], [], []
    for doc, size, body in zip(ids, sizes, bodies, strict=True):
        known = doc is not None and one_text[doc] is not None
        low, high = np.searchsorted(docs, [doc, doc + 1]) if known else (0, 0)
        letters, a, b = CODEC.decompress(body, size, asbytes=True), starts[low:high], ends[low:high]
        kept.append(b"".join(letters[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), size], strict=True)))
        removed.append(int((b - a).sum()))
        gaps.append(len(a))
    columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(gaps, pa.int64()), pa.array(kept, pa.binary())]
    return pa.table(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row: its text without what smaller documents hold.

    A byte goes if any string of ``length`` bytes around it also starts in a document with a smaller ``doc_id``.
    Texts are compared as given, in UTF-8; ``kept`` is binary, since a cut may part the bytes of a character.
    ``n_spans`` counts the gaps; ``block_bytes`` bounds the text that a task holds at once. Null texts count as empty. Rows without ``doc_id`` are kept whole and compared
    with none. Repeated rows lose the same bytes; where one ``doc_id`` has different texts, all are kept whole.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = rows.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    tasks, frequent = frequent_pieces(texts, length, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Texts and their spans meet in parties of documents; an odd number of these deals out regular ids evenly.
    parties = 4 * tasks + 1
    cut = texts.mapInArrow(partial(cut_passages, length, block_bytes, tasks, parties, frequent), ROWS)
    spans = cut.repartitionById(tasks, F.col("task")).mapInArrow(partial(sort_passages, length, parties), ROWS)
    # Texts cross the shuffle compressed.
    pack = F.arrow_udf(compressed, "binary")
    party = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(parties).cast("bigint"))
    whole = rows.select(party.alias("party"), "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), pack("text").alias("text"))
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"

    def clean(texts: pa.Table, spans: pa.Table) -> pa.Table:
        return without_spans(texts, spans)

    return whole.groupBy("party").cogroup(spans.groupBy("party")).applyInArrow(clean, schema)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What each document loses, with a digest of what it keeps."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
