"""Byte-pair encoding of whole texts with a pair occurrence index, and decoding.

Texts are cut into pieces as the tokenizer asks. The distinct pieces of a block of texts become one long row
of symbols, with an index from every mergeable pair to all its positions. The ranks that occur are taken in
ascending order; each merges all its positions at once and enters the new pairs that this makes. A merge
never makes a pair of a lower rank, so each piece ends as if it had been encoded alone.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACES = re.compile(r" \s")
# Characters of text that are encoded together, and words remembered between such blocks; they bound a worker's memory.
BLOCK_CHARS = 2_000_000
KNOWN_WORDS = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class KnownWords:
    """Words that were encoded before, numbered in the order in which they are first asked for."""

    def __init__(self, special: dict[str, int]):
        self.numbers = defaultdict(count().__next__)
        for mark in special:
            self.numbers[mark]
        self.ids = np.array([*special.values()], np.int32)
        self.counts = np.ones(len(special), np.int64)
        self.begins = np.arange(len(special))

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.counts = np.concatenate([self.counts, counts])
        self.begins = np.cumsum(self.counts) - self.counts


@dataclass
class BytePairTokenizer:
    """A byte-level vocabulary with its merges, as read from a tokenizer file."""

    vocab: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> BytePairTokenizer:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(model["vocab"], pairs, {t["content"]: t["id"] for t in content["added_tokens"]})

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.vocab[c] for c in byte_letters()], np.int64)

    @cached_property
    def table(self) -> tuple[np.ndarray, ...]:
        """Left, right and merged id by rank, and the pairs' keys in order with their ranks."""
        ids = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in self.merges]
        left, right, merged = np.array(ids, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        return left, right, merged, keys[order], order

    @cached_property
    def token_bytes(self) -> list[bytes]:
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        words = {**self.vocab, **self.special}
        found = [b""] * (max(words.values()) + 1)
        for word, number in words.items():
            known = word not in self.special and all(c in byte_of for c in word)
            found[number] = bytes(byte_of[c] for c in word) if known else word.encode()
        return found

    @cached_property
    def splitter(self) -> tuple[regex.Pattern, regex.Pattern | None]:
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        return regex.compile(PIECE), regex.compile(f"({marks})") if marks else None

    def words(self, text: str) -> Iterable[str]:
        """The text in parts that can be cut into pieces one by one; joined, they give the text again.

        A space before anything but white space always starts a piece, so most texts are cut at their spaces
        and each distinct word goes through the slower pattern only once.
        """
        find, marks = self.splitter
        if marks is not None and any(mark in text for mark in self.special):
            parts = marks.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else find.findall(part))]
        if SPACES.search(text):
            return find.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, -1 where it never merges."""
        *_, keys, order = self.table
        if not len(keys):
            return np.full(len(left), -1)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, order[at], -1)

    def merge(self, symbols: np.ndarray, following: np.ndarray) -> None:
        """Merge symbols in place; a position merged into the one before it becomes -1.

        ``following`` holds the next position of the same piece, or -1.
        """
        left, right, merged, *_ = self.table
        previous = np.full(len(symbols), -1)
        held = following >= 0
        previous[following[held]] = np.flatnonzero(held)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(places: np.ndarray) -> None:
            places = places[following[places] >= 0]
            ranks = self.ranks(symbols[places], symbols[following[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist()]
            for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[start:end])

        enter(np.flatnonzero(held))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            after = following[at]
            good = (symbols[at] == left[rank]) & (after >= 0) & (symbols[after] == right[rank])
            at, after = at[good], after[good]
            if left[rank] == right[rank] and len(at) > 1:
                # In a run of equal symbols every second pair merges, from its start.
                at.sort()
                place = np.arange(len(at))
                begins = np.r_[True, following[at[:-1]] != at[1:]]
                at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
                after = following[at]
            if not len(at):
                continue
            beyond = following[after]
            symbols[at], symbols[after] = merged[rank], -1
            following[at] = beyond
            previous[beyond[beyond >= 0]] = at[beyond >= 0]
            # A neighbour that has just merged too is entered once, as itself.
            before = previous[at]
            before = before[before >= 0]
            enter(np.concatenate([before[symbols[before] != merged[rank]], at]))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has; none of them is a special token."""
        find = self.splitter[0].findall
        pieces = [p.encode() for word in words for p in find(word)]
        size = lambda parts: np.fromiter(map(len, parts), np.int64, len(parts))
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        following = np.arange(1, len(symbols) + 1)
        following[np.cumsum(size(pieces)) - 1] = -1
        self.merge(symbols, following)
        alive = symbols >= 0
        ends = np.concatenate([[0], np.cumsum(alive)])[np.cumsum(size([word.encode() for word in words]))]
        return symbols[alive].astype(np.int32), np.diff(ends, prepend=0)

    def encode_block(self, texts: list[str | None], known: KnownWords) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        used: list[np.ndarray] = []
        for text in texts:
            found = self.words(text) if text else ()
            used.append(np.fromiter(map(known.numbers.__getitem__, found), np.int32, len(found)))
        if len(known.numbers) > len(known.counts):
            known.add(*self.encode_words([*islice(known.numbers, len(known.counts), None)]))
        ids, counts, begins = known.ids, known.counts, known.begins
        every = np.concatenate([np.zeros(0, np.int32), *used])
        long = counts[every]
        until = np.cumsum(long)
        total = int(until[-1]) if len(until) else 0
        flat = ids[np.repeat(begins[every] - (until - long), long) + np.arange(total)]
        return flat, np.array([counts[u].sum() for u in used], np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null and empty texts have none."""
        ids, sizes, block, chars = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [], 0
        known = KnownWords(self.special)
        for i, text in enumerate(texts, 1):
            block.append(text.as_py())
            chars += len(block[-1] or "")
            if chars >= BLOCK_CHARS or i == len(texts):
                if len(known.numbers) > KNOWN_WORDS:
                    known = KnownWords(self.special)
                flat, counts = self.encode_block(block, known)
                ids.append(flat)
                sizes.append(counts)
                block, chars = [], 0
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids, special tokens included; broken UTF-8 gives replacement characters."""
        sizes = np.array([len(word) for word in self.token_bytes], np.int64)
        letters = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        begins = np.cumsum(sizes) - sizes
        texts = []
        for ids in lists:
            own = np.asarray(ids.values) if ids.is_valid else np.zeros(0, np.int32)
            long = sizes[own]
            until = np.cumsum(long)
            places = np.repeat(begins[own] - (until - long), long) + np.arange(long.sum())
            texts.append(letters[places].tobytes().decode("utf-8", "replace"))
        return pa.array(texts, pa.string())


def tokenizer_columns(path: str):
    """Functions that encode a text column and decode a column of ids, with the tokenizer file at ``path``.

    The file is read once, here; its fixed-size content travels with the tasks.
    """
    tokenizer = BytePairTokenizer.load(path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encode, decode


def encode_documents(docs: DataFrame, path: str, text: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, ids`` for every row, then the carried columns: the token ids of its whole text.

    Null and empty texts have an empty list. Repeated rows are encoded alike; other columns are ignored.
    """
    encode, _ = tokenizer_columns(path)
    return docs.select("doc_id", encode(F.col(text)).alias("ids"), *carried)


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Token counts with digests of the ids and of the text that they decode to."""
    _, decode = tokenizer_columns(path)
    digest = lambda c: F.sha2(c, 256)
    listed: Column = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_documents(docs, path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        digest(listed).alias("ids_sha256"),
        digest(decode(F.col("ids"))).alias("decoded_sha256"),
    )
