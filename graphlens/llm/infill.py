"""Fill-in-middle training texts: cut each document at two random words and move its middle to the end.

A text becomes a row of units, each a word with the white space before it. One Arrow batch at a time is split into
lists of units, flattened with the number of each unit's text, filtered by the part that a unit falls into, and
put together again, so nothing runs once for each unit in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# White space and then a word, or white space that no word follows.
UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
# Ends a unit while a text is cut; UTF-8 never holds this byte.
END = b"\xff"
# Bytes of text that are cut together; bounds a worker's memory.
BLOCK_BYTES = 16_000_000

CUT = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``BLOCK_BYTES`` of text each, a longer text alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
        yield start, stop
        start = stop


def part(units: pa.Array, parents: np.ndarray, ordinals: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.Array:
    """Each text's units from the ordinal ``low`` up to ``high``, joined."""
    inside = pc.filter(units, pa.array((ordinals >= low[parents]) & (ordinals < high[parents])))
    offsets = np.concatenate([[0], np.cumsum(high - low)])
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), inside), pa.scalar(b"", pa.large_binary()))


def cut(texts: pa.Array, draws: list[np.ndarray], rate: int, suffix_first: int) -> pa.Array:
    """The five fields of ``CUT`` for a block of texts without nulls, given four random numbers for each."""
    texts = texts.cast(pa.large_binary())
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\0" + END)
    lists = pc.split_pattern(marked, pattern=END)
    # The last unit of every list is the empty rest after the last end.
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    n = sizes - 1
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    ordinals = np.arange(len(parents)) - (np.cumsum(sizes) - sizes)[parents]
    first, second = draws[0] % (n + 1), draws[1] % (n + 1)
    low, high = np.minimum(first, second), np.maximum(first, second)
    prefix = part(units, parents, ordinals, np.zeros_like(n), low)
    middle = part(units, parents, ordinals, low, high)
    suffix = part(units, parents, ordinals, high, n)

    plain = (n == 0) | (draws[2] % 100 >= rate)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= pc.match_substring(texts, mark.encode()).to_numpy(zero_copy_only=False)
    spm = draws[3] % 100 < suffix_first
    form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
    mark = lambda word: pa.scalar(word.encode(), pa.large_binary())
    joined = lambda *pieces: pc.binary_join_element_wise(*pieces, mark(""))
    ordered = pc.if_else(
        pa.array(spm),
        joined(mark(SUFFIX), suffix, mark(PREFIX), prefix, mark(MIDDLE), middle),
        joined(mark(PREFIX), prefix, mark(SUFFIX), suffix, mark(MIDDLE), middle),
    )
    output = pc.if_else(pa.array(plain), texts, ordered)
    chars = lambda piece: pc.if_else(pa.array(plain), None, pc.utf8_length(piece.cast(pa.large_string())))
    columns = {
        "n": pa.array(n, pa.int64()),
        "form": pa.array(form, pa.string()),
        "prefix_chars": chars(prefix),
        "middle_chars": chars(middle),
        "output": output.cast(pa.large_string()).cast(pa.string()),
    }
    return pa.StructArray.from_arrays([*columns.values()], names=[*columns])


def random_numbers(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that follow from the document and the seed alone, so reruns agree."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those with the suffix in front
    (``spm``), the others with the prefix in front (``psm``). ``n`` counts units. Texts that are null, empty or
    hold one of the three marks stay ``plain``: as they are, with null parts. Rows without ``doc_id`` share one
    draw; repeated rows come out alike, and other columns are ignored.
    """

    @F.arrow_udf(CUT)
    def cut_texts(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        draws = [x.to_numpy(zero_copy_only=False) for x in (a, b, c, d)]
        found = [cut(texts[i:j], [x[i:j] for x in draws], rate, suffix_first) for i, j in blocks(texts)]
        return pa.concat_arrays(found) if found else cut(texts, draws, rate, suffix_first)

    cuts = cut_texts(F.coalesce("text", F.lit("")), *random_numbers(F.col("doc_id"), seed))
    return docs.select("doc_id", cuts.alias("cut")).select("doc_id", "cut.*")


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from, read back from its marks."""
    before, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    body = F.substring(before, len(PREFIX) + 1, 2**31 - 1)
    ends = lambda mark: (F.substring_index(body, mark, 1), F.substring_index(body, mark, -1))
    (suffix, prefix), (psm_prefix, psm_suffix) = ends(PREFIX), ends(SUFFIX)
    ordered = F.when(form == "spm", F.concat(prefix, middle, suffix)).otherwise(F.concat(psm_prefix, middle, psm_suffix))
    return F.when(form == "plain", output).otherwise(ordered)


def infill_digests(docs: DataFrame) -> DataFrame:
    """The cuts of each document with digests of the output and of the text restored from it."""
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
