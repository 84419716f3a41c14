"""The prefix trie of conversations: which openings they share, and how many words a shared cache would save.

Conversations are range-sorted by their turns, so all that begin alike stand side by side. Each task works out how
many turns neighbours share, puts a sparse table for range minima over these lengths, and finds the first and last
member of every prefix by two independent binary searches. Prefixes that reach into a neighbouring task are counted
in parts and added up afterwards, so a first turn that a third of all conversations share is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.session import checkpoint_root

# Bytes of a turn's digest; a conversation is the row of its turns' digests.
DIGEST = 16
# Turns that one task sorts; bounds its memory.
TURNS_PER_TASK = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"

PART = (
    "task int, first_task int, depth bigint, open boolean, conv_id bigint, parent_task int, parent_conv_id bigint,"
    " n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ended string"
)


class RangeMinimum:
    """Minima over any range of an array, from a table of the minima over all ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (width := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from each ``first`` to its ``last``, both included."""
        found = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k, values in enumerate(self.levels):
            own = level == k
            found[own] = np.minimum(values[first[own]], values[last[own] - (1 << k) + 1])
        return found

    def left(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far left of each ``start`` one gets while the value stepped over, the own one first, is ``least`` or more."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            to = at - (1 << k)
            go = to >= 0
            go[go] = self.levels[k][to[go] + 1] >= least[go]
            at = np.where(go, to, at)
        return at

    def right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The same to the right, over the next value first."""
        at, values = start.copy(), self.levels[0]
        for k in reversed(range(len(self.levels))):
            to = at + (1 << k)
            go = to < len(values)
            go[go] = self.levels[k][at[go] + 1] >= least[go]
            at = np.where(go, to, at)
        return at


def common_turns(turns: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the one before it; 0 for the first."""
    compared = np.minimum(sizes, np.concatenate([[0], sizes[:-1]]))
    ends = np.cumsum(compared)
    ordinal = np.arange(ends[-1]) - np.repeat(ends - compared, compared)
    own = turns[np.repeat(begins, compared) + ordinal]
    other = turns[np.repeat(np.concatenate([[0], begins[:-1]]), compared) + ordinal]
    differ = np.flatnonzero((own != other).any(axis=1))
    shared = compared.copy()
    row = np.repeat(np.arange(len(sizes)), compared)[differ]
    row, first = np.unique(row, return_index=True)
    shared[row] = ordinal[differ[first]]
    return shared


def trie_part(
    conv: np.ndarray, turns: np.ndarray, sizes: np.ndarray, words: np.ndarray, task: int, before: np.ndarray, through: np.ndarray
) -> dict:
    """Columns of ``PART`` for the sorted conversations of one task.

    ``before`` and ``through`` are those of ``shared_between``.
    """
    n, begins = len(conv), np.cumsum(sizes) - sizes
    lcp = common_turns(turns, begins, sizes)
    earlier, later = before[task], before[task + 1] if task + 1 < len(before) else -1
    shared = RangeMinimum(lcp)

    # Where neighbours part, and where a conversation ends, a prefix may have its own set of members.
    rows = np.concatenate([np.arange(n), np.arange(1, n)])
    depths = np.concatenate([sizes, lcp[1:]])
    low, high = shared.left(rows, depths), shared.right(rows, depths)
    _, kept = np.unique(low * n + high, return_index=True)
    low, high, depths = low[kept], high[kept], depths[kept]
    # All prefixes down to the next one with more members have the same members.
    edge = np.concatenate([[-1], lcp[1:], [-1]])
    wider = np.maximum(edge[low], edge[high + 1])
    copies = depths - wider
    depth = np.repeat(wider + 1 - (np.cumsum(copies) - copies), copies) + np.arange(copies.sum())
    low, high = np.repeat(low, copies), np.repeat(high, copies)
    order = np.lexsort((depth, low))
    low, high, depth = low[order], high[order], depth[order]

    above = depth - 1
    has_parent = depth > 0
    parent_low, parent_high = shared.left(low, above), shared.right(low, above)
    deepest = int(sizes.max()) + 2
    places = low * deepest + depth
    parent = np.searchsorted(places, parent_low * deepest + above)
    goes_on = (low == 0) & (depth <= earlier)
    children = np.bincount(parent[has_parent & ~goes_on], minlength=len(low))
    least = RangeMinimum(conv)

    # A word counts for each member, but once for each prefix whose last turn holds it.
    until = np.concatenate([[0], np.cumsum(words)])
    total = until[begins + sizes] - until[begins]
    known = np.concatenate([[max(earlier, 0)], lcp[1:]])
    fresh = until[begins + sizes] - until[begins + known]
    sums = lambda values: (lambda c: c[high + 1] - c[low])(np.concatenate([[0], np.cumsum(values)]))
    outside = until[begins[low] + np.maximum(above, 0)] - until[begins[low]]
    members = high - low + 1
    saved = sums(total) - members * outside - sums(fresh)
    saved += np.where(goes_on, 0, fresh[low] - (total[low] - outside))
    last_of_leaf = np.concatenate([lcp[1:], [later]]) < sizes

    # Conversations that end at a prefix come first among its members, by number.
    same = np.concatenate([[False], (lcp[1:] == sizes[1:]) & (sizes[1:] == sizes[:-1])])
    runs = np.flatnonzero(~same)
    ended = {int(a): ",".join(map(str, conv[a:b].tolist())) for a, b in zip(runs, [*runs[1:], n], strict=True)}
    at_end = sizes[low] == depth

    def first_task(start: np.ndarray, level: np.ndarray) -> np.ndarray:
        """The task in which a prefix begins, as seen from this one."""
        found = np.full(len(start), task, np.int32)
        back = (start == 0) & (level >= 0) & (level <= earlier)
        for value in np.unique(level[back]):
            found[back & (level == value)] = np.flatnonzero(through[:task] < value)[-1]
        return found

    is_open = lambda start, end, level: ((start == 0) & (level <= earlier)) | ((end == n - 1) & (level <= later))
    parent_open = has_parent & is_open(parent_low, parent_high, above)
    return {
        "task": pa.array(np.full(len(low), task, np.int32)),
        "first_task": pa.array(first_task(low, depth)),
        "depth": pa.array(depth),
        "open": pa.array(is_open(low, high, depth)),
        "conv_id": pa.array(least(low, high)),
        "parent_task": pa.array(first_task(parent_low, above), mask=~parent_open),
        "parent_conv_id": pa.array(least(parent_low, parent_high), mask=~has_parent | parent_open),
        "n_convs": pa.array(members),
        "n_children": pa.array(children),
        "n_leaves": pa.array(sums(last_of_leaf)),
        "saved_tokens": pa.array(saved),
        "ended": pa.array([ended[a] if e else None for a, e in zip(low.tolist(), at_end.tolist(), strict=True)], pa.string()),
    }


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: the digests of each conversation's turns in a row, and each turn's number of words.

    Texts stay where they are; only digests and counts are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * DIGEST)
    turn = F.struct(F.col("turn").isNotNull(), "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("turn"))
    if conversations is not None:
        named = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.unhex(F.array_join("turns.digest", "")).alias("path"),
        F.col("turns.words").cast("array<bigint>").alias("words"),
    )


def shared_between(ends: list) -> tuple[dict[int, int], np.ndarray, np.ndarray]:
    """The place of each task in the order, and what its conversations share with the task before.

    That is the number of turns that its first conversation shares with the last one before it, then the number
    that all of its conversations share with that one; both are -1 for the first task.
    """
    shared = lambda one, two: len(commonprefix([one, two])) // DIGEST
    before = [-1, *(shared(one.last, two.first) for one, two in zip(ends, ends[1:], strict=False))]
    through = [min(n, shared(end.first, end.last)) for n, end in zip(before, ends, strict=False)]
    return {end.task: i for i, end in enumerate(ends)}, np.array(before, np.int64), np.array(through, np.int64)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name conversations by ``conv_id`` that have
    no turn. Columns: ``conv_id`` (the smallest member), ``depth`` in turns, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree, and ``ended``, the members that end here,
    ascending and joined by commas.

    Turns without a number come first, and equal numbers are ordered by content. Null roles and texts count as
    empty, repeated rows as turns of their own. Rows without ``conv_id`` and other columns are ignored; without
    conversations there is no row. The driver sees two conversations of each task, the first and the last.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    paths = conversation_paths(turns, conversations).checkpoint()
    count = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), count // TURNS_PER_TASK + 1)
    ordered = paths.repartitionByRange(tasks, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    ends = ordered.groupBy(F.spark_partition_id().alias("task")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    places, before, through = shared_between(sorted(ends.collect()))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        conv, path, words = (table[c].combine_chunks() for c in ("conv_id", "path", "words"))
        letters = np.frombuffer(b"".join(path.to_pylist()), np.uint64).reshape(-1, DIGEST // 8)
        sizes = pa.compute.list_value_length(words).to_numpy().astype(np.int64)
        task = places[TaskContext.get().partitionId()]
        columns = trie_part(conv.to_numpy(), letters, sizes, words.flatten().to_numpy(), task, before, through)
        yield from pa.table(columns).to_batches(10_000)

    found = ordered.mapInArrow(parts, PART).checkpoint()
    closed, opened = found.where(~F.col("open")), found.where("open")
    # At most one row for each task and turn of its two outer conversations.
    pieces = F.array_sort(F.collect_list(F.when(F.col("ended").isNotNull(), F.struct("task", "ended"))))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    wide = opened.groupBy("first_task", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("parent_task").alias("parent_task"),
        F.lit(None).cast("bigint").alias("parent_conv_id"),
        *sums,
        F.array_join(F.transform(pieces, lambda p: p["ended"]), ",").alias("ended"),
    )
    parents = wide.select(F.col("first_task").alias("parent_task"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("wide_parent"))
    nodes = closed.select(*wide.columns).unionByName(wide).join(F.broadcast(parents), ["parent_task", "depth"], "left")
    return nodes.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "wide_parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ended", F.lit("")).alias("ended"),
    )


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes with a digest in place of the conversations that end there."""
    nodes = prefix_nodes(turns, conversations)
    return nodes.select(*nodes.columns[:-1], F.sha2("ended", 256).alias("ends_sha256"))
