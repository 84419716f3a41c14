"""URL rules answered by a cascade of Bloom filters.

A single Bloom filter says yes to some keys that are not listed. All keys that will ever be asked for are
known beforehand, because the corpus holds them; so a second filter encodes exactly the keys that the first
lets through wrongly, a third the listed keys that the second catches, and so on until no error is left.
The answer is then exact for every key of the corpus, and asking needs neither a join nor a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# False-positive rate of every filter but the first, which follows from the sizes of list and corpus.
RATE = 0.5
# The filters travel with the plan to every executor: 2**28 bits are 32 MB, enough for about 10 million rules.
MAX_BITS = 2**28


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or lacks ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*+)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)
    return F.translate(host, UPPER, LOWER), path


@dataclass(frozen=True)
class BloomFilter:
    """A bit field as 64-bit words, and how to test a column against it."""

    level: int
    hashes: int
    words: tuple[int, ...]

    def positions(self, key: Column) -> list[Column]:
        bits = F.lit(64 * len(self.words))
        return [F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), bits) for i in range(self.hashes)]

    def might_hold(self, key: Column) -> Column:
        # One text literal, folded into an array once by the optimizer, instead of a literal for each word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        hit = F.lit(True)
        for at in self.positions(key):
            hit = hit & (F.getbit(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1)
        return hit


def bloom_filter(keys: DataFrame, count: int, rate: float, level: int) -> BloomFilter:
    """A filter over the column ``key``; executors set the bits, the driver gets only the finished words."""
    bits = math.ceil(max(1, count) * -math.log(rate) / math.log(2) ** 2 / 64) * 64
    if bits > MAX_BITS:
        raise ValueError(f"{count} keys need a filter of {bits} bits; at most {MAX_BITS} are sent to executors")
    blank = BloomFilter(level, max(1, round(-math.log2(rate))), (0,) * (bits // 64))
    at = keys.select(F.explode(F.array(*blank.positions(F.col("key")))).alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("at") % 64).cast("int"))
    rows = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    words = list(blank.words)
    for row in rows:
        words[row["word"]] = row["bits"]
    return BloomFilter(level, blank.hashes, tuple(words))


@dataclass(frozen=True)
class Cascade:
    """Filters whose odd levels encode listed keys and whose even levels encode the errors before them."""

    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        """Exact membership for every key of the universe that the cascade was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in reversed(range(len(self.levels))):
            answer = F.when(self.levels[depth].might_hold(key), answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for the column ``key`` of ``listed``, exact over all keys in ``universe``.

    Both tables may repeat keys; null keys are left out. Only keys that pass the first filter are made
    distinct and compared with the list, and their number follows the list's length, not the corpus's.
    """
    listed = listed.select("key").where(F.col("key").isNotNull()).distinct().persist()
    universe = universe.select("key").where(F.col("key").isNotNull())
    held = [listed]
    levels: list[BloomFilter] = []
    encode, against, count = listed, universe, listed.count()
    asked = universe.agg(F.approx_count_distinct("key")).first()[0] if count else 0
    rate = min(RATE, math.sqrt(RATE) * count / max(1, asked))
    while count:
        level = bloom_filter(encode, count, rate, len(levels))
        levels.append(level)
        wrong = against.where(level.might_hold(F.col("key")))
        if len(levels) == 1:
            wrong = wrong.distinct().join(listed, "key", "left_anti")
        wrong = wrong.persist()
        held.append(wrong)
        encode, against, count, rate = wrong, encode, wrong.count(), RATE
    for table in held:
        table.unpersist()
    return Cascade(tuple(levels))


def candidate_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys under which a rule could cover this URL: its last labels and the start of its path.

    ``shapes`` holds the (labels, path length) pairs that occur among the rules, so a URL gets at most one
    key for each shape, however many labels or folders it has.
    """
    if not shapes:
        return F.array().cast("array<string>")
    listed = F.split(F.lit(",".join(f"{n}:{m}" for n, m in shapes)), ",")
    shape = F.transform(listed, lambda s: F.split(s, ":").cast("array<int>"))
    fits = F.filter(shape, lambda s: (s[0] <= F.size(F.split(host, r"\."))) & (s[1] <= F.length(path)))
    key = F.transform(
        fits,
        lambda s: F.concat(F.call_function("substring_index", host, F.lit("."), -s[0]), F.substring(path, F.lit(1), s[1])),
    )
    return F.when(host != "", key).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    ``rules(rule, action)`` lists ``host/path`` prefixes with the action ``allow`` or ``block``. A rule covers
    its host and all subdomains where the path starts with the rule's; the longest one decides, of two equally
    long ones that with the longer host. A rule listed under both actions blocks. URLs that no rule covers get
    ``unlisted``, as do null URLs, whose host and path are empty. Repeated rows are judged alike; columns other
    than the named ones are ignored.
    """
    rule_host = F.translate(F.regexp_extract("rule", r"^([^/]*+)", 1), UPPER, LOWER)
    rule_path = F.regexp_extract("rule", r"^[^/]*+([\s\S]*+)", 1)
    known = rules.where(rule_host != "").select(
        F.concat(rule_host, rule_path).alias("key"),
        "action",
        F.size(F.split(rule_host, r"\.")).alias("labels"),
        F.length(rule_path).alias("chars"),
    )
    shapes = [(r["labels"], r["chars"]) for r in known.select("labels", "chars").distinct().collect()]
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), sorted(shapes)))
    listed = build_cascade(known, urls.select(F.explode("keys").alias("key")))
    blocked = build_cascade(known.where(F.col("action") == "block"), known)
    size = lambda k: F.struct(F.length(k), F.length(F.substring_index(k, "/", 1)), k.alias("key"))
    best = F.array_max(F.transform(F.filter("keys", listed.holds), size))["key"]
    verdict = F.when(F.col("rule").isNull(), unlisted).when(blocked.holds(F.col("rule")), "block").otherwise("allow")
    return urls.withColumn("rule", best).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
