"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash cuts the space into slices across random directions; vectors that share all slices of a table share a
bucket. A near neighbour often lies just beyond a slice's edge, so a query also visits neighbouring buckets,
in the order of the estimated chance that a neighbour lies there, until the chances add up to what is wanted.
All vectors met in several tables are then ranked by their exact product.

The largest inner product is turned into the smallest distance by one more dimension that fills every vector
up to the length of the longest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphlens.session import work_folder

NEIGHBOURS = 20
TABLES = 2
# Chance to find a true neighbour over all tables, by the estimate.
WANTED = 0.97
# Rows that a bucket should hold, and the most rows of each side that one task compares at once.
BUCKET_ROWS, BLOCK_ROWS = 3_000, 16_000
# Rows from which the usual similarity of a neighbour is estimated.
FIT_ROWS = 8_000
SLICE = 1.0
REACH = 3
# Buckets that a query should visit in a table at most, and the queries for which this is tried out.
MOST_PROBES, TRIED = 20_000, 20


@dataclass(frozen=True)
class Hashing:
    """Random directions and offsets of all tables, with what is known about the data."""

    directions: np.ndarray  # tables x slices x dimensions
    offsets: np.ndarray
    longest: float
    similarity: float
    rows: int

    def _lengthen(self, vectors: np.ndarray) -> np.ndarray:
        x = vectors / self.longest
        return np.hstack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))[:, None]])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        x = self._lengthen(vectors)
        slices = [np.floor(x @ d.T / SLICE + o).astype(np.int64) for d, o in zip(self.directions, self.offsets, strict=True)]
        return np.stack([bucket_key(t, s) for t, s in enumerate(slices)], axis=1)

    def probes(self, query: np.ndarray) -> np.ndarray:
        """The buckets to visit for one query, over all tables.

        A neighbour's place across a direction is the query's, drawn to the middle by its similarity, with a
        normal spread. The chance of a bucket is the product over its slices; unlikely beginnings are dropped
        as the buckets are put together, slice by slice. If the rest falls short of the wanted chance, more
        are kept.
        """
        found = []
        for table in range(len(self.directions)):
            most = MOST_PROBES
            while (slices := self._likeliest(query, table, most)) is None:
                most *= 4
            found.append(bucket_key(table, slices))
        return np.concatenate(found)

    def _likeliest(self, query: np.ndarray, table: int, most: int) -> np.ndarray | None:
        """The slices of the likeliest buckets that reach the wanted chance; None if ``most`` are too few."""
        q = np.append(query / np.linalg.norm(query), 0.0)
        spread = math.sqrt(max(1e-6, 1 - self.similarity**2))
        chance, slices, dropped = np.ones(1), np.zeros((1, 0), np.int64), False
        for middle, offset in zip(self.similarity * (self.directions[table] @ q), self.offsets[table], strict=True):
            near = math.floor(middle / SLICE + offset) + np.arange(-REACH, REACH + 2)
            below = np.array([math.erf(((n - offset) * SLICE - middle) / spread / math.sqrt(2)) / 2 for n in near])
            chance = (chance[:, None] * np.diff(below)[None, :]).ravel()
            slices = np.hstack([np.repeat(slices, len(near) - 1, axis=0), np.tile(near[:-1], len(slices))[:, None]])
            best = np.argsort(-chance)[:most]
            dropped |= len(best) < len(chance)
            chance, slices = chance[best], slices[best]
        each = 1 - (1 - WANTED) ** (1 / len(self.directions))
        enough = int(np.searchsorted(np.cumsum(chance), each)) + 1
        return None if dropped and enough > len(chance) else slices[:enough]

    def fits(self, queries: np.ndarray) -> bool:
        """Whether these queries reach the wanted chance within ``MOST_PROBES`` buckets of every table."""
        return all(self._likeliest(q, t, MOST_PROBES) is not None for q in queries for t in range(len(self.directions)))


def bucket_key(table: int, slices: np.ndarray) -> np.ndarray:
    """One number for a table and the slices across its directions."""
    key = np.full(len(slices), table + 1, np.uint64)
    for column in slices.astype(np.uint64).T:
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def best_columns(scores: np.ndarray, few: int) -> np.ndarray:
    """The columns of the ``few`` highest scores of each row; of equal ones at the edge the first columns stay."""
    edge = -np.partition(-scores, few - 1, axis=1)[:, few - 1 : few]
    # Products of the same value may differ by rounding.
    near = np.abs(edge) * 1e-12
    above, level = scores > edge + near, np.abs(scores - edge) <= near
    room = few - above.sum(axis=1, keepdims=True)
    tied = np.flatnonzero(level.sum(axis=1) > room[:, 0])
    level[tied] &= np.cumsum(level[tied], axis=1) <= room[tied]
    return np.nonzero(above | level)[1].reshape(len(scores), few)


def fit(vectors: DataFrame, seed: int = 0) -> Hashing | None:
    """Choose the hashing for ``vectors(vec_id, embedding)``; None for an empty table.

    Length and number of vectors come from all rows. The similarity of a query's last neighbour is estimated
    from at most ``FIT_ROWS`` rows, chosen by hash; in so small a sample it is rather too low, which only
    makes queries visit more.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    count, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    if not count:
        return None
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").collect()
    sample = np.array([r[0] for r in rows], float)
    asked = sample[:200] / np.linalg.norm(sample[:200], axis=1)[:, None]
    rank = min(len(sample) - 1, max(1, round(NEIGHBOURS * len(sample) / count)))
    alike = -np.sort(-(asked @ sample.T / longest), axis=1)[:, rank]
    # Buckets shrink about fourfold with each slice of unit width.
    slices = max(0, round(math.log(count / BUCKET_ROWS, 4))) if count > 2 * BUCKET_ROWS else 0
    return choose(asked[:TRIED], slices, longest, float(np.clip(np.quantile(alike, 0.25), 0, 0.999)), count, seed)


def choose(asked: np.ndarray, slices: int, longest: float, similarity: float, rows: int, seed: int = 0) -> Hashing:
    """Random directions for at most so many slices.

    Each slice multiplies the buckets that a query has to visit. There are fewer slices, and so larger buckets,
    if the queries in ``asked`` would have to visit too many.
    """
    while True:
        random = np.random.default_rng(seed)
        directions = random.normal(size=(TABLES if slices else 1, slices, asked.shape[1] + 1))
        hashing = Hashing(directions, random.random(directions.shape[:2]), longest, similarity, rows)
        if not slices or hashing.fits(asked):
            return hashing
        slices -= 1


def usable(embedding: Column) -> Column:
    """Whether a vector can take part: neither null nor zero, and all its components finite numbers."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the rows with the largest inner product.

    Both tables have ``vec_id`` and ``embedding``; all usable vectors have one length. A row is no neighbour of
    a query with its own id. Equal scores go by the smaller id. Vectors that are null, zero or hold a null or
    non-finite component take no part. Equal vectors are searched as one: of their ids only the smallest can
    be among the nearest. Rows repeated with their id count once. Small tables are searched whole.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    asked = queries.where(usable(F.col("embedding"))).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    empty = "query_id long, rank int, vec_id long, score double"
    hashing = fit(rows)
    if hashing is None:
        return spark.createDataFrame([], empty)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    first = rows.withColumn("copy", F.dense_rank().over(order)).where(F.col("copy") <= neighbours + 1)
    distinct = first.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))

    # Whole buckets are put together into parts, where a query's finds are merged before they are shuffled.
    parts = math.ceil(hashing.rows * len(hashing.directions) / BLOCK_ROWS)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not batch.empty:
                keys = hashing.buckets(np.stack(batch["embedding"]).astype(float))
                placed = batch.assign(bucket=list(keys)).explode("bucket").astype({"bucket": "int64"})
                yield placed.assign(part=placed["bucket"] % parts)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                found = []
                for query in batch.iloc[start : start + 500].itertuples(index=False):
                    keys = np.unique(hashing.probes(np.asarray(query.embedding, float)))
                    own = keys % parts
                    found += [(query.vec_id, query.embedding, keys[own == part], part) for part in np.unique(own)]
                yield pd.DataFrame(found, columns=["vec_id", "embedding", "buckets", "part"])

    path = work_folder(spark, "nearest")
    kind = "array<float>" if dict(rows.dtypes)["embedding"] == "array<float>" else "array<double>"
    distinct.mapInPandas(place, f"embedding {kind}, ids array<long>, bucket long, part long").write.parquet(f"{path}/index")
    asked.mapInPandas(visit, f"vec_id long, embedding {kind}, buckets array<long>, part long").write.parquet(f"{path}/asked")
    index, asked = spark.read.parquet(f"{path}/index"), spark.read.parquet(f"{path}/asked")
    # Full parts are cut into blocks on both sides, and every block of one side meets every one of the other.
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    sizes = blocks(index, "index_blocks").join(blocks(asked, "asked_blocks"), "part")
    sizes.write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda c, n: F.pmod(F.xxhash64(c), F.col(n)).cast("int")
    left = index.join(sizes, "part").select("part", own("ids", "index_blocks").alias("i"), every("asked_blocks").alias("j"), "ids", "embedding", "bucket")
    right = asked.join(sizes, "part").select("part", every("index_blocks").alias("i"), own("vec_id", "asked_blocks").alias("j"), "vec_id", "embedding", "buckets")
    # One more than asked for, as the query itself may be among them.
    most = neighbours + 1

    def compare(near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if near.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        # By smallest id, which decides between equal scores.
        near = near.iloc[np.argsort([i[0] for i in near["ids"]], kind="stable")].reset_index(drop=True)
        x, q = (np.stack(side["embedding"]).astype(float) for side in (near, asking))
        visits = asking["buckets"].reset_index(drop=True).explode().astype("int64")
        askers = visits.groupby(visits).groups
        found = []
        for bucket, held in near.groupby("bucket").indices.items():
            who = np.asarray(askers.get(bucket, []), np.int64)
            for start in range(0, len(who), 256):
                some = who[start : start + 256]
                few = min(len(held), most)
                best = held[best_columns(q[some] @ x[held].T, few)]
                # Summed alike for every pair, so a pair gets the same score in any bucket.
                score = (x[best] * q[some][:, None, :]).sum(2)
                found.append(np.stack([np.repeat(some, few), best.ravel(), score.ravel()]))
        if not found:
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        asks, rows, score = np.concatenate(found, axis=1)
        asks, rows = asks.astype(np.int64), rows.astype(np.int64)
        ids = near["ids"].to_numpy()
        merged = pd.DataFrame({"asks": asks, "first": np.array([i[0] for i in ids])[rows], "row": rows, "score": score})
        merged = merged.drop_duplicates(["asks", "first"]).sort_values(["asks", "score", "first"], ascending=[True, False, True])
        merged = merged[merged.groupby("asks").cumcount() < most]
        return pd.DataFrame({"query_id": asking["vec_id"].to_numpy()[merged["asks"]], "ids": ids[merged["row"]], "score": merged["score"]})

    keys = ["part", "i", "j"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, ids array<long>, score double")
    each = pairs.select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id != vec_id")
    each = each.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
