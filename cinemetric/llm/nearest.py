"""Exact search for the largest inner products.

Vectors are dealt into shards of bounded size, each with a ball tree.  A query
first searches the shard it falls into; the k-th best score found there goes
along to every other shard, where nodes are visited in the order of their upper
bound and left out once that bound cannot beat the current k-th score.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.store import stored

SHARD = 8_192
LEAF = 64
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Balls around integer vectors, halved along their widest coordinate down to leaves of ``LEAF``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: list[tuple] = []  # centre, radius, smallest id, rows or None, children
        self.build(np.arange(len(ids)))

    def build(self, rows: np.ndarray) -> int:
        points = self.vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        radius = np.sqrt(((points - centre) ** 2).sum(axis=1).max())
        number = len(self.nodes)
        self.nodes.append(())
        rows_here, children = rows, ()
        if len(rows) > LEAF:
            widest = points[:, np.argmax(np.ptp(points, axis=0))]
            halves = np.argsort(widest, kind="stable")
            middle = len(rows) // 2
            rows_here, children = None, (self.build(np.sort(rows[halves[:middle]])), self.build(np.sort(rows[halves[middle:]])))
        self.nodes[number] = (centre, radius, self.ids[rows[0]], rows_here, children)
        return number

    def search(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> list[tuple[int, int]]:
        """The up to k best (score, -id) of other vectors that score ``least`` or more."""
        real = query.astype(np.float64)
        length = np.sqrt(real @ real)
        # Rounding errors are far below this slack, so a bound never comes out too low.
        bound = lambda n: float(real @ self.nodes[n][0] + length * self.nodes[n][1]) * (1 + 1e-12) + 1e-6 * (1 + length)
        best: list[tuple[int, int]] = []
        queue = [(-bound(0), 0)]
        while queue:
            upper, number = heapq.heappop(queue)
            kth = best[0] if len(best) == k else None
            if -upper < max(kth[0] if kth else -np.inf, -np.inf if least is None else least):
                break  # no other node has a higher bound
            _, _, _, rows, children = self.nodes[number]
            if rows is None:
                for child in children:
                    heapq.heappush(queue, (-bound(child), child))
                continue
            for score, i in zip((self.vectors[rows] @ query).tolist(), self.ids[rows].tolist(), strict=True):
                if i == query_id or least is not None and score < least:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (score, -i))
                elif (score, -i) > best[0]:
                    heapq.heapreplace(best, (score, -i))
        return best


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with other vectors: query_id, rank, vec_id, score.

    Both tables have vec_id and ``v`` (array of long); inner products must fit
    into 64 bits.  Null ids, null vectors and ones with null components take no part, and
    vectors are compared with queries of their own length only.  Equal scores
    rank by vec_id; a vector never finds its own vec_id.
    """
    good = lambda d: d.select("vec_id", "v").filter("vec_id is not null and v is not null and not exists(v, x -> x is null)").withColumn("dim", F.size("v"))
    all_ = stored(good(vectors), "vectors")
    shards = max(1, -(-all_.count() // SHARD))
    deal = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    own = all_.withColumn("shard", deal)
    asked = good(queries).withColumn("home", deal)

    def search(key: tuple, table: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if table.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = BallTree(table["vec_id"].to_numpy(), np.stack(table["v"].to_list()).astype(np.int64))
        found = []
        for query_id, v, least in zip(asked["vec_id"], asked["v"], asked["least"], strict=True):
            best = tree.search(query_id, np.asarray(v, np.int64), k, None if pd.isna(least) else int(least))
            found += [(query_id, -i, score) for score, i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def visit(asked: DataFrame) -> DataFrame:
        return own.groupBy("shard", "dim").cogroup(asked.groupBy("shard", "dim")).applyInPandas(search, FOUND)

    first = stored(visit(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("decimal(20,0)"))), "first-shard")
    kth = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n"))
    least = F.when(F.col("n") >= k, F.col("kth")).cast("decimal(20,0)")
    others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array("home"))
    rest = asked.join(kth, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "v", "dim", least.alias("least"), F.explode(others).alias("shard"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(visit(rest)).withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
