"""Nearest neighbours by inner product from a forest of hash prefixes.

Each tree gives every vector a 32-bit string, one bit for the side of a random
hyperplane it lies on, and keeps the strings sorted.  A query finds its
longest matching prefix in every tree; all trees then shorten the prefix
together until enough vectors share it with the query in some tree.  Those
candidates are scored exactly, in double precision.

The index is dealt into blocks and the queries into sets, and one task
searches one block for one set, so memory is bounded and every row is indexed.
Equal vectors are searched once, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.session import materialize

TREES = 40
BITS = 32
BLOCK_VECTORS = 8192
QUERY_SET = 4096
# Prefixes are shortened until this share of the block's vectors is found.  Vectors with no structure need a large share for a recall of 0.9.
CANDIDATE_SHARE = 0.7


class PrefixForest:
    """Sorted hash strings of ``vectors``, whose norms are at most ``longest``."""

    def __init__(self, vectors: np.ndarray, longest: float, trees: int = TREES, seed: int = 7):
        self.vectors = vectors
        # One more component makes all lengths equal, so that the largest
        # inner product is the smallest angle; it is 0 for a query.
        rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, BITS))
        codes = self._codes(np.column_stack([vectors, rest]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.array([((vectors @ planes) > 0) @ weights for planes in self.planes], dtype=np.uint64)

    def search(self, queries: np.ndarray, count: int, share: float = CANDIDATE_SHARE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(positions, scores)`` of each query's best candidates."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        enough = max(share * len(self.vectors), 2 * count)
        found = np.zeros((len(queries), len(self.vectors)), bool)
        open_ = np.arange(len(queries))
        for length in range(BITS, -1, -1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            low, high = (
                np.array([np.searchsorted(s, c, side) for s, c in zip(self.codes, bounds)])
                for bounds, side in ((codes[:, open_] & ~rest, "left"), (codes[:, open_] | rest, "right"))
            )
            # Trees find the same vectors, so matches can only add up to enough
            # where different ones do; until then they need no counting.
            for i in np.flatnonzero((high - low).sum(axis=0) >= enough):
                for order, a, b in zip(self.order, low[:, i], high[:, i]):
                    found[open_[i], order[a:b]] = True
            open_ = open_[found[open_].sum(axis=1) < min(enough, len(self.vectors))]
            if not len(open_):
                break
        for query, candidates in zip(queries, found):
            at = np.flatnonzero(candidates)
            scores = self.vectors[at] @ query
            if len(at) > count:  # ties with the last one stay in
                best = scores >= np.partition(scores, -count)[-count]
                at, scores = at[best], scores[best]
            yield at, scores


def usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", share: float = CANDIDATE_SHARE) -> DataFrame:
    """``query_id, rank, id, score`` of the ``count`` nearest other rows found.

    Rows of ``vectors`` where ``is_query`` holds are the queries; every row is
    a candidate.  Rows without an id or a usable vector take no part, and a
    vector only meets vectors of its own length.  Ties go to the smaller id.
    """
    rows = materialize(
        vectors.where(usable(vectors[vector_col]) & vectors[id_col].isNotNull()).select(
            vectors[id_col].cast("long").alias("id"),
            vectors[vector_col].cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        ),
        "vectors",
    )
    # Of equal vectors a query can need no more than the first count + 1 ids.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = rows.select("vector", "id").withColumn("nth", nth).where(F.col("nth") <= count + 1)
    index = materialize(
        copies.groupBy("vector").agg(F.min("id").alias("first_id"), F.array_sort(F.collect_list("id")).alias("ids")), "index"
    )
    asked = materialize(rows.where("is_query").groupBy("vector").agg(F.min("id").alias("query")), "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n_index, longest = index.agg(F.count("*"), F.max(norm)).first()
    n_blocks, n_sets = math.ceil(n_index / BLOCK_VECTORS) or 1, math.ceil(asked.count() / QUERY_SET) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(key: tuple, block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(queries):
            first_ids, query_ids = block["first_id"].to_numpy(), queries["query"].to_numpy()
            forest = PrefixForest(np.stack(block["vector"].to_numpy()), longest)
            found = forest.search(np.stack(queries["vector"].to_numpy()), count + 1, share)
            out = [pd.DataFrame({"query": q, "first_id": first_ids[at], "score": scores}) for q, (at, scores) in zip(query_ids, found)]
        return pd.concat(out) if out else pd.DataFrame({"query": [], "first_id": [], "score": []})

    size, keys = F.size("vector").alias("size"), ["size", "block", "query_set"]
    blocks = index.select("first_id", "vector", size, F.pmod(F.xxhash64("first_id"), F.lit(n_blocks)).cast("int").alias("block"), every(n_sets).alias("query_set"))
    sets = asked.select("query", "vector", size, every(n_blocks).alias("block"), F.pmod(F.xxhash64("query"), F.lit(n_sets)).cast("int").alias("query_set"))
    found = blocks.groupBy(*keys).cogroup(sets.groupBy(*keys)).applyInPandas(search, "query long, first_id long, score double")

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = (
        found.join(index.select("first_id", F.explode("ids").alias("id")), "first_id")
        .withColumn("place", place)
        .where(F.col("place") <= count + 1)
        .groupBy("query")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "id", "score"))), lambda x: F.struct(x["id"].alias("id"), x["score"].alias("score"))).alias("best"))
    )
    queries = rows.where("is_query").select("vector", F.col("id").alias("query_id")).join(asked, "vector").select("query", "query_id")
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, count)
    return queries.join(best, "query").select("query_id", F.posexplode(others).alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias("id"), F.col("near.score").alias("score")
    )
