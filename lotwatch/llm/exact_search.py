"""Exact top-k search by inner product over quantised vectors.

Queries and rows are multiplied block by block; each product keeps only its k
best rows per query, and those lists are merged within a task and then over all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.staging import materialize
from lotwatch.llm.vector_blocks import NO_ROW, best_of_blocks, pack_vectors, unpack
from lotwatch.sources.tables import read_table

#: Products below this are exact in doubles, and leave room for a row's place in a long.
EXACT_BELOW = 2.0**50


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; values beyond a long are held at its ends."""
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < EXACT_BELOW:
        return (a @ b.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in b]
    limit = 2**63 - 1
    return np.array([[max(-limit, min(limit, sum(int(x) * y for x, y in zip(q, row, strict=True)))) for row in whole] for q in a], np.int64)


def top_inner_products(queries: DataFrame, rows: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The k rows with the highest integer inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; every component x counts as
    floor(scale * x). A query is not compared with rows of its own vec_id, nor
    with vectors of another length. Equal scores go to the smaller vec_id;
    queries with fewer than k such rows get all of them; scores that a bigint
    cannot hold stop at its ends. Rows without vec_id,
    and vectors that are null, empty or hold null or non-finite components,
    take no part. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``.
    """

    def compare(query_ids: np.ndarray, vectors: np.ndarray, block: dict, best: object) -> tuple[np.ndarray, np.ndarray]:
        ids, others = unpack(block["ids"], block["vectors"], block["width"])
        order = np.argsort(ids, kind="stable")
        ids, n = ids[order], len(ids)
        cost = -_scores(np.floor(vectors * scale), np.floor(others[order] * scale))
        own = query_ids[:, None] == ids
        keep = min(k, n)
        if np.abs(cost).max() < EXACT_BELOW:
            placed = np.where(own, np.iinfo(np.int64).max, cost * n + np.arange(n))
            at = np.argpartition(placed, keep - 1, axis=1)[:, :keep]
        else:
            at = np.lexsort((np.broadcast_to(ids, cost.shape), cost, own), axis=1)[:, :keep]
        gone = np.take_along_axis(own, at, 1)
        return np.where(gone, np.iinfo(np.int64).max, np.take_along_axis(cost, at, 1)), np.where(gone, NO_ROW, ids[at])

    # Written once, as every block of queries meets every block of rows.
    asked, blocks = materialize(pack_vectors(queries), "query_blocks"), materialize(pack_vectors(rows), "row_blocks")
    found = best_of_blocks(asked, blocks, compare, k, "long")
    return found.select("query_id", "rank", "vec_id", (-F.col("cost")).alias("score"))


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    return top_inner_products(rows.where("vec_id % 20 = 0"), rows)
