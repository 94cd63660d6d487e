"""Approximate nearest neighbours through a few random projections.

A Gaussian projection keeps distances in distribution: the squared projected
distance of two vectors, over their true squared distance, is chi-square with as
many degrees of freedom as there are projections. Each block of rows is indexed by a
kd-tree of its projected vectors. A search takes the tree's leaves in order of
projected distance, verifies their rows by true distance, and stops when a
nearer row behind the next leaf would be too unlikely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotwatch.llm.staging import materialize
from lotwatch.llm.vector_blocks import NO_ROW, PACKED, best_of_blocks, merge_best, pack_vectors, unpack
from lotwatch.sources.tables import read_table

PROJECTIONS = 8
LEAF_ROWS = 32
#: Chance, at the stopping point, that a given nearer row would have been met by then.
CONFIDENCE = 0.97
SEED = 11
#: Leaves verified between two tests.
LEAVES_PER_STEP = 4


def project(vectors: np.ndarray) -> np.ndarray:
    return vectors @ np.random.default_rng(SEED).standard_normal((vectors.shape[1], PROJECTIONS))


def chi_square_cdf(x: np.ndarray, degrees: int = PROJECTIONS) -> np.ndarray:
    """Closed form for an even number of degrees of freedom."""
    half = np.minimum(x / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(degrees // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves: halves along the widest side until they are small."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        side = np.argmax(np.ptp(points[rows], axis=0))
        order = rows[np.argsort(points[rows, side], kind="stable")]
        todo += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return leaves


def build_index(rows: DataFrame) -> DataFrame:
    """All usable rows in blocks, each with the leaves and boxes of its kd-tree."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points = project(unpack(row["ids"], row["vectors"], row["width"])[1])
                leaves = kd_leaves(points)
                places = np.full((len(leaves), LEAF_ROWS), -1, np.int32)
                for place, leaf in zip(places, leaves, strict=True):
                    place[: len(leaf)] = leaf
                boxes = np.array([(points[leaf].min(0), points[leaf].max(0)) for leaf in leaves])
                row |= {"leaves": places.tobytes(), "boxes": boxes.tobytes()}
                yield pa.RecordBatch.from_pylist([row], pa.schema([("width", pa.int32()), *((n, pa.binary()) for n in ("ids", "vectors", "leaves", "boxes"))]))

    return pack_vectors(rows, allow_zero=False).mapInArrow(run, f"{PACKED}, leaves binary, boxes binary")


def nearest_neighbours(queries: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows found for each query, by Euclidean distance.

    ``queries`` has ``vec_id`` and ``embedding``; ``index`` comes from
    ``build_index``. Rows of the query's own vec_id and vectors of another
    length are not candidates; equal distances go to the smaller vec_id.
    Queries with fewer than k candidates get all of them. Rows without vec_id,
    and vectors that are null, empty, zero or hold null or non-finite
    components, take no part. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the exact distance.
    """

    def compare(query_ids: np.ndarray, vectors: np.ndarray, block: dict, best: tuple | None) -> tuple[np.ndarray, np.ndarray]:
        ids, others = unpack(block["ids"], block["vectors"], block["width"])
        leaves = np.frombuffer(block["leaves"], np.int32).reshape(-1, LEAF_ROWS)
        boxes = np.frombuffer(block["boxes"], np.float64).reshape(-1, 2, PROJECTIONS)
        points = project(vectors)[:, None]
        gaps = np.maximum(0, np.maximum(boxes[:, 0] - points, points - boxes[:, 1]))
        bounds = (gaps**2).sum(2)
        order = np.argsort(bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, 1)
        found = (np.full((len(vectors), k), np.inf), np.full((len(vectors), k), NO_ROW))
        limit = best[0] if best is not None and best[0].shape[1] == k else found[0]
        active = np.arange(len(vectors))
        for step in range(0, len(leaves), LEAVES_PER_STEP):
            worst = np.minimum(found[0][active, -1], limit[active, -1])
            with np.errstate(divide="ignore", invalid="ignore"):
                ratio = np.where(np.isinf(worst), 0.0, bounds[active, step] / worst**2)
            active = active[~(chi_square_cdf(np.nan_to_num(ratio, nan=0.0)) >= CONFIDENCE)]
            if not len(active):
                break
            rows = leaves[order[active, step : step + LEAVES_PER_STEP]].reshape(len(active), -1)
            away = np.sqrt(((others[rows] - vectors[active, None]) ** 2).sum(2))
            gone = (rows < 0) | (ids[rows] == query_ids[active, None])
            new = np.where(gone, np.inf, away), np.where(gone, NO_ROW, ids[rows])
            merged = merge_best((found[0][active], found[1][active]), new, k)
            found[0][active], found[1][active] = merged
        return found

    packed = materialize(pack_vectors(queries, allow_zero=False), "query_blocks")
    return best_of_blocks(packed, index, compare, k, "double").withColumnRenamed("cost", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows.where("vec_id % 100 = 0"), materialize(build_index(rows), "neighbour_index"))
