"""Vectors packed into blocks, for searches that compare block with block.

A search pairs every block of queries with every block of rows. Each pair is
one small task record, and each task keeps a running best list per query, so
what is shuffled is k rows per query and task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
#: Blocks of queries whose best lists a task holds at once.
BLOCKS_HELD = 64
#: Fills the places of a best list that has fewer rows than places.
NO_ROW = -(2**63)
PACKED = "width int, ids binary, vectors binary"


def usable_vectors(column: pa.Array, allow_zero: bool) -> np.ndarray:
    """Whether each vector is there, with finite components only."""
    good = np.zeros(len(column), bool)
    for i, v in enumerate(column):
        if v.is_valid and len(v.values):
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            good[i] = np.isfinite(x).all() and (allow_zero or x.any())
    return good


def pack_vectors(rows: DataFrame, allow_zero: bool = True) -> DataFrame:
    """Blocks of ``vec_id`` and ``embedding``, each of vectors of one length.

    Rows without vec_id, and vectors that are null, empty or hold null or
    non-finite components, are left out; so are zero vectors on request.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(width), strict=True)
            columns = [[width], [np.array(ids, np.int64).tobytes()], [np.array(vectors, np.float64).tobytes()]]
            kinds = [pa.int32(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["width", "ids", "vectors"])

        for batch in batches:
            column = batch.column("embedding")
            for i in np.flatnonzero(usable_vectors(column, allow_zero)):
                vector = column[int(i)].values.to_numpy(zero_copy_only=False)
                waiting.setdefault(len(vector), []).append((batch.column("vec_id")[int(i)].as_py(), vector))
                if len(waiting[len(vector)]) == BLOCK_ROWS:
                    yield block(len(vector))
        for width in list(waiting):
            yield block(width)

    return rows.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(run, PACKED)


def unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, width)


def merge_best(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge two (cost, id) lists per query: the k lowest costs, ties to smaller ids."""
    cost, ids = np.concatenate((a[0], b[0]), 1), np.concatenate((a[1], b[1]), 1)
    order = np.lexsort((ids, cost), axis=1)[:, :k]
    return np.take_along_axis(cost, order, 1), np.take_along_axis(ids, order, 1)


def best_of_blocks(queries: DataFrame, blocks: DataFrame, compare: Callable, k: int, score_type: str) -> DataFrame:
    """The k best rows of each query over all blocks.

    ``compare(query_ids, query_vectors, block, best)`` returns the (cost, id)
    lists of a block, lowest cost first and NO_ROW in empty places; ``best``
    holds what the task has found so far for these queries, or None. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``cost``.
    """
    asked = queries.select(F.col("width").alias("q_width"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    # Not an equality: a join keyed by width would send all blocks of that width to one task.
    pairs = asked.join(blocks, F.abs(F.col("q_width") - F.col("width")) < 1)
    numpy_type = np.int64 if score_type == "long" else np.float64

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        #: The best rows so far of each block of queries, by the block's ids.
        best: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

        def found() -> Iterator[pa.RecordBatch]:
            while best:
                ids, (cost, rows) = best.popitem()
                places = rows != NO_ROW
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.frombuffer(ids, np.int64), places.sum(1))), pa.array(rows[places]), pa.array(cost[places].astype(numpy_type))],
                    ["query_id", "vec_id", "cost"],
                )

        for batch in batches:
            for row in batch.to_pylist():
                block = row["q_ids"]
                if block not in best and len(best) == BLOCKS_HELD:
                    yield from found()
                ids, vectors = unpack(block, row["q_vectors"], row["q_width"])
                new = compare(ids, vectors, row, best.get(block))
                best[block] = merge_best(best[block], new, k) if block in best else new
        yield from found()

    top = Window.partitionBy("query_id").orderBy("cost", "vec_id")
    return (
        pairs.mapInArrow(run, f"query_id long, vec_id long, cost {score_type}")
        .withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "cost")
    )
