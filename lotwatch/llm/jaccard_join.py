"""Near-duplicate documents: an exact similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join runs in three steps:

1. Sets are banded by size. A linked pair of a band differs in at most H
   shingles, so when every set is cut by hash range into H + 1 + s parts, s + 1
   parts at least are the same in both. Each set leaves out its s smallest parts,
   which unrelated sets share most easily; the largest common part stays in both.
   Sets that share a part form a group.
2. Each group is compared in tiles of a bounded number of sets from equal or
   neighbouring size bands, every pair in one tile only. Bitmaps of hashed
   shingles bound from above how many two sets can share, which rules out sets
   that met by chance; the shingles of the others are intersected exactly.
3. The links' connected components name each document's group.

Exact copies are one set throughout. A tile returns each set's number of links
and no more links than connect its sets, so a group of copies never turns into
rows for all of its pairs.
Sets and shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.llm.components import connected_components
from lotwatch.llm.prefilter import may_match
from lotwatch.llm.staging import materialize
from lotwatch.llm.words import mix, shingle_sets, text_chunks
from lotwatch.sources.tables import read_table

#: Sets on one side of a tile.
TILE_SETS = 512
#: Shingles of a tile that are compared at once, and columns of a matrix product.
RANGE_SHINGLES, MATRIX_COLUMNS = 1 << 18, 4096
#: Bits of a set's bitmap, as a power of two.
BITMAP_BITS = 11
#: Up to so many pairs per set are intersected one by one; in a tile full of near copies, a matrix product is quicker.
FEW_PAIRS = 8
#: Distinct sets that a task remembers, to give the keys of repeated copies once.
COPIES_KNOWN = 200_000
#: Parts added to each cut, and one more for every so many parts; as many are left out.
SPARE_PARTS, PARTS_PER_SPARE = 2, 4


@lru_cache(maxsize=8)
def size_bands(percent: int) -> list[int]:
    """Smallest set size of each band; a partner's size lies in the same or the next band."""
    lows = [1]
    while lows[-1] < 2**40:
        lows.append(lows[-1] * 100 // percent + 1)
    return lows


def _part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts, under the cuts of its own and of the next smaller band."""
    lows = size_bands(percent)
    own = bisect_right(lows, len(shingles)) - 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles))))
    keys = []
    for band in (own, own - 1):
        differing = (lows[band + 1] - 1) * (100 - percent) // percent if band >= 0 else 0
        if differing:
            spare = SPARE_PARTS + differing // PARTS_PER_SPARE
            parts = differing + 1 + spare
            cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
            at = np.concatenate(([0], np.searchsorted(shingles, cuts), [len(shingles)]))
            key = mix(np.diff(sums[at]) + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
            keys.append(key[np.lexsort((key, np.diff(at)))[spare:]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _signatures(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lows = size_bands(percent)
        seen: set[int] = set()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                sizes, digests, keys = [], [], []
                for shingles in shingle_sets(data, offsets, width):
                    sizes.append(len(shingles))
                    digests.append(_set_id(shingles))
                    known = digests[-1] in seen or not len(shingles)
                    keys.append(np.zeros(0, np.uint64) if known else _part_keys(shingles, percent))
                    if len(seen) < COPIES_KNOWN:
                        seen.add(digests[-1])
                ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.int64()),
                        pa.array([bisect_right(lows, n) - 1 for n in sizes], pa.int64()),
                        pa.ListArray.from_arrays(ends, np.concatenate(keys).view(np.int64)),
                    ],
                    ["doc_id", "n_shingles", "set_id", "band", "keys"],
                )

    return run


def _tile_rows(width: int, percent: int):
    """Give each set to every pair of tiles that it belongs to."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        lows = size_bands(percent)
        for batch in batches:
            meta = [tuple(r.values()) for r in batch.select(["set_id", "root", "copies", "group_size", "bands"]).to_pylist()]
            for first, data, offsets in text_chunks(batch.column("text")):
                rows = []
                for i, shingles in enumerate(shingle_sets(data, offsets, width), first):
                    set_id, root, copies, size, bands = meta[i]
                    if set_id != _set_id(shingles):
                        continue
                    pairs = [(root, 0, 0, 0, 0, 0)]
                    if size > TILE_SETS:
                        tiles = {x["band"]: -(-x["count"] // TILE_SETS) for x in bands}
                        band = bisect_right(lows, len(shingles)) - 1
                        own = (band, set_id % tiles[band])
                        others = [(b, s) for b in (band - 1, band, band + 1) for s in range(tiles.get(b, 0))]
                        pairs = [(root, *min(own, o), *max(own, o), int(own > o)) for o in others]
                    rows += [(*p, copies, set_id, shingles.tobytes()) for p in pairs]
                names = ["root", "b1", "s1", "b2", "s2", "side", "copies", "set_id", "shingles"]
                columns = list(zip(*rows, strict=True)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if n == "shingles" else pa.int64()) for n, c in zip(names, columns, strict=True)], names
                )

    return run


def _overlaps(arrays: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that every two sets share."""
    both = np.zeros((len(arrays), len(arrays)), np.int64)
    ranges = sum(map(len, arrays)) // RANGE_SHINGLES + 1
    cuts = np.arange(1, ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)
    ends = [np.concatenate(([0], np.searchsorted(a, cuts), [len(a)])) for a in arrays]
    for k in range(ranges):
        parts = [a[at[k] : at[k + 1]] for a, at in zip(arrays, ends, strict=True)]
        _, column, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        row = np.repeat(np.arange(len(arrays)), [len(p) for p in parts])[shared]
        column = (np.cumsum(count > 1) - 1)[column[shared]]
        width = int(column.max(initial=-1)) + 1
        for low in range(0, width, MATRIX_COLUMNS):
            here = (column >= low) & (column < low + MATRIX_COLUMNS)
            holds = np.zeros((len(arrays), min(MATRIX_COLUMNS, width - low)), np.float32)
            holds[row[here], column[here] - low] = 1
            both += (holds @ holds.T).astype(np.int64)
    return both


def _similar(both: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def possible_links(arrays: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets can be similar enough, judged by bitmaps of their hashed shingles.

    A bit that only one set has set stands for a shingle, at least, that the other
    lacks. So no pair that links is ever left out.
    """
    sizes = np.array([len(a) for a in arrays])
    bits = np.zeros((len(arrays), 1 << BITMAP_BITS), bool)
    bits[np.repeat(np.arange(len(arrays)), sizes), np.concatenate(arrays) >> np.uint64(64 - BITMAP_BITS)] = True
    words = np.packbits(bits, axis=1).view(np.uint64)
    lacking = np.array([np.bitwise_count(row & ~words).sum(1, dtype=np.int64) for row in words])
    most = np.minimum(sizes[:, None] - lacking, (sizes[:, None] - lacking).T)
    return _similar(most, sizes, percent)


def _shared_by(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements a sorted set shares with each of the others."""
    values = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    return np.diff(np.r_[0, np.cumsum(found)][np.r_[0, np.cumsum([len(o) for o in others])]])


def _tile_links(sets: dict[int, tuple[int, int, bytes]], across: bool, percent: int) -> list[tuple[int, int, int]]:
    """Links that connect a tile's sets just as all of its links would, and each set's number of linked documents.

    The latter are rows of a set with itself. ``across`` leaves out pairs of
    the same side, which another tile compares.
    """
    if len(sets) < 2:
        return []
    ids = list(sets)
    side, copies = (np.array([s[i] for s in sets.values()]) for i in (0, 1))
    arrays = [np.frombuffer(s[2], np.uint64) for s in sets.values()]
    sizes = np.array([len(a) for a in arrays])
    linked = possible_links(arrays, percent)
    np.fill_diagonal(linked, False)
    if across:
        linked &= side[:, None] != side
    some = np.flatnonzero(linked.any(1))
    if linked.sum() > 2 * FEW_PAIRS * len(ids):
        linked[np.ix_(some, some)] &= _similar(_overlaps([arrays[i] for i in some]), sizes[some], percent)
    else:
        for i in some:
            j = i + 1 + np.flatnonzero(linked[i, i + 1 :])
            if len(j):
                both = _shared_by(arrays[i], [arrays[k] for k in j])
                linked[i, j] = linked[j, i] = 100 * both >= percent * (sizes[i] + sizes[j] - both)
    links = [(ids[i], ids[i], int(n)) for i, n in enumerate(linked @ copies) if n]
    left = np.ones(len(ids), bool)
    for first in range(len(ids)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            i = reached.pop()
            new = np.flatnonzero(linked[i] & left)
            left[new] = False
            links += [(ids[i], ids[j], 0) for j in new]
            reached += new.tolist()
    return links


def _verify(percent: int):
    """Compare the tiles of a partition that is sorted by tile."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, sets = [0] * 5, {}

        def compared() -> list[tuple[int, int, int]]:
            return _tile_links(sets, tile[1:3] != tile[3:5], percent)

        for frame in frames:
            links = []
            for *key, side, copies, set_id, shingles in frame.itertuples(index=False):
                if key != tile:
                    links += compared()
                    tile, sets = key, {}
                sets[set_id] = (side, copies, shingles)
            yield pd.DataFrame(links, columns=["a", "b", "n_links"], dtype="int64")
        yield pd.DataFrame(compared(), columns=["a", "b", "n_links"], dtype="int64")

    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by chains of near-duplicate links.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``,
    the smallest doc_id that links reach, and ``n_links``, the number of other
    documents that it links with directly, copies included. Documents without
    words link with nothing. Rows that share a doc_id each get a row, in the
    group of their own text. A text found only under a null doc_id, or only
    under the doc_id of another text, links just with texts of the same set.
    """
    signed = materialize(
        docs.select("doc_id", "text").mapInArrow(
            _signatures(width, percent), "doc_id long, n_shingles long, set_id long, band long, keys array<long>"
        ),
        "set_signatures",
    )
    by_key = Window.partitionBy("key").orderBy("set_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = (
        signed.select("set_id", F.explode("keys").alias("key"))
        .select(F.col("set_id").alias("a"), F.first("set_id").over(by_key).alias("b"))
        .where("a <> b")
    )
    groups = connected_components(shared).withColumnRenamed("node", "set_id")
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("band").alias("band"), F.count("*").alias("copies"))
    members = materialize(sets.join(groups, "set_id"), "candidates")
    tiles = (
        members.groupBy("root", "band").count().groupBy("root")
        .agg(F.sum("count").alias("group_size"), F.collect_list(F.struct("band", "count")).alias("bands"))
    )
    members = materialize(members.join(tiles, "root").drop("band"), "tile_members")
    links = (
        may_match(docs.select("doc_id", "text"), members, "doc_id").join(members, "doc_id")
        .mapInArrow(_tile_rows(width, percent), "root long, b1 long, s1 long, b2 long, s2 long, side long, copies long, set_id long, shingles binary")
        .repartition("root", "b1", "s1", "b2", "s2")
        .sortWithinPartitions("root", "b1", "s1", "b2", "s2")
        .mapInPandas(_verify(percent), "a long, b long, n_links long")
    )
    links = materialize(links, "links")
    linked = links.where("a = b").groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("linked"))
    roots = connected_components(links.where("a <> b").select("a", "b")).withColumnRenamed("node", "set_id")
    rooted = sets.join(roots, "set_id", "left").join(linked, "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("root"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set_id", "component_id", "n_links")
    return signed.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents without those that a near-duplicate of smaller doc_id stands for.

    Rows without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, width, percent)
    spare = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct(), "spare_copies")
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=90)
