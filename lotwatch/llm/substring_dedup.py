"""Removing passages that repeat across documents.

A passage repeats when one of its windows, a fixed number of consecutive words,
also starts in an earlier document. Few windows do, so most are sorted out before
any shuffle: every partition counts its windows in a count-min sketch, whose
counters only ever overestimate, and the sketches are merged. Windows that the
merged sketch may have seen twice are then grouped exactly. Each of them has one
first document, which is told to keep it; all other documents drop it. A window
that a third of all documents share thus costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch.llm.staging import unused_name
from lotwatch.llm.words import CASED_LETTERS, mix, run_hashes, text_chunks, word_bounds, word_hashes
from lotwatch.sources.tables import read_table

WINDOW_WORDS = 13
#: Counters per window, over both rows of the sketch; about one new window in ten then seems repeated.
COUNTERS_PER_WINDOW = 4
#: Mean length of a word with its space, to size the sketch by.
WORD_BYTES = 6
#: Limits of the sketch, as powers of two: at most 64 MB per bitmap. Beyond, more windows pass to the exact grouping.
FEWEST_BITS, MOST_BITS = 20, 29
#: Bytes of the sketch that are merged as one row.
SLICE_BYTES = 1 << 16
_OTHER = np.uint64(0xA24BAED4963EE407)


def _windows(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(two hashes, place of the first word) of every window within a row, and each row's first word."""
    words, first = word_hashes(data, offsets, CASED_LETTERS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    n = max(0, len(words) - width + 1)
    at = np.flatnonzero(row[:n] == row[width - 1 :]) if n else np.zeros(0, np.int64)
    return run_hashes(words, width)[at], run_hashes(mix(words ^ _OTHER), width)[at], at, first


def _counters(h1: np.ndarray, h2: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's counter in both rows; the second row is the upper half."""
    shift = np.uint64(65 - bits)
    return h1 >> shift, (h2 >> shift) | np.uint64(1 << bits - 1)


def _byte_masks(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, bits in them) of sorted, distinct places."""
    byte = (places >> np.uint64(3)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, byte[1:] != byte[:-1]])
    return byte[first], np.bitwise_or.reduceat(np.uint8(1) << (places & np.uint64(7)).astype(np.uint8), first)


class Sketch:
    """Count-min counters that stop at two, held as the bitmaps "once" and "twice"."""

    def __init__(self, size: int):
        self.once, self.twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)

    def add(self, places: np.ndarray) -> None:
        if len(places):
            places, times = np.unique(places, return_counts=True)
            byte, bits = _byte_masks(places)
            self.twice[byte] |= self.once[byte] & bits
            self.once[byte] |= bits
            if (times > 1).any():
                byte, bits = _byte_masks(places[times > 1])
                self.twice[byte] |= bits

    def merge(self, once: np.ndarray, twice: np.ndarray) -> None:
        self.twice |= twice | (self.once & once)
        self.once |= once


def pack_bits(bitmap: np.ndarray) -> bytes:
    """The gaps between a bitmap's set bits, one byte each and one more per 255; the bitmap itself if that is no shorter."""
    gaps = np.diff(np.flatnonzero(np.unpackbits(bitmap, bitorder="little")), prepend=0)
    packed = np.full(len(gaps) + int((gaps // 255).sum()), 255, np.uint8)
    packed[np.cumsum(gaps // 255 + 1) - 1] = gaps % 255
    return min(packed.tobytes(), bitmap.tobytes(), key=len)


def unpack_bits(packed: bytes, size: int) -> np.ndarray:
    """The bitmap of ``size`` bytes that ``pack_bits`` was given."""
    values = np.frombuffer(packed, np.uint8)
    if len(values) == size:
        return values
    bits = np.zeros(size * 8, np.uint8)
    bits[np.cumsum(values, dtype=np.int64)[values < 255]] = 1
    return np.packbits(bits, bitorder="little")


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one slice of all partitions' sketches, row by row."""
    merged, number = Sketch(SLICE_BYTES), 0
    for batch in batches:
        for row in batch.to_pylist():
            number = row["slice"]
            merged.merge(unpack_bits(row["once"], SLICE_BYTES), unpack_bits(row["twice"], SLICE_BYTES))
    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([merged.twice.tobytes()], pa.binary())], ["slice", "twice"])


def seen_twice(docs: DataFrame, width: int, bits: int) -> np.ndarray:
    """The merged sketch's "twice" bitmap over all windows of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(1 << bits - 3)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column("text")):
                h1, h2, *_ = _windows(data, offsets, width)
                for places in _counters(h1, h2, bits):
                    sketch.add(places)
        for i in range(0, len(sketch.once), SLICE_BYTES):
            once, twice = sketch.once[i : i + SLICE_BYTES], sketch.twice[i : i + SLICE_BYTES]
            if once.any():
                packed = [pa.array([pack_bits(part)], pa.binary()) for part in (once, twice)]
                yield pa.RecordBatch.from_arrays([pa.array([i // SLICE_BYTES], pa.int32()), *packed], ["slice", "once", "twice"])

    parts = docs.select("text").mapInArrow(run, "slice int, once binary, twice binary")
    merged = parts.groupBy("slice").applyInArrow(_merge_slices, "slice int, twice binary")
    # At most 2 ** MOST_BITS bits, whatever the number of documents.
    bitmap = np.zeros(1 << bits - 3, np.uint8)
    for number, twice in merged.collect():
        bitmap[number * SLICE_BYTES :][:SLICE_BYTES] = np.frombuffer(twice, np.uint8)
    return bitmap


def _repeated(bitmap: np.ndarray, h1: np.ndarray, h2: np.ndarray, bits: int) -> np.ndarray:
    """Whether the sketch may have seen each window twice."""
    out = np.ones(len(h1), bool)
    for place in _counters(h1, h2, bits):
        out &= bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
    return out


def _kept_text(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, gone: np.ndarray) -> pa.Array:
    """Each row's words that stay, joined by single spaces."""
    starts, ends = word_bounds(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    kept = np.flatnonzero(~gone)
    # A kept word takes the byte after it along as its space, unless it is the row's last.
    spaced = np.r_[row[kept[1:]] == row[kept[:-1]], False] if len(kept) else np.zeros(0, bool)
    sizes = ends[kept] - starts[kept] + spaced
    done = np.cumsum(sizes)
    text = data[np.repeat(starts[kept] - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)]
    text[done[spaced] - 1] = 32
    rows = np.r_[0, done][np.searchsorted(kept, first)]
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Take out every word of a window that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; other columns pass through. Words are
    runs without ASCII white space, compared as they are, and a window is
    ``width`` of them within one document. All windows are judged on the texts as
    given, not on what is left of them. ``text`` becomes the kept words, joined
    by single spaces; ``n_words`` and ``n_removed`` are added, and replace
    columns of these names. A null text counts as one without words and becomes
    empty. Rows with the same doc_id are one document and don't repeat each
    other; rows without one stay whole and make no others go.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // WORD_BYTES * COUNTERS_PER_WINDOW).bit_length(), FEWEST_BITS), MOST_BITS)
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = spark.sparkContext.broadcast(seen_twice(known, width, bits))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for start, data, offsets in text_chunks(batch.column("text")):
                h1, h2, at, first = _windows(data, offsets, width)
                some = _repeated(table.value, h1, h2, bits)
                doc = ids[start + np.searchsorted(first, at[some], "right") - 1]
                check = (h2[some] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(h1[some].view(np.int64)), pa.array(check), pa.array(doc)], ["window", "check", "doc_id"])

    windows = known.mapInArrow(candidates, "window long, check int, doc_id long")
    owner, kept = unused_name(docs, "owner"), unused_name(docs, "kept_windows")
    owners = windows.groupBy("window", "check").agg(F.min("doc_id").alias(owner))
    owned = owners.groupBy(owner).agg(F.collect_list("window").alias(kept))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_chunks(batch.column("text")):
                part = batch.slice(start, len(offsets) - 1)
                h1, h2, at, first = _windows(data, offsets, width)
                row = np.searchsorted(first, at, "right") - 1
                has_id = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
                some = np.flatnonzero(_repeated(table.value, h1, h2, bits) & has_id[row])
                owned = part.column(kept)
                owned_row = np.repeat(np.arange(len(part)), owned.value_lengths().fill_null(0).to_numpy())
                owned_key = mix(owned.flatten().to_numpy().view(np.uint64)) + owned_row.astype(np.uint64)
                some = some[~np.isin(mix(h1[some]) + row[some].astype(np.uint64), owned_key)]
                covered = np.zeros(first[-1] + 1, np.int64)
                np.add.at(covered, at[some], 1)
                np.add.at(covered, at[some] + width, -1)
                gone = np.cumsum(covered)[:-1] > 0
                counts = [pa.array(np.diff(np.r_[0, np.cumsum(x)][first]), pa.int64()) for x in (np.ones(first[-1], np.int64), gone)]
                columns = dict(zip(part.schema.names, part.columns, strict=True)) | {"text": _kept_text(data, offsets, first, gone)}
                del columns[owner], columns[kept]
                yield pa.RecordBatch.from_arrays([*columns.values(), *counts], [*columns, "n_words", "n_removed"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return docs.join(owned, F.col("doc_id") == F.col(owner), "left").mapInArrow(clean, schema)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those that an earlier document repeats, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
