"""Byte-level BPE encoding and decoding of whole text columns with numpy.

Texts are split by a pattern, and every distinct piece is encoded once per
task. Pieces of similar length form a padded matrix of token ids; each round
merges the leftmost pair of lowest rank in every row and closes the gap. Pairs
are looked up in a hash table over all pairs that form a token.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch.llm.words import mix, text_chunks
from lotwatch.sources.tables import read_table

#: The pattern that the vocabulary's texts were split by.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Largest piece of each matrix, in bytes. Longer pieces are merged one by one.
WIDTHS = (4, 8, 16, 32, 64, 128, 256)
#: Distinct pieces that a task remembers.
PIECES_KNOWN = 400_000
#: Rows of a matrix.
MATRIX_ROWS = 50_000
#: Rows decoded at once; bounds the texts that a task holds.
DECODED_ROWS = 500
NO_TOKEN = 2**31 - 1


class Vocabulary:
    """Token ids by rank, with a hash table from pairs of ids to the merged id."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        get = self.ranks.get
        pairs = [
            (a, b, rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (a := get(token[:i])) is not None and (b := get(token[i:])) is not None
        ]
        a, b, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, int(2 * len(a)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_TOKEN, np.int32)
        keys, slots = a << 32 | b, self._slots(a << 32 | b)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self.keys[slots[put]], self.merged[slots[put]] = keys[put], merged[put]
            left = np.ones(len(keys), bool)
            left[put] = False
            keys, merged, slots = keys[left], merged[left], slots[left] + 1 & (1 << self.bits) - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, else NO_TOKEN; negative ids are padding."""
        out = np.full(a.shape, NO_TOKEN, np.int32)
        todo = np.flatnonzero((a >= 0) & (b >= 0))
        keys = a.ravel()[todo].astype(np.int64) << 32 | b.ravel()[todo]
        slots = self._slots(keys)
        while len(todo):
            there = self.keys[slots]
            hit = there == keys
            out.ravel()[todo[hit]] = self.merged[slots[hit]]
            on = ~hit & (there >= 0)
            todo, keys, slots = todo[on], keys[on], slots[on] + 1 & (1 << self.bits) - 1
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        sizes = np.array([len(p) for p in pieces])
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.merge_of(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(pieces))
        done: list[bytes] = [b""] * len(pieces)
        while len(rows):
            at = ranks.argmin(1)
            here = np.arange(len(rows))
            lowest = ranks[here, at]
            over = lowest == NO_TOKEN
            for i in np.flatnonzero(over):
                done[rows[i]] = ids[i, : sizes[i]].tobytes()
            go = ~over
            rows, ids, ranks, sizes, at, lowest = rows[go], ids[go], ranks[go], sizes[go] - 1, at[go], lowest[go]
            if not len(rows):
                break
            here = np.arange(len(rows))
            ids[here, at] = lowest
            width = ids.shape[1] - 1
            place = np.arange(width)
            ids = np.take_along_axis(ids, place + (place > at[:, None]), 1)
            if width == 1:
                ranks = np.full((len(rows), 1), NO_TOKEN, np.int32)
                continue
            place = place[:-1]
            ranks = np.take_along_axis(ranks, place + (place >= at[:, None]), 1)
            for side in (at - 1, at):
                ok = (side >= 0) & (side < width - 1)
                ranks[here[ok], side[ok]] = self.merge_of(ids[here[ok], side[ok]], ids[here[ok], side[ok] + 1])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, with a heap of pairs instead of rounds."""
        ids: list[int | None] = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        text = [bytes([b]) for b in piece]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and j < len(ids) and (rank := self.ranks.get(text[i] + text[j])) is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = rank, None
            text[i] += text[j]
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return np.array([i for i in ids if i is not None], np.int32).tobytes()

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each piece, as little-endian 32-bit integers."""
        out: dict[str, bytes] = {}
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            width = next((w for w in WIDTHS if len(raw) <= w), 0)
            if width:
                by_width.setdefault(width, []).append((piece, raw))
            else:
                out[piece] = self._merge_long(raw)
        for width, some in by_width.items():
            step = max(1, MATRIX_ROWS * WIDTHS[0] // width)
            for i in range(0, len(some), step):
                part = some[i : i + step]
                out.update(zip((p for p, _ in part), self._merge_rows([raw for _, raw in part], width), strict=True))
        return out


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _with_column(docs: DataFrame, name: str) -> T.StructType:
    return T.StructType([*docs.schema.fields, T.StructField(name, T.BinaryType())])


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids``: the text's ids as little-endian unsigned 32-bit integers.

    ``ranks_path`` names a file of base64 tokens and ranks that every executor
    can read. Strings that look like special tokens are ordinary text; null
    counts as empty. A column of that name is replaced.
    """
    docs = docs.drop("token_ids")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, split = load_vocabulary(ranks_path), regex.compile(SPLIT_PATTERN).findall
        known: dict[str, bytes] = {}
        for batch in batches:
            column = batch.column("text")
            for first, _, offsets in text_chunks(column):
                part = batch.slice(first, len(offsets) - 1)
                pieces = [split(text or "") for text in part.column("text").to_pylist()]
                if len(known) > PIECES_KNOWN:
                    known = {}
                known |= vocabulary.encode_pieces(set().union(*pieces) - known.keys())
                ids = [b"".join(map(known.__getitem__, p)) for p in pieces]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "token_ids"])

    return docs.mapInArrow(run, _with_column(docs, "token_ids"))


def decode_batches(batches: Iterable[pa.RecordBatch], tokens: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    """Batches of at most DECODED_ROWS rows, with the bytes that ``token_ids`` stand for as ``decoded``."""
    for batch in batches:
        for first in range(0, batch.num_rows, DECODED_ROWS):
            part = batch.slice(first, DECODED_ROWS)
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``: the bytes that ``token_ids`` stand for. Null counts as no ids."""
    encoded = encoded.drop("decoded")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from decode_batches(batches, load_vocabulary(ranks_path).tokens)

    return encoded.mapInArrow(run, _with_column(encoded, "decoded"))


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    path = ranks_path or default_ranks_path()
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")
    return decode_ids(encoded, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
