"""Aligning the tokens of two tokenizers over the same texts.

Both token sequences of a text spell the same bytes. Where a token of each ends
at the same byte, the text can be cut, and the tokens between two neighbouring
cuts form a group that no finer cut divides. The cuts are found by divide and
conquer: near the middle of an interval of tokens, an end is looked up among the
other side's ends by bisection; a common one splits the interval, and an interval
without any is a group. All intervals of a batch of texts are handled together.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.byte_bpe import SPLIT_PATTERN, default_ranks_path
from lotwatch.llm.staging import materialize
from lotwatch.llm.words import text_chunks
from lotwatch.sources.tables import read_table

GROUPS_SCHEMA = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
#: Text aligned at once; its token ends stay in the processor's cache.
CHUNK_BYTES = 300_000


class Spelling:
    """The bytes of every token of one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        self.text = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        return self.text[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def load_byte_tokenizer(path: str) -> tuple[tiktoken.Encoding, Spelling]:
    """A byte-level BPE tokenizer from its file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), Spelling(tokens)


@lru_cache(maxsize=2)
def load_piece_tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Spelling]:
    """A SentencePiece tokenizer; its space mark stands for a space, byte pieces for their byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return model, Spelling(tokens)


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions, on both sides, of the tokens that end at a common byte.

    ``a_ends`` and ``b_ends`` hold the end of every token, ascending over all
    texts; ``a_last`` and ``b_last`` the position of each text's last token,
    which is a cut from the start.
    """
    cuts = [(a_last, b_last)]
    low, high, b_low, b_high = np.r_[0, a_last[:-1] + 1], a_last, np.r_[0, b_last[:-1] + 1], b_last
    step = np.zeros(len(low), np.int64)
    while True:
        # The last token's end is known to be common; only ends before it are open.
        open_ = (step < high - low) & (b_low < b_high)
        low, high, b_low, b_high, step = low[open_], high[open_], b_low[open_], b_high[open_], step[open_]
        if not len(low):
            break
        # From the middle outwards: 0, +1, -1, +2, -2, ...
        at = (low + high - 1) // 2 + np.where(step % 2, (step + 1) // 2, -(step // 2))
        other = np.searchsorted(b_ends, a_ends[at])
        hit = b_ends[other] == a_ends[at]
        miss = ~hit
        cuts.append((at[hit], other[hit]))
        low, high, b_low, b_high, step = (
            np.concatenate((low[miss], low[hit], at[hit] + 1)),
            np.concatenate((high[miss], at[hit], high[hit])),
            np.concatenate((b_low[miss], b_low[hit], other[hit] + 1)),
            np.concatenate((b_high[miss], other[hit], b_high[hit])),
            np.concatenate((step[miss] + 1, np.zeros(2 * hit.sum(), np.int64))),
        )
    return np.sort(np.concatenate([a for a, _ in cuts])), np.sort(np.concatenate([b for _, b in cuts]))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """One list per row; ``ends`` holds the end of each row's values."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values, pa.int32()))


def aligned_batches(batches: Iterable[pa.RecordBatch], ranks_path: str, model_path: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``align_tokens``, within one task."""
    (byte_level, a_spelling), (pieces, b_spelling) = load_byte_tokenizer(ranks_path), load_piece_tokenizer(model_path)
    for batch in batches:
        column = batch.column("text")
        for first, data, offsets in text_chunks(column, CHUNK_BYTES):
            texts = column.slice(first, len(offsets) - 1).to_pylist()
            a_ids, b_ids = [], []
            for i, text in enumerate(texts):
                a = b = np.zeros(0, np.int64)
                if text:
                    spelt = b" " + data[offsets[i] : offsets[i + 1]].tobytes()
                    a = byte_level.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
                    b = np.array(pieces.encode(text), np.int64)
                    if a_spelling.spell(a) != spelt or b_spelling.spell(b) != spelt:
                        a = b = np.zeros(0, np.int64)
                a_ids.append(a)
                b_ids.append(b)
            yield _groups(batch.column("doc_id").slice(first, len(texts)), a_ids, b_ids, a_spelling.sizes, b_spelling.sizes)


def align_tokens(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Tokens of every text by both tokenizers, cut into the smallest common groups.

    ``a_ids`` are the byte-level tokens of the text after a space, ``b_ids`` the
    SentencePiece tokens of the text, whose own first space makes both spell the
    same. Group ``i`` holds the next ``a_sizes[i]`` and ``b_sizes[i]`` of them.
    Special tokens are never added, and their strings in a text are plain text.
    Null and empty texts, and texts that a tokenizer doesn't spell as they are,
    have empty lists. One row per row of ``docs``; other columns are left out.
    Both paths must be readable on every executor.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: aligned_batches(batches, ranks_path, model_path), GROUPS_SCHEMA)


def _groups(doc_id: pa.Array, a_ids: list[np.ndarray], b_ids: list[np.ndarray], a_bytes: np.ndarray, b_bytes: np.ndarray) -> pa.RecordBatch:
    a_doc, b_doc = np.cumsum([len(a) for a in a_ids]), np.cumsum([len(b) for b in b_ids])
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    has_tokens = np.array([len(x) > 0 for x in a_ids])
    a_cuts, b_cuts = common_cuts(np.cumsum(a_bytes[a]), np.cumsum(b_bytes[b]), a_doc[has_tokens] - 1, b_doc[has_tokens] - 1)
    groups = np.searchsorted(a_cuts, a_doc)
    return pa.RecordBatch.from_arrays(
        [doc_id.cast(pa.int64()), _lists(a, a_doc), _lists(b, b_doc), _lists(np.diff(a_cuts, prepend=-1), groups), _lists(np.diff(b_cuts, prepend=-1), groups)],
        ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"],
    )


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded number of tokens, or of one row."""
    for batch in batches:
        sizes = np.cumsum(_row_sizes(batch, "a_ids"))
        first = 0
        while first < len(batch):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + CHUNK_TOKENS, "right")))
            yield batch.slice(first, last - first)
            first = last


def _row_sizes(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def _values(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy().astype(np.int64)


def _cells(top: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of all numbers up to ``top``, with room for a separator, and their lengths."""
    numbers = [b"%d" % i for i in range(top + 1)]
    width = len(numbers[-1]) + 1
    return np.frombuffer(b"".join(n.ljust(width) for n in numbers), np.uint8).reshape(-1, width), np.array([len(n) for n in numbers])


def _written_groups(part: pa.RecordBatch, cells: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Each row's groups as ``a1,a2|b1;a3|b2,b3``."""
    a, b, a_sizes, b_sizes = (_values(part, name) for name in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    of_a = np.repeat(np.tile([True, False], len(a_sizes)), np.column_stack((a_sizes, b_sizes)).ravel())
    ids[of_a], ids[~of_a] = a, b
    marks[a_ends + b_ends - b_sizes - 1], marks[a_ends + b_ends - 1] = ord("|"), ord(";")
    out, size = cells[ids], lengths[ids]
    out[np.arange(len(ids)), size] = marks
    text = out[np.arange(cells.shape[1]) <= size[:, None]].tobytes()
    tokens = np.cumsum(_row_sizes(part, "a_ids") + _row_sizes(part, "b_ids"))
    ends = np.r_[0, np.cumsum(size + 1)][np.r_[0, tokens]].tolist()
    return [text[start : max(start, end - 1)] for start, end in zip(ends[:-1], ends[1:], strict=True)]


def linked_tokens(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Aligned texts in short: tokens of both sides, ``links``, and a digest of the groups.

    A link is the pair of tokens that end a group together, as ``a << 32 | b``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, lengths = _cells(max(len(load_byte_tokenizer(ranks_path)[1].sizes), len(load_piece_tokenizer(model_path)[1].sizes)))
        for part in aligned_batches(batches, ranks_path, model_path):
            a, b = (_values(part, f"{side}_ids")[np.cumsum(_values(part, f"{side}_sizes")) - 1] for side in "ab")
            links = pa.ListArray.from_arrays(part.column("a_sizes").offsets, pa.array(a << 32 | b))
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in _written_groups(part, cells, lengths)]
            columns = [part.column("doc_id"), *(pa.array(_row_sizes(part, name)) for name in ("a_ids", "b_ids")), links, pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "links", "groups_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_a long, n_b long, links array<long>, groups_sha256 string")


def document_token_alignment(spark: SparkSession, data_dir: str, ranks_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Per document: its tokens, groups and links, and how usual its links are in the corpus."""
    docs = read_table(spark, data_dir, "documents")
    linked = materialize(linked_tokens(docs, ranks_path or default_ranks_path(), model_path or default_model_path()), "linked_tokens")
    # One token of a link spells the end of the other, so the letters of both
    # vocabularies bound the number of different links, whatever the number of texts.
    counts = linked.select(F.explode("links").alias("link")).groupBy("link").count().orderBy("link").toArrow()
    link, count = (counts.column(name).to_numpy() for name in ("link", "count"))
    most = np.zeros(int((link & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, link & 0xFFFFFFFF, count)
    table = spark.sparkContext.broadcast((link, count, (count == most[link & 0xFFFFFFFF]).astype(np.int64)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *values = table.value
        for batch in batches:
            at = np.searchsorted(known, _values(batch, "links"))
            ends = np.r_[0, np.cumsum(_row_sizes(batch, "links"))]
            n_best, count_sum = (pa.array(np.diff(np.r_[0, np.cumsum(value[at])][ends])) for value in values[::-1])
            n_links = pa.array(np.diff(ends))
            columns = [*(batch.column(c) for c in ("doc_id", "n_a", "n_b")), n_links, n_links, n_best, count_sum, batch.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return linked.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
