"""Token counts of documents, kept in a cache by content."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.words import text_chunks
from lotwatch.sources.storage import new_run_folder, path_exists
from lotwatch.sources.tables import read_table

CONTEXT_TOKENS = 1024
CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def load_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts a batch of texts with the tokenizer stored at ``path`` (.json or .model)."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Count the tokens of every text, encoding only content not counted before.

    The cache is a Parquet table keyed by the digests of the text and of the
    tokenizer's file. Texts missing from it are encoded once each, however
    many documents hold them, and appended. Begin, end and other special tokens
    are not added, and texts are neither cut nor padded; null counts as empty.
    Both paths must be readable on every executor. Returns ``doc_id``,
    ``n_bytes`` and ``n_tokens``, one row per row of ``docs``.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(tokenizer_path)
        for batch in batches:
            column = batch.column("text")
            for first, _, offsets in text_chunks(column):
                n = len(offsets) - 1
                counts = count(column.slice(first, n).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest").slice(first, n), pa.array([version] * n), pa.array(counts, pa.int64())],
                    ["digest", "tokenizer", "n_tokens"],
                )

    missing = texts
    if path_exists(spark, cache_path):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        missing = texts.join(known, "digest", "left_anti")
    distinct = missing.groupBy("digest").agg(F.first("text").alias("text"))
    distinct.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    counts = known.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    sizes = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed one context window."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), path, new_run_folder(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
