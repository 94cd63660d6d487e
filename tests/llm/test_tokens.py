import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from lotwatch.llm.byte_bpe import DECODED_ROWS, SPLIT_PATTERN, decode_batches, default_ranks_path, document_tokens, encode_texts, load_vocabulary
from lotwatch.llm.token_counts import count_tokens, document_token_counts

TEXTS = [
    None, "", " ", "Hello, world's end!  \n\n don't   stop 12345", "<|endoftext|> x", "é" * 700, "a" * 3000 + " b", "\x00\x01 tab\tx",
    "ab" * 900, " " * 999, "漢字かな 😀😀", "Straße ÜBER naïve", "the the the",
]


def library():
    with open(default_ranks_path(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string, digest int")


def test_ids_match_the_library(docs):
    rows = encode_texts(docs, default_ranks_path()).collect()
    encoding = library()
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in rows} == {i: encoding.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}


def test_decodes_large_batches_in_parts():
    n = 2 * DECODED_ROWS + 1
    ids = [None if i % 3 == 0 else np.array([i % 2, 2], "<u4").tobytes() for i in range(n)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])
    parts = list(decode_batches([batch], {0: b"a", 1: b"b", 2: b"c"}))
    assert [p.num_rows for p in parts] == [DECODED_ROWS, DECODED_ROWS, 1]
    rows = pa.Table.from_batches(parts)
    assert rows["doc_id"].to_pylist() == list(range(n))
    assert rows["decoded"].to_pylist() == [b"" if i % 3 == 0 else (b"ac", b"bc")[i % 2] for i in range(n)]


def test_both_merge_paths_agree():
    vocabulary = load_vocabulary(default_ranks_path())
    rng = np.random.default_rng(1)
    pieces = ["".join(rng.choice(list("aabetion s"), rng.integers(1, 250))) for _ in range(300)]
    encoded = vocabulary.encode_pieces(pieces)
    assert all(encoded[p] == vocabulary._merge_long(p.encode()) for p in pieces)


def test_stored_documents_round_trip(spark, data_root):
    encoding = library()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    for r in document_tokens(spark, f"{data_root}/sf0.001").collect():
        ids = encoding.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library_and_fill_the_cache(spark, docs, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith("json"):
        tokenizer = Tokenizer.from_file(path)
        want = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in TEXTS]
    else:
        import sentencepiece

        want = [len(sentencepiece.SentencePieceProcessor(model_file=path).encode(t or "")) for t in TEXTS]
    cache = f"file://{tmp_path}/cache"
    for seen in (docs.limit(5), docs, docs.union(docs)):
        got = count_tokens(seen, path, cache).collect()
        assert len(got) == seen.count()
        assert all(r.n_tokens == want[r.doc_id] and r.n_bytes == len((TEXTS[r.doc_id] or "").encode()) for r in got)
    assert spark.read.parquet(cache).count() == len(set(t or "" for t in TEXTS))


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert encode_texts(none, default_ranks_path()).count() == 0
    assert count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{tmp_path}/none").count() == 0


def test_stored_document_counts(spark, data_root):
    rows = document_token_counts(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 200 and all(r.over_limit == (r.n_tokens > 1024) for r in rows)
