import hashlib
import random
import re

import numpy as np

from lotwatch.llm import substring_dedup
from lotwatch.llm.substring_dedup import Sketch, documents_without_repeated_passages, pack_bits, remove_repeated_passages, unpack_bits

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def brute(rows, width=13):
    """{doc_id: (words, removed, kept text)}, by the text of every window."""
    first = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = {j for i in range(len(words) - width + 1) if first[tuple(words[i : i + width])] < doc_id for j in range(i, i + width)}
        out[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, **options).collect()}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    passages = [" ".join(rng.choice("ab cd ef gh Ij é 漢").replace(" ", "x") + str(rng.randrange(50)) for _ in range(rng.randrange(8, 60))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(rng.choice(passages) for _ in range(rng.randrange(4)))) for i in range(-5, 120)]
    rows += [(200, None), (201, ""), (202, " \n "), (203, "one " * 40), (204, "One " * 40), (205, rows[9][1]), (206, "one " * 5000)]
    assert cleaned(spark, rows) == brute(rows)
    assert cleaned(spark, rows, width=3) == brute(rows, 3)


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "FEWEST_BITS", 19)
    monkeypatch.setattr(substring_dedup, "MOST_BITS", 19)
    rng = random.Random(4)
    rows = [(i, " ".join(str(rng.randrange(10**6)) for _ in range(4000))) for i in range(100)]
    rows += [(100 + i, " ".join(text.split()[i : i + 70])) for i, text in rows[:50]]
    assert cleaned(spark, rows) == brute(rows)


def test_merged_sketches_count_like_one():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 2000, 300).astype(np.uint64) for _ in range(4)]
    merged, whole = Sketch(250), Sketch(250)
    for part in parts:
        one = Sketch(250)
        one.add(part)
        merged.merge(one.once, one.twice)
    whole.add(np.concatenate(parts))
    counts = np.bincount(np.concatenate(parts).astype(int), minlength=2000)
    assert (merged.twice == whole.twice).all()
    assert (np.unpackbits(merged.twice, bitorder="little") == (counts > 1)).all()


def test_packed_bitmaps_come_back():
    rng = np.random.default_rng(2)
    for share in (0, 0.0005, 0.02, 0.3, 1):
        bitmap = np.packbits(rng.random(8000) < share)
        assert (unpack_bits(pack_bits(bitmap), 1000) == bitmap).all()


def test_repeated_missing_ids_and_clashing_columns(spark):
    text = " ".join(map(str, range(20)))
    rows = [(1, text, "a", 7), (1, text, "b", 8), (None, text, "c", 9), (2, text + " tail", None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, owner string, n_words int")
    out = {(r.doc_id, r.owner): (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    assert out == {(1, "a"): (20, 0, text), (1, "b"): (20, 0, text), (None, "c"): (20, 0, text), (2, None): (21, 20, "tail")}
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_stored_documents(spark, data_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in documents_without_repeated_passages(spark, f"{data_root}/sf0.001").collect()}
    assert found == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in brute(rows).items()}
    assert sum(gone for _, gone, _ in found.values()) > 0
