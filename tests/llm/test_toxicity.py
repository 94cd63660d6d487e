import random
import zlib

import numpy as np

from lotwatch.llm.toxicity import document_toxicity, label_model, score_texts, train


def made_up_documents(seed, n):
    """Invented prose; a fifth holds an insult or a word with an invented hateful stem."""
    rng = random.Random(seed)
    for i in range(n):
        words = [f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.randrange(400)}" for _ in range(rng.randrange(5, 200))]
        toxic = int(rng.random() < 0.2)
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(("Moron!", f"zorgl{rng.randrange(99)}"))
        yield i, " ".join(words), toxic


def test_learns_words_and_stems(spark):
    rows = list(made_up_documents(1, 1200))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 800] + [(None, 1), (1, None)], "doc_id long, toxic int")
    got = score_texts(docs, train(docs, labels)).where("doc_id >= 800").collect()
    truth = {i: t for i, _, t in rows}
    assert np.mean([r.predicted == truth[r.doc_id] for r in got]) > 0.98


def test_label_model_weighs_voters_by_accuracy():
    rng = np.random.default_rng(0)
    truth = rng.random(3000) < 0.3

    def flip(p):
        return truth ^ (rng.random(3000) < p)

    noisy = flip(0.4)
    votes = np.column_stack([flip(0.05), flip(0.1), noisy, noisy, noisy])
    assert ((label_model(votes, flip(0.1).astype(int)) > 0.5) == truth).mean() > 0.95


def test_lexicon_decides_without_labels(spark):
    docs = spark.createDataFrame([(1, "You idiot, you loser."), (2, "Good day."), (3, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.doc_id: r.predicted for r in score_texts(docs, train(docs, labels)).collect()} == {1: 1, 2: 0, 3: 0, None: 0}
    assert score_texts(docs.limit(0), train(docs.limit(0), labels)).count() == 0


def test_held_out_documents(spark, data_root):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = document_toxicity(spark, f"{data_root}/sf0.1").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    caught = [p for p, t in held if t == 1]
    clean = [p for p, t in held if t == 0]
    print(len(caught), np.mean(caught), len(clean), np.mean(clean))
    assert np.mean(caught) > 0.9 and np.mean(clean) < 0.01
