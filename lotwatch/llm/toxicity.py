"""Toxicity scores learned by weak supervision.

Many weak voters look at each training document: lexicons of insults, lexicons
learned from labelled rows, writing patterns, and the human label itself. A
generative label model estimates how accurate each voter is and how much voters
repeat each other, and turns their votes into a probability per document. A
linear classifier over lexicon terms is trained on those probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch.llm.license_scan import text_words
from lotwatch.sources.tables import read_table

#: Labelled documents that the voters and the classifier are fitted on, at most.
SAMPLE_DOCS = 8_000
#: Terms learned from labelled rows, at most, by evidence.
LEARNED_TERMS = 3_000
#: Least log-likelihood ratio, and least number of toxic documents, of a learned term.
LEAST_EVIDENCE, LEAST_DOCS = 25.0, 4
#: Leading bytes of words that count as terms beside whole words.
PREFIXES = (4, 5, 6)
#: Insults in common use, by what they attack.
INSULTS = {
    "mind": "idiot idiots idiota imbecile imbécile moron morons stupid dumb dummkopf estúpido fool trottel débile",
    "worth": "loser losers worthless pathetic useless versager clown clowns nutzlos inútil perdedor minable",
    "disgust": "disgusting scum trash garbage filth vermin abschaum escoria basura ordure dégoûtant ekelhaft",
}


def terms_of(text: str | None) -> set[bytes]:
    """Words, and prefixes of longer words marked by a star, of a whole text."""
    words = set(text_words((text or "").lower()))
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in PREFIXES))


def pattern_votes(text: str | None) -> list[bool]:
    """Votes of writing patterns: shouting, and repeated exclamation marks."""
    text = text or ""
    return [2 * sum(map(str.isupper, text)) > len(text), "!!" in text]


@dataclass
class ToxicityModel:
    """Weights of terms; a document's score is the logistic sum over terms it holds."""

    weights: dict[bytes, float]
    bias: float
    prefixes: set[int] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.prefixes = {len(t) - 1 for t in self.weights if t.endswith(b"*")}

    def score(self, text: str | None) -> float:
        words = set(text_words((text or "").lower()))
        found = self.weights.keys() & words
        for n in self.prefixes:
            found |= self.weights.keys() & {w[:n] + b"*" for w in words if len(w) > n}
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[t] for t in sorted(found)), -30, 30))))


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of toxicity per document, from binary votes.

    Expectation maximisation over each voter's rates on both classes, started
    from the labels, which are one of the votes. Voters that agree beyond
    what the class explains share their evidence instead of adding it up.
    """
    votes = np.column_stack((labels, votes)).astype(float)
    toxic = np.where(labels > 0, 0.95, 0.05)
    for _ in range(rounds):
        odds = np.full(len(votes), np.log((toxic.sum() + 1) / ((1 - toxic).sum() + 1)))
        rates = [(votes.T @ q + 0.5) / (q.sum() + 1) for q in (toxic, 1 - toxic)]
        rest = votes - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        shared = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(shared, 1)
        evidence = votes * np.log(rates[0] / rates[1]) + (1 - votes) * np.log((1 - rates[0]) / (1 - rates[1]))
        odds += evidence @ (1 / shared.sum(0))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_weights(hits: list[np.ndarray], start: np.ndarray, toxic: np.ndarray, rounds: int = 400, ridge: float = 2e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, drawn towards the starting weights.

    Both classes count alike in sum, however rare toxic documents are.
    """
    balance = toxic / max(1e-9, toxic.sum()) + (1 - toxic) / max(1e-9, (1 - toxic).sum())
    doc = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    term = np.concatenate([*hits, np.zeros(0, np.int64)]).astype(np.int64)
    weights = np.append(start, -3.0)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):
        odds = weights[-1] + np.bincount(doc, weights[term], len(hits))
        wrong = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) * balance / 2
        slope = np.append(np.bincount(term, wrong[doc], len(start)), wrong.sum())
        slope[:-1] += ridge * (weights[:-1] - start)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _learned_terms(sample: DataFrame, n_toxic: int, n_clean: int) -> list[bytes]:
    """Terms that labelled toxic documents hold far more often than others."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: dict[bytes, list[int]] = {}
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                for term in terms_of(text):
                    seen.setdefault(term, [0, 0])[1 - toxic] += 1
            yield pd.DataFrame([(t, *n) for t, n in seen.items()], columns=["term", "toxic", "clean"])

    counts = sample.mapInPandas(count, "term binary, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    a, b = F.col("a"), F.col("b")
    share = F.lit(n_toxic / max(1, n_toxic + n_clean))

    def xlogy(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log(x / y)).otherwise(0.0)

    evidence = 2 * (xlogy(a, (a + b) * share) + xlogy(b, (a + b) * (1 - share)))
    found = counts.where((a >= LEAST_DOCS) & (a > 3 * (a + b) * share)).withColumn("evidence", evidence)
    best = found.where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "term").limit(LEARNED_TERMS)
    return [bytes(r.term) for r in best.select("term").collect()]


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left out).
    At most SAMPLE_DOCS of them are used, picked by a hash of doc_id. Without
    labelled rows of both kinds, the insult lexicons alone decide.
    """
    picked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_DOCS)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    n_toxic, n_all = picked.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    insults = [[w.encode() for w in words.split()] for words in INSULTS.values()]
    learned = _learned_terms(sample, n_toxic, n_all - n_toxic) if 0 < n_toxic < n_all else []
    terms = list(dict.fromkeys([t for group in insults for t in group] + learned))
    place = {t: i for i, t in enumerate(terms)}
    known = {t for group in insults for t in group}
    start = np.array([6.0 if t in known else 0.0 for t in terms])
    if not learned:
        return ToxicityModel(dict(zip(terms, start.tolist(), strict=True)), -3.0)
    lexicons = [set(group) for group in insults] + [set(learned[i::8]) for i in range(8)]

    def vote(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                found = place.keys() & terms_of(text)
                rows.append((sorted(place[t] for t in found), [*(int(not found.isdisjoint(x)) for x in lexicons), *map(int, pattern_votes(text))]))
            yield pd.DataFrame(rows, columns=["hits", "votes"]).assign(doc_id=frame["doc_id"], toxic=frame["toxic"])

    seen = sample.mapInPandas(vote, "hits array<int>, votes array<int>, doc_id long, toxic int").toPandas().sort_values(["doc_id", "toxic"])
    toxic = label_model(np.array(seen["votes"].tolist()), seen["toxic"].to_numpy())
    weights, bias = fit_weights([np.asarray(h, np.int64) for h in seen["hits"]], start, toxic)
    return ToxicityModel(dict(zip(terms, weights.tolist(), strict=True)), bias)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5 up).

    Only the whole text counts; null counts as empty. Columns of these names
    are replaced.
    """
    docs = docs.drop("score", "predicted")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out() -> Column:
    """A fifth of all doc_ids, kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
