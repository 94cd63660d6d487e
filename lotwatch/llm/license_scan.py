"""Finding licence wording in documents with a suffix automaton.

The automaton holds every run of words of every template. While a text's words
stream through it, it knows at each word the longest run of template words that
ends there. Named phrases are read off these matches directly; long matches are
chained into spans that cover a notice even where some of its words changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.license_templates import NOTICES, PHRASES
from lotwatch.sources.tables import read_table

#: Shortest match that counts towards a notice, or the notice's length if that is less.
MATCH_WORDS = 4
#: Words that may differ between two matches of one span, in the text and in the notice.
GAP_WORDS = 8
#: Part of a notice that a span must cover.
COVERED = 0.6

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def text_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class TemplateAutomaton:
    """A generalised suffix automaton over the words of phrases and notices."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]):
        self.labels = [*phrases, *notices]
        self.n_phrases = len(phrases)
        texts = [text_words(t) for t in (*phrases.values(), *notices.values())]
        self.lengths = [len(t) for t in texts]
        self.ids = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.len = [-1], [0]
        #: For each state, a template's last word position at which its runs end.
        self.ends: list[dict[int, int]] = [{}]
        self.follows = np.zeros((len(self.ids) + 1, len(self.ids) + 1), bool)
        whole = []
        for t, words in enumerate(texts):
            state = 0
            numbers = [self.ids[w] for w in words]
            self.follows[numbers[:-1], numbers[1:]] = True
            for i, w in enumerate(numbers):
                state = self._extend(state, w)
                self.ends[state].setdefault(t, i)
            whole.append(state)
        for state in sorted(range(1, len(self.len)), key=lambda s: -self.len[s]):
            for t, i in self.ends[state].items():
                self.ends[self.link[state]].setdefault(t, i)
        #: For each state, the phrases that its longest run ends with.
        self.phrases: list[list[int]] = [[] for _ in self.len]
        for state in sorted(range(1, len(self.len)), key=lambda s: self.len[s]):
            own = [p for p in range(self.n_phrases) if self._holds(state, texts[p], whole[p])]
            self.phrases[state] = self.phrases[self.link[state]] + own

    def _holds(self, state: int, words: list[bytes], whole: int) -> bool:
        return state == whole and self.len[self.link[state]] < len(words) <= self.len[state]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.len.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.len) - 1

    def _split(self, state: int, w: int) -> int:
        """The state of the run ``state`` + w alone, parted from longer runs if need be."""
        target = self.next[state][w]
        if self.len[target] == self.len[state] + 1:
            return target
        part = self._state(self.len[state] + 1, dict(self.next[target]), self.link[target])
        self.ends[part] = dict(self.ends[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(w) == target:
            self.next[state][w] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        new, state = self._state(self.len[last] + 1, {}, 0), last
        while state >= 0 and w not in self.next[state]:
            self.next[state][w] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, w)
        return new

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Stretches of a text in which every two neighbours are neighbours in some template."""
        ids = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        joined = self.follows[ids[:-1], ids[1:]] if len(ids) > 1 else np.zeros(0, bool)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], joined.view(np.int8), [0]))))
        for a, b in edges.reshape(-1, 2):
            yield int(a), ids[a : b + 1].tolist()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[str, int, int, float]]]:
        """(start and label of each phrase; label, first and last word, and covered part of each span of a notice)."""
        places, matches = [], []
        for first, run in self.runs(words):
            state = length = 0
            for i, w in enumerate(run, first):
                while state and w not in self.next[state]:
                    if length >= MATCH_WORDS or length == self.len[state]:
                        matches.append((i - length, i, state))
                    state = self.link[state]
                    length = self.len[state]
                state = self.next[state].get(w, 0)
                length = length + 1 if state else 0
                places += [(i + 1 - self.lengths[p], self.labels[p]) for p in self.phrases[state] if self.lengths[p] <= length]
            matches.append((i + 1 - length, i + 1, state))
        return places, self._spans(matches)

    def _spans(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of matches that cover enough of a notice."""
        spans: list[tuple[str, int, int, float]] = []
        #: For each notice, its open chain: first word, end in the text, last word of the notice, words covered.
        chains: dict[int, tuple[int, int, int, int]] = {}

        def close(t: int) -> None:
            first, end, _, words = chains[t]
            part = min(1.0, words / self.lengths[t])
            if part >= COVERED:
                spans.append((self.labels[t], first, end - 1, part))

        for start, end, state in matches:
            for t, last in self.ends[state].items():
                if t < self.n_phrases or end - start < min(MATCH_WORDS, self.lengths[t]):
                    continue
                begins = last + 1 - (end - start)
                first, text_end, notice_end, words = chains.get(t, (start, start, begins - 1, 0))
                # A notice that starts again is a span of its own.
                if begins == 0 or start - text_end > GAP_WORDS or not -MATCH_WORDS < begins - notice_end <= GAP_WORDS + 1:
                    if t in chains:
                        close(t)
                    first, text_end, notice_end, words = start, start, begins - 1, 0
                words += min(end - max(start, text_end), last - notice_end)
                chains[t] = (first, end, last, words)
        for t in chains:
            close(t)
        return sorted(spans, key=lambda span: span[1:3])


@lru_cache(maxsize=1)
def default_automaton() -> TemplateAutomaton:
    return TemplateAutomaton(PHRASES, NOTICES)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    ``docs`` has ``doc_id`` (bigint) and ``text``; null counts as empty. Returns
    one row per document: ``doc_id``, ``n_words`` and ``spans``, one for each
    place of a phrase or notice: its ``label``, ``first_word`` and ``last_word``
    (counted from 0), the part of the wording that it ``covered``, and whether
    it is a ``phrase``. Texts without any have an empty array.
    """
    fields = {"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "covered": pa.float64(), "phrase": pa.bool_()}
    kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(pa.struct(list(fields.items())))}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = default_automaton()
        n_words = dict(zip(automaton.labels[: automaton.n_phrases], automaton.lengths, strict=False))
        for batch in batches:
            sizes, spans = [], []
            for text in batch.column("text"):
                words = text_words(text.as_py())
                places, notices = automaton.scan(words)
                found = [(label, start, start + n_words[label] - 1, 1.0, True) for start, label in places]
                found += [(*span, False) for span in notices]
                sizes.append(len(words))
                spans.append([dict(zip(fields, span, strict=True)) for span in found])
            columns = batch.column("doc_id").to_pylist(), sizes, spans
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    span = "struct<label:string,first_word:bigint,last_word:bigint,covered:double,phrase:boolean>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_words long, spans array<{span}>")


def summarize_licenses(scanned: DataFrame) -> DataFrame:
    """One line on each document of :func:`scan_licenses`.

    Adds ``n_base`` (places where a phrase stands), ``first_word`` and
    ``last_word`` (smallest and largest start of a phrase, else null),
    ``base_labels`` (of the phrases), ``labels`` (also of covered notices), both
    distinct, sorted and joined by commas, and ``score``, the largest part of a
    wording covered.
    """
    phrases = F.filter("spans", lambda span: span["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return scanned.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"), F.array_max(phrases["first_word"]).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["covered"]), F.lit(0.0)).alias("score"), "spans",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording of every document."""
    return summarize_licenses(scan_licenses(read_table(spark, data_dir, "documents")))
