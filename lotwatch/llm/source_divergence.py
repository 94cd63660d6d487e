"""How far the sources of a language differ in the words they use.

Every source gives each term of its language a smoothed share. Two sources
differ by the sum of the differences of these shares over all terms. A share only
depends on how often the source holds the term, so terms with equal counts are
kept together: one bitmap per source and count marks which terms occur so often.
The bits that two bitmaps have in common are the terms with this pair of counts,
and their number times the difference is that cell's part of the sum. Terms that
a source lacks are never stored; they are what the other source's bitmaps leave.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lotwatch.llm.staging import materialize
from lotwatch.sources.tables import read_table

#: A term counts if at least so many documents of its language hold it.
MIN_DOCUMENTS = 30
#: Added to every count, so that no share is zero, and the scale of the shares.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Terms reported per source.
TOP_TERMS = 50
#: Terms that are numbered in one sort; each 64 of them share one word of the bitmaps.
TERMS_NUMBERED = 4096
#: Distinct terms that a task counts before it hands them on.
TERMS_HELD = 300_000

#: A-Z become a-z; all other bytes below 0x80 but a-z separate terms.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_COUNTS = ["lang", "source", "term", "times", "docs"]


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Occurrences of each term per ``lang`` and ``source`` (``times``) and per lang (``lang_times``).

    Only terms that at least ``min_documents`` documents of the language hold are
    kept. A row with a null term stands for each pair of lang and source, also
    one without any terms. Null texts, langs and sources count as empty strings.
    """

    def flush(counted: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in counted.items():
            terms = [None, *(t.decode() for t in times)]
            n = len(terms)
            columns = [pa.array([lang] * n), pa.array([source] * n), pa.array(terms, pa.string()), pa.array([0, *times.values()]), pa.array([0, *map(docs.__getitem__, times)])]
            yield pa.RecordBatch.from_arrays(columns, _COUNTS)
        counted.clear()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
                times, docs = counted.setdefault((lang, source), (Counter(), Counter()))
                terms = text.encode().translate(_TERM_BYTES).split()
                held -= len(times)
                times.update(terms)
                docs.update(set(terms))
                held += len(times)
                if held > TERMS_HELD:
                    yield from flush(counted)
                    held = 0
        yield from flush(counted)

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = texts.mapInArrow(run, "lang string, source string, term string, times long, docs long")
    # Tasks have counted already. Dealt by term, the rows serve the sums per source and per language alike.
    counts = partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    in_lang = Window.partitionBy("lang", "term")
    counts = counts.withColumn("lang_times", F.sum("times").over(in_lang)).withColumn("docs", F.sum("docs").over(in_lang))
    return counts.where(F.col("term").isNull() | (F.col("docs") >= min_documents)).drop("docs")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all counted words, in whole parts of SCALE, at least 1."""
    exact = (count.cast("decimal(19,0)") + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", exact, F.nullif(total + SMOOTHING * terms, F.lit(0)))


def _bitmaps(kept: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, slice, word, source, p, bits): which of 64 terms have each share in a source.

    Terms are numbered by falling frequency within slices of bounded size, so
    that neighbours have similar counts and share bitmaps.
    """
    order = Window.partitionBy("lang", "slice").orderBy(F.desc("lang_times"), "term")
    part = F.pmod(F.xxhash64("term"), 1 + F.floor(F.col("terms") / TERMS_NUMBERED))
    number = F.row_number().over(order) - 1
    places = terms.withColumn("slice", part).select("lang", "term", "slice", F.floor(number / 64).alias("word"), (number % 64).alias("bit"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    return kept.drop("terms").join(places, ["lang", "term"]).groupBy("lang", "slice", "word", "source", "p", "p0").agg(F.bit_or(bit).alias("bits"))


def _distances(groups: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(lang, source, other, value): the summed differences of all pairs of sources.

    With f(c, d) the difference of the shares at counts c and d, each term adds
    f(0, 0), and a term that a source holds c times changes that to f(c, 0). Only
    where both sources hold it is the joint cell needed.
    """
    a, b = bitmaps.alias("a"), bitmaps.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("lang", "slice", "word")]
    common = F.col("a.bits").bitwiseAND(F.col("b.bits"))
    pa_, pb, a0, b0 = F.col("a.p"), F.col("b.p"), F.col("a.p0"), F.col("b.p0")
    joint = F.bit_count(common) * (F.abs(pa_ - pb) - F.abs(pa_ - b0) - F.abs(a0 - pb) + F.abs(a0 - b0))
    cells = a.join(b, [*same, F.col("a.source") < F.col("b.source"), common != 0])
    cells = cells.groupBy(F.col("a.lang").alias("lang"), F.col("a.source").alias("source"), F.col("b.source").alias("other")).agg(F.sum(joint).alias("part"))
    levels = bitmaps.groupBy("lang", "source", "p", "p0").agg(F.sum(F.bit_count("bits")).alias("n"))
    others = groups.select("lang", F.col("source").alias("other"), F.col("p0").alias("other_p0"), "terms")
    alone = (F.abs(F.col("p") - F.col("other_p0")) - F.abs(F.col("p0") - F.col("other_p0"))) * F.col("n")
    alone = levels.join(others, "lang").where("source <> other").groupBy("lang", "source", "other").agg(F.sum(alone).alias("part"))
    none = groups.join(others.drop("terms"), "lang").where("source <> other")
    none = none.select("lang", "source", "other", F.coalesce(F.abs(F.col("p0") - F.col("other_p0")) * F.col("terms"), F.lit(0)).alias("part"))
    swapped = [F.col("lang"), F.col("other").alias("source"), F.col("source").alias("other"), F.col("part")]
    parts = none.union(cells).union(cells.select(*swapped)).union(alone).union(alone.select(*swapped))
    return parts.groupBy("lang", "source", "other").agg(F.sum("part").cast("long").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their words.

    ``docs`` has ``lang``, ``source`` and ``text``, whose nulls count as empty
    strings; other columns are ignored, and every row is a document. Terms are
    runs of letters, with every character beyond ASCII as a letter. Returns for
    each lang and source two ranked lists. Part ``pair``: every other source and
    the summed difference of their shares over all terms that at least
    ``min_documents`` documents of the language hold. Part ``term``: the
    ``top_terms`` terms whose share most exceeds the whole language's. Ties go to
    the smaller item. An empty table gives no rows.
    """
    counts = materialize(term_counts(docs, min_documents), "term_counts")
    groups = counts.where("term is null").select("lang", "source")
    kept = counts.where("term is not null")
    terms = materialize(kept.groupBy("lang", "term").agg(F.first("lang_times").alias("lang_times")), "corpus_terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    # Written, so that the rows are dealt anew by slice and not numbered by whole languages.
    terms = materialize(terms.join(langs, "lang"), "terms_with_totals")
    totals = kept.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    groups = materialize(groups.withColumn("p0", share(F.lit(0), F.col("total"), F.col("terms"))), "corpus_sources")
    kept = kept.join(groups.select("lang", "source", "total", "lang_total", "terms", "p0"), ["lang", "source"])
    kept = kept.withColumn("p", share(F.col("times"), F.col("total"), F.col("terms")))
    kept = materialize(kept.withColumn("q", share(F.col("lang_times"), F.col("lang_total"), F.col("terms"))), "corpus_shares")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _distances(groups, _bitmaps(kept, terms)).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    above = kept.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    above = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(above)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' sources, compared within each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
