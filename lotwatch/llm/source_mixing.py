"""Mixing document sources to target weights, with a limit on repetition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.llm.staging import materialize, unused_name
from lotwatch.sources.tables import read_table

#: Documents of a source that one draw handles; larger sources are drawn in slices.
SLICE_DOCS = 20_000


def word_count(text: str) -> F.Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Share a budget among sources by weight, none above max_epochs times its size.

    ``sources`` has ``source_size`` and ``weight``. Sources whose share exceeds
    their limit are held there, and what remains is shared anew among the rest
    until no share is too large. Adds ``target``.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    sources = sources.withColumn("held", F.lit(False))
    while True:
        taken, free = sources.agg(F.sum(F.when(F.col("held"), limit)), F.sum(F.when(~F.col("held"), F.col("weight")))).first()
        share = F.col("weight") * F.lit(max(0.0, budget - (taken or 0.0)) / (free or 1))
        excess = ~F.col("held") & (share > limit)
        if sources.where(excess).isEmpty():
            return sources.withColumn("target", F.when(F.col("held"), limit).otherwise(share)).drop("held")
        sources = materialize(sources.withColumn("held", F.col("held") | excess), "mix_sources")


def _draw(frame: pd.DataFrame) -> pd.DataFrame:
    """Choose extra copies so that their words follow the wanted part of the slice.

    Documents come by falling size class, in seeded order within a class; each
    is taken when that brings the words taken nearer to their due. The last
    documents are the smallest, so the sum ends close to its due.
    """
    words = (frame["size"] * frame["n_rows"]).to_numpy()
    order = np.lexsort((frame["turn"].to_numpy(), -np.frexp(words.astype(float))[1]))
    extra = np.zeros(len(frame), np.int64)
    due = 0.0
    for i in order:
        due += frame["epochs"].iat[i] % 1 * words[i]
        if 0 < words[i] <= 2 * due:
            extra[i] = 1
            due -= words[i]
    return frame.assign(copies=np.floor(frame["epochs"]).astype("int64") + extra).drop(columns=["turn", "slice", "epochs"])


def mix_plan(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often each document goes into a mix with given source weights.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Sources in code point
    order, null last, take the weights in turn and share ``budget_share`` times
    all words; none gets more than ``max_epochs`` times its own words. A source
    is repeated whole as often as its target allows, and a seeded choice of its
    documents makes up the rest.

    Returns ``doc_id``, ``source``, ``size`` in words, ``n_rows``,
    ``source_size``, ``target`` and ``copies``. Rows with the same doc_id,
    source and size share one line and one decision (``n_rows`` counts them).
    Documents without words get their source's whole repetitions only.
    """
    units = docs.groupBy("doc_id", "source", word_count("text").alias("size")).agg(F.count("*").alias("n_rows"))
    units = materialize(units, "mix_sizes")
    sources = units.groupBy(F.col("source").alias("name")).agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count("*").alias("n_units"))
    in_turn = Window.orderBy(F.col("name").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_turn) - 1) % len(weights) + 1).cast("int"))
    sources = materialize(sources.withColumn("weight", weight), "mix_sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = materialize(fill_targets(sources, budget_share * total, max_epochs), "mix_targets")
    turn = F.xxhash64(F.lit(seed), "doc_id", "size")
    return (
        units.join(targets, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("turn", turn)
        .withColumn("slice", F.pmod(F.xxhash64("turn"), F.ceil(F.col("n_units") / SLICE_DOCS)))
        .select("doc_id", "source", "size", "n_rows", "source_size", "target", "epochs", "turn", "slice")
        .groupBy("source", "slice")
        .applyInPandas(_draw, "doc_id long, source string, size long, n_rows long, source_size long, target double, copies long")
    )


def mix_documents(docs: DataFrame, **settings: object) -> DataFrame:
    """The mix itself: every document as often as its plan says, with all of its columns.

    Columns beyond doc_id, text and source may have any name. An empty table
    gives an empty mix.
    """
    plan = unused_name(docs, "plan")
    chosen = mix_plan(docs, **settings).where("copies > 0").select(F.struct("doc_id", "source", "size", "copies").alias(plan))
    same = (
        F.col("doc_id").eqNullSafe(F.col(f"{plan}.doc_id")) & F.col("source").eqNullSafe(F.col(f"{plan}.source"))
        & word_count("text").eqNullSafe(F.col(f"{plan}.size"))
    )
    return docs.join(chosen, same).select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(f"{plan}.copies"))).alias(plan)).drop(plan)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the words that a mix by source weights takes from it."""
    plan = mix_plan(read_table(spark, data_dir, "documents"))
    return plan.withColumn("row", F.explode(F.expr("sequence(1, n_rows)"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
