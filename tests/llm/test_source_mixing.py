import re

import pytest

from lotwatch.llm.source_mixing import document_mix, mix_documents, mix_plan


def targets(sizes, budget, cap):
    """Targets by the rule itself: one source after another is held at its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, [5, 2, 1] * len(names), strict=False))
    held = {}
    while True:
        free = [n for n in names if n not in held]
        left = budget - sum(held.values())
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = {n: cap * sizes[n] for n in free if share[n] > cap * sizes[n]}
        if not over:
            return held | share
        held |= over


def check(rows, sizes, near):
    want = targets(sizes, 1.5 * sum(sizes.values()), 2)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for source, words in taken.items():
        assert abs(words - want[source]) <= near(source), source


def test_mix_of_stored_documents(spark, data_root):
    sizes, smallest = {}, {}
    for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect():
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] = sizes.get(r.source, 0) + n
        smallest[r.source] = min(smallest.get(r.source, n), n)
    first = document_mix(spark, f"{data_root}/sf0.01").collect()
    check(first, sizes, lambda s: max(0.02 * sizes[s], smallest[s]))
    assert sorted(map(str, first)) == sorted(map(str, document_mix(spark, f"{data_root}/sf0.01").collect()))


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, copies int, size string"
    rows = [(1, "a b", "x", 1, "s"), (1, "a b", "x", 1, "s"), (2, None, None, 0, ""), (None, "c", None, 0, ""), (3, "d " * 4000, "y", 0, "")]
    docs = spark.createDataFrame(rows, schema)
    plan = {(r.doc_id, r.source): r for r in mix_plan(docs).collect()}
    assert plan[1, "x"].n_rows == 2 and plan[1, "x"].copies == 2 and plan[None, None].copies == 2
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("doc_id = 1").count() == 4
    assert mix_documents(spark.createDataFrame([], schema)).count() == 0


def test_other_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(i, "a few words", "s", i, i, i, i) for i in range(9)], "doc_id long, text string, source string, _id long, _size long, plan long, copies long")
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and all(r._id == r.plan == r.copies == r.doc_id for r in mixed.collect())
    assert mix_documents(docs.limit(0)).count() == 0
