import random
import re

import numpy as np
import pytest

from lotwatch.llm import jaccard_join
from lotwatch.llm.jaccard_join import _part_keys, document_groups, near_duplicate_groups


def brute_groups(rows, width, percent):
    """Every pair compared and its links counted, then joined into groups."""
    sets = {}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        n = max(1, len(words) - width + 1) if words else 0
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(n)}
    root = {d: d for d in sets}
    links = dict.fromkeys(sets, 0)
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small < percent * large or not small:
                continue
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (small + large - both):
                links[a] += 1
                links[b] += 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {d: new if r == old else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d], links[d]) for d in ids}


def check(spark, rows, width, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_groups(docs, width, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == brute_groups(rows, width, percent)


def edited_copies(seed, words, copies, edits):
    """Made-up texts: copies of one text with some words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        yield " ".join(text[rng.randrange(3) :])


def test_groups_match_all_pairs(spark):
    texts = ["", None, " \n", "one", "One", "one two", "two one", "a b c d", "A b\tc\x0bd", "a b c d", "é " * 5000]
    for seed, words in enumerate((12, 30, 60, 200, 900)):
        texts += edited_copies(seed, words, 25, max(2, words // 40))
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    check(spark, rows, 3, 90)
    check(spark, rows, 5, 80)


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    tile_rows = jaccard_join._tile_rows

    def small_tiles(width, percent):
        run = tile_rows(width, percent)

        def with_limit(batches):
            jaccard_join.TILE_SETS = 8
            return run(batches)

        return with_limit

    monkeypatch.setattr(jaccard_join, "_tile_rows", small_tiles)
    check(spark, [(i, t) for i, t in enumerate(edited_copies(9, 150, 120, 8))], 3, 90)


def test_empty_table_clashing_columns_and_repeated_ids(spark):
    schema = "doc_id long, text string, root long, keys string, band int"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(5, "a b c d e f", 1, "k", 2), (5, "a b c d e f", 1, "k", 2), (None, "A b c d e f", None, None, None), (7, "z", 0, "", 0)]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 5), (5, 5), (5, 5), (7, 7)]


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    want = brute_groups([(r.doc_id, r.text) for r in docs.collect()], 3, 90)
    got = document_groups(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == want


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_that_just_link_share_a_part(percent):
    rng = np.random.default_rng(3)
    for size in [*range(2, 60), 333, 2000]:
        for fewer in range(size * (100 - percent) // percent + 1):
            pool = rng.integers(0, 2**64, 3 * size, dtype=np.uint64)
            a = pool[:size]
            # b lacks `fewer` members of a and has as many others as the threshold allows
            others = (100 * (size - fewer)) // percent - size
            if others < 0 or fewer + others == 0:
                continue
            b = np.concatenate((a[fewer:], pool[size : size + others]))
            assert len(np.intersect1d(_part_keys(np.sort(a), percent), _part_keys(np.sort(b), percent))), (size, fewer)


@pytest.mark.parametrize("few", [0, 10**6])
def test_bitmaps_rule_out_most_pairs_and_no_link(few, monkeypatch):
    """A chain of sets, each sharing a quarter with the next, and some near copies among them."""
    monkeypatch.setattr(jaccard_join, "FEW_PAIRS", few)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 200 * 80, dtype=np.uint64).reshape(80, 200)
    sets = [np.unique(np.r_[a, b[:50]]) for a, b in zip(base[:-1], base[1:], strict=True)]
    sets += [np.unique(np.r_[s[k:], rng.integers(0, 2**64, k, dtype=np.uint64)]) for s in sets[:20] for k in (2, 15, 30, 60)]
    exact = np.array([[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets])
    possible = jaccard_join.possible_links(sets, 80)
    assert not (exact & ~possible).any() and possible.sum() < 1.5 * exact.sum()
    np.fill_diagonal(exact, False)
    links = jaccard_join._tile_links({i: (0, 1, s.tobytes()) for i, s in enumerate(sets)}, False, 80)
    assert {a: n for a, b, n in links if a == b} == {i: n for i, n in enumerate(exact.sum(1).tolist()) if n}
