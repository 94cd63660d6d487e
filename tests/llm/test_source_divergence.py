import random
import re
from collections import Counter, defaultdict

from lotwatch.llm.source_divergence import document_source_divergence, source_divergence

TERM = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, least=30, top=50):
    """Every term of a language against every pair of its sources."""
    times, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        times[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= least]
        groups = {s: counts for (of, s), counts in times.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(counts) for s, counts in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(q[t] - p[s][t], t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = enumerate(sorted(items, key=lambda x: (x[0], x[1].encode())), 1)
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in ranked if part == "pair" or rank <= top}
    return out


def compared(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, terms int")
    out = [tuple(r) for r in source_divergence(docs.repartition(3), **options).collect()]
    assert len(out) == len(set(out))
    return set(out)


def test_matches_all_terms_against_all_pairs(spark):
    rng = random.Random(5)
    words = ["Foo", "bar", "漢字", "Été", "été", *(chr(97 + i % 26) * (i // 26 + 1) for i in range(200))]
    rows = []
    for _ in range(400):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "ü", None])
        start = {"a": 0, "b": 40}.get(source, 90)
        rows.append((lang, source, rng.choice([" ", "-", "1"]).join(rng.choices(words[start:], k=rng.randrange(60)))))
    rows += [("en", "silent", None), ("en", "silent too", "1234 !?"), ("fr", "a", "seul"), ("fr", "b", ""), ("it", "a", "x"), ("en", "a", "foo " * 9000)]
    rows += [("en", "a", "twice")] * 31
    assert compared(spark, rows) == brute(rows)
    assert compared(spark, rows, min_documents=1, top_terms=3) == brute(rows, 1, 3)


def test_an_empty_table_gives_no_rows(spark):
    assert compared(spark, []) == set()


def test_stored_documents(spark, data_root):
    rows = [(r.lang, r.source, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    assert {tuple(r) for r in document_source_divergence(spark, f"{data_root}/sf0.01").collect()} == brute(rows)
