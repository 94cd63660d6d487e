import random
import re

from lotwatch.llm.license_scan import TemplateAutomaton, document_licenses, scan_licenses, summarize_licenses, text_words
from lotwatch.llm.license_templates import NOTICES, PHRASES


def brute_phrases(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = sorted(
        (i, label)
        for label, phrase in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )
    labels = ",".join(sorted({x for _, x in places}))
    return len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None, labels


def base_columns(r):
    return r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels


def longest_matches(words, texts):
    """For each word, the longest run ending there that stands in some text."""
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    return [max((n for n in range(i + 2) if tuple(words[i + 1 - n : i + 1]) in runs), default=0) for i in range(len(words))]


def test_automaton_knows_every_run_of_its_templates():
    rng = random.Random(4)
    for _ in range(60):
        texts = [[rng.choice("abc").encode() for _ in range(rng.randrange(1, 12))] for _ in range(4)]
        phrases = {str(i): b" ".join(t).decode() for i, t in enumerate(texts[:2])}
        automaton = TemplateAutomaton(phrases, {str(i + 2): b" ".join(t).decode() for i, t in enumerate(texts[2:])})
        words = [rng.choice("abcd").encode() for _ in range(40)]
        state = length = 0
        lengths = []
        for w in (automaton.ids.get(w, -1) for w in words):
            while state and w not in automaton.next[state]:
                state = automaton.link[state]
                length = automaton.len[state]
            state = automaton.next[state].get(w, 0)
            length = length + 1 if state else 0
            lengths.append(length)
        assert lengths == longest_matches(words, texts)
        want = sorted((i, k) for k, p in enumerate(texts[:2]) for i in range(len(words)) if len(p) > 1 and words[i : i + len(p)] == p)
        assert sorted((i, int(k)) for i, k in automaton.scan(words)[0] if len(texts[int(k)]) > 1) == want


def test_phrases_and_changed_notices(spark):
    mit = NOTICES["mit"].split()
    mit[20] = "programme"
    texts = [
        None, "", "CC BY-NC 4.0 cc by, CC\nBY", "the MIT  License. GNU general public license apache license", "éMIT license",
        "x " * 50000 + "mit license", "intro " + " ".join(mit) + " outro", "permission is hereby granted, free of charge", NOTICES["bsd"],
        "gnu general public gnu general public license", "All rights reserved.",
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, labels string, score int")
    rows = {r.doc_id: r for r in summarize_licenses(scan_licenses(docs)).collect()}
    for i, text in enumerate(texts):
        assert base_columns(rows[i]) == brute_phrases(text), text
        assert set(rows[i].base_labels.split(",")) - {""} <= set(rows[i].labels.split(",")) and 0 <= rows[i].score <= 1
    assert [rows[i].labels for i in (6, 7, 8, 10)] == ["mit", "", "bsd", "all-rights-reserved"]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_spans_say_where_each_notice_stands(spark):
    mit, bsd = NOTICES["mit"], NOTICES["bsd"]
    size, bsd_size = len(text_words(mit)), len(text_words(bsd))
    text = f"one two {mit} x y z {mit} {bsd} all rights reserved all rights reserved mit license"
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    second = 2 + size + 3
    third = second + size
    rights = third + bsd_size
    assert sorted((s.first_word, s.last_word, s.label, s.covered, s.phrase) for s in found.spans) == [
        (2, 1 + size, "mit", 1.0, False), (second, third - 1, "mit", 1.0, False), (third, rights - 1, "bsd", 1.0, False),
        (rights, rights + 2, "all-rights-reserved", 1.0, False), (rights + 3, rights + 5, "all-rights-reserved", 1.0, False),
        (rights + 6, rights + 7, "mit", 1.0, True),
    ]


def test_stored_documents(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    for r in document_licenses(spark, f"{data_root}/sf0.01").collect():
        assert base_columns(r) == brute_phrases(texts[r.doc_id])


def test_words():
    assert text_words("Ab-c1 é x\x7fY") == [b"ab", b"c1", "é x".encode(), b"y"]
