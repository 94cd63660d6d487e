import hashlib
import os
from collections import Counter
from functools import cache

from tokenizers import Tokenizer

from lotwatch.llm.byte_bpe import default_ranks_path
from lotwatch.llm.token_alignment import (
    align_tokens,
    default_model_path,
    document_token_alignment,
    load_byte_tokenizer,
    load_piece_tokenizer,
)

TEXTS = [
    None, "", " ", "a", "Hello, world's end!  \n\n don't   stop 12345", "<|endoftext|> and </s> are plain text", "é" * 700, "a" * 3000 + " b",
    "a mark ▁ that one tokenizer reads as a space", "\x00\x01 tab\tx", "漢字かな 😀😀 안녕하세요", "Straße ÜBER naïve", "the the the", "the the the",
]


@cache
def byte_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return library


def tokens(text):
    """Both sides' (id, bytes) by the libraries, one token at a time; none if they spell something else."""
    byte_level, pieces = byte_library(), load_piece_tokenizer(default_model_path())[0]
    spelling = load_byte_tokenizer(default_ranks_path())[1]
    a = [(i, spelling.spell([i])) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    spelt = (" " + text).encode()
    return (a, b) if text and b"".join(t for _, t in a) == spelt == b"".join(t for _, t in b) else ([], [])


def brute(texts):
    """Compare the sets of all ends of both sides."""
    cut = []
    for text in texts:
        sides = tokens(text or "")
        ends = []
        for side in sides:
            at, here = 0, {}
            for i, (_, spelt) in enumerate(side):
                at += len(spelt)
                here[at] = i
            ends.append(here)
        common = sorted(ends[0].keys() & ends[1].keys())
        links = [(sides[0][ends[0][e]][0], sides[1][ends[1][e]][0]) for e in common]
        groups, last = [], (0, 0)
        for e in common:
            now = ends[0][e] + 1, ends[1][e] + 1
            groups.append("|".join(",".join(str(i) for i, _ in side[x:y]) for side, x, y in zip(sides, last, now, strict=True)))
            last = now
        cut.append((len(sides[0]), len(sides[1]), links, ";".join(groups)))
    counts = Counter(link for *_, links, _ in cut for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for n_a, n_b, links, groups in cut
    ]


def store(spark, texts, folder):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, a_ids int")
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_groups_and_links_match_a_comparison_of_all_ends(spark, tmp_path):
    rows = sorted(document_token_alignment(spark, store(spark, TEXTS, tmp_path)).collect())
    assert [tuple(r)[1:] for r in rows] == brute(TEXTS)
    assert rows[8].n_a == 0 and rows[5].n_a > 0


def test_stored_documents(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    rows = {r.doc_id: tuple(r)[1:] for r in document_token_alignment(spark, f"{data_root}/sf0.001").collect()}
    assert rows == dict(zip(texts, brute(texts.values()), strict=True))


def test_tokens_of_the_groups_spell_the_text(spark):
    docs = spark.createDataFrame([(1, "Größenordnung über 100 %")], "doc_id long, text string")
    row = align_tokens(docs, default_ranks_path(), default_model_path()).first()
    assert sum(row.a_sizes) == len(row.a_ids) and sum(row.b_sizes) == len(row.b_ids) and len(row.a_sizes) == len(row.b_sizes)
    assert load_byte_tokenizer(default_ranks_path())[1].spell(row.a_ids) == " Größenordnung über 100 %".encode()


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    assert document_token_alignment(spark, store(spark, [], tmp_path)).count() == 0
