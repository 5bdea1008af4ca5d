"""The alignment of two tokenizers against a plain definition."""

from __future__ import annotations

import collections
import hashlib
import json
import os

from portolan.llm import tokenizer_alignment

# Made-up texts: exact and near copies, odd white space, strings of special tokens, other scripts.
TEXTS = [
    None, "", " ", "a", "Hello world, unbelievable tokenization!", "Hello world, unbelievable tokenization!",
    "  two  spaces\n\n next\tline \n", "<|endoftext|> and </s> <0x41>", "日本語のテキスト 😀 Ünïcode", "a▁b", "\x01\x02 é x 　y",
    "x" * 3_000, " ".join(["repeated words of one text"] * 300), "don't we'll 1234567 foo_bar(x) == 3.14", "end \r\n ", "\x1c a \x85 b",
]


def _expected(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    a_path = os.path.join(folder, "byte_bpe_50k.json")
    a = Tokenizer.from_file(a_path)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    char = {chr(x): x for x in visible}
    char |= {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in visible)}
    with open(a_path, encoding="utf-8") as file:
        token = {i: bytes(char[c] for c in t) for t, i in json.load(file)["model"]["vocab"].items()}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    per_doc, counts = {}, collections.Counter()
    for key, text in enumerate(texts):
        per_doc[key] = (0, 0, [], [])
        if not text:
            continue
        x, y = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        if any(b"".join(t) != f" {text}".encode() for t in ([token[i] for i in x], [piece(i) for i in y])):
            continue
        ends, at = ({}, {}), 0
        for own, spell, found in ((x, token.get, ends[0]), (y, piece, ends[1])):
            at = 0
            for n, i in enumerate(own):
                at += len(spell(i))
                found[at] = n
        groups, links, before = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            p, q = ends[0][end], ends[1][end]
            groups.append(f"{','.join(map(str, x[before[0] : p + 1]))}|{','.join(map(str, y[before[1] : q + 1]))}")
            links.append((x[p], y[q]))
            before = p + 1, q + 1
        counts.update(links)
        per_doc[key] = (len(x), len(y), groups, links)
    highest = collections.Counter()
    for (_, second), n in counts.items():
        highest[second] = max(highest[second], n)
    rows = {
        key: (n_a, n_b, len(groups), len(links), sum(counts[link] == highest[link[1]] for link in links),
              sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for key, (n_a, n_b, groups, links) in per_doc.items()
    }
    return rows, counts


def test_alignment_matches_plain_definition(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    rows, counts = _expected(TEXTS, folder)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in tokenizer_alignment.alignment_report(spark, str(tmp_path)).collect()}
    assert found == rows and sum(n > 0 for n, *_ in rows.values()) > 10

    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    clashing = docs.selectExpr("*", "'old' AS n_a", "1 AS chunk", "'x' AS links")
    rated, links = tokenizer_alignment.align_tokenizers(clashing, *paths)
    assert rated.count() == len(TEXTS)
    assert {(r["a_id"], r["b_id"]): r["n"] for r in links.collect()} == counts


def test_alignment_of_nothing(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(None, None)], "doc_id long, text string")
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rated, links = tokenizer_alignment.align_tokenizers(docs, *paths)
    assert [tuple(r) for r in rated.collect()] == [(None, 0, 0, "", 0, 0, 0)] and links.isEmpty()
    rated, _ = tokenizer_alignment.align_tokenizers(docs.limit(0), *paths)
    assert rated.isEmpty()
