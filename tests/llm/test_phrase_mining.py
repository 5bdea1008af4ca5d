"""Collocations against a plain count of all phrases, and the filters against what went into them."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from portolan.llm import phrase_mining

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _expected(rows, least, top):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    phrases = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    out = collections.defaultdict(list)
    for (lang, *words), a in phrases.items():
        if any(100 * n >= 80 * a and len(q) > len(words) + 1 and q[0] == lang
               and any(list(q[i : i + len(words)]) == words for i in range(1, len(q))) for q, n in phrases.items()):
            continue
        score, _, left, right = min(
            (2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k, counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words)))
        out[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
            for lang, own in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(own)[:top], 1)}


def _rows():
    """Made-up texts with fixed expressions in them, in several languages."""
    rng = random.Random(11)
    fixed = ["new york city", "New York", "as soon as possible", "machine learning", "ünï 日本", "a a a a a", "of the"]
    rows = [(None, None), ("en", ""), (None, "  . \n"), ("und", "x y z " * 40), ("en", "one"), ("de", "\x1c odd\xa0space, a\tb " * 31)]
    for i in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else f"w{int(rng.expovariate(0.1))}" for _ in range(60)]
        rows.append((("en", "de", None)[i % 3], "".join(p + rng.choice((" ", " ", " ", ", ", "\t", ".\n")) for p in parts)))
    return [*rows, rows[-1]]


@pytest.mark.parametrize(("least", "top", "held"), [(30, 2_000, 2_000_000), (3, 40, 50)])
def test_collocations_match_plain_count(spark, monkeypatch, least, top, held):
    monkeypatch.setattr(phrase_mining, "_HELD", held)
    monkeypatch.setattr(phrase_mining, "_BLOCK", 5_000)
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, word string").repartition(3)
    found = {tuple(r) for r in phrase_mining.collocations(docs, least, top).collect()}
    assert found == _expected(rows, least, top) and len(found) > 20
    assert phrase_mining.collocations(docs.limit(0)).isEmpty()


def test_texts_without_frequent_words(spark):
    rows = [("en", "good morning " * 40), ("en", "each word once"), ("de", "nur seltene wörter"), (None, None)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4, "text")
    found = {tuple(r) for r in phrase_mining.collocations(docs).collect()}
    assert found == _expected(rows, 30, 2_000) and found
    assert phrase_mining.collocations(docs.where("lang = 'de'")).isEmpty()


@pytest.mark.parametrize(("bits", "shard_bits"), [(2, 1), (17, 5), (40, 3), (64, 8)])
def test_filters_are_lossless(bits, shard_bits):
    rng = np.random.default_rng(1)
    plain = [rng.integers(0, 1 << min(bits, 63), 5_000).astype(np.uint64) for _ in range(2)]
    left, right = phrase_mining.permute(*plain, bits)
    assert all((a == b).all() for a, b in zip(phrase_mining.restore(left, right, bits), plain))
    entries = phrase_mining.merge([(left, right, np.where(np.arange(5_000) % 9, 1, 10_000_000_000))])
    shard = (entries[0] >> np.uint64(bits - shard_bits)).astype(int)
    for own in set(shard.tolist()):
        part = tuple(c[shard == own] for c in entries)
        again = phrase_mining.unpack(phrase_mining.pack(part, bits, shard_bits), own, bits, shard_bits)
        assert all((a == b).all() for a, b in zip(part, again))
