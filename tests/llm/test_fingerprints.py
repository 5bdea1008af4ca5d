"""Fingerprints against exact shingle sets, and the edited texts against a plain definition."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from portolan.llm import fingerprints

SPACE = r"[\x20\x09-\x0D]+"


def _shingles(text):
    words = [w for w in re.split(SPACE, (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def _texts():
    """Made-up texts: odd ones, copies, and long ones beyond the size of a fingerprint."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(2_000)}"
    out = [None, "", " \n", "one", "One", "a b c d e", "😀 ü " * 9, "same " * 300]
    for size in (3, 20, 100, 131, 132, 700, 5_000):
        base = [word() for _ in range(size)]
        out += [" ".join(base), "\n".join(base), " ".join(base[: size // 2] + [word() for _ in range(size // 2)])]
    return out


@pytest.mark.parametrize("neighbours", [3, 2_048])
def test_report_matches_plain_definition(spark, tmp_path, monkeypatch, neighbours):
    monkeypatch.setattr(fingerprints, "_NEIGHBOURS", neighbours)
    texts = {i * 7 - 40: t for i, t in enumerate(_texts())}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_report(spark, str(tmp_path)).collect()}
    assert set(rows) == set(texts)
    ids = sorted(texts, reverse=True)
    prints = {}
    for i, follower in zip(ids, ids[1:] + ids[:1]):
        text, after, row = texts[i] or "", texts[follower] or "", rows[i]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, other, third = _shingles(text), _shingles(edited), _shingles(after)
        for found, true, union in ((row["near_edited"], _jaccard(own, other), own | other), (row["near_next"], _jaccard(own, third), own | third)):
            assert found == pytest.approx(true, abs=1e-9 if len(union) <= fingerprints.SIZE else 0.15)
        assert prints.setdefault(frozenset(own), row["fingerprint"]) == row["fingerprint"]
        assert (row["edited_fingerprint"] == row["fingerprint"]) == (own == other)


def test_estimates_and_merging(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(4_000)]
    rows = [("whole", " ".join(words)), ("half", " ".join(words[:2_000])), ("half", " ".join(words[:2_000])),
            ("part", " ".join(words[1_996:])), ("short", " ".join(words[:50])), ("none", None)]
    docs = fingerprints.add_fingerprint(spark.createDataFrame(rows, "name string, text string").withColumn("fingerprint", F.lit("old")))
    assert docs.columns == ["name", "text", "fingerprint"]
    parts = docs.where("name IN ('half', 'part', 'none')")
    merged = fingerprints.merge_fingerprints(parts.withColumn("all", F.lit(1)), "all").first()["fingerprint"]
    own = {r["name"]: r["fingerprint"] for r in docs.collect()}
    assert merged == own["whole"] and own["none"] == []
    pair = spark.createDataFrame([(own["half"], own["whole"], own["short"])], "a array<long>, b array<long>, c array<long>")
    row = pair.select(
        fingerprints.containment("a", "b"), fingerprints.containment("b", "a"), fingerprints.distinct_shingles("b"),
        fingerprints.distinct_shingles("c"), fingerprints.resemblance("a", "b")).first()
    assert row[0] == 1 and row[1] == pytest.approx(0.5, abs=0.2) and row[2] == pytest.approx(3_996, rel=0.3)
    assert row[3] == 46 and row[4] == pytest.approx(0.5, abs=0.15)


def test_repeated_missing_and_no_rows(spark, tmp_path):
    schema = "doc_id long, text string"
    for name, rows in {"none": [], "odd": [(None, "x"), (None, None), (5, "b c"), (5, "b c"), (5, "a")], "one": [(None, "ab")]}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    report = lambda name: fingerprints.fingerprint_report(spark, f"{tmp_path}/{name}")
    assert report("none").isEmpty()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    # In order: a, b c, b c, an empty text and x, both without id.
    assert sorted(r["edited_sha256"] for r in report("odd").collect()) == sorted(map(digest, ("a", "b b", "b ", "", "x")))
    assert report("one").first()["edited_sha256"] == digest("aa")
