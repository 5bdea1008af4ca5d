"""The corpus pipeline: each stage with odd rows, and all of them together. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, node string, copies string"
INSULT = "You are an idiot and I will kill you."


def _prose(seed: int, size: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone cloud green walk paper seven light door field".split()) + rng.choice(("", "s", "ly")) for _ in range(size))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean, toxic, copied, nearly copied, empty and missing texts, and repeated rows, with column names that
    stages use themselves."""
    texts = {i: _prose(i) for i in range(40)}
    texts |= {40 + i: f"{_prose(100 + i)}. {INSULT}" for i in range(10)}
    texts |= {50: texts[3], 51: f"{texts[4]} end", 52: None, 53: "", 54: " \n", 55: "call +1 (578) 555-6437 or write to a.b@example.com"}
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "old", "old", "old") for i, t in texts.items()]
    rows += [rows[5], (None, "a text without id", None, None, 17, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(40 <= i < 50)) for i in range(50)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go_and_others_stay(spark, folder, docs):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _ids(kept) == [i for i in _ids(docs) if i is None or not 40 <= i < 50]


def test_one_document_of_each_group_stays(spark, folder, docs):
    kept = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _ids(kept) == [i for i in sorted({*range(56)} - {50, 51})] + [None]
    twice = spark.createDataFrame([(1, "b", "en", "s", 1, "", "", ""), (1, "a", "en", "s", 1, "", "", "")], SCHEMA)
    assert [r["text"] for r in corpus_pipeline.keep_one_of_each(spark, twice, folder).collect()] == ["a"]


def test_personal_data_is_masked(spark, folder, docs):
    masked = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    row = masked.where("doc_id = 55").first()
    assert row["text"] == "call <phone> or write to <email>" and row["n_chars"] == len(row["text"])
    before = {(r["doc_id"], r["text"]) for r in docs.where("doc_id < 52").collect()}
    assert {(r["doc_id"], r["text"]) for r in masked.where("doc_id < 52").collect()} == before


def test_sources_are_mixed_and_encoded(spark, folder, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert max(r["count"] for r in mixed.where("doc_id != 5").groupBy("doc_id").count().collect()) == 2
    encoded = {r["doc_id"]: r for r in corpus_pipeline.encode(spark, docs, folder).collect()}
    assert encoded[52]["n_tokens"] == encoded[53]["n_tokens"] == 0 < encoded[0]["n_tokens"] == len(encoded[0]["pieces"])


def test_stages_follow_each_other_and_take_nothing(spark, folder, docs):
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "source", "n_tokens", "pieces"]
    assert not {*range(40, 52)} & {r["doc_id"] for r in result.collect()} and result.count() > 20
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).isEmpty()
