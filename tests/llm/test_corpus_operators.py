"""Each corpus operator against a plain definition of its result, on small rows with odd ones among them.

All texts, addresses, numbers and insults here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F

from portolan.llm import (
    jaccard_join, personal_data, quality, repeated_bytes, repeated_passages, repeats, sentencepiece_codec,
    source_mixing, token_records, topk_search, toxicity,
)

SCHEMA = "doc_id long, text string, source string, size string, copies string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Near and exact copies of random texts, with shared passages, repeated words and odd texts."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["Ünï", "日本", "😀"]
    passage = " ".join(rng.choice(words) for _ in range(70))
    out: list[str | None] = [None, "", " ", "\n\t", "one", "One", "a b c d", "same " * 400, "x" * 30_000, " " * 500 + "y"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice((5, 12, 60, 150)))]
        for _ in range(rng.choice((1, 2, 12))):
            copy = list(base)
            for _ in range(rng.randint(0, len(copy) // 20 + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy) + (f"\n{passage}" if rng.random() < 0.3 else ""))
    return out


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with clashing column names; the last row is there twice."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "old", "old") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_match_the_library(docs, nothing, texts):
    import sentencepiece

    path = _vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = sentencepiece_codec.encode_pieces(docs, path).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        ids = library.encode(texts[row["doc_id"]] or "")
        assert row["pieces"] == ids and row["decoded"] == library.decode(ids)
    assert sentencepiece_codec.encode_pieces(nothing, path).isEmpty()


def test_token_records_round_trip(docs, nothing, texts, tmp_path):
    from tokenizers import Tokenizer

    path = _vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    files = token_records.write_token_records(docs, path, str(tmp_path / "records"))
    start = 0
    for row in token_records.read_token_records(files).orderBy("start").collect():
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    first = files.orderBy("part").first()
    assert len(token_records.read_at(first["path"], [1, 0])) == 2
    empty = token_records.write_token_records(nothing, path, str(tmp_path / "none"))
    assert token_records.read_token_records(empty).isEmpty()


def test_near_duplicates_match_all_pairs(docs, nothing, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.near_duplicates(nothing).isEmpty()

    ids = [*sets, max(sets)]  # the last row is there twice
    alike = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    links = [(i, len(sets[i]), sum(bool(alike(i, ids[k])) for k in range(len(ids)) if k != n)) for n, i in enumerate(ids)]
    assert sorted(map(tuple, jaccard_join.count_links(docs).collect())) == sorted(links)


def test_members_of_a_large_group_are_compared_with_few_others(spark, monkeypatch):
    """Made-up copies of one text, most with so many edits that they resemble only the better copies."""
    rng = np.random.default_rng(6)
    texts = []
    for i in range(400):
        words = [f"w{k}" for k in range(300)]
        for at in rng.choice(60, 1 if i % 20 == 0 else 5, replace=False):
            words[at * 5 + 2] = f"x{i}y{at}"
        texts.append((i, " ".join(words)))
    compared, linked = [], jaccard_join._linked
    monkeypatch.setattr(jaccard_join, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    found = jaccard_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(compared) < 20 * len(texts)


def test_similar_sets_share_an_index_entry():
    """Sets of all sizes with a common order of shingles, in all mixes of rare and frequent ones."""
    rng = np.random.default_rng(4)
    for _ in range(3_000):
        n = int(rng.integers(4, 120))
        often = np.sort(rng.choice([2, 16, 17, 256, 257, 5_000], 2 * n, p=rng.dirichlet(np.ones(6) * 0.3)))
        tokens = np.arange(2 * n, dtype=np.uint64) * np.uint64(1 << 30)
        union = np.sort(rng.permutation(2 * n)[:n])
        own = rng.permutation(n)[: n * 20 // 100]  # shingles that only one of both has
        cut = int(rng.integers(0, len(own) + 1))
        one, other = (np.delete(union, part) for part in (own[:cut], own[cut:]))
        found = [jaccard_join.index_entries(tokens[s], often[s], len(s)) for s in (one, other)]
        _, i, k = np.intersect1d(found[0][0], found[1][0], return_indices=True)
        possible = np.minimum(found[0][1][i], found[1][1][k]) * 180 >= 80 * (len(one) + len(other))
        assert possible.any() or len(one) == len(other) == len(union)


def test_index_entries_meet_for_similar_sets_of_frequent_shingles():
    rng = np.random.default_rng(5)
    frequent = lambda own: (own, np.full(len(own), 5_000), len(own))
    for n in (2, 3, 5, 8, 20, 100, 400):
        for _ in range(30):
            a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
            b = np.delete(a, rng.choice(len(a), len(a) // 5, replace=False))
            assert len(a) == len(b) or np.intersect1d(
                *(jaccard_join.index_entries(*frequent(own))[0] for own in (a, b))).size


class _Largest(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, a, b):
        return max(a, b)


def _removed(texts, units, window, same_document):
    """Units removed from each text, by the definition."""
    seen, out = {}, {}
    for i, text in sorted(texts.items()):
        own = units(text or "")
        gone, new = [False] * len(own), []
        for k in range(len(own) - window + 1):
            key = tuple(own[k : k + window]) if isinstance(own, list) else own[k : k + window]
            if key in seen:
                gone[k : k + window] = [True] * window
            elif same_document:
                seen[key] = i
            else:
                new.append(key)
        seen |= dict.fromkeys(new, i)
        out[i] = gone
    return out


def test_repeated_passages_match_the_definition(docs, nothing, texts):
    expected = _removed(texts, WORD.findall, 50, same_document=False)
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        gone, words = expected[row["doc_id"]], WORD.findall(texts[row["doc_id"]] or "")
        assert row["n_removed"] == sum(gone)
        assert row["kept_text"] == " ".join(w for w, g in zip(words, gone) if not g)
    assert repeated_passages.remove_repeated_passages(nothing).isEmpty()


def test_repeated_strings_match_the_definition(docs, nothing, texts):
    expected = _removed(texts, lambda t: t.encode(), 100, same_document=True)
    for row in repeated_bytes.remove_repeated_strings(docs).collect():
        gone, data = expected[row["doc_id"]], (texts[row["doc_id"]] or "").encode()
        assert row["n_removed"] == sum(gone)
        assert row["kept"] == bytes(b for b, g in zip(data, gone) if not g)
    assert repeated_bytes.remove_repeated_strings(nothing).isEmpty()


@pytest.mark.parametrize("common", [0, 3])
def test_windows_of_common_anchors_spread_and_keep_the_result(docs, texts, common):
    largest = docs.sparkSession.sparkContext.accumulator(0, _Largest())
    for unit, compare, units in ((repeated_passages.PASSAGES, repeated_passages.locate_passages, WORD.findall),
                                 (repeated_bytes.STRINGS, repeated_bytes.locate_strings, str.encode)):
        def watched(groups, compare=compare):
            largest.add(max(map(len, groups), default=0))
            return compare(groups)

        expected = _removed(texts, units, unit.window, same_document=unit.within)
        for row in repeats.repeated_ranges(docs, unit, watched, common=common).collect():
            gone = expected[row["doc_id"]]
            assert repeats.covered(row["ranges"], len(gone)).tolist() == gone
    assert largest.value <= common


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (300, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 24), (None, [1] * 24)]
    found = topk_search.top_k(spark.createDataFrame(rows, "vec_id long, values array<long>"), F.col("vec_id") % 50 == 0, block=64)
    expected = set()
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_top_k_with_repeated_rows_ties_and_nothing(spark):
    kind = "vec_id long, values array<long>"
    rows = [(0, [3, 1])] * 3 + [(i, [i // 2, -40_000]) for i in range(1, 9)] + [(4, [2, -40_000])]
    found = topk_search.top_k(spark.createDataFrame(rows, kind), F.col("vec_id") == 0, k=3, block=2)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 8, -39_988), (0, 2, 6, -39_991), (0, 3, 7, -39_991)]
    assert topk_search.top_k(spark.createDataFrame(rows[:2], kind), F.col("vec_id") == 0).isEmpty()
    assert topk_search.top_k(spark.createDataFrame([], kind), F.col("vec_id") == 0).isEmpty()


def test_mixing_meets_targets(spark, docs, nothing):
    rng = random.Random(2)
    rows = [(i, None if i % 5 == 0 else "abcd"[i % 4], rng.randint(0, 400)) for i in range(2_000)]
    found = source_mixing.mixing_copies(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    sources = found.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                          F.sum("size").alias("size"), F.max("copies").alias("most")).collect()
    assert sum(r["target"] for r in sources) == pytest.approx(1.5 * sum(r["size"] for r in sources))
    for row in sources:
        assert row["taken"] == pytest.approx(row["target"], rel=0.01) and row["most"] <= 2
        assert row["target"] <= 2 * row["size"] + 1e-6
    assert set(source_mixing.mix_documents(docs).columns) == set(docs.columns)
    assert source_mixing.mix_documents(nothing).isEmpty()


def test_pattern_spans_match_plain_expressions():
    rng = random.Random(4)
    parts = ["a", "@", "@b.c", ".", "1", "255", "256", " ", "-", "+1", "(", "5555555555554444", "0"]
    for _ in range(3_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 20)))
        found = personal_data.pattern_spans(text)
        email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        address = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s[1:] for s in found if s[0] == "email"] == email and [s[1:] for s in found if s[0] == "ip"] == address


def test_random_field_finds_repeated_mentions(spark, nothing):
    numbers = [f"+1 ({200 + i}) 555-{1000 + i}" for i in range(200)]
    docs = spark.createDataFrame([(i, f"please call {n} before {i % 12} o'clock") for i, n in enumerate(numbers)], "doc_id long, text string")
    field = personal_data.learn_field(docs)
    found, added = field.spans("call +1 (578) 555-6437 or just (578) 555-6437 at 12")
    assert [s[0] for s in found] == ["phone"] and [s[0] for s in added] == ["phone"]
    # Shortened mentions, far from the full one and often repeated.
    docs = spark.createDataFrame([(i, f"{i} apples, +1{5550001000 + i} or a{i}@b.com") for i in range(400)], "doc_id long, text string")
    field = personal_data.learn_field(docs)
    assert field.spans("write to bob.smith@example.com or bob.smith@ now")[1] == [("email", 34, 44)]
    found, added = field.spans("+15785556437 " + "and 7 more words " * 40 + "5785556437 again " * 30)
    assert len(found) == 1 and len(added) == 30 and {s[0] for s in added} == {"phone"}
    assert personal_data.find_personal_data(nothing, personal_data.learn_field(nothing)).isEmpty()


def test_quality_measures_and_verdicts(docs, nothing, texts):
    found = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for i, text in texts.items():
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        threes = list(zip(words, words[1:], words[2:]))
        counts = collections.Counter(threes)
        covered = {k + j for k, three in enumerate(threes) if counts[three] > 1 for j in range(3)}
        row = found[i]
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words)) and not (row["kept"] and row["base_failed"])
    assert quality.judge_quality(nothing).isEmpty()


def test_toxicity_reads_clauses_and_learns_words(spark, nothing):
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice("river stone cloud green walk paper seven light".split()) for _ in range(20))
    rows = [(f"{plain()} grumpf{rng.choice('abc')} {plain()}" if i % 4 == 0 else plain(), int(i % 4 == 0)) for i in range(400)]
    terms = toxicity.learn_terms(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    score = toxicity.ClauseScorer(terms).score
    assert score("what a grumpfa day") > 0.5 > score(plain())
    assert score("you are an idiot") > score("he said they are stupid") > score("not an idiot")
    assert score("I will kill you") > 0.5 > score("kill the process")
    assert toxicity.score_toxicity(nothing, toxicity.learn_terms(nothing.selectExpr("text", "0 AS toxic"))).isEmpty()


def test_everyday_sentences_of_clean_documents_are_not_toxic(spark):
    rng = random.Random(8)
    everyday = ["This may hurt you if you slip", "They burn wood in winter", "Take out the trash on Monday",
                "He will beat the eggs", "You can crush the garlic", "The pig sleeps in the yard"]
    plain = lambda: ". ".join(" ".join(rng.choice("river stone cloud green walk paper".split()) for _ in range(8)) for _ in range(9))
    clean = [(f"{plain()}. {rng.choice(everyday)}. {plain()}", 0) for _ in range(300)]
    toxic = [(f"{plain()}. {rng.choice(['You are an idiot', 'I will kill you'])}. {plain()}", 1) for _ in range(60)]
    score = toxicity.ClauseScorer(toxicity.learn_terms(spark.createDataFrame(clean + toxic, "text string, toxic int"))).score
    assert score(". ".join([plain(), *everyday] * 40)) < 0.5
    assert score(". ".join([plain(), *everyday] * 40) + ". You are an idiot") > 0.5 < score("I will kill you")


def test_clauses_are_read_from_their_start():
    score = toxicity.ClauseScorer({"idiot": 4.0}).score
    far = "word " * 1_000
    assert score(f"you {far} kill") > 0.5 > score(f"{far} kill")
    assert score(f"said {far} idiot") < score(f"{far} idiot")
