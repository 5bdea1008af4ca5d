"""Tasks hold little at a time, and their results don't depend on how much."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from portolan.llm import phrase_mining, sentencepiece_codec, token_records, toxicity
from portolan.llm.tables import tokenizer_file

# Made up for the test.
TEXTS = ["Red fish, blue fish; J\u030c. don't é. \u00c9t\u00e9$$$ K\u0301.", "", "a.b c.. .d x1 <|endoftext|> <|endoftext|>.", "ÿes ßo µm\u0301 İI. \x01 . $%"]


def test_parts_are_merged_in_small_groups(monkeypatch):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        codec = sentencepiece_codec.PieceCodec(file.read())
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    sizes, merge = [], codec._merge
    monkeypatch.setattr(sentencepiece_codec, "_TOGETHER", 3)
    monkeypatch.setattr(codec, "_merge", lambda parts: sizes.append(len(parts)) or merge(parts))
    found = codec.encode(TEXTS)
    assert [ids.tolist() for ids, _ in found] == [library.encode(text) for text in TEXTS]
    assert max(sizes) <= 3


def test_terms_are_passed_on_before_they_fill_a_task(monkeypatch):
    texts = [f"word{chr(97 + i)} fish sea{chr(97 + i % 3)}" for i in range(20)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "toxic": pa.array([i % 2 for i in range(20)], pa.int32())})
    monkeypatch.setattr(toxicity, "_HELD", 30)
    found, sums = list(toxicity._terms(iter([batch]))), Counter()
    assert len(found) > 1 and max(map(len, found)) < 60
    for row in (row for part in found for row in part.to_pylist()):
        sums[row["term"], 1] += row["toxic"]
        sums[row["term"], 0] += row["clean"]
    assert +sums == Counter((term, i % 2) for i, text in enumerate(texts) for term in toxicity.terms_of(text))


def test_blocks_are_passed_on_in_parts(monkeypatch):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 40, 2_000)) + ". end" for _ in range(300)]
    langs = [("en", "de")[i % 2] for i in range(300)]
    monkeypatch.setattr(phrase_mining, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 3)))
    batch = pa.RecordBatch.from_pydict({"lang": langs, "text": texts})
    rows = pa.Table.from_batches(phrase_mining._read(iter([batch])))
    assert max(len(ids.as_py()) for ids in rows["ids"]) < 1_600_000 and len(set(rows["block"].to_pylist())) == 1
    listed = [word for words in rows["words"].to_pylist() for word in words]
    counts = Counter((lang, word) for lang, text in zip(langs, texts) for word in text.replace(".", "").split())
    assert len(listed) == len(counts) and {(w["lang"], w["word"]): w["n"] for w in listed} == counts

    # Common ids from 1,000 on; the word "end" is too rare to have one.
    known = {i: 1_000 + i for i, w in enumerate(listed) if w["word"] != "end"}
    found = phrase_mining._renumber(rows, pa.table({"number": pa.array(known, pa.int32()), "id": list(known.values())}))
    ids = np.concatenate([np.frombuffer(ids.as_py(), np.uint32) for ids in found["ids"]])
    place = {(listed[i]["lang"], listed[i]["word"]): own for i, own in known.items()}
    assert ids[ids != 0].tolist() == [place[lang, word] for lang, text in zip(langs, texts) for word in text.split(".")[0].split()]


def test_phrases_are_found_in_slices(monkeypatch):
    ids, sizes, phrases = np.random.default_rng(3).integers(0, 6, 500).astype(np.uint32), [], phrase_mining._phrases
    monkeypatch.setattr(phrase_mining, "_SLICE", 7)
    monkeypatch.setattr(phrase_mining, "_HELD", 20)
    monkeypatch.setattr(phrase_mining, "_phrases", lambda ids, *rest: sizes.append(len(ids)) or phrases(ids, *rest))
    batch = pa.RecordBatch.from_pydict({"ids": pa.array([ids.tobytes()], pa.binary())})
    for length in (2, 3, 4):
        filters = pa.Table.from_batches(phrase_mining._count(iter([batch]), length, 3, 1, None))
        counts = Counter()
        for shard in (0, 1):
            own = filters.filter(pa.compute.equal(filters["shard"], shard))
            if len(own):
                found = phrase_mining._merge_shard(own, length, 3, 1, 1).to_pylist()
                counts.update({tuple(row["ids"]): row["n"] for row in found})
        windows = [tuple(ids[i : i + length].tolist()) for i in range(len(ids) - length + 1)]
        assert counts == Counter(w for w in windows if 0 not in w)
    assert max(sizes) <= 7 + 3


def test_plain_words_go_to_the_model_at_once():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_records.WordEncoder(file.read(), 1)
    library, whole = encoder._library, []

    class Watched:
        model = library.model

        def encode_batch_fast(self, words, **options):
            whole.extend(words)
            return library.encode_batch_fast(words, **options)

    encoder._library = Watched()
    expected = [np.array([*library.encode(text, add_special_tokens=False).ids, 1], encoder.dtype).tobytes() for text in TEXTS]
    assert encoder.encode(TEXTS) == expected
    assert not {"Red", "fish", "fish,", "fish;", "\u00c9t\u00e9$$$"} & set(whole)
