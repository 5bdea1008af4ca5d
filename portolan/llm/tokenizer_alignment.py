"""Alignment of the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where tokens of both end together, a text falls into *groups*,
and the last two tokens of each group are *linked*. How often two ids are linked over all documents
tells which id of one vocabulary stands for which of the other.

Most groups hold one token of each vocabulary with the same bytes. An array computed beforehand maps
each first id to that second id, and a task counts these groups in one vector as long as the
vocabulary. Only links of other groups are shuffled as pairs. One of two linked tokens ends with the
other's bytes, so the vocabularies alone bound the number of different links, whatever the corpus.

Texts are cut at single spaces between other characters, where both tokenizers always start a new
token; each distinct part of a batch is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.tables import documents, map_batches, stored, text_groups, tokenizer_file

_CHUNK = 1 << 12
_BATCH = 8_000_000  # bytes of text aligned together


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1
    characters are their own byte, the other bytes follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def byte_level_spelling(tokenizer: str) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary, given as the tokenizer's JSON."""
    byte, vocabulary = _byte_characters(), json.loads(tokenizer)["model"]["vocab"]
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(byte[c] for c in token)
    return out


def piece_spelling(model: bytes) -> list[bytes]:
    """Bytes of each id of a piece vocabulary."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class Links:
    """All links that two vocabularies allow, numbered: first those of equal bytes by the first id,
    then the others by both ids."""

    def __init__(self, first: list[bytes], second: list[bytes]):
        ids: tuple[dict[bytes, list[int]], ...] = ({}, {})
        for known, spelling in zip(ids, (first, second)):
            for i, token in enumerate(spelling):
                known.setdefault(token, []).append(i)
        self.same = np.array([ids[1].get(token, [-1])[-1] for token in first], np.int64)
        self._width = len(second)
        pairs = {(a, b) for a, token in enumerate(first) for k in range(len(token)) for b in ids[1].get(token[k:], ())}
        pairs.update((a, b) for b, token in enumerate(second) for k in range(1, len(token)) for a in ids[0].get(token[k:], ()))
        self._pairs = np.array(sorted(a * self._width + b for a, b in pairs if self.same[a] != b), np.int64)
        self.first = np.concatenate((np.arange(len(first)), self._pairs // self._width))
        self.second = np.concatenate((self.same, self._pairs % self._width))

    def number(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        other = len(self.same) + np.searchsorted(self._pairs, a * self._width + b)
        return np.where(self.same[a] == b, a, other).astype(np.int32)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places of single spaces between characters that are surely not white space. Some characters are
    only taken for white space; that makes parts longer, not wrong."""
    wide = np.concatenate((np.full(3, 0x20, np.uint8), data, np.full(3, 0x20, np.uint8)))
    at = np.flatnonzero(data == 0x20)
    third, second, last, first, next_ = (wide[at + 3 + k] for k in (-3, -2, -1, 1, 2))
    # U+0085 and U+00A0; then the blocks of U+1680, U+2000 to U+205F and U+3000.
    short = lambda x, y: (x == 0xC2) & ((y == 0x85) | (y == 0xA0))
    long = lambda x, y: ((x == 0xE1) & (y == 0x9A)) | ((x == 0xE2) & ((y == 0x80) | (y == 0x81))) | ((x == 0xE3) & (y == 0x80))
    white = (last <= 0x20) | (first <= 0x20) | short(second, last) | short(first, next_) | long(third, second) | long(first, next_)
    return at[~white]


def _ragged(data: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """Binary values that follow each other in ``data`` and end at ``ends``."""
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _taken(values: pa.BinaryArray, which: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """The chosen values, joined up to each of ``ends``."""
    values = values.take(pa.array(which))
    offsets = np.frombuffer(values.buffers()[1], np.int32, len(which) + 1)
    return _ragged(values.buffers()[2] or b"", offsets[ends])


class Aligner:
    """Aligns texts, each distinct part of a batch once."""

    def __init__(self, tokenizer: str, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._spelling = byte_level_spelling(tokenizer), piece_spelling(model)
        self.links = Links(*self._spelling)
        self._sizes = tuple(np.array([len(t) for t in s]) for s in self._spelling)

    def _align(self, parts: list[str]) -> tuple[pa.BinaryArray, pa.BinaryArray, np.ndarray, np.ndarray, np.ndarray]:
        """For each part its groups as text, its links, both numbers of tokens, and whether its tokens
        spell it. Parts that they don't spell have nothing else."""
        encoded = ([e.ids for e in self._tokenizer.encode_batch_fast([f" {p}" for p in parts], add_special_tokens=False)],
                   self._pieces.encode(parts, num_threads=1))
        whole, spelled = [f" {p}".encode() for p in parts], np.ones(len(parts), bool)
        for own, spelling in zip(encoded, self._spelling):
            made = [b"".join([spelling[i] for i in ids]) for ids in own]
            if made != whole:
                spelled &= np.array([x == y for x, y in zip(made, whole)])
        kept = [[ids if good else [] for ids, good in zip(own, spelled.tolist())] for own in encoded]
        counts = [np.array([len(ids) for ids in own], np.int64) for own in kept]
        a, b = (np.fromiter(chain.from_iterable(own), np.int64, n.sum()) for own, n in zip(kept, counts))

        # All parts in a row: places where tokens of both end, which the end of each part is too.
        _, last_a, last_b = np.intersect1d(
            np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b]), assume_unique=True, return_indices=True)
        links = self.links.number(a[last_a], b[last_b])
        n_links = np.searchsorted(last_a, np.cumsum(counts[0]))
        # The ids of a group's first tokens, then of its second ones, each with what follows it.
        place_a = np.arange(len(a)) + np.concatenate(([0], last_b + 1))[np.searchsorted(last_a, np.arange(len(a)))]
        place_b = np.arange(len(b)) + (last_a + 1)[np.searchsorted(last_b, np.arange(len(b)))]
        ids, mark = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int8)
        ids[place_a], ids[place_b] = a, b
        mark[place_a[last_a]], mark[place_b[last_b]] = 1, 2
        marks = pa.array([",", "|", ";"]).take(pa.array(mark))
        text = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), marks, "")
        offsets = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1) if len(text) else np.zeros(1, np.int32)
        groups = _ragged(text.buffers()[2] or b"", offsets[np.cumsum(counts[0] + counts[1])])
        return groups, _ragged(links, 4 * n_links), *counts, spelled

    def align(self, texts: list[str]) -> tuple[pa.BinaryArray, pa.BinaryArray, np.ndarray, np.ndarray]:
        """For each text its groups (each with ``;`` behind it), the numbers of its links and how many
        tokens of each kind it has: nothing for an empty text or one that a tokenizer cannot spell."""
        encoded = [t.encode() for t in texts]
        filled = np.flatnonzero([len(t) > 0 for t in encoded])
        data = np.frombuffer(b" ".join([t for t in encoded if t]), np.uint8)
        ends = np.cumsum([len(encoded[i]) + 1 for i in filled], dtype=np.int64) - 1
        chars = np.ones(len(data), bool)
        chars[_cuts(data)] = chars[ends[:-1]] = False
        cuts = np.flatnonzero(~chars)
        offsets = np.concatenate(([0], cuts - np.arange(len(cuts)), [chars.sum()])).astype(np.int32)
        n = len(offsets) - 1 if len(filled) else 0
        parts = pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(data[chars])).dictionary_encode()
        groups, links, n_a, n_b, spelled = self._align(parts.dictionary.to_pylist())

        which = parts.indices.to_numpy()
        text = filled[np.searchsorted(ends, np.append(cuts, len(data)))] if n else np.zeros(0, np.int64)
        good = np.bincount(text, ~spelled[which], len(texts)) == 0
        which, text = which[good[text]], text[good[text]]
        total = lambda own: np.bincount(text, own[which], len(texts)).astype(np.int64)
        last = np.cumsum(np.bincount(text, minlength=len(texts)))
        return _taken(groups, which, last), _taken(links, which, last), total(n_a), total(n_b)


_aligners: dict[tuple[str, bytes], Aligner] = {}  # one for each pair of vocabularies, kept while a worker lives

_ALIGNED = "doc_id long, n_a long, n_b long, groups_sha256 string, links binary"
_COUNTS = "chunk int, counts binary, pairs array<struct<link:int,n:long>>"


def _align_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, model: bytes) -> Iterator[pa.RecordBatch]:
    """Each document's links, then this task's counts: a vector of same-byte links, in chunks, and
    the other links as pairs."""
    if (tokenizer, model) not in _aligners:
        _aligners[tokenizer, model] = Aligner(tokenizer, model)
    aligner = _aligners[tokenizer, model]
    n_same, counts = len(aligner.links.same), np.zeros(len(aligner.links.first), np.int64)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.int32(), pa.binary(),
             pa.list_(pa.struct([("link", pa.int32()), ("n", pa.int64())]))]
    names = ["doc_id", "n_a", "n_b", "groups_sha256", "links", "chunk", "counts", "pairs"]
    for batch in text_groups(batches, _BATCH):
        groups, links, n_a, n_b = aligner.align([t or "" for t in batch.column("text").to_pylist()])
        counts += np.bincount(np.frombuffer(links.buffers()[2], np.int32), minlength=len(counts))
        digests = [hashlib.sha256(memoryview(g.as_buffer())[:-1]).hexdigest() if n else "" for g, n in zip(groups, n_a.tolist())]
        columns = [batch.column("doc_id"), n_a, n_b, digests, links, *[pa.nulls(len(batch), k) for k in kinds[5:]]]
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
    chunks = [counts[i : min(i + _CHUNK, n_same)] for i in range(0, n_same, _CHUNK)]
    rows = [(i, c.tobytes(), None) for i, c in enumerate(chunks) if c.any()]
    other = n_same + np.flatnonzero(counts[n_same:])
    if len(other):
        rows.append((None, None, [{"link": i, "n": n} for i, n in zip(other.tolist(), counts[other].tolist())]))
    if rows:
        columns = [*[pa.nulls(len(rows), k) for k in kinds[:5]], *[pa.array(c, k) for c, k in zip(zip(*rows), kinds[5:])]]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
            totals[chunk] = totals.get(chunk, 0) + np.frombuffer(counts, np.int64)
    if totals:
        columns = [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["chunk", "counts"])


def _rate(batches: Iterator[pa.RecordBatch], counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [np.frombuffer(own.as_buffer(), np.int32) for own in batch.column("links")]
        rated = [[len(own) for own in links], [int(best[own].sum()) for own in links], [int(counts[own].sum()) for own in links]]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("doc_id", "n_a", "n_b", "groups_sha256")], *[pa.array(c, pa.int64()) for c in rated]],
            names=["doc_id", "n_a", "n_b", "groups_sha256", "n_links", "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, tokenizer_path: str, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level tokenizer with a SentencePiece model over column ``text`` of ``docs``.

    Returns two tables. The first has a row for each row of ``docs``: ``doc_id``, both numbers of
    tokens (``n_a``, ``n_b``), ``n_links`` (also the number of groups), ``n_best`` (links that are
    the corpus-wide commonest of their second id, ties included), ``count_sum`` (corpus-wide counts
    of its links, added up) and ``groups_sha256``, a digest of the groups. The second table has the
    links found: ``a_id``, ``b_id``, ``n``.

    Texts that are missing, empty, or not spelled by both tokenizers have no tokens. Repeated rows
    count each time; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    with open(model_path, "rb") as file:
        model = file.read()
    aligned = stored(map_batches(docs.select("doc_id", "text"), lambda b: _align_batches(b, tokenizer, model),
                                 f"{_ALIGNED}, {_COUNTS}"), "aligned_tokens")

    # Both tables of counts are bounded by the vocabularies, not by the corpus.
    links = Links(byte_level_spelling(tokenizer), piece_spelling(model))
    counts = np.zeros(len(links.first), np.int64)
    vectors = aligned.where("chunk IS NOT NULL").select("chunk", "counts").repartition("chunk")
    for row in map_batches(vectors, lambda b: _add_vectors(b), "chunk int, counts binary").collect():
        own = np.frombuffer(row["counts"], np.int64)
        counts[row["chunk"] * _CHUNK :][: len(own)] = own
    pairs = aligned.where("pairs IS NOT NULL").select(F.inline("pairs")).groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    counts[pairs["link"].to_numpy()] = pairs["n"].to_numpy()
    highest = np.zeros(links.second.max() + 1, np.int64)
    np.maximum.at(highest, links.second, counts)
    best = (counts > 0) & (counts == highest[links.second])

    rated = map_batches(aligned.where("links IS NOT NULL").select("doc_id", "n_a", "n_b", "groups_sha256", "links"),
                        lambda b: _rate(b, counts, best),
                        "doc_id long, n_a long, n_b long, groups_sha256 string, n_links long, n_best long, count_sum long")
    used = np.flatnonzero(counts)
    found = spark.createDataFrame(pa.table({"a_id": links.first[used], "b_id": links.second[used], "n": counts[used]}))
    return rated, found


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens align between the byte-level and the piece vocabulary."""
    rated, _ = align_tokenizers(
        documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return rated.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
