"""Token ids in framed binary files, with an offset index beside each file.

A file holds records in ascending order of document id, and files follow each other in the
same order. One record is

    length of the body   8 bytes, little-endian, unsigned
    checksum of these    4 bytes
    body                 document id (8 bytes, signed), 1 if it is missing (1 byte), token ids
                         (2 bytes each, or 4 for vocabularies over 65,536 entries)
    checksum of the body 4 bytes

Checksums are CRC-32, rotated right by 15 bits plus a constant, so that a record whose body
holds checksums itself is still checked well. ``<file>.index`` lists the position of each
record as 8-byte integers: a reader can visit records in any order.

Files are written under a temporary name and then renamed, so a repeated task replaces its
file by an equal one.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.tables import documents, map_batches, stored, text_groups, tokenizer_file
from portolan.sources import run_dir

_LENGTH, _CHECK, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<q?")
# Words that a worker remembers before it starts anew.
_REMEMBERED = 600_000
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-/:-@\[-`{-~"
_PLAIN = re.compile(f"([{_LETTERS}]*)([{_MARKS}]*)")
_BUFFER = 8 << 20


def checksum(data: bytes) -> int:
    """Masked CRC-32 of ``data``."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    length = _LENGTH.pack(len(body))
    return b"".join((length, _CHECK.pack(checksum(length)), body, _CHECK.pack(checksum(body))))


def records(file) -> Iterator[bytes]:
    """Bodies of the records of an open file from its current position on."""
    while length := file.read(_LENGTH.size):
        if len(length) < _LENGTH.size or _CHECK.unpack(file.read(_CHECK.size))[0] != checksum(length):
            raise ValueError("damaged record length")
        body = file.read(_LENGTH.unpack(length)[0])
        if _CHECK.unpack(file.read(_CHECK.size))[0] != checksum(body):
            raise ValueError("damaged record body")
        yield body


def located(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_at(path: str, numbers: list[int]) -> list[bytes]:
    """Bodies of the records with these positions in a file, in the order asked for."""
    system, name = located(path)
    with system.open_input_stream(f"{name}.index") as file:
        offsets = np.frombuffer(file.read(), "<i8")
    out = []
    with system.open_input_file(name) as file:
        for number in numbers:
            file.seek(int(offsets[number]))
            out.append(next(records(file)))
    return out


class WordEncoder:
    """Encodes texts with a tokenizer that treats words independently, each distinct word once."""

    def __init__(self, tokenizer: str, end_id: int):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(tokenizer)
        self.dtype = np.dtype("<u2" if max(self._library.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()
        self._seen: dict[str, bytes] = {"": b""}
        self._letters = self._plain_letters()

    def _plain_letters(self) -> dict[int, str]:
        """What the model sees of each common letter, if it takes words letter by letter and marks behind
        them stand alone. The steps before the model cost more than the model itself."""
        library = self._library
        if library.normalizer is None or any(_PLAIN.fullmatch(t.content) for t in library.get_added_tokens_decoder().values()):
            return {}
        cut = lambda text: [part for part, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))]
        letters, marks = (re.findall(f"[{chars}]", "".join(map(chr, range(256)))) for chars in (_LETTERS, _MARKS))
        seen = {ord(letter): "".join(cut(letter)) for letter in letters}
        word = "".join(letters)
        plain = all(cut(word + mark * n) == [word.translate(seen), mark * n] for mark in marks for n in (1, 2))
        return seen if plain else {}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words. Plain ones go to the tokenizer's model at once."""
        plain, others = [], set()
        for word in words:
            letters, marks = found.groups() if self._letters and (found := _PLAIN.fullmatch(word)) else ("", "")
            if letters:
                plain.append((word, letters, marks))
                if marks not in self._seen:
                    others.add(marks)
            else:
                others.add(word)
        others = list(others)
        for word, found in zip(others, self._library.encode_batch_fast(others, add_special_tokens=False)):
            self._seen[word] = np.array(found.ids, self.dtype).tobytes()
        tokenize = self._library.model.tokenize
        for word, letters, marks in plain:
            if letters not in self._seen:
                ids = [token.id for token in tokenize(letters.translate(self._letters))]
                self._seen[letters] = np.array(ids, self.dtype).tobytes()
            if marks:
                self._seen[word] = self._seen[letters] + self._seen[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._seen) > _REMEMBERED:
            self._seen = {"": b""}
        self._learn(set().union(*cut).difference(self._seen))
        return [b"".join(map(self._seen.__getitem__, words)) + self._end for words in cut]


_encoders: dict[tuple[str, int], WordEncoder] = {}


def _write_part(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, folder: str) -> Iterator[pa.RecordBatch]:
    """Write one partition's records and describe the file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if (tokenizer, end_id) not in _encoders:
        _encoders[tokenizer, end_id] = WordEncoder(tokenizer, end_id)
    encoder = _encoders[tokenizer, end_id]
    part = TaskContext.get().partitionId()
    system, base = located(folder)
    system.create_dir(base, recursive=True)
    name = f"{base}/part-{part:06d}.records"
    attempt = f"{base}/.{uuid.uuid4().hex}"
    offsets, at, n_ids = [], 0, 0
    with system.open_output_stream(attempt, buffer_size=_BUFFER) as file:
        for batch in text_groups(batches, 2_000_000):
            encoded = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                record = frame(_HEAD.pack(doc_id or 0, doc_id is None) + ids)
                file.write(record)
                offsets.append(at)
                at += len(record)
                n_ids += len(ids) // encoder.dtype.itemsize
    if not offsets:
        system.delete_file(attempt)
        return
    with system.open_output_stream(f"{attempt}.index") as file:
        file.write(np.array(offsets, "<i8").tobytes())
    system.move(f"{attempt}.index", f"{name}.index")
    system.move(attempt, name)
    yield pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int32()), "path": [f"{folder}/part-{part:06d}.records"],
        "n_records": [len(offsets)], "n_ids": [n_ids], "id_bytes": pa.array([encoder.dtype.itemsize], pa.int32()),
    })


def write_token_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode column ``text`` of ``docs``, append ``end_id`` to each, and write the records below
    ``folder`` in ascending order of ``doc_id``.

    The tokenizer must drop white space and split texts there. A missing text has the end id
    alone. Missing ids come first; rows of equal id follow each other by text. Other columns are
    ignored. Returns the written files: number, path, records and ids in each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    if not {"Split"} & {p["type"] for p in json.loads(tokenizer)["pre_tokenizer"].get("pretokenizers", [])}:
        raise ValueError("the tokenizer does not split texts into words")

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(
        map_batches(
            ordered,
            lambda batches: _write_part(batches, tokenizer, end_id, folder),
            "part int, path string, n_records long, n_ids long, id_bytes int",
        ),
        "token_record_files",
    )


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            system, name = located(row["path"])
            start, rows, size = row["before"], [], 0
            with system.open_input_stream(name, buffer_size=_BUFFER) as file:
                for body in records(file):
                    doc_id, missing = _HEAD.unpack_from(body)
                    ids = np.frombuffer(body, f"<u{row['id_bytes']}", offset=_HEAD.size)
                    rows.append((None if missing else doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start += len(ids)
                    size += len(ids)
                    if size > 1_000_000:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)


def read_token_records(files: DataFrame) -> DataFrame:
    """Records of ``files`` as rows: ``doc_id``, ``start`` (ids in all records before it),
    ``n_tokens`` and ``ids`` (32-bit little-endian integers in one binary value)."""

    # One row for each file here: the running total is over a small table.
    before = F.coalesce(
        F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    listed = files.select("path", "id_bytes", before.alias("before"))
    return map_batches(
        listed.repartition(max(1, files.count())),
        lambda batches: _read_parts(batches),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], names=list(kinds)
    )


def token_record_report(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token records, read the files back and list what they hold: each
    document's place in the stream of ids, its length and the checksum of its ids."""
    files = write_token_records(
        documents(spark, data_dir), tokenizer_path or tokenizer_file("word_bpe_49k.json"),
        run_dir(spark, "token_records"),
    )
    return read_token_records(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
