"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

A text is cut before each run of spaces; no piece of the vocabulary joins a word to a later
space, so the parts are independent. The distinct new parts of a batch become one flat array
of symbols. In every round each part finds its lowest-ranked pair (a segmented minimum) and all
parts merge at once, then the array is compacted and finished parts leave it.

Texts are handled whole. A missing text counts as empty; an empty text has no pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.llm.tables import documents, map_batches, text_groups, tokenizer_file

_SPACE = "▁"
_NEVER = np.iinfo(np.int32).max
_PARTS = re.compile(r" *[^ ]+| +")
# Parts of texts that a worker remembers before it starts anew, and those that it merges together.
_REMEMBERED, _TOGETHER = 200_000, 20_000


class PieceCodec:
    """Encoder and decoder for one BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [
            i for i in range(size)
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
        ]
        if any(_SPACE in pieces[i].lstrip(_SPACE) for i in plain):
            raise ValueError("the vocabulary has pieces with a space inside or at their end")
        if library.normalize("ﬁ a  ") != f"{_SPACE}ﬁ{_SPACE}a{_SPACE * 2}":
            raise ValueError("the model normalises texts, which this codec does not")

        # Symbols: the plain pieces by id, then characters that occur only inside pieces.
        symbol = {pieces[i]: i for i in plain}
        for char in {c for i in plain for c in pieces[i]}:
            symbol.setdefault(char, len(symbol) + size)
        self._count = max(symbol.values()) + 2
        self._unknown = self._count - 1

        score = {i: library.get_score(i) for i in plain}
        rank_of = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs: dict[int, int] = {}
        for i in plain:
            for cut in range(1, len(pieces[i])):
                left, right = symbol.get(pieces[i][:cut]), symbol.get(pieces[i][cut:])
                if left is not None and right is not None:
                    pairs[left * self._count + right] = i
        keys = np.array(sorted(pairs), np.int64)
        merged = np.array([pairs[k] for k in keys.tolist()], np.int64)
        self._keys, self._merged = np.append(keys, np.int64(1) << 62), np.append(merged, 0)
        self._ranks = np.append([rank_of[score[i]] for i in merged.tolist()], _NEVER).astype(np.int32)

        # All equal pairs of a part may merge at once unless the new symbol could take part in
        # a merge that comes before, or level with, the remaining ones.
        soonest = np.full(self._count, _NEVER, np.int32)
        for side in (keys // self._count, keys % self._count):
            np.minimum.at(soonest, side, self._ranks[:-1])
        self._at_once = soonest[self._merged] > self._ranks

        self._chars = np.full(0x110000, self._unknown, np.int32)
        for text, i in symbol.items():
            if len(text) == 1:
                self._chars[ord(text)] = i
        self._bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._spelling = [
            bytes([self._bytes.index(i)]) if library.is_byte(i)
            else b"" if library.is_control(i) else p.replace(_SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self._seen: dict[str, bytes] = {}  # ids of a part, as 32-bit integers
        self._respelled: dict[str, str] = {}  # parts that decode to another text
        # The longest piece of spaces ends a run's merges, so long runs are cut into such pieces.
        run = max((p for p in symbol if not p.strip(_SPACE)), key=len)
        self._run = (len(run), symbol[run])
        if any(self._merge([" " * (len(run) + k)])[0][0] != symbol[run] for k in range(len(run))):
            self._run = (0, 0)

    def _merge(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all parts in a row and where each part's end, in merge rounds over all
        parts together."""
        lengths = np.array([len(p) for p in parts], np.int64)
        points = np.frombuffer("".join(parts).replace(" ", _SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, part = self._chars[points].astype(np.int64), np.repeat(np.arange(len(parts)), lengths)
        origin, done = np.arange(len(points)), []
        while len(symbols):
            pair = symbols[:-1] * self._count + symbols[1:]
            pair[part[:-1] != part[1:]] = -1
            at = np.searchsorted(self._keys, pair)
            found = self._keys[at] == pair
            rank = np.append(np.where(found, self._ranks[at], _NEVER), np.int32(_NEVER))
            at = np.append(at, 0)

            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            sizes = np.diff(np.append(starts, len(part)))
            least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            active = least < _NEVER
            if not active.all():
                done.append((origin[~active], symbols[~active], part[~active]))
            hit = active & (rank == least)
            # Of the merges found, keep the first of each part, and the others where they are
            # independent; of overlapping ones (a a a) every second.
            where = np.flatnonzero(hit)
            first = np.concatenate(([True], part[where[1:]] != part[where[:-1]]))[: len(where)]
            new_run = np.concatenate(([True], np.diff(where) > 1))[: len(where)] | first
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(where)), 0))
            alternate = (np.arange(len(where)) - run_start) % 2 == 0
            where = where[first | (self._at_once[at[where]] & alternate)]
            symbols[where] = self._merged[at[where]]
            active[where + 1] = False
            symbols, part, origin = symbols[active], part[active], origin[active]
        origin, symbols, part = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(origin)
        symbols, part = symbols[order], part[order]
        strange = symbols >= len(self._spelling)
        if strange.any():  # characters without a piece are spelled in bytes
            chars = [chr(c).encode("utf-8", "replace") for c in points[np.sort(origin)[strange]].tolist()]
            spelled = np.ones(len(symbols), np.int64)
            spelled[strange] = [len(c) for c in chars]
            part, symbols = np.repeat(part, spelled), np.repeat(symbols, spelled)
            symbols[np.repeat(strange, spelled)] = [self._bytes[b] for c in chars for b in c]
        return symbols.astype(np.int32), np.cumsum(np.bincount(part, minlength=len(parts)))

    def _learn(self, cut: list[str]) -> None:
        size, piece = self._run
        if size and any(p.startswith(" " * 3 * size) for p in cut):
            extra = [max(0, (len(p) - len(p.lstrip(" "))) // size - 2) for p in cut]
        else:
            extra = [0] * len(cut)
        ids, ends = self._merge([p[n * size :] if n else p for p, n in zip(cut, extra)])
        data, start = ids.tobytes(), 0
        for text, n, end in zip(cut, extra, (4 * ends).tolist()):
            self._seen[text] = n * np.int32(piece).tobytes() + data[start:end] if n else data[start:end]
            start = end
        if self._spell(ids) != "".join([p[n * size :] if n else p for p, n in zip(cut, extra)]):
            for text in cut:
                spelled = self._spell(np.frombuffer(self._seen[text], np.int32))
                if spelled != text:
                    self._respelled[text] = spelled

    def _spell(self, ids: np.ndarray) -> str:
        return b"".join([self._spelling[i] for i in ids.tolist()]).decode("utf-8", "replace")

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, str]]:
        """Piece ids of each text, and the text that these ids decode to."""
        cut = []
        for text in texts:
            text = text.replace(_SPACE, " ")
            if not text:
                cut.append([])
            elif "  " in text or text[0] == " " or text[-1] == " ":
                cut.append(_PARTS.findall(f" {text}"))
            else:
                cut.append([f" {part}" for part in text.split(" ")])
        out = []
        if len(self._seen) > _REMEMBERED:
            self._seen.clear()
            self._respelled.clear()
        new = list({p for parts in cut for p in parts}.difference(self._seen))
        for start in range(0, len(new), _TOGETHER):
            self._learn(new[start : start + _TOGETHER])
        for parts in cut:
            ids = np.frombuffer(b"".join([self._seen[p] for p in parts]), np.int32)
            if self._respelled:
                parts = [self._respelled.get(p, p) for p in parts]
            out.append((ids, "".join(parts)[1:]))
        return out


_codecs: dict[bytes, PieceCodec] = {}  # one for each model, kept while a worker lives


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    if model not in _codecs:
        _codecs[model] = PieceCodec(model)
    codec = _codecs[model]
    for batch in text_groups(batches, 1_000_000):
        found = codec.encode([t or "" for t in batch.column("text").to_pylist()])
        offsets = np.cumsum([0, *(len(ids) for ids, _ in found)])
        pieces = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(np.concatenate([ids for ids, _ in found]), pa.int32())
        )
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pieces, pa.array([text for _, text in found], pa.string())],
            names=[*batch.schema.names, "pieces", "decoded"],
        )


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with columns ``pieces`` (ids, array<int>) and ``decoded`` (their text).

    Encodes column ``text`` without begin or end ids. Existing columns of these two names are
    replaced; all others, and repeated rows, stay as they are.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.drop("pieces", "decoded")
    schema = T.StructType(docs.schema.fields + [
        T.StructField("pieces", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded", T.StringType()),
    ])

    return map_batches(docs, lambda batches: _encode_batches(batches, model), schema)


def piece_digest_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: number of pieces, digest of the ids and digest of the decoded text, to
    compare tokenisations of a corpus without storing them."""
    encoded = encode_pieces(documents(spark, data_dir), model_path or tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
