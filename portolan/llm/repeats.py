"""Repeated passages: where a window of fixed length also occurs earlier in the corpus.

The search works for words and for bytes alike:

1. Every window chooses an anchor, the short run of smallest hash inside it (``hashing.anchors``).
   Equal windows choose equal anchors. A table of fixed size counts anchors over all documents.
2. Neighbouring windows with one anchor form a *stretch*. Stretches whose anchor may occur twice
   are sent, with their text, to the shard of their anchor. So equal windows always meet.
3. A shard reads its stretches anchor by anchor in the order of the documents and compares them
   exactly; how is up to the caller (``compare``).
4. Stretches of *common* anchors, which the table counted more than ``COMMON`` times, do not go to one
   shard. They are dealt by a 128-bit hash of their text, and Spark finds the first place of each by a
   partially aggregated minimum. Later copies are repeated as a whole. Only the windows of first copies
   are dealt once more, by their own hashes, in the same way.
5. The ranges found are gathered for each document and joined with its text.

So no task holds more than ``COMMON`` stretches of an anchor, however many documents share it. The
table only decides which way a window takes. With more anchors than it has places, more stretches
are sent or more windows hashed, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.hashing import RunHasher, anchors, byte_values, scramble, word_hashes, word_spans
from portolan.llm.tables import map_batches, stored, text_groups

_BITS, _CHUNK_BITS = 28, 22
_BLOCK = 4_000_000  # a shard compares anchors together until their texts have so many bytes
COMMON = 4_000
_SEEN = 1_000_000  # stretches that a task remembers before it starts anew
_LAST = (1 << 63) - 1  # place of documents without id: after all others


@dataclass(frozen=True)
class Unit:
    """What windows are made of: ``words`` or bytes, windows of ``window`` units and anchors of
    ``anchor`` units. ``within``: whether repetition inside one document counts."""

    words: bool
    window: int
    anchor: int
    within: bool

    def anchors(self, text: bytes) -> np.ndarray:
        """Hashes of the text's anchors at all their places."""
        data = np.frombuffer(text, np.uint8)
        return anchors(word_hashes(data)[0] if self.words else byte_values(data), self.window, self.anchor)[3]

    def stretches(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, first and last window, and the bytes from start to end, of each stretch."""
        data = np.frombuffer(text, np.uint8)
        if not self.words:
            hashes, first, last, _ = anchors(byte_values(data), self.window, self.anchor)
            return hashes, first, last, first, last + self.window
        values, starts, ends = word_hashes(data)
        hashes, first, last, _ = anchors(values, self.window, self.anchor)
        return hashes, first, last, starts[first], ends[last + self.window - 1]

    def hashers(self, text: bytes) -> tuple[RunHasher, RunHasher]:
        """Two independent hashers of the text's units."""
        data = np.frombuffer(text, np.uint8)
        values = byte_values(data), scramble(byte_values(data))
        if self.words:
            spans = word_spans(data)
            values = tuple(RunHasher(v).runs(*spans) for v in values)
        return tuple(RunHasher(v) for v in values)


@dataclass
class Stretch:
    doc_id: int
    row: int
    first: int
    windows: int
    text: bytes


def _places(hashes: np.ndarray) -> np.ndarray:
    """Table places of anchors. Anchors are smallest hashes, so their own leading bits are mostly zero
    and would crowd into a small part of the table."""
    return (scramble(hashes) >> np.uint64(64 - _BITS)).astype(np.uint32)


def _count(batches: Iterator[pa.RecordBatch], unit: Unit) -> Iterator[pa.RecordBatch]:
    """Table places of the anchors, by chunk."""
    for batch in text_groups(batches, 16_000_000):
        own = [unit.anchors((t or "").encode("utf-8", "replace")) for t in batch.column("text").to_pylist()]
        places = np.sort(_places(np.concatenate(own)))
        chunks = places >> np.uint32(_CHUNK_BITS)
        edges = np.searchsorted(chunks, np.arange((1 << _BITS - _CHUNK_BITS) + 1))
        rows = [i for i in range(len(edges) - 1) if edges[i] < edges[i + 1]]
        yield pa.RecordBatch.from_arrays([
            pa.array(rows, pa.int32()), pa.array([places[edges[i] : edges[i + 1]].tobytes() for i in rows], pa.binary()),
        ], names=["chunk", "places"])


def _repeated(batches: Iterator[pa.RecordBatch], common: int) -> Iterator[pa.RecordBatch]:
    """One bit for each place of a chunk, whether it was counted twice, and the places counted more than
    ``common`` times."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, places in zip(batch.column("chunk").to_pylist(), batch.column("places").to_pylist()):
            if chunk not in counts:
                counts[chunk] = np.zeros(1 << _CHUNK_BITS, np.uint16)
            own = np.frombuffer(places, np.uint32) & np.uint32((1 << _CHUNK_BITS) - 1)
            first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            sizes, own = np.diff(np.append(first, len(own))), own[first]
            counts[chunk][own] = np.minimum(counts[chunk][own] + sizes, common + 1)
    yield pa.RecordBatch.from_arrays([
        pa.array(list(counts), pa.int32()), pa.array([np.packbits(c > 1).tobytes() for c in counts.values()], pa.binary()),
        pa.array([np.flatnonzero(c > common) + (k << _CHUNK_BITS) for k, c in counts.items()], pa.list_(pa.int64())),
    ], names=["chunk", "bits", "common"])


def _send(batches: Iterator[pa.RecordBatch], unit: Unit, table: np.ndarray, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches whose anchor may occur twice and is not common."""
    for batch in text_groups(batches, 1_000_000):
        columns: list[list] = [[], [], [], [], [], []]
        for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("place", "row", "text"))):
            text = (text or "").encode("utf-8", "replace")
            hashes, first, last, start, end = unit.stretches(text)
            places = _places(hashes).astype(np.int64)
            keep = np.flatnonzero((table[places >> 3] >> (7 - (places & 7)) & 1).astype(bool) & ~np.isin(places, common))
            if len(keep):
                columns[0].append(hashes[keep].view(np.int64))
                columns[1].append(np.full(len(keep), doc_id))
                columns[2].append(np.full(len(keep), row))
                columns[3].append(first[keep])
                columns[4].append((last - first)[keep] + 1)
                columns[5] += [text[a:b] for a, b in zip(start[keep].tolist(), end[keep].tolist())]
        if columns[5]:
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.concatenate(c), pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
                names=["anchor", "place", "row", "first", "windows", "slice"],
            )


def _common_stretches(batches: Iterator[pa.RecordBatch], unit: Unit, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches with a common anchor, by the hashes of their text. The first copy in this task also has
    the hashes of its windows."""
    seen: set[tuple[int, int]] = set()
    for batch in text_groups(batches, 1_000_000):
        rows: list[tuple] = []
        for place, row, text in zip(*(batch.column(c).to_pylist() for c in ("place", "row", "text"))):
            text = (text or "").encode("utf-8", "replace")
            hashes, first, last, _, _ = unit.stretches(text)
            chosen = np.isin(_places(hashes).astype(np.int64), common)
            if not chosen.any():
                continue
            first, last = first[chosen], last[chosen]
            hashers = unit.hashers(text)
            one, two = (h.runs(first, last + unit.window).view(np.int64).tolist() for h in hashers)
            windows = np.stack([h.fixed(unit.window) for h in hashers], axis=1)
            for key, a, b in zip(zip(one, two), first.tolist(), last.tolist()):
                rows.append((*key, place, row, a, b - a + 1, None if key in seen else windows[a : b + 1].tobytes()))
                seen.add(key)
            if len(seen) > _SEEN:
                seen.clear()
        if rows:
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in list(zip(*rows))[:6]), pa.array([r[6] for r in rows], pa.binary())],
                names=["one", "two", "place", "row", "first", "windows", "hashes"])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of the given stretches."""
    for batch in batches:
        if not len(batch):
            continue
        counts = batch.column("windows").to_numpy()
        hashes = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.int64).reshape(-1, 2)
        place, row, first = (np.repeat(batch.column(c).to_numpy(), counts) for c in ("place", "row", "first"))
        start = first + np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(c)) for c in (hashes[:, 0], hashes[:, 1], place, row, start)], names=["one", "two", "place", "row", "first"])


def _common_ranges(rows: DataFrame, unit: Unit, common: np.ndarray) -> DataFrame:
    """Ranges of the repeated windows that have a common anchor."""
    own = F.struct("place", "first", "row") if unit.within else F.col("place")
    ranges = lambda end: F.array(F.struct(F.col("first").alias("start"), (F.col("first") + end).alias("end"))).alias("ranges")
    stretches = stored(map_batches(rows, lambda b: _common_stretches(b, unit, common), (
        "one long, two long, place long, row long, first long, windows long, hashes binary")), "common_stretches")
    firsts = stretches.groupBy("one", "two").agg(F.min(own).alias("earliest"), F.max("hashes").alias("hashes"))
    later = F.col("earliest") < own
    dealt = stored(stretches.drop("hashes").join(firsts, ["one", "two"]).select(
        "place", "row", "first", "windows", later.alias("later"), F.when(~later, F.col("hashes")).alias("hashes")), "common_copies")
    windows = stored(map_batches(dealt.where("NOT later"), _split, "one long, two long, place long, row long, first long"), "common_windows")
    firsts = windows.groupBy("one", "two").agg(F.min(own).alias("earliest"))
    again = windows.join(firsts, ["one", "two"]).where(later).select("place", "row", ranges(F.lit(unit.window)))
    return again.union(dealt.where("later").select("place", "row", ranges(F.col("windows") - 1 + unit.window)))


# Compares the stretches of some anchors, given as lists in document order. Returns (stretch, first
# repeated window, last one).
Compare = Callable[[list[list[Stretch]]], list[tuple[Stretch, int, int]]]


def _shard(batches: Iterator[pa.RecordBatch], unit: Unit, compare: Compare) -> Iterator[pa.RecordBatch]:
    def done(groups: list[list[Stretch]]) -> pa.RecordBatch:
        found = compare(groups)
        return pa.RecordBatch.from_arrays([
            pa.array([s.doc_id for s, _, _ in found], pa.int64()), pa.array([s.row for s, _, _ in found], pa.int64()),
            pa.array([s.first + a for s, a, _ in found], pa.int64()),
            pa.array([s.first + b + unit.window for s, _, b in found], pa.int64()),
        ], names=["place", "row", "start", "end"])

    groups, size, anchor, before = [], 0, None, None
    for batch in batches:
        for own, *values in zip(*(batch.column(c).to_pylist() for c in ("anchor", "place", "row", "first", "windows", "slice"))):
            if own != anchor:
                if size > _BLOCK:
                    yield done(groups)
                    groups, size = [], 0
                groups.append([])
                anchor, before = own, None
            stretch = Stretch(*values)
            if before == (stretch.doc_id, stretch.row, stretch.first):
                continue  # the same row of a table that repeats it
            before = stretch.doc_id, stretch.row, stretch.first
            groups[-1].append(stretch)
            size += len(stretch.text)
    yield done(groups)


def repeated_ranges(docs: DataFrame, unit: Unit, compare: Compare, common: int = COMMON) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``ranges``: the units covered by repeated windows, as an
    array of (start, end), or NULL where there are none."""
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("place"), F.xxhash64("doc_id", "text").alias("row"))
    counted = map_batches(rows.select("text"), lambda b: _count(b, unit), "chunk int, places binary")
    bits = map_batches(counted.repartition("chunk"), lambda b: _repeated(b, common), "chunk int, bits binary, common array<long>").collect()
    table = np.zeros((1 << _BITS - _CHUNK_BITS, (1 << _CHUNK_BITS) // 8), np.uint8)
    for row in bits:  # 32 MB, whatever the corpus holds
        table[row["chunk"]] |= np.frombuffer(row["bits"], np.uint8)
    often = np.array(sorted(place for row in bits for place in row["common"]), np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((table.ravel(), often))
    sent = map_batches(rows.select("place", "row", "text"), lambda b: _send(b, unit, *shared.value),
                       "anchor long, place long, row long, first long, windows long, slice binary")
    ordered = sent.repartition("anchor").sortWithinPartitions("anchor", "place", "first", "row")
    found = map_batches(ordered, lambda b: _shard(b, unit, compare), "place long, row long, start long, end long")
    found = found.select("place", "row", F.array(F.struct("start", "end")).alias("ranges"))
    if len(often):
        found = found.union(_common_ranges(rows.select("place", "row", "text"), unit, often))
    found = stored(found, "repeated_ranges")
    ranges = found.groupBy("place", "row").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    return rows.join(ranges, ["place", "row"], "left").select("doc_id", "text", "ranges")


def covered(ranges: list[dict] | None, size: int) -> np.ndarray:
    """Whether each of ``size`` units lies in one of the ranges."""
    edges = np.zeros(size + 1, np.int64)
    for r in ranges or ():
        edges[r["start"]] += 1
        edges[r["end"]] -= 1
    return np.cumsum(edges[:size]) > 0
