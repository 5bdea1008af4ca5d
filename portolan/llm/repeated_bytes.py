"""Removal of strings of 100 bytes that occur earlier in the corpus, with suffix arrays.

Stretches of text that may be repeated meet in shards (see ``repeats``). Each block of a shard gets
a suffix array by prefix doubling after Larsson and Sadakane: suffixes are sorted by eight bytes,
then groups that are still equal are sorted by the ranks 8, 16, 32 ... bytes on, while settled
suffixes are left alone. Common prefixes of neighbours follow from Kasai's rule (one position on,
at most one byte is lost), computed for many places of the text side by side. Suffixes that share
100 bytes are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.repeats import Stretch, Unit, covered, repeated_ranges
from portolan.llm.tables import documents, map_batches, text_groups

WINDOW = 100
STRINGS = Unit(words=False, window=WINDOW, anchor=44, within=True)
_END = b"\xff"  # occurs in no UTF-8 text
_PAD = 136
_LANE = 512


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    out = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        out |= data[i : len(data) - 7 + i].astype(np.uint64) << np.uint64(56 - 8 * i)
    return out


def suffix_array(keys: np.ndarray) -> np.ndarray:
    """Order of all suffixes; ``keys`` from ``eight_bytes``."""
    n = len(keys)
    order = np.argsort(keys)
    new = np.concatenate(([True], keys[order[1:]] != keys[order[:-1]]))
    ranks, done = np.zeros(n + 1, np.int64), 8
    place = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks[order] = place + 1
    open_places = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_places):
        own = order[open_places]
        # Past the end of the text the shorter suffix comes first.
        after = np.where(own + done < n, ranks[np.minimum(own + done, n)], n - own - done)
        pair = ranks[own] * (4 * n) + after + 2 * n
        sort = np.argsort(pair)
        own, pair = own[sort], pair[sort]
        order[open_places] = own
        new = np.concatenate(([True], pair[1:] != pair[:-1]))
        ranks[own] = open_places[np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))] + 1
        open_places = open_places[~(new & np.append(new[1:], True))]
        done *= 2
    return order


def common_prefixes(keys: np.ndarray, order: np.ndarray, most: int = WINDOW) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, up to ``most`` or a few more."""
    n = len(order)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    out, shared = np.zeros(n, np.int64), np.zeros(-(-n // _LANE), np.int64)
    starts = np.arange(0, n, _LANE)
    for step in range(min(_LANE, n)):
        lanes = np.arange(len(starts) if starts[-1] + step < n else len(starts) - 1)
        at = starts[lanes] + step
        shared[lanes] = np.maximum(shared[lanes] - 1, 0)
        shared[lanes[before[at] < 0]] = 0
        lanes = lanes[(before[at] >= 0)]
        while len(lanes):
            at = starts[lanes] + step
            mine, other = at + shared[lanes], before[at] + shared[lanes]
            inside = (mine < n) & (other < n)
            lanes, mine, other = lanes[inside], mine[inside], other[inside]
            differ = keys[mine] ^ keys[other]
            equal = np.full(len(lanes), 8)
            for byte in range(8):
                equal -= differ >= np.uint64(1 << 8 * byte)
            shared[lanes] += equal
            lanes = lanes[(equal == 8) & (shared[lanes] < most)]
        own = starts[starts + step < n] + step
        out[own] = shared[: len(own)]
    return out


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edge = np.diff(np.concatenate(([False], flags, [False])).astype(np.int8))
    return list(zip(np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) - 1).tolist()))


def _repeats_itself(stretch: Stretch) -> bool:
    """Whether two windows of a stretch can be equal: what all its windows share must then occur
    once more."""
    shared = stretch.text[stretch.windows - 1 : WINDOW]
    return stretch.text.find(shared, stretch.windows) >= 0


def locate_strings(groups: list[list[Stretch]]) -> list[tuple[Stretch, int, int]]:
    """Windows whose bytes also start earlier, as runs in their stretch."""
    found, different = [], []
    for group in groups:
        texts: set[bytes] = set()
        own = []
        for stretch in group:
            if stretch.text in texts:
                found.append((stretch, 0, stretch.windows - 1))
            else:
                texts.add(stretch.text)
                own.append(stretch)
        if len(own) > 1 or own and _repeats_itself(own[0]):
            different += own
    if not different:
        return found
    data = np.frombuffer(_END.join([s.text for s in different]) + _END * _PAD, np.uint8)
    keys = eight_bytes(data)
    order = suffix_array(keys)
    new = common_prefixes(keys, order)[order] < WINDOW
    new[0] = True
    earliest = np.minimum.reduceat(order, np.flatnonzero(new))
    repeated = np.zeros(len(data), bool)
    repeated[order] = order != earliest[np.cumsum(new) - 1]
    starts = np.cumsum([0, *(len(s.text) + 1 for s in different[:-1])]).tolist()
    for start, stretch in zip(starts, different):
        found += [(stretch, a, b) for a, b in _runs(repeated[start : start + stretch.windows])]
    return found


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_groups(batches):
        rows = []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            data = (text or "").encode("utf-8", "replace")
            if ranges:
                gone = covered(ranges, len(data))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), len(data) - len(kept), len(_runs(gone)), kept))
            else:
                rows.append((len(data), 0, 0, data))
        n_bytes, n_removed, n_spans, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary()),
        ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (longest removed runs) and ``kept`` (the remaining
    bytes, which may cut a character) for each row.

    A byte goes if it lies in a string of 100 bytes that also starts in a document of smaller id or
    earlier in its own. Rows of one id count as one document, rows without id as the last one. A
    missing text has no bytes.
    """
    return map_batches(repeated_ranges(docs, STRINGS, locate_strings), lambda b: _remove(b),
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document as repeated strings, and a digest of what is kept."""
    return remove_repeated_strings(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
