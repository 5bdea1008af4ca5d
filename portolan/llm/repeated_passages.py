"""Removal of passages of 50 words that an earlier document already has.

Stretches of text that may be repeated meet in shards (see ``repeats``). A shard reads each different
stretch once, in the order of the documents, and confirms which passages recur. Neighbouring passages
that first occur in the same document join into one phrase. The phrases are compiled into an
Aho-Corasick automaton over word numbers, and every stretch is streamed through it: the automaton
locates all occurrences in one pass, however many phrases there are, and each phrase knows its first
document.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.repeats import Stretch, Unit, covered, repeated_ranges
from portolan.llm.tables import documents, map_batches, text_groups

WINDOW = 50
PASSAGES = Unit(words=True, window=WINDOW, anchor=8, within=False)


def locate_passages(groups: list[list[Stretch]]) -> list[tuple[Stretch, int, int]]:
    """Windows that also start in a document of smaller id, as runs in their stretch."""
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    numbers: dict[bytes, int] = {}
    texts: list[tuple[tuple[int, ...], list[Stretch]]] = []
    for group in groups:
        if group[0].doc_id == group[-1].doc_id:
            continue
        copies: dict[bytes, list[Stretch]] = {}
        for stretch in group:
            copies.setdefault(stretch.text, []).append(stretch)
        first: dict[bytes, int] = {}
        for text, own in copies.items():
            words = tuple([numbers.setdefault(w, len(numbers)) for w in text.split()])
            data, start = array("I", words).tobytes(), 0
            firsts = [first.setdefault(data[4 * i : 4 * (i + WINDOW)], own[0].doc_id) for i in range(own[0].windows)]
            for end in range(1, len(firsts) + 1):
                if end == len(firsts) or firsts[end] != firsts[start]:
                    if firsts[start] < own[-1].doc_id:
                        automaton.add_word(words[start : end - 1 + WINDOW], (end - start, firsts[start]))
                    start = end
            texts.append((words, own))
    if not len(automaton):
        return []
    automaton.make_automaton()
    found = []
    for words, own in texts:
        runs = [(last - WINDOW + 2 - n, last - WINDOW + 1, doc_id) for last, (n, doc_id) in automaton.iter(words)]
        found += [(stretch, start, end) for stretch in own for start, end, doc_id in runs if doc_id < stretch.doc_id]
    return found


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_groups(batches):
        rows = []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            words = (text or "").encode("utf-8", "replace").split()
            gone = covered(ranges, len(words))
            rows.append((len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode()))
        n_words, n_removed, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string()),
        ], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (words joined by one space) for each row.

    A word goes if one of the 50-word windows over it also starts in a document of smaller id.
    Repetition inside one document, or between rows of one id, removes nothing. Documents without id
    count as the last ones. A missing text has no words.
    """
    return map_batches(repeated_ranges(docs, PASSAGES, locate_passages), lambda b: _remove(b),
                       "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeated passages, and a digest of what is kept."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
