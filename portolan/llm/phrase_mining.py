"""Collocations: phrases of two to four words that occur together more often than apart.

1. Texts are read once, in blocks. Each block has its own word numbers; words that are frequent enough
   over all blocks get common ids by a join, and rarer ones, which no frequent phrase holds, only leave
   a gap. A block is passed on in parts, so that rows stay small. Ids differ between languages, so
   phrases of different languages never meet.
2. Phrases of each length are counted in *counting quotient filters*. The packed ids of a phrase are
   permuted by an invertible function that spreads them evenly; the leading bits choose a shard and a
   slot in it (the quotient, stored in two bits), and the remaining bits are stored in full. Nothing is
   lost: counts are exact and the phrase can be read back. A task merges the filters of its blocks,
   then those of each shard are merged over all tasks by their sort order.
3. Phrases of the next length are counted only where both phrases of the current length inside may be
   frequent, by a bit table of fixed size. A bit set by chance costs some counting, never a result.
4. Scores and the removal of phrases inside longer ones are joins over the frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.hashing import scramble
from portolan.llm.tables import map_batches, stored, text_groups
from portolan.sources import load

LONGEST, LEAST, TOP = 4, 30, 2_000
_BLOCK = 8_000_000  # bytes of text with common word numbers
_PART = 1_000_000  # bytes of text that are cut into words at once
_SLICE = 200_000  # words whose phrases are found at once
_HELD = 1_000_000  # phrases that a task holds before it passes on its filters
_MARKS = 26  # bits of a place in the table of frequent phrases
_ROUND_KEYS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_KIND = np.zeros(256, np.uint8)  # 0: part of a word, 1: space, 2: ends a piece
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2

Counted = tuple[np.ndarray, np.ndarray, np.ndarray]  # both halves of permuted phrases, and their counts


# Texts to word ids


def _numbered(batch: pa.RecordBatch, n_langs: int) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray] | None:
    """Texts as numbers of their words from 1 with 0 between pieces, and these words, their languages and counts."""
    texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
    data = np.frombuffer(b"\n".join([*texts, b""]).translate(_LOWER), np.uint8)
    kind = _KIND[data]
    edge = np.diff((kind == 0).view(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return None
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kind == 0])).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    own, number, counts = np.unique(
        words.indices.to_numpy().astype(np.int64) * n_langs + batch.column("lang").to_numpy()[text], return_inverse=True, return_counts=True)
    gap = np.diff(piece, prepend=piece[0]) > 0
    ids = np.zeros(len(starts) + gap.sum(), np.int32)
    ids[np.arange(len(starts)) + np.cumsum(gap)] = number + 1
    return ids, words.dictionary.take(pa.array(own // n_langs)), own % n_langs, counts


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for the parts of each block: texts as word numbers from 1 with 0 between pieces. The first
    row of a block also lists the words of all its parts."""
    block = TaskContext.get().partitionId() << 32
    for batch in text_groups(batches, _BLOCK):
        langs = batch.column("lang").dictionary_encode()
        batch = pa.RecordBatch.from_arrays([langs.indices, batch.column("text")], names=["lang", "text"])
        parts = [part for own in text_groups(iter([batch]), _PART) if (part := _numbered(own, len(langs.dictionary)))]
        if not parts:
            continue
        texts, words, lang, counts = zip(*parts)
        edges = np.cumsum([0, *map(len, words)])
        words = pa.concat_arrays(words).dictionary_encode()
        own, number = np.unique(words.indices.to_numpy().astype(np.int64) * len(langs.dictionary) + np.concatenate(lang), return_inverse=True)
        total = np.zeros(len(own), np.int64)
        np.add.at(total, number, np.concatenate(counts))
        listed = pa.StructArray.from_arrays(
            [langs.dictionary.take(pa.array(own % len(langs.dictionary))), words.dictionary.take(pa.array(own // len(langs.dictionary))), pa.array(total)],
            names=["lang", "word", "n"])
        for i, ids in enumerate(texts):
            common = np.concatenate(([0], number[edges[i] : edges[i + 1]] + 1)).astype(np.int32)
            listed = listed[:0] if i else listed
            yield pa.RecordBatch.from_arrays([
                pa.array([block], pa.int64()), pa.array([common[ids].tobytes()]),
                pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed),
            ], names=["block", "ids", "words"])
        block += 1


def _renumber(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Common ids in place of a block's own numbers, without phrases that can't be frequent."""
    numbers, out = known.column("number").to_numpy(), []
    table = np.zeros(1 + max((np.frombuffer(ids.as_buffer(), np.int32).max() for ids in texts.column("ids")), default=0), np.uint32)
    table[numbers + 1] = known.column("id").to_numpy()
    for ids in texts.column("ids"):
        ids = table[np.frombuffer(ids.as_buffer(), np.int32)]
        out.append(ids[(ids != 0) | np.append(ids[1:] != 0, False)].tobytes())
    return pa.table({"ids": pa.array(out, pa.binary())})


# Counting quotient filters


def permute(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread pairs of ``bits``-bit numbers evenly over all such pairs, each to a place of its own."""
    mask = np.uint64((1 << bits) - 1)
    for key in _ROUND_KEYS:
        left, right = right, left ^ (scramble(right + key) & mask)
    return left, right


def restore(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that ``permute`` led to these."""
    mask = np.uint64((1 << bits) - 1)
    for key in _ROUND_KEYS[::-1]:
        left, right = right ^ (scramble(left + key) & mask), left
    return left, right


def merge(filters: list[Counted]) -> Counted:
    """Sorted entries of all filters; counts of equal ones are added."""
    left, right, counts = (np.concatenate(c) for c in zip(*filters))
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate(([True], (left[1:] != left[:-1]) | (right[1:] != right[:-1]))))
    return left[first], right[first], np.add.reduceat(counts[order], first)


def _narrow(values: np.ndarray, bits: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _widen(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, : -(-bits // 8)] = data.reshape(n, -(-bits // 8))
    return out.view("<u8").ravel()


def pack(entries: Counted, bits: int, shard_bits: int) -> bytes:
    """Sorted entries of one shard as a filter: how many share each quotient, in unary, then remainders
    and counts. Counts from 255 on take nine bytes, others one."""
    left, right, counts = entries
    n = len(left)
    slot_bits = min(bits - shard_bits, n.bit_length() - 1)
    rest = bits - shard_bits - slot_bits
    inner = left & np.uint64((1 << (bits - shard_bits)) - 1)
    slots = np.zeros(n + (1 << slot_bits), bool)
    slots[np.arange(n) + (inner >> np.uint64(rest)).astype(np.int64)] = True
    return b"".join((
        np.array([n, slot_bits], "<i8").tobytes(), np.packbits(slots).tobytes(), _narrow(inner & np.uint64((1 << rest) - 1), rest),
        _narrow(right, bits), np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes()))


def unpack(data: bytes, shard: int, bits: int, shard_bits: int) -> Counted:
    n, slot_bits = np.frombuffer(data, "<i8", 2).tolist()
    rest, at, data = bits - shard_bits - slot_bits, 16, np.frombuffer(data, np.uint8)

    def take(size: int) -> np.ndarray:
        nonlocal at
        at += size
        return data[at - size : at]

    slots = np.flatnonzero(np.unpackbits(take(-(-(n + (1 << slot_bits)) // 8)))) - np.arange(n)
    inner = slots.astype(np.uint64) << np.uint64(rest) | _widen(take(n * -(-rest // 8)), n, rest)
    right = _widen(take(n * -(-bits // 8)), n, bits)
    counts = take(n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[at:].tobytes(), "<i8")
    return np.uint64(shard) << np.uint64(bits - shard_bits) | inner, right, counts


# Phrases


def _half_bits(length: int, id_bits: int) -> int:
    return id_bits if length == 2 else 2 * id_bits


def _phrases(ids: np.ndarray, length: int, id_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The permuted phrase that starts at each word, and whether it is one at all."""
    n = max(0, len(ids) - length + 1)
    word = [ids[i : i + n] for i in range(length)]
    shift = np.uint64(id_bits)
    left = word[0] if length == 2 else word[0] << shift | word[1]
    right = word[-1] if length < 4 else word[2] << shift | word[3]
    return *permute(left, right, _half_bits(length, id_bits)), np.logical_and.reduce([w != 0 for w in word])


def _place(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (scramble(left * np.uint64(3) + right) >> np.uint64(64 - _MARKS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], length: int, id_bits: int, shard_bits: int, marks: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """This task's phrases of one length as a filter for each shard."""
    bits, held = _half_bits(length, id_bits), []

    def filters() -> pa.RecordBatch:
        left, right, counts = merge(held) if len(held) > 1 else held[0]
        shard = (left >> np.uint64(bits - shard_bits)).astype(np.int64)
        first = np.flatnonzero(np.diff(shard, prepend=-1))
        packed = [pack((left[a:b], right[a:b], counts[a:b]), bits, shard_bits) for a, b in zip(first, [*first[1:], len(left)])]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(shard[first], pa.int32()), pa.array(packed, pa.binary())], names=["shard", "filter"])

    for batch in batches:
        for ids in batch.column("ids"):
            block = np.frombuffer(ids.as_buffer(), np.uint32)
            for start in range(0, len(block), _SLICE):
                ids = block[start : start + _SLICE + length - 1].astype(np.uint64)
                left, right, whole = _phrases(ids, length, id_bits)
                if marks is not None:
                    place = _place(*_phrases(ids, length - 1, id_bits)[:2])
                    known = marks[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1) != 0
                    whole &= known[:-1] & known[1:]
                if whole.any():
                    left, right = left[whole], right[whole]
                    held.append(merge([(left, right, np.ones(len(left), np.int64))]))
                if sum(len(own[0]) for own in held) > _HELD:
                    held[:] = [merge(held)]
                    if 2 * len(held[0][0]) > _HELD:
                        yield filters()
    if held:
        yield filters()


def _merge_shard(table: pa.Table, length: int, id_bits: int, shard_bits: int, least: int) -> pa.Table:
    """Frequent phrases of one shard: their ids, count and place in the table of frequent phrases."""
    bits, shard = _half_bits(length, id_bits), table.column("shard")[0].as_py()
    left, right, counts = merge([unpack(f.as_py(), shard, bits, shard_bits) for f in table.column("filter")])
    left, right, counts = (c[counts >= least] for c in (left, right, counts))
    place = _place(left, right)
    left, right = restore(left, right, bits)
    low, shift = np.uint64((1 << id_bits) - 1), np.uint64(id_bits)
    words = [left] if length == 2 else [left >> shift, left & low]
    words += [right] if length < 4 else [right >> shift, right & low]
    ids = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(words, axis=1).ravel().astype(np.int64)), length).cast(pa.list_(pa.int64()))
    return pa.table({"ids": ids, "n": pa.array(counts, pa.int64()), "place": pa.array(place, pa.int64())})


def _marked(phrases: DataFrame) -> np.ndarray:
    """The table of frequent phrases: one bit for each place."""
    words = phrases.selectExpr("place DIV 64 AS word", "shiftleft(1L, CAST(place % 64 AS INT)) AS bit")
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros(1 << (_MARKS - 6), np.uint64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return marks


def count_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts over ``docs`` (``lang``, ``text``) as three tables: phrases of one to four words
    that occur at least ``least`` times (``ids``, ``n``), their words (``id``, ``lang``, ``word``,
    ``n``), and all word occurrences of each language (``lang``, ``total``)."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    blocks = stored(map_batches(docs, lambda b: _read(b), "block long, ids binary, words array<struct<lang:string,word:string,n:long>>"), "phrase_blocks")
    listed = blocks.select("block", F.posexplode("words").alias("number", "own")).select("block", "number", "own.*")
    words = stored(listed.groupBy("lang", "word").agg(F.sum("n").alias("n")), "phrase_words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    # Spark's ids leave large gaps between partitions; dealing them in turn makes them small.
    words = stored(words.where(F.col("n") >= least).withColumn("at", F.monotonically_increasing_id()), "frequent_words")
    parts = (words.agg(F.max(F.shiftright("at", 33))).first()[0] or 0) + 1
    row = F.col("at").bitwiseAND((1 << 33) - 1)
    words = words.select("lang", "word", "n", (row * parts + F.shiftright("at", 33) + 1).alias("id"))
    size = words.agg(F.max("id"), F.sum("n")).first()
    id_bits = max(2, (size[0] or 1).bit_length())
    if id_bits > 32:
        raise ValueError("over four billion frequent words; raise the least count")
    shard_bits = min(id_bits, ((size[1] or 1) >> 20).bit_length() + 2)

    known = listed.join(words.select("lang", "word", "id"), ["lang", "word"]).select(F.col("block").alias("within"), "number", "id")
    texts = blocks.select("block", "ids").groupBy("block").cogroup(known.groupBy("within"))
    texts = stored(texts.applyInArrow(lambda t, k: _renumber(t, k), "ids binary"), "phrase_texts")

    found, marks = [words.select(F.array("id").alias("ids"), "n")], None
    for length in range(2, LONGEST + 1):
        counted = partial(_count, length=length, id_bits=id_bits, shard_bits=shard_bits, marks=marks)
        filters = map_batches(texts, counted, "shard int, filter binary")
        merged = partial(_merge_shard, length=length, id_bits=id_bits, shard_bits=shard_bits, least=least)
        phrases = stored(filters.groupBy("shard").applyInArrow(lambda t: merged(t), "ids array<long>, n long, place long"), "frequent_phrases")
        found.append(phrases.select("ids", "n"))
        marks = _marked(phrases) if length < LONGEST else None
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    return phrases, words, totals


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    A phrase is cut into two parts where that gives the lowest score, ``2000000 * a / (l + r)``, rounded
    down, for ``a`` occurrences of the phrase and ``l`` and ``r`` of its parts. Phrases that mostly
    (by 80%) occur within one longer phrase are left out. Missing texts have no words, a missing ``lang``
    is ``und``, repeated rows count each time, and other columns are ignored.
    """
    phrases, words, totals = count_phrases(docs, least)
    longer = phrases.where(F.size("ids") > 1)
    cuts = longer.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("cut"))
    cuts = cuts.select("*", F.slice("ids", F.lit(1), F.col("cut")).alias("first"), F.slice("ids", F.col("cut") + 1, F.size("ids") - F.col("cut")).alias("rest"))
    cuts = cuts.join(phrases.select(F.col("ids").alias("first"), F.col("n").alias("l")), "first").join(
        phrases.select(F.col("ids").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr("(2000000BD * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    scored = cuts.groupBy("ids").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r")).alias("own")).select("ids", "own.*")

    inside = longer.where(F.size("ids") > 2).select("n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("ids") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.size("ids") - size + 1), lambda start: F.slice("ids", start, size))))).alias("ids"))
    inside = inside.groupBy("ids").agg(F.max("n").alias("within"))
    kept = stored(scored.join(inside, "ids", "left").where("within IS NULL OR 100 * within < 80 * a").drop("within", "cut"), "scored_phrases")

    spelled = kept.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id").groupBy("ids").agg(
        F.first("lang").alias("lang"), F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.join(spelled, "ids").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest collocations of each language of the documents."""
    return collocations(load(spark, data_dir, "documents"))
