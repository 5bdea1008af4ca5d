"""Exact near-duplicate join: documents whose sets of five-word shingles are similar.

Two documents are linked when their shingle sets have a Jaccard similarity of at least 0.8. No
link is missed and none is guessed:

1. Documents with equal sets become one node, so copies cost nothing further on.
2. The number of nodes that have a shingle is counted exactly: tasks send the shingles of their nodes
   to shards as packed arrays, and get back only those that other nodes have too. The rarest shingles
   come first in a common order. A node's *prefix* is as many shingles as must contain one of any
   similar partner's; most texts have so many of their own that nothing is left to compare.
   Rare shingles of the prefix are indexed singly. For frequent ones the prefix is extended, and
   pairs or threes of them are indexed, within small groups.
3. Nodes that share an index entry are candidates. First each is compared with a few *hubs* of the
   entry only; then, for entries whose nodes are not connected yet, across what is still apart. Hubs
   are the nodes with the most shingles in common with others: of a group of near copies those that
   were edited least, which nearly all others are similar to. A large group therefore needs a few
   comparisons for each member, not for each pair, and the components are the same.
4. Candidates are verified on their whole sets, unless their sizes or 256-byte parity maps already
   prove that they differ too much: where two maps differ in a bit, the sets differ in a shingle.

Shingles and sets are identified by 64-bit hashes. Texts with fewer than five words are one
shingle; texts without words are linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.components import components
from portolan.llm.hashing import scramble, word_hashes
from portolan.llm.tables import documents, map_batches, stored, text_groups

WORDS, PERCENT = 5, 80
_HELD = 1_000_000  # shingles that a task holds before it passes them on
# Shingles in more sets than this are indexed in pairs; in more than the second, in threes.
_FREQUENT = (16, 256)
_PARITIES = 2_048
_HUBS = 8  # nodes of an entry that all its others are compared with first
_PLACES = 1 << 21
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    hashes, _, _ = word_hashes(np.frombuffer(text.encode("utf-8", "replace").translate(_LOWER), np.uint8))
    if not len(hashes):
        return hashes
    width = min(WORDS, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        out = scramble(out * np.uint64(0x100000001B3) + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(out)


def _node(own: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def _parities(own: np.ndarray) -> bytes:
    """For each of some thousand buckets, whether it holds an odd number of the set's shingles."""
    counts = np.bincount((own >> np.uint64(32)).astype(np.int64) % _PARITIES, minlength=_PARITIES)
    return np.packbits(counts & 1).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's node, set size and parities."""
    for batch in text_groups(batches):
        sets = [shingles(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([_node(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_parities(s) for s in sets], pa.binary()),
        ], names=["doc_id", "node", "n_shingles", "data"])


def _blocks(batches: Iterator[pa.RecordBatch], shard_bits: int) -> Iterator[pa.RecordBatch]:
    """The shingles of every node new to this task, in blocks for each shard."""
    seen: set[int] = set()
    held: list[tuple[int, np.ndarray]] = []

    def blocks() -> pa.RecordBatch:
        nodes, sizes = np.array([node for node, _ in held], np.int64), np.array([len(own) for _, own in held], np.int32)
        hashes = np.concatenate([own for _, own in held])
        shard = _shard(hashes, shard_bits)
        order = np.argsort(shard.astype(np.uint32), kind="stable")
        tokens = (hashes[order] >> np.uint64(32 - shard_bits)).astype(np.uint32)
        place = shard * len(held) + np.repeat(np.arange(len(held)), sizes)
        used, counts = np.unique(np.sort(place), return_counts=True)
        first = np.flatnonzero(np.diff(used // len(held), prepend=-1))
        ends, node, held[:] = np.cumsum(counts), used % len(held), []
        rows = []
        for i, j in zip(first.tolist(), [*first[1:].tolist(), len(used)]):
            own = node[i:j]
            rows.append((nodes[own].tobytes(), sizes[own].tobytes(), counts[i:j].astype(np.int32).tobytes(), tokens[ends[i] - counts[i] : ends[j - 1]].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(used[first] // len(nodes), pa.int32()), *[pa.array(c, pa.binary()) for c in zip(*rows)]],
            names=["shard", "nodes", "sizes", "counts", "tokens"])

    for batch in text_groups(batches):
        for own in (shingles(t or "") for t in batch.column("text").to_pylist()):
            node = _node(own)
            if len(own) and node not in seen:
                seen.add(node)
                held.append((node, own))
        if sum(len(own) for _, own in held) > _HELD:
            yield blocks()
    if held:
        yield blocks()


def _shard(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _common(table: pa.Table, shard_bits: int) -> pa.Table:
    """The shingles of one shard that several nodes have, with the number of these nodes, dealt anew
    by node."""
    nodes, sizes, counts = (_joined(table, c, k) for c, k in (("nodes", np.int64), ("sizes", np.int32), ("counts", np.int32)))
    _, first = np.unique(nodes, return_index=True)
    new = np.zeros(len(nodes), bool)
    new[first] = True  # a set that several tasks met counts once
    owner = np.repeat(np.arange(len(nodes)), counts)
    keep = new[owner]
    tokens, owner = _joined(table, "tokens", np.uint32)[keep], owner[keep]
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    start = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
    length = np.diff(np.append(start, len(tokens)))
    often = np.repeat(np.minimum(length, 65_535), length)
    tokens, owner, often = (c[often > 1] for c in (tokens, owner, often))

    bucket = _shard(nodes.view(np.uint64), shard_bits)[owner]
    order = np.lexsort((owner, bucket))
    tokens, owner, often, bucket = (c[order] for c in (tokens, owner, often, bucket))
    rows = []
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)]):
        own, counts = np.unique(owner[i:j], return_counts=True)
        rows.append((nodes[own].tobytes(), sizes[own].tobytes(), counts.astype(np.int32).tobytes(), tokens[i:j].tobytes(), often[i:j].astype(np.uint16).tobytes()))
    columns = list(zip(*rows)) or [()] * 5
    return pa.table([
        pa.array(bucket[starts], pa.int32()), pa.array([table.column("shard")[0].as_py()] * len(rows), pa.int32()), *[pa.array(c, pa.binary()) for c in columns],
    ], names=["bucket", "shard", "nodes", "sizes", "counts", "tokens", "often"])


def _groups(n: int, together: int) -> int:
    """Number of groups of frequent shingles in sets of about ``n``: a power of two, at most a quarter
    of ``n`` for pairs and an eighth for threes."""
    return 1 << max(0, (n // (4 * (together - 1))).bit_length() - 1)


def _combinations(tokens: np.ndarray, groups: int, together: int) -> list[np.ndarray]:
    """Hashes of all pairs or threes of ``tokens`` that fall into the same group."""
    group = (scramble(tokens) >> np.uint64(40)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    group, tokens = group[order], tokens[order]
    salt, out = np.uint64(groups * 4 + together), []
    for near in range(1, len(tokens)):
        pair = group[near:] == group[:-near]
        if not pair.any():
            break
        first = np.flatnonzero(pair)
        mixed = scramble(scramble(tokens[first] + salt) * np.uint64(3) + tokens[first + near])
        if together == 2:
            out.append(mixed)
            continue
        for far in range(near + 1, len(tokens)):
            fits = first + far < len(tokens)
            fits[fits] = group[first[fits] + far] == group[first[fits]]
            if not fits.any():
                break
            out.append(scramble(mixed[fits] * np.uint64(3) + tokens[first[fits] + far]))
    return out


def index_entries(tokens: np.ndarray, often: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of a set of ``n`` shingles; any two similar, unequal sets have one in common.

    ``tokens``: those shingles that other sets have too, rarest first, and ``often``: how many sets
    have them. The others come before them in the order but need no entry.

    With each entry comes the largest number of shingles that a set can share with this one if the
    entry is the first sign of it: rarer shingles in common would show in other entries.
    """
    alone = n - len(tokens)
    prefix = n - -(-n * PERCENT // 100) + 1
    kind = np.searchsorted(_FREQUENT, often, side="left")
    reached = kind[: max(0, prefix - alone)]
    rare = np.flatnonzero(reached == 0)
    out, most = [tokens[rare]], [len(tokens) - rare]
    for together in (2, 3):
        # If the rarest common shingle is of this kind, so are all others, or more frequent.
        if not (reached == together - 1).any():
            continue
        # A partner may be larger by a quarter and then have more groups, so both numbers are served.
        for groups in {_groups(n, together), _groups(n * 100 // PERCENT + 1, together)}:
            reach = max(0, prefix - alone + (together - 1) * groups)
            found = _combinations(tokens[:reach][kind[:reach] >= together - 1], groups, together)
            out += found
            most.append(np.full(sum(map(len, found)), (kind >= together - 1).sum()))
    entries, first = np.unique(np.concatenate(out), return_index=True)
    return entries, np.concatenate(most)[first]


def _index(table: pa.Table) -> pa.Table:
    """Index entries of the nodes of one bucket."""
    counts = _joined(table, "counts", np.int32)
    nodes, sizes = (np.repeat(_joined(table, c, k), counts) for c, k in (("nodes", np.int64), ("sizes", np.int32)))
    shards = np.repeat(table.column("shard").to_numpy(), [len(t) // 4 for t in table.column("tokens").to_pylist()])
    tokens = shards.astype(np.uint64) << np.uint64(32) | _joined(table, "tokens", np.uint32)
    often = _joined(table, "often", np.uint16)
    order = np.lexsort((tokens, often, nodes))
    nodes, sizes, tokens, often = (c[order] for c in (nodes, sizes, tokens, often))
    starts = np.flatnonzero(np.concatenate(([True], nodes[1:] != nodes[:-1])))
    found = []
    for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(nodes)]):
        entries, most = index_entries(tokens[i:j], often[i:j], int(sizes[i]))
        found.append((entries.view(np.int64), np.full(len(entries), nodes[i]), most.astype(np.int64)))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=["entry", "node", "most"])


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that sizes and parities don't rule out. Similar sets share at least
    ``PERCENT / (100 + PERCENT)`` of both sizes together, so they differ in the rest at most."""
    for batch in batches:
        if not len(batch):
            continue
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1) for c in ("bits_a", "bits_b"))
        sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        differ = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
        yield batch.select(["a", "b"]).filter(pa.array((100 + PERCENT) * differ <= (100 - PERCENT) * sizes))


def _sets(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Whole sets of the texts whose ``place`` is marked in ``wanted``."""
    chosen = (b.filter(pa.array(wanted[b.column("place").to_numpy()])) for b in batches)
    for batch in text_groups(b for b in chosen if len(b)):
        sets = [shingles(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
        ], names=["node", "members"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("members_a"), batch.column("members_b")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate((x, y))
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of ``nodes`` whose sets are similar enough."""
    side = lambda name: nodes.select(*[F.col(c).alias(d) for c, d in (
        ("node", name), ("n_shingles", f"size_{name}"), ("data", f"bits_{name}"))])
    fits = 100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b")
    possible = pairs.join(side("a").drop("bits_a"), "a").join(side("b").drop("bits_b"), "b").where(fits).select("a", "b")
    possible = possible.join(side("a"), "a").join(side("b"), "b")
    possible = stored(map_batches(possible, lambda b: _possible(b), "a long, b long"), "possible_pairs")
    needed = possible.select(F.col("a").alias("node")).union(possible.select("b")).distinct()
    # Few texts are needed again. Marks in a table of fixed size find them where they are read, so
    # texts are never shuffled; a text marked by chance is dropped by the join behind.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES))
    marks = nodes.join(needed, "node").select(place.alias("place")).distinct().selectExpr(
        "place DIV 32 AS word", "shiftleft(1L, CAST(place % 32 AS INT)) AS bit")
    wanted = np.zeros((_PLACES // 32, 32), bool)
    for row in marks.groupBy("word").agg(F.bit_or("bit").alias("bits")).collect():
        wanted[row["word"]] = [row["bits"] >> i & 1 for i in range(32)]
    wanted = wanted.ravel()
    sets = map_batches(docs.select("text", place.alias("place")), lambda b: _sets(b, wanted), "node long, members binary")
    sets = sets.join(needed, "node", "left_semi")
    sets = stored(sets.dropDuplicates(["node"]), "candidate_sets")
    side = lambda name: sets.select(F.col("node").alias(name), F.col("members").alias(f"members_{name}"))
    return stored(map_batches(possible.join(side("a"), "a").join(side("b"), "b").select("a", "b", "members_a", "members_b"),
                              lambda b: _verify(b), "a long, b long"), "similar_pairs")


def _candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Node, size and parities of each document, and the index entries that several nodes share."""
    # Shards of some million shingles at the usual lengths of texts; longer ones only make them larger.
    shard_bits = max(0, (docs.count() >> 12).bit_length())
    docs = docs.select("doc_id", "text")
    described = stored(map_batches(docs, _describe, "doc_id long, node long, n_shingles long, data binary"), "shingle_sets")
    # Texts are cut into shingles once more here: storing these takes more room than all that follows.
    blocks = map_batches(docs, lambda b: _blocks(b, shard_bits), "shard int, nodes binary, sizes binary, counts binary, tokens binary")
    common = blocks.groupBy("shard").applyInArrow(
        lambda t: _common(t, shard_bits), "bucket int, shard int, nodes binary, sizes binary, counts binary, tokens binary, often binary")
    # Dealt by entry once; counting and joining back keep to that.
    entries = common.groupBy("bucket").applyInArrow(lambda t: _index(t), "entry long, node long, most long").repartition("entry")
    # Texts with a passage in common share many entries, mostly with the same nodes; one of these is enough.
    mixed = F.xxhash64("node")
    rank = F.shiftleft("most", 32) + F.pmod(mixed, F.lit(1 << 32))  # equal ones by hash, so that entries agree
    hubs = F.array_compact(F.array(*[
        F.max_by("node", F.when(F.pmod(F.shiftright(mixed, 32), F.lit(_HUBS)) == i, rank)) for i in range(_HUBS)]))
    known = [F.count("*").alias("n"), hubs.alias("hubs"),
             F.bit_xor(F.xxhash64("node", "most")).alias("x"), F.bit_xor(F.xxhash64("node", "most", F.lit("y"))).alias("y")]
    shared = entries.groupBy("entry").agg(*known).where("n > 1").groupBy("n", "hubs", "x", "y").agg(F.min("entry").alias("entry"))
    return described, stored(entries.join(shared, "entry").select("entry", "node", "hubs", "most"), "shingle_index")


def _nodes(described: DataFrame, postings: DataFrame) -> DataFrame:
    nodes = described.where("n_shingles > 0").join(postings.select("node").distinct(), "node", "left_semi")
    return stored(nodes.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("data").alias("data")), "shingle_nodes")


def count_links(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``n_links``, the number of other rows that each row of ``docs`` is
    similar to.

    Every pair of different sets with a common entry is verified, so the work grows with the square of
    a group of near copies; exact copies are counted as a group. Rows without words have no links.
    """
    described, postings = _candidates(docs)
    sides = [postings.select("entry", F.col("node").alias(c)) for c in "ab"]
    pairs = sides[0].join(sides[1], "entry").where("a < b").select("a", "b").distinct()
    links = _linked(pairs, _nodes(described, postings), docs)
    copies = described.groupBy("node").agg(F.count("*").alias("copies"))
    both = links.union(links.select("b", "a"))
    others = both.join(copies.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    n_links = F.when(F.col("n_shingles") > 0, F.col("copies") - 1 + F.coalesce("others", F.lit(0))).otherwise(0)
    return described.join(copies, "node").join(others, "node", "left").select("doc_id", "n_shingles", n_links.alias("n_links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest linked id, directly or over others) for
    each row of ``docs`` (``doc_id``, ``text``).

    A missing text counts as empty. Repeated rows have equal results; rows without id keep a missing
    id unless a linked row has one.
    """
    docs = docs.select("doc_id", "text")
    described, postings = _candidates(docs)
    rows, nodes = described.select("doc_id", "node", "n_shingles"), _nodes(described, postings)
    hubs = postings.select("node", F.explode("hubs").alias("hub")).where("node != hub")
    near = _linked(hubs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(), nodes, docs)
    found = stored(components(near), "near_components")

    # Entries whose nodes are still apart: compare across the components, within the sizes that fit.
    known = nodes.select("node", "n_shingles").join(found, "node", "left")
    placed = postings.select("entry", "node", "most").join(known, "node").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("entry").agg((F.min("component") != F.max("component")).alias("apart")).where("apart")
    placed = stored(placed.join(apart.select("entry"), "entry"), "open_entries")
    x, y = (placed.select("entry", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "n_shingles", "most")]) for s in "ab")
    fits = (100 * F.least("n_shingles_a", "n_shingles_b") >= PERCENT * F.greatest("n_shingles_a", "n_shingles_b")) & (
        (100 + PERCENT) * F.least("most_a", "most_b") >= PERCENT * (F.col("n_shingles_a") + F.col("n_shingles_b")))
    pairs = x.join(y, "entry").where((F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b")) & fits)
    far = _linked(pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct(), nodes, docs)

    joined = components(near.union(far))
    owned = rows.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    owned = stored(owned, "near_duplicates")
    least = owned.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return owned.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(documents(spark, data_dir))
