"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to repeat or leave out documents that
meet the targets, the one closest to taking each document once (in relative entropy, with at most
two copies) has rates ``2 / (1 + exp(-tilt * size))``: one tilt for each source. The tilts solve
a smooth dual problem, in Newton steps.
The problem falls apart by source, so the solves run side by side on the executors, each on the
number of documents of every size. When a source shrinks its long documents are thinned out
first, when it grows they are repeated first.

Rates are then rounded to whole copies. Within a share of a source, documents go from long to
short and each takes the number of copies that best settles what is still owed, so the rounding
error of a share is about its shortest document. Shares hold about ``SHARE`` documents by the
hash of their id and text, so no source is handled in one task. Nothing is random: reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.llm.tables import ship_package, stored
from portolan.sources import load

WEIGHTS, WANTED, MOST = (5, 2, 1), 1.5, 2.0
SHARE = 20_000
_STEPS = 60
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text"):
    """Number of words, parted by ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, wanted: float = WANTED, most: float = MOST) -> DataFrame:
    """Target words of each source, from rows (``source``, ``size``).

    Sources in code-point order, a missing one last, take the ``weights`` in turn and share
    ``wanted`` times all words. No target exceeds ``most`` times its source; what is cut off is
    shared again by weight until none does. Works on one row for each source.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    table = table.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    # The final share of a source is min(most * size, level * weight) with one level for all.
    # Sources reach their bound in the order of bound / weight, so running totals give the level.
    bound = most * F.col("source_size")
    order = Window.orderBy(bound / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (wanted * F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    table = table.withColumn("_level", level).withColumn("_fits", F.col("_level") * F.col("weight") <= bound)
    table = table.withColumn("_level", F.min(F.when(F.col("_fits"), F.struct(bound / F.col("weight"), "_level"))).over(everything)["_level"])
    target = F.least(bound, F.coalesce(F.col("_level") * F.col("weight"), bound))
    return table.select("source", "source_size", target.alias("target"))


def _solve(sizes: pd.DataFrame) -> pd.DataFrame:
    """Newton's method for one source's tilt, given its distinct sizes with their counts.

    Steps outside the interval known to hold the solution are replaced by its middle, so the
    iteration converges for any sizes.
    """
    size, count = sizes["size"].to_numpy(float), sizes["count"].to_numpy(float)
    total, target = (size * count).sum(), float(sizes["target"].iloc[0])
    scale = total / count.sum() if total else 1.0
    tilt, low, high = 0.0, -1e6, 1e6
    if target >= MOST * total * (1 - 1e-12):
        tilt = high  # every document as often as allowed
    else:
        for _ in range(_STEPS):
            rate = MOST / (1 + np.exp(-np.clip(tilt * size / scale, -500, 500)))
            gap = target - (count * size * rate).sum()
            if abs(gap) <= 1e-9 * max(1.0, target):
                break
            low, high = (tilt, high) if gap > 0 else (low, tilt)
            slope = (count * size * rate * (1 - rate / MOST) * size / scale).sum()
            tilt = tilt + gap / slope if slope > 0 else np.inf
            if not low < tilt < high:
                tilt = (low + high) / 2
    return pd.DataFrame({"source": sizes["source"].iloc[:1], "n_docs": int(count.sum()), "tilt": tilt / scale})


def _round(share: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one share of a source, from long to short documents."""
    share = share.sort_values(["size", "doc_id"], ascending=False, kind="stable")
    owed, copies = 0.0, []
    for size, rows, tilt in zip(share["size"].tolist(), share["rows"].tolist(), share["tilt"].tolist()):
        if not size:
            copies.append(1)
            continue
        owed += rows * size * MOST / (1 + np.exp(-min(500.0, max(-500.0, tilt * size))))
        n = min(int(MOST), max(0, round(owed / (rows * size))))
        owed -= n * rows * size
        copies.append(n)
    return share.assign(copies=copies)[["doc_id", "source", "size", "copies"]]


def mixing_copies(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, wanted: float = WANTED) -> DataFrame:
    """How often the mix takes each document: ``sized`` (``doc_id``, ``source`` and ``size`` in words,
    other columns stay) with ``source_size``, ``target`` and ``copies`` (0, 1 or 2).

    Documents of size 0 are taken once. Repeated rows get equal numbers of copies. A missing source
    is a source of its own.
    """
    ship_package(sized.sparkSession)
    sized = sized.drop("source_size", "target", "copies")
    keys = ["doc_id", "source", "size"]
    rows = stored(sized.groupBy(*keys).agg(F.count("*").alias("rows")), "mixing_sizes")
    targets = source_targets(rows.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, wanted)
    histogram = rows.groupBy("source", "size").agg(F.sum("rows").alias("count"))
    solved = histogram.join(targets, histogram["source"].eqNullSafe(targets["source"])).select(
        histogram["source"], "size", "count", "target"
    ).groupBy("source").applyInPandas(_solve, T.StructType([
        rows.schema["source"], T.StructField("n_docs", T.LongType()), T.StructField("tilt", T.DoubleType()),
    ]))
    sources = stored(targets.join(solved, targets["source"].eqNullSafe(solved["source"])).select(
        targets["source"], "source_size", "target", "n_docs", "tilt"
    ), "mixing_sources")
    share = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n_docs") / SHARE))
    shares = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).select(
        *[rows[c] for c in keys], "rows", "tilt", share.alias("share")
    )
    schema = T.StructType([*[rows.schema[c] for c in keys], T.StructField("copies", T.IntegerType())])
    copies = shares.groupBy("source", "share").applyInPandas(_round, schema)
    same = [sized[c].eqNullSafe(copies[c]) for c in keys]
    return sized.join(copies, same[0] & same[1] & same[2]).join(
        sources, sized["source"].eqNullSafe(sources["source"])
    ).select(*[sized[c] for c in sized.columns], "source_size", "target", "copies")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target of each document's source and the words that the mix takes of the document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    return mixing_copies(stored(docs, "mixing_input")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies, possibly never."""
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(_WORD)), F.lit(0))
    sized = stored(docs.select("doc_id", "source", size.cast("long").alias("size")), "mixing_input")
    copies = stored(mixing_copies(sized).distinct(), "mixing_copies")
    same = docs["doc_id"].eqNullSafe(copies["doc_id"]) & docs["source"].eqNullSafe(copies["source"]) & (size == copies["size"])
    names = [docs[c] for c in docs.columns]
    copy = F.explode(F.sequence(F.lit(1), copies["copies"])).alias("_copy")
    return docs.join(copies.where("copies > 0"), same).select(*names, copy).drop("_copy")
