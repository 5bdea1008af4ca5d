"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint is the sorted array of the ``SIZE`` smallest distinct hashes of a text's five-word
shingles. It estimates, without the texts, how much two documents resemble or contain each other and
how many different shingles they have, and fingerprints of parts merge into that of the whole. With
``SIZE`` hashes or fewer all of these are exact; beyond, the standard error of a resemblance is at most
``0.5 / sqrt(SIZE)``.

Words are runs without ASCII white space, compared in lower case. A text with fewer than five words is
one shingle; one without words, or a missing one, has an empty fingerprint. All work is SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.tables import documents

WORDS, SIZE = 5, 128
_SPACE = "\t\n\x0b\x0c\r "
_HIGHEST = (1 << 63) - 1
# Documents that a window compares with their neighbours at once, and the most such windows.
_NEIGHBOURS, _WINDOWS = 2_048, 10_000


def _lowest(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)


def add_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of column ``text`` as column ``name``, replaced if it exists."""
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_SPACE))
    df = df.withColumn("_words", F.split(trimmed, r"[\x20\x09-\x0D]+"))
    word = lambda i, k: F.get("_words", i + k)
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WORDS), lambda i: F.xxhash64(*[word(i, k) for k in range(WORDS)]))
    whole = F.array(F.xxhash64(F.array_join("_words", " ")))
    none = F.array().cast("array<bigint>")
    own = F.when(F.size("_words") >= WORDS, _lowest(hashes)).when(F.get("_words", F.lit(0)) != "", whole).otherwise(none)
    return df.withColumn(name, own).drop("_words")


def resemblance(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints; 1 if both are empty."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.coalesce(F.try_divide(shared.cast("double"), F.size(union)), F.lit(1.0))


def _known_below(a: str) -> Column:
    """Every shingle with a hash up to this one is in the fingerprint."""
    return F.when(F.size(a) < SIZE, F.lit(_HIGHEST)).otherwise(F.element_at(a, -1))


def containment(a: str, b: str) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; NULL if ``a`` is empty or ``b`` so
    much larger that no hash of ``a`` can be looked up."""
    known = F.filter(a, lambda h: h <= F.least(_known_below(a), _known_below(b)))
    return F.try_divide(F.size(F.array_intersect(known, b)).cast("double"), F.size(known))


def distinct_shingles(a: str) -> Column:
    """Estimated number of different shingles."""
    reached = (F.element_at(F.col(a), -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / reached)


def merge_fingerprints(parts: DataFrame, *keys: str, name: str = "fingerprint") -> DataFrame:
    """The fingerprint of all parts with equal ``keys`` together. Parts may overlap or be repeated;
    their number does not matter, as only ``SIZE`` hashes of a key are ever brought together. Keys
    without any hash are left out."""
    hashes = parts.select(*keys, F.explode(name).alias("_hash")).distinct()
    lowest = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_hash")))
    return lowest.where(F.col("_rank") <= SIZE).groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(name))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``next_text``, ``window`` and ``place``: each document's
    follower has the next smaller id; the first follows the last. Also returns, with ``own`` false,
    the rows that stand at the end of a window for the next window's first document.

    Missing ids come last; rows of equal id follow each other by text. The documents are cut into
    windows at ids that exist, so each moves once, and no window holds all.
    """
    docs = docs.withColumn("_key", F.coalesce("doc_id", F.lit(-(1 << 63))))
    n = min(_WINDOWS, docs.count() // _NEIGHBOURS + 1)
    ends = docs.agg(F.percentile_approx("_key", [i / n for i in range(1, n)] or [1.0], 100 * n), F.max("_key")).first()
    ends = sorted({*(ends[0] or ()), ends[1]} - {None})
    last = F.split(F.lit(",".join(map(str, ends))), ",").cast("array<bigint>")
    # Binary search for the number of windows that end before a key.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(ends).bit_length()))])
    window = F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(last, found + step - 1) < F.col("_key"), found + step).otherwise(found))
    docs = docs.withColumn("_at", window)
    member = lambda at, own: F.struct(at.alias("window"), F.lit(own).alias("own"))
    at = F.col("_at")
    both = F.array(member(at, True), member((at + 1) % max(1, len(ends)), False))
    docs = docs.select("doc_id", "text", "_key", F.inline(
        F.when(F.get(last, at) == F.col("_key"), both).otherwise(F.array(member(at, True)))))
    order = Window.partitionBy("window").orderBy(F.desc("own"), F.desc("_key"), "text")
    return docs.select("doc_id", "text", "window", "own", F.row_number().over(order).alias("place"),
                       F.lead("text").over(order).alias("next_text"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell an edited text from another document: each document's fingerprint,
    that of its text with the second half replaced by the start of the next document, and how alike
    the fingerprint is to that and to the next document's."""
    docs = with_next(documents(spark, data_dir))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    docs = docs.withColumn("edited", edited).select(
        "doc_id", "window", "own", "place", "text", "edited", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    docs = add_fingerprint(add_fingerprint(docs), "edited", "edited_fingerprint").drop("text", "edited")
    following = F.lead("fingerprint").over(Window.partitionBy("window").orderBy("place"))
    docs = docs.withColumn("next_fingerprint", following).where("own")
    packed = lambda name: F.base64(F.unhex(F.array_join(F.transform(name, lambda h: F.lpad(F.hex(h), 16, "0")), ""))).alias(name)
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", packed("fingerprint"), packed("edited_fingerprint"),
        resemblance("fingerprint", "edited_fingerprint").alias("near_edited"),
        resemblance("fingerprint", "next_fingerprint").alias("near_next"))
