"""Document quality by weak supervision: rules vote, their accuracies are learned, votes combined.

No single rule decides. Each votes "good", "bad" or abstains; expectation-maximisation estimates,
without labels, how often each rule votes which way on good and on bad documents, and a document
is kept by its posterior probability of being good. All work on documents is SQL expressions. The
estimation needs only the number of documents for each combination of votes, at most
``3 ** rules`` rows however large the corpus is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.tables import documents, stored

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
_ROUNDS = 100
# The share of right votes that is believed before any document is seen, and how much this belief
# counts against a rule's own votes.
_RIGHT, _WEIGHT = 0.95, 0.2

def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, characters, symbols, repeated lines and repeated words.

    A missing text counts as empty. Columns of the same names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"_words": words, "_lines": lines})
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
        "_threes": F.arrays_zip(
            F.col("_words").alias("a"), F.slice("_words", 2, F.greatest(F.size("_words") - 1, F.lit(0))).alias("b"),
            F.slice("_words", 3, F.greatest(F.size("_words") - 2, F.lit(0))).alias("c"),
        ),
    }).drop("_words", "_lines")
    # Windows of three words as (hash, place), sorted: equal windows become neighbours.
    out = out.withColumn("_threes", F.array_sort(F.filter(
        F.transform("_threes", lambda w, i: F.struct(
            F.when(w.c.isNotNull(), F.xxhash64(w.a, w.b, w.c)).alias("h"), i.alias("i"))),
        lambda w: w.h.isNotNull(),
    )))
    out = out.withColumn("_threes", F.arrays_zip(
        F.col("_threes").alias("a"),
        F.slice("_threes", 2, F.greatest(F.size("_threes") - 1, F.lit(0))).alias("b"),
        F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.col("_threes")).alias("c"),
    ))
    out = out.withColumn("_places", F.array_sort(F.transform(
        F.filter("_threes", lambda w: (w.a.h == w.b.h) | (w.a.h == w.c.h)), lambda w: w.a.i
    ))).drop("_threes")
    # Words covered by repeated windows: each adds three, less its overlap with the next.
    out = out.withColumn("_places", F.arrays_zip(
        F.col("_places").alias("a"), F.slice("_places", 2, F.greatest(F.size("_places") - 1, F.lit(0))).alias("b")
    ))
    covered = F.aggregate("_places", F.lit(0).cast("long"), lambda total, w: (
        total + F.coalesce(F.least(w.b - w.a, F.lit(3)), F.lit(3))
    ))
    return out.withColumn("n_repeat_words", covered).drop("_places")


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part), F.col(whole))


def rules() -> dict[str, Column]:
    """Each rule's vote as an expression over ``measures``: 1 good, 0 bad, NULL abstains.

    Most rules know one fault and abstain where they don't see it: the absence of one fault says
    little about the others.
    """
    symbols, per_line = _share("n_symbols", "n_words"), _share("n_words", "n_lines")
    word = _share("word_chars", "n_words")
    accuse = {
        "symbols": symbols > 0.2,
        "repeated_lines": _share("n_dup_lines", "n_lines") > 0.5,
        "repeated_words": _share("n_repeat_words", "n_words") > 0.4,
        "word_length": (word < 2) | (word > 15),
        "vocabulary": _share("n_distinct_words", "n_words") < 0.1,
        "short_lines": per_line < 1.5,
    }
    return {name: F.when(fault, 0) for name, fault in accuse.items()} | {
        "prose": F.when((symbols < 0.02) & (per_line >= 4) & word.between(2.5, 12), 1),
    }


def estimate(patterns: list[tuple[tuple[int | None, ...], int]]) -> list[float]:
    """How far each rule's vote moves the log odds of "good", from how often it agrees with the
    verdict of all.

    ``patterns``: combinations of votes with their number of documents. Before the votes good and
    bad are equally likely: with a prior for "good", the only rule that sees some rare fault would
    be outvoted by it and then learned to be wrong.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    good, moves = [0.0 if 0 in votes else 1.0 for votes, _ in patterns], [0.0] * n_rules
    for _ in range(_ROUNDS):
        for rule in range(n_rules):
            cast = [(n, p if votes[rule] else 1 - p) for (votes, n), p in zip(patterns, good) if votes[rule] is not None]
            total = sum(n for n, _ in cast)
            weight = _WEIGHT * total + 1
            right = (weight * _RIGHT + sum(n * p for n, p in cast)) / (weight + total)
            moves[rule] = math.log(right / (1 - right))
        before, good = good, [
            1 / (1 + math.exp(-sum(m * (2 * v - 1) for m, v in zip(moves, votes) if v is not None)))
            for votes, _ in patterns
        ]
        if max((abs(a - b) for a, b in zip(before, good)), default=0) < 1e-9:
            break
    return moves


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with the measures, ``base_failed``, ``quality`` (posterior
    probability of being good) and ``kept``.

    ``base_failed`` marks texts of under 50 words or with over half of their words in repeated
    windows of three; they are never kept. An empty table gives an empty result. Repeated rows
    are judged alike.
    """
    votes = rules()
    measured = measures(docs).drop("text").withColumns({f"_vote_{name}": vote for name, vote in votes.items()})
    measured = stored(measured, "quality_measures")
    names = [f"_vote_{name}" for name in votes]
    patterns = [(tuple(row)[:-1], row[-1]) for row in measured.groupBy(*names).count().orderBy(*names).collect()]
    moves = estimate(patterns)
    odds = F.lit(0.0)
    for name, move in zip(names, moves):
        odds = odds + F.coalesce(move * (2 * F.col(name) - 1), F.lit(0.0))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    ).drop(*names)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality",
    )
