"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target ("you"), negation, reporting verb, end of
clause. Four small transducers rewrite this stream one after another and are composed into a
single one before use:

- *reported* marks what follows a reporting verb as quoted,
- *negated* takes the force from an insult that follows a negation closely,
- *aimed* notes whether the clause names a target,
- *scored* gives each clause its weight; a threat counts only with a target.

So "you are an idiot" weighs more than "he called it stupid" and "not an idiot". The insults are
a starter list plus words and word beginnings learned from labelled documents, each with the log
odds it was seen to carry. Starter insults and threats begin with a high weight, which labelled
documents correct: where clean ones "take out the trash" or say that "this may hurt you", these words
lose it. Each word counts once for a text, however often it is there. Texts are read whole. Missing
and empty texts get the lowest score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.llm.tables import documents, map_batches, stored, text_groups
from portolan.sources import load

# Words of each class, before any learning.
INSULTS = ("clown coward creep degenerate disgusting dumb filth fool freak idiot idiotic imbecile jerk loser "
           "moron moronic pathetic pig scum stupid trash ugly vermin worthless").split()
THREATS = "beat burn crush destroy hurt kill punch shoot smash stab strangle".split()
TARGETS = "you your yours yourself u ur they them he she him".split()
NEGATIONS = "not no never isn't aren't wasn't don't neither nor without".split()
REPORTS = "said says called calls claimed claims wrote writes quoted reported alleged".split()

# At most about so many labelled documents of each class are read for learning.
SAMPLE = 10_000
# Word beginnings of these lengths may be terms too.
_LENGTHS = (4, 5, 6, 7, 8)
_BUCKETS = 1 << 20  # hash buckets that samples are drawn by
_HELD = 100_000  # terms that a task counts before it passes them on
_MIN_EVIDENCE, _MIN_PRECISION = 16.0, 0.97
_STARTER_ODDS, _MAX_ODDS, _BIAS = 4.0, 7.0, -2.4
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")
_CLAUSE_END = re.compile(r"[.!?;\n]")

Machine = dict[tuple[str, str], tuple[str, str, float]]


def _machine(states: str, symbols: str, rules: dict[str, str]) -> Machine:
    """A complete deterministic transducer. Rules map "state symbol" to "next output [factor]";
    any other symbol passes unchanged and leaves the state."""
    out: Machine = {(s, x): (s, x, 1.0) for s in states.split() for x in symbols.split()}
    for key, value in rules.items():
        state, symbol = key.split()
        after, output, *factor = value.split()
        out[state, symbol] = after, output, float(factor[0]) if factor else 1.0
    return out


def compose(first: Machine, second: Machine, starts: tuple[str, str]) -> tuple[Machine, str]:
    """The transducer that feeds ``first``'s output to ``second``, and its start state."""
    start, out = "|".join(starts), {}
    symbols, todo, seen = {x for _, x in first}, [starts], {starts}
    while todo:
        a, b = todo.pop()
        for symbol in symbols:
            next_a, middle, factor_a = first[a, symbol]
            next_b, output, factor_b = second[b, middle]
            out[f"{a}|{b}", symbol] = f"{next_a}|{next_b}", output, factor_a * factor_b
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                todo.append((next_a, next_b))
    return out, start


def grammar() -> tuple[Machine, str]:
    words = "word insult threat target negation report end"
    reported = _machine("plain quoted", words, {
        "plain report": "quoted word", "quoted insult": "quoted insult 0.6", "quoted threat": "quoted word",
        "quoted end": "plain end", "quoted report": "quoted word",
    })
    negated = _machine("n0 n1 n2 n3", words, {
        **{f"n{i} negation": "n3 word" for i in range(4)}, **{f"n{i} end": "n0 end" for i in range(4)},
        **{f"n{i} {x}": f"n{i - 1} {x}" for i in (1, 2, 3) for x in ("word", "target")},
        **{f"n{i} insult": "n0 insult 0.25" for i in (1, 2, 3)}, **{f"n{i} threat": "n0 word" for i in (1, 2, 3)},
    })
    aimed = _machine("free aimed", words, {
        "free target": "aimed target", "aimed insult": "aimed insult 1.25", "aimed threat": "aimed insult",
        "free threat": "armed threat", "aimed end": "free end",
    }) | _machine("armed", words, {"armed target": "aimed insult", "armed end": "free end"})
    both, start = compose(reported, negated, ("plain", "n0"))
    return compose(both, aimed, (start, "free"))


class ClauseScorer:
    """Scores texts with a term list: full words, word beginnings (``idio*``), beginnings that count
    once three words share them (``idio**``), of which each word brings a third, and threats that have
    a target (``hurt!``). Threats that are not listed weigh as much as a starter insult."""

    def __init__(self, terms: dict[str, float]):
        import ahocorasick

        self._machine, self._start = grammar()
        self._classes = {w: "target" for w in TARGETS} | {w: "negation" for w in NEGATIONS}
        self._classes |= {w: "report" for w in REPORTS} | {w: "threat" for w in THREATS}
        self._threats = {w: terms.get(f"{w}!", _STARTER_ODDS) for w in THREATS}
        self._odds = {t: odds for t, odds in terms.items() if odds and t[-1] not in "*!"}
        self._stems = {t.rstrip("*"): odds / 3 for t, odds in terms.items() if t.endswith("**")}
        self._stems |= {t[:-1]: odds for t, odds in terms.items() if t.endswith("*") and not t.endswith("**")}
        self._lengths = sorted({len(s) for s in self._stems})
        self._finder = ahocorasick.Automaton()
        for term in {*self._odds, *self._stems, *THREATS}:
            self._finder.add_word(term, len(term))
        self._finder.make_automaton()

    def _insult(self, word: str) -> float:
        return max([self._odds.get(word, 0.0), *(self._stems.get(word[:n], 0.0) for n in self._lengths)])

    def _clause(self, clause: str, found: dict[str, tuple[float, float]]) -> None:
        """Add the insults and aimed threats (``hurt!``) of a clause to ``found``, each with its odds and
        the largest factor it had so far."""
        state, waiting = self._start, []
        for word in _WORD.findall(clause):
            odds = self._insult(word)
            symbol = "insult" if odds else self._classes.get(word, "word")
            state, output, factor = self._machine[state, symbol]
            if symbol == "threat" and output != "word":  # counts as soon as the clause names a target
                waiting.append(word)
            if output == "insult" and symbol == "insult":
                found[word] = odds, max(factor, found.get(word, (0.0, 0.0))[1])
            elif output == "insult":
                found.update({f"{w}!": (self._threats[w], 1.0) for w in waiting})
                waiting = []

    def evidence(self, text: str) -> dict[str, tuple[float, float]]:
        """Odds and largest factor of each different insult and aimed threat of a text."""
        text, done, found = text.lower(), -1, {}
        for last, length in self._finder.iter(text):
            start = last - length + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            begin = start
            while begin > 0 and not _CLAUSE_END.match(text[begin - 1]):
                begin -= 1
            stop = _CLAUSE_END.search(text, last)
            done = stop.start() if stop else len(text)
            self._clause(text[begin:done], found)
        return found

    def score(self, text: str) -> float:
        total = _BIAS + sum(odds * factor for odds, factor in self.evidence(text).values())
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def terms_of(text: str) -> set[str]:
    """What a text offers for learning: its words, their beginnings (``idio*``), and the beginnings that
    at least three different words of the text share (``idio**``)."""
    words = {w for w in _WORD.findall(text.lower()) if len(w) > 2}
    stems = Counter(w[:n] for w in words for n in _LENGTHS if len(w) >= n)
    return words | {f"{s}*" for s in stems} | {f"{s}**" for s, n in stems.items() if n >= 3}


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and word beginnings with the number of toxic and clean texts they occur in. A term may have
    several rows, whose counts add up."""
    counts: tuple[Counter, Counter] = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_pydict({
            "term": pa.array(names, pa.string()), "toxic": pa.array([counts[1][t] for t in names], pa.int64()),
            "clean": pa.array([counts[0][t] for t in names], pa.int64()),
        })

    for batch in text_groups(batches, 1_000_000):
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(terms_of(text))
            if len(counts[0]) + len(counts[1]) > _HELD:
                yield counted()
                counts = Counter(), Counter()
    if counts[0] or counts[1]:
        yield counted()


def _matches(batches: Iterator[pa.RecordBatch], terms: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Numbers of the terms that occur in each text."""
    for batch in batches:
        found = [sorted(terms[t] for t in terms_of(text) if t in terms) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["terms"])


def _starters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starter insults and aimed threats with the toxic and clean texts they occur in. A text where the
    word is only quoted or negated counts in part."""
    scorer, counts = ClauseScorer(dict.fromkeys(INSULTS, _STARTER_ODDS)), (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            for term, (_, factor) in scorer.evidence(text).items():
                counts[toxic][term] += min(1.0, factor)
    names = sorted(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_pydict({
        "term": pa.array(names, pa.string()), "toxic": pa.array([counts[1][t] for t in names], pa.float64()),
        "clean": pa.array([counts[0][t] for t in names], pa.float64()),
    })


def starter_odds(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    """Log odds of a starter insult or aimed threat seen in so many of the labelled texts.

    The first weight counts like one more toxic text. A word that could not outweigh the bias alone
    is an everyday word and gets no weight, or many of them would add up in a long text.
    """
    prior = 1 / (1 + math.exp(-_STARTER_ODDS))
    odds = math.log(toxic + prior) - math.log(clean * n_toxic / n_clean + 1 - prior)
    return min(_MAX_ODDS, odds) if odds > -_BIAS else 0.0


def explaining(candidates: list[tuple[str, int, int]], texts: list[list[int]], n_clean: int) -> list[int]:
    """Numbers of the candidates (term, toxic texts, clean texts) that are needed to explain why
    ``texts`` are toxic, the one that explains most first.

    Copies of a toxic text share all their words, so many words look toxic that only keep company
    with an insult. A term counts for texts that no earlier term explains, and must still have
    enough evidence there.
    """
    holders: dict[int, set[int]] = {}
    for text, terms in enumerate(texts):
        for term in terms:
            holders.setdefault(term, set()).add(text)
    chosen, odds = [], math.log((len(texts) + n_clean) / max(1, len(texts)))
    while holders:
        best = max(holders, key=lambda t: (len(holders[t]) - 2 * candidates[t][2], -len(candidates[t][0]), -t))
        explained = holders.pop(best)
        if 2 * len(explained) * odds < _MIN_EVIDENCE or len(explained) <= 2 * candidates[best][2]:
            break
        chosen.append(best)
        holders = {t: left for t, own in holders.items() if (left := own - explained)}
    return chosen


def learn_terms(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Term list from documents with ``text`` and ``toxic`` (0 or 1): the starter insults, the threats
    and the terms that mark toxic documents, with their log odds.

    Reads about ``sample`` documents of each class, chosen by the hash of their text, and counts
    copies of a text once. Rows with a missing label or text are left out; without any rows the
    starter list stays as it is.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int")).where("text IS NOT NULL AND toxic IN (0, 1)")
    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    limit = F.lit(0)
    for label, size in sizes.items():
        limit = F.when(F.col("toxic") == label, math.ceil(_BUCKETS * min(1.0, sample / size))).otherwise(limit)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(_BUCKETS)) < limit)
    chosen = stored(chosen.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity_sample")
    counts = map_batches(chosen, lambda batches: _terms(batches), "term string, toxic long, clean long")
    n = {row["toxic"]: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 1), n.get(0, 1)
    share = n_toxic / (n_toxic + n_clean)
    total = F.col("toxic") + F.col("clean")
    gain = F.col("toxic") * F.log(F.col("toxic") / (total * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (total * (1 - share)))
    ).otherwise(0.0)
    rates = F.col("toxic") / n_toxic, F.col("clean") / n_clean
    kept = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("evidence", 2 * gain)
        .where((F.col("toxic") > 1) & (F.col("evidence") >= _MIN_EVIDENCE) & (rates[0] >= _MIN_PRECISION * (rates[0] + rates[1])))
        .orderBy(F.desc("evidence"), "term").collect()
    )
    odds = dict.fromkeys([*INSULTS, *(f"{w}!" for w in THREATS)], _STARTER_ODDS)
    seen = map_batches(chosen, lambda batches: _starters(batches), "term string, toxic double, clean double")
    for row in seen.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect():
        odds[row["term"]] = starter_odds(row["toxic"], row["clean"], n_toxic, n_clean)
    candidates = [(row["term"], row["toxic"], row["clean"]) for row in kept]
    if not candidates:
        return odds
    numbers = {term: i for i, (term, _, _) in enumerate(candidates)}
    toxic = chosen.where("toxic = 1").select("text")
    texts = [row["terms"] for row in map_batches(toxic, lambda b: _matches(b, numbers), "terms array<int>").collect()]
    for i in explaining(candidates, texts, n_clean):
        term, seen, clean = candidates[i]
        odds[term] = min(_MAX_ODDS, math.log((seen + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1)))
    return odds


def _score_batches(batches: Iterator[pa.RecordBatch], terms: dict[str, float]) -> Iterator[pa.RecordBatch]:
    scorer = ClauseScorer(terms)
    for batch in text_groups(batches):
        scores = np.array([scorer.score(text or "") for text in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "toxicity"])


def score_toxicity(docs: DataFrame, terms: dict[str, float]) -> DataFrame:
    """``docs`` with column ``toxicity`` (0 to 1) for their ``text``; an older column of that name
    is replaced."""
    docs = docs.drop("toxicity")
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())])
    return map_batches(docs, lambda batches: _score_batches(batches, terms), schema)


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by the checksum of their id, that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of about ``sample`` documents of each class.

    They are drawn from ``labels`` (``doc_id``, ``toxic``) alone, by the hash of their id. Only this
    short list travels, and every text is read where it lies. A document with several labels is toxic
    if one of them says so.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labels = stored(labels, "toxicity_labels")
    limit = F.lit(0)
    for row in labels.groupBy("toxic").count().collect():
        limit = F.when(F.col("toxic") == row["toxic"], math.ceil(_BUCKETS * min(1.0, sample / row["count"]))).otherwise(limit)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS)) < limit)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity_texts")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the held-out ones marked so that scores can be judged: nothing
    is learned from them."""
    docs, labels = documents(spark, data_dir), load(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(docs, learn_terms(labelled_sample(docs, labels)))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
