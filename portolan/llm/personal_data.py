"""Personal data in texts: exact patterns, completed by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards (with a valid check digit) and phone
numbers with a country code. Other mentions of the same data often miss a pattern: a phone number
repeated without its code, an address cut short. A random field over the tokens with a digit or an
"@" labels these. Neighbours share a potential, and so do repeated or similar tokens anywhere in
the document (the skips), so that evidence for one mention reaches all. Loopy belief propagation
gives each token's label; tokens inside pattern matches are fixed.

The field learns from the patterns' own matches in a bounded sample of documents. Positions count
code points; ends are exclusive. Missing and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.llm.tables import documents, map_batches, text_groups

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 10_000
_SURE = 0.9
_SETTLED, _ROUNDS = 1e-3, 1_000  # messages pass until they change less; the second only ends loops that never settle
_STEPS = 300

_ANY = re.compile(r"[0-9@]")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is only tried from its first one: what fails there fails from inside as well.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9@]\S*")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, "@" and host; found from each "@", so long words cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield start, end
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))


def _valid_card(found: str) -> bool:
    digits = [int(c) for c in reversed(found) if c not in " -"]
    if not 13 <= len(digits) <= 19:
        return False
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, by kind and place. A match that fails its check is dropped and
    the search goes on behind it."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [
        ("ip", *m.span()) for m in _IP.finditer(text)
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))
    ]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if _valid_card(m[0])]
    return spans + [
        ("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15
    ]


def _tokens(text: str) -> list[tuple[int, int]]:
    """Places of the tokens that hold a digit or "@"."""
    out, end = [], 0
    for m in _TOKEN.finditer(text):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        out.append((start, end))
    return out


def _features(text: str, tokens: list[tuple[int, int]]) -> np.ndarray:
    rows = []
    for start, end in tokens:
        token = text[start:end].strip(".,;:!?")
        digits = sum(c.isdigit() for c in token)
        rows.append((
            1, "@" in token, min(digits, 20) / 10, digits >= 13, digits >= 7, token.count(".") == 3, min(token.count("."), 5) / 5,
            token[:1] == "+", "(" in token, "-" in token, digits == len(token), any(c.isalpha() for c in token),
            min(len(token), 40) / 40, text[max(0, start - 2):start].strip()[-1:] == ")",
        ))
    return np.array(rows, float).reshape(len(tokens), -1)


def _likenesses(token: str) -> set[str]:
    """Keys that similar tokens share: equal letters and digits, equal last digits of longer numbers,
    and equal names before an "@"."""
    core = "".join(c for c in token if c.isalnum())
    digits = "".join(c for c in token if c.isdigit())
    name = "".join(c for c in token.partition("@")[0] if c.isalnum()) if "@" in token else ""
    keys = {core} if len(core) >= (5 if core == digits else 3) else set()
    return keys | ({f"#{digits[-7:]}"} if len(digits) >= 7 else set()) | ({f"{name}@"} if len(name) >= 3 else set())


def _edges(text: str, tokens: list[tuple[int, int]], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that share a potential, and whether each is a skip.

    Each token is linked to the first one like it that has a label, or else to the first like it. So
    evidence is one step away however often and however far apart a token is repeated.
    """
    pairs, first, known = [], {}, labels.tolist()
    keys = [_likenesses(text[start:end].lower()) for start, end in tokens]
    for i in sorted(range(len(tokens)), key=lambda i: (known[i] == 0, i)):
        linked = {first.setdefault(key, i) for key in keys[i]}
        pairs += [(j, i, 1) for j in linked if j != i]
    pairs += [(i - 1, i, 0) for i in range(1, len(tokens)) if tokens[i][0] - tokens[i - 1][1] <= 1]
    table = np.array(pairs, np.int64).reshape(-1, 3)
    return table[:, :2], table[:, 2]


def _labels(tokens: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """0 for tokens outside all spans, else 1 + the number of the span's kind."""
    out, ordered, at = np.zeros(len(tokens), np.int64), sorted(spans, key=lambda s: s[1]), 0
    for i, (start, end) in enumerate(tokens):
        while at < len(ordered) and ordered[at][2] <= start:
            at += 1
        for kind, first, last in ordered[at : at + len(KINDS)]:
            if first < end and last > start:
                out[i] = 1 + KINDS.index(kind)
                break
    return out


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature vectors and labels of tokens, and label pairs on edges, for learning."""
    for batch in text_groups(batches):
        rows = {"features": [], "labels": [], "pairs": []}
        for text in batch.column("text").to_pylist():
            if not text or not _ANY.search(text):
                continue
            tokens = _tokens(text)
            labels = _labels(tokens, pattern_spans(text))
            edges, skips = _edges(text, tokens, labels)
            rows["features"].append(_features(text, tokens).ravel())
            rows["labels"].append(labels)
            rows["pairs"].append((skips * 25 + labels[edges[:, 0]] * 5 + labels[edges[:, 1]]).ravel())
        yield pa.RecordBatch.from_arrays([
            pa.array(rows["features"], pa.list_(pa.float64())), pa.array(rows["labels"], pa.list_(pa.int64())),
            pa.array(rows["pairs"], pa.list_(pa.int64())),
        ], names=list(rows))


class SkipChainField:
    """Potentials of the random field: ``weights`` for features, ``chain`` and ``skip`` for edges."""

    def __init__(self, weights: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.weights, self.edge = weights, np.stack([chain, skip])

    def beliefs(self, text: str, tokens: list[tuple[int, int]], fixed: np.ndarray) -> np.ndarray:
        """Probability of each label for each token, by loopy belief propagation."""
        node = _features(text, tokens) @ self.weights
        known = np.flatnonzero(fixed)
        node[known] = -50.0
        node[known, fixed[known]] = 0.0
        edges, skips = _edges(text, tokens, fixed)
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        potential = np.concatenate([self.edge[skips], self.edge[skips].transpose(0, 2, 1)])
        messages, back = np.zeros((len(source), node.shape[1])), np.roll(np.arange(len(source)), len(edges))
        total = node
        for _ in range(_ROUNDS if len(edges) else 0):
            out = (total[source] - messages[back])[:, :, None] + potential
            top = out.max(axis=1)
            out = top + np.log(np.exp(out - top[:, None, :]).sum(axis=1))
            before, messages = messages, 0.5 * messages + 0.5 * (out - out.max(axis=1, keepdims=True))
            if np.abs(messages - before).max() < _SETTLED:
                break
            total = node.copy()
            np.add.at(total, target, messages)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Spans of the patterns, and those that the field adds to them."""
        if not _ANY.search(text):
            return [], []
        found = pattern_spans(text)
        tokens = _tokens(text)
        fixed = _labels(tokens, found)
        if fixed.all():
            return found, []
        belief = self.beliefs(text, tokens, fixed)
        added: list[Span] = []
        for i in np.flatnonzero((fixed == 0) & (belief[:, 1:].max(axis=1) >= _SURE)).tolist():
            kind, (start, end) = KINDS[int(belief[i, 1:].argmax())], tokens[i]
            end = start + len(text[start:end].rstrip(".,;:!?"))
            if added and added[-1][0] == kind and start - added[-1][2] <= 1:
                added[-1] = kind, added[-1][1], end
            else:
                added.append((kind, start, end))
        return found, added


def learn_field(docs: DataFrame, sample: int = SAMPLE) -> SkipChainField:
    """A field for column ``text`` of ``docs``, learned from about ``sample`` documents that are chosen
    by the hash of their text. Without any match in them it labels nothing."""
    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    kind = "features array<double>, labels array<long>, pairs array<long>"
    rows = map_batches(chosen, lambda batches: _examples(batches), kind).collect()
    labels = np.concatenate([np.zeros(0, np.int64), *(np.array(r["labels"], np.int64) for r in rows)])
    width = _features("0", [(0, 1)]).shape[1]
    features = np.concatenate([np.zeros(0), *(np.array(r["features"]) for r in rows)]).reshape(-1, width)
    n = len(KINDS) + 1
    weights, truth = np.zeros((width, n)), np.eye(n)[labels]
    weights[0, 0] = 2.0
    for _ in range(_STEPS if len(labels) else 0):
        guess = np.exp(features @ weights - (features @ weights).max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        weights += 2.0 * (features.T @ (truth - guess) / len(labels) - 1e-4 * weights)
    pairs = np.bincount(np.concatenate([np.zeros(0, np.int64), *(np.array(r["pairs"], np.int64) for r in rows)]), minlength=2 * n * n)
    # Counts start from "equal labels are likelier", which few examples then cannot undo. Where only one
    # of two like tokens has a label, the patterns may have missed the other, so these pairs don't count.
    pairs = pairs.reshape(2, n, n)
    pairs[1, 0, 1:] = pairs[1, 1:, 0] = 0
    counts = pairs + np.array([1.0, 0.02])[:, None, None] + 4.0 * np.eye(n)
    counts = counts + counts.transpose(0, 2, 1)
    joint = counts / counts.sum(axis=(1, 2), keepdims=True)
    lift = np.log(joint / (joint.sum(axis=2, keepdims=True) * joint.sum(axis=1, keepdims=True)))
    # Mentions of the same thing say more about each other than neighbours do.
    return SkipChainField(weights, np.clip(lift[0], -3.0, 3.0), np.clip(lift[1], -8.0, 8.0))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind, as in ``<email>``."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"<{kind}>"]
        elif stop <= end:
            continue
        end = max(end, stop)
    return "".join([*out, text[end:]])


def _find(batches: Iterator[pa.RecordBatch], field: SkipChainField) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())])
    for batch in text_groups(batches):
        spans, texts = [], []
        for text in batch.column("text").to_pylist():
            found, added = field.spans(text or "")
            rows = [(*s, False) for s in found] + [(*s, True) for s in added]
            rows.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            spans.append([dict(zip(("kind", "start", "end", "added"), row)) for row in rows])
            texts.append(masked(text, found + added) if rows else text)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(spans, pa.list_(span)), pa.array(texts, pa.string())],
            names=[*batch.schema.names, "personal_data", "masked_text"],
        )


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with ``personal_data`` (spans by kind and start; ``added`` marks those of the random
    field) and ``masked_text``. Existing columns of these names are replaced."""
    docs = docs.drop("personal_data", "masked_text")
    kind = T.ArrayType(T.StructType.fromDDL("kind string, start int, end int, added boolean"))
    schema = T.StructType([*docs.schema.fields, T.StructField("personal_data", kind), T.StructField("masked_text", T.StringType())])
    return map_batches(docs, lambda batches: _find(batches, field), schema)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: pattern matches of each kind, a digest of these, and all
    spans as ``kind:start:end``."""
    docs = documents(spark, data_dir)
    found = find_personal_data(docs, learn_field(docs)).drop("text", "masked_text")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("personal_data", lambda s: ~s.added)
    number = lambda kind: F.size(F.filter(base, lambda s: s.kind == kind))
    return found.select(
        "doc_id",
        *[number(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("personal_data")).alias("spans"),
    )
