"""Find personal data by fixed patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. A random field then
labels all number-like tokens of a document together. A token's length, grouping, check digit and
neighbouring words speak for or against each label, with weights learned from the tokens that the
patterns recognise in the whole corpus. Neighbours form a chain, and skip edges tie tokens with equal or
similar digits however far apart they are, so what is known of one place counts at all others.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9])*+")
_DIGITS, _NOT_DIGIT = re.compile(r"[0-9]+"), re.compile(r"[^0-9]+")

# Numbers of fewer digits repeat by chance and are never tied by skip edges.
MIN_TIED_DIGITS = 9
# No kind has more digits than a card number; longer runs are several numbers side by side.
LONGEST = 19
# Log potential of a label that a pattern gave: no number of unlabelled repeats outweighs it.
RECOGNISED = 1e6
ROUNDS = 20
NEAR = 3
# Features: length class and check digit, last group of digits, being part of a word, and the words around.
SHAPES, GROUPS, INSIDE, WORDS = 5, 8, 2, 256
FEATURES = SHAPES + GROUPS + INSIDE + 2 * WORDS
# No single feature shifts a label by more than this.
MOST_EVIDENCE = 4.0
_WORD_BEFORE, _WORD_AFTER = re.compile(r"([^\W\d_]+)[\W_]*$"), re.compile(r"[\W_]*([^\W\d_]+)")


class Potentials(NamedTuple):
    """Log potentials: no label where no pattern matched, equal labels on chain and skip edges, and what
    each feature adds to every label (rows: features; none: features are not looked at)."""

    outside: float
    chain: float
    skip: float
    evidence: np.ndarray | None = None


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Leftmost non-overlapping matches of each kind, in time linear in the text."""
    out: dict[str, list[Span]] = {k: [] for k in KINDS}
    last = 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                out["email"].append((start, m.end()))
                last = m.end()
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or "0") <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            out["ip"].append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                out["card"].append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                out["phone"].append(m.span())
    return out


class Graph(NamedTuple):
    """Number-like tokens of a document, the label a pattern gave them (0: none), their edges and features."""

    spans: list[Span]
    labels: np.ndarray
    chain: list[Span]
    skip: list[Span]
    features: np.ndarray


def token_features(text: str, start: int, end: int) -> list[int]:
    """One number for each group of features. The marks that patterns decide by, such as a plus, are left out."""
    groups = [g for g in _NOT_DIGIT.split(text[start:end]) if g]
    digits = "".join(groups)
    card = 16 <= len(digits) <= LONGEST and passes_luhn(digits)
    shape = 0 if len(digits) < MIN_TIED_DIGITS else 1 if len(digits) < 13 else 2 if len(digits) < 16 else 3 + card
    inside = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
    before, after = _WORD_BEFORE.search(text[max(0, start - 24):start]), _WORD_AFTER.match(text[end:end + 24])
    word = lambda m: zlib.crc32(m[1].lower().encode()) % (WORDS - 1) + 1 if m else 0
    out = [shape, min(len(groups[-1]) if groups else 0, GROUPS - 1), int(inside), word(before), word(after)]
    return [sum((SHAPES, GROUPS, INSIDE, WORDS)[:k]) + f for k, f in enumerate(out)]


def token_graph(text: str, found: dict[str, list[Span]]) -> Graph:
    """Tokens are the pattern matches and all other numbers.

    A skip edge ties each token to the first recognised one with the same digits, or else to the first
    whose last nine digits agree (a number with and without its country code); without a recognised one, to
    the first such token of any kind. Every repeat is one step from that token, and a number repeated a
    thousand times adds a thousand edges.
    """
    items = sorted((s, e, k + 1) for k, kind in enumerate(KINDS) for s, e in found[kind])
    taken: list[tuple[int, int, int]] = []
    for item in items:
        if not taken or item[0] >= taken[-1][1]:
            taken.append(item)
    tokens, at = [], 0
    for m in _NUMBER.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            apart = [m] if len(_NOT_DIGIT.sub("", m[0])) <= LONGEST else _DIGITS.finditer(text, *m.span())
            tokens += [(*x.span(), 0) for x in apart if len(_NOT_DIGIT.sub("", x[0])) >= MIN_TIED_DIGITS]
    tokens = sorted(tokens + taken)
    chain = [(i - 1, i) for i in range(1, len(tokens)) if tokens[i][0] - tokens[i - 1][1] <= NEAR]
    keys, known, seen = [], {}, {}
    for i, (s, e, label) in enumerate(tokens):
        word = text[s:e]
        digits = _NOT_DIGIT.sub("", word)
        keys.append([word] if "@" in word else [digits, "~" + digits[-MIN_TIED_DIGITS:]] if len(digits) >= MIN_TIED_DIGITS else [])
        for key in keys[-1]:
            seen.setdefault(key, i)
            if label:
                known.setdefault(key, i)
    skip = []
    for i, own in enumerate(keys):
        first = next((known[key] for key in own if key in known), next((seen[key] for key in own if seen[key] != i), i))
        if first != i:
            skip.append((first, i))
    features = np.array([token_features(text, s, e) for s, e, _ in tokens], int).reshape(len(tokens), 5)
    return Graph([t[:2] for t in tokens], np.array([t[2] for t in tokens], int), chain, skip, features)


def message_passing(graph: Graph, weights: Potentials, rounds: int = ROUNDS) -> np.ndarray:
    """Log belief in every label of each token, up to a constant, by damped loopy belief propagation."""
    n, kinds = len(graph.labels), len(KINDS) + 1
    own = np.zeros((n, kinds))
    if weights.evidence is not None and n:
        own += weights.evidence[graph.features].sum(1)
    own[np.arange(n), graph.labels] += np.where(graph.labels > 0, RECOGNISED, weights.outside)
    edges = np.array(graph.chain + graph.skip, int).reshape(-1, 2)
    if not len(edges):
        return own
    tie = np.repeat([weights.chain, weights.skip], [len(graph.chain), len(graph.skip)])
    source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
    tie = np.concatenate([tie, tie])
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    sent = np.zeros((len(source), kinds))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, sent)
        out = belief[source] - sent[back]
        out -= out.max(1, keepdims=True)
        mass = np.exp(out)
        # Equal labels gain exp(tie), all others one: a sum over all labels plus the bonus.
        new = np.log(mass.sum(1, keepdims=True) + mass * np.expm1(tie)[:, None])
        new -= new.max(1, keepdims=True)
        if np.abs(new - sent).max() < 1e-4:
            break
        sent = 0.3 * sent + 0.7 * new
    belief = own.copy()
    np.add.at(belief, target, sent)
    return belief


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[str]:
    for row in range(batch.num_rows):  # one text at a time becomes a Python string
        yield batch.column(column)[row].as_py() or ""


def learn_potentials(docs: DataFrame) -> Potentials:
    """Potentials from how pattern labels are spread over all documents.

    Counted on the cluster: features by label, and edges with equal and different labels at their ends
    (a skip edge counts only if both carry one). A feature's evidence for a label is the log ratio of its
    shares among tokens with that label and without any. One row per feature and label reaches the driver.
    """
    kinds = len(KINDS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES * kinds + 6, np.int64)
        for batch in batches:
            for text in _texts(batch, 0):
                graph = token_graph(text, pattern_spans(text))
                if not len(graph.labels):
                    continue
                np.add.at(total, graph.features * kinds + graph.labels[:, None], 1)
                edges = total[FEATURES * kinds:]
                edges[0] += (graph.labels == 0).sum()
                edges[1] += len(graph.labels)
                for k, ends in ((2, graph.chain), (4, graph.skip)):
                    for a, b in ends:
                        if graph.labels[a] and graph.labels[b]:
                            edges[k + (graph.labels[a] != graph.labels[b])] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["at", "n"])

    total = np.zeros(FEATURES * kinds + 6)
    for at, n in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        total[at] = n
    free, every, chain_same, chain_other, skip_same, skip_other = total[FEATURES * kinds:]
    seen, evidence = total[:FEATURES * kinds].reshape(FEATURES, kinds) + 0.5, []
    for group in np.split(seen, np.cumsum((SHAPES, GROUPS, INSIDE, WORDS))):
        share = np.log(group / group.sum(0))
        evidence.append(np.clip(share - share[:, :1], -MOST_EVIDENCE, MOST_EVIDENCE))
    outside = np.log((free + 1) / (every - free + 1))
    return Potentials(float(np.clip(outside, 2.0, 4.0)),
                      float(np.clip(np.log((chain_same + 1) / (chain_other + 1)), 0.0, 1.0)),
                      float(np.clip(np.log((skip_same + 100) / (skip_other + 1)), 0.0, 8.0)), np.concatenate(evidence))


def find_spans(text: str, weights: Potentials) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Pattern matches and all spans with those that the random field adds, by kind."""
    base = pattern_spans(text)
    graph = token_graph(text, base)
    more = {k: list(v) for k, v in base.items()}
    for span, before, label in zip(graph.spans, graph.labels, message_passing(graph, weights).argmax(1), strict=True):
        if label and not before:
            more[KINDS[label - 1]].append(span)
    return base, {k: sorted(v) for k, v in more.items()}


def _joined(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{s}:{e}" for kind in KINDS for s, e in spans[kind])


def find_personal_data(docs: DataFrame, weights: Potentials | None = None) -> DataFrame:
    """Personal data in every text: counts per kind, a digest of the pattern matches and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive. Null and empty texts have none. Rows
    keep their number, repeated rows get equal results; only doc_id and text are read.
    """
    weights = weights or learn_potentials(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in _texts(batch, 1):
                base, found = find_spans(text, weights)
                counts.append([len(base[k]) for k in KINDS])
                digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                spans.append(_joined(found))
            columns = np.array(counts, np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(columns[:, k]) for k in range(len(KINDS))], pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole documents table."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
