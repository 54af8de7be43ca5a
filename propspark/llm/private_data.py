"""Personal data in texts: exact patterns, extended by a skip-chain random field.

Patterns find e-mail and IP addresses, card and phone numbers. A conditional
random field then labels every token with a digit or an @ sign. Its edges join
neighbouring tokens and, as skip edges, every occurrence of a token with a node
that all its occurrences in the document share; loopy message passing carries what one occurrence reveals to
the others. So a number that is once written as a phone number is also found
where it lacks the country code, and access keys named once are found again.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.samples import distinct_texts
from propspark.llm.words import slices, text_column

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
# Label 0 is "no personal data"; kind i has label i + 1.
N_LABELS = len(KINDS) + 1
N_FEATURES = 1 << 12

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SOME = re.compile("[0-9@]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
SECRET = re.compile(r"(?i)\b(?:token|secret|password|api[_-]?key|access[_-]?key)\s*[=:]\s*[\"']?([A-Za-z0-9+/_-]{16,})")

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Addresses and numbers that the patterns accept, by kind and start."""
    found: list[Span] = []
    if not SOME.search(text):
        return found
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, m.start(), m.end()))
    return found


class Graph(NamedTuple):
    """Tokens of several texts with their features, known labels (-1: none), and edges between them.

    ``taught`` holds the labels to learn from: those known, and for tokens that
    repeat a recognised one its label. ``skip`` joins tokens to shared nodes,
    which are numbered after all tokens; ``shared`` has their known labels.
    """

    row: np.ndarray
    span: np.ndarray
    features: np.ndarray
    known: np.ndarray
    taught: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    shared: np.ndarray


def _features(text: str, start: int, end: int) -> list[int]:
    token = text[start:end]
    shape = re.sub("[0-9]+", lambda m: f"9{len(m[0])}", re.sub("[A-Za-zÀ-ɏ]+", "a", token[:64]))
    digits = sum("0" <= c <= "9" for c in token)
    before = text[max(0, start - 24) : start].split()[-2:]
    names = (f"shape {shape}", f"digits {min(digits, 20)}", f"length {min(len(token), 64)}", f"at {'@' in token}",
             f"before {' '.join(before).lower()}", f"sign {token[0] if not token[0].isalnum() else ''}")
    return [zlib.crc32(name.encode()) % N_FEATURES for name in names]


def build_graph(texts: list[str], spans: list[list[Span]]) -> Graph:
    """Graph of all tokens with a digit or an @ sign; tokens in ``spans`` have known labels."""
    row, place, features, known, taught, chain, skip, shared = [], [], [], [], [], [], [], []
    for i, (text, found) in enumerate(zip(texts, spans)):
        if not SOME.search(text):
            continue
        label = sorted((start, end, kind + 1) for kind, start, end in found)
        keys: list[str] = []
        k, before = 0, -2
        for m in TOKEN.finditer(text):
            start, end = m.span()
            while k < len(label) and label[k][1] <= start:
                k += 1
            node = len(row)
            row.append(i)
            place.append((start, end))
            features.append(_features(text, start, end))
            known.append(label[k][2] if k < len(label) and label[k][0] < end else -1)
            if start - before == 1:
                chain.append((node - 1, node))
            before = end
            digits = re.sub("[^0-9]", "", m[0])
            key = digits if len(digits) >= 7 else m[0].strip(".,;:!?()\"'").lower()
            keys.append(key)
        labels = known[len(known) - len(keys) :]
        # Short tokens, such as an area code, say too little to be the same thing again.
        named = {key: kind for key, kind in zip(keys, labels) if kind > 0 and len(key) >= 7}
        taught += [kind if kind > 0 else named.get(key, 0) for key, kind in zip(keys, labels)]
        times, nodes = Counter(keys), {}
        for node, key in enumerate(keys, len(known) - len(keys)):
            if times[key] > 1:
                if key not in nodes:
                    nodes[key] = len(shared)
                    shared.append(named.get(key, -1))
                skip.append((node, nodes[key]))
    ints = lambda values, width: np.array(values, np.int64).reshape(-1, width)
    return Graph(np.array(row, np.int64), ints(place, 2), ints(features, 6), np.array(known, np.int64),
                 np.array(taught, np.int64), ints(chain, 2), ints(skip, 2) + [0, len(row)], np.array(shared, np.int64))


class Field(NamedTuple):
    """Fitted potentials: token features, neighbouring labels and labels of repeated tokens."""

    node: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def fit_field(graph: Graph, steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Fit by pseudo-likelihood: each token's label given its features and its neighbours' labels."""
    label = graph.taught
    one_hot = np.eye(N_LABELS)[label]
    beside = [np.zeros((len(label), N_LABELS)) for _ in range(2)]
    np.add.at(beside[0], graph.chain[:, 0], one_hot[graph.chain[:, 1]])
    np.add.at(beside[0], graph.chain[:, 1], one_hot[graph.chain[:, 0]])
    beside[1][graph.skip[:, 0]] = np.eye(N_LABELS)[np.maximum(graph.shared, 0)][graph.skip[:, 1] - len(label)]
    node = np.zeros((N_FEATURES, N_LABELS))
    pair = np.zeros((2, N_LABELS, N_LABELS))
    for _ in range(steps if len(label) else 0):
        score = node[graph.features].sum(1) + beside[0] @ pair[0] + beside[1] @ pair[1]
        p = np.exp(score - score.max(1, keepdims=True))
        gap = (one_hot - p / p.sum(1, keepdims=True)) / len(label) ** 0.5 / 10
        step = np.zeros_like(node)
        np.add.at(step, graph.features.ravel(), np.repeat(gap, graph.features.shape[1], 0))
        node += rate * step - decay * node
        for i in range(2):
            change = beside[i].T @ gap
            pair[i] += rate * (change + change.T) / 2 - decay * pair[i]
    return Field(node, *pair)


def infer(graph: Graph, field: Field, rounds: int = 10) -> np.ndarray:
    """Label probabilities of all tokens by loopy message passing."""
    own = np.concatenate([field.node[graph.features].sum(1), np.zeros((len(graph.shared), N_LABELS))])
    known = np.concatenate([graph.known, graph.shared])
    fixed = known >= 0
    own[fixed] = np.where(np.arange(N_LABELS) == known[fixed, None], 0.0, -50.0)
    edges = np.concatenate([graph.chain, graph.skip])
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    pair = np.concatenate([np.broadcast_to(p, (len(e), N_LABELS, N_LABELS))
                           for p, e in ((field.chain, graph.chain), (field.skip, graph.skip))] )
    pair = np.concatenate([pair, pair])  # potentials are symmetric
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    message = np.zeros((len(source), N_LABELS))
    belief = own
    for _ in range(rounds if len(edges) else 0):
        sent = np.logaddexp.reduce((belief[source] - message[back])[:, :, None] + pair, axis=1)
        message = (message + sent - np.logaddexp.reduce(sent, axis=1)[:, None]) / 2
        belief = own.copy()
        np.add.at(belief, target, message)
    belief = belief[: len(graph.row)]
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True)


def added_spans(texts: list[str], graph: Graph, probability: np.ndarray) -> list[list[Span]]:
    """Spans of tokens that the field labels and no pattern covers; neighbours of one kind are joined."""
    found: list[list[Span]] = [[] for _ in texts]
    label = probability.argmax(1)
    for i in np.flatnonzero((graph.known < 0) & (label > 0) & (probability.max(1) > 0.5)).tolist():
        row, (start, end), kind = int(graph.row[i]), graph.span[i].tolist(), int(label[i]) - 1
        while start < end and not texts[row][start].isalnum() and texts[row][start] not in "+(":
            start += 1
        while start < end and not texts[row][end - 1].isalnum():
            end -= 1
        if start < end:
            last = found[row][-1] if found[row] else None
            if last and last[0] == kind and start - last[2] == 1:
                found[row][-1] = (kind, last[1], end)
            else:
                found[row].append((kind, start, end))
    return found


def _hinted(text: str) -> list[Span]:
    return base_spans(text) + [(4, *m.span(1)) for m in SECRET.finditer(text) if SOME.search(m[1])]


def find_private_data(
    documents: DataFrame, *, text_col: str = "text", sample: int = 2000, sample_chars: int = 20_000
) -> DataFrame:
    """Find personal data in every text.

    One row per document: ``document`` (the whole input row), ``base`` and
    ``spans``, both arrays of (kind, start, end) in code points, end exclusive,
    ordered by kind and start. ``base`` holds what the patterns find; ``spans``
    adds what the field finds, which is trained on at most ``sample`` different
    texts with digits, each of up to ``sample_chars`` characters. A null text
    has no spans.
    """
    marked = documents.where(F.col(text_col).rlike("[0-9]{3}|@"))
    texts = [r.text for r in sorted(distinct_texts(marked, text_col, sample, sample_chars).collect())]
    field = fit_field(build_graph(texts, [_hinted(t) for t in texts]))
    shared = documents.sparkSession.sparkContext.broadcast(field)  # about 200 KB

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("document").field(text_col) if batch.num_rows else None
            plain = pa.RecordBatch.from_arrays([batch.column("document"), text], ["document", "text"])
            for part in slices(plain, "text"):
                texts = text_column(part.column("text")).to_pylist()
                base = [base_spans(t) for t in texts]
                # A key that is named once tells its other occurrences; the field labels the keys themselves.
                graph = build_graph(texts, [_hinted(t) for t in texts])
                graph = graph._replace(known=np.where(graph.known == len(KINDS), -1, graph.known))
                more = added_spans(texts, graph, infer(graph, shared.value)) if len(graph.row) else base
                every = [sorted({*b, *m}) for b, m in zip(base, more)]
                named = lambda lists: pa.array(
                    [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans] for spans in lists], SPANS)
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), named(base), named(every)], ["document", "base", "spans"])

    kind = documents.schema.simpleString()
    spans = "array<struct<kind: string, start: int, end: int>>"
    return documents.select(F.struct("*").alias("document")).mapInArrow(
        find, f"document {kind}, base {spans}, spans {spans}")


def redacted(found: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of ``find_private_data`` with every span replaced by its kind in brackets."""
    # Spans of different kinds may overlap: each starts no earlier than the one before ended.
    pieces = F.expr(f"""aggregate(
        array_sort(spans, (a, b) -> CASE WHEN a.start <> b.start THEN a.start - b.start ELSE b.end - a.end END),
        struct('' AS text, 0 AS at),
        (a, s) -> IF(s.end <= a.at, a, struct(
            concat(a.text, substring(document.`{text_col}`, a.at + 1, greatest(s.start - a.at, 0)), '[', upper(s.kind), ']') AS text,
            s.end AS at)),
        a -> concat(a.text, substring(document.`{text_col}`, a.at + 1)))""")
    return found.withColumn("clean", F.when(F.size("spans") > 0, pieces).otherwise(F.col(f"document.{text_col}"))).select(
        F.col("document").withField(text_col, F.col("clean")).alias("document")).select("document.*")
