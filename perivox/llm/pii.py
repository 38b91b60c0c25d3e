"""Personal data: candidates judged by gradient-boosted trees.

Strict patterns with checks (address parts, Luhn digits) give the base spans,
which always stay.  Generous patterns propose further spans that may overlap;
boosted trees score each by its format and the words before it, and those
above their kind's threshold are added.  The trees and thresholds are trained
on phrases that this module makes up.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.llm.batches import bounded, texts

KINDS = ("email", "ip", "card", "phone", "secret")


class Span(NamedTuple):
    """A kind of personal data and its code points, the end exclusive."""

    start: int
    kind: str
    end: int


LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Every host after an @, with the characters before it that a mailbox may have."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        host = HOST.match(text, at) if start < at else None
        if host:
            yield Span(start, "email", host.end())
            done = at = host.end()
        else:
            at += 1


def base_spans(text: str) -> list[Span]:
    """Spans that pass the strict patterns and their checks, in order."""
    spans = list(_emails(text))
    spans += [Span(m.start(), "ip", m.end()) for m in ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                     for part in m[0].split("."))]
    spans += [Span(m.start(), "card", m.end()) for m in CARD.finditer(text)
              if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [Span(m.start(), "phone", m.end()) for m in PHONE.finditer(text)
              if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


# Generous patterns of each kind.  Numbers start where no other number ends.
CANDIDATES = (
    ("email", re.compile(r"(?<!\w)\w[\w.]{0,63} ?[\[(]? ?(?:at|AT) ?[\])]? ?\w[\w-]{0,63} ?[\[(]? ?(?:dot|DOT) ?[\])]? ?[a-z]{2,6}\b")),
    ("email", re.compile(r"(?<!\w)\w[\w.+-]{0,63} ?[\[(] ?(?:at|AT) ?[\])] ?\w[\w-]{0,63}(?:\.\w[\w-]{0,63})+")),
    ("ip", re.compile(r"(?<![\w:])(?=:*[0-9a-fA-F])(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,6})?::"
                      r"(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,6})?(?![\w:])")),
    ("ip", re.compile(r"(?<![0-9a-fA-F:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![0-9a-fA-F:])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,7}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9+])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])")),
    ("secret", re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+")),
)
# Hosts and mailboxes with letters beyond ASCII, of scripts that put spaces between words.
WIDE_HOST = re.compile(r"@(?:[^\W_\u0E00-\U0010FFFF]|-)+(?:\.(?:[^\W_\u0E00-\U0010FFFF]|-)+)+")
LONGEST_MAILBOX = 64
CONTEXTS = (
    re.compile(r"call|tel|phone|fax|mobil|llam|appel|ruf", re.IGNORECASE),
    re.compile(r"mail|write|contact|schreib|escrib|écri", re.IGNORECASE),
    re.compile(r"card|visa|credit|kart|tarjeta|carte|pay", re.IGNORECASE),
    re.compile(r"token|key|secret|passw|auth|bearer|credential", re.IGNORECASE),
    re.compile(r"order|invoice|isbn|article|version|serial|part|total|rechnung|commande|pedido", re.IGNORECASE),
)
CONTEXT_LENGTH = 24


def features(text: str, span: Span) -> list[float]:
    """Format of a span, and which words stand before it."""
    found, before = text[span.start:span.end], text[max(0, span.start - CONTEXT_LENGTH):span.start]
    digits = sum(c.isdigit() for c in found)
    letters = sum(c.isalpha() for c in found)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(found, found[1:]))
    return [float(x) for x in (
        KINDS.index(span.kind), len(found), digits, letters, digits / len(found),
        changes / len(found), len(set(found)) / len(found), len(re.findall("[ .()/-]", found)),
        any(c.isupper() for c in found) and any(c.islower() for c in found),
        before.rstrip().endswith(("=", ":", '"', "'")), found[0] in "3456",
        *(bool(context.search(before)) for context in CONTEXTS))]


def _wide_emails(text: str) -> Iterator[Span]:
    """Mail addresses that hold a letter beyond ASCII."""
    for host in WIDE_HOST.finditer(text):
        start = host.start()
        while start > max(0, host.start() - LONGEST_MAILBOX) and (
                (c := text[start - 1]) in LOCAL_CHARACTERS or c < "\u0E00" and c.isalpha()):
            start -= 1
        if start < host.start() and not text[start:host.end()].isascii():
            yield Span(start, "email", host.end())


def candidates(text: str) -> list[Span]:
    """Everything that the generous patterns propose; spans may overlap."""
    return [Span(m.start(), kind, m.end()) for kind, pattern in CANDIDATES
            for m in pattern.finditer(text)] + list(_wide_emails(text))


class Trees(NamedTuple):
    """Boosted trees as arrays: per tree and node the feature (-1: leaf), limit and children."""

    feature: np.ndarray
    limit: np.ndarray
    children: np.ndarray
    value: np.ndarray
    thresholds: dict[str, float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row is personal data."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, limit, children, value in zip(*self[:4]):
            node = np.zeros(len(rows), int)
            while (inner := feature[node] >= 0).any():
                right = rows[every, feature[node]] > limit[node]
                node = np.where(inner, children[node, right.astype(int)], node)
            total += value[node]
        return 1 / (1 + np.exp(-2 * total))


def example(rng: random.Random) -> tuple[str, Span | None]:
    """A made-up phrase, and the personal data in it if it has any."""
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 9)))
    code = lambda alphabet: "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
    gap = rng.choice(" -.")
    kind, lead, value = rng.choice((
        ("email", "mail me: ", f"{word()} at {word()} dot com"),
        ("email", "contact ", f"{word()}.{word()} (at) {word()} (dot) org"),
        ("ip", "from host ", ":".join(code("0123456789abcdef")[:4] for _ in range(8))),
        ("card", "credit card ", rng.choice("3456") + number(3) + "".join(gap + number(4) for _ in range(3))),
        ("card", "paid with visa ", "4" + number(15)),
        ("phone", "call ", f"({number(3)}) {number(3)}-{number(4)}"),
        ("phone", "tel. ", f"0{number(3)}{gap}{number(3)}{gap}{number(4)}"),
        ("email", "write to ", f"{word()} [at] {word()}.com"),
        ("email", "mail ", f"{word()}.{word()}(at){word()}.{word()}.org"),
        ("ip", "from host ", f"{code('0123456789abcdef')[:4]}:{code('0123456789abcdef')[:3]}::{number(1)}"),
        ("email", "write to ", f"{word()}{rng.choice('éóüñçлж')}{word()}@{word()}.com"),
        ("email", "", f"{word()}@{word()}{rng.choice('éóüñçлж')}{word()}.{word()}.org"),
        ("ip", "login from ", f"fe80::{':'.join(code('0123456789abcdef')[:4] for _ in range(rng.randint(1, 4)))}"),
        ("phone", "appelez le ", "0" + number(1) + "".join(gap + number(2) for _ in range(4))),
        ("phone", "llame al ", f"6{number(2)}" + "".join(gap + number(2) for _ in range(3))),
        ("phone", "phone ", "0" + number(9)),
        ("secret", "private key: ", "".join(rng.choices("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789+/", k=rng.randint(400, 3000)))),
        ("secret", 'token = "', code("0123456789abcdef")),
        ("secret", "api key: ", code("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789")),
        (None, "order number ", number(16)), (None, "invoice ", number(14)),
        (None, "serial no. ", f"{number(4)}-{number(4)}-{number(4)}-{number(4)}"),
        (None, "version ", f"{number(3)}.{number(3)}.{number(4)}"),
        (None, "total ", f"{number(3)} {number(3)} {number(3)}"),
        (None, "", "_".join(word() for _ in range(6)) + "_" + "-".join(word() for _ in range(3))),
        (None, "see ", "/".join(word() for _ in range(8))),
        (None, "see ", "/".join(word() for _ in range(rng.randint(8, 200))) + "/" + number(2)),
        (None, "on ", f"20{number(2)}-0{number(1)}-1{number(1)}"), (None, "", f"1{number(1)}.0{number(1)}.20{number(2)}"),
        (None, "from ", f"19{number(2)}-20{number(2)}"), (None, "about ", f"0.{number(rng.randint(6, 12))}"),
        (None, "nearly ", number(rng.randint(7, 12))), (None, "call ", f"{rng.choice(('add', 'bed', 'face'))}::{rng.choice(('add', 'dec'))}"),
        (None, "", f"look at {word()} dot com and {word()}"), (None, "", "a" * rng.randint(20, 60)),
    ))
    before = " ".join(word() for _ in range(rng.randint(0, 6))) + " "
    if kind and kind != "email" and rng.random() < 0.2:
        lead = ""
    text = f"{before}{lead}{value} {word()} {word()}."
    start = len(before) + len(lead)
    return text, Span(start, kind, start + len(value)) if kind else None


def labelled_candidates(n: int, seed: int) -> tuple[list[list[float]], list[str], np.ndarray]:
    """Features, kinds and truth of the candidates in ``n`` made-up phrases."""
    rng, rows, kinds, truth = random.Random(seed), [], [], []
    for _ in range(n):
        text, span = example(rng)
        for found in candidates(text):
            rows.append(features(text, found))
            kinds.append(found.kind)
            truth.append(bool(span) and found.kind == span.kind
                         and found.start < span.end and span.start < found.end)
    return rows, kinds, np.array(truth)


def _nodes(tree: object) -> list[tuple[int, float, tuple[int, int], float]]:
    """A fitted tree's nodes, each with the places of its children."""
    rows: list = []

    def visit(node: object) -> int:
        place = len(rows)
        rows.append(None)
        if node.subtreeDepth() == 0:
            rows[place] = (-1, 0.0, (place, place), node.prediction())
        else:
            split = node.split()
            below = visit(node.leftChild()), visit(node.rightChild())
            rows[place] = (split.featureIndex(), split.threshold(), below, 0.0)
        return place

    visit(tree._call_java("rootNode"))
    return rows


def train(spark: SparkSession, examples: int = 3000, rounds: int = 12, depth: int = 4,
          precision: float = 0.95, seed: int = 7) -> Trees:
    """Fit the trees, and calibrate a threshold per kind on phrases held out.

    A threshold is the lowest score from which at least ``precision`` of the
    held-out candidates are personal data; a kind that never gets there adds
    no spans.
    """
    rows, _, truth = labelled_candidates(examples, seed)
    table = spark.createDataFrame([(Vectors.dense(row), float(label)) for row, label in zip(rows, truth)],
                                  ["features", "label"]).coalesce(1)
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed).fit(table)
    trees = [_nodes(tree) for tree in model.trees]
    size = max(map(len, trees))
    leaf = (-1, 0.0, (0, 0), 0.0)
    columns = list(zip(*[zip(*(tree + [leaf] * (size - len(tree)))) for tree in trees]))
    feature, limit, children, value = map(np.array, columns)
    fitted = Trees(feature, limit, children, value * np.array(model.treeWeights)[:, None], {})
    rows, kinds, truth = labelled_candidates(examples, seed + 1)
    scores, kinds = fitted.score(np.array(rows)), np.array(kinds)
    for kind in KINDS:
        order = np.argsort(-scores[kinds == kind], kind="stable")
        ranked, right = scores[kinds == kind][order], truth[kinds == kind][order]
        last_of_ties = np.append(ranked[1:] < ranked[:-1], True)
        good = np.flatnonzero(last_of_ties & (
            np.cumsum(right) >= precision * np.arange(1, len(right) + 1)))
        fitted.thresholds[kind] = float(ranked[good[-1]]) if len(good) else 2.0
    return fitted


def _added(text: str, base: list[Span], proposed: list[tuple[Span, float]]) -> list[Span]:
    """Base spans and, best first, the proposed ones that cut into none before them.

    A proposed span may hold whole base spans and more, such as an address of
    which the strict pattern only knows a part.
    """
    if not proposed:
        return base
    spans, taken, inside = list(base), bytearray(len(text)), bytearray(len(text) + 1)
    for span in base:
        # Places from which a cut would go through a base span.
        inside[span.start + 1:span.end] = b"\1" * (span.end - span.start - 1)
    whole = {(span.start, span.end) for span in base}
    for span, _ in sorted(proposed, key=lambda x: (-x[1], _order(x[0]))):
        if not (any(taken[span.start:span.end]) or inside[span.start] or inside[span.end]
                or (span.start, span.end) in whole):
            spans.append(span)
            taken[span.start:span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=_order)


def judge(whole: list[str], trees: Trees) -> tuple[list[list[Span]], list[list[Span]]]:
    """The base spans of every text, and all its spans."""
    base = [base_spans(text) for text in whole]
    proposed = [(i, span) for i, text in enumerate(whole) for span in candidates(text)]
    likely: dict[int, list[tuple[Span, float]]] = {}
    if proposed:
        scores = trees.score(np.array([features(whole[i], span) for i, span in proposed]))
        for (i, span), score in zip(proposed, scores.tolist()):
            if score >= trees.thresholds[span.kind]:
                likely.setdefault(i, []).append((span, score))
    return base, [_added(text, found, likely.get(i, []))
                  for i, (text, found) in enumerate(zip(whole, base))]


def find(documents: DataFrame, trees: Trees, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns the id column and two arrays of (start, kind, end): ``base`` and
    ``spans``, which also has what the trees added.  Both are sorted by start
    and kind and count code points.  Null and empty texts have no spans.
    Nothing is shuffled.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            whole = texts(batch.column(1))
            base, spans = judge(whole, trees)
            column = lambda values: pa.array([[s._asdict() for s in v] for v in values], pa.list_(pa.struct(
                [("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])))
            yield pa.record_batch([batch.column(0), column(base), column(spans)], ["id", "base", "spans"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spans = "array<struct<start: int, kind: string, end: int>>"
    return rows.mapInArrow(work, f"id {kind}, base {spans}, spans {spans}").withColumnRenamed("id", id_column)


def mask(text: str, spans: list[Span]) -> str:
    """The text with ``<KIND>`` in place of every span; overlapping ones are one."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def redact(documents: DataFrame, trees: Trees, text_column: str = "text") -> DataFrame:
    """``documents`` with all personal data masked; null texts stay null."""
    place = documents.columns.index(text_column)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, place):
            whole = batch.column(place).to_pylist()
            _, spans = judge([text or "" for text in whole], trees)
            masked = [text and mask(text, found) for text, found in zip(whole, spans)]
            yield batch.set_column(place, text_column, pa.array(masked, batch.schema.types[place]))

    return documents.mapInArrow(work, documents.schema)
