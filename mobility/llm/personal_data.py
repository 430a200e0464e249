"""Finds personal data in texts: fixed formats, and further spans that a trained classifier confirms.

Nobody has labelled the spans. Instead, labelers that look at a span's format, at
word lists and at the words around it each vote for, against or not at all. Expectation-maximisation
estimates how reliable each one is, from how they agree over all texts. The votes so
weighed label the spans on which a classifier of form and context learns, and it decides about spans outside
the fixed formats.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.llm.storage import saved

BASE_KINDS = ("email", "ip", "card", "phone")
#: Written-out mail addresses, numbers such as local phone and identity numbers, and names of people.
KINDS = (*BASE_KINDS, "masked_email", "number", "name")

#: Starts that would only repeat a failed try, within a run of digits, are left out: time stays in proportion to the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MASKED = re.compile(r" ?[\[({]at[\])}] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[({]dot[\])}]) ?[A-Za-z0-9-]+)+", re.IGNORECASE | re.ASCII)
_NUMBER = re.compile(r"(?<!\w)\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?!\w)")
_NAME = re.compile(r"(?<!\w)[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+){1,2}(?!\w)")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"

_GROUPED = re.compile(r"\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{1,4}[\x20/-][0-9\x20-]{5,}")
_WORD = re.compile(r"[^\W\d_]+")
FIRST_NAMES = frozenset(
    """alice anna anne antonio carlos carmen charles claire daniel david elena elizabeth emma hans helen isabel james jean
    jennifer john jose juan julia karl laura linda louis lucia maria marie mark martin mary michael monika nicole olivia patricia
    paul peter philippe pierre richard robert sarah sofia sophie stefan susan thomas ursula william wolfgang""".split()
)
NOT_NAMES = frozenset(
    """january february march april june july august september october november december monday tuesday wednesday thursday friday
    saturday sunday north south east west new saint san street road university company the this that""".split()
)
SHARED_MAILBOXES = frozenset("admin contact help info mail newsletter noreply office postmaster sales service support webmaster".split())
PERSONAL_WORDS = frozenset(
    """address born call cell contact customer dear email fax herr frau madame madre mail mobile monsieur mr mrs ms name passport patient phone
    señor señora signed sincerely ssn tel telefon teléfono telephone téléphone whatsapp""".split()
)
OTHER_WORDS = frozenset("amount article build catalog chapter code figure invoice isbn issn item model order page part price ref section serial size table total version".split())

LABELERS = ("format", "plain_digits", "word_list", "shared_value", "personal_context", "other_context", "surroundings")
FEATURES = 4096
AROUND = 48


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _before_sign(text: str, ends: Iterator[re.Match]) -> Iterator[tuple[int, int]]:
    """Spans of mail addresses, from the matches of what follows their local part."""
    free = 0
    for m in ends:
        start = free + len(text[free : m.start()].rstrip(_LOCAL_PART))
        if start < m.start():
            yield start, m.end()
            free = m.end()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything in the fixed formats, by kind, then start: mail addresses, IPv4 addresses, payment card
    numbers of 16 to 19 digits with a valid check digit, and international phone numbers of 8 to 15 digits."""
    found = [("email", *x) for x in _before_sign(text, _DOMAIN.finditer(text))] if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub(r"[\x20-]", "", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def candidates(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans outside ``base`` that may be personal data, by kind, then start."""
    taken = sorted(x[1:] for x in base)
    starts, reach = [x[0] for x in taken], np.maximum.accumulate([x[1] for x in taken]).tolist() if taken else []
    found = [("masked_email", *x) for x in _before_sign(text, _MASKED.finditer(text))] if re.search(r"[\[({]at[\])}]", text, re.IGNORECASE) else []
    found += [("number", *m.span()) for m in _NUMBER.finditer(text) if sum(c.isdigit() for c in m[0]) <= 15]
    found += [("name", *m.span()) for m in _NAME.finditer(text)]

    def is_free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    return [x for x in found if is_free(*x[1:])]


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    """What each of ``LABELERS`` says of a span: 1 for personal data, -1 against, 0 for nothing."""
    span = text[start:end]
    digits = [c for c in span if c.isdigit()]
    words = [w.lower() for w in _WORD.findall(span)]
    near = {w.lower() for w in _WORD.findall(text[max(0, start - AROUND) : start])[-4:]} | {w.lower() for w in _WORD.findall(text[end : end + AROUND])[:1]}
    if kind in ("number", "phone"):
        form = 1 if kind == "phone" or _GROUPED.fullmatch(span) else -1
    else:
        form = {"name": 0, "ip": 0}.get(kind, 1)
    plain = -1 if digits and (len(set(digits)) < 3 or span.isdigit()) and kind != "card" else 0
    listed = any(w in FIRST_NAMES for w in words) - (kind == "name" and any(w in NOT_NAMES for w in words))
    shared = -1 if (kind.endswith("email") and SHARED_MAILBOXES & set(words[:2])) or (kind == "ip" and re.match(r"10\.|127\.|192\.168\.|0\.", span)) else 0
    edge = text[max(0, start - 2) : start]
    if kind == "name":
        around = -1 if not edge.strip() or edge.strip()[-1:] in ".!?:\n" or "\n" in edge else 0
    else:
        around = -1 if re.search(r"[0-9#$€/=]", edge + text[end : end + 2]) else 0
    return form, plain, listed, shared, int(bool(near & PERSONAL_WORDS)), -int(bool(near & OTHER_WORDS)), around


def span_features(text: str, kind: str, start: int, end: int) -> list[int]:
    """Numbers below ``FEATURES`` for a span's kind, the shape of its characters and the words around it."""
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]", "a", text[start : min(end, start + 40)]))
    around = [w.lower() for w in _WORD.findall(text[max(0, start - AROUND) : start])[-3:]] + [w.lower() + ">" for w in _WORD.findall(text[end : end + AROUND])[:2]]
    told = [kind, f"{kind} {len(shape)}", f"{kind} {shape}", *[f"{kind}~{shape[i : i + 4]}" for i in range(len(shape) - 3)], *around]
    return sorted({zlib.crc32(x.encode()) % FEATURES for x in told})


def reliabilities(seen: dict[tuple[str, tuple[int, ...]], int], steps: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """How often spans of each kind are personal, and each labeler's chance of each vote.

    ``seen`` counts the spans by (kind, votes). The second result has [labeler, vote + 1, personal]. Labelers are taken to be
    independent of each other, and to be right more often than not until enough spans speak against it.
    """
    kinds, given = [k for k, _ in seen], np.array([v for _, v in seen], np.int64).reshape(len(seen), len(LABELERS)) + 1
    n = np.array(list(seen.values()), float)
    own = np.array([KINDS.index(k) for k in kinds], np.int64)
    prior = np.array([[8.0, 2.0], [10.0, 10.0], [2.0, 8.0]])
    share, chance = np.full(len(KINDS), 0.5), np.repeat((prior / prior.sum(axis=0))[None], len(LABELERS), axis=0)
    for _ in range(steps if len(seen) else 0):
        personal = _personal(given, share[own], chance)
        weight = np.stack((n * (1 - personal), n * personal), axis=1)
        sums = np.stack([np.bincount(own, w, len(KINDS)) for w in weight.T])
        share = (sums[1] + 5) / (sums.sum(axis=0) + 10)
        chance = np.stack([np.stack([np.bincount(given[:, k], w, 3) for w in weight.T], axis=1) for k in range(len(LABELERS))]) + prior
        chance /= chance.sum(axis=1, keepdims=True)
    return dict(zip(KINDS, share.tolist())), chance


def _personal(given: np.ndarray, share: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The probability that spans with these votes (0 to 2) are personal data."""
    each = np.log(chance)[np.arange(given.shape[1]), given].sum(axis=1)
    odds = each[:, 1] - each[:, 0] + np.log(share / (1 - share))
    return 1 / (1 + np.exp(-odds))


@dataclass
class SpanModel:
    """Logistic weights of the span features; the last one is the constant."""

    weights: np.ndarray

    def probability(self, features: list[int]) -> float:
        return float(1 / (1 + np.exp(-self.weights[features].sum() - self.weights[-1])))


def fit_spans(features: list[list[int]], personal: np.ndarray, steps: int = 300) -> SpanModel:
    """Learns from spans with the probabilities that they are personal data."""
    row = np.repeat(np.arange(len(features)), [len(x) for x in features]).astype(np.int64)
    column = np.array([c for x in features for c in x], np.int64)
    weights, mean, square = np.zeros(FEATURES + 1), 0.0, 0.0
    for step in range(1, steps + 1 if len(features) else 1):
        odds = np.bincount(row, weights[column], len(features)) + weights[-1]
        error = (1 / (1 + np.exp(-odds)) - personal) / len(features)
        slope = np.append(np.bincount(column, error[row], FEATURES), error.sum()) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return SpanModel(weights)


SPAN = "struct<kind:string,start:long,end:long,votes:array<int>,features:array<int>>"


def rated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): all spans of each whole text in the fixed formats and all candidates, with their votes and features."""
    numbers = pa.list_(pa.int32())
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", numbers), ("features", numbers)])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(i, 512) for batch in batches for i in range(0, batch.num_rows, 512)):
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                base = base_spans(text)
                found = base + candidates(text, base)
                rows.append([{"kind": k, "start": a, "end": b, "votes": votes(text, k, a, b), "features": span_features(text, k, a, b)} for k, a, b in found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(item))], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(scanned, f"doc_id long, spans array<{SPAN}>")


def train(rated: DataFrame, limit: int = 20_000) -> SpanModel:
    """The classifier, from the votes on all spans of ``rated``; it is fitted on the ``limit`` spans with the lowest hashes."""
    spans = rated.select("doc_id", F.explode("spans").alias("x")).select("doc_id", "x.*")
    seen = {(r.kind, tuple(r.votes)): r["count"] for r in spans.groupBy("kind", "votes").count().collect()}
    share, chance = reliabilities(seen)
    places = spans.select("kind", "votes", "features", F.xxhash64("doc_id", "kind", "start").alias("place"))
    # Few rows beyond the sample are sorted: those below the hash that about twice the limit stay under.
    above = max(1 - 2 * limit / max(sum(seen.values()), 1), 0.0)
    sample = places.where(F.col("place") <= 2**63 - 1 - int(above * 2**64)).orderBy("place", "features").limit(limit).collect()
    given = np.array([r.votes for r in sample], np.int64).reshape(len(sample), len(LABELERS)) + 1
    return fit_spans([r.features for r in sample], _personal(given, np.array([share[r.kind] for r in sample]), chance))


def find_personal_data(documents: DataFrame, least: float = 0.5, limit: int = 20_000) -> DataFrame:
    """(doc_id, spans) with the personal data in each whole text of (doc_id, text): kind, start, end and probability, by kind
    in the order of ``KINDS``, then start. Places count characters and ends are exclusive.

    Everything in one of the fixed formats is listed; other spans are when the classifier gives them
    at least the probability ``least``. It learns from the votes on all spans here, on at most ``limit`` of them.

    A null text is empty. Repeated rows and rows without an id return as they occur; other columns are ignored.
    """
    rated = saved(rated_spans(documents), "rated-spans")
    model = train(rated, limit)
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in batch["spans"].to_pylist():
                found = [(x["kind"], x["start"], x["end"], model.probability(x["features"])) for x in spans]
                rows.append([dict(zip(("kind", "start", "end", "probability"), x)) for x in found if x[0] in BASE_KINDS or x[3] >= least])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(item))], names=["doc_id", "spans"])

    return rated.mapInArrow(chosen, "doc_id long, spans array<struct<kind:string,start:long,end:long,probability:double>>")
