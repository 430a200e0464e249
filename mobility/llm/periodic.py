"""Finds stretches of a text where the same words come again and again, and collapses them.

A run is a stretch of words that repeats with a period, at least four times and over at least
six words. Each word of a run equals the one a period later, so groups of words recur at the
distance of the period, its lag. For every range of lags there is a length of group that a
run must repeat; where such a group next occurs gives a seed. A seed is extended in both directions while
words at its lag agree. A table of how far each lag is covered spares seeds within a
stretch already found, so the work stays in proportion to the words, up to a logarithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.llm.text import mixed, slices

REPEATS = 4
LEAST_WORDS = 6
#: Groups of so many words recur in every run of period 1, and of period 2 or 3.
FIRST_GROUP = 5
SECOND_GROUP = 6
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUN = "struct<start:long,length:long,period:long>"


def word_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in an array of word numbers, by start, then period.

    The period of a run is its smallest one, and no word next to it continues it.
    """
    n = len(words)
    at = np.arange(max(n - FIRST_GROUP + 1, 0))
    group = words[at].astype(np.uint64)
    for k in range(1, FIRST_GROUP):
        group = _joined(group, words[at + k])
    found: list[tuple[int, int, int]] = []
    at, group, following = _recurring(at, group)
    _extend(words, at, following, 1, 1, found)
    fits = at + FIRST_GROUP < n
    at, group = at[fits], group[fits]
    group = _joined(group, words[at + FIRST_GROUP])
    lag, size = 2, SECOND_GROUP
    while len(at):
        at, group, following = _recurring(at, group)
        _extend(words, at, following, lag, 2 * lag - 1, found)
        # A group of twice the size recurs only if both of its halves do.
        second = np.searchsorted(at, at + size)
        whole = np.flatnonzero((second < len(at)) & (at[np.minimum(second, len(at) - 1)] == at + size)) if len(at) else at
        at, group = at[whole], _joined(group[whole], group[second[whole]])
        lag, size = 2 * lag, 2 * size
    return np.array(sorted(found, key=lambda x: (x[0], x[2])), np.int64).reshape(-1, 3)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * _FACTOR + right.astype(np.uint64))


def _recurring(at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places, ascending, whose group occurs more than once, with the place of its next occurrence or -1."""
    order = np.argsort(group, kind="stable")
    same = group[order][1:] == group[order][:-1]
    following = np.full(len(at), -1)
    following[order[:-1][same]] = at[order[1:][same]]
    recurs = following >= 0
    recurs[order[1:][same]] = True
    return at[recurs], group[recurs], following[recurs]


def _extend(words: np.ndarray, at: np.ndarray, following: np.ndarray, low: int, high: int, found: list[tuple[int, int, int]]) -> None:
    """Adds the runs with periods ``low`` to ``high`` that hold a seed: a place and its group's next occurrence."""
    seeds = np.flatnonzero((following - at >= low) & (following - at <= high))
    lags = following[seeds] - at[seeds]
    places = np.sort(lags * len(words) + at[seeds])
    covered: dict[int, int] = {}
    i = 0
    while i < len(places):
        lag, place = divmod(int(places[i]), len(words))
        if place < covered.get(lag, 0):
            i = int(np.searchsorted(places, lag * len(words) + covered[lag]))
            continue
        end = place + _agreeing(words[place:], words[place + lag :])
        start = place - _agreeing(words[:place][::-1], words[: place + lag][::-1])
        covered[lag] = end + 1
        length = end + lag - start
        if length >= max(LEAST_WORDS, REPEATS * lag):
            found.append((start, length, lag))
        i += 1


def _agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """How many first elements agree, looked at in blocks of growing size."""
    n, at, size = min(len(x), len(y)), 0, 64
    while at < n:
        end = min(at + size, n)
        different = np.flatnonzero(x[at:end] != y[at:end])
        if len(different):
            return at + int(different[0])
        at, size = end, 2 * size
    return n


def find_runs(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """The repetitive stretches of each text, and the text without their repeats.

    Columns: doc_id; runs, an array of (start, length, period) in words, by start, then period; collapsed, the
    words with one space between, without those that lie in a run after its first period. With ``with_text`` false,
    collapsed_sha256 stands for it: the lowercase hex digest of its UTF-8 bytes. Words end at ASCII white space.

    A null text has no words and collapses to an empty text. Repeated rows and rows without a doc_id return as
    they occur; other columns are ignored.
    """
    name, kind = ("collapsed", pa.string()) if with_text else ("collapsed_sha256", pa.string())
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            texts = [(x.as_py() or "").encode().split() for x in batch["text"]]
            runs = _runs_of_texts(texts)
            kept = [b" ".join(_collapsed(x, found)) for x, found in zip(texts, runs)]
            out = [x.decode() for x in kept] if with_text else [hashlib.sha256(x).hexdigest() for x in kept]
            rows = [[dict(zip(("start", "length", "period"), x)) for x in found] for found in runs]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(item)), pa.array(out, kind)], names=["doc_id", "runs", name])

    return documents.select("doc_id", "text").mapInArrow(scanned, f"doc_id long, runs array<{RUN}>, {name} string")


def _runs_of_texts(texts: list[list[bytes]]) -> list[list[list[int]]]:
    """The runs of each text. All are searched as one sequence, with a word of its own after each text."""
    known: dict[bytes, int] = {}
    numbers = [known.setdefault(w, len(known)) for words in texts for w in (*words, None)]
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    ends = np.cumsum(sizes)
    sequence = np.array(numbers, np.int64)
    sequence[ends - 1] = -1 - np.arange(len(texts))
    found = word_runs(sequence)
    text = np.searchsorted(ends, found[:, 0], side="right")
    found[:, 0] -= (ends - sizes)[text]
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    return [found[a:b].tolist() for a, b in zip(cuts, cuts[1:])]


def _collapsed(words: list[bytes], runs: list[list[int]]) -> list[bytes]:
    if not runs:
        return words
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def run_report(documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    Among runs of the same length the first one counts, then the one of the smallest period. exponent_milli
    tells how often it repeats, in thousandths. Without runs the four columns on the longest are null. runs_sha256
    digests a line ``start,length,period`` for each run. See ``find_runs``.
    """
    found = find_runs(documents, with_text=False)
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as before, -r.period as shorter)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.expr("-longest.before").alias("start"),
        F.col("longest.length").alias("length"),
        F.expr("-longest.shorter").alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        "collapsed_sha256",
    )
