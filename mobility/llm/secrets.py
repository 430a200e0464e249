"""Finds credentials in texts: known key formats, and values beside credential names that are hard to guess.

How hard a value is to guess is the least cost of cutting it into parts that a guesser
knows: words, dates, repeats, keyboard walks, and single characters for the rest. Costs
are decimal logarithms of guesses, so parts add up.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
#: A credential name, then a value of at least 12 characters as second group.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_LEAST = 12
#: Runs of at least 18 and 16 characters in all.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Names and values beyond the base format: more names, quoted values with any characters.
CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|pwd|secret|token|api[_-]?key|credentials?)["']?[ \t]*[:=][ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""",
    re.ASCII | re.IGNORECASE,
)
LEAST_LENGTH = 6
LONGEST_WORD = 24
PER_CHARACTER = math.log10(36)
PER_PART = math.log10(2)
KEYBOARD = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """The least log10 of guesses for ``value``; ``ranks`` gives each known word's place by frequency, from 1.

    Time grows in proportion to the value's length.
    """
    lower = value.lower() if value.isascii() else "".join(c.lower() if c.isascii() else c for c in value)
    walks, repeats = _walks(lower), _repeats(value)
    best = [0.0] + [math.inf] * len(value)
    for i in range(len(value)):
        here = best[i] + PER_PART * (i > 0)

        def part(end: int, cost: float) -> None:
            best[end] = min(best[end], here + cost)

        best[i + 1] = min(best[i + 1], best[i] + PER_CHARACTER)
        for end in range(i + 3, min(i + LONGEST_WORD, len(value)) + 1):
            rank = ranks.get(lower[i:end])
            if rank:
                capitals = sum(c.isupper() for c in value[i:end])
                part(end, math.log10(rank + 1) + (capitals > 0) * PER_PART * (1 if capitals in (1, end - i) else capitals))
        if date := DATE.match(value, i):
            part(date.end(), math.log10(365 * 120) if len(date[0]) > 4 else math.log10(120))
        if walks[i] >= 3:
            for end in range(i + 3, i + walks[i] + 1) if walks[i] <= LONGEST_WORD else (i + walks[i],):
                part(end, math.log10(94 * (end - i)))
        if repeats[i] >= 3:
            part(i + repeats[i], math.log10(94 * repeats[i]))
    return best[-1]


def _walks(lower: str) -> list[int]:
    """From each place, the length of the run of neighbouring keys or letters in one direction."""
    steps = {row[i : i + 2]: 1 for row in KEYBOARD for i in range(len(row) - 1)}
    steps |= {pair[::-1]: -1 for pair in steps}
    runs, way = [1] * len(lower), 0
    for i in range(len(lower) - 2, -1, -1):
        step = steps.get(lower[i : i + 2], 0)
        runs[i] = (runs[i + 1] + 1 if step == way or runs[i + 1] == 1 else 2) if step else 1
        way = step
    return runs


def _repeats(value: str) -> list[int]:
    runs = [1] * len(value)
    for i in range(len(value) - 2, -1, -1):
        runs[i] = runs[i + 1] + 1 if value[i] == value[i + 1] else 1
    return runs


def spans(text: str, ranks: dict[str, int], least_cost: float) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, cost) of each credential, in order of start, then kind. Ends are exclusive; access
    and hex keys have no cost.

    ``guess`` spans are further values beside a credential name that cost at least ``least_cost`` and that no
    other span overlaps.
    """
    found = [("assign", *m.span(), guess_cost(m[2], ranks)) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    found += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    taken, more = sorted(x[1:3] for x in found), []
    starts, furthest = [a for a, _ in taken], list(accumulate((b for _, b in taken), max, initial=0))
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        if end - start >= LEAST_LENGTH and furthest[bisect_left(starts, end)] <= start:
            cost = guess_cost(text[start:end], ranks)
            if cost >= least_cost:
                more.append(("guess", start, end, cost))
    return sorted(found + more, key=lambda x: (x[1], KINDS.index(x[0])))


def common_words(documents: DataFrame, size: int = 20_000) -> dict[str, int]:
    """The ``size`` most frequent words of a to z with 3 letters or more over all of ``text``, with their ranks from 1."""
    words = documents.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word").between(3, LONGEST_WORD))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()
    return {row["word"]: i for i, row in enumerate(top, 1)}


def find_secrets(documents: DataFrame, ranks: dict[str, int], least_cost: float = 8.0) -> DataFrame:
    """(doc_id, spans) with the credentials in each whole text of (doc_id, text), as ``spans`` finds them.

    A null text is empty. Repeated rows and rows without an id return as they occur; other columns are ignored.
    """
    kind = "array<struct<kind:string,start:long,end:long,cost:double>>"
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cost", pa.float64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "cost"), x)) for x in spans(text.as_py() or "", ranks, least_cost)] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(item))], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(scanned, f"doc_id long, spans {kind}")
