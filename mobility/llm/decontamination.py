"""Finds benchmark passages in training texts through suffix arrays of the texts.

The texts are cut into shards. Each shard's suffix array lists the places of its words
in the order of what follows them, so one binary search per benchmark suffix finds
its longest verbatim match and every place where a window of it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.llm.text import NOT_ALPHANUMERIC, Words, slices, words

#: Bytes of text in a shard, at least and at most. A shard's suffix array takes some 20 times as much memory while it is sorted.
SHARD_BYTES = 1 << 20, 8 << 20
BENCHMARK_BYTES = 256 << 20
RESULT = "doc_id long, n_words long, n_hit long, items array<long>, longest_match long, longest_item long, longest_at long"


class SuffixArray:
    """Suffixes of a shard in order, up to the end of their document or ``depth`` words."""

    def __init__(self, found: Words, depth: int):
        size = len(found.hashes)
        #: Every document ends with a 0 word, which sorts first and matches nothing.
        self.ends = found.rows[1:] + np.arange(1, len(found.rows))
        self.hashes = np.zeros(size + len(self.ends), np.uint64)
        self.hashes[np.arange(size) + found.row_of_word] = np.maximum(found.hashes, np.uint64(1))
        self.places = self._sorted(depth)

    def _sorted(self, depth: int) -> np.ndarray:
        """Doubles the compared length until nothing is tied, or ``depth`` words are compared; only ties are sorted again."""
        places = np.argsort(self.hashes)
        keys, span = self.hashes[places], 1
        rank = np.empty(len(places), np.int64)
        new = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
        new[keys == 0] = True  # ends of documents need no order among themselves
        group = np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))
        rank[places] = group
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        while len(tied) and span < depth:
            at, held = places[tied], group[tied]
            follows = rank[at + span]
            order = np.lexsort((follows, held))
            at, held, follows = at[order], held[order], follows[order]
            new = np.concatenate(([True], (held[1:] != held[:-1]) | (follows[1:] != follows[:-1])))
            places[tied] = at
            group[tied] = np.maximum.accumulate(np.where(new, tied, 0))
            rank[at] = group[tied]
            tied = tied[~(new & np.append(new[1:], True))]
            span *= 2
        return places

    def narrowed(self, low: np.ndarray, high: np.ndarray, word: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each range of suffixes that agree in ``depth`` words, the part whose next word is ``word``."""
        return self._bound(low, high, word, depth, False), self._bound(low, high, word, depth, True)

    def _bound(self, low, high, word, depth, after):
        low, high = low.copy(), high.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            there = self.hashes[self.places[middle] + depth]
            right = there <= word[open_] if after else there < word[open_]
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low


class Benchmark:
    """The words of all items, small enough to send to every task."""

    def __init__(self, items: DataFrame, window: int):
        """``items`` has (item_id, text). Raises if the texts exceed ``BENCHMARK_BYTES``: split such a benchmark into several runs."""
        items = items.where("item_id is not null").select("item_id", "text").distinct()
        if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > BENCHMARK_BYTES:
            raise ValueError(f"benchmark texts exceed {BENCHMARK_BYTES} bytes")
        table = items.toArrow().combine_chunks()
        found = words(pa.concat_arrays(table["text"].chunks) if table.num_rows else pa.array([], pa.string()), NOT_ALPHANUMERIC)
        self.ids, item = np.unique(table["item_id"].to_numpy(), return_inverse=True)
        self.hashes = np.maximum(found.hashes, np.uint64(1))
        self.item = item[found.row_of_word]
        counts = np.diff(found.rows)
        #: For each suffix with a window at its beginning: where it begins, and the window's length.
        whole = np.minimum(counts, window)[found.row_of_word]
        self.suffixes = np.flatnonzero(found.rows[1:][found.row_of_word] - np.arange(len(whole)) >= whole)
        self.lengths = whole[self.suffixes]
        #: All suffixes are looked up in every shard, so many of them call for larger shards.
        self.shard_bytes = min(max(SHARD_BYTES[0], 32 * len(self.suffixes)), SHARD_BYTES[1])


def find_matches(documents: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """What each document of (doc_id, text) shares with the benchmark ``items`` (item_id, text).

    Columns: doc_id; n_words; n_hit, the words within any occurrence of a window of ``window``
    successive item words; items, the ids of the items whose windows occur; longest_match,
    longest_item and longest_at, the words of the longest verbatim match that holds a window, its
    item and the word of the document where it begins. An item of fewer words is one window. Words hold ASCII letters and digits and
    all other characters beyond ASCII, in lower-case ASCII.

    A null or empty text has no words and no matches. Repeated rows and rows without an id return
    as they occur; items without an id or words match nothing. Other columns are ignored.
    """
    benchmark = Benchmark(items, window)

    return documents.select("doc_id", "text").mapInArrow(lambda batches: matched(batches, benchmark), RESULT)


def matched(batches: Iterator[pa.RecordBatch], benchmark: Benchmark) -> Iterator[pa.RecordBatch]:
    """``find_matches`` for batches of (doc_id, text)."""
    for batch in batches:
        for shard in slices(batch, benchmark.shard_bytes):
            yield _shard_matches(shard, benchmark)


def _shard_matches(batch: pa.RecordBatch, benchmark: Benchmark) -> pa.RecordBatch:
    found = words(batch["text"], NOT_ALPHANUMERIC)
    array, docs = SuffixArray(found, int(benchmark.lengths.max(initial=1))), batch.num_rows
    at, length = benchmark.suffixes, benchmark.lengths
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(array.places))
    matches, depth = [], 0
    while len(at):
        low, high = array.narrowed(low, high, benchmark.hashes[at + depth], depth)
        depth += 1
        whole = np.flatnonzero((low < high) & (length == depth))
        places, source = _listed(array.places, low[whole], high[whole])
        matches.append(np.stack((places, at[whole[source]], np.full(len(places), depth))))
        more = (low < high) & (length > depth)
        at, length, low, high = at[more], length[more], low[more], high[more]
    places, suffix, lengths = np.concatenate(matches, axis=1) if matches else np.zeros((3, 0), np.int64)
    hits = np.bincount(places, minlength=len(array.hashes) + 1) - np.bincount(places + lengths, minlength=len(array.hashes) + 1)
    doc, item = np.searchsorted(array.ends, places, side="right"), benchmark.item[suffix]
    best = _longest(doc, places, suffix, lengths, docs)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(hits)[:-1] > 0)))
    starts = np.concatenate(([0], array.ends))[:-1] if docs else np.zeros(0, np.int64)
    pairs = np.unique(np.stack((doc, item)), axis=1)
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], np.arange(docs + 1)).astype(np.int32)), pa.array(benchmark.ids[pairs[1]], pa.int64()))
    none = best[0] == 0
    return pa.RecordBatch.from_arrays(
        [
            batch["doc_id"],
            pa.array(np.diff(found.rows)),
            pa.array(covered[array.ends] - covered[starts]),
            lists,
            pa.array(best[0]),
            pa.array(benchmark.ids[benchmark.item[best[1]]] if len(suffix) else best[1], pa.int64(), mask=none),
            pa.array(best[2] - starts, pa.int64(), mask=none),
        ],
        names=["doc_id", "n_words", "n_hit", "items", "longest_match", "longest_item", "longest_at"],
    )


def _longest(doc: np.ndarray, places: np.ndarray, suffix: np.ndarray, lengths: np.ndarray, docs: int) -> np.ndarray:
    """(words, item word, text word) of each document's longest match: windows that follow each other in both texts are one."""
    order = np.lexsort((places, places - suffix))
    doc, places, suffix, lengths = doc[order], places[order], suffix[order], lengths[order]
    new = np.concatenate(([True], (np.diff(places) != 1) | (np.diff(suffix) != 1)))[: len(places)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places))[: len(first)] - 1
    run = places[last] + lengths[last] - places[first]
    out, rising = np.zeros((3, docs), np.int64), np.argsort(run, kind="stable")
    first, run = first[rising], run[rising]
    out[:, doc[first]] = np.stack((run, suffix[first], places[first]))
    return out


def _listed(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges, and which range each is from."""
    counts = high - low
    source = np.repeat(np.arange(len(low)), counts)
    return places[np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + low[source]], source


def is_contaminated(per_mille: int = 50):
    """A document counts as contaminated when benchmark windows cover at least this share of its words, and any at all."""
    return F.expr(f"n_hit > 0 and 1000 * n_hit >= {per_mille} * n_words")


def remove_contaminated(documents: DataFrame, items: DataFrame, window: int = 13, per_mille: int = 50) -> DataFrame:
    """``documents`` without the contaminated ones. Rows without a doc_id stay."""
    found = find_matches(documents, items, window).where(is_contaminated(per_mille)).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
