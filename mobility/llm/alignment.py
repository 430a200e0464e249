"""Aligns the tokens that two tokenizers cut the same texts into.

Both kinds of tokens cover the same bytes. A sparse matrix says which bytes each token covers;
the product of one tokenizer's matrix with the other's transposed links every two tokens
that share bytes. Wherever tokens of both end at the same byte, a group of tokens ends, and the product
of the matrices of tokens by groups links all tokens of a group.

The matrices are held by rows, and products are formed row by row: each entry of a row of the
left matrix brings in a row of the right one, and equal columns add up.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.llm.storage import saved
from mobility.llm.tokens import ENTRY_BYTES, encoder

#: Entries that a block of rows of a product is made from, at most, unless one row needs more.
BLOCK = 1 << 20
_LOOSE_SPACES = re.compile("^ |  | $")
#: Tokens of texts that are aligned at once.
TOKENS_AT_ONCE = 1 << 14
#: Pairs of ids, and a pair is its first id times this plus its second.
WIDE = 1 << 20
#: Pairs whose counts every task gets. Those of rarer pairs are joined.
FREQUENT_PAIRS = 1_000_000
#: Bytes that the ids of known words may take, for each tokenizer.
WORD_CACHE_BYTES = 64 << 20
#: Distinct pairs that a task adds up before it passes them on.
HELD_PAIRS = 500_000
NAMES = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum", "groups_sha256", "rare", "times"]


@dataclass
class Rows:
    """A sparse matrix by rows: row i has its columns and values at ``starts[i]`` to ``starts[i + 1]``. Without values all are 1."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts) - 1


def product(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, column, value) of the entries of ``left`` times ``right``, ascending, in blocks of whole rows."""
    sizes = np.diff(right.starts)[left.columns]
    upto = np.concatenate(([0], np.cumsum(sizes)))[left.starts]
    first = 0
    while first < len(left):
        last = max(int(np.searchsorted(upto, upto[first] + BLOCK, side="right")) - 1, first + 1)
        entries = slice(left.starts[first], left.starts[last])
        size = sizes[entries]
        row = np.repeat(np.repeat(np.arange(first, last), np.diff(left.starts[first : last + 1])), size)
        entry = np.repeat(right.starts[left.columns[entries]] - np.cumsum(size) + size, size) + np.arange(len(row))
        column, value = right.columns[entry], np.ones(len(row), np.int64)
        if left.values is not None:
            value = value * np.repeat(left.values[entries], size)
        if right.values is not None:
            value = value * right.values[entry]
        if (np.diff(column)[row[1:] == row[:-1]] < 0).any():
            order = np.lexsort((column, row))
            row, column, value = row[order], column[order], value[order]
        new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (column[1:] != column[:-1])))[: len(row)])
        yield row[new], column[new], np.add.reduceat(value, new) if len(new) else value
        first = last


@dataclass
class Aligned:
    """Tokens of both tokenizers over the same bytes, given by the byte at which each one ends."""

    ends_a: np.ndarray
    ends_b: np.ndarray

    def __post_init__(self):
        bounds = np.intersect1d(self.ends_a, self.ends_b, assume_unique=True)
        #: The group of each token. Groups count from 0.
        self.group_a, self.group_b = np.searchsorted(bounds, self.ends_a), np.searchsorted(bounds, self.ends_b)
        self.groups = len(bounds)

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(token of a, token of b, bytes in common) of all tokens that share bytes."""
        size = int(self.ends_a[-1]) if len(self.ends_a) else 0
        tokens_by_bytes = Rows(np.concatenate(([0], self.ends_a)), np.arange(size))
        covering = np.repeat(np.arange(len(self.ends_b)), np.diff(self.ends_b, prepend=0))
        return product(tokens_by_bytes, Rows(np.arange(size + 1), covering))

    def in_same_group(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(token of a, token of b, 1) of all tokens in the same group."""
        tokens_by_groups = Rows(np.arange(len(self.group_a) + 1), self.group_a)
        groups_by_tokens = Rows(np.searchsorted(self.group_b, np.arange(self.groups + 1)), np.arange(len(self.group_b)))
        return product(tokens_by_groups, groups_by_tokens)


@dataclass
class Pair:
    """A byte-level BPE file of ``tokenizers`` (a) and a ``sentencepiece`` model (b), with the bytes of each of their tokens."""

    path_a: str
    path_b: str

    def __post_init__(self):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = encoder(self.path_a, True, WORD_CACHE_BYTES), SentencePieceProcessor(model_file=self.path_b)
        bytes_of = {c: b for b, c in self.a.shown.items()}
        vocabulary = self.a.tokenizer.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(bytes_of[c] for c in token) if all(c in bytes_of for c in token) else token.encode()
        pieces = list(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        #: Without pieces that go on after a space, a text can be encoded word by word.
        self.by_word = not any(re.search("[^▁]▁", x) for x in pieces)
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        #: How ids are stored: in two bytes if the vocabularies allow it.
        self.stored = np.dtype("<u2" if max(len(self.bytes_a), len(self.bytes_b)) <= 1 << 16 else "<u4")
        #: Each id as text with what follows it: within a group's ids of one tokenizer, and at their end.
        self.shown = [f"{i}{end}".encode() for table, last in ((self.bytes_a, "|"), (self.bytes_b, ";")) for i in range(len(table)) for end in (",", last)]

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Both tokenizers' ids of each text with a space before it, as little-endian 32-bit numbers.

        None for an empty text, and where the tokens don't give back the text's bytes.
        """
        second = self._pieces(texts)
        first = [self.a.encode(" " + text).tobytes() if b else b"" for text, b in zip(texts, second)]
        if not self.a.by_piece:
            for i in (i for i, a in enumerate(first) if a):
                if b"".join(map(self.bytes_a.__getitem__, np.frombuffer(first[i], "<u4").tolist())) != f" {texts[i]}".encode():
                    first[i] = second[i] = b""
        return first, second

    def _pieces(self, texts: list[str | None]) -> list[bytes]:
        """The ids of b, or none where they don't give back the text. Words between single spaces are encoded alone, and once while they are known."""
        split = [[] if not x else x.split(" ") if self.by_word and not _LOOSE_SPACES.search(x) else [x] for x in texts]
        new = list({w for words in split for w in words} - self.known.keys())
        for word, ids in zip(new, self.b.encode(new, num_threads=1)):
            told = b"".join(map(self.bytes_b.__getitem__, ids))
            self.known[word] = ids = array("I", ids).tobytes() if told == f" {word}".encode() else b""
            self.held += ENTRY_BYTES + len(word) + len(ids)
        found = [list(map(self.known.__getitem__, words)) for words in split]
        if self.held > WORD_CACHE_BYTES:
            self.known, self.held = {}, 0
        return [b"" if b"" in ids else b"".join(ids) for ids in found]

    def forget(self) -> None:
        """Frees the memory of all known words, which only ``encode`` needs."""
        self.a.forget()
        self.known, self.held = {}, 0

    def groups_text(self, a: np.ndarray, b: np.ndarray, found: Aligned) -> list[bytes]:
        """Parts that join to ``a1,a2|b1;a3|b2,b3;``, one for each token."""
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (found.group_a, found.group_b))
        at_a = np.arange(len(a)) + np.searchsorted(found.group_b, found.group_a)
        at_b = np.arange(len(b)) + np.searchsorted(found.group_a, found.group_b, side="right")
        parts = np.empty(len(a) + len(b), np.int64)
        parts[at_a] = 2 * a.astype(np.int64) + last_a
        parts[at_b] = 2 * (len(self.bytes_a) + b.astype(np.int64)) + last_b
        return list(map(self.shown.__getitem__, parts.tolist()))


@lru_cache(maxsize=1)
def tokenizer_pair(path_a: str, path_b: str) -> Pair:
    """The worker's tokenizers."""
    return Pair(path_a, path_b)


def token_ids(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """(row, doc_id, a, b): the ids of each text as numbers of the type ``Pair.stored``; row is a number of its own for each row."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = tokenizer_pair(path_a, path_b), TaskContext.get().partitionId() << 33
        for batch in (batch.slice(i, 256) for batch in batches for i in range(0, batch.num_rows, 256)):
            columns = [pa.array([np.frombuffer(x, "<u4").astype(pair.stored).tobytes() for x in ids], pa.binary()) for ids in pair.encode(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + batch.num_rows)), batch["doc_id"], *columns], names=["row", "doc_id", "a", "b"])
            row += batch.num_rows

    return documents.select("doc_id", "text").mapInArrow(encoded, "row long, doc_id long, a binary, b binary")


def _parts(batches: Iterator[pa.RecordBatch], pair: Pair) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray, Aligned]]:
    """Rows of ``token_ids`` in bounded parts: the part, its ids, where those of each row begin, and their alignment."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["a"])).astype(np.int64)
        cuts = (np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // (pair.stored.itemsize * TOKENS_AT_ONCE))) + 1).tolist()
        for i, j in zip([0, *cuts], [*cuts, batch.num_rows]):
            part, ids, rows = batch.slice(i, j - i), [], []
            for name in ("a", "b"):
                held = part[name].to_pylist()
                ids.append(np.frombuffer(b"".join(held), pair.stored))
                rows.append(np.concatenate(([0], np.cumsum([len(x) // pair.stored.itemsize for x in held]))).astype(np.int64))
            yield part, *ids, *rows, Aligned(np.cumsum(pair.sizes_a[ids[0]]), np.cumsum(pair.sizes_b[ids[1]]))


def _links(a: np.ndarray, b: np.ndarray, rows_a: np.ndarray, found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """(text, pair of ids) of every overlap of a part. They are fewer than the tokens of both."""
    text = np.repeat(np.arange(len(rows_a) - 1), np.diff(rows_a))
    blocks = [(text[i], a[i].astype(np.int64) * WIDE + b[j]) for i, j, _ in found.overlaps()]
    return tuple(np.concatenate(x) for x in zip(*blocks)) if blocks else (np.zeros(0, np.int64),) * 2


def pair_counts(ids: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """(pair, n, best): in how many texts tokens of two ids share bytes, and whether no other pair of the same first id is in more."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held, size = tokenizer_pair(path_a, path_b), [], 0
        pair.forget()
        for _, a, b, rows_a, _, found in _parts(batches, pair):
            text, key = _links(a, b, rows_a, found)
            held.append(np.unique(np.unique(text * WIDE**2 + key) % WIDE**2, return_counts=True))
            size += len(held[-1][0])
            if size > HELD_PAIRS:
                held = [_added(held)]
                size = len(held[0][0])
                if size > HELD_PAIRS // 2:
                    yield _pairs_batch(held.pop())
                    size = 0
        if held:
            yield _pairs_batch(_added(held))

    counts = saved(ids.select("a", "b").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    counts = counts.withColumn("first", F.expr(f"pair div {WIDE}"))
    most = counts.groupBy("first").agg(F.max("n").alias("most"))
    return saved(counts.join(most, "first").select("pair", "n", F.expr("n = most").alias("best")), "token-pair-counts")


def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)


def _pairs_batch(counts: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in counts], names=["pair", "n"])


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pairs, counts, best) of the pairs above some count, ascending: as many as fit into ``FREQUENT_PAIRS``."""
    sizes = counts.groupBy(F.expr("cast(floor(log2(n)) as int)").alias("power")).count().collect()
    least, total = 63, 0
    for power, n in sorted(sizes, reverse=True):
        total += n
        if total > FREQUENT_PAIRS:
            break
        least = power
    table = counts.where(F.expr(f"floor(log2(n)) >= {least}")).orderBy("pair").toArrow()
    return tuple(np.ascontiguousarray(table[c].to_numpy()) for c in ("pair", "n", "best"))


def align_tokens(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of two tokenizers relate in each text of (doc_id, text).

    ``path_a`` is a byte-level BPE file of ``tokenizers`` and ``path_b`` a ``sentencepiece`` model, both of which get
    the text with a space before it. Columns: doc_id; n_a and n_b, the numbers of tokens; n_groups, the
    parts between places where tokens of both end; n_links, the pairs of tokens that share bytes; n_group_links, those
    within a group; n_best, the links whose two ids are linked in as many texts as any pair with the same first id;
    count_sum, over all links the number of texts that link their ids; groups_sha256, the lowercase hex digest of the
    ids by group, as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or whose tokens don't give back its bytes, has no tokens, all counts 0 and an empty
    digest. Repeated rows count as texts of their own; rows without a doc_id return too, and other columns are ignored.
    """
    ids = saved(token_ids(documents, path_a, path_b), "token-ids")
    counts = pair_counts(ids, path_a, path_b)
    pairs, texts, best = _frequent(counts)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(path_a, path_b)
        pair.forget()
        for part, a, b, rows_a, rows_b, found in _parts(batches, pair):
            text, key = _links(a, b, rows_a, found)
            n = part.num_rows
            at = np.minimum(np.searchsorted(pairs, key), max(len(pairs) - 1, 0))
            known = pairs[at] == key if len(pairs) else np.zeros(len(key), bool)
            count, top = (x[at[known]] if len(pairs) else np.zeros(0, np.int64) for x in (texts, best))
            order = np.flatnonzero(~known)
            rare, times = np.unique(text[order] * WIDE**2 + key[order], return_counts=True)
            cuts = pa.array(np.searchsorted(rare, np.arange(n + 1) * WIDE**2), pa.int32())
            shown = pair.groups_text(a, b, found)
            ends = (rows_a + rows_b).tolist()
            digests = [hashlib.sha256(b"".join(shown[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]
            groups = np.concatenate(([0], found.group_a + 1))[rows_a]
            in_group = np.concatenate(([0], np.cumsum(np.bincount(found.group_b, minlength=found.groups)[found.group_a])))[rows_a]
            yield pa.RecordBatch.from_arrays(
                [
                    part["row"],
                    part["doc_id"],
                    *[pa.array(x) for x in (np.diff(rows_a), np.diff(rows_b), np.diff(np.maximum.accumulate(groups)), np.bincount(text, minlength=n), np.diff(in_group))],
                    pa.array(np.bincount(text[known][top.astype(bool)], minlength=n)),
                    pa.array(np.bincount(text[known], count, n).astype(np.int64)),
                    pa.array(digests),
                    pa.ListArray.from_arrays(cuts, pa.array(rare % WIDE**2)),
                    pa.ListArray.from_arrays(cuts, pa.array(times)),
                ],
                names=NAMES,
            )

    kinds = ["long"] * 9 + ["string", "array<long>", "array<long>"]
    found = saved(ids.mapInArrow(aligned, ", ".join(map(" ".join, zip(NAMES, kinds)))), "aligned-tokens")
    others = found.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("pair"), "x.times")
    added = others.join(counts, "pair").groupBy("row").agg(F.sum(F.expr("times * n")).alias("more"), F.sum(F.expr("if(best, times, 0)")).alias("more_best"))
    summed = {"n_best": F.expr("n_best + coalesce(more_best, 0)"), "count_sum": F.expr("count_sum + coalesce(more, 0)")}
    return found.join(added, "row", "left").withColumns(summed).select(*NAMES[1:-2])
