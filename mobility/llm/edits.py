"""Which pairs of texts are alike by edit similarity, for many pairs at once.

Columns of the edit matrix are kept as bits, 64 rows in a word, and the words of all pairs
advance together. Only words near the diagonal are computed, as paths with few edits stay there.
"""

from __future__ import annotations

import numpy as np

#: Words of bits that advance together, and entries of the table of character places.
WORDS_AT_ONCE, TABLE_SIZE = 1 << 13, 1 << 20
#: Longer texts are compared one pair at a time.
LONGEST = 1 << 13
_ONE, _ALL = np.uint64(1), ~np.uint64(0)


def alike(a: list[str], b: list[str], similarity: float) -> np.ndarray:
    """Whether 1 - edits / the longer length is at least ``similarity``, for each pair of ``a`` and ``b``. Two empty texts are alike."""
    sizes = np.array([(len(x), len(y)) for x, y in zip(a, b)], np.int64).reshape(-1, 2)
    longest = sizes.max(axis=1)
    allowed = np.floor((1 - similarity) * longest + 1e-9).astype(np.int64)
    out = np.zeros(len(sizes), bool)
    apart = np.abs(sizes[:, 0] - sizes[:, 1])
    left = np.flatnonzero(apart <= allowed)
    # With so many edits in all, beginnings of one length differ by at most as many, and by what the lengths differ.
    # Unlike texts mostly show it in beginnings of twice that length.
    head = 2 * (allowed + apart)
    begun = left[(head[left] < 0.7 * longest[left]) & (head[left] <= LONGEST)]
    heads = [a[i][: head[i]] for i in begun.tolist()], [b[i][: head[i]] for i in begun.tolist()]
    left = np.setdiff1d(left, begun[~_in_parts(*heads, (allowed + apart)[begun])])
    for i in left[longest[left] > LONGEST].tolist():
        out[i] = edit_distance(a[i], b[i]) <= allowed[i]
    left = left[longest[left] <= LONGEST]
    out[left] = _in_parts([a[i] for i in left.tolist()], [b[i] for i in left.tolist()], allowed[left])
    return out


def _in_parts(a: list[str], b: list[str], allowed: np.ndarray) -> np.ndarray:
    """``edits_within`` for any number of pairs, those of like length together."""
    out = np.zeros(len(a), bool)
    longest = np.array([max(len(x), len(y)) for x, y in zip(a, b)], np.int64)
    order = np.argsort(longest, kind="stable")
    part = np.cumsum(longest[order] // 64 + 1) // WORDS_AT_ONCE
    for some in np.split(order, np.flatnonzero(np.diff(part)) + 1):
        out[some] = edits_within([a[i] for i in some.tolist()], [b[i] for i in some.tolist()], allowed[some])
    return out


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts as numbers, and the length of each text."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), np.array([len(x) for x in texts], np.int64)


def edits_within(a: list[str], b: list[str], allowed: np.ndarray) -> np.ndarray:
    """Whether inserting, deleting or replacing at most ``allowed`` characters turns each text of ``a`` into that of ``b``."""
    if not len(a):
        return np.zeros(0, bool)
    rows, columns = ([x if len(x) >= len(y) else y for x, y in zip(a, b)], [y if len(x) >= len(y) else x for x, y in zip(a, b)])
    (row_codes, heights), (column_codes, widths) = _codes(rows), _codes(columns)
    used = np.zeros(int(max(row_codes.max(initial=0), column_codes.max(initial=0))) + 1, bool)
    used[row_codes] = used[column_codes] = True
    number = np.cumsum(used) - 1
    n_letters, n_words = int(used.sum()), int(heights.max() - 1) // 64 + 1
    most = max(1, TABLE_SIZE // max(n_words * n_letters, 1))
    if len(a) > most:
        return np.concatenate([edits_within(a[i : i + most], b[i : i + most], allowed[i : i + most]) for i in range(0, len(a), most)])
    there = np.flatnonzero((widths > 0) & (heights - widths <= allowed))
    out = (widths == 0) & (heights <= allowed)
    if len(there) == len(a):
        return _advance(_table(number[row_codes], heights, n_words, n_letters), _columns(number[column_codes], widths), heights, widths, allowed) <= allowed
    out[there] = edits_within([a[i] for i in there.tolist()], [b[i] for i in there.tolist()], allowed[there])
    return out


def _table(codes: np.ndarray, heights: np.ndarray, n_words: int, n_letters: int) -> np.ndarray:
    """(word, letter, pair): the bits of the rows at which a pair's text has the letter."""
    table = np.zeros((n_words, max(n_letters, 1), len(heights)), np.uint64)
    pair = np.repeat(np.arange(len(heights)), heights)
    row = np.arange(len(codes)) - np.repeat(np.cumsum(heights) - heights, heights)
    order = np.argsort(row & 63, kind="stable")
    for bit, at in enumerate(np.split(order, np.searchsorted((row & 63)[order], np.arange(1, 64)))):
        table[row[at] >> 6, codes[at], pair[at]] |= _ONE << np.uint64(bit)
    return table


def _columns(codes: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """(column, pair): the letter there; after a text's end, any."""
    out = np.zeros((int(widths.max(initial=0)), len(widths)), np.int64)
    pair = np.repeat(np.arange(len(widths)), widths)
    out[np.arange(len(codes)) - np.repeat(np.cumsum(widths) - widths, widths), pair] = codes
    return out


def _advance(table: np.ndarray, columns: np.ndarray, heights: np.ndarray, widths: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The last entry of each pair's edit matrix if it is at most ``allowed``, or some larger number.

    In each step, a word of bits is one column behind the word above it. A word that comes near the
    diagonal starts as if all edits so far were insertions, so entries are never too small.
    """
    n_words, n_letters, n_pairs = table.shape
    table = table.reshape(-1)
    places = columns * n_pairs + np.arange(n_pairs)
    first = (np.arange(n_words) * n_letters * n_pairs)[:, None]
    below, above = int(((allowed + heights - widths) // 2).max()) + 1, int(((allowed - heights + widths) // 2).max()) + 1
    more, less = np.full((n_words, n_pairs), _ALL), np.zeros((n_words, n_pairs), np.uint64)
    rise, fall = np.zeros((2, n_words + 1, n_pairs), np.uint64)
    # The entry at the lower end of each word, in the column where the word is.
    entry = np.zeros((n_words, n_pairs), np.int64)
    distance, last_word = np.zeros(n_pairs, np.int64), (heights - 1) // 64
    last_step = widths - 1 + last_word
    by_step = np.argsort(last_step, kind="stable")
    ends = np.searchsorted(last_step[by_step], np.arange(len(columns) + n_words))
    a = b = 0
    for step in range(len(columns) + n_words - 1):
        before, started = a, b
        a = max(0, step - len(columns) + 1, -((above + 63 - step) // 65))
        b = min(n_words, step + 1, (step + below) // 65 + 1)
        if a == before:
            rise[a], fall[a] = 1, 0
        if b > started:
            entry[started] = 64 + (entry[started - 1] - rise[started].view(np.int64) + fall[started].view(np.int64) if started else 0)
        p, m, up_in, down_in = more[a:b], less[a:b], rise[a:b], fall[a:b]
        same = table[places[step - b + 1 : step - a + 1][::-1] + first[a:b]]
        kept = same | m
        same |= down_in
        across = (((same & p) + p) ^ p) | same
        up, down = m | ~(across | p), p & across
        up_out, down_out = up >> np.uint64(63), down >> np.uint64(63)
        up, down = (up << _ONE) | up_in, (down << _ONE) | down_in
        more[a:b], less[a:b] = down | ~(kept | up), up & kept
        rise[a + 1 : b + 1], fall[a + 1 : b + 1] = up_out, down_out
        entry[a:b] += up_out.view(np.int64) - down_out.view(np.int64)
        if ends[step + 1] > ends[step]:
            pair = by_step[ends[step] : ends[step + 1]]
            word, beyond = last_word[pair], _ALL << ((heights[pair] - 1) % 64).astype(np.uint64) << _ONE
            distance[pair] = entry[word, pair] - np.bitwise_count(more[word, pair] & beyond).astype(np.int64) + np.bitwise_count(less[word, pair] & beyond)
    return distance


def edit_distance(a: str, b: str) -> int:
    """Characters to insert, delete or replace, by bit-parallel columns on whole integers."""
    at = 0
    for at, (x, y) in enumerate(zip(a, b)):
        if x != y:
            break
    else:
        return abs(len(a) - len(b))
    a, b = a[at:], b[at:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    every, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    more, less, distance = every, 0, len(a)
    for y in b:
        same = where.get(y, 0)
        kept = same | less
        across = (((same & more) + more) ^ more) | same
        up = less | (every & ~(across | more))
        down = more & across
        distance += bool(up & top) - bool(down & top)
        up = (up << 1 | 1) & every
        more = (down << 1 & every) | (every & ~(kept | up))
        less = up & kept
    return distance
