"""Tokens of two vocabularies over the same texts, against comparing all their byte ranges. All texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from mobility.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
needs_tokenizers = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="TOKENIZER_DIR names no tokenizer files")
TEXTS = [None, "", "a", "a", " Two  words\n\nand ünder 雪だるま, 🦊!", "<|endoftext|> <s> </s>", "a▁b", "word " * 700, "x" * 3000, "1234567 tokenization\t"]


def test_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 7)
    rng = np.random.default_rng(2)
    for shape in ((0, 3, 4), (5, 0, 2), (9, 6, 8), (30, 12, 5)):
        left, right = (rng.integers(0, 3, x) * rng.integers(0, 2, x) for x in (shape[:2], shape[1:]))

        def rows(dense):
            return alignment.Rows(np.concatenate(([0], np.cumsum((dense != 0).sum(axis=1)))), dense.nonzero()[1], dense[dense != 0])

        out = np.zeros((shape[0], shape[2]), int)
        for row, column, value in alignment.product(rows(left), rows(right)):
            out[row, column] += value
        assert (out == left @ right).all()


def test_links_within_groups():
    found = alignment.Aligned(np.array([2, 5, 6, 9]), np.array([3, 6, 9]))
    assert [x.tolist() for x in next(found.overlaps())] == [[0, 1, 1, 2, 3], [0, 0, 1, 1, 2], [2, 1, 2, 1, 3]]
    assert [x.tolist() for x in next(found.in_same_group())][:2] == [[0, 0, 1, 1, 2, 2, 3], [0, 1, 0, 1, 0, 1, 2]]


def ranges(ids, sizes):
    ends = np.cumsum([sizes[i] for i in ids]).tolist()
    return list(zip(ids, [0, *ends], ends))


def aligned_by_ranges(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    pair = alignment.Pair(*FILES)
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    found, texts_with = {}, Counter()
    for key, text in texts:
        whole = f" {text or ''}"
        a, b = first.encode(whole, add_special_tokens=False).ids, second.encode(text or "")
        if not text or any(b"".join(t[i] for i in ids) != whole.encode() for t, ids in ((pair.bytes_a, a), (pair.bytes_b, b))):
            found[key] = None
            continue
        a, b = ranges(a, pair.sizes_a), ranges(b, pair.sizes_b)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        bounds = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
        groups = [[[x for x, s, e in side if low <= s and e <= high] for side in (a, b)] for low, high in zip(bounds, bounds[1:])]
        found[key] = (len(a), len(b), groups, links)
        texts_with.update(set(links))
    most = {x: max(n for (a, _), n in texts_with.items() if a == x) for x, _ in texts_with}
    out = {}
    for key, x in found.items():
        if x is None:
            out[key] = (0, 0, 0, 0, 0, 0, 0, "")
            continue
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in x[2])
        counts = [texts_with[link] for link in x[3]]
        best = sum(n == most[a] for n, (a, _) in zip(counts, x[3]))
        out[key] = (*x[:2], len(x[2]), len(x[3]), sum(len(g) * len(h) for g, h in x[2]), best, sum(counts), hashlib.sha256(shown.encode()).hexdigest())
    return out


@needs_tokenizers
@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_alignment_equals_comparing_byte_ranges(spark, monkeypatch, frequent):
    """With few frequent pairs, the counts of the others come from a join."""
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    rows = [*enumerate(TEXTS), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "r") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    found = alignment.align_tokens(docs, *FILES).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == aligned_by_ranges(rows)


@needs_tokenizers
def test_alignment_of_an_empty_table(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []


@needs_tokenizers
def test_ids_take_two_bytes_and_known_words_can_go(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    pair = alignment.Pair(*FILES)
    (first,), (second,) = pair.encode(["one two"])
    stored = {r.doc_id: (len(r.a), len(r.b)) for r in alignment.token_ids(docs, *FILES).collect()}
    assert stored == {1: (len(first) // 2, len(second) // 2), 2: (0, 0)}
    assert pair.known and pair.a.after_space
    pair.forget()
    assert not pair.known and not pair.a.after_space and pair.encode(["one two"]) == ([first], [second])
