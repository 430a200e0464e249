"""Benchmark passages in documents, against trying every window at every place. All texts are made up."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa

from mobility.llm import decontamination, language_id


def by_windows(text: str | None, items: dict[int, str], window: int) -> tuple[int, int, list[int]]:
    def words(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    own, hit, found = words(text), set(), []
    for key, item in sorted(items.items()):
        item, before = words(item), len(found)
        size = min(window, len(item))
        for window_words in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) == window_words:
                    hit |= set(range(at, at + size))
                    found = found[:before] + [key]
    return len(own), len(hit), found


def test_matches_equal_trying_every_window(spark):
    rng = random.Random(8)
    items = {i: " ".join(rng.choices("abcd", k=rng.randrange(0, 12))) for i in range(30)}
    texts = [" ".join(rng.choices(["a", "B", "c", "d", "é"], k=rng.randrange(0, 40))) for _ in range(600)]
    texts += [None, "", *items.values(), " , ", *items.values()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, items int").coalesce(2)
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in decontamination.find_matches(docs, table, 5).collect()}
    assert found == {i: by_windows(t, items, 5) for i, t in enumerate(texts)}


def test_no_documents_and_no_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontamination.find_matches(none, docs.toDF("item_id", "text")).collect() == []
    assert decontamination.find_matches(docs, none.toDF("item_id", "text")).first().n_hit == 0


def test_texts_without_letters_have_no_language(spark):
    """Made-up languages; superscripts, fractions and circled digits aren't letters."""
    known = spark.createDataFrame([(i, "bako mitu" if i % 2 else "zrenk grix", "xx" if i % 2 else "yy") for i in range(40)], "doc_id long, text string, lang string")
    docs = spark.createDataFrame(list(enumerate(["10²", "½ ①", "", None, "bako"])), "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict(docs, language_id.train(known)).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "und", 4: "xx"}


def test_memory_for_a_small_benchmark(spark):
    """Matching 6 MB of texts takes at most 64 MB at once."""
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(5000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(600), "text": [" ".join(rng.choices(vocabulary, k=2000)) for _ in range(600)]})
    benchmark = decontamination.Benchmark(spark.createDataFrame([(1, "w1 w2 w3")], "item_id long, text string"), 3)
    tracemalloc.start()
    found = sum(part.num_rows for part in decontamination.matched(iter([batch]), benchmark))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 600 and most < 64 << 20
