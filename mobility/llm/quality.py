"""Rates documents by their text and by what is known of the site and section that they come from.

A logistic model turns each text into the odds that it is worth keeping. The share of good
documents is then estimated for all documents, for each site and for each section of a
site, each shrunk toward the level above: the fewer documents a site has, the more it counts
as an average one. How strongly is itself estimated, from how much sites differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility.llm.storage import saved
from mobility.llm.text import WHITE_SPACE, slices, text_bytes, words

TELLING_WORDS = 4096
WORDS_SEEN_IN = 4
SLICE_BYTES = 1 << 20


def _classes() -> np.ndarray:
    """Of each byte: small letter, capital, digit, space, other ASCII, or part of a longer character."""
    kinds = np.full(256, 5)
    for b in range(128):
        c = chr(b)
        kinds[b] = 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c.isspace() else 4
    return kinds


CLASSES = _classes()


@dataclass
class TextModel:
    """Weights of the byte class shares and of the words that tell good from bad documents."""

    words: np.ndarray
    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def log_odds(self, column: pa.Array) -> np.ndarray:
        dense, row, word = features(column, self.words)
        out = np.clip((dense - self.mean) / self.scale, -5, 5) @ self.weights[: dense.shape[1]] + self.weights[-1]
        return out + np.bincount(row, self.weights[dense.shape[1] + word], len(out)) if len(word) else out


def features(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each whole text: shares of byte classes, length and repetition; then (row, word) for each word of ``vocabulary`` in it."""
    data, offsets = text_bytes(column)
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(rows), sizes) * 6 + CLASSES[data], minlength=rows * 6).reshape(rows, 6)
    found = words(column, WHITE_SPACE)
    row, count = found.row_of_word, np.diff(found.rows)
    same = np.zeros(len(found.hashes), bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (row[1:] == row[:-1])
    repeated = np.bincount(row[same], minlength=rows) / np.maximum(count, 1)
    dense = np.column_stack((np.sqrt(kinds / np.maximum(sizes, 1)[:, None]), repeated, np.log1p(count), np.log1p(sizes / np.maximum(count, 1))))
    at = np.minimum(np.searchsorted(vocabulary, found.hashes), max(len(vocabulary) - 1, 0))
    hit = np.flatnonzero(vocabulary[at] == found.hashes) if len(vocabulary) else np.zeros(0, np.int64)
    pairs = np.unique(row[hit] * max(len(vocabulary), 1) + at[hit])
    return dense, pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1)


def train(labelled: DataFrame, limit: int = 12_000) -> TextModel:
    """Fits the model on (doc_id, text, good), on the ``limit`` rows with the lowest hashes of doc_id.

    Rows with a null good are left out. Without both good and bad examples every text has even odds. Only word
    statistics and features reach the driver, never texts.
    """
    known = labelled.where("good is not null").select("text", "good", F.xxhash64("doc_id").alias("place"))
    last = known.select("place").orderBy("place").limit(limit).agg(F.max("place")).first()[0]
    sample = saved(known.where(F.col("place") <= F.lit(last)), "quality-sample")
    n, kept = sample.agg(F.count("*"), F.count_if("good")).first()
    if not 0 < kept < n:
        return TextModel(np.zeros(0, np.uint64), np.zeros(10), np.zeros(9), np.ones(9))
    vocabulary = _telling_words(sample, kept / n)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, SLICE_BYTES)):
            dense, row, word = features(part["text"], vocabulary)
            cuts = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
            columns = [pa.array(dense.tolist(), pa.list_(pa.float64())), pa.ListArray.from_arrays(cuts, pa.array(word, pa.int64()))]
            yield pa.RecordBatch.from_arrays([part["place"], part["good"], *columns], names=["place", "good", "dense", "words"])

    found = sample.mapInArrow(told, "place long, good boolean, dense array<double>, words array<long>").orderBy("place", "good", "dense").toArrow()
    dense = np.array(found["dense"].to_pylist())
    word = found["words"].combine_chunks()
    row = np.repeat(np.arange(len(dense)), np.asarray(pc.list_value_length(word)))
    mean, scale, good = dense.mean(axis=0), dense.std(axis=0) + 1e-6, np.array(found["good"].to_pylist())
    weights = _fitted(np.clip((dense - mean) / scale, -5, 5), row, np.asarray(pc.list_flatten(word)), len(vocabulary), good)
    return TextModel(vocabulary, weights, mean, scale)


def _telling_words(sample: DataFrame, share: float) -> np.ndarray:
    """Hashes, ascending, of the words whose presence most changes the share of good texts, in standard errors."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, SLICE_BYTES)):
            found = words(part["text"], WHITE_SPACE)
            every, at = np.unique(found.hashes, return_inverse=True)
            pairs = np.unique(found.row_of_word * max(len(every), 1) + at)
            good = np.array(part["good"].to_pylist(), bool)[pairs // max(len(every), 1)]
            at = pairs % max(len(every), 1)
            sums = [np.bincount(x, minlength=len(every)).astype(np.int64) for x in (at, at[good])]
            yield pa.RecordBatch.from_arrays([pa.array(every.view(np.int64)), *map(pa.array, sums)], names=["word", "held", "kept"])

    counts = sample.mapInArrow(counted, "word long, held long, kept long").groupBy("word").agg(F.sum("held").alias("held"), F.sum("kept").alias("kept"))
    surprise = F.abs(F.col("kept") - F.col("held") * share) / F.sqrt(F.col("held") * (share * (1 - share)))
    told = counts.where(F.col("held") >= WORDS_SEEN_IN).select("word", surprise.alias("surprise")).where("surprise > 3")
    chosen = told.orderBy(F.desc("surprise"), "word").limit(TELLING_WORDS).toArrow()["word"].to_numpy()
    return np.sort(np.ascontiguousarray(chosen).view(np.uint64))


def _fitted(dense: np.ndarray, row: np.ndarray, word: np.ndarray, size: int, good: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic regression with a small penalty, by Adam on all rows at once."""
    n, k = dense.shape
    weights, mean, square = np.zeros(k + size + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        odds = dense @ weights[:k] + np.bincount(row, weights[k + word], n) + weights[-1]
        error = 1 / (1 + np.exp(-odds)) - good
        slope = np.concatenate((dense.T @ error, np.bincount(word, error[row], size), [error.sum()])) / n + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def text_odds(documents: DataFrame, model: TextModel, levels: tuple[str, ...]) -> DataFrame:
    """(doc_id, the ``levels`` as text, text_odds): the log odds of each whole text; a null text is empty."""

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [model.log_odds(part["text"]) for part in slices(batch, SLICE_BYTES)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(np.concatenate(odds or [np.zeros(0)]))], names=[*kept, "text_odds"])

    names = [f"level{i}" for i in range(len(levels))]
    kept = ["doc_id", *names]
    columns = [F.col(c).cast("string").alias(n) for c, n in zip(levels, names)]
    schema = "doc_id long, " + "".join(f"{n} string, " for n in names) + "text_odds double"
    return documents.select("doc_id", *columns, "text").mapInArrow(rated, schema)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


def rate_documents(documents: DataFrame, model: TextModel, levels: tuple[str, ...] = ("source",), least: float = 0.5) -> DataFrame:
    """(doc_id, text_score, site_share, quality, keep) for each document of (doc_id, text, ``levels``).

    ``levels`` name the columns for site, section and so on, coarsest first. site_share is the
    expected share of good documents where this one comes from, by all other documents there, each
    level shrunk toward the one above. quality is the text's probability with that share as prior, and
    keep tells whether it reaches ``least``.

    A null level is unknown: such a document has the estimate of the level above. Repeated rows and rows
    without a doc_id are rated as they occur; other columns are ignored.
    """
    rated = saved(text_odds(documents, model, levels).withColumn("p", F.expr("1 / (1 + exp(-text_odds))")), "text-odds")
    whole = rated.agg(F.avg("p"), F.count("*")).first()
    overall = min(max(whole[0] if whole[1] else 0.5, 1e-4), 1 - 1e-4)
    out = rated.withColumn("share", F.lit(overall))
    for i in range(len(levels)):
        names = [f"level{k}" for k in range(i + 1)]
        known = " and ".join(f"{n} is not null" for n in names)
        groups = rated.where(known).groupBy(*names).agg(F.count("*").alias("n"), F.sum("p").alias("good"))
        prior = _prior_documents(groups, names[:-1])
        out = out.join(groups, names, "left")
        others = (F.col("good") - F.col("p") + prior * F.col("share")) / (F.col("n") - 1 + prior)
        out = out.withColumn("share", F.coalesce(others, "share")).drop("n", "good")
    quality = F.expr("text_odds") + _logit(F.col("share")) - _logit(F.lit(overall))
    out = out.withColumn("quality", 1 / (1 + F.exp(-quality)))
    return out.select("doc_id", F.col("p").alias("text_score"), F.col("share").alias("site_share"), "quality", (F.col("quality") >= least).alias("keep"))


def _prior_documents(groups: DataFrame, within: list[str]) -> float:
    """How many average documents a group's own are weighed against, by the method of moments over all groups.

    The more the groups of one place ``within`` the level above differ beyond chance, the fewer.
    """
    size = F.col("n").cast("double")
    places = groups.groupBy(*within).agg(
        F.count("*").alias("k"), F.sum(size).alias("total"), F.sum(size * size).alias("squares"), F.sum("good").alias("good"), F.sum(F.col("good") ** 2 / size).alias("own")
    ).where("k > 1")
    chance, apart, expected, weight = places.withColumn("chance", F.expr("good / total * (1 - good / total)")).agg(
        F.expr("sum(chance * total) / sum(total)"), F.expr("sum(own - good * good / total)"), F.expr("sum((k - 1) * chance)"), F.expr("sum(total - squares / total)")
    ).first()
    if chance is None:
        return 100.0
    between = (apart - expected) / weight
    return min(max(chance / between - 1, 1.0), 10_000.0) if between > 0 else 10_000.0


def keep_good(documents: DataFrame, model: TextModel, levels: tuple[str, ...] = ("source",), least: float = 0.5) -> DataFrame:
    """``documents`` without those rated below ``least``. Rows without a doc_id stay."""
    bad = rate_documents(documents, model, levels, least).where("not keep").select("doc_id").distinct()
    return documents.join(bad, "doc_id", "left_anti").select(*documents.columns)
