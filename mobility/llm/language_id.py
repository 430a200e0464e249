"""Recognises languages with a small convolutional network over bytes, trained here in numpy.

Filters of several widths slide over the embedded bytes of a window; the strongest answer
of each filter in the window goes to a softmax over the languages. A text is cut into
windows that cover all of it, and its languages' probabilities are the windows' mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility.llm.text import slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDED = 8
WINDOWS_AT_ONCE = 64
SLICE_BYTES = 2 << 20
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """The trained network: embeddings of the 256 bytes (0 is padding), filters by width, and the softmax layer."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if not self.weights:
            rng = np.random.default_rng(7)
            shapes = {"bytes": (256, EMBEDDED), "out": (FILTERS * len(WIDTHS), len(self.languages)), "bias": (len(self.languages),)}
            shapes |= {f"filter{w}": (w * EMBEDDED, FILTERS) for w in WIDTHS}
            self.weights = {k: (rng.standard_normal(s) * (0.5 if k == "bytes" else s[0] ** -0.5)).astype(np.float32) for k, s in shapes.items()}
            self.weights["bytes"][0] = 0

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest answer of each filter in each window, and where it was."""
        rows = self.weights["bytes"][windows]
        flat, best, where = rows.reshape(len(rows), -1), [], []
        for w in WIDTHS:
            places = np.lib.stride_tricks.sliding_window_view(flat, w * EMBEDDED, axis=1)[:, ::EMBEDDED]
            answers = places.reshape(-1, w * EMBEDDED) @ self.weights[f"filter{w}"]
            answers = answers.reshape(len(rows), -1, FILTERS)
            where.append(answers.argmax(axis=1) if self.training else None)
            best.append(answers.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0), where

    training = False

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, answer: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy; only the pooled places pass it on to filters and bytes."""
        pooled, where = self.pooled(windows)
        error = self.probabilities(pooled)
        error[np.arange(len(answer)), answer] -= 1
        error /= len(answer)
        out = {"out": pooled.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        for k, w in enumerate(WIDTHS):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            used = windows[np.arange(len(windows))[:, None, None], where[k][:, :, None] + np.arange(w)]
            values = self.weights["bytes"][used].reshape(len(windows), FILTERS, -1)
            out[f"filter{w}"] = np.einsum("nfd,nf->df", values, part)
            to_bytes = (part[:, :, None] * self.weights[f"filter{w}"].T).reshape(len(windows), FILTERS, w, EMBEDDED)
            np.add.at(out["bytes"], used, to_bytes)
        out["bytes"][0] = 0
        return out

    def fit(self, windows: np.ndarray, answer: np.ndarray, epochs: int = 6, rate: float = 0.01) -> ByteNetwork:
        """Adam over shuffled batches."""
        rng, step, self.training = np.random.default_rng(11), 0, True
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 128)):
                step += 1
                for k, g in self.gradients(windows[rows], answer[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= (rate * (1 - epoch / epochs) * change).astype(np.float32)
        self.training = False
        return self


def _windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, row, length) of the windows that cover each text of a column; the last of a text is padded with 0."""
    data, offsets = text_bytes(column)
    counts = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(counts)), counts)
    start = offsets[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    length = np.minimum(offsets[1:][row] - start, WINDOW)
    at = np.arange(WINDOW)
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    return np.where(at < length[:, None], padded[start[:, None] + at], 0).astype(np.uint8), row, length


def train(labelled: DataFrame, per_language: int = 1000) -> ByteNetwork:
    """A network for the languages of (doc_id, text, lang), from four excerpts of at most ``per_language`` texts of each.

    The texts are those with the lowest hashes of doc_id, wherever they are stored. Rows with a
    null text or lang, and texts without letters, teach nothing.
    """

    def excerpt(i: int) -> Column:
        last = F.greatest(F.length("text") - WINDOW, F.lit(1))
        return F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit(i)), last) + 1).cast("int"), F.lit(WINDOW))

    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    parts = usable.select("lang", F.xxhash64("doc_id").alias("place"), F.array(*[excerpt(i) for i in range(4)]).alias("text"))
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
    sample = ranked.where(F.col("rank") <= per_language).select("lang", F.explode("text").alias("text")).orderBy("lang", "text").toArrow().combine_chunks()
    if not sample.num_rows:
        return ByteNetwork([])
    languages, answer = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    windows, row, _ = _windows(pa.concat_arrays(sample["text"].chunks))
    return ByteNetwork(languages.tolist()).fit(windows, answer[row])


def predict(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, lang_pred, score) for each document of (doc_id, text), from the whole text.

    score is the language's mean probability over the text. A text that is null or has no letter
    is ``und`` with score 0, and so is every text if the network knows no language.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, SLICE_BYTES)):
            sums = np.zeros((batch.num_rows, max(len(network.languages), 1)))
            sizes = np.maximum(np.diff(text_bytes(batch["text"])[1]), 1)
            windows, row, length = _windows(batch["text"])
            for i in range(0, len(windows) if network.languages else 0, WINDOWS_AT_ONCE):
                part = slice(i, i + WINDOWS_AT_ONCE)
                found = network.probabilities(network.pooled(windows[part])[0]) * length[part, None]
                np.add.at(sums, row[part], found)
            share, best = sums.max(axis=1) / sizes, sums.argmax(axis=1)
            known = [bool(network.languages and x.is_valid and any(map(str.isalpha, x.as_py()))) for x in batch["text"]]
            names = [network.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(known, np.minimum(share, 1), 0.0))], names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")
