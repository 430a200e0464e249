"""Files of token ids in a word-aligned code: each 64-bit word holds as many ids as fit.

The upper 4 bits of a word select how its other 60 bits are divided: into 60 ids of
one bit, or 30 of two, and so on up to a single wide id, the escape for ids that no
other division holds. Ids are coded in blocks of 256 that start at a new word, and
the blocks' offsets are stored, so any block decodes alone and all blocks of a
segment decode together in numpy.

A file holds segments, each followed by a line end. A segment is ``MAGIC``, four
little-endian 64-bit counts (documents, ids, blocks, words), then arrays: document
ids, one byte per document that is 0 where its id is null, ids per document, first
word of each block, words.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobility.llm.tokens import encoder

MAGIC = b"TOKENS8\n"
BLOCK = 256
#: Ids per word, and bits per id, of each selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
SEGMENT_IDS = 125_000
FILE_BYTES = 32 << 20


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word of each block, words) for unsigned ids below 2**32."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[: len(ids)] = ids
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    choice = _selectors(np.frexp(padded.astype(np.float64))[1].astype(np.uint8)).reshape(-1)
    values, width = padded.reshape(-1), padded.shape[1]
    at = np.arange(blocks) * width
    ends, begins = at + BLOCK, np.zeros(blocks * width, bool)
    if blocks:
        ends[-1] += len(ids) - blocks * BLOCK
    # All blocks go on by a word at a time, until each one's ids are used up.
    while len(at):
        begins[at] = True
        at = at + COUNTS[choice[at]]
        more = at < ends
        at, ends = at[more], ends[more]
    at = np.flatnonzero(begins)
    selector = choice[at]
    out = selector.astype(np.uint64) << np.uint64(60)
    for k, (count, bits) in enumerate(zip(COUNTS, WIDTHS)):
        here = np.flatnonzero(selector == k)
        first, coded = at[here], out[here]
        for i in range(count if len(here) else 0):
            coded |= values[first + i] << np.uint64(i * bits)
        out[here] = coded
    return np.searchsorted(at, np.arange(blocks) * width), out


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For every place, the first selector whose count of ids from there on fits its width."""
    best = np.full(bits.shape, len(COUNTS) - 1, np.uint8)
    most, span = bits, 1
    for k in range(len(COUNTS) - 2, -1, -1):
        step = int(COUNTS[k]) - span
        wider = most.copy()
        np.maximum(most[:, :-step], most[:, step:], out=wider[:, :-step])
        most, span = wider, int(COUNTS[k])
        best[most <= WIDTHS[k]] = k
    return best


def unpack_ids(n: int, blocks: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ``n`` ids that ``pack_ids`` coded."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    block = np.searchsorted(blocks, np.arange(len(words)), side="right") - 1
    starts = ends - COUNTS[selector]
    at = starts - starts[blocks][block] if len(words) else starts
    out = np.zeros((len(blocks), BLOCK + COUNTS[0]), np.uint32)
    flat, at = out.reshape(-1), at + block * out.shape[1]
    for k, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        here = np.flatnonzero(selector == k)
        first, coded = at[here], words[here]
        for i in range(count if len(here) else 0):
            flat[first + i] = (coded >> np.uint64(i * width)) & np.uint64((1 << int(width)) - 1)
    return out[:, :BLOCK].reshape(-1)[:n]


def segment(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One segment of documents with their ids."""
    joined = np.concatenate(ids)
    blocks, packed = pack_ids(joined)
    counts = np.array([len(ids), len(joined), len(blocks), len(packed)], "<i8")
    named = np.array([x is not None for x in doc_ids], np.uint8)
    keys = np.array([x or 0 for x in doc_ids], "<i8")
    parts = (counts, keys, named, np.array([len(x) for x in ids], "<i8"), blocks.astype("<i8"), packed.astype("<u8"))
    return MAGIC + b"".join(x.tobytes() for x in parts)


def segments(content: bytes) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(ids in the segment, its arrays) for each segment of a file."""
    at = 0
    while at < len(content):
        if content[at : at + len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        at += len(MAGIC)
        docs, n, blocks, words = np.frombuffer(content, "<i8", 4, at).tolist()
        at, arrays = at + 32, []
        for kind, size in (("<i8", docs), ("u1", docs), ("<i8", docs), ("<i8", blocks), ("<u8", words)):
            arrays.append(np.frombuffer(content, kind, size, at))
            at += arrays[-1].nbytes
        yield n, arrays
        at += 1


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``text`` and write the ids, with ``end_id`` after each document, in files in ascending doc_id order.

    ``documents`` needs (doc_id, text); other columns are ignored. A null text has only the
    end id. Documents without an id come first; repeated rows are written as often as they occur.
    ``path`` must not exist.
    """
    docs = documents.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4")
        keys, ids, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                keys.append(key)
                ids.append(np.concatenate((encode(text.as_py()), end)))
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([segment(keys, ids)], pa.binary())], names=["segment"])
                    keys, ids, held = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array([segment(keys, ids)], pa.binary())], names=["segment"])

    ranges = docs.repartitionByRange(size // FILE_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
    ranges.mapInArrow(coded, "segment binary").select(F.col("segment").cast("string").alias("value")).write.text(path)


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document: start counts the ids before it, ids are little-endian 32-bit numbers.

    With ``checksums``, ids_crc32 stands for the ids: the unsigned CRC-32 of their bytes.
    """
    name, kind = ("ids_crc32", "long") if checksums else ("ids", "binary")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield pa.RecordBatch.from_pydict({"path": [name], "n": [sum(n for n, _ in segments(content.as_py()))]})

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                before = 0
                for n, (keys, named, lengths, blocks, words) in segments(content.as_py()):
                    ends = np.cumsum(lengths)
                    data = unpack_ids(n, blocks, words).astype("<u4").tobytes()
                    cuts = np.concatenate(([0], ends * 4)).astype(np.int32)
                    if checksums:
                        ids = pa.array([crc32(memoryview(data)[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())], pa.int64())
                    else:
                        ids = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(data)])
                    columns = [pa.array([file] * len(keys)), pa.array(keys, mask=named == 0), pa.array(before + ends - lengths), pa.array(lengths), ids]
                    yield pa.RecordBatch.from_arrays(columns, names=["path", "doc_id", "start", "n_tokens", name])
                    before += n

    # Numbers of more than five digits don't sort as text.
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    earlier = Window.orderBy(number, "path").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.mapInArrow(counted, "path string, n long").select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = files.mapInArrow(decoded, f"path string, doc_id long, start long, n_tokens long, {name} {kind}")
    return rows.join(totals, "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", name)
