"""Token ids of texts, with a cache of the pieces between spaces.

A byte-level BPE vocabulary splits a text before every single space, and around
every single line end, so the pieces between can be encoded alone. Most pieces
recur, and each is encoded once per worker while it stays in the cache.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np

#: Bytes that a worker's cache may take, and the longest piece that it keeps: others hardly recur.
CACHE_BYTES = 160 << 20
LONGEST_CACHED = 40
#: What a cached piece takes besides its characters and ids.
ENTRY_BYTES = 200
_SPACES = re.compile(r"\s\s")
_CUT = re.compile(r"(?= \S)")
#: A run of Latin letters is one word to the vocabulary, and a full stop or comma after it another.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
_STOPS = (".", ",")


def _shown_bytes() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte: itself, or the next free one from U+0100 on."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class _Known(dict):
    """Ids of pieces by their text without ``before``, which all of them begin with. A piece is encoded when it is first asked for."""

    def __init__(self, encoder: Encoder, before: str):
        self.encoder, self.before = encoder, before

    def __missing__(self, key: str) -> bytes:
        ids = self.encoder._new(self, key)
        if len(key) < LONGEST_CACHED:
            self.encoder._make_room(ENTRY_BYTES + len(key) + len(ids))
            self[key] = ids
        return ids


class Encoder:
    """Encodes texts with a ``tokenizers`` file, as its ``encode(text, add_special_tokens=False)`` does.

    With ``plain``, the names of special tokens within a text are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False, cache_bytes: int = CACHE_BYTES):
        from tokenizers import Tokenizer

        self.cache_bytes = cache_bytes
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.tokenize = self.tokenizer.model.tokenize
        self.shown = _shown_bytes()
        made = json.loads(self.tokenizer.to_str())
        split = made.get("pre_tokenizer") or {}
        byte_level = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        self.by_piece = bool(byte_level and not made.get("normalizer") and not any(re.search(r"^\s|\s$|^[A-Za-z]+$", x["content"]) for x in made["added_tokens"]))
        #: Ids of the pieces that begin a line, and of those after a space.
        self.first, self.after_space = _Known(self, ""), _Known(self, " ")
        self.held = 0

    def forget(self) -> None:
        """Frees the memory of all known pieces."""
        self.first.clear()
        self.after_space.clear()
        self.held = 0

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit little-endian numbers; none for a null or an empty text."""
        if not text:
            return np.zeros(0, "<u4")
        if not self.by_piece:
            return np.frombuffer(self._whole(text), "<u4")
        if _SPACES.search(text):
            return np.frombuffer(b"".join([self.after_space[x[1:]] if x[:1] == " " else self.first[x] for x in _CUT.split(text)]), "<u4")
        ids, line_end = [], self.first["\n"]
        for line in text.split("\n"):
            begin, *others = line.split(" ")
            ids.append(self.first[begin])
            ids += map(self.after_space.__getitem__, others)
            ids.append(line_end)
        return np.frombuffer(b"".join(ids[:-1]), "<u4")

    def _make_room(self, size: int) -> None:
        if self.held >= self.cache_bytes:
            self.forget()
        self.held += size

    def _new(self, known: _Known, key: str) -> bytes:
        letters, stop = (key[:-1], key[-1]) if key[-1:] in _STOPS else (key, "")
        if not (letters.isalpha() if letters.isascii() else _LETTERS.fullmatch(letters)):
            return self._whole(known.before + key)
        if stop:
            return known[letters] + self.first[stop]
        shown = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.shown)
        return array("I", [x.id for x in self.tokenize("Ġ" + shown if known.before else shown)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False, cache_bytes: int = CACHE_BYTES) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path, plain, cache_bytes)
