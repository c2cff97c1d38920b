"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Byte-level BPE never merges across the places where its splitting pattern cuts a text, and it
always cuts before a single space that has a non-space neighbour.  :class:`TextEncoder` uses
this: the library encodes each distinct piece of text once and the ids are remembered,
which is faster than encoding every text anew and gives the same ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable

import regex

#: A space between white space: here the pattern's cuts depend on both sides.
UNSPLITTABLE = re.compile(r"\s \s")
#: The splitting pattern of byte-level BPE.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Beyond Latin letters, dashes and quotes, two libraries may know different versions of Unicode.
UNUSUAL = re.compile("[^\x00-˿‐-‧]")
#: Byte-level vocabularies write printable bytes as themselves and the others as the characters from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SPACE = "\u0120"
BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class SpaceRun(Exception):
    """A space is followed by more white space, or ends the text."""


class Memory(dict):
    """Remembers the first ``limit`` results of a function, which are mostly the frequent ones."""

    def __init__(self, function, limit: int):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        found = self.function(key)
        if len(self) < self.limit:
            self[key] = found
        return found


class TextEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids, without added special tokens.

    ``memory`` bounds the number of remembered pieces, so a worker's footprint stays fixed.
    Tokenizers other than plain byte-level BPE are used without remembering.
    """

    def __init__(self, path: str, memory: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        before = spec.get("pre_tokenizer") or {}
        self.by_piece = (spec.get("normalizer") is None and before.get("type") == "ByteLevel"
                         and not before.get("add_prefix_space") and before.get("use_regex", True))
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.as_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.chunks = Memory(self._after_space, memory)
        self.pieces = Memory(self._piece, memory)

    def _piece(self, piece: str) -> bytes:
        signs = piece.replace(" ", SPACE) if piece.isascii() and piece.isprintable() else (
            piece.encode().decode("latin-1").translate(BYTE_SIGNS))
        return b"".join([self.as_bytes[t.id] for t in self.model.tokenize(signs)])

    def _after_space(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace():
            raise SpaceRun
        if chunk.isascii() or not UNUSUAL.search(chunk):
            if chunk.isalpha():
                return self._piece(" " + chunk)
            if chunk[:-1].isalpha():
                return self.chunks[chunk[:-1]] + self.pieces[chunk[-1]]
        return self._text(" " + chunk)

    def _text(self, text: str) -> bytes:
        if UNUSUAL.search(text):
            return self._library(text)
        return b"".join(map(self.pieces.__getitem__, PATTERN.findall(text)))

    def _library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text; null counts as empty."""
        text = text or ""
        if not self.by_piece or any(a in text for a in self.added):
            return self._library(text)
        first, *rest = text.split(" ")
        try:
            return self._text(first) + b"".join(map(self.chunks.__getitem__, rest))
        except SpaceRun:
            if UNSPLITTABLE.search(text):
                return self._library(text)
            return self._text(first) + b"".join(self._text(" " + chunk) for chunk in rest)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file; it outlives single tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def encode_all(path: str, texts: Iterable[str | None]) -> Iterable[bytes]:
    """The ids of each text in turn."""
    return map(encoder(path).encode, texts)
