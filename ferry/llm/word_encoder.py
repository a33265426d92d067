"""Encoding with a lower-casing word BPE tokenizer, one distinct word at a time.

The tokenizer drops white space and never merges across it, so a text's ids are those of its
space-separated parts in a row. Parts recur, so each is encoded once and then looked up.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: What the tokenizer's own pattern takes as one word.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Marks the end of a word in the merge table; this byte occurs in no UTF-8 text.
END = b"\xff"
_open: dict[str, WordEncoder] = {}


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, reversed."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; keeps at most ``most`` parts."""

    def __init__(self, path: str, most: int = 200_000):
        self.full = Tokenizer.from_file(path)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        letters = _byte_letters()
        ranks = {}
        for token, i in self.full.get_vocab(with_added_tokens=False).items():
            word_end = token.endswith("</w>")
            ranks[bytes(letters[c] for c in (token[:-4] if word_end else token)) + END * word_end] = i
        ranks.pop(END, None)
        self.merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.parts: dict[str, bytes] = {}
        self.most = most

    @classmethod
    def open(cls, path: str) -> WordEncoder:
        """The encoder of this file that this process keeps."""
        if path not in _open:
            _open[path] = cls(path)
        return _open[path]

    def _part(self, part: str) -> bytes:
        if not part.isascii() and any(unicodedata.category(c) == "Cn" for c in part):
            # Tables of characters differ in age, so only the tokenizer knows how it takes the newest ones.
            return np.array(self.full.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes()
        ids: list[int] = []
        for word in WORD.findall(part):
            ids += self.merge(word.encode() + END)
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        parts = text.lower().replace("\n", " ").split(" ")
        known = self.parts
        new = set(parts).difference(known)
        if len(known) + len(new) > self.most:
            known.clear()
            new = set(parts)
        for part in new:
            known[part] = self._part(part)
        return b"".join(map(known.__getitem__, parts))
