"""Token ids of whole texts, with a memory for words seen before.

Byte-level BPE never joins characters across the gap between a word and the
space after it, so a text's ids are those of its first word followed by those
of " word" for each later one. Most words repeat, and a looked-up word costs a
fraction of an encoded one.
"""

from __future__ import annotations

import functools
import os

import numpy as np
from tokenizers import Tokenizer

#: Words remembered per Python worker; later new words are encoded each time.
MEMORY_WORDS = 600_000


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _NotSeparable(Exception):
    """White space runs across a cut, so the text must be encoded whole."""


class _Words(dict):
    """Ids of " word" as bytes."""

    def __init__(self, encode):
        self.encode = encode
        self.mark = {c: encode(c) for c in ",."}

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _NotSeparable
        if word[-1] in self.mark and word[-2:-1].isalpha():
            return self[word[:-1]] + self.mark[word[-1]]
        ids = self.encode(f" {word}")
        if len(self) < MEMORY_WORDS and "\n" not in word:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts exactly as the tokenizer itself does, special tokens that a text names included."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = _Words(self._whole)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as unsigned little-endian integers of type `dtype`; none for null."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        if (rest and first[-1:].isspace()) or any(token in text for token in self.special):
            return self._whole(text)
        try:
            return (self._whole(first) if first else b"") + b"".join([self.words[word] for word in rest])
        except _NotSeparable:
            return self._whole(text)


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)
