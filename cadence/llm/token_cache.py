"""Encoding texts word by word, each distinct word once per worker."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

# Unicode white space, as the tokenizers' split patterns read it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A run of white space and the run of other characters after it. No split pattern matches across such a border.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Special strings start with this; the separators below are white space to Python alone.
UNUSUAL = re.compile("<\\||[\\x1c-\\x1f]")
# A worker forgets its words beyond this many, which bounds its memory.
KEPT = 900_000

# Byte-level vocabularies write each byte as one visible character: printable Latin-1 as itself, the rest from U+0100 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in VISIBLE} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


def visible(text: str) -> str:
    """A text's UTF-8 bytes in the characters of byte-level vocabularies."""
    return text.encode().decode("latin-1").translate(BYTE_CHARS)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a file that is present on every executor."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Token ids of whole texts, as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        config = json.loads(self.tokenizer.to_str())
        # Vocabularies with word ends lower-case the text and drop white space, so plain words can skip those steps.
        self.plain_words = config["model"].get("end_of_word_suffix") == "</w>" and "Lowercase" in json.dumps(config["normalizer"])
        self.known: dict[str, bytes] = {}

    def _plain(self, word: str) -> bytes | None:
        """Ids of a lower-case word of Latin letters; None for anything else."""
        if word.isalpha() and (word.isascii() or (max(word) < "ɐ" and word == word.lower())):
            return np.array([t.id for t in self.tokenizer.model.tokenize(word if word.isascii() else visible(word))], "<u4").tobytes()
        return None

    def _learn(self, new: set[str]) -> None:
        rest = []
        for word in new:
            # A sentence mark after a letter is a token of its own.
            body, mark = (word[:-1], word[-1]) if self.plain_words and len(word) > 1 and word[-1] in ".," else (word, "")
            ids = (self.known.get(body) or self._plain(body)) if self.plain_words and body[-1:].isalpha() else None
            if ids is None:
                rest.append(word)
            else:
                self.known[word] = ids + self._mark(mark) if mark else ids
        if rest:
            encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, encoded))

    @lru_cache(maxsize=8)
    def _mark(self, mark: str) -> bytes:
        return np.array(self.tokenizer.encode(mark, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts = text.encode().lower().decode().split() if self.plain_words else CHUNK.findall(text)
        if len(self.known) > KEPT:
            self.known.clear()
        if new := set(parts).difference(self.known):
            self._learn(new)
        return b"".join(map(self.known.__getitem__, parts))


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    return Encoder(path)
