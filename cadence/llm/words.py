"""Hashed words of many texts at once, for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lower-cases A-Z and turns the white space between words into blanks; byte by byte, so other letters stay.
TABLE = bytes(32 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
# Texts are taken together up to about this many bytes, which bounds the memory of one step.
SLICE_BYTES = 4_000_000


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE_BYTES`` of text, one row at least."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield at, end
        at = end


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each text. No text is null."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "int64")[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = bytes(data[int(offsets[0]) : int(offsets[-1])]).translate(TABLE) if data and offsets[-1] > offsets[0] else b""
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(raw))
    split = pc.split_pattern(plain, " ")
    found = split.flatten().dictionary_encode()
    names = found.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), "uint64", len(names))
    codes = found.indices.to_numpy(zero_copy_only=False)
    real = codes != (names.index("") if "" in names else -1)
    starts = np.cumsum(np.concatenate(([0], pc.list_value_length(split).to_numpy(zero_copy_only=False))))
    before = np.concatenate(([0], np.cumsum(real)))
    return hashes[codes[real]], np.diff(before[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
