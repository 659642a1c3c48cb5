"""Hashes of word shingles, a block of text at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np

BLOCK = 1 << 20  # bytes of a text taken at a time


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text in blocks of about BLOCK bytes, cut between words."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[start:end].split()
        start = end


def shingle_hashes(text: str, size: int, seed: int = 42) -> Iterator[np.ndarray]:
    """XXH64 of each run of `size` words joined by spaces, ASCII letters in lower case, repeats included.

    A text with fewer words is one shingle, one without words has none.
    """
    from xxhash import xxh64_digest

    hashes = lambda parts: np.frombuffer(b"".join(map(xxh64_digest, parts, repeat(seed))), ">u8")
    carried, any_yet = [], False
    for words in _word_blocks(text.encode().lower()):
        words = carried + words
        if len(words) >= size:
            any_yet = True
            yield hashes(map(b" ".join, zip(*(words[i:] for i in range(size)))))
        carried = words[max(0, len(words) - size + 1) :]
    if carried and not any_yet:
        yield hashes([b" ".join(carried)])
