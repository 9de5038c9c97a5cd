"""Word shingles of a text as 64-bit hashes that agree between processes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from fleetwatch.llm.common import mix64

#: Words in a shingle.
SIZE = 5
_PLACES = mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; fewer words make one
    shorter run, and no words none."""
    size = min(size, len(words))
    n = len(words) - size + 1 if size else 0
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i:i + n] * _PLACES[i]
    return mix64(total)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingles of a text; words are cut at ASCII white space."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode("utf-8", "replace").split())))
