"""Word shingles of a text as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

WORDS = 5
# Words remembered, and the longest of them in bytes.
_CACHE, _LONGEST = 1 << 18, 64


class _WordHashes(dict):
    """Hash of each word, kept for the most recent distinct words of a worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE:
            self.clear()
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(word) <= _LONGEST:
            self[word] = value
        return value


_hashes = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of a text.

    A-Z count as a-z; words are runs without ASCII white space. A text of fewer
    words has one shingle, its whole word sequence; null or blank text has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mix(out + hashes[i : i + len(out)])
    return np.unique(out)


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
