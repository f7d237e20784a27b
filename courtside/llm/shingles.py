"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE = 5
#: Bytes of text handled at once; one longer text is handled alone.
CHUNK = 4_000_000
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.full(len(starts), _BASE)
    word, at, last = np.arange(len(starts)), starts, ends
    while len(word):
        hashes[word] = (hashes[word] ^ data[at]) * _STEP
        at = at + 1
        going = at < last
        word, at, last = word[going], at[going], last[going]
    return mix(hashes)


def _chunk_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    edges = np.diff(np.concatenate([[False], ~_BLANK[data], [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    words = _word_hashes(data.astype(np.uint64), starts, ends)
    count = max(0, len(words) - SHINGLE + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for k in range(SHINGLE):
        runs = (runs ^ words[k:k + count]) * _STEP + _BASE
    runs = mix(runs)
    cuts = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if last - first >= SHINGLE:
            yield np.unique(runs[first:last - SHINGLE + 1])
        elif last > first:
            yield mix(np.bitwise_xor.reduce(mix(words[first:last] + np.arange(1, last - first + 1, dtype=np.uint64)), keepdims=True))
        else:
            yield np.zeros(0, dtype=np.uint64)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's runs of five words.

    Words are what ASCII white space separates, with A-Z lower-cased. Fewer than five words
    are one shingle, no words (or no text) none.
    """
    part: list[bytes] = []
    size = 0
    for text in texts:
        part.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(part[-1])
        if size >= CHUNK:
            yield from _chunk_sets(part)
            part, size = [], 0
    if part:
        yield from _chunk_sets(part)
