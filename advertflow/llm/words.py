"""Word and shingle hashing of whole Arrow text columns with vectorised numpy steps.

A word is a maximal run of bytes other than the ASCII blanks (space and
0x09 to 0x0D), with A-Z lower-cased.  Texts are read in slices of about a
megabyte cut at blanks, so the working memory does not grow with a text's length
(the 8-byte hashes of its words are kept).  Words are told apart by 64-bit
hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that end a word when punctuation is not part of words: ASCII without letters and digits.
PUNCTUATED = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Factors of the bytes in a word's hash: with letter case, and without.
CASED = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_CODES = CASED.copy()
_CODES[65:91] = _CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and each text's offsets in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if data is None or not len(filled):
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(data: np.ndarray, size: int = SLICE):
    """Byte ranges of about ``size`` that together cover ``data`` and are cut behind blanks only."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data):
            cuts = np.flatnonzero(_BLANK[data[start:end]])
            if len(cuts):
                end = start + int(cuts[-1]) + 1
                break
            end = min(end + size, len(data))
        yield start, end
        start = end


def hash_words(texts: pa.Array, gaps: np.ndarray = _BLANK, codes: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in order, and each text's offsets in that array.

    ``gaps`` marks the bytes between words; with the ``codes`` ``CASED`` letter case counts.
    """
    data, bounds = text_bytes(texts)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in slices(data):
        part = data[a:b]
        solid = ~gaps[part]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        cuts = bounds[np.searchsorted(bounds, a) : np.searchsorted(bounds, b)] - a
        first[cuts] |= solid[cuts]
        at = np.flatnonzero(solid)
        if not len(at):
            continue
        begins = np.flatnonzero(first[at])
        lengths = np.diff(begins, append=len(at))
        place = np.arange(len(at)) - np.repeat(begins, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _STEP))
        hashes.append(mix(np.add.reduceat(codes[part[at]] * powers[place], begins)))
        starts.append(at[begins] + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words, also across texts."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, np.uint64(length))
    for k in range(length):
        total = total * _STEP + words[k : k + count]
    return mix(total)


def shingle_sets(texts: pa.Array, length: int = 5) -> list[np.ndarray]:
    """Each text's sorted set of hashed ``length``-word shingles.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has an empty set.
    """
    words, bounds = hash_words(texts)
    runs = hash_runs(words, length)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= length:
            found.append(np.unique(runs[a : b - length + 1]))
        else:
            found.append(hash_runs(words[a:b], b - a) if b > a else runs[:0])
    return found
