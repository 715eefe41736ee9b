"""Sets of word n-grams of many texts at once, with numpy."""

from __future__ import annotations

import numpy as np

from curricle.llm.byte_hashes import U, joined, mixed

# A random number for each byte; capital letters have those of small ones.
BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE[65:91] = BYTE[97:123]
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base² ... modulo 2^64."""
    result = np.ones(max(n, 1), np.uint64)
    done, factor = 1, base
    while done < n:
        result[done: 2 * done] = result[: min(done, n - done)] * U(factor)
        done, factor = 2 * done, factor * factor % (1 << 64)
    return result


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of texts that are laid end to end.

    Returns the texts' numbers and the shingles' hashes, sorted by both. Words are parted
    by ASCII white space, and A-Z count as a-z. A text of fewer words has its
    whole sequence as its only shingle; one without words has none.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inner & (edge[:-1] | np.append(True, ~inner[:-1])))
    ends = np.flatnonzero(inner & (edge[1:] | np.append(~inner[1:], True))) + 1
    sums = np.append(U(0), np.cumsum(BYTE[data] * powers(BASE, len(data))))
    words = mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts])
    text = np.searchsorted(offsets, starts, "right") - 1
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(text)))
    short = count < size
    hashes = words
    for k in range(1, size):
        hashes = joined(hashes[: len(words) - k], words[k:])
    whole = text[: len(hashes)] == text[size - 1:] if len(hashes) else np.zeros(0, bool)
    texts, found = text[: len(hashes)][whole], hashes[whole]
    if short.any():
        rest = np.full(short.sum(), 17, np.uint64)
        for k in range(size - 1):
            more = count[short] > k
            rest[more] = joined(rest[more], words[first[short][more] + k])
        texts, found = np.append(texts, text[first[short]]), np.append(found, rest)
    found = mixed(found)
    order = np.lexsort((found, texts))
    texts, found = texts[order], found[order]
    new = np.append(True, (texts[1:] != texts[:-1]) | (found[1:] != found[:-1])) if len(texts) else np.zeros(0, bool)
    return texts[new], found[new]
