"""Sets of word shingles as sorted 64-bit hashes, for a whole Arrow column at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchflow.llm.texts import slices

SHINGLE_WORDS = 5
#: Bytes of text whose words are hashed at a time; the arrays for it take dozens of times as much.
HASHED_BYTES = 1 << 19
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}
#: So many powers of a base are kept from one batch to the next; a longer text computes the others anew.
KEPT_POWERS = 1 << 22


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of a base."""
    out = _POWERS.get(base, np.ones(1, np.uint64))
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    _POWERS[base] = out if len(out) <= KEPT_POWERS else out[:KEPT_POWERS].copy()
    return out[:n]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and where each text's begin (one more than texts)."""
    hashes, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in slices(pa.record_batch({"text": texts}), "text", HASHED_BYTES):
        found, inside = _hashed_at_once(part.column("text"))
        hashes.append(found)
        bounds.append(bounds[-1][-1] + inside[1:])
    return np.concatenate(hashes), np.concatenate(bounds)


def _hashed_at_once(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of few texts.

    A word's hash is a polynomial in its bytes; differences of running sums
    give those of all words, divided by the power of the base they start at.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    starts, ends = np.flatnonzero(~blank[1:-1] & blank[:-2]), np.flatnonzero(~blank[1:-1] & blank[2:]) + 1
    inner = np.setdiff1d(bounds[1:-1], [0, len(data)])  # a text may end in a word, and the next begin with one
    inner = inner[~blank[inner] & ~blank[inner + 1]]
    starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, len(data)))])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return mixed((sums[ends] - sums[starts]) * inverse[starts] if len(starts) else np.zeros(0, np.uint64)), \
        np.searchsorted(starts, bounds)


def all_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, repeats included, and the text that each belongs to.

    Shingles are five words long; a shorter text is one shingle, one without words none.
    """
    words, bounds = word_hashes(texts)
    n = np.diff(bounds)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        rolled[:len(words) - k] = rolled[:len(words) - k] * np.uint64(_BASE) + words[k:]
    keep = np.ones(len(words), bool)  # the last four starts of a text have no five words left
    for k in range(1, SHINGLE_WORDS):
        keep[bounds[1:][n >= k] - k] = False
    owner = np.repeat(np.arange(len(n)), n)[keep]
    grams = rolled[keep]
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            has = n[short] > k
            whole[has] = whole[has] * np.uint64(_BASE) + words[bounds[short][has] + k]
        grams, owner = np.concatenate([grams, whole]), np.concatenate([owner, short])
    return mixed(grams), owner


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as ascending hashes, one text after the other, and where they begin."""
    grams, owner = all_shingles(texts)
    order = np.argsort(grams)
    small = np.uint16 if len(texts) <= 1 << 16 else np.uint32  # sorted by counting
    order = order[np.argsort(owner[order].astype(small), kind="stable")]
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
