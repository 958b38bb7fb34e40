"""Words and word shingles of whole Arrow batches as 64-bit hashes.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``
with A-Z lower-cased. The functions work on the UTF-8 bytes of many texts at
once with NumPy, so no Python object is made per word. Equal words have equal
hashes in every process; different words share a hash with a chance of about
2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelspark.operators.common import ship_by_value

CHUNK_BYTES = 4 << 20
HASH_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (SplitMix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BYTE_VALUE = stream(1, 256)
BYTE_VALUE[65:91] = BYTE_VALUE[97:123]
BYTE_VALUE[SPACE] = 0
PLACE_VALUE = stream(2, 1 << 16) | np.uint64(1)
SHINGLE_VALUE = stream(3, 64) | np.uint64(1)


class Words(NamedTuple):
    """Words of consecutive texts: ``first`` and ``rows`` tell which texts of
    the batch, text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    first: int
    rows: int
    bounds: np.ndarray
    hashes: np.ndarray
    last_bytes: np.ndarray


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, UTF-8 bytes, offsets)`` of runs of whole texts of about
    ``limit`` bytes; a longer text comes alone. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words that begin at ``starts``; ``data`` holds nothing
    but these words and white space."""
    out = np.empty(len(starts), np.uint64)
    edge = np.append(starts, len(data))
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(edge, edge[i] + HASH_BYTES, "right")) - 1)
        begin = edge[i]
        place = np.arange(edge[j] - begin) - np.repeat(edge[i:j] - begin, np.diff(edge[i : j + 1]))
        value = BYTE_VALUE[data[begin : edge[j]]] * PLACE_VALUE[place & 0xFFFF]
        out[i:j] = np.add.reduceat(value, edge[i:j] - begin)
        i = j
    return mix(out)


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of all ``texts``, a bounded run of texts at a time."""
    for first, data, offsets in text_chunks(texts):
        rows = len(offsets) - 1
        if not len(data):
            yield Words(first, rows, np.zeros(rows + 1, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint8))
            continue
        word = ~SPACE[data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end also ends a word
        begins[inner] = word[inner]
        ends[inner - 1] = word[inner - 1]
        starts = np.flatnonzero(begins)
        yield Words(first, rows, np.searchsorted(starts, offsets), hash_words(data, starts), data[np.flatnonzero(ends)])


def shingle_sets(words: Words, size: int = 5) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct shingles of ``size`` words; with fewer
    words the whole sequence is one shingle, without words there is none."""
    h, value = words.hashes, SHINGLE_VALUE
    n = max(len(h) - size + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for j in range(size):
        rolled += h[j : j + n] * value[j]
    rolled = mix(rolled)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            found = np.sort(rolled[a : b - size + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            yield mix((h[a:b] * value[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


ship_by_value(__name__)
