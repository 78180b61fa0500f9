"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than ASCII white space.  Texts are
scanned as one byte buffer, so the work per word is a few vector operations
and no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_KEYS[_SPACE] = 0
_FOLDED_KEYS = _BYTE_KEYS.copy()
_FOLDED_KEYS[ord("A") : ord("Z") + 1] = _BYTE_KEYS[ord("a") : ord("z") + 1]
_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``most`` bytes of text (one
    longer text stays whole) and at most ``rows`` texts.  Null texts become empty ones."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text)
        filled = batch.column(at).cast(pa.string()).fill_null("")
        batch = pa.RecordBatch.from_arrays(
            [filled if i == at else c for i, c in enumerate(batch.columns)], names=batch.schema.names
        )
        ends = np.cumsum(np.diff(text_offsets(filled)))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + most, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def text_offsets(texts: pa.StringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts and ends
    (one offset more than texts)."""
    offsets = text_offsets(texts)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word
    (one entry more than texts)."""
    inside = ~_SPACE[data]
    first, last = np.ones(len(data), bool), np.ones(len(data), bool)
    first[1:] = ~inside[:-1]
    last[:-1] = ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = True
    last[edges - 1] = True
    starts, ends = np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``fold`` reads A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    longest = int((ends - starts).max())
    powers = np.full(longest + 1, _WORD_BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    data = data[starts[0] : ends[-1]]
    begins = starts - starts[0]
    spans = np.diff(np.append(begins, len(data)))
    places = np.minimum(np.arange(len(data)) - np.repeat(begins, spans), longest)
    keys = (_FOLDED_KEYS if fold else _BYTE_KEYS)[data]
    return mix(np.add.reduceat(keys * powers[places], begins) + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words of one text."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for i in range(1, length):
        total = total * _SHINGLE_BASE + words[i : i + count]
    return mix(total)
