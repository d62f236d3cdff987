"""Sets of word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1 << 20
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_random = np.random.default_rng(20240301)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near-equal inputs get unrelated outputs."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _word_hashes(words: bytes) -> np.ndarray:
    """One hash per word of a text whose words each end in one space; works through it in bounded slices."""
    parts = []
    start = 0
    while start < len(words):
        end = words.find(b" ", min(len(words) - 1, start + BYTES_AT_ONCE)) + 1
        piece = np.frombuffer(words, dtype=np.uint8, count=end - start, offset=start)
        ends = np.flatnonzero(piece == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        lengths = ends - starts + 1
        place = np.arange(len(piece)) - np.repeat(starts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
        parts.append(mixed(np.add.reduceat(_BYTE_VALUES[piece] * powers[place], starts)))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def shingle_sets(texts: list[bytes | None], length: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``length`` words.

    A-Z are lower-cased; words are what stands between ASCII white space.  A
    text of fewer words gives its whole word sequence as one shingle; a text
    without words, or null, gives none.
    """
    words = [b" ".join(t.translate(LOWER_ASCII).split()) + b" " if t else b" " for t in texts]
    words = [w if w != b" " else b"" for w in words]
    hashes = _word_hashes(b"".join(words))
    ends = np.cumsum([w.count(b" ") for w in words], dtype=np.int64)
    factors = mixed(np.arange(1, length + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
        own = hashes[start:end]
        runs = len(own) - length + 1
        if runs > 0:
            yield np.unique(mixed(sum(own[i:i + runs] * factors[i] for i in range(length))))
        else:
            yield mixed((own * factors[:len(own)]).sum(keepdims=True) + np.uint64(len(own))) if len(own) else own


def text_chunks(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[int, list[bytes | None]]]:
    """A text column as lists of UTF-8 bytes of bounded total size, each with its first row's number."""
    start, size, held = 0, 0, []
    for row, text in enumerate(column.cast(pa.binary())):
        text = text.as_py()
        held.append(text)
        size += len(text or b"")
        if size >= most_bytes:
            yield start, held
            start, size, held = row + 1, 0, []
    if held:
        yield start, held
