"""Words of whole texts as 64-bit hashes, computed over Arrow string buffers with numpy.

A text is read as UTF-8 bytes. A table of 256 flags says which bytes belong to
words, and A-Z count as a-z. A word's hash depends on its bytes only, so equal
words have equal hashes in every task; different words share one with a chance
of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a buffer is cut between words near this size.
SEGMENT = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A scrambled value for each byte; A-Z have those of a-z."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mixed((folded + np.uint64(1)) * _BASE)


_VALUES = _byte_values()
_POWERS = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of them."""
    if len(_POWERS.get("up", ())) < n:
        n = max(n, SEGMENT + 4096)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def word_flags(separators: bytes) -> np.ndarray:
    """Flags of the bytes that belong to words: all but the separators."""
    flags = np.ones(256, dtype=bool)
    flags[np.frombuffer(separators, dtype=np.uint8)] = False
    return flags


#: Words end at white space only.
SPACED = word_flags(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are ASCII letters and digits and everything outside ASCII.
ALPHANUMERIC = word_flags(bytes(b for b in range(128) if not chr(b).isalnum()))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string column and each text's offsets in them; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_places(data: np.ndarray, bounds: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words in order, and for each text the index of its first word (one more entry at the end)."""
    inside = flags[data]
    first = np.empty(len(data) + 1, dtype=bool)  # a word may start here: after a separator or at a text's start
    first[0] = first[-1] = True
    np.logical_not(inside[:-1], out=first[1:-1])
    first[bounds] = True
    starts = np.flatnonzero(inside & first[:-1])
    last = first[1:].copy()  # a word may end after this byte
    last[:-1] |= ~inside[1:]
    return starts, np.flatnonzero(inside & last) + 1, np.searchsorted(starts, bounds, "left")


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        at = starts[done]
        stop = max(done + 1, int(np.searchsorted(ends, at + SEGMENT, "right")))
        upto = ends[stop - 1]
        up, down = _powers(int(upto - at) + 1)
        sums = np.zeros(upto - at + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data[at:upto]] * up[: upto - at], out=sums[1:])
        s, e = starts[done:stop] - at, ends[done:stop] - at
        hashes[done:stop] = (sums[e] - sums[s]) * down[s]
        done = stop
    return mixed(hashes)


def hashed_words(data: np.ndarray, bounds: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more entry at the end)."""
    starts, ends, first = word_places(data, bounds, flags)
    return word_hashes(data, starts, ends), first


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of so many consecutive words."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    n = len(words) - length + 1
    sums = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        sums = sums * _BASE + words[i : i + n]
    return mixed(sums)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct runs of so many words, in ascending order of their hashes; fewer words make one run of them all."""
    if not len(words):
        return words
    runs = np.sort(windows(words, min(length, len(words))))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def blocks(batches: Iterator[pa.RecordBatch], size: int = 4 << 20, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about so many bytes of text, so that memory does not follow row counts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
