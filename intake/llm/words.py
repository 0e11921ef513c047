"""Words of whole Arrow text batches as 64-bit hashes, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Text is hashed in pieces of about this many bytes, so memory stays bounded whatever a batch holds.
PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_classes(separators: bytes) -> np.ndarray:
    """For each byte: 0 for a separator, else 1 + the byte, A-Z as a-z."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] += np.uint64(32)
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words as runs without ASCII white space.
SPACED = byte_classes(b" \t\n\v\f\r")
#: Words as runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array and the offsets of its rows; a null counts as the empty text."""
    if texts.null_count:
        texts = texts.fill_null(pa.scalar(b"", texts.type))
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    rows = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data if data is not None else b"", np.uint8), rows.astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Tables(dict):
    """Tables that each process makes for itself: they are not sent along with the functions that use them."""

    def __reduce__(self):
        return type(self), ()


_powers = _Tables()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers modulo 2**64 of an odd base, and of its inverse."""
    if len(_powers.get(_BASE, ())) < n:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[base] = np.multiply.accumulate(table)
    return tuple(_powers.values())


def _piece_end(data: np.ndarray, rows: np.ndarray, classes: np.ndarray, at: int) -> int:
    """Where the piece that starts at ``at`` ends: between rows, else between words."""
    end = int(rows[-1])
    if end - at <= PIECE_BYTES:
        return end
    row = int(rows[np.searchsorted(rows, at + PIECE_BYTES, "right") - 1])
    if row > at:
        return row
    stop = int(rows[np.searchsorted(rows, at, "right")])
    gaps = np.flatnonzero(classes[data[at + 1 : at + PIECE_BYTES]] == 0)
    if len(gaps):
        return at + 1 + int(gaps[-1])
    for lo in range(at + PIECE_BYTES, stop, PIECE_BYTES):
        gaps = np.flatnonzero(classes[data[lo : min(lo + PIECE_BYTES, stop)]] == 0)
        if len(gaps):
            return lo + int(gaps[0])
    return stop


def hash_words(data: np.ndarray, rows: np.ndarray, classes: np.ndarray, prefixes: tuple[int, ...] = ()):
    """(hashes, bounds, starts[, prefix hashes]): word hashes in order; row i has words bounds[i]:bounds[i + 1].

    ``starts`` are the words' first bytes.  For each length in ``prefixes`` a
    further array holds the hash of at most that many first bytes of each word.
    """
    hashes, starts, heads = [], [], [[] for _ in prefixes]
    at, end = int(rows[0]), int(rows[-1])
    while at < end:
        stop = _piece_end(data, rows, classes, at)
        piece = classes[data[at:stop]]
        up, down = powers(len(piece))
        inside = piece != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        breaks = rows[np.searchsorted(rows, at) : np.searchsorted(rows, stop)] - at
        first[breaks] = inside[breaks]
        begin = np.flatnonzero(first)
        if len(begin):
            hashes.append(mix(np.add.reduceat(piece * up[: len(piece)], begin) * down[begin]))
            starts.append(begin + at)
            if prefixes:
                length = np.add.reduceat(inside, begin, dtype=np.int64)
                total, done = np.zeros(len(begin), np.uint64), 0
                for k in sorted(prefixes):
                    for i in range(done, k):
                        total += np.where(i < length, piece[np.minimum(begin + i, len(piece) - 1)], 0).astype(np.uint64) * up[i]
                    done = k
                    heads[prefixes.index(k)].append(mix(total + np.uint64(k)))
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return join(hashes, np.uint64), np.searchsorted(starts, rows), starts, *(join(h, np.uint64) for h in heads)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1))
