"""Numpy views of many texts at once, for work inside Arrow-batched tasks.

Texts are joined into one byte array and cut into blocks of bounded size, so the
temporary arrays of a task stay small whatever the batch holds. Word and line
separators are ASCII, so UTF-8 bytes can be classified without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# For words without punctuation: every ASCII byte but letters and digits.
NOT_LETTER = np.zeros(256, dtype=bool)
NOT_LETTER[[b for b in range(128) if not chr(b).isalnum()]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xFF51AFD7ED558CCD)
_MIX_B = np.uint64(0xC4CEB9FE1A85EC53)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX_A
    x ^= x >> np.uint64(33)
    x = x * _MIX_B
    x ^= x >> np.uint64(33)
    return x


# One random-looking value for each byte; the second table treats A-Z as a-z.
BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * _STEP)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept at the largest length asked for."""
    if not _tables or _tables[0][0].size < n:
        size = 1 << max(16, int(n - 1).bit_length())
        _tables[0] = (_powers(_BASE, size), _powers(_INVERSE, size))
    return _tables[0]


# Long texts are hashed in windows of this many bytes.
WINDOW_BYTES = 1 << 18


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``; equal content gives equal hashes.

    The hash does not depend on where a span stands, so a long text is worked on in windows
    and needs temporary arrays for one of them only.
    """
    if data.size <= WINDOW_BYTES or not starts.size:
        return _window_hashes(data, starts, ends, codes)
    order = slice(None) if (starts[1:] >= starts[:-1]).all() else np.argsort(starts, kind="stable")
    first, last = starts[order], ends[order]
    out, a = np.empty(starts.size, dtype=np.uint64), 0
    while a < first.size:
        b, low = int(np.searchsorted(first, first[a] + WINDOW_BYTES)), int(first[a])
        out[a:b] = _window_hashes(data[low : int(last[a:b].max())], first[a:b] - low, last[a:b] - low, codes)
        a = b
    if not isinstance(order, slice):
        out[order] = out.copy()
    return out


def _window_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    up, down = _power_tables(data.size + 1)
    total = np.zeros(data.size + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[: data.size], out=total[1:])
    return mix64((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _STEP)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(offsets: np.ndarray, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together hold about ``most_bytes``; a longer text stands alone."""
    n, first = offsets.size - 1, 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per text the number of words before it (n + 1 values).

    ``gaps`` says which bytes lie between words.
    """
    cuts = np.zeros(data.size + 1, dtype=bool)
    cuts[offsets] = True
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    before = False
    for low in range(0, data.size, WINDOW_BYTES):
        high = min(low + WINDOW_BYTES, data.size)
        # The neighbouring bytes say whether a word goes on beyond the window.
        inside = np.empty(high - low + 2, dtype=bool)
        inside[0], inside[1:-1] = before, ~gaps[data[low:high]]
        inside[-1] = high < data.size and not gaps[data[high]]
        own = inside[1:-1]
        starts.append(np.flatnonzero(own & (~inside[:-2] | cuts[low:high])) + low)
        ends.append(np.flatnonzero(own & (~inside[2:] | cuts[low + 1 : high + 1])) + low + 1)
        before = bool(own[-1])
    first = np.concatenate(starts)
    return first, np.concatenate(ends), np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text its sorted distinct hashes of ``width`` consecutive words.

    A text with fewer words has one hash, of the whole sequence; one without words has none.
    """
    rolled = np.zeros(max(0, words.size - width + 1), dtype=np.uint64)
    for k in range(width):
        rolled = rolled * _STEP + words[k : k + rolled.size]
    rolled = mix64(rolled)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            own = np.sort(rolled[a : b - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for word in words[a:b]:
                whole = whole * _STEP + word
            yield mix64(whole)
        else:
            yield np.zeros(0, dtype=np.uint64)


def pack_integers(values: np.ndarray, size: int) -> bytes:
    """Unsigned integers in ``size`` bytes each, first all lowest bytes, then the next ones.

    In this order, columns of small or similar numbers compress well.
    """
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def unpack_integers(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :size] = planes.T
    return out.reshape(-1).view("<u8")


def pack_records(columns: list[np.ndarray], sizes: tuple[int, ...]) -> bytes:
    """Equally long columns of unsigned integers, one after the other."""
    return b"".join(pack_integers(c, size) for c, size in zip(columns, sizes))


def unpack_records(packed: list[bytes], sizes: tuple[int, ...]) -> list[np.ndarray]:
    """The columns of many packed pieces, end to end."""
    parts: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in sizes]
    for data in packed:
        n, at = len(data) // sum(sizes), 0
        for column, size in zip(parts, sizes):
            column.append(unpack_integers(data[at : at + n * size], size))
            at += n * size
    return [np.concatenate(c) for c in parts]


def scatter(place: np.ndarray, columns: list[np.ndarray], sizes: tuple[int, ...]) -> list[tuple[int, bytes]]:
    """Records packed by the place they go to."""
    order = np.argsort(place, kind="stable")
    place, columns = place[order], [c[order] for c in columns]
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if place.size else []
    last = [*first[1:], place.size]
    return [(int(place[a]), pack_records([c[a:b] for c in columns], sizes)) for a, b in zip(first, last)]
