"""NumPy views of Arrow text columns: words, lines, span hashes and hashed n-gram profiles.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``. All functions
work on the UTF-8 bytes of many texts at once, so a task spends its time in
array operations instead of per-word Python. Memory is a few dozen bytes per
text byte of one block, and the profiles of its texts; a block holds ``BLOCK_BYTES`` of text and
``BLOCK_TEXTS`` texts at most, or a single text where that is longer.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES, BLOCK_TEXTS = 1 << 19, 512
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_ODD = 0x9E3779B97F4A7C15
_BYTE_CODE = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Block(NamedTuple):
    """Texts ``first .. first + len(bounds) - 2`` of a column: text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it


def release_memory() -> None:
    """Give freed memory back to the system; a worker that waits for its next task would keep it."""
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES, texts: int = BLOCK_TEXTS) -> Iterator[Block]:
    """The texts of a column in blocks of about ``size`` bytes and ``texts`` texts at most; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = min(max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1), row + texts)
        yield Block(row, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
        row = stop
    release_memory()


def stretches(data: np.ndarray, size: int = BLOCK_BYTES) -> list[int]:
    """Bounds of stretches of about ``size`` bytes of one text, each but the first beginning with a single space.

    The characters on both sides of that space are ASCII and no white space, so no
    tokenizer that keeps words apart joins anything across it. Without such a place a stretch goes on.
    """
    plain = ~IS_SPACE[data] & (data < 0x80)
    at = np.flatnonzero(plain[:-2] & (data[1:-1] == 32) & plain[2:]) + 1
    next_at = np.searchsorted(at, np.arange(size, len(data), size))
    return [0, *np.unique(at[next_at[next_at < len(at)]]).tolist(), len(data)]


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` within consecutive bounds (empty ranges give 0)."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    solid = ~IS_SPACE[data]
    filled = bounds[:-1] < bounds[1:]
    begin, last = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    begin[heads], last[tails] = solid[heads], solid[tails]
    start = np.flatnonzero(begin)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _ODD if kind == "up" else pow(_ODD, -1, 1 << 64)
        full = np.full(max(n, BLOCK_BYTES + (BLOCK_BYTES >> 3)), base, np.uint64)
        full[0] = 1
        _powers[kind] = np.multiply.accumulate(full)
    return _powers[kind][:n]


class SpanHasher:
    """64-bit hashes of any byte spans, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * _power("up", len(data)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _power("down", len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * shift[start] + (end - start).astype(np.uint64))


def text_of(first: np.ndarray) -> np.ndarray:
    """For each item, the text it belongs to, given the first item of every text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the position of each run's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    at = np.flatnonzero(left[:n] >= width)
    run = np.zeros(n, np.uint64)
    for k in range(width):
        run = run * np.uint64(_ODD) + hashes[k:k + n]
    return mix(run[at]), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where the same key stands at another place too."""
    s = np.sort(keys)
    twice = s[1:][s[1:] == s[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


WORD_SLOTS = CHAR_SLOTS = 2048
PROFILE_SIZE = WORD_SLOTS + CHAR_SLOTS + 1


def ngram_profile(data: np.ndarray, bounds: np.ndarray, words: Words, word_hash: np.ndarray) -> np.ndarray:
    """One row per text: square roots of the shares of hashed word 1- and 2-grams and of byte 3-grams.

    Both parts of a row have length 1, whatever the length of the text. The last
    value tells how likely two word n-grams of the text are the same. A text without any n-gram gives zeros.
    """
    n = len(bounds) - 1
    out = np.zeros((n, PROFILE_SIZE), np.float32)
    owner = text_of(words.first)
    pairs, at = windows(word_hash, words.first, 2)
    slots = np.concatenate([word_hash, pairs]) % np.uint64(WORD_SLOTS)
    cells = np.concatenate([owner, owner[at]]) * WORD_SLOTS + slots.astype(np.int64)
    out[:, :WORD_SLOTS] = np.bincount(cells, minlength=n * WORD_SLOTS).reshape(n, WORD_SLOTS)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        grams = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
        slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - (CHAR_SLOTS.bit_length() - 1))
        owner = np.repeat(np.arange(n), np.diff(bounds))
        inside = owner[:-2] == owner[2:]
        cells = (owner[:-2] * CHAR_SLOTS + slots)[inside]
        out[:, WORD_SLOTS:-1] = np.bincount(cells, minlength=n * CHAR_SLOTS).reshape(n, CHAR_SLOTS)
    for part in (out[:, :WORD_SLOTS], out[:, WORD_SLOTS:-1]):
        part /= np.maximum(part.sum(axis=1, keepdims=True), 1)
    out[:, -1] = np.square(out[:, :WORD_SLOTS]).sum(axis=1)
    return np.sqrt(out)
