"""Encoding Arrow text blocks with a BPE tokenizer, each distinct piece once.

BPE never merges across the pieces that a tokenizer's pattern cuts a text
into. So a block of texts is cut into pieces with array operations, equal
pieces are found by hash, and only pieces not met before go through the
tokenizers library. The ids are those of ``Tokenizer.encode(text,
add_special_tokens=False)``, special strings inside texts included.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

from tabwright.llm import text_arrays as ta

SPACE, APOSTROPHE = 32, 39
#: 0 letters, 1 digits, 2 everything else in ASCII
_KIND = np.full(256, 2, np.uint8)
_KIND[48:58] = 1
_KIND[65:91] = _KIND[97:123] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A worker that remembers the ids of more distinct pieces starts afresh with its next block.
REMEMBERED = 1_000_000


def byte_letters() -> dict[int, str]:
    """Byte-level BPE writes bytes as printable letters: visible Latin-1 as itself, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


_LETTERS = byte_letters()


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


class IdTable:
    """Ids of pieces by 64-bit key, in sorted arrays."""

    def __init__(self, limit: int = REMEMBERED):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.keys, self.start = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.length, self.pool = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key stands (any place if absent), and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def add(self, keys: np.ndarray, ids: list[list[int]]) -> None:
        """``keys`` ascending and not yet present."""
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        at = np.searchsorted(self.keys, keys)
        self.start = np.insert(self.start, at, len(self.pool) + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.keys = np.insert(self.keys, at, keys)
        self.pool = np.append(self.pool, np.fromiter((i for x in ids for i in x), np.uint32, int(length.sum())))


class PieceEncoder:
    """Encodes blocks of texts with a byte-level BPE tokenizer given as JSON.

    Two layouts are known: pieces that keep the space before a word, and lower
    case with white space dropped. Others raise ``ValueError``.
    ``lexicon.find(data, start, end)`` may give the ids of frequent pieces.
    """

    def __init__(self, config: str, lexicon=None):
        parts = json.loads(config)
        self.tokenizer, self.lexicon = Tokenizer.from_str(config), lexicon
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        before = parts["pre_tokenizer"]
        steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        if before["type"] == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not steps:
            self.keeps_space = True
        elif [s["type"] for s in before.get("pretokenizers", [])] == ["Split", "ByteLevel"] and steps[-1:] == ["Lowercase"]:
            self.keeps_space = False
        else:
            raise ValueError("this tokenizer's way of cutting texts is not supported")
        self.special = [t["content"].encode() for t in parts["added_tokens"]]
        self.known = IdTable()

    def _whole(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Texts that the library has to cut itself: those with special strings or non-ASCII white space."""
        raw, at = data.tobytes(), []
        for s in self.special:
            i = raw.find(s)
            while i >= 0:
                at.append(i)
                i = raw.find(s, i + 1)
        if self.keeps_space:
            lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
            b = np.append(data, [0, 0])
            b0, b1, b2 = b[lead], b[lead + 1], b[lead + 2]
            wide = ((b0 == 0xC2) & ((b1 == 0x85) | (b1 == 0xA0))) | ((b0 == 0xE1) & (b1 == 0x9A) & (b2 == 0x80))
            wide |= (b0 == 0xE2) & (b1 == 0x80) & ((b2 <= 0x8A) | (b2 == 0xA8) | (b2 == 0xA9) | (b2 == 0xAF))
            wide |= ((b0 == 0xE2) & (b1 == 0x81) & (b2 == 0x9F)) | ((b0 == 0xE3) & (b1 == 0x80) & (b2 == 0x80))
            at.extend(lead[wide].tolist())
        out = np.zeros(len(bounds) - 1, bool)
        out[np.searchsorted(bounds, np.array(at, np.int64), "right") - 1] = True
        return out

    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every piece; 0 for plain ASCII pieces, 1 for words the library cuts further, 2 for texts."""
        n, filled = len(data), bounds[:-1] < bounds[1:]
        head, tail = np.zeros(n, bool), np.zeros(n, bool)
        head[bounds[:-1][filled]], tail[bounds[1:][filled] - 1] = True, True
        space = ta.IS_SPACE[data]
        after_space, before_word = np.zeros(n, bool), np.zeros(n, bool)
        after_space[1:] = space[:-1]
        after_space[head] = False
        before_word[:-1] = ~space[1:]
        before_word[tail] = False

        words = ta.find_words(data, bounds)
        odd = np.zeros(n + 1, np.int64)
        np.cumsum((data >= 0x80) | (data == APOSTROPHE), out=odd[1:])
        rough = odd[words.end] > odd[words.start]
        level = np.zeros(n + 1, np.int8)
        level[words.start[rough]] = 1
        level[words.end[rough]] -= 1
        smooth = np.cumsum(level[:-1], dtype=np.int8) == 0

        kind = _KIND[data]
        turn = np.zeros(n, bool)
        turn[1:] = kind[1:] != kind[:-1]
        if not self.keeps_space:
            turn |= kind == 1
        cut = head | (~space & ~after_space & turn & smooth)
        if self.keeps_space:
            last = np.append(0, data[:-1])
            cut |= (~space & after_space & (last != SPACE)) | (space & (~after_space | before_word))
            start = np.flatnonzero(cut)
            end = np.append(start[1:], n)
        else:
            cut |= ~space & after_space
            start = np.flatnonzero(cut & ~space)
            stop = np.zeros(n, bool)
            stop[:-1] = cut[1:] | space[1:]
            end = np.flatnonzero(~space & (stop | tail)) + 1
        how = (odd[end] > odd[start]).astype(np.int8)
        whole = self._whole(data, bounds)
        if whole.any():
            owner = np.searchsorted(bounds, start, "right") - 1
            stay = ~whole[owner]
            start, end = np.append(start[stay], bounds[:-1][whole]), np.append(end[stay], bounds[1:][whole])
            how = np.append(how[stay], np.full(int(whole.sum()), 2, np.int8))
            order = np.argsort(start, kind="stable")
            start, end, how = start[order], end[order], how[order]
        return start, end, how

    def _merge(self, piece: bytes, how: int) -> list[int]:
        t = self.tokenizer
        if how == 2:
            return t.encode(piece.decode(), add_special_tokens=False).ids
        if how == 0:
            return [x.id for x in t.model.tokenize(piece.decode("latin-1").translate(_LETTERS))]
        word = piece.decode()
        if t.normalizer is not None:
            word = t.normalizer.normalize_str(word)
        return [x.id for p, _ in t.pre_tokenizer.pre_tokenize_str(word) for x in t.model.tokenize(p)]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and the bounds of each text's ids."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        if len(bounds) == 2 and len(data) > 2 * ta.BLOCK_BYTES and len(cuts := ta.stretches(data)) > 2:
            ids = np.concatenate([self.encode(data[i:j], np.array([0, j - i]))[0] for i, j in zip(cuts, cuts[1:])])
            return ids, np.array([0, len(ids)])
        if len(self.known.keys) > self.known.limit:
            self.known.clear()
        start, end, how = self._cut(data, bounds)
        shown = data if self.keeps_space else _LOWER[data]
        keys = ta.SpanHasher(shown)(start, end) + how.astype(np.uint64)
        keys, one, same = np.unique(keys, return_index=True, return_inverse=True)
        start_one, end_one = start[one], end[one]

        length = np.zeros(len(keys), np.int64)
        sources = []
        rest = np.ones(len(keys), bool)
        if self.lexicon is not None:
            at, found = self.lexicon.find(shown, start_one, end_one)
            found &= how[one] < 2
            sources.append((self.lexicon, at, found))
            rest = ~found
        at, found = self.known.find(keys)
        new = np.flatnonzero(rest & ~found)
        if len(new):
            raw, kinds = shown.tobytes(), how[one][new].tolist()
            original = data.tobytes()
            ids = [self._merge((original if k == 2 else raw)[a:b], k)
                   for a, b, k in zip(start_one[new].tolist(), end_one[new].tolist(), kinds)]
            self.known.add(keys[new], ids)
            at, found = self.known.find(keys)
        sources.append((self.known, at, found & rest))
        for table, at, mine in sources:
            length[mine] = table.length[at[mine]]
        first = np.cumsum(length) - length
        ids = np.zeros(int(length.sum()), np.uint32)
        for table, at, mine in sources:
            ids[ragged(first[mine], length[mine])] = table.pool[ragged(table.start[at[mine]], length[mine])]

        total = np.append(0, np.cumsum(length[same]))
        return ids[ragged(first[same], length[same])], total[np.searchsorted(start, bounds)]
