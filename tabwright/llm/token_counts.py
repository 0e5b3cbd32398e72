"""Token counts of a SentencePiece BPE model from a compiled finite-state transducer.

The transducer reads a text character by character; each transition carries
how many tokens the BPE encoding gains or loses by that character, so the sum
along the way is the token count. Its states hold what later merges can still
depend on: the unfinished pieces at the end of the text so far, and the token
before each. They are compiled when first met and shared by all texts a worker reads.

A space after another character always leads back to the same state, because
no piece holds a space after something else. Such a chunk of text is therefore a state map with a constant
result, and maps of that kind compose by adding counts: all distinct chunks of
a block run through the transducer side by side, and a prefix sum over the
chunks gives the count of every text.

Null texts count as empty and have no tokens. Repeated rows are counted alike,
each on its own. Columns other than key and text are not returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from tabwright.llm import text_arrays as ta
from tabwright.session import ship_package

BLANK = "▁"  # how the model writes a space
#: A worker that holds more transitions compiles them afresh with its next block.
MAX_TRANSITIONS = 4_000_000
#: Chunks with more characters run through the transducer one by one.
LONG_CHUNK = 200
_CHAR = np.uint64(21)

#: (unfinished piece, token before it, tokens gained since) for every place where a token may begin
State = tuple[tuple[str, str, int], ...]


class CountTransducer:
    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(sp.get_piece_size())
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.score = {sp.id_to_piece(i): sp.get_score(i) for i in normal}
        if any(BLANK in p.lstrip(BLANK) for p in self.score) or sp.encode("a  b", out_type=str)[0] != BLANK + "a" \
                or not any(sp.is_byte(i) for i in range(sp.get_piece_size())):
            raise ValueError("this model's pieces hold spaces after other characters, or it lacks a byte fallback")
        self.begun = {p[:i] for p in self.score for i in range(1, len(p))}
        self.clear()

    def clear(self) -> None:
        self.fits: dict[tuple[str, str], bool] = {}
        self.states: list[State] = []
        self.number: dict[State, int] = {}
        self.keys = np.zeros(0, np.uint64)
        self.target, self.gain = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.start = self._state((("", "", 0),))
        self.opened, self.opening = self._compile(self.start, BLANK)

    def _state(self, state: State) -> int:
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
        return self.number[state]

    def merge(self, text: str) -> list[str]:
        """BPE by its definition: join the best pair, the first of equals, until none is left."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score),
                       default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, token: str, before: str) -> bool:
        """Whether two tokens can stand side by side; that decides a whole encoding, pair by pair."""
        if not before:
            return True
        if (before, token) not in self.fits:
            self.fits[before, token] = self.merge(before + token) == [before, token]
        return self.fits[before, token]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the tokens gained when ``char`` follows ``state``."""
        if char not in self.score:  # written as bytes; nothing merges with it
            return self._state((("", "", 0),)), len(char.encode())
        longer = [(piece + char, before, since) for piece, before, since in self.states[state]]
        token, gain = next((p, 1 - since) for p, before, since in longer if p in self.score and self._follows(p, before))
        rest = [(p, before, since + gain) for p, before, since in longer if p in self.begun]
        return self._state((*rest, ("", token, 0))), gain

    def _step(self, state: np.ndarray, char: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = state.astype(np.uint64) << _CHAR | char.astype(np.uint64)
        at = np.searchsorted(self.keys, keys)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == keys if len(self.keys) else np.zeros(len(keys), bool)
        if not known.all():
            new = np.unique(keys[~known])
            made = [self._compile(k >> 21, chr(k & (1 << 21) - 1)) for k in new.tolist()]
            put = np.searchsorted(self.keys, new)
            self.keys = np.insert(self.keys, put, new)
            self.target = np.insert(self.target, put, [t for t, _ in made])
            self.gain = np.insert(self.gain, put, [g for _, g in made])
            at = np.searchsorted(self.keys, keys)
        return self.target[at], self.gain[at]

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of every text of a block."""
        if not len(data):
            return np.zeros(len(bounds) - 1, np.int64)
        if len(self.keys) > MAX_TRANSITIONS:
            self.clear()
        blank, first = data == 32, np.zeros(len(data), bool)
        first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        begin = first.copy()
        begin[1:] |= blank[1:] & ~blank[:-1]
        start = np.flatnonzero(begin)
        end = np.append(start[1:], len(data))
        opens = first[start]  # a text's first chunk comes after the blank that the model puts before it
        keys = ta.mix(ta.SpanHasher(data)(start, end) + opens.astype(np.uint64))
        _, one, same = np.unique(keys, return_index=True, return_inverse=True)

        lead = (data & 0xC0) != 0x80
        place = np.append(0, np.cumsum(lead))
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        chars = np.where(chars == 32, np.uint32(ord(BLANK)), chars)
        at, stop = place[start[one]], place[end[one]]
        state = np.where(opens[one], self.opened, self.start)
        total = np.where(opens[one], self.opening, 0)
        for i in np.flatnonzero(stop - at > LONG_CHUNK).tolist():
            total[i] += self._walk(int(state[i]), chars[at[i]:stop[i]])
        going = np.flatnonzero(stop - at <= LONG_CHUNK)
        state, at, stop = state[going], at[going], stop[going]
        while len(going):
            state, gain = self._step(state, chars[at])
            total[going] += gain
            more = at + 1 < stop
            going, state, at, stop = going[more], state[more], at[more] + 1, stop[more]
        return ta.per_text(total[same], np.searchsorted(start, bounds))

    def _walk(self, state: int, chars: np.ndarray) -> int:
        total, seen = 0, {}
        for c in chars.tolist():
            if (state, c) not in seen:
                seen[state, c] = self._compile(state, chr(c))
            state, gain = seen[state, c]
            total += gain
        return total


@lru_cache(maxsize=1)
def _transducer(model: bytes) -> CountTransducer:
    return CountTransducer(model)


def count_tokens(docs: DataFrame, model: bytes, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, ``n_bytes`` of its UTF-8 text and ``n_tokens`` under the SentencePiece ``model``."""
    ship_package(docs.sparkSession)
    CountTransducer(model)
    shared, kind = docs.sparkSession.sparkContext.broadcast(model), docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared.value)
        for batch in batches:
            texts = pc.fill_null(batch.column("t"), "")
            # the model does not tell its own sign for a space from a space
            parts = [transducer.count(b.data, b.bounds) for b in ta.blocks(pc.replace_substring(texts, BLANK, " "))]
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column("k"), pc.binary_length(texts).cast(pa.int64()),
                                                  pa.array(np.concatenate(parts))], ["k", "n_bytes", "n_tokens"])

    return (docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
            .mapInArrow(count, f"k {kind}, n_bytes long, n_tokens long").withColumnRenamed("k", key))
