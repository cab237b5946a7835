"""Tokens of texts by way of their distinct pieces.

A pre-tokenizer cuts a text into pieces that are encoded one by one, and most pieces of a text have been
seen before. Texts are therefore read in slices of bounded length; each distinct piece of a slice is
encoded once, and Arrow puts the tokens in place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex

# How a byte-level pre-tokenizer cuts text: contractions, words, numbers, other signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No piece spans the place between a visible character and a single following space.
_SAFE_CUT = regex.compile(r"\S(?= \S)")
SLICE_CHARS = 1 << 20
MEMO_BYTES = 48 << 20


class Memo(dict):
    """Packed tokens of pieces encoded lately; the rest is forgotten, so it holds ``MEMO_BYTES`` at most."""

    def __init__(self):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.held = 0

    def store(self, piece: str, tokens: bytes) -> None:
        # The objects of an entry take about 170 bytes besides its characters and tokens.
        self.held += 170 + 2 * len(piece) + len(tokens)
        if self.held > MEMO_BYTES // 2:
            self.older, self.held = dict(self), 0
            self.clear()
        self[piece] = tokens

    def __missing__(self, piece: str) -> bytes | None:
        tokens = self.older.get(piece)
        if tokens is not None:
            self.store(piece, tokens)
        return tokens


def _slices(texts: Sequence[str]) -> Iterator[list[tuple[int, str]]]:
    """Texts with their numbers, long ones cut, in lists of about ``SLICE_CHARS`` characters."""
    part, held = [], 0
    for n, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = _SAFE_CUT.search(text, start + SLICE_CHARS) if len(text) - start > SLICE_CHARS else None
            end = cut.end() if cut else len(text)
            part.append((n, text[start:end]))
            held, start = held + end - start, end
            if held >= SLICE_CHARS:
                yield part
                part, held = [], 0
    if part:
        yield part


def tokens_of_texts(
    texts: Sequence[str], split: Callable[[str], list[str]], encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Token ids (int32) of each text; ``encode`` gets the distinct pieces of a slice."""
    sizes, found = np.zeros(len(texts), np.int64), []
    for part in _slices(texts):
        pieces = [split(text) for _, text in part]
        owner = np.repeat([n for n, _ in part], [*map(len, pieces)])
        coded = pa.array([p for some in pieces for p in some], pa.string()).dictionary_encode()
        del pieces
        tokens = encode(coded.dictionary).take(coded.indices)
        sizes += np.bincount(owner, np.diff(tokens.offsets.to_numpy()), len(texts)).astype(np.int64)
        found.append(tokens.flatten())
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays([pa.array([], pa.int32()), *found]))


def packed_lists(rows: Sequence[bytes]) -> pa.ListArray:
    """An Arrow array of lists of token ids, packed as little-endian 32-bit integers in ``rows``."""
    ends = np.concatenate([[0], np.cumsum([*map(len, rows)])]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))


class TokenBytes:
    """The bytes that each token stands for."""

    def __init__(self, by_id: list[bytes]):
        self.table = pa.array(by_id, pa.binary())

    def join(self, ids: pa.Array) -> memoryview:
        """The bytes of a row of tokens, put together."""
        taken = self.table.take(ids)
        ends = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset : taken.offset + len(taken) + 1]
        return memoryview(taken.buffers()[2] or b"")[ends[0] : ends[-1]]
