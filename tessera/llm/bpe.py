"""Byte-level BPE encoding and decoding of whole text columns with bounded memory.

Encoding is a streaming transducer. A merge list has a *sufficient lookahead*: the largest number
of bytes by which text arriving later can still change tokens before it. It follows from the merges
alone (see ``MergeTable.lookahead``), so a token that ends at least that far before the end of what
has been read is final. Long runs are therefore read in windows: stable tokens are emitted, the
short unstable tail is carried into the next window, and memory does not grow with the run.

Decoding feeds token bytes to an incremental UTF-8 state machine, so a character split over two
tokens, or over two windows of tokens, comes out whole; bytes that are no UTF-8 become U+FFFD.

Defined results: a null text encodes like an empty one (no tokens) and null ids decode to an empty
text; an existing column with the name of a result column is replaced. The tokenizer file is the
JSON layout of the ``tokenizers`` library with a byte-level pre-tokenizer, its special tokens free of spaces.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import one_by_one
from tessera.llm.pieces import PATTERN, Memo, TokenBytes, packed_lists, tokens_of_texts
from tessera.sources.tables import load_table

_WINDOW_BYTES = 4096
_SHORT_BYTES = 100
_IDS_PER_STEP = 1 << 16
_ROWS_PER_STEP = 1000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes that print in Latin-1 stand for themselves; the others take characters from U+0100 on.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeTable:
    """Merges, token bytes and special tokens of one tokenizer, ready for encoding and decoding."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        alphabet = byte_alphabet()
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        token_bytes = [b""] * self.size
        for text, i in vocab.items():
            token_bytes[i] = bytes(alphabet[c] for c in text)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text, i in self.special.items():
            token_bytes[i] = text.encode()
        self.bytes, self.lengths = TokenBytes(token_bytes), np.array([*map(len, token_bytes)])
        self.decimal = TokenBytes([b"%d," % i for i in range(self.size)])
        self.pieces = regex.compile(PATTERN).findall
        self.special_re = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.byte_ids = [0] * 256
        for c, b in alphabet.items():
            self.byte_ids[b] = vocab[c]
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        pairs = []
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[vocab[left] * self.size + vocab[right]] = rank
            self.merged.append(vocab[left + right])
            pairs.append((vocab[left], vocab[right]))
        self.lookahead = self._sufficient_lookahead(pairs)
        self.memo = Memo()

    def _sufficient_lookahead(self, pairs: list[tuple[int, int]]) -> int:
        """Bytes before the end of the known text whose tokens unknown text can still change.

        Merging the same prefix with two continuations, tokens differ only right of a boundary. The
        merge (u, v) moves it left by len(u), when v starts at the boundary on one side only. Before
        that, an earlier merge (u', v') moved it to where v starts now, so u' lies on the left edge of
        v. The reach of a merge is thus len(u) plus the largest reach of such an earlier merge, and
        the lookahead is the largest reach of all.
        """
        left_part = {merged: left for merged, (left, _) in zip(self.merged, pairs, strict=True)}
        reach: dict[int, int] = {}
        for left, right in pairs:
            before, edge = 0, right
            while edge is not None:
                before = max(before, reach.get(edge, 0))
                edge = left_part.get(edge)
            reach[left] = max(reach.get(left, 0), before + int(self.lengths[left]))
        return max(reach.values(), default=0)

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a byte string that is merged as a whole."""
        ids = [self.byte_ids[b] for b in data]
        return self._merge_short(ids) if len(ids) <= _SHORT_BYTES else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        rank, size, none = self.rank.get, self.size, len(self.merged)
        ranks = [rank(a * size + b, none) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != none:
            at = ranks.index(best)
            ids[at] = new = self.merged[best]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(ids[at - 1] * size + new, none)
            if at < len(ranks):
                ranks[at] = rank(new * size + ids[at + 1], none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        rank, size, n = self.rank, self.size, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i) for i in range(n - 1) if (r := rank.get(ids[i] * size + ids[i + 1])) is not None]
        heapify(queue)
        while queue:
            r, i = heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= n or rank.get(ids[i] * size + ids[j]) != r:
                continue  # one of the two has merged otherwise meanwhile
            ids[i], ids[j] = self.merged[r], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (s := rank.get(ids[i] * size + ids[k])) is not None:
                    heappush(queue, (s, i))
            if (h := before[i]) >= 0 and (s := rank.get(ids[h] * size + ids[i])) is not None:
                heappush(queue, (s, h))
        return [i for i in ids if i >= 0]

    def stream(self, windows: Iterator[bytes]) -> Iterator[list[int]]:
        """Tokens of one unbroken run that arrives in windows, emitted as soon as they are final."""
        tail = b""
        for window in windows:
            tail += window
            ids = self.merge(tail)
            ends = np.cumsum(self.lengths[ids])
            stable = int(np.searchsorted(ends, len(tail) - self.lookahead, side="right"))
            yield ids[:stable]
            tail = tail[ends[stable - 1] if stable else 0 :]
        yield self.merge(tail)

    def _piece(self, piece: str) -> bytes:
        """Packed tokens of a piece, or of a special token."""
        if piece in self.special:
            return array("i", [self.special[piece]]).tobytes()
        tokens = self.memo[piece]
        if tokens is None:
            data = piece.encode()
            steps = range(0, len(data), _WINDOW_BYTES) if len(data) > _WINDOW_BYTES else ()
            parts = self.stream(data[i : i + _WINDOW_BYTES] for i in steps) if steps else [self.merge(data)]
            tokens = b"".join(array("i", ids).tobytes() for ids in parts)
            self.memo.store(piece, tokens)
        return tokens

    def _split(self, text: str) -> list[str]:
        """Pieces of a text; special tokens stand for themselves."""
        found, start = [], 0
        for special in self.special_re.finditer(text):
            found += [*self.pieces(text[start : special.start()]), special[0]]
            start = special.end()
        return found + self.pieces(text[start:]) if start else self.pieces(text)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text."""
        return tokens_of_texts([t or "" for t in texts], self._split, lambda new: packed_lists([*map(self._piece, new.to_pylist())]))

    def encode_copies(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text, where copies of a text are encoded once."""
        coded = texts.fill_null("").dictionary_encode()
        return self.encode(coded.dictionary.to_pylist()).take(coded.indices)

    def decode(self, ids: pa.Array) -> str:
        """Text of a row of ids, window by window through an incremental UTF-8 decoder."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        windows = (ids[at : at + _IDS_PER_STEP] for at in range(0, len(ids), _IDS_PER_STEP))
        return "".join([*(machine.decode(self.bytes.join(window)) for window in windows), machine.decode(b"", final=True)])


_TABLES: dict[str, MergeTable] = {}


def _table(key: str, tokenizer_json: str) -> MergeTable:
    """The merge table of a tokenizer; a Python worker keeps the one it used last."""
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = MergeTable(tokenizer_json)
    return _TABLES[key]


def _shared(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    # One vocabulary, a few megabytes whatever the data.
    return hashlib.sha256(text.encode()).hexdigest(), spark.sparkContext.broadcast(text)


def encode(df: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Adds ``ids_col`` (array<int>): the token ids of the whole text, special tokens included where
    their string stands in the text."""
    key, shared = _shared(df.sparkSession, tokenizer_file)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(key, shared.value)
        for texts in one_by_one(batches):
            steps = range(0, len(texts) or 1, _ROWS_PER_STEP)
            yield pa.concat_arrays([table.encode_copies(texts[i : i + _ROWS_PER_STEP]) for i in steps])

    return df.withColumn(ids_col, ids_of(F.col(text_col)))


def decode(df: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Adds ``text_col``: the text that the ids stand for, special tokens included."""
    key, shared = _shared(df.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(key, shared.value)
        for rows in batches:
            yield pa.array([table.decode(row.values) if row.is_valid else "" for row in rows], pa.string())

    return df.withColumn(text_col, text_of(ids_col))


def token_digests(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its token count and SHA-256 digests of its ids (decimal, joined by commas) and of
    the text decoded from them; equal digests of text and decoded text prove a lossless round trip.

    Texts are encoded, decoded and digested in one pass, so that no ids leave the Python worker."""
    key, shared = _shared(df.sparkSession, tokenizer_file)

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(key, shared.value)
        for texts in batches:
            rows = [row.values for row in table.encode(texts.to_pylist())]
            columns = [
                pa.array([*map(len, rows)], pa.int64()),
                pa.array([hashlib.sha256(table.decimal.join(row)[:-1]).hexdigest() for row in rows], pa.string()),
                pa.array([hashlib.sha256(table.decode(row).encode()).hexdigest() for row in rows], pa.string()),
            ]
            yield pa.StructArray.from_arrays(columns, names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select(F.col(id_col).alias("doc_id"), digests(text_col).alias("found")).select("doc_id", "found.*")


def token_digests_job(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Round trip of every document; the tokenizer defaults to ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    return token_digests(load_table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer())


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
