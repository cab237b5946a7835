"""Byte-level BPE by a table of token ranks, looked up in two tiers.

The first tier is a minimal perfect hash over the vocabulary: it resolves the pieces of a text that are
tokens as they stand, many at a time. The other pieces are merged from single bytes: the bytes form a
linked list, and a heap yields the neighbours whose union has the lowest rank, leftmost first.

Ids are the ranks, and the ranks file has one token in base64 and its rank on each line. There are no
special tokens: their strings are ordinary text. Defined results: a null text encodes like an empty one
(no tokens), null ids decode to no bytes, and an existing column with the name of a result column is
replaced. Texts are read in slices, so memory grows with the longest single piece and not with a text.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.lines import LineIndex
from tessera.llm.pieces import PATTERN, Memo, TokenBytes, packed_lists, tokens_of_texts
from tessera.sources.tables import load_table


def _hashes(pieces: list) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, pieces)), "<u8").reshape(-1, 2)


class RankTable:
    """The tokens of one vocabulary, ready for encoding and decoding."""

    def __init__(self, ranks_file: bytes):
        self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        by_id = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            by_id[rank] = token
        self.bytes = TokenBytes(by_id)
        # The index keeps a positive number for each key: here the rank plus one.
        self.whole = LineIndex.build(_hashes([*self.ranks]), np.fromiter(self.ranks.values(), np.int64) + 1)
        self.memo = Memo()
        self.split = regex.compile(PATTERN).findall

    def merge(self, data: bytes) -> array:
        """Tokens of a piece that is no token itself."""
        rank, n = self.ranks.get, len(data)
        # Part i reaches up to after[i], where the next part begins; 0 marks a part that was merged away.
        after, before = [*range(1, n + 1), n + 1], [*range(-1, n)]
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i : i + 2])) is not None]
        heapify(queue)
        while queue:
            _, i, end = heappop(queue)
            middle = after[i]
            if not middle or middle >= n or after[middle] != end:
                continue  # one of the two has merged otherwise meanwhile
            after[i], after[middle], before[end] = end, 0, i
            if end < n and (r := rank(data[i : after[end]])) is not None:
                heappush(queue, (r, i, after[end]))
            if i and (r := rank(data[before[i] : end])) is not None:
                heappush(queue, (r, before[i], end))
        return array("i", [self.ranks[data[i:end]] for i, end in enumerate(after[:n]) if end])

    def _merged(self, piece: str) -> bytes:
        tokens = self.memo[piece]
        if tokens is None:
            tokens = self.merge(piece.encode()).tobytes()
            self.memo.store(piece, tokens)
        return tokens

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Tokens of each piece."""
        texts = pieces.to_pylist()
        ids = self.whole.find(_hashes(texts)) - 1
        same = pc.equal(self.bytes.table.take(pa.array(np.maximum(ids, 0))), pieces.cast(pa.binary()))
        whole = same.to_numpy(zero_copy_only=False) & (ids >= 0)
        packed = [i.to_bytes(4, "little", signed=True) for i in ids.tolist()]
        for i in np.flatnonzero(~whole).tolist():
            packed[i] = self._merged(texts[i])
        return packed_lists(packed)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        return tokens_of_texts([t or "" for t in texts], self.split, self.encode_pieces)


_TABLES: dict[str, RankTable] = {}


def _table(ranks_file: bytes) -> RankTable:
    """The table of a ranks file; a Python worker keeps the one it used last."""
    key = hashlib.sha256(ranks_file).hexdigest()
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = RankTable(ranks_file)
    return _TABLES[key]


def _shared(spark: SparkSession, ranks_file: str):
    with open(ranks_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())  # one vocabulary, a few megabytes whatever the data


def encode(df: DataFrame, ranks_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Adds ``ids_col`` (array<int>): the token ids of the whole text."""
    shared = _shared(df.sparkSession, ranks_file)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(shared.value)
        for texts in batches:
            yield table.encode(texts.to_pylist())

    return df.withColumn(ids_col, ids_of(text_col))


def decode(df: DataFrame, ranks_file: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Adds ``bytes_col`` (binary): the bytes that the ids stand for."""
    shared = _shared(df.sparkSession, ranks_file)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(shared.value)
        for rows in batches:
            yield pa.array([bytes(table.bytes.join(row.values)) if row.is_valid else b"" for row in rows], pa.binary())

    return df.withColumn(bytes_col, bytes_of(ids_col))


def token_digests(df: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its token count and SHA-256 digests of its ids (as little-endian 32-bit integers) and of
    the bytes decoded from them, all in one pass so that the ids never leave the Python worker."""
    shared = _shared(df.sparkSession, ranks_file)

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(shared.value)
        for texts in batches:
            rows = [row.values for row in table.encode(texts.to_pylist())]
            columns = [
                pa.array([*map(len, rows)], pa.int64()),
                pa.array([hashlib.sha256(row.to_numpy(zero_copy_only=False).astype("<u4")).hexdigest() for row in rows], pa.string()),
                pa.array([hashlib.sha256(table.bytes.join(row)).hexdigest() for row in rows], pa.string()),
            ]
            yield pa.StructArray.from_arrays(columns, names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select(F.col(id_col).alias("doc_id"), digests(text_col).alias("found")).select("doc_id", "found.*")


def token_digests_job(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Round trip of every document; the ranks default to ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR."""
    return token_digests(load_table(spark, tables_dir, "documents"), ranks_file or default_ranks())


def default_ranks() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
