"""Token ids and decoded texts equal those of the tokenizers library, whatever the text."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import bpe, pieces

FILE = bpe.default_tokenizer()
ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n  x\t y \n", "it's we'll I'M", " x  y　 z",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "é漢字😀 καλή ١٢٣", "\x00\x1c \x1fx",
    "a" * 9000, "-" * 12345 + "=", " " * 7001 + "x", "ab" * 6000, "漢字" * 3000, "x1" * 40, "\r\n" * 3000, "é" * 50,
]


@pytest.fixture(scope="module")
def table():
    with open(FILE, encoding="utf-8") as f:
        return bpe.MergeTable(f.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def ids(table, text):
    return table.encode([text])[0].values


@pytest.mark.parametrize("text", ODD_TEXTS[1:], ids=range(1, len(ODD_TEXTS)))
def test_odd_texts(table, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert ids(table, text).to_pylist() == expected
    assert table.decode(pa.array(expected, pa.int32())) == library.decode(expected, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sterl-=1aé漢"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(text):
    table, library = any_text_tools()
    assert ids(table, text).to_pylist() == library.encode(text, add_special_tokens=False).ids


def any_text_tools(cache=[]):
    if not cache:
        with open(FILE, encoding="utf-8") as f:
            cache.extend([bpe.MergeTable(f.read()), Tokenizer.from_file(FILE)])
    return cache


def test_streamed_run_equals_whole_run(table):
    rng = random.Random(5)
    assert 0 < table.lookahead < bpe._WINDOW_BYTES
    for alphabet in ("ab", "thein", "-=", " ", "aeiourstln"):
        data = "".join(rng.choice(alphabet) for _ in range(5000)).encode()
        windows = [data[i : i + 137] for i in range(0, len(data), 137)]
        assert [i for part in table.stream(iter(windows)) for i in part] == table.merge(data)


def test_small_windows_change_nothing(table, library, monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_CHARS", 10)
    monkeypatch.setattr(pieces, "MEMO_BYTES", 600)
    monkeypatch.setattr(bpe, "_IDS_PER_STEP", 1)
    text = "A few words,  then  more\n\n words 漢字😀 and a_very-long-word-without-any-space " * 5
    expected = library.encode(text, add_special_tokens=False).ids
    assert ids(table, text).to_pylist() == expected
    assert table.decode(pa.array(expected, pa.int32())) == text


def test_invalid_bytes_decode_like_the_library(table, library):
    rng = random.Random(1)
    for _ in range(300):
        some = [rng.randrange(50257) for _ in range(6)] + [rng.randrange(128, 256) for _ in range(3)]
        rng.shuffle(some)
        assert table.decode(pa.array(some, pa.int32())) == library.decode(some, skip_special_tokens=False)


def test_columns(spark, library):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)] + [(0, None, "kept"), (None, "x", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, IDS string")
    out = bpe.decode(bpe.encode(df, FILE), FILE)
    assert sorted(c.lower() for c in out.columns) == ["decoded", "doc_id", "ids", "text"]
    for r in out.collect():
        assert r["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")
    digests = bpe.token_digests(df, FILE).collect()
    assert len(digests) == len(rows)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = {(i, sha(",".join(map(str, library.encode(t or "", add_special_tokens=False).ids))), sha(t or "")) for i, t, _ in rows}
    assert {(r["doc_id"], r["ids_sha256"], r["decoded_sha256"]) for r in digests} == expected
    assert bpe.token_digests(df.limit(0), FILE).count() == 0
